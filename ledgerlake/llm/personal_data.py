"""Personal data and credentials in texts.

Patterns with checks find e-mail addresses, IP addresses, card numbers and phone numbers. Credentials, street
addresses and people's names have no one pattern. For each of these kinds, weak labelers vote on every
candidate: by its shape, by lists of names and street words, and by the words before it.
Expectation-maximisation over the votes in all documents estimates how reliable each labeler is, and the votes
so weighed train a classifier on the candidates' own traits. It decides which candidates count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import slices

KINDS = ("email", "ip", "card", "phone", "credential", "address", "name")
#: The first of these kinds that labelers vote on.
VOTED = 4
MAIL_NAME_END = re.compile(r"[A-Za-z0-9._%+-]*")
MAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{12,}+")
DIGIT = re.compile("[0-9]")

#: Shapes of keys that services issue, and of digests.
KNOWN_SHAPE = re.compile(r"AKIA[0-9A-Z]{16}|gh[opsu]_\w{36}|sk-\w{20,}|xox[abp]-[\w-]+|eyJ[\w-]+|AIza[\w-]{35}|[0-9a-f]{32,}|[0-9A-F]{32,}")
#: Names under which credentials are written down.
CREDENTIAL_NAMES = re.compile(r"(?i)(?:passw(?:or)?d|pwd|passphrase|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|auth|bearer|credential)s?\W{0,5}$")
ASSIGNED = re.compile(r"[=:]\s?[\"']?$")
#: What is written down under such a name, whatever its length.
NAMED_VALUE = re.compile(r"(?i)(?:passw(?:or)?d|pwd|passphrase|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential)s?[\"']?\s?[=:]\s?[\"']?([^\s\"'`(){}\[\]<>,;]{4,}+)(?!\()")

#: Common given names, surnames, and last words of street names.
GIVEN_NAMES = frozenset("""
Aisha Alexander Alice Amanda Amy Andrea Andrew Angela Anna Anthony Barbara Benjamin Brian Carlos Carol Catherine
Charles Christine Christopher Claire Daniel David Deborah Dennis Donald Donna Dorothy Edward Elena Elizabeth Emily
Emma Eric Fatima Frank George Hannah Helen Henry Jack Jacob James Jane Janet Jason Jennifer Jessica John Jonathan
Jose Joseph Joshua Juan Julia Karen Katherine Kenneth Kevin Kimberly Larry Laura Linda Lisa Lucas Margaret Maria
Mark Martha Mary Matthew Megan Michael Michelle Mohammed Nancy Nicholas Nicole Olivia Pamela Patricia Patrick Paul
Peter Priya Rachel Raymond Rebecca Richard Robert Ronald Ruth Ryan Samantha Samuel Sandra Sarah Scott Sharon Sophia
Stephanie Stephen Steven Susan Thomas Timothy Victoria Walter William
""".split())
SURNAMES = frozenset("""
Adams Ahmed Allen Anderson Baker Brown Campbell Carter Chen Clark Collins Cooper Davis Diaz Edwards Evans Fischer
Flores Garcia Gonzalez Green Hall Harris Hernandez Hill Jackson Johnson Jones Khan Kim King Kumar Lee Lewis Lopez
Martin Martinez Miller Mitchell Moore Morgan Morris Murphy Nelson Nguyen Parker Patel Perez Phillips Ramirez Roberts
Robinson Rodriguez Sanchez Schmidt Scott Singh Smith Stewart Taylor Thomas Thompson Torres Turner Walker Wang White
Williams Wilson Wright Young Zhang
""".split())
STREET_WORDS = frozenset("Alley Avenue Ave Boulevard Blvd Court Ct Crescent Drive Dr Highway Lane Ln Parkway Place Road Rd Square Street St Terrace Way".split())
#: Capitalised words that stand in names of other things than people, and after numbers.
OTHER_WORDS = STREET_WORDS | frozenset("""
The This That Apache General Public License Foundation University College Institute School Company Corporation Inc
Ltd Bank Church Museum Park River Lake Mountain North South East West New United States Kingdom January February
March April May June July August September October November December Monday Tuesday Wednesday Thursday Friday
Saturday Sunday
""".split())
_WORD = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++(?:['-][A-Z][a-z]++)?+"
PERSON = re.compile(rf"\b(?:(?:Mr|Mrs|Ms|Dr|Prof)\b\.? ({_WORD}(?: {_WORD}){{0,2}})|({_WORD}(?: [A-Z]\.)?(?: {_WORD}){{1,2}}))")
ADDRESS = re.compile(rf"(?<![\w.,:/-])[0-9]{{1,5}}[A-Za-z]?(?: {_WORD}){{1,4}}")
POSTCODE = re.compile(rf"\.?(?:, (?:{_WORD} ?){{1,3}})?,? ?(?:[A-Z]{{2}} )?[0-9]{{5}}\b")
PERSON_BEFORE = re.compile(r"(?i)(?:\bname(?: is)?|\bcontact|\bdear|\bsigned|\bauthor|\bpatient|\bregards|\bi am)\W{1,3}$")
ADDRESS_BEFORE = re.compile(r"(?i)(?:\baddress(?: is)?|\b(?:live|lives|lived|living|located|resides) (?:at|in)|\bship to|\bhome)\W{1,3}$")

#: A candidate: start, end, the labelers' votes and the traits. A vote is 1 for its kind, 0 against and -1 for none.
Candidate = tuple[int, int, tuple[int, ...], tuple[int, ...]]


def spans_of_mail(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from each @ sign outwards, which takes time in proportion to the text whatever it holds."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and MAIL_NAME_END.fullmatch(text[start - 1]):
            start -= 1
        found = MAIL_DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the patterns find and the checks confirm, in order."""
    spans = [(a, b, 0) for a, b in spans_of_mail(text)]
    if DIGIT.search(text):
        spans += [(*m.span(), 1) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((*m.span(), 2))
        spans += [(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def overlaps(start: int, end: int, taken: list[tuple[int, int, int]]) -> bool:
    return any(a < end and start < b for a, b, _ in taken)


def credential_candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[Candidate]:
    """Strings of 12 or more characters that mix letters and digits, and all that is written down under a
    credential's name, outside ``taken``."""
    named_values = [(*m.span(1), 0) for m in NAMED_VALUE.finditer(text)] if "=" in text or ":" in text else []
    found = [(a, b) for a, b, _ in named_values]
    if DIGIT.search(text):
        for m in CANDIDATE.finditer(text):
            digits = sum(map(m[0].count, "0123456789"))
            if digits and digits != len(m[0]) and not overlaps(*m.span(), named_values):
                found.append(m.span())
    for start, end in sorted(found):
        if overlaps(start, end, taken):
            continue
        own, before = text[start:end], text[max(0, start - 24) : start]
        digits = sum(map(own.count, "0123456789"))
        turns = len(re.findall(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", own)) / len(own)
        words = re.fullmatch(r"[A-Za-z]*(?:[_/+-]+(?:[A-Za-z]+|[0-9]+))*[0-9]*", own) is not None
        named, assigned = CREDENTIAL_NAMES.search(before) is not None, ASSIGNED.search(before) is not None
        # a lone word may be a setting or a type rather than a secret
        plain = re.fullmatch(r"[A-Za-z]?[a-z_.]*", own) is not None
        votes = (
            1 if KNOWN_SHAPE.fullmatch(own) else 0 if plain else -1,
            1 if named else -1,
            0 if plain else 1 if assigned else 0 if words else -1,
            1 if turns >= 0.15 else 0 if words else -1,
        )
        traits = (int(named or assigned), int(words), int(turns >= 0.15), int(digits >= 0.2 * len(own)), int(len(own) >= 16), int(own.upper() == own or own.lower() == own), int(named and assigned), int(plain))
        yield start, end, votes, traits


def address_candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[Candidate]:
    """Numbers before capitalised words, up to the last street word among them, with the place and postcode after it."""
    if not DIGIT.search(text):
        return
    for m in ADDRESS.finditer(text):
        start, end = m.span()
        words = m[0].split(" ")[1:]
        street = max((i for i, w in enumerate(words) if i and w in STREET_WORDS), default=-1)
        end -= sum(len(w) + 1 for w in words[street + 1 :]) if street > 0 else 0
        code = POSTCODE.match(text, end)
        end = code.end() if code else end
        if overlaps(start, end, taken):
            continue
        asked = ADDRESS_BEFORE.search(text[max(0, start - 24) : start]) is not None
        other = words[0] in OTHER_WORDS and street < 0
        yield start, end, (int(street > 0), 1 if asked else -1, 1 if code else -1, 0 if other else -1), (int(street > 0), int(asked), int(code is not None), int(other))


def name_candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[Candidate]:
    """Two or three capitalised words, or fewer after a title. A word before a listed given name isn't part of it."""
    for m in PERSON.finditer(text):
        titled = m[1] is not None
        start, end = m.span(1 if titled else 2)
        words = text[start:end].split(" ")
        while len(words) > 2 and words[0] not in GIVEN_NAMES and words[1] in GIVEN_NAMES:
            start += len(words.pop(0)) + 1
        if overlaps(start, end, taken):
            continue
        given, surname = words[0] in GIVEN_NAMES, len(words) > 1 and words[-1] in SURNAMES
        asked = titled or PERSON_BEFORE.search(text[max(0, start - 16) : start]) is not None
        other = len(set(words)) < len(words) or not OTHER_WORDS.isdisjoint(words)
        initial = any(w.endswith(".") for w in words)
        votes = (int(given), 1 if surname else -1, 1 if asked else -1, 0 if other else 1 if initial else -1)
        yield start, end, votes, (int(given), int(surname), int(asked), int(other), int(initial))


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, Candidate]]:
    """All candidates outside ``taken``, each with its kind. Names inside likely addresses aren't people."""
    yield from ((VOTED, c) for c in credential_candidates(text, taken))
    addresses = list(address_candidates(text, taken))
    yield from ((VOTED + 1, c) for c in addresses)
    streets = [(a, b, 0) for a, b, votes, _ in addresses if votes[0]]
    yield from ((VOTED + 2, c) for c in name_candidates(text, taken + streets))


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns each pattern's probability of being of the kind, and each labeler's rate of right votes for and against.
    What no labeler votes for has probability 0, so that a corpus without any of a kind yields none.
    """
    backed = (votes == 1).any(axis=1)
    right = np.full((2, votes.shape[1]), 0.8)
    share = 0.5
    for _ in range(rounds):
        yes = np.where(votes == 1, right[1], np.where(votes == 0, 1 - right[1], 1)).prod(axis=1) * share
        no = np.where(votes == 0, right[0], np.where(votes == 1, 1 - right[0], 1)).prod(axis=1) * (1 - share)
        p = np.where(backed, yes / (yes + no), 0)
        # each labeler starts with the weight of ten votes, eight of them right
        right[1] = (8 + (counts * p) @ (votes == 1)) / (10 + (counts * p) @ (votes >= 0))
        right[0] = (8 + (counts * (1 - p)) @ (votes == 0)) / (10 + (counts * (1 - p)) @ (votes >= 0))
        share = (5 + counts @ p) / (10 + counts.sum())
    return p, right


def span_classifier(traits: np.ndarray, wanted: np.ndarray, counts: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Weights of a logistic regression on traits, trained on probabilities; the last is the bias.

    Wanted and other candidates weigh the same together, however rare either are.
    """
    rows = np.column_stack([traits, np.ones(len(traits))])
    yes, no = counts * wanted, counts * (1 - wanted)
    yes, no = yes / (1 + yes.sum()), no / (1 + no.sum())
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-rows @ weights))
        weights -= 0.5 * (rows.T @ (no * p - yes * (1 - p)) + 1e-3 * weights)
    return weights


#: A kind and a combination of traits that the classifier takes for it.
Accepted = frozenset[tuple[int, tuple[int, ...]]]


def learn_kinds(docs: DataFrame) -> Accepted:
    """What the classifiers of all voted kinds accept, learned from all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                found.update((k, v, t) for k, (_, _, v, t) in candidates(text or "", pattern_spans(text or "")))
        kinds = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _, _ in found], pa.int32()), pa.array([v for _, v, _ in found], kinds), pa.array([t for _, _, t in found], kinds), pa.array(found.values(), pa.int64())], ["kind", "votes", "traits", "n"])

    # bounded by the combinations of votes and traits
    rows = docs.select("text").mapInArrow(count, "kind int, votes array<int>, traits array<int>, n long").groupBy("kind", "votes", "traits").agg(F.sum("n").alias("n")).orderBy("kind", "votes", "traits").collect()
    accepted = set()
    for kind in sorted({r["kind"] for r in rows}):
        votes, traits, n = (np.array([r[c] for r in rows if r["kind"] == kind]) for c in ("votes", "traits", "n"))
        weights = span_classifier(traits, reliabilities(votes, n)[0], n)
        accepted |= {(kind, t) for t in map(tuple, traits.tolist()) if np.dot([*t, 1], weights) > 0}
    return frozenset(accepted)


def find_spans(text: str, accepted: Accepted) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all personal data and credentials, by start and then kind."""
    base = pattern_spans(text)
    return sorted(base + [(a, b, k) for k, (a, b, _, t) in candidates(text, base) if (k, t) in accepted], key=lambda s: (s[0], s[2]))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind; in code points, end exclusive) for each row of ``docs``.

    A null text has none, and an empty table gives an empty one. Repeated rows are searched each; other
    columns are ignored.
    """
    accepted = learn_kinds(docs)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [[{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in find_spans(t or "", accepted)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, "doc_id long, spans array<struct<start:bigint,end:bigint,kind:string>>")


def redacted(text: str, accepted: Accepted) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    parts, end = [], 0
    for a, b, k in find_spans(text, accepted):
        if a >= end:
            parts += [text[end:a], f"<{KINDS[k]}>"]
        end = max(end, b)
    return "".join([*parts, text[end:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and credentials replaced in ``text``; all rows and columns stay, null texts and empty tables too."""
    accepted = learn_kinds(docs)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [None if t is None else redacted(t, accepted) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field("text").type))

    return docs.mapInArrow(replace, docs.schema)


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: numbers by kind and a digest of what the patterns found."""
    found = personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: ~s.kind.isin(*KINDS[VOTED:]))
    return found.select("doc_id", *map(number, KINDS[:VOTED]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), *map(number, KINDS[VOTED:]))
