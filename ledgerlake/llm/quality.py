"""Quality rules from a text's counts and from how far its make-up is from its language's.

Each text gives two histograms: of character classes and of its language's commonest words. The mean
histograms of all documents of a language that pass the count rules are the references. A text whose
Jensen-Shannon distance from its reference is too large is not ordinary prose. All steps are DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Characters by class; what is in none of them, letters above all, is one more class.
CLASSES = {"upper case": r"\p{Lu}", "digits": r"\p{Nd}", "sentence marks": r".,;:?'\"()\-", "other marks": r"\p{P}\p{S}&&[^.,;:?'\"()\-]"}
#: The commonest function words of some languages, by frequency.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
#: Distances from the reference beyond which a text is dropped.
MOST_CLASS_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.27
#: Words that a text needs for its word histogram to say anything.
LEAST_WORDS = 100


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value computed once, also where ``body`` uses it for every element of an array."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that stand in the text more than once.

    Each window is one number, its hash followed by its place, so equal windows are neighbours when sorted.
    """
    n = F.size(words)
    digits = F.length(F.bin(n))
    one = F.lit(1).cast("long")

    def number(w: Column, bits: Column) -> Column:
        window = lambda i: F.call_function("shiftleft", F.xxhash64(w[i], w[i + 1], w[i + 2]), bits).bitwiseOR(i.cast("long"))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), window))

    def twice(numbers: Column, bits: Column) -> Column:
        name = lambda x: F.call_function("shiftrightunsigned", x, bits)
        same = lambda x, i: ((i > 0) & (name(F.get(numbers, i - 1)) == name(x))) | F.coalesce(name(F.get(numbers, i + 1)) == name(x), F.lit(False))
        places = F.transform(F.filter(numbers, same), lambda x: x.bitwiseAND(F.call_function("shiftleft", one, bits) - 1))
        return bound(F.sort_array(places), covered)

    def covered(places: Column) -> Column:
        own = F.transform(places, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(places, i + 1) - p, F.lit(3).cast("long"))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a + x)

    found = bound(digits, lambda bits: bound(number(words, bits), lambda numbers: twice(numbers, bits)))
    return F.when(n >= 3, found).otherwise(F.lit(0).cast("long"))


def histogram_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two histograms that each sum to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def shares(counts: Column, total: Column) -> Column:
    """Counts and what they leave of the total, as parts of it."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(F.concat(counts, F.array(rest)), lambda x: x / F.greatest(total, F.lit(1)))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the counts, ``base_failed`` and both histograms of each text."""
    long = lambda c: c.cast("long")
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"), words.alias("words"), lines.alias("lines"))
    of = lambda kind: long(F.length(F.regexp_replace("text", f"[^{kind}]+", "")))
    language = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    common = F.coalesce(F.try_element_at(language, F.col("lang")), F.array().cast("array<string>"))
    every = sorted({w for v in COMMON_WORDS.values() for w in v})
    known = F.filter("words", lambda w: w.isin(every))
    counted = rows.select(
        "doc_id", "lang",
        long(F.size("words")).alias("n_words"),
        long(F.length(F.array_join("words", ""))).alias("word_chars"),
        of(SYMBOLS).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array(*map(of, CLASSES.values())).alias("classes"),
        bound(known, lambda own: F.transform(common, lambda c: long(F.size(F.filter(own, lambda w: w == c))))).alias("common"),
    )
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        shares(F.col("classes"), F.col("word_chars")).alias("class_shares"),
        shares(F.col("common"), F.col("n_words")).alias("word_shares"),
    )


def references(texts: DataFrame) -> DataFrame:
    """The mean histograms of each language's documents that pass the count rules, a row for each language."""
    good = texts.where("not base_failed")
    both = good.select("lang", F.posexplode(F.concat("class_shares", "word_shares")).alias("at", "share"))
    means = both.groupBy("lang", "at").agg(F.avg("share").alias("share"))
    whole = means.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "share"))), lambda x: x["share"]).alias("means"))
    n = len(CLASSES) + 1
    return whole.select("lang", F.slice("means", 1, n).alias("class_means"), F.slice("means", F.lit(n + 1), F.size("means") - n).alias("word_means"))


def quality(docs: DataFrame) -> DataFrame:
    """Counts, distances and the verdict ``kept`` for each row of ``docs``, repeated rows included.

    A null text has no words and fails. A null language is a language of its own. For a language without a
    list of common words only character classes count. Other columns are ignored.
    """
    texts = written(measured(docs), "quality")
    near = texts.join(references(texts), "lang", "left")
    far = near.withColumn("class_distance", histogram_distance(F.col("class_shares"), F.col("class_means"))).withColumn("word_distance", histogram_distance(F.col("word_shares"), F.col("word_means")))
    fits = (F.col("class_distance") <= MOST_CLASS_DISTANCE) & ((F.col("n_words") < LEAST_WORDS) | (F.col("word_distance") <= MOST_WORD_DISTANCE))
    kept = (~F.col("base_failed")) & F.coalesce(fits, F.lit(False))
    return far.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "class_distance", "word_distance")


def run_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
