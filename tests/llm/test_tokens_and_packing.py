import os
import random
import unicodedata
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from ledgerlake.llm import packing, token_shards
from ledgerlake.llm.encoding import TextEncoder
from ledgerlake.llm.store import new_path
from tokenizers import Tokenizer

from .samples import ODD_TEXTS, documents, passage, vocabulary


def texts() -> list:
    pick, words = random.Random(3), vocabulary()
    return [*ODD_TEXTS, passage(pick, 9000, words), *[passage(pick, pick.randint(1, 300), words) for _ in range(80)], *["copy of a text"] * 5, "İstanbul, ends here<|endoftext|> <|endoftext|>."]


def encoded(name: str, end_id: int, rows: list) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id], "<u4") for t in rows]


def definition(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_letter_and_number_is_encoded_as_in_a_whole_text(name):
    tokenizer, encoder = Tokenizer.from_str(definition(name)), TextEncoder(definition(name))
    letters = [c for c in map(chr, range(0x30000)) if unicodedata.category(c)[0] in "LNM"]
    texts = [f"{c} a{c}b {c}. a{c}, {c}{c}!" for c in letters]
    for start in range(0, len(texts), 20000):
        part = texts[start : start + 20000]
        for text, ids, want in zip(part, encoder.encode(pa.array(part)), tokenizer.encode_batch(part, add_special_tokens=False), strict=True):
            assert ids.tolist() == want.ids, text


def test_shards_give_back_every_id(spark):
    rows = texts()
    path = new_path(spark, "shards")
    token_shards.write_shards(documents(spark, rows), path, definition("byte_bpe_50k.json"), 2, shard_tokens=2000)
    got = {r["doc_id"]: r for r in token_shards.read_documents(spark, path).collect()}
    start = 0
    for i, ids in enumerate(encoded("byte_bpe_50k.json", 2, rows)):
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert len(got) == len(rows)


@pytest.mark.parametrize("n", [1, 511, 512, 513, 3000])
def test_wavelet_matrix_reads_counts_and_finds(n):
    ids = np.random.default_rng(n).integers(0, 40, n).astype(np.uint16)
    matrix = token_shards.WaveletMatrix.build(ids, 6)
    assert matrix.ids().tolist() == ids.tolist()
    assert [matrix[i] for i in range(0, n, 97)] == ids[::97].tolist()
    for token in (0, 7, 39, 63):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, n // 3, n // 2) == ((places >= n // 3) & (places < n // 2)).sum()
        assert [matrix.find(token, k) for k in range(len(places) + 1)] == [*places.tolist(), -1]


def test_pieces_fill_sequences_without_gaps(spark):
    rows = texts()
    packed = packing.pack(documents(spark, rows), definition("word_bpe_49k.json"), 1, capacity=256, rows_per_group=7).collect()
    ids = encoded("word_bpe_49k.json", 1, rows)
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in packed:
        pieces[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, own in enumerate(ids):
        cut = [own[a : a + 256] for a in range(0, len(own), 256)]
        assert [(p["start"], p["length"], p["ids_crc32"]) for _, p in sorted(pieces[i].items())] == [(256 * k, len(c), zlib.crc32(c)) for k, c in enumerate(cut)]
    for slots in sequences.values():
        at = 0
        for offset, length in sorted(slots):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.02 * sum(map(len, ids)) / 256 + 1


def test_slots_match_best_fit_one_by_one():
    pick = random.Random(5)
    for _ in range(30):
        lengths = [pick.randint(1, 50) for _ in range(pick.randint(1, 400))]
        free = []
        for n in sorted(lengths, reverse=True):
            fits = [f for f in free if f >= n]
            if fits:
                free.remove(min(fits))
                free.append(min(fits) - n)
            else:
                free.append(50 - n)
        slots = packing.plan_slots({n: lengths.count(n) for n in set(lengths)}, 50)
        assert sum(s[2] - s[1] for s in slots) == len(lengths)
        assert max(s[4] + -(-(s[2] - s[1]) // s[3]) for s in slots) == len(free)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    assert packing.pack(none, definition("word_bpe_49k.json"), 1).count() == 0
    path = new_path(spark, "shards")
    token_shards.write_shards(none, path, definition("byte_bpe_50k.json"), 2)
    assert token_shards.read_documents(spark, path).count() == 0
