"""Token ids of all documents as wavelet matrices, one per shard, in Parquet.

A shard holds the ids of consecutive documents in ascending ``doc_id`` order. Its ids are kept as one bit
plane per binary digit. Each plane is ordered by the digits above it and carries running counts, so a token
can be read, counted or looked up by occurrence without unpacking the shard. A shard is one row of a
Parquet table. Spark writes the table, so it can lie in any store and survives lost executors.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import TextEncoder
from .store import new_path, slices

SHARD_SCHEMA = (
    "part int, shard int, start long, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "planes array<binary>, counts array<binary>, zeros array<bigint>"
)
#: Bits between two running counts of a plane.
BLOCK = 512


class WaveletMatrix:
    """A sequence of ids below ``2 ** levels`` as bit planes with running counts of set bits."""

    def __init__(self, n: int, planes: list[bytes], counts: list[bytes], zeros: list[int]):
        self.n, self.zeros = n, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, np.uint32) for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        planes, counts, zeros = [], [], []
        for level in range(levels - 1, -1, -1):
            bits = (ids >> ids.dtype.type(level)) & ids.dtype.type(1) != 0
            packed = np.packbits(bits)
            padded = np.zeros(-(-len(bits) // BLOCK) * BLOCK // 8, np.uint8)
            padded[: len(packed)] = packed
            ones = np.bitwise_count(padded).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
            planes.append(packed.tobytes())
            counts.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32).tobytes())
            # much faster than indexing with a mask
            low = np.compress(~bits, ids)
            zeros.append(len(low))
            ids = np.concatenate([low, np.compress(bits, ids)])
        return cls(len(ids), planes, counts, zeros)

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (7 - (at & 7)) & 1

    def _ones(self, level: int, at: int) -> int:
        """Set bits before ``at`` in a plane."""
        block = at // BLOCK
        tail = np.unpackbits(self.planes[level][block * BLOCK // 8 : -(-at // 8)], count=at - block * BLOCK)
        return int(self.counts[level][block]) + int(tail.sum())

    def _down(self, level: int, at: int, bit: int) -> int:
        ones = self._ones(level, at)
        return self.zeros[level] + ones if bit else at - ones

    def _find_bit(self, level: int, nth: int, bit: int) -> int:
        """The place of the nth bit (from 0) of a kind in a plane."""
        counts = self.counts[level].astype(np.int64)
        if not bit:
            counts = np.arange(len(counts)) * BLOCK - counts
        block = int(np.searchsorted(counts, nth, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - int(counts[block])])

    def __getitem__(self, at: int) -> int:
        """The id at a place."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for level in range(len(self.planes)):
            bit = self._bit(level, at)
            value, at = value << 1 | bit, self._down(level, at, bit)
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            start, end = self._down(level, start, bit), self._down(level, end, bit)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id stands between two places."""
        low, high = self._range(token, start, self.n if end is None else end)
        return high - low

    def find(self, token: int, nth: int = 0) -> int:
        """The place of an id's nth occurrence (from 0), or -1."""
        low, high = self._range(token, 0, self.n)
        if nth >= high - low:
            return -1
        at = low + nth
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._find_bit(level, at - self.zeros[level] if bit else at, bit)
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.n, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            bits = np.unpackbits(self.planes[level], count=self.n).view(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~bits)] = values[: self.zeros[level]]
            above[np.flatnonzero(bits)] = values[self.zeros[level] :] | kind(1 << (len(self.planes) - 1 - level))
            values = above
        return values.astype(np.uint32)


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_tokens: int = 1 << 20) -> None:
    """Writes the ids of every document's whole text, each followed by ``end_id``, to ``path``.

    ``tokenizer`` is the text of a tokenizer's JSON file. A null text counts as empty. Rows that share a
    ``doc_id`` are all kept, next to each other. A shard ends with the document that reaches
    ``shard_tokens``. Other columns are ignored; an empty table gives no shards.
    """
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary())), ("zeros", pa.list_(pa.int64()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        levels = max(encoder.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        kind = np.uint16 if levels <= 16 else np.uint32
        part, shard, start, doc_ids, parts, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def row() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(parts), levels)
            values = (part, shard, start, matrix.n, doc_ids, [len(p) for p in parts], [p.tobytes() for p in matrix.planes], [c.tobytes() for c in matrix.counts], matrix.zeros)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)

        for batch in slices(batches, max_bytes=8 << 20):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                doc_ids.append(doc_id)
                parts.append(np.append(ids, end_id).astype(kind))
                size += len(ids) + 1
                if size >= shard_tokens:
                    yield row()
                    shard, start, doc_ids, parts, size = shard + 1, start + size, [], [], 0
        if parts:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(build, SHARD_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the shards at ``path``: its id, the number of ids before it, its number of ids and their CRC-32."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # one row for each part of the table
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["planes"], row["counts"], row["zeros"]).ids()
                n = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(n)
                crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip((ends - n).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["start"] + ends - n), pa.array(n), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.join(before, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_shards(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents' token shards and returns what the files hold of each document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_path(spark, "token-shards")
    write_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer, end_id=2)
    return read_documents(spark, path)
