"""Words of whole texts as 64-bit hashes, computed for many texts at once on their UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words are runs of anything but blanks and the control characters 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of ASCII digits and letters and of all characters beyond ASCII.
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint64)
LOWER[0x41:0x5B] += 0x20

BASE = 0x9E3779B97F4A7C15
LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the whole output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n`` or more; kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


#: Values of bytes in word hashes: letters of either case count alike.
VALUES = mixed(LOWER + np.uint64(1))

#: The same, but letters of different case differ.
EXACT = mixed(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Words:
    """All words of a run of texts, in order. ``first[i]`` to ``first[i + 1]`` are the words of text i."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def text(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def part(self, n: int, last: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The words of ``n`` bytes or more, by number, and a hash of the first or last ``n`` bytes of each."""
        own = np.flatnonzero(self.ends - self.starts >= n)
        at = self.ends[own] - n if last else self.starts[own]
        return own, mixed(span_hashes(self.sums, at, at + n) + np.uint64(2 * n + last))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.counts()) - np.arange(len(self.hashes))

    def shingles(self, k: int) -> np.ndarray:
        """A hash of the k words from each word on; meaningless where fewer than k are left."""
        out = np.zeros(len(self.hashes), np.uint64)
        for j in range(min(k, len(out))):
            out[: len(out) - j] += self.hashes[j:] * np.uint64(pow(BASE, j + 1, 1 << 64))
        return mixed(out)


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans that don't depend on where the spans stand."""
    return (sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), len(sums))[starts]


def words_of(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, values: np.ndarray = VALUES) -> Words:
    """The words of each text, A to Z lower-cased unless ``values`` tells them apart. A null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data))[: len(data)], out=sums[1:])
    return Words(mixed(span_hashes(sums, starts, ends)), np.searchsorted(starts, bounds), starts, ends, sums)
