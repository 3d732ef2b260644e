"""Encoding of whole texts into token ids, by distinct words.

Texts repeat most of their words, so a batch is cut into pieces and each distinct piece is encoded once.
A text is cut before single spaces and before the ASCII punctuation that ends a word. Tokens never reach
across these cuts, so the ids equal those of encoding the text as one string. Cuts inside a run of spaces
would not be safe; texts that hold one, or the name of a special token, are encoded whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_AND_PUNCTUATION = r"^(?P<word> ?[\p{L}\p{N}]+)(?P<rest>[!-/:-@\[-`{-~]*)$"

PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: Byte-level vocabularies spell a printable byte as itself and the n-th other byte as character 256 + n.
BYTE_LETTERS = {b: chr(b) for b in PRINTABLE} | {b: chr(256 + n) for n, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s + n]`` for every (s, n), joined."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


class TextEncoder:
    """Encodes texts with a tokenizer given as the text of its JSON file.

    The ids are those that the tokenizer gives for the text as one string. Pieces are remembered up to ``memory`` of them,
    then forgotten together; this bounds the memory and changes no ids.
    """

    def __init__(self, definition: str, memory: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_letters = "ByteLevel" in str(self.tokenizer.pre_tokenizer)
        self.memory = memory
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode_pieces(self, pieces: list[str]) -> tuple[list[int], np.ndarray]:
        """The ids of all pieces, joined, and each piece's number of ids."""
        encoded = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        return encoded.ids, np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(pieces))

    def _encode_words(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """The same for pieces of letters alone: these need no splitting, so they go straight to the model."""
        if self.tokenizer.normalizer is not None:
            words = self.tokenizer.normalizer.normalize_str("\t".join(words).replace(" ", "").replace("\t", " ")).split(" ")
        spelled = "\n".join(words).encode().decode("latin-1").translate(BYTE_LETTERS).split(BYTE_LETTERS[10])
        ids, counts = [], []
        for word in spelled:
            own = [t.id for t in self.tokenizer.model.tokenize(word)]
            ids += own
            counts.append(len(own))
        return ids, np.array(counts, np.int64)

    def _normal(self, word: str) -> str:
        return word if word.isascii() or self.tokenizer.normalizer is None else self.tokenizer.normalizer.normalize_str(word)

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number under which each piece's ids are kept, after encoding those not seen before."""
        distinct = pieces.dictionary_encode()
        names = distinct.dictionary.to_pylist()
        new = [p for p in names if p not in self.known]
        # some letters turn into a letter and a mark, which the tokenizer splits
        letters = {p for p in new if self._normal(p.lstrip(" ")).isalpha()} if self.by_letters else set()
        plain, other = [p for p in new if p in letters], [p for p in new if p not in letters]
        for group, encode in ((plain, self._encode_words), (other, self._encode_pieces)):
            if group:
                ids, counts = encode(group)
                self.known.update(zip(group, range(len(self.known), len(self.known) + len(group)), strict=True))
                self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
                self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        return np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[np.asarray(distinct.indices)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text counts as empty."""
        if len(self.known) > self.memory:
            self._forget()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not len(texts):
            return
        whole = pc.match_substring(texts, "  ")
        for name in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, name))
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words = lists.flatten().dictionary_encode()
        at = np.asarray(words.indices).astype(np.int64)
        sizes = np.asarray(pc.list_value_length(lists)).astype(np.int64)
        ends = np.cumsum(sizes)
        # a text's first piece has no space before it, all others do
        opening, at_opening = np.unique(at[ends - sizes], return_inverse=True)
        at[ends - sizes] = len(words.dictionary) + at_opening
        pieces = pa.concat_arrays([pc.binary_join_element_wise(pa.scalar("", pa.large_string()), words.dictionary, pa.scalar(" ", pa.large_string())), words.dictionary.take(pa.array(opening))])
        parts = pc.extract_regex(pieces, WORD_AND_PUNCTUATION)
        apart = parts.is_valid()
        if self.tokenizer.normalizer is not None:
            # a word that ends in a mark once normalized shares a token with the punctuation after it
            names = pc.fill_null(pc.struct_field(parts, "word"), "a")
            good = np.array(pc.string_is_ascii(names))
            other = np.flatnonzero(~good)
            good[other] = [self._normal(n)[-1:].isalnum() for n in names.take(pa.array(other)).to_pylist()]
            apart = pc.and_(apart, pa.array(good))
        word = self._numbers(pc.if_else(apart, pc.struct_field(parts, "word"), pieces))
        rest = self._numbers(pc.if_else(apart, pc.struct_field(parts, "rest"), ""))
        both = np.stack([word, rest], axis=1).ravel()
        lengths = self.ends[both + 1] - self.ends[both]
        ids = ragged_take(self.ids, self.ends[both], lengths)
        lengths = lengths.reshape(-1, 2).sum(axis=1)
        starts = np.cumsum(lengths) - lengths
        for k, (start, end) in enumerate(zip((ends - sizes).tolist(), ends.tolist(), strict=True)):
            if whole[k].as_py():
                yield np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.uint32)
            else:
                own = at[start:end]
                yield ragged_take(ids, starts[own], lengths[own])
