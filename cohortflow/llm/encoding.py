"""Token ids of many texts at once, encoding each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Where such punctuation follows a letter, every splitter of this kind cuts. (No special token holds these characters.)
_BEFORE_PUNCTUATION = r"([a-zà-öø-ÿ])([.,;:!?*#$%&]+)"

_LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"
_NO_LETTERS = dict.fromkeys(map(ord, _LETTERS))


def by_bytes(texts: pa.Array, most: int = 4 << 20) -> Iterator[pa.Array]:
    """``texts`` in consecutive slices of about ``most`` bytes; a longer text gets a slice of its own."""
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < len(texts):
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + most, side="right")))
        yield texts.slice(start, end - start)
        start = end


class TextEncoder:
    """Encodes texts with a vocabulary file of the ``tokenizers`` library, special tokens not added.

    Where the tokenizer drops white space and works word by word (its
    vocabulary marks word ends), a text's ids are those of its words in
    order. Then only words not met before are encoded; the others come from
    a table. At ``max_words`` entries it is cut back to its first quarter,
    which has the common words. Any other tokenizer
    encodes whole texts. Null texts count as empty.
    """

    def __init__(self, path: str, max_words: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        vocabulary = self.tokenizer.get_vocab()
        marks_ends = any(token.endswith("</w>") for token in vocabulary)
        self._by_word = marks_ends and self._plain("a b") == self._plain(" a \n b\n")
        if self._by_word:
            to_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self._as_bytes = {ord(x): to_bytes(x)[0][0] for x in _LETTERS}
        self._max_words = max_words
        self._slots = {"": 0}
        self._starts = np.zeros(1, np.int64)
        self._lengths = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget_rare(self) -> None:
        kept = max(1, self._max_words // 4)
        self._slots = dict(islice(self._slots.items(), kept))
        self._starts, self._lengths = self._starts[:kept].copy(), self._lengths[:kept].copy()
        self._ids = self._ids[: self._starts[-1] + self._lengths[-1]].copy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        texts = pc.fill_null(texts, "")
        if not self._by_word:
            found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            return self._flat([x.ids for x in found])
        texts = pc.replace_substring_regex(pc.ascii_lower(texts), _BEFORE_PUNCTUATION, r"\1 \2")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        per_text = np.asarray(pc.list_value_length(words), dtype=np.int64)
        words = pc.list_flatten(words).dictionary_encode()
        slots = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        lengths = self._lengths[slots]
        ends = np.cumsum(lengths)
        ids = self._ids[np.repeat(self._starts[slots] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)])]
        return ids, np.diff(bounds)

    @staticmethod
    def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.uint32, lengths.sum()), lengths

    def _look_up(self, words: list[str]) -> np.ndarray:
        if len(self._slots) + len(words) > self._max_words:
            self._forget_rare()
        # A word of small Latin letters passes the normalizer and the splitter whole, so the merges can run on it at once.
        new = [w for w in words if w not in self._slots]
        bare = [w.translate(_NO_LETTERS) for w in new]
        whole = [w for w, left in zip(new, bare, strict=True) if not left]
        tokenize = self.tokenizer.model.tokenize
        self._learn(whole, *self._flat([[x.id for x in tokenize(w if w.isascii() else w.translate(self._as_bytes))] for w in whole]))
        rest = [w for w, left in zip(new, bare, strict=True) if left]
        if rest:
            found = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
            self._learn(rest, *self._flat([x.ids for x in found]))
        return np.fromiter(map(self._slots.__getitem__, words), np.int64, len(words))

    def _learn(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first = len(self._starts)
        self._slots.update(zip(words, range(first, first + len(words)), strict=True))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, ids])


def with_end_token(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's."""
    return np.insert(ids, np.cumsum(lengths), np.uint32(end_id)).astype(np.uint32, copy=False), lengths + 1
