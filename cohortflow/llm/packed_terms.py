"""Terms of many texts at once: packed into machine words, sorted by radix and counted as runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Terms are made of ASCII letters, and of the bytes that UTF-8 uses for all other characters.
_IN_TERM = np.arange(256) >= 128
_IN_TERM[np.r_[65:91, 97:123]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = 8


@dataclass(frozen=True)
class _Terms:
    """Where terms lie in ``text``, the bytes of all texts in a row; ``owner`` is the place of a term's text."""

    text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array) -> _Terms:
        filled = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
        text = _LOWER[np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]]
        bounds = bounds - bounds[0]
        inside = np.concatenate([[False], _IN_TERM[text], [False]])
        # A term begins where its text does, or after a byte that is in none.
        starts_text, ends_text = np.zeros((2, len(text) + 1), bool)
        starts_text[bounds[:-1]] = ends_text[bounds[1:]] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | starts_text[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | ends_text[1:])) + 1
        return cls(text, starts, ends - starts, np.searchsorted(bounds, starts, "right") - 1)

    def take(self, chosen: np.ndarray) -> _Terms:
        return _Terms(self.text, self.starts[chosen], self.lengths[chosen], self.owner[chosen])

    def strings(self) -> pa.Array:
        ends = np.cumsum(self.lengths)
        places = np.repeat(self.starts - ends + self.lengths, self.lengths) + np.arange(ends[-1] if len(ends) else 0)
        offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64))
        return pa.LargeStringArray.from_buffers(len(ends), offsets, pa.py_buffer(self.text[places])).cast(pa.string())


def count_terms(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """The distinct terms of every group of texts: the group, the term, its occurrences and the texts that have it.

    ``groups`` numbers the group of each text. A term is a run of ASCII
    letters and non-ASCII characters; only A to Z are lower-cased. Null texts
    have none.

    Terms of up to 8 bytes are packed into one 64-bit word and those of up to
    16 into two; both are sorted by radix. Longer ones are sorted as bytes, in
    buckets of similar length.
    """
    terms = _Terms.find(texts)
    low, longest = 0, int(terms.lengths.max(initial=0))
    for width in (4, 8, 12, 16, *(1 << i for i in range(5, (longest - 1).bit_length() + 1))):
        bucket = terms.take(np.flatnonzero((terms.lengths > low) & (terms.lengths <= width)))
        low = width
        if len(bucket.starts):
            order, same = (_by_radix if width <= 2 * _WORD else _by_bytes)(bucket, groups[bucket.owner], width)
            firsts = np.flatnonzero(~same)
            ordered = bucket.take(order)
            # Equal terms keep the order of their texts, so each text is a run within theirs.
            in_new_text = ~same | (np.diff(ordered.owner, prepend=-1) != 0)
            yield (
                groups[ordered.owner[firsts]], ordered.take(firsts).strings(),
                np.diff(firsts, append=len(order)), np.add.reduceat(in_new_text.astype(np.int64), firsts),
            )


def _packed(terms: _Terms, at: int) -> np.ndarray:
    """Bytes ``at`` to ``at + 8`` of each term as one number, zero where the term has ended."""
    padded = np.concatenate([terms.text, np.zeros(2 * _WORD, np.uint8)])
    everywhere = np.ndarray(len(padded) - _WORD + 1, ">u8", padded, strides=(1,))
    unused = 8 * np.clip(_WORD + at - terms.lengths, 0, _WORD).astype(np.uint64)
    words = everywhere[terms.starts + at].astype(np.uint64)
    # Shifting by all 64 bits is undefined, so a word that is wholly unused is set apart.
    return np.where(unused == 64, np.uint64(0), words >> (unused & np.uint64(63)) << (unused & np.uint64(63)))


def _by_radix(terms: _Terms, groups: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The order by group and term, and which terms equal the one before in it."""
    words = [_packed(terms, at) for at in range(0, width, _WORD)]
    digits = [(words[at // 4] >> np.uint64(48 - 16 * (at % 4))) & np.uint64(0xFFFF) for at in range(width // 2)]
    order = _radix_order([*_digits(groups), *digits])
    return order, _repeats([groups, *words], order)


def _by_bytes(terms: _Terms, groups: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    padded = np.concatenate([terms.text, np.zeros(width, np.uint8)])
    table = np.lib.stride_tricks.sliding_window_view(padded, width)[terms.starts]
    table[np.arange(width) >= terms.lengths[:, None]] = 0
    words = table.view(f"S{width}").ravel()
    order = np.argsort(words, kind="stable")
    order = order[_radix_order([digit[order] for digit in _digits(groups)])]
    return order, _repeats([groups, words], order)


def _digits(numbers: np.ndarray) -> list[np.ndarray]:
    """The 16-bit digits of numbers, the highest that is needed first."""
    count = max(1, -(-int(numbers.max(initial=0)).bit_length() // 16))
    return [numbers >> 16 * i & 0xFFFF for i in reversed(range(count))]


def _radix_order(digits: Iterable[np.ndarray]) -> np.ndarray:
    """The stable order by all digits, the first of them being the highest."""
    order = None
    for digit in reversed(list(digits)):
        digit = digit.astype(np.uint16)
        # On 16-bit numbers, numpy's stable sort is a radix sort.
        order = np.argsort(digit, kind="stable") if order is None else order[np.argsort(digit[order], kind="stable")]
    return order


def _repeats(keys: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    same = np.ones(len(order), bool)
    for key in keys:
        ordered = key[order]
        same[1:] &= ordered[1:] == ordered[:-1]
    same[0] = False
    return same
