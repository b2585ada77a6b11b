"""Sorting of suffixes by their first bytes: shallow by whole words, then deep by blind tries.

Every step works on all groups of still equal suffixes at once, as numpy arrays.
"""

from __future__ import annotations

import numpy as np

_WORD = 8
_SHALLOW = 3 * _WORD
# A number below the first of these has seven leading zero bytes, one below the second six, and so on.
_BYTE_STEPS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def sort_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings of ``length`` bytes at ``starts``, and which of them equal the one before in it.

    A multikey quicksort, word by word, comes first. Suffixes that are equal
    to its depth go into a blind trie: a group is compared with its first
    member, and the others branch off where they differ from it, by the
    length in common and the next byte alone. Each branch is a group again.
    """
    padded = np.concatenate([text, np.zeros(2 * _WORD, np.uint8)])
    words = np.ndarray(len(padded) - _WORD + 1, ">u8", padded, strides=(1,))
    order, equal = np.arange(len(starts)), np.zeros(len(starts), bool)
    groups = np.zeros(len(starts), np.int64)  # the first place of each place's group
    depth = 0
    while depth < min(_SHALLOW, length - length % _WORD):
        places = _in_company(groups)
        own = order[places]
        word = words[starts[own] + depth].astype(np.uint64)
        order[places], groups[places] = _regroup(places, groups[places], word, own)[:2]
        depth += _WORD

    places = _in_company(groups)
    known = np.full(len(starts), depth)  # bytes that each place's group has in common
    while len(places):
        own, lead = order[places], order[groups[places]]
        common = _common(words, starts[own], starts[lead], known[places], length)
        ended = common == length
        byte, lead_byte = padded[starts[own] + common].astype(np.int64), padded[starts[lead] + common]
        # Smaller ones leave the first member's path at the top first, greater ones at the bottom first.
        branch = np.where(byte < lead_byte, common * 256 + byte, (4 * length - common) * 256 + byte)
        branch[ended] = 2 * length * 256
        order[places], groups[places], by = _regroup(places, groups[places], branch, own)
        known[places], ended = common[by] + 1, ended[by]
        equal[places] = ended & (groups[places] != places)
        places = places[~ended]
        places = places[_in_company(groups[places])]
    return order, equal


def repeated(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts``, whether the string of ``length`` bytes there is also at another of them."""
    order, equal = sort_suffixes(text, starts, length)
    found = np.zeros(len(starts), bool)
    found[order] = equal | np.append(equal[1:], False)
    return found


def _in_company(groups: np.ndarray) -> np.ndarray:
    """Places whose group has other members; a group's places lie side by side."""
    next_same = np.append(groups[1:] == groups[:-1], False)
    return np.flatnonzero(next_same | np.append(False, next_same[:-1])[: len(groups)])


def _regroup(places: np.ndarray, groups: np.ndarray, keys: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Members sorted by key within their group, the finer groups that this makes, and the sorting itself."""
    by = np.lexsort((keys, groups))
    keys = keys[by]
    first = np.append(True, (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1]))[: len(keys)]
    return own[by], places[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))] if len(first) else places, by


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, length: int) -> np.ndarray:
    """The bytes that strings at ``a`` and ``b`` have in common, up to ``length``, given some that are known."""
    common = known.copy()
    open_ = np.flatnonzero(common < length)
    while len(open_):
        at = common[open_]
        apart = words[a[open_] + at].astype(np.uint64) ^ words[b[open_] + at].astype(np.uint64)
        common[open_] += np.where(apart == 0, _WORD, 7 - np.searchsorted(_BYTE_STEPS, apart, "right"))
        open_ = open_[(apart == 0) & (common[open_] < length)]
    return np.minimum(common, length)
