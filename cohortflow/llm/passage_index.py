"""Places in texts that equal passages have in common, chosen by content alone.

Of the short strings in a window of text, the one with the smallest hash is
the window's anchor. Equal windows have equal anchors at the same place in
them, wherever they stand. So a window is only compared with those whose
anchor is equal, and neighbouring windows mostly share theirs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 1 << 21
_PLACE = np.uint64((1 << 24) - 1)
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)


class Hashes:
    """Hashes of any part of a text, from one pass over its bytes; ``kind`` 0 and 1 are independent."""

    def __init__(self, text: np.ndarray, kind: int = 0) -> None:
        powers = np.multiply.accumulate(np.full(len(text) + 1, _BASE))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[kind][text] * powers[:-1], dtype=np.uint64)])
        self._back = np.multiply.accumulate(np.full(len(text) + 1, np.uint64(pow(int(_BASE), -1, 1 << 64))))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        mixed = (self._sums[ends] - self._sums[starts]) * self._back[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


@dataclass(frozen=True)
class PassageIndex:
    """Cuts texts into runs of windows of ``length`` bytes that have an anchor in common."""

    length: int

    @cached_property
    def reach(self) -> int:
        """How many places of a window an anchor may begin at: a power of two, about six tenths of its length."""
        return 1 << max(1, (self.length * 16 // 25).bit_length() - 1)

    def runs(self, text: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """The runs of all texts, which lie in a row from each of ``bounds`` to the next.

        For each: ``owner`` (the text), ``at`` (of its first window, from the
        row's start), ``windows``, ``core`` (a hash of what any window equal
        to one of them has too, at the same place) and ``whole`` (a hash of
        all the windows' bytes).
        """
        parts = [self._runs(text, bounds, first) for first in range(0, max(1, len(text) - self.length + 1), _AT_ONCE)]
        return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}

    def _runs(self, text: np.ndarray, bounds: np.ndarray, first: int) -> dict[str, np.ndarray]:
        text = text[first : first + _AT_ONCE + self.length - 1]
        count, half = max(0, len(text) - self.length + 1), self.reach // 2
        size = self.length - self.reach + 1
        hashes = Hashes(text)
        lowest = hashes.of(slice(0, len(text) - size + 1), slice(size, None)) if count else np.zeros(0, np.uint64)
        # Among equal hashes the first place counts, which equal windows agree on.
        lowest = lowest & ~_PLACE | np.arange(len(lowest), dtype=np.uint64)
        for step in (1 << i for i in range(self.reach.bit_length() - 1)):
            lowest = np.minimum(lowest[:-step], lowest[step:]) if count else lowest
        anchor, places = (lowest & _PLACE).astype(np.int64), np.arange(count)
        late = anchor - places >= half

        owner = np.searchsorted(bounds, places + first, "right") - 1 if count else places
        inside = places + first + self.length <= bounds[owner + 1]
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1]) | (late[1:] != late[:-1])
        starts = np.flatnonzero(new)
        windows = np.add.reduceat(inside.astype(np.int64), starts) if len(starts) else starts
        core = anchor[starts] - half * late[starts]
        return {
            "owner": owner[starts], "at": starts + first, "windows": windows,
            "core": hashes.of(core, core + self.length - half + 1) + late[starts],
            "whole": hashes.of(starts, starts + windows + self.length - 1),
        }
