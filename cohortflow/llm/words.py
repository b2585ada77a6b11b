"""Words of many texts at once, as numbers that numpy can count."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Parts:
    """The parts of some texts in a row: ``codes`` number the ``distinct`` ones, ``owner`` is the text's place."""

    distinct: pa.Array
    codes: np.ndarray
    owner: np.ndarray
    texts: int

    @classmethod
    def of(cls, lists: pa.Array) -> Parts:
        """From a list of strings for each text; empty strings are left out."""
        flat = pc.list_flatten(lists)
        owner = np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))
        filled = np.asarray(pc.greater(pc.binary_length(flat), 0))
        coded = flat.filter(pa.array(filled)).dictionary_encode()
        return cls(coded.dictionary, coded.indices.to_numpy().astype(np.int64), owner[filled], len(lists))

    def count(self, chosen: np.ndarray | None = None, weights: np.ndarray | None = None) -> np.ndarray:
        """Per text, how many parts there are, or are chosen, or the sum of their weights."""
        owner = self.owner if chosen is None else self.owner[chosen]
        return np.bincount(owner, weights, self.texts).astype(np.int64)

    def per_part(self, distinct_values: pa.Array) -> np.ndarray:
        """A value of each distinct part, for every part."""
        return np.asarray(distinct_values)[self.codes]


def split_words(texts: pa.Array) -> Parts:
    """Words: runs of anything but the space and the control characters tab to carriage return."""
    return Parts.of(pc.ascii_split_whitespace(pc.fill_null(texts, "")))
