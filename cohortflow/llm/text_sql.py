"""Words, shingles and SimHash fingerprints as column functions that stay in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fingerprint has 60 bits. Three counters of 20 bits share a long, so 20 longs count all bits.
BITS = 60
_LANE = 20
_ONES = 1 | 1 << _LANE | 1 << 2 * _LANE
_MOST = (1 << _LANE - 1) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once, however often the body uses it, also for each element of an array."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case; none for null."""
    found = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def shingles(text_words: Column, width: int = 5) -> Column:
    """The 64-bit hashes of all runs of ``width`` words, in order."""

    def hashed(own: Column) -> Column:
        starts = F.slice(own, 1, F.greatest(F.size(own) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(own, i + k) for k in range(1, width)]))

    return let(text_words, hashed)


def simhash(hashes: Column) -> Column:
    """The fingerprint of an array of 64-bit hashes: each bit as in most of them, repeats counted; zero if empty.

    An array of more than half a million hashes gets the fingerprint of its parts' fingerprints.
    """

    def marked(own: Column) -> Column:
        last = F.floor((F.size(own) - 1) / _MOST).cast("int")
        parts = F.transform(F.sequence(F.lit(0), last), lambda i: _majority(F.slice(own, i * _MOST + 1, _MOST)))
        return F.when(F.size(own) <= _MOST, _majority(own)).otherwise(let(parts, _majority))

    return let(hashes, marked)


def _majority(hashes: Column) -> Column:
    return F.aggregate(
        hashes,
        F.array(*[F.lit(0).cast("long") for _ in range(_LANE)]),
        lambda sums, h: F.array(*[total + bits for total, bits in zip(map(sums.getItem, range(_LANE)), counted_bits(h), strict=True)]),
        lambda sums: from_counts(list(map(sums.getItem, range(_LANE))), F.size(hashes)),
    )


def counted_bits(h: Column) -> list[Column]:
    """A hash as longs whose sums over many hashes count each bit; ``from_counts`` makes a fingerprint of them."""
    return [F.shiftright(h, k).bitwiseAND(F.lit(_ONES)) for k in range(_LANE)]


def from_counts(sums: list[Column], n: Column) -> Column:
    """The fingerprint of ``n`` hashes from the sums of their ``counted_bits``; null beyond half a million."""
    # Added to a counter, this carries into its top bit if the count is more than half.
    half = (F.lit(_MOST) - F.floor(n / 2)) * F.lit(_ONES)
    bits = [F.shiftleft(F.shiftright(total + half, _LANE - 1).bitwiseAND(F.lit(_ONES)), k) for k, total in enumerate(sums)]
    return F.when(n <= _MOST, reduce(Column.bitwiseOR, bits))


def blocks(mark: Column, count: int) -> list[Column]:
    """A fingerprint cut into ``count`` blocks of nearly equal width."""
    bounds = [BITS * i // count for i in range(count + 1)]
    return [
        F.shiftright(mark, low).bitwiseAND(F.lit((1 << high - low) - 1))
        for low, high in zip(bounds, bounds[1:], strict=False)
    ]


def bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))
