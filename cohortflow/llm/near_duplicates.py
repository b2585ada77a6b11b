"""Near-duplicate documents by SimHash fingerprints of their word shingles."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortflow.llm.components import components
from cohortflow.llm.shared import sized
from cohortflow.session import stored

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def simhash(text: str | None, width: int) -> int:
    """The 64-bit fingerprint of a text, as a signed integer.

    A bit is set if it is set in more than half of the 64-bit hashes of the
    text's shingles (runs of ``width`` words, A-Z in lower case, repeats
    included). A text of fewer words is one shingle; one without words has
    fingerprint zero.
    """
    words = _WORD.findall((text or "").translate(_LOWER))
    if not words:
        return 0
    runs = list(map(" ".join, zip(*(words[i:] for i in range(width)), strict=False))) or [" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(42)), np.uint64, len(runs)).view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)], axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(runs), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """``simhash`` of a text column."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), width) for t in texts), pa.int64())

    return hashed(text)


def linked_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs of distinct fingerprints (one column of longs) that differ in at most ``max_bits`` bits.

    The 64 bits are cut into so few segments that one of them differs in at
    most one bit. Each fingerprint is indexed once for every bit: by that
    bit's segment with the bit left out. Two fingerprints within reach agree
    in such a variant; their full distance is then checked.
    """
    cuts = max_bits // 2 + 1
    bounds = [64 * i // cuts for i in range(cuts + 1)]
    variants, firsts = [], []
    for low, high in zip(bounds, bounds[1:], strict=False):
        firsts.append(low)
        whole = (1 << high) - (1 << low)
        variants += [(bit, _signed(whole & ~(1 << bit))) for bit in range(low, high)]
    mark = F.col(fingerprints.columns[0])
    index = fingerprints.select(
        mark.alias("mark"),
        F.explode(F.array(*[F.struct(F.lit(b).alias("bit"), mark.bitwiseAND(F.lit(m)).alias("rest")) for b, m in variants])).alias("v"),
    ).select("mark", "v.bit", "v.rest")
    # The planner takes the index for as small as the fingerprints, and would send all of it to every machine.
    a, b = index.alias("a"), index.hint("merge").alias("b")
    apart = F.col("a.mark").bitwiseXOR(F.col("b.mark"))
    # Segments that agree fully meet in each of their variants; the first one counts.
    once = F.col("a.bit").isin(firsts) | F.expr("((a.mark ^ b.mark) & shiftleft(1L, a.bit)) != 0")
    return a.join(
        b,
        (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.mark") < F.col("b.mark")) & (F.bit_count(apart) <= max_bits) & once,
    ).select(F.col("a.mark").alias("a"), F.col("b.mark").alias("b"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(
    docs: DataFrame, width: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's id, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Documents are linked where fingerprints differ in at most ``max_bits``
    bits, and grouped over any number of links. Copies share a fingerprint,
    so only distinct ones are compared, however many documents have them.
    Texts without words (null, empty, blank) have fingerprint zero and are
    linked like others. Null ids never name a group unless it has no other;
    rows that repeat an id each get a row. Other columns are not carried.
    """
    marks = stored(docs.select(F.col(id_col), fingerprint(F.col(text_col), width).alias("fingerprint")), "fingerprints")
    first = marks.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = components(linked_fingerprints(first.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = first.join(roots, "fingerprint")
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    merged = grouped.join(lowest, "root").select("fingerprint", "component_id")
    named = first.join(merged, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return marks.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates: that with the smallest id.

    Rows that share an id are one document, kept or dropped together.
    Documents with a null id can't be named by another table and stay.
    """
    groups = near_duplicates(docs, width, max_bits, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(sized(stored(dropped, "near-duplicates"), 1_000_000), id_col, "left_anti").select(docs.columns)
