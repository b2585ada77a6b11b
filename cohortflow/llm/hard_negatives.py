"""Hard negatives for training embeddings: rows of another label that score nearly as high as a true match.

Scores are exact integers. They are looked up rather than multiplied: for
every eight dimensions of an anchor, a table holds the sums of all subsets of
its components, and one bit of each of a candidate's eight components makes
the byte that finds its sum there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.session import stored

_DIMS = 8
# Larger components could carry a score beyond 64 bits.
_MOST = 1 << 24
_ANCHORS, _CANDIDATES = 1024, 8192
_AT_ONCE = 256


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """For each anchor and positive, the best scored rows of other labels that come close to the positive.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of two such vectors. The first row has the highest score,
    or among equals the smallest id. An anchor's positives are its first
    ``positives`` other rows of the same label, and the negatives of a
    positive the first ``negatives`` rows of other labels that score at most
    as high as it does, and at least ``least_percent`` percent of that.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a component that is null,
    infinite or NaN, take no part. Shorter vectors count as filled up with
    zeros. Rows with the anchor's own id are no positives; other repeated ids
    are rows of their own. Components of more than ``2**24 / scale`` fail.

    Anchors and candidates are dealt into blocks, and every pair of blocks
    meets in a task of bounded size.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    too_large = F.exists(vector_col, lambda x: F.abs(x.cast("double") * scale) >= _MOST)
    fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(fine, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.when(too_large, F.raise_error(F.lit(f"{vector_col}: a component is too large"))).otherwise(whole).cast("array<int>").alias("vector"),
        is_anchor.alias("anchor"),
    )
    rows = stored(rows, "whole-vectors")
    anchors = rows.where("anchor").drop("anchor")
    sizes = [max(1, -(-df.count() // most)) for df, most in ((anchors, _ANCHORS), (rows, _CANDIDATES))]

    found = _score(anchors.withColumn("wanted", F.array().cast("array<long>")), rows, sizes, True, positives, 0)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    found = stored(found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Positives with one score have the same negatives, so those are looked for once.
    wanted = found.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("positive_score"), asc=False).alias("wanted"))
    others = _score(anchors.join(wanted, "id"), rows, sizes, False, negatives, least_percent)
    best = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "id")
    others = others.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    others = others.withColumnsRenamed({"wanted": "positive_score", "id": "negative_id", "score": "negative_score"})
    return found.join(others, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _score(
    anchors: DataFrame, rows: DataFrame, sizes: list[int], same_label: bool, most: int, least_percent: int
) -> DataFrame:
    """The best rows for each anchor in every block of candidates."""
    across, down = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in sizes)
    dealt = [F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in sizes]
    left = anchors.select("id", "label", "vector", "wanted", dealt[0].alias("i"), down.alias("j"))
    # Columns that both sides have from one source would be told apart wrongly, so one side gets them anew.
    right = rows.select(*[F.col(name).alias(name) for name in ("id", "label", "vector")], across.alias("i"), dealt[1].alias("j"))

    def best(anchor_block: pa.Table, candidates: pa.Table) -> pa.Table:
        return _best_rows(anchor_block, candidates, same_label, most, least_percent)

    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(best, "anchor_id long, wanted long, id long, score long")


def _best_rows(anchors: pa.Table, candidates: pa.Table, same_label: bool, most: int, least_percent: int) -> pa.Table:
    names = ["anchor_id", "wanted", "id", "score"]
    if not len(anchors) or not len(candidates):
        return pa.table({name: pa.array([], pa.int64()) for name in names})
    candidates = candidates.sort_by("id")
    width = max(1, *(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (anchors, candidates)))
    asked, rows = _matrix(anchors["vector"], width), _matrix(candidates["vector"], width)
    ids, labels, anchor_labels = candidates["id"].to_numpy(), candidates["label"].to_numpy(), anchors["label"].to_numpy()
    anchor_ids, wanted = anchors["id"].to_pylist(), anchors["wanted"].to_pylist()
    found = []
    for label in np.unique(anchor_labels):
        own = np.flatnonzero(anchor_labels == label)
        others = np.flatnonzero((labels == label) == same_label)
        for i, score in zip(own, look_up_scores(asked[own], rows[others]).T, strict=True):
            if same_label:
                found += _first(anchor_ids[i], None, np.flatnonzero(ids[others] != anchor_ids[i]), ids[others], score, most)
                continue
            for limit in wanted[i]:
                near = np.flatnonzero((score <= limit) & (100 * score >= least_percent * limit))
                found += _first(anchor_ids[i], limit, near, ids[others], score, most)
    columns = zip(*found, strict=True) if found else [[]] * 4
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})


def _first(anchor: int, wanted: int | None, fits: np.ndarray, ids: np.ndarray, score: np.ndarray, most: int) -> list[tuple]:
    """The highest scored of the rows that fit, which come in the order of their ids."""
    if len(fits) > most:
        least = np.partition(score[fits], -most)[-most]
        fits = fits[score[fits] >= least]
    fits = fits[np.argsort(-score[fits], kind="stable")][:most]
    return [(anchor, wanted, int(ids[i]), int(score[i])) for i in fits]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a table, filled up with zeros to a multiple of eight."""
    lists = vectors.combine_chunks()
    lengths = np.asarray(lists.value_lengths(), np.int64)
    table = np.zeros((len(lists), -(-width // _DIMS) * _DIMS), np.int64)
    table[np.arange(table.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return table


def look_up_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner product of every candidate (a row of the result) with every anchor, in whole numbers.

    A number is the sum of its binary digits' values, the highest counting
    negative. So a candidate's score is the sum over its bit planes, each of
    which adds up those anchor components where the candidate has a one.
    """
    groups = anchors.shape[1] // _DIMS
    planes = int(np.abs(candidates).max(initial=0)).bit_length() + 1
    largest = anchors.shape[1] * int(np.abs(anchors).max(initial=0)) << planes
    kind = np.int32 if largest < 1 << 31 else np.int64
    subsets = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    tables = np.einsum("sd,agd->gsa", subsets, anchors.reshape(len(anchors), groups, _DIMS)).astype(kind, order="C")
    total = np.zeros((len(candidates), len(anchors)), kind)
    for first in range(0, len(candidates), _AT_ONCE):
        part, sums = candidates[first : first + _AT_ONCE], total[first : first + _AT_ONCE]
        found = np.empty_like(sums)
        for plane in reversed(range(planes)):
            packed = np.packbits((part >> plane & 1).astype(np.uint8), axis=1)
            sums *= 2
            for table, byte in zip(tables, packed.T, strict=True):
                # An index of one byte is always within the table; any mode but "raise" spares a copy.
                sums += np.take(table, byte, axis=0, out=found, mode="clip")
            if plane == planes - 1:
                np.negative(sums, out=sums)
    return total.astype(np.int64)
