"""Passages of benchmark items in documents, found by SimHash and confirmed shingle by shingle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.shared import sized
from cohortflow.llm.text_sql import bits_apart, blocks, let, shingles, simhash, words
from cohortflow.session import stored

# Windows that share enough shingles with an item differ from it in about 9 of 60 fingerprint bits, and in
# more than 19 about once in two thousand times.
MAX_BITS = 19


def find_passages(
    docs: DataFrame, items: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a passage like an item: one row per document and item, with its best window.

    Returns the document's id, ``item_id``, ``start`` (the words before the
    window) and ``similarity``: of the five-word shingles of window and item,
    weighted by how often they occur, the share that both have. Words are
    compared in lower case, without punctuation.

    Windows have the item's size, or less where the text ends. A window can
    only reach ``similarity`` if most of its shingles occur in the item, so
    windows are laid where that many do, which misses none. Their SimHash fingerprints are matched with
    the item's over blocks, one of which agrees whenever the two are within
    ``MAX_BITS`` bits, and the shingles decide.

    Items and documents of fewer than five words, null ones included, have
    no shingles and match nothing. Rows with equal id and text count once;
    null ids are returned as such.
    """
    marks = items.select(F.col(item_id_col).alias("item_id"), shingles(words(F.col(item_text_col))).alias("item"))
    marks = stored(marks.where(F.size("item") > 0).distinct().withColumn("item_mark", simhash(F.col("item"))), "benchmark-items")
    index = marks.select("item_id", F.size("item").alias("size"), F.explode("item").alias("shingle"))

    # Where in which text an item's shingles occur; copies of a text share their row.
    places = docs.select(F.md5(text_col).alias("digest"), shingles(words(F.col(text_col))).alias("all"))
    places = places.select("digest", F.size("all").alias("total"), F.posexplode("all").alias("at", "shingle"))
    hits = places.join(sized(index.distinct(), 2_000_000), "shingle").groupBy("digest", "total", "item_id", "size")
    hits = hits.agg(F.sort_array(F.collect_set("at")).alias("hits"))
    both = lambda at: F.col("size") + F.least(F.col("size"), F.col("total") - at)
    least = lambda at: F.ceil(both(at) * (similarity / (1 + similarity)) - 1e-9).cast("int")
    enough = F.filter("hits", lambda at, i: F.get("hits", i + least(at) - 1) < at + F.col("size"))
    likely = stored(hits.select("digest", "item_id", "size", enough.alias("starts")).where(F.size("starts") > 0), "benchmark-hits")

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    windows = texts.join(sized(likely), F.md5("text") == F.col("digest")).select(
        "id", "digest", "item_id", "size", "starts", shingles(words(F.col("text"))).alias("text_shingles")
    )
    windows = windows.withColumn("start", F.explode("starts")).select(
        "id", "digest", "item_id", "start", F.slice("text_shingles", F.col("start") + 1, F.col("size")).alias("window")
    )
    windows = windows.withColumn("mark", simhash(F.col("window")))
    found = _within_reach(windows, marks).withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
    found = found.where(F.col("similarity") >= similarity).groupBy("id", "digest", "item_id")
    best = found.agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best"))
    return best.select(F.col("id").alias(id_col), "item_id", (-F.col("best.start")).alias("start"), "best.similarity")


def _within_reach(windows: DataFrame, marks: DataFrame) -> DataFrame:
    """Windows with their item, where the fingerprints differ in at most ``MAX_BITS`` bits.

    Both are indexed by each of ``MAX_BITS`` + 1 blocks, so such a pair meets
    in one block at least. It counts in the first.
    """
    count = MAX_BITS + 1
    own, other = blocks(F.col("mark"), count), blocks(F.col("item_mark"), count)
    numbered = lambda found: F.posexplode(F.array(*found)).alias("block", "value")
    met = windows.select("*", numbered(own)).join(sized(marks.select("*", numbered(other))), ["item_id", "block", "value"])
    first = F.coalesce(*[F.when(a == b, F.lit(i)) for i, (a, b) in enumerate(zip(own, other, strict=True))])
    return met.where((bits_apart(F.col("mark"), F.col("item_mark")) <= MAX_BITS) & (F.col("block") == first))


def weighted_similarity(a: Column, b: Column) -> Column:
    """The share that two arrays of hashes have in common, each hash weighted by how often it occurs."""
    shared = F.size(F.array_intersect(_numbered(a), _numbered(b)))
    return shared / (F.size(a) + F.size(b) - shared)


def _numbered(hashes: Column) -> Column:
    """Distinct hashes: each repeat of a hash is told from the one before."""
    return let(
        F.array_sort(hashes),
        lambda own: F.transform(own, lambda h, i: F.xxhash64(h, i - F.array_position(own, h))),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without those in which ``find_passages`` finds an item. Rows that share an id go together."""
    found = find_passages(docs, items, similarity, id_col, text_col).select(id_col).distinct()
    return docs.join(sized(stored(found, "contaminated"), 1_000_000), id_col, "left_anti").select(docs.columns)
