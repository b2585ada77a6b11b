"""How the wording of each source differs from that of the others in its language.

A source whose wording stands apart from all others is worth a look before
training: it may be machine-made, mislabelled or about one topic only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.encoding import by_bytes
from cohortflow.llm.packed_terms import count_terms
from cohortflow.session import stored

# Shares of words are whole numbers of billionths.
UNIT = 1_000_000_000
_BLOCK_ROWS = 200_000


def audit_sources(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    least_docs: int = 3, top_terms: int = 200,
) -> DataFrame:
    """Each source of a language against every other, and the terms that set it apart.

    A language's vocabulary is the terms in at least ``least_docs`` of its
    documents. A term's share p in a source, or in the language, is one plus
    the billionths of words that it makes up there, each term counted once
    more than it occurs. Between shares p and q lies the distance
    (p - q)² / q, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part ``pair``, item is another source and value the distance from its
    shares, summed over the vocabulary. In part ``term``, item is one of the
    ``top_terms`` terms that the source uses more than its language does,
    with the distance between the two. Ranks go by value, then by item.

    Null texts, languages and sources count as empty strings, an empty source
    or language being one like any other. A row is a document, also when it
    repeats another. A language without a vocabulary has pairs of value 0.
    """
    columns = [F.coalesce(name, F.lit("")) for name in (lang_col, source_col, text_col)]
    named = docs.select(*[column.alias(name) for column, name in zip(columns, ("lang", "source", "text"), strict=True)])
    counts = named.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", "term")
    counts = counts.select(
        "lang", "source", "term", "n", F.sum("docs").over(everywhere).alias("docs"), F.sum("n").over(everywhere).alias("lang_n"),
        (F.row_number().over(everywhere.orderBy("source")) == 1).alias("first"),
    )
    counts = stored(counts.where(F.col("docs") >= least_docs).drop("docs"), "vocabulary")

    languages = counts.where("first").groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = stored(groups.fillna(0), "source-totals")

    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    distance = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q"))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance.alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    pairs = _pair_distances(shares, groups, -(-counts.count() // _BLOCK_ROWS) or 1)
    return pairs.withColumn("rank", F.row_number().over(by_value)).union(terms)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Worked out in decimals, so that counts of any size fit."""
    whole = lambda x: x.cast("decimal(19,0)")
    return F.call_function("div", whole(n + 1) * F.lit(UNIT).cast("decimal(10,0)"), whole(total + terms)) + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, sources = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
        groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        at = 0
        for texts in by_bytes(batch.column("text")):
            for group, term, n, in_docs in count_terms(texts, groups[at : at + len(texts)]):
                lang, source = np.divmod(group, len(sources.dictionary))
                columns = [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), term, pa.array(n), pa.array(in_docs)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            at += len(texts)


def _pair_distances(shares: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """The summed distance of every source from every other in its language.

    The vocabulary is dealt into blocks. Each has a row for every source with
    the share of terms that the source lacks, so a task needs nothing else.
    """
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block")
    lacking = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    everyone = groups.select(
        "lang", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), lacking.alias("p"),
    )
    dealt = shares.select("lang", block, "source", "term", "p").union(everyone)
    sums = dealt.groupBy("lang", "block").applyInArrow(_add_distances, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value"
    )


def _add_distances(block: pa.Table) -> pa.Table:
    known = pc.is_valid(block["term"])
    everyone, used = block.filter(pc.invert(known)), block.filter(known)
    sources = everyone["source"].combine_chunks()
    source = pc.index_in(used["source"], sources).to_numpy()
    term = used["term"].combine_chunks().dictionary_encode()
    place, p, rest = term.indices.to_numpy(), used["p"].to_numpy(), everyone["p"].to_numpy()
    order = np.argsort(place, kind="stable")
    sums = np.zeros((len(sources), len(sources)), np.int64)
    step = max(1, (1 << 20) // len(sources))
    for first in range(0, len(term.dictionary), step):
        own = order[slice(*np.searchsorted(place[order], [first, first + step]))]
        table = np.repeat(rest[:, None], min(step, len(term.dictionary) - first), axis=1)
        table[source[own], place[own] - first] = p[own]
        for i, row in enumerate(table):
            sums[i] += ((row - table) ** 2 // table).sum(axis=1)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    lang = pa.repeat(block["lang"][0], len(a))
    return pa.table({"lang": lang, "source": sources.take(pa.array(a)), "item": sources.take(pa.array(b)), "value": sums[a, b]})
