"""Long passages that stand more than once in a corpus, found byte by byte with sorted suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.encoding import by_bytes
from cohortflow.llm.passage_index import Hashes, PassageIndex
from cohortflow.llm.shared import sized
from cohortflow.llm.suffix_sort import repeated
from cohortflow.session import stored

# Runs of windows sorted in one task, and the most with one core that may meet there.
_TASK_RUNS, _MOST_ALIKE = 20_000, 5_000
_PLACE = ["id", "copy", "at", "windows"]


def cut_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages of ``length`` bytes or more that also stand elsewhere, in the same text or another.

    Every byte goes that is covered by a string of ``length`` bytes which
    begins at another place too. That is judged on the texts as they are, so
    all places of a passage go, and exact copies of a text vanish but for
    texts shorter than ``length``. Passages don't cross texts.

    Returns the id, ``text`` (the original), ``removed`` (the spans taken
    out, as ``start`` and ``end`` in UTF-8 bytes) and ``kept`` (the other
    bytes, which may begin or end within a character). A null text is
    empty. A repeated row is a document of its own.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Rows that have id and text in common get the same spans, since each has the other's passages.
    found = find_repeats(texts, length).groupBy("id", "copy").agg(F.collect_set(F.struct("at", "windows")).alias("runs"))
    found = found.select(F.col("id").alias("in_id"), F.col("copy").alias("in_copy"), "runs")
    joined = texts.join(found, F.col("id").eqNullSafe(F.col("in_id")) & (F.xxhash64("text") == F.col("in_copy")), "left")

    @F.arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        return _cut(text, runs, length)

    return joined.select("id", "text", cut("text", "runs").alias("cut")).select(F.col("id").alias(id_col), "text", "cut.removed", "cut.kept")


def find_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows of ``length`` bytes: ``id``, ``copy`` (a hash of the text), ``at`` and ``windows``.

    ``texts`` has an ``id`` and a ``text``. A run is given whole or in parts.

    Texts are cut into runs of windows that share an anchor. A run whose core
    stands nowhere else has no repeats. Where all runs with one core are
    equal, all their windows are repeated. Only the others, mostly the ends
    of shared passages, are read again and have their suffixes sorted.
    """
    index = PassageIndex(length)
    texts = texts.select("id", F.xxhash64("text").alias("copy"), "text")
    kind = texts.schema["id"].dataType.simpleString()

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (part for batch in batches for part in _runs(batch, index))

    runs = stored(texts.mapInArrow(cut_up, f"id {kind}, copy long, at int, windows int, core long, whole long"), "text-runs")
    cores = runs.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    cores = stored(cores.where("n > 1").select("core", (F.col("low") != F.col("high")).alias("mixed")), "shared-cores")
    shared = stored(runs.join(sized(cores, 1_000_000), "core"), "shared-runs")

    mixed = shared.where("mixed").groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*_PLACE)).alias("first"))
    mixed = stored(mixed.select("core", "whole", "n", "first.*"), "distinct-runs")
    several = mixed.where("n > 1").select("core", "whole")
    found = shared.where("NOT mixed").select(*_PLACE).union(shared.where("mixed").join(several, ["core", "whole"]).select(*_PLACE))

    # A core that very many different runs share would be too much for one task; the digests of its windows are counted.
    alike = mixed.groupBy("core").agg(F.count(F.lit(1)).alias("alike"))
    read = stored(_read(texts, mixed.join(alike, "core"), length), "run-texts")
    crowded, few = read.where(F.col("alike") > _MOST_ALIKE), read.where(F.col("alike") <= _MOST_ALIKE)
    tasks = -(-read.count() // _TASK_RUNS) or 1
    dealt = few.withColumn("task", F.pmod(F.xxhash64("core"), F.lit(tasks)))
    schema = f"id {kind}, copy long, at int, windows int"
    ends = dealt.groupBy("task").applyInArrow(lambda own: _sort_runs(own, length), schema)

    digests = crowded.mapInArrow(lambda batches: _digest_windows(batches, length), f"id {kind}, copy long, at int, n long, low long, high long")
    again = digests.groupBy("low", "high").agg(F.sum("n").alias("total")).where("total > 1").select("low", "high")
    counted = digests.where("n = 1").join(again, ["low", "high"]).select("id", "copy", "at", F.lit(1).alias("windows"))
    return found.union(ends).union(counted)


def _runs(batch: pa.RecordBatch, index: PassageIndex) -> Iterator[pa.RecordBatch]:
    at = 0
    for texts in by_bytes(batch.column("text")):
        text, bounds = _bytes_of(texts)
        found = index.runs(text, bounds)
        owner = pa.array(found["owner"] + at)
        columns = [batch.column("id").take(owner), batch.column("copy").take(owner)]
        columns += [pa.array((found["at"] - bounds[found["owner"]]).astype(np.int32)), pa.array(found["windows"].astype(np.int32))]
        columns += [pa.array(found[name].view(np.int64)) for name in ("core", "whole")]
        yield pa.RecordBatch.from_arrays(columns, ["id", "copy", "at", "windows", "core", "whole"])
        at += len(texts)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and the last ends."""
    large = texts.cast(pa.large_binary())
    _, offsets, data = large.buffers()
    bounds = np.frombuffer(offsets, np.int64)[large.offset : large.offset + len(large) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _read(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``runs`` with the ``bytes`` of their windows."""
    lists = runs.groupBy(F.col("id").alias("in_id"), F.col("copy").alias("in_copy")).agg(
        F.collect_list(F.struct("core", "whole", "n", "alike", "at", "windows")).alias("runs")
    )
    there = F.col("id").eqNullSafe(F.col("in_id")) & (F.col("copy") == F.col("in_copy"))
    wanted = texts.join(lists, there).select("id", "copy", F.col("text").cast("binary").alias("data"), F.explode("runs").alias("run"))
    return wanted.select("id", "copy", "run.*", F.substring("data", F.col("run.at") + 1, F.col("run.windows") + length - 1).alias("bytes"))


def _distinct_runs(runs: pa.Table) -> pa.Table:
    """Rows that have id and text in common give their runs several times; each counts once."""
    kept = runs.append_column("row", pa.array(np.arange(len(runs)))).group_by(["core", "whole"]).aggregate([("row", "min")])
    return runs.take(kept["row_min"])


def _windows(runs: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all runs in a row, and each window's start there and its run."""
    data = runs["bytes"].combine_chunks() if isinstance(runs, pa.Table) else runs.column("bytes")
    text, bounds = _bytes_of(data)
    counts = runs["windows"].to_numpy()
    run = np.repeat(np.arange(len(counts)), counts)
    return text, bounds[run] + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts), run


def _sort_runs(runs: pa.Table, length: int) -> pa.Table:
    """The repeated windows of runs that stand in one place only, by sorting the suffixes of all."""
    runs = _distinct_runs(runs)
    text, starts, run = _windows(runs)
    found = repeated(text, starts, length) & (runs["n"].to_numpy() == 1)[run]
    # Neighbouring windows are given as one run.
    first = found & ~np.append(False, found[:-1] & (run[1:] == run[:-1]))[: len(found)]
    places = np.flatnonzero(first)
    own = runs.take(pa.array(run[places]))
    windows = np.add.reduceat(found.astype(np.int32), places) if len(places) else places
    at = own["at"].to_numpy() + starts[places] - _bytes_of(runs["bytes"].combine_chunks())[1][run[places]]
    return pa.table({"id": own["id"], "copy": own["copy"], "at": pa.array(at.astype(np.int32)), "windows": pa.array(windows.astype(np.int32))})


def _digest_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, starts, run = _windows(batch)
        own = pa.array(run)
        first = np.searchsorted(run, run)
        at = pa.array((batch["at"].to_numpy()[run] + np.arange(len(run)) - first).astype(np.int32))
        digests = [pa.array(Hashes(text, kind).of(starts, starts + length).view(np.int64)) for kind in (0, 1)]
        columns = [batch["id"].take(own), batch["copy"].take(own), at, batch["n"].take(own), *digests]
        yield pa.RecordBatch.from_arrays(columns, ["id", "copy", "at", "n", "low", "high"])


def _cut(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    removed, kept = [], []
    for text, own in zip(texts.cast(pa.binary()), runs, strict=True):
        data, spans = text.as_py(), []
        if own.is_valid:
            at, windows = (pc.struct_field(own.values, i).to_numpy() for i in (0, 1))
            order = np.argsort(at)
            at, ends = at[order], np.maximum.accumulate(at[order] + windows[order] + length - 1)
            new = np.append(True, at[1:] > ends[:-1])
            spans = list(zip(at[new].tolist(), ends[np.append(new[1:], True)].tolist(), strict=True))
            bounds = [0, *(place for span in spans for place in span), len(data)]
            data = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
        removed.append([{"start": a, "end": b} for a, b in spans])
        kept.append(data)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["removed", "kept"])
