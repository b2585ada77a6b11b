"""Token ids of a corpus in fixed-width bit-packed files.

A file set is a Parquet dataset of blocks. A block holds whole documents in
ascending id order: their ids, their numbers of tokens, and all their tokens
packed in the fewest bits that the vocabulary needs, lowest bits first. Each
block states how many tokens of its shard lie before it, so a reader finds a
token by its position, or a document by its id, without reading other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.encoding import TextEncoder, by_bytes, with_end_token

BLOCKS = (
    "shard int, block int, tokens_before long, n_tokens long, bits int, "
    "doc_ids array<long>, doc_tokens array<long>, packed binary"
)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each. Eight ids always fill ``bits`` bytes, so whole columns shift at once."""
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    eights.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(eights), bits), np.uint8)
    for byte, i, shift in _overlaps(bits):
        moved = eights[:, i] << np.uint64(shift) if shift >= 0 else eights[:, i] >> np.uint64(-shift)
        out[:, byte] |= moved.astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes, bits: int, n: int, start: int = 0) -> np.ndarray:
    """``n`` ids from position ``start`` on, reading only the bytes that hold them."""
    first, last = start // 8, -(-(start + n) // 8)
    found = np.frombuffer(packed, np.uint8, (last - first) * bits, first * bits).reshape(-1, bits)
    eights = np.zeros((len(found), 8), np.uint32)
    for byte, i, shift in _overlaps(bits):
        value = found[:, byte].astype(np.uint64)
        moved = value >> np.uint64(shift) if shift >= 0 else value << np.uint64(-shift)
        eights[:, i] |= (moved & np.uint64((1 << bits) - 1)).astype(np.uint32)
    return eights.reshape(-1)[start - 8 * first :][:n]


def _overlaps(bits: int) -> list[tuple[int, int, int]]:
    """(byte, id, shift) wherever one of eight ids has bits in a byte; ``shift`` moves the id's lowest bit there."""
    return [(b, i, i * bits - 8 * b) for i in range(8) for b in range(i * bits // 8, ((i + 1) * bits - 1) // 8 + 1)]


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    block_tokens: int = 500_000,
) -> None:
    """Encode all of ``docs`` and write their ids to the new folder ``path``, ascending by document id.

    Every document ends with ``end_id``. A null text counts as empty, a null
    id comes first, repeated ids keep one entry each. ``vocabulary`` is a file
    of the tokenizers library that each executor can read. Texts are never
    cut, so a block exceeds ``block_tokens`` where a single document does.
    """
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(_block_writer(vocabulary, end_id, block_tokens), BLOCKS).write.parquet(path)


def _block_writer(vocabulary: str, end_id: int, block_tokens: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        bits = max(encoder.vocabulary_size - 1, end_id, 1).bit_length()
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        waiting: list[tuple[list, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            nonlocal block, before
            ids = np.concatenate([x[1] for x in waiting])
            row = {
                "shard": shard, "block": block, "tokens_before": before, "n_tokens": len(ids), "bits": bits,
                "doc_ids": [i for x in waiting for i in x[0]], "doc_tokens": np.concatenate([x[2] for x in waiting]),
                "packed": pack(ids, bits),
            }
            waiting.clear()
            block, before = block + 1, before + len(ids)
            return pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

        for batch in batches:
            start = 0
            for texts in by_bytes(batch.column("text"), 2 << 20):
                ids, lengths = with_end_token(*encoder.encode(texts), end_id)
                waiting.append((batch.column("id").slice(start, len(texts)).to_pylist(), ids, lengths))
                start += len(texts)
                if sum(len(x[1]) for x in waiting) >= block_tokens:
                    yield flush()
        if waiting:
            yield flush()

    return write


_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()),
    ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("packed", pa.binary()),
])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set: doc_id, start (tokens of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers, as ``numpy.frombuffer(ids, "<u4")`` reads them.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard: the running total needs no more than a few numbers for each output file.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col("shard_tokens")
    starts = shards.select("shard", before.alias("shard_start"))
    docs = blocks.select("shard", "tokens_before", "bits", "doc_ids", "doc_tokens", "packed").mapInArrow(
        _read_blocks, "shard int, doc_id long, start long, n_tokens long, ids binary"
    )
    return docs.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids"
    )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            lengths = np.asarray(row["doc_tokens"].values, np.int64)
            ends = np.cumsum(lengths)
            ids = unpack(row["packed"].as_buffer(), row["bits"].as_py(), int(ends[-1])).astype("<u4")
            offsets = np.concatenate([[0], ends * 4]).astype(np.int64)
            whole = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(lengths), row["shard"].as_py(), np.int32)), row["doc_ids"].values,
                    pa.array(row["tokens_before"].as_py() + ends - lengths), pa.array(lengths), whole.cast(pa.binary()),
                ],
                ["shard", "doc_id", "start", "n_tokens", "ids"],
            )
