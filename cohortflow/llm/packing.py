"""Documents packed into training sequences of one length, by multiway differencing."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.encoding import TextEncoder, by_bytes, with_end_token

PIECES = (
    "{id} {type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def balance(sizes: np.ndarray, k: int) -> np.ndarray:
    """The window, 0 to ``k`` - 1, of each item, so that the windows' totals are nearly equal.

    Karmarkar and Karp's differencing, for many ways: every item begins as a
    partition of its own, with ``k`` - 1 empty windows. The two partitions
    with the largest imbalance are merged again and again, the fullest
    windows of one with the emptiest of the other.
    """
    n = len(sizes)
    heap = []
    for i, size in enumerate(map(int, sizes)):
        totals, nodes = np.zeros(k, np.int64), np.full(k, -1)
        totals[0], nodes[0] = size, i
        heap.append((-size, i, totals, nodes))
    heapq.heapify(heap)
    joined: list[tuple[np.ndarray, np.ndarray]] = []  # windows that were put together, as nodes of a forest
    next_node = n
    for turn in range(n, 2 * n - 1):
        (_, _, totals, nodes), (_, _, others, other_nodes) = heapq.heappop(heap), heapq.heappop(heap)
        totals, other_nodes = totals + others[::-1], other_nodes[::-1]
        both = np.flatnonzero((nodes >= 0) & (other_nodes >= 0))
        merged = np.maximum(nodes, other_nodes)
        if len(both):
            joined.append((nodes[both], other_nodes[both]))
            merged[both] = np.arange(next_node, next_node + len(both))
            next_node += len(both)
        order = np.argsort(-totals, kind="stable")
        totals = totals[order] - totals[order[-1]]
        heapq.heappush(heap, (-int(totals[0]), turn, totals, merged[order]))
    window = np.full(next_node, -1)
    top = heap[0][3]
    window[top[top >= 0]] = np.flatnonzero(top >= 0)
    for left, right in reversed(joined):
        next_node -= len(left)
        window[left] = window[right] = window[next_node : next_node + len(left)]
    return window[:n]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """As ``balance``, with the fewest windows at which none exceeds ``capacity``."""
    k = int(-(-sizes.sum() // capacity))
    while True:
        window = balance(sizes, k)
        if np.bincount(window, sizes, k).max() <= capacity:
            return window
        k += 1


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id",
    text_col: str = "text", piece_tokens: int = 512, group_pieces: int = 2_000, max_words: int = 1_000_000,
) -> DataFrame:
    """Every token of ``docs``, cut into pieces and packed into sequences of at most ``capacity`` tokens.

    One row per piece: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and ``ids`` as little-endian unsigned 32-bit integers. A
    document ends with ``end_id``. Full windows of a long document are
    sequences by themselves; what remains is cut into pieces of at most
    ``piece_tokens`` and balanced, about ``group_pieces`` at a time, within
    the partition where it lies: nothing is shuffled, and sequence ids are
    unique but have gaps. A task remembers the ids of ``max_words`` words;
    fewer take less memory and more time. Null texts count as empty; documents with null or
    repeated ids are packed like any other.
    """
    source = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    schema = PIECES.format(id=f"`{id_col}`", type=docs.schema[id_col].dataType.simpleString())
    return source.mapInArrow(_packer(vocabulary, end_id, capacity, piece_tokens, group_pieces, max_words), schema)


def _packer(vocabulary: str, end_id: int, capacity: int, piece_tokens: int, group_pieces: int, max_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary, max_words)
        next_sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (document's id, start, document's tokens, ids)
        names: list[str] = []
        kind = pa.null()

        def rows(pieces: list[tuple], sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
            lengths = np.array([len(x[3]) for x in pieces])
            columns = [
                pa.array([x[0] for x in pieces], kind), pa.array([x[1] for x in pieces], pa.int64()),
                pa.array(lengths, pa.int64()), pa.array([x[2] for x in pieces], pa.int64()),
                pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
                pa.array([x[3].astype("<u4").tobytes() for x in pieces], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence
            sizes = np.array([len(x[3]) for x in waiting])
            window = fill_windows(sizes, capacity)
            order = np.argsort(window, kind="stable")
            before = np.cumsum(sizes[order]) - sizes[order]
            first = np.diff(window[order], prepend=-1) > 0
            offset = before - np.maximum.accumulate(np.where(first, before, 0))
            found = rows([waiting[i] for i in order], next_sequence + window[order], offset)
            next_sequence += int(window.max()) + 1
            waiting.clear()
            return found

        for batch in batches:
            names = [batch.schema.names[0], "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            kind, done = batch.schema.types[0], 0
            for texts in by_bytes(batch.column(1), 2 << 20):
                ids, lengths = with_end_token(*encoder.encode(texts), end_id)
                keys = batch.column(0).slice(done, len(texts)).to_pylist()
                done += len(texts)
                full = []
                for key, end, n in zip(keys, np.cumsum(lengths).tolist(), lengths.tolist(), strict=True):
                    own, cut = ids[end - n : end], n - n % capacity
                    full += [(key, i, n, own[i : i + capacity]) for i in range(0, cut, capacity)]
                    waiting += [(key, i, n, own[i : i + piece_tokens]) for i in range(cut, n, piece_tokens)]
                    if len(waiting) >= group_pieces:
                        yield flush()
                if full:
                    yield rows(full, next_sequence + np.arange(len(full)), np.zeros(len(full)))
                    next_sequence += len(full)
        if waiting:
            yield flush()

    return run
