"""Text quality as a probability, from random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.encoding import by_bytes
from cohortflow.llm.shared import learnable
from cohortflow.llm.words import Parts, split_words

BUCKETS = 1 << 15  # words share rows of the vector table by their hash
SIZE = 32
_REACH = 2  # neighbours on each side that make up a word's context


def index_vectors() -> np.ndarray:
    """The fixed random vector of each bucket: a few entries of plus or minus one."""
    rng = np.random.default_rng(17)
    return rng.choice(np.array([-1, 0, 1], np.int8), (BUCKETS, SIZE), p=[0.08, 0.84, 0.08])


def _words(texts: pa.Array) -> tuple[Parts, np.ndarray]:
    """The words of some texts, runs of punctuation counting as words, and their buckets."""
    words = split_words(pc.replace_substring_regex(pc.fill_null(texts, ""), r"([^\s\pL\pN]+)", r" \1 "))
    hashes = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False)) if len(words.distinct) else np.zeros(0, np.uint64)
    return words, (hashes % BUCKETS).astype(np.int64)[words.codes]


@dataclass
class QualityModel:
    """``vectors`` of words, the network's two layers, and what its inputs and outputs are scaled by."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.maximum((features - self.mean) / self.scale @ first + first_bias, 0) @ second + second_bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pool(texts, self.vectors)) / self.temperature, -30, 30)))


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row for each text: the mean of its word vectors, the share of words equal to the one before, and its length."""
    words, buckets = _words(texts)
    bounds = np.searchsorted(words.owner, np.arange(len(texts) + 1))
    n = np.diff(bounds)
    sums = np.zeros((len(texts), vectors.shape[1]))
    for start in range(0, len(buckets), 1 << 18):
        end = min(start + (1 << 18), len(buckets))
        inside = np.flatnonzero((bounds[:-1] < end) & (bounds[1:] > start) & (n > 0))
        cuts = np.maximum(bounds[inside], start) - start
        sums[inside] += np.add.reduceat(vectors[buckets[start:end]], cuts, axis=0)
    again = np.flatnonzero((words.codes[1:] == words.codes[:-1]) & (words.owner[1:] == words.owner[:-1]))
    repeated = np.bincount(words.owner[again], minlength=len(texts))
    return np.column_stack([sums / np.maximum(n, 1)[:, None], repeated / np.maximum(n, 1), np.log1p(n)])


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each bucket's sum of its neighbours' index vectors, over all texts of a task."""
    index, table = index_vectors(), np.zeros((BUCKETS, SIZE), np.int32)
    for batch in batches:
        for texts in by_bytes(batch.column(0), 1 << 20):
            words, buckets = _words(texts)
            for apart in range(1, _REACH + 1):
                near = words.owner[apart:] == words.owner[:-apart]
                left, right = buckets[:-apart][near], buckets[apart:][near]
                for word, other in ((left, right), (right, left)):
                    order = np.argsort(word, kind="stable")
                    found, first = np.unique(word[order], return_index=True)
                    if len(found):
                        table[found] += np.add.reduceat(index[other[order]], first, axis=0, dtype=np.int32)
    yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()])], ["sums"])


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    most_docs: int = 4_000,
) -> QualityModel:
    """Fit the word vectors and the network on at most ``most_docs`` labelled documents.

    Only rows that ``learnable`` admits are used, in the order of their id's
    checksum. A word's vector is its own random vector plus the normalized
    sum of those around it, over the sample. A fifth of the sample is kept
    from the network to set the temperature, so that scores are probabilities.
    Without labelled documents every score is 0.5.
    """
    known = labels.where(learnable(id_col) & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    chosen = known.orderBy(F.crc32(F.col("id").cast("string")), "id", "label").limit(most_docs)
    # The sample is bounded, so a few tasks hold it, and each returns one table of fixed size.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = sample.select("text", "label").repartition(6, F.xxhash64("text", "label")).persist()
    sums = np.zeros((BUCKETS, SIZE), np.int64)
    for row in sample.select("text").mapInArrow(_count_contexts, "sums binary").toLocalIterator():
        sums += np.frombuffer(row["sums"], np.int32).reshape(BUCKETS, SIZE)
    length = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    vectors = (index_vectors() / np.sqrt(SIZE * 0.16) + sums / length).astype(np.float32)

    @F.arrow_udf("array<double>")
    def pooled(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in by_bytes(texts) for row in pool(part, vectors)], pa.list_(pa.float64()))

    rows = sample.select(pooled("text").alias("x"), "label").toPandas()
    sample.unpersist()
    if rows.empty:
        width = SIZE + 2
        return QualityModel(vectors, np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    rows = rows.assign(key=rows["x"].map(tuple)).sort_values(["key", "label"])
    return _fit(vectors, np.stack(rows["x"]), rows["label"].to_numpy(float))


def _fit(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 24, turns: int = 600) -> QualityModel:
    rng = np.random.default_rng(5)
    held = rng.random(len(y)) < 0.2
    model = QualityModel(
        vectors, x.mean(axis=0), x.std(axis=0) + 1e-6,
        [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)],
    )
    inputs, wanted = ((x - model.mean) / model.scale)[~held], y[~held]
    means, squares = [np.zeros_like(w) for w in model.layers], [np.zeros_like(w) for w in model.layers]
    for turn in range(1, turns + 1 if len(wanted) else 1):
        first, first_bias, second, second_bias = model.layers
        inner = np.maximum(inputs @ first + first_bias, 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ second + second_bias, -30, 30))) - wanted) / len(wanted)
        back = np.outer(error, second) * (inner > 0)
        slopes = [inputs.T @ back + 1e-4 * first, back.sum(axis=0), inner.T @ error + 1e-4 * second, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):  # Adam
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.999 * squares[i] + 0.001 * slope**2
            model.layers[i] = model.layers[i] - 0.01 * means[i] / (1 - 0.9**turn) / (np.sqrt(squares[i] / (1 - 0.999**turn)) + 1e-8)
    if held.any():
        logits = model.logits(x[held])
        heats = np.geomspace(0.5, 8, 60)
        losses = [np.logaddexp(0, np.where(y[held] > 0, -1, 1) * logits / heat).mean() for heat in heats]
        model.temperature = float(heats[int(np.argmin(losses))])
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good; null and empty texts are scored as texts without words."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.scores(part) for part in by_bytes(texts)] or [np.zeros(0)]))

    return scored(text)
