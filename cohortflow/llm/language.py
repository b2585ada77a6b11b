"""Language identification with Bloom filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.encoding import by_bytes
from cohortflow.llm.shared import learnable

UNKNOWN = "und"
GRAM = 5  # bytes of lower-case text, spaces between words included
_STRIDE = 1 << 20


@dataclass(frozen=True)
class LanguageFilter:
    """Slot tables of one size, a power of two, with a bit for each of 64 languages.

    Bit i of table k stands for ``languages[64 * k + i]``.
    """

    languages: list[str]
    masks: list[np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its share of the evidence."""
        doc_count = len(texts)
        hits = np.zeros((len(self.languages), doc_count))
        total = np.zeros(doc_count)
        for doc, grams in _grams(texts):
            first, second = _slots(grams, len(self.masks[0]))
            total += np.bincount(doc, minlength=doc_count)
            for i in range(len(self.languages)):
                if i % 64 == 0:
                    found = self.masks[i // 64][first] & self.masks[i // 64][second]
                hits[i] += np.bincount(doc[(found >> found.dtype.type(i % 64)) & found.dtype.type(1) > 0], minlength=doc_count)
        # Of n foreign n-grams, a filter with a share p of its bits set answers yes to about n * p^2.
        bit = lambda i: self.masks[i // 64] >> self.masks[i // 64].dtype.type(i % 64) & self.masks[i // 64].dtype.type(1)
        set_share = np.array([np.mean(bit(i)) for i in range(len(self.languages))])
        false_rate = np.minimum(set_share**2, 0.999)[:, None]
        real = np.clip((hits - false_rate * total) / (1 - false_rate), 0, None)
        best = real.argmax(axis=0) if self.languages else np.zeros(doc_count, int)
        evidence = real.sum(axis=0)
        score = np.divide(real.max(axis=0, initial=0), evidence, out=np.zeros(doc_count), where=evidence > 0)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_pylist()
        names = [self.languages[i] if ok and self.languages else UNKNOWN for i, ok in zip(best, lettered, strict=True)]
        return names, np.where(lettered, score, 0.0)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The document number and the bytes of every n-gram, about a million at a time, however long a text is."""
    words = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+", " ")
    words = pc.binary_join_element_wise("  ", words, "  ", "").cast(pa.large_string())
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    text = np.frombuffer(data, np.uint8)
    for start in range(int(bounds[0]), int(bounds[-1]) - GRAM + 1, _STRIDE):
        end = min(start + _STRIDE, int(bounds[-1]) - GRAM + 1)
        grams = np.zeros(end - start, np.uint64)
        for i in range(GRAM):
            grams = (grams << np.uint64(8)) | text[start + i : end + i]
        own = np.diff(np.clip(bounds, start, end))
        inside = np.arange(start + GRAM, end + GRAM) <= np.repeat(bounds[1:], own)
        yield np.repeat(np.arange(len(texts)), own)[inside], grams[inside]


def _slots(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places in a table of ``size`` slots for each n-gram."""
    shift = np.uint64(64 - (size.bit_length() - 1))
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> shift, (grams * np.uint64(0xC2B2AE3D27D4EB4F)) >> shift


def learn_filter(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = 400, least_share: float = 0.2, slots: int = 1 << 20,
) -> LanguageFilter:
    """Learn which n-grams belong to which language, from at most ``per_language`` labelled documents of each.

    A language contains an n-gram that occurs in it twice or more, and at
    least ``least_share`` times as often as in the language that uses it
    most; so stray foreign words teach nothing. Only rows that ``learnable``
    admits count; rows with equal id and language are one document. Every
    language that such a row has is learned, and of two that fit a text
    equally well, the more common one is predicted. Executors do the counting;
    the driver receives the distinct n-grams of that sample.
    """
    labelled = docs.where(learnable(id_col) & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    common = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    languages = [row["lang"] for row in common.orderBy(F.desc("docs"), "lang").collect()]  # ties go to the more common one
    if not languages:
        return LanguageFilter([], [np.zeros(slots, np.uint8)])
    # A hash of the id thins out large languages to some four times the sample, so ranking them is little work.
    thinned = labelled.select("id", "lang").join(F.broadcast(common), "lang")
    thinned = thinned.where(F.pmod(F.xxhash64("id"), F.col("docs")) < 4 * per_language)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.crc32(F.col("id").cast("string")), "id"))
    chosen = thinned.select("id", "lang", turn.alias("turn"))
    chosen = chosen.where(F.col("turn") <= per_language).select("id", "lang").distinct()
    sample = labelled.join(F.broadcast(chosen), ["id", "lang"]).select("lang", "text")
    counts = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    own = counts.withColumn("rate", rate).withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
    own = own.where((F.col("n") >= 2) & (F.col("rate") >= least_share * F.col("top"))).select("lang", "gram").toArrow()
    parts = [min(64, len(languages) - i) for i in range(0, len(languages), 64)]
    masks = [np.zeros(slots, np.min_scalar_type((1 << count) - 1)) for count in parts]
    for i, language in enumerate(languages):
        grams = own.filter(pc.equal(own["lang"], language))["gram"].to_numpy().view(np.uint64)
        for places in _slots(grams, slots):
            masks[i // 64][places] |= masks[i // 64].dtype.type(1 << i % 64)
    return LanguageFilter(languages, masks)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch.column("lang").unique():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            for _, grams in _grams(texts):
                found, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(found)), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                )


def identify(text: Column, known: LanguageFilter) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a text column; a text that is null or has no letter is ``und``."""

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [known.predict(part) for part in by_bytes(texts)]
        names = [name for part, _ in found for name in part]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([x for _, x in found] or [np.zeros(0)]))], ["lang_pred", "score"]
        )

    return predicted(text)


def drop_unidentified(docs: DataFrame, known: LanguageFilter, text_col: str = "text") -> DataFrame:
    """``docs`` without those whose text is null or has no letter, and so no language.

    Where no language was learned, every text with a letter stays.
    """
    if not known.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    return docs.where(identify(F.col(text_col), known)["lang_pred"] != UNKNOWN)
