"""Rules that drop poor texts, with cutoffs that provably reject few good ones."""

from __future__ import annotations

import math
from functools import reduce
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.encoding import by_bytes
from cohortflow.llm.shared import sized
from cohortflow.llm.words import Parts, split_words
from cohortflow.session import stored

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capital_words", "n_exclamations",
]

# What a rule bounds, per word of the text: the higher, the worse.
RULES = ["n_symbols", "n_dup_lines", "n_repeat_words", "n_capital_words", "n_exclamations"]
# Cutoffs to choose from, from the most lenient to the strictest.
CUTOFFS = [1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.09, 0.06, 0.04]
STEPS = 4


def _measured(texts: pa.Array) -> list[np.ndarray]:
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    lines = Parts.of(pc.split_pattern(texts, "\n"))
    worded = lines.per_part(pc.match_substring_regex(lines.distinct, r"[^\x20\x09-\x0D]"))
    _, first = np.unique(lines.owner * (len(lines.distinct) + 1) + lines.codes, return_index=True)
    again = worded.astype(bool)
    again[first] = False
    return [
        words.count(),
        words.count(weights=words.per_part(pc.utf8_length(words.distinct))),
        np.asarray(pc.count_substring_regex(texts, r"[#*$%&|<>]")),
        lines.count(again),
        words.count(_in_repeated_windows(words)),
        words.count(words.per_part(pc.utf8_is_upper(words.distinct)).astype(bool)),
        np.asarray(pc.count_substring(texts, "!")),
    ]


def _in_repeated_windows(words: Parts, width: int = 3) -> np.ndarray:
    """Words in a window of ``width`` that occurs in its text more than once, the first time included."""
    n = len(words.codes) - width + 1
    covered = np.zeros(len(words.codes), bool)
    if n <= 0:
        return covered
    window = words.codes[:n]
    for i in range(1, width):
        if int(window.max()) * (len(words.distinct) + 1) >= 1 << 62:
            window = np.unique(window, return_inverse=True)[1]
        window = window * (len(words.distinct) + 1) + words.codes[i : i + n]
    within = np.flatnonzero(words.owner[:n] == words.owner[width - 1 :])
    # A stable sort keeps the order of the texts, so that equal windows of one text are neighbours.
    order = within[np.argsort(window[within], kind="stable")]
    same = (window[order][1:] == window[order][:-1]) & (words.owner[order][1:] == words.owner[order][:-1])
    for found in (order[1:][same], order[:-1][same]):
        for i in range(width):
            covered[found + i] = True
    return covered


def measure(text: Column) -> Column:
    """The ``MEASURES`` of a text column, as a struct of longs; a null text has no words.

    Words are runs between white space; ``word_chars`` counts their code
    points, ``n_dup_lines`` the lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in three-word windows found twice or more.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        parts = [_measured(part) for part in by_bytes(texts)]
        columns = [np.concatenate([p[i] for p in parts] or [[]]).astype(np.int64) for i in range(len(MEASURES))]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], MEASURES)

    return measured(text)


def base_failed() -> Column:
    """Under 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def surely_below(rejected: int, n: int, rate: float, doubt: float) -> bool:
    """Whether ``rejected`` of ``n`` shows that the true rate is below ``rate``, at error probability ``doubt``.

    The exact binomial test: with a true rate of ``rate`` or more, so few
    rejections would have at most the probability ``doubt``.
    """
    if n == 0:
        return False
    terms = (
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(rate) + (n - i) * math.log1p(-rate)
        for i in range(rejected + 1)
    )
    return sum(map(math.exp, terms)) <= doubt


def exceeds(cutoffs: list[Column]) -> Column:
    """Whether a text breaks any rule; a null cutoff is never broken."""
    broken = [F.coalesce(F.col(rule) > cutoff * F.col("n_words"), F.lit(False)) for rule, cutoff in zip(RULES, cutoffs, strict=True)]
    return reduce(Column.__or__, broken)


def choose_cutoffs(good: DataFrame, id_col: str, most_rejected: float = 0.05, doubt: float = 0.05) -> DataFrame:
    """One row of cutoffs, named after ``RULES``, for each ``stratum`` in which some are safe.

    ``good`` has the measures of texts known to be good, none of which
    ``base_failed``. One half of them, told by the id's checksum, proposes
    cutoffs: for each rule the strictest that rejects almost none. On the
    other half, which knows nothing of the proposal, sets of cutoffs are
    tested from ``STEPS`` - 1 steps more lenient than proposed up to the
    proposal, as long as the exact binomial test shows that all rules
    together reject less than ``most_rejected``. Testing in a fixed order up
    to the first failure needs no correction; for the number of strata,
    ``doubt`` is divided by it. So with probability 1 - ``doubt`` the bound
    holds in every stratum at once.
    """
    spark = good.sparkSession
    half = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 2, F.lit(0))
    over = [
        F.count_if(exceeds([F.lit(c if r == rule else None).cast("double") for r in RULES])).alias(f"{rule}_{i}")
        for rule in RULES
        for i, c in enumerate(CUTOFFS)
    ]
    proposals = []
    # One row of counts for each stratum comes to the driver, never the texts' own rows.
    for row in good.where(half == 0).groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *over).collect():
        few = row["n"] * most_rejected / (4 * len(RULES))
        strict = [max((i for i in range(len(CUTOFFS)) if row[f"{rule}_{i}"] <= few), default=None) for rule in RULES]
        proposals += [
            (row["stratum"], step, *[None if i is None else CUTOFFS[max(i - STEPS + 1 + step, 0)] for i in strict])
            for step in range(STEPS)
        ]
    names = [f"{rule}_cutoff" for rule in RULES]
    kind = good.schema["stratum"].dataType.simpleString()
    schema = f"proposed {kind}, step int, " + ", ".join(f"{name} double" for name in names)
    proposed = spark.createDataFrame(proposals, schema)
    tried = good.where(half == 1).join(sized(proposed), F.col("stratum").eqNullSafe(F.col("proposed")))
    counts = tried.groupBy("proposed", "step").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(exceeds([F.col(name) for name in names])).alias("rejected")
    )
    results = {(row["proposed"], row["step"]): (row["rejected"], row["n"]) for row in counts.collect()}
    strata, chosen = len(proposals) // STEPS, []
    for at in range(0, len(proposals), STEPS):
        safe = list(takewhile(lambda row: surely_below(*results.get(row[:2], (0, 0)), most_rejected, doubt / strata), proposals[at : at + STEPS]))
        chosen += safe[-1:]
    return spark.createDataFrame(chosen, schema).drop("step")


def judge(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
    most_rejected: float = 0.05, doubt: float = 0.05,
) -> DataFrame:
    """Each document's id, ``MEASURES``, ``base_failed`` and ``kept``.

    ``labels`` names known documents by the same id, with ``quality`` 1 for
    good ones; all of them are used. A document is kept if the base rules
    pass it and it exceeds no cutoff of its stratum. A stratum with few or no
    labelled documents has no safe cutoffs, so there the base rules decide;
    null is a stratum like others.
    """
    texts = docs.select(F.col(id_col), F.col(stratum_col).alias("stratum"), measure(F.col(text_col)).alias("m"))
    measured = stored(texts.select(id_col, "stratum", "m.*"), "quality-measures").withColumn("base_failed", base_failed())
    good = labels.where("quality = 1").select(id_col).distinct()
    cutoffs = choose_cutoffs(measured.where("NOT base_failed").join(good, id_col, "left_semi"), id_col, most_rejected, doubt)
    judged = measured.join(sized(cutoffs), F.col("stratum").eqNullSafe(F.col("proposed")), "left")
    kept = ~F.col("base_failed") & ~exceeds([F.col(f"{rule}_cutoff") for rule in RULES])
    return judged.select(id_col, *MEASURES, "base_failed", kept.alias("kept"))
