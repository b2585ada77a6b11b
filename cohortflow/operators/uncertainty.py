"""How far a channel's LTV/CAC may be off by chance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import metrics as M
from cohortflow.schemas import COHORT_KEY

# 97.5th percentile of the normal distribution.
_Z = 1.959963984540054
_EXACT = "decimal(38,0)"
# Powers of customers (first) and spend (second) whose sums describe the drawn rows up to their skewness.
_POWERS = [(i, total - i) for total in range(4) for i in range(total, -1, -1)]
_ROUNDS = 40


def ltv_cac_intervals(ads: DataFrame, ltv: DataFrame, by_channel: DataFrame) -> DataFrame:
    """Each channel's pooled LTV/CAC with the range that holds 95% of what other samples of its rows would give.

    The range is that of a bootstrap: rows are drawn anew, as many as there
    are, with replacement. No row is drawn, though. A ratio below r means that
    lifetime value less r times spend adds up to less than zero, and the
    distribution of such a sum follows from the rows' mean, spread and
    skewness. Those come from one exact aggregation of the facts, so the
    result doesn't depend on chance or on the order of the rows. The error of
    this falls with the number of rows; it is small from some dozens on.
    """
    n, cents = F.coalesce("new_customers", F.lit(0)), F.coalesce("spend", F.lit(0)) * 100
    power = lambda i, j: reduce(lambda a, b: (a * b).cast(_EXACT), [n.cast(_EXACT)] * i + [cents.cast(_EXACT)] * j, F.lit(1).cast(_EXACT))
    sums = [F.sum(power(i, j)).alias(f"n{i}s{j}") for i, j in _POWERS]
    customers = F.count("new_customers").alias("known")
    by_cohort = ads.groupBy(M.cohort_month("date").alias("cohort"), "channel").agg(*sums, customers, F.count("spend").alias("spends"))
    worth = ltv.where("ltv_per_customer IS NOT NULL").select(*COHORT_KEY, "ltv_per_customer")
    known = by_cohort.where("known > 0 AND spends > 0").join(worth, COHORT_KEY)
    value = lambda i, j: F.col(f"n{i}s{j}").cast("double") * F.pow("ltv_per_customer", F.lit(i)) / 100**j
    known = known.select("channel", F.struct("cohort", F.array(*[value(i, j) for i, j in _POWERS]).alias("sums")).alias("month"))
    # Months are added up in their order, so the last digits are always the same. A channel has one row a month.
    months = F.sort_array(F.collect_list("month"))["sums"]
    added = F.aggregate(months, F.array(*[F.lit(0.0)] * len(_POWERS)), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    totals = known.groupBy(F.col("channel").alias("_channel")).agg(added.alias("sums"))
    joined = by_channel.join(totals, F.col("channel") == F.col("_channel"), "left")
    ratio = F.col("pooled_ltv_to_cac")
    ends = [F.when(ratio.isNotNull(), _percentile(F.col("sums"), z)) for z in (-_Z, _Z)]
    return joined.select("channel", "pooled_ltv_to_cac", F.least(*ends).alias("lower"), F.greatest(*ends).alias("upper"))


def _percentile(sums: Column, z: float) -> Column:
    """The ratio below which a drawn one stays as often as a normal value stays below ``z``."""
    mean = {power: sums[i] / sums[0] for i, power in enumerate(_POWERS)}
    rows = sums[0]

    def closer(r: Column, _: Column) -> Column:
        first = mean[1, 0] - r * mean[0, 1]
        second = mean[2, 0] - 2 * r * mean[1, 1] + r * r * mean[0, 2]
        third = mean[3, 0] - 3 * r * mean[2, 1] + 3 * r * r * mean[1, 2] - r * r * r * mean[0, 3]
        variance = second - first * first
        spread = F.sqrt(F.greatest(variance, F.lit(0.0)))
        skewness = (third - 3 * first * second + 2 * first * first * first) / F.nullif(spread * spread * spread, F.lit(0.0))
        place = z + F.coalesce(skewness, F.lit(0.0)) * (z * z - 1) / (6 * F.sqrt(rows))
        return (mean[1, 0] + place * spread / F.sqrt(rows)) / mean[0, 1]

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), mean[1, 0] / mean[0, 1], closer)
