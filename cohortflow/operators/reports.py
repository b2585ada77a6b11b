"""Datasets behind the two charts, and report ordering.

The LTV-to-CAC chart summarizes each channel over its cohorts; the payback
chart plots each cohort's cumulative margin per customer against its CAC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import metrics as M
from cohortflow.schemas import COHORT_KEY


def report_order(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort ascending by the grain keys, NULLs last; for presentation only."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def ltv_cac_by_channel(ltv: DataFrame, summary: DataFrame) -> DataFrame:
    """Per channel: cohorts, mean and pooled LTV/CAC, cohorts paying back, mean payback.

    Pooled LTV/CAC weighs cohorts by size: the lifetime margin of all the
    channel's customers over all its spend, counting only cohorts whose LTV,
    customer count and spend are known. Sums and means over cohorts are
    order-free, so the figures do not change with the partitioning.
    """
    sized = ltv.join(
        summary.select(*COHORT_KEY, "new_customers", "spend"), COHORT_KEY, "left"
    )
    known = (
        F.col("ltv_per_customer").isNotNull()
        & F.col("new_customers").isNotNull()
        & F.col("spend").isNotNull()
    )
    lifetime_dollars = F.when(known, F.col("new_customers").cast("double") * F.col("ltv_per_customer"))
    pooled_spend = F.when(known, F.col("spend"))
    per_channel = sized.groupBy("channel").agg(
        F.count(F.lit(1)).alias("cohorts"),
        M.order_free_mean("ltv_to_cac").alias("mean_ltv_to_cac"),
        M.order_free_sum(lifetime_dollars).alias("_lifetime_dollars"),
        F.sum(pooled_spend).alias("_pooled_spend"),
        F.count("payback_month").alias("paid_back_cohorts"),
        F.avg("payback_month").alias("mean_payback_month"),
    )
    pooled = F.when(
        F.col("_pooled_spend") > 0,
        F.col("_lifetime_dollars") / F.col("_pooled_spend").cast("double"),
    )
    return per_channel.select(
        "channel",
        "cohorts",
        "mean_ltv_to_cac",
        pooled.alias("pooled_ltv_to_cac"),
        "paid_back_cohorts",
        "mean_payback_month",
    )


def cohort_payback_curve(cohorts: DataFrame, summary: DataFrame) -> DataFrame:
    """Cumulative margin per customer against CAC, per cohort and month since acquisition."""
    keyed = cohorts.where(F.col("cohort").isNotNull() & F.col("channel").isNotNull())
    joined = keyed.select(*COHORT_KEY, "month_index", "cum_cm_per_customer_cohort").join(
        summary.select(*COHORT_KEY, "cac"), COHORT_KEY, "left"
    )
    cum, cac = F.col("cum_cm_per_customer_cohort"), F.col("cac")
    return joined.select(
        *COHORT_KEY,
        "month_index",
        "cum_cm_per_customer_cohort",
        "cac",
        (cum - cac).alias("cm_minus_cac"),
        (cum >= cac).alias("paid_back"),
    )
