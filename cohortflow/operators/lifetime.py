"""Lifetime value, payback and the channel ranking per cohort.

The public step operators mirror the business definitions one by one. The
production path, ``ltv_cac_from_projection``, fuses them into one grouping
over the projected cohort-months, which are already partitioned by cohort, so
lifetime value, horizon, CAC and payback cost no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import metrics as M
from cohortflow.operators.cohorts import cumulative_margin
from cohortflow.schemas import COHORT_KEY, LTV_CAC_COLUMNS


def attach_cac_to_months(cohorts: DataFrame, summary: DataFrame) -> DataFrame:
    """Each projected month with its cohort's CAC (left join; NULL keys get NULL)."""
    months = cohorts.select(*COHORT_KEY, "month_index", "cm_per_customer")
    return months.join(summary.select(*COHORT_KEY, "cac"), COHORT_KEY, "left")


def paid_back_months(months_with_cac: DataFrame) -> DataFrame:
    """Months whose cumulative margin per customer covers CAC, equality included.

    Expects cohort-month rows carrying ``cum_cm_per_customer_cohort`` and
    ``cac``; rows where either is NULL never qualify.
    """
    return months_with_cac.where(F.col("cum_cm_per_customer_cohort") >= F.col("cac")).select(
        *COHORT_KEY, "month_index", "cum_cm_per_customer_cohort", "cac"
    )


def payback_month(paid_back: DataFrame) -> DataFrame:
    """The first paid-back month per cohort: zero-based, inclusive, not interpolated."""
    return paid_back.groupBy(*COHORT_KEY).agg(
        F.min("month_index").cast("int").alias("payback_month")
    )


def lifetime_value(cohorts: DataFrame) -> DataFrame:
    """Summed margin per customer and the number of projected months, per cohort.

    The sum is the running margin of the cohort's last month, so the two
    never differ; months with a NULL margin still count towards the horizon.
    """
    return cohorts.groupBy(*COHORT_KEY).agg(
        F.max_by("cum_cm_per_customer_cohort", "month_index").alias("ltv_per_customer"),
        F.count(F.lit(1)).alias("horizon_months"),
    )


def distinct_cohort_cac(summary: DataFrame) -> DataFrame:
    """Distinct (cohort, channel, cac) triples of the channel summary."""
    return summary.select(*COHORT_KEY, "cac").distinct()


def attach_cac_to_ltv(ltv: DataFrame, cac: DataFrame) -> DataFrame:
    """Inner join of lifetime value and CAC; cohorts with a NULL key drop out."""
    return ltv.join(cac, COHORT_KEY, "inner").select(
        *COHORT_KEY, "ltv_per_customer", "horizon_months", "cac"
    )


def attach_payback(ltv: DataFrame, payback: DataFrame) -> DataFrame:
    """Left join of the payback month; cohorts that never pay back keep NULL."""
    return ltv.join(payback, COHORT_KEY, "left").select(*ltv.columns, "payback_month")


def rank_window() -> Window:
    """Channels of one acquisition month, best priority first, NULL scores last."""
    return Window.partitionBy("cohort").orderBy(F.desc_nulls_last("priority_score"))


def channel_rank(df: DataFrame) -> DataFrame:
    """Rank channels within each month; ties share a rank and leave a gap."""
    return df.withColumn("channel_rank", F.rank().over(rank_window()))


def score(df: DataFrame) -> DataFrame:
    """From (cohort, channel, ltv, horizon, cac, payback) to the ranked ltv_cac row."""
    ltv, cac, payback = F.col("ltv_per_customer"), F.col("cac"), F.col("payback_month")
    scored = df.select(
        *COHORT_KEY,
        "ltv_per_customer",
        "cac",
        M.ltv_to_cac(ltv, cac).alias("ltv_to_cac"),
        "payback_month",
        "horizon_months",
        M.priority_score(ltv, cac, payback).alias("priority_score"),
    )
    return channel_rank(scored).select(*LTV_CAC_COLUMNS)


def ltv_cac_from_projection(projected: DataFrame) -> DataFrame:
    """Fused lifetime metrics over projected cohort-months that carry ``cac``.

    One grouping takes the last running margin, the month count, the cohort's CAC
    and the first month whose cumulative margin reaches it. Cohorts with a
    NULL month or channel are dropped, as an equi-join on them would.
    """
    keyed = projected.where(F.col("cohort").isNotNull() & F.col("channel").isNotNull())
    first_paid = F.when(
        F.col("cum_cm_per_customer_cohort") >= F.col("cac"), F.col("month_index")
    )
    per_cohort = keyed.groupBy(*COHORT_KEY).agg(
        F.max_by("cum_cm_per_customer_cohort", "month_index").alias("ltv_per_customer"),
        F.count(F.lit(1)).alias("horizon_months"),
        F.max("cac").alias("cac"),
        F.min(first_paid).cast("int").alias("payback_month"),
    )
    return score(per_cohort)


def ltv_cac_stepwise(cohorts: DataFrame, summary: DataFrame) -> DataFrame:
    """The same result built from the step operators, one join at a time."""
    with_cum = cumulative_margin(attach_cac_to_months(cohorts, summary))
    payback = payback_month(paid_back_months(with_cum))
    ltv = attach_cac_to_ltv(lifetime_value(cohorts), distinct_cohort_cac(summary))
    return score(attach_payback(ltv, payback))
