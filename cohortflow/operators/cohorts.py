"""Acquisition cohorts: monthly channel totals, then the projection over the horizon.

A cohort is (calendar month of acquisition, channel). Only the aggregation of
the fact rows touches the full data; every later step works on cohorts (C
rows) or cohort-months (C x H rows, H the horizon in months), so the feed is
aggregated before anything is expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import metrics as M
from cohortflow.schemas import COHORT_KEY, MONEY_SUM, MONTHLY_COHORTS_COLUMNS

DRIVER_COLUMNS = [
    "gross_margin_pct",
    "variable_cost_per_order",
    "payment_processing_fee_pct",
    "refund_rate_pct",
]
SUMMARY_COLUMNS = ["cohort", "channel", "new_customers", "spend", "cac"]


def channel_month_totals(ads: DataFrame) -> DataFrame:
    """Summed new customers and spend per (cohort, channel).

    A NULL date or channel forms its own group; channels compare exactly.
    Aggregation is partial per task before the shuffle, so a hot channel or
    month costs one row per task, not one per fact.
    """
    return ads.groupBy(M.cohort_month("date").alias("cohort"), "channel").agg(
        F.sum("new_customers").alias("new_customers"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
    )


def with_cac(totals: DataFrame) -> DataFrame:
    """Add the cohort's acquisition cost to (cohort, channel, new_customers, spend)."""
    return totals.select(*SUMMARY_COLUMNS[:4], M.cac("spend", "new_customers").alias("cac"))


def monthly_channel_summary(ads: DataFrame) -> DataFrame:
    """Spend, new customers and CAC per acquisition month and channel."""
    return with_cac(channel_month_totals(ads))


def attach_finance_drivers(summary: DataFrame, finance: DataFrame) -> DataFrame:
    """Left join of the channel's finance drivers onto each summary row.

    Matching is exact (case and blanks count, NULL matches nothing). The
    DEFAULT row is not a fallback, and a channel with two driver rows
    appears twice.
    """
    drivers = finance.select("channel", *DRIVER_COLUMNS)
    joined = summary.join(drivers, summary["channel"] == drivers["channel"], "left")
    return joined.select(
        *[summary[c] for c in SUMMARY_COLUMNS], *[drivers[c] for c in DRIVER_COLUMNS]
    )


# Curve rows are dealt into this many buckets, whatever the curve's length.
_CURVE_BUCKETS = 16


def expand_over_curve(df: DataFrame, curve: DataFrame) -> DataFrame:
    """Pair every row of ``df`` with every row of a month-indexed curve, of any length.

    Each curve row falls into one bucket by a hash of its month, and each
    row of ``df`` is repeated once per bucket; an equi-join on the bucket
    then makes every pair once, without a cross product. The planner
    broadcasts the curve while it is small.
    """
    buckets = F.explode(F.sequence(F.lit(0), F.lit(_CURVE_BUCKETS - 1))).alias("_bucket")
    dealt = curve.withColumn("_bucket", F.pmod(F.xxhash64("month_index"), F.lit(_CURVE_BUCKETS)).cast("int"))
    return df.select("*", buckets).join(dealt, "_bucket").select(*df.columns, *curve.columns)


def expand_retention_horizon(df: DataFrame, retention: DataFrame) -> DataFrame:
    """One row per input row and retention-curve row, whatever its month index."""
    return expand_over_curve(df, retention.select("month_index", F.col("retention_rate_t").alias("retention_rate")))


def attach_arpu(df: DataFrame, arpu: DataFrame) -> DataFrame:
    """Inner join of ARPU on month_index; months missing from the curve drop out."""
    curve = arpu.select("month_index", F.col("arpu_t").alias("arpu"))
    return df.join(curve, "month_index", "inner").select(*df.columns, "arpu")


def curve_horizon(retention: DataFrame, arpu: DataFrame) -> DataFrame:
    """The projection horizon: months present in both curves, with both values.

    Repeated months in either curve multiply rows, as a join of the two does.
    """
    r = retention.select("month_index", F.col("retention_rate_t").alias("retention_rate"))
    a = arpu.select("month_index", F.col("arpu_t").alias("arpu"))
    return r.join(a, "month_index", "inner")


def cumulative_margin(df: DataFrame) -> DataFrame:
    """Add the running margin per acquired customer within each cohort.

    Margins are added in the order of their months, so the total doesn't
    depend on how rows reach the task. Rows of one month, which a repeated
    curve or driver row makes, are added by size and all get the month's
    final total. NULL months leave it unchanged.
    """
    one_by_one = Window.partitionBy(*COHORT_KEY).orderBy("month_index", "cm_per_customer")
    through_month = (
        Window.partitionBy(*COHORT_KEY)
        .orderBy("month_index")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.sum("cm_per_customer").over(one_by_one.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = df.select("*", running.alias("_running"), F.row_number().over(one_by_one).alias("_place"))
    total = F.max_by("_running", "_place").over(through_month)
    return counted.select(*df.columns, total.alias("cum_cm_per_customer_cohort"))


def project_activity(summary: DataFrame, retention: DataFrame, arpu: DataFrame) -> DataFrame:
    """Active customers and modelled revenue per cohort-month; needs no finance row.

    The same horizon as ``project_cohorts``, without the driver join, so
    repeated driver rows do not repeat these rows.
    """
    x = expand_over_curve(summary, curve_horizon(retention, arpu))
    active = M.active_customers("new_customers", "retention_rate")
    return x.select(
        "cohort",
        "channel",
        "month_index",
        active.alias("active_customers"),
        M.revenue(active, "arpu").alias("revenue"),
    )


def project_cohorts(
    summary: DataFrame, finance: DataFrame, retention: DataFrame, arpu: DataFrame
) -> DataFrame:
    """Every projected cohort-month with all measures, keeping ``cac``.

    The horizon is the months both curves cover, joined to the curves before
    the cohorts are expanded, so only C x H rows are ever produced.
    """
    with_drivers = attach_finance_drivers(summary, finance)
    return measure_months(expand_over_curve(with_drivers, curve_horizon(retention, arpu)))


def project_by_channel(
    summary: DataFrame, finance: DataFrame, retention: DataFrame, arpu: DataFrame
) -> DataFrame:
    """As ``project_cohorts``, with curves that have a ``channel``.

    Each channel is projected over the months that both of its own curves
    have; a channel without any has no rows, and no other curve stands in.
    """
    r = retention.select("channel", "month_index", F.col("retention_rate_t").alias("retention_rate"))
    a = arpu.select("channel", "month_index", F.col("arpu_t").alias("arpu"))
    horizon = r.join(a, ["channel", "month_index"])
    return measure_months(attach_finance_drivers(summary, finance).join(horizon, "channel"))


def with_default_drivers(summary: DataFrame, finance: DataFrame) -> DataFrame:
    """The finance drivers, with those of ``DEFAULT`` added for each channel that has none.

    A channel matches its own row exactly or not at all, so a misspelled one
    gets the default drivers too. Repeated default rows are all added.
    """
    channels = summary.select("channel").where("channel IS NOT NULL").distinct()
    missing = channels.join(finance.select("channel"), "channel", "left_anti")
    default = finance.where("channel = 'DEFAULT'").withColumnRenamed("channel", "_default")
    added = missing.withColumn("_default", F.lit("DEFAULT")).join(default, "_default")
    return finance.unionByName(added.select(*finance.columns))


def measure_months(x: DataFrame) -> DataFrame:
    """All measures of cohort rows that carry their drivers and one month's curve values."""
    n, r, a = F.col("new_customers"), F.col("retention_rate"), F.col("arpu")
    g, v = F.col("gross_margin_pct"), F.col("variable_cost_per_order")
    f, rho = F.col("payment_processing_fee_pct"), F.col("refund_rate_pct")
    # One projection of composed expressions; code generation evaluates each
    # shared subexpression (active customers, revenue, net revenue) once.
    active = M.active_customers(n, r)
    gross_revenue = M.revenue(active, a)
    net = M.net_revenue(gross_revenue, rho)
    gross = M.gross_profit(net, g)
    fees = M.payment_fees(net, f)
    variable = M.variable_costs(active, v)
    measures = x.select(
        "cohort", "channel", "month_index", "new_customers", "retention_rate", "arpu", "cac",
        active.alias("active_customers"),
        gross_revenue.alias("revenue"),
        M.refunds(gross_revenue, rho).alias("refunds"),
        net.alias("net_revenue"),
        M.cogs(net, g).alias("cogs"),
        gross.alias("gross_profit"),
        fees.alias("payment_fees"),
        variable.alias("variable_costs"),
        M.contribution_margin(gross, fees, variable).alias("contribution_margin"),
        M.cm_per_customer(n, r, a, rho, g, f, v).alias("cm_per_customer"),
    )
    return cumulative_margin(measures)


def monthly_cohorts(
    summary: DataFrame, finance: DataFrame, retention: DataFrame, arpu: DataFrame
) -> DataFrame:
    """Each cohort month by month, from active customers to cumulative margin."""
    return project_cohorts(summary, finance, retention, arpu).select(*MONTHLY_COHORTS_COLUMNS)
