"""Campaign-month profit and loss.

The campaign-month rollup is the one aggregation of the full fact data. The
channel summary rolls up exactly from it (sums of decimals), the cohort
economics are computed on that small summary, and the resulting per-cohort
row is joined back onto the campaign months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import metrics as M
from cohortflow.operators.cohorts import with_cac
from cohortflow.schemas import CAMPAIGN_KEY, CAMPAIGN_PNL_COLUMNS, MONEY_SUM

COHORT_ECONOMICS = ["ltv_per_customer", "cac_cohort", "ltv_to_cac", "payback_month", "priority_score"]


def campaign_month_totals(ads: DataFrame) -> DataFrame:
    """Spend, new customers, conversions and attributed revenue per campaign month.

    A campaign serving several channels gives one row per channel. NULL keys
    form their own groups. Partial aggregation before the shuffle collapses
    the always-on campaigns to one row per task and month.
    """
    return ads.groupBy(M.cohort_month("date").alias("month"), "channel", "campaign_id").agg(
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.sum("new_customers").alias("new_customers"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").cast(MONEY_SUM).alias("attributed_revenue"),
    )


def summary_from_campaigns(campaigns: DataFrame) -> DataFrame:
    """The channel summary rolled up from campaign-month totals (exact decimal sums)."""
    totals = campaigns.groupBy(F.col("month").alias("cohort"), "channel").agg(
        F.sum("new_customers").alias("new_customers"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
    )
    return with_cac(totals)


def attach_cohort_economics(campaigns: DataFrame, ltv: DataFrame) -> DataFrame:
    """Each campaign month with its acquisition cohort's lifetime metrics.

    Left join on (month = cohort, channel); NULL months or channels match
    nothing. The per-cohort side is small (months x channels). The planner
    broadcasts it where it knows that, as it does for a stored table; the
    campaign rows then aren't shuffled.
    """
    economics = ltv.select(
        F.col("cohort").alias("month"),
        "channel",
        "ltv_per_customer",
        F.col("cac").alias("cac_cohort"),
        "ltv_to_cac",
        "payback_month",
        "priority_score",
    )
    return campaigns.join(economics, ["month", "channel"], "left").select(
        *CAMPAIGN_KEY,
        "spend",
        "new_customers",
        "conversions",
        "attributed_revenue",
        *COHORT_ECONOMICS,
    )


def campaign_pnl(with_economics: DataFrame) -> DataFrame:
    """The profit-and-loss columns from campaign totals joined to cohort economics."""
    n, spend, ltv = F.col("new_customers"), F.col("spend"), F.col("ltv_per_customer")
    return with_economics.select(
        *CAMPAIGN_KEY,
        "spend",
        "attributed_revenue",
        M.roas("attributed_revenue", spend).alias("roas"),
        "new_customers",
        M.cac_campaign(spend, n).alias("cac_campaign"),
        "ltv_per_customer",
        M.ltv_dollars(n, ltv).alias("ltv_dollars"),
        M.net_value_created(n, ltv, spend).alias("net_value_created"),
        "cac_cohort",
        "ltv_to_cac",
        "payback_month",
        "priority_score",
    ).select(*CAMPAIGN_PNL_COLUMNS)


def channel_campaign_monthly_pnl(campaigns: DataFrame, ltv: DataFrame) -> DataFrame:
    """Campaign-month P&L with the cohort's economics alongside."""
    return campaign_pnl(attach_cohort_economics(campaigns, ltv))
