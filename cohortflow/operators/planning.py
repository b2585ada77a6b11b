"""What the cohort economics mean for cash and for the budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import metrics as M
from cohortflow.operators.cohorts import DRIVER_COLUMNS, expand_over_curve, project_by_channel
from cohortflow.operators.lifetime import ltv_cac_from_projection
from cohortflow.operators.reports import ltv_cac_by_channel
from cohortflow.schemas import COHORT_KEY, MONEY_SUM

SEARCH, META, YOUTUBE = "Google Ads - Search", "Meta Ads", "Google Ads - YouTube"


def monthly_cash_flow(cohorts: DataFrame, summary: DataFrame, finance: DataFrame) -> DataFrame:
    """Each calendar month's ad spend against the margin that all cohorts earn in it, per channel.

    ``balance`` is the channel's running total. Months go on after the last
    delivery for as long as cohorts earn. A channel without finance drivers
    has spend only.
    """
    month = F.add_months("cohort", F.col("month_index")).alias("month")
    earned = cohorts.groupBy(month, "channel").agg(M.order_free_sum("contribution_margin").alias("margin"))
    spent = summary.select(F.col("cohort").alias("month"), "channel", "spend")
    both = earned.unionByName(spent, allowMissingColumns=True).groupBy("month", "channel").agg(
        F.coalesce(F.sum("margin"), F.lit(0.0)).alias("margin"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"),
    )
    priced = finance.select(F.col("channel").alias("_priced")).distinct()
    flows = both.join(priced, F.col("channel") == F.col("_priced"), "left").select(
        "month", "channel", F.when(F.col("_priced").isNotNull(), F.col("margin")).alias("contribution_margin"), "spend"
    )
    flows = flows.withColumn("net_cash", F.col("contribution_margin") - F.col("spend").cast("double"))
    return flows.withColumn("balance", F.sum("net_cash").over(Window.partitionBy("channel").orderBy("month")))


def budget_shift(ltv: DataFrame, summary: DataFrame, percents: tuple[int, ...] = (10, 15)) -> DataFrame:
    """What moving a share of the search budget to Meta and YouTube changes, per cohort.

    The two receivers share the amount in proportion to their own spend.
    Acquisition cost and lifetime value are taken to stay as they are. Only
    cohorts count in which all three channels have a return.
    """
    known = ltv.where(F.col("channel").isin(SEARCH, META, YOUTUBE) & F.col("ltv_to_cac").isNotNull())
    rows = known.select(*COHORT_KEY, "cac", "ltv_to_cac").join(summary.select(*COHORT_KEY, "spend"), COHORT_KEY)
    spend, searched = F.col("spend").cast("double"), F.col("channel") == SEARCH
    cohort = Window.partitionBy("cohort")
    rows = rows.select(
        "*",
        F.count(F.lit(1)).over(cohort).alias("_channels"),
        F.sum(F.when(searched, F.col("spend"))).over(cohort).cast("double").alias("_search"),
        F.sum(F.when(~searched, F.col("spend"))).over(cohort).cast("double").alias("_receivers"),
    ).where("_channels = 3")
    rows = rows.select("*", F.explode(F.array(*map(F.lit, percents))).alias("shift_pct"))
    moved = F.col("_search") * F.col("shift_pct") / 100
    change = F.when(searched, -moved).otherwise(moved * spend / F.col("_receivers"))
    return rows.select(
        "shift_pct", *COHORT_KEY, "spend", (spend + change).alias("new_spend"),
        (change / F.col("cac")).alias("customers_change"),
        (change * (F.col("ltv_to_cac") - 1)).alias("net_value_change"),
    )


def campaign_break_even(campaigns: DataFrame, cohorts: DataFrame, finance: DataFrame) -> DataFrame:
    """How much cash each campaign ties up at worst, and from when on its customers have paid for it.

    ``campaigns`` are campaign-month totals. Spend falls on its month, and
    the margin of a month's customers on the months after it. The balance of
    both runs until neither falls any more. ``break_even_month`` is the first
    month from which it stays at zero or above; NULL if it ends below.
    Channels without finance drivers have no margin and no row.
    """
    priced = finance.select("channel").distinct()
    own = campaigns.join(priced, "channel", "left_semi").select("month", "channel", "campaign_id", "spend", "new_customers")
    monthly = cohorts.select(F.col("cohort").alias("month"), "channel", "month_index", "cm_per_customer")
    earned = own.where("new_customers > 0").join(monthly, ["month", "channel"]).select(
        F.add_months("month", F.col("month_index")).alias("month"), "channel", "campaign_id",
        (F.col("new_customers") * F.coalesce("cm_per_customer", F.lit(0.0))).alias("margin"),
    )
    flows = own.drop("new_customers").unionByName(earned, allowMissingColumns=True).groupBy("channel", "campaign_id", "month").agg(
        F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"), F.coalesce(F.sum("margin"), F.lit(0.0)).alias("margin")
    )
    so_far = Window.partitionBy("channel", "campaign_id").orderBy("month")
    balance = F.sum("margin").over(so_far) - F.sum("spend").over(so_far).cast("double")
    # Between two months with a flow the balance stands still, so the months with one are all that matter.
    flows = flows.withColumn("balance", balance).withColumn("before", F.lag("balance").over(so_far))
    recovers = (F.col("balance") >= 0) & F.coalesce(F.col("before") < 0, F.lit(True))
    return flows.groupBy("channel", "campaign_id").agg(
        F.sum("spend").cast(MONEY_SUM).alias("spend"), F.sum("margin").alias("lifetime_margin"),
        F.greatest(-F.min("balance"), F.lit(0.0)).alias("peak_cash_need"),
        F.when(F.max_by("balance", "month") >= 0, F.max(F.when(recovers, F.col("month")))).alias("break_even_month"),
    )


def assumption_sensitivity(
    summary: DataFrame, finance: DataFrame, retention: DataFrame, arpu: DataFrame, changes: tuple[int, ...] = (-10, 10)
) -> DataFrame:
    """Each channel's LTV/CAC and payback when one assumption is some percent lower or higher.

    Every change makes channels of its own, whose names begin with its
    number, with their drivers and curves. So one projection serves them all.
    A retention rate that a change lifts above 1 counts as 1.
    """
    names = ["retention_rate_t", "arpu_t", *DRIVER_COLUMNS]
    cases = [(None, None), *[(name, percent) for name in names for percent in changes]]
    numbers = F.explode(F.sequence(F.lit(0), F.lit(len(cases) - 1))).alias("_case")
    renamed = F.concat(F.col("_case").cast("string"), F.lit(":"), F.col("channel")).alias("channel")

    def changed(column: str) -> Column:
        value = F.col(column)
        for number, (name, percent) in enumerate(cases):
            if name == column:
                new = F.col(column) * (1 + percent / 100)
                new = F.when(new > 1, 1.0).otherwise(new) if name == "retention_rate_t" else new
                value = F.when(F.col("_case") == number, new).otherwise(value)
        return value.alias(column)

    def per_case(df: DataFrame, keys: list[str]) -> DataFrame:
        others = [c for c in df.columns if c not in ("channel", *keys)]
        return df.select("*", numbers).select(renamed, *keys, *[changed(c) for c in others])

    channels = summary.where("channel IS NOT NULL").select("channel").distinct()
    curve = lambda df: per_case(expand_over_curve(channels, df), ["month_index"])
    cohorts = summary.where("channel IS NOT NULL").select("*", numbers).select("cohort", renamed, "new_customers", "spend", "cac")
    projected = project_by_channel(cohorts, per_case(finance, []), curve(retention), curve(arpu))
    found = ltv_cac_by_channel(ltv_cac_from_projection(projected), cohorts)
    number, channel = F.substring_index("channel", ":", 1).cast("int"), F.expr("substr(channel, instr(channel, ':') + 1)")
    found = found.select(number.alias("_case"), channel.alias("channel"), "pooled_ltv_to_cac", "paid_back_cohorts", "mean_payback_month")
    base = F.max(F.when(F.col("_case") == 0, F.col("pooled_ltv_to_cac"))).over(Window.partitionBy("channel"))
    labels = [F.element_at(F.array(*[F.lit(case[i]) for case in cases]), F.col("_case") + 1) for i in (0, 1)]
    return found.withColumn("base_ltv_to_cac", base).where("_case > 0").select(
        labels[0].alias("assumption"), labels[1].cast("int").alias("change_pct"), "channel", "base_ltv_to_cac", "pooled_ltv_to_cac",
        "paid_back_cohorts", "mean_payback_month",
    )
