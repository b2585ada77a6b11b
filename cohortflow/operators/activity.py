"""What single campaigns do from day to day and from month to month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import metrics as M
from cohortflow.schemas import MONEY_SUM


def campaign_flights(google: DataFrame, meta: DataFrame) -> DataFrame:
    """Each campaign's unbroken runs of days with impressions, and what they spent and won.

    Facts are added up by day first, so a window holds at most one row per
    calendar day. Rows without impressions count towards a day's sums, but
    don't make it a day of delivery.
    """
    def flights(name: str, feed: DataFrame) -> DataFrame:
        days = feed.where("date IS NOT NULL").groupBy("campaign_id", "date").agg(
            F.max(F.coalesce(F.col("impressions") > 0, F.lit(False))).alias("delivered"),
            F.sum("spend").alias("spend"), F.sum("new_customers").alias("new_customers"),
        )
        # On consecutive days, the date less the number of days so far stays the same.
        place = F.row_number().over(Window.partitionBy("campaign_id").orderBy("date"))
        runs = days.where("delivered").withColumn("run", F.date_sub("date", place)).groupBy("campaign_id", "run").agg(
            F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days"),
            F.sum("spend").cast(MONEY_SUM).alias("spend"), F.sum("new_customers").alias("new_customers"),
        )
        return runs.select(
            F.lit(name).alias("feed"), "campaign_id", "start_date", "end_date", "days", "spend", "new_customers",
            M.cac("spend", "new_customers").alias("cac"),
        )

    return flights("google", google).unionByName(flights("meta", meta))


def campaign_alerts(ads: DataFrame, months: int = 3, least_days: int = 20, reach: int = 3) -> DataFrame:
    """Days on which a campaign's spend left the range of its own recent days.

    A day is compared with the campaign's days with spend in the ``months``
    calendar months before its own, of which there must be ``least_days``.
    It is reported if it lies beyond their upper quartile times the quartiles'
    ratio to the power of ``reach``, or below the lower quartile by as much.
    Quartiles hardly move with a few outliers, and ratios don't depend on the
    campaign's size. The days of a month share one baseline.
    """
    days = ads.where("date IS NOT NULL").groupBy("campaign_id", "date").agg(F.sum("spend").cast(MONEY_SUM).alias("spend")).where("spend > 0")
    days = days.withColumn("month", M.cohort_month("date"))
    later = F.explode(F.sequence(F.add_months("month", 1), F.add_months("month", months), F.expr("INTERVAL 1 MONTH")))
    spend = F.col("spend").cast("double")
    baseline = days.select("campaign_id", later.alias("month"), "spend").groupBy("campaign_id", "month").agg(
        F.percentile(spend, F.lit(0.25)).alias("lower_quartile"), F.percentile(spend, F.lit(0.75)).alias("upper_quartile"),
        F.count(F.lit(1)).alias("_days"),
    ).where(F.col("_days") >= least_days)
    lower, upper = F.col("lower_quartile"), F.col("upper_quartile")
    far = reduce(lambda a, b: a * b, [upper / lower] * reach)
    return days.join(baseline, ["campaign_id", "month"]).select(
        "campaign_id", "date", "spend", "lower_quartile", "upper_quartile", ((spend > upper * far) | (spend < lower / far)).alias("alert")
    )


def cac_change_drivers(campaigns: DataFrame) -> DataFrame:
    """Each monthly change of a channel's acquisition cost, split by campaign into cost and mix.

    ``campaigns`` are campaign-month totals. ``cost_effect`` is what dearer
    or cheaper customers of a campaign did to the channel's cost, at its
    average share of them. ``mix_effect`` is the rest: what a larger or
    smaller share of a campaign did that is dearer or cheaper than the
    channel. All effects of a channel's month add up to ``cac_change``.
    """
    def two_months(totals: DataFrame, keys: list[str]) -> DataFrame:
        """Spend and customers of each month (1) and of the one before (0)."""
        amounts = {"n": F.col("new_customers").cast("double"), "spend": F.col("spend").cast("double")}
        sides = [
            totals.select(F.add_months("month", 1 - i).alias("cohort"), *keys, *[v.alias(f"{name}{i}") for name, v in amounts.items()])
            for i in (0, 1)
        ]
        sums = [F.coalesce(F.sum(f"{name}{i}"), F.lit(0.0)).alias(f"{name}{i}") for name in amounts for i in (0, 1)]
        return sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("cohort", *keys).agg(*sums)

    by_channel = campaigns.where("month IS NOT NULL").groupBy("month", "channel").agg(
        F.sum("new_customers").alias("new_customers"), F.sum("spend").alias("spend")
    )
    channels = two_months(by_channel, ["channel"]).where("n0 > 0 AND n1 > 0").select(
        F.col("cohort").alias("_cohort"), F.col("channel").alias("_channel"),
        *[F.col(name).alias(f"all_{name}") for name in ("n0", "n1", "spend0", "spend1")],
    )
    own = two_months(campaigns.where("month IS NOT NULL"), ["channel", "campaign_id"])
    rows = own.join(channels, (F.col("cohort") == F.col("_cohort")) & F.col("channel").eqNullSafe(F.col("_channel")))
    cost = [F.col(f"all_spend{i}") / F.col(f"all_n{i}") for i in (0, 1)]
    share = [F.col(f"n{i}") / F.col(f"all_n{i}") for i in (0, 1)]
    part = [F.col(f"spend{i}") / F.col(f"all_n{i}") for i in (0, 1)]
    in_both = (F.col("n0") > 0) & (F.col("n1") > 0)
    dearer = F.when(in_both, (share[0] + share[1]) / 2 * (F.col("spend1") / F.col("n1") - F.col("spend0") / F.col("n0"))).otherwise(0.0)
    middle = (cost[0] + cost[1]) / 2
    return rows.select(
        "cohort", "channel", "campaign_id", (cost[1] - cost[0]).alias("cac_change"), dearer.alias("cost_effect"),
        ((part[1] - share[1] * middle) - (part[0] - share[0] * middle) - dearer).alias("mix_effect"),
    )
