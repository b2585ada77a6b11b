"""What the feeds said at an earlier time, and how much of a month's spend is still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import metrics as M
from cohortflow.operators.feeds import GOOGLE_FACT_COLUMNS, META_FACT_COLUMNS, union_feeds
from cohortflow.operators.quality import GOOGLE_GRAIN, META_GRAIN
from cohortflow.schemas import ADS_DAILY_COLUMNS, MONEY_SUM

# Decides between different rows of one extraction time.
_TIE_BREAK = ["spend", "new_customers", "conversions", "conversion_value", "channel"]


def feeds_as_of(google: DataFrame, meta: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The daily fact table as it stood at a moment: every ad's day once, in its latest version by then.

    ``as_of`` is in UTC unless it has a time zone. A version replaces the one
    before it whole, its channel and its NULLs included. Of different versions
    extracted at once, that with the greatest spend counts, then new
    customers, conversions, their value and channel, NULL being least.
    """
    moment = F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc))

    def latest(feed: DataFrame, mapping: dict[str, str], grain: dict) -> DataFrame:
        keys = ["date", grain["account"], "campaign_id", grain["group_id"], "ad_id", *grain["segment"]]
        version = F.struct("extracted_at", *[F.col(mapping[c]).alias(c) for c in _TIE_BREAK])
        found = feed.where(F.col("extracted_at") <= moment).groupBy(*keys).agg(F.max(version).alias("version"))
        return found.select("date", "campaign_id", "ad_id", "version.*").select(*ADS_DAILY_COLUMNS)

    return union_feeds(latest(google, GOOGLE_FACT_COLUMNS, GOOGLE_GRAIN), latest(meta, META_FACT_COLUMNS, META_GRAIN))


def _utc_month(moment: str) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return M.cohort_month(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int")))


def _months_after(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def late_spend_by_month(google: DataFrame, meta: DataFrame) -> DataFrame:
    """Spend and rows by delivery month, channel and month of extraction: all that forecasts need of the feeds."""
    rows = union_feeds(*[feed.select("date", "channel", "spend", "extracted_at") for feed in (google, meta)])
    return rows.where("date IS NOT NULL AND extracted_at IS NOT NULL").groupBy(
        M.cohort_month("date").alias("cohort"), "channel", _utc_month("extracted_at").alias("extracted")
    ).agg(F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"), F.count(F.lit(1)).alias("rows"))


def late_spend_forecast(arrived: DataFrame) -> DataFrame:
    """How much each month will have spent once all of it has arrived, as seen from the start of every later month.

    ``arrived`` comes from ``late_spend_by_month``. A month's spend grows for
    a while after it ends. A channel's growth from one month after delivery to
    the next is taken from all months that had both behind them, and what was
    known of a month is carried on at those rates. All past forecasts are
    given next to what really arrived, so they can be judged.
    """
    first, last = arrived.agg(F.min("cohort"), F.max("extracted")).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    # A row for every channel, month and number of months after it (its age), so that no sum misses one.
    every = arrived.select("channel").distinct().select(
        "channel", F.explode(F.sequence(F.lit(first), F.greatest(F.lit(first), F.lit(last)), F.expr("INTERVAL 1 MONTH"))).alias("cohort")
    )
    oldest = F.greatest(_months_after(F.lit(last), F.col("cohort")), F.lit(0))
    every = every.select("channel", "cohort", F.explode(F.sequence(F.lit(0), oldest)).alias("age"))
    came = arrived.withColumn("age", F.greatest(_months_after(F.col("extracted"), F.col("cohort")), F.lit(0))).drop("extracted")
    by_age = every.unionByName(came, allowMissingColumns=True).groupBy("channel", "cohort", "age").agg(
        F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")
    )
    month = Window.partitionBy("channel", "cohort")
    so_far = month.orderBy("age")
    by_age = by_age.select(
        "channel", "cohort", "age", F.sum("spend").over(so_far).alias("known"), F.sum("rows").over(so_far).alias("rows"),
        F.sum("spend").over(month).alias("latest"),
    ).withColumn("next", F.lead("known").over(so_far))

    months_by_then = Window.partitionBy("channel", "age").orderBy("cohort")
    before, after = (F.sum(name).over(months_by_then).cast("double") for name in ("known", "next"))
    growth = by_age.select(
        "channel", F.add_months("cohort", F.col("age") + 2).alias("as_of"), "age", F.when(before != 0, after / before).otherwise(1.0).alias("growth")
    ).where(F.col("as_of") <= F.lit(last))
    still_ahead = Window.partitionBy("channel", "as_of").orderBy(F.desc("age"))
    growth = growth.select(
        F.col("channel").alias("_channel"), F.col("as_of").alias("_as_of"), F.col("age").alias("_age"), F.product("growth").over(still_ahead).alias("growth")
    )
    seen = by_age.withColumn("as_of", F.add_months("cohort", F.col("age") + 1)).where((F.col("rows") > 0) & (F.col("as_of") <= F.lit(last)))
    same = F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("as_of") == F.col("_as_of")) & (F.col("age") == F.col("_age"))
    return seen.join(growth, same, "left").select(
        "as_of", "cohort", "channel", F.col("known").cast(MONEY_SUM).alias("known_spend"),
        (F.col("known").cast("double") * F.coalesce("growth", F.lit(1.0))).alias("forecast_spend"), F.col("latest").cast(MONEY_SUM).alias("latest_spend"),
    )
