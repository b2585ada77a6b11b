"""Data-quality tables over the feeds.

The pipeline itself rejects nothing: unmatched channels keep their rows with
NULL economics, restated rows are summed, and NULLs stay NULL. These tables
make those silent effects visible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import metrics as M
from cohortflow.schemas import COHORT_KEY, MONEY_SUM


def unmatched_channels(ads: DataFrame, finance: DataFrame) -> DataFrame:
    """Channel values with no exactly equal finance row, with what they carry.

    Facts are aggregated per channel first (partial aggregation absorbs the
    hot channels), then the few channel rows are anti-joined to the drivers.
    NULL matches nothing, so a NULL channel is reported when present.
    """
    per_channel = ads.groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.sum("new_customers").alias("new_customers"),
    )
    drivers = finance.select("channel").distinct()
    return per_channel.join(
        drivers, per_channel["channel"] == drivers["channel"], "left_anti"
    )


# Delivery grain of each export, and how its columns map onto the report.
GOOGLE_GRAIN = {
    "account": "customer_id",
    "group_id": "ad_group_id",
    "segment": ("network", "device"),
}
META_GRAIN = {
    "account": "account_id",
    "group_id": "adset_id",
    "segment": ("placement",),
}
_DUPLICATE_COLUMNS = [
    "feed", "date", "account", "campaign_id", "group_id", "ad_id", "segment",
    "rows", "versions", "identical",
]


def _row_digest(feed: DataFrame) -> list[Column]:
    """128 bits that tell whole rows apart, NULLs included, in place of the rows themselves."""
    columns = [F.col(name) for name in feed.columns]
    nulls = F.concat(*[F.when(column.isNull(), "1").otherwise("0") for column in columns])
    return [F.xxhash64(nulls, *columns).alias("_low"), F.xxhash64(F.lit(1), nulls, *columns).alias("_high")]


def _repeated_grains(feed: DataFrame, name: str, grain: dict) -> DataFrame:
    segment_cols = list(grain["segment"])
    keys = ["date", grain["account"], "campaign_id", grain["group_id"], "ad_id", *segment_cols]
    # Distinct rows first, by digest, then the grain. Only the grain, the
    # extraction time and the digest are shuffled. Both levels aggregate
    # before their shuffle, so a large grain arrives as one row per task.
    narrow = feed.select(*keys, "extracted_at", *_row_digest(feed))
    distinct_rows = narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("_n"))
    extracted = F.col("extracted_at")
    per_grain = distinct_rows.groupBy(*keys).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.size(F.collect_set(extracted)).alias("_times"),
        F.max(F.when(extracted.isNull(), 1).otherwise(0)).alias("_untimed"),
    )
    segment = F.concat(*[c for name in segment_cols for c in (F.lit("/"), F.col(name))][1:])
    return per_grain.where(F.col("rows") >= 2).select(
        F.lit(name).alias("feed"),
        "date",
        F.col(grain["account"]).alias("account"),
        "campaign_id",
        F.col(grain["group_id"]).alias("group_id"),
        "ad_id",
        segment.alias("segment"),
        "rows",
        (F.col("_times") + F.col("_untimed")).cast("bigint").alias("versions"),
        (F.col("rows") - F.col("_distinct_rows")).alias("identical"),
    )


def duplicate_fact_rows(google: DataFrame, meta: DataFrame) -> DataFrame:
    """Grains that occur more than once in a feed, as repeats or restatements.

    ``versions`` counts distinct extraction times; ``identical`` counts rows
    that repeat another row of the grain exactly.
    """
    return _repeated_grains(google, "google", GOOGLE_GRAIN).unionByName(
        _repeated_grains(meta, "meta", META_GRAIN)
    ).select(*_DUPLICATE_COLUMNS)


def _totals(df: DataFrame, month: Column, prefix: str, customers: bool = False) -> DataFrame:
    """Spend, and new customers if asked for, per month and channel."""
    sums = [F.sum("spend").cast(MONEY_SUM).alias(f"{prefix}_spend")]
    if customers:
        sums.append(F.sum("new_customers").alias(f"{prefix}_new_customers"))
    return df.groupBy(month.alias("cohort"), "channel").agg(*sums)


def _null_safe_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on (cohort, channel) where NULL keys match each other."""
    renamed = right.select(
        *[F.col(k).alias(f"_right_{k}") for k in COHORT_KEY],
        *[c for c in right.columns if c not in COHORT_KEY],
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in COHORT_KEY],
    )
    return left.join(renamed, cond, "left").drop(*[f"_right_{k}" for k in COHORT_KEY])


def spend_reconciliation(
    google: DataFrame, meta: DataFrame, ads: DataFrame, summary: DataFrame, pnl: DataFrame
) -> DataFrame:
    """Spend and new customers per cohort, in the raw feeds and in each output that has them.

    ``ads``, ``summary`` and ``pnl`` are the finished daily facts, channel
    summary and campaign P&L; each is totalled by itself, so a row lost or
    changed in one of them shows. NULL keys are groups and NULL equals NULL.
    """
    columns = ["date", "channel", "spend", "new_customers"]
    raw = google.select(*columns).unionByName(meta.select(*columns))
    base = summary.select(
        *COHORT_KEY,
        F.col("spend").alias("summary_spend"),
        F.col("new_customers").alias("summary_new_customers"),
    )
    joined = reduce(_null_safe_join, [
        base,
        _totals(raw, M.cohort_month("date"), "raw", customers=True),
        _totals(ads, M.cohort_month("date"), "fact"),
        _totals(pnl, F.col("month"), "campaign"),
    ])
    spend = F.col("raw_spend")
    matches = (
        spend.eqNullSafe(F.col("fact_spend"))
        & spend.eqNullSafe(F.col("summary_spend"))
        & spend.eqNullSafe(F.col("campaign_spend"))
        & F.col("raw_new_customers").eqNullSafe(F.col("summary_new_customers"))
    )
    return joined.select(
        *COHORT_KEY,
        "raw_spend",
        "fact_spend",
        "summary_spend",
        "campaign_spend",
        "raw_new_customers",
        "summary_new_customers",
        matches.alias("matches"),
    )


def margin_reconciliation(
    cohorts: DataFrame, summary: DataFrame, ltv: DataFrame, pnl: DataFrame
) -> DataFrame:
    """Three ways to a cohort's lifetime margin, each from a finished output.

    ``margin_total`` adds up the projected months, ``customer_value``
    multiplies customers by lifetime value and ``campaign_value`` adds up
    the campaigns' lifetime dollars. They match within a millionth; a cohort
    that lacks one of them has no verdict.
    """
    margins = cohorts.groupBy(*COHORT_KEY).agg(M.order_free_sum("contribution_margin").alias("margin_total"))
    campaigns = pnl.groupBy(F.col("month").alias("cohort"), "channel").agg(
        M.order_free_sum("ltv_dollars").alias("campaign_value")
    )
    value = F.col("new_customers").cast("double") * F.col("ltv_per_customer")
    joined = (
        ltv.select(*COHORT_KEY, "ltv_per_customer")
        .join(summary.select(*COHORT_KEY, "new_customers"), COHORT_KEY, "left")
        .join(margins, COHORT_KEY, "left")
        .join(campaigns, COHORT_KEY, "left")
        .select(*COHORT_KEY, "margin_total", value.alias("customer_value"), "campaign_value")
    )
    figures = [F.col(name) for name in ("margin_total", "customer_value", "campaign_value")]
    known = reduce(Column.__and__, [figure.isNotNull() for figure in figures])
    apart = F.greatest(*figures) - F.least(*figures)
    return joined.withColumn("matches", F.when(known, apart <= 1e-6 * F.greatest(*map(F.abs, figures))))


def assumption_key_check(
    ads: DataFrame, finance: DataFrame, retention: DataFrame, arpu: DataFrame
) -> DataFrame:
    """Every key of the assumption tables, with its rows, its versions and whether anything matches it.

    More than one row repeats a key, which silently multiplies lifetime
    value; more than one version contradicts itself. A channel is matched by
    a feed row, a month by the other curve.
    """
    def keys(name: str, df: DataFrame, others: DataFrame) -> DataFrame:
        key = df.columns[0]
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*df.columns)).alias("versions")
        )
        known = others.select(F.col(key).alias("_known")).distinct()
        return per_key.join(known, F.col(key) == F.col("_known"), "left").select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key"), "rows", "versions",
            F.col("_known").isNotNull().alias("matched"),
        )

    return (
        keys("finance_drivers", finance, ads)
        .unionByName(keys("retention_curve", retention, arpu))
        .unionByName(keys("arpu_curve", arpu, retention))
    )


def feed_freshness(google: DataFrame, meta: DataFrame) -> DataFrame:
    """Rows, days without any, and the latest extraction, for each feed and month of its span."""
    def months(name: str, feed: DataFrame) -> DataFrame:
        days = feed.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), F.max("extracted_at").alias("last"))
        found = days.groupBy(M.cohort_month("date").alias("month")).agg(
            F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("days"), F.max("last").alias("last_extracted_at")
        )
        ends = feed.agg(M.cohort_month(F.min("date")).alias("first"), M.cohort_month(F.max("date")).alias("last"))
        span = ends.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
        missing = F.dayofmonth(F.last_day("month")) - F.coalesce("days", F.lit(0))
        return span.join(found, "month", "left").select(
            F.lit(name).alias("feed"), "month", F.coalesce("rows", F.lit(0)).alias("rows"),
            missing.cast("int").alias("missing_days"), "last_extracted_at",
        )

    return months("google", google).unionByName(months("meta", meta))


def _plain_name(name: str) -> Column:
    """A name in lower case, with single blanks between its words and none around them."""
    return F.trim(F.lower(F.regexp_replace(name, r"(?U)\s+", " ")))


def channel_name_repair(unmatched: DataFrame, finance: DataFrame, most_edits: int = 2) -> DataFrame:
    """For each channel without finance assumptions, the one that it probably misspells.

    Names are compared without case and extra blanks. The channel with the
    fewest edits is suggested, up to ``most_edits``; none if two are equally
    near. Only names of similar length can be near enough, so they are joined
    on it. NULL and blank names get no suggestion.
    """
    names = unmatched.select("channel").distinct().withColumn("name", _plain_name("channel"))
    known = finance.select(F.col("channel").alias("known")).where("known IS NOT NULL AND known != 'DEFAULT'").distinct()
    known = known.withColumn("known_name", _plain_name("known"))
    size = F.length("known_name")
    known = known.withColumn("size", F.explode(F.sequence(size - most_edits, size + most_edits)))
    near = names.where("name != ''").join(known, F.length("name") == F.col("size"))
    near = near.withColumn("edits", F.levenshtein("name", "known_name")).where(F.col("edits") <= most_edits)
    best = near.groupBy(F.col("channel").alias("_channel"), "edits").agg(F.min("known").alias("low"), F.max("known").alias("high"))
    best = best.groupBy("_channel").agg(F.min(F.struct("edits", "low", "high")).alias("best")).where("best.low = best.high")
    return names.join(best, F.col("channel") == F.col("_channel"), "left").select(
        "channel", F.col("best.low").alias("suggested_channel"), F.col("best.edits").alias("edits")
    )
