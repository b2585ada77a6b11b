"""Laws that hold for any feeds: totals reconcile, identities hold, layout does not matter."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortflow.plans.pipeline import build
from tests.builders import golden_inputs, google_feed, meta_feed

CHANNELS = st.sampled_from(["search", "video", "social", "Search", "search ", "display", None])
ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.dates(dt.date(2023, 11, 1), dt.date(2024, 3, 31)).map(str)),
        CHANNELS,
        st.sampled_from(["c1", "c2", None]),
        st.one_of(st.none(), st.integers(-50, 2000)),
        st.one_of(st.none(), st.integers(-2, 40)),
        st.integers(0, 40),
        st.one_of(st.none(), st.integers(0, 4000)),
    ),
    min_size=1,
    max_size=25,
)


def _total(df, column):
    return df.agg(F.sum(column)).collect()[0][0]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(google_rows=ROWS, meta_rows=ROWS)
def test_totals_and_identities(spark, google_rows, meta_rows):
    inputs = golden_inputs(
        spark, google=google_feed(spark, google_rows), meta=meta_feed(spark, meta_rows)
    )
    out = build(inputs)
    assert out.ads_daily.count() == len(google_rows) + len(meta_rows)
    feed_spend = _total(out.ads_daily, "spend")
    assert _total(out.monthly_channel_summary, "spend") == feed_spend
    assert _total(out.channel_campaign_monthly_pnl, "spend") == feed_spend

    cohorts = out.monthly_cohorts
    broken = cohorts.where(
        (F.abs(F.col("revenue") - F.col("refunds") - F.col("net_revenue")) > 1e-6)
        | (F.abs(F.col("net_revenue") - F.col("cogs") - F.col("gross_profit")) > 1e-6)
    )
    assert broken.count() == 0

    last = Window.partitionBy("cohort", "channel").orderBy(F.desc("month_index"))
    final = cohorts.where(F.col("cohort").isNotNull() & F.col("channel").isNotNull()).withColumn(
        "_r", F.row_number().over(last)
    ).where("_r = 1")
    joined = final.join(out.ltv_cac, ["cohort", "channel"])
    mismatched = joined.where(
        ~F.col("cum_cm_per_customer_cohort").eqNullSafe(F.col("ltv_per_customer"))
    )
    assert mismatched.count() == 0
    assert joined.count() == out.ltv_cac.count()


def test_more_spend_never_brings_payback_earlier(spark):
    base = golden_inputs(spark)
    richer = golden_inputs(
        spark, google=base.google.withColumn("spend", (F.col("spend") * 3).cast("decimal(18,2)"))
    )
    before = {(r.cohort, r.channel): r.payback_month for r in build(base).ltv_cac.collect()}
    after = {(r.cohort, r.channel): r.payback_month for r in build(richer).ltv_cac.collect()}
    for key, month in before.items():
        if month is not None and after[key] is not None:
            assert after[key] >= month


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_layout(spark, partitions):
    base = golden_inputs(spark)
    shuffled = golden_inputs(
        spark,
        google=base.google.repartition(partitions).orderBy(F.rand(3)),
        meta=base.meta.repartition(partitions),
        retention=base.retention.orderBy(F.desc("month_index")),
    )
    for name, df in build(base).outputs().items():
        other = build(shuffled).outputs()[name]
        assert sorted(map(repr, df.collect())) == sorted(map(repr, other.collect())), name


def test_channel_chart_does_not_depend_on_shuffle_partitions(spark, test_data_dir):
    import os

    from cohortflow.plans import jobs

    folder = os.path.join(test_data_dir, "sf0.01")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "5", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(map(repr, jobs.ltv_cac_by_channel(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] == results[2]
