"""Edge cases of the definitions, each on a small variant of the golden inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import cohorts as CH
from cohortflow.operators.feeds import ads_daily
from cohortflow.operators import lifetime as LT
from cohortflow.plans.pipeline import build
from tests.builders import (
    GOLDEN_DRIVERS,
    arpu,
    finance,
    golden_inputs,
    google_feed,
    meta_feed,
    retention,
    rows_by,
)

JAN = dt.date(2024, 1, 1)


def test_guards_reject_negative_denominators(spark):
    google = google_feed(spark, [
        ("2024-01-03", "search", "c1", 100, -5, 1, 50),
        ("2024-01-04", "video", "c1", -100, 5, 1, 50),
    ])
    out = build(golden_inputs(spark, google=google))
    summary = rows_by(out.monthly_channel_summary, "cohort", "channel")
    assert summary[(JAN, "search")]["cac"] is None
    assert summary[(JAN, "video")]["cac"] == pytest.approx(-20.0)
    ltv = rows_by(out.ltv_cac, "cohort", "channel")
    # A negative CAC gives no ratio and no priority.
    assert ltv[(JAN, "video")]["ltv_to_cac"] is None
    assert ltv[(JAN, "video")]["priority_score"] is None
    pnl = rows_by(out.channel_campaign_monthly_pnl, "month", "channel", "campaign_id")
    assert pnl[(JAN, "video", "c1")]["roas"] is None
    assert pnl[(JAN, "search", "c1")]["cac_campaign"] is None
    assert pnl[(JAN, "search", "c1")]["ltv_dollars"] is None


def test_disjoint_curves_give_empty_projection(spark):
    inputs = golden_inputs(spark, arpu=arpu(spark, [(10, 100), (11, 100)]))
    out = build(inputs)
    assert out.monthly_cohorts.count() == 0
    assert out.ltv_cac.count() == 0
    pnl = out.channel_campaign_monthly_pnl
    assert pnl.count() == 11
    assert pnl.where(F.col("ltv_per_customer").isNotNull()).count() == 0


def test_payback_is_first_crossing_and_ltv_is_the_sum(spark):
    # Month 2 has no revenue, so its margin is negative: the running total
    # dips after paying back in month 1, and LTV is the sum, not the peak.
    inputs = golden_inputs(
        spark,
        google=google_feed(spark, [("2024-01-03", "search", "c1", 420, 10, 1, 50)]),
        meta=meta_feed(spark, []),
        arpu=arpu(spark, [(0, 100), (1, 100), (2, 0)]),
    )
    out = build(inputs)
    months = rows_by(out.monthly_cohorts, "month_index")
    assert months[(2,)]["cm_per_customer"] == pytest.approx(-1.5)
    row = out.ltv_cac.collect()[0]
    assert row.payback_month == 1
    assert row.ltv_per_customer == pytest.approx(43.5)


def test_null_date_and_channel_are_groups_but_not_cohorts(spark):
    google = google_feed(spark, [
        (None, "search", "c1", 100, 10, 1, 50),
        ("2024-01-03", None, "c1", 100, 10, 1, 50),
        ("2024-01-03", "search", "c1", 100, 10, 1, 50),
    ])
    out = build(golden_inputs(spark, google=google, meta=meta_feed(spark, [])))
    summary_keys = set(rows_by(out.monthly_channel_summary, "cohort", "channel"))
    assert summary_keys == {(None, "search"), (JAN, None), (JAN, "search")}
    assert set(rows_by(out.ltv_cac, "cohort", "channel")) == {(JAN, "search")}
    pnl_keys = set(rows_by(out.channel_campaign_monthly_pnl, "month", "channel", "campaign_id"))
    assert (None, "search", "c1") in pnl_keys and (JAN, None, "c1") in pnl_keys


def test_repeated_driver_row_multiplies_rows(spark):
    drivers = finance(spark, GOLDEN_DRIVERS + [("search", 0.50, 6, 0.10, 0.10)])
    out = build(golden_inputs(spark, finance=drivers))
    jan_search = out.monthly_cohorts.where(
        (F.col("cohort") == F.lit(JAN)) & (F.col("channel") == "search")
    )
    assert jan_search.count() == 6
    ltv = rows_by(out.ltv_cac, "cohort", "channel")[(JAN, "search")]
    assert ltv["horizon_months"] == 6
    assert ltv["ltv_per_customer"] == pytest.approx(105.0)


def test_null_retention_leaves_running_margin_unchanged(spark):
    inputs = golden_inputs(spark, retention=retention(spark, [(0, 1.0), (1, None), (2, 0.25)]))
    out = build(inputs)
    months = rows_by(
        out.monthly_cohorts.where((F.col("cohort") == F.lit(JAN)) & (F.col("channel") == "search")),
        "month_index",
    )
    assert months[(1,)]["cm_per_customer"] is None
    assert months[(1,)]["cum_cm_per_customer_cohort"] == pytest.approx(30.0)
    assert months[(2,)]["cum_cm_per_customer_cohort"] == pytest.approx(37.5)
    ltv = rows_by(out.ltv_cac, "cohort", "channel")[(JAN, "search")]
    assert ltv["horizon_months"] == 3


def test_unmatched_channel_keeps_revenue_but_no_margin(spark):
    out = build(golden_inputs(spark))
    display = out.monthly_cohorts.where("channel = 'display' AND month_index = 0").collect()[0]
    assert display.revenue == pytest.approx(200.0)
    assert display.net_revenue is None and display.cm_per_customer is None


def test_channel_case_and_blanks_do_not_match(spark):
    google = google_feed(spark, [
        ("2024-01-03", "Search", "c1", 100, 10, 1, 50),
        ("2024-01-03", "search ", "c1", 100, 10, 1, 50),
    ])
    out = build(golden_inputs(spark, google=google, meta=meta_feed(spark, [])))
    assert out.monthly_cohorts.where(F.col("cm_per_customer").isNotNull()).count() == 0


def test_only_null_scores_rank_first(spark):
    google = google_feed(spark, [
        ("2024-01-03", "search", "c1", 0, 10, 1, 50),
        ("2024-01-03", "video", "c1", 50, 0, 1, 50),
    ])
    out = build(golden_inputs(spark, google=google, meta=meta_feed(spark, [])))
    assert {r.channel_rank for r in out.ltv_cac.collect()} == {1}


def test_fused_and_stepwise_lifetime_metrics_agree(spark):
    google = google_feed(spark, [
        ("2024-01-03", "search", "c1", 300, 10, 1, 50),
        (None, "search", "c1", 100, 10, 1, 50),
        ("2024-02-03", None, "c1", 100, 10, 1, 50),
        ("2024-02-04", "video", "c1", 0, 3, 1, 50),
    ])
    inputs = golden_inputs(spark, google=google)
    summary = CH.monthly_channel_summary(ads_daily(inputs.google, inputs.meta))
    cohorts = CH.monthly_cohorts(summary, inputs.finance, inputs.retention, inputs.arpu)
    fused = LT.ltv_cac_from_projection(
        CH.project_cohorts(summary, inputs.finance, inputs.retention, inputs.arpu)
    )
    stepwise = LT.ltv_cac_stepwise(cohorts, summary)
    assert sorted(map(tuple, fused.collect())) == sorted(map(tuple, stepwise.collect()))


def test_long_curves_and_large_margins_have_no_limit(spark):
    months = range(1_300)
    google = google_feed(spark, [("2024-01-03", "search", "c1", 300, 10, 1, 50)])
    out = build(golden_inputs(
        spark, google=google, meta=meta_feed(spark, []),
        retention=retention(spark, [(m, 1.0) for m in months]), arpu=arpu(spark, [(m, 1e12) for m in months]),
    ))
    row = out.ltv_cac.collect()[0]
    assert row.horizon_months == 1_300
    assert row.ltv_per_customer == pytest.approx(1_300 * (1e12 * 0.9 * 0.4 - 6))


def test_nan_margin_stays_in_the_running_total(spark):
    out = build(golden_inputs(spark, arpu=arpu(spark, [(0, 100), (1, float("nan")), (2, 100)])))
    months = rows_by(out.monthly_cohorts.where("channel = 'search' AND cohort = DATE'2024-01-01'"), "month_index")
    totals = [months[(m,)]["cum_cm_per_customer_cohort"] for m in range(3)]
    assert totals[0] == pytest.approx(30.0) and math.isnan(totals[1]) and math.isnan(totals[2])


def test_margin_equal_to_cost_pays_back(spark):
    # Margin and acquisition cost are both 100/3, which no decimal holds.
    google = google_feed(spark, [("2024-01-03", "search", "c1", 100, 3, 1, 50)])
    drivers = finance(spark, [("search", 1.0, 0, 0.0, 0.0)])
    out = build(golden_inputs(spark, google=google, meta=meta_feed(spark, []), finance=drivers, arpu=arpu(spark, [(0, 100 / 3)])))
    assert out.ltv_cac.collect()[0].payback_month == 0


def test_repeated_months_share_their_total(spark):
    twice = retention(spark, [(0, 1.0), (1, 0.5), (1, 0.25), (2, 0.25)])
    out = build(golden_inputs(spark, retention=twice))
    rows = out.monthly_cohorts.where("channel = 'search' AND cohort = DATE'2024-01-01'").collect()
    assert sorted(r.cum_cm_per_customer_cohort for r in rows) == pytest.approx([30, 52.5, 52.5, 60])
