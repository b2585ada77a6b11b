"""Data-quality tables on made-up feeds with known defects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortflow.operators import quality as QA
from cohortflow.operators.feeds import ads_daily
from cohortflow.plans.pipeline import build
from tests.builders import finance, golden_inputs, google_feed, meta_feed, rows_by


def test_unmatched_channels(spark):
    inputs = golden_inputs(spark)
    rows = rows_by(QA.unmatched_channels(ads_daily(inputs.google, inputs.meta), inputs.finance), "channel")
    assert set(rows) == {("display",), (None,)}
    assert rows[("display",)]["rows"] == 1 and rows[("display",)]["new_customers"] == 2
    assert str(rows[(None,)]["spend"]) == "10.00"


def test_duplicate_fact_rows_counts_repeats_and_restatements(spark):
    google = google_feed(spark, [
        ("2024-01-03", "search", "c1", 10, 1, 1, 5),
        ("2024-01-03", "search", "c1", 10, 1, 1, 5),
        ("2024-01-04", "search", "c1", 10, 1, 1, 5),
    ])
    restated = google_feed(spark, [("2024-01-04", "search", "c1", 12, 1, 1, 5)]).withColumn(
        "extracted_at", F.col("extracted_at") + F.expr("INTERVAL 1 DAY")
    )
    meta = meta_feed(spark, [("2024-01-05", "Meta Ads", "m1", 10, 1, 1, 5)])
    out = rows_by(QA.duplicate_fact_rows(google.unionByName(restated), meta), "feed", "date")
    repeat = out[("google", dt.date(2024, 1, 3))]
    assert (repeat["rows"], repeat["versions"], repeat["identical"]) == (2, 1, 1)
    assert repeat["segment"] == "SEARCH/MOBILE" and repeat["group_id"] == "g1"
    restatement = out[("google", dt.date(2024, 1, 4))]
    assert (restatement["rows"], restatement["versions"], restatement["identical"]) == (2, 2, 0)
    assert len(out) == 2


def _reconciled(inputs, ads, out):
    return QA.spend_reconciliation(
        inputs.google, inputs.meta, ads, out.monthly_channel_summary, out.channel_campaign_monthly_pnl
    )


def test_spend_reconciliation_matches_everywhere(spark):
    inputs = golden_inputs(spark)
    out = build(inputs)
    rows = _reconciled(inputs, out.ads_daily, out).collect()
    assert len(rows) == 10
    assert all(r.matches for r in rows)


def test_spend_reconciliation_sees_a_lost_row(spark):
    inputs = golden_inputs(spark)
    out = build(inputs)
    lost = out.ads_daily.where("spend != 300")
    rows = [r for r in _reconciled(inputs, lost, out).collect() if not r.matches]
    assert [(r.cohort, r.channel) for r in rows] == [(dt.date(2024, 1, 1), "search")]


def test_margin_reconciliation_sees_a_changed_output(spark):
    out = build(golden_inputs(spark))
    changed = out.ltv_cac.withColumn(
        "ltv_per_customer", F.when(F.col("channel") == "social", F.col("ltv_per_customer") + 1).otherwise(F.col("ltv_per_customer"))
    )
    rows = QA.margin_reconciliation(
        out.monthly_cohorts, out.monthly_channel_summary, changed, out.channel_campaign_monthly_pnl
    ).collect()
    assert {r.channel for r in rows if r.matches is False} == {"social"}
    assert any(r.matches for r in rows)


def test_assumption_key_check_tells_repeats_from_contradictions(spark):
    inputs = golden_inputs(spark)
    drivers = finance(spark, [("search", 0.5, 6, 0.1, 0.1), ("search", 0.5, 6, 0.1, 0.1), ("video", 0.5, 6, 0.1, 0.1),
                              ("video", 0.6, 6, 0.1, 0.1), ("tv", 0.6, 6, 0.1, 0.1)])
    ads = ads_daily(inputs.google, inputs.meta)
    rows = rows_by(QA.assumption_key_check(ads, drivers, inputs.retention, inputs.arpu), "table_name", "key")
    found = {key: (rows["finance_drivers", key]["rows"], rows["finance_drivers", key]["versions"], rows["finance_drivers", key]["matched"])
             for key in ("search", "video", "tv")}
    assert found == {"search": (2, 1, True), "video": (2, 2, True), "tv": (1, 1, False)}
    assert rows["retention_curve", "3"]["matched"] is False and rows["arpu_curve", "2"]["matched"] is True
