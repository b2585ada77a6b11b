"""End-to-end values on a twelve-row case worked out by hand.

Horizon: retention covers months 0-3 and ARPU months 0, 1, 2 and 4, so the
projection runs over months 0-2. Cumulative margin per customer is 30, 45,
52.5 for search and video and 40, 60, 70 for social.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortflow.plans.pipeline import build
from tests.builders import golden_inputs, rows_by

JAN, FEB, MAR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def outputs(spark):
    return build(golden_inputs(spark))


def test_row_counts(outputs):
    counts = [df.count() for df in outputs.outputs().values()]
    assert counts == [12, 10, 30, 9, 11]


def test_meta_conversions_come_from_purchases(outputs):
    social = outputs.ads_daily.where("channel = 'social'").collect()
    assert sorted(r.conversions for r in social) == [9, 10]
    assert outputs.ads_daily.columns.count("conversions") == 1


def test_month_one_of_january(outputs):
    rows = rows_by(outputs.monthly_cohorts.where("month_index = 1"), "cohort", "channel")
    search, social = rows[(JAN, "search")], rows[(JAN, "social")]
    expected_search = dict(
        active_customers=5, revenue=500, refunds=50, net_revenue=450, cogs=225,
        gross_profit=225, payment_fees=45, variable_costs=30, contribution_margin=150,
        cm_per_customer=15, cum_cm_per_customer_cohort=45,
    )
    expected_social = dict(
        active_customers=5, revenue=500, refunds=100, net_revenue=400, cogs=140,
        gross_profit=260, payment_fees=20, variable_costs=40, contribution_margin=200,
        cm_per_customer=20, cum_cm_per_customer_cohort=60,
    )
    for column, value in expected_search.items():
        assert search[column] == pytest.approx(value, abs=1e-9), column
    for column, value in expected_social.items():
        assert social[column] == pytest.approx(value, abs=1e-9), column


LTV_EXPECTED = {
    # (cohort, channel): ltv, cac, ltv_to_cac, payback, priority, rank
    (JAN, "search"): (52.5, 42, 1.25, 1, 0.25, 1),
    (JAN, "social"): (70, 70, 1, 2, 0, 3),
    (JAN, "video"): (52.5, 42, 1.25, 1, 0.25, 1),
    (FEB, "search"): (52.5, 10, 5.25, 0, None, 2),
    (FEB, "social"): (70, 50, 1.4, 1, 0.4, 1),
    (FEB, "video"): (52.5, 105, 0.5, None, None, 2),
    (MAR, "display"): (None, 40, None, None, None, 1),
    (MAR, "search"): (None, None, None, None, None, 1),
    (MAR, "video"): (52.5, 0, None, 0, None, 1),
}


def _approx(value):
    return None if value is None else pytest.approx(value, abs=1e-9)


def test_ltv_cac(outputs):
    rows = rows_by(outputs.ltv_cac, "cohort", "channel")
    assert set(rows) == set(LTV_EXPECTED)
    for key, (ltv, cac, ratio, payback, priority, rank) in LTV_EXPECTED.items():
        row = rows[key]
        assert row["ltv_per_customer"] == _approx(ltv), key
        assert row["cac"] == _approx(cac), key
        assert row["ltv_to_cac"] == _approx(ratio), key
        assert row["payback_month"] == payback, key
        assert row["priority_score"] == _approx(priority), key
        assert row["channel_rank"] == rank, key
        assert row["horizon_months"] == 3, key


PNL_EXPECTED = {
    # (month, channel, campaign): roas, cac_campaign, ltv_dollars, net_value, cac_cohort
    (JAN, "search", "c1"): (3, 30, 525, 225, 42),
    (JAN, "search", "c2"): (0.5, None, None, -120, 42),
    (JAN, "social", "c3"): (2, 70, 700, 0, 70),
    (JAN, "video", "c1"): (2, 42, 525, 105, 42),
    (FEB, "search", "c1"): (5, 10, 525, 425, 10),
    (FEB, "social", "c3"): (2, 50, 700, 200, 50),
    (FEB, "video", "c1"): (0.5, 105, 525, -525, 105),
    (MAR, "display", "c4"): (2, 40, None, None, 40),
    (MAR, "search", "c1"): (0, None, None, None, None),
    (MAR, "video", "c1"): (None, 0, 210, 210, 0),
    (MAR, None, "c5"): (3, 10, None, None, None),
}


def test_campaign_pnl(outputs):
    rows = rows_by(outputs.channel_campaign_monthly_pnl, "month", "channel", "campaign_id")
    assert set(rows) == set(PNL_EXPECTED)
    for key, (roas, cac_campaign, ltv_dollars, net_value, cac_cohort) in PNL_EXPECTED.items():
        row = rows[key]
        assert row["roas"] == _approx(roas), key
        assert row["cac_campaign"] == _approx(cac_campaign), key
        assert row["ltv_dollars"] == _approx(ltv_dollars), key
        assert row["net_value_created"] == _approx(net_value), key
        assert row["cac_cohort"] == _approx(cac_cohort), key


def test_output_columns(outputs):
    from cohortflow import schemas

    assert outputs.ads_daily.columns == schemas.ADS_DAILY_COLUMNS
    assert outputs.monthly_channel_summary.columns == schemas.MONTHLY_CHANNEL_SUMMARY_COLUMNS
    assert outputs.monthly_cohorts.columns == schemas.MONTHLY_COHORTS_COLUMNS
    assert outputs.ltv_cac.columns == schemas.LTV_CAC_COLUMNS
    assert outputs.channel_campaign_monthly_pnl.columns == schemas.CAMPAIGN_PNL_COLUMNS
    types = dict(outputs.ltv_cac.dtypes)
    assert types["payback_month"] == "int" and types["channel_rank"] == "int"
    assert types["horizon_months"] == "bigint"
    assert dict(outputs.monthly_channel_summary.dtypes)["spend"] == "decimal(28,2)"
    assert dict(outputs.monthly_channel_summary.dtypes)["cohort"] == "date"
