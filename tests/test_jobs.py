"""Every job against plain Python over the same rows.

The odd tables carry NULL keys, repeated rows, variant channel spellings and
repeated curve months, where definitions are easiest to get wrong.
"""

from __future__ import annotations

import os

import pytest

from cohortflow.plans import jobs
from tests.compare import differences
from tests.model import ChannelCurves, DefaultDrivers, Model, later, month_of

# Jobs whose columns all stand under the same names in one of the model's outputs.
PLAIN = {
    "ads": ["ads_daily", "union_feeds"],
    "summary": ["channel_month_totals", "monthly_channel_summary", "cac", "distinct_cohort_cac"],
    "cohorts": [
        "monthly_cohorts", "refunds", "net_revenue", "cogs", "gross_profit", "payment_fees", "variable_costs",
        "contribution_margin", "cm_per_customer", "cumulative_margin",
    ],
    "ltv": ["lifetime_value", "ltv_cac", "ltv_to_cac", "priority_score", "channel_rank", "attach_cac_to_ltv", "attach_payback"],
    "campaigns": [
        "campaign_month_totals", "roas", "cac_campaign", "attach_cohort_economics", "channel_campaign_monthly_pnl",
        "ltv_dollars", "net_value_created", "publish_views", "refresh_unit_economics", "feed_refresh",
    ],
    "cash": ["monthly_cash_flow"],
}


@pytest.fixture(scope="module")
def case(test_data_dir):
    folder = os.path.join(test_data_dir, "odd")
    return folder, Model(folder)


def _rows(output, columns):
    return [tuple(row.get(column) for column in columns) for row in output]


@pytest.mark.parametrize("output, name", [(output, name) for output, names in PLAIN.items() for name in names])
def test_job(spark, case, output, name):
    folder, model = case
    df = getattr(jobs, name)(spark, folder)
    expected = _rows(getattr(model, output), df.columns)
    if name == "lifetime_value":  # keeps cohorts without a channel, which the other lifetime figures leave out
        df = df.where("cohort IS NOT NULL AND channel IS NOT NULL")
    assert not differences(df, expected)


@pytest.mark.parametrize("output, name", [("cohorts", "monthly_cohorts"), ("ltv", "ltv_cac"), ("campaigns", "channel_campaign_monthly_pnl")])
def test_job_on_regular_tables(spark, test_data_dir, output, name):
    folder = os.path.join(test_data_dir, "sf0.001")
    df = getattr(jobs, name)(spark, folder)
    assert not differences(df, _rows(getattr(Model(folder), output), df.columns))


@pytest.mark.parametrize("name, kind", [("ltv_cac_with_default_drivers", DefaultDrivers), ("ltv_cac_by_channel_curves", ChannelCurves)])
def test_lifetime_variants(spark, case, name, kind):
    df = getattr(jobs, name)(spark, case[0])
    assert not differences(df, _rows(kind(case[0]).ltv, df.columns))


@pytest.mark.parametrize("name", ["google_ads_daily", "meta_ads_daily", "finance_drivers", "retention_curve", "arpu_curve"])
def test_load(spark, case, name):
    load = {"google_ads_daily": "load_google_ads", "meta_ads_daily": "load_meta_ads"}.get(name, f"load_{name}")
    df = getattr(jobs, load)(spark, case[0])
    assert not differences(df, _rows(case[1].table(name), df.columns))


def test_expansion_and_curves(spark, case):
    folder, model = case
    df = jobs.expand_retention_horizon(spark, folder)
    none = dict.fromkeys(df.columns)
    curve = [{"month_index": r["month_index"], "retention_rate": r["retention_rate_t"]} for r in model.table("retention_curve")]
    wide = [none | s | f | {"channel": s["channel"]} | r for s in model.summary for f in model.drivers(s["channel"]) or [{}] for r in curve]
    assert not differences(df, _rows(wide, df.columns))
    df = jobs.attach_arpu(spark, folder)
    both = [w | {"arpu": a["arpu_t"]} for w in wide for a in model.table("arpu_curve") if a["month_index"] == w["month_index"]]
    assert not differences(df, _rows(both, df.columns))


def test_single_steps(spark, case):
    folder, model = case
    google, meta = len(model.table("google_ads_daily")), len(model.table("meta_ads_daily"))
    for name, rows in (("normalize_google", model.ads[:google]), ("normalize_meta", model.ads[google:])):
        df = getattr(jobs, name)(spark, folder)
        assert df.count() == len(rows) in (google, meta) and not differences(df, _rows(rows, df.columns))
    assert not differences(jobs.cohort_month(spark, folder), [(r["date"], month_of(r["date"])) for r in model.ads])
    df = jobs.attach_finance_drivers(spark, folder)
    wide = [s | f | {"channel": s["channel"]} for s in model.summary for f in model.drivers(s["channel"]) or [{}]]
    assert not differences(df, _rows(wide, df.columns))
    revenue = [(s["cohort"], s["channel"], month, None if s["new_customers"] is None else s["new_customers"] * r * a)
               for s in model.summary for month, r, a in model.months(None)]
    assert not differences(jobs.revenue(spark, folder), revenue)


def test_payback_steps(spark, case):
    folder, model = case
    keyed = [r for r in model.cohorts if r["cohort"] is not None and r["channel"] is not None]
    df = jobs.attach_cac_to_months(spark, folder)
    months = [r if r in keyed else r | {"cac": None} for r in model.cohorts]
    assert not differences(df, _rows(months, df.columns))
    paid = [r for r in keyed if None not in (r["cac"], r["cum_cm_per_customer_cohort"]) and r["cum_cm_per_customer_cohort"] >= r["cac"]]
    df = jobs.paid_back_months(spark, folder)
    assert not differences(df, _rows(paid, df.columns))
    df = jobs.payback_month(spark, folder)
    assert not differences(df, _rows([r for r in model.ltv if r["payback_month"] is not None], df.columns))
    df = jobs.cohort_payback_curve(spark, folder)
    known = lambda r: None not in (r["cac"], r["cum_cm_per_customer_cohort"])
    curve = [r | {
        "cm_minus_cac": r["cum_cm_per_customer_cohort"] - r["cac"] if known(r) else None,
        "paid_back": r["cum_cm_per_customer_cohort"] >= r["cac"] if known(r) else None,
    } for r in keyed]
    assert not differences(df, _rows(curve, df.columns))


def test_activity_needs_no_drivers(spark, case):
    folder, model = case
    df = jobs.active_customers(spark, folder)
    expected = [
        (s["cohort"], s["channel"], month, None if s["new_customers"] is None else s["new_customers"] * r)
        for s in model.summary
        for month, r, _ in model.months(None)
    ]
    assert not differences(df, expected)


def test_duplicates(spark, case):
    folder, model = case
    grains = {}
    for feed, table, keys, segment in (
        ("google", "google_ads_daily", ["customer_id", "campaign_id", "ad_group_id", "ad_id"], ["network", "device"]),
        ("meta", "meta_ads_daily", ["account_id", "campaign_id", "adset_id", "ad_id"], ["placement"]),
    ):
        for r in model.table(table):
            parts = [r[c] for c in segment]
            key = (feed, r["date"], *[r[k] for k in keys], None if None in parts else "/".join(parts))
            grains.setdefault(key, []).append(r)
    expected = [
        (*key, len(rows), len({r["extracted_at"] for r in rows}), len(rows) - len({tuple(r.values()) for r in rows}))
        for key, rows in grains.items()
        if len(rows) > 1
    ]
    assert not differences(jobs.duplicate_fact_rows(spark, folder), expected)


def test_freshness_and_keys(spark, case):
    folder, model = case
    expected = []
    for feed, table in (("google", "google_ads_daily"), ("meta", "meta_ads_daily")):
        rows = model.table(table)
        month, last = (month_of(pick(r["date"] for r in rows)) for pick in (min, max))
        while month <= last:
            own = [r for r in rows if month_of(r["date"]) == month]
            missing = (later(month, 1) - month).days - len({r["date"] for r in own})
            expected.append((feed, month, len(own), missing, max((r["extracted_at"] for r in own), default=None)))
            month = later(month, 1)
    assert not differences(jobs.feed_freshness(spark, folder), expected)
    keys = jobs.assumption_key_check(spark, folder).collect()
    for table in ("finance_drivers", "retention_curve", "arpu_curve"):
        assert sum(r["rows"] for r in keys if r.table_name == table) == len(model.table(table))
    channels = {r["channel"] for r in model.ads}
    assert all(r.matched == (r.key in channels) for r in keys if r.table_name == "finance_drivers")


def test_reconciliations_hold(spark, case):
    spend = jobs.spend_reconciliation(spark, case[0])
    assert spend.count() == len(case[1].summary) and not spend.where("NOT matches OR matches IS NULL").count()
    margins = jobs.margin_reconciliation(spark, case[0])
    repeated = len({r["channel"] for r in case[1].table("finance_drivers")}) < len(case[1].table("finance_drivers"))
    assert margins.count() == len(case[1].ltv)
    assert repeated or not margins.where("NOT matches").count()


def test_budget_shift_keeps_the_total(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    rows = jobs.budget_shift(spark, folder).collect()
    known = {(r["cohort"], r["channel"]): r for r in Model(folder).ltv}
    three = {"Google Ads - Search", "Meta Ads", "Google Ads - YouTube"}
    returns = {key for key, r in known.items() if key[1] in three and r["ltv_to_cac"] is not None}
    cohorts = {cohort for cohort, _ in returns if all((cohort, channel) in returns for channel in three)}
    assert cohorts and {(r.shift_pct, r.cohort) for r in rows} == {(p, c) for p in (10, 15) for c in cohorts}
    for shift in {(r.shift_pct, r.cohort) for r in rows}:
        own = [r for r in rows if (r.shift_pct, r.cohort) == shift]
        assert len(own) == 3
        assert sum(r.new_spend for r in own) == pytest.approx(float(sum(r.spend for r in own)))
        for r in own:
            of = known[r.cohort, r.channel]
            assert r.customers_change == pytest.approx((r.new_spend - float(r.spend)) / of["cac"], abs=1e-6)
            assert r.net_value_change == pytest.approx((r.new_spend - float(r.spend)) * (of["ltv_to_cac"] - 1), abs=1e-6)


def test_report_is_ordered(spark, case):
    df = jobs.report_order(spark, case[0])
    ordered = sorted(case[1].ltv, key=lambda r: (r["cohort"], r["channel"].encode()))
    assert not differences(df, _rows(ordered, df.columns), ordered=True)


def test_dropped_views_are_reported(spark, case):
    removed = {r.removed: r.rows for r in jobs.drop_views(spark, case[0]).collect()}
    assert removed["stg_removed.ltv_cac"] == len(case[1].ltv) and len(removed) == 5
    assert not spark.catalog.tableExists("stg_removed.ltv_cac")
