"""Jobs on single campaigns, restated rows and channel names, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from cohortflow.operators import quality as QA
from cohortflow.plans import jobs
from tests.builders import finance
from tests.compare import differences
from tests.model import Model, later, month_of, over, total


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, test_data_dir):
    folder = os.path.join(test_data_dir, request.param)
    return folder, Model(folder)


def _feeds(model):
    return [("google", model.table("google_ads_daily")), ("meta", model.table("meta_ads_daily"))]


def test_flights(spark, case):
    expected = []
    for feed, rows in _feeds(case[1]):
        campaigns = defaultdict(lambda: defaultdict(list))
        for r in rows:
            campaigns[r["campaign_id"]][r["date"]].append(r)
        for campaign, days in campaigns.items():
            shown = sorted(day for day, own in days.items() if any(r["impressions"] > 0 for r in own))
            flights = []
            for day in shown:
                if flights and day - flights[-1][-1] == dt.timedelta(1):
                    flights[-1].append(day)
                else:
                    flights.append([day])
            for flight in flights:
                own = [r for day in flight for r in days[day]]
                spend, n = total(r["spend"] for r in own), total(r["new_customers"] for r in own)
                expected.append((feed, campaign, flight[0], flight[-1], len(flight), spend, n, over(spend, n)))
    assert not differences(jobs.campaign_flights(spark, case[0]), expected)


def test_alerts(spark, case):
    days = defaultdict(Decimal)
    for r in case[1].ads:
        days[r["campaign_id"], r["date"]] += r["spend"]
    months = defaultdict(lambda: defaultdict(list))
    for (campaign, day), spend in days.items():
        if spend > 0:
            months[campaign][month_of(day)].append(spend)
    found = {(r.campaign_id, r.date): r for r in jobs.campaign_alerts(spark, case[0]).collect()}
    for (campaign, day), spend in days.items():
        before = sorted(s for back in (1, 2, 3) for s in months[campaign][later(month_of(day), -back)])
        r = found.pop((campaign, day), None)
        assert (r is not None) == (spend > 0 and len(before) >= 20)
        if r:
            n = len(before)
            for quartile, place in ((r.lower_quartile, n / 4), (r.upper_quartile, 3 * n / 4)):
                assert float(before[max(0, int(place - 1) - 1)]) <= quartile <= float(before[min(n - 1, int(place + 1))])
            far = (r.upper_quartile / r.lower_quartile) ** 3
            assert r.spend == spend and r.alert == (not r.lower_quartile / far <= float(spend) <= r.upper_quartile * far)
    assert not found


def test_cost_drivers(spark, case):
    rows = case[1].totals(["month", "channel", "campaign_id"], ["spend", "new_customers"])
    by_month = defaultdict(dict)
    for r in rows:
        by_month[r["month"], r["channel"]][r["campaign_id"]] = (float(r["spend"] or 0), r["new_customers"] or 0)
    expected = []
    for (month, channel), now in by_month.items():
        before = by_month.get((later(month, -1), channel), {})
        spends, customers = ([sum(x[i] for x in side.values()) for side in (before, now)] for i in (0, 1))
        if min(customers) <= 0:
            continue
        cost = [s / n for s, n in zip(spends, customers, strict=True)]
        effects = []
        for campaign in {*before, *now}:
            (s0, n0), (s1, n1) = before.get(campaign, (0, 0)), now.get(campaign, (0, 0))
            w0, w1 = n0 / customers[0], n1 / customers[1]
            dearer = (w0 + w1) / 2 * (s1 / n1 - s0 / n0) if n0 > 0 and n1 > 0 else 0.0
            middle = sum(cost) / 2
            mix = (s1 / customers[1] - w1 * middle) - (s0 / customers[0] - w0 * middle) - dearer
            effects.append((month, channel, campaign, cost[1] - cost[0], dearer, mix))
        assert sum(e[4] + e[5] for e in effects) == pytest.approx(cost[1] - cost[0], abs=1e-6)
        expected += effects
    assert not differences(jobs.cac_change_drivers(spark, case[0]), expected)


@pytest.mark.parametrize("as_of", [dt.datetime(2024, 7, 1), dt.datetime(2019, 1, 1)])
def test_feeds_at_a_past_moment(spark, case, as_of):
    low = lambda values: [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in values]
    expected = []
    for feed, rows in _feeds(case[1]):
        google = feed == "google"
        names = ["customer_id", "ad_group_id", "network", "device"] if google else ["account_id", "adset_id", "placement"]
        latest = {}
        for r in rows:
            moment = r["extracted_at"].replace(tzinfo=None)
            if moment <= as_of:
                won = (r["conversions"], r["conversion_value"]) if google else (r["purchases"], r["purchase_value"])
                row = (r["date"], r["channel"], r["campaign_id"], r["ad_id"], r["spend"], r["new_customers"], *won)
                order = (moment, low([r["spend"], r["new_customers"], *won, r["channel"]]))
                key = tuple(r[c] for c in ["date", "campaign_id", "ad_id", *names])
                latest[key] = max(latest.get(key, (order, row)), (order, row), key=lambda x: x[0])
        expected += [row for _, row in latest.values()]
    assert not differences(jobs.feeds_as_of(spark, case[0], as_of), expected)


def test_late_spend(spark, case):
    came = defaultdict(lambda: defaultdict(float))
    for _, rows in _feeds(case[1]):
        for r in rows:
            came[r["channel"], month_of(r["date"])][month_of(r["extracted_at"].date())] += float(r["spend"])
    first, last = min(m for _, m in came), max(e for own in came.values() for e in own)
    before = lambda key, end: sum(s for e, s in came[key].items() if e < end) if key in came else 0.0
    apart = lambda a, b: (a.year - b.year) * 12 + a.month - b.month
    expected = []
    # A dozen of the moments are enough for a loop as slow as this.
    moments = [later(first, i) for i in range(1, apart(last, first) + 1)][::6]
    for as_of in moments:
        months = [later(first, i) for i in range(apart(as_of, first))]
        growth = {}
        for channel in {c for c, _ in came}:
            for k in range(len(months)):
                done = [m for m in months if apart(as_of, m) >= k + 2]
                sums = [sum(before((channel, m), later(m, k + 1 + i)) for m in done) for i in (0, 1)]
                growth[channel, k] = sums[1] / sums[0] if sums[0] else 1.0
        for (channel, month), own in list(came.items()):
            if month < as_of and min(own) < as_of:
                forecast = known = before((channel, month), as_of)
                for k in range(apart(as_of, month) - 1, len(months)):
                    forecast *= growth[channel, k]
                expected.append((as_of, month, channel, Decimal(f"{known:.2f}"), forecast, Decimal(f"{sum(own.values()):.2f}")))
    assert not differences(jobs.late_spend_forecast(spark, case[0]).where(f"as_of IN ({', '.join(f'DATE{str(m)!r}' for m in moments)})"), expected)


def test_forecasts_are_nearer_than_what_was_known(spark, test_data_dir):
    # Months that are now complete, seen from the start of the next one.
    rows = jobs.late_spend_forecast(spark, os.path.join(test_data_dir, "sf0.01")).where("cohort < '2024-06-01' AND as_of = add_months(cohort, 1)").collect()
    rows = [r for r in rows if r.as_of >= dt.date(2021, 1, 1)]
    known, forecast = (sum(abs(float(r[c]) - float(r.latest_spend)) for r in rows) for c in ("known_spend", "forecast_spend"))
    assert forecast < 0.8 * known


def test_misspelled_names(spark):
    drivers = finance(spark, [(name, 0, 0, 0, 0) for name in ("Meta Ads", "Google Ads - Search", "TikTok", "TikTak", "DEFAULT", "Meta Ads")])
    names = {
        " meta\t ads ": ("Meta Ads", 0), "META ADD": ("Meta Ads", 1), "Meat Ads": ("Meta Ads", 2), "Mta Adss": ("Meta Ads", 2), "Meta": (None, None),
        "Tiktk": (None, None), "tiktoc": ("TikTok", 1), "default": (None, None), "": (None, None), "  ": (None, None), None: (None, None),
        "google ads  - search": ("Google Ads - Search", 0), "Google Ads - Sarch": ("Google Ads - Search", 1), "x" * 500: (None, None),
    }
    found = QA.channel_name_repair(spark.createDataFrame([(n,) for n in names], "channel string"), drivers)
    assert {r.channel: (r.suggested_channel, r.edits) for r in found.collect()} == names


def test_repair_covers_all_unmatched_channels(spark, case):
    known = {r["channel"] for r in case[1].table("finance_drivers")}
    found = {r.channel: r.suggested_channel for r in jobs.channel_name_repair(spark, case[0]).collect()}
    assert set(found) == {r["channel"] for r in case[1].ads} - known
    assert found["Google Ads - Display"] is None
