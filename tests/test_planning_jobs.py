"""Jobs that plan budgets and test assumptions, against plain Python over the same rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from cohortflow.plans import jobs
from tests.compare import differences
from tests.model import Model, later, over, total


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, test_data_dir):
    folder = os.path.join(test_data_dir, request.param)
    return folder, Model(folder)


def test_response(spark, case):
    model = case[1]
    summary = {(r["cohort"], r["channel"]): r for r in model.summary}
    curves = {}
    for channel in {c for _, c in summary}:
        own = [r for r in model.summary if r["channel"] == channel and r["spend"] > 0 and (r["new_customers"] or 0) > 0]
        if len({r["spend"] for r in own}) > 1:
            curves[channel] = np.polyfit([math.log(r["spend"]) for r in own], [math.log(r["new_customers"]) for r in own], 1)
    months = defaultdict(list)
    for r in jobs.channel_response(spark, case[0]).collect():
        months[r.cohort].append(r)
    wanted = {
        (r["cohort"], r["channel"]) for r in model.ltv
        if (r["ltv_per_customer"] or 0) > 0 and summary[r["cohort"], r["channel"]]["spend"] > 0 and 0 < curves.get(r["channel"], [0])[0] < 1
    }
    assert {(r.cohort, r.channel) for own in months.values() for r in own} == wanted != set()
    ltv = {(r["cohort"], r["channel"]): r["ltv_per_customer"] for r in model.ltv}
    for own in months.values():
        def value(r, spend):
            slope, start = curves[r.channel]
            return ltv[r.cohort, r.channel] * math.exp(start) * spend**slope

        for r in own:
            assert r.elasticity == pytest.approx(curves[r.channel][0]) and r.spend == summary[r.cohort, r.channel]["spend"]
            assert r.value == pytest.approx(value(r, float(r.spend))) and r.best_value == pytest.approx(value(r, r.best_spend))
            assert r.marginal_return == pytest.approx(own[0].marginal_return)
        assert sum(r.best_spend for r in own) == pytest.approx(float(sum(r.spend for r in own)))
        best = sum(r.best_value for r in own)
        assert best >= sum(r.value for r in own) * (1 - 1e-9)
        for a in own:  # no small move of budget does better
            for b in own:
                moved = 0.01 * min(a.best_spend, b.best_spend)
                if a is not b:
                    assert best >= best - a.best_value - b.best_value + value(a, a.best_spend - moved) + value(b, b.best_spend + moved)


def test_break_even(spark, case):
    model = case[1]
    margins = defaultdict(list)
    for r in model.cohorts:
        margins[r["cohort"], r["channel"]].append((r["month_index"], r["cm_per_customer"] or 0))
    flows = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for r in model.totals(["month", "channel", "campaign_id"], ["spend", "new_customers"]):
        if model.drivers(r["channel"]):
            own = flows[r["channel"], r["campaign_id"]]
            own[r["month"]][0] += float(r["spend"] or 0)
            for index, margin in margins[r["month"], r["channel"]]:
                own[later(r["month"], index)][1] += (r["new_customers"] or 0) * margin
    expected = []
    for key, own in flows.items():
        balance, lowest, even = 0.0, 0.0, None
        month = min(own)
        while month <= max(own):
            spend, margin = own.get(month, (0, 0))
            balance += margin - spend
            lowest = min(lowest, balance)
            even = None if balance < 0 else even or month
            month = later(month, 1)
        expected.append((*key, sum(x[0] for x in own.values()), sum(x[1] for x in own.values()), -lowest, even))
    df = jobs.campaign_break_even(spark, case[0])
    assert not differences(df.withColumn("spend", df["spend"].cast("double")), expected)
    dollars = defaultdict(float)
    for r in model.campaigns:
        dollars[r["channel"], r["campaign_id"]] += r["ltv_dollars"] or 0
    assert all(r.lifetime_margin == pytest.approx(dollars[r.channel, r.campaign_id], abs=1e-4) for r in df.collect())


class _Changed(Model):
    """A model whose column ``name`` is some percent higher."""

    def __init__(self, model, name, percent):
        super().__init__(model._folder)
        self._tables, self._name, self._percent = dict(model._tables), name, percent

    def table(self, name):
        rows = super().table(name)
        if not name.startswith(("finance", "retention", "arpu")):
            return rows
        change = lambda v: v * (1 + self._percent / 100)
        capped = lambda v: min(change(v), 1.0) if self._name == "retention_rate_t" else change(v)
        return [{k: capped(v) if k == self._name else v for k, v in r.items()} for r in rows]


def by_channel(model):
    """The summary of each channel: cohorts, mean and pooled LTV/CAC, cohorts that pay back, and their mean month."""
    summary = {(r["cohort"], r["channel"]): r for r in model.summary}
    groups = defaultdict(list)
    for r in model.ltv:
        groups[r["channel"]].append(r | {c: summary[r["cohort"], r["channel"]][c] for c in ("spend", "new_customers")})
    result = {}
    for channel, own in groups.items():
        known = [r for r in own if None not in (r["ltv_per_customer"], r["new_customers"], r["spend"])]
        ratios, paid = ([r[c] for r in own if r[c] is not None] for c in ("ltv_to_cac", "payback_month"))
        mean = lambda values: sum(values) / len(values) if values else None
        worth = total(r["new_customers"] * r["ltv_per_customer"] for r in known)
        result[channel] = (len(own), mean(ratios), over(worth, total(r["spend"] for r in known)), len(paid), mean(paid))
    return result


def test_ltv_cac_by_channel(spark, case):
    assert not differences(jobs.ltv_cac_by_channel(spark, case[0]), [(channel, *row) for channel, row in by_channel(case[1]).items()])


def test_sensitivity(spark, case):
    base, expected = by_channel(case[1]), []
    names = ["retention_rate_t", "arpu_t", "gross_margin_pct", "variable_cost_per_order", "payment_processing_fee_pct", "refund_rate_pct"]
    for name in names:
        for percent in (-10, 10):
            changed = by_channel(_Changed(case[1], name, percent))
            expected += [(name, percent, channel, base[channel][2], *row[2:]) for channel, row in changed.items()]
    assert not differences(jobs.assumption_sensitivity(spark, case[0]), expected)


def test_intervals_are_those_of_a_bootstrap(spark, case):
    model, rng = case[1], np.random.default_rng(0)
    ltv = {(r["cohort"], r["channel"]): r["ltv_per_customer"] for r in model.ltv}
    found = {r.channel: r for r in jobs.ltv_cac_intervals(spark, case[0]).collect()}
    base = by_channel(model)
    assert set(found) == set(base)
    for channel, r in found.items():
        if base[channel][2] is None:
            assert r.pooled_ltv_to_cac is r.lower is r.upper is None
            continue
        own = [a for a in model.ads if a["channel"] == channel and ltv.get((a["date"].replace(day=1), channel)) is not None]
        worth = np.array([(a["new_customers"] or 0) * ltv[a["date"].replace(day=1), channel] for a in own])
        spend = np.array([float(a["spend"]) for a in own])
        drawn = [rng.multinomial(len(own), np.full(len(own), 1 / len(own)), size=200) for _ in range(20)]
        low, high = np.percentile(np.concatenate([(w @ worth) / (w @ spend) for w in drawn]), [2.5, 97.5])
        assert max(abs(r.lower - low), abs(r.upper - high)) < 0.1 * (high - low)
        assert r.lower < r.pooled_ltv_to_cac < r.upper
