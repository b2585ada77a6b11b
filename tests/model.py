"""The unit economics once more, in plain Python over lists of rows, to check the jobs against.

Written for small tables: every step follows the definition of a figure and
nothing is shared or rearranged for speed.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal
from functools import cached_property

import pyarrow.parquet as pq


def month_of(day):
    return day and day.replace(day=1)


def later(month, n):
    at = month.year * 12 + month.month - 1 + n
    return dt.date(at // 12, at % 12 + 1, 1)


def total(values):
    known = [v for v in values if v is not None]
    return sum(known[1:], known[0]) if known else None


def over(a, b):
    return None if a is None or b is None or b <= 0 else float(a) / float(b)


class Model:
    """All outputs over the tables of a folder, as lists of dicts."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._tables: dict[str, list[dict]] = {}

    def table(self, name: str) -> list[dict]:
        if name not in self._tables:
            self._tables[name] = pq.read_table(os.path.join(self._folder, f"{name}.parquet")).to_pylist()
        return self._tables[name]

    @cached_property
    def ads(self) -> list[dict]:
        common = ["date", "channel", "campaign_id", "ad_id", "spend", "new_customers"]
        google = [{c: r[c] for c in [*common, "conversions", "conversion_value"]} for r in self.table("google_ads_daily")]
        meta = [
            {**{c: r[c] for c in common}, "conversions": r["purchases"], "conversion_value": r["purchase_value"]}
            for r in self.table("meta_ads_daily")
        ]
        return google + meta

    def totals(self, keys, columns) -> list[dict]:
        groups = defaultdict(list)
        for r in self.ads:
            groups[tuple(month_of(r["date"]) if k in ("cohort", "month") else r[k] for k in keys)].append(r)
        return [dict(zip(keys, key)) | {c: total(r[c] for r in rows) for c in columns} for key, rows in groups.items()]

    @cached_property
    def summary(self) -> list[dict]:
        rows = self.totals(["cohort", "channel"], ["new_customers", "spend"])
        return [r | {"cac": over(r["spend"], r["new_customers"])} for r in rows]

    def months(self, channel) -> list[tuple]:
        """(month, retention, revenue per user) of the shared curves."""
        return [
            (r["month_index"], r["retention_rate_t"], a["arpu_t"])
            for r in self.table("retention_curve")
            for a in self.table("arpu_curve")
            if r["month_index"] == a["month_index"]
        ]

    def drivers(self, channel) -> list[dict]:
        return [f for f in self.table("finance_drivers") if channel is not None and f["channel"] == channel]

    @cached_property
    def cohorts(self) -> list[dict]:
        rows = []
        for s in self.summary:
            own = []
            for f in self.drivers(s["channel"]) or [None]:
                for month, r, a in self.months(s["channel"]):
                    n = s["new_customers"]
                    x = {**s, "month_index": month, "retention_rate": r, "arpu": a}
                    x["active_customers"] = None if n is None else n * r
                    x["revenue"] = None if n is None else n * r * a
                    margin = per_customer = None
                    if f:
                        g, v = f["gross_margin_pct"], f["variable_cost_per_order"]
                        fee, back = f["payment_processing_fee_pct"], f["refund_rate_pct"]
                        if n is not None:
                            net = x["revenue"] * (1 - back)
                            x |= {"refunds": x["revenue"] * back, "net_revenue": net, "cogs": net - net * g}
                            x |= {"gross_profit": net * g, "payment_fees": net * fee, "variable_costs": n * r * v}
                            margin = net * g - net * fee - n * r * v
                            if n > 0:
                                per_customer = r * a * (1 - back) * (g - fee) - r * v
                    own.append(x | {"contribution_margin": margin, "cm_per_customer": per_customer})
            for x in own:
                upto = total(y["cm_per_customer"] for y in own if y["month_index"] <= x["month_index"])
                rows.append(x | {"cum_cm_per_customer_cohort": upto})
        return rows

    @cached_property
    def ltv(self) -> list[dict]:
        groups = defaultdict(list)
        for r in self.cohorts:
            if r["cohort"] is not None and r["channel"] is not None:
                groups[r["cohort"], r["channel"]].append(r)
        rows = []
        for (cohort, channel), own in groups.items():
            value, cac = total(r["cm_per_customer"] for r in own), own[0]["cac"]
            paid = [r["month_index"] for r in own if None not in (cac, r["cum_cm_per_customer_cohort"]) and r["cum_cm_per_customer_cohort"] >= cac]
            payback, ratio = min(paid, default=None), over(value, cac)
            score = (ratio - 1) / payback if ratio is not None and payback else None
            rows.append({
                "cohort": cohort, "channel": channel, "ltv_per_customer": value, "cac": cac, "ltv_to_cac": ratio,
                "payback_month": payback, "horizon_months": len(own), "priority_score": score,
            })
        for r in rows:
            scores = [x["priority_score"] for x in rows if x["cohort"] == r["cohort"] and x["priority_score"] is not None]
            mine = r["priority_score"]
            r["channel_rank"] = 1 + (len(scores) if mine is None else sum(s > mine for s in scores))
        return rows

    @cached_property
    def campaigns(self) -> list[dict]:
        rows = self.totals(["month", "channel", "campaign_id"], ["spend", "new_customers", "conversions", "conversion_value"])
        known = {(r["cohort"], r["channel"]): r for r in self.ltv}
        empty = dict.fromkeys(["ltv_per_customer", "cac", "ltv_to_cac", "payback_month", "priority_score"])
        done = []
        for r in rows:
            of = known.get((r["month"], r["channel"]), empty)
            n, value = r["new_customers"], of["ltv_per_customer"]
            dollars = None if n is None or value is None else n * value
            done.append(r | {c: of[c] for c in ("ltv_per_customer", "ltv_to_cac", "payback_month", "priority_score")} | {
                "attributed_revenue": r["conversion_value"], "roas": over(r["conversion_value"], r["spend"]),
                "cac_campaign": over(r["spend"], n), "cac_cohort": of["cac"],
                "ltv_dollars": dollars if n is not None and n > 0 else None,
                "net_value_created": None if dollars is None else dollars - float(r["spend"]),
            })
        return done

    @cached_property
    def cash(self) -> list[dict]:
        margins, spends = defaultdict(list), defaultdict(list)
        for r in self.cohorts:
            margins[later(r["cohort"], r["month_index"]), r["channel"]].append(r["contribution_margin"])
        for r in self.summary:
            spends[r["cohort"], r["channel"]].append(r["spend"])
        rows, balance = [], defaultdict(float)
        for month, channel in sorted({*margins, *spends}, key=lambda k: (k[0], k[1] or "")):
            key, priced = (month, channel), bool(self.drivers(channel))
            margin, spend = float(total(margins[key]) or 0), total(spends[key]) or Decimal(0)
            balance[channel] += margin - float(spend)
            rows.append({
                "month": month, "channel": channel, "contribution_margin": margin if priced else None, "spend": spend,
                "net_cash": margin - float(spend) if priced else None, "balance": balance[channel] if priced else None,
            })
        return rows


class DefaultDrivers(Model):
    """Channels without drivers of their own take the default ones."""

    def drivers(self, channel):
        return super().drivers(channel) or super().drivers("DEFAULT")


class ChannelCurves(Model):
    """Each channel has curves of its own; one without has no months."""

    def months(self, channel):
        return [
            (r["month_index"], r["retention_rate_t"], a["arpu_t"])
            for r in self.table("channel_retention_curve")
            for a in self.table("channel_arpu_curve")
            if r["channel"] == a["channel"] == channel and r["month_index"] == a["month_index"]
        ]
