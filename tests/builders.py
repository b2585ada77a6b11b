"""Small input tables built inside the tests.

Rows are given as (date, channel, campaign_id, spend, new_customers,
conversions, conversion_value); the remaining export columns get fixed
placeholder values. All of it is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cohortflow.schemas import (
    ARPU_CURVE_SCHEMA,
    FINANCE_DRIVERS_SCHEMA,
    GOOGLE_ADS_SCHEMA,
    META_ADS_SCHEMA,
    RETENTION_CURVE_SCHEMA,
)
from cohortflow.sources.inputs import AdInputs

EXTRACTED = dt.datetime(2024, 6, 1, 12, 0, 0)


def _d(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def _day(value):
    return None if value is None else dt.date.fromisoformat(value)


def google_feed(spark: SparkSession, rows, ad_id: str = "a1") -> DataFrame:
    data = [
        (
            _day(date), "123-456-7890", campaign, f"{campaign} name", "g1", "group", ad_id, "ad",
            "SEARCH", "MOBILE", channel, "USD", 100, 10, _d(spend), conversions,
            _d(value), customers, 0, "purchase", EXTRACTED,
        )
        for date, channel, campaign, spend, customers, conversions, value in rows
    ]
    return spark.createDataFrame(data, GOOGLE_ADS_SCHEMA)


def meta_feed(spark: SparkSession, rows, decoy_conversions: int = 99) -> DataFrame:
    """Meta rows: the fact conversions go to ``purchases``; ``conversions`` is a decoy."""
    data = [
        (
            _day(date), "act_1", campaign, f"{campaign} name", "s1", "set", "a1", "ad",
            "OUTCOME_SALES", "facebook_feed", channel, "USD", 100, 80, 10, decoy_conversions,
            5, _d(spend), conversions, _d(value), 0, 0, customers, 0, "purchase", EXTRACTED,
        )
        for date, channel, campaign, spend, customers, conversions, value in rows
    ]
    return spark.createDataFrame(data, META_ADS_SCHEMA)


def finance(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([tuple(map(_num, r)) for r in rows], FINANCE_DRIVERS_SCHEMA)


def _num(v):
    return float(v) if isinstance(v, int) else v


def retention(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame([(m, _num(r)) for m, r in pairs], RETENTION_CURVE_SCHEMA)


def arpu(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame([(m, _num(a)) for m, a in pairs], ARPU_CURVE_SCHEMA)


# The golden case: three channels over three months, one deliberate repeat.
GOLDEN_GOOGLE = [
    ("2024-01-03", "search", "c1", 300, 10, 12, 900),
    ("2024-01-31", "search", "c2", 120, 0, 1, 60),
    ("2024-01-10", "video", "c1", 210, 5, 6, 420),
    ("2024-01-10", "video", "c1", 210, 5, 6, 420),
    ("2024-02-01", "search", "c1", 100, 10, 10, 500),
    ("2024-02-29", "video", "c1", 1050, 10, 10, 525),
    ("2024-03-05", "search", "c1", 50, 0, 0, 0),
    ("2024-03-06", "video", "c1", 0, 4, 4, 200),
    ("2024-03-07", "display", "c4", 80, 2, 2, 160),
    ("2024-03-08", None, "c5", 10, 1, 1, 30),
]
GOLDEN_META = [
    ("2024-01-15", "social", "c3", 700, 10, 9, 1400),
    ("2024-02-10", "social", "c3", 500, 10, 10, 1000),
]
GOLDEN_DRIVERS = [
    ("search", 0.50, 6, 0.10, 0.10),
    ("video", 0.50, 6, 0.10, 0.10),
    ("social", 0.65, 8, 0.05, 0.20),
    ("DEFAULT", 0.55, 5, 0.05, 0.05),
]
GOLDEN_RETENTION = [(0, 1.0), (1, 0.5), (2, 0.25), (3, 0.1)]
GOLDEN_ARPU = [(0, 100), (1, 100), (2, 100), (4, 100)]


def golden_inputs(spark: SparkSession, **overrides) -> AdInputs:
    parts = {
        "google": google_feed(spark, GOLDEN_GOOGLE),
        "meta": meta_feed(spark, GOLDEN_META),
        "finance": finance(spark, GOLDEN_DRIVERS),
        "retention": retention(spark, GOLDEN_RETENTION),
        "arpu": arpu(spark, GOLDEN_ARPU),
    }
    parts.update(overrides)
    return AdInputs(**parts)


def rows_by(df: DataFrame, *keys: str) -> dict:
    """Rows of ``df`` as dicts, keyed by the tuple of ``keys``."""
    out = {}
    for row in df.collect():
        d = row.asDict()
        out[tuple(d[k] for k in keys)] = d
    return out
