"""From the two platform exports to one daily fact table.

Each platform has its own column names; a mapping per platform says which
export column feeds each of the eight common fact columns. Values are copied
unchanged: no trimming, case folding, currency conversion or NULL filling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.schemas import ADS_DAILY_COLUMNS

# Common fact column -> export column, per platform.
GOOGLE_FACT_COLUMNS = {c: c for c in ADS_DAILY_COLUMNS}
# Meta's own ``conversions`` counts every conversion event; purchases are the
# feed's real conversions, so they take its place.
META_FACT_COLUMNS = {
    **{c: c for c in ADS_DAILY_COLUMNS},
    "conversions": "purchases",
    "conversion_value": "purchase_value",
}


def normalize(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Project an export onto the common fact columns, in their order.

    A ``select`` (not a rename) so that an export column that is replaced,
    like Meta's ``conversions``, never survives next to its replacement.
    """
    return df.select(*[F.col(mapping[c]).alias(c) for c in ADS_DAILY_COLUMNS])


def normalize_google(df: DataFrame) -> DataFrame:
    """The eight common fact columns of each Google row."""
    return normalize(df, GOOGLE_FACT_COLUMNS)


def normalize_meta(df: DataFrame) -> DataFrame:
    """The eight common fact columns of each Meta row, purchases as conversions."""
    return normalize(df, META_FACT_COLUMNS)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Stack normalized feeds by column name, keeping every row."""
    return reduce(DataFrame.unionByName, feeds)


def ads_daily(google: DataFrame, meta: DataFrame) -> DataFrame:
    """One daily fact table from both platforms; row count is the sum of both."""
    return union_feeds(normalize_google(google), normalize_meta(meta))
