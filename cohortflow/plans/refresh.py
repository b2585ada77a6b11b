"""Full and incremental refresh of the stored outputs.

``refresh_unit_economics`` is the whole run: load the five inputs, rebuild
the five outputs from the freshly loaded tables, store and publish them. All
five inputs are parsed into staging tables before any is swapped in, so an
input that fails to parse stops the run before any table changes. Every step
replaces its target whole, so a run stopped at any point and started again
ends in the same state.

``refresh_changed_months`` recomputes only the delivery months whose feed
rows changed. This is exact because every join, grouping and window behind
an output stays within one month: a month's output rows depend only on that
month's fact rows and the (unchanged) assumptions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.plans.pipeline import OUTPUT_NAMES, build
from cohortflow.plans.publish import (
    OUTPUT_PARTITIONS,
    publish_views,
    storage_frame,
    table_name,
    view_name,
)
from cohortflow.session import Kept, setting
from cohortflow.sources import files
from cohortflow.sources.inputs import INPUT_NAMES, AdInputs
from cohortflow.sources.tables import by_month, drop_staging, stage_table, swap_in

# Where each input is stored.
INPUT_TABLES = {
    "google_ads_daily": "raw.google_ads_daily",
    "meta_ads_daily": "raw.meta_ads_daily",
    "finance_drivers": "assumptions.finance",
    "retention_curve": "assumptions.retention",
    "arpu_curve": "assumptions.arpu",
}

_READERS = {
    "google_ads_daily": files.read_google_ads,
    "meta_ads_daily": files.read_meta_ads,
    "finance_drivers": files.read_finance_drivers,
    "retention_curve": files.read_retention_curve,
    "arpu_curve": files.read_arpu_curve,
}


def refresh_unit_economics(
    spark: SparkSession,
    sources: dict[str, str],
    namespace: str = "stg",
    input_tables: dict[str, str] = INPUT_TABLES,
    fmt: str | None = None,
) -> DataFrame:
    """Load the five inputs, rebuild, store and publish the outputs.

    ``sources`` maps each input name to its files, CSV or Parquet as they
    are, or all of format ``fmt``. Returns the published campaign P&L.
    """
    for name in INPUT_NAMES:
        source = _READERS[name](spark, sources[name], fmt)
        stage_table(by_month(source) if "date" in source.columns else source, input_tables[name])
    for name in INPUT_NAMES:
        swap_in(spark, input_tables[name])
        drop_staging(spark, input_tables[name])
    with Kept(spark) as keep:
        outputs = build(AdInputs.from_tables(spark, input_tables), keep, keep_projection=True).outputs()
        return publish_views(outputs, namespace)["channel_campaign_monthly_pnl"]


def published_outputs(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """The published views by output name, as other sessions may have changed them since this one last looked."""
    for name in OUTPUT_NAMES:
        spark.catalog.refreshTable(table_name(namespace, name))
    return {name: spark.table(view_name(namespace, name)) for name in OUTPUT_NAMES}


def in_months(column: str, months: list[dt.date | None]) -> Column:
    """``column`` falls in one of the listed months, None being that of NULL dates; ranges push down to the scan.

    Months in a row are one range, so that years of them cost a row no more than one.
    """
    col = F.col(column)
    runs: list[list[dt.date]] = []
    for month in sorted({m for m in months if m is not None}):
        if runs and 12 * (month.year - runs[-1][1].year) + month.month - runs[-1][1].month == 1:
            runs[-1][1] = month
        else:
            runs.append([month, month])
    ranges = [(col >= F.lit(first)) & (col < F.add_months(F.lit(last), 1)) for first, last in runs]
    return reduce(Column.__or__, ranges + [col.isNull()] * (None in months), F.lit(False))


def _month_starts(months: list) -> list[dt.date | None]:
    starts = {None if m is None else (m if isinstance(m, dt.date) else dt.date.fromisoformat(str(m))).replace(day=1) for m in months}
    return sorted(starts, key=lambda m: (m is not None, m))


def _replace_months(df: DataFrame, table: str, column: str, months: list[dt.date | None], having: DataFrame) -> None:
    """Put the rows of ``df`` in place of those that ``table`` has for ``months``.

    ``having`` has the same months in ``column`` as ``df``, and may be smaller. Months with new rows are overwritten one folder at a time, so readers
    never miss one; months without any are then dropped.
    """
    spark = df.sparkSession
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    # At most one row per listed month.
    left = {row[0] for row in having.where(in_months(column, months)).select(column).distinct().collect()}
    for month in months:
        if month not in left:
            value = "NULL" if month is None else f"DATE'{month}'"
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = {value})")


def refresh_changed_months(
    spark: SparkSession, inputs: AdInputs, months: list, namespace: str = "stg"
) -> DataFrame:
    """Recompute the stored outputs for the listed delivery months only.

    Rows of the listed months are rebuilt from the current feeds; months that
    no longer have feed rows lose their stored rows; every other month's
    stored partitions are left untouched. None stands for the rows without a
    date. Rerunning with the same months changes nothing. Returns the published ltv_cac.
    """
    starts = _month_starts(months)
    if starts:
        changed = AdInputs(
            google=inputs.google.where(in_months("date", starts)),
            meta=inputs.meta.where(in_months("date", starts)),
            finance=inputs.finance,
            retention=inputs.retention,
            arpu=inputs.arpu,
        )
        with Kept(spark) as keep:
            built = build(changed, keep, keep_projection=True)
            for name, df in built.outputs().items():
                # The campaign months tell which months have facts, without another pass over the feeds.
                having = built.campaign_month_totals if name == "ads_daily" else df
                _replace_months(storage_frame(name, df), table_name(namespace, name), OUTPUT_PARTITIONS[name], starts, having)
    return spark.table(view_name(namespace, "ltv_cac"))
