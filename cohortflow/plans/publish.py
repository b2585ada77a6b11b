"""Storing the five outputs, publishing them under stable names, and removing them.

Each output is a table ``<namespace>.<name>_by_month``, partitioned by its
month column so that a refresh can replace single months, and a lasting view
``<namespace>.<name>`` over it, which has the output's own columns in their
order, each with its description as a comment. Every session on the same
catalog can read the views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.metrics import cohort_month
from cohortflow.operators.dictionary import DESCRIPTIONS
from cohortflow.plans.pipeline import OUTPUT_NAMES
from cohortflow.sources.tables import drop_staging, stage_table, swap_in

# Month column each stored output is partitioned by. Every join, grouping and
# window behind an output stays within one such month. The daily fact table
# gets a delivery-month column for this; its published view leaves it out.
OUTPUT_PARTITIONS = {
    "ads_daily": "month",
    "monthly_channel_summary": "cohort",
    "monthly_cohorts": "cohort",
    "ltv_cac": "cohort",
    "channel_campaign_monthly_pnl": "month",
}


def view_name(namespace: str, name: str) -> str:
    return f"{namespace}.{name}"


def table_name(namespace: str, name: str) -> str:
    return f"{namespace}.{name}_by_month"


def storage_frame(name: str, df: DataFrame) -> DataFrame:
    """An output laid out for storage: partition column present, rows clustered by it.

    Rows are rebalanced by their month: one hash shuffle, after which each
    write task holds one month (or a slice of one) and writes one file into
    it. Adaptive execution splits a month larger than the advisory partition
    size over several tasks and merges small ones, so a month holding a large
    share of the facts never lands in one task. The fact table gets its
    delivery-month column first.
    """
    if name == "ads_daily":
        df = df.withColumn("month", cohort_month("date"))
    return df.hint("rebalance", OUTPUT_PARTITIONS[name])


def publish_output(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Replace the stored table of one output whole and publish it; returns the view.

    The view reads the staging table while the stored one is replaced, so
    readers find it at any time.
    """
    spark, view, table, partition_by = df.sparkSession, view_name(namespace, name), table_name(namespace, name), [OUTPUT_PARTITIONS[name]]
    described = df.select(*[F.col(c).alias(c, metadata={"comment": DESCRIPTIONS.get(c, "")}) for c in df.columns])
    selected = ", ".join(f"`{column}`" for column in df.columns)

    def show(source: str) -> None:
        # Replacing a view drops it for a moment; altering it doesn't.
        change = f"ALTER VIEW {view} AS" if spark.catalog.tableExists(view) else f"CREATE VIEW {view} AS"
        spark.sql(f"{change} SELECT {selected} FROM {source}")

    show(stage_table(storage_frame(name, described), table, partition_by))
    swap_in(spark, table, partition_by)
    show(table)
    drop_staging(spark, table)
    return spark.table(view)


def publish_views(outputs: dict[str, DataFrame], namespace: str = "stg") -> dict[str, DataFrame]:
    """Store and publish the outputs, replacing earlier ones; returns the views by output name."""
    return {name: publish_output(outputs[name], namespace, name) for name in OUTPUT_NAMES}


def drop_views(spark: SparkSession, namespace: str = "stg") -> dict[str, int]:
    """Remove the published outputs, dependents first; missing ones are skipped.

    Returns the removed views with the rows that each had.
    """
    removed = {}
    for name in reversed(OUTPUT_NAMES):
        view = view_name(namespace, name)
        if spark.catalog.tableExists(view):
            removed[view] = spark.table(view).count()
            spark.sql(f"DROP VIEW {view}")
        spark.sql(f"DROP TABLE IF EXISTS {table_name(namespace, name)}")
    return removed
