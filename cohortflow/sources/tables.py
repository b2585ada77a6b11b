"""Loading inputs into catalog tables, and replacing tables whole.

Every version of a table gets a folder of its own in the warehouse. The new
rows are written there first, under the name of a staging table, and only
then does the table's name move to them, by catalog operations alone. A bad
header or an unparseable value fails the write, with the old version still
in place. Since no folder is used twice, a load can be run again at any time:
after a stop, or from a new process whose catalog doesn't know the table.

A table whose columns stay the same is pointed at its new folder in one step,
so readers find it at any time. The version before stays for those that are
still reading it; older ones are removed if this run made them. Folders left
by other runs stay until an administrator removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions.metrics import cohort_month
from cohortflow.session import remove_folder, setting
from cohortflow.sources import files

STAGING_SUFFIX = "__staging"
_VERSIONS_KEPT = 2
# The folders that this run made for each table, the latest last.
_made: dict[str, list[str]] = {}


def ensure_namespace(spark: SparkSession, table_name: str) -> None:
    """Create the namespace of a qualified table name when it is missing."""
    parts = table_name.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(parts[:-1])}")


def staging_name(name: str) -> str:
    return f"{name}{STAGING_SUFFIX}"


def stage_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Write the rows of ``df`` to the staging table of ``name``; returns its name.

    This is the one pass over the input. Reading ``name`` itself is allowed,
    since the target is not written here.
    """
    ensure_namespace(df.sparkSession, name)
    staging = staging_name(name)
    # Header names are compared with their case, in every file.
    folder = f"{df.sparkSession.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}/{uuid.uuid4().hex}"
    writer = df.write.mode("overwrite").option("path", folder)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with setting(df.sparkSession, "spark.sql.caseSensitive", "true"):
        writer.saveAsTable(staging)
    _made.setdefault(name, []).append(folder)
    return staging


def swap_in(spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace table ``name`` with its staging table; returns the table."""
    staging = staging_name(name)
    new = spark.table(staging).schema
    same = spark.catalog.tableExists(name) and spark.table(name).schema == new
    if same and not partition_by:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_made[name][-1]}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        text = lambda field: field.metadata.get("comment", "").replace("'", "\\'")
        comment = lambda field: f"COMMENT '{text(field)}'" if text(field) else ""
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()} {comment(field)}" for field in new)
        partitions = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitions} LOCATION '{_made[name][-1]}'")
        if partition_by:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def drop_staging(spark: SparkSession, name: str) -> None:
    """Forget the staging table of ``name``, whose files the table has now, and remove versions that nobody reads."""
    spark.sql(f"DROP TABLE IF EXISTS {staging_name(name)}")
    while len(_made[name]) > _VERSIONS_KEPT:
        remove_folder(spark, _made[name].pop(0))


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace table ``name`` whole with the rows of ``df``; returns the table.

    The namespace is created when missing, and ``df`` may read the table it
    replaces.
    """
    stage_table(df, name, partition_by)
    table = swap_in(df.sparkSession, name, partition_by)
    drop_staging(df.sparkSession, name)
    return table


def by_month(feed: DataFrame) -> DataFrame:
    """A feed laid out by delivery month, so that a filter on ``date`` skips most files.

    One hash shuffle; adaptive execution splits a month that is large.
    """
    months = feed.withColumn("_month", cohort_month("date")).hint("rebalance", "_month")
    return months.sortWithinPartitions("date").drop("_month")


def load_google_ads(spark: SparkSession, source: str, name: str, fmt: str | None = None) -> DataFrame:
    """Load Google Ads exports into the raw Google table, replacing it whole."""
    return replace_table(by_month(files.read_google_ads(spark, source, fmt)), name)


def load_meta_ads(spark: SparkSession, source: str, name: str, fmt: str | None = None) -> DataFrame:
    """Load Meta Ads exports into the raw Meta table, replacing it whole."""
    return replace_table(by_month(files.read_meta_ads(spark, source, fmt)), name)


def load_finance_drivers(spark: SparkSession, source: str, name: str, fmt: str | None = None) -> DataFrame:
    """Load the per-channel finance assumptions, replacing the table whole."""
    return replace_table(files.read_finance_drivers(spark, source, fmt), name)


def load_retention_curve(spark: SparkSession, source: str, name: str, fmt: str | None = None) -> DataFrame:
    """Load the retention curve, replacing the table whole."""
    return replace_table(files.read_retention_curve(spark, source, fmt), name)


def load_arpu_curve(spark: SparkSession, source: str, name: str, fmt: str | None = None) -> DataFrame:
    """Load the ARPU curve, replacing the table whole."""
    return replace_table(files.read_arpu_curve(spark, source, fmt), name)
