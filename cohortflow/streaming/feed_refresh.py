"""Incremental refresh driven by newly landed export files.

Platforms re-export days weeks after the fact: late and restated rows arrive
as new files in the landing folders of the two feeds. A streaming query over
both sees only the files it has not processed yet. Each micro-batch adds its
rows to the landed feeds and rebuilds the stored outputs of just the delivery
months that they belong to.

A file counts once, however often the query stops and starts again. The
stream's checkpoint records which files are done, and a batch that is repeated
replaces the rows that it added before. The landed feeds are stored by month
and batch, so a refresh reads only the months it rebuilds, and landing files
may be archived once they are done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions.metrics import cohort_month
from cohortflow.plans.pipeline import build
from cohortflow.plans.publish import publish_views
from cohortflow.plans.refresh import in_months, refresh_changed_months
from cohortflow.schemas import GOOGLE_ADS_SCHEMA, META_ADS_SCHEMA
from cohortflow.session import setting
from cohortflow.sources.files import CSV_OPTIONS
from cohortflow.sources.inputs import AdInputs
from cohortflow.sources.tables import replace_table

_SCHEMAS = {"google": GOOGLE_ADS_SCHEMA, "meta": META_ADS_SCHEMA}
_PARTITIONS = ["month", "load"]


def landed_table(namespace: str, feed: str) -> str:
    """The name under which the landed rows of a feed are stored."""
    return f"{namespace}.{feed}_ads_landed"


def _with_partitions(rows: DataFrame, load: str) -> DataFrame:
    return rows.withColumn("month", cohort_month("date")).withColumn("load", F.lit(load))


def create_feed_store(spark: SparkSession, assumptions: AdInputs, namespace: str) -> None:
    """Landed feeds and published outputs without any rows, for a stream that starts from its first file."""
    empty = {feed: spark.createDataFrame([], schema) for feed, schema in _SCHEMAS.items()}
    for feed, rows in empty.items():
        replace_table(_with_partitions(rows, ""), landed_table(namespace, feed), _PARTITIONS)
    inputs = AdInputs(empty["google"], empty["meta"], assumptions.finance, assumptions.retention, assumptions.arpu)
    publish_views(build(inputs).outputs(), namespace)


def _landing_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt).options(**CSV_OPTIONS if fmt == "csv" else {})
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes a folder or a pattern; as a pattern, a single file will do as well.
    path = path.rstrip("/")
    return reader.load(f"{path[:-1]}[{path[-1]}]")


def _add_rows(rows: DataFrame, table: str, load: str) -> list[dt.date | None]:
    """Store a batch's rows of one feed, in place of what an earlier try of it stored; returns their months."""
    spark = rows.sparkSession
    laid_out = _with_partitions(rows, load).hint("rebalance", "month")
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        laid_out.write.insertInto(table, overwrite=True)
    # One value per calendar month at most.
    return [row.month for row in spark.table(table).where(F.col("load") == load).select("month").distinct().collect()]


def start_feed_refresh(
    spark: SparkSession,
    google_landing: str,
    meta_landing: str,
    assumptions: AdInputs,
    namespace: str,
    checkpoint_location: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the stream over the landing folders, after ``create_feed_store`` has made its tables.

    Of ``assumptions`` only the three assumption tables are read. With
    ``available_now`` the query processes the files present at start and
    stops (a scheduled catch-up run); otherwise it keeps watching. Each batch
    takes at most ``max_files`` files of each feed. Rows without a date form
    a month of their own.
    """
    google, meta = (
        _landing_stream(spark, path, _SCHEMAS[feed], fmt, max_files).select(F.struct("*").alias(feed))
        for feed, path in (("google", google_landing), ("meta", meta_landing))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        load = f"{session.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        months = set()
        for feed in _SCHEMAS:
            own = batch.where(F.col(feed).isNotNull()).select(f"{feed}.*")
            months.update(_add_rows(own, landed_table(namespace, feed), load))
        landed = {
            feed: session.table(landed_table(namespace, feed)).where(in_months("month", list(months))).select(schema.names)
            for feed, schema in _SCHEMAS.items()
        }
        complete = AdInputs(landed["google"], landed["meta"], assumptions.finance, assumptions.retention, assumptions.arpu)
        refresh_changed_months(session, complete, list(months), namespace)

    writer = (
        google.unionByName(meta, allowMissingColumns=True)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_location)
        .queryName(f"feed_refresh_{namespace}")
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
