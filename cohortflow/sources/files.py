"""Scans of the two ad feeds and the three assumption tables.

A source is a folder or file of CSV exports (header row, comma separated,
ISO dates, timestamps in UTC, quotes doubled inside quoted text) or of
Parquet. The schema is always declared. CSV is parsed with ``FAILFAST``, and
a header whose names or order differ fails the scan. Parquet is checked by
column name and order; where its types differ from the declared ones, every
value must survive the conversion unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.schemas import (
    ARPU_CURVE_SCHEMA,
    CHANNEL_ARPU_CURVE_SCHEMA,
    CHANNEL_RETENTION_CURVE_SCHEMA,
    FINANCE_DRIVERS_SCHEMA,
    GOOGLE_ADS_SCHEMA,
    META_ADS_SCHEMA,
    RETENTION_CURVE_SCHEMA,
)

CSV_OPTIONS = {
    "header": True, "enforceSchema": False, "mode": "FAILFAST", "escape": '"', "dateFormat": "yyyy-MM-dd",
    # Export timestamps are UTC, whatever the session's time zone.
    "timeZone": "UTC",
}


class SchemaMismatch(ValueError):
    """A source's columns differ in name or order from the declared schema."""


def _format_of(spark: SparkSession, path: str, fmt: str | None) -> str:
    """The given format, or that of the folder's first file."""
    if fmt:
        return fmt
    if path.rstrip("/").endswith((".parquet", ".csv")):
        return path.rstrip("/").rpartition(".")[2]
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").first()
    return "parquet" if listed and listed.path.endswith(".parquet") else "csv"


def _converted(field: T.StructField, found: T.DataType) -> Column:
    """A column under its declared type; a value that would change fails the query."""
    column = F.col(field.name)
    if found == field.dataType:
        return column
    converted = column.cast(field.dataType)
    text = F.concat(F.lit(f"{field.name}: not a {field.dataType.simpleString()}: "), column.cast("string"))
    kept = column.isNull() | (converted.cast(found) == column)
    return F.when(kept, converted).otherwise(F.raise_error(text)).alias(field.name)


def read_source(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read ``path`` under ``schema``; the header must match by name and order.

    ``multi_line`` admits line breaks inside quoted CSV text. Spark then
    can't split a file, so it is off unless an export needs it.
    """
    fmt = _format_of(spark, path, fmt)
    if fmt == "csv":
        header = spark.read.options(header=True, escape='"', multiLine=multi_line).csv(path).columns
        if header != schema.names:
            raise SchemaMismatch(f"{path}: columns {header} differ from declared {schema.names}")
        return (
            spark.read.schema(schema)
            .options(**CSV_OPTIONS, multiLine=multi_line)
            .csv(path)
        )
    if fmt != "parquet":
        raise ValueError(f"unsupported source format: {fmt}")
    df = spark.read.parquet(path)
    if df.columns != schema.names:
        raise SchemaMismatch(f"{path}: columns {df.columns} differ from declared {schema.names}")
    return df.select(*[_converted(field, df.schema[field.name].dataType) for field in schema])


def read_google_ads(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The Google Ads daily export, 21 declared columns."""
    return read_source(spark, path, GOOGLE_ADS_SCHEMA, fmt)


def read_meta_ads(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The Meta Ads daily export, 26 declared columns."""
    return read_source(spark, path, META_ADS_SCHEMA, fmt)


def read_finance_drivers(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Per-channel finance assumptions; percentages are fractions, stored as given."""
    return read_source(spark, path, FINANCE_DRIVERS_SCHEMA, fmt)


def read_retention_curve(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Share of a cohort still active, by month since acquisition."""
    return read_source(spark, path, RETENTION_CURVE_SCHEMA, fmt)


def read_arpu_curve(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Revenue per active customer, by month since acquisition."""
    return read_source(spark, path, ARPU_CURVE_SCHEMA, fmt)


def read_channel_retention_curve(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Share of a channel's cohort still active, by month since acquisition."""
    return read_source(spark, path, CHANNEL_RETENTION_CURVE_SCHEMA, fmt)


def read_channel_arpu_curve(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Revenue per active customer of a channel, by month since acquisition."""
    return read_source(spark, path, CHANNEL_ARPU_CURVE_SCHEMA, fmt)
