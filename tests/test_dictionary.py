"""Column dictionaries describe the live tables."""

from __future__ import annotations

import os

from cohortflow.operators import dictionary as DC
from cohortflow.plans import jobs
from cohortflow.plans.pipeline import build
from cohortflow.schemas import GOOGLE_ADS_SCHEMA
from tests.builders import golden_inputs


def test_source_dictionary_examples_and_types(spark):
    google = golden_inputs(spark).google
    rows = {r.column_name: r for r in DC.source_dictionary(google).collect()}
    assert list(rows) == [f.name for f in GOOGLE_ADS_SCHEMA.fields]
    assert rows["date"].example == "2024-01-03" and rows["date"].data_type == "date"
    assert rows["spend"].example == "0.00" and rows["spend"].data_type == "decimal(18,2)"
    assert rows["channel"].example == "display"
    assert rows["extracted_at"].example == "2024-06-01 12:00:00"
    assert rows["new_customers"].data_type == "bigint"
    assert all(r.description for r in rows.values())


def test_timestamp_example_is_utc_in_any_session_zone(spark):
    google = golden_inputs(spark).google
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = {r.column_name: r for r in DC.source_dictionary(google).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert rows["extracted_at"].example == "2024-06-01 12:00:00"


def test_metrics_dictionary_covers_every_output_column_once(spark):
    outputs = list(build(golden_inputs(spark)).outputs().values())
    entries = DC.metrics_dictionary(outputs).collect()
    names = [r.column_name for r in entries]
    assert len(names) == len(set(names))
    expected = {c for df in outputs for c in df.columns}
    assert set(names) == expected
    by_name = {r.column_name: r for r in entries}
    # A name shared by several outputs takes the earliest output's type.
    assert by_name["spend"].data_type == "decimal(18,2)"
    assert by_name["cac"].data_type == "double"
    assert by_name["month"].example == "2024-01-01"
    assert all(r.description for r in entries)


def test_dictionary_job_replaces_its_table(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    first = jobs.source_dictionary(spark, folder).count()
    second = jobs.source_dictionary(spark, folder).count()
    assert first == second == 21
