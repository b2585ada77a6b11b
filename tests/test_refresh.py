"""Stored outputs: full refresh, publishing, and refreshing only changed months."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortflow.plans import publish as PB
from cohortflow.plans import refresh as RF
from cohortflow.plans.pipeline import OUTPUT_NAMES, build
from cohortflow.session import shared_folder
from tests.builders import golden_inputs, google_feed


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_changed_months_equals_full_rebuild(spark):
    before = golden_inputs(spark)
    # Later feeds: February search restated, a March row added, January video gone.
    later_google = before.google.where(
        ~((F.col("channel") == "video") & (F.col("date") < F.lit(dt.date(2024, 2, 1))))
    ).withColumn(
        "spend",
        F.when((F.col("channel") == "search") & (F.col("date") == F.lit(dt.date(2024, 2, 1))),
               F.col("spend") + 100).otherwise(F.col("spend")).cast("decimal(18,2)"),
    ).unionByName(google_feed(spark, [("2024-03-20", "search", "c9", 40, 4, 4, 80)]))
    after = golden_inputs(spark, google=later_google)

    PB.publish_views(build(before).outputs(), "refresh_case")
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    refreshed = RF.refresh_changed_months(spark, after, months, "refresh_case")
    full = build(after)
    assert _sorted(refreshed) == _sorted(full.ltv_cac)
    stored = RF.published_outputs(spark, "refresh_case")
    for name in OUTPUT_NAMES:
        assert _sorted(stored[name]) == _sorted(full.outputs()[name]), name
    # Rerunning with the same months changes nothing.
    again = RF.refresh_changed_months(spark, after, months, "refresh_case")
    assert _sorted(again) == _sorted(full.ltv_cac)


def test_unlisted_month_is_untouched(spark):
    before = golden_inputs(spark)
    PB.publish_views(build(before).outputs(), "refresh_untouched")
    files_before = spark.table("refresh_untouched.ltv_cac").where("cohort = DATE'2024-01-01'").inputFiles()
    RF.refresh_changed_months(spark, before, [dt.date(2024, 2, 1)], "refresh_untouched")
    files_after = spark.table("refresh_untouched.ltv_cac").where("cohort = DATE'2024-01-01'").inputFiles()
    assert sorted(files_before) == sorted(files_after)


def test_full_refresh_from_csv_and_rerun(spark, scratch_dir):
    inputs = golden_inputs(spark)
    sources = {}
    for name, df in inputs.as_mapping().items():
        path = os.path.join(scratch_dir, name)
        df.write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss").csv(path)
        sources[name] = path
    tables = {name: f"refresh_raw.{name}" for name in sources}
    first = RF.refresh_unit_economics(spark, sources, "refresh_full", tables)
    expected = _sorted(build(inputs).channel_campaign_monthly_pnl)
    assert _sorted(first) == expected
    second = RF.refresh_unit_economics(spark, sources, "refresh_full", tables)
    assert _sorted(second) == expected
    assert _sorted(spark.table("refresh_full.ltv_cac")) == _sorted(build(inputs).ltv_cac)


def test_failed_load_changes_no_output(spark, scratch_dir):
    inputs = golden_inputs(spark)
    sources = {}
    for name, df in inputs.as_mapping().items():
        path = os.path.join(scratch_dir, name)
        df.write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss").csv(path)
        sources[name] = path
    tables = {name: f"refresh_fail_raw.{name}" for name in sources}
    RF.refresh_unit_economics(spark, sources, "refresh_fail", tables)
    before = _sorted(spark.table("refresh_fail.channel_campaign_monthly_pnl"))
    # A curve file whose header is out of order: the run must stop before any write.
    bad = os.path.join(scratch_dir, "bad_retention.csv")
    with open(bad, "w", encoding="utf-8") as handle:
        handle.write("retention_rate_t,month_index\n1.0,0\n")
    with pytest.raises(Exception):
        RF.refresh_unit_economics(spark, {**sources, "retention_curve": bad}, "refresh_fail", tables)
    assert _sorted(spark.table("refresh_fail.channel_campaign_monthly_pnl")) == before


def test_other_sessions_read_the_published_views(spark):
    outputs = build(golden_inputs(spark)).outputs()
    for _ in range(2):
        PB.publish_views(outputs, "publish_case")
    other = spark.newSession()
    for name in OUTPUT_NAMES:
        view = other.table(f"publish_case.{name}")
        assert view.columns == outputs[name].columns
        assert all(field.metadata.get("comment") for field in view.schema), name
        assert _sorted(view) == _sorted(outputs[name]), name
    assert PB.drop_views(spark, "publish_case")["publish_case.ltv_cac"] == 9
    assert PB.drop_views(spark, "publish_case") == {}


def test_no_intermediate_files_remain(spark, scratch_dir):
    before = golden_inputs(spark)
    PB.publish_views(build(before).outputs(), "refresh_clean")
    folder = shared_folder(spark)
    files = set(os.listdir(folder.removeprefix("file:"))) if os.path.isdir(folder.removeprefix("file:")) else set()
    RF.refresh_changed_months(spark, before, [dt.date(2024, 2, 1)], "refresh_clean")
    assert set(os.listdir(folder.removeprefix("file:"))) <= files
