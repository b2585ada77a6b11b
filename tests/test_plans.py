"""Physical plans: what runs where, and what reaches the scans."""

from __future__ import annotations

import os

import pytest

from cohortflow.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["monthly_cohorts", "ltv_cac", "channel_campaign_monthly_pnl", "cohort_payback_curve",
     "duplicate_fact_rows", "spend_reconciliation", "unmatched_channels", "ltv_cac_by_channel"],
)
def test_no_python_and_no_cross_products(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


def test_feed_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(jobs.monthly_channel_summary(spark, folder))
    google_scan = [line for line in plan.splitlines() if "google_ads_daily" in line][0]
    assert "ReadSchema: struct<date:date,channel:string,spend:decimal(18,2),new_customers:bigint>" in google_scan


def test_windows_are_partitioned(spark, folder):
    plan = _plan(jobs.ltv_cac(spark, folder))
    window_lines = [line for line in plan.splitlines() if "Window [" in line]
    assert window_lines
    for line in window_lines:
        assert "windowspecdefinition(cohort" in line


def test_month_filter_reaches_the_scan(spark, folder):
    from pyspark.sql import functions as F

    df = jobs.ads_daily(spark, folder).where(F.col("date") >= F.lit("2024-01-01").cast("date"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-01-01)]" in plan


def test_lifetime_metrics_need_no_extra_shuffle(spark, folder):
    from cohortflow.operators import cohorts as CH
    from cohortflow.operators import lifetime as LT
    from cohortflow.sources.inputs import AdInputs
    from cohortflow.operators.feeds import ads_daily

    inp = AdInputs.from_folder(spark, folder)
    summary = CH.monthly_channel_summary(ads_daily(inp.google, inp.meta))
    projected = CH.project_cohorts(summary, inp.finance, inp.retention, inp.arpu)
    per_cohort = LT.ltv_cac_from_projection(projected)
    plan = _plan(per_cohort)
    # One exchange for the cohort totals and one, on cohort alone, for the
    # rank: the running margin and the lifetime grouping reuse the first.
    hash_exchanges = [l for l in plan.splitlines() if "Exchange hashpartitioning" in l]
    assert len(hash_exchanges) == 2, plan
    assert "Exchange hashpartitioning(cohort" in hash_exchanges[0]


def test_stored_facts_are_rebalanced_by_month_without_sampling(spark, folder):
    from cohortflow.plans.publish import storage_frame

    plan = _plan(storage_frame("ads_daily", jobs.ads_daily(spark, folder)))
    exchanges = [l for l in plan.splitlines() if "Exchange" in l]
    assert len(exchanges) == 1, plan
    assert "hashpartitioning(month" in exchanges[0] and "REBALANCE_PARTITIONS_BY_COL" in exchanges[0]
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    ["channel_month_totals", "monthly_channel_summary", "campaign_month_totals",
     "unmatched_channels", "duplicate_fact_rows"],
)
def test_fact_rows_are_aggregated_before_every_shuffle(spark, folder, name):
    # A hot channel, campaign or grain must reach a shuffle as one row per task.
    lines = _plan(getattr(jobs, name)(spark, folder)).splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert shuffles
    for i in shuffles:
        assert "HashAggregate(" in lines[i + 1], "\n".join(lines[i:i + 2])


def test_months_in_a_row_are_one_range(spark):
    import datetime as dt

    from cohortflow.plans.refresh import in_months

    months = [None, dt.date(2024, 3, 1), dt.date(2024, 1, 1), *(dt.date(2023, month, 1) for month in range(1, 13))]
    days = spark.sql("SELECT explode(sequence(DATE'2022-11-30', DATE'2024-05-01')) AS date UNION ALL SELECT NULL")
    found = {row.date for row in days.where(in_months("date", months)).collect()}
    assert found == {row.date for row in days.collect() if (row.date and row.date.replace(day=1)) in months}
    assert str(in_months("date", months)).count(">=") == 2
    assert days.where(in_months("date", [])).count() == 0


def test_changed_month_filter_reaches_the_feed_scans(spark, folder):
    import datetime as dt

    from cohortflow.plans.refresh import in_months
    from cohortflow.sources.inputs import AdInputs

    inp = AdInputs.from_folder(spark, folder)

    def scans(months):
        plan = _plan(
            inp.google.where(in_months("date", months)).select("date", "spend").unionByName(
                inp.meta.where(in_months("date", months)).select("date", "spend")
            )
        )
        found = [line for line in plan.splitlines() if "PushedFilters" in line]
        assert len(found) == 2
        return found

    for line in scans([dt.date(2023, 3, 1)]):
        assert "GreaterThanOrEqual(date,2023-03-01), LessThan(date,2023-04-01)" in line, line
    for line in scans([dt.date(2023, 3, 1), dt.date(2024, 7, 1)]):
        assert "PushedFilters: [Or(And(GreaterThanOrEqual(date,2023-03-01),LessThan(date,2023-04-01))" in line, line
