"""Runnable jobs: each takes a session and the folder holding the five inputs.

The folder holds ``google_ads_daily``, ``meta_ads_daily``, ``finance_drivers``,
``retention_curve`` and ``arpu_curve`` as Parquet. Every job reads them under
the declared schemas and returns a lazy DataFrame; jobs that store or publish
do so as part of the call and return what a reader would then see.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions import metrics as M
from cohortflow.operators import activity as AC
from cohortflow.operators import campaigns as CP
from cohortflow.operators import cohorts as CH
from cohortflow.operators import dictionary as DC
from cohortflow.operators import feeds as FD
from cohortflow.operators import lifetime as LT
from cohortflow.operators import planning as PL
from cohortflow.operators import quality as QA
from cohortflow.operators import reports as RP
from cohortflow.operators import response as RS
from cohortflow.operators import restatements as RT
from cohortflow.operators import uncertainty as UN
from cohortflow.plans import publish as PB
from cohortflow.plans import refresh as RF
from cohortflow.plans.pipeline import UnitEconomics, build
from cohortflow.schemas import CAMPAIGN_KEY, COHORT_KEY, MONTHLY_COHORTS_COLUMNS
from cohortflow.session import new_folder, stored
from cohortflow.sources import files as FL
from cohortflow.sources import tables as TB
from cohortflow.sources.inputs import INPUT_NAMES, AdInputs
from cohortflow.streaming import feed_refresh as FR

COHORT_MONTH_KEY = [*COHORT_KEY, "month_index"]


def _inputs(spark: SparkSession, folder: str) -> AdInputs:
    return AdInputs.from_folder(spark, folder)


def _ads(inp: AdInputs) -> DataFrame:
    return FD.ads_daily(inp.google, inp.meta)


def _summary(inp: AdInputs) -> DataFrame:
    return CH.monthly_channel_summary(_ads(inp))


def _shared_summary(inp: AdInputs) -> DataFrame:
    """The channel summary, stored for jobs that read it on two branches.

    Each branch is optimized on its own (filters on the join keys are pushed
    into one of them), so they would not share a scan; the stored summary
    holds only months x channels rows and makes the feeds be read once.
    """
    return stored(_summary(inp), "channel-summary")


def _projected(inp: AdInputs) -> DataFrame:
    return CH.project_cohorts(_summary(inp), inp.finance, inp.retention, inp.arpu)


def _cohorts(inp: AdInputs) -> DataFrame:
    return CH.monthly_cohorts(_summary(inp), inp.finance, inp.retention, inp.arpu)


def _ltv_cac(inp: AdInputs) -> DataFrame:
    return LT.ltv_cac_from_projection(_projected(inp))


def _campaigns(inp: AdInputs) -> DataFrame:
    return CP.campaign_month_totals(_ads(inp))


def _measure(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return _projected(_inputs(spark, folder)).select(*COHORT_MONTH_KEY, column)


# Feeds and the daily fact table.

def ads_daily(spark: SparkSession, folder: str) -> DataFrame:
    """One daily fact table from both platforms."""
    return _ads(_inputs(spark, folder))


def normalize_google(spark: SparkSession, folder: str) -> DataFrame:
    """The eight common fact columns of the Google feed."""
    return FD.normalize_google(_inputs(spark, folder).google)


def normalize_meta(spark: SparkSession, folder: str) -> DataFrame:
    """The eight common fact columns of the Meta feed, purchases as conversions."""
    return FD.normalize_meta(_inputs(spark, folder).meta)


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Both normalized feeds stacked, duplicates kept."""
    inp = _inputs(spark, folder)
    return FD.union_feeds(FD.normalize_google(inp.google), FD.normalize_meta(inp.meta))


def cohort_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact row's date and acquisition month."""
    return _ads(_inputs(spark, folder)).select("date", M.cohort_month("date").alias("cohort"))


# Cohort summary.

def channel_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """New customers and spend per acquisition month and channel."""
    return CH.channel_month_totals(_ads(_inputs(spark, folder)))


def monthly_channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, new customers and CAC per acquisition month and channel."""
    return _summary(_inputs(spark, folder))


def cac(spark: SparkSession, folder: str) -> DataFrame:
    """Acquisition cost per cohort."""
    return _summary(_inputs(spark, folder)).select(*COHORT_KEY, "cac")


def distinct_cohort_cac(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (cohort, channel, cac)."""
    return LT.distinct_cohort_cac(_summary(_inputs(spark, folder)))


# Projection over the horizon.

def attach_finance_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows with their channel's finance drivers."""
    inp = _inputs(spark, folder)
    return CH.attach_finance_drivers(_summary(inp), inp.finance)


def expand_retention_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows with drivers, one per retention-curve month."""
    inp = _inputs(spark, folder)
    return CH.expand_retention_horizon(
        CH.attach_finance_drivers(_summary(inp), inp.finance), inp.retention
    )


def attach_arpu(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort months with ARPU, limited to months both curves cover."""
    inp = _inputs(spark, folder)
    expanded = CH.expand_retention_horizon(
        CH.attach_finance_drivers(_summary(inp), inp.finance), inp.retention
    )
    return CH.attach_arpu(expanded, inp.arpu)


def monthly_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Each cohort projected month by month."""
    return _cohorts(_inputs(spark, folder))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Expected active customers per cohort-month."""
    inp = _inputs(spark, folder)
    activity = CH.project_activity(_summary(inp), inp.retention, inp.arpu)
    return activity.select(*COHORT_MONTH_KEY, "active_customers")


def revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Modelled gross revenue per cohort-month."""
    inp = _inputs(spark, folder)
    activity = CH.project_activity(_summary(inp), inp.retention, inp.arpu)
    return activity.select(*COHORT_MONTH_KEY, "revenue")


def refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds per cohort-month."""
    return _measure(spark, folder, "refunds")


def net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue after refunds per cohort-month."""
    return _measure(spark, folder, "net_revenue")


def cogs(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of goods sold per cohort-month."""
    return _measure(spark, folder, "cogs")


def gross_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Gross profit per cohort-month."""
    return _measure(spark, folder, "gross_profit")


def payment_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Payment fees per cohort-month."""
    return _measure(spark, folder, "payment_fees")


def variable_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Variable costs per cohort-month."""
    return _measure(spark, folder, "variable_costs")


def contribution_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Contribution margin per cohort-month."""
    return _measure(spark, folder, "contribution_margin")


def cm_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Contribution margin per acquired customer per cohort-month."""
    return _measure(spark, folder, "cm_per_customer")


def cumulative_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Running margin per acquired customer per cohort-month."""
    return _projected(_inputs(spark, folder)).select(
        *COHORT_MONTH_KEY, "cm_per_customer", "cum_cm_per_customer_cohort"
    )


# Lifetime value, payback and ranking.

def attach_cac_to_months(spark: SparkSession, folder: str) -> DataFrame:
    """Projected months with their cohort's CAC."""
    inp = _inputs(spark, folder)
    summary = _shared_summary(inp)
    cohorts = CH.monthly_cohorts(summary, inp.finance, inp.retention, inp.arpu)
    return LT.attach_cac_to_months(cohorts, summary)


def paid_back_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose cumulative margin covers CAC."""
    projected = _projected(_inputs(spark, folder))
    keyed = projected.where(F.col("cohort").isNotNull() & F.col("channel").isNotNull())
    return LT.paid_back_months(keyed)


def payback_month(spark: SparkSession, folder: str) -> DataFrame:
    """First paid-back month per cohort."""
    return LT.payback_month(paid_back_months(spark, folder))


def lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """LTV per customer and horizon length per cohort."""
    return LT.lifetime_value(_cohorts(_inputs(spark, folder)))


def attach_cac_to_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value joined to the cohort's distinct CAC."""
    return _ltv_with_cac(_inputs(spark, folder))[0]


def _ltv_with_cac(inp: AdInputs) -> tuple[DataFrame, DataFrame]:
    summary = _shared_summary(inp)
    projected = CH.project_cohorts(summary, inp.finance, inp.retention, inp.arpu)
    cohorts = projected.select(*MONTHLY_COHORTS_COLUMNS)
    ltv = LT.attach_cac_to_ltv(LT.lifetime_value(cohorts), LT.distinct_cohort_cac(summary))
    return ltv, projected


def attach_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value and CAC with the payback month."""
    ltv, projected = _ltv_with_cac(_inputs(spark, folder))
    keyed = projected.where(F.col("cohort").isNotNull() & F.col("channel").isNotNull())
    return LT.attach_payback(ltv, LT.payback_month(LT.paid_back_months(keyed)))


def ltv_cac(spark: SparkSession, folder: str) -> DataFrame:
    """LTV, LTV/CAC, payback, priority and rank per cohort."""
    return _ltv_cac(_inputs(spark, folder))


def ltv_to_cac(spark: SparkSession, folder: str) -> DataFrame:
    """LTV per acquisition dollar per cohort."""
    return _ltv_cac(_inputs(spark, folder)).select(*COHORT_KEY, "ltv_to_cac")


def priority_score(spark: SparkSession, folder: str) -> DataFrame:
    """Priority score per cohort."""
    return _ltv_cac(_inputs(spark, folder)).select(*COHORT_KEY, "priority_score")


def channel_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Channel rank within each acquisition month."""
    return _ltv_cac(_inputs(spark, folder)).select(*COHORT_KEY, "priority_score", "channel_rank")


# Campaigns.

def campaign_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, customers, conversions and attributed revenue per campaign month."""
    return _campaigns(_inputs(spark, folder))


def roas(spark: SparkSession, folder: str) -> DataFrame:
    """Return on ad spend per campaign month."""
    return _campaigns(_inputs(spark, folder)).select(
        *CAMPAIGN_KEY, M.roas("attributed_revenue", "spend").alias("roas")
    )


def cac_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Acquisition cost per campaign month."""
    return _campaigns(_inputs(spark, folder)).select(
        *CAMPAIGN_KEY, M.cac_campaign("spend", "new_customers").alias("cac_campaign")
    )


def _economics(spark: SparkSession, folder: str) -> UnitEconomics:
    """All outputs, with the campaign rollup stored so the feeds are read once."""
    return build(_inputs(spark, folder), stored)


def attach_cohort_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-month totals with their cohort's lifetime metrics."""
    economics = _economics(spark, folder)
    return CP.attach_cohort_economics(economics.campaign_month_totals, economics.ltv_cac)


def channel_campaign_monthly_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-month profit and loss."""
    return _economics(spark, folder).channel_campaign_monthly_pnl


def ltv_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime margin of each campaign month's customers."""
    return channel_campaign_monthly_pnl(spark, folder).select(*CAMPAIGN_KEY, "ltv_dollars")


def net_value_created(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime margin less spend per campaign month."""
    return channel_campaign_monthly_pnl(spark, folder).select(*CAMPAIGN_KEY, "net_value_created")


# Reports.

def report_order(spark: SparkSession, folder: str) -> DataFrame:
    """ltv_cac sorted by its grain, NULLs last."""
    return RP.report_order(ltv_cac(spark, folder), COHORT_KEY)


def ltv_cac_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per-channel summary behind the LTV-to-CAC chart."""
    inp = _inputs(spark, folder)
    summary = _shared_summary(inp)
    ltv = LT.ltv_cac_from_projection(
        CH.project_cohorts(summary, inp.finance, inp.retention, inp.arpu)
    )
    return RP.ltv_cac_by_channel(ltv, summary)


def cohort_payback_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative margin against CAC per cohort-month, behind the payback chart."""
    inp = _inputs(spark, folder)
    summary = _shared_summary(inp)
    cohorts = CH.monthly_cohorts(summary, inp.finance, inp.retention, inp.arpu)
    return RP.cohort_payback_curve(cohorts, summary)


# Data quality.

def unmatched_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channel values with no finance row."""
    inp = _inputs(spark, folder)
    return QA.unmatched_channels(_ads(inp), inp.finance)


def duplicate_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed grains that occur more than once."""
    inp = _inputs(spark, folder)
    return QA.duplicate_fact_rows(inp.google, inp.meta)


def spend_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and customers compared across feeds, facts, summary and campaign P&L."""
    inp = _inputs(spark, folder)
    return QA.spend_reconciliation(
        inp.google, inp.meta, _ads(inp), _summary(inp), _economics(spark, folder).channel_campaign_monthly_pnl
    )


def margin_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each cohort's lifetime margin, added up along three paths."""
    outputs = _economics(spark, folder)
    return QA.margin_reconciliation(
        outputs.monthly_cohorts, outputs.monthly_channel_summary, outputs.ltv_cac, outputs.channel_campaign_monthly_pnl
    )


def assumption_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated, contradictory and unmatched keys of the assumption tables."""
    inp = _inputs(spark, folder)
    return QA.assumption_key_check(_ads(inp), inp.finance, inp.retention, inp.arpu)


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing days and last extraction per feed and month."""
    inp = _inputs(spark, folder)
    return QA.feed_freshness(inp.google, inp.meta)


# Planning.

def ltv_cac_with_default_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """ltv_cac, where channels without finance drivers take the default ones."""
    inp = _inputs(spark, folder)
    summary = _shared_summary(inp)
    drivers = CH.with_default_drivers(summary, inp.finance)
    return LT.ltv_cac_from_projection(CH.project_cohorts(summary, drivers, inp.retention, inp.arpu))


def ltv_cac_by_channel_curves(spark: SparkSession, folder: str) -> DataFrame:
    """ltv_cac, projected with each channel's own curves."""
    inp = _inputs(spark, folder)
    curves = [FL.read_channel_retention_curve, FL.read_channel_arpu_curve]
    names = ["channel_retention_curve", "channel_arpu_curve"]
    retention, arpu = (read(spark, _source(folder, name)) for read, name in zip(curves, names, strict=True))
    return LT.ltv_cac_from_projection(CH.project_by_channel(_summary(inp), inp.finance, retention, arpu))


def monthly_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Spend against earned margin per calendar month and channel."""
    inp = _inputs(spark, folder)
    summary = _shared_summary(inp)
    cohorts = CH.monthly_cohorts(summary, inp.finance, inp.retention, inp.arpu)
    return PL.monthly_cash_flow(cohorts, summary, inp.finance)


def budget_shift(spark: SparkSession, folder: str) -> DataFrame:
    """What moving search budget to Meta and YouTube would change."""
    inp = _inputs(spark, folder)
    summary = _shared_summary(inp)
    ltv = LT.ltv_cac_from_projection(CH.project_cohorts(summary, inp.finance, inp.retention, inp.arpu))
    return PL.budget_shift(ltv, summary)


def channel_response(spark: SparkSession, folder: str) -> DataFrame:
    """The budget split that makes the most of each channel's diminishing returns."""
    inp = _inputs(spark, folder)
    summary = _shared_summary(inp)
    ltv = LT.ltv_cac_from_projection(CH.project_cohorts(summary, inp.finance, inp.retention, inp.arpu))
    return RS.channel_response(stored(ltv, "lifetime-metrics"), summary)


def ltv_cac_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """A 95% interval around each channel's pooled LTV/CAC."""
    inp = _inputs(spark, folder)
    summary = _shared_summary(inp)
    ltv = stored(LT.ltv_cac_from_projection(CH.project_cohorts(summary, inp.finance, inp.retention, inp.arpu)), "lifetime-metrics")
    return UN.ltv_cac_intervals(_ads(inp), ltv, RP.ltv_cac_by_channel(ltv, summary))


def campaign_break_even(spark: SparkSession, folder: str) -> DataFrame:
    """Cash that each campaign ties up, and when it has paid back."""
    outputs = _economics(spark, folder)
    return PL.campaign_break_even(outputs.campaign_month_totals, outputs.monthly_cohorts, _inputs(spark, folder).finance)


def assumption_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """LTV/CAC and payback with one assumption 10% lower or higher."""
    inp = _inputs(spark, folder)
    return PL.assumption_sensitivity(_shared_summary(inp), inp.finance, inp.retention, inp.arpu)


# Campaigns from day to day, and what the feeds said earlier.

def campaign_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's unbroken runs of delivery."""
    inp = _inputs(spark, folder)
    return AC.campaign_flights(inp.google, inp.meta)


def campaign_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a campaign's spend left its usual range."""
    return AC.campaign_alerts(_ads(_inputs(spark, folder)))


def cac_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What each campaign did to its channel's acquisition cost."""
    return AC.cac_change_drivers(stored(_campaigns(_inputs(spark, folder)), "campaign-months"))


def feeds_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """The daily fact table as the platforms reported it at a past moment."""
    inp = _inputs(spark, folder)
    return RT.feeds_as_of(inp.google, inp.meta, as_of)


def late_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Spend still to arrive for recent months, as seen at every past month end."""
    inp = _inputs(spark, folder)
    return RT.late_spend_forecast(stored(RT.late_spend_by_month(inp.google, inp.meta), "late-spend"))


def channel_name_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The channel that each unmatched name probably misspells."""
    return QA.channel_name_repair(unmatched_channels(spark, folder), _inputs(spark, folder).finance)


# Loading, storing and publishing.

def _source(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load_google_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the Google export into its raw table."""
    return TB.load_google_ads(spark, _source(folder, "google_ads_daily"), RF.INPUT_TABLES["google_ads_daily"])


def load_meta_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the Meta export into its raw table."""
    return TB.load_meta_ads(spark, _source(folder, "meta_ads_daily"), RF.INPUT_TABLES["meta_ads_daily"])


def load_finance_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the finance drivers into their assumption table."""
    return TB.load_finance_drivers(spark, _source(folder, "finance_drivers"), RF.INPUT_TABLES["finance_drivers"])


def load_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Load the retention curve into its assumption table."""
    return TB.load_retention_curve(spark, _source(folder, "retention_curve"), RF.INPUT_TABLES["retention_curve"])


def load_arpu_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ARPU curve into its assumption table."""
    return TB.load_arpu_curve(spark, _source(folder, "arpu_curve"), RF.INPUT_TABLES["arpu_curve"])


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the finance assumption table whole with the given drivers."""
    return TB.replace_table(_inputs(spark, folder).finance, RF.INPUT_TABLES["finance_drivers"])


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Store and publish the five outputs; returns the campaign P&L read by its name."""
    return PB.publish_views(_economics(spark, folder).outputs())["channel_campaign_monthly_pnl"]


def drop_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five outputs under names of their own, then remove them; returns each with its rows."""
    PB.publish_views(_economics(spark, folder).outputs(), "stg_removed")
    removed = PB.drop_views(spark, "stg_removed")
    return spark.createDataFrame(list(removed.items()), "removed string, rows long")


def source_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary of the raw Google feed, stored as a table and returned."""
    entries = DC.source_dictionary(_inputs(spark, folder).google)
    return TB.replace_table(entries, "data_dictionary.google_ads_daily")


def metrics_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary of the five outputs, stored as a table and, as comments, on the published columns."""
    outputs = PB.publish_views(_economics(spark, folder).outputs())
    return TB.replace_table(DC.metrics_dictionary(list(outputs.values())), "data_dictionary.metrics")


def refresh_unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run over the folder's files; returns the stored campaign P&L."""
    sources = {name: _source(folder, name) for name in INPUT_NAMES}
    return RF.refresh_unit_economics(spark, sources)


def feed_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both feeds in from their first file, month by month; returns the stored campaign P&L."""
    inputs, namespace = _inputs(spark, folder), "stg_streamed"
    FR.create_feed_store(spark, inputs, namespace)
    landing = [_source(folder, name) for name in ("google_ads_daily", "meta_ads_daily")]
    FR.start_feed_refresh(spark, *landing, inputs, namespace, new_folder(spark, "feed-refresh")).awaitTermination()
    return RF.published_outputs(spark, namespace)["channel_campaign_monthly_pnl"]
