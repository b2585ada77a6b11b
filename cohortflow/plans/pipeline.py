"""The five outputs wired around one aggregation of the fact data.

``build`` composes lazy DataFrames; nothing runs until an output is read or
written. The feeds are scanned once, for the campaign-month rollup; the
channel summary rolls up from it, the projection and lifetime metrics run
on the small summary, and the campaign P&L joins the per-cohort row back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortflow.operators.campaigns import (
    campaign_month_totals,
    channel_campaign_monthly_pnl,
    summary_from_campaigns,
)
from cohortflow.operators.cohorts import project_cohorts
from cohortflow.operators.feeds import ads_daily
from cohortflow.operators.lifetime import ltv_cac_from_projection
from cohortflow.schemas import MONTHLY_COHORTS_COLUMNS
from cohortflow.sources.inputs import AdInputs

OUTPUT_NAMES = (
    "ads_daily",
    "monthly_channel_summary",
    "monthly_cohorts",
    "ltv_cac",
    "channel_campaign_monthly_pnl",
)


@dataclass(frozen=True)
class UnitEconomics:
    """The five outputs, as lazy DataFrames over one set of inputs."""

    ads_daily: DataFrame
    campaign_month_totals: DataFrame
    monthly_channel_summary: DataFrame
    monthly_cohorts: DataFrame
    ltv_cac: DataFrame
    channel_campaign_monthly_pnl: DataFrame

    def outputs(self) -> dict[str, DataFrame]:
        """The five published outputs by name, dependencies first."""
        return {name: getattr(self, name) for name in OUTPUT_NAMES}


def build(
    inputs: AdInputs,
    keep: Callable[[DataFrame, str], DataFrame] | None = None,
    keep_projection: bool = False,
) -> UnitEconomics:
    """Compose all outputs.

    ``keep`` stores a result under a name and returns it as read back. With
    it, the campaign rollup, which is the only step that reads the full
    feeds, runs once; and the lifetime metrics join the campaigns with their
    true, small size known, so the planner leaves the campaigns where they
    are. ``keep_projection`` also stores the projected cohort-months, for
    runs that write every output.
    """
    facts = ads_daily(inputs.google, inputs.meta)
    campaigns = campaign_month_totals(facts)
    if keep:
        campaigns = keep(campaigns, "campaign-months")
    summary = summary_from_campaigns(campaigns)
    projected = project_cohorts(summary, inputs.finance, inputs.retention, inputs.arpu)
    if keep and keep_projection:
        projected = keep(projected, "cohort-months")
    ltv = ltv_cac_from_projection(projected)
    if keep:
        ltv = keep(ltv, "lifetime-metrics")
    return UnitEconomics(
        ads_daily=facts,
        campaign_month_totals=campaigns,
        monthly_channel_summary=summary,
        monthly_cohorts=projected.select(*MONTHLY_COHORTS_COLUMNS),
        ltv_cac=ltv,
        channel_campaign_monthly_pnl=channel_campaign_monthly_pnl(campaigns, ltv),
    )
