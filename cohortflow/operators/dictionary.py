"""Column dictionaries built from the live tables.

Each entry gives a column's name, a description, its Spark type and an
example: the column's smallest non-NULL value as a string. Examples come
from one aggregation pass per table, turned into rows with ``unpivot``; the
names and types come from the schema, so the dictionary always matches the
table it describes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What each column means, in the feeds and in the five outputs.
DESCRIPTIONS = {
    "date": "Day the ad delivery happened",
    "customer_id": "Advertiser account of the Google feed (not a buyer)",
    "account_id": "Advertiser account of the Meta feed",
    "campaign_id": "Campaign identifier; one campaign may serve several channels",
    "campaign_name": "Campaign name as exported",
    "ad_group_id": "Ad group inside the campaign",
    "ad_group_name": "Ad group name as exported",
    "adset_id": "Ad set inside the campaign",
    "adset_name": "Ad set name as exported",
    "ad_id": "Ad identifier",
    "ad_name": "Ad name as exported",
    "network": "Google network the ad ran on",
    "device": "Device class of the delivery",
    "objective": "Campaign objective on Meta",
    "placement": "Meta placement of the delivery",
    "channel": "Reporting channel; matched exactly against the finance assumptions",
    "currency": "Account currency; amounts are not converted",
    "impressions": "Times the ad was shown",
    "reach": "People reached",
    "clicks": "Clicks on the ad",
    "inline_link_clicks": "Clicks on links inside the ad",
    "spend": "Advertising cost in account currency",
    "conversions": "Conversions counted by the platform; Meta purchases in the fact table",
    "conversion_value": "Value of the conversions; Meta purchase value in the fact table",
    "purchases": "Purchases attributed by Meta",
    "purchase_value": "Value of the purchases attributed by Meta",
    "leads": "Leads attributed by Meta",
    "adds_to_cart": "Add-to-cart events attributed by Meta",
    "new_customers": "First orders matched to the delivery; summed per cohort or campaign",
    "repeat_orders": "Repeat orders matched to the delivery",
    "conversion_action": "Label of the conversion action",
    "extracted_at": "When the row was pulled from the platform (UTC)",
    "cohort": "Acquisition month: first day of the month customers were acquired",
    "month": "Delivery month of a campaign: first day of the month",
    "cac": "Customer acquisition cost of the cohort: spend per new customer when there are new customers",
    "month_index": "Months since acquisition; 0 is the acquisition month",
    "retention_rate": "Share of the cohort still active in the month",
    "arpu": "Revenue per active customer in the month",
    "active_customers": "Expected customers still active: new customers times retention",
    "revenue": "Modelled gross revenue: active customers times ARPU",
    "refunds": "Revenue given back: revenue times the refund rate",
    "net_revenue": "Revenue after refunds",
    "cogs": "Cost of goods sold on net revenue",
    "gross_profit": "Gross margin on net revenue",
    "payment_fees": "Payment processing fees, charged on net revenue",
    "variable_costs": "One order's variable cost per active customer",
    "contribution_margin": "Gross profit less payment fees and variable costs",
    "cm_per_customer": "Contribution margin of the month per customer acquired, after refunds, fees and variable costs",
    "cum_cm_per_customer_cohort": "Running contribution margin per acquired customer through the month",
    "ltv_per_customer": "Lifetime value: contribution margin per acquired customer summed over the horizon",
    "horizon_months": "Number of projected months behind the lifetime value",
    "ltv_to_cac": "Lifetime value per dollar of acquisition cost",
    "payback_month": "First month whose cumulative margin per customer covers CAC",
    "priority_score": "Excess return per month of payback: (LTV/CAC - 1) / payback month",
    "channel_rank": "Rank of the channel within its acquisition month by priority score",
    "attributed_revenue": "Conversion value the platforms attribute to the campaign",
    "roas": "Return on ad spend: attributed revenue per dollar spent",
    "cac_campaign": "Acquisition cost of the campaign in the month",
    "ltv_dollars": "Lifetime margin of the customers the campaign acquired in the month",
    "net_value_created": "Lifetime margin of the campaign month's customers less its spend",
    "cac_cohort": "Acquisition cost of the campaign's cohort (month and channel)",
}

DICTIONARY_COLUMNS = ["column_name", "description", "data_type", "example"]


def _example(field: T.StructField, session_tz: str):
    smallest = F.min(F.col(field.name))
    if isinstance(field.dataType, T.TimestampType):
        # Written in UTC whatever the session's time zone.
        smallest = F.to_utc_timestamp(smallest, session_tz)
    return smallest.cast("string").alias(field.name)


def _entries(df: DataFrame, position: int) -> DataFrame:
    """(column_name, data_type, example, position, ordinal) for each column of ``df``."""
    spark = df.sparkSession
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    fields = df.schema.fields
    examples = df.agg(*[_example(f, session_tz) for f in fields]).unpivot(
        [], [f.name for f in fields], "column_name", "example"
    )
    types = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), position, i) for i, f in enumerate(fields)],
        "column_name string, data_type string, position int, ordinal int",
    )
    return types.join(F.broadcast(examples), "column_name", "left")


def _describe(entries: DataFrame) -> DataFrame:
    text = entries.sparkSession.createDataFrame(
        list(DESCRIPTIONS.items()), "column_name string, description string"
    )
    return entries.join(F.broadcast(text), "column_name", "left")


def source_dictionary(df: DataFrame) -> DataFrame:
    """One entry per column of a raw feed."""
    return _describe(_entries(df, 0)).orderBy("ordinal").select(*DICTIONARY_COLUMNS)


def metrics_dictionary(outputs: list[DataFrame]) -> DataFrame:
    """One entry per distinct column name across the outputs, earliest output first."""
    entries = reduce(
        DataFrame.unionByName, [_entries(df, i) for i, df in enumerate(outputs)]
    )
    first = Window.partitionBy("column_name").orderBy("position", "ordinal")
    earliest = entries.withColumn("_n", F.row_number().over(first)).where("_n = 1")
    return _describe(earliest).orderBy("position", "ordinal").select(*DICTIONARY_COLUMNS)
