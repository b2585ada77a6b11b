"""Declared schemas of the raw feeds, the assumption tables and the outputs.

Every input is read under one of these schemas; nothing is inferred. Money
observed in the feeds is ``decimal(18,2)``; sums of it widen to
``decimal(28,2)``. Modelled money and ratios are doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
# Doubles totalled across cohorts are summed through this decimal, so that the
# order of the rows doesn't matter: those below EXACT_BELOW, of which it holds
# a trillion.
RATIO_EXACT = T.DecimalType(38, 14)
EXACT_BELOW = 1e12

STRING, DATE, TIMESTAMP = T.StringType(), T.DateType(), T.TimestampType()
BIGINT, INT, DOUBLE = T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GOOGLE_ADS_SCHEMA = _struct(
    ("date", DATE), ("customer_id", STRING), ("campaign_id", STRING),
    ("campaign_name", STRING), ("ad_group_id", STRING), ("ad_group_name", STRING),
    ("ad_id", STRING), ("ad_name", STRING), ("network", STRING), ("device", STRING),
    ("channel", STRING), ("currency", STRING), ("impressions", BIGINT), ("clicks", BIGINT),
    ("spend", MONEY), ("conversions", BIGINT), ("conversion_value", MONEY),
    ("new_customers", BIGINT), ("repeat_orders", BIGINT), ("conversion_action", STRING),
    ("extracted_at", TIMESTAMP),
)

META_ADS_SCHEMA = _struct(
    ("date", DATE), ("account_id", STRING), ("campaign_id", STRING),
    ("campaign_name", STRING), ("adset_id", STRING), ("adset_name", STRING),
    ("ad_id", STRING), ("ad_name", STRING), ("objective", STRING), ("placement", STRING),
    ("channel", STRING), ("currency", STRING), ("impressions", BIGINT), ("reach", BIGINT),
    ("clicks", BIGINT), ("conversions", BIGINT), ("inline_link_clicks", BIGINT),
    ("spend", MONEY), ("purchases", BIGINT), ("purchase_value", MONEY), ("leads", BIGINT),
    ("adds_to_cart", BIGINT), ("new_customers", BIGINT), ("repeat_orders", BIGINT),
    ("conversion_action", STRING), ("extracted_at", TIMESTAMP),
)

FINANCE_DRIVERS_SCHEMA = _struct(
    ("channel", STRING), ("gross_margin_pct", DOUBLE), ("variable_cost_per_order", DOUBLE),
    ("payment_processing_fee_pct", DOUBLE), ("refund_rate_pct", DOUBLE),
)

RETENTION_CURVE_SCHEMA = _struct(("month_index", INT), ("retention_rate_t", DOUBLE))

ARPU_CURVE_SCHEMA = _struct(("month_index", INT), ("arpu_t", DOUBLE))

CHANNEL_RETENTION_CURVE_SCHEMA = _struct(("channel", STRING), ("month_index", INT), ("retention_rate_t", DOUBLE))

CHANNEL_ARPU_CURVE_SCHEMA = _struct(("channel", STRING), ("month_index", INT), ("arpu_t", DOUBLE))

# Column order of the five outputs, as readers expect them.
ADS_DAILY_COLUMNS = [
    "date", "channel", "campaign_id", "ad_id", "spend", "new_customers",
    "conversions", "conversion_value",
]
MONTHLY_CHANNEL_SUMMARY_COLUMNS = ["cohort", "channel", "new_customers", "spend", "cac"]
MONTHLY_COHORTS_COLUMNS = [
    "cohort", "channel", "month_index", "new_customers", "retention_rate", "arpu",
    "active_customers", "revenue", "refunds", "net_revenue", "cogs", "gross_profit",
    "payment_fees", "variable_costs", "contribution_margin", "cm_per_customer",
    "cum_cm_per_customer_cohort",
]
LTV_CAC_COLUMNS = [
    "cohort", "channel", "ltv_per_customer", "cac", "ltv_to_cac", "payback_month",
    "horizon_months", "priority_score", "channel_rank",
]
CAMPAIGN_PNL_COLUMNS = [
    "month", "channel", "campaign_id", "spend", "attributed_revenue", "roas",
    "new_customers", "cac_campaign", "ltv_per_customer", "ltv_dollars",
    "net_value_created", "cac_cohort", "ltv_to_cac", "payback_month", "priority_score",
]

COHORT_KEY = ["cohort", "channel"]
CAMPAIGN_KEY = ["month", "channel", "campaign_id"]
