"""Unit-economics formulas as Column expressions.

Every function takes Columns (or column names) and returns a Column, so the
formulas run inside whole-stage code generation with no Python on the hot
path. Products are evaluated left to right in the order written here, which
keeps the doubles reproducible. Guards are ``> 0``: a zero or negative
denominator gives NULL, and NULL operands propagate.

Symbols: n new customers, r retention rate, a revenue per active customer,
rho refund rate, g gross margin, f payment fee rate, v variable cost per order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.schemas import EXACT_BELOW, RATIO_EXACT

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _double(col: ColumnOrName) -> Column:
    return _c(col).cast("double")


def cohort_month(date: ColumnOrName) -> Column:
    """First day of the date's calendar month, as a date (not a timestamp)."""
    return F.trunc(_c(date), "month")


def cac(spend: ColumnOrName, new_customers: ColumnOrName) -> Column:
    """Acquisition cost per new customer; NULL unless new customers > 0."""
    n = _c(new_customers)
    return F.when(n > 0, _double(spend) / _double(n))


def active_customers(new_customers: ColumnOrName, retention_rate: ColumnOrName) -> Column:
    """Expected customers still active in a month: n * r, fractional."""
    return _double(new_customers) * _c(retention_rate)


def revenue(active: ColumnOrName, arpu: ColumnOrName) -> Column:
    """Modelled gross revenue: active customers * ARPU."""
    return _c(active) * _c(arpu)


def refunds(gross_revenue: ColumnOrName, refund_rate: ColumnOrName) -> Column:
    """Revenue given back: revenue * rho."""
    return _c(gross_revenue) * _c(refund_rate)


def net_revenue(gross_revenue: ColumnOrName, refund_rate: ColumnOrName) -> Column:
    """Revenue after refunds: revenue * (1 - rho)."""
    return _c(gross_revenue) * (F.lit(1.0) - _c(refund_rate))


def cogs(net: ColumnOrName, gross_margin: ColumnOrName) -> Column:
    """Cost of goods sold: net - net * g."""
    return _c(net) - _c(net) * _c(gross_margin)


def gross_profit(net: ColumnOrName, gross_margin: ColumnOrName) -> Column:
    """Margin earned on net revenue: net * g."""
    return _c(net) * _c(gross_margin)


def payment_fees(net: ColumnOrName, fee_rate: ColumnOrName) -> Column:
    """Processing fees, charged on net (not gross) revenue: net * f."""
    return _c(net) * _c(fee_rate)


def variable_costs(active: ColumnOrName, cost_per_order: ColumnOrName) -> Column:
    """One order per active customer per month: active * v."""
    return _c(active) * _c(cost_per_order)


def contribution_margin(
    gross: ColumnOrName, fees: ColumnOrName, variable: ColumnOrName
) -> Column:
    """Gross profit less fees and variable costs."""
    return _c(gross) - _c(fees) - _c(variable)


def cm_per_customer(
    new_customers: ColumnOrName,
    retention_rate: ColumnOrName,
    arpu: ColumnOrName,
    refund_rate: ColumnOrName,
    gross_margin: ColumnOrName,
    fee_rate: ColumnOrName,
    cost_per_order: ColumnOrName,
) -> Column:
    """Margin per customer acquired (not per customer active); NULL unless n > 0.

    r*a*(1-rho)*g - r*a*(1-rho)*f - r*v
    """
    r, a = _c(retention_rate), _c(arpu)
    kept = F.lit(1.0) - _c(refund_rate)
    value = (
        r * a * kept * _c(gross_margin)
        - r * a * kept * _c(fee_rate)
        - r * _c(cost_per_order)
    )
    return F.when(_c(new_customers) > 0, value)


def order_free_sum(values: ColumnOrName) -> Column:
    """Aggregate: the sum of a double column, the same whatever order rows meet in.

    Values below a trillion are summed as 14-place decimals, exactly. Larger
    ones, NaN and the infinities are added as doubles, where only the last
    digits can depend on the order. NULL when every value is NULL.
    """
    v = _c(values)
    exact = F.abs(v) < F.lit(EXACT_BELOW)
    small = F.sum(F.when(exact, v.cast(RATIO_EXACT))).cast("double")
    rest = F.sum(F.when(~exact, v))
    return F.coalesce(small + rest, small, rest)


def order_free_mean(values: ColumnOrName) -> Column:
    """Aggregate: the mean of the non-NULL values of a double column, order-free."""
    count = F.count(_c(values))
    return F.when(count > 0, order_free_sum(values) / count)


def ltv_to_cac(ltv: ColumnOrName, acquisition_cost: ColumnOrName) -> Column:
    """Lifetime value per acquisition dollar; NULL unless cac > 0."""
    k = _c(acquisition_cost)
    return F.when(k > 0, _c(ltv) / k)


def priority_score(
    ltv: ColumnOrName, acquisition_cost: ColumnOrName, payback: ColumnOrName
) -> Column:
    """Excess return per month of payback: (ltv/cac - 1) / payback.

    NULL unless cac > 0 and payback > 0, so a cohort that pays back in its
    first month has no score.
    """
    k, p = _c(acquisition_cost), _c(payback)
    return F.when((k > 0) & (p > 0), (_c(ltv) / k - F.lit(1.0)) / p)


def roas(attributed: ColumnOrName, spend: ColumnOrName) -> Column:
    """Platform-attributed revenue per dollar spent; NULL unless spend > 0."""
    s = _c(spend)
    return F.when(s > 0, _double(attributed) / _double(s))


def cac_campaign(spend: ColumnOrName, new_customers: ColumnOrName) -> Column:
    """Acquisition cost at campaign grain; the same guard as ``cac``."""
    return cac(spend, new_customers)


def ltv_dollars(new_customers: ColumnOrName, ltv: ColumnOrName) -> Column:
    """Lifetime margin of the customers acquired: n * ltv, NULL unless n > 0."""
    n = _c(new_customers)
    return F.when(n > 0, _double(n) * _c(ltv))


def net_value_created(
    new_customers: ColumnOrName, ltv: ColumnOrName, spend: ColumnOrName
) -> Column:
    """Lifetime margin less spend, with no guard: n = 0 gives -spend."""
    return _double(new_customers) * _c(ltv) - _double(spend)
