"""Diminishing returns of each channel, and the budget split that makes the most of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.schemas import COHORT_KEY

# Halvings of the search range; doubles can't tell more apart.
_STEPS = 100


def response_curves(summary: DataFrame) -> DataFrame:
    """Per channel ``elasticity`` and ``log_scale``: customers = scale · spend ^ elasticity.

    The least-squares line through the logarithms of spend and new customers
    of the channel's months. A channel needs two different spends.
    """
    months = summary.where("spend > 0 AND new_customers > 0").select(
        "channel", "spend", F.log(F.col("spend").cast("double")).alias("x"), F.log(F.col("new_customers").cast("double")).alias("y")
    )
    return months.groupBy("channel").agg(
        F.regr_slope("y", "x").alias("elasticity"), F.regr_intercept("y", "x").alias("log_scale"),
        (F.min("spend") < F.max("spend")).alias("_fitted"),
    ).where("_fitted").drop("_fitted")


def channel_response(ltv: DataFrame, summary: DataFrame) -> DataFrame:
    """Every month's budget split so that a further dollar earns the same lifetime value in each channel.

    ``value`` is the lifetime value of the customers that the channel's curve
    gives for its spend. Channels take part whose returns diminish (an
    elasticity between 0 and 1) and whose customers are worth something; the
    others keep their budget and have no row.
    """
    curves = response_curves(summary).where("elasticity > 0 AND elasticity < 1")
    rows = (
        ltv.where("ltv_per_customer > 0").select(*COHORT_KEY, "ltv_per_customer")
        .join(summary.where("spend > 0").select(*COHORT_KEY, "spend"), COHORT_KEY).join(curves, "channel")
    )
    cohort = Window.partitionBy("cohort")
    spend, elasticity = F.col("spend").cast("double"), F.col("elasticity")
    # Logarithm of the return on the first dollar; that on a further one falls with spend ^ (elasticity - 1).
    first = F.log(F.col("ltv_per_customer")) + F.col("log_scale") + F.log(elasticity)
    rows = rows.withColumn("first", first).withColumn("budget", F.sum("spend").over(cohort).cast("double"))
    # A month has as many channels as have finance assumptions.
    rows = rows.withColumn("channels", F.collect_list(F.struct("first", "elasticity")).over(cohort))
    wanted = F.exp((F.col("first") - _common_return(F.col("channels"), F.col("budget"))) / (1 - elasticity))
    rows = rows.withColumn("wanted", wanted)
    best = F.col("wanted") * F.col("budget") / F.sum("wanted").over(cohort)
    rows = rows.withColumn("best_spend", best)

    def value(at: Column) -> Column:
        return F.col("ltv_per_customer") * F.exp(F.col("log_scale") + elasticity * F.log(at))

    return rows.select(
        *COHORT_KEY, "elasticity", "spend", value(spend).alias("value"), "best_spend", value(F.col("best_spend")).alias("best_value"),
        (elasticity * value(F.col("best_spend")) / F.col("best_spend")).alias("marginal_return"),
    )


def _common_return(channels: Column, budget: Column) -> Column:
    """Logarithm of the return on a further dollar at which all channels together want the whole budget.

    The higher the return asked for, the less they want, so halving the range
    finds it. At its lower end one channel alone wants the budget; at its upper
    end none wants more than an equal part.
    """
    at_spend = lambda c, amount: c["first"] - (1 - c["elasticity"]) * F.log(amount)
    low = F.array_max(F.transform(channels, lambda c: at_spend(c, budget)))
    high = F.array_max(F.transform(channels, lambda c: at_spend(c, budget / F.size(channels))))

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        demand = F.aggregate(channels, F.lit(0.0), lambda total, c: total + F.exp((c["first"] - middle) / (1 - c["elasticity"])))
        return F.when(demand > budget, F.struct(middle.alias("low"), span["high"].alias("high"))).otherwise(
            F.struct(span["low"].alias("low"), middle.alias("high"))
        )

    steps = F.sequence(F.lit(1), F.lit(_STEPS))
    return F.aggregate(steps, F.struct(low.alias("low"), high.alias("high")), halve, lambda span: (span["low"] + span["high"]) / 2)
