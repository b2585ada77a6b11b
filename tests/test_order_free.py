"""Order-free sums and means of doubles: exact for finite values, IEEE rules otherwise."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import functions as F

from cohortflow.functions.metrics import order_free_mean, order_free_sum

INF = float("inf")


def _aggregate(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = df.agg(order_free_sum("x").alias("s"), order_free_mean("x").alias("m")).collect()[0]
    return row.s, row.m


def test_finite_sum_is_the_same_in_every_order(spark):
    # A plain double sum of these depends on where the large pair cancels.
    values = [0.1, 0.2, 0.3, 1e10, -1e10, 1 / 3]
    seen = set()
    for order in list(itertools.permutations(values))[::60]:
        df = spark.createDataFrame([(v,) for v in order], "x double").repartition(3)
        seen.add(df.agg(order_free_sum("x")).collect()[0][0])
    assert len(seen) == 1
    assert math.isclose(seen.pop(), 0.6 + 1 / 3, rel_tol=1e-12)


def test_non_finite_values_follow_double_arithmetic(spark):
    assert math.isnan(_aggregate(spark, [1.0, float("nan"), 2.0])[0])
    assert _aggregate(spark, [1.0, INF])[0] == INF
    assert _aggregate(spark, [-INF, 5.0])[1] == -INF
    assert math.isnan(_aggregate(spark, [INF, -INF])[0])


def test_nulls_are_skipped_and_all_null_is_null(spark):
    assert _aggregate(spark, [None, 2.0, 4.0]) == (6.0, 3.0)
    assert _aggregate(spark, [None, None]) == (None, None)
    empty = spark.createDataFrame([], "x double")
    assert empty.agg(order_free_sum("x"), order_free_mean("x")).collect()[0] == (None, None)
    assert empty.groupBy("x").agg(order_free_sum(F.col("x"))).count() == 0
