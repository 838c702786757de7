"""Operators checked against brute-force versions on small, made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from crashlens.operators import relational as r
from crashlens.operators.latest import latest_per_key
from crashlens.plans import estimates
from tests.helpers import T0, T1, bag, rows_of, units


def test_count_pairs_equals_grouped_inner_join(spark):
    rng = random.Random(7)
    labels_a = ["x", "y", None]
    labels_b = ["p", "q", "r", None]
    left = spark.createDataFrame(
        [(rng.choice([1, 2, 3, None]), rng.choice(labels_a)) for _ in range(60)], "CRASH_ID bigint, A string"
    )
    right = spark.createDataFrame(
        [(rng.choice([1, 2, 4, None]), rng.choice(labels_b)) for _ in range(40)], "CRASH_ID bigint, B string"
    )
    fast = r.count_pairs(left, right, ["A"], ["B"], "n")
    brute = left.join(right, "CRASH_ID").groupBy("A", "B").agg(F.count(F.lit(1)).alias("n"))
    assert bag(rows_of(fast)) == bag(rows_of(brute))


def test_top_by_count_orders_ties_by_key_with_null_last(spark):
    df = spark.createDataFrame([("b", 2), (None, 2), ("a", 2), ("c", 5)], "k string, n bigint")
    assert rows_of(r.top_by_count(df, "n", "k", 3)) == [("c", 5), ("a", 2), ("b", 2)]


def test_slice_and_positions(spark):
    df = spark.createDataFrame([(k, n) for k, n in zip("abcdef", [9, 8, 7, 7, 5, 1])], "k string, n bigint")
    assert rows_of(r.slice_by_count(df, "n", "k", 3, 5)) == [("c", 7), ("d", 7), ("e", 5)]
    assert [row[0] for row in rows_of(r.with_positions(df, "n", "k").orderBy("position"))] == [1, 2, 3, 4, 5, 6]


def test_top_per_group_keeps_ties(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "b", 2), (1, "c", 1), (2, None, 3)], "g bigint, k string, n bigint")
    assert bag(rows_of(r.top_per_group(df, "g", "n"))) == bag([(1, "a", 2), (1, "b", 2), (2, None, 3)])


def test_anti_join_keeps_null_keys(spark):
    left = spark.createDataFrame([(1,), (None,), (2,)], "CRASH_ID bigint")
    right = spark.createDataFrame([(1,), (None,)], "CRASH_ID bigint")
    assert bag(rows_of(r.drop_keys_present(left, right))) == bag([(None,), (2,)])


def test_latest_per_key_picks_latest_and_collapses_repeats(spark):
    u = units(
        spark,
        dict(UNIT_NBR=1, VEH_MAKE_ID="FORD", REPORTED_TS=T0),
        dict(UNIT_NBR=1, VEH_MAKE_ID="KIA", REPORTED_TS=T1),
        dict(UNIT_NBR=1, VEH_MAKE_ID="KIA", REPORTED_TS=T1),
        dict(UNIT_NBR=2, VEH_MAKE_ID=None),
        dict(UNIT_NBR=2, VEH_MAKE_ID=None),
    )
    out = rows_of(latest_per_key(u, ["CRASH_ID", "UNIT_NBR"]).select("UNIT_NBR", "VEH_MAKE_ID", "REPORTED_TS"))
    assert bag(out) == bag([(1, "KIA", T1), (2, None, T1)])
    assert latest_per_key(u, ["CRASH_ID", "UNIT_NBR"]).columns == u.columns


def test_estimates_are_within_tolerance(spark, data_root):
    import os

    from crashlens.sources.tables import read_table

    u = read_table(spark, os.path.join(data_root, "sf0.01"), "crash_units")
    exact = u.select("CRASH_ID").distinct().count()
    estimate = rows_of(estimates.approx_distinct_crashes(u))[0][0]
    assert abs(estimate - exact) <= 0.02 * exact
    per_make = dict(rows_of(estimates.approx_distinct_crashes_by_make(u)))
    exact_by_make = dict(rows_of(u.groupBy("VEH_MAKE_ID").agg(F.countDistinct("CRASH_ID"))))
    assert set(per_make) == set(exact_by_make)
    for make, n in exact_by_make.items():
        assert abs(per_make[make] - n) <= 0.05 * n


def test_estimate_of_empty_table_is_zero(spark):
    empty = units(spark, dict()).limit(0)
    assert rows_of(estimates.approx_distinct_crashes(empty)) == [(0.0,)]
