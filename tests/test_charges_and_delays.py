"""Charge groups, delay summaries and missing persons against brute force; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np

from crashlens.plans import charge_history, quality, report_delays
from crashlens.streaming import batches, missing_persons
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tests import helpers as h


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_charges_keep_the_unit_record_of_their_time(spark):
    at = lambda n: h.T0 + dt.timedelta(hours=n)
    units = h.units(
        spark,
        dict(REPORTED_TS=at(1), VEH_MAKE_ID="KIA", VEH_COLOR_ID=None), dict(REPORTED_TS=at(1), VEH_MAKE_ID="FORD", VEH_COLOR_ID="RED"),
        dict(REPORTED_TS=at(3), VEH_MAKE_ID="BMW", VEH_COLOR_ID=None), dict(REPORTED_TS=at(3), VEH_MAKE_ID="BMW", VEH_COLOR_ID=None),
    )
    charges = h.charges(spark, *[dict(REPORTED_TS=at(n)) for n in (0, 1, 2, 3, 9, 9)], dict(UNIT_NBR=2, REPORTED_TS=at(5)))
    found = charge_history.charges_with_unit_as_reported(charges, units)
    got = found.select("UNIT_NBR", "REPORTED_TS", "unit_reported_ts", "VEH_MAKE_ID", "VEH_COLOR_ID").collect()
    early, late = (at(1), "FORD", "RED"), (at(3), "BMW", None)
    none = (None, None, None)
    assert h.bag(got) == h.bag(
        [(1, at(0), *none), (1, at(1), *early), (1, at(2), *early), (1, at(3), *late), (1, at(9), *late), (1, at(9), *late), (2, at(5), *none)]
    )


def test_delay_quantiles_stay_within_half_a_percent(spark, scratch):
    units = spark.range(60_000).select(
        (F.lit(h.T0) + F.expr("make_interval(0, CAST(id % 3 AS INT))")).alias("CRASH_TS"), F.pow(F.rand(5) * 9, 3).alias("hours")
    )
    units = units.withColumn("REPORTED_TS", F.timestamp_micros(F.unix_micros("CRASH_TS") + (F.col("hours") * 3.6e9 - 3.6e9).cast("long")))
    report_delays.store_delay_summaries(units, scratch)
    rows = report_delays.delay_quantiles(spark, scratch).collect()
    delays = units.selectExpr("month(CRASH_TS) AS month", "(unix_micros(REPORTED_TS) - unix_micros(CRASH_TS)) / 3.6e9D AS d").toPandas()
    assert len(rows) == 4 and sum(r.unit_rows for r in rows) == 120_000
    for row in rows:
        own = (delays if row.crash_month is None else delays[delays.month == row.crash_month.month]).d.to_numpy()
        for estimate, share in ((row.median_hours, 0.5), (row.p90_hours, 0.9), (row.p99_hours, 0.99)):
            assert np.mean(own < estimate) <= share + 0.005 and np.mean(own <= estimate) >= share - 0.005
    report_delays.store_delay_summaries(units.limit(0), f"{scratch}-empty")
    assert report_delays.delay_quantiles(spark, f"{scratch}-empty").count() == 0


def test_many_batches_are_read_by_one_scan(spark, scratch):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("part", T.IntegerType())])
    assert batches.read_batches(spark, scratch, schema).count() == 0
    for k in range(12):
        rows = spark.createDataFrame([(k, k % 2)] if k % 3 else [], schema)
        batches.write_batch(rows, scratch, k, partition_by="part")
    found = batches.read_batches(spark, scratch, schema)
    assert h.bag(found.collect()) == h.bag((k, k % 2) for k in range(12) if k % 3)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert [tuple(r) for r in batches.read_batches(spark, scratch, schema, 4).collect()] == [(4, 0)]


def test_units_without_persons_are_reported_once(spark, scratch):
    at = lambda day: h.T0 + dt.timedelta(days=day)
    units = [[dict(CRASH_ID=1, REPORTED_TS=at(0)), dict(CRASH_ID=2, REPORTED_TS=at(1)), dict(CRASH_ID=3, REPORTED_TS=at(2))],
             [dict(CRASH_ID=1, REPORTED_TS=at(20), VEH_MAKE_ID="KIA"), dict(CRASH_ID=4, REPORTED_TS=at(33))],
             [dict(CRASH_ID=5, REPORTED_TS=at(64)), dict(CRASH_ID=1, REPORTED_TS=at(66))]]
    persons = [[dict(CRASH_ID=4, REPORTED_TS=at(0)), dict(CRASH_ID=2, REPORTED_TS=at(31))],
               [dict(CRASH_ID=1, REPORTED_TS=at(31)), dict(CRASH_ID=9, REPORTED_TS=at(32))], [dict(CRASH_ID=9, REPORTED_TS=at(70))]]
    schemas = h.units(spark).schema, h.persons(spark).schema
    seen = []
    for k in range(3):
        h.units(spark, *units[k]).write.parquet(f"{scratch}/units/d{k}")
        h.persons(spark, *persons[k]).write.parquet(f"{scratch}/persons/d{k}")
        missing_persons.start_missing_person_reports(
            spark, f"{scratch}/units/*", f"{scratch}/persons/*", f"{scratch}/out", f"{scratch}/checkpoint", *schemas, files_per_batch=1
        ).awaitTermination()
        seen.append(sorted(r.CRASH_ID for r in missing_persons.missing_person_reports(spark, f"{scratch}/out").collect()))
    assert seen == [[], [1], [1, 3]]


def test_first_reports_of_a_period_are_in_one_file_a_batch(spark, scratch):
    days = [dt.timedelta(days=n % 20) for n in range(200)]
    h.units(spark, *[dict(CRASH_ID=n, REPORTED_TS=h.T0 + day) for n, day in enumerate(days)]).coalesce(1).write.parquet(f"{scratch}/units/d0")
    h.persons(spark, dict(CRASH_ID=1)).coalesce(1).write.parquet(f"{scratch}/persons/d0")
    missing_persons.start_missing_person_reports(
        spark, f"{scratch}/units/*", f"{scratch}/persons/*", f"{scratch}/out", f"{scratch}/checkpoint", h.units(spark).schema, h.persons(spark).schema
    ).awaitTermination()
    seen = spark.read.parquet(f"{scratch}/out/seen")
    assert seen.count() == 200 and len(seen.inputFiles()) <= 2


def test_rows_that_differ_only_in_where_a_null_stands_are_distinct(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", None), (None, None), ("", None)], "x string, y string")
    assert h.rows_of(quality.duplicate_row_report({"t": rows})) == [("t", 5, 4)]
