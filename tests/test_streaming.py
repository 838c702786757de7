"""Streams over landing folders: exactly-once ingest, running fatality count, daily counts."""

from __future__ import annotations

import datetime as dt

from crashlens.plans import analyses as a
from crashlens.sources import folders
from crashlens.streaming import daily_counts, fatalities, unit_ingest
from tests.helpers import bag, persons, rows_of, units


def _land(df, folder):
    df.coalesce(1).write.parquet(folder)


def test_ingest_drops_repeats_across_batches_and_restarts(spark, scratch):
    t = [dt.datetime(2022, 1, d, 12) for d in range(1, 5)]
    first = units(spark, dict(UNIT_NBR=1, REPORTED_TS=t[0]), dict(UNIT_NBR=1, REPORTED_TS=t[0]), dict(UNIT_NBR=2, REPORTED_TS=t[1], VEH_MAKE_ID=None))
    second = units(spark, dict(UNIT_NBR=2, REPORTED_TS=t[1], VEH_MAKE_ID=None), dict(UNIT_NBR=1, REPORTED_TS=t[2], VEH_MAKE_ID="KIA"))
    third = units(spark, dict(UNIT_NBR=1, REPORTED_TS=t[2], VEH_MAKE_ID="KIA"), dict(UNIT_NBR=3, REPORTED_TS=t[3]))
    schema = first.schema
    landing, target, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    _land(first, f"{landing}/d1")
    _land(second, f"{landing}/d2")
    unit_ingest.ingest_available(spark, f"{landing}/*", target, checkpoint, schema, files_per_batch=1)
    unit_ingest.ingest_available(spark, f"{landing}/*", target, checkpoint, schema, files_per_batch=1)
    _land(third, f"{landing}/d3")
    unit_ingest.ingest_available(spark, f"{landing}/*", target, checkpoint, schema, files_per_batch=1)
    got = unit_ingest.read_units(spark, target, schema)
    expected = first.unionByName(second).unionByName(third).distinct()
    assert bag(rows_of(got)) == bag(rows_of(expected))


def test_running_fatality_count_matches_batch_answer_with_late_rows(spark, scratch):
    early = persons(
        spark,
        dict(CRASH_ID=1, PRSN_NBR=1, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=1),
        dict(CRASH_ID=1, PRSN_NBR=2, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=1),
        dict(CRASH_ID=2, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=3),
    )
    late = persons(
        spark,
        dict(CRASH_ID=1, PRSN_NBR=3, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=1, REPORTED_TS=dt.datetime(2023, 9, 1)),
        dict(CRASH_ID=2, PRSN_NBR=2, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=1, REPORTED_TS=dt.datetime(2023, 9, 1)),
    )
    schema = early.schema
    landing, state, checkpoint = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/checkpoint"
    _land(early, f"{landing}/d1")
    assert rows_of(fatalities.track_available(spark, f"{landing}/*", state, checkpoint, schema)) == [(1,)]
    _land(late, f"{landing}/d2")
    assert rows_of(fatalities.track_available(spark, f"{landing}/*", state, checkpoint, schema)) == [(2,)]
    assert rows_of(a.multi_male_fatality_crashes(early.unionByName(late))) == [(2,)]


def test_small_state_is_kept_in_few_partitions_across_restarts(spark, scratch):
    killed = persons(spark, *[dict(CRASH_ID=k, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=2) for k in range(20)])
    landing, state, checkpoint = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/checkpoint"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for delivery, partitions, expected in (("d1", 2, 0), ("d2", 5, 20)):
        _land(killed, f"{landing}/{delivery}")
        got = fatalities.track_available(
            spark, f"{landing}/*", state, checkpoint, killed.schema, state_partitions=partitions
        )
        assert rows_of(got) == [(expected,)]
        kept = [name for name, _ in folders.child_folders(spark, f"{checkpoint}/state/0") if name.isdigit()]
        assert sorted(kept) == ["0", "1"]
        assert spark.conf.get("spark.sql.shuffle.partitions") == before


def _day(d: int) -> dt.datetime:
    return dt.datetime(2022, 1, d, 10)


def test_daily_counts_leave_out_late_reports_at_any_batch_size(spark, scratch):
    def unit(number, crash, reported):
        return dict(UNIT_NBR=number, CRASH_TS=_day(crash), REPORTED_TS=_day(reported))

    first = units(spark, unit(1, 1, 1), unit(2, 1, 3), unit(3, 1, 4), unit(4, 20, 20))
    second = units(spark, unit(5, 1, 2), unit(6, 20, 23), unit(7, 31, 31))
    landing = f"{scratch}/landing"
    _land(first, f"{landing}/d1")
    _land(second, f"{landing}/d2")
    expected = sorted(rows_of(daily_counts.count_by_day(first.unionByName(second), 2)))
    assert [n for _, n in expected] == [3, 1, 1]
    for files in (None, 1):
        place = f"{scratch}/{files}"
        got = daily_counts.count_available(
            spark, f"{landing}/*", f"{place}/table", f"{place}/checkpoint", first.schema, 2, files
        )
        assert sorted(rows_of(got)) == expected


def test_ingest_keeps_every_row_of_an_unordered_delivery(spark, scratch):
    days = [dt.datetime(2022, 1 + k * 7 % 12, 1 + k % 28) for k in range(120)]
    rows = units(spark, *[dict(UNIT_NBR=k % 100, REPORTED_TS=days[k % 100]) for k in range(120)])
    landing, target = f"{scratch}/landing", f"{scratch}/table"
    rows.repartition(6).write.parquet(f"{landing}/d1")
    unit_ingest.ingest_available(spark, f"{landing}/*", target, f"{scratch}/checkpoint", rows.schema, files_per_batch=1)
    assert bag(rows_of(unit_ingest.read_units(spark, target, rows.schema))) == bag(rows_of(rows.distinct()))
    # A lost checkpoint replays batches that are committed: nothing is added.
    unit_ingest.ingest_available(spark, f"{landing}/*", target, f"{scratch}/second", rows.schema, files_per_batch=1)
    assert unit_ingest.read_units(spark, target, rows.schema).count() == 100


def test_rows_are_shuffled_once_to_find_the_new_ones(spark):
    there = units(spark, dict(UNIT_NBR=1), dict(UNIT_NBR=2, VEH_MAKE_ID=None))
    batch = units(spark, dict(UNIT_NBR=2, VEH_MAKE_ID=None), dict(UNIT_NBR=3), dict(UNIT_NBR=3), dict(UNIT_NBR=2))
    new = unit_ingest.new_rows(batch, there)
    assert bag(rows_of(new)) == bag(rows_of(units(spark, dict(UNIT_NBR=3), dict(UNIT_NBR=2))))
    plan = unit_ingest.new_rows(batch, there)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
