"""Current-state tables: latest report wins, re-applying changes nothing, stops are harmless."""

from __future__ import annotations

import datetime as dt

import pytest

from crashlens.plans import record_store
from tests.helpers import T0, bag, persons, rows_of, units

LATER = dt.datetime(2022, 6, 1, 0, 0, 0, 1)


def test_merge_keeps_the_latest_report_per_unit(spark, scratch):
    first = units(spark, dict(UNIT_NBR=1, VEH_MAKE_ID="FORD", REPORTED_TS=T0), dict(UNIT_NBR=2, REPORTED_TS=T0))
    second = units(spark, dict(UNIT_NBR=1, VEH_MAKE_ID="KIA", REPORTED_TS=LATER), dict(UNIT_NBR=3, REPORTED_TS=LATER))
    table = record_store.CurrentStateTable(spark, scratch, record_store.UNIT_KEY)
    table.merge(first)
    table.merge(second)
    before = bag(rows_of(table.read()))
    assert bag(rows_of(table.read().select("UNIT_NBR", "VEH_MAKE_ID"))) == bag([(1, "KIA"), (2, "FORD"), (3, "FORD")])
    table.merge(second)
    table.merge(first)
    assert bag(rows_of(table.read())) == before


def test_an_unfinished_manifest_is_ignored_and_never_reused(spark, scratch):
    table = record_store.CurrentStateTable(spark, scratch, record_store.UNIT_KEY)
    table.merge(units(spark, dict(REPORTED_TS=T0)))
    # A manifest folder without its commit marker, as a stopped merge leaves it.
    units(spark, dict(VEH_MAKE_ID="BROKEN")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/v=000002")
    assert table.current_version() == 1
    number = table.merge(units(spark, dict(VEH_MAKE_ID="KIA", REPORTED_TS=LATER)))
    assert number == 3
    assert rows_of(table.read().select("VEH_MAKE_ID")) == [("KIA",)]


def test_only_touched_months_are_rewritten(spark, scratch):
    january, march, may = (dt.datetime(2022, month, 3) for month in (1, 3, 5))
    table = record_store.CurrentStateTable(spark, scratch, record_store.UNIT_KEY)
    table.merge(
        units(
            spark,
            dict(CRASH_ID=1, CRASH_TS=january, REPORTED_TS=T0),
            dict(CRASH_ID=2, CRASH_TS=march, REPORTED_TS=T0),
            dict(CRASH_ID=3, CRASH_TS=march, REPORTED_TS=T0),
        )
    )
    before = table.months()
    # The later report of crash 2 corrects its month.
    table.merge(units(spark, dict(CRASH_ID=2, CRASH_TS=may, REPORTED_TS=LATER)))
    after = table.months()
    assert after["m2022-01"] == before["m2022-01"] and after["m2022-03"] != before["m2022-03"]
    assert bag(rows_of(table.read().select("CRASH_ID", "CRASH_TS"))) == bag([(1, january), (2, may), (3, march)])
    table.merge(units(spark, dict(CRASH_ID=3, CRASH_TS=may, REPORTED_TS=LATER)))
    assert sorted(table.months()) == ["m2022-01", "m2022-05"]


def test_new_crashes_are_added_to_a_month_without_rewriting_it(spark, scratch, monkeypatch):
    monkeypatch.setattr(record_store, "FOLDERS_PER_MONTH", 3)
    table = record_store.CurrentStateTable(spark, scratch, record_store.UNIT_KEY)
    held = []
    for crash in range(1, 5):
        table.merge(units(spark, dict(CRASH_ID=crash, CRASH_TS=T0, REPORTED_TS=T0)))
        held += table.months().values()
    assert [len(folders) for folders in held] == [1, 2, 3, 1]
    assert set(held[0]) < set(held[1]) < set(held[2])
    assert bag(rows_of(table.read().select("CRASH_ID"))) == bag([(1,), (2,), (3,), (4,)])


def test_a_corrected_person_leaves_the_folders_of_other_months(spark, scratch):
    may = dt.datetime(2022, 5, 3)
    table = record_store.CurrentStateTable(spark, scratch, record_store.PERSON_KEY)
    table.merge(persons(spark, dict(PRSN_NBR=1, CRASH_TS=T0, REPORTED_TS=T0), dict(CRASH_ID=2, PRSN_NBR=1, CRASH_TS=may, REPORTED_TS=may)))
    before = table.months()["m2022-05"]
    again = dict(PRSN_NBR=1, CRASH_TS=T0, REPORTED_TS=LATER, PRSN_AGE=44)
    table.merge(persons(spark, again, dict(CRASH_ID=3, PRSN_NBR=1, CRASH_TS=may, REPORTED_TS=LATER)))
    assert set(before) < set(table.months()["m2022-05"])
    assert table.read().count() == 3 and table.read().where("PRSN_AGE = 44").count() == 1


def test_a_merge_stopped_before_its_manifest_changes_nothing(spark, scratch, monkeypatch):
    table = record_store.CurrentStateTable(spark, scratch, record_store.UNIT_KEY)
    table.merge(units(spark, dict(VEH_MAKE_ID="FORD", REPORTED_TS=T0)))
    later = units(spark, dict(VEH_MAKE_ID="KIA", REPORTED_TS=LATER))
    with monkeypatch.context() as stopped:
        stopped.setattr(table, "_manifest", lambda number: 1 / 0 if number > 1 else f"{scratch}/v={number:06d}")
        with pytest.raises(ZeroDivisionError):
            table.merge(later)
    assert rows_of(table.read().select("VEH_MAKE_ID")) == [("FORD",)]
    table.merge(later)
    assert rows_of(table.read().select("VEH_MAKE_ID")) == [("KIA",)]
