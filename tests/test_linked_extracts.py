"""Store rebuilds, patterns of killed persons, injury scores and alerts on small made-up extracts."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from crashlens.plans import death_patterns, injury_risk
from crashlens.plans.clean_store import CRASH_STORE_REFRESH_SQL, LINKED, CleanStore, with_links
from crashlens.sources.tables import CrashTables
from crashlens.streaming import hit_and_run_alerts
from tests.conftest import duck_for
from tests.helpers import T0, T1, bag, charges, damages, persons, rows_of, units

NEW = dt.datetime(2024, 5, 1)


def test_rebuild_sets_orphans_aside_and_replaces_the_earlier_one(spark, scratch):
    links = spark.createDataFrame([(1, 1), (1, 9)], "CRASH_ID bigint, UNIT_NBR bigint")
    extracts = {
        "crash_units": units(spark, {}, {}, dict(REPORTED_TS=T0, VEH_MAKE_ID="KIA")),
        "crash_persons": persons(spark, {}, dict(UNIT_NBR=7)),
        "crash_charges": charges(spark, {}, dict(UNIT_NBR=7), dict(CHARGE=None)),
        "crash_damages": damages(spark, {}, dict(CRASH_ID=5)),
        "driver_restrictions": links,
        "driver_endorsements": links.limit(0),
    }
    store = CleanStore(spark, scratch)
    first = bag(rows_of(store.rebuild(extracts)))
    assert first == bag([
        ("crash_units", 3, 1, 1, 0, 1), ("crash_persons", 2, 0, 0, 1, 1), ("crash_charges", 3, 0, 0, 1, 2),
        ("crash_damages", 2, 0, 0, 1, 1), ("driver_restrictions", 2, 0, 0, 1, 1), ("driver_endorsements", 0, 0, 0, 0, 0),
    ])
    # A rebuild that stopped before its counts were written is never read.
    extracts["crash_units"].write.parquet(f"{scratch}/rebuild_000002/crash_units")
    assert store.newest().endswith("rebuild_000001")
    assert bag(rows_of(store.rebuild(extracts))) == first
    assert store.newest().endswith("rebuild_000003")
    schema = extracts["crash_persons"].schema
    assert rows_of(store.quarantined("crash_persons", schema).select("UNIT_NBR")) == [(7,)]
    assert bag(rows_of(store.stored("crash_persons", schema))) == bag(rows_of(persons(spark, {})))


def test_whole_rows_are_not_shuffled_to_find_their_parents(spark):
    rows = persons(spark, {}, {}, dict(UNIT_NBR=7), dict(UNIT_NBR=None))
    linked = with_links(rows, rows, units(spark, {}, {}, dict(UNIT_NBR=None)), ["CRASH_ID", "UNIT_NBR"])
    assert bag(rows_of(linked.select("UNIT_NBR", LINKED))) == bag([(1, True), (1, True), (7, False), (None, False)])
    assert "Exchange hashpartitioning" not in linked._jdf.queryExecution().executedPlan().toString()


def test_rebuild_equals_its_reference_sql(spark, data_root, scratch):
    tables = CrashTables.from_folder(spark, f"{data_root}/sf0.001").by_table_name()
    wanted = duck_for(f"{data_root}/sf0.001").sql(CRASH_STORE_REFRESH_SQL).fetchall()
    assert bag(rows_of(CleanStore(spark, scratch).rebuild(tables))) == bag(wanted)


def test_patterns_equal_all_combinations_counted_one_by_one(spark):
    rows = [
        dict(PRSN_NBR=n, PRSN_INJRY_SEV_ID="KILLED" if n % 3 == 0 else "NA", PRSN_REST_ID=f"R{n % 4}",
             PRSN_AIRBAG_ID=None if n % 5 == 0 else "A", PRSN_TYPE_ID=f"T{n % 2}", UNIT_NBR=n % 2)
        for n in range(60)
    ]
    people, vehicles = persons(spark, *rows, rows[0], dict(rows[3], PRSN_REST_ID="R9")), units(spark, {}, {})
    sets = [(r.traits, r.persons, r.killed) for r in death_patterns.trait_sets(people, vehicles).collect()]
    assert sum(n for _, n, _ in sets) == 60
    wanted = {}
    for traits, n, killed in sets:
        for size in range(1, len(traits) + 1):
            for some in combinations(traits, size):
                before = wanted.get("; ".join(some), (0, 0))
                wanted["; ".join(some)] = (before[0] + n, before[1] + killed)
    found = death_patterns.killed_person_patterns(people, vehicles, 20).collect()
    assert {r.pattern: (r.persons, r.killed) for r in found} == {p: c for p, c in wanted.items() if c[1] >= 4}
    assert all(r.lift == pytest.approx(r.killed / r.persons * 3) for r in found)
    assert not death_patterns.killed_person_patterns(persons(spark, {}), vehicles).collect()


def test_injury_scores_learn_from_earlier_crashes_only(spark):
    past = [dict(CRASH_ID=n, PRSN_HELMET_ID="NOT WORN" if n % 2 else "WORN",
                 PRSN_INJRY_SEV_ID="KILLED" if n % 2 and n % 10 != 1 else "NOT INJURED") for n in range(200)]
    new = [dict(CRASH_ID=1000, PRSN_NBR=n, PRSN_HELMET_ID=h, CRASH_TS=NEW) for n, h in enumerate(["NOT WORN", "WORN", None])]
    scored = injury_risk.injury_risk_scores(persons(spark, *past, *new, new[0]), units(spark, {})).collect()
    chance = {r.PRSN_NBR: r.injury_probability for r in scored}
    assert len(scored) == 3 and chance[0] > 0.6 > 0.2 > chance[1] and all(0 < p < 1 for p in chance.values())
    alone = injury_risk.injury_risk_scores(persons(spark, *new), units(spark, {})).collect()
    assert [r.injury_probability for r in alone] == [0.5] * 3


@pytest.mark.parametrize("units_first", [True, False])
def test_alerts_are_the_same_whichever_stream_runs_ahead(spark, scratch, units_first):
    fled = units(spark, dict(VEH_HNR_FL="Y"), dict(VEH_HNR_FL="Y", REPORTED_TS=NEW), dict(CRASH_ID=2, VEH_HNR_FL="Y"), dict(CRASH_ID=3))
    dead = persons(spark, *[dict(CRASH_ID=c, PRSN_INJRY_SEV_ID="KILLED", REPORTED_TS=NEW) for c in (1, 1, 3)])
    landing = {"units": fled, "persons": dead}
    for name, rows in landing.items():
        rows.limit(0).write.parquet(f"{scratch}/{name}/a")
    for name in sorted(landing, reverse=units_first):
        landing[name].write.parquet(f"{scratch}/{name}/b")
        hit_and_run_alerts.start_alerts(
            spark, f"{scratch}/units/*", f"{scratch}/persons/*", f"{scratch}/alerts", f"{scratch}/checkpoint",
            fled.schema, dead.schema, files_per_batch=1,
        ).awaitTermination()
    assert bag(rows_of(hit_and_run_alerts.current_alerts(spark, f"{scratch}/alerts"))) == bag([(1, T1, NEW, NEW)])


def test_learning_deals_people_out_when_a_task_would_hold_too_many(spark, monkeypatch):
    monkeypatch.setattr(injury_risk, "PEOPLE_PER_TASK", 10)
    people = spark.range(0, 25, 1, 1)
    dealt = injury_risk._in_tasks(people, 25)
    assert dealt.rdd.getNumPartitions() == 3 and dealt.distinct().count() == 25
    assert injury_risk._in_tasks(people, 10) is people
