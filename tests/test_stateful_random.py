"""Record stores and stream ingest on random deliveries (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from crashlens.plans import record_store
from crashlens.streaming import unit_ingest
from tests.helpers import UNIT_SCHEMA, UNIT_DEFAULTS, bag, rows_of

NAMES = [part.strip().split(" ")[0] for part in UNIT_SCHEMA.split(",")]
TIMES = [dt.datetime(2022, 5, d, 12) for d in range(1, 7)]


def _random_units(seed: int, n: int = 40) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        row = dict(UNIT_DEFAULTS)
        row.update(
            CRASH_ID=rng.randint(1, 4),
            UNIT_NBR=rng.randint(1, 2),
            VEH_MAKE_ID=rng.choice(["FORD", "KIA", None]),
            VEH_HNR_FL=rng.choice(["Y", "N"]),
            REPORTED_TS=rng.choice(TIMES),
        )
        rows.append(tuple(row[name] for name in NAMES))
    rows += rng.sample(rows, 5)
    return sorted(rows, key=lambda r: r[NAMES.index("REPORTED_TS")])


def key_of(row: tuple) -> tuple:
    return row[0], row[1]


def _deliveries(rows: list[tuple], parts: int = 3) -> list[list[tuple]]:
    size = -(-len(rows) // parts)
    return [rows[i : i + size] for i in range(0, len(rows), size)]


@pytest.mark.parametrize("seed", [3, 8])
def test_record_store_matches_the_latest_row_rule(spark, scratch, seed):
    rows = _random_units(seed)
    table = record_store.CurrentStateTable(spark, scratch, record_store.UNIT_KEY)
    parts = _deliveries(rows)
    for part in parts:
        table.merge(spark.createDataFrame(part, UNIT_SCHEMA))
    table.merge(spark.createDataFrame(parts[0], UNIT_SCHEMA))
    got = rows_of(table.read())
    ts = NAMES.index("REPORTED_TS")
    latest = {}
    for r in rows:
        latest[key_of(r)] = max(latest.get(key_of(r), r[ts]), r[ts])
    assert sorted(key_of(r) for r in got) == sorted(latest)
    for r in got:
        candidates = {c for c in rows if key_of(c) == key_of(r) and c[ts] == latest[key_of(r)]}
        assert r in candidates


def test_stream_ingest_with_a_restart_after_every_delivery(spark, scratch):
    rows = _random_units(5)
    landing, target, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    schema = spark.createDataFrame([rows[0]], UNIT_SCHEMA).schema
    for i, part in enumerate(_deliveries(rows, 4)):
        spark.createDataFrame(part, UNIT_SCHEMA).coalesce(1).write.parquet(f"{landing}/d{i}")
        unit_ingest.ingest_available(spark, f"{landing}/*", target, checkpoint, schema, files_per_batch=1)
    got = rows_of(unit_ingest.read_units(spark, target, schema))
    assert bag(got) == bag(set(rows))
