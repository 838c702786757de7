"""Operators against plain-Python brute force on generated rows (made up for the tests)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.operators import relational as r
from crashlens.operators.latest import latest_per_key
from crashlens.plans.analyses import crashes_with_all
from tests.helpers import bag, rows_of

KEYS = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
LABELS = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(left=st.lists(st.tuples(KEYS, LABELS), max_size=12), right=st.lists(st.tuples(KEYS, LABELS), max_size=12))
def test_count_pairs_matches_nested_loops(spark, left, right):
    ldf = spark.createDataFrame(left, "CRASH_ID bigint, A string")
    rdf = spark.createDataFrame(right, "CRASH_ID bigint, B string")
    expected = Counter((a, b) for k1, a in left for k2, b in right if k1 is not None and k1 == k2)
    got = rows_of(r.count_pairs(ldf, rdf, ["A"], ["B"], "n"))
    assert bag(got) == bag([(a, b, n) for (a, b), n in expected.items()])


@SLOW
@given(sets=st.lists(st.lists(st.integers(min_value=1, max_value=6), max_size=8), min_size=1, max_size=3))
def test_crashes_with_all_is_set_intersection(spark, sets):
    frames = [spark.createDataFrame([(k,) for k in keys], "CRASH_ID bigint") for keys in sets]
    expected = set(sets[0]).intersection(*map(set, sets[1:]))
    assert sorted(row[0] for row in rows_of(crashes_with_all(*frames))) == sorted(expected)


@SLOW
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 4), LABELS), max_size=12))
def test_latest_per_key_keeps_a_row_with_the_greatest_time(spark, rows):
    df = spark.createDataFrame(rows, "K bigint, T bigint, V string")
    got = {k: (t, v) for k, t, v in rows_of(latest_per_key(df, ["K"], "T"))}
    assert set(got) == {k for k, _, _ in rows}
    for k, (t, v) in got.items():
        assert t == max(tt for kk, tt, _ in rows if kk == k)
        assert (k, t, v) in rows


TEXT = st.text(
    alphabet=st.sampled_from(list('ab ,"\\\n\r\tÉé–ß') + [" "]), max_size=12
)


@SLOW
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=8))
def test_csv_round_trip_keeps_generated_text(spark, values):
    from crashlens import workspace
    from crashlens.sources import csv_files

    df = spark.createDataFrame(list(enumerate(values)), "id bigint, t string")
    folder = workspace.fresh_dir(spark, "csv-property")
    csv_files.write_csv_table(df, folder)
    back = dict(rows_of(csv_files.read_csv_as(spark, folder, df.schema)))
    assert back == {i: (None if v == "" else v) for i, v in enumerate(values)}
