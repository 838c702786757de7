"""Plan shapes: no Python in the hot path, no Cartesian products, filters and columns pushed to the scan."""

from __future__ import annotations

import os

import pytest

from crashlens import jobs

PLANNED = [
    "multi_male_fatality_crashes", "two_wheeler_units", "fatal_no_airbag_makes", "licensed_hit_and_run_units",
    "top_state_without_females", "injury_makes_rank_3_to_5", "top_ethnicity_by_body_style", "alcohol_zip_codes",
    "insured_severe_no_property_damage", "speeding_makes", "fatal_driver_own_car_makes",
    "crashes_without_females_by_state", "injury_count_by_make", "alcohol_factor_zip_codes",
    "own_driver_hit_and_run_units", "speeding_makes_by_offence_states", "duplicate_row_report",
    "orphan_charges", "crash_summary", "join_inner", "top_per_group", "sort_desc", "rank_slice",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_pair_counts_never_join_raw_rows(spark, data_root):
    plan = _plan(jobs.top_ethnicity_by_body_style(spark, os.path.join(data_root, "sf0.001")))
    join_line = next(line for line in plan.splitlines() if "Join" in line)
    assert "Inner" in join_line
    # Both join inputs are per-crash counts, so each side of the join is an aggregate.
    assert plan.count("partial_count(1)") >= 2


def test_scans_read_only_needed_columns_and_push_filters(spark, data_root):
    plan = _plan(jobs.multi_male_fatality_crashes(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<CRASH_ID:bigint,PRSN_INJRY_SEV_ID:string,PRSN_GNDR_ID:string,DEATH_CNT:bigint>" in plan
    assert "PushedFilters: [IsNotNull(PRSN_GNDR_ID), IsNotNull(PRSN_INJRY_SEV_ID), EqualTo(PRSN_GNDR_ID,MALE)" in plan


def _broadcast_subtrees(plan: str) -> list[str]:
    """The plan text under each BroadcastExchange node."""
    lines = plan.splitlines()
    subtrees = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" not in line:
            continue
        depth = line.index("BroadcastExchange")
        body = []
        for below in lines[i + 1 :]:
            stripped = below.lstrip(" :|+-")
            if not stripped or len(below) - len(stripped) <= depth:
                break
            body.append(below)
        subtrees.append("\n".join(body))
    return subtrees


@pytest.mark.parametrize("name", PLANNED)
def test_only_limited_lists_are_broadcast(spark, data_root, name):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    for subtree in _broadcast_subtrees(plan):
        assert "TakeOrderedAndProject" in subtree or "GlobalLimit" in subtree, subtree
