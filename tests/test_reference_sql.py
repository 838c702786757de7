"""Every query with reference SQL gives the same rows as that SQL run in DuckDB.

The reference SQL is literal (real pair joins, NOT EXISTS, DISTINCT), so it is
an independent statement of each answer. Runs on the sf0.01 tables and on the
small copy with extra NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from crashlens import jobs
from crashlens.plans import charge_history, grouped_counts
from crashlens.plans import analyses as a
from crashlens.plans import licensing
from crashlens.plans import primitives as p
from crashlens.plans import quality as q
from crashlens.plans import report
from crashlens.plans import unit_linked as u
from tests.conftest import duck_for
from tests.helpers import bag, rows_of

CASES = {
    "multi_male_fatality_crashes": (jobs.multi_male_fatality_crashes, a.MULTI_MALE_FATALITY_CRASHES_SQL),
    "two_wheeler_units": (jobs.two_wheeler_units, a.TWO_WHEELER_UNITS_SQL),
    "fatal_no_airbag_makes": (jobs.fatal_no_airbag_makes, a.FATAL_NO_AIRBAG_MAKES_SQL),
    "licensed_hit_and_run_units": (jobs.licensed_hit_and_run_units, a.LICENSED_HIT_AND_RUN_UNITS_SQL),
    "top_state_without_females": (jobs.top_state_without_females, a.TOP_STATE_WITHOUT_FEMALES_SQL),
    "injury_makes_rank_3_to_5": (jobs.injury_makes_rank_3_to_5, a.INJURY_MAKES_RANK_3_TO_5_SQL),
    "top_ethnicity_by_body_style": (jobs.top_ethnicity_by_body_style, a.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    "alcohol_zip_codes": (jobs.alcohol_zip_codes, a.ALCOHOL_ZIP_CODES_SQL),
    "insured_severe_no_property_damage": (jobs.insured_severe_no_property_damage, a.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL),
    "speeding_makes": (jobs.speeding_makes, a.SPEEDING_MAKES_SQL),
    "fatal_driver_own_car_makes": (jobs.fatal_driver_own_car_makes, u.FATAL_DRIVER_OWN_CAR_MAKES_SQL),
    "crashes_without_females_by_state": (jobs.crashes_without_females_by_state, u.CRASHES_WITHOUT_FEMALES_BY_STATE_SQL),
    "injury_count_by_make": (jobs.injury_count_by_make, u.INJURY_COUNT_BY_MAKE_SQL),
    "alcohol_factor_zip_codes": (jobs.alcohol_factor_zip_codes, u.ALCOHOL_FACTOR_ZIP_CODES_SQL),
    "own_driver_hit_and_run_units": (jobs.own_driver_hit_and_run_units, u.OWN_DRIVER_HIT_AND_RUN_UNITS_SQL),
    "speeding_makes_by_offence_states": (jobs.speeding_makes_by_offence_states, u.SPEEDING_MAKES_BY_OFFENCE_STATES_SQL),
    "duplicate_row_report": (jobs.duplicate_row_report, jobs.DUPLICATE_ROW_REPORT_SQL),
    "orphan_charges": (jobs.orphan_charges, q.ORPHAN_CHARGES_SQL),
    "crash_summary": (jobs.crash_summary, q.CRASH_SUMMARY_SQL),
    "charges_with_unit_as_reported": (
        jobs.charges_with_unit_as_reported, charge_history.CHARGES_WITH_UNIT_AS_REPORTED_SQL,
    ),
    "crash_counts_by_any_grouping": (
        jobs.crash_counts_by_any_grouping, grouped_counts.CRASH_COUNTS_BY_ANY_GROUPING_SQL,
    ),
    "late_report_share": (jobs.late_report_share, q.LATE_REPORT_SHARE_SQL),
    "restriction_driver_outcomes": (jobs.restriction_driver_outcomes, licensing.RESTRICTION_DRIVER_OUTCOMES_SQL),
    "endorsement_hit_and_run_units": (jobs.endorsement_hit_and_run_units, licensing.ENDORSEMENT_HIT_AND_RUN_UNITS_SQL),
    "crash_report_batch": (jobs.crash_report_batch, report.CRASH_REPORT_BATCH_SQL),
    "crash_csv_roundtrip": (jobs.crash_csv_roundtrip, jobs.CRASH_CSV_ROUNDTRIP_SQL),
    "scalar_answer_write": (jobs.scalar_answer_write, jobs.SCALAR_ANSWER_WRITE_SQL),
    "project_columns": (jobs.project_columns, p.PROJECT_COLUMNS_SQL),
    "derive_column": (jobs.derive_column, p.DERIVE_COLUMN_SQL),
    "drop_column": (jobs.drop_column, p.DROP_COLUMN_SQL),
    "alias_column": (jobs.alias_column, p.ALIAS_COLUMN_SQL),
    "filter_equals": (jobs.filter_equals, p.FILTER_EQUALS_SQL),
    "filter_in": (jobs.filter_in, p.FILTER_IN_SQL),
    "filter_not_in": (jobs.filter_not_in, p.FILTER_NOT_IN_SQL),
    "filter_conjunction": (jobs.filter_conjunction, p.FILTER_CONJUNCTION_SQL),
    "filter_range": (jobs.filter_range, p.FILTER_RANGE_SQL),
    "drop_incomplete_rows": (jobs.drop_incomplete_rows, p.DROP_INCOMPLETE_ROWS_SQL),
    "drop_null_keys": (jobs.drop_null_keys, p.DROP_NULL_KEYS_SQL),
    "join_inner": (jobs.join_inner, p.JOIN_INNER_SQL),
    "join_semi": (jobs.join_semi, p.JOIN_SEMI_SQL),
    "join_anti": (jobs.join_anti, p.JOIN_ANTI_SQL),
    "join_self_anti": (jobs.join_self_anti, p.JOIN_SELF_ANTI_SQL),
    "join_top_values": (jobs.join_top_values, p.JOIN_TOP_VALUES_SQL),
    "join_multi_semi": (jobs.join_multi_semi, p.JOIN_MULTI_SEMI_SQL),
    "group_count": (jobs.group_count, p.GROUP_COUNT_SQL),
    "group_count_multi_key": (jobs.group_count_multi_key, p.GROUP_COUNT_MULTI_KEY_SQL),
    "group_sum": (jobs.group_sum, p.GROUP_SUM_SQL),
    "group_having": (jobs.group_having, p.GROUP_HAVING_SQL),
    "count_rows": (jobs.count_rows, p.COUNT_ROWS_SQL),
    "count_non_null": (jobs.count_non_null, p.COUNT_NON_NULL_SQL),
    "distinct_keys": (jobs.distinct_keys, p.DISTINCT_KEYS_SQL),
    "count_distinct_keys": (jobs.count_distinct_keys, p.COUNT_DISTINCT_KEYS_SQL),
    "rank_slice": (jobs.rank_slice, p.RANK_SLICE_SQL),
    "top_per_group": (jobs.top_per_group, p.TOP_PER_GROUP_SQL),
    "sort_desc": (jobs.sort_desc, p.SORT_DESC_SQL),
    "top_k": (jobs.top_k, p.TOP_K_SQL),
    "string_upper": (jobs.string_upper, p.STRING_UPPER_SQL),
    "string_contains": (jobs.string_contains, p.STRING_CONTAINS_SQL),
    "string_ends_with": (jobs.string_ends_with, p.STRING_ENDS_WITH_SQL),
}

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duck_for(os.path.join(data_root, name)) for name in DATASETS if os.path.isdir(os.path.join(data_root, name))}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, connections, dataset, name):
    if dataset not in connections:
        pytest.skip(f"{dataset} is not in TEST_DATA_DIR")
    job, sql = CASES[name]
    df = job(spark, os.path.join(data_root, dataset))
    cursor = connections[dataset].execute(sql)
    expected = cursor.fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in cursor.description]
    assert bag(rows_of(df)) == bag(expected)


def test_sort_desc_returns_rows_in_order(spark, data_root):
    rows = rows_of(jobs.sort_desc(spark, os.path.join(data_root, "sf0.01")))
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    counts = [r[2] for r in rows]
    assert counts == sorted(counts, reverse=True)


ORDERED = [
    "fatal_no_airbag_makes", "top_state_without_females", "injury_makes_rank_3_to_5", "alcohol_zip_codes",
    "speeding_makes", "fatal_driver_own_car_makes", "alcohol_factor_zip_codes", "speeding_makes_by_offence_states",
    "sort_desc", "top_k",
]


@pytest.mark.parametrize("name", ORDERED)
def test_ranked_answers_come_in_rank_order(spark, data_root, connections, name):
    job, sql = CASES[name]
    got = rows_of(job(spark, os.path.join(data_root, "sf0.01")))
    expected = connections["sf0.01"].execute(sql).fetchall()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]
