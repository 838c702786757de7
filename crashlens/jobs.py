"""Runnable jobs: each takes a session and a dataset folder and returns a DataFrame.

A dataset folder holds the six extracts as ``<table>.parquet``. Jobs that
write files (CSV round trips, the batch report) put them in a fresh folder
under the session's shared root (see ``crashlens.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens import workspace
from crashlens.plans import analyses as a
from crashlens.plans import charge_history, charge_texts, clean_store, day_shifts, death_patterns, grouped_counts
from crashlens.plans import estimates as e
from crashlens.plans import injury_risk, injury_shares, licensing
from crashlens.plans import primitives as p
from crashlens.plans import public_release
from crashlens.plans import quality as q
from crashlens.plans import report, report_delays
from crashlens.plans import unit_linked as u
from crashlens.sources import csv_files
from crashlens.sources.tables import TABLE_NAMES, CrashTables


def _tables(spark: SparkSession, data_dir: str) -> CrashTables:
    return CrashTables.from_folder(spark, data_dir)


# --- the ten crash analyses ---------------------------------------------------------

def multi_male_fatality_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.multi_male_fatality_crashes(_tables(spark, data_dir).persons)


def two_wheeler_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.two_wheeler_units(_tables(spark, data_dir).units)


def fatal_no_airbag_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return a.fatal_no_airbag_makes(t.persons, t.units)


def licensed_hit_and_run_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return a.licensed_hit_and_run_units(t.persons, t.units)


def top_state_without_females(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.top_state_without_females(_tables(spark, data_dir).persons)


def injury_makes_rank_3_to_5(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return a.injury_makes_rank_3_to_5(t.persons, t.units)


def top_ethnicity_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return a.top_ethnicity_by_body_style(t.persons, t.units)


def alcohol_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return a.alcohol_zip_codes(t.persons, t.units)


def insured_severe_no_property_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return a.insured_severe_no_property_damage(t.units, t.damages)


def speeding_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return a.speeding_makes(t.persons, t.units, t.charges)


# --- analyses linked to a person's own unit -----------------------------------------

def fatal_driver_own_car_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return u.fatal_driver_own_car_makes(t.persons, t.units)


def crashes_without_females_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return u.crashes_without_females_by_state(_tables(spark, data_dir).persons)


def injury_count_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return u.injury_count_by_make(t.persons, t.units)


def alcohol_factor_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return u.alcohol_factor_zip_codes(t.persons, t.units)


def own_driver_hit_and_run_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return u.own_driver_hit_and_run_units(t.units, t.persons)


def speeding_makes_by_offence_states(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return u.speeding_makes_by_offence_states(t.persons, t.units, t.charges)


# --- estimates ----------------------------------------------------------------------

def approx_distinct_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return e.approx_distinct_crashes(_tables(spark, data_dir).units)


def approx_distinct_crashes_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    return e.approx_distinct_crashes_by_make(_tables(spark, data_dir).units)


# --- data quality -------------------------------------------------------------------

def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.duplicate_row_report(_tables(spark, data_dir).by_table_name())


DUPLICATE_ROW_REPORT_SQL = q.duplicate_row_report_sql(TABLE_NAMES)


def orphan_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return q.orphan_charges(t.charges, t.persons)


def crash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return q.crash_summary(t.units, t.persons, t.charges, t.damages)


def late_report_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.late_report_share(_tables(spark, data_dir).units)


# --- licensing ----------------------------------------------------------------------

def restriction_driver_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return licensing.restriction_driver_outcomes(t.restrictions, t.persons)


def endorsement_hit_and_run_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return licensing.endorsement_hit_and_run_units(t.endorsements, t.units)


# --- files: batch report, CSV round trip, single-count answers ----------------------

def crash_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ten answers under a fresh output root, save them again, and report row counts.

    The second run replaces the first run's folders (all made by this job),
    as a rerun after a stop would, and leaves the same contents.
    """
    output_root = workspace.fresh_dir(spark, "crash_report_batch")
    tables = _tables(spark, data_dir)
    report.write_answers(tables, output_root)
    return report.crash_report_batch(spark, tables, output_root, replace=True)


def crash_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the units as header CSV twice into one folder, then read it back by name.

    The second write must replace the first, so the rows read back equal the
    units table once, with its own column types.
    """
    units = _tables(spark, data_dir).units
    folder = workspace.fresh_dir(spark, "crash_csv_roundtrip")
    csv_files.write_csv_table(units, folder)
    csv_files.write_csv_table(units, folder, replace=True)
    return csv_files.read_csv_as(spark, folder, units.schema, "crash_units")


CRASH_CSV_ROUNDTRIP_SQL = "SELECT * FROM crash_units"


def scalar_answer_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the two-wheeler count as one 'count,<n>' line (twice, replacing) and read it back."""
    count = a.two_wheeler_units(_tables(spark, data_dir).units)
    folder = workspace.fresh_dir(spark, "scalar_answer_write")
    csv_files.write_count_line(count, folder)
    csv_files.write_count_line(count, folder, replace=True)
    return csv_files.read_count_line(spark, folder)


SCALAR_ANSWER_WRITE_SQL = """
SELECT 'count' AS label, count(*) AS value FROM crash_units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""


# --- building blocks ----------------------------------------------------------------

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.project_columns(_tables(spark, data_dir).persons)


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.derive_column(_tables(spark, data_dir).charges)


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.drop_column(_tables(spark, data_dir).units)


def alias_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.alias_column(_tables(spark, data_dir).persons)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.filter_equals(_tables(spark, data_dir).persons)


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.filter_in(_tables(spark, data_dir).units)


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.filter_not_in(_tables(spark, data_dir).persons)


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.filter_conjunction(_tables(spark, data_dir).persons)


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.filter_range(_tables(spark, data_dir).persons)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.drop_incomplete_rows(_tables(spark, data_dir).units)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.drop_null_keys(_tables(spark, data_dir).persons)


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return p.join_inner(t.persons, t.units)


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return p.join_semi(t.units, t.persons)


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return p.join_anti(t.units, t.damages)


def join_self_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.join_self_anti(_tables(spark, data_dir).persons)


def join_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.join_top_values(_tables(spark, data_dir).units)


def join_multi_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return p.join_multi_semi(t.units, t.charges, t.persons)


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.group_count(_tables(spark, data_dir).units)


def group_count_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return p.group_count_multi_key(t.persons, t.units)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.group_sum(_tables(spark, data_dir).persons)


def group_having(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.group_having(_tables(spark, data_dir).persons)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.count_rows(_tables(spark, data_dir).units)


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.count_non_null(_tables(spark, data_dir).units)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.distinct_keys(_tables(spark, data_dir).persons)


def count_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.count_distinct_keys(_tables(spark, data_dir).units)


def rank_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.rank_slice(_tables(spark, data_dir).units)


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.top_per_group(_tables(spark, data_dir).units)


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.sort_desc(_tables(spark, data_dir).units)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.top_k(_tables(spark, data_dir).units)


def string_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.string_upper(_tables(spark, data_dir).charges)


def string_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.string_contains(_tables(spark, data_dir).units)


def string_ends_with(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.string_ends_with(_tables(spark, data_dir).units)


# --- learned from the extracts, and the linked store --------------------------------

def killed_person_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return death_patterns.killed_person_patterns(t.persons, t.units)


def injury_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return injury_risk.injury_risk_scores(t.persons, t.units)


def crash_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    store = clean_store.CleanStore(spark, workspace.fresh_dir(spark, "crash_store"))
    return store.rebuild(_tables(spark, data_dir).by_table_name())


# --- charges and delays over time ---------------------------------------------------

def charges_with_unit_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return charge_history.charges_with_unit_as_reported(t.charges, t.units)


def charge_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_texts.charge_text_groups(_tables(spark, data_dir).charges)


def report_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    path = workspace.fresh_dir(spark, "report_delays")
    report_delays.store_delay_summaries(_tables(spark, data_dir).units, path)
    return report_delays.delay_quantiles(spark, path)


# --- summaries, levels and publication ----------------------------------------------

def crash_counts_by_any_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return grouped_counts.crash_counts_by_any_grouping(t.units, t.persons)


def makes_with_unusual_injury_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return injury_shares.makes_with_unusual_injury_share(t.persons, t.units)


def crash_day_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_shifts.crash_day_shifts(_tables(spark, data_dir).units)


def public_person_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release with its keys; what is published, without them, is written to the shared folder."""
    release = workspace.stored(public_release.public_person_release(_tables(spark, data_dir).persons), "release")
    public_release.publish(release, workspace.fresh_dir(spark, "public_release"))
    return release
