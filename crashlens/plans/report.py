"""The batch report: all ten analyses over one dataset, each saved under its name.

Each answer is written to its own folder below an output root; Spark commits
a folder only when its job succeeds. An existing answer folder is an error
unless the caller asks to replace it, which a job does only for folders its
own run created. A rerun with ``replace=True``, including one after a stop
part-way, rewrites every folder with the same contents, because every answer
has a total order and no randomness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import analyses as a
from crashlens.sources import csv_files
from crashlens.sources.tables import CrashTables

# Each answer's name, how to compute it, and whether it is a single count.
ANALYSES: dict[str, tuple[Callable[[CrashTables], DataFrame], bool]] = {
    "multi_male_fatality_crashes": (lambda t: a.multi_male_fatality_crashes(t.persons), True),
    "two_wheeler_units": (lambda t: a.two_wheeler_units(t.units), True),
    "fatal_no_airbag_makes": (lambda t: a.fatal_no_airbag_makes(t.persons, t.units), False),
    "licensed_hit_and_run_units": (lambda t: a.licensed_hit_and_run_units(t.persons, t.units), True),
    "top_state_without_females": (lambda t: a.top_state_without_females(t.persons), False),
    "injury_makes_rank_3_to_5": (lambda t: a.injury_makes_rank_3_to_5(t.persons, t.units), False),
    "top_ethnicity_by_body_style": (lambda t: a.top_ethnicity_by_body_style(t.persons, t.units), False),
    "alcohol_zip_codes": (lambda t: a.alcohol_zip_codes(t.persons, t.units), False),
    "insured_severe_no_property_damage": (
        lambda t: a.insured_severe_no_property_damage(t.units, t.damages),
        True,
    ),
    "speeding_makes": (lambda t: a.speeding_makes(t.persons, t.units, t.charges), False),
}


def answer_path(output_root: str, name: str) -> str:
    return f"{output_root.rstrip('/')}/{name}"


def write_answers(tables: CrashTables, output_root: str, replace: bool = False) -> None:
    """Compute and save all ten answers; each is small and saved as one file."""
    for name, (compute, is_count) in ANALYSES.items():
        answer = compute(tables)
        if is_count:
            csv_files.write_count_line(answer, answer_path(output_root, name), replace=replace)
        else:
            path = answer_path(output_root, name)
            csv_files.write_csv_table(answer, path, single_file=True, replace=replace)


def written_row_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Per saved answer, the data rows its folder holds (header excluded)."""
    parts = []
    for name, (_, is_count) in ANALYSES.items():
        rows = csv_files.scan_csv(spark, answer_path(output_root, name), header=not is_count, infer_schema=False)
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("answer"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def crash_report_batch(
    spark: SparkSession, tables: CrashTables, output_root: str, replace: bool = False
) -> DataFrame:
    """Run and save the ten analyses, then report what each folder holds.

    All six extracts are opened first, so a dataset that lacks one fails before
    anything is written.
    """
    tables.by_table_name()
    write_answers(tables, output_root, replace)
    return written_row_counts(spark, output_root)


def _report_sql() -> str:
    """Reference SQL for the report's (answer, row_count) rows."""
    sources = {
        "multi_male_fatality_crashes": a.MULTI_MALE_FATALITY_CRASHES_SQL,
        "two_wheeler_units": a.TWO_WHEELER_UNITS_SQL,
        "fatal_no_airbag_makes": a.FATAL_NO_AIRBAG_MAKES_SQL,
        "licensed_hit_and_run_units": a.LICENSED_HIT_AND_RUN_UNITS_SQL,
        "top_state_without_females": a.TOP_STATE_WITHOUT_FEMALES_SQL,
        "injury_makes_rank_3_to_5": a.INJURY_MAKES_RANK_3_TO_5_SQL,
        "top_ethnicity_by_body_style": a.TOP_ETHNICITY_BY_BODY_STYLE_SQL,
        "alcohol_zip_codes": a.ALCOHOL_ZIP_CODES_SQL,
        "insured_severe_no_property_damage": a.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL,
        "speeding_makes": a.SPEEDING_MAKES_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS answer, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) t{i}"
        for i, (name, sql) in enumerate(sources.items())
    )


CRASH_REPORT_BATCH_SQL = _report_sql()
