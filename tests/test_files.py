"""CSV round trips, extract loading, single-count lines and the batch report."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crashlens.plans import report
from crashlens.sources import csv_files, tables
from crashlens.sources.tables import CrashTables
from tests.helpers import bag, damages, persons, rows_of, units


def test_csv_round_trip_keeps_awkward_text_and_microseconds(spark, scratch):
    # Made-up rows with commas, quotes, line breaks, backslashes, stray spaces, accents, NULLs, repeats.
    u = units(
        spark,
        dict(VEH_BODY_STYL_ID="PASSENGER CAR, 4-DOOR", VEH_MOD_ID='  SAY "HI"  '),
        dict(UNIT_NBR=4, VEH_MOD_ID="FIRST LINE\nSECOND, LINE", VEH_MAKE_ID="BACK\\SLASH"),
        dict(UNIT_NBR=2, VEH_MOD_ID="CÔTE – ÉTÉ", VEH_MAKE_ID=None, VEH_MOD_YEAR=None),
        dict(UNIT_NBR=2, VEH_MOD_ID="CÔTE – ÉTÉ", VEH_MAKE_ID=None, VEH_MOD_YEAR=None),
        dict(UNIT_NBR=3, REPORTED_TS=dt.datetime(2023, 1, 2, 3, 4, 5, 6)),
    )
    folder = f"{scratch}/units"
    csv_files.write_csv_table(u.limit(1), folder)
    csv_files.write_csv_table(u, folder, replace=True)
    back = csv_files.read_csv_as(spark, folder, u.schema, "crash_units")
    assert back.schema == u.schema
    assert bag(rows_of(back)) == bag(rows_of(u))


def test_read_by_name_fails_on_a_missing_column(spark, scratch):
    u = units(spark, dict())
    folder = f"{scratch}/units"
    csv_files.write_csv_table(u.drop("VEH_MAKE_ID"), folder)
    with pytest.raises(ValueError, match="VEH_MAKE_ID"):
        csv_files.read_crash_csv(spark, folder, "crash_units")


def test_load_extracts_by_header_name(spark, scratch):
    p = persons(spark, dict(DRVR_ZIP="07501"), dict(PRSN_NBR=2, DRVR_ZIP="00000"))
    raw = p.select(*reversed(p.columns)).withColumn("DEATH_CNT", F.when(F.col("PRSN_NBR") == 2, F.lit("two")).otherwise(F.lit("1")))
    csv_files.write_csv_table(raw, f"{scratch}/persons")
    csv_files.write_csv_table(damages(spark, dict(), dict()), f"{scratch}/damages")
    loaded = csv_files.load_crash_csvs(spark, {"persons": f"{scratch}/persons", "damages": f"{scratch}/damages"})
    rows = {r.PRSN_NBR: r for r in loaded.persons.collect()}
    assert rows[1].DRVR_ZIP == "07501" and rows[2].DRVR_ZIP == "00000"
    assert rows[1].DEATH_CNT == 1 and rows[2].DEATH_CNT is None
    assert dict(loaded.persons.dtypes)["CRASH_ID"] == "bigint"
    counts = dict(rows_of(csv_files.table_row_counts(spark, {"persons": loaded.persons, "damages": loaded.damages})))
    assert counts == {"persons": 2, "damages": 2}


def test_load_names_the_table_and_column_that_are_missing(spark, scratch):
    csv_files.write_csv_table(damages(spark, dict()).drop("CRASH_ID"), f"{scratch}/damages")
    with pytest.raises(ValueError, match="crash_damages.*CRASH_ID"):
        csv_files.load_crash_csvs(spark, {"damages": f"{scratch}/damages"})


def test_count_line_is_one_headerless_line(spark, scratch):
    folder = f"{scratch}/count"
    csv_files.write_count_line(spark.range(1).select(F.lit(5).cast("bigint").alias("count")), folder)
    csv_files.write_count_line(spark.range(1).select(F.lit(784).cast("bigint").alias("count")), folder, replace=True)
    assert [r.value for r in spark.read.text(folder).collect()] == ["count,784"]
    assert rows_of(csv_files.read_count_line(spark, folder)) == [("count", 784)]


def test_batch_report_writes_ten_answers_and_reruns_the_same(spark, data_root, scratch):
    tables = CrashTables.from_folder(spark, os.path.join(data_root, "sf0.001"))
    first = dict(rows_of(report.crash_report_batch(spark, tables, scratch)))
    assert set(first) == set(report.ANALYSES)
    for name, (_, is_count) in report.ANALYSES.items():
        lines = [r.value for r in spark.read.text(report.answer_path(scratch, name)).collect()]
        if is_count:
            assert len(lines) == 1 and lines[0].startswith("count,") and lines[0].split(",")[1].isdigit()
        else:
            assert first[name] == len(lines) - 1
    with pytest.raises(Exception, match="already exists"):
        report.write_answers(tables, scratch)
    again = dict(rows_of(report.crash_report_batch(spark, tables, scratch, replace=True)))
    assert again == first


def test_scan_without_header_or_inference_reads_text_columns(spark, scratch):
    u = units(spark, dict(), dict(UNIT_NBR=2))
    folder = f"{scratch}/plain"
    u.write.option("header", "false").csv(folder)
    plain = csv_files.scan_csv(spark, folder, header=False, infer_schema=False)
    assert plain.count() == 2
    assert plain.columns[0] == "_c0" and set(dict(plain.dtypes).values()) == {"string"}
    inferred = csv_files.scan_csv(spark, folder, header=False, infer_schema=True)
    assert dict(inferred.dtypes)["_c0"] in ("int", "bigint")


def test_required_columns_are_all_that_queries_read(spark, data_root, monkeypatch):
    """Every query still runs on extracts that hold the required columns only."""
    from crashlens import jobs
    from crashlens.__main__ import query_names

    whole_rows = {"crash_csv_roundtrip", "crash_report_batch", "crash_store_refresh"}  # read what there is, at length
    read = tables.read_table
    monkeypatch.setattr(tables, "read_table", lambda s, d, table: read(s, d, table).select(*csv_files.REQUIRED_COLUMNS[table]))
    for name in sorted(set(query_names()) - whole_rows):
        getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")).schema


def test_csv_tables_are_written_in_files_of_limited_length(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    rows = spark.range(25).coalesce(1)
    csv_files.write_csv_table(rows, f"{scratch}/many")
    csv_files.write_csv_table(rows, f"{scratch}/one", single_file=True)
    many, one = (spark.read.csv(f"{scratch}/{name}", header=True) for name in ("many", "one"))
    assert len(many.inputFiles()) == 3 and len(one.inputFiles()) == 1
    assert sorted(int(r.id) for r in many.collect()) == sorted(int(r.id) for r in one.collect()) == list(range(25))
