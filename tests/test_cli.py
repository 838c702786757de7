"""The command line runs a single query and the batch report."""

from __future__ import annotations

import os

import pytest

from crashlens.__main__ import main
from crashlens.plans import report


def test_query_command_prints_rows(spark, data_root, capsys):
    assert main(["query", "two_wheeler_units", "--parquet", os.path.join(data_root, "sf0.001")]) == 0
    assert "count" in capsys.readouterr().out


def test_report_command_writes_ten_folders(spark, data_root, scratch, capsys):
    assert main(["report", "--parquet", os.path.join(data_root, "sf0.001"), "--out", scratch]) == 0
    out = capsys.readouterr().out
    for name in report.ANALYSES:
        assert name in out
        assert spark.read.text(report.answer_path(scratch, name)).count() >= 1
    with pytest.raises(SystemExit, match="already holds answers"):
        main(["report", "--parquet", os.path.join(data_root, "sf0.001"), "--out", scratch])


def test_explain_command_prints_the_plan(spark, data_root, capsys):
    assert main(["explain", "alcohol_zip_codes", "--parquet", os.path.join(data_root, "sf0.001")]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "Scan parquet" in out


def test_list_command_names_the_queries(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "speeding_makes" in names and "join_inner" in names and "main" not in names
