"""The shared working folder and lazy access to the extracts."""

from __future__ import annotations

import os

import pytest

from crashlens import workspace
from crashlens.sources.tables import TABLE_NAMES, CrashTables
from tests.helpers import units


def test_fresh_dirs_are_unique_and_under_the_shared_root(spark):
    root = workspace.shared_root(spark)
    first, second = workspace.fresh_dir(spark, "job"), workspace.fresh_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/job/") and second.startswith(f"{root}/job/")


def test_tables_are_read_once_and_by_name(spark, data_root):
    tables = CrashTables.from_folder(spark, os.path.join(data_root, "sf0.001"))
    assert tables.units is tables.units
    assert set(tables.by_table_name()) == set(TABLE_NAMES)
    assert "CRASH_ID" in tables.persons.columns


def test_given_frames_are_used_and_missing_ones_are_errors(spark):
    given = units(spark, dict())
    tables = CrashTables(units=given)
    assert tables.units is given
    with pytest.raises(ValueError, match="crash_persons"):
        tables.persons
    with pytest.raises(ValueError, match="unknown table name"):
        CrashTables(vehicles=given)
