"""The six crash extracts and how to read them.

A dataset is a folder holding one Parquet dataset per extract, named
``<table>.parquet``. Reads are lazy: Spark only touches the columns and row
groups a plan needs, so an analysis that names three columns scans three
columns and its equality filters reach the scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

UNITS = "crash_units"
PERSONS = "crash_persons"
CHARGES = "crash_charges"
DAMAGES = "crash_damages"
RESTRICTIONS = "driver_restrictions"
ENDORSEMENTS = "driver_endorsements"

TABLE_NAMES = (UNITS, PERSONS, CHARGES, DAMAGES, RESTRICTIONS, ENDORSEMENTS)

# Short names used by the batch job's path mapping, and the table each one means.
SHORT_NAMES = {
    "persons": PERSONS,
    "units": UNITS,
    "damages": DAMAGES,
    "charges": CHARGES,
    "restrictions": RESTRICTIONS,
    "endorsements": ENDORSEMENTS,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one extract from a dataset folder."""
    return spark.read.parquet(table_path(data_dir, table))


class CrashTables:
    """The extracts of one dataset, each read on first use.

    Analyses take plain DataFrames, so a caller can also build this from
    CSV loads, streams or hand-made rows by passing them by short name.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = sorted(set(frames) - set(SHORT_NAMES))
        if unknown:
            raise ValueError(f"unknown table name {unknown[0]}; expected one of {sorted(SHORT_NAMES)}")
        self._loader = loader
        self._frames = dict(frames)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "CrashTables":
        return cls(loader=lambda table: read_table(spark, data_dir, table))

    def get(self, short_name: str) -> DataFrame:
        if short_name not in self._frames:
            if self._loader is None:
                raise ValueError(f"table {SHORT_NAMES[short_name]} was not given")
            self._frames[short_name] = self._loader(SHORT_NAMES[short_name])
        return self._frames[short_name]

    @property
    def units(self) -> DataFrame:
        return self.get("units")

    @property
    def persons(self) -> DataFrame:
        return self.get("persons")

    @property
    def charges(self) -> DataFrame:
        return self.get("charges")

    @property
    def damages(self) -> DataFrame:
        return self.get("damages")

    @property
    def restrictions(self) -> DataFrame:
        return self.get("restrictions")

    @property
    def endorsements(self) -> DataFrame:
        return self.get("endorsements")

    def by_table_name(self) -> dict[str, DataFrame]:
        """All six extracts keyed by their table names."""
        return {table: self.get(short) for short, table in SHORT_NAMES.items()}
