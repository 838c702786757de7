"""Current-state tables: one row per crash unit or person, the latest report winning.

Deliveries arrive in REPORTED_TS order and are merged into a table at a
path. The table is kept by crash month, each in one or more folders. A merge adds
the delivered rows in a new folder. Only months that hold an older row of a delivered
key, or that many merges have added to, are rewritten. It then commits a manifest
``v=<n>`` that names the folders of every month. Spark marks a manifest committed
(``_SUCCESS``) only when it is complete, so:

* a merge stopped part-way changes nothing for readers, who still see the months
  of the last manifest, and rerunning it writes new folders;
* applying the same delivery again yields the same rows, because the merge
  rule is idempotent and its tie-break deterministic.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.latest import latest_per_key
from crashlens.sources import folders

MONTH = "store_month"  # names the folders of a table; not a column of its rows
UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
FOLDERS_PER_MONTH = 16  # a month in as many folders is brought together by the next merge


def manifest_numbers(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """(all manifest numbers, committed manifest numbers) under ``path``."""
    every, committed = [], []
    for name, is_committed in folders.child_folders(spark, path):
        if not name.startswith("v="):
            continue
        every.append(int(name[2:]))
        if is_committed:
            committed.append(int(name[2:]))
    return sorted(every), sorted(committed)


class CurrentStateTable:
    """A table of the latest row per key, kept by month as Parquet folders under committed manifests."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_col: str = "REPORTED_TS",
        month_of: str = "CRASH_TS",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order_col = order_col
        self.month_of = month_of

    def _manifest(self, number: int) -> str:
        return f"{self.path}/v={number:06d}"

    def current_version(self) -> int | None:
        committed = manifest_numbers(self.spark, self.path)[1]
        return committed[-1] if committed else None

    def months(self) -> dict[str, list[str]]:
        """The folders that hold each month now (a short list)."""
        version, found = self.current_version(), {}
        if version is not None:
            for row in self.spark.read.parquet(self._manifest(version)).orderBy("month", "folder").collect():
                found.setdefault(row.month, []).append(row.folder)
        return found

    def _stored(self, months: dict[str, list[str]]) -> DataFrame:
        """The rows of the given months, with their month."""
        paths = [f"{folder}/{MONTH}={month}" for month, those in months.items() for folder in those]
        return self.spark.read.option("basePath", f"{self.path}/rows").parquet(*paths).drop("store_merge")

    def read(self) -> DataFrame | None:
        """The current rows; None while there are none."""
        months = self.months()
        return self._stored(months).drop(MONTH) if months else None

    def _with_keys(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """A semi or anti join on the table's keys; NULL equals NULL."""
        return rows.join(keys, [rows[k].eqNullSafe(keys[k]) for k in self.keys], how)

    def _delivered_before(self, months: dict[str, list[str]], delivery: DataFrame, merge: str) -> DataFrame:
        """The stored keys that a delivery holds again, with the month of their row.

        Compares keys only, so that rows which stay as they are need not be moved. The
        keys are written out, since they are used several times and Spark broadcasts
        them if their files are small.
        """
        known = self._with_keys(self._stored(months).select(*self.keys, MONTH), delivery.select(*self.keys).distinct(), "left_semi")
        path = f"{self.path}/delivered_again/{merge}"
        known.write.parquet(path)
        return self.spark.read.schema(known.schema).parquet(path)

    def merge(self, delivery: DataFrame) -> int:
        """Merge one delivery and commit a new manifest; returns its number."""
        month = F.coalesce(F.date_format(self.month_of, "'m'yyyy-MM"), F.lit("none"))
        delivery = delivery.withColumn(MONTH, month)
        merge, months = str(uuid.uuid4()), self.months()
        rewritten, unchanged = {}, None
        if months:
            # A later report may correct the time of a crash, so look where its key is stored.
            known = self._delivered_before(months, delivery, merge)
            older = {row[0] for row in known.select(MONTH).distinct().collect()}
            rewritten = {m: those for m, those in months.items() if m in older or len(those) >= FOLDERS_PER_MONTH}
        if rewritten:
            stored, known = self._stored(rewritten), known.select(*self.keys)
            unchanged = self._with_keys(stored, known, "left_anti")
            delivery = delivery.unionByName(self._with_keys(stored, known, "left_semi"))
        # Rebalancing gives each month few files, and splits a month too large for one task.
        rows = latest_per_key(delivery, self.keys, self.order_col).hint("rebalance", MONTH)
        if unchanged is not None:
            rows = rows.unionByName(unchanged)  # read by month, so they need no rebalancing
        folder = f"{self.path}/rows/store_merge={merge}"
        rows.write.partitionBy(MONTH).parquet(folder)
        now = [(m, f) for m, those in months.items() if m not in rewritten for f in those]
        now += [(name.split("=", 1)[1], folder) for name, _ in folders.child_folders(self.spark, folder) if "=" in name]
        every = manifest_numbers(self.spark, self.path)[0]
        number = (every[-1] if every else 0) + 1
        manifest = self.spark.createDataFrame(sorted(now), "month string, folder string")
        manifest.coalesce(1).write.mode("errorifexists").parquet(self._manifest(number))
        return number


def merge_deliveries(
    spark: SparkSession,
    path: str,
    deliveries: Sequence[DataFrame],
    keys: Sequence[str],
    order_col: str = "REPORTED_TS",
) -> DataFrame:
    """Merge deliveries in order into the table at ``path`` and return its current rows."""
    table = CurrentStateTable(spark, path, keys, order_col)
    for delivery in deliveries:
        table.merge(delivery)
    return table.read()
