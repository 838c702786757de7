"""A clean, linked store of the six extracts, rebuilt as a whole.

Exact repeats and outdated reports are dropped. Rows whose parent record is not in
the store are set aside beside it, so they can be looked into and come back with a
later rebuild. Every rebuild writes a new folder; the row counts are written last and
mark it complete, so readers always see one whole rebuild, the newest.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.latest import latest_per_key
from crashlens.plans.quality import duplicate_row_report
from crashlens.plans.record_store import PERSON_KEY, UNIT_KEY
from crashlens.sources import folders
from crashlens.sources import tables as t
from crashlens.workspace import stored

# Parents come before their children: (table, key of its current row, parent, key in the parent).
LINKS = (
    (t.UNITS, UNIT_KEY, None, ()),
    (t.PERSONS, PERSON_KEY, t.UNITS, UNIT_KEY),
    (t.CHARGES, None, t.PERSONS, PERSON_KEY),
    (t.DAMAGES, None, t.UNITS, ("CRASH_ID",)),
    (t.RESTRICTIONS, None, t.UNITS, UNIT_KEY),
    (t.ENDORSEMENTS, None, t.UNITS, UNIT_KEY),
)
LINKED = "has_parent"
LONE = "lacks_parent"
COUNTS = "row_counts"


def with_links(rows: DataFrame, extract: DataFrame, parents: DataFrame, key: list[str]) -> DataFrame:
    """``rows``, taken from ``extract``, with a column ``LINKED``: whether their parent is among ``parents``.

    Only keys are compared with the parents'. Few of them lack one, so Spark can
    broadcast these, and whole rows are not shuffled again.
    """
    lone = extract.select(*key).dropna().distinct().join(parents.select(*key), key, "left_anti")
    joined = rows.join(stored(lone.withColumn(LONE, F.lit(True)), "keys_without_parent"), key, "left")
    whole_key = reduce(Column.__and__, [F.col(k).isNotNull() for k in key])
    return joined.select(*rows.columns, (whole_key & F.col(LONE).isNull()).alias(LINKED))


class CleanStore:
    """The store at ``path``: one numbered folder per rebuild."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, folder: str, table: str, schema: T.StructType, linked: bool) -> DataFrame:
        whole = T.StructType([*schema.fields, T.StructField(LINKED, T.BooleanType())])
        rows = self.spark.read.schema(whole).parquet(f"{folder}/{table}")
        return rows.where(F.col(LINKED) == linked).drop(LINKED)

    def newest(self) -> str | None:
        """The folder of the newest complete rebuild."""
        complete = folders.matching_parents(self.spark, f"{self.path}/rebuild_*/{COUNTS}/{folders.COMMIT_MARKER}")
        return complete[-1].rsplit("/", 1)[0] if complete else None

    def stored(self, table: str, schema: T.StructType) -> DataFrame:
        return self._read(self.newest(), table, schema, True)

    def quarantined(self, table: str, schema: T.StructType) -> DataFrame:
        return self._read(self.newest(), table, schema, False)

    def row_counts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.newest()}/{COUNTS}")

    def rebuild(self, extracts: Mapping[str, DataFrame]) -> DataFrame:
        """Write all six tables anew and return where the rows of each one went."""
        begun = [name for name, _ in folders.child_folders(self.spark, self.path) if name.startswith("rebuild_")]
        number = max((int(name.removeprefix("rebuild_")) for name in begun), default=0) + 1
        folder = f"{self.path}/rebuild_{number:06d}"
        for table, key, parent, parent_key in LINKS:
            rows = latest_per_key(extracts[table], key) if key else extracts[table].distinct()
            if parent:
                parents = self._read(folder, parent, extracts[parent].schema, True)
                rows = with_links(rows, extracts[table], parents, list(parent_key))
            else:
                rows = rows.withColumn(LINKED, F.lit(True))
            rows.write.partitionBy(LINKED).parquet(f"{folder}/{table}")
        self._count(extracts, folder).coalesce(1).write.parquet(f"{folder}/{COUNTS}")
        return self.row_counts()

    def _count(self, extracts: Mapping[str, DataFrame], folder: str) -> DataFrame:
        def kept(table: str, linked: bool, name: str) -> DataFrame:
            rows = self._read(folder, table, extracts[table].schema, linked)
            return rows.agg(F.count(F.lit(1)).alias(name)).withColumn("table_name", F.lit(table))

        written = [
            kept(table, True, "stored_rows").join(kept(table, False, "quarantined_rows"), "table_name")
            for table, *_ in LINKS
        ]
        given = duplicate_row_report({table: extracts[table] for table, key, *_ in LINKS if key})
        for table, key, *_ in LINKS:
            if not key:  # every different row was written
                rows = extracts[table].agg(F.count(F.lit(1)).alias("row_count"))
                given = given.unionByName(rows.withColumn("table_name", F.lit(table)), allowMissingColumns=True)
        written_rows = F.col("stored_rows") + F.col("quarantined_rows")
        distinct_rows = F.coalesce("distinct_rows", written_rows)
        return given.join(reduce(DataFrame.unionByName, written), "table_name").select(
            "table_name",
            F.col("row_count").alias("input_rows"),
            (F.col("row_count") - distinct_rows).alias("repeated_rows"),
            (distinct_rows - written_rows).alias("superseded_rows"),
            "quarantined_rows",
            "stored_rows",
        )


CRASH_STORE_REFRESH_SQL = """
WITH u AS (SELECT DISTINCT * FROM crash_units), p AS (SELECT DISTINCT * FROM crash_persons),
c AS (SELECT DISTINCT * FROM crash_charges), d AS (SELECT DISTINCT * FROM crash_damages),
r AS (SELECT DISTINCT * FROM driver_restrictions), e AS (SELECT DISTINCT * FROM driver_endorsements),
unit_keys AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM u),
person_keys AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM p),
stored_persons AS (SELECT * FROM person_keys SEMI JOIN unit_keys USING (CRASH_ID, UNIT_NBR)),
counts AS (
  SELECT 'crash_units' AS table_name, (SELECT count(*) FROM crash_units) AS n, (SELECT count(*) FROM u) AS once,
    (SELECT count(*) FROM unit_keys) AS kept, (SELECT count(*) FROM unit_keys) AS stored
  UNION ALL SELECT 'crash_persons', (SELECT count(*) FROM crash_persons), (SELECT count(*) FROM p),
    (SELECT count(*) FROM person_keys), (SELECT count(*) FROM stored_persons)
  UNION ALL SELECT 'crash_charges', (SELECT count(*) FROM crash_charges), (SELECT count(*) FROM c),
    (SELECT count(*) FROM c), (SELECT count(*) FROM c SEMI JOIN stored_persons USING (CRASH_ID, UNIT_NBR, PRSN_NBR))
  UNION ALL SELECT 'crash_damages', (SELECT count(*) FROM crash_damages), (SELECT count(*) FROM d),
    (SELECT count(*) FROM d), (SELECT count(*) FROM d SEMI JOIN unit_keys USING (CRASH_ID))
  UNION ALL SELECT 'driver_restrictions', (SELECT count(*) FROM driver_restrictions), (SELECT count(*) FROM r),
    (SELECT count(*) FROM r), (SELECT count(*) FROM r SEMI JOIN unit_keys USING (CRASH_ID, UNIT_NBR))
  UNION ALL SELECT 'driver_endorsements', (SELECT count(*) FROM driver_endorsements), (SELECT count(*) FROM e),
    (SELECT count(*) FROM e), (SELECT count(*) FROM e SEMI JOIN unit_keys USING (CRASH_ID, UNIT_NBR)))
SELECT table_name, n AS input_rows, n - once AS repeated_rows, once - kept AS superseded_rows,
  kept - stored AS quarantined_rows, stored AS stored_rows FROM counts
"""
