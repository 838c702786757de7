"""Checks of the extracts themselves: repeats, orphans, per-crash record counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import vocabulary as v
from crashlens.operators import relational as r

PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def duplicate_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, all rows and distinct rows (every column compared, NULL equal to NULL).

    Rows are told apart by a digest of 128 bits over all columns, so one read and one
    shuffle of short digests answer both counts, and no whole row is moved.
    """
    parts = []
    for name, df in tables.items():
        nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])  # hashing skips NULLs
        digests = df.select(*[F.xxhash64(F.lit(seed), *df.columns, nulls).alias(f"_digest_{seed}") for seed in (1, 2)])
        copies = digests.groupBy(*digests.columns).agg(F.count(F.lit(1)).alias("copies"))
        totals = [F.coalesce(F.sum("copies"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")]
        parts.append(copies.agg(*totals).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_row_report_sql(table_names: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS distinct_rows"
        for t in table_names
    )


def orphan_charges(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Charge rows whose charged person has no row in the persons table.

    A charge with a NULL among its three keys matches no person and is an orphan.
    """
    return r.drop_keys_present(charges, persons, PERSON_KEY).select(*charges.columns)


ORPHAN_CHARGES_SQL = """
SELECT * FROM crash_charges c WHERE NOT EXISTS (
  SELECT 1 FROM crash_persons p
  WHERE p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR)
"""


def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash key found in any of the four tables, with its record counts.

    The tables are stacked as narrow rows of per-record measures and grouped
    once by crash; partial aggregation runs before the single shuffle.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def measures(df: DataFrame, unit=zero, person=zero, charge=zero, damage=zero, deaths=zero, killed=zero):
        return df.select(
            "CRASH_ID",
            unit.alias("unit_rows"),
            person.alias("person_rows"),
            charge.alias("charge_rows"),
            damage.alias("damage_rows"),
            deaths.alias("deaths"),
            killed.alias("killed_persons"),
        )

    stacked = (
        measures(units, unit=one)
        .unionByName(
            measures(
                persons,
                person=one,
                deaths=F.coalesce(F.col("DEATH_CNT").cast("bigint"), zero),
                killed=F.when(v.is_killed(), one).otherwise(zero),
            )
        )
        .unionByName(measures(charges, charge=one))
        .unionByName(measures(damages, damage=one))
    )
    totals = ["unit_rows", "person_rows", "charge_rows", "damage_rows", "deaths", "killed_persons"]
    return stacked.groupBy("CRASH_ID").agg(*[F.sum(c).cast("bigint").alias(c) for c in totals])


CRASH_SUMMARY_SQL = """
WITH stacked AS (
  SELECT CRASH_ID, 1 AS u, 0 AS p, 0 AS c, 0 AS d, 0 AS deaths, 0 AS killed FROM crash_units
  UNION ALL
  SELECT CRASH_ID, 0, 1, 0, 0, coalesce(DEATH_CNT, 0),
         CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END
  FROM crash_persons
  UNION ALL SELECT CRASH_ID, 0, 0, 1, 0, 0, 0 FROM crash_charges
  UNION ALL SELECT CRASH_ID, 0, 0, 0, 1, 0, 0 FROM crash_damages)
SELECT CRASH_ID,
  CAST(sum(u) AS BIGINT) AS unit_rows, CAST(sum(p) AS BIGINT) AS person_rows,
  CAST(sum(c) AS BIGINT) AS charge_rows, CAST(sum(d) AS BIGINT) AS damage_rows,
  CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(killed) AS BIGINT) AS killed_persons
FROM stacked GROUP BY CRASH_ID
"""


LATE_AFTER_DAYS = 30


def late_report_share(units: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per crash month, unit rows and the share reported more than ``after_days`` after the crash.

    Sizes the lateness a stream keyed on crash time must allow.
    """
    late = F.col("REPORTED_TS") > F.col("CRASH_TS") + F.make_interval(days=F.lit(after_days))
    return (
        units.select(F.trunc(F.to_date("CRASH_TS"), "month").alias("crash_month"), late.alias("_late"))
        .groupBy("crash_month")
        .agg(
            F.count(F.lit(1)).alias("unit_rows"),
            F.count(F.when(F.col("_late"), F.lit(1))).alias("late_rows"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("unit_rows"))
    )


LATE_REPORT_SHARE_SQL = """
SELECT CAST(date_trunc('month', CRASH_TS) AS DATE) AS crash_month, count(*) AS unit_rows,
       count(*) FILTER (WHERE REPORTED_TS > CRASH_TS + INTERVAL 30 DAY) AS late_rows,
       count(*) FILTER (WHERE REPORTED_TS > CRASH_TS + INTERVAL 30 DAY) / count(*) AS late_share
FROM crash_units GROUP BY 1
"""
