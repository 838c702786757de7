"""Charges with their unit as it was on record when the charge was reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.plans.record_store import UNIT_KEY
from crashlens.workspace import stored

UNIT_LABELS = ("VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_DMAG_SCL_1_ID", "VEH_HNR_FL")


def unit_versions(units: DataFrame) -> DataFrame:
    """One row per unit and report time, valid from ``unit_reported_ts`` until just before ``next_ts``.

    Where rows of one time differ, each column takes its least value that is not NULL.
    """
    versions = units.groupBy(*UNIT_KEY, F.col("REPORTED_TS").alias("unit_reported_ts")).agg(
        *[F.min(label).alias(label) for label in UNIT_LABELS]
    )
    later = F.lead("unit_reported_ts").over(Window.partitionBy(*UNIT_KEY).orderBy("unit_reported_ts"))
    return versions.withColumn("next_ts", later)


def charges_with_unit_as_reported(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Every charge row with the unit record valid at its ``REPORTED_TS``, NULLs if there was none yet.

    The versions are written before the join, so that Spark can split a unit with very
    many charges over several tasks.
    """
    versions = stored(unit_versions(units), "unit_versions").alias("v")
    c = charges.alias("c")
    same_unit = [F.col(f"c.{key}") == F.col(f"v.{key}") for key in UNIT_KEY]
    reported = F.col("c.REPORTED_TS")
    valid = (F.col("v.unit_reported_ts") <= reported) & (F.col("v.next_ts").isNull() | (reported < F.col("v.next_ts")))
    return c.join(versions, [*same_unit, valid], "left").select(
        "c.*", "v.unit_reported_ts", *[f"v.{label}" for label in UNIT_LABELS]
    )


CHARGES_WITH_UNIT_AS_REPORTED_SQL = f"""
WITH versions AS (
  SELECT CRASH_ID, UNIT_NBR, REPORTED_TS AS unit_reported_ts, {', '.join(f'min({c}) AS {c}' for c in UNIT_LABELS)}
  FROM crash_units GROUP BY ALL)
SELECT c.*, v.unit_reported_ts, {', '.join(f'v.{c}' for c in UNIT_LABELS)}
FROM crash_charges c ASOF LEFT JOIN versions v
  ON c.CRASH_ID = v.CRASH_ID AND c.UNIT_NBR = v.UNIT_NBR AND c.REPORTED_TS >= v.unit_reported_ts
"""
