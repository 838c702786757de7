"""Licence restrictions and endorsements of a unit's driver, against crash outcomes.

Both extracts are keyed by (CRASH_ID, UNIT_NBR) and may repeat a code, so a
unit counts once per code. The outcome side (injured drivers, hit-and-run
flags) is reduced to one row per unit before the join, so the join never
multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import vocabulary as v
from crashlens.plans import sql_text as s

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]


def restriction_driver_outcomes(restrictions: DataFrame, persons: DataFrame) -> DataFrame:
    """Per restriction code (NULL a group): units whose driver holds it, and their injured drivers.

    ``injured_drivers`` counts distinct driver persons of those units with a
    recorded injury or death (``NA`` counts, NULL does not).
    """
    coded = restrictions.select(*UNIT_KEY, "DRVR_LIC_RESTRIC_ID").distinct()
    injured = (
        persons.where(v.is_any_driver() & v.is_injured())
        .select(*UNIT_KEY, "PRSN_NBR")
        .distinct()
        .groupBy(*UNIT_KEY)
        .agg(F.count(F.lit(1)).alias("_injured"))
    )
    return (
        coded.join(injured, on=UNIT_KEY, how="left")
        .groupBy("DRVR_LIC_RESTRIC_ID")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.coalesce(F.sum("_injured"), F.lit(0)).cast("bigint").alias("injured_drivers"),
        )
    )


RESTRICTION_DRIVER_OUTCOMES_SQL = f"""
WITH coded AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID FROM driver_restrictions),
injured AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM crash_persons
  WHERE PRSN_TYPE_ID IN {s.DRIVER_TYPES} AND {s.injured()})
SELECT c.DRVR_LIC_RESTRIC_ID, count(DISTINCT (c.CRASH_ID, c.UNIT_NBR)) AS units,
       count(i.PRSN_NBR) AS injured_drivers
FROM coded c LEFT JOIN injured i ON c.CRASH_ID = i.CRASH_ID AND c.UNIT_NBR = i.UNIT_NBR
GROUP BY c.DRVR_LIC_RESTRIC_ID
"""


def endorsement_hit_and_run_units(endorsements: DataFrame, units: DataFrame) -> DataFrame:
    """Per endorsement code (NULL a group): units whose driver holds it, and how many ran."""
    coded = endorsements.select(*UNIT_KEY, "DRVR_LIC_ENDORS_ID").distinct()
    ran = units.where(v.is_hit_and_run()).select(*UNIT_KEY).distinct().withColumn("_ran", F.lit(1))
    return (
        coded.join(ran, on=UNIT_KEY, how="left")
        .groupBy("DRVR_LIC_ENDORS_ID")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.coalesce(F.sum("_ran"), F.lit(0)).cast("bigint").alias("hit_and_run_units"),
        )
    )


ENDORSEMENT_HIT_AND_RUN_UNITS_SQL = """
WITH coded AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID FROM driver_endorsements),
ran AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units WHERE VEH_HNR_FL = 'Y')
SELECT c.DRVR_LIC_ENDORS_ID, count(*) AS units, count(r.CRASH_ID) AS hit_and_run_units
FROM coded c LEFT JOIN ran r ON c.CRASH_ID = r.CRASH_ID AND c.UNIT_NBR = r.UNIT_NBR
GROUP BY c.DRVR_LIC_ENDORS_ID
"""
