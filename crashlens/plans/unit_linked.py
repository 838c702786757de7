"""Analyses that tie a person or a charge to their own unit.

The ten crash analyses join tables on the crash alone, so a person is paired
with every vehicle of the crash. These analyses answer the questions as asked:
a driver's own car, a charged person's own vehicle. They join on
(CRASH_ID, UNIT_NBR) and de-duplicate entities (a car, a person, a crash)
before counting, because the extracts carry exact repeats and corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import vocabulary as v
from crashlens.operators import relational as r
from crashlens.plans import analyses as a
from crashlens.plans import sql_text as s

UNIT_KEY = [r.CRASH_KEY, "UNIT_NBR"]
PERSON_KEY = [r.CRASH_KEY, "UNIT_NBR", "PRSN_NBR"]


def fatal_driver_own_car_makes(persons: DataFrame, units: DataFrame, n: int = a.TOP_MAKES) -> DataFrame:
    """Top makes of the cars whose own driver died with the airbag not deployed.

    A car is a distinct (CRASH_ID, UNIT_NBR); one whose rows disagree on the
    make counts under each make.
    """
    drivers = persons.where(v.is_fatal_unprotected_driver()).select(*UNIT_KEY)
    cars = units.where(v.is_car()).select(*UNIT_KEY, "VEH_MAKE_ID").distinct()
    own = r.keep_keys_present(cars, drivers, UNIT_KEY)
    counts = r.count_rows_by(own, "VEH_MAKE_ID", "vehicle_count")
    return r.top_by_count(counts, "vehicle_count", "VEH_MAKE_ID", n)


FATAL_DRIVER_OWN_CAR_MAKES_SQL = f"""
SELECT VEH_MAKE_ID, count(*) AS vehicle_count FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID FROM crash_units u
  WHERE u.VEH_BODY_STYL_ID IN {s.CAR_STYLES} AND EXISTS (
    SELECT 1 FROM crash_persons p
    WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR AND p.PRSN_TYPE_ID = 'DRIVER'
      AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED')
) t
GROUP BY VEH_MAKE_ID
ORDER BY vehicle_count DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


def crashes_without_females_by_state(persons: DataFrame) -> DataFrame:
    """Per licence state, distinct crashes with no female person and a person of that state."""
    crash_states = a.states_of_crashes_without_females(persons)
    return crash_states.groupBy("DRVR_LIC_STATE_ID").agg(F.count(r.CRASH_KEY).alias("crash_count"))


CRASHES_WITHOUT_FEMALES_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS crash_count
FROM crash_persons p
WHERE NOT EXISTS (
  SELECT 1 FROM crash_persons f WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
GROUP BY DRVR_LIC_STATE_ID
"""


def injury_count_by_make(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per make, distinct injured or killed persons who were in a unit of that make."""
    injured = persons.where(v.is_injured()).select(*PERSON_KEY).distinct()
    unit_makes = units.select(*UNIT_KEY, "VEH_MAKE_ID").distinct()
    linked = injured.join(unit_makes, on=UNIT_KEY, how="inner")
    return r.count_rows_by(linked, "VEH_MAKE_ID", "injured_persons")


INJURY_COUNT_BY_MAKE_SQL = f"""
SELECT u.VEH_MAKE_ID, count(*) AS injured_persons FROM
  (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM crash_persons WHERE {s.injured()}) p
  JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM crash_units) u
  ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
GROUP BY u.VEH_MAKE_ID
"""


def alcohol_factor_zip_codes(persons: DataFrame, units: DataFrame, n: int = a.TOP_ZIPS) -> DataFrame:
    """Top driver ZIPs by crashes where alcohol was the recorded factor of the driver's car."""
    alcohol_cars = units.where(v.has_alcohol_factor() & v.is_car()).select(*UNIT_KEY)
    drivers = persons.where(v.is_driver() & F.col("DRVR_ZIP").isNotNull()).select(*UNIT_KEY, "DRVR_ZIP")
    own = r.keep_keys_present(drivers, alcohol_cars, UNIT_KEY)
    crash_zips = own.select("DRVR_ZIP", r.CRASH_KEY).distinct()
    counts = r.count_rows_by(crash_zips, "DRVR_ZIP", "crash_count")
    return r.top_by_count(counts, "crash_count", "DRVR_ZIP", n)


ALCOHOL_FACTOR_ZIP_CODES_SQL = f"""
SELECT DRVR_ZIP, count(DISTINCT CRASH_ID) AS crash_count FROM crash_persons p
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.DRVR_ZIP IS NOT NULL AND EXISTS (
  SELECT 1 FROM crash_units u
  WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
    AND contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') AND u.VEH_BODY_STYL_ID IN {s.CAR_STYLES})
GROUP BY DRVR_ZIP
ORDER BY crash_count DESC, DRVR_ZIP ASC
LIMIT 5
"""


def own_driver_hit_and_run_units(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Hit-and-run vehicles whose own driver held a valid licence."""
    vehicles = units.where(v.is_hit_and_run()).select(*UNIT_KEY).distinct()
    drivers = persons.where(v.is_any_driver() & v.is_licensed()).select(*UNIT_KEY)
    return r.row_count(r.keep_keys_present(vehicles, drivers, UNIT_KEY))


OWN_DRIVER_HIT_AND_RUN_UNITS_SQL = f"""
SELECT count(*) AS count FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM crash_units u
  WHERE u.VEH_HNR_FL = 'Y' AND EXISTS (
    SELECT 1 FROM crash_persons p
    WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
      AND p.PRSN_TYPE_ID IN {s.DRIVER_TYPES} AND {s.licensed('p')})
) t
"""


def top_offence_states(units: DataFrame, charges: DataFrame, n: int = a.TOP_STATES) -> DataFrame:
    """The ``n`` registering states with most (speeding charge, charged unit row) pairs."""
    speeding = charges.where(v.is_speeding_charge()).select(*UNIT_KEY)
    registered = units.where(F.col("VEH_LIC_STATE_ID").isNotNull()).select(*UNIT_KEY, "VEH_LIC_STATE_ID")
    counts = r.count_pairs(speeding, registered, [], ["VEH_LIC_STATE_ID"], "offence_count", key=UNIT_KEY)
    return r.top_by_count(counts, "offence_count", "VEH_LIC_STATE_ID", n)


def speeding_makes_by_offence_states(
    persons: DataFrame, units: DataFrame, charges: DataFrame, n: int = a.TOP_MAKES
) -> DataFrame:
    """As speeding_makes, with the states ranked by speeding offences of their vehicles."""
    listed = a.common_colour_and_state_crashes(
        units, top_offence_states(units, charges), a.top_car_colours(units)
    )
    qualifying = a.crashes_with_all(
        listed,
        a.speeding_charge_crashes(charges),
        a.licensed_person_crashes(persons),
    )
    return a.makes_of_crashes(units, qualifying, "vech_make_count", n)


SPEEDING_MAKES_BY_OFFENCE_STATES_SQL = a.speeding_makes_sql(
    """SELECT u.VEH_LIC_STATE_ID FROM crash_charges c
  JOIN crash_units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  WHERE contains(upper(c.CHARGE), 'SPEED') AND u.VEH_LIC_STATE_ID IS NOT NULL
  GROUP BY u.VEH_LIC_STATE_ID ORDER BY count(*) DESC, u.VEH_LIC_STATE_ID ASC LIMIT 25"""
)
