"""The ten crash analyses.

Each analysis is a function from extracts (DataFrames) to a small, lazy
DataFrame. None of them collects, prints or writes; the batch report and the
command line decide what to do with the answers. Scalar answers are one-row
DataFrames with a ``count`` column.

Three analyses (fatal_no_airbag_makes, top_ethnicity_by_body_style,
alcohol_zip_codes) are defined over every pairing of a person row with a unit
row of the same crash. They are computed with ``count_pairs``: both sides are
counted per crash first, so the cost grows with the number of distinct labels
per crash, not with the product of its rows.

The reference SQL beside each analysis states the same answer as literal,
brute-force SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import vocabulary as v
from crashlens.operators import relational as r
from crashlens.plans import sql_text as s

# Thresholds and list lengths of the analyses, as the questions state them.
MALE_DEATHS_ABOVE = 2
TOP_MAKES = 5
TOP_ZIPS = 5
TOP_STATES = 25
TOP_COLOURS = 10
INJURY_RANK_FIRST, INJURY_RANK_LAST = 3, 5


# --- multi_male_fatality_crashes ------------------------------------------------

def male_deaths_per_crash(persons: DataFrame) -> DataFrame:
    """Per crash, DEATH_CNT summed over its male killed person rows."""
    return (
        persons.where(v.is_male() & v.is_killed())
        .groupBy(r.CRASH_KEY)
        .agg(F.sum("DEATH_CNT").alias("TOTAL_DEATH"))
    )


def multi_male_fatality_crashes(persons: DataFrame, above: int = MALE_DEATHS_ABOVE) -> DataFrame:
    """Crashes whose male killed persons record more than ``above`` deaths.

    The measure is summed (a row with DEATH_CNT 3 counts alone); NULL deaths
    add nothing, and a crash whose kept rows are all NULL does not count.
    """
    return r.row_count(male_deaths_per_crash(persons).where(F.col("TOTAL_DEATH") > above))


MULTI_MALE_FATALITY_CRASHES_SQL = """
SELECT count(*) AS count FROM (
  SELECT CRASH_ID, sum(DEATH_CNT) AS total_death
  FROM crash_persons
  WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED'
  GROUP BY CRASH_ID
) t WHERE total_death > 2
"""


# --- two_wheeler_units ------------------------------------------------------------

def two_wheeler_units(units: DataFrame) -> DataFrame:
    """Unit rows whose body style mentions a motorcycle; nothing de-duplicated."""
    return r.row_count(units.where(v.is_two_wheeler()))


TWO_WHEELER_UNITS_SQL = """
SELECT count(*) AS count FROM crash_units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""


# --- fatal_no_airbag_makes --------------------------------------------------------

def fatal_no_airbag_makes(persons: DataFrame, units: DataFrame, n: int = TOP_MAKES) -> DataFrame:
    """Top makes of the cars in crashes where a driver died without an airbag.

    Every car of such a crash counts once per qualifying driver row (the
    pairs of the crash), not only the driver's own car.
    """
    drivers = persons.where(v.is_fatal_unprotected_driver()).select(r.CRASH_KEY)
    cars = units.where(v.is_car()).select(r.CRASH_KEY, "VEH_MAKE_ID")
    counts = r.count_pairs(drivers, cars, [], ["VEH_MAKE_ID"], "count")
    return r.top_by_count(counts, "count", "VEH_MAKE_ID", n)


FATAL_NO_AIRBAG_MAKES_SQL = f"""
SELECT u.VEH_MAKE_ID, count(*) AS count
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED'
  AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_BODY_STYL_ID IN {s.CAR_STYLES}
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


# --- licensed_hit_and_run_units ---------------------------------------------------

def licensed_driver_crashes(persons: DataFrame) -> DataFrame:
    """Crash keys having a driver (motorcycles included) with a valid licence."""
    return persons.where(v.is_any_driver() & v.is_licensed()).select(r.CRASH_KEY)


def licensed_hit_and_run_units(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Hit-and-run unit rows in crashes with at least one licensed driver.

    Hit-and-run rows are first counted per crash (partial aggregation before
    the shuffle), then the per-crash counts are semi-joined to the crashes
    with a licensed driver and summed.
    """
    per_crash = r.count_rows_by(units.where(v.is_hit_and_run()), r.CRASH_KEY, "_units")
    qualifying = r.keep_keys_present(per_crash, licensed_driver_crashes(persons))
    return r.total_or_zero(qualifying, "_units")


LICENSED_HIT_AND_RUN_UNITS_SQL = f"""
SELECT count(*) AS count FROM crash_units u
WHERE u.VEH_HNR_FL = 'Y' AND EXISTS (
  SELECT 1 FROM crash_persons p
  WHERE p.CRASH_ID = u.CRASH_ID AND p.PRSN_TYPE_ID IN {s.DRIVER_TYPES} AND {s.licensed('p')})
"""


# --- top_state_without_females ----------------------------------------------------

def states_of_crashes_without_females(persons: DataFrame) -> DataFrame:
    """Per crash without a person recorded as female, its licence states with their person rows.

    Counted before the join, so a crash with very many persons enters it with one row per state.
    """
    per_state = r.count_rows_by(persons, [r.CRASH_KEY, "DRVR_LIC_STATE_ID"], "_persons")
    return r.drop_keys_present(per_state, persons.where(v.is_female()))


def top_state_without_females(persons: DataFrame) -> DataFrame:
    """Licence state with the most person rows among crashes with no female."""
    remaining = states_of_crashes_without_females(persons)
    counts = remaining.groupBy("DRVR_LIC_STATE_ID").agg(F.sum("_persons").alias("crash_count"))
    return r.top_by_count(counts, "crash_count", "DRVR_LIC_STATE_ID", 1)


TOP_STATE_WITHOUT_FEMALES_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS crash_count
FROM crash_persons p
WHERE NOT EXISTS (
  SELECT 1 FROM crash_persons f WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
GROUP BY DRVR_LIC_STATE_ID
ORDER BY crash_count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
"""


# --- injury_makes_rank_3_to_5 -----------------------------------------------------

def injury_crashes(persons: DataFrame) -> DataFrame:
    """Crash keys having a person with a recorded injury or death."""
    return persons.where(v.is_injured()).select(r.CRASH_KEY)


def injury_makes_rank_3_to_5(
    persons: DataFrame,
    units: DataFrame,
    first: int = INJURY_RANK_FIRST,
    last: int = INJURY_RANK_LAST,
) -> DataFrame:
    """Makes at positions 3 to 5 by complete unit rows of injury crashes.

    A unit row with a NULL in any of its columns, including columns no
    analysis names, is left out; so this one analysis reads whole unit rows.
    """
    complete = units.dropna(how="any")
    per_crash = r.count_rows_by(complete, [r.CRASH_KEY, "VEH_MAKE_ID"], "_units")
    kept = r.keep_keys_present(per_crash, injury_crashes(persons))
    counts = kept.groupBy("VEH_MAKE_ID").agg(F.sum("_units").alias("count_crash"))
    return r.slice_by_count(counts, "count_crash", "VEH_MAKE_ID", first, last)


INJURY_MAKES_RANK_3_TO_5_SQL = f"""
SELECT VEH_MAKE_ID, count(*) AS count_crash FROM crash_units u
WHERE {s.all_present(s.UNIT_COLUMNS, 'u')}
  AND EXISTS (SELECT 1 FROM crash_persons p WHERE p.CRASH_ID = u.CRASH_ID AND {s.injured('p')})
GROUP BY VEH_MAKE_ID
ORDER BY count_crash DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 3 OFFSET 2
"""


# --- top_ethnicity_by_body_style --------------------------------------------------

def ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per (body style, ethnicity), person-unit pairs of the same crash.

    ``count_ethnicity`` counts pairs with a known ethnicity, so the
    NULL-ethnicity groups exist but always count 0.
    """
    pairs = r.count_pairs(
        persons.select(r.CRASH_KEY, "PRSN_ETHNICITY_ID"),
        units.select(r.CRASH_KEY, "VEH_BODY_STYL_ID"),
        ["PRSN_ETHNICITY_ID"],
        ["VEH_BODY_STYL_ID"],
        "_pairs",
    )
    return pairs.select(
        "VEH_BODY_STYL_ID",
        "PRSN_ETHNICITY_ID",
        F.when(F.col("PRSN_ETHNICITY_ID").isNotNull(), F.col("_pairs"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("count_ethnicity"),
    )


def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each body style, its most frequent ethnicity; all ties are kept."""
    return r.top_per_group(ethnicity_by_body_style(persons, units), "VEH_BODY_STYL_ID", "count_ethnicity")


ETHNICITY_BY_BODY_STYLE_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(p.PRSN_ETHNICITY_ID) AS count_ethnicity
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID
GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
"""

TOP_ETHNICITY_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count_ethnicity FROM (
  SELECT *, rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count_ethnicity DESC) AS rnk
  FROM ({ETHNICITY_BY_BODY_STYLE_SQL}) g
) t WHERE rnk = 1
"""


# --- alcohol_zip_codes ------------------------------------------------------------

def alcohol_zip_codes(persons: DataFrame, units: DataFrame, n: int = TOP_ZIPS) -> DataFrame:
    """Top driver ZIPs by pairs of an alcohol-positive person and a car of the same crash.

    The ZIP is taken as stored text: leading zeros, spaces and suffixes make
    distinct values.
    """
    positive = persons.where(v.is_alcohol_positive() & F.col("DRVR_ZIP").isNotNull()).select(
        r.CRASH_KEY, "DRVR_ZIP"
    )
    cars = units.where(v.is_car()).select(r.CRASH_KEY)
    counts = r.count_pairs(positive, cars, ["DRVR_ZIP"], [], "crash_count")
    return r.top_by_count(counts, "crash_count", "DRVR_ZIP", n)


ALCOHOL_ZIP_CODES_SQL = f"""
SELECT p.DRVR_ZIP, count(*) AS crash_count
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID
WHERE p.PRSN_ALC_RSLT_ID = 'Positive' AND u.VEH_BODY_STYL_ID IN {s.CAR_STYLES}
  AND p.DRVR_ZIP IS NOT NULL
GROUP BY p.DRVR_ZIP
ORDER BY crash_count DESC, p.DRVR_ZIP ASC
LIMIT 5
"""


# --- insured_severe_no_property_damage --------------------------------------------

def insured_severe_no_property_damage(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes with no property-damage row and an insured, badly damaged unit.

    Insurance and both damage ratings must hold on the same unit row. A NULL
    crash key survives the anti join and counts as one crash.
    """
    crashes = units.where(v.is_insured() & v.is_severely_damaged()).select(r.CRASH_KEY).distinct()
    return r.row_count(r.drop_keys_present(crashes, damages))


INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL = f"""
SELECT count(*) AS count FROM (
  SELECT DISTINCT u.CRASH_ID FROM crash_units u
  WHERE ends_with(u.FIN_RESP_TYPE_ID, 'INSURANCE')
    AND u.VEH_DMAG_SCL_1_ID IN {s.SEVERE_RATINGS} AND u.VEH_DMAG_SCL_2_ID IN {s.SEVERE_RATINGS}
    AND NOT EXISTS (SELECT 1 FROM crash_damages d WHERE d.CRASH_ID = u.CRASH_ID)
) t
"""


# --- speeding_makes ---------------------------------------------------------------

def _cars_by_state_and_colour(units: DataFrame) -> DataFrame:
    """One small count that both lists are taken from, so that Spark reads the cars once."""
    return r.count_rows_by(units.where(v.is_car()), ["VEH_LIC_STATE_ID", "VEH_COLOR_ID"], "_cars")


def top_car_states(units: DataFrame, n: int = TOP_STATES) -> DataFrame:
    """The ``n`` registering states with most car rows; NULL takes no state's place.

    NULL is put last instead of being filtered out: a filter would reach the scan and
    make it another one than that of the colours.
    """
    counts = _cars_by_state_and_colour(units).groupBy("VEH_LIC_STATE_ID").agg(F.sum("_cars").alias("lic_count"))
    state = F.col("VEH_LIC_STATE_ID")
    return counts.orderBy(state.isNull(), F.col("lic_count").desc(), state).limit(n)


def top_car_colours(units: DataFrame, n: int = TOP_COLOURS) -> DataFrame:
    """The ``n`` colours with most car rows; NULL competes for a place."""
    counts = _cars_by_state_and_colour(units).groupBy("VEH_COLOR_ID").agg(F.sum("_cars").alias("count_color"))
    return r.top_by_count(counts, "count_color", "VEH_COLOR_ID", n)


def speeding_charge_crashes(charges: DataFrame) -> DataFrame:
    """Crash keys having a charge that mentions speeding."""
    return charges.where(v.is_speeding_charge()).select(r.CRASH_KEY)


def licensed_person_crashes(persons: DataFrame) -> DataFrame:
    """Crash keys having a licensed person of any type."""
    return persons.where(v.is_licensed()).select(r.CRASH_KEY)


def crashes_with_all(*crash_sets: DataFrame) -> DataFrame:
    """Crash keys present in every one of the given key sets.

    The sets are stacked with one flag column each and grouped once by
    crash, so the intersection costs a single shuffle of (pre-aggregated)
    keys however many sets there are.
    """
    flags = [f"_in_{i}" for i in range(len(crash_sets))]
    stacked = None
    for i, crash_set in enumerate(crash_sets):
        part = crash_set.select(
            r.CRASH_KEY, *[F.lit(i == j).alias(flag) for j, flag in enumerate(flags)]
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    grouped = stacked.groupBy(r.CRASH_KEY).agg(*[F.max(flag).alias(flag) for flag in flags])
    condition = F.col(flags[0])
    for flag in flags[1:]:
        condition = condition & F.col(flag)
    return grouped.where(condition).select(r.CRASH_KEY)


def makes_of_crashes(units: DataFrame, crashes: DataFrame, count_col: str, n: int) -> DataFrame:
    """Top makes by all unit rows of the given crashes."""
    per_crash = r.count_rows_by(units, [r.CRASH_KEY, "VEH_MAKE_ID"], "_units")
    kept = r.keep_keys_present(per_crash, crashes)
    counts = kept.groupBy("VEH_MAKE_ID").agg(F.sum("_units").alias(count_col))
    return r.top_by_count(counts, count_col, "VEH_MAKE_ID", n)


def common_colour_and_state_crashes(
    units: DataFrame, top_states: DataFrame, top_colours: DataFrame
) -> DataFrame:
    """Crash keys having one unit row, of any style, with a listed state and colour."""
    narrow = units.select(r.CRASH_KEY, "VEH_LIC_STATE_ID", "VEH_COLOR_ID")
    listed = r.keep_top_values(narrow, top_states, "VEH_LIC_STATE_ID")
    listed = r.keep_top_values(listed, top_colours, "VEH_COLOR_ID")
    return listed.select(r.CRASH_KEY)


def speeding_makes(
    persons: DataFrame, units: DataFrame, charges: DataFrame, n: int = TOP_MAKES
) -> DataFrame:
    """Top makes among crashes with a speeding charge, a licensed person and a common car.

    The state and colour lists are ranked by car rows; the crash must have a
    unit (any style) with a listed state and a listed colour on the same row.
    """
    qualifying = crashes_with_all(
        common_colour_and_state_crashes(units, top_car_states(units), top_car_colours(units)),
        speeding_charge_crashes(charges),
        licensed_person_crashes(persons),
    )
    return makes_of_crashes(units, qualifying, "vech_make_count", n)


def speeding_makes_sql(top_states_cte: str) -> str:
    """Reference SQL of the speeding-makes family, given how its top states are chosen."""
    return f"""
WITH cars AS (SELECT * FROM crash_units WHERE VEH_BODY_STYL_ID IN {s.CAR_STYLES}),
top_states AS ({top_states_cte}),
top_colours AS (
  SELECT VEH_COLOR_ID FROM cars GROUP BY VEH_COLOR_ID
  ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10),
qualifying AS (
  SELECT CRASH_ID FROM crash_units
  WHERE VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM top_states)
    AND VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM top_colours WHERE VEH_COLOR_ID IS NOT NULL)
  INTERSECT
  SELECT CRASH_ID FROM crash_charges WHERE contains(upper(CHARGE), 'SPEED')
  INTERSECT
  SELECT CRASH_ID FROM crash_persons WHERE {s.licensed()})
SELECT VEH_MAKE_ID, count(*) AS vech_make_count
FROM crash_units WHERE CRASH_ID IN (SELECT CRASH_ID FROM qualifying)
GROUP BY VEH_MAKE_ID
ORDER BY vech_make_count DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


SPEEDING_MAKES_SQL = speeding_makes_sql(
    """SELECT VEH_LIC_STATE_ID FROM cars WHERE VEH_LIC_STATE_ID IS NOT NULL
  GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC LIMIT 25"""
)
