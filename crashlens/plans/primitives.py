"""The building-block queries: one relational primitive each, on real extracts.

Every analysis is assembled from these shapes (projection, filters, joins,
grouping, ranking, string tests). Each is exposed as a query of its own so it
can be checked, timed and reused on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import vocabulary as v
from crashlens.operators import relational as r
from crashlens.plans import analyses as a
from crashlens.plans import sql_text as s
from crashlens.workspace import stored

TIME_COLUMNS = ("CRASH_TS", "REPORTED_TS")


# --- projections ------------------------------------------------------------------

def project_columns(persons: DataFrame) -> DataFrame:
    """Crash keys of killed drivers whose airbag did not deploy; nothing de-duplicated."""
    return persons.where(v.is_fatal_unprotected_driver()).select(r.CRASH_KEY)


PROJECT_COLUMNS_SQL = """
SELECT CRASH_ID FROM crash_persons
WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_AIRBAG_ID = 'NOT DEPLOYED'
"""


def derive_column(charges: DataFrame) -> DataFrame:
    """Charges with an upper-cased copy of the charge text in ``charges``."""
    return charges.withColumn("charges", F.upper(F.col("CHARGE")))


DERIVE_COLUMN_SQL = "SELECT *, upper(CHARGE) AS charges FROM crash_charges"


def drop_column(units: DataFrame) -> DataFrame:
    """Unit rows without their two time columns."""
    return units.drop(*TIME_COLUMNS)


DROP_COLUMN_SQL = "SELECT * EXCLUDE (CRASH_TS, REPORTED_TS) FROM crash_units"


def alias_column(persons: DataFrame) -> DataFrame:
    """Per crash, the summed deaths of male killed persons as ``TOTAL_DEATH``."""
    return a.male_deaths_per_crash(persons)


ALIAS_COLUMN_SQL = """
SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS TOTAL_DEATH FROM crash_persons
WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY CRASH_ID
"""


# --- filters ----------------------------------------------------------------------

def filter_equals(persons: DataFrame) -> DataFrame:
    return persons.where(v.is_male())


FILTER_EQUALS_SQL = "SELECT * FROM crash_persons WHERE PRSN_GNDR_ID = 'MALE'"


def filter_in(units: DataFrame) -> DataFrame:
    return units.where(v.is_car())


FILTER_IN_SQL = f"SELECT * FROM crash_units WHERE VEH_BODY_STYL_ID IN {s.CAR_STYLES}"


def filter_not_in(persons: DataFrame) -> DataFrame:
    return persons.where(v.has_valid_licence_class())


FILTER_NOT_IN_SQL = """
SELECT * FROM crash_persons
WHERE DRVR_LIC_CLS_ID IS NOT NULL AND DRVR_LIC_CLS_ID NOT IN ('UNLICENSED', 'UNKNOWN')
"""


def filter_conjunction(persons: DataFrame) -> DataFrame:
    return persons.where(v.is_male() & v.is_killed())


FILTER_CONJUNCTION_SQL = (
    "SELECT * FROM crash_persons WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED'"
)


def deaths_per_crash(persons: DataFrame) -> DataFrame:
    """Per crash, DEATH_CNT summed over all its person rows; NULL when all are NULL."""
    return persons.groupBy(r.CRASH_KEY).agg(F.sum("DEATH_CNT").alias("TOTAL_DEATH"))


def filter_range(persons: DataFrame, above: int = a.MALE_DEATHS_ABOVE) -> DataFrame:
    """Crashes whose person rows record more than ``above`` deaths in total."""
    return deaths_per_crash(persons).where(F.col("TOTAL_DEATH") > above)


FILTER_RANGE_SQL = """
SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS TOTAL_DEATH FROM crash_persons
GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2
"""


def drop_incomplete_rows(units: DataFrame) -> DataFrame:
    """Unit rows with a value in every column; placeholder text is a value."""
    return units.dropna(how="any")


DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM crash_units WHERE {s.all_present(s.UNIT_COLUMNS)}"


def drop_null_keys(persons: DataFrame) -> DataFrame:
    """(CRASH_ID, DRVR_ZIP) of person rows that have a ZIP; blank text is kept."""
    return persons.select(r.CRASH_KEY, "DRVR_ZIP").dropna(subset=["DRVR_ZIP"])


DROP_NULL_KEYS_SQL = "SELECT CRASH_ID, DRVR_ZIP FROM crash_persons WHERE DRVR_ZIP IS NOT NULL"


# --- joins ------------------------------------------------------------------------

def join_inner(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Every pairing of a person row with a unit row of the same crash.

    The answer is the pairs themselves, so they must be produced. Adaptive
    execution splits a crash whose rows fill one join partition into several
    tasks (skew join), so a pile-up does not serialise the job.
    """
    left = persons.select(r.CRASH_KEY, "PRSN_NBR", "PRSN_ETHNICITY_ID")
    right = units.select(r.CRASH_KEY, "UNIT_NBR", "VEH_BODY_STYL_ID")
    return left.join(right, on=r.CRASH_KEY, how="inner")


JOIN_INNER_SQL = """
SELECT p.CRASH_ID, p.PRSN_NBR, p.PRSN_ETHNICITY_ID, u.UNIT_NBR, u.VEH_BODY_STYL_ID
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID
"""


def join_semi(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit rows whose crash has a licensed driver."""
    return r.keep_keys_present(units, a.licensed_driver_crashes(persons))


JOIN_SEMI_SQL = f"""
SELECT * FROM crash_units u WHERE EXISTS (
  SELECT 1 FROM crash_persons p
  WHERE p.CRASH_ID = u.CRASH_ID AND p.PRSN_TYPE_ID IN {s.DRIVER_TYPES} AND {s.licensed('p')})
"""


def join_anti(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Unit rows whose crash has no property-damage row."""
    return r.drop_keys_present(units, damages)


JOIN_ANTI_SQL = """
SELECT * FROM crash_units u
WHERE NOT EXISTS (SELECT 1 FROM crash_damages d WHERE d.CRASH_ID = u.CRASH_ID)
"""


def join_self_anti(persons: DataFrame) -> DataFrame:
    """Person rows of crashes in which no person is female."""
    return r.drop_keys_present(persons, persons.where(v.is_female()))


JOIN_SELF_ANTI_SQL = """
SELECT * FROM crash_persons p WHERE NOT EXISTS (
  SELECT 1 FROM crash_persons f WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
"""


def join_top_values(units: DataFrame) -> DataFrame:
    """Unit rows registered in one of the 25 states most common among cars."""
    return r.keep_top_values(units, a.top_car_states(units), "VEH_LIC_STATE_ID")


JOIN_TOP_VALUES_SQL = f"""
SELECT * FROM crash_units WHERE VEH_LIC_STATE_ID IN (
  SELECT VEH_LIC_STATE_ID FROM crash_units
  WHERE VEH_BODY_STYL_ID IN {s.CAR_STYLES} AND VEH_LIC_STATE_ID IS NOT NULL
  GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC LIMIT 25)
"""


def join_multi_semi(units: DataFrame, charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit rows of crashes with both a speeding charge and a licensed person.

    The crashes are written before the join, so that Spark can split one with very many units.
    """
    crashes = a.crashes_with_all(a.speeding_charge_crashes(charges), a.licensed_person_crashes(persons))
    return r.keep_keys_present(units, stored(crashes, "speeding_licensed_crashes"))


JOIN_MULTI_SEMI_SQL = f"""
SELECT * FROM crash_units u
WHERE EXISTS (
    SELECT 1 FROM crash_charges c WHERE c.CRASH_ID = u.CRASH_ID AND contains(upper(c.CHARGE), 'SPEED'))
  AND EXISTS (SELECT 1 FROM crash_persons p WHERE p.CRASH_ID = u.CRASH_ID AND {s.licensed('p')})
"""


# --- aggregations -----------------------------------------------------------------

def group_count(units: DataFrame) -> DataFrame:
    """Unit rows per make, NULL a group."""
    return r.count_rows_by(units, "VEH_MAKE_ID", "unit_count")


GROUP_COUNT_SQL = "SELECT VEH_MAKE_ID, count(*) AS unit_count FROM crash_units GROUP BY VEH_MAKE_ID"


def group_count_multi_key(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per (body style, ethnicity), person-unit pairs of the same crash with a known ethnicity."""
    return a.ethnicity_by_body_style(persons, units)


GROUP_COUNT_MULTI_KEY_SQL = a.ETHNICITY_BY_BODY_STYLE_SQL


def group_sum(persons: DataFrame) -> DataFrame:
    """Per crash, the total deaths on its person rows."""
    return deaths_per_crash(persons)


GROUP_SUM_SQL = (
    "SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS TOTAL_DEATH FROM crash_persons GROUP BY CRASH_ID"
)


def group_having(persons: DataFrame, above: int = a.MALE_DEATHS_ABOVE) -> DataFrame:
    """Crashes whose male killed persons' deaths sum to more than ``above``, with the sum."""
    return a.male_deaths_per_crash(persons).where(F.col("TOTAL_DEATH") > above)


GROUP_HAVING_SQL = """
SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS TOTAL_DEATH FROM crash_persons
WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2
"""


def count_rows(units: DataFrame) -> DataFrame:
    return r.row_count(units)


COUNT_ROWS_SQL = "SELECT count(*) AS count FROM crash_units"


def count_non_null(units: DataFrame) -> DataFrame:
    """Unit rows that name a make; placeholder text counts."""
    return units.agg(F.count("VEH_MAKE_ID").alias("count"))


COUNT_NON_NULL_SQL = "SELECT count(VEH_MAKE_ID) AS count FROM crash_units"


def distinct_keys(persons: DataFrame) -> DataFrame:
    """Distinct crashes that involve a female person."""
    return persons.where(v.is_female()).select(r.CRASH_KEY).distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT CRASH_ID FROM crash_persons WHERE PRSN_GNDR_ID = 'FEMALE'"


def count_distinct_keys(units: DataFrame) -> DataFrame:
    """Distinct crash keys of the units table; a NULL key would count as one."""
    return r.row_count(units.select(r.CRASH_KEY).distinct())


COUNT_DISTINCT_KEYS_SQL = "SELECT count(*) AS count FROM (SELECT DISTINCT CRASH_ID FROM crash_units) t"


# --- ranking ----------------------------------------------------------------------

def rank_slice(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at positions ``first`` to ``last`` by unit rows, with their positions.

    The slice is cut with a bounded top-k first; only those rows are numbered.
    """
    counts = group_count(units)
    sliced = r.slice_by_count(counts, "unit_count", "VEH_MAKE_ID", first, last)
    numbered = r.with_positions(sliced, "unit_count", "VEH_MAKE_ID")
    position = (F.col("position") + (first - 1)).cast("int").alias("position")
    return numbered.select(position, "VEH_MAKE_ID", "unit_count")


RANK_SLICE_SQL = """
SELECT CAST(position AS INTEGER) AS position, VEH_MAKE_ID, unit_count FROM (
  SELECT row_number() OVER (ORDER BY unit_count DESC, VEH_MAKE_ID ASC NULLS LAST) AS position, *
  FROM (SELECT VEH_MAKE_ID, count(*) AS unit_count FROM crash_units GROUP BY VEH_MAKE_ID) g
) t WHERE position BETWEEN 3 AND 5
"""


def top_per_group(units: DataFrame) -> DataFrame:
    """For each crash, its most frequent make or makes; ties are kept."""
    counts = r.count_rows_by(units, [r.CRASH_KEY, "VEH_MAKE_ID"], "unit_count")
    return r.top_per_group(counts, r.CRASH_KEY, "unit_count")


TOP_PER_GROUP_SQL = """
SELECT CRASH_ID, VEH_MAKE_ID, unit_count FROM (
  SELECT *, rank() OVER (PARTITION BY CRASH_ID ORDER BY unit_count DESC) AS rnk
  FROM (SELECT CRASH_ID, VEH_MAKE_ID, count(*) AS unit_count
        FROM crash_units GROUP BY CRASH_ID, VEH_MAKE_ID) g
) t WHERE rnk = 1
"""


def sort_desc(units: DataFrame) -> DataFrame:
    """All makes by unit rows, most first, numbered, returned in that order."""
    numbered = r.with_positions(group_count(units), "unit_count", "VEH_MAKE_ID")
    return numbered.orderBy("position")


SORT_DESC_SQL = """
SELECT CAST(row_number() OVER (ORDER BY unit_count DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS position,
       VEH_MAKE_ID, unit_count
FROM (SELECT VEH_MAKE_ID, count(*) AS unit_count FROM crash_units GROUP BY VEH_MAKE_ID) g
ORDER BY position
"""


def top_k(units: DataFrame, k: int = a.TOP_COLOURS) -> DataFrame:
    """The ``k`` most frequent colours among car units, NULL competing."""
    return a.top_car_colours(units, k)


TOP_K_SQL = f"""
SELECT VEH_COLOR_ID, count(*) AS count_color FROM crash_units
WHERE VEH_BODY_STYL_ID IN {s.CAR_STYLES}
GROUP BY VEH_COLOR_ID ORDER BY count_color DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10
"""


# --- string functions -------------------------------------------------------------

def string_upper(charges: DataFrame) -> DataFrame:
    """Each distinct non-null charge text with its upper-cased form."""
    texts = charges.where(F.col("CHARGE").isNotNull()).select("CHARGE").distinct()
    return texts.withColumn("charge_upper", F.upper(F.col("CHARGE")))


STRING_UPPER_SQL = """
SELECT CHARGE, upper(CHARGE) AS charge_upper FROM (
  SELECT DISTINCT CHARGE FROM crash_charges WHERE CHARGE IS NOT NULL) t
"""


def string_contains(units: DataFrame) -> DataFrame:
    return units.where(v.is_two_wheeler())


STRING_CONTAINS_SQL = "SELECT * FROM crash_units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')"


def string_ends_with(units: DataFrame) -> DataFrame:
    return units.where(v.is_insured())


STRING_ENDS_WITH_SQL = "SELECT * FROM crash_units WHERE ends_with(FIN_RESP_TYPE_ID, 'INSURANCE')"
