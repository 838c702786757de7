"""Combinations of traits that are common among killed persons, and their lift.

Persons are first reduced to distinct trait sets with counts. Sets of traits are
then grown one trait at a time, and only those common enough are grown further, so
the work follows the number of combinations in the answer and not the number of
possible ones. What remains of a trait set after the traits already taken is
grouped again at every step: the rows shrink as the combinations get longer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.functions import vocabulary as v
from crashlens.plans.record_store import PERSON_KEY, UNIT_KEY

PERSON_TRAITS = ("PRSN_TYPE_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID")
UNIT_TRAITS = ("VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID")
MIN_PERCENT = 5

PATTERNS = "pattern string, persons bigint, killed bigint, lift double"


def _traits(columns: tuple[str, ...]) -> Column:
    """All distinct non-null values of a group's rows, each as ``COLUMN=value``."""
    return F.flatten(F.array(*[F.collect_set(F.concat(F.lit(f"{c}="), F.col(c))) for c in columns]))


def _totals() -> list[Column]:
    return [F.sum("persons").alias("persons"), F.sum("killed").alias("killed")]


def trait_sets(persons: DataFrame, units: DataFrame) -> DataFrame:
    """``traits``, with the persons having exactly these and the killed among them."""
    killed = F.max(F.when(v.is_killed(), F.lit(1)).otherwise(F.lit(0)))
    people = persons.groupBy(*PERSON_KEY).agg(_traits(PERSON_TRAITS).alias("own"), killed.alias("killed"))
    vehicles = units.groupBy(*UNIT_KEY).agg(_traits(UNIT_TRAITS).alias("of_unit"))
    of_unit = F.coalesce("of_unit", F.array().cast("array<string>"))
    return (
        people.join(vehicles, list(UNIT_KEY), "left")
        .select(F.concat("own", of_unit).alias("traits"), F.lit(1).alias("persons"), "killed")
        .groupBy(F.array_sort("traits").alias("traits"))
        .agg(*_totals())
    )


def killed_person_patterns(persons: DataFrame, units: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Every set of traits that at least ``min_percent`` of the killed persons have in full.

    Returns ``pattern``, the persons having all its traits, the killed among them and
    ``lift``: their share of killed persons over that of everybody.
    """
    spark = persons.sparkSession
    sets = workspace.stored(trait_sets(persons, units), "trait_sets")
    everybody = sets.agg(*_totals()).first()
    if not everybody.killed:
        return spark.createDataFrame([], PATTERNS)
    common = F.col("killed") * 100 >= everybody.killed * min_percent

    # At most (100 / min_percent) times the mean number of traits of a killed person.
    single = sets.select(F.explode("traits").alias("trait"), "persons", "killed").groupBy("trait").agg(*_totals())
    traits = sorted(row.trait for row in single.where(common).select("trait").collect())
    grown = sets.select(
        F.array().cast("array<string>").alias("pattern"),
        F.filter("traits", lambda t: t.isin(traits)).alias("rest"),
        "persons",
        "killed",
    )
    found = []
    while True:
        one_more = F.transform(
            "rest",
            lambda trait, at: F.struct(
                F.concat("pattern", F.array(trait)).alias("pattern"),
                F.slice("rest", at + 2, F.size("rest")).alias("rest"),
            ),
        )
        longer = (
            grown.where(F.size("rest") > 0)
            .select(F.explode(one_more).alias("next"), "persons", "killed")
            .groupBy("next.pattern", "next.rest")
            .agg(*_totals())
        )
        longer = workspace.stored(longer, "grown_patterns")
        frequent = longer.groupBy("pattern").agg(*_totals()).where(common)
        if frequent.isEmpty():
            break
        found.append(frequent)
        grown = longer.join(frequent.select("pattern"), "pattern", "left_semi")
    if not found:
        return spark.createDataFrame([], PATTERNS)
    share = everybody.killed / everybody.persons
    return reduce(DataFrame.unionByName, found).select(
        F.array_join("pattern", "; ").alias("pattern"),
        "persons",
        "killed",
        (F.col("killed") / F.col("persons") / F.lit(share)).alias("lift"),
    )
