"""Person records for open publication, blurred until every combination of traits stands on enough persons.

Gender, age and ZIP could single somebody out. Each combination of the three is first blurred
to a ten-year band and three ZIP characters. Combinations that too few persons share are blurred
further, step by step; well-filled ones get more detail back where that leaves nobody alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.plans.record_store import PERSON_KEY
from crashlens.workspace import stored

LEAST_PERSONS = 10
# Steps as (gender kept, years in an age band, ZIP characters); 0 drops the trait.
USUAL = (True, 10, 3)
COARSER = ((True, 20, 3), (True, 20, 1), (True, 20, 0), (True, 0, 0))
FINER = ((True, 10, 4), (True, 10, 5), (True, 5, 5))
NOTHING = (False, 0, 0)
TRAITS = ("gender", "age", "zip")
BLURRED = ("gender", "age_from", "age_to", "zip_area")


def current_persons(persons: DataFrame) -> DataFrame:
    """One row per person with the values last reported; where those differ, each column's least."""
    values = (
        F.min("PRSN_INJRY_SEV_ID").alias("PRSN_INJRY_SEV_ID"),
        F.min("PRSN_GNDR_ID").alias("gender"),
        F.min("PRSN_AGE").alias("age"),
        F.min("DRVR_ZIP").alias("zip"),
    )
    reports = persons.groupBy(*PERSON_KEY, "REPORTED_TS").agg(*values)
    names = ("PRSN_INJRY_SEV_ID", *TRAITS)
    latest = reports.groupBy(*PERSON_KEY).agg(F.max_by(F.struct(*names), "REPORTED_TS").alias("latest"))
    first_five = F.substring(F.trim("zip"), 1, 5)
    return latest.select(*PERSON_KEY, "latest.*").withColumn("zip", F.nullif(first_five, F.lit("")))


def _blur(step: tuple[bool, int, int]) -> Column:
    """The traits blurred to a step, as one struct."""
    gender, years, characters = step
    age_from = F.col("age") - F.pmod("age", F.lit(years)) if years else F.lit(None).cast("bigint")
    return F.struct(
        (F.col("gender") if gender else F.lit(None).cast("string")).alias("gender"),
        age_from.alias("age_from"),
        (age_from + F.lit(years - 1)).alias("age_to"),
        (F.substring("zip", 1, characters) if characters else F.lit(None).cast("string")).alias("zip_area"),
    )


def _blur_further(groups: DataFrame, least: int) -> DataFrame:
    """Give every group the first step at which the groups still open are enough persons together."""
    out = groups.withColumn("shown", F.when(F.col("n") >= least, _blur(USUAL)))
    for step in COARSER:
        still_open = F.when(F.col("shown").isNull(), F.col("n"))
        together = F.sum(still_open).over(Window.partitionBy(_blur(step)))
        out = out.withColumn("together", together)
        out = out.withColumn("shown", F.coalesce("shown", F.when(F.col("together") >= least, _blur(step))))
    return out.withColumn("shown", F.coalesce("shown", _blur(NOTHING))).drop("together")


def _add_detail(cells: DataFrame, least: int) -> DataFrame:
    """Show more of well-filled groups, as long as those left behind are nobody or enough persons."""
    before = USUAL
    for step in FINER:
        group, part = Window.partitionBy("usual", "shown"), Window.partitionBy("usual", _blur(step))
        at_hand = F.col("shown").eqNullSafe(_blur(before))
        out = cells.withColumn("size", F.sum(F.when(at_hand, F.col("n"))).over(part))
        out = out.withColumn("fits", at_hand & (F.col("size") >= least))
        out = out.withColumn("left_behind", F.sum(F.when(~F.col("fits"), F.col("n"))).over(group))
        this = F.struct("size", _blur(step).alias("part"))
        out = out.withColumn("smallest", F.min(F.when(F.col("fits"), this)).over(group))
        stays = (F.col("left_behind") < least) & this.eqNullSafe(F.col("smallest"))
        moves = F.col("fits") & ~F.coalesce(stays, F.lit(False))
        cells = out.withColumn("shown", F.when(moves, _blur(step)).otherwise(F.col("shown"))).select(cells.columns)
        before = step
    return cells


def blurred_traits(people: DataFrame, least: int = LEAST_PERSONS) -> DataFrame:
    """For each gender, age and ZIP that occur together, what is ``shown`` of them."""
    cells = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"))
    groups = cells.groupBy(_blur(USUAL).alias("usual")).agg(
        F.sum("n").alias("n"), F.first("gender").alias("gender"), F.min("age").alias("age"), F.min("zip").alias("zip"),
        F.collect_list(F.struct(*TRAITS, "n")).alias("cells"),
    )
    open_cells = _blur_further(groups, least).select("usual", "shown", F.explode("cells").alias("cell"))
    shown = stored(_add_detail(open_cells.select("usual", "shown", "cell.*"), least), "blurred_traits")

    # Those of whom nothing is shown may be too few: the smallest other combination then joins them.
    sizes = shown.groupBy("shown").agg(F.sum("n").alias("n"))
    hidden = F.col("shown").eqNullSafe(_blur(NOTHING))
    few = sizes.where(hidden & (F.col("n") < least)).first()
    smallest = sizes.where(~hidden).orderBy("n", "shown").first() if few else None
    if smallest:
        joins_them = F.lit(True)
        for name in BLURRED:
            joins_them &= F.col(f"shown.{name}").eqNullSafe(F.lit(smallest.shown[name]))
        shown = shown.withColumn("shown", F.when(joins_them, _blur(NOTHING)).otherwise(F.col("shown")))
    return shown.select(*TRAITS, "shown")


def public_person_release(persons: DataFrame, least: int = LEAST_PERSONS) -> DataFrame:
    """One row per person: the keys, the injury, and gender, age and ZIP as far as they can be shown.

    Every combination of the last three stands on at least ``least`` persons; with fewer
    persons in all, nothing of them is shown.
    """
    people = stored(current_persons(persons), "current_persons")
    shown = blurred_traits(people, least).alias("s")
    p = people.alias("p")
    same = [F.col(f"p.{name}").eqNullSafe(F.col(f"s.{name}")) for name in TRAITS]
    return p.join(shown, same).select(*[f"p.{key}" for key in PERSON_KEY], "p.PRSN_INJRY_SEV_ID", "s.shown.*")


def publish(release: DataFrame, path: str) -> None:
    """Write the release without its keys, in an order that tells nothing about them."""
    order = F.xxhash64(F.lit(uuid.uuid4().hex), *PERSON_KEY)
    release.withColumn("place", order).orderBy("place").drop(*PERSON_KEY, "place").write.parquet(path)
