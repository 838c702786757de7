"""Crashes, fatal crashes and units by any mix of year, state, body style and make, in one table."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.plans.record_store import UNIT_KEY

FEW = 64  # combinations of one key that are compared with each other where they are
TRAITS = ("crash_year", "VEH_LIC_STATE_ID", "VEH_BODY_STYL_ID", "VEH_MAKE_ID")
GROUP = ("grouped_by", *TRAITS)


def utc_day(ts: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


CHOICES = 1 << len(TRAITS)  # a choice of traits is a number, with one bit for each of them
EVERY_CHOICE = (1 << CHOICES) - 1  # a set of choices is a number, too


def _groupings(traits: Column, choices: Column | None = None) -> Column:
    """For one combination of traits, the group it belongs to under each of the 16 choices, or those of a set."""
    groups = []
    for number, chosen in enumerate(product((False, True), repeat=len(TRAITS))):
        names = [name for name, take in zip(TRAITS, chosen) if take]
        values = [F.when(F.lit(take), traits[name]).alias(name) for name, take in zip(TRAITS, chosen)]
        group = F.struct(F.lit(", ".join(names)).alias("grouped_by"), *values)
        groups.append(group if choices is None else F.when(choices.bitwiseAND(1 << number) != 0, group))
    return F.array(*groups) if choices is None else F.array_compact(F.array(*groups))


def _spread(traits: DataFrame, choices: Column | None = None) -> DataFrame:
    """Every row once for each of its groups, in place of its ``traits``."""
    kept = [c for c in traits.columns if c not in ("traits", "choices")]
    return traits.select(*kept, F.explode(_groupings(F.col("traits"), choices)).alias("group")).select(*kept, "group.*")


def _first_met(seen: Column) -> Column:
    """Every combination of a key, with the ``choices`` under which no earlier one is in the same group."""
    # Combinations with some traits in common share a group under every choice of only these.
    shared = F.array(*[F.lit(sum(1 << choice for choice in range(CHOICES) if choice & same == choice)) for same in range(CHOICES)])

    def choices(traits: Column, at: Column) -> Column:
        def met(so_far: Column, earlier: Column) -> Column:
            bits = [F.when(earlier[t].eqNullSafe(traits[t]), CHOICES >> n + 1).otherwise(0) for n, t in enumerate(TRAITS)]
            return so_far.bitwiseOR(F.get(shared, sum(bits[1:], bits[0])))

        return F.lit(EVERY_CHOICE).bitwiseXOR(F.aggregate(F.slice(seen, F.lit(1), at), F.lit(0), met))

    return F.transform(seen, lambda traits, at: F.struct(traits.alias("traits"), choices(traits, at).alias("choices")))


def _traits_per_key(units: DataFrame, key: list[str]) -> DataFrame:
    """The different traits of every key: a few codebook labels however often its rows repeat."""
    traits = F.struct(F.year(utc_day("CRASH_TS")).alias(TRAITS[0]), *TRAITS[1:])
    return units.groupBy(*key).agg(F.collect_set(traits).alias("seen"))


def _keys_per_group(gathered: DataFrame, key: list[str]) -> DataFrame:
    """``keys`` and the ``fatal`` ones of every group, in several rows a group.

    A key counts once in a group, so each of its combinations is counted only for the
    groups that no other one brings it to. Only these counts are spread over the groups.
    Keys with very many combinations meet their groups in a shuffle instead.
    """
    counts = [F.count(F.lit(1)).alias("keys"), F.sum("fatal").alias("fatal")]
    few = gathered.where(F.size("seen") <= FEW).select("fatal", F.inline(_first_met(F.col("seen"))))
    many = gathered.where(F.size("seen") > FEW).select(*key, "fatal", F.explode("seen").alias("traits"))
    once = _spread(many).groupBy(*key, *GROUP).agg(F.max("fatal").alias("fatal"))
    return _spread(few.groupBy("traits", "choices").agg(*counts), F.col("choices")).unionByName(once.groupBy(*GROUP).agg(*counts))


def crash_counts_by_any_grouping(units: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per choice of traits and combination of their values, NULL being a value like any other.

    ``grouped_by`` names the chosen traits, which tells a missing label from a trait not
    chosen. A crash or unit with several values counts once under each.
    """
    none = F.lit(0).cast("bigint")
    killed = persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select("CRASH_ID").distinct()
    crashes = _traits_per_key(units, ["CRASH_ID"]).join(killed.withColumn("killed", F.lit(1)), "CRASH_ID", "left")
    crashes = crashes.select("CRASH_ID", "seen", F.coalesce("killed", none).alias("fatal"))
    of_crashes = _keys_per_group(crashes, ["CRASH_ID"]).withColumnsRenamed({"keys": "crashes", "fatal": "fatal_crashes"})
    each = _traits_per_key(units, list(UNIT_KEY)).withColumn("fatal", none)
    of_units = _keys_per_group(each, list(UNIT_KEY)).withColumnsRenamed({"keys": "units", "fatal": "fatal_crashes"})
    both = of_crashes.withColumn("units", none).unionByName(of_units.withColumn("crashes", none))
    return both.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("crashes", "fatal_crashes", "units")])


CRASH_COUNTS_BY_ANY_GROUPING_SQL = f"""
WITH u AS (SELECT CAST(year(CRASH_TS) AS INT) AS crash_year, * FROM crash_units)
SELECT concat_ws(', ', {', '.join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in TRAITS)}) AS grouped_by,
  {', '.join(TRAITS)}, count(DISTINCT CRASH_ID) AS crashes,
  count(DISTINCT CRASH_ID) FILTER (
    CRASH_ID IN (SELECT CRASH_ID FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')) AS fatal_crashes,
  count(DISTINCT (CRASH_ID, UNIT_NBR)) AS units
FROM u GROUP BY CUBE ({', '.join(TRAITS)}) HAVING count(*) > 0
"""
