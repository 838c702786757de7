"""The ten crash answers kept current while new and corrected records arrive.

Every answer rests on counts that add up over crashes: pairs per make, persons per
state and so on. The store keeps these counts. A delivery changes them only through
the crashes it names, so what these crashes counted before is subtracted, what they
count afterwards is added, and the answers are read off the new counts. Other
crashes are not looked at.

Current are, of a unit or a person, the different rows with its latest report, and
all charges and damages. Deliveries may hold any of the four extracts, in any order;
delivering rows again changes nothing. Rows without a crash are left out.

Rows are stored in folders by crash, so a small delivery reads few of them. A
delivery is in force once its manifest is committed. One that was stopped before has
no effect and can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import vocabulary as v
from crashlens.operators import relational as r
from crashlens.plans import analyses as a
from crashlens.plans.record_store import PERSON_KEY, UNIT_KEY, manifest_numbers
from crashlens.workspace import stored

CRASH_FOLDERS = 16
VERSION = ["_sign", r.CRASH_KEY]  # a crash before (-1) or after (1) a delivery
CARS = "cars"  # not an answer: the counts that common states and colours are taken from
COUNTS = "answer string, label_1 string, label_2 string, n bigint"
MARKS = f"{r.CRASH_KEY} bigint, speeding boolean, damaged boolean"
PAIRS = "array<struct<state:string,colour:string>>"

SINGLE_COUNTS = (
    "multi_male_fatality_crashes",
    "two_wheeler_units",
    "licensed_hit_and_run_units",
    "insured_severe_no_property_damage",
)


def current_rows(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The different rows with the latest report of each key; several may share it."""
    latest = F.rank().over(Window.partitionBy("_sign", *keys).orderBy(F.desc("REPORTED_TS")))
    return rows.withColumn("_rank", latest).where("_rank = 1").drop("_rank").distinct()


def _counted(df: DataFrame, *counts: tuple[str, Column | None, Column | None, Column, Column]) -> DataFrame:
    """Rows of ``COUNTS`` from (answer, label_1, label_2, condition, count) for every row of ``df``."""
    none = F.lit(None).cast("string")
    entries = [
        F.when(
            condition,
            F.struct(
                F.lit(answer).alias("answer"),
                (none if label_1 is None else label_1).alias("label_1"),
                (none if label_2 is None else label_2).alias("label_2"),
                (F.col("_sign") * count).cast("bigint").alias("n"),
            ),
        )
        for answer, label_1, label_2, condition, count in counts
    ]
    return df.select(F.explode(F.array_compact(F.array(*entries))).alias("_count")).select("_count.*")


def crash_facts(units: DataFrame, persons: DataFrame, marks: DataFrame) -> DataFrame:
    """One row per crash and version with what the answers ask of a whole crash, from a single grouping."""
    state_and_colour = F.struct(F.col("VEH_LIC_STATE_ID").alias("state"), F.col("VEH_COLOR_ID").alias("colour"))
    both_known = F.col("VEH_LIC_STATE_ID").isNotNull() & F.col("VEH_COLOR_ID").isNotNull()
    per_unit = {
        "cars": v.is_car().cast("bigint"),
        "severe": v.is_insured() & v.is_severely_damaged(),
        "pair": F.when(both_known, state_and_colour),
    }
    per_person = {
        "male_deaths": F.when(v.is_male() & v.is_killed(), F.col("DEATH_CNT")),
        "fatal_drivers": v.is_fatal_unprotected_driver().cast("bigint"),
        "licensed_driver": v.is_any_driver() & v.is_licensed(),
        "licensed": v.is_licensed(),
        "female": v.is_female(),
        "injured": v.is_injured(),
    }
    stacked = [
        units.select(*VERSION, *[c.alias(name) for name, c in per_unit.items()]),
        persons.select(*VERSION, *[c.alias(name) for name, c in per_person.items()]),
        marks.select(*VERSION, "speeding", "damaged"),
    ]
    rows = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), stacked)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("cars", "male_deaths", "fatal_drivers")]
    yes = ("severe", "licensed_driver", "licensed", "female", "injured", "speeding", "damaged")
    flags = [F.coalesce(F.max(c), F.lit(False)).alias(c) for c in yes]
    return rows.groupBy(*VERSION).agg(*sums, *flags, F.array_sort(F.collect_set("pair")).alias("pairs"))


def count_changes(units: DataFrame, persons: DataFrame, marks: DataFrame) -> DataFrame:
    """What the given crashes add to the counts (``_sign`` 1) and take from them (-1)."""
    whole_row = reduce(Column.__and__, [F.col(c).isNotNull() for c in units.columns])
    facts = stored(crash_facts(units, persons, marks), "crash_facts")  # used for all three kinds of rows
    one, make = F.lit(1), F.col("VEH_MAKE_ID")
    of_crashes = _counted(
        facts,
        ("multi_male_fatality_crashes", None, None, F.col("male_deaths") > a.MALE_DEATHS_ABOVE, one),
        ("insured_severe_no_property_damage", None, None, F.col("severe") & ~F.col("damaged"), one),
    )
    of_units = _counted(
        units.join(facts, VERSION),
        ("two_wheeler_units", None, None, v.is_two_wheeler(), one),
        ("fatal_no_airbag_makes", make, None, v.is_car() & (F.col("fatal_drivers") > 0), F.col("fatal_drivers")),
        ("licensed_hit_and_run_units", None, None, v.is_hit_and_run() & F.col("licensed_driver"), one),
        ("injury_makes_rank_3_to_5", make, None, whole_row & F.col("injured"), one),
        (CARS, F.col("VEH_LIC_STATE_ID"), F.col("VEH_COLOR_ID"), v.is_car(), one),
        # Which states and colours are common may change later, so all pairs of the crash stay with the count.
        ("speeding_makes", make, F.to_json("pairs"), F.col("speeding") & F.col("licensed") & (F.size("pairs") > 0), one),
    )
    of_persons = _counted(
        persons.join(facts, VERSION),
        ("top_state_without_females", F.col("DRVR_LIC_STATE_ID"), None, ~F.col("female"), one),
        ("alcohol_zip_codes", F.col("DRVR_ZIP"), None,
         v.is_alcohol_positive() & F.col("DRVR_ZIP").isNotNull() & (F.col("cars") > 0), F.col("cars")),
    )
    styles = units.withColumn("_version", F.col("_sign"))
    pairs = r.count_pairs(persons, styles, ["PRSN_ETHNICITY_ID"], ["_version", "VEH_BODY_STYL_ID"], "_pairs", VERSION)
    of_pairs = _counted(
        pairs.withColumnRenamed("_version", "_sign"),
        ("top_ethnicity_by_body_style", F.col("VEH_BODY_STYL_ID"), F.col("PRSN_ETHNICITY_ID"), F.lit(True), F.col("_pairs")),
    )
    return of_crashes.union(of_units).union(of_persons).union(of_pairs)


def _common(cars: DataFrame, label: str, n: int) -> list[str | None]:
    """The ``n`` labels with most cars; ties by label, NULL last."""
    counts = cars.groupBy(label).agg(F.sum("n").alias("n"))
    return [row[0] for row in r.top_by_count(counts, "n", label, n).collect()]


def answers_from(counts: DataFrame) -> DataFrame:
    """The ten answers, one row per answer row: ``answer``, ``label_1``, ``label_2`` and ``answer_count``."""
    of = lambda name: counts.where(F.col("answer") == name)
    cars = of(CARS)
    states = _common(cars.where("label_1 IS NOT NULL"), "label_1", a.TOP_STATES)
    colours = [c for c in _common(cars, "label_2", a.TOP_COLOURS) if c is not None]
    listed = F.exists(F.from_json("label_2", PAIRS), lambda p: p["state"].isin(states) & p["colour"].isin(colours))
    speeding = of("speeding_makes").where(listed).groupBy("answer", "label_1").agg(F.sum("n").alias("n"))
    speeding = speeding.select("answer", "label_1", F.lit(None).cast("string").alias("label_2"), "n")
    known = F.when(F.col("label_2").isNotNull(), F.col("n")).otherwise(0).alias("n")
    ethnicities = of("top_ethnicity_by_body_style").select("answer", "label_1", "label_2", known)
    singles = counts.sparkSession.createDataFrame([(name, None, None, 0) for name in SINGLE_COUNTS], COUNTS)
    parts = [
        singles.union(counts.where(F.col("answer").isin(*SINGLE_COUNTS))).groupBy("answer", "label_1", "label_2").agg(F.sum("n").alias("n")),
        r.top_by_count(of("fatal_no_airbag_makes"), "n", "label_1", a.TOP_MAKES),
        r.top_by_count(of("top_state_without_females"), "n", "label_1", 1),
        r.slice_by_count(of("injury_makes_rank_3_to_5"), "n", "label_1", a.INJURY_RANK_FIRST, a.INJURY_RANK_LAST),
        r.top_per_group(ethnicities, "label_1", "n"),
        r.top_by_count(of("alcohol_zip_codes"), "n", "label_1", a.TOP_ZIPS),
        r.top_by_count(speeding, "n", "label_1", a.TOP_MAKES),
    ]
    return reduce(DataFrame.union, parts).withColumnRenamed("n", "answer_count")


class AnswerStore:
    """The rows, counts and answers after the deliveries so far, at a path of their own."""

    def __init__(self, spark: SparkSession, path: str, unit_schema: T.StructType, person_schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schemas = {"units": unit_schema, "persons": person_schema, "marks": MARKS}

    def _folders(self) -> dict[str, list[str]]:
        """The folders in force, by what they hold."""
        committed = manifest_numbers(self.spark, self.path)[1]
        found: dict[str, list[str]] = {}
        if committed:
            for row in self.spark.read.parquet(f"{self.path}/v={committed[-1]:06d}").orderBy("folder").collect():
                found.setdefault(row.holds, []).append(row.folder)
        return found

    def answers(self) -> DataFrame | None:
        """The stored answers; None before the first delivery."""
        folders = self._folders()
        return self.spark.read.parquet(*folders["answers"]) if folders else None

    def _stored(self, folders: list[str], holds: str, touched: DataFrame, buckets: list[int]) -> DataFrame | None:
        """The stored rows of the touched crashes."""
        if not folders:
            return None
        rows = self.spark.read.option("basePath", f"{self.path}/{holds}").parquet(*folders)
        rows = rows.where(F.col("_crashes").isin(buckets)).drop("_delivery", "_crashes")
        return r.keep_keys_present(rows, touched)

    def deliver(self, tables: Mapping[str, DataFrame]) -> None:
        """Take in ``units``, ``persons``, ``charges`` and ``damages``, as far as given, and store the new answers."""
        marks = []
        if "charges" in tables:
            marks.append(a.speeding_charge_crashes(tables["charges"]).select("*", F.lit(True).alias("speeding"), F.lit(False).alias("damaged")))
        if "damages" in tables:
            marks.append(tables["damages"].select(r.CRASH_KEY, F.lit(False).alias("speeding"), F.lit(True).alias("damaged")))
        given = {name: tables[name] for name in ("units", "persons") if name in tables}
        if marks:
            given["marks"] = reduce(DataFrame.union, marks).distinct()
        given = {name: rows.where(F.col(r.CRASH_KEY).isNotNull()) for name, rows in given.items()}
        delivery = f"d-{uuid.uuid4()}"
        bucket = F.pmod(F.hash(r.CRASH_KEY), F.lit(CRASH_FOLDERS)).alias("_crashes")
        folders = self._folders()
        new = {}
        for holds, rows in given.items():
            folder = f"{self.path}/{holds}/_delivery={delivery}"
            rows.select("*", bucket).hint("rebalance", "_crashes").write.partitionBy("_crashes").parquet(folder)
            if not self.spark.read.schema(rows.schema).parquet(folder).isEmpty():
                new[holds] = folder
        if not new and folders:
            return
        arrived = {h: self.spark.read.schema(given[h].schema).parquet(folder).drop("_crashes") for h, folder in new.items()}
        counts = self.spark.createDataFrame([], COUNTS)
        if arrived:
            touched = reduce(DataFrame.union, [rows.select(r.CRASH_KEY) for rows in arrived.values()]).distinct()
            buckets = [row[0] for row in touched.select(bucket).distinct().collect()]  # at most CRASH_FOLDERS
            versions = {}
            for holds, schema in self.schemas.items():
                before = self._stored(folders.get(holds, []), holds, touched, buckets)
                rows = self.spark.createDataFrame([], schema).withColumn("_sign", F.lit(1))
                if before is not None:
                    rows = rows.unionByName(before.withColumn("_sign", F.explode(F.array(F.lit(-1), F.lit(1)))))
                if holds in arrived:
                    rows = rows.unionByName(arrived[holds].withColumn("_sign", F.lit(1)))
                versions[holds] = rows
            # Written out, since the counts read them several times.
            units = stored(current_rows(versions["units"], UNIT_KEY), "current_units")
            persons = stored(current_rows(versions["persons"], PERSON_KEY), "current_persons")
            counts = count_changes(units, persons, versions["marks"])
        if folders:
            counts = counts.union(self.spark.read.parquet(*folders["counts"]))
        self._commit(counts, folders, new, delivery)

    def _commit(self, counts: DataFrame, folders: dict[str, list[str]], new: dict[str, str], delivery: str) -> None:
        """Store the summed counts and their answers, then name all folders in a manifest."""
        now = {holds: [*folders.get(holds, []), *([new[holds]] if holds in new else [])] for holds in ("units", "persons", "marks")}
        now |= {holds: [f"{self.path}/{holds}/{delivery}"] for holds in ("counts", "answers")}
        total = counts.groupBy("answer", "label_1", "label_2").agg(F.sum("n").alias("n")).where("n <> 0")
        total.write.parquet(now["counts"][0])
        answers_from(self.spark.read.parquet(*now["counts"])).coalesce(1).write.parquet(now["answers"][0])
        every = manifest_numbers(self.spark, self.path)[0]
        named = [(holds, folder) for holds, those in now.items() for folder in those]
        manifest = self.spark.createDataFrame(named, "holds string, folder string").coalesce(1)
        manifest.write.mode("errorifexists").parquet(f"{self.path}/v={(every[-1] if every else 0) + 1:06d}")
