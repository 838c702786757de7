"""How likely a person of a new crash is to be injured, learned from earlier crashes.

A logistic regression over what is known of the person and of their unit. Labels are
hashed into a vector of fixed length, so the model's size does not grow with the data
and labels never seen before need no special case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.functions import vocabulary as v
from crashlens.plans.record_store import PERSON_KEY, UNIT_KEY

NEW_FROM = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
PERSON_FEATURES = (
    "PRSN_TYPE_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_GNDR_ID", "PRSN_ALC_RSLT_ID",
    "DRVR_LIC_TYPE_ID", "DRVR_LIC_CLS_ID",
)
UNIT_FEATURES = (
    "UNIT_DESC_ID", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID",
)
VECTOR_SIZE = 1 << 12
CERTAIN = 1e-6  # probabilities stay this far from 0 and 1
PEOPLE_PER_TASK = 500_000  # learning holds their vectors, which take far more room than their files


def _people(persons: DataFrame, units: DataFrame, new_from: dt.datetime) -> DataFrame:
    """One row per person: the keys, ``injured``, ``is_new`` and the features; repeated rows change nothing."""
    injured = F.max(F.coalesce(v.is_injured(), F.lit(False))).alias("injured")
    people = persons.groupBy(*PERSON_KEY).agg(injured, *[F.max(c).alias(c) for c in PERSON_FEATURES])
    vehicles = units.groupBy(*UNIT_KEY).agg(*[F.max(c).alias(c) for c in UNIT_FEATURES])
    since = F.timestamp_micros(F.lit(int(new_from.timestamp()) * 1_000_000))
    new = persons.where(F.col("CRASH_TS") >= since).select("CRASH_ID").distinct().withColumn("is_new", F.lit(True))
    features = [F.coalesce(c, F.lit("(none)")).alias(c) for c in (*PERSON_FEATURES, *UNIT_FEATURES)]
    return (
        people.join(vehicles, list(UNIT_KEY), "left")
        .join(new, "CRASH_ID", "left")
        .select(*PERSON_KEY, "injured", F.coalesce("is_new", F.lit(False)).alias("is_new"), *features)
    )


def _in_tasks(people: DataFrame, n: int) -> DataFrame:
    """``people``, ``n`` of them, dealt out again if too many would be read by one task."""
    tasks = -(-n // PEOPLE_PER_TASK)
    return people.repartition(tasks) if people.rdd.getNumPartitions() < tasks else people


def injury_risk_scores(persons: DataFrame, units: DataFrame, new_from: dt.datetime = NEW_FROM) -> DataFrame:
    """``injury_probability`` of every person in a crash with a row from ``new_from`` on.

    The model sees only the other crashes. Where these hold no injured or no uninjured
    person there is nothing to tell apart, and everybody gets their smoothed share.
    """
    people = workspace.stored(_people(persons, units, new_from), "injury_risk")
    past, present = people.where("NOT is_new"), people.where("is_new")
    known = past.agg(F.count(F.lit(1)).alias("n"), F.count_if("injured").alias("injured")).first()
    if known.injured in (0, known.n):
        probability = F.lit((known.injured + 1) / (known.n + 2))
        return present.select(*PERSON_KEY, "injured", probability.alias("injury_probability"))
    hasher = FeatureHasher(
        inputCols=[*PERSON_FEATURES, *UNIT_FEATURES], outputCol="features", numFeatures=VECTOR_SIZE
    )
    learned = LogisticRegression(maxIter=30, regParam=0.001, labelCol="label").fit(
        hasher.transform(_in_tasks(past, known.n)).select("features", F.col("injured").cast("double").alias("label"))
    )
    likely = vector_to_array("probability")[1]
    return learned.transform(hasher.transform(present)).select(
        *PERSON_KEY,
        "injured",
        F.greatest(F.lit(CERTAIN), F.least(F.lit(1 - CERTAIN), likely)).alias("injury_probability"),
    )
