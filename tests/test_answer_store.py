"""Answers kept current by deliveries equal the ten analyses over the current rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from crashlens.operators.relational import CRASH_KEY
from crashlens.plans.answer_store import MARKS, AnswerStore, count_changes
from crashlens.plans.report import ANALYSES
from crashlens.sources.tables import CrashTables
from pyspark.sql import Window
from pyspark.sql import functions as F
from tests import helpers as h


def recomputed(units, persons, charges, damages) -> list:
    """The ten analyses from scratch, as (answer, label_1, label_2, count)."""

    def current(df, *keys):
        newest = F.max("REPORTED_TS").over(Window.partitionBy(*keys))
        return df.withColumn("newest", newest).where("REPORTED_TS = newest").drop("newest").distinct()

    tables = CrashTables(
        units=current(units, CRASH_KEY, "UNIT_NBR"),
        persons=current(persons, CRASH_KEY, "UNIT_NBR", "PRSN_NBR"),
        charges=charges.distinct(),
        damages=damages.distinct(),
    )
    out = []
    for name, (compute, _) in ANALYSES.items():
        for row in compute(tables).collect():
            *labels, count = row
            out.append((name, *labels, *[None] * (2 - len(labels)), count))
    return h.bag(out)


def made_rows(seed: int):
    """Rows made up for the test: few crashes, so that reports correct one another."""
    chance = random.Random(seed)
    pick = chance.choice
    day = lambda: h.T0 + dt.timedelta(days=chance.randint(0, 2))
    units = [
        dict(CRASH_ID=chance.randint(1, 12), UNIT_NBR=chance.randint(1, 3), VEH_MAKE_ID=pick(["FORD", "KIA", "JEEP", "BMW", None]),
             VEH_BODY_STYL_ID=pick(["VAN", "MOTORCYCLE", "TRUCK", None]), VEH_COLOR_ID=pick(["WHI", "RED", None]),
             VEH_LIC_STATE_ID=pick(["S0", "S1", None]), VEH_HNR_FL=pick("YN"), REPORTED_TS=day())
        for _ in range(60)
    ]
    persons = [
        dict(CRASH_ID=chance.randint(1, 12), UNIT_NBR=chance.randint(1, 3), PRSN_INJRY_SEV_ID=pick(["KILLED", "NOT INJURED", None]),
             PRSN_GNDR_ID=pick(["MALE", "MALE", "FEMALE"]), DEATH_CNT=chance.randint(0, 3), DRVR_ZIP=pick(["01", "2", None]),
             PRSN_ALC_RSLT_ID=pick(["Positive", "NA"]), PRSN_ETHNICITY_ID=pick(["A", "B", None]),
             DRVR_LIC_CLS_ID=pick(["CLASS C", "UNKNOWN"]), DRVR_LIC_STATE_ID=pick(["X", "Y", None]), REPORTED_TS=day())
        for _ in range(60)
    ]
    charges = [dict(CRASH_ID=chance.randint(1, 14), CHARGE=pick(["Speeding", "OTHER", None]), REPORTED_TS=day()) for _ in range(12)]
    damages = [dict(CRASH_ID=chance.randint(1, 14), REPORTED_TS=day()) for _ in range(4)]
    return units, persons, charges, damages


@pytest.mark.parametrize("seed", [1])
def test_stored_answers_equal_a_full_recomputation_after_every_delivery(spark, scratch, seed):
    made = made_rows(seed)
    makers = (h.units, h.persons, h.charges, h.damages)
    names = ("units", "persons", "charges", "damages")
    whole = dict(zip(names, (make(spark, *rows) for make, rows in zip(makers, made))))
    schemas = whole["units"].schema, whole["persons"].schema
    assert AnswerStore(spark, scratch, *schemas).answers() is None
    days = [h.T0 + dt.timedelta(days=n) for n in range(3)]
    for day in days:
        delivery = {name: df.where(F.col("REPORTED_TS") == day) for name, df in whole.items()}
        if day == days[1]:  # one extract after the other
            for name, df in delivery.items():
                AnswerStore(spark, scratch, *schemas).deliver({name: df})
        else:
            AnswerStore(spark, scratch, *schemas).deliver(delivery)
        so_far = [df.where(F.col("REPORTED_TS") <= day) for df in whole.values()]
        assert h.bag(AnswerStore(spark, scratch, *schemas).answers().collect()) == recomputed(*so_far)
    before = h.bag(AnswerStore(spark, scratch, *schemas).answers().collect())
    AnswerStore(spark, scratch, *schemas).deliver({"units": whole["units"], "damages": whole["damages"]})
    assert h.bag(AnswerStore(spark, scratch, *schemas).answers().collect()) == before


def test_facts_of_a_crash_are_computed_once_for_all_counts(spark):
    marks = spark.createDataFrame([(1, True, False)], MARKS)
    counts = count_changes(*(rows.withColumn("_sign", F.lit(1)) for rows in (h.units(spark, {}), h.persons(spark, {}), marks)))
    assert "collect_set" not in counts._jdf.queryExecution().executedPlan().toString()
    assert ("speeding_makes", "FORD") in {(row.answer, row.label_1) for row in counts.collect()}
