"""A pile-up crash holding most of the rows must not blow up the pair-based analyses.

The rows are generated with Spark: crash 1 has 20,000 killed drivers and
20,000 cars (400 million person-unit pairs); 100 other crashes have one of
each. Built as pairs, crash 1 alone would need 400 million rows in one task;
counted per crash first, it needs a handful.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.plans import analyses as a
from tests.helpers import PERSON_DEFAULTS, PERSON_SCHEMA, UNIT_DEFAULTS, UNIT_SCHEMA, rows_of

HOT_ROWS = 20_000
OTHER_CRASHES = 100
MAKES = ["FORD", "KIA", "JEEP", "HONDA"]


def _generated(spark, schema: str, defaults: dict, overrides: dict):
    base = spark.range(HOT_ROWS + OTHER_CRASHES).withColumn(
        "CRASH_ID", F.when(F.col("id") < HOT_ROWS, F.lit(1)).otherwise(F.col("id")).cast("bigint")
    )
    columns = []
    for part in schema.split(","):
        name, kind = part.strip().split(" ")
        if name == "CRASH_ID":
            columns.append(F.col("CRASH_ID"))
        elif name in overrides:
            columns.append(overrides[name].cast(kind).alias(name))
        else:
            columns.append(F.lit(defaults[name]).cast(kind).alias(name))
    return base.select(*columns)


def test_pair_analyses_survive_a_pile_up(spark):
    make = F.element_at(F.array(*[F.lit(m) for m in MAKES]), (F.col("id") % len(MAKES) + 1).cast("int"))
    persons = _generated(
        spark, PERSON_SCHEMA, PERSON_DEFAULTS,
        {"PRSN_INJRY_SEV_ID": F.lit("KILLED"), "PRSN_NBR": F.col("id"), "PRSN_ALC_RSLT_ID": F.lit("Positive")},
    )
    units = _generated(spark, UNIT_SCHEMA, UNIT_DEFAULTS, {"VEH_MAKE_ID": make, "UNIT_NBR": F.col("id")})

    per_make_hot = HOT_ROWS // len(MAKES)
    others = {m: 0 for m in MAKES}
    for i in range(HOT_ROWS, HOT_ROWS + OTHER_CRASHES):
        others[MAKES[i % len(MAKES)]] += 1
    expected = sorted(((m, HOT_ROWS * per_make_hot + others[m]) for m in MAKES), key=lambda r: (-r[1], r[0]))
    assert rows_of(a.fatal_no_airbag_makes(persons, units)) == expected

    assert rows_of(a.alcohol_zip_codes(persons, units)) == [("07500", HOT_ROWS * HOT_ROWS + OTHER_CRASHES)]
    top = rows_of(a.top_ethnicity_by_body_style(persons, units))
    assert top == [("VAN", "WHITE", HOT_ROWS * HOT_ROWS + OTHER_CRASHES)]


def test_pair_output_of_a_pile_up_is_split_across_tasks(spark):
    """join_inner must emit the pairs; adaptive execution splits the pile-up's join partition."""
    from crashlens.operators import relational
    from crashlens.plans import primitives

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    saved = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        hot = 4000
        persons = _generated(spark, PERSON_SCHEMA, PERSON_DEFAULTS, {"PRSN_NBR": F.col("id")}).where(
            (F.col("CRASH_ID") != 1) | (F.col("PRSN_NBR") < hot)
        )
        units = _generated(spark, UNIT_SCHEMA, UNIT_DEFAULTS, {"UNIT_NBR": F.col("id")}).where(
            (F.col("CRASH_ID") != 1) | (F.col("UNIT_NBR") < 5)
        )
        pairs = primitives.join_inner(persons, units)
        assert len(pairs.collect()) == hot * 5 + OTHER_CRASHES
        final_plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in final_plan
        for join in (relational.keep_keys_present, relational.drop_keys_present):
            rows = join(persons, units.where(F.col("CRASH_ID") == 1))
            assert len(rows.collect()) == (hot if join is relational.keep_keys_present else OTHER_CRASHES)
            assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
        charged = units.where(F.col("UNIT_NBR") < 5).selectExpr("CRASH_ID", "'speeding' AS CHARGE")
        both = primitives.join_multi_semi(persons, charged, persons)  # any rows with a crash can be asked for
        assert len(both.collect()) == hot
        assert "skew=true" in both._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
