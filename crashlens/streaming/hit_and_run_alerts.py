"""Alerts for fatal hit-and-run crashes, from the unit and the person stream together.

Both streams are reduced to the rows that matter and brought together by crash in one
streaming aggregation: the first report of a hit-and-run unit and of a killed person.
The two may arrive any time apart, so the state, one small row per crash with either
of them, does not expire. A crash is written when both are there, and again only if an
earlier report turns up late; reading takes the earliest times, so it has one alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions import vocabulary as v
from crashlens.streaming.batches import is_written, read_batches, state_in, write_batch

FIRST_REPORTS = T.StructType(
    [
        T.StructField("CRASH_ID", T.LongType()),
        T.StructField("hit_and_run_ts", T.TimestampType()),
        T.StructField("death_ts", T.TimestampType()),
    ]
)


def start_alerts(
    spark: SparkSession,
    units_dir: str,
    persons_dir: str,
    alerts_dir: str,
    checkpoint_dir: str,
    unit_schema: T.StructType,
    person_schema: T.StructType,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start raising alerts from every delivery now present in the two landing folders."""

    def stream(folder: str, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder).where(F.col("CRASH_ID").isNotNull())

    never = F.lit(None).cast("timestamp")
    fled = stream(units_dir, unit_schema).where(v.is_hit_and_run())
    killed = stream(persons_dir, person_schema).where(v.is_killed())
    first = (
        fled.select("CRASH_ID", F.col("REPORTED_TS").alias("hit_and_run_ts"), never.alias("death_ts"))
        .unionByName(killed.select("CRASH_ID", never.alias("hit_and_run_ts"), F.col("REPORTED_TS").alias("death_ts")))
        .groupBy("CRASH_ID")
        .agg(F.min("hit_and_run_ts").alias("hit_and_run_ts"), F.min("death_ts").alias("death_ts"))
    )

    def raise_alerts(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        if is_written(session, alerts_dir, batch_id):
            return
        both = changed.dropna().select(*FIRST_REPORTS.fieldNames())
        raised = read_batches(session, alerts_dir, FIRST_REPORTS)
        write_batch(both.join(raised, FIRST_REPORTS.fieldNames(), "left_anti"), alerts_dir, batch_id)

    with state_in(spark, state_partitions):
        return (
            first.writeStream.outputMode("update")
            .foreachBatch(raise_alerts)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )


def current_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """One row per alerted crash; ``alert_ts`` is when the second of the two reports came."""
    return (
        read_batches(spark, alerts_dir, FIRST_REPORTS)
        .groupBy("CRASH_ID")
        .agg(F.min("hit_and_run_ts").alias("hit_and_run_ts"), F.min("death_ts").alias("death_ts"))
        .withColumn("alert_ts", F.greatest("hit_and_run_ts", "death_ts"))
    )
