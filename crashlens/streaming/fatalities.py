"""A running count of crashes with more than two male deaths, fed by person deliveries.

Per crash, the stream keeps the running sum of DEATH_CNT over male killed
person rows (a streaming aggregation whose state lives in the checkpoint).
Each micro-batch emits the crashes whose sum changed; those now above the
threshold are recorded in a small table of crossing crashes, one new folder
per batch. A batch replayed after a restart is skipped if its folder was
committed, and otherwise written to a fresh folder; nothing is overwritten,
and a repeated crash changes nothing because the answer at any moment is the
number of distinct crashes in that table.

Deaths are never negative, so a crash's sum only grows and a crash, once
recorded, stays counted. Rows of old crashes that arrive late still update
their crash; the state holds one small row per crash with a male death, a
small fraction of all crashes, and is never expired because a late report
can arrive at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions import vocabulary as v
from crashlens.plans.analyses import MALE_DEATHS_ABOVE
from crashlens.streaming.batches import is_written, read_batches, state_in, write_batch


def _crossings_dir(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/crossed"


def start_fatality_tracking(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    above: int = MALE_DEATHS_ABOVE,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start updating the crossing table from every person delivery now present."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    persons = reader.parquet(landing_dir)
    totals = (
        persons.where(v.is_male() & v.is_killed())
        .groupBy("CRASH_ID")
        .agg(F.sum("DEATH_CNT").alias("TOTAL_DEATH"))
    )
    crossings = _crossings_dir(state_dir)

    def record(changed: DataFrame, batch_id: int) -> None:
        if is_written(changed.sparkSession, crossings, batch_id):
            return
        crossed = changed.where(F.col("TOTAL_DEATH") > above).select("CRASH_ID")
        # Only the few crossing crashes are gathered, after the totals are done in parallel.
        write_batch(crossed.repartition(1), crossings, batch_id)

    with state_in(spark, state_partitions):
        return (
            totals.writeStream.outputMode("update")
            .foreachBatch(record)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )


def current_count(spark: SparkSession, state_dir: str) -> DataFrame:
    """The answer now: one row, ``count``, of crashes above the threshold."""
    recorded = read_batches(spark, _crossings_dir(state_dir), T.StructType([T.StructField("CRASH_ID", T.LongType())]))
    return recorded.select("CRASH_ID").distinct().agg(F.count(F.lit(1)).alias("count"))


def track_available(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    above: int = MALE_DEATHS_ABOVE,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Process every delivery now present and return the current answer."""
    query = start_fatality_tracking(
        spark, landing_dir, state_dir, checkpoint_dir, schema, above, files_per_batch, state_partitions
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_count(spark, state_dir)
