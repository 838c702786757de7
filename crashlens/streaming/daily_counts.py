"""Units per crash day from the unit stream, without reports that came too late.

A row is late when it was reported more than the allowed days after its crash day.
That depends on the row alone, so the counts are the same however the stream is
cut into batches. Each batch appends its counts by day, and reading sums them:
every day is there at once, the newest included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens.streaming.batches import is_written, read_batches, write_batch

LATENESS_DAYS = 30
COUNTS = T.StructType([T.StructField("crash_day", T.DateType()), T.StructField("unit_count", T.LongType())])


def count_by_day(units: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """``crash_day`` and ``unit_count`` of the rows that are not late; days are those of the session's time zone."""
    day = F.to_date("CRASH_TS")
    in_time = units.where(F.to_date("REPORTED_TS") <= F.date_add(day, lateness_days))
    return in_time.groupBy(day.alias("crash_day")).agg(F.count(F.lit(1)).alias("unit_count"))


def start_daily_unit_counts(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    lateness_days: int = LATENESS_DAYS,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def append(batch: DataFrame, batch_id: int) -> None:
        if not is_written(batch.sparkSession, target_dir, batch_id):
            write_batch(count_by_day(batch, lateness_days), target_dir, batch_id)

    return (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    """The counts by day over all batches so far."""
    return read_batches(spark, target_dir, COUNTS).groupBy("crash_day").agg(F.sum("unit_count").alias("unit_count"))


def count_available(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    lateness_days: int = LATENESS_DAYS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every delivery now present and return the counts."""
    query = start_daily_unit_counts(
        spark, landing_dir, target_dir, checkpoint_dir, schema, lateness_days, files_per_batch
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_counts(spark, target_dir)
