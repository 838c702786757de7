"""Streaming ingest of unit deliveries into an append-only table without repeats.

Rows equal in every column to a row already in the table are dropped, the rest
are appended. An exact repeat shares its REPORTED_TS with the original, so the
table is partitioned by that time in periods of 30 days, and each batch is compared
only with the rows of its own periods. That needs no state and no bound on how late or in
which order rows arrive. Every batch is written exactly once, so a job that is
stopped at any point and restarted neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens.streaming.batches import is_written, read_batches, write_batch

PERIOD = "reported_period"
STORED = "_stored"
PERIOD_MICROS = 30 * 86_400_000_000


def read_units(spark: SparkSession, target_dir: str, schema: T.StructType) -> DataFrame:
    """The ingested rows, with the columns of the extract."""
    return read_batches(spark, target_dir, _stored(schema)).select(*schema.fieldNames())


def _stored(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(PERIOD, T.LongType())])


def new_rows(batch: DataFrame, there: DataFrame) -> DataFrame:
    """The different rows of ``batch`` that ``there`` lacks; NULL equals NULL.

    One grouping drops repeats within the batch and rows already there, so rows are
    shuffled once.
    """
    rows = batch.withColumn(STORED, F.lit(False)).unionByName(there.withColumn(STORED, F.lit(True)))
    return rows.groupBy(*batch.columns).agg(F.max(STORED).alias(STORED)).where(~F.col(STORED)).drop(STORED)


def start_unit_ingest(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start ingesting every delivery now in ``landing_dir``; the query stops when done."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Counted from 1970 in UTC, whatever the session's time zone.
    rows = reader.parquet(landing_dir).withColumn(PERIOD, F.expr(f"unix_micros(REPORTED_TS) div {PERIOD_MICROS}"))

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if is_written(session, target_dir, batch_id):
            return
        periods = [row[PERIOD] for row in batch.select(PERIOD).distinct().collect()]  # those of one batch
        there = read_batches(session, target_dir, _stored(schema)).where(F.col(PERIOD).isin(periods))
        write_batch(new_rows(batch.select(*there.columns), there), target_dir, batch_id, partition_by=PERIOD)

    return (
        rows.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def ingest_available(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
) -> None:
    """Ingest every delivery now present, blocking until it is in the table."""
    query = start_unit_ingest(spark, landing_dir, target_dir, checkpoint_dir, schema, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
