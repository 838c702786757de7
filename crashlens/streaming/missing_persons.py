"""Units whose person record has not arrived in time, from the unit and the person stream together.

A streaming aggregation keeps the first report of each unit and of a person in it.
Both streams arrive in order of REPORTED_TS, so once both have passed a unit's
deadline its case is settled: each batch reports the units whose deadline lies
between where the streams stood before and where they stand now. Every unit is
reported at most once, at any batch size and whichever stream runs ahead.

The first reports are stored by the 30-day period of the unit's first report, so a batch
reads only the periods that are due, each from few files. One small state row per unit is kept for good, because
corrections of old units may arrive at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens.plans.record_store import UNIT_KEY
from crashlens.streaming.batches import is_written, read_batches, state_in, write_batch

KEY = [T.StructField(key, T.LongType()) for key in UNIT_KEY]
TIMES = ("first_report_ts", "first_person_ts", "last_unit_ts", "last_person_ts")
PERIOD = "first_report_period"
PERIOD_MICROS = 30 * 86_400_000_000
SEEN = T.StructType([*KEY, *[T.StructField(name, T.TimestampType()) for name in TIMES], T.StructField(PERIOD, T.IntegerType())])
STANDS = T.StructType([T.StructField(name, T.LongType()) for name in ("batch", "unit_micros", "person_micros")])
REPORTS = T.StructType([*KEY, T.StructField("first_report_ts", T.TimestampType()), T.StructField("deadline_ts", T.TimestampType())])


def _period(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / PERIOD_MICROS).cast("int")


def _both_passed(stands: DataFrame) -> int | None:
    """The time in microseconds that both streams have reached; None before the first rows of either."""
    units, persons = stands.agg(F.max("unit_micros"), F.max("person_micros")).first()
    return None if units is None or persons is None else min(units, persons)


def _due(seen: DataFrame, before: int | None, now: int, days: int) -> DataFrame:
    """The units whose deadline lies from ``before`` to just before ``now``, without a person by then."""
    wait = days * 86_400_000_000
    rows = seen.where(F.col(PERIOD) <= (now - wait) // PERIOD_MICROS)
    if before is not None:
        rows = rows.where(F.col(PERIOD) >= (before - wait) // PERIOD_MICROS)
    first = rows.groupBy(*UNIT_KEY).agg(F.min("first_report_ts").alias("first_report_ts"), F.min("first_person_ts").alias("person"))
    first = first.withColumn("deadline_ts", F.timestamp_micros(F.unix_micros("first_report_ts") + wait))
    deadline = F.unix_micros("deadline_ts")
    due = (deadline < now) & (F.lit(True) if before is None else deadline >= before)
    late = F.col("person").isNull() | (F.col("person") > F.col("deadline_ts"))
    return first.where(due & late).select(*REPORTS.fieldNames())


def start_missing_person_reports(
    spark: SparkSession,
    units_dir: str,
    persons_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    unit_schema: T.StructType,
    person_schema: T.StructType,
    days: int = 30,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start reporting units without a person record ``days`` after their first report, from all deliveries now present."""

    def stream(folder: str, schema: T.StructType, kind: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        of = lambda name: F.col("REPORTED_TS") if name == kind else F.lit(None).cast("timestamp")
        return reader.parquet(folder).select(*UNIT_KEY, of("unit").alias("unit_ts"), of("person").alias("person_ts"))

    seen = (
        stream(units_dir, unit_schema, "unit")
        .unionByName(stream(persons_dir, person_schema, "person"))
        .groupBy(*UNIT_KEY)
        .agg(*[take(column).alias(name) for name, take, column in zip(TIMES, (F.min, F.min, F.max, F.max), ("unit_ts", "person_ts") * 2)])
    )

    def report(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        if is_written(session, f"{out_dir}/reports", batch_id):
            return
        if not is_written(session, f"{out_dir}/seen", batch_id):
            # Brought together by period first: otherwise every task would write a file for every period.
            rows = changed.withColumn(PERIOD, _period(F.col("first_report_ts"))).repartition(PERIOD)
            write_batch(rows, f"{out_dir}/seen", batch_id, partition_by=PERIOD)
        if not is_written(session, f"{out_dir}/stands", batch_id):
            latest = [F.max(F.unix_micros(c)).alias(n) for c, n in (("last_unit_ts", "unit_micros"), ("last_person_ts", "person_micros"))]
            stand = read_batches(session, f"{out_dir}/seen", SEEN, batch_id).agg(*latest)
            write_batch(stand.select(F.lit(batch_id).cast("long").alias("batch"), "*"), f"{out_dir}/stands", batch_id)
        stands = read_batches(session, f"{out_dir}/stands", STANDS)
        before, now = (_both_passed(stands.where(F.col("batch") <= last)) for last in (batch_id - 1, batch_id))
        due = session.createDataFrame([], REPORTS)
        if now is not None:
            due = _due(read_batches(session, f"{out_dir}/seen", SEEN), before, now, days)
        write_batch(due, f"{out_dir}/reports", batch_id)

    with state_in(spark, state_partitions):
        return (
            seen.writeStream.outputMode("update")
            .foreachBatch(report)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )


def missing_person_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """All reports so far: one row per unit, with its first report and the deadline that passed."""
    return read_batches(spark, f"{out_dir}/reports", REPORTS)
