"""Typical and extreme reporting delays per crash month, from summaries that can be combined.

Each month is summarised in a quantile sketch of some tens of kilobytes at most, however many rows it
has. The sketches are stored; those of any months can be merged without the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_SIZE = 4000  # holds ranks to about 0.1 %
SHARES = {"median_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def store_delay_summaries(units: DataFrame, path: str) -> None:
    """Write one summary per crash month: ``crash_month``, ``unit_rows`` and the sketch ``delays``."""
    delay = (F.unix_micros("REPORTED_TS") - F.unix_micros("CRASH_TS")) / 3_600_000_000
    day = F.date_from_unix_date(F.floor(F.unix_micros("CRASH_TS") / 86_400_000_000).cast("int"))  # UTC in any session
    month = F.trunc(day, "month").alias("crash_month")
    rows = units.select(month, delay.alias("hours"))
    summaries = rows.groupBy("crash_month").agg(
        F.count(F.lit(1)).alias("unit_rows"), F.kll_sketch_agg_double("hours", SKETCH_SIZE).alias("delays")
    )
    summaries.write.parquet(path)


def delay_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """The delays of every stored month, and of all months together where ``crash_month`` is NULL."""
    months = spark.read.parquet(path)
    merged = months.agg(
        F.sum("unit_rows").alias("unit_rows"), F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays")
    ).where("unit_rows > 0")
    both = months.unionByName(merged.select(F.lit(None).cast("date").alias("crash_month"), "unit_rows", "delays"))
    quantiles = [F.kll_sketch_get_quantile_double("delays", F.lit(share)).alias(name) for name, share in SHARES.items()]
    return both.select("crash_month", "unit_rows", *quantiles)
