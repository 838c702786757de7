"""Output folders of stream batches, each written exactly once.

A batch writes a new folder named after its number. Only folders with Spark's
commit marker count, so a write that a stop cut short is ignored, and a batch
that is replayed after its commit writes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.sources.folders import COMMIT_MARKER, matching_parents


BATCH = "_batch"  # names the folders; not a column of the rows
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_in(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Streams first started in this block keep their state in so many partitions; None: as the session says.

    Each batch writes files for every partition, even if nothing in it changed, so
    small state is best kept in few. The number holds for the life of a checkpoint.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions or before))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def _prefix(batch_id: int) -> str:
    return f"{BATCH}=b{batch_id:010d}_"


def is_written(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether a batch was committed; looks at folders of this batch only."""
    return bool(matching_parents(spark, f"{root.rstrip('/')}/{_prefix(batch_id)}*/{COMMIT_MARKER}"))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{root.rstrip('/')}/{_prefix(batch_id)}{uuid.uuid4().hex}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame:
    """The rows of all committed batches, or of one, by a single reader; none before the first."""
    prefix = f"{BATCH}=" if batch_id is None else _prefix(batch_id)
    folders = matching_parents(spark, f"{root.rstrip('/')}/{prefix}*/{COMMIT_MARKER}")
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", root).schema(schema).parquet(*folders).select(*schema.fieldNames())
