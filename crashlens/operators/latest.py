"""Latest row per key: the merge rule of the current-state tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "REPORTED_TS") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Written as ``max(struct(order_col, other columns...))`` per key: an
    aggregate, so each task reduces its rows per key before the shuffle and
    a key repeated millions of times never gathers in one place. The struct
    comparison breaks ties on the remaining columns, so the choice among rows
    sharing the latest time is deterministic and exact repeats collapse.
    """
    keys = list(keys)
    rest = [order_col] + [c for c in df.columns if c not in keys and c != order_col]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_latest"))
    return latest.select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in rest]).select(
        *df.columns
    )
