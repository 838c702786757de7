"""Relational shapes the analyses share.

Each helper is a short composition of DataFrame operators, written so that
Catalyst can plan it well at any size:

* orderings are total (count descending, then the key ascending with NULL
  last), so a limit always returns the same rows;
* top-N lists end in ``orderBy(...).limit(n)``, planned as a bounded
  ``TakeOrderedAndProject`` rather than a global sort;
* semi and anti joins are written as such, never as an inner join to a
  ``distinct`` key set: an aggregate on one side would keep Spark from
  splitting a crash with very many rows over several tasks;
* only lists whose size is fixed by a ``limit`` are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CRASH_KEY = "CRASH_ID"


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def by_count_then_key(count_col: str, keys: str | Sequence[str]) -> list[Column]:
    """Largest count first; ties by key ascending, NULL keys last."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in _names(keys)]


def count_rows_by(df: DataFrame, keys: str | Sequence[str], count_col: str) -> DataFrame:
    """Rows per key, NULL a key like any other, repeated rows counted."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(count_col))


def top_by_count(df: DataFrame, count_col: str, keys: str | Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows with the largest count, in that order."""
    return df.orderBy(*by_count_then_key(count_col, keys)).limit(n)


def slice_by_count(
    df: DataFrame, count_col: str, keys: str | Sequence[str], first: int, last: int
) -> DataFrame:
    """Rows at positions ``first`` to ``last`` (1-based) of the count order."""
    return df.orderBy(*by_count_then_key(count_col, keys)).offset(first - 1).limit(last - first + 1)


def with_positions(
    df: DataFrame, count_col: str, keys: str | Sequence[str], position_col: str = "position"
) -> DataFrame:
    """Number rows 1, 2, ... in count order, tied rows taking distinct positions.

    A global numbering needs one ordered pass, so this is meant for
    aggregated results whose keys are codebook labels (makes, states,
    colours), never for row-level data.
    """
    order = Window.orderBy(*by_count_then_key(count_col, keys))
    return df.select(F.row_number().over(order).alias(position_col), *df.columns)


def top_per_group(
    df: DataFrame, group_cols: str | Sequence[str], count_col: str
) -> DataFrame:
    """Rows whose count equals the largest count of their group; ties are kept.

    ``rank() == 1`` is planned as a window group limit, applied partially
    before the shuffle, so a huge group is cut down where it is read.
    """
    w = Window.partitionBy(*_names(group_cols)).orderBy(F.col(count_col).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _in_order(joined: DataFrame, columns: list[str]) -> DataFrame:
    """``joined`` with ``columns`` in order; a join on keys moves them to the front."""
    return joined if joined.columns == columns else joined.select(*columns)


def keep_keys_present(
    df: DataFrame, other: DataFrame, keys: str | Sequence[str] = CRASH_KEY
) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other``, each row at most once."""
    keys = _names(keys)
    return _in_order(df.join(other.select(*keys), on=keys, how="left_semi"), df.columns)


def drop_keys_present(
    df: DataFrame, other: DataFrame, keys: str | Sequence[str] = CRASH_KEY
) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other``.

    A NULL key matches nothing, so a row with one is kept.
    """
    keys = _names(keys)
    return _in_order(df.join(other.select(*keys), on=keys, how="left_anti"), df.columns)


def keep_top_values(
    df: DataFrame, top: DataFrame, column: str
) -> DataFrame:
    """Rows whose ``column`` is among the values of a short, limited list.

    ``top`` must come from a ``limit``; its size is bounded by construction,
    so it is broadcast and the large side is filtered without a shuffle.
    """
    listed = F.broadcast(top.select(column).where(F.col(column).isNotNull()))
    return _in_order(df.join(listed, on=column, how="left_semi"), df.columns)


def count_pairs(
    left: DataFrame,
    right: DataFrame,
    left_by: str | Sequence[str],
    right_by: str | Sequence[str],
    count_col: str,
    key: str | Sequence[str] = CRASH_KEY,
) -> DataFrame:
    """Number of (left row, right row) pairs with equal keys, per group.

    The answer equals grouping an inner join of the two sides, but no pair is
    ever produced: each side is first counted per key and group, the counts
    are joined, and their products are summed. A crash with ``p`` person rows
    and ``u`` unit rows costs one row per distinct label on each side instead
    of ``p * u`` rows, so a pile-up holding a large share of the data cannot
    blow up or skew the join.
    """
    keys = _names(key)
    left_by, right_by = _names(left_by), _names(right_by)
    lc = left.groupBy(*keys, *left_by).agg(F.count(F.lit(1)).alias("_left_rows"))
    rc = right.groupBy(*keys, *right_by).agg(F.count(F.lit(1)).alias("_right_rows"))
    return (
        lc.join(rc, on=keys, how="inner")
        .groupBy(*left_by, *right_by)
        .agg(F.sum(F.col("_left_rows") * F.col("_right_rows")).alias(count_col))
    )


def total_or_zero(df: DataFrame, measure: str, out_col: str = "count") -> DataFrame:
    """One row holding the sum of ``measure`` over ``df``, 0 for no rows."""
    return df.agg(F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias(out_col))


def row_count(df: DataFrame, out_col: str = "count") -> DataFrame:
    """One row holding the number of rows of ``df``; 0 when it is empty."""
    return df.agg(F.count(F.lit(1)).alias(out_col))
