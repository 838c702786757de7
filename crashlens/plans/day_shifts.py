"""Days on which a state's daily number of crashes moved lastingly to another level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.grouped_counts import utc_day


def level_stretches(counts: np.ndarray) -> list[tuple[int, int]]:
    """Cut daily counts into stretches of one Poisson level each, at the least total cost.

    A stretch of ``d`` days with the sum ``S`` costs ``3 ln(n) - 2 S ln(S / d)``. The best cut up to
    each day extends the best cut up to an earlier one. Days that can't begin the last
    stretch of any later best cut are left out on the way. Returns (first, past the last) positions.
    """
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)])
    fee = 3 * math.log(n)
    best, begun = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int64)
    starts = np.array([0])
    for end in range(1, n + 1):
        total = sums[end] - sums[starts]
        cost = best[starts] - 2 * total * np.log(np.maximum(total, 1) / (end - starts))
        least = int(np.argmin(cost))
        best[end], begun[end] = cost[least] + fee, starts[least]
        starts = np.append(starts[cost <= best[end]], end)
    cuts, end = [], n
    while end:
        cuts.append((int(begun[end]), end))
        end = int(begun[end])
    return cuts[::-1]


def crash_day_shifts(units: DataFrame) -> DataFrame:
    """One row per state and stretch of days with a steady number of crashes.

    Spark counts the distinct crashes per state and day; what one task then cuts is one
    state's calendar, a number per day. Every ``first_day`` but a state's earliest is a shift.
    """
    days = units.select("VEH_LIC_STATE_ID", "CRASH_ID", F.unix_date(utc_day("CRASH_TS")).alias("day"))
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, n = (span.first, span.last - span.first + 1) if span.first is not None else (0, 0)

    def cut(state: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(n, dtype=np.int64)
        counts[state["day"].to_numpy() - first] = state["crashes"]
        cuts = level_stretches(counts)
        return pd.DataFrame(
            {
                "VEH_LIC_STATE_ID": state["VEH_LIC_STATE_ID"].iloc[0],
                "first": [first + begin for begin, _ in cuts],
                "last": [first + end - 1 for _, end in cuts],
                "crashes": [int(counts[begin:end].sum()) for begin, end in cuts],
            }
        )

    daily = (
        days.where(F.col("VEH_LIC_STATE_ID").isNotNull())
        .groupBy("VEH_LIC_STATE_ID", "day")
        .agg(F.count_distinct("CRASH_ID").alias("crashes"))
    )
    stretches = daily.groupBy("VEH_LIC_STATE_ID").applyInPandas(
        cut, "VEH_LIC_STATE_ID string, first int, last int, crashes bigint"
    )
    return stretches.select(
        "VEH_LIC_STATE_ID",
        F.date_from_unix_date("first").alias("first_day"),
        F.date_from_unix_date("last").alias("last_day"),
        "crashes",
        (F.col("crashes") / (F.col("last") - F.col("first") + 1)).alias("daily_mean"),
    )
