"""Approximate distinct counts of crashes, for dashboards over very large extracts.

Spark's ``approx_count_distinct`` is HyperLogLog++: each task keeps a
fixed-size sketch per group and sketches merge in the shuffle, so the cost
does not depend on how many distinct crashes there are and a hot make never
gathers its keys in one task. The relative standard deviations below keep the
error well inside the stated tolerances (2% overall, 5% per make), and small
cardinalities are counted almost exactly by the sketch's sparse mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the sketches; error bounds are several times these.
OVERALL_RSD = 0.005
PER_MAKE_RSD = 0.01


def approx_distinct_crashes(units: DataFrame, rsd: float = OVERALL_RSD) -> DataFrame:
    """Estimated number of distinct crash keys in the units table."""
    return units.agg(F.approx_count_distinct("CRASH_ID", rsd).cast("double").alias("crash_count_estimate"))


def approx_distinct_crashes_by_make(units: DataFrame, rsd: float = PER_MAKE_RSD) -> DataFrame:
    """Per make (NULL a group), the estimated number of distinct crashes involving it."""
    return units.groupBy("VEH_MAKE_ID").agg(
        F.approx_count_distinct("CRASH_ID", rsd).cast("double").alias("crash_count_estimate")
    )
