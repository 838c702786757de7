"""A SparkSession set up the way the jobs expect to run.

On a cluster, callers usually bring their own session; the settings that
matter are listed in ``RECOMMENDED_CONF`` and apply there too. Adaptive
execution re-plans joins and partition counts from real shuffle sizes and
splits skewed join partitions, which is how a crash or make holding a large
share of the rows stays spread over many tasks.

Python call-site capture for error messages is switched off: it costs an
extra JVM round trip for every Column function while a plan is built, which
roughly doubles the driver-side cost of building the larger plans.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "crashlens",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
