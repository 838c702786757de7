"""Header CSV extracts in, CSV answers out.

Crash-records offices deliver header CSV files. Reading them by header name
(never by position) and casting known columns with ``try_cast`` keeps the
loads safe against reordered columns and junk values, and keeps text that
looks numeric (ZIP codes with leading zeros) as text.

Writing uses options that make the files read back unchanged: values are not
trimmed, quotes are doubled, and timestamps keep their microseconds and
offset.

Text may hold line breaks (charge narratives), so files are read in
multi-line mode by default: a quoted value may then span lines. Spark cannot
split a single file in that mode, so parallelism comes from the number of
files, and tables are written in files of limited length; pass ``multi_line=False``
for extracts known to have no line breaks to let Spark split very large files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources import tables as t

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    # A file of a folder whose header differs from the first one's fails instead of being read by position.
    "enforceSchema": "false",
}

ROWS_PER_FILE = 500_000  # one task reads a whole file

# Columns each extract must carry for the analyses to run.
REQUIRED_COLUMNS = {
    t.PERSONS: (
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_ETHNICITY_ID",
        "PRSN_GNDR_ID", "PRSN_AIRBAG_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID",
        "DRVR_LIC_CLS_ID", "DRVR_ZIP", "DEATH_CNT", "PRSN_AGE", "PRSN_REST_ID", "PRSN_HELMET_ID", "CRASH_TS",
        "REPORTED_TS",
    ),
    t.UNITS: (
        "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID",
        "VEH_HNR_FL", "FIN_RESP_TYPE_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID",
        "CRASH_TS", "REPORTED_TS",
    ),
    t.CHARGES: ("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR", "REPORTED_TS"),
    t.DAMAGES: ("CRASH_ID", "REPORTED_TS"),
    t.RESTRICTIONS: ("CRASH_ID", "UNIT_NBR", "DRVR_LIC_RESTRIC_ID"),
    t.ENDORSEMENTS: ("CRASH_ID", "UNIT_NBR", "DRVR_LIC_ENDORS_ID"),
}

# Types of the codebook's non-text columns; every other column is text.
KNOWN_TYPES = {
    "CRASH_ID": T.LongType(),
    "UNIT_NBR": T.LongType(),
    "PRSN_NBR": T.LongType(),
    "DEATH_CNT": T.LongType(),
    "PRSN_AGE": T.LongType(),
    "VEH_MOD_YEAR": T.LongType(),
    "PRSN_BAC_TEST_RSLT": T.DoubleType(),
    "CRASH_TS": T.TimestampType(),
    "REPORTED_TS": T.TimestampType(),
}


def scan_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    infer_schema: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or folder, optionally inferring column types.

    Inference costs an extra pass over the data and turns ZIP codes into
    numbers; extracts with a known layout should use ``load_crash_csvs``.
    """
    return (
        spark.read.options(**{**CSV_OPTIONS, "header": str(header).lower()})
        .option("inferSchema", str(infer_schema).lower())
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )


def _as_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )


def read_csv_as(
    spark: SparkSession, path: str, schema: T.StructType, table: str = "table", multi_line: bool = True
) -> DataFrame:
    """Read a header CSV by column name into ``schema``; bad values become NULL."""
    raw = _as_text(spark, path, multi_line)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{table} at {path} lacks column {missing[0]}")
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_crash_csv(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Read one crash extract from header CSV, checking its required columns.

    Every column of the file is kept, in the file's order; known numeric and
    time columns are cast, the rest stay text.
    """
    raw = _as_text(spark, path, multi_line)
    for column in REQUIRED_COLUMNS[table]:
        if column not in raw.columns:
            raise ValueError(f"{table} at {path} lacks required column {column}")
    return raw.select(
        *[
            F.col(c).try_cast(KNOWN_TYPES[c]).alias(c) if c in KNOWN_TYPES else F.col(c)
            for c in raw.columns
        ]
    )


def load_crash_csvs(
    spark: SparkSession, paths: Mapping[str, str], multi_line: bool = True
) -> t.CrashTables:
    """Load extracts from a mapping of short names (persons, units, ...) to CSV paths."""
    unknown = sorted(set(paths) - set(t.SHORT_NAMES))
    if unknown:
        raise ValueError(f"unknown table name {unknown[0]}; expected one of {sorted(t.SHORT_NAMES)}")
    loaded = {
        short: read_crash_csv(spark, path, t.SHORT_NAMES[short], multi_line)
        for short, path in paths.items()
    }
    return t.CrashTables(**loaded)


def table_row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _mode(replace: bool) -> str:
    # Replacing deletes the folder's old files, so callers opt in, and only
    # for folders their own run created; otherwise an existing folder is an error.
    return "overwrite" if replace else "errorifexists"


def write_csv_table(df: DataFrame, path: str, single_file: bool = False, replace: bool = False) -> None:
    """Write a header CSV folder; with ``replace`` a second write replaces the first."""
    out = df.coalesce(1) if single_file else df
    most = 0 if single_file else ROWS_PER_FILE  # 0: no limit
    out.write.mode(_mode(replace)).options(**CSV_OPTIONS).option("maxRecordsPerFile", most).csv(path)


def write_count_line(count_df: DataFrame, path: str, count_col: str = "count", replace: bool = False) -> None:
    """Save a one-row count as the single headerless line ``count,<n>``."""
    line = count_df.select(F.lit("count").alias("label"), F.col(count_col).cast("string").alias("value"))
    line.coalesce(1).write.mode(_mode(replace)).option("header", "false").csv(path)


def read_count_line(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``write_count_line`` back, as text, into (label, value)."""
    parts = F.split(F.col("value"), ",", 2)
    return spark.read.text(path).select(
        parts.getItem(0).alias("label"), parts.getItem(1).cast("bigint").alias("value")
    )
