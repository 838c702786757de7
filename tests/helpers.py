"""Row comparison and hand-made extract rows for the tests.

Every row built here is made up for the tests: makes, states, ZIP codes and
charges are invented values in the extracts' layout.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

PERSON_SCHEMA = (
    "CRASH_ID bigint, UNIT_NBR bigint, PRSN_NBR bigint, PRSN_TYPE_ID string, PRSN_INJRY_SEV_ID string, "
    "PRSN_AGE bigint, PRSN_ETHNICITY_ID string, PRSN_GNDR_ID string, PRSN_REST_ID string, "
    "PRSN_AIRBAG_ID string, PRSN_HELMET_ID string, PRSN_ALC_RSLT_ID string, PRSN_BAC_TEST_RSLT double, "
    "PRSN_DRG_RSLT_ID string, DRVR_LIC_TYPE_ID string, DRVR_LIC_STATE_ID string, DRVR_LIC_CLS_ID string, "
    "DRVR_ZIP string, DEATH_CNT bigint, CRASH_TS timestamp, REPORTED_TS timestamp"
)
UNIT_SCHEMA = (
    "CRASH_ID bigint, UNIT_NBR bigint, UNIT_DESC_ID string, VEH_MOD_YEAR bigint, VEH_MAKE_ID string, "
    "VEH_MOD_ID string, VEH_BODY_STYL_ID string, VEH_COLOR_ID string, VEH_LIC_STATE_ID string, "
    "VEH_HNR_FL string, FIN_RESP_TYPE_ID string, VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string, "
    "CONTRIB_FACTR_1_ID string, CRASH_TS timestamp, REPORTED_TS timestamp"
)
CHARGE_SCHEMA = "CRASH_ID bigint, UNIT_NBR bigint, PRSN_NBR bigint, CHARGE string, CITATION_NBR string, REPORTED_TS timestamp"
DAMAGE_SCHEMA = "CRASH_ID bigint, DAMAGED_PROPERTY string, REPORTED_TS timestamp"

T0 = dt.datetime(2022, 3, 1, 8, 0, 0)
T1 = dt.datetime(2022, 3, 2, 9, 30, 0, 123456)

PERSON_DEFAULTS = dict(
    CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1, PRSN_TYPE_ID="DRIVER", PRSN_INJRY_SEV_ID="NOT INJURED", PRSN_AGE=40,
    PRSN_ETHNICITY_ID="WHITE", PRSN_GNDR_ID="MALE", PRSN_REST_ID="SHOULDER & LAP BELT",
    PRSN_AIRBAG_ID="NOT DEPLOYED", PRSN_HELMET_ID="NOT APPLICABLE", PRSN_ALC_RSLT_ID="NA",
    PRSN_BAC_TEST_RSLT=None, PRSN_DRG_RSLT_ID="NA", DRVR_LIC_TYPE_ID="DRIVER LICENSE",
    DRVR_LIC_STATE_ID="Texas", DRVR_LIC_CLS_ID="CLASS C", DRVR_ZIP="07500", DEATH_CNT=0,
    CRASH_TS=T0, REPORTED_TS=T1,
)
UNIT_DEFAULTS = dict(
    CRASH_ID=1, UNIT_NBR=1, UNIT_DESC_ID="MOTOR VEHICLE", VEH_MOD_YEAR=2018, VEH_MAKE_ID="FORD",
    VEH_MOD_ID="F-150", VEH_BODY_STYL_ID="VAN", VEH_COLOR_ID="WHI", VEH_LIC_STATE_ID="S0", VEH_HNR_FL="N",
    FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE", VEH_DMAG_SCL_1_ID="DAMAGED 5",
    VEH_DMAG_SCL_2_ID="DAMAGED 5", CONTRIB_FACTR_1_ID="NA", CRASH_TS=T0, REPORTED_TS=T1,
)
CHARGE_DEFAULTS = dict(CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1, CHARGE="NO INSURANCE", CITATION_NBR="C1", REPORTED_TS=T1)
DAMAGE_DEFAULTS = dict(CRASH_ID=1, DAMAGED_PROPERTY="FENCE", REPORTED_TS=T1)


def _rows(spark: SparkSession, schema: str, defaults: dict, changes: list[dict]) -> DataFrame:
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    data = [tuple({**defaults, **change}[n] for n in names) for change in changes]
    return spark.createDataFrame(data, schema)


def persons(spark, *changes) -> DataFrame:
    return _rows(spark, PERSON_SCHEMA, PERSON_DEFAULTS, list(changes))


def units(spark, *changes) -> DataFrame:
    return _rows(spark, UNIT_SCHEMA, UNIT_DEFAULTS, list(changes))


def charges(spark, *changes) -> DataFrame:
    return _rows(spark, CHARGE_SCHEMA, CHARGE_DEFAULTS, list(changes))


def damages(spark, *changes) -> DataFrame:
    return _rows(spark, DAMAGE_SCHEMA, DAMAGE_DEFAULTS, list(changes))


def _norm(x):
    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(x, float):
        return None if math.isnan(x) else round(x, 9)
    return x


def bag(rows) -> list:
    """Rows as a sorted list of tuples, for order-insensitive comparison."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
