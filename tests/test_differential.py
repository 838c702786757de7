"""Every query with reference SQL, on randomly generated extracts, against DuckDB.

The extracts are made up for the test: few crash keys so that crashes collide,
NULLs in every column but the keys promised filled, exact repeats, and labels
drawn from the values the predicates test plus near misses ('male', ' MALE',
'POSITIVE', 'INSURANCE BINDER', ...).
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from crashlens.sources.tables import CHARGES, DAMAGES, ENDORSEMENTS, PERSONS, RESTRICTIONS, UNITS
from tests.conftest import duck_for
from tests.helpers import CHARGE_SCHEMA, DAMAGE_SCHEMA, PERSON_SCHEMA, UNIT_SCHEMA, bag, rows_of
from tests.test_reference_sql import CASES

# Queries whose answer is fixed by the tables alone (file-writing jobs are covered elsewhere).
SKIP = {"crash_report_batch", "crash_csv_roundtrip", "scalar_answer_write"}

CHOICES = {
    "PRSN_TYPE_ID": ["DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE", "PEDESTRIAN", "driver"],
    "PRSN_INJRY_SEV_ID": ["KILLED", "NOT INJURED", "UNKNOWN", "NA", "POSSIBLE INJURY", "killed"],
    "PRSN_GNDR_ID": ["MALE", "FEMALE", "UNKNOWN", "male", " MALE"],
    "PRSN_AIRBAG_ID": ["NOT DEPLOYED", "DEPLOYED, FRONT", "NA"],
    "PRSN_ALC_RSLT_ID": ["Positive", "POSITIVE", "Negative", "NA"],
    "PRSN_ETHNICITY_ID": ["WHITE", "HISPANIC", "BLACK", "NA"],
    "DRVR_LIC_TYPE_ID": ["DRIVER LICENSE", "COMMERCIAL DRIVER LIC.", "ID CARD", "UNLICENSED"],
    "DRVR_LIC_CLS_ID": ["CLASS C", "UNLICENSED", "UNKNOWN", "NA", "unknown"],
    "DRVR_LIC_STATE_ID": ["Harwick", "Other", "NA"],
    "DRVR_ZIP": ["07501", "7501", " 07501", "07502-1234", ""],
    "VEH_BODY_STYL_ID": ["PASSENGER CAR, 4-DOOR", "SPORT UTILITY VEHICLE", "VAN", "MOTORCYCLE", "POLICE MOTORCYCLE", "PICKUP", "NA"],
    "VEH_MAKE_ID": ["FORD", "KIA", "JEEP", "NA"],
    "VEH_COLOR_ID": ["WHI", "BLK", "RED", "99"],
    "VEH_LIC_STATE_ID": ["HX", "DX", "NA", "UN"],
    "VEH_HNR_FL": ["Y", "N", "y"],
    "FIN_RESP_TYPE_ID": ["PROOF OF LIABILITY INSURANCE", "CERTIFICATE OF SELF-INSURANCE", "INSURANCE BINDER", "NA"],
    "VEH_DMAG_SCL_1_ID": ["DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST", "DAMAGED 4", "NA"],
    "VEH_DMAG_SCL_2_ID": ["DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST", "DAMAGED 4", "NA"],
    "CONTRIB_FACTR_1_ID": ["UNDER INFLUENCE - ALCOHOL", "HAD BEEN DRINKING", "NA"],
    "CHARGE": ["Speeding", "FAIL TO CONTROL SPEED", "spéeding", "NO INSURANCE", "DWI"],
    "DRVR_LIC_RESTRIC_ID": ["CORRECTIVE LENSES", "NONE", "NA"],
    "DRVR_LIC_ENDORS_ID": ["NONE", "TANK VEHICLE", "NA"],
}
FILLED = {"CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CRASH_TS", "REPORTED_TS"}
BASE = dt.datetime(2022, 1, 1)


def _value(rng: random.Random, name: str, kind: str):
    if name == "CRASH_ID":
        return rng.randint(1, 6)
    if name in ("UNIT_NBR", "PRSN_NBR"):
        return rng.randint(1, 3)
    if name not in FILLED and rng.random() < 0.12:
        return None
    if name in CHOICES:
        return rng.choice(CHOICES[name])
    if kind == "timestamp":
        return BASE + dt.timedelta(days=rng.randint(0, 90), microseconds=rng.randint(0, 10**6))
    if kind == "bigint":
        return rng.randint(0, 3)
    if kind == "double":
        return rng.random()
    return rng.choice(["x", "y"])


def _table(spark, rng, schema: str, n: int):
    fields = [part.strip().split(" ") for part in schema.split(",")]
    rows = [tuple(_value(rng, name, kind) for name, kind in fields) for _ in range(n)]
    rows += rng.sample(rows, k=min(len(rows), 3))  # exact repeats
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module", params=[11, 37])
def random_dataset(request, spark):
    from crashlens import workspace

    rng = random.Random(request.param)
    root = workspace.fresh_dir(spark, "differential")
    schemas = {
        UNITS: (UNIT_SCHEMA, 40), PERSONS: (PERSON_SCHEMA, 40), CHARGES: (CHARGE_SCHEMA, 20),
        DAMAGES: (DAMAGE_SCHEMA, 4),
        RESTRICTIONS: ("CRASH_ID bigint, UNIT_NBR bigint, DRVR_LIC_RESTRIC_ID string", 10),
        ENDORSEMENTS: ("CRASH_ID bigint, UNIT_NBR bigint, DRVR_LIC_ENDORS_ID string", 10),
    }
    for table, (schema, n) in schemas.items():
        _table(spark, rng, schema, n).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    local = root[len("file:"):] if root.startswith("file:") else root
    return root, duck_for(local)


@pytest.mark.parametrize("name", sorted(set(CASES) - SKIP))
def test_random_extracts_match_reference_sql(spark, random_dataset, name):
    root, con = random_dataset
    job, sql = CASES[name]
    got = rows_of(job(spark, root))
    assert bag(got) == bag(con.execute(sql).fetchall())
