"""Shared fragments for the reference SQL kept beside each query.

The reference SQL is plain, brute-force SQL over tables registered under
their extract names (``crash_units``, ``crash_persons``, ...). It states what
a query returns in the most literal way (real joins, real pairs,
``NOT EXISTS``), which makes it a good independent check of the Spark plans,
which compute the same answers without materialising pairs.
"""

from __future__ import annotations

from crashlens.functions import vocabulary as v


def sql_list(labels: tuple[str, ...]) -> str:
    """A SQL literal list such as ``('A', 'B')``."""
    quoted = ("'" + label.replace("'", "''") + "'" for label in labels)
    return "(" + ", ".join(quoted) + ")"


CAR_STYLES = sql_list(v.CAR_BODY_STYLES)
DRIVER_TYPES = sql_list(v.DRIVER_TYPES)
SEVERE_RATINGS = sql_list(v.SEVERE_DAMAGE_RATINGS)


def licensed(alias: str = "") -> str:
    """SQL condition for a person holding a valid licence."""
    p = f"{alias}." if alias else ""
    return (
        f"{p}DRVR_LIC_TYPE_ID IN {sql_list(v.VALID_LICENCE_TYPES)} "
        f"AND {p}DRVR_LIC_CLS_ID IS NOT NULL "
        f"AND {p}DRVR_LIC_CLS_ID NOT IN {sql_list(v.INVALID_LICENCE_CLASSES)}"
    )


def injured(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return (
        f"{p}PRSN_INJRY_SEV_ID IS NOT NULL "
        f"AND {p}PRSN_INJRY_SEV_ID NOT IN {sql_list(v.NOT_INJURED_SEVERITIES)}"
    )


UNIT_COLUMNS = (
    "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_MOD_YEAR", "VEH_MAKE_ID", "VEH_MOD_ID",
    "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_HNR_FL", "FIN_RESP_TYPE_ID",
    "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID", "CRASH_TS", "REPORTED_TS",
)


def all_present(columns: tuple[str, ...], alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return " AND ".join(f"{p}{c} IS NOT NULL" for c in columns)
