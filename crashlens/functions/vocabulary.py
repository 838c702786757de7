"""Codebook labels and the named predicates every analysis shares.

Labels are compared exactly: case-sensitive, never trimmed. Placeholder text
such as ``NA``, ``UNKNOWN`` or ``NOT REPORTED`` is an ordinary value. A NULL
input fails every predicate here, including the negated ones, so each negated
test states its ``isNotNull`` explicitly instead of relying on three-valued
logic inside ``where``.

All predicates are built-in Column expressions, so they stay inside
whole-stage code generation and, where Spark can, reach the Parquet scan as
pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body styles counted as cars, as the codebook labels them.
CAR_BODY_STYLES = (
    "PASSENGER CAR, 4-DOOR",
    "PASSENGER CAR, 2-DOOR",
    "SPORT UTILITY VEHICLE",
    "VAN",
    "POLICE CAR/TRUCK",
    "NEV-NEIGHBORHOOD ELECTRIC VEHICLE",
)

# Person types that drive a vehicle: a driver, and a motorcycle driver.
DRIVER_TYPES = ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")

# Licence types that allow driving, and licence classes that do not count.
VALID_LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
INVALID_LICENCE_CLASSES = ("UNLICENSED", "UNKNOWN")

# Injury severities that mean no injury was recorded.
NOT_INJURED_SEVERITIES = ("NOT INJURED", "UNKNOWN")

# Damage ratings above 4, the "severe" end of the scale.
SEVERE_DAMAGE_RATINGS = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

TWO_WHEELER_MARK = "MOTORCYCLE"
INSURANCE_SUFFIX = "INSURANCE"
SPEED_MARK = "SPEED"
ALCOHOL_MARK = "ALCOHOL"


def _not_in(column: str, labels: tuple[str, ...]) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*labels)


def is_car() -> Column:
    """Unit is one of the six car body styles."""
    return F.col("VEH_BODY_STYL_ID").isin(*CAR_BODY_STYLES)


def is_two_wheeler() -> Column:
    """Body style mentions a motorcycle anywhere (``POLICE MOTORCYCLE`` too)."""
    return F.col("VEH_BODY_STYL_ID").contains(TWO_WHEELER_MARK)


def is_hit_and_run() -> Column:
    return F.col("VEH_HNR_FL") == "Y"


def is_insured() -> Column:
    """Cover type ends with ``INSURANCE`` (self-insurance included)."""
    return F.col("FIN_RESP_TYPE_ID").endswith(INSURANCE_SUFFIX)


def is_severely_damaged() -> Column:
    """Both damage ratings are 5 or above, on the same unit row."""
    return F.col("VEH_DMAG_SCL_1_ID").isin(*SEVERE_DAMAGE_RATINGS) & F.col(
        "VEH_DMAG_SCL_2_ID"
    ).isin(*SEVERE_DAMAGE_RATINGS)


def has_alcohol_factor() -> Column:
    """The unit's first contributing factor names alcohol."""
    return F.col("CONTRIB_FACTR_1_ID").contains(ALCOHOL_MARK)


def is_male() -> Column:
    return F.col("PRSN_GNDR_ID") == "MALE"


def is_female() -> Column:
    return F.col("PRSN_GNDR_ID") == "FEMALE"


def is_killed() -> Column:
    return F.col("PRSN_INJRY_SEV_ID") == "KILLED"


def is_injured() -> Column:
    """Any recorded injury or death; ``NA`` counts, NULL does not."""
    return _not_in("PRSN_INJRY_SEV_ID", NOT_INJURED_SEVERITIES)


def is_driver() -> Column:
    """Exactly ``DRIVER``: motorcycle drivers are excluded."""
    return F.col("PRSN_TYPE_ID") == "DRIVER"


def is_any_driver() -> Column:
    """A driver of any vehicle, motorcycles included."""
    return F.col("PRSN_TYPE_ID").isin(*DRIVER_TYPES)


def airbag_not_deployed() -> Column:
    return F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED"


def has_valid_licence_class() -> Column:
    """Licence class is known and not unlicensed."""
    return _not_in("DRVR_LIC_CLS_ID", INVALID_LICENCE_CLASSES)


def is_licensed() -> Column:
    """Holds a driving licence of a valid type and a valid class."""
    return F.col("DRVR_LIC_TYPE_ID").isin(*VALID_LICENCE_TYPES) & has_valid_licence_class()


def is_alcohol_positive() -> Column:
    """Alcohol test result is exactly ``Positive`` (``POSITIVE`` does not match)."""
    return F.col("PRSN_ALC_RSLT_ID") == "Positive"


def is_speeding_charge() -> Column:
    """Charge text, upper-cased by Unicode case mapping, mentions ``SPEED``."""
    return F.upper(F.col("CHARGE")).contains(SPEED_MARK)


def is_fatal_unprotected_driver() -> Column:
    """A driver (not of a motorcycle) who was killed with the airbag not deployed."""
    return is_driver() & is_killed() & airbag_not_deployed()
