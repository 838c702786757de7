"""The codebook labels, stated literally: the reference SQL shares the library's lists."""

from __future__ import annotations

from crashlens.functions import vocabulary as v


def test_labels():
    assert v.CAR_BODY_STYLES == (
        "PASSENGER CAR, 4-DOOR", "PASSENGER CAR, 2-DOOR", "SPORT UTILITY VEHICLE", "VAN", "POLICE CAR/TRUCK",
        "NEV-NEIGHBORHOOD ELECTRIC VEHICLE",
    )
    assert v.DRIVER_TYPES == ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")
    assert v.VALID_LICENCE_TYPES == ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
    assert v.INVALID_LICENCE_CLASSES == ("UNLICENSED", "UNKNOWN")
    assert v.NOT_INJURED_SEVERITIES == ("NOT INJURED", "UNKNOWN")
    assert v.SEVERE_DAMAGE_RATINGS == ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")
    assert (v.TWO_WHEELER_MARK, v.INSURANCE_SUFFIX, v.SPEED_MARK, v.ALCOHOL_MARK) == (
        "MOTORCYCLE", "INSURANCE", "SPEED", "ALCOHOL",
    )
