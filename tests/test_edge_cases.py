"""Hand-sized cases for the analyses: thresholds, fan-out, ties, NULLs, empty input."""

from __future__ import annotations

from crashlens.plans import analyses as a
from tests.helpers import charges, damages, persons, rows_of, units


def test_male_deaths_threshold_is_strict_and_sums_the_measure(spark):
    p = persons(
        spark,
        *[dict(CRASH_ID=1, PRSN_NBR=i, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=1) for i in range(3)],
        *[dict(CRASH_ID=2, PRSN_NBR=i, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=1) for i in range(2)],
        dict(CRASH_ID=3, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=3),
        *[dict(CRASH_ID=4, PRSN_NBR=i, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=0) for i in range(3)],
        dict(CRASH_ID=5, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=None),
        dict(CRASH_ID=6, PRSN_GNDR_ID="male", PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=5),
    )
    assert rows_of(a.multi_male_fatality_crashes(p)) == [(2,)]


def test_fatal_no_airbag_counts_every_pair_and_breaks_ties_by_make(spark):
    p = persons(
        spark,
        dict(PRSN_NBR=1, PRSN_INJRY_SEV_ID="KILLED"),
        dict(PRSN_NBR=2, PRSN_INJRY_SEV_ID="KILLED"),
        dict(PRSN_NBR=3, PRSN_INJRY_SEV_ID="KILLED", PRSN_TYPE_ID="DRIVER OF MOTORCYCLE TYPE VEHICLE"),
    )
    u = units(spark, dict(UNIT_NBR=1, VEH_MAKE_ID="KIA"), dict(UNIT_NBR=2, VEH_MAKE_ID="FORD"), dict(UNIT_NBR=3, VEH_MAKE_ID=None))
    assert rows_of(a.fatal_no_airbag_makes(p, u)) == [("FORD", 2), ("KIA", 2), (None, 2)]


def test_hit_and_run_units_count_once_per_unit_row(spark):
    p = persons(spark, dict(PRSN_NBR=1), dict(PRSN_NBR=2))
    u = units(spark, dict(UNIT_NBR=1, VEH_HNR_FL="Y"), dict(UNIT_NBR=2, VEH_HNR_FL="Y"))
    assert rows_of(a.licensed_hit_and_run_units(p, u)) == [(2,)]


def test_null_licence_class_fails_the_negated_test(spark):
    p = persons(spark, dict(DRVR_LIC_CLS_ID=None))
    u = units(spark, dict(VEH_HNR_FL="Y"))
    assert rows_of(a.licensed_hit_and_run_units(p, u)) == [(0,)]


def test_state_without_females_counts_person_rows_and_null_can_win(spark):
    p = persons(
        spark,
        dict(CRASH_ID=1, PRSN_NBR=1, DRVR_LIC_STATE_ID=None),
        dict(CRASH_ID=1, PRSN_NBR=2, DRVR_LIC_STATE_ID=None),
        dict(CRASH_ID=2),
        dict(CRASH_ID=3, PRSN_NBR=1),
        dict(CRASH_ID=3, PRSN_NBR=2),
        dict(CRASH_ID=3, PRSN_NBR=3, PRSN_GNDR_ID="FEMALE"),
        dict(CRASH_ID=4, PRSN_GNDR_ID=None, DRVR_LIC_STATE_ID="Other"),
    )
    assert rows_of(a.top_state_without_females(p)) == [(None, 2)]


def test_injury_ranks_drop_incomplete_rows_and_count_na_as_injury(spark):
    p = persons(spark, dict(PRSN_INJRY_SEV_ID="NA"))
    makes = ["A", "A", "A", "B", "B", "C", "D"]
    u = units(spark, *[dict(UNIT_NBR=i, VEH_MAKE_ID=m) for i, m in enumerate(makes)], dict(UNIT_NBR=9, VEH_MAKE_ID="E", VEH_MOD_ID=None))
    assert rows_of(a.injury_makes_rank_3_to_5(p, u)) == [("C", 1), ("D", 1)]


def test_top_ethnicity_keeps_ties(spark):
    p = persons(spark, dict(PRSN_NBR=1, PRSN_ETHNICITY_ID="WHITE"), dict(PRSN_NBR=2, PRSN_ETHNICITY_ID="HISPANIC"))
    u = units(spark, dict())
    assert sorted(rows_of(a.top_ethnicity_by_body_style(p, u))) == [("VAN", "HISPANIC", 1), ("VAN", "WHITE", 1)]


def test_null_ethnicity_wins_only_when_alone(spark):
    p = persons(spark, dict(PRSN_ETHNICITY_ID=None))
    u = units(spark, dict())
    assert rows_of(a.top_ethnicity_by_body_style(p, u)) == [("VAN", None, 0)]


def test_alcohol_zip_counts_pairs_and_keeps_leading_zero(spark):
    p = persons(spark, dict(PRSN_ALC_RSLT_ID="Positive"), dict(PRSN_NBR=2, PRSN_ALC_RSLT_ID="POSITIVE", DRVR_ZIP="07501"))
    u = units(spark, dict(UNIT_NBR=1), dict(UNIT_NBR=2))
    assert rows_of(a.alcohol_zip_codes(p, u)) == [("07500", 2)]


def test_insured_severe_needs_both_on_one_row_and_no_damage_record(spark):
    u = units(
        spark,
        dict(CRASH_ID=1, VEH_BODY_STYL_ID="PICKUP"),
        dict(CRASH_ID=2, VEH_DMAG_SCL_2_ID="DAMAGED 4"),
        dict(CRASH_ID=3, FIN_RESP_TYPE_ID="CERTIFICATE OF SELF-INSURANCE"),
        dict(CRASH_ID=3, UNIT_NBR=2),
        dict(CRASH_ID=4),
        dict(CRASH_ID=5, FIN_RESP_TYPE_ID="INSURANCE BINDER"),
        dict(CRASH_ID=6, FIN_RESP_TYPE_ID="NA"),
        dict(CRASH_ID=6, UNIT_NBR=2, VEH_DMAG_SCL_1_ID="DAMAGED 3"),
    )
    d = damages(spark, dict(CRASH_ID=4, DAMAGED_PROPERTY=None))
    assert rows_of(a.insured_severe_no_property_damage(u, d)) == [(2,)]


def test_speeding_makes_count_units_of_qualifying_crashes(spark):
    u = units(spark, dict(UNIT_NBR=1), dict(UNIT_NBR=2, VEH_MAKE_ID="KIA", VEH_BODY_STYL_ID="PICKUP", VEH_COLOR_ID="RED"))
    p = persons(spark, dict(PRSN_TYPE_ID="PEDESTRIAN"))
    c = charges(spark, dict(CHARGE="Speeding"), dict(PRSN_NBR=2, CHARGE="Speeding"))
    assert rows_of(a.speeding_makes(p, u, c)) == [("FORD", 1), ("KIA", 1)]


def test_speeding_needs_every_condition(spark):
    u = units(spark, dict())
    p = persons(spark, dict(DRVR_LIC_TYPE_ID="ID CARD"))
    c = charges(spark, dict(CHARGE="Speeding"))
    assert rows_of(a.speeding_makes(p, u, c)) == []


def test_empty_tables(spark):
    p = persons(spark, dict()).limit(0)
    u = units(spark, dict()).limit(0)
    c = charges(spark, dict()).limit(0)
    d = damages(spark, dict()).limit(0)
    assert rows_of(a.multi_male_fatality_crashes(p)) == [(0,)]
    assert rows_of(a.two_wheeler_units(u)) == [(0,)]
    assert rows_of(a.licensed_hit_and_run_units(p, u)) == [(0,)]
    assert rows_of(a.insured_severe_no_property_damage(u, d)) == [(0,)]
    for df in (
        a.fatal_no_airbag_makes(p, u),
        a.top_state_without_females(p),
        a.injury_makes_rank_3_to_5(p, u),
        a.top_ethnicity_by_body_style(p, u),
        a.alcohol_zip_codes(p, u),
        a.speeding_makes(p, u, c),
    ):
        assert rows_of(df) == []
