"""Injury shares, level shifts and the public release against brute force; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import day_shifts, grouped_counts, injury_shares, public_release
from tests import helpers as h


def log_likelihood(makes, a, b):
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(beta(k + a, n - k + b) - beta(a, b) for n, k in makes)


def fitted(makes):
    n, k = (np.array(x, dtype=float) for x in zip(*makes))
    return injury_shares.fit_beta(n, k, np.ones(len(makes)))


def test_no_other_beta_distribution_is_likelier():
    chance = np.random.default_rng(4)
    for strength in (0.5, 8.0, 300.0):
        rates = chance.beta(0.3 * strength, 0.7 * strength, 40)
        sizes = chance.integers(1, 3000, 40)
        makes = [(int(n), int(chance.binomial(n, p))) for n, p in zip(sizes, rates)]
        mean, found = fitted(makes)
        best = log_likelihood(makes, found * mean, found * (1 - mean))
        for s in np.geomspace(found / 50, found * 50, 41):
            for m in np.linspace(0.02, 0.98, 49):
                assert log_likelihood(makes, s * m, s * (1 - m)) <= best + 1e-7
        for s, m in ((found * 1.001, mean), (found / 1.001, mean), (found, mean * 1.001), (found, mean / 1.001)):
            assert log_likelihood(makes, s * m, s * (1 - m)) <= best + 1e-9


def test_likelihoods_without_a_greatest_value_give_their_limits():
    assert fitted([(5, 0), (9, 0)]) == (0.0, math.inf)
    assert fitted([(5, 5), (9, 9)]) == (1.0, math.inf)
    assert fitted([(5, 5), (9, 0)])[1] == 0.0
    mean, strength = fitted([(100, 30), (200, 60), (50, 15)])
    assert math.isinf(strength) and abs(mean - 0.3) < 1e-9


def test_persons_count_once_under_every_make_of_their_unit(spark):
    units = h.units(
        spark, dict(VEH_MAKE_ID="KIA"), dict(VEH_MAKE_ID="KIA"), dict(VEH_MAKE_ID=None),
        dict(UNIT_NBR=2, VEH_MAKE_ID="KIA"), dict(UNIT_NBR=3, VEH_MAKE_ID="BMW"),
    )
    persons = h.persons(
        spark, dict(PRSN_INJRY_SEV_ID="KILLED"), dict(PRSN_INJRY_SEV_ID=None), dict(PRSN_NBR=2),
        dict(UNIT_NBR=2, PRSN_INJRY_SEV_ID="NA"), dict(UNIT_NBR=2, PRSN_NBR=2, PRSN_INJRY_SEV_ID="UNKNOWN"), dict(UNIT_NBR=9),
    )
    rows = injury_shares.makes_with_unusual_injury_share(persons, units)
    assert h.bag(rows.collect()) == h.bag([("KIA", 4, 2, 0.5, 0.5), (None, 2, 1, 0.5, 0.5)])
    assert injury_shares.makes_with_unusual_injury_share(persons, units.limit(0)).count() == 0


def least_cost(counts):
    """The least total cost over all ways to cut the days."""
    n, best = len(counts), [0.0]
    for end in range(1, n + 1):
        options = []
        for start in range(end):
            total = sum(counts[start:end])
            fit = 2 * total * math.log(total / (end - start)) if total else 0
            options.append(best[start] + 3 * math.log(n) - fit)
        best.append(min(options))
    return best[-1]


def test_stretches_have_the_least_cost():
    chance = np.random.default_rng(9)
    for levels in ([4], [0], [2, 9], [0, 3, 0], [5, 6, 20, 1]):
        counts = np.concatenate([chance.poisson(level, 30) for level in levels])
        cuts = day_shifts.level_stretches(counts)
        assert [cuts[0][0], cuts[-1][1]] == [0, len(counts)] and all(a[1] == b[0] for a, b in zip(cuts, cuts[1:]))
        sums = [(int(counts[a:b].sum()), b - a) for a, b in cuts]
        cost = sum(3 * math.log(len(counts)) - (2 * s * math.log(s / d) if s else 0) for s, d in sums)
        assert cost == pytest.approx(least_cost(counts.tolist()))


def test_planted_shift_is_found_and_a_level_state_has_none(spark):
    day = lambda n: h.T0 + dt.timedelta(days=n)
    rows, crash = [], 0
    for n in range(60):
        for state, crashes in (("S1", 2 if n < 25 else 9), ("S2", 3), (None, 1)):
            for _ in range(crashes):
                crash += 1
                rows += [dict(CRASH_ID=crash, VEH_LIC_STATE_ID=state, CRASH_TS=day(n))] * (1 + crash % 2)
    rows.append(dict(CRASH_ID=0, VEH_LIC_STATE_ID="S3", CRASH_TS=day(59)))
    found = day_shifts.crash_day_shifts(h.units(spark, *rows)).orderBy("VEH_LIC_STATE_ID", "first_day").collect()
    date = lambda n: day(n).date()
    assert [tuple(r)[:4] for r in found][:3] == [
        ("S1", date(0), date(24), 50), ("S1", date(25), date(59), 315), ("S2", date(0), date(59), 180),
    ]
    assert sum(r.crashes for r in found if r.VEH_LIC_STATE_ID == "S3") == 1
    assert day_shifts.crash_day_shifts(h.units(spark, *rows).limit(0)).count() == 0


def test_missing_labels_differ_from_traits_not_chosen(spark):
    units = h.units(spark, dict(VEH_MAKE_ID=None), dict(VEH_MAKE_ID=None), dict(VEH_MAKE_ID="KIA"), dict(CRASH_ID=2, VEH_MAKE_ID="KIA"))
    persons = h.persons(spark, dict(PRSN_INJRY_SEV_ID="KILLED"), dict(PRSN_NBR=2, PRSN_INJRY_SEV_ID="KILLED"))
    rows = grouped_counts.crash_counts_by_any_grouping(units, persons).where("grouped_by IN ('', 'VEH_MAKE_ID')")
    found = [(r.grouped_by, r.VEH_MAKE_ID, r.crashes, r.fatal_crashes, r.units) for r in rows.collect()]
    assert h.bag(found) == h.bag([("", None, 2, 1, 2), ("VEH_MAKE_ID", None, 1, 1, 1), ("VEH_MAKE_ID", "KIA", 2, 1, 2)])
    assert grouped_counts.crash_counts_by_any_grouping(units.limit(0), persons).count() == 0


def check_release(persons, release):
    """Every combination stands on ten rows, and what is shown is true of its person."""
    people = {tuple(r)[:3]: r for r in public_release.current_persons(persons).collect()}
    rows = release.collect()
    assert len(rows) == len(people)
    sizes = Counter(tuple(r)[4:] for r in rows)
    assert min(sizes.values(), default=10) >= 10 or (len(rows) < 10 and set(sizes) == {(None,) * 4})
    for r in rows:
        person = people[tuple(r)[:3]]
        assert r.PRSN_INJRY_SEV_ID == person.PRSN_INJRY_SEV_ID
        assert r.gender in (None, person.gender)
        assert r.zip_area is None or person.zip.startswith(r.zip_area)
        assert (r.age_from is None) == (r.age_to is None)
        assert r.age_from is None or r.age_from <= person.age <= r.age_to
    return rows, people


@pytest.mark.parametrize("size", [0, 9, 10, 13, 60, 700])
def test_nobody_stands_out(spark, size):
    chance = np.random.default_rng(size)
    zips = ["ABC", "ABCDE", " ABCD", "A", "", None, "10115", "10117", "10119-1234", "20095"]
    rows = [
        dict(CRASH_ID=i, PRSN_GNDR_ID=[None, "MALE", "FEMALE"][chance.integers(3)], DRVR_ZIP=zips[chance.integers(10)],
             PRSN_AGE=None if chance.random() < 0.1 else int(chance.integers(20, 20 + size // 10 + 5)))
        for i in range(size)
    ]
    persons = h.persons(spark, *rows, *rows[:5])
    check_release(persons, public_release.public_person_release(persons))


def test_release_stays_useful_and_is_published_without_keys(spark, data_root, scratch):
    persons = jobs._tables(spark, os.path.join(data_root, "sf0.01")).persons
    release = public_release.public_person_release(persons)
    rows, people = check_release(persons, release)
    usable = useful = 0
    for r in rows:
        person = people[tuple(r)[:3]]
        if person.age is not None and person.zip and len(person.zip) == 5 and person.zip.isdigit():
            usable += 1
            useful += bool(r.gender and r.zip_area and len(r.zip_area) >= 3 and r.age_from is not None and r.age_to - r.age_from <= 9)
    assert useful >= 0.7 * usable
    public_release.publish(release, scratch)
    published = spark.read.parquet(scratch)
    assert published.columns == ["PRSN_INJRY_SEV_ID", *public_release.BLURRED] and published.count() == len(rows)


def test_keys_with_several_labels_count_once_in_every_group(spark):
    makes = [f"M{n}" for n in range(grouped_counts.FEW + 9)]
    rows = [dict(CRASH_ID=1, UNIT_NBR=n, VEH_MAKE_ID=make) for n, make in enumerate(makes)]
    rows += [dict(CRASH_ID=2, UNIT_NBR=n, VEH_MAKE_ID=make, VEH_LIC_STATE_ID=state) for n, make, state in
             [(1, "KIA", "S1"), (1, "KIA", None), (2, "BMW", None), (3, None, "S1"), (3, None, "S1")]]
    units = h.units(spark, *rows)
    found = grouped_counts.crash_counts_by_any_grouping(units, h.persons(spark, dict(CRASH_ID=2, PRSN_INJRY_SEV_ID="KILLED")))
    expected = {}
    for row in units.collect():
        traits = (row.CRASH_TS.year, row.VEH_LIC_STATE_ID, row.VEH_BODY_STYL_ID, row.VEH_MAKE_ID)
        for choice in range(16):
            chosen = [bool(choice >> n & 1) for n in range(4)]
            names = ", ".join(name for name, take in zip(grouped_counts.TRAITS, chosen) if take)
            group = (names, *[value if take else None for value, take in zip(traits, chosen)])
            expected.setdefault(group, set()).add((row.CRASH_ID, row.UNIT_NBR))
    counts = [(*g, len({c for c, _ in keys}), int(any(c == 2 for c, _ in keys)), len(keys)) for g, keys in expected.items()]
    assert h.bag(found.collect()) == h.bag(counts)


def test_a_second_label_counts_only_where_it_leads_to_another_group(spark):
    units = h.units(spark, dict(UNIT_NBR=1, VEH_MAKE_ID="KIA"), dict(UNIT_NBR=2, VEH_MAKE_ID="BMW"))
    gathered = grouped_counts._traits_per_key(units, ["CRASH_ID"])
    met = gathered.select(F.inline(grouped_counts._first_met(F.col("seen")))).collect()
    with_make = sum(1 << choice for choice in range(grouped_counts.CHOICES) if choice & 1)
    assert sorted(row.choices for row in met) == sorted([grouped_counts.EVERY_CHOICE, with_make])
