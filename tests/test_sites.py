"""Matching with typing errors and the nearest irrigated site, each against a comparison of all pairs."""

from __future__ import annotations

import math
import random
import re

import pytest

from sightings.operators.sites import irrigation_reach, member_site_match, served_sites


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def _norm(text):
    return " ".join(text.upper().split())


def _typo(rng, text):
    i = rng.randrange(len(text))
    return rng.choice([text[:i] + text[i + 1 :], text[:i] + rng.choice("XQ1é東") + text[i:], text[:i] + "Z" + text[i + 1 :]])


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(11)
    streets = ["Oak St", "Oak Ct", "Elm Ave", "Élan Way", "A", "B", "東京 Rd", "Long Meadow Parkway North"]
    homes = [f"{rng.randint(1, 12)} {rng.choice(streets)}" for _ in range(120)]
    sites = [(i, rng.choice([h, h.lower(), f" {h.replace(' ', chr(160))}  ", _typo(rng, h)])) for i, h in enumerate(homes)]
    sites += [(900, None), (901, ""), (902, "Oak St"), (903, "1"), (904, "7"), (905, "12"), (906, "note " * 300 + "5")]
    members = [(f"m{i}", _typo(rng, _typo(rng, h)) if i % 3 else h) for i, h in enumerate(homes[::-1])]
    members += [("short", "1"), ("two", "1x"), ("three", "xyz1"), ("none", ","), ("far", "99 Nowhere"), ("note", "Note " * 300 + " 5!")]
    want = []
    for m, address in members:
        a = _norm(address)
        digits = re.sub("[^0-9]", "", a)
        fits = [(_distance(a, _norm(s)), i) for i, s in sites if s and digits and re.sub("[^0-9]", "", s) == digits and abs(len(_norm(s)) - len(a)) < 3]
        fits = sorted(f for f in fits if f[0] <= 2)
        want.append((m, fits[0][1], fits[0][0], sum(f[0] == fits[0][0] for f in fits)) if fits else (m, None, None, 0))
    found = member_site_match(
        spark.createDataFrame(members, "id string, address string"), spark.createDataFrame(sites, "site_id long, address string")
    )
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert {d for _, _, d, _ in want} == {0, 1, 2, None}


SERVED = "site_id long, x long, y long, groups array<string>"


def _reach(rows):
    """Each site without groups compared with every one that has some."""
    irrigated = [r for r in rows if r[3] is not None and None not in r[1:3]]
    want = []
    for site, x, y, groups in rows:
        if groups is None and None not in (x, y):
            squared, near, served = min((((a - x) ** 2 + (b - y) ** 2, s, g) for s, a, b, g in irrigated), default=(None, None, []))
            want.append((site, near, None if near is None else math.sqrt(squared), served))
    return sorted(want)


@pytest.mark.parametrize("moved", [0, -1_000_003])
def test_nearest_irrigated_site(spark, moved):
    rng = random.Random(5)
    crowd = [(rng.randint(0, 40), rng.randint(0, 40)) for _ in range(250)]
    ring = [(5000 + a, 9000 + b) for a, b in [(25, 0), (0, 25), (-25, 0), (7, 24), (15, -20), (-24, -7)]]
    lone = [(rng.randint(0, 300_000), rng.randint(-200_000, 90_000)) for _ in range(120)]
    places = crowd + ring + lone + crowd[:20]
    rng.shuffle(places)
    rows = [(i, x, y, rng.choice([None, None, ["a", "b"], []])) for i, (x, y) in enumerate(places)]
    rows = [(i, x, y, ["ring"] if (x, y) in ring else g) for i, x, y, g in rows]
    rows += [(900, 5000, 9000, None), (901, None, 4, None), (902, 4, None, ["a"]), (903, None, None, None)]
    rows = [(i, x if x is None else x + moved, y if y is None else y + moved, g) for i, x, y, g in rows]
    found = irrigation_reach(spark.createDataFrame(rows, SERVED))
    assert sorted(tuple(r) for r in found.collect()) == _reach(rows)
    assert next(r for r in _reach(rows) if r[0] == 900)[2] == 25


@pytest.mark.parametrize("rows", [[], [(1, 5, 5, None), (2, None, 5, ["a"])], [(1, 5, 5, None), (2, 5, 5, ["a"])], [(2, 5, 5, ["a"])]])
def test_few_sites(spark, rows):
    assert sorted(tuple(r) for r in irrigation_reach(spark.createDataFrame(rows, SERVED)).collect()) == _reach(rows)


def test_groups_of_a_site(spark):
    members = [("m1", "1 Oak St", "g2"), ("m2", "1 oak st", "g1"), ("m3", "1 Oak St", "g2"), ("m4", "2 Elm St", None), ("m5", "9 Far Rd", "g9")]
    sites = [(1, "1 Oak Str", 3, 4), (2, "2 Elm St", None, 4), (3, None, 1, 1)]
    found = served_sites(
        spark.createDataFrame(members, "id string, address string, subdivision_id string"),
        spark.createDataFrame(sites, "site_id long, address string, east_ft long, north_ft long"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [(1, 3, 4, ["g1", "g2"]), (2, None, 4, []), (3, 1, 1, None)]
