"""Black spots, components and condition patterns against plain loops over made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pytest

from roadsift.operators import graph, proximity, skew
from roadsift.operators.patterns import frequent_patterns
from roadsift.operators.proximity import linked_points
from roadsift.plans.places import accident_blackspots, blackspots, fatal_condition_patterns

METRE = 360 / 40_030_174  # degrees of latitude


def joined(n: int, links) -> list[int]:
    """Each node's smallest linked node, by repeated renaming."""
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def metres(p, q) -> float:
    (lon1, lat1), (lon2, lat2) = (tuple(map(radians, x)) for x in (p, q))
    h = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * asin(sqrt(h))


def made_up_places() -> list[tuple[float, float]]:
    chance = random.Random(9)
    places = [(-1.5 + chance.uniform(0, 900) * METRE, 53 + chance.uniform(0, 900) * METRE) for _ in range(300)]
    places += [(0.1, 51 + i * 45 * METRE) for i in range(40)]  # one long chain
    places += [(180 - 5 * METRE, 0.0), (-180 + 20 * METRE, 0.0), (179.99, 0.0)]  # the date line
    places += [(20.0, 90 - 10 * METRE), (-160.0, 90 - 10 * METRE)]  # across the pole
    return places + places[:40]


@pytest.mark.parametrize("radius", [50.0, 2000.0])
def test_blackspots_match_all_pairs(spark, radius):
    places = made_up_places()
    keys = [f"K{i:04d}" for i in random.Random(1).sample(range(5000), len(places))]
    near = [(i, j) for i, j in combinations(range(len(places)), 2) if metres(places[i], places[j]) <= radius]
    spots: dict[int, list[int]] = {}
    for i, r in enumerate(joined(len(places), near)):
        spots.setdefault(r, []).append(i)
    want = {keys[i]: (min(keys[j] for j in spot), len(spot), sum(j % 3 == 0 for j in spot))
            for spot in spots.values() for i in spot}
    rows = [(k, *p, 1 if i % 3 == 0 else 2) for i, (k, p) in enumerate(zip(keys, places, strict=True))]
    found = blackspots(spark.createDataFrame(
        [*rows, ("none", None, 1.0, 1)],
        "Accident_Index string, Longitude double, Latitude double, Accident_Severity int"), radius)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want


@pytest.mark.parametrize("few", [0, 10_000])
def test_close_points_are_linked_across_cells_and_within_crowds(monkeypatch, few):
    monkeypatch.setattr(proximity, "FEW_CUBES", few)
    chance = random.Random(8)
    crowd = [(chance.uniform(0, 12) * METRE, chance.uniform(0, 400) * METRE) for _ in range(400)]
    beside = [(x + 61 * METRE, y) for x, y in crowd]  # parts of it come near enough only by a few points
    places = [*crowd, *beside, (70 * METRE, 9000 * METRE)]
    found = linked_points(*map(np.array, zip(*places, strict=True)), 50.0).tolist()
    near = [(i, j) for i, j in combinations(range(len(places)), 2) if metres(places[i], places[j]) <= 50]
    roots = joined(len(places), near)
    assert len(set(zip(found, roots, strict=True))) == len(set(found)) == len(set(roots))


def test_larger_radius_only_merges_spots(spark, sf_small):
    near, far = ({r.Accident_Index: r.spot for r in accident_blackspots(spark, sf_small, radius).collect()}
                 for radius in (50.0, 5000.0))
    assert set(near) == set(far) and len(set(far.values())) < len(set(near.values()))
    assert all(far[key] == far[spot] for key, spot in near.items())


def test_components_with_busy_nodes(spark, monkeypatch):
    monkeypatch.setattr(skew, "BUSY_ROWS", 5)  # every node with over 5 links is busy
    chance = random.Random(6)
    links = [(0, i) for i in range(1, 200)] + [(chance.randrange(200, 900), chance.randrange(200, 900))
                                               for _ in range(450)] + [(900 + i, 901 + i) for i in range(99)]
    roots = joined(1000, links)
    edges = spark.createDataFrame([*links, (None, 5), (3, 3)], "a long, b long")
    found = {r.node: r.root for r in graph.connected_components(edges).collect()}
    assert found == {n: roots[n] for n in {x for a, b in links if a != b for x in (a, b)}}
    assert graph.connected_components(edges.limit(0)).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 1)]
    found = {r.node: r.root for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)}
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def plain_patterns(rows, fields, least: float) -> dict:
    counts, flagged = Counter(), Counter()
    for *values, flag in rows:
        items = [f"{f}={v}" for f, v in zip(fields, values, strict=True) if v not in (None, -1)]
        for size in (1, 2, 3):
            for pattern in combinations(items, size):
                counts[pattern] += 1
                flagged[pattern] += flag
    return {p: (n, flagged[p]) for p, n in counts.items() if n >= least}


def test_patterns_match_counting_all_sets(spark):
    chance = random.Random(12)
    fields = ["Alpha", "Beta", "Gamma", "Theta", "Zeta"]
    rows = [(*(chance.choice([1, 1, 1, 2, 3, 4, -1, None]) for _ in fields), chance.random() < 0.3)
            for _ in range(700)]
    df = spark.createDataFrame(rows, ", ".join([*(f"{f} int" for f in fields), "flag boolean"]))
    found = {tuple(r["items"]): (r["rows"], r["flagged"])
             for r in frequent_patterns(df, fields[::-1], "flag", 0.05).collect()}
    assert found == plain_patterns(rows, fields, 35)
    assert frequent_patterns(df.limit(0), fields, "flag", 0.05).collect() == []


def test_thousands_of_patterns_can_be_frequent(spark):
    chance = random.Random(5)
    fields = [f"F{i}" for i in range(8)]
    rows = [(*(chance.randrange(1, 7) for _ in fields), chance.random() < 0.3) for _ in range(3000)]
    df = spark.createDataFrame(rows, ", ".join([*(f"{f} int" for f in fields), "flag boolean"]))
    found = {tuple(r["items"]): (r["rows"], r["flagged"])
             for r in frequent_patterns(df, fields, "flag", 0.001).collect()}
    assert len(found) > 10_000
    assert found == plain_patterns(rows, fields, 3)


def test_fatal_patterns_laws(spark, sf_small):
    rows = {r.pattern: r for r in fatal_condition_patterns(spark, sf_small).collect()}
    assert {r["items"] for r in rows.values()} == {1, 2, 3}
    for pattern, r in rows.items():
        assert r.fatal_share == pytest.approx(r.fatal / r.accidents)
        parts = pattern.split(";")
        assert parts == sorted(parts)
        for smaller in combinations(parts, len(parts) - 1):
            if smaller:
                assert rows[";".join(smaller)].accidents >= r.accidents
                assert rows[";".join(smaller)].fatal >= r.fatal
