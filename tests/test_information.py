"""Feature choice against a plain loop over made-up rows with repeated columns."""

from __future__ import annotations

import random
from collections import Counter
from math import log

import pytest

from roadsift.operators.information import choose_features
from roadsift.plans.study_queries import non_redundant_feature_choice


def entropy(values) -> float:
    counts = Counter(values)
    return -sum(k / len(values) * log(k / len(values)) for k in counts.values())


def given(x, label, y) -> float:
    """I(x; label | y) from four entropies."""
    pairs = [list(zip(*c, strict=True)) for c in ((x, y), (label, y), (x, label, y))]
    return entropy(pairs[0]) + entropy(pairs[1]) - entropy(pairs[2]) - entropy(y)


def binned(values: list) -> list:
    there = sorted(v for v in values if v is not None)
    if len(set(there)) <= 20:
        return values
    return [None if v is None else 10 * sum(w < v for w in there) // len(there) for v in values]


def test_choice_matches_a_plain_loop(spark):
    chance = random.Random(21)
    rows = []
    for _ in range(600):
        a, b, wide = chance.randrange(4), chance.choice([None, 1, 2, -1]), chance.gauss(0, 3)
        label = int(chance.random() < (0.9 if a == 3 or wide > 2 else 0.2 if b == 1 else 0.5))
        rows.append((label, a, b, wide, float(10 - a), None if chance.random() < 0.1 else wide // 1,
                     chance.randrange(30), 5))
    cols = ["t: a", "t: b", "t: wide", "s: copy of a", "s: rough", "s: noise", "s: constant"]
    df = spark.createDataFrame(rows, "label int, `t: a` int, `t: b` int, `t: wide` double, "
                                     "`s: copy of a` double, `s: rough` double, `s: noise` int, `s: constant` int")
    label, *columns = map(list, zip(*rows, strict=True))
    values = dict(zip(cols, map(binned, columns), strict=True))
    alone = {c: given(v, label, [0] * len(label)) for c, v in values.items()}
    gains, want = dict(alone), []
    while gains and max(gains.values()) > 0.001:
        best = min((c for c in gains if gains[c] >= max(gains.values()) - 1e-9), key=lambda c: c.split(": ")[1])
        want.append((best, alone[best], gains.pop(best)))
        gains = {c: min(g, given(values[c], label, values[best])) for c, g in gains.items()}
    found = choose_features(df, cols, "label", 11)
    assert [c.column for c in found] == [c for c, *_ in want]
    for got, (_, information, gain) in zip(found, want, strict=True):
        assert (got.information, got.gain) == (pytest.approx(information), pytest.approx(gain))
    names = {c.column for c in found}
    assert "t: a" in names and "s: copy of a" not in names and "s: constant" not in names


def test_gains_never_rise(spark, sf_small):
    rows = non_redundant_feature_choice(spark, sf_small).collect()
    assert [r.step for r in rows] == list(range(1, len(rows) + 1)) and 1 <= len(rows) <= 11
    gains = [r.gain for r in rows]
    assert gains == sorted(gains, reverse=True) and all(r.gain <= r.information + 1e-12 for r in rows)
