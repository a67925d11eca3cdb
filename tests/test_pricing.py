"""Amenity price premiums against a direct solution, and comparisons in many blocks."""

from __future__ import annotations

import itertools
import json
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from rentstar.plans import pricing, reference_sql
from rentstar.sources.raw import read_source

from .compare import assert_same, duck
from .fixtures import listings


def _ridge(rows):
    """Weights per feature that minimize squared errors plus squared weights, by normal equations."""
    points = []
    for r in rows:
        price = float(r.price.replace("$", "").replace(",", "")) if r.price else 0
        if r.id is not None and r.amenities is not None and price > 0:
            names = {("amenity", n.strip().lower()) for n in json.loads(r.amenities)}
            points.append((np.log(price), names | {(c, r[c]) for c in pricing.GROUP}))
    features = sorted({f for _, found in points for f in found}, key=repr)
    x = np.array([[f in found for f in features] for _, found in points], dtype=float)
    y = np.array([p for p, _ in points])
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + np.eye(len(features)), centred.T @ (y - y.mean()))
    return {f[1]: (int(x[:, i].sum()), np.exp(weights[i])) for i, f in enumerate(features) if f[0] == "amenity"}


def test_premiums_match_a_direct_solution(spark, small_dir):
    table = read_source(spark, small_dir, "listings").dropDuplicates()
    wanted = _ridge(table.collect())
    found = {r.amenity: (r.listings, r.price_ratio) for r in pricing.amenity_price_premium(table).collect()}
    assert found.keys() == wanted.keys()
    for name, (count, ratio) in wanted.items():
        assert found[name] == (count, pytest.approx(ratio, rel=1e-6))


def test_premiums_without_priced_listings(spark):
    assert pricing.amenity_price_premium(listings(spark)).count() == 0


def test_similar_listings_do_not_depend_on_blocks(spark, small_dir):
    found = pricing.price_against_similar_listings(read_source(spark, small_dir, "listings"), block_listings=2)
    assert_same(found, duck(small_dir), reference_sql.statement("price_against_similar_listings"))


def test_best_value_listings_are_those_that_no_other_beats(spark, monkeypatch):
    monkeypatch.setattr(pricing, "VALUE_PARTS", 3)
    draw = random.Random(5)
    rows = [(i, draw.choice("ab"), draw.randint(1, 9), draw.randint(1, 5) / 1.0, draw.randint(1, 4)) for i in range(120)]
    listings = spark.createDataFrame([(i, f"${p}.00", "[]") for i, _, p, _, _ in rows], "id long, price string, amenities string")
    dim = spark.createDataFrame(
        [(i, n, s, c) for i, n, _, s, c in rows] + [(0, None, 5.0, 4)], "listing_id long, neighborhood string, avg_review_score double, accommodates int"
    )

    def beats(o: tuple, v: tuple) -> bool:
        return o[1] == v[1] and o[2] <= v[2] and o[3] >= v[3] and o[4] >= v[4] and o[2:] != v[2:]

    want = {v[0] for v in rows if not any(beats(o, v) for o in rows)}
    found = [r.listing_id for r in pricing.best_value_listings(listings, dim).collect()]
    assert len(want) > 2 and sorted(found) == sorted(want)


def least_cost(values: list[float], penalty: float) -> float:
    """The cost of the best cut, by trying every one."""

    def cost(cuts: tuple[int, ...]) -> float:
        ends = [0, *cuts, len(values)]
        parts = [np.array(values[a:b]) for a, b in itertools.pairwise(ends)]
        return sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)

    places = range(1, len(values))
    return min(cost(c) for n in range(len(values)) for c in itertools.combinations(places, n))


def test_price_levels_are_cut_at_least_cost():
    draw = np.random.default_rng(4)
    for penalty in (0.05, 0.5):
        for size in (1, 2, 9, 10):
            values = draw.choice([4.0, 4.1, 5.0, 6.0], size) + draw.normal(0, 0.1, size)
            cuts = pricing.level_starts(values, penalty)
            parts = np.split(values, cuts[1:])
            assert cuts[0] == 0
            assert sum(((p - p.mean()) ** 2).sum() + penalty for p in parts) == pytest.approx(least_cost(list(values), penalty))


def test_price_level_shifts_ignore_weekends_and_scale(spark):
    # Prices made up for the test: dearer weekends all along, and a rise for good after 60 days.
    first = date(2021, 1, 1)
    prices = [(100 if day < 60 else 200) * (1.1 if day % 7 > 4 else 1) for day in range(120)]
    rows = [(listing, first + timedelta(day), Decimal(str(round(p * listing, 2)))) for listing in (1, 3) for day, p in enumerate(prices)]
    rows += [(1, first + timedelta(200), None), (1, first + timedelta(201), Decimal(0)), (2, first, Decimal(5))]
    found = pricing.price_level_shifts(spark.createDataFrame(rows, "listing_id bigint, date date, price_usd decimal(20,2)")).collect()
    assert sorted((r.listing_id, r.date) for r in found) == [(1, first + timedelta(60)), (3, first + timedelta(60))]
    assert all(r.change_ratio == pytest.approx(1, abs=0.02) for r in found)
