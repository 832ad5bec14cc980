"""Confidences against all possible resamples, a plain resampling and their own laws."""

from collections import defaultdict
from decimal import Decimal
from itertools import product

import numpy as np

from tallyframe.plans.landed_sales import landed
from tallyframe.plans.price_confidence import block_draws, priciest_market_confidence

SCHEMA = "product string, country string, revenue decimal(18,2), quantity double"


def winner(lines):
    sums = defaultdict(lambda: [0, 0])
    for country, revenue, quantity in lines:
        sums[country][0] += revenue
        sums[country][1] += quantity
    prices = [(-r / q, c) for c, (r, q) in sums.items() if q]
    return min(prices)[1] if prices else None


def confidences(df, **options):
    return {(r["product"], r.country): r.confidence for r in priciest_market_confidence(df, **options).collect()}


def test_all_resamples_of_few_lines(spark):
    products = {
        "two": [("A", 10, 1), ("B", 5, 1)],
        "ties": [("B", 10, 1), ("A", 20, 2), ("A", 10, 1), ("C", 1, 1)],
        "no price": [("A", 10, 0), ("B", 5, 1)],
        "nothing": [("A", 10, 0)],
        "five": [("A", 9, 1), ("A", 1, 1), ("B", 6, 1), ("B", 5, 1), ("C", 100, 20)],
        "": [("", 3, 2)],
    }
    rows = [(p, c, Decimal(r), float(q)) for p, lines in products.items() for c, r, q in lines]
    df = spark.createDataFrame([*rows, ("two", "Z", None, 1.0), ("two", "Z", Decimal(1), None), (None, "A", Decimal(1), 1.0), ("two", None, Decimal(99), 1.0)], SCHEMA)
    for size in (2, 1 << 14):
        found = confidences(df, resamples=4000, block_lines=size)
        assert set(found) == {(p, c) for p, lines in products.items() for c, _, _ in lines}
        for p, lines in products.items():
            won = [winner(drawn) for drawn in product(lines, repeat=len(lines))]
            for c in {line[0] for line in lines}:
                assert abs(found[p, c] - won.count(c) / len(won)) < 0.05, (size, p, c)
    assert found["", ""] == 1 and found["nothing", "A"] == 0
    assert confidences(df) == confidences(df.repartition(3)) and confidences(df.limit(0)) == {}


def test_blocks_share_all_draws():
    draws = np.array([block_draws(1003, b, 500, 7, size=100) for b in range(11)])
    assert (draws.sum(0) == 1003).all() and abs(draws[:10].mean() - 100) < 2 and draws[10].mean() < 5


def test_stored_lines_against_plain_resampling(spark, sf001):
    df = landed(spark, sf001, "country", "product", "revenue", "quantity")
    found = confidences(df)
    by_product = defaultdict(list)
    for r in df.where("revenue is not null and quantity is not null").collect():
        by_product[r["product"]].append((r.country, float(r.revenue), r.quantity))
    assert set(found) == {(p, line[0]) for p, lines in by_product.items() for line in lines}
    random = np.random.default_rng(1)
    for p in sorted(by_product)[::12]:
        lines = by_product[p]
        won = [winner([lines[i] for i in random.integers(0, len(lines), len(lines))]) for _ in range(800)]
        for c in {line[0] for line in lines}:
            assert abs(found[p, c] - won.count(c) / 800) < 0.1
    for p in by_product:
        assert sum(v for k, v in found.items() if k[0] == p) <= 1 + 1e-9
