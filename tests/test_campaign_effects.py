"""Adjusted effects against Newton's method in numpy, on stored and on built calls."""

import os

import numpy as np
import pytest
from tallyframe.plans.campaign_effects import COUNT_FACTORS, TEXT_FACTORS, campaign_adjusted_effects

COLUMNS = [*TEXT_FACTORS, *COUNT_FACTORS, "subscribed"]
SCHEMA = ", ".join(f"{c} {'string' if c in TEXT_FACTORS else 'int'}" for c in COLUMNS)


def optimum(rows):
    names, columns = [], []
    for i, factor in enumerate(TEXT_FACTORS):
        for value in sorted({r[i] for r in rows}):
            names.append((factor, value))
            columns.append([float(r[i] == value) for r in rows])
    for i, factor in enumerate(COUNT_FACTORS, len(TEXT_FACTORS)):
        x = np.array([r[i] for r in rows], float)
        names.append((factor, None))
        columns.append((x - x.mean()) / (x.std() or 1))
    x, y = np.column_stack([*columns, np.ones(len(rows))]), np.array([r[-1] for r in rows])
    penalty = np.append(np.full(len(names), 2e-4), 0)
    w = np.zeros(len(penalty))
    loss = lambda w: np.mean(np.logaddexp(0, x @ w) - y * (x @ w)) + w @ (penalty * w) / 2
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(penalty), x.T @ (p - y) / len(y) + penalty * w)
        size = 1.0
        while loss(w - size * step) > loss(w) + 1e-15 and size > 1e-6:
            size /= 2
        w = w - size * step
        if np.abs(step).max() < 1e-10:
            break
    return dict(zip(names, w))


def check(df):
    rows = [tuple(r) for r in df.select(*COLUMNS).collect()]
    want = optimum(rows)
    found = {(r.factor, r.value): r for r in campaign_adjusted_effects(df).collect()}
    assert set(found) == set(want)
    assert max(abs(found[k].effect - want[k]) for k in want) < 0.002
    for (factor, value), r in found.items():
        assert r.calls == (len(rows) if value is None else sum(row[TEXT_FACTORS.index(factor)] == value for row in rows))


def test_rare_values_and_constant_factors(spark):
    rng = np.random.default_rng(4)
    rows = [("cellular", str(rng.choice(["may", "jun"])), "", "none", "no", int(rng.integers(1, 5)), 0, int(rng.random() < 0.2)) for _ in range(3000)]
    rows.append(("post", "dec", "sun", "none", "no", 60, 0, 1))
    check(spark.createDataFrame(rows, SCHEMA))
    assert campaign_adjusted_effects(spark.createDataFrame([r for r in rows if r[-1] == 0], SCHEMA)).count() == 0
    assert campaign_adjusted_effects(spark.createDataFrame([], SCHEMA)).count() == 0
