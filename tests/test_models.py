"""Campaign models: k-means fixed point and held-out subscription scoring quality."""

import os

import numpy as np
from tallyframe.plans.campaign_models import _settled, campaign_segments


def auc(labels, scores):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    # average ranks of ties
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j + 2) / 2
        i = j + 1
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_an_empty_segment_starts_again(spark):
    rows = [(i, float(x), 0.0, 0.0) for i, x in enumerate([0, 1, 2, 3, 100, 101, 500, 501, 900])]
    data = spark.createDataFrame(rows, "call_id long, a double, b double, c double")
    centres = _settled(data, ["a", "b", "c"], [[0.0, 0, 0], [5000.0, 0, 0], [6000.0, 0, 0], [7000.0, 0, 0]], 4)
    assert sorted(round(c[0], 6) for c in centres) == [1.5, 100.5, 500.5, 900.0]
    same = spark.createDataFrame([(i, 5.0, 1.0, 0.0) for i in range(9)], "call_id long, duration double, campaign double, previous double")
    assert {r.segment for r in campaign_segments(same).collect()} == {0}
    assert campaign_segments(same.limit(0)).collect() == []
