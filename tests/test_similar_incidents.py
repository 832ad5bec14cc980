"""Similar reports against the cosines of all pairs."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tallyframe.functions.words import normalize_word_value
from tallyframe.plans.similar_incidents import similar_incidents, word_weights
from tallyframe.plans.words import incident_reports

SCHEMA = "report_id long, summary string"


def cosines(texts):
    docs = {i: Counter(w for t in re.findall("[^ \t\n\r\f]+", s or "") if (w := normalize_word_value(t))) for i, s in texts.items()}
    docs = {i: d for i, d in docs.items() if d}
    held = Counter(w for d in docs.values() for w in d)
    weights = {i: {w: c * math.log(len(docs) / held[w]) for w, c in d.items() if held[w] < len(docs)} for i, d in docs.items()}
    by_word = defaultdict(list)
    for i, d in weights.items():
        length = math.sqrt(sum(x * x for x in d.values()))
        for w, x in d.items():
            by_word[w].append((i, x / length))
    found = defaultdict(lambda: defaultdict(float))
    for own in by_word.values():
        for i, x in own:
            for j, y in own:
                if i != j:
                    found[i][j] += x * y
    return found


def check(df, least):
    texts = {r.report_id: r.summary for r in df.select("report_id", "summary").collect()}
    want = cosines(texts)
    found = defaultdict(list)
    for r in similar_incidents(df).orderBy("report_id", "rank").collect():
        found[r.report_id].append((r.similar_id, r.similarity))
        assert r.rank == len(found[r.report_id]) <= 5 and math.isclose(r.similarity, want[r.report_id][r.similar_id], rel_tol=1e-6)
    assert set(found) == {i for i, others in want.items() if others}
    for own in found.values():
        assert own == sorted(own, key=lambda x: (-round(x[1], 12), x[0])) and len({i for i, _ in own}) == len(own)
    best = sum(sum(sorted(others.values())[-5:]) for others in want.values())
    assert sum(s for own in found.values() for _, s in own) >= least * best
    return found


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_stored_reports(spark, request, data):
    check(incident_reports(spark, request.getfixturevalue(data)), 0.97)


def test_copies_common_words_and_lonely_reports(spark):
    rows = [(i, "The engine failed, near the river") for i in range(30)]
    rows += [(i, f"the ENGINE stalled word{i}") for i in range(30, 60)]
    rows += [(60, "River! the"), (61, "the"), (62, "the alone"), (63, None), (64, ". ."), (60, "River! the")]
    found = check(spark.createDataFrame(rows, SCHEMA), 0.9)
    assert [i for i, _ in found[7]] == [0, 1, 2, 3, 4] and 60 in found and 62 not in found
    assert similar_incidents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_weights_take_one_row_per_report_and_only_shared_words(spark):
    rows = [(1, "fire on the left wing"), (2, "Fire, fire on the runway"), (3, "the fog"), (4, None)]
    found = {r.report_id: r for r in word_weights(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2} and {len(r.words) for r in found.values()} == {2}
    fire, on, runway = 2 * math.log(3 / 2), math.log(3 / 2), math.log(3)
    assert list(found[2].weights) == pytest.approx([x / math.hypot(fire, on, runway) for x in (fire, on)])
