"""Planted themes are found. The reports are made up for the test."""

import random
from collections import Counter

from tallyframe.plans.incident_topics import TopicModel, describe_reports, incident_topics, report_terms

THEMES = [
    "engine fire smoke turbine failure shutdown".split(),
    "fog mountain visibility terrain weather ridge".split(),
    "runway overran brakes landing gear skidded".split(),
]


def test_planted_themes(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(THEMES[i % 3] if rng.random() < 0.6 else ["the", "aircraft", "crew", "was"]) for _ in range(40))) for i in range(240)]
    rows += [rows[0], (900, None), (901, "unheard-of")]
    found = incident_topics(spark.createDataFrame(rows, "report_id long, summary string"), topics=3, model_path=str(tmp_path / "model")).collect()
    best = {}
    for row in found:
        best[row.report_id] = max(best.get(row.report_id, (0,)), (row.share, row.topic, row.words))
    assert set(best) == set(range(240))
    for theme in range(3):
        (topic, n), = Counter(best[i][1] for i in range(theme, 240, 3)).most_common(1)
        words = next(w for _, t, w in best.values() if t == topic)
        assert n >= 76 and set(words[:5]) <= set(THEMES[theme])
    assert len({t for _, t, _ in best.values()}) == 3


def test_no_reports(spark):
    assert incident_topics(spark.createDataFrame([(1, None)], "report_id long, summary string")).collect() == []


def test_saved_model_describes_reports(spark, tmp_path):
    rows = [(i, " ".join(THEMES[i % 3] + ["aircraft"])) for i in range(60)]
    reports = spark.createDataFrame(rows, "report_id long, summary string")
    found = incident_topics(reports, topics=3, model_path=str(tmp_path / "model"))
    again = describe_reports(report_terms(reports), TopicModel.load(spark, str(tmp_path / "model")))
    assert sorted(again.collect()) == sorted(found.collect()) != []


def test_a_step_returns_only_the_words_that_it_read(spark):
    rng = random.Random(4)
    known = ["".join(rng.choices("abcdefghij", k=8)) for _ in range(20_000)]
    reports = spark.createDataFrame([(i, " ".join(rng.sample(known, 170))) for i in range(300)], "report_id long, summary string")
    settings, limit = spark.sparkContext._jsc.sc().conf(), "spark.driver.maxResultSize"
    before = settings.get(limit, "1g")
    settings.set(limit, "1m")  # 12 topics x all words that recur are 1.4 MB
    try:
        assert incident_topics(reports).select("report_id").distinct().count() == 300
    finally:
        settings.set(limit, before)
