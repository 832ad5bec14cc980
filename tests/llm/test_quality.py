import random
import re
from collections import Counter

import numpy as np

from tallyframe.llm.importance import resample
from tallyframe.llm.ngram_ratio import count_buckets, log_ratio, may_be_among, trusted_ids
from tallyframe.llm.quality_rules import judge, measure, thresholds
from tallyframe.llm.queries import document_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words, seen, again = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(inside)


def test_measures_equal_definition(spark):
    rng = random.Random(10)
    parts = ["a", "b", "é#", "\n", "\n\n", " ", "\r\n", "\x0b", " ", "one two three four five six seven eight ", "<&>"]
    texts = [None, "", "\n", "x", *("".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, llr double")
    found = {r.doc_id: tuple(r)[1:6] for r in measure(docs, np.zeros(1 << 16)).collect()}
    assert [found[i] for i in range(len(texts))] == [plain(t) for t in texts]
    assert measure(docs.limit(0), np.zeros(1 << 16)).count() == 0


def test_trusted_words_are_kept_and_drawn(spark):
    rng = random.Random(12)
    text = lambda words: " ".join(rng.choice(words) + str(rng.randint(0, 30)) for _ in range(60))
    rows = [(i, text(["tree", "river", "stone"] if i % 2 else ["xx", "zz", "qq"])) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    ratio = log_ratio(count_buckets(docs.where("doc_id % 2 = 1 and doc_id < 100")), count_buckets(docs))
    kept = {r.doc_id for r in judge(measure(docs, ratio), 0.0).where("kept").collect()}
    assert kept == {i for i, _ in rows if i % 2}
    drawn = [r.doc_id for r in resample(docs, ratio, 0.5).collect()]
    assert len(drawn) in (100, 101) and sum(i % 2 for i in drawn) >= 99
    assert resample(docs.limit(0), ratio, 0.5).count() == 0


def test_few_bad_words_count_and_clean_texts_stay_on_a_small_table(spark, tmp_path):
    rng = random.Random(13)
    rows, labels = [], []
    for i in range(600):
        words = [f"word{int(400 * rng.random() ** 2)}" for _ in range(300)]
        if bad := i % 10 == 0:  # made-up insults, 2% of the words
            at = rng.randint(0, 290)
            words[at : at + 6] = [f"insult{rng.randint(0, 3)}" for _ in range(6)]
        rows.append((i, " ".join(words)))
        if i % 2:
            labels.append((i, 1, int(bad)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in document_quality(spark, str(tmp_path)).where("kept").collect()}
    assert not any(i in kept for i in range(0, 600, 10))
    assert sum(i in kept for i in range(600) if i % 10) >= 0.95 * 540


def test_all_trusted_documents_count(spark):
    labels = spark.range(25_000).selectExpr("id doc_id", "1 quality", "if(id % 100 = 0, 1, null) toxic")
    assert trusted_ids(labels.union(labels)).count() == 24_750
    scores = [((i * 7919) % 25_000 / 100, -float(i % 977)) for i in range(25_000)]
    found = thresholds(spark.createDataFrame(scores, "llr double, least_llr double"))
    assert found == tuple(np.quantile(np.array(scores), 0.01, axis=0, method="lower"))
    assert thresholds(spark.createDataFrame([], "llr double, least_llr double")) == (-np.inf, -np.inf)


def test_other_documents_are_left_out_before_the_join(spark):
    docs = spark.range(-5_000, 45_000).selectExpr("id * 7919 doc_id")
    ids = docs.where("doc_id % 5 = 0").selectExpr("cast(doc_id as int) doc_id")
    likely = docs.where(may_be_among(ids)(docs.doc_id))
    assert likely.join(ids, "doc_id", "left_semi").count() == 10_000 and likely.count() <= 10_100
    assert docs.where(may_be_among(ids.limit(0))(docs.doc_id)).count() == 0
