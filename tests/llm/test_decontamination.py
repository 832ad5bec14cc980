import random

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import decontamination
from tallyframe.llm.decontamination import common_words, find_leaks


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1]


def test_common_words():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(0, 40))] for _ in range(2))
        assert common_words(a, b) == plain_common(a, b)


def test_planted_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(4)  # made-up words
    common = ["the", "of", "and", "in", "to", "is", "that", "it"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
    fresh = lambda n: [word() for _ in range(n)]
    items = {i: fresh(n) for i, n in enumerate([15, 20, 33, 50, 80, 140])}
    texts, due = {}, set()
    for i in range(120):
        words, item = fresh(rng.randint(0, 200)), i % 6
        if i < 60:  # whole passages, some with every tenth word changed, in capitals or with other punctuation
            own = [w if j % 10 != 4 or i < 30 else word() + "x" for j, w in enumerate(items[item])]
            words[len(words) // 2 : len(words) // 2] = own if i % 2 else [w.upper() + "," for w in own]
            due.add((i, item))
        elif i < 70:  # a short quotation is no leak
            words += items[item][:6]
        texts[i] = " ".join(words)
    texts |= {200: None, 201: "", 202: "?!", 203: " ".join(fresh(30_000) + items[3])}
    due.add((203, 3))
    docs = spark.createDataFrame([(i, t, "old") for i, t in texts.items()], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in items.items()), (90, None), (91, "")], "item_id long, text string")
    rows = find_leaks(docs, benchmark).collect()
    assert len(rows) == len(texts)
    assert {(r.doc_id, leak.item_id) for r in rows for leak in r.leaks} == due
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert all(r.leaks == [] for r in find_leaks(docs, benchmark.limit(0)).collect())


@pytest.mark.parametrize("changed", [0.2, 0.3, 0.4])
def test_reworded_passages_are_found_at_any_offset(spark, changed):
    rng = random.Random(6)  # made-up words
    words = ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(3000)]
    fresh = lambda n: [words[int(len(words) * rng.random() ** 3)] for _ in range(n)]
    items = [fresh(rng.randint(15, 60)) for _ in range(40)]
    texts = []
    for i in range(200):
        own, around = list(items[i % 40]), fresh(300)
        for j in rng.sample(range(len(own) - 5), min(int(changed * len(own)), len(own) - 5)):  # the answer at the end stays
            own[j] = rng.choice(words)
        at = rng.randint(0, 300)
        texts.append((i, " ".join(around[:at] + own + around[at:])))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    rows = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert sum(r.doc_id % 40 in [leak.item_id for leak in r.leaks] for r in rows) >= 190


def test_blocks_of_passages_are_searched_one_at_a_time(spark, monkeypatch, capsys):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 2)
    rng = random.Random(6)
    passages = [" ".join(f"w{rng.randrange(900)}" for _ in range(40)) for _ in range(5)]  # made-up passages
    docs = spark.createDataFrame([(i, f"Before that: {p} and after.") for i, p in enumerate(passages)] + [(9, "nothing here")], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(passages)), "item_id long, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {i: [i] for i in range(5)} | {9: []}
    found.select("doc_id", F.explode("leaks")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
