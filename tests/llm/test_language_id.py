import random

import numpy as np
import pandas as pd

from tallyframe.llm.language_id import ContextTrees, identify, train


def made_up(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_costs_follow_the_definition():
    text = b"abracadabra abracadabra"
    padded = b"   " + text
    grams = [int.from_bytes(padded[i : i + 4]) for i in range(len(text))]
    counts = pd.Series(grams).value_counts()
    trees = ContextTrees.freeze(pd.DataFrame({"lang": "x", "gram": counts.index, "n": counts.to_numpy()}), least_seen=1)

    def bits(context, symbol):
        seen = [padded[i + 3] for i in range(len(text)) if padded[i + 3 - len(context) : i + 3] == context]
        if not seen:
            return bits(context[1:], symbol) if context else 8.0
        if symbol in seen:
            return -np.log2(seen.count(symbol) / (len(seen) + len(set(seen))))
        return -np.log2(len(set(seen)) / (len(seen) + len(set(seen)))) + (bits(context[1:], symbol) if context else 8.0)

    other = b"cab brad!"
    due = sum(bits((b"   " + other)[i : i + 3], other[i]) for i in range(len(other)))
    found = trees.code_lengths(np.frombuffer(text + other, np.uint8), np.array([0, len(text), len(text), len(text) + len(other)]))
    assert abs(found[2, 0] - due) < 1e-3 and found[1, 0] == 0


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(7)
    languages = {"aa": ["ka", "lo", "mi", "é"], "bb": ["ka", "sch", "ung", "ö"], "cc": ["tra", "lo", "que", "ñ"]}
    rows = [(i, made_up(rng, languages[name], rng.randint(5, 60)), name) for i, name in enumerate(sorted(languages) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = train(docs.where("doc_id < 120").unionByName(spark.createDataFrame([(500, None, "aa"), (501, "x", None)], docs.schema)))
    judged = identify(docs.where("doc_id >= 120"), trees).collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.95 * len(judged) and all(0 <= r.score <= 1 for r in judged)
    odd = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, "12 !?", "old"), (4, "K", "old"), (5, rows[0][1] * 3000, "old")], "doc_id long, text string, lang_pred string")
    assert [r.lang_pred == "und" for r in identify(odd, trees).orderBy("doc_id").collect()] == [True, True, True, False, False]
    assert train(docs.limit(0)) is None and {r.lang_pred for r in identify(odd, None).collect()} == {"und"}
    assert identify(odd.limit(0), trees).count() == 0
