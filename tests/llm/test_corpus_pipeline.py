import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text)) for i, text, lang in rows], SCHEMA)


def prose(seed):
    rng = random.Random(seed)  # made-up words
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(120))


def test_one_row_of_repeated_rows_survives(spark):
    texts = [prose(i) for i in range(7)]
    rows = [(1, texts[1], "en"), (1, texts[1], "en"), (2, texts[2], "en"), (3, texts[2], "en"), (4, texts[3], "en"), (4, texts[4], "en"),
            (None, texts[5], "en"), (None, texts[5], "en"), (None, texts[6], "en"), (None, texts[2], "en")]
    docs = table(spark, rows).repartition(3)
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    due = sorted([(1, texts[1]), (2, texts[2]), (4, texts[3]), (4, texts[4]), (-1, texts[5]), (-1, texts[6])])
    found = lambda df: sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in df.collect())
    assert kept.columns == docs.columns and found(kept) == due
    assert found(corpus_pipeline.without_repeats(spark, kept, "")) == due


def test_documents_without_any_known_language_are_kept(spark):
    docs = table(spark, [(1, "plain words", None), (2, "123 !?", None), (3, "", None), (4, "日本", None)])
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]
