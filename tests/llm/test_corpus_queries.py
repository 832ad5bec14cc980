"""The queries over stored tables, compared with plain Python on small tables that each test writes."""

import hashlib
import math
import os
import random

import numpy as np
from tokenizers import Tokenizer

from tallyframe.llm import queries


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_encoded_documents(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "one two", "one two", "a <|endoftext|> b", "\n" * 200_000, "é" * 150_000 + " 日本 😀"]
    folder = write(spark, tmp_path, documents=([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string"))
    expected = []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(tokenizer.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, queries.encoded_documents(spark, folder).collect())) == expected


def test_clustered_vectors(spark, tmp_path):
    rng = random.Random(4)
    vectors = {i: [rng.gauss(i % 5, 0.4) for _ in range(64)] for i in range(120)}
    broken = {200: None, 201: [0.5] * 63, 202: [math.nan] * 64, 203: [None] + [0.5] * 63, 204: [math.inf] * 64}
    rows = [(i, v, "x") for i, v in (vectors | broken).items()]
    folder = write(spark, tmp_path, embeddings=(rows, "vec_id long, embedding array<float>, cluster string"))
    steps = {i: [math.floor(float(np.float32(x)) * 1024) for x in v] for i, v in vectors.items()}
    places = [steps[i] for i in sorted(steps, key=lambda i: sha(f"3:{i}"))[:8]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(places))

    for _ in range(10):
        of = {i: nearest(v)[1] for i, v in steps.items()}
        groups = [[steps[i] for i in steps if of[i] == c] for c in range(8)]
        places = [[sum(x) // len(g) for x in zip(*g)] if g else p for g, p in zip(groups, places)]
    found = {i: nearest(v) for i, v in steps.items()}
    inertia = [sum(d for d, k in found.values() if k == c) for c in range(8)]
    expected = [(i, c, d, inertia[c], sum(inertia), sha(",".join(map(str, places[c])))) for i, (d, c) in found.items()]
    assert sorted(map(tuple, queries.clustered_vectors(spark, folder).collect())) == sorted(expected)


def test_no_vectors(spark, tmp_path):
    folder = write(spark, tmp_path, embeddings=([(1, None)], "vec_id long, embedding array<float>"))
    assert queries.clustered_vectors(spark, folder).collect() == []
