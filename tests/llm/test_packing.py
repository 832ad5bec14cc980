import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tallyframe.llm.packing import balance, pack

FOLDER = os.environ["TOKENIZER_DIR"]


def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_balance_covers_everything_without_waste():
    rng = random.Random(9)
    for _ in range(50):
        lengths = [rng.randint(1, 60) for _ in range(rng.randint(1, 40))]
        room, seen = defaultdict(list), defaultdict(list)
        for doc, start, n, sequence, offset in balance(lengths, 16):
            room[sequence].append((offset, n))
            seen[doc].append((start, n))
        for spans in [*room.values(), *seen.values()]:
            spans.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0
        assert [sum(n for _, n in seen[i]) for i in range(len(lengths))] == lengths
        assert len(room) == -(-sum(lengths) // 16) and all(sum(n for _, n in r) <= 16 for r in room.values())


def test_pack_documents(spark):
    texts = {1: None, 2: "", 3: "one two three", 4: "long text " * 3000, None: "no id"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, offset string")
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = pack(docs, path, capacity=64).collect()
    for i, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in own for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1] and own[0].doc_tokens == len(ids)
    assert pack(docs.limit(0), path).count() == 0
