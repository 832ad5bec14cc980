import random

from xxhash import xxh64_intdigest

from tallyframe.llm.components import components
from tallyframe.llm.simhash import fingerprint, links, near_duplicates


def plain_fingerprint(text, k):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    return value - (1 << 64) if value >> 63 else value


def plain_components(values, most):
    low = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= most and low[i] < low[j]:
                    low[j], changed = low[i], True
    return low


def test_fingerprint_equals_definition():
    for text in (None, "", " \n", "One", "one TWO\x0bthree", "É a\u00a0b c  d É a b c d e É", "w " * 50 + "end"):
        assert fingerprint(text.encode() if text is not None else None, 4) == plain_fingerprint(text, 4)


def test_components_of_all_pairs(spark):
    rng = random.Random(1)
    values = [0, -1, 1, -(1 << 63)]
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 15)):
            for _ in range(rng.randint(0, 5)):
                value ^= 1 << rng.randrange(64)
            values.append(value - (1 << 64) if value >> 63 else value)
    values = sorted(set(values))
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.component for r in components(links(prints, 4)).collect()}
    assert [found.get(v, v) for v in values] == [values[i] for i in plain_components(values, 4)]


def test_groups_of_documents(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long), (3, long.upper().replace("W", "w")), (9, long + " tail"), (2, None), (4, ""), (7, "all else here differs"), (7, "all else here differs")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = near_duplicates(docs)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(2, 2), (3, 3), (4, 2), (5, 3), (7, 7), (7, 7), (9, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_and_odd_links(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100), (None, 3), (70, 72), (72, 70), (71, 72)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {70: 70, 71: 70, 72: 70}
