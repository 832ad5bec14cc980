"""All turns here are made up for the tests."""

import itertools
import random
import re

import pytest

from tallyframe.llm.conversation_repair import Repairer, repair
from tallyframe.llm.queries import conversation_digests

WHITE = " \t\n\v\f\r"


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Keep Spark from joining small partitions, so that conversations are cut."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def faults(turns):
    found, seen = [], set()
    for role, text in turns:
        text_, ended = text or "", (text or "").strip(WHITE)
        found.append("blank" if not ended else "duplicate" if (role, text_) in seen else None if ended[-1] in ".!?" else "truncated")
        seen.add((role, text_))
    return found


def every_repair(turns):
    """The least (cost, audit, repaired turns) of all edits of a few turns, tried one by one."""
    ways = []
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    options = []
    for (role, text), fault in zip(turns, faults(turns)):
        own = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            more = 5 if fault else 0
            own += [(more, "K", [(role, text)])] + [(more + 1, "R", [(r, text)]) for r in ("user", "assistant")]
        options += [own]
    for gaps in itertools.product(inserts, repeat=len(turns) + 1):
        added = [(5 * len(g), "I" * len(g), [(r, "") for r in g]) for g in gaps]
        for picked in itertools.product(*options):
            order = [x for pair in zip(added, picked) for x in pair] + [added[-1]]
            rows = [row for _, _, some in order for row in some]
            if re.fullmatch("(s?(ua)+)?", "".join((role or "?")[0] for role, _ in rows)):
                ways.append((sum(c for c, _, _ in order), "".join(a for _, a, _ in order), rows))
    return min(ways, key=lambda w: w[:2])


def made_up(rng, most):
    texts = ["Fine.", "Fine.", "Well!", "cut off", "", None, " \n", "More? \n", "Yes."]
    return [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None]), rng.choice(texts)) for _ in range(rng.randint(1, most))]


def test_cheapest_edits(spark):
    rng = random.Random(11)
    talks = {i: made_up(rng, 3) for i in range(150)} | {None: [("user", "Hi."), ("assistant", "Hello.")]}
    rows = [(i, n if n else None, role, text, "x") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    edits = repair(spark.createDataFrame(rows, "id long, n long, role string, text string, edit string"), conversation="id", turn="n", role="role", text="text")
    found = {}
    for e in sorted(edits.collect(), key=lambda e: (e.place, e.step)):
        found.setdefault(e.conversation, []).append(e)
    for i, talk in talks.items():
        _, audit, repaired = every_repair(talk)
        assert "".join(e.edit for e in found[i]) == audit, talk
        assert [(e.role, e.text) for e in found[i] if e.edit != "D"] == repaired
        assert [e.fault for e in found[i] if e.edit != "I"] == faults(talk)


def test_cut_conversations_get_the_same_edits():
    repairer, rng = Repairer(), random.Random(2)
    for _ in range(300):
        kinds = [rng.choice("ssuuuaaa?") + rng.choice("    tbd") for _ in range(rng.randint(1, 12))]
        whole = repairer.together([[(0, *way) for way in repairer.between(kinds, 0)]])
        cuts = sorted(rng.sample(range(1, len(kinds)), min(len(kinds) - 1, 3)))
        pieces = [kinds[a:b] for a, b in zip([0, *cuts], [*cuts, len(kinds)])]
        ways = [[(s, *way) for s in range(len(repairer.moves)) for way in repairer.between(piece, s)] for piece in pieces]
        assert "".join(repairer.together(ways)) == "".join(whole)


def test_one_long_conversation_over_several_tasks(spark):
    turns = spark.range(20_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    lost = turns.where("turn != 9001")
    row = conversation_digests(lost).first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 2) and row.audit == "K" * 9000 + "D" + "K" * 10_998
    spread = repair(lost, conversation="conv_id", turn="turn", role="role", text="text").selectExpr("shiftright(place, 33)").distinct().count()
    assert spread > 1


def test_repeated_turns_and_empty_table(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello.")]
    schema = "conv_id long, turn long, role string, text string"
    row = conversation_digests(spark.createDataFrame(rows, schema)).first()
    assert (row.duplicate, row.audit, row.cost) == (1, "KDK", 2)
    assert conversation_digests(spark.createDataFrame([], schema)).collect() == []
