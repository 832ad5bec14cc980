"""Repair the turns of conversations at the lowest cost, so that their roles follow a grammar.

A generalised LR parser reads each conversation and tries all edits at once: keep a turn, give it another role, delete
it, or insert an empty one before it. Its stacks share their lower parts; where two edits lead to equal stacks, only
the one with the smaller (cost, edits) goes on. The role grammar has few stacks, so a conversation may be cut anywhere:
a task notes the best edits from each stack to each other one, and the pieces are put together afterwards. One huge
conversation is therefore shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.llm.staging import stored

#: Roles by their initials: nothing, or pairs of user and assistant turns, after a system turn or not.
GRAMMAR = {"conversation": ["", "turns", "s turns"], "turns": ["u a", "turns u a"]}
START = "conversation"

ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\v\f\r"

#: What an edit costs: keep, rerole, delete, insert. A truncated turn that stays costs more.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF = 5

#: Steps as they are noted: k keeps a turn, d deletes it, U and A give it a role, u and a insert a turn before it.
NOTED = {"k": "K", "d": "D", "U": "R", "A": "R", "u": "I", "a": "I"}
#: Faults by the letters that stand for them.
FAULTS = {" ": None, "b": "blank", "d": "duplicate", "t": "truncated"}

_AUDIT = str.maketrans(NOTED)

Item = tuple[str, tuple[str, ...], int]
State = frozenset[Item]
Stack = tuple[State, ...]


def _closed(items: set[Item]) -> State:
    """The items with all that may start where one of them stands."""
    todo = list(items)
    while todo:
        _, body, dot = todo.pop()
        new = {(body[dot], tuple(b.split()), 0) for b in GRAMMAR.get(body[dot], [])} - items if dot < len(body) else set()
        items |= new
        todo += new
    return frozenset(items)


def _after(state: State, symbol: str) -> State:
    return _closed({(head, body, dot + 1) for head, body, dot in state if body[dot : dot + 1] == (symbol,)})


def shift(stack: Stack, symbol: str) -> set[Stack]:
    """The stacks after reading ``symbol``: every complete rule may be reduced or, where it can go on, left."""
    found, todo = set(), [stack + (top,)] if (top := _after(stack[-1], symbol)) else []
    while todo:
        now = todo.pop()
        if any(dot < len(body) or head == START for head, body, dot in now[-1]):
            found.add(now)
        for head, body, dot in now[-1]:
            if dot == len(body) and head != START:
                below = now[: len(now) - dot]
                todo.append(below + (_after(below[-1], head),))
    return found


class Repairer:
    """The cheapest edits between the parser's stacks, which are numbered; 0 is the empty one."""

    def __init__(self):
        stacks = [(_closed({(START, tuple(b.split()), 0) for b in GRAMMAR[START]}),)]
        self.moves: list[list[tuple[str, int]]] = []
        for stack in stacks:  # grows meanwhile
            after = [(symbol, s) for symbol in "sua" for s in shift(stack, symbol)]
            stacks += dict.fromkeys(s for _, s in after if s not in stacks)
            self.moves.append([(symbol, stacks.index(s)) for symbol, s in after])
        self.accepting = {i for i, s in enumerate(stacks) if any(h == START and dot == len(b) == len(s) - 1 for h, b, dot in s[-1])}
        self.inserts = [self._inserts(i) for i in range(len(stacks))]
        self.steps = {
            initial + fault: [self._steps(i, initial, fault) for i in range(len(stacks))] for initial in "sua?" for fault in FAULTS
        }

    def _inserts(self, start: int) -> dict[int, str]:
        """The fewest inserted turns that lead from a stack to each other one."""
        found, todo = {start: ""}, [start]
        for at in todo:  # grows meanwhile
            new = {stop: found[at] + symbol for symbol, stop in self.moves[at] if symbol in ROLES and stop not in found}
            found |= new
            todo += new
        return found

    def _steps(self, start: int, initial: str, fault: str) -> list[tuple[int, int, str, str]]:
        """(stack, cost, audit, steps) for one turn; ``fault`` is one of `FAULTS`."""
        best: dict[int, tuple[int, str, str]] = {}
        for at, inserted in self.inserts[start].items():
            ways = [(at, COSTS["D"], "d")]
            if fault in " t":
                more = CUT_OFF if fault == "t" else 0
                ways += [(stop, more, "k") for symbol, stop in self.moves[at] if symbol == initial]
                ways += [(stop, more + COSTS["R"], symbol.upper()) for symbol, stop in self.moves[at] if symbol in ROLES]
            for stop, cost, step in ways:
                steps = inserted + step
                way = (cost + COSTS["I"] * len(inserted), steps.translate(_AUDIT), steps)
                best[stop] = min(best.get(stop, way), way)
        return [(stop, *way) for stop, way in best.items()]

    def between(self, kinds: list[str], start: int) -> Iterator[tuple[int, int, str]]:
        """(stack, cost, steps) of the best edits from stack ``start`` over some turns to each stack.

        Of equal costs, the least audit wins. Audits of the same turns end with a turn's own edit, so none starts with
        another one, and their order so far is all that must be known of them.
        """
        best, back = {start: (0, 0)}, []
        for kind in kinds:
            found: dict[int, tuple[tuple[int, int, str], int, str]] = {}
            for at, (cost, order) in best.items():
                for stop, more, audit, steps in self.steps[kind][at]:
                    way = (cost + more, order, audit)
                    if stop not in found or way < found[stop][0]:
                        found[stop] = (way, at, steps)
            orders = {audit: i for i, audit in enumerate(sorted({way[1:] for way, _, _ in found.values()}))}
            best = {stop: (way[0], orders[way[1:]]) for stop, (way, _, _) in found.items()}
            back.append({stop: (at, steps) for stop, (_, at, steps) in found.items()})
        for stop, (cost, _) in best.items():
            at, steps = stop, []
            for step in reversed(back):
                at, taken = step[at]
                steps.append(taken)
            yield stop, cost, "".join(reversed(steps))

    def together(self, pieces: list[list[tuple[int, int, int, str]]]) -> list[str]:
        """The steps of the best edits over pieces of (start, stop, cost, steps) that follow one another."""
        best: dict[int, tuple[int, tuple[str, ...], tuple[str, ...]]] = {0: (0, (), ())}
        for piece in pieces:
            found: dict[int, tuple[int, tuple[str, ...], tuple[str, ...]]] = {}
            for start, stop, more, steps in piece:
                if start in best:
                    cost, audits, taken = best[start]
                    way = (cost + more, (*audits, steps.translate(_AUDIT)), (*taken, steps))
                    found[stop] = min(found.get(stop, way), way)
            best = found
        ends = []
        for at, (cost, audits, taken) in best.items():
            for stop, inserted in self.inserts[at].items():
                if stop in self.accepting:
                    ends.append((cost + COSTS["I"] * len(inserted), (*audits, inserted.translate(_AUDIT)), (*taken[:-1], taken[-1] + inserted)))
        return list(min(ends)[2])


def _ordered(turns: DataFrame) -> DataFrame:
    """Store the turns in order, with their number ``place`` and the faults that show in a turn by itself.

    They are dealt to tasks by ranges, equal ones too, so a conversation of any length is spread over tasks.
    ``place >> 33`` is the range; within it, places have no gaps.
    """
    order = ["conversation", F.asc_nulls_first("turn"), "role", "text", "_copy"]
    turns = turns.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    ended = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    fault = F.when(ended == "", "b").when(F.right(ended, F.lit(1)).isin(*".!?"), " ").otherwise("t")
    digest = F.md5(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    return stored(turns.drop("_copy").select(F.monotonically_increasing_id().alias("place"), "*", digest.alias("digest"), fault.alias("fault")), "turns")


def _parsed(rows: DataFrame) -> DataFrame:
    """The best edits of each conversation between the parser's stacks, for each range of places that it lies in."""
    firsts = rows.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") == "b") | F.col("first"), F.col("fault")).otherwise("d")
    initial = F.left("role", F.lit(1))
    kind = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault)
    light = rows.join(firsts, "place", "left").select(F.shiftright("place", 33).alias("range"), "place", "conversation", kind.alias("kind"))
    schema = StructType([light.schema["conversation"], *StructType.fromDDL(
        "place long, faults string, ways array<struct<start: long, stop: long, cost: long, steps: string>>")])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairer, before = Repairer(), None
        turns = (turn for batch in batches for turn in zip(*(c.to_pylist() for c in batch.columns)))
        for (range_, conversation), own in groupby(turns, lambda t: (t[0], t[2])):
            places, kinds = zip(*((t[1], t[3]) for t in own))
            starts = range(len(repairer.moves)) if range_ != before else [0]  # it may have begun in the range before
            before = range_
            ways = [dict(zip(("start", "stop", "cost", "steps"), (s, *way))) for s in starts for way in repairer.between(kinds, s)]
            row = {"conversation": conversation, "place": places[0], "faults": "".join(k[1] for k in kinds), "ways": ways}
            yield pa.RecordBatch.from_pylist([row], to_arrow_schema(schema))

    return light.repartition("range").sortWithinPartitions("place").mapInArrow(of, schema)


def repair(turns: DataFrame, *, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The edits that repair each conversation at the lowest cost, in the order of ``place`` and ``step``.

    Turns are read by ``turn``, missing ones first, then by role and text. ``edit`` is K (kept), R (given ``role``), D
    (deleted) or I (an inserted turn without text); ``was`` is a turn's earlier role. ``fault`` is the first that holds
    of blank (no text but white space), duplicate (role and text stood earlier in the conversation) and truncated (the
    text does not end with . ! or ?). Blank and duplicate turns are always deleted. Costs: R 1, D 2, I 5, and 5 for a
    truncated turn that stays. Of the cheapest repairs, the one with the least edits in ASCII order is taken.

    A NULL text counts as blank and a NULL role as an unknown one; turns of the NULL conversation belong together;
    other columns are ignored; an empty table gives no rows.
    """
    names = {"conversation": conversation, "turn": turn, "role": role, "text": text}
    rows = _ordered(turns.select(*(F.col(old).alias(new) for new, old in names.items())))
    parsed = _parsed(rows)
    pieces = parsed.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("place", "faults", "ways"))).alias("pieces"))
    schema = StructType.fromDDL("place long, faults string, steps string")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairer = Repairer()
        for batch in batches:
            found = []
            for own in batch.column("pieces").to_pylist():
                steps = repairer.together([[tuple(way.values()) for way in piece["ways"]] for piece in own])
                found += [{"place": p["place"], "faults": p["faults"], "steps": s} for p, s in zip(own, steps)]
            yield pa.RecordBatch.from_pylist(found, to_arrow_schema(schema))

    steps = F.regexp_extract_all("steps", F.lit("[ua]*[kdUA](?:[ua]+$)?"), 0)
    chosen = pieces.select("pieces").mapInArrow(of, schema)
    chosen = chosen.select("place", F.posexplode(F.arrays_zip(steps.alias("steps"), F.split("faults", "").alias("faults"))))
    chosen = chosen.where("col.steps is not null").select((F.col("place") + F.col("pos")).alias("place"), "col.steps", F.col("col.faults").alias("fault"))
    edits = rows.drop("fault").join(chosen, "place").select("*", F.posexplode(F.split("steps", "")).alias("step", "noted")).where("noted != ''")
    inserted = F.col("noted").isin(*ROLES)
    spelled = lambda column, words: F.element_at(F.create_map(*(F.lit(x) for pair in words.items() for x in pair)), column)
    return edits.select(
        "conversation", "place", "step", F.when(~inserted, F.col("turn")).alias("turn"), spelled(F.col("noted"), NOTED).alias("edit"),
        F.coalesce(spelled(F.lower("noted"), ROLES), "role").alias("role"), F.when(~inserted, F.col("role")).alias("was"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"), F.when(~inserted, spelled(F.col("fault"), FAULTS)).alias("fault"),
    )
