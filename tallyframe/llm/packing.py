"""Pack tokenised documents into training sequences of balanced attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.bpe import Encoder
from tallyframe.llm.text_batches import frugal, give_back

GROUP_TOKENS = 1 << 20


def balance(lengths: list[int], capacity: int, linear: float = 1.0, quadratic: float = 1 / 2048) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with these token counts, none of them 0.

    A document's full sequences stand alone. The rests, in descending length, go to the sequence of lowest cost that
    has room for them; cost is linear * tokens + quadratic * tokens squared for each piece. A rest that fits nowhere is
    cut to fill the cheapest sequence with any room. At most one sequence is padded, by less than its capacity.
    """
    pieces, rests, sequence = [], [], 0
    for i, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((i, start, capacity, sequence, 0))
            sequence += 1
        if n % capacity:
            rests.append((-(n % capacity), i, n - n % capacity))
    heapq.heapify(rests)
    total = -sum(r[0] for r in rests)
    count = -(-total // capacity)
    room, cost, used = np.full(count, capacity), np.zeros(count), np.zeros(count, np.int64)
    room[-1:] = total - capacity * (count - 1)  # all padding is in the last sequence
    while rests:
        size, i, start = heapq.heappop(rests)
        fits = np.flatnonzero(room >= -size)
        if not len(fits):
            fits = np.flatnonzero(room)
        at = fits[cost[fits].argmin()]
        n = min(-size, int(room[at]))
        pieces.append((i, start, n, sequence + int(at), int(used[at])))
        room[at] -= n
        used[at] += n
        cost[at] += linear * n + quadratic * n * n
        if n < -size:
            heapq.heappush(rests, (size + n, i, start + n))
    return pieces


def pack(docs: DataFrame, tokenizer: str, *, text: str = "text", capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Replace column ``text`` by one row per piece: start, length, ids, doc_tokens, sequence_id and offset.

    ``tokenizer`` is the path of a tokenizer's JSON file: byte-level BPE without normalisation.
    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers; each document ends with ``end_id``.
    Documents are packed in groups of about a million tokens as each task reads them, so nothing is shuffled and a
    group leaves less than one sequence of padding. Sequence ids are unique and the same whenever a task is run again.
    A NULL text counts as empty; repeated rows are packed each; an empty table gives no rows. Input columns with the
    new names are replaced.
    """
    made = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kept = [c for c in docs.columns if c not in (text, *made)]
    schema = docs.select(*kept).schema
    for name, kind in zip(made, ("long", "long", "binary", "long", "long", "long")):
        schema = schema.add(name, kind)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 40

        def packed(rows: list[pa.RecordBatch], ids: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            pieces = balance([len(x) for x in ids], capacity)
            table = pa.Table.from_batches(rows).combine_chunks()
            for at in range(0, len(pieces), 1024):
                doc, start, size, place, offset = zip(*pieces[at : at + 1024])
                columns = [table.column(c).take(pa.array(doc)).combine_chunks() for c in kept]
                made_columns = [pa.array(start), pa.array(size), pa.array([ids[d][s : s + n].tobytes() for d, s, n in zip(doc, start, size)], pa.binary()),
                                pa.array([len(ids[d]) for d in doc]), pa.array(np.array(place) + sequence), pa.array(offset)]
                yield pa.RecordBatch.from_arrays(columns + made_columns, [*kept, *made])
            sequence += max(p[3] for p in pieces) + 1

        rows, ids, held = [], [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                texts = [x or "" for x in part.column("_text").to_pylist()]
                rows.append(part)
                ids += [np.append(x, np.uint32(end_id)).astype("<u4") for x in encoder.encode(texts)]
                held += sum(map(len, ids[-len(texts):]))
                if held >= GROUP_TOKENS:
                    yield from packed(rows, ids)
                    rows, ids, held = [], [], 0
                    give_back()
        if ids:
            yield from packed(rows, ids)

    return docs.select(*kept, F.col(text).alias("_text")).mapInArrow(frugal(of), schema)
