"""Encode texts with a byte-level BPE vocabulary, and decode them.

Words are encoded once and then looked up. The tokenizer never splits some stretches of text, such as a million line
feeds or letters in a row; merging their bytes takes long, and all of it waits on one task. So a long stretch is
halved, its halves are encoded apart, and the tokens around each join are encoded again in a window that grows until
its outermost tokens are those that both sides had. Byte pairs are merged by rank alone, so a row of tokens is the
encoding of its bytes exactly if every two neighbours are: the result is that of the whole stretch.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from tallyframe.llm.staging import stored
from tallyframe.llm.text_batches import frugal, give_back

CACHED_WORDS = 250_000
CUT_CHARS = 1 << 18

#: Stretches without a space before a visible character, from which on the tokenizer's own splits are used.
LONG_WORD = 1 << 12

#: Stretches that are not halved any more.
LEAF = 1 << 10

#: Texts with more characters are spread over several tasks.
PART_CHARS = 1 << 17

#: How byte-level BPE vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> str:
    """The visible character by which vocabulary files write each of the 256 bytes.

    Printable Latin-1 characters stand for themselves, the others for the characters from 256 on.
    """
    others = iter(range(256, 512))
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


def _white(character: str) -> bool:
    """Whether the tokenizer counts the character as white space; Python also counts four separator characters."""
    return character.isspace() and not "\x1c" <= character <= "\x1f"


class Encoder(dict):
    """Token ids by word: each word is tokenised once and then looked up.

    Texts are cut before a space that a visible character follows. The tokenizer never joins characters across such a
    place, so the ids are those of the whole text. Tokens added to the vocabulary, such as an end-of-text mark, are
    found first; what stands between them is tokenised like texts of its own.
    """

    _words = re.compile(r" (?=\S)").split
    _place = re.compile(r" (?=\S)").search

    def __init__(self, path: str):
        """``path``: the JSON file of a byte-level BPE tokenizer without normalisation."""
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.characters = byte_characters()
        code = {c: b for b, c in enumerate(self.characters)}
        added = described["added_tokens"]
        if any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"added tokens that depend on the text around them are not supported: {added}")
        self.added = {token["content"]: token["id"] for token in added}
        vocabulary = {token: i for token, i in described["model"]["vocab"].items() if token not in self.added}
        ranks = {bytes(map(code.__getitem__, token)): i for token, i in vocabulary.items()}
        self.tokenizer = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.written = {i: token for token, i in vocabulary.items()}
        whole = Tokenizer.from_file(path)
        self._pretokens, self._merge = whole.pre_tokenizer.pre_tokenize_str, whole.model.tokenize
        longest_first = sorted(self.added, key=len, reverse=True)
        self._split_added = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})").split
        self._forget()

    def _forget(self) -> None:
        """Start again with the added tokens only, which are looked up by their ids."""
        self.clear()
        self.new: list[str] = []
        self.ids = np.array([*self.added.values()], np.uint32)
        self.starts, self.sizes = np.arange(len(self.ids)), np.ones(len(self.ids), np.int64)
        self.update(zip(self.added.values(), range(len(self.ids))))

    def __missing__(self, word: str | tuple[str]) -> int:
        """Number a new word; a text's first word comes as a tuple, as no space stands before it."""
        self[word] = at = len(self)
        self.new.append(" " + word if isinstance(word, str) else word[0])
        return at

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids; no special tokens are put around it."""
        if len(self) > CACHED_WORDS:
            self._forget()
        found = []
        for text in texts:
            parts = []
            for i, between in enumerate(self._split_added(text)):
                if i % 2:
                    parts.append(np.array([self[self.added[between]]]))
                    continue
                start = 0
                while start is not None:  # a long text's words are never all held at once
                    cut = self._place(between, start + CUT_CHARS)
                    first, *rest = self._words(between[start : cut and cut.start()])
                    words = [first if start else (first,), *rest]
                    parts.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
                    start = cut and cut.end()
            found.append(np.concatenate(parts))
        if self.new:
            new = [self.tokenizer.encode_ordinary(word) if len(word) < LONG_WORD else self._long(word) for word in self.new]
            sizes = np.fromiter(map(len, new), np.int64, len(new))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.uint32, int(sizes.sum()))])
            self.new = []
        return [self._gather(words) for words in found]

    def _gather(self, words: np.ndarray) -> np.ndarray:
        sizes = self.sizes[words]
        return self.ids[np.repeat(self.starts[words] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]

    def unsplit(self, text: str, start: int = 0) -> Iterator[tuple[int, int, str]]:
        """Start, end and written bytes of each stretch that the tokenizer does not split, from a place where it splits.

        The text is read in windows; what ends close to a window's end may go on behind it and is read again.
        """
        size = LONG_WORD
        while start < len(text):
            last = start + size >= len(text)
            found = [(a, b, s) for s, (a, b) in self._pretokens(text[start : start + size]) if last or b <= size - 8]
            yield from ((start + a, start + b, s) for a, b, s in found)
            start, size = (start + found[-1][1], LONG_WORD) if found else (start, size * 2)

    def _long(self, word: str) -> list[int]:
        return [i for _, _, written in self.unsplit(word) for i in self.halves(written)]

    def halves(self, written: str) -> list[int]:
        """Ids of a stretch that the tokenizer does not split."""
        if len(written) <= LEAF:
            return [token.id for token in self._merge(written)]
        middle = len(written) // 2
        return self.join(self.halves(written[:middle]), self.halves(written[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of two neighbouring parts of an unsplit stretch together."""
        window = 4
        while True:
            a, b = max(len(left) - window, 0), min(window, len(right))
            again = [token.id for token in self._merge("".join(map(self.written.__getitem__, left[a:] + right[:b])))]
            if (not a or again[0] == left[a]) and (b == len(right) or again[-1] == right[b - 1]):
                return left[:a] + again + right[b:]
            window *= 2

    def join_all(self, parts: list[list[int]]) -> list[int]:
        """Ids of an unsplit stretch from those of its parts, neighbours first."""
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def parts(self, text: str, size: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
        """Cut a long text into parts of about `size` characters, and say which go on with the unsplit stretch before them.

        The other parts start where the tokenizer splits, so their ids follow one another.
        """
        for i, between in enumerate(self._split_added(text)):
            if i % 2 or len(between) <= size:
                yield from [(between, False)] if between else []
                continue
            start = 0
            while start < len(between):
                place = self._place(between, start + size // 2, start + size)
                if place or len(between) - start <= size:
                    end = place.start() if place else len(between)
                    yield between[start:end], False
                else:
                    before = a = start
                    for this, end, _ in self.unsplit(between, start):
                        before, a = a, this
                        if end - a > size or end - start > size and not _white(between[end - 1]):
                            break
                    # At a part's end, white space would be split otherwise than before a visible character.
                    apart = before if _white(between[max(a - 1, start)]) else a
                    yield from ((between[x:y], False) for x, y in ((start, apart), (apart, a)) if y > x)
                    yield from ((between[x : min(x + size, end)], x > a) for x in range(a, end, size))
                start = end


def encode(docs: DataFrame, tokenizer: str, *, text: str = "text", part_chars: int = PART_CHARS) -> DataFrame:
    """Replace column ``text`` by ``ids``: its token ids as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the path of a tokenizer's JSON file: byte-level BPE without normalisation. No special tokens are
    put around a text; those that stand in it keep their ids. Texts of more than ``part_chars`` characters are cut into
    parts that tasks share. A NULL text counts as empty; repeated rows are encoded each; an empty table gives no rows;
    an input column named ``ids`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "ids")]
    schema = docs.select(*kept).schema.add("ids", "binary")
    long = F.coalesce(F.length(text), F.lit(0)) > part_chars
    short = docs.where(~long).select(*kept, F.col(text).alias("_text")).mapInArrow(_encoded(tokenizer), schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for row, text in zip(batch.column("_row").to_pylist(), batch.column("_text")):
                for i, (part, goes_on) in enumerate(encoder.parts(text.as_py(), part_chars)):
                    yield pa.RecordBatch.from_pydict({"_row": [row], "_part": [i], "_goes_on": [goes_on], "_text": [part]})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for i, parts in enumerate(batch.column("_parts")):
                stretches = []
                for part in parts.as_py():
                    if not part["_goes_on"]:
                        stretches.append([])
                    stretches[-1].append(np.frombuffer(part["ids"], "<u4"))
                ids = [np.array(encoder.join_all([x.tolist() for x in s]), "<u4") if len(s) > 1 else s[0] for s in stretches]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(i, 1) for c in kept), pa.array([np.concatenate(ids).tobytes()], pa.binary())], [*kept, "ids"]
                )

    rows = stored(docs.where(long).select(F.monotonically_increasing_id().alias("_row"), F.struct(F.lit(0), *kept).alias("_rest"), F.col(text).alias("_text")), "long")
    parts = rows.select("_row", "_text").mapInArrow(frugal(cut), "_row long, _part long, _goes_on boolean, _text string")
    ids = parts.repartition("_row", "_part").mapInArrow(_encoded(tokenizer), "_row long, _part long, _goes_on boolean, ids binary")
    whole = ids.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("_part", "_goes_on", "ids"))).alias("_parts"))
    whole = whole.join(rows.select("_row", "_rest"), "_row").select(*(F.col("_rest")[c].alias(c) for c in kept), "_parts")
    return short.unionByName(whole.mapInArrow(frugal(joined), schema))


def _encoded(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the last column of a task's batches, texts, by their ids."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, done = Encoder(tokenizer), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                ids = encoder.encode([x or "" for x in part.columns[-1].to_pylist()])
                ids = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*part.schema.names[:-1], "ids"])
                done += ids.nbytes
                if done > 1 << 23:
                    give_back()
                    done = 0

    return frugal(of)


def decode(encoded: DataFrame, tokenizer: str, *, ids: str = "ids") -> DataFrame:
    """Replace column ``ids``, as `encode` gives it, by ``text``.

    Special tokens are written out. Bytes that are no UTF-8 become U+FFFD, ids that the vocabulary lacks give nothing,
    and NULL ids an empty text. An input column named ``text`` is replaced.
    """
    kept = [c for c in encoded.columns if c not in (ids, "text")]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        code = {c: b for b, c in enumerate(encoder.characters)}
        pieces = defaultdict(bytes, {i: bytes(map(code.__getitem__, token)) for i, token in encoder.written.items()})
        pieces.update((i, token.encode()) for token, i in encoder.added.items())
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                rows = [np.frombuffer(x or b"", "<u4").tolist() for x in part.columns[-1].to_pylist()]
                texts = [b"".join(map(pieces.__getitem__, row)).decode("utf-8", "replace") for row in rows]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    return encoded.select(*kept, F.col(ids).alias("_ids")).mapInArrow(frugal(of), encoded.select(*kept).schema.add("text", "string"))
