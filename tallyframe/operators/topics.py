"""Learn topics from word counts, by latent Dirichlet allocation in small steps.

Each step reads a random part of the texts with the topics found so far, and moves the topics towards what it finds
there (online variational Bayes, Hoffman et al. 2010). The texts stay in their tasks. The driver gets one row per word of
the step, added up over all tasks, so its share depends on the vocabulary and not on the number of texts or tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A text's mixture is settled when a round moves it by less than this many words per topic.
SETTLED = 1e-3

#: Word entries worked on at a time; their arrays fit a processor's cache.
ENTRIES = 1 << 15

#: Later steps move the topics less: step n by (DELAY + n) ** -DECAY.
DELAY, DECAY = 1024, 0.51


@dataclass(frozen=True)
class Topics:
    """``weights``: words x topics, how often each topic used each word. ``prior``: what a text holds of each topic before it is read."""

    weights: np.ndarray
    prior: np.ndarray


def digamma(x: np.ndarray) -> np.ndarray:
    """First derivative of the logarithm of the gamma function, for positive numbers."""
    below, x = sum(1 / (x + i) for i in range(6)), x + 6
    r = 1 / (x * x)
    return np.log(x) - 0.5 / x - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r / 240))) - below


def trigamma(x: np.ndarray) -> np.ndarray:
    """Second derivative of the logarithm of the gamma function, for positive numbers."""
    below, x = sum(1 / (x + i) ** 2 for i in range(6)), x + 6
    r = 1 / (x * x)
    return 1 / x + r / 2 + r / x * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r / 30))) + below


def expected_log(held: np.ndarray) -> np.ndarray:
    """Expected logarithm of the shares in each row of Dirichlet parameters."""
    return digamma(held) - digamma(held.sum(-1, keepdims=True))


def mixtures(likely: np.ndarray, counts: np.ndarray, lengths: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Texts x topics: how many words of each text each topic accounts for, with the prior.

    ``likely`` and ``counts`` have an entry for each different word of each text, text after text; ``lengths`` says how
    many entries each text has, one at least.
    """
    found = np.ones((len(lengths), len(prior)))
    moving = np.arange(len(lengths))
    while len(moving):
        text, starts, now = np.repeat(np.arange(len(lengths)), lengths), np.cumsum(lengths) - lengths, found[moving]
        for _ in range(8):
            before, share = now, np.exp(expected_log(now))
            fit = counts / (np.einsum("ij,ij->i", likely, share[text]) + 1e-100)
            now = prior + share * np.add.reduceat(likely * fit[:, None], starts, axis=0)
        found[moving] = now
        still = np.abs(now - before).mean(1) >= SETTLED
        moving, lengths, likely, counts = moving[still], lengths[still], likely[still[text]], counts[still[text]]
    return found


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time: which ones, their words and counts one after the other, and how many each row has."""
    words, counts = (batch.column(c).flatten().to_numpy() for c in ("words", "counts"))
    lengths = batch.column("words").value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)
    first = done = 0
    while first < len(lengths):
        last = max(first + 1, int(np.searchsorted(ends, done + ENTRIES, "right")))
        yield slice(first, last), words[done : ends[last - 1]], counts[done : ends[last - 1]], lengths[first:last]
        first, done = last, int(ends[last - 1])


def _used(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each topic used each word in a task's texts; then the texts' summed expected logarithms, and their number."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely, prior = shared.value
        used = np.zeros((len(likely) + 2, len(prior)))
        for batch in batches:
            for _, words, counts, lengths in _texts(batch):
                entries = likely[words]
                logs = expected_log(mixtures(entries, counts, lengths, prior))
                entries *= np.repeat(np.exp(logs), lengths, axis=0)
                entries *= (counts / (entries.sum(1) + 1e-100))[:, None]
                order = np.argsort(words, kind="stable")
                different, starts = np.unique(words[order], return_index=True)
                used[different] += np.add.reduceat(entries[order], starts, axis=0)
                used[-2] += logs.sum(0)
                used[-1] += len(lengths)
        seen = np.flatnonzero(used.any(1))
        columns = [pa.array(used[seen, topic].astype(np.float32)) for topic in range(len(prior))]
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *columns], ["word", *(f"t{i}" for i in range(len(prior)))])

    return of


def words_by_topic(texts: DataFrame, topics: Topics) -> np.ndarray:
    """How often each topic used each word in ``texts``, and two rows more: summed expected logarithms, number of texts."""
    names = [f"t{i}" for i in range(len(topics.prior))]
    likely = np.exp(expected_log(topics.weights.T)).T
    shared = texts.sparkSession.sparkContext.broadcast((np.ascontiguousarray(likely), topics.prior))
    used = texts.select("words", "counts").mapInArrow(_used(shared), ", ".join(["word int", *(f"{n} float" for n in names)]))
    rows = used.groupBy("word").agg(*(F.sum(n).cast("float").alias(n) for n in names)).toArrow()
    shared.destroy()
    found = np.zeros((len(likely) + 2, len(names)))
    found[rows["word"].to_numpy()] = np.stack([rows[n].to_numpy() for n in names], 1)
    return found


def _better_prior(prior: np.ndarray, logs: np.ndarray, texts: float, rate: float) -> np.ndarray:
    """Move the prior by ``rate`` of a Newton step towards the texts' mean expected logarithms."""
    slope = texts * (logs / texts - expected_log(prior))
    own, common = -texts * trigamma(prior), texts * trigamma(prior.sum())
    moved = prior - rate * (slope - (slope / own).sum() / (1 / common + (1 / own).sum())) / own
    return moved if (moved > 0).all() else prior


def start(texts: DataFrame, vocabulary: int, topics: int, seed: int) -> Topics:
    """Topics that use all words about equally, each leaning towards one text; these texts have little in common.

    Without them, topics often start so alike that one ends up with two themes.
    """
    drawn = texts.select("words", "counts").orderBy(F.rand(seed)).limit(10 * topics).toArrow()
    weights = np.random.default_rng(seed).gamma(100, 0.01, (vocabulary, topics))
    if drawn.num_rows:
        words, counts = (drawn[c].combine_chunks().flatten().to_numpy() for c in ("words", "counts"))
        text = np.repeat(np.arange(drawn.num_rows), drawn["words"].combine_chunks().value_lengths().to_numpy())
        different, place = np.unique(words, return_inverse=True)
        held = np.zeros((drawn.num_rows, len(different)))
        held[text, place] = counts
        alike = held / np.linalg.norm(held, axis=1, keepdims=True)
        nearest = np.zeros(len(held))
        for topic in range(min(topics, len(held))):
            chosen = int(nearest.argmin())
            weights[different, topic] += held[chosen]
            nearest = np.maximum(nearest, alike @ alike[chosen])
    return Topics(weights, np.full(topics, 1 / topics))


def learn(texts: DataFrame, vocabulary: int, topics: int, *, steps: int, share: float, seed: int) -> Topics:
    """Learn ``topics`` topics in ``steps`` steps, each from a random ``share`` of the texts.

    ``texts`` has arrays ``words`` (numbers below ``vocabulary``, each once, at least one) and ``counts``. It is read
    once a step, so it should be stored.
    """
    total = texts.count()
    found = start(texts, vocabulary, topics, seed)
    for step in range(1, steps + 1):
        used = words_by_topic(texts.sample(True, share, seed + step), found)
        logs, read = used[-2], used[-1, 0]
        if read:
            rate = (DELAY + step) ** -DECAY
            weights = (1 - rate) * found.weights + rate * (used[:-2] * (total / read) + 1 / topics)
            found = Topics(weights, _better_prior(found.prior, logs, read, rate))
    return found


def shares(texts: DataFrame, topics: Topics, id: str) -> DataFrame:
    """``id, shares``: how much of each text each topic makes up."""
    likely = np.ascontiguousarray(np.exp(expected_log(topics.weights.T)).T)
    shared = texts.sparkSession.sparkContext.broadcast((likely, topics.prior))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely, prior = shared.value
        for batch in batches:
            for rows, words, counts, lengths in _texts(batch):
                held = mixtures(likely[words], counts, lengths, prior)
                held /= held.sum(1, keepdims=True)
                ends = np.arange(len(held) + 1, dtype=np.int32) * len(prior)
                yield pa.RecordBatch.from_arrays([batch.column(id)[rows], pa.ListArray.from_arrays(ends, held.ravel())], [id, "shares"])

    texts = texts.select(id, "words", "counts")
    return texts.mapInArrow(of, f"`{id}` {texts.schema[id].dataType.simpleString()}, shares array<double>")
