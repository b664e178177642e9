"""Score documents by masked pseudo-likelihood.

A small network sees the two words on either side of a gap and predicts the word in
it. Summed over every word of a text, the log-probabilities say how well the words
fit together.

The vocabulary and the network grow with the corpus, about with the square root of its length. A word of the
vocabulary is predicted in three steps, a group of groups, a group in it and the word in that, so that no step looks
at all words. Groups of frequent words are small, so most words are chosen among few. Any other word is predicted as a rare one, and then spelled byte by byte.

All documents take part in training: each worker trains on its own share of the
corpus from the same start, and the workers' networks are averaged after each round. Texts are turned into
numbers of words once, for all rounds and for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.texts import map_text_batches, map_texts, words
from pricecast.sources.storage import checkpointed, shuffles_removed

HIDDEN = 32
#: Where the words around a gap stand, counted from two before it.
AROUND = (0, 1, 3, 4)
#: Number of all words outside the vocabulary.
RARE = 0
#: A word belongs to the vocabulary if it occurs more often than this share of the square root of the corpus length.
OFTEN = 1 / 64
#: Words a network is trained on, at least, for each word of the vocabulary.
WORDS_EACH = 64
#: Words whose surroundings are looked at together; few enough for a processor's cache.
CHUNK = 1024
#: Networks are exchanged in pieces of so many weights.
PIECE = 1 << 14


class Network:
    """Weights for ``n`` words, the rare one included, as one array and as views of its parts.

    Group k holds the words from k * k to below (k + 1) * (k + 1), and groups are grouped in the same way. A step of training takes ``batch``
    words, more for each group as groups become many: large steps are faster, but small ones learn more from a small corpus.
    """

    def __init__(self, n: int, flat: np.ndarray | None = None):
        group = np.sqrt(np.arange(n + 1)).astype(np.int32)
        groups = int(group[n - 1]) + 1
        tops = int(group[groups - 1]) + 1
        self.edge, self.group, self.tops = n, group.astype(np.uint16 if groups < 1 << 16 else np.int32), tops
        self.group[n] = groups  # edges come after all words
        shapes = [(n + 1, HIDDEN), (len(AROUND) * HIDDEN, HIDDEN), *((k, HIDDEN + 1) for k in (tops, groups, n))]
        sizes = [int(np.prod(s)) for s in shapes]
        self.flat = np.zeros(sum(sizes), np.float32) if flat is None else flat
        self.parts = [part.reshape(s) for part, s in zip(np.split(self.flat, np.cumsum(sizes)[:-1]), shapes)]
        self.batch = groups * min(max(16, groups // 2), 128)


def new_network(counts: list[int], seed: int = 1) -> Network:
    """A network that knows how often each word occurs, but not yet where."""
    net, rng = Network(len(counts)), np.random.default_rng(seed)
    seen, mix, *steps = net.parts
    seen[:] = rng.normal(0, 0.3, seen.shape)
    mix[:] = rng.normal(0, HIDDEN**-0.5, mix.shape)
    sums = np.maximum(counts, 1).astype(np.float64)
    for weights in reversed(steps):
        weights[:, HIDDEN] = np.log(sums)
        sums = np.add.reduceat(sums, np.arange(isqrt(len(sums) - 1) + 1) ** 2)
    return net


def descend(weights: np.ndarray, squares: np.ndarray, change: np.ndarray, rate: float) -> None:
    """One step of AdaGrad."""
    squares += change * change
    weights -= rate * change / np.sqrt(squares)


def choose(hidden: np.ndarray, out: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of the ``right`` choices, and the slopes of their negative sum by score, one row per choice."""
    scores = out @ hidden.T
    scores -= scores.max(axis=0)
    columns = np.arange(len(right))
    found = scores[right, columns]
    np.exp(scores, out=scores)
    total = scores.sum(axis=0)
    scores /= total
    scores[right, columns] -= 1
    return found - np.log(total), scores


def around(embed: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """What the network knows of the words around each of ``ids`` but the two at either end, side by side."""
    return embed.take(np.stack([ids[k : len(ids) - 4 + k] for k in AROUND], axis=1), axis=0).reshape(len(ids) - 4, -1)


def predict(net: Network, ids: np.ndarray, squares: Network | None = None, rate: float = 0.0) -> np.ndarray:
    """Log-probability of each of ``ids`` but the two at either end, 0 for edges. With ``squares`` the network learns."""
    embed, mix, *steps = net.parts
    n, right = len(ids) - 4, ids[2:-2]
    result = np.zeros(n, np.float32)
    order = np.argsort(net.group[right], kind="stable")[: np.count_nonzero(right != net.edge)]
    if not len(order):
        return result
    hidden = np.concatenate([np.tanh(around(embed, some) @ mix) for _, some in windows(ids, CHUNK)])
    own = np.ones((len(order), HIDDEN + 1), np.float32)
    own[:, :HIDDEN] = hidden.take(order, axis=0)
    word = right[order]
    group = net.group[word].astype(np.int64)
    top = net.group[group].astype(np.int64)
    chances, back = np.zeros(len(order), np.float32), np.zeros((len(order), HIDDEN), np.float32)
    for step, (of, choice) in enumerate([(np.zeros_like(top), top), (top, group), (group, word)]):
        ends = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(order)]
        for a, b in zip(ends, ends[1:]):
            first, last = (int(of[a]) ** 2, (int(of[a]) + 1) ** 2) if step else (0, net.tops)
            out = steps[step][first:last]
            if len(out) == 1:
                continue
            found, slopes = choose(own[a:b], out, choice[a:b] - first)
            chances[a:b] += found
            if squares:
                back[a:b] += slopes.T @ out[:, :HIDDEN]
                descend(out, squares.parts[2 + step][first:last], slopes @ own[a:b], rate)
    result[order] = chances
    if squares:
        inner, change, slope = np.zeros_like(hidden), np.zeros((len(ids), HIDDEN), np.float32), np.zeros_like(mix)
        inner[order] = back * (1 - own[:, :HIDDEN] ** 2)
        for a, some in windows(ids, CHUNK):
            part = inner[a : a + CHUNK]
            slope += around(embed, some).T @ part
            for k, found in zip(AROUND, np.split(part @ mix.T, len(AROUND), axis=1)):
                change[a + k : a + k + len(part)] += found
        descend(mix, squares.parts[1], slope, rate)
        order = np.argsort(ids)
        first = np.flatnonzero(np.diff(ids[order], prepend=-1))
        rows, change = ids[order[first]], np.add.reduceat(change.take(order, axis=0), first)
        sums = squares.parts[0][rows] + change * change
        squares.parts[0][rows] = sums
        embed[rows] -= rate * change / np.sqrt(sums)
    return result


def windows(ids: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of ``ids`` with the two words on either side, so that each word is in the middle of one."""
    for a in range(0, len(ids) - 4, size):
        yield a, ids[a : a + size + 4]


def vocabulary(docs: DataFrame) -> tuple[dict[str, int], int, DataFrame]:
    """Counts of the frequent words, most frequent first; the number of all words; and the other words with ``count``."""
    found = docs.select(F.explode_outer(words(F.lower("text"))).alias("word")).where("word is not null")
    counts = checkpointed(found.groupBy("word").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = F.col("count") > max(1.0, OFTEN * sqrt(total))
    frequent = sorted(counts.where(often).collect(), key=lambda r: (-r["count"], r.word))
    return {r.word: r["count"] for r in frequent}, total, counts.where(~often)


def spelling(rare: DataFrame) -> np.ndarray:
    """Log-probability of each byte after each other one in ``rare`` words, which begin and end with a space."""

    def pairs(batches):
        for batch in batches:
            found, times = (c.to_pylist() for c in batch.columns)
            text = np.frombuffer(b" ".join([b"", *found, b""]), np.uint8).astype(np.int64)
            if found:
                n = np.bincount(text[:-1] * 256 + text[1:], np.repeat(times, [len(w) + 1 for w in found]))
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], ["pair", "n"])

    counts = np.ones(1 << 16)
    for r in rare.select(F.col("word").cast("binary"), "count").mapInArrow(pairs, "pair long, n double").groupBy("pair").sum("n").collect():
        counts[r[0]] += r[1]
    counts = counts.reshape(256, 256)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def number_words(docs: DataFrame, numbers: dict[bytes, int], spelled: np.ndarray) -> DataFrame:
    """Per row doc_id, the numbers of its words and two edges as ``text``, and the log-probability of its rare words' ``spelling``."""
    edges = np.full(2, len(numbers) + 1, np.int32).tobytes()

    def number(text: bytes | None) -> tuple[bytes, float]:
        found = (text or b"").decode("utf-8", "replace").lower().encode().split()
        ids = np.array([numbers.get(w, RARE) for w in found], np.int32)
        letters = np.frombuffer(b"".join([b" ", *(found[i] + b" " for i in np.flatnonzero(ids == RARE))]), np.uint8)
        return ids.tobytes() + edges, float(spelled[letters[:-1], letters[1:]].sum())

    return map_texts(docs, number, "text binary, spelling double")


def joined(texts: list[bytes], edge: int) -> np.ndarray:
    """The numbers of the words of all texts, with two edges around each text."""
    return np.concatenate([np.full(2, edge, np.int32), np.frombuffer(b"".join(texts), np.int32)])


def train_round(texts: DataFrame, n: int, start: np.ndarray, rate: float) -> np.ndarray:
    """Train on every word of ``texts``, which are numbered, from ``start`` and average the results, weighted by words seen."""

    def fit(batches):
        net, squares, seen = Network(n, start.copy()), Network(n, np.ones_like(start)), 0
        for batch in batches:
            ids = joined(batch.column(0).to_pylist(), n)
            for _, some in windows(ids, net.batch):
                predict(net, some, squares, rate)
            seen += np.count_nonzero(ids != n)
        if seen:
            for k in range(0, len(start), PIECE):
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([net.flat[k : k + PIECE].tobytes()]), pa.array([float(seen)])], ["at", "net", "seen"])

    def mean(rows: pa.Table) -> pa.Table:
        nets = np.array([np.frombuffer(x, np.float32) for x in rows["net"].to_pylist()])
        found = np.average(nets, axis=0, weights=rows["seen"].to_numpy()).astype(np.float32)
        return pa.table({"at": rows["at"][:1], "net": [found.tobytes()]})

    nets = texts.mapInArrow(fit, "at long, net binary, seen double")
    found = sorted(nets.groupBy("at").applyInArrow(mean, "at long, net binary").collect())
    return np.frombuffer(b"".join(r.net for r in found), np.float32)


def score_documents(docs: DataFrame, rounds: int = 2, rate: float = 0.1) -> DataFrame:
    """Pseudo-log-likelihood of every whole text of ``docs`` (doc_id, text).

    Word counts cover the whole corpus. Training takes every word of every document as a gap,
    ``rounds`` times over; scoring takes every word. One row per input row, repeated rows included: doc_id, n_words,
    ``log_likelihood`` (natural logarithm, at most 0) and ``per_word``, its mean. A null or blank text has no
    words, likelihood 0 and a null mean. A null doc_id is passed on; other columns are not read.
    """
    with shuffles_removed(docs.sparkSession):
        frequent, total, others = vocabulary(docs)
        n = len(frequent) + 1
        numbered = checkpointed(number_words(docs, {word.encode(): i for i, word in enumerate(frequent, 1)}, spelling(others)))
        flat = new_network([total - sum(frequent.values()), *frequent.values()]).flat
        texts = numbered.select("text").coalesce(max(1, total // (WORDS_EACH * n)))
        for k in range(rounds if total else 0):
            flat = train_round(texts, n, flat, rate / (k + 1))

    def score(texts: list[bytes]) -> list[tuple]:
        net, ids = Network(n, flat), joined(texts, n)
        chances = np.concatenate([predict(net, some) for _, some in windows(ids, net.batch)] + [np.zeros(2)], dtype=np.float64)
        lengths = np.array([len(text) // 4 for text in texts])
        fits = np.add.reduceat(chances, np.cumsum(lengths) - lengths)
        return list(zip((lengths - 2).tolist(), fits.tolist()))

    found = map_text_batches(numbered, score, "n_words long, fit double", ["doc_id", "spelling"])
    fit = F.col("fit") + F.col("spelling")
    return found.select("doc_id", "n_words", fit.alias("log_likelihood"), F.when(F.col("n_words") > 0, fit / F.col("n_words")).alias("per_word"))
