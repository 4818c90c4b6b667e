"""A text classifier on averaged subword embeddings with a linear softmax.

A word is the bag of its character n-grams, each hashed to one of a fixed
number of embedding rows.  A text is the average of its different words, so one
that is repeated all over does not outweigh the rest.  Embeddings and softmax are trained together by stochastic gradient descent in numpy.  After
training, the product of embeddings and softmax gives every n-gram its share
of each class, so scoring a text is averaging the shares of its words.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of letters (and of the few numeric signs that are neither digits nor underscores).
WORDS = re.compile(r"[^\W\d_]+")
N_GRAMS = (2, 3, 4, 5)
BUCKETS = 1 << 16
DIMENSIONS = 8
#: Rows of each label to learn from, if there are so many.
LEAST_ROWS = 400
#: Words whose shares a worker remembers at a time.
REMEMBERED = 300_000


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def word_grams(words: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of every character n-gram of the words, each marked at both ends."""
    joined = "".join([f"<{w}>" for w in words]).encode("utf-32-le", "surrogatepass")
    chars = np.frombuffer(joined, np.uint32).astype(np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 2)
    word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    left = ends[word] - np.arange(len(chars))
    value = np.zeros(len(chars), np.uint64)
    owners, found = [], []
    for n in range(1, max(N_GRAMS) + 1):
        shifted = np.zeros_like(chars)
        shifted[: max(0, len(chars) - n + 1)] = chars[n - 1 :]
        value = value * np.uint64(0x100000001B3) + shifted
        if n in N_GRAMS:
            at = left >= n
            mixed = (value[at] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            owners.append(word[at])
            found.append((mixed >> np.uint64(40)) % np.uint64(buckets))
    return np.concatenate(owners), np.concatenate(found).astype(np.int64)


def _bag(text: str | None, buckets: int, neutral: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, weight) of a text that also has ``neutral`` words without weight."""
    words = list(dict.fromkeys(words_of(text)))
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    word, bucket = word_grams(words, buckets)
    weight = (1 / np.bincount(word))[word] / (len(words) + neutral)
    sums = np.bincount(bucket, weight)
    own = np.flatnonzero(sums)
    return own.astype(np.uint32), sums[own].astype(np.float32)


@dataclass
class SubwordModel:
    """Shares of each n-gram bucket in the class scores, and the classes.

    ``neutral`` words that say nothing are added to every text, so that a text of
    a few words needs stronger ones to leave the average.
    """

    classes: list
    shares: np.ndarray
    bias: np.ndarray
    neutral: int = 0
    _index: dict = field(default_factory=dict, repr=False)
    _table: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_index": {}, "_table": None}

    def _learn(self, words: set[str]) -> None:
        """Remember the shares of new words, after forgetting the old ones if the table is full."""
        new = [w for w in words if w not in self._index]
        if self._table is None or len(self._index) + len(new) > len(self._table):
            self._index.clear()
            new = list(words)
            self._table = np.zeros((max(REMEMBERED, len(new)), len(self.classes)), np.float32)
        if not new:
            return
        word, bucket = word_grams(new, len(self.shares))
        counts, at = np.bincount(word), len(self._index)
        for k in range(len(self.classes)):
            self._table[at : at + len(new), k] = np.bincount(word, self.shares[bucket, k]) / counts
        self._index.update(zip(new, range(at, at + len(new))))

    def word_shares(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text, the shares of its different words (rows) in the classes (columns)."""
        start = 0
        while start < len(texts):
            held, size, stop = [], 0, start
            while stop < len(texts) and size < 50_000:
                held.append(list(dict.fromkeys(words_of(texts[stop]))))
                size += len(held[-1])
                stop += 1
            self._learn(set().union(*held))
            for words in held:
                yield self._table[np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))]
            start = stop

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """One row per text, one column per class; a text without words gets the bias alone."""
        out = np.tile(self.bias, (len(texts), 1))
        for at, shares in enumerate(self.word_shares(texts)):
            if len(shares):
                out[at] += shares.sum(0, dtype=np.float64) / (len(shares) + self.neutral)
        out = np.exp(out - out.max(1, keepdims=True))
        return out / out.sum(1, keepdims=True)


def train(
    texts: list[str | None],
    labels: list,
    epochs: int = 6,
    rate: float = 0.5,
    batch: int = 32,
    buckets: int = BUCKETS,
    neutral: int = 0,
    seed: int = 0,
) -> SubwordModel:
    """Fit embeddings and softmax together with Adagrad steps on small batches."""
    classes = sorted(set(labels))
    target = np.array([classes.index(x) for x in labels])
    bags = [_bag(t, buckets, neutral) for t in texts]
    rng = np.random.default_rng(seed)
    embed = rng.uniform(-1, 1, (buckets, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    soft, bias = np.zeros((DIMENSIONS, len(classes)), np.float32), np.zeros(len(classes), np.float32)
    past = [np.full(x.shape[:1] if x.ndim > 1 else (), 1e-8, np.float32) for x in (embed, soft, bias)]
    place = np.zeros(buckets, np.int64)
    soft += rng.standard_normal(soft.shape).astype(np.float32) * 0.1
    for _ in range(epochs if len(classes) > 1 else 0):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            ids = np.concatenate([bags[k][0] for k in some])
            if not len(ids):
                continue
            weights = np.concatenate([bags[k][1] for k in some])
            doc = np.repeat(np.arange(len(some)), [len(bags[k][0]) for k in some])
            place[ids] = 1
            seen = np.flatnonzero(place)
            place[seen] = np.arange(len(seen))
            own = place[ids]
            place[seen] = 0
            dense = np.zeros((len(some), len(seen)), np.float32)
            dense[doc, own] = weights
            hidden = dense @ embed[seen]
            scores = hidden @ soft + bias
            chance = np.exp(scores - scores.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(some)), target[some]] -= 1
            slopes = (dense.T @ (chance @ soft.T), hidden.T @ chance, chance.sum(0))
            past[0][seen] += (slopes[0] ** 2).mean(1)
            past[1] += (slopes[1] ** 2).mean(1)
            past[2] += (slopes[2] ** 2).mean()
            embed[seen] -= rate * slopes[0] / np.sqrt(past[0][seen])[:, None]
            soft -= rate * 0.2 * slopes[1] / np.sqrt(past[1])[:, None]
            bias -= rate * 0.2 * slopes[2] / np.sqrt(past[2])
    return SubwordModel(classes, embed @ soft, bias.astype(np.float64), neutral)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row belongs to the quarter that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def sampled(rows: DataFrame, most: int, key: str = "doc_id", least: int = LEAST_ROWS) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, picked by the hash of their key.

    Of each ``label``, about ``least`` rows stay, or all if there are fewer, so
    that rare labels are learned from large tables too.
    """
    counts = rows.groupBy("label").agg(F.count("*").alias("_rows"))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    if total <= most:
        return rows
    share = F.greatest(F.lit(most / total), F.lit(float(least)) / F.col("_rows"))
    shares = counts.select("label", share.alias("_share"))
    picked = F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.col("_share") * (1 << 30)
    return rows.join(F.broadcast(shares), "label").where(picked).select(*rows.columns)


def fit(sample: DataFrame, make: Callable[[list, list], object]) -> object:
    """Train on a bounded sample (``text``, ``label``) in one task and return the model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch["text"].to_pylist()
            labels += batch["label"].to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(make(texts, labels))], pa.binary())], ["model"])

    rows = sample.select("text", "label").repartition(1).sortWithinPartitions("text", "label")
    trained = rows.mapInArrow(run, "model binary").first()
    return pickle.loads(trained[0]) if trained else make([], [])
