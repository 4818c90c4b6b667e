"""Toxicity scores from averaged subword embeddings.

Misspelt and inflected insults share character n-grams with known ones, so
they score alike without being in the training texts.  A few insults make a long
text toxic, and the average of all its words would hide them.  So the jointly
trained embeddings and softmax tell how toxic each word is, and a text is judged
by the average of its most toxic words, calibrated on rows kept apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.llm.subwords import SubwordModel, fit, held_out, sampled, train
from trendstar.tables import read_table

#: Labelled documents to learn from; more are sampled down to about this many, and some more of a rare label.
TRAINING_ROWS = 16_000
REJECT_FROM = 0.3
#: Neutral words added to every text in training (see ``SubwordModel``).
NEUTRAL_WORDS = 30
#: Words of a text that decide.
TELLING_WORDS = 3


@dataclass
class ToxicityModel:
    """A word model, and how the average of the most toxic words becomes a probability."""

    words: SubwordModel
    slope: float = 0.0
    offset: float = 0.0

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if self.words.classes != [0, 1]:
            return np.full(len(texts), float(self.words.classes == [1]))
        return 1 / (1 + np.exp(-(self.slope * self.strength(texts) + self.offset)))

    def strength(self, texts: list[str | None]) -> np.ndarray:
        """Average of each text's most toxic words; zero without words."""
        out = np.zeros(len(texts))
        for at, shares in enumerate(self.words.word_shares(texts)):
            if len(shares):
                out[at] = np.sort(shares[:, 1] - shares[:, 0])[-TELLING_WORDS:].mean()
        return out


def _calibrate(strength: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the labels, by Newton steps with a slight pull to zero."""
    centre, spread = strength.mean(), strength.std() or 1.0
    rows, found = np.stack([(strength - centre) / spread, np.ones(len(strength))], 1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(rows @ found)))
        slope = rows.T @ (toxic - chance) - 0.1 * found
        found += np.linalg.solve((rows.T * (chance * (1 - chance))) @ rows + 0.1 * np.eye(2), slope).clip(-2, 2)
    return found[0] / spread, found[1] - found[0] * centre / spread


def _train(texts: list, labels: list) -> ToxicityModel:
    """Fit words on four fifths of the rows and calibrate on the last fifth."""
    apart = np.arange(len(texts)) % 5 == 4
    pick = lambda rows, keep: [x for x, k in zip(rows, keep) if k]
    model = ToxicityModel(train(pick(texts, ~apart), pick(labels, ~apart), neutral=NEUTRAL_WORDS))
    if model.words.classes == [0, 1] and apart.any():
        model.slope, model.offset = _calibrate(model.strength(pick(texts, apart)), np.array(pick(labels, apart)))
    return model


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from documents with a ``toxic`` label of 0 or 1 outside the held-out quarter.

    A document with several labels counts as toxic if one of them says so.
    Without labelled documents, the model scores every text zero.  The sample of
    labels is bounded and goes to every task, so that only its texts move.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return fit(texts.join(F.broadcast(sampled(known, rows)), "doc_id"), _train)


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row; null and empty texts get the score of a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch["text"].to_pylist()))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """The rows that score less than ``reject_from``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch["text"].to_pylist()) < reject_from))

    return documents.mapInArrow(run, documents.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    documents = read_table(spark, root, "documents")
    scores = toxicity_scores(documents, train_toxicity(documents, read_table(spark, root, "labels")))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted")
    )
