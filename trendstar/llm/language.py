"""Language identification from averaged subword embeddings, with calibrated rejection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.llm.subwords import SubwordModel, fit, has_letter, held_out, sampled, train
from trendstar.tables import read_table

#: Documents to learn from; more are sampled down to about this many, and some more of rare languages.
TRAINING_ROWS = 5_000
UNKNOWN = "und"
#: Share of rightly recognised texts that may be rejected as unsure.
REJECTED_SHARE = 0.01


@dataclass
class LanguageModel:
    model: SubwordModel
    accept_from: float


def _train(texts: list, labels: list) -> LanguageModel:
    """Fit on four fifths; the last fifth tells how sure right answers are."""
    cut = np.arange(len(texts)) % 5 == 4
    pick = lambda rows, keep: [x for x, k in zip(rows, keep) if k]
    model = train(pick(texts, ~cut), pick(labels, ~cut), epochs=3)
    sure = [0.0]
    if cut.any() and model.classes:
        chances = model.probabilities(pick(texts, cut))
        right = np.array([model.classes[k] for k in chances.argmax(1)], object) == np.array(pick(labels, cut), object)
        sure = chances.max(1)[right] if right.any() else sure
    return LanguageModel(model, float(np.quantile(sure, REJECTED_SHARE)))


def train_languages(documents: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn the values of ``lang`` from documents outside the held-out quarter."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    return fit(sampled(known.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string").alias("label")), rows), _train)


def languages(documents: DataFrame, trained: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) of every row.

    ``accepted`` tells whether the score reaches the calibrated limit.  A null
    text, a text without a letter, and any text under a model that knows no
    language, is ``und`` with score zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*trained.model.classes, UNKNOWN], object)
        for batch in batches:
            texts = batch["text"].to_pylist()
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if len(names) > 1:
                chances = trained.model.probabilities(texts)
                letters = np.fromiter(map(has_letter, texts), bool, len(texts))
                best, score = np.where(letters, chances.argmax(1), best), np.where(letters, chances.max(1), score)
            accepted = (best < len(names) - 1) & (score >= trained.accept_from)
            columns = [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, accepted boolean"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, root, "documents")
    return languages(documents, train_languages(documents)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )
