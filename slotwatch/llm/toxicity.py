"""Toxicity scores from an online logistic regression.

Features are hashed words, pairs of neighbouring words and pairs with one word
between them; each counts once in a text, however long. The follow-the-
regularised-leader rule gives every coordinate its own learning rate and keeps
the weights of uninformative features at exactly zero, so that the model is a
short list. Learning takes one task and a sample of bounded size; scoring is
spread over all tasks.

Defined cases: null and empty texts have no features and get the base rate;
without labelled documents every score is 0.5; a label repeated for a document
counts once, contradictory labels as toxic. All columns of the input are kept (a
column named like the output is replaced).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.storage import in_small_batches, read_table

FEATURE_BITS = 20
MARKS = b".,;:!?\"'()[]"


@dataclass(frozen=True)
class Learning:
    """Rates and penalties; ``max_docs`` bounds the sample that is learnt from."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    epochs: int = 6
    max_docs: int = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    features: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS, np.float32)
        out[self.features] = self.weights
        return out


def features(text: str | None) -> np.ndarray:
    """Hashes of the text's words, word pairs and skip pairs, repeats included."""
    words = [crc32(w.strip(MARKS)) for w in (text or "").lower().encode().split()]
    own = np.array(words, np.uint64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    near = (own[:-1] * np.uint64(3) + np.uint64(1)) * mix ^ own[1:]
    skip = (own[:-2] * np.uint64(5) + np.uint64(2)) * mix ^ own[2:]
    return (np.concatenate((own, near, skip)) * mix >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def follow_leader(sets: list[np.ndarray], labels: list[int], how: Learning) -> np.ndarray:
    """Weights after some passes over the texts; the last one is the bias."""
    z, n = np.zeros((2, (1 << FEATURE_BITS) + 1))
    penalty = np.full(len(z), how.l1)
    penalty[-1] = 0

    def weights(at: np.ndarray) -> np.ndarray:
        over = np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -np.sign(z[at]) * over / ((how.beta + np.sqrt(n[at])) / how.alpha + how.l2)

    order = np.random.default_rng(7)
    for _ in range(how.epochs):
        for i in order.permutation(len(sets)):
            at = sets[i]
            w = weights(at)
            slope = sigmoid(w.sum()) - labels[i]
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / how.alpha * w
            n[at] = grown
    return weights(np.arange(len(z)))


def learn_toxicity(labelled: DataFrame, how: Learning = Learning()) -> ToxicityModel:
    """Fit the model to rows (text, toxic), where toxic is 0 or 1."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets, labels = [], []
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                sets.append(np.append(np.unique(features(text)), 1 << FEATURE_BITS).astype(np.int32))
                labels.append(int(toxic))
        if sets:
            w = follow_leader(sets, labels, how)
            at = np.flatnonzero(w)
            yield pd.DataFrame({"feature": at, "weight": w[at]})

    rows = in_small_batches(labelled).select("text", "toxic").repartition(1)
    found = rows.mapInPandas(fit, "feature long, weight double").toPandas()
    bias = found["feature"] == 1 << FEATURE_BITS
    rest = found[~bias]
    return ToxicityModel(
        float(found["weight"][bias].sum()), rest["feature"].to_numpy(), rest["weight"].to_numpy()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic."""
    shared = in_small_batches(docs).sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = shared.value.dense()
        for texts in parts:
            out = []
            for text in texts:
                at = features(text)
                at = np.unique(at[weights[at] != 0])
                out.append(sigmoid(shared.value.bias + float(weights[at].sum())))
            yield pd.Series(out, dtype=float)

    kept = [c for c in docs.columns if c.lower() != "toxicity"]
    return docs.select(*kept, judge(F.col(text_col)).alias("toxicity"))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """About ``max_docs`` labelled documents at most, chosen by a hash of the id."""
    known = labels.where("toxic is not null and doc_id is not null")
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_docs / max(1, known.count())
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) < share * 1_000_000
    return docs.select("doc_id", "text").join(known.where(chosen), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third, picked by a checksum of the id, is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    how = Learning()
    labels = read_table(spark, folder, "labels").where(fold != 1)
    model = learn_toxicity(labelled_sample(docs, labels, how.max_docs), how)
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(fold == 1, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )
