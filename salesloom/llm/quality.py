"""Text quality classifier: naive Bayes features in a support vector machine.

A text's features are the distinct hashed runs of NGRAM bytes that it holds. Each is
scaled by its class log-count ratio, and a linear model with hinge loss is fitted by dual
coordinate descent. A logistic curve, fitted on a part kept from that, turns the margin
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.training import held_out, sample
from salesloom.llm.words import slices, text_buffers

NGRAM = 3
FEATURES = 1 << 18
SAMPLE_ROWS = 5_000
EPOCHS, COST = 12, 1.0
THRESHOLD = 0.3


class Model(NamedTuple):
    weights: np.ndarray  # by feature, log-count ratio included; the last is the intercept
    slope: float
    shift: float


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text; a text shorter than NGRAM bytes has none."""
    data, offsets = text_buffers(texts)
    codes = np.zeros(max(0, len(data) - NGRAM + 1), np.uint32)
    for i in range(NGRAM):
        codes = codes * np.uint32(0x01000193) + data[i:i + len(codes)]
    codes = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - 18)
    seen = np.zeros(FEATURES, bool)
    for low, high in zip(offsets[:-1], offsets[1:]):
        own = codes[low:max(low, high - NGRAM + 1)]
        seen[own] = True
        own = own[seen[own]] if len(own) < 2_000 else np.flatnonzero(seen)
        seen[own] = False
        yield np.unique(own)


def margin(weights: np.ndarray, found: np.ndarray) -> float:
    """The model's answer for one text, whose features are scaled to length 1."""
    return float(weights[found].sum() / max(1, len(found)) ** 0.5 + weights[-1])


def train(texts: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit on features and labels 0 or 1. One class alone gives a constant score."""
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(FEATURES + 1), 0.0, 4.0 if labels.any() else -4.0)
    rng, y = np.random.default_rng(3), np.where(labels == 1, 1.0, -1.0)
    counts = [np.ones(FEATURES) for _ in range(2)]
    for found, label in zip(texts, labels):
        counts[int(label)][found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    order = rng.permutation(len(y))
    fitted, kept = order[len(y) // 5:], order[:len(y) // 5]
    scaled = [ratio[f] / max(1, len(f)) ** 0.5 for f in texts]
    norms = np.array([s @ s + 1 for s in scaled])
    most = COST * len(y) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum()))
    weights, alpha = np.zeros(FEATURES + 1), np.zeros(len(y))
    for _ in range(EPOCHS):
        for i in rng.permutation(fitted):
            gradient = y[i] * (weights[texts[i]] @ scaled[i] + weights[-1]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), most[i])
            if new != alpha[i]:
                change, alpha[i] = (new - alpha[i]) * y[i], new
                weights[texts[i]] += change * scaled[i]
                weights[-1] += change
    weights[:-1] *= ratio
    m, t = np.array([margin(weights, texts[i]) for i in kept]), (y[kept] > 0).astype(float)
    t = np.where(t > 0, (t.sum() + 1) / (t.sum() + 2), 1 / ((1 - t).sum() + 2))
    slope, shift = 1.0, 0.0
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-(slope * m + shift)))
        w, e = p * (1 - p) + 1e-6, p - t
        h = np.array([[w @ (m * m) + 1e-3, w @ m], [w @ m, w.sum() + 1e-3]])
        step = np.linalg.solve(h, [e @ m, e.sum()])
        slope, shift = slope - np.clip(step[0], -1, 1), shift - np.clip(step[1], -1, 1)
    return Model(weights, slope, shift)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([f.astype(np.int32) for f in features(batch.column("text"))], pa.list_(pa.int32()))], ["label", "found"])


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        m = np.array([margin(model.weights, f) for f in features(batch.column("text"))])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(model.slope * m + model.shift, -500, 500))))], ["doc_id", "score"])


def train_on(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Train on about `rows` labelled documents, none of them held out.

    A document labelled both ways counts as of low quality. Without a labelled text every
    score is one half.
    """
    known = sample(labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")), rows)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(known), "doc_id")  # `rows` rows at most
    taken = texts.select("label", "text").mapInArrow(_features, "label int, found array<int>").toArrow()
    if not taken.num_rows:
        return Model(np.zeros(FEATURES + 1), 0.0, 0.0)
    return train([np.array(f, np.int64) for f in taken["found"].to_pylist()], taken["label"].to_numpy())


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and `score`, the probability of good quality, of every document.

    Every whole text is read; null and empty texts get the model's score for no features.
    Repeated rows are kept and other columns ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(partial(_score, model=model), "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learning from labelled ones not held out."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(docs, train_on(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
