"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of WINDOW bytes. Filters of several widths slide over each
window, max pooling keeps each filter's strongest answer, and a softmax layer gives the
languages' probabilities; a document's are the mean over its windows. The network is
trained in numpy on a bounded sample of labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.training import held_out, sample
from salesloom.llm.words import slices, text_buffers

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
SAMPLE_ROWS = 4_000
SAMPLE_WINDOWS = 4  # of each sampled text, evenly spread
EPOCHS, BATCH, RATE = 6, 64, 0.01
WINDOWS_AT_ONCE = 512

UNKNOWN = "und"
#: A text whose best language scores less, so that the others together are likelier, is in none of
#: them. Of 3,000 labelled documents not trained on, only three of 2 to 7 characters scored less.
MIN_SCORE = 0.5
#: Texts of fewer characters say too little to be rejected by their score.
SHORT_TEXT = 20
LETTER = regex.compile(r"\p{L}")


class Network(NamedTuple):
    """filters[i]: (width, 256, FILTERS), the answer of each byte at each place of width WIDTHS[i]."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray


def convolve(windows: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Answers of all filters of one width at every place: (windows, places, FILTERS)."""
    places = windows.shape[1] - len(filters) + 1
    out = filters[0][windows[:, :places]]
    for i in range(1, len(filters)):
        out += filters[i][windows[:, i:i + places]]
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def probabilities(net: Network, windows: np.ndarray) -> np.ndarray:
    """The languages' probabilities for each window of bytes."""
    pooled = np.concatenate([convolve(windows, f).max(axis=1) for f in net.filters], axis=1)
    return softmax(np.maximum(pooled, 0) @ net.dense + net.bias)


def train(windows: np.ndarray, labels: list[str]) -> Network:
    """Fit the network by Adam; every language weighs the same."""
    rng = np.random.default_rng(5)
    languages, y = np.unique(labels, return_inverse=True)
    weight = len(y) / (len(languages) * np.bincount(y))
    shapes = [(w, 256, FILTERS) for w in WIDTHS] + [(FILTERS * len(WIDTHS), len(languages)), (len(languages),)]
    params = [rng.normal(0, 0.1, s).astype(np.float32) for s in shapes]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    step = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // BATCH)):
            x, n = windows[rows], np.arange(len(rows))
            answers = [convolve(x, f) for f in params[:-2]]
            best = [a.argmax(axis=1) for a in answers]
            pooled = np.concatenate([np.take_along_axis(a, b[:, None], 1)[:, 0] for a, b in zip(answers, best)], axis=1)
            hidden = np.maximum(pooled, 0)
            error = softmax(hidden @ params[-2] + params[-1])
            error[n, y[rows]] -= 1
            error *= (weight[y[rows]] / len(rows))[:, None]
            back = (error @ params[-2].T) * (pooled > 0)
            grads = [np.zeros_like(p) for p in params[:-2]] + [hidden.T @ error, error.sum(axis=0)]
            for k, (g, b) in enumerate(zip(grads[:-2], best)):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(len(g)):  # only the strongest place of each filter learns
                    np.add.at(g[i], (x[n[:, None], b + i], np.arange(FILTERS)), part)
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(languages.tolist(), params[:-2], params[-2], params[-1])


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last one of each filled up with spaces, and how many each text has."""
    data, offsets = text_buffers(texts)
    counts = -(-np.diff(offsets) // WINDOW)
    first = np.repeat(offsets[:-1] - (np.cumsum(counts) - counts) * WINDOW, counts)
    at = (first + np.arange(len(first)) * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < np.repeat(offsets[1:], counts)[:, None]
    return np.where(inside, np.append(data, 32)[np.where(inside, at, len(data))], 32).astype(np.uint8), counts


def with_letters(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    return np.array([t is not None and LETTER.search(t) is not None for t in texts.to_pylist()], bool)


def predict(net: Network | None, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; without a network no language is known."""
    if net is None:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    windows, counts = cut_windows(texts)
    parts = [probabilities(net, windows[i:i + WINDOWS_AT_ONCE]) for i in range(0, len(windows), WINDOWS_AT_ONCE)]
    sums = np.concatenate([np.zeros((1, len(net.languages))), np.cumsum(np.concatenate(parts, dtype=np.float64), axis=0)]) if parts else np.zeros((1, len(net.languages)))
    ends = np.cumsum(counts)
    mean = (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)[:, None]
    known = with_letters(texts)
    return [net.languages[b] if k else UNKNOWN for b, k in zip(mean.argmax(axis=1), known)], np.where(known, mean.max(axis=1).clip(0, 1), 0.0)


def _add(batches: Iterator[pa.RecordBatch], net: Network) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        languages, scores = predict(net, batch.column("text"))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "score"])


def train_on(docs: DataFrame, rows: int = SAMPLE_ROWS) -> Network | None:
    """Train on windows of about `rows` documents with a language, none of them held out; None if there are none."""
    places = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_WINDOWS - 1)), lambda i: F.substring(
        F.col("text"), (i * F.greatest(F.length("text") - WINDOW, F.lit(0)) / (SAMPLE_WINDOWS - 1)).cast("int") + 1, F.lit(WINDOW)))
    taken = sample(docs.where("lang IS NOT NULL AND text IS NOT NULL"), rows).select("lang", F.explode(F.array_distinct(places)).alias("text")).where("text != ''").toArrow()
    if not taken.num_rows:
        return None
    windows, counts = cut_windows(taken["text"].combine_chunks())
    return train(windows, np.repeat(np.array(taken["lang"].to_pylist()), counts).tolist())


def identify_language(docs: DataFrame, net: Network) -> DataFrame:
    """The documents' doc_id and text with `lang_pred` and `score`.

    Every whole text is read. A text that is null, empty or without any letter gets `und`
    and score 0. Repeated rows are kept; columns other than doc_id and text are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(partial(_add, net=net), "doc_id long, text string, lang_pred string, score double")


def _known(batches: Iterator[pa.RecordBatch], net: Network | None) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        texts = batch.column("text")
        kept = with_letters(texts)
        if net is not None:
            short = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False) < SHORT_TEXT
            kept &= short | (predict(net, texts)[1] >= MIN_SCORE)
        yield batch.filter(pa.array(kept))


def drop_unidentified(docs: DataFrame, net: Network | None) -> DataFrame:
    """The documents, all columns, without those in no known language.

    These are texts without a letter and those that score less than MIN_SCORE, short ones
    excepted. Without a network only texts without a letter are dropped.
    """
    return docs.mapInArrow(partial(_known, net=net), docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from those not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_language(docs, train_on(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
