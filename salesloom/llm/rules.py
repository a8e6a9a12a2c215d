"""Quality rules with cutoffs that are proven to keep good documents.

Each rule rejects a document when one measure of its text lies above a cutoff. Cutoffs are
chosen for every stratum (the document's language) on labelled documents: a cutoff counts as
safe if the exact binomial bound on the share of good documents that it rejects stays within
the rule's part of MOST_REJECTED. The error probability is divided among all strata and rules,
so the bounds hold together. Among safe cutoffs, the one that separates low quality best is
taken. A stratum with too few labelled documents for a proof has no cutoffs and loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.words import WHITE_SPACE, mix, shingles, slices, split_words, text_buffers
from salesloom.sources.tables import work_root

#: Of the good documents of a stratum that pass the base rules, at most this share is rejected, with this probability of an error.
MOST_REJECTED, ERROR = 0.02, 0.05
#: Cutoffs tried: sixteen steps for each doubling of a measure counted in thousandths.
STEPS, HIGHEST = 16, 1 << 20
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEW_LINE = np.arange(256) == 10
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
#: So many strata at most are sent to all tasks with their cutoffs (a few numbers each).
BROADCAST_STRATA = 100_000


#: What each rule measures: the first count for each thousand of the second. Much of it speaks against a text.
MEASURES = {
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def _again(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of hashes found twice or more in their row: all of them, and all but the first."""
    keys = mix(hashes + mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    return np.union1d(order[1:][same], order[:-1][same]), order[1:][same]


def count_text(texts: pa.Array) -> list[np.ndarray]:
    """The COUNTS of each text."""
    data, offsets = text_buffers(texts)
    words, lines = split_words(texts, WHITE_SPACE, lower=False), split_words(texts, NEW_LINE, lower=False)
    n = len(texts)

    def inside(found: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(found)])

    letters = inside(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80))
    filled = letters[lines.ends] > letters[lines.starts]
    line_rows = lines.rows()[filled]
    _, later = _again(lines.hashes[filled], line_rows)
    windows, first = shingles(words, 3)
    window_rows = np.repeat(np.arange(n), np.diff(first))
    repeated, _ = _again(windows, window_rows)
    starts = words.first[window_rows[repeated]] + repeated - first[window_rows[repeated]]
    covered = np.zeros(len(words.hashes), bool)
    for place in range(3):
        covered[starts + place] = True
    symbols, repeats = inside(SYMBOLS[data]), inside(covered)
    return [np.diff(words.first), np.diff(letters[offsets]), np.diff(symbols[offsets]), np.bincount(line_rows[later], minlength=n),
            np.diff(repeats[words.first]), np.bincount(line_rows, minlength=n)]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        counts = [pa.array(c, pa.int64()) for c in count_text(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("stratum"), *counts], ["doc_id", "stratum", *COUNTS])


def most_errors(n: int, share: float, error: float) -> int:
    """The most rejections among n good documents that still prove a rejected share of at most `share`.

    With k rejections or fewer, a true share above `share` has probability `error` at most
    (exact binomial tail). -1 if even none would prove it.
    """
    j = np.arange(int(n * share) + 1)
    steps = np.log((n - j[:-1]) / (j[:-1] + 1)) + np.log(share / (1 - share))
    tail = np.cumsum(np.exp(n * np.log1p(-share) + np.concatenate([[0.0], np.cumsum(steps)])))
    return int(np.searchsorted(tail, error, "right")) - 1


def choose_cutoffs(counts: pd.DataFrame, tests: int) -> pd.DataFrame:
    """One stratum's best safe cutoff for each rule that has one.

    counts has stratum, measure, step, good and bad: labelled documents whose measure lies
    above as many cutoffs as `step` says.
    """
    found = []
    for measure, rows in counts.groupby("measure"):
        rows = rows.sort_values("step", ascending=False)
        good, bad = rows["good"].cumsum().to_numpy(), rows["bad"].cumsum().to_numpy()
        gain = bad / max(1, bad[-1]) - good / max(1, good[-1])
        gain[(good > most_errors(int(good[-1]), MOST_REJECTED / len(MEASURES), ERROR / tests)) | (rows["step"] == 0)] = 0
        if gain.max() > 0:
            found.append((counts["stratum"].iloc[0], measure, int(rows["step"].iloc[int(gain.argmax())])))
    return pd.DataFrame(found, columns=["stratum", "measure", "step"])


def _step(part: str, whole: str) -> Column:
    """How many cutoffs lie at or below a measure."""
    measure = F.coalesce(F.floor(1000 * F.col(part) / F.col(whole)), F.lit(0))
    return F.floor(STEPS * F.log2(F.least(measure, F.lit(HIGHEST)) + 1)).cast("int")


def safe_cutoffs(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """stratum and `steps`, a map from measure to the first rejected step.

    A document labelled both good and bad is not used.
    """
    agreed = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    known = counted.where(f"NOT ({BASE_FAILED})").join(agreed.select("doc_id", "quality"), "doc_id")
    steps = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), _step(*parts).alias("step")) for name, parts in MEASURES.items()]))
    counts = known.select("stratum", "quality", steps.alias("m")).groupBy("stratum", "m.measure", "m.step").agg(
        F.sum("quality").cast("long").alias("good"), F.sum(1 - F.col("quality")).cast("long").alias("bad")).checkpoint()
    tests = max(1, counts.select("stratum").distinct().count()) * len(MEASURES)
    chosen = counts.groupBy("stratum").applyInPandas(lambda rows: choose_cutoffs(rows, tests), "stratum string, measure string, step int")
    return chosen.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "step"))).alias("steps")).checkpoint()


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's counts, `base_failed` and `kept`.

    docs has doc_id, text and lang (the stratum; null is one of its own), labels doc_id and
    quality (1 good, 0 bad); other columns are ignored. Null and blank texts count as without
    words and fail the base rules. Repeated rows are kept. Without labels nothing but the base
    rules rejects.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"), F.col("text").cast("string"))
    counted = texts.mapInArrow(_count_batches, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS)).checkpoint()
    cutoffs = safe_cutoffs(counted, labels)
    if cutoffs.count() <= BROADCAST_STRATA:
        cutoffs = F.broadcast(cutoffs)
    rejected = reduce(Column.__or__, [F.coalesce(_step(*parts) >= F.col("steps")[name], F.lit(False)) for name, parts in MEASURES.items()])
    return counted.join(cutoffs, "stratum", "left").select("doc_id", *COUNTS, F.expr(BASE_FAILED).alias("base_failed"), (~F.expr(BASE_FAILED) & ~rejected).alias("kept"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the quality rules to all documents."""
    return apply_rules(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels")))
