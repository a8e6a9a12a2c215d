"""Fingerprints of made-up texts that are edited, reordered, repeated or without spaces."""

import random

import pytest
from pyspark.sql import functions as F

from salesloom.llm import fingerprints


def _likeness(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string").withColumn("i", F.monotonically_increasing_id())
    found = rows.select("i", fingerprints.anchors(F.col("a")).alias("a"), fingerprints.anchors(F.col("b")).alias("b"))
    return [r[0] for r in found.orderBy("i").select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]


def test_likeness_follows_order_and_edits(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnoprstu", k=6)) for _ in range(600)]
    text, other = " ".join(words), " ".join(reversed(words))
    swapped = " ".join(words[300:] + words[:300])
    moved = " ".join(words[:60][::-1] + words)
    changed = " ".join(words[:200] + ["new"] + words[201:])
    joined = "".join(words)
    pairs = [(text, text), (text, swapped), (text, moved), (text, changed), (text, other), (joined, "x" + joined),
             (joined, joined[:1500] + "q" + joined[1500:]), ("", ""), ("", text), (None, text), ("one two", "one two")]
    same, halves, shifted, edited, backwards, longer, inside, empty, none, null, short = _likeness(spark, pairs)
    assert same == empty == short == 1 and none == null == backwards == 0
    assert halves == pytest.approx(0.5, abs=0.1)
    assert shifted > 0.9 and edited > 0.95 and longer > 0.95 and inside > 0.95


def test_anchors_equal_brute_force(spark):
    """Every anchor has its first position, and its smallest inner pair at an edge."""
    rng = random.Random(5)
    words = rng.choices(["w%d" % i for i in range(40)], k=400)
    frame = spark.createDataFrame([(i, w, v) for i, (w, v) in enumerate(zip(words, words[1:]))], "i int, w string, v string")
    pairs = [r[0] for r in frame.orderBy("i").select(F.xxhash64(F.xxhash64("w"), F.xxhash64("v"))).collect()]
    runs = [tuple(pairs[i:i + 4]) for i in range(len(pairs) - 3)]
    first = {run: i for i, run in reversed(list(enumerate(runs))) if min(run[0], run[3]) <= min(run[1:3])}
    text = spark.createDataFrame([(" ".join(words),)], "t string")
    got = text.select(fingerprints.anchors(F.col("t"))).first()[0]
    assert sorted(x & (1 << 30) - 1 for x in got) == sorted(first.values())


def test_only_texts_are_shuffled(spark):
    """Anchors are made after the shuffle, as they take as much room as the text."""
    docs = spark.createDataFrame([(i, "made up text %d" % i) for i in range(9)], "doc_id long, text string")
    plan = fingerprints.fingerprint_documents(docs)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RepartitionByExpression")
    assert "AS anchors" in above and "anchors" not in below
