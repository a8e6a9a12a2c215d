"""License scan with a positional index of rare licence words.

Each notice holds a mandatory key phrase. The rarest word of that phrase (highest
inverse document frequency over all notices) is looked up in a text; every place
found gives the relative position at which the notice would start. A place counts
when all words of the key phrase stand there, and its score is the share of the
notice's word weights that stand at their relative positions too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesloom.llm.words import NOT_ALPHANUMERIC, slices, split_words, word_hash


class Notice(NamedTuple):
    """A licence's usual wording; `key` must stand in the text for the label to be given."""

    label: str
    key: str
    text: str
    base: bool = False


NOTICES = [
    Notice("gpl", "gnu general public license", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", True),
    Notice("apache", "apache license", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", True),
    Notice("cc-by", "cc by", "licensed under cc by 4 0", True),
    Notice("mit", "mit license", "released under the mit license", True),
    Notice("lgpl", "gnu lesser general public license", "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    Notice("agpl", "gnu affero general public license", "redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("cc-by", "creative commons attribution", "this work is licensed under a creative commons attribution 4 0 international license"),
]

SCHEMA = """doc_id long, n_words long, n_base long, first_word long, last_word long,
            base_labels string, labels string, score double"""


class Posting(NamedTuple):
    """One notice in the index: word hashes and weights by position, and its key phrase's range."""

    notice: Notice
    hashes: np.ndarray
    weights: np.ndarray
    key: range
    rarest: int


def build_index(notices: list[Notice]) -> list[Posting]:
    """Index every notice by the rarest word of its key phrase."""
    seen = Counter(w for n in notices for w in set(n.text.split()))
    index = []
    for n in notices:
        words, key = n.text.split(), n.key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        weights = np.array([math.log((1 + len(notices)) / seen[w]) for w in words])
        key_range = range(at, at + len(key))
        index.append(Posting(n, np.array([word_hash(w) for w in words], np.uint64), weights / weights.sum(),
                             key_range, max(key_range, key=lambda i: weights[i])))
    return index


def find_places(posting: Posting, hashes: np.ndarray, low: np.ndarray, high: np.ndarray,
                hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the notice's position 0 falls for each verified place, and the place's score.

    hits: words equal to the rarest one; low, high: range of words of each hit's text.
    """
    start = hits - posting.rarest
    found, score = np.ones(len(hits), bool), np.zeros(len(hits))
    for i, h in enumerate(posting.hashes):
        at = start + i
        same = (at >= low) & (at < high)
        same[same] = hashes[at[same]] == h
        score += posting.weights[i] * same
        if i in posting.key:
            found &= same
    return np.flatnonzero(found), score


def _scan(batches: Iterator[pa.RecordBatch], index: list[Posting]) -> Iterator[pa.RecordBatch]:
    rare = {p.hashes[p.rarest] for p in index}
    likely = np.zeros(1 << 16, bool)
    likely[[int(h) >> 48 for h in rare]] = True
    for batch in (s for b in batches for s in slices(b)):
        words, n = split_words(batch.column("text"), NOT_ALPHANUMERIC), batch.num_rows
        near = np.flatnonzero(likely[words.hashes >> np.uint64(48)])
        n_base, score = np.zeros(n, np.int64), np.zeros(n)
        first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        labels, base_labels = [set() for _ in range(n)], [set() for _ in range(n)]
        for posting in index:
            hits = near[words.hashes[near] == posting.hashes[posting.rarest]]
            rows = np.searchsorted(words.first, hits, "right") - 1
            kept, scores = find_places(posting, words.hashes, words.first[rows], words.first[rows + 1], hits)
            rows = rows[kept]
            np.maximum.at(score, rows, scores[kept])
            for r in set(rows.tolist()):
                labels[r].add(posting.notice.label)
            if posting.notice.base:
                places = hits[kept] - posting.rarest + posting.key.start - words.first[rows]
                np.add.at(n_base, rows, 1)
                np.minimum.at(first, rows, places)
                np.maximum.at(last, rows, places)
                for r in set(rows.tolist()):
                    base_labels[r].add(posting.notice.label)
        none = n_base == 0
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(n_base),
            pa.array(first, mask=none), pa.array(last, mask=none),
            pa.array([",".join(sorted(x)) for x in base_labels]), pa.array([",".join(sorted(x)) for x in labels]),
            pa.array(np.minimum(score, 1.0))],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def scan_licenses(docs: DataFrame, notices: list[Notice] = NOTICES) -> DataFrame:
    """Licences that each document names, with the places of the base phrases.

    docs has doc_id and text; other columns are ignored. Words are runs of ASCII letters
    and digits and of any other characters beyond ASCII, A-Z lower-cased. Every row gives
    one row, repeated rows too. A null or empty text has no words, no labels and score 0;
    a null doc_id stays null. One pass, no shuffle.
    """
    index = build_index(notices)
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text").mapInArrow(
        lambda batches: _scan(batches, index), SCHEMA)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents for licences."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
