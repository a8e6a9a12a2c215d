"""Benchmark passages inside documents, found by SimHash over item-sized windows.

Each benchmark item has several cores, runs of its words spread so that no edit which keeps
the item similar enough touches them all. Every run of as many words as a core holds gets a
64-bit SimHash. An index over four 16-bit blocks finds every core within RADIUS bits: two fingerprints at
most 11 bits apart differ by at most 2 bits in some block, so listing each core under all
block values within 2 bits misses none. Each candidate is then verified exactly, by the
weighted similarity of five-word shingles between the item and the best run of words around
the place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.words import NOT_ALPHANUMERIC, Words, slices, split_words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 11
BLOCK_RADIUS = 2  # RADIUS // 4
#: Window sizes grow by about half; an item's cores have the largest size at which all of them fit.
CORE_WORDS = (5, 8, 12, 18)
#: Bytes of benchmark text that one pass over the documents takes; a larger benchmark takes more passes.
PASS_BYTES = 8 << 20

_LANES = np.uint64(0x0101010101010101)
_MASKS = np.array([sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(16), n)])

HITS = "doc_id long, item_id long, first_word long, n_words long, similarity double"


class Cores(NamedTuple):
    """Cores of one size: fingerprint, item, offset in it and words; by block value, the cores listed there."""

    fingerprints: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    lists: list[tuple[np.ndarray, np.ndarray]]


class Index(NamedTuple):
    ids: list[int | None]
    sizes: list[int]
    shingles: list[Counter]
    cores: dict[int, Cores]


def bit_sums(hashes: np.ndarray) -> list[np.ndarray]:
    """Running sums of each hash bit: eight arrays whose bytes are separate counters."""
    return [np.concatenate([[np.uint64(0)], np.cumsum((hashes >> np.uint64(k)) & _LANES)]) for k in range(8)]


def simhash_windows(sums: list[np.ndarray], size: int) -> np.ndarray:
    """SimHash of each run of `size` words (at most 127): the majority of every hash bit."""
    out = np.zeros(max(0, len(sums[0]) - size), np.uint64)
    for k, s in enumerate(sums if len(out) else []):
        counts = s[size:] - s[:-size]
        counts += np.uint64(127 - size // 2) * _LANES
        counts >>= np.uint64(7)
        counts &= _LANES
        out |= counts << np.uint64(k)
    return out


def _shingles(hashes: np.ndarray) -> Counter:
    h = hashes.tolist()
    return Counter(zip(*(h[i:] for i in range(SHINGLE_WORDS))))


def best_place(item: Counter, size: int, hashes: np.ndarray, starts: range, likely: int) -> tuple[int, float]:
    """Start of the run of `size` words most like the item, and the Jaccard similarity of their weighted shingles.

    Runs may begin before the text or end after it; only words inside count. Of equal ones `likely` is preferred.
    """
    low = max(0, starts[0])
    runs = list(zip(*(hashes[low + i:starts[-1] + size].tolist() for i in range(SHINGLE_WORDS))))
    inside, both, begin, end, total = Counter(), 0, 0, 0, item.total()
    around = set(runs)
    if sum(n for s, n in item.items() if s in around) < MIN_SIMILARITY * total:  # no run can be similar enough
        return 0, 0.0
    best = (0.0, False, 0)
    for start in starts:
        while end < min(len(runs), start - low + size - SHINGLE_WORDS + 1):
            both += inside[runs[end]] < item[runs[end]]
            inside[runs[end]] += 1
            end += 1
        while begin < min(end, start - low):
            inside[runs[begin]] -= 1
            both -= inside[runs[begin]] < item[runs[begin]]
            begin += 1
        best = max(best, (both / (total + end - begin - both), start == likely, -start))
    return max(0, -best[2]), best[0]


def _words(texts: pa.Array) -> Words:
    """Words without ASCII punctuation, letters of any script lower-cased."""
    return split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def core_places(n: int) -> tuple[int, list[int]]:
    """Size and offsets of the cores of an item of n words.

    An edit keeps MIN_SIMILARITY if the shingles it takes from the item and 0.8 of those it
    adds are at most a fifth of the item's n - 4. Cutting a word off either end takes 1. Inside,
    a cut or a moved part costs 7.2, and two words left out between two cores 9.2. There are
    enough cores that touching them all costs more, so one at least stays unchanged.
    """
    if n < 3 * CORE_WORDS[0]:
        cores = 1 if n < 2 * CORE_WORDS[0] else 2
    else:
        cores = next(m for m in count(3) if 10 + 46 * ((m - 2) // 2) + 36 * (m % 2) > n - 4)  # five times the cost
    size = max(s for s in CORE_WORDS if s * cores <= n)
    return size, [i * size + (n - cores * size) * (i + 1) // (cores + 1) for i in range(cores)]


def build_index(items: list[tuple[int | None, str | None]]) -> Index:
    """Index benchmark items by the fingerprints of their cores."""
    words = _words(pa.array([t for _, t in items], pa.string()))
    found: dict[int, list] = {}
    ids, sizes, sets = [], [], []
    for (item_id, _), low, high in zip(items, words.first[:-1], words.first[1:]):
        n = int(high - low)
        if n < SHINGLE_WORDS:
            continue
        size, places = core_places(n)
        prints = simhash_windows(bit_sums(words.hashes[low:high]), size)
        for offset in places:
            found.setdefault(size, []).append((prints[offset], len(ids), offset, words.hashes[low + offset:low + offset + size]))
        ids.append(item_id)
        sizes.append(n)
        sets.append(_shingles(words.hashes[low:high]))
    cores = {}
    for size, rows in found.items():
        prints, which, offsets, core_words = (np.array(x) for x in zip(*rows))
        lists = []
        for block in range(4):
            values = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
            near = (values[:, None] ^ _MASKS).ravel()
            order = np.argsort(near, kind="stable")
            lists.append((np.searchsorted(near[order], np.arange((1 << 16) + 1)), order // len(_MASKS)))
        cores[size] = Cores(prints.astype(np.uint64), which, offsets, core_words, lists)
    return Index(ids, sizes, sets, cores)


def near_cores(prints: np.ndarray, cores: Cores) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a fingerprint and a core within RADIUS bits (a pair may come twice)."""
    at, which = [], []
    blocks = prints.view(np.uint16).reshape(-1, 4)  # lowest bits first
    for block, (begins, listed) in enumerate(cores.lists):
        counts = np.minimum(np.diff(begins), 255).astype(np.uint8)
        windows = np.flatnonzero(counts[blocks[:, block]])
        low, high = begins[blocks[windows, block]], begins[blocks[windows, block].astype(np.int64) + 1]
        while len(windows):
            core = listed[low]
            near = np.bitwise_count(prints[windows] ^ cores.fingerprints[core]) <= RADIUS
            at.append(windows[near])
            which.append(core[near])
            low = low + 1
            more = low < high
            windows, low, high = windows[more], low[more], high[more]
    return np.concatenate([np.zeros(0, np.int64), *at]), np.concatenate([np.zeros(0, np.int64), *which])


def in_place(hashes: np.ndarray, at: np.ndarray, core: np.ndarray, size: int, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Keep candidates with a quarter of the core's words at their places.

    A passage that is similar enough holds one of the item's cores unchanged, with all words in place.
    """
    cores, same = index.cores[size], np.zeros(len(at), np.int64)
    for i in range(size):
        same += hashes[at + i] == cores.words[core, i]
    kept = same * 4 >= size
    return at[kept], core[kept]


def find_items(words: Words, index: Index) -> dict[tuple[int, int], tuple[int, float]]:
    """For each (text, item) that match: first word of the best place, and its similarity."""
    found: dict[tuple[int, int], tuple[int, float]] = {}
    rows, sums, tried = words.rows(), bit_sums(words.hashes), set()
    for size, cores in index.cores.items():
        if len(rows) < size:
            continue
        whole = np.flatnonzero(rows[:len(rows) - size + 1] == rows[size - 1:])
        at, core = near_cores(simhash_windows(sums, size)[whole], cores)
        at, core = in_place(words.hashes, whole[at], core, size, index)
        for row, item, start, place in zip(rows[at].tolist(), cores.items[core].tolist(), (at - cores.offsets[core]).tolist(), at.tolist()):
            if (item, start) in tried:
                continue
            tried.add((item, start))
            low, n = int(words.first[row]), index.sizes[item]
            starts = range(place - low + size - n, place - low + 1)
            first, alike = best_place(index.shingles[item], n, words.hashes[low:words.first[row + 1]], starts, start - low)
            if alike >= MIN_SIMILARITY and alike > found.get((row, item), (0, 0.0))[1]:
                found[row, item] = first, alike
    return found


def _report(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        found = sorted(find_items(_words(batch.column("text")), index).items())
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array([r for (r, _), _ in found], pa.int64())),
            pa.array([index.ids[i] for (_, i), _ in found], pa.int64()),
            pa.array([p for _, (p, _) in found], pa.int64()),
            pa.array([index.sizes[i] for (_, i), _ in found], pa.int64()),
            pa.array([s for _, (_, s) in found], pa.float64())],
            ["doc_id", "item_id", "first_word", "n_words", "similarity"])


def _clean(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        hit = {r for r, _ in find_items(_words(batch.column("text")), index)}
        yield batch.filter(pa.array([r not in hit for r in range(batch.num_rows)], pa.bool_()))


def _passes(benchmark: DataFrame) -> Iterator[Index]:
    """An index for each part of the benchmark that fits PASS_BYTES."""
    items = benchmark.selectExpr("CAST(item_id AS long) AS item_id", "CAST(text AS string) AS text").where(
        "text IS NOT NULL").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    for part in range(parts):
        yield build_index([tuple(r) for r in items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item whose text the document holds.

    docs has doc_id and text, benchmark has item_id and text; other columns are ignored.
    Words are compared in lower case and without ASCII punctuation. Repeated documents
    give repeated rows; repeated items count once. Null or empty texts, and items of fewer
    than five words, match nothing; empty tables give no rows. first_word is counted from 0.
    The documents are read once for each 8 MB of benchmark text, without a shuffle.
    """
    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text")
    return reduce(DataFrame.unionAll, [texts.mapInArrow(partial(_report, index=index), HITS) for index in _passes(benchmark)])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, without those that hold a benchmark item's text."""
    for index in _passes(benchmark):
        docs = docs.mapInArrow(partial(_clean, index=index), docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_benchmark_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                   spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
