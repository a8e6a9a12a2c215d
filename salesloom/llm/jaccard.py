"""Documents linked by the Jaccard similarity of their word n-grams, exactly.

All n-grams share one global order, that of their hashes. The order is cut into fragments,
one more than similar sets of a given size can have n-grams of their own. So two sets that are
similar enough agree in a whole fragment, and only sets that do are compared. A pair whose
parity sketches differ in more bits than similar sets can have n-grams of their own is never
made. For the pairs left, both texts are read again and their common n-grams counted.

Equal sets are joined once. Each set is first compared with one pivot, the set with most
fragments in common with others among those that its sketch allows. Sets that end in one
component need no comparison with each other, and only pairs across components are made after
that. So a large group of near copies costs a few comparisons for each member, and no link
between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.llm.words import WHITE_SPACE, mix, shingles, slices, split_words
from salesloom.operators.components import connected_components
from salesloom.sources.tables import new_work_dir, work_root

#: Bits of a signature. Fewer take less room in the shuffle; a chance match only costs a comparison of sketches.
SIGNATURE_BITS = 42
#: Rounds of pivots go on while they halve the pairs across components and leave more than this for each shared signature.
PAIRS_LEFT = 20
#: Bits of a sketch: each is the parity of the number of n-grams that fall on it. Sets of
#: LARGE_SET n-grams and more have a longer one too, for pairs among themselves.
SKETCH_BITS, LARGE_SKETCH_BITS = 1 << 10, 1 << 14
LARGE_SET = 2_000
#: So many set ids at most are sent to all tasks (16 bytes each) to pick their texts; more are joined by shuffle.
BROADCAST_SETS = 500_000


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    hashes, first = shingles(split_words(texts, WHITE_SPACE), words)
    for low, high in zip(first[:-1], first[1:]):
        yield np.unique(hashes[low:high])


def _set_id(ngrams: np.ndarray) -> int:
    return int(mix(np.sum(mix(ngrams + np.uint64(1)), keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def _sketch(ngrams: np.ndarray, size: int) -> np.ndarray:
    odd = np.bincount((ngrams >> np.uint64(20)).astype(np.int64) % size, minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


@lru_cache
def _size_classes(percent: int) -> np.ndarray:
    """Where size classes start. Sets that can be similar enough are in one class or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def signatures(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets have one in common if they are similar enough but not equal.

    For its own size class and the next, a set gives a hash of every fragment that holds
    n-grams. Similar sets differ in at most `apart` n-grams and so in as many fragments. Where a
    set fills no more fragments than that, both may differ in all; so it also gives its first
    n-grams, one of which they then share.
    """
    starts, n, found = _size_classes(percent), len(ngrams), [np.zeros(0, np.uint64)]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(ngrams + np.uint64(1)))])
    own = int(np.searchsorted(starts, n, "right")) - 1
    for size_class in (own, own + 1) if n else ():
        apart = 2 * int(starts[size_class + 1] - 1) * (100 - percent) // (100 + percent)
        if not apart:
            continue
        count = apart + 2 + apart // 16  # some to spare, as few may be empty
        cuts = np.arange(1, count, dtype=np.uint64) * np.uint64(2**64 // count)
        at = np.concatenate([[0], np.searchsorted(ngrams, cuts), [n]])
        filled = at[1:] > at[:-1]
        places = mix(np.arange(count, dtype=np.uint64) + np.uint64(size_class << 40))
        found.append(mix(sums[at[1:]] - sums[at[:-1]] + places)[filled])
        if filled.sum() <= apart:
            found.append(mix(ngrams[:n - (percent * n + 99) // 100 + 1] + mix(np.array([size_class], np.uint64))))
    return np.concatenate(found) >> np.uint64(64 - SIGNATURE_BITS)


def _index(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        sets = list(_sets(batch.column("text"), words))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_id"), pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_sketch(s, SKETCH_BITS) for s in sets], pa.list_(pa.int64())),
            pa.array([_sketch(s, LARGE_SKETCH_BITS) if len(s) >= LARGE_SET else None for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "text_id", "set_id", "n", "sketch", "long_sketch"])


def _signature_rows(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """A row for each signature; equal sets of one task give theirs once."""
    seen: set[int] = set()
    for batch in (s for b in batches for s in slices(b)):
        new = {_set_id(s): s for s in _sets(batch.column("text"), words)}
        found = [(i, len(s), signatures(s, percent)) for i, s in new.items() if i not in seen]
        seen.update(new)
        counts = [len(f) for _, _, f in found]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([np.zeros(0, np.uint64), *(f for _, _, f in found)]).view(np.int64)),
            *(pa.array(np.repeat(np.array(v, np.int64), counts)) for v in ([i for i, _, _ in found], [n for _, n, _ in found]))], ["signature", "set_id", "n"])


def _similar(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose texts have enough n-grams in common."""
    for batch in (s for b in batches for s in slices(b, "text_b")):
        _, first, which = np.unique(batch.column("a").to_numpy(), return_index=True, return_inverse=True)
        left = list(_sets(batch.column("text_a").take(pa.array(first)), words))  # one set is often in many pairs
        enough = []
        for i, b in zip(which, _sets(batch.column("text_b"), words)):
            shared = len(np.intersect1d(left[i], b, assume_unique=True))
            enough.append(100 * shared >= percent * (len(left[i]) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(enough, pa.bool_()))


def _most_apart(percent: int) -> Column:
    """The most n-grams that only one of two similar sets `a` and `b` can have."""
    total = F.col("n_a") + F.col("n_b")
    return total - 2 * F.ceil(percent * total / (100 + percent))


def _alike(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose long sketches, where both have one, allow the similarity."""
    for side in "ab":
        long = sketches.where("long_sketch IS NOT NULL").select(F.col("set_id").alias(side), F.col("long_sketch").alias(f"long_{side}"))
        pairs = pairs.join(long, side, "left")
    bits = F.aggregate(F.zip_with("long_a", "long_b", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda x, y: x + y)
    return pairs.where(F.coalesce(bits <= _most_apart(percent), F.lit(True))).select("a", "b", "n_a", "n_b")


def _small(frame: DataFrame) -> DataFrame:
    """A stored frame, sent to all tasks if its rows are few enough."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_SETS else frame


def _links(pairs: DataFrame, texts: DataFrame, index: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough. Only texts of sets in a pair are read again, one for each set."""
    sets = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sought = _small(index.join(sets, "set_id", "left_semi").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_id")).alias("of")).checkpoint())
    again = texts.join(sought, F.col("doc_id").eqNullSafe(F.col("of.doc_id")) & (F.col("text_id") == F.col("of.text_id")))
    again = again.select("set_id", "text").dropDuplicates(["set_id"])
    for side in "ab":
        pairs = pairs.join(again.select(F.col("set_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(partial(_similar, words=words, percent=percent), "a long, b long")


def _candidates(left: DataFrame, right: DataFrame, percent: int, across: bool) -> DataFrame:
    """Pairs that share a signature and whose sizes and sketches allow the similarity.

    Across components all of them, each once; else one for each set of `right`, that with the
    first place.
    """
    a, b = (d.select("signature", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "n", "component", "sketch", "place")]) for d, side in ((left, "a"), (right, "b")))
    order = F.col("set_id_a") < F.col("set_id_b") if across else F.col("set_id_a") != F.col("set_id_b")
    # Written out for each number, so that the join itself drops the pair.
    bits = reduce(Column.__add__, [F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64)])
    pairs = a.join(b, "signature").where(order & (F.col("component_a") != F.col("component_b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (bits <= _most_apart(percent)))
    if across:
        return pairs.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"), "n_a", "n_b").distinct()
    first = pairs.groupBy(F.col("set_id_b").alias("b"), "n_b").agg(F.min(F.struct("place_a", F.col("set_id_a").alias("a"), "n_a")).alias("first"))
    return first.select("first.a", "b", "first.n_a", "n_b")


def _components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each document doc_id, text_id (its text's hash), n (its number of distinct n-grams) and component."""
    spark = docs.sparkSession
    work_root(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.withColumn("text_id", F.xxhash64("text"))
    path = new_work_dir(spark, "ngram-sets")
    texts.mapInArrow(partial(_index, words=words), "doc_id long, text_id long, set_id long, n long, sketch array<long>, long_sketch array<long>").write.parquet(path)
    index = spark.read.parquet(path)

    given = texts.select("text").mapInArrow(partial(_signature_rows, words=words, percent=percent), "signature long, set_id long, n long")
    given = given.repartition("signature").dropDuplicates(["signature", "set_id"])
    shared = given.withColumn("count", F.count(F.lit(1)).over(Window.partitionBy("signature"))).where("count > 1").checkpoint()
    alike = shared.groupBy("set_id").agg(F.sum("count").alias("weight")).checkpoint()
    sketches = index.select("set_id", "sketch", "long_sketch").join(alike, "set_id", "left_semi").dropDuplicates(["set_id"]).checkpoint()

    links = spark.createDataFrame([], "a long, b long")
    components = spark.createDataFrame([], "node long, component long")
    rows, before = shared.count(), float("inf")
    for turn in count():
        left = shared.join(_small(components.withColumnRenamed("node", "set_id")), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        groups = left.groupBy("signature", "component").count().groupBy("signature").agg(F.sum("count").alias("all"), F.sum(F.col("count") * F.col("count")).alias("inside"))
        mixed = groups.where("all * all > inside").checkpoint()
        pairs_left = mixed.agg(F.sum((F.col("all") * F.col("all") - F.col("inside")) / 2)).first()[0] or 0
        if not pairs_left:
            break
        last = turn > 0 and (pairs_left <= PAIRS_LEFT * rows or pairs_left > before / 2)
        before = pairs_left
        # First the sets that share most, which others were probably made from; then others as chance has it.
        place = -F.col("weight") if turn == 0 else F.xxhash64("set_id", F.lit(turn))
        left = left.join(mixed.select("signature"), "signature").join(alike, "set_id").join(sketches.select("set_id", "sketch"), "set_id").withColumn("place", place)
        pivots = left if last else left.groupBy("signature").agg(F.min(F.struct("place", "set_id", "n", "component", "sketch")).alias("p")).select("signature", "p.*")
        pairs = _alike(_candidates(pivots, left, percent, last), sketches, percent).checkpoint()
        links = links.union(_links(pairs, texts, index, words, percent)).checkpoint()
        components = connected_components(links)
        if last:
            break
    named = index.select("doc_id", "text_id", "n", "set_id").join(_small(components.withColumnRenamed("node", "set_id")), "set_id", "left")
    return named.withColumn("component", F.coalesce("component", "set_id"))


def link_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's number of distinct n-grams and its component.

    Two documents are linked when percent/100 or more of the n-grams in either are in both.
    docs has doc_id and text; other columns are ignored. N-grams are runs of `words` words
    (ASCII white space between them, A-Z lower-cased); a shorter text is one n-gram. A null or
    blank text has none and is linked with nothing. component_id is the smallest doc_id that
    links lead to, the document's own included. Repeated rows are kept, linked with each other;
    null ids stay null and are never a component's name if it has another.
    """
    named = _components(docs, words, percent)
    names = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("rows")).where("rows > 1").select("component", "least").checkpoint()
    return named.join(_small(names), "component", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("least", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, with one row kept of each linked group: that with the smallest doc_id.

    A row without an id is kept only if no row of its group has one. Rows with the same id are
    told apart by their texts, and of rows equal in both any one is kept. Null and blank texts
    are linked with nothing and all stay.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    rows = _components(docs, words, percent).where("n > 0").groupBy("component", row.alias("row")).count().checkpoint()
    best = rows.groupBy("component").agg(F.min("row").alias("best"))
    changed = rows.join(best, "component").withColumn("repeated", F.col("row") == F.col("best")).where("NOT repeated OR count > 1")
    changed = changed.select(F.col("row.doc_id").alias("_id"), F.col("row.text_id").alias("_text_id"), "repeated").checkpoint()
    changed = _small(changed)

    def matching(changed: DataFrame, how: str) -> DataFrame:
        same = docs["doc_id"].cast("long").eqNullSafe(changed["_id"]) & (F.xxhash64(docs["text"].cast("string")) == changed["_text_id"])
        return docs.join(changed, same, how)

    kept, repeated = matching(changed, "left_anti"), changed.where("repeated")
    return kept if repeated.isEmpty() else kept.unionAll(matching(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all documents that share nine tenths of their three-word n-grams."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=90)
