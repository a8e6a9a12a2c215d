"""Document fingerprints from closed syncmers, with built-in column functions only.

A run of K words is an anchor when the smallest hash among its inner word pairs is that of
its first or last pair. Whether it is depends on the run alone, so an edit changes anchors
only where it touches them, and texts that share a passage share its anchors. Anchors keep
their positions. Two texts are alike as far as their common anchors lie equally far apart in
both, so the same passages in another order count less.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 5
#: Documents are dealt into about this many ranges of doc_id to find each one's successor.
RANGES = 512
#: Between words: white space. Runs of over twenty characters are also cut after vowels, low
#: digits and letters without case, so that texts without spaces have words too.
BETWEEN_WORDS = r"\s+|(?<=[AEIOUaeiou0-4\p{Lo}])(?<=\S{21})"
#: An anchor is a number: its hash, then its position in this many bits.
PLACE_BITS = 30


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def anchors(text: Column) -> Column:
    """A text's closed syncmers with the positions where each stands first, in order of their hashes.

    A text of fewer than K word pairs has one anchor, the hash of the whole text; null or empty has none.
    """
    hashes = F.transform(F.split(F.trim(text), BETWEEN_WORDS), lambda w: F.xxhash64(w))
    pairs = _let(hashes, lambda h: F.zip_with(h, F.slice(h, F.lit(2), F.size(h)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))))

    def closed(pairs: Column) -> Column:
        at = lambda i, j: F.get(pairs, i + j)
        runs = F.sequence(F.lit(0), F.size(pairs) - K)
        edge = F.filter(runs, lambda i: F.least(at(i, 0), at(i, K - 2)) <= F.least(*(at(i, j) for j in range(1, K - 2))))
        placed = F.transform(edge, lambda i: F.shiftleft(F.hash(*(at(i, j) for j in range(K - 1))).cast("long"), PLACE_BITS) + i)
        return _let(F.sort_array(placed), lambda p: F.filter(p, lambda x, i: (i == 0) | (F.shiftright(F.get(p, F.greatest(i - 1, F.lit(0))), PLACE_BITS) != F.shiftright(x, PLACE_BITS))))

    chosen = _let(pairs, lambda p: F.when(F.size(p) >= K, closed(p)).otherwise(F.array(F.shiftleft(F.hash(text).cast("long"), PLACE_BITS))))
    return F.when(F.coalesce(F.length(text), F.lit(0)) == 0, F.array().cast("array<bigint>")).otherwise(chosen)


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two fingerprints have in common at matching positions; 1 for two empty ones.

    The median distance between a common anchor's two positions tells how the texts lie to each
    other. Anchors match if their distance differs from it by a quarter of the shorter text at most.
    """
    def distance(x: Column, y: Column) -> Column:
        """From the position in a to that in b, where neighbours in the merged order have one hash."""
        place = lambda v: F.shiftright(v, 1).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
        return F.when(F.shiftright(x, PLACE_BITS + 1) == F.shiftright(y, PLACE_BITS + 1), (place(y) - place(x)) * (1 - 2 * x.bitwiseAND(F.lit(1))))

    merged = F.sort_array(F.concat(F.transform(a, lambda x: x * 2), F.transform(b, lambda x: x * 2 + 1)))
    apart = _let(merged, lambda m: F.sort_array(F.filter(F.zip_with(m, F.slice(m, F.lit(2), F.size(m)), distance), lambda d: d.isNotNull())))
    slack = F.greatest(F.lit(K), F.floor(F.least(F.size(a), F.size(b)) / 2))  # about every other word starts an anchor
    both = _let(apart, lambda d: F.size(F.filter(d, lambda x: F.abs(x - F.get(d, F.floor(F.size(d) / 2).cast("int"))) <= slack)))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * both / total)


def written(found: Column) -> Column:
    """The fingerprint as text: sixteen hexadecimal digits for each anchor."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.hex(a), 16, "0")), "")


def with_next(docs: DataFrame) -> DataFrame:
    """Add `anchors`, and `next`, the text and anchors of the document with the next higher doc_id; the first follows the last.

    Ranges of doc_id are cut at ids of the table. The first document of each range is also
    sent to the range before it, so every successor is found within one range and texts are
    shuffled once. Anchors take as much room as the text, so they are made after the shuffle.
    """
    cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / RANGES for i in range(1, RANGES)], 10_000)).first()
    if cuts[0] is None:
        return docs.withColumn("anchors", anchors(F.col("text"))).withColumn("next", F.struct("text", "anchors"))
    cuts = sorted({cuts[0], *cuts[1]})
    own = F.greatest(F.size(F.filter(F.lit(cuts), lambda c: c <= F.col("doc_id"))), F.lit(1))
    before = F.when(own == 1, len(cuts)).otherwise(own - 1)
    copies = F.when(F.col("doc_id").isin(cuts), F.array(F.struct(F.lit(False).alias("copy"), own.alias("range")), F.struct(F.lit(True).alias("copy"), before.alias("range")))).otherwise(
        F.array(F.struct(F.lit(False).alias("copy"), own.alias("range"))))
    dealt = docs.select("*", F.inline(copies)).repartition("range").withColumn("anchors", anchors(F.col("text")))
    order = Window.partitionBy("range").orderBy("copy", "doc_id", F.xxhash64("text"))
    return dealt.withColumn("next", F.lead(F.struct("text", "anchors")).over(order)).where(~F.col("copy")).drop("copy", "range")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, compared with that of an edited text and of the next document.

    The edited text has its last half replaced by as many first characters of the next
    document. docs has doc_id and text; other columns are ignored, repeated rows kept, and a
    null text counts as empty. Documents without an id follow each other and precede the first.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pairs = with_next(texts)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next.text"), F.lit(1), half))
    both = pairs.withColumn("edited", edited).withColumn("edited_anchors", anchors(F.col("edited")))
    return both.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       written(F.col("anchors")).alias("fingerprint"), written(F.col("edited_anchors")).alias("edited_fingerprint"),
                       likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"), likeness(F.col("anchors"), F.col("next.anchors")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents."""
    return fingerprint_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
