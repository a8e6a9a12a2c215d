"""Byte-level BPE: texts to token ids and back.

Spark splits texts into words by a pattern. Each distinct word of a batch is folded once: its
bytes are merged, always the leftmost neighbours of lowest rank, until no two have a joint
piece. The words' ids are then put in the places where the words stand. Decoding looks up the
binary piece of every id and joins them. No text and no word leaves its task.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Rows worked on at once, and words remembered between them, twice as many at most (about 150 bytes each); both
#: only bound memory.
ROWS, REMEMBERED_WORDS = 512, 70_000
#: From so many bytes on, a word's parts are merged by a heap instead of searching all of them for each merge.
LONG_WORD = 64


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Rank by piece."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def fold_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word."""
    if word in ranks:
        return [ranks[word]]
    if len(word) >= LONG_WORD:
        return _fold_long_word(word, ranks)
    none = 1 << 31  # above every rank
    parts = [word[i:i + 1] for i in range(len(word))]
    joint = [ranks.get(word[i:i + 2], none) for i in range(len(word) - 1)]  # of each part and the next
    while joint and (least := min(joint)) < none:
        i = joint.index(least)
        parts[i] += parts.pop(i + 1)
        del joint[i]
        if i:
            joint[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(joint):
            joint[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[part] for part in parts]


def _fold_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same by a heap of the neighbours that have a joint piece, so n bytes take n log n steps."""
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))  # by a part's start; its end is 0 once merged away
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue  # one of the two has been merged with another part since
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
        for low, high in ((before[start], end), (start, ends[end] if end < size else 0)):
            rank = ranks.get(word[low:high]) if low >= 0 and high else None
            if rank is not None:
                heappush(heap, (rank, low, high))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(low, ROWS) for batch in batches for low in range(0, len(batch), ROWS))


def _encode(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    recent: dict[str, bytes] = {}  # ids as 32-bit integers
    older = recent
    for batch in _slices(batches):
        words = batch.column("words")
        places = words.flatten().dictionary_encode()
        if len(recent) > REMEMBERED_WORDS:
            recent, older = {}, recent  # words that come again are taken over, others forgotten
        found = []
        for word in places.dictionary.to_pylist():
            if word not in recent:
                recent[word] = older.get(word) or array("i", fold_word(word.encode(), ranks)).tobytes()
            found.append(recent[word])
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), np.int32)
        at = places.indices.to_numpy()
        ends = np.cumsum(sizes[at])
        # A word's ids follow each other, from where they stand in `ids` to where the word stands in its text.
        shift = (np.cumsum(sizes) - sizes)[at] - (ends - sizes[at])
        flat = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, sizes[at])]
        offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))], ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], pieces: pa.Array) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        ids = batch.column("ids")
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
        parts = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces.take(ids.flatten()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pc.binary_join(parts, b"")], ["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and `ids`, the token ids of each whole text.

    docs has doc_id and text; other columns are ignored and repeated rows kept. A null or
    empty text has no ids, an empty table gives no rows. Very long words take little more time
    for each byte than short ones.
    """
    words = F.regexp_extract_all(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(PATTERN), F.lit(0))
    return docs.select(F.col("doc_id").cast("long"), words.alias("words")).mapInArrow(partial(_encode, ranks=ranks), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, ids and `decoded`, the bytes that each row's ids stand for; no ids give no bytes."""
    pieces: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, pieces=pa.array(pieces, pa.binary())), "doc_id long, ids array<int>, decoded binary")


def rank_file(folder: str | None = None) -> str:
    """The default vocabulary in a folder of tokenizer files."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenized_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all documents: token counts and digests of ids and decoded bytes."""
    ranks = read_ranks(vocabulary or rank_file())
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
