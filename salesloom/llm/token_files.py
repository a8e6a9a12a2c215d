"""Token ids of a corpus as flat binary files, written and read by Spark tasks.

Documents are range-partitioned by doc_id. Each task writes three files: the ids of all
its documents one after another (the narrowest unsigned integers that hold the vocabulary),
64-bit offsets of its documents (one more than documents, from 0) and their 64-bit doc_ids.
The place of a part in the corpus is the prefix sum of the sizes before it, kept in a small
`parts` table. Readers memory-map the files.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesloom.llm.words import slices
from salesloom.sources.tables import new_work_dir

END_ID = 2
CACHED_WORDS = 600_000
FINAL_STOP = re.compile(r"[.,](?=\s)(?<=[^\W_].)")
NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id in the files

PARTS = "part int, file string, width int, docs long, tokens long"
TOKENS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def mounted(folder: str) -> str:
    """The folder as a path that tasks can map into memory; it must be a shared mount."""
    path = folder.removeprefix("file://").removeprefix("file:")
    if not path.startswith("/"):
        raise ValueError(f"token files need a mounted shared folder, not {folder}")
    return path


class WordEncoder:
    """Encodes texts word by word, each distinct word once while it stays in the cache.

    For tokenizers that normalize (NFC, lower case), drop white space and split letters from
    punctuation before they merge, so that no token spans two words. In texts of Latin-1
    characters normalizing is plain lower-casing, so lower-cased words with a final comma or
    stop set apart share their work. Other texts take the tokenizer's whole path.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the cores already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.dtype = np.min_scalar_type(max(self.tokenizer.get_vocab_size(), END_ID)).newbyteorder("<")
        self.cache: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, as little-endian integers of self.dtype."""
        if not text or not (text.isascii() or max(text) < "\u0100"):
            return self._ids([text or ""])[0]
        words = FINAL_STOP.sub(r" \g<0>", text.lower()).encode().split()
        if new := {w for w in words if w not in self.cache}:
            if len(self.cache) + len(new) > CACHED_WORDS:
                self.cache.clear()
                new = set(words)
            self.cache.update(zip(new, self._ids([w.decode() for w in new])))
        return b"".join(map(self.cache.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_file)


def _write(batches: Iterator[pa.RecordBatch], tokenizer_file: str, folder: str) -> Iterator[pa.RecordBatch]:
    """Write one part. Each attempt has its own files; only those of the reported one count."""
    task, encoder = TaskContext.get(), word_encoder(tokenizer_file)
    file = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}"
    end, width = np.array([END_ID], encoder.dtype).tobytes(), encoder.dtype.itemsize
    os.makedirs(folder, exist_ok=True)
    docs = tokens = 0
    with open(f"{file}.ids", "wb") as ids, open(f"{file}.offsets", "wb") as offsets, open(f"{file}.docs", "wb") as doc_ids:
        offsets.write(np.array([0], "<i8").tobytes())
        for batch in (s for b in batches for s in slices(b)):
            for doc_id, encoded in zip(batch.column("doc_id").to_pylist(), map(encoder.encode, batch.column("text").to_pylist())):
                tokens += ids.write(encoded + end) // width
                offsets.write(tokens.to_bytes(8, "little"))
                doc_ids.write((NO_ID if doc_id is None else doc_id).to_bytes(8, "little", signed=True))
                docs += 1
    yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "file": file, "width": width, "docs": docs, "tokens": tokens}],
                                     pa.schema([("part", pa.int32()), ("file", pa.string()), ("width", pa.int32()), ("docs", pa.int64()), ("tokens", pa.int64())]))


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str) -> None:
    """Write all documents' token ids, each followed by END_ID, in ascending doc_id order.

    docs has doc_id and text; other columns are ignored. A null or empty text has END_ID
    alone. Null doc_ids come first; repeated ones stay side by side. An empty table gives
    files without documents. The tokenizer file and the folder must be visible to all tasks.
    """
    spark, path = docs.sparkSession, mounted(folder)
    parts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(
        F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text").mapInArrow(
        lambda batches: _write(batches, tokenizer_file, path), PARTS).collect()  # one row for each part
    parts = sorted(tuple(p) for p in parts)
    bases = [0, *accumulate(p[-1] for p in parts)]
    spark.createDataFrame([(*p, b) for p, b in zip(parts, bases)], f"{PARTS}, base long").write.parquet(f"{folder}/parts")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in b.to_pylist()):
        if not part["docs"]:
            continue
        ids = np.memmap(f"{part['file']}.ids", f"<u{part['width']}", "r")
        offsets, doc_ids = (np.memmap(f"{part['file']}.{x}", "<i8", "r") for x in ("offsets", "docs"))
        for low in range(0, part["docs"], 10_000):
            cut = offsets[low:low + 10_001]
            these = np.array(doc_ids[low:low + 10_000])
            yield pa.RecordBatch.from_arrays([
                pa.array(these, mask=these == NO_ID), pa.array(part["base"] + cut[:-1]), pa.array(np.diff(cut)),
                pa.array([zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(cut[:-1], cut[1:])], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of written token files: where each starts in the corpus, its length and the
    CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    parts = spark.read.parquet(f"{folder}/parts")
    return parts.repartition(max(1, parts.count()), "part").mapInArrow(_read, TOKENS)


def token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of all documents and read them back."""
    folder = new_work_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                 tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return read_tokens(spark, folder)
