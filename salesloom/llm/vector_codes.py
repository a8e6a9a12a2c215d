"""Vector codes: each quarter of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learned in ROUNDS of k-means over all vectors. A part keeps its entry without a
look at the others while a bound allows it: the distance to the second nearest entry when all
were last compared, less the farthest that any other entry has moved since. All earlier
codebooks are kept and each bound carries the round it was made in, so that movement is the
net one between two rounds. It is never more than the sum of the steps between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.vectors import rows_of, summed, whole_vectors
from salesloom.sources.tables import new_work_dir

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Up to this size of entries, squared distances are exact in double precision.
EXACT = 1 << 22
#: Rows compared with a whole codebook at once.
BLOCK = 4096
STATE = "vec_id long, label {label}, x array<long>, code array<int>, bound array<double>, made array<int>, error long"


def _numbers(x: np.ndarray) -> np.ndarray:
    """The numbers in a type whose products are exact."""
    return x.astype(np.float64 if np.abs(x).max(initial=0) < EXACT else object)


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between all parts and all entries."""
    return (parts**2).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(axis=1)


def _moved(history: list[np.ndarray], part: int) -> np.ndarray:
    """For each earlier round and entry, the farthest net move of any other entry since."""
    farthest = []
    for earlier in history:
        moves = np.sqrt(((history[-1][part] - earlier[part]).astype(float)**2).sum(axis=1))
        first, *rest = np.argsort(-moves)
        others = np.full(len(moves), moves[first])
        others[first] = moves[rest[0]] if rest else 0.0
        farthest.append(others)
    return np.array(farthest)


def assign(parts: np.ndarray, history: list[np.ndarray], part: int, code: np.ndarray, bound: np.ndarray, made: np.ndarray) -> np.ndarray:
    """Bring code, bound and made of all rows up to date with the newest codebook; exact squared distances.

    made is the round of a bound, -1 if there is none. Ties go to the lower entry, so a row is
    only left alone if its entry is strictly nearer than the bound.
    """
    parts, entries, now = _numbers(parts), _numbers(history[-1][part]), len(history) - 1
    if object in (parts.dtype, entries.dtype):
        parts, entries = parts.astype(object), entries.astype(object)
    nearest = ((parts - entries[code])**2).sum(axis=1)
    left = bound - _moved(history, part)[np.maximum(made, 0), code]
    again = np.flatnonzero((made < 0) | (np.sqrt(nearest.astype(float)) >= left - 1e-9 * np.abs(bound)))
    for low in range(0, len(again), BLOCK):
        rows = again[low:low + BLOCK]
        distances = _distances(parts[rows], entries)
        code[rows] = distances.argmin(axis=1)
        nearest[rows] = distances[np.arange(len(rows)), code[rows]]
        distances = distances.astype(float)
        distances[np.arange(len(rows)), code[rows]] = np.inf
        bound[rows], made[rows] = np.sqrt(distances.min(axis=1)), now
    return nearest


def _cut(x: np.ndarray) -> np.ndarray:
    """Rows as PARTS equal parts each, filled up with zeros."""
    return np.pad(x, ((0, 0), (0, -x.shape[1] % PARTS))).reshape(len(x), PARTS, -1)


def _assign_batches(batches: Iterator[pa.RecordBatch], history: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = _cut(rows_of(batch.column("x")))
        code, bound, made = (rows_of(batch.column(c)).copy() for c in ("code", "bound", "made"))
        error = sum(assign(parts[:, p], history, p, code[:, p], bound[:, p], made[:, p]).astype(object) for p in range(PARTS))
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), PARTS).cast(pa.list_(kind)) for v, kind in ((code, pa.int32()), (bound, pa.float64()), (made, pa.int32()))]
        total = pa.array([int(e) if e < 2**63 else None for e in error], pa.int64())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "label", "x")), *lists, total], ["vec_id", "label", "x", "code", "bound", "made", "error"])


def _sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, ...]) -> np.ndarray:
    """For each part and entry the sum of its rows' parts, then their number."""
    total = np.zeros(shape, np.int64)
    for batch in batches:
        parts, code = _cut(rows_of(batch.column("x"))), rows_of(batch.column("code"))
        for p in range(PARTS):
            np.add.at(total[p], code[:, p], np.pad(parts[:, p], ((0, 0), (0, 1)), constant_values=1))
    return total


def learn_codes(vectors: DataFrame) -> tuple[DataFrame, np.ndarray] | None:
    """Every vector with its code and error, and the final codebooks; None without vectors.

    Each round's state is stored, so a lost executor repeats no earlier round.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector-codes")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "x").select("x").limit(ENTRIES).collect()
    if not first:
        return None
    history = [_cut(np.array([r["x"] for r in first], np.int64)).transpose(1, 0, 2)]
    none = {"code": F.lit(0), "bound": F.lit(0.0), "made": F.lit(-1), "error": F.lit(0).cast("long")}
    state = vectors.select("vec_id", "label", "x", *[(F.array_repeat(v, PARTS) if k != "error" else v).alias(k) for k, v in none.items()])
    schema = STATE.format(label=vectors.schema["label"].dataType.simpleString())
    for turn in range(ROUNDS + 1):
        state.mapInArrow(partial(_assign_batches, history=list(history)), schema).write.parquet(f"{folder}/{turn}")
        state = spark.read.parquet(f"{folder}/{turn}")
        if turn < ROUNDS:
            old = history[-1]
            shape = (PARTS, old.shape[1], old.shape[2] + 1)
            total = summed(state.select("x", "code"), partial(_sums, shape=shape), shape, "long")
            count = total[..., -1:]
            history.append(np.where(count > 0, total[..., :-1] // np.maximum(count, 1), old))
    return state, history[-1]


def compress(embeddings: DataFrame) -> DataFrame:
    """Each vector's code, two hexadecimal digits for each part, and its squared error.

    embeddings has vec_id, embedding and label; other columns are ignored. Entries are rounded
    down to 1/SCALE first. The codebooks start as the vectors of smallest vec_id (fewer than
    ENTRIES if there are fewer), so equal tables give equal codes. Rows without a usable vector
    are dropped (see whole_vectors); repeated rows are kept. `label_error` adds up the errors of
    all vectors with the same label, null being one too. A sum beyond 64 bits is null. An empty
    table gives no rows.
    """
    vectors = whole_vectors(embeddings, SCALE)
    learned = learn_codes(vectors)
    if learned is None:
        return embeddings.sparkSession.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    state, codebooks = learned
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    labels = state.groupBy(F.col("label").alias("of")).agg(F.expr("try_sum(error)").alias("label_error"))
    return state.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress all embeddings."""
    return compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
