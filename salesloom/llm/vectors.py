"""Embeddings as whole numbers, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(embeddings: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """vec_id, label and `x`, each vector's entries as floor(scale * entry) + offset.

    Vectors that are null or empty or hold a null, infinite or undefined entry are dropped.
    All others must be of one length; those of another length than most are dropped too.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = embeddings.where((F.size("embedding") > 0) & finite)
    length = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = F.transform("embedding", lambda c: F.floor(scale * c.cast("double")).cast("long") + offset)
    return kept.where(F.size("embedding") == (length["length"] if length else 0)).select(F.col("vec_id").cast("long"), F.col("label") if "label" in embeddings.columns else F.lit(None).alias("label"), whole.alias("x"))


def rows_of(column: pa.Array) -> np.ndarray:
    """A batch's lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(frame: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray], shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum over all partitions of the array that `part` makes of each one's batches.

    Cells are shuffled and added by Spark, so the driver receives one array, of the given shape.
    """
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = part(batches).ravel()
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(flat[at])], ["cell", "value"])

    total = np.zeros(int(np.prod(shape)), np.float64 if kind == "double" else np.int64)
    found = frame.mapInArrow(cells, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total[found["cell"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(shape)
