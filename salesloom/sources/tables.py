"""Reading the input tables and resolving the job's shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.model import EXTRACT_COLUMNS, EXTRACT_SCHEMA


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bind_extract(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Bind the landing and data columns by name with the declared all-text schema.

    Fails when sale_date is absent. Other absent data columns read as null and are
    returned, so a load can reject the day with one violation per column.
    """
    require_columns(raw.columns, ["sale_date"])
    absent = missing_columns(raw.columns)
    cols = [(raw[f.name] if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in EXTRACT_SCHEMA.fields]
    return raw.select(*cols), absent


class MissingColumnsError(ValueError):
    """The extract lacks columns the load needs."""


def missing_columns(header: list[str], required: list[str] | None = None) -> list[str]:
    """Required columns absent from a header, exact and case-sensitive, in required order."""
    required = EXTRACT_COLUMNS if required is None else required
    have = set(header)
    return [c for c in required if c not in have]


def require_columns(header: list[str], required: list[str]) -> None:
    absent = missing_columns(header, required)
    if absent:
        raise MissingColumnsError(f"extract lacks required columns: {', '.join(absent)}")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one
    gets a fresh private folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="salesloom-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared work root, unique to this run (not created)."""
    root = work_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
