"""The 11 warehouse tables: reading a given state, empty state, and versioned publishing.

A published state is a set of Parquet folders plus one manifest file naming all 11
of them. A new state is written to fresh folders first and becomes visible only
when its manifest is renamed into place, so a reader sees the old or the new state
whole, never a mix.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.model import LOOKUP_DIMS, SCHEMAS, TABLE_ORDER
from salesloom.sources.tables import read_table

State = dict  # table name -> DataFrame, for the 11 names of TABLE_ORDER

# Tables stored as key ranges: a load rewrites only the ranges its keys fall in. Sale
# and item ids grow with time, so a day's load touches the newest ranges and the few
# older ones its moved sales or re-sent items live in.
KEYED = {"dim_customer": "customer_id", "dim_product": "product_id",
         "fact_sale": "sale_id", "fact_sale_item": "item_id"}
RANGE_WIDTH = 1_000_000  # ids per stored range


def key_range(key: str):
    return F.floor(F.col(key) / F.lit(RANGE_WIDTH)).cast("bigint")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of ``table`` in their declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """A warehouse table without rows; the filter lets Spark drop it from plans before they run."""
    return spark.createDataFrame([], SCHEMAS[table]).where(F.lit(False))


def empty_state(spark: SparkSession) -> State:
    return {t: empty_table(spark, t) for t in TABLE_ORDER}


def given_state(spark: SparkSession, tables_dir: str) -> State:
    """The warehouse as the ``wh_`` tables give it; lookup dimensions come from ``wh_member``."""
    member = read_table(spark, tables_dir, "wh_member")
    state: State = {}
    for d in LOOKUP_DIMS:
        rows = member.where(F.col("dimension") == d.dimension)
        state[d.table] = conform(
            rows.select(F.col("member_id").alias(d.id_col), F.col("label").alias(d.label_col)),
            d.table)
    campaigns = member.where(F.col("dimension") == "campaign")
    state["dim_campaign"] = conform(
        campaigns.select(F.col("member_id").alias("campaign_id"),
                         F.col("parent_id").alias("channel_id"),
                         F.col("label").alias("campaign_name")),
        "dim_campaign")
    for t, src in [("dim_customer", "wh_customer"), ("dim_product", "wh_product"),
                   ("fact_sale", "wh_sale"), ("fact_sale_item", "wh_sale_item")]:
        state[t] = conform(read_table(spark, tables_dir, src), t)
    return state


# --------------------------------------------------------------------------- publishing

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


_MANIFEST = re.compile(r"^manifest-(\d{8})\.json$")


@dataclass
class Published:
    """A published warehouse version: table locations plus the run's recorded outcomes."""

    version: int
    locations: dict  # table -> None (base table), a folder, or {"ranges": {range: folder}}
    outcomes: list[dict] = field(default_factory=list)
    valid: bool | None = None  # whether the state passes every rule; None: never checked


class Warehouse:
    """A warehouse folder holding versioned table folders and their manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # reading --------------------------------------------------------------
    def latest(self) -> Published | None:
        fs, base, jvm = _fs(self.spark, self.root)
        if not fs.exists(base):
            return None
        best = -1
        for st in fs.listStatus(base):
            m = _MANIFEST.match(st.getPath().getName())
            if m:
                best = max(best, int(m.group(1)))
        if best < 0:
            return None
        return self._read_manifest(best)

    def _read_manifest(self, version: int) -> Published:
        fs, p, jvm = _fs(self.spark, f"{self.root}/manifest-{version:08d}.json")
        stream = fs.open(p)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            while True:
                line = reader.readLine()
                if line is None:
                    break
                lines.append(line)
        finally:
            stream.close()
        doc = json.loads("\n".join(lines))
        return Published(doc["version"], doc["locations"], doc.get("outcomes", []), doc.get("valid"))

    def read(self, published: Published, base: State) -> State:
        """The tables of a version; a location of None names the table of ``base``."""
        return {t: self.read_table(t, published.locations[t], base) for t in TABLE_ORDER}

    def read_table(self, t: str, loc, base: State) -> DataFrame:
        """One table from its location: None (the base table), a folder, or key ranges."""
        if loc is None:
            return base[t]
        paths = list(loc["ranges"].values()) if isinstance(loc, dict) else [loc]
        paths = [p for p in paths if _fs(self.spark, p)[0].exists(_fs(self.spark, p)[1])]
        if not paths:  # a table written without rows leaves no partition folder
            return empty_table(self.spark, t)
        return self.spark.read.schema(SCHEMAS[t]).parquet(*paths)

    def _ranges(self, table_dir: str) -> dict:
        fs, p, _ = _fs(self.spark, table_dir)
        if not fs.exists(p):
            return {}
        out = {}
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("key_range="):
                out[name.split("=", 1)[1]] = f"{table_dir}/{name}"
        return out

    def write_state(self, version: int, previous: dict, base: State, whole: dict,
                    upserts: dict) -> dict:
        """Write a new version: ``whole`` tables in full, and for each keyed table in
        ``upserts`` only the key ranges its batch rows fall in (old rows of those ranges,
        minus the batch keys, plus the batch). All of it is one write job.

        Returns the new locations of the written tables; nothing is visible yet.
        """
        from salesloom.operators.merge import upsert as merge
        attempt = uuid.uuid4().hex[:8]  # an interrupted attempt may have left files behind
        path = f"{self.root}/v{version:08d}-{attempt}"
        parts = [conform(df, t).withColumn("table", F.lit(t)).withColumn("key_range", F.lit(-1))
                 .withColumn("key_range", F.col("key_range").cast("bigint"))
                 for t, df in whole.items()]
        for t, batch in upserts.items():
            key = KEYED[t]
            prev = previous.get(t)
            batch = conform(batch, t)
            if isinstance(prev, dict):
                # The ranges the batch touches: a handful per load, collected to pick paths.
                touched = {str(r[0]) for r in batch.select(key_range(key)).distinct().collect()}
                old_paths = {r: p for r, p in prev["ranges"].items() if r in touched}
                old = self.read_table(t, {"ranges": old_paths}, base)
            else:  # first write in ranges: the whole table
                old = self.read_table(t, prev, base)
            new = merge(conform(old, t), batch, key)
            parts.append(new.withColumn("table", F.lit(t)).withColumn("key_range", key_range(key)))
        if not parts:
            return {}
        union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        union.write.mode("errorifexists").partitionBy("table", "key_range").parquet(path)
        out = {t: f"{path}/table={t}/key_range=-1" for t in whole}
        for t in upserts:
            prev = previous.get(t)
            ranges = dict(prev["ranges"]) if isinstance(prev, dict) else {}
            ranges.update(self._ranges(f"{path}/table={t}"))
            out[t] = {"ranges": ranges}
        return out

    # writing --------------------------------------------------------------
    def publish(self, version: int, locations: dict, outcomes: list[dict],
                valid: bool | None = None) -> Published:
        """Make a version visible by renaming its complete manifest into place."""
        doc = {"version": version, "locations": {t: locations[t] for t in TABLE_ORDER},
               "outcomes": outcomes, "valid": valid}
        fs, tmp, jvm = _fs(self.spark, f"{self.root}/_tmp-manifest-{version:08d}.json")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(doc, default=str).encode("utf-8")))
        finally:
            out.close()
        final = jvm.org.apache.hadoop.fs.Path(f"{self.root}/manifest-{version:08d}.json")
        if fs.exists(final) or not fs.rename(tmp, final):
            raise RuntimeError(f"version {version} of {self.root} is already published")
        return Published(version, doc["locations"], outcomes, valid)
