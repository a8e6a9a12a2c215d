"""Structured Streaming over the landing folder of extract lines.

The landing folder receives Parquet files of extract lines in landing order. Every
stream here reads it with ``readStream`` (a bounded number of files per micro-batch),
cleans lines with the same column expressions as the batch jobs, and keeps its
results in a keyed table that each micro-batch updates through ``foreachBatch``.
Copies of a line carry the same ``landed_at``, so de-duplication keys include it. All
keys are remembered, so a line that lands very late is neither lost nor doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.cleaning import utc_date, utc_hour
from salesloom.model import CUSTOMER_ATTRS, EXTRACT_SCHEMA, FILE_ORDER
from salesloom.operators.clean import clean_extract

LINE_KEY = ["src_file", "src_line", "landed_at"]


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of raw extract lines."""
    return (spark.readStream.schema(EXTRACT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def each_new_line(spark: SparkSession, landing_dir: str, work: str, sink) -> None:
    """Run the stream to its end, giving ``sink(lines, batch_id)`` one copy of each line that no earlier
    micro-batch held, however late it lands.

    The keys of all lines are kept in folders by landing day, and a micro-batch reads only those of
    its own days. A micro-batch that is repeated gives the same lines again.
    """
    from salesloom.sources.warehouse import _fs
    seen = f"{work}/seen"

    def new_lines(batch: DataFrame, batch_id: int) -> None:
        # Copies are few, so lines are dealt out by key first instead of being sorted once more where they are read.
        lines = batch.repartition(*LINE_KEY).dropDuplicates(LINE_KEY).withColumn("landed_on", utc_date("landed_at")).persist()
        try:
            fs, path, _ = _fs(spark, seen)
            new = lines
            if fs.exists(path):
                days = [r["landed_on"] for r in lines.select("landed_on").distinct().collect()]
                keys = spark.read.schema("src_file string, src_line long, landed_at timestamp, batch long, landed_on date")
                known = keys.parquet(seen).where((F.col("batch") < batch_id) & F.col("landed_on").isin(days))
                new = lines.join(known.select(*LINE_KEY), LINE_KEY, "left_anti")
            sink(new.drop("landed_on"), batch_id)
            (new.select(*LINE_KEY, "landed_on").repartition("landed_on")
             .write.mode("overwrite").partitionBy("landed_on").parquet(f"{seen}/batch={batch_id}"))
        finally:
            lines.unpersist()

    run_to_end(_start(landing_stream(spark, landing_dir), work, new_lines, "append"))


class KeyedTable:
    """A result table kept as versions in a folder; each micro-batch upserts by key.

    A version is named after its micro-batch id, so a micro-batch that is replayed after
    a failure rewrites the same version instead of applying twice.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = None

    def _versions(self) -> list[int]:
        from salesloom.sources.warehouse import _fs
        fs, base, _ = _fs(self.spark, self.root)
        if not fs.exists(base):
            return []
        out = []
        for st in fs.listStatus(base):
            name = st.getPath().getName()
            if name.startswith("batch=") and fs.exists(
                    _fs(self.spark, f"{self.root}/{name}/_SUCCESS")[1]):
                out.append(int(name.split("=")[1]))
        return sorted(out)

    def current(self, before: int | None = None) -> DataFrame | None:
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.root}/batch={versions[-1]}")

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        old = self.current(before=batch_id)
        merged = batch if old is None else (
            old.join(batch.select(*self.key), self.key, "left_anti").unionByName(batch))
        merged.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's figures to those of the same key."""
        old = self.current(before=batch_id)
        both = batch if old is None else old.unionByName(batch)
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in batch.schema if f.name not in self.key]
        both.groupBy(*self.key).agg(*sums).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/part/batch={batch_id}")


def run_to_end(query) -> None:
    """Wait for an available-now stream to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, work: str, sink, mode: str):
    return (df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{work}/checkpoint")
            .foreachBatch(sink).trigger(availableNow=True).start())


def _work(spark: SparkSession, work_dir: str | None, name: str) -> str:
    if work_dir is not None:
        return work_dir.rstrip("/")
    from salesloom.sources.tables import new_work_dir
    return new_work_dir(spark, name)


def stream_dedup_lines(spark: SparkSession, landing_dir: str, work_dir: str | None = None
                       ) -> DataFrame:
    """Exactly one copy of each landed line, from a stream that delivers some lines twice."""
    work = _work(spark, work_dir, "stream-dedup")
    table = KeyedTable(spark, f"{work}/out", ["src_file", "src_line"])
    each_new_line(spark, landing_dir, work, table.append)
    return spark.read.parquet(f"{work}/out/part").select(*EXTRACT_SCHEMA.fieldNames())


def _totals(spark: SparkSession, landing_dir: str, work: str, key: str, figures) -> DataFrame:
    """``figures(cleaned lines)``, one row per ``key``, added up over all micro-batches."""
    table = KeyedTable(spark, f"{work}/out", [key])
    each_new_line(spark, landing_dir, work, lambda lines, batch_id: table.add(figures(clean_extract(lines)), batch_id))
    return table.current()


def stream_daily_revenue(spark: SparkSession, landing_dir: str, work_dir: str | None = None
                         ) -> DataFrame:
    """Per sale date: lines, units and net list revenue, maintained as lines land."""
    work = _work(spark, work_dir, "stream-revenue")
    net = F.when(F.col("quantity").isNotNull() & F.col("original_price").isNotNull(),
                 F.col("quantity") * F.col("original_price")
                 * (F.lit(1) - F.col("discount_percent")))
    out = _totals(spark, landing_dir, work, "sale_date", lambda lines: lines.where(
        F.col("sale_date").isNotNull()).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(net).cast("decimal(38,6)").alias("net")))
    return out.select("sale_date", "lines", F.coalesce("units", F.lit(0)).cast("bigint")
                      .alias("units"), F.coalesce("net", F.lit(0)).cast("decimal(38,6)")
                      .alias("net"))


def stream_quality_monitor(spark: SparkSession, landing_dir: str, work_dir: str | None = None
                           ) -> DataFrame:
    """Per UTC landing hour: lines, lines with unreadable values, without sale date, or
    without a key."""
    work = _work(spark, work_dir, "stream-quality")
    no_key = (F.col("item_id").isNull() | F.col("sale_id").isNull()
              | F.col("customer_id").isNull() | F.col("product_id").isNull())
    return _totals(spark, landing_dir, work, "landed_hour", lambda lines: lines.groupBy(
        utc_hour("landed_at").alias("landed_hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.size("bad_columns") > 0, 1).otherwise(0)).cast("bigint")
        .alias("invalid_lines"),
        F.sum(F.when(F.col("sale_date").isNull(), 1).otherwise(0)).cast("bigint")
        .alias("no_date_lines"),
        F.sum(F.when(no_key, 1).otherwise(0)).cast("bigint").alias("missing_key_lines")))


def stream_customer_upsert(spark: SparkSession, landing_dir: str, work_dir: str | None = None
                           ) -> DataFrame:
    """The latest landed version of every customer, all attributes overwritten.

    A landed file is read by one task, so its lines are spread over the cores before they are parsed.
    """
    work = _work(spark, work_dir, "stream-customers")
    landed = landing_stream(spark, landing_dir).repartition(spark.sparkContext.defaultParallelism)
    lines = clean_extract(landed).where(F.col("customer_id").isNotNull())
    cols = CUSTOMER_ATTRS + ["country"]
    latest = lines.groupBy("customer_id").agg(
        F.max_by(F.struct(*cols), F.struct(*FILE_ORDER)).alias("v"))
    table = KeyedTable(spark, f"{work}/out", ["customer_id"])
    run_to_end(_start(latest, work, table.upsert, "update"))
    return table.current().select("customer_id", "v.*")


def stream_late_rows(spark: SparkSession, landing_dir: str, work_dir: str | None = None
                     ) -> DataFrame:
    """Each line landing more than a day after the night following its sale date."""
    work = _work(spark, work_dir, "stream-late")
    lag = F.datediff(utc_date("landed_at"), F.col("sale_date"))
    table = KeyedTable(spark, f"{work}/out", ["src_file", "src_line"])
    each_new_line(spark, landing_dir, work, lambda lines, batch_id: table.append(
        clean_extract(lines).where(F.col("sale_date").isNotNull()).select(
            "src_file", "src_line", "sale_date", "landed_at", lag.cast("int").alias("lag_days"),
            "sale_id").where(F.col("lag_days") > 1), batch_id))
    return spark.read.parquet(f"{work}/out/part").select(
        "src_file", "src_line", "sale_date", "landed_at", "lag_days", "sale_id")


def settle_addresses(batch: DataFrame, customers: DataFrame) -> DataFrame:
    """``batch`` (customer rows to write) without e-mails that another customer holds.

    An address stays with the customer who has it. Of several new claims, the smallest
    customer id gets it. The others are written without an e-mail.
    """
    claims = batch.where("email IS NOT NULL").select("email", "customer_id")
    held = customers.where("email IS NOT NULL").select("email", "customer_id")
    kept = held.join(batch.select("customer_id"), "customer_id", "left_anti").unionByName(
        held.join(claims, ["email", "customer_id"], "left_semi")).join(claims.select("email"), "email", "left_semi")
    owners = (claims.withColumn("new", F.lit(1)).unionByName(kept.withColumn("new", F.lit(0)))
              .groupBy("email").agg(F.min(F.struct("new", "customer_id"))["customer_id"].alias("owner")))
    return batch.join(owners, "email", "left").withColumn(
        "email", F.when(F.col("owner") == F.col("customer_id"), F.col("email"))).select(*batch.columns)


def load_micro_batch(spark: SparkSession, batch: DataFrame, batch_id: int, base_state: dict, work: str) -> None:
    """Merge newly landed lines into the warehouse under ``work`` and publish it once.

    Lines that cannot load are set aside with their reasons. Every customer, product, sale and
    item takes its latest version. A micro-batch that is already published changes nothing.
    """
    from salesloom.model import TABLE_ORDER
    from salesloom.plans import load as L
    from salesloom.plans.replay import Decision, Replay
    from salesloom.sources.warehouse import Warehouse
    wh = Warehouse(spark, f"{work}/warehouse")
    now = wh.latest() or wh.publish(0, {t: None for t in TABLE_ORDER}, [])
    if any(o["batch_id"] == batch_id for o in now.outcomes):
        return
    landed = f"{work}/landed/{batch_id}"
    _, counts, lines = L.stage_extract(spark, batch, landed, L.CONTINUOUS)
    locations = dict(now.locations)
    if counts:
        state = wh.read(now, base_state)
        loads = [Decision(None, day, L.OK, rows) for day, rows in sorted(counts.items())]
        after, batches = Replay(spark, lines, counts, rules=L.CONTINUOUS).final_state(state, loads)
        batches["dim_customer"] = settle_addresses(batches["dim_customer"], state["dim_customer"])
        locations |= wh.write_state(now.version + 1, now.locations, base_state,
                                    {t: after[t] for t in TABLE_ORDER if t not in batches}, batches)
    wh.publish(now.version + 1, locations, now.outcomes + [{
        "batch_id": batch_id, "loaded_lines": sum(counts.values()),
        "set_aside_lines": L.lines_set_aside(spark, landed).count()}])


def stream_extract_load(spark: SparkSession, landing_dir: str, base_state: dict,
                        work_dir: str | None = None, files_per_batch: int = 8) -> DataFrame:
    """Load the warehouse continuously: one merge and one published state per micro-batch.

    Returns each micro-batch's loaded lines and lines set aside.
    """
    from salesloom.sources.warehouse import Warehouse
    work = _work(spark, work_dir, "stream-load")
    run_to_end(_start(landing_stream(spark, landing_dir, files_per_batch), work,
                      lambda batch, batch_id: load_micro_batch(spark, batch, batch_id, base_state, work), "append"))
    published = Warehouse(spark, f"{work}/warehouse").latest()
    rows = [(o["batch_id"], o["loaded_lines"], o["set_aside_lines"]) for o in (published.outcomes if published else [])]
    return spark.createDataFrame(rows, "batch_id long, loaded_lines long, set_aside_lines long")


# --------------------------------------------------------------------------- reference SQL
# DuckDB batch statements over the whole extract that each stream must end equal to.

def _stream_sql() -> dict:
    from salesloom.operators.clean_sql import CLEAN_EXTRACT_SQL
    once = f"(SELECT DISTINCT ON (src_file, src_line) * FROM ({CLEAN_EXTRACT_SQL}))"
    order = "(landed_at, src_file, src_line)"
    return {
        "stream_dedup_lines": "SELECT DISTINCT ON (src_file, src_line) * FROM extract_lines",
        "stream_daily_revenue": f"""
SELECT sale_date, COUNT(*) AS lines, CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(SUM(CASE WHEN quantity IS NOT NULL AND original_price IS NOT NULL
                              THEN quantity * original_price * (1 - discount_percent) END), 0)
            AS DECIMAL(38,6)) AS net
FROM {once} WHERE sale_date IS NOT NULL GROUP BY sale_date""",
        "stream_quality_monitor": f"""
SELECT date_trunc('hour', timezone('UTC', landed_at)) AS landed_hour, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE len(bad_columns) > 0) AS invalid_lines,
       COUNT(*) FILTER (WHERE sale_date IS NULL) AS no_date_lines,
       COUNT(*) FILTER (WHERE item_id IS NULL OR sale_id IS NULL OR customer_id IS NULL
                              OR product_id IS NULL) AS missing_key_lines
FROM {once} GROUP BY 1""",
        "stream_customer_upsert": f"""
SELECT customer_id, v.first_name, v.last_name, v.email, v.gender, v.age_range, v.signup_date,
       v.country
FROM (SELECT customer_id,
             arg_max_null(struct_pack(first_name := first_name, last_name := last_name,
                                      email := email, gender := gender, age_range := age_range,
                                      signup_date := signup_date, country := country), {order}) AS v
      FROM ({CLEAN_EXTRACT_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id)""",
        "stream_late_rows": f"""
SELECT src_file, src_line, sale_date, landed_at, lag_days, sale_id FROM (
  SELECT src_file, src_line, sale_date, landed_at, sale_id,
         CAST(date_diff('day', sale_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER)
           AS lag_days
  FROM {once} WHERE sale_date IS NOT NULL) WHERE lag_days > 1""",
    }


STREAM_SQL = _stream_sql()
