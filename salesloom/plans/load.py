"""The daily load: one sale date of the extract into the 11 warehouse tables.

``plan_day`` builds, lazily, everything a load derives from the day's lines and the
current state: new lookup members and campaigns, customer and product versions,
first-line sale and item records, the next state, and every violation that would
reject it. ``LoadRunner`` applies plans one after another and publishes each
accepted state as a whole.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.cleaning import clean_date, present
from salesloom.model import (
    CUSTOMER_ATTRS, FILE_ORDER, LOOKUP_BY_DIMENSION, LOOKUP_DIMS, TABLE_ORDER,
)
from salesloom.operators import dimensions as D
from salesloom.operators.clean import clean_extract, load_obstacles, rule_obstacles
from salesloom.operators.dedupe import keep_first, versions
from salesloom.operators.merge import upsert
from salesloom.operators.quality import VIOLATION_COLUMNS, VIOLATION_SCHEMA, check_state, none_found
from salesloom.sources.warehouse import KEYED, State, Warehouse, _fs, conform

# Raw columns kept beside the cleaned ones, to report unreadable text as written.
CAST_CHECKED = ["discount_percent", "customer_id", "product_id", "cost_price", "original_price",
                "sale_id", "total_amount", "item_id", "quantity"]
EVERY_LINE = ["discount_percent", "customer_id", "product_id", "cost_price", "original_price"]
SALE_FIRST_LINE = ["sale_id", "total_amount"]
ITEM_FIRST_LINE = ["item_id", "sale_id", "product_id", "quantity"]
PRODUCT_COLS = ["product_name", "category", "brand", "color", "size", "cost_price",
                "original_price"]


@dataclass(frozen=True)
class LoadRules:
    """What a load does with lines that a strict load rejects together with their whole day."""

    set_aside: bool = False  # leave out lines that cannot load, and keep them with their reasons
    latest_version: bool = False  # of a day's versions of a customer or product, load the latest
    missing_label: str | None = None  # stands in for a missing channel or campaign
    strip_labels: bool = True  # remove outer white space from labels
    row_rules: bool = False  # also set aside lines whose values a table's rules refuse


STRICT = LoadRules()
TOLERANT = LoadRules(set_aside=True, latest_version=True, missing_label="nan")
VERBATIM = replace(TOLERANT, strip_labels=False)
CONTINUOUS = replace(TOLERANT, row_rules=True)

_YYYYMMDD = re.compile(r"^\d{8}$")


def parse_run_date(text: str) -> dt.date:
    """A run date written ``YYYYMMDD``; anything else is an error."""
    if not isinstance(text, str) or not _YYYYMMDD.match(text):
        raise ValueError(f"run date must be YYYYMMDD, got {text!r}")
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))


def clean_with_raw(raw: DataFrame, rules: LoadRules = STRICT) -> DataFrame:
    """Cleaned lines plus ``raw_<column>`` copies of the numeric text the cast check reports.

    Only lines with an unreadable value have copies; elsewhere they are null and take no room.
    Where lines are set aside, ``reasons`` says why; it is empty for a loadable line.
    """
    lines = clean_extract(raw, keep_raw=CAST_CHECKED + ["channel"], strip=rules.strip_labels)
    if rules.missing_label is not None:
        stand_in = F.lit(rules.missing_label)
        lines = lines.withColumns({
            "channel": F.when(present("raw_channel").isNull(), stand_in).otherwise(F.col("channel")),
            "channel_campaigns": F.coalesce("channel_campaigns", stand_in)})
    unread = F.size("bad_columns") > 0
    lines = lines.drop("raw_channel").withColumns({f"raw_{c}": F.when(unread, F.col(f"raw_{c}")) for c in CAST_CHECKED})
    if not rules.set_aside:
        return lines
    reasons = F.concat(load_obstacles(), rule_obstacles()) if rules.row_rules else load_obstacles()
    return lines.withColumn("reasons", reasons)


def day_filter(raw: DataFrame, run_date: dt.date) -> DataFrame:
    """Raw lines whose cleaned sale_date is ``run_date``.

    The prefix test reaches the Parquet scan as a pushed filter; the exact test on the
    cleaned date follows.
    """
    iso = run_date.isoformat()
    value, _ = clean_date(F.col("sale_date"))
    return raw.where(F.col("sale_date").startswith(iso)).where(value == F.lit(run_date))


# --------------------------------------------------------------------------- entities

def customer_versions(lines: DataFrame, countries: DataFrame, latest: bool = False) -> DataFrame:
    """Distinct typed customer tuples of lines with a customer id; country label to id."""
    v = versions(lines.where(F.col("customer_id").isNotNull()), ["customer_id"],
                 CUSTOMER_ATTRS + ["country"], latest)
    dim = countries.select(F.col("country_name").alias("country"), "country_id")
    return conform(v.join(dim, "country", "left"), "dim_customer")


def product_versions(lines: DataFrame, dims: dict, latest: bool = False) -> DataFrame:
    """Distinct typed product tuples of lines with a product id; labels to ids."""
    v = versions(lines.where(F.col("product_id").isNotNull()), ["product_id"], PRODUCT_COLS, latest)
    for name in ["category", "brand", "color", "size"]:
        d = LOOKUP_BY_DIMENSION[name]
        v = v.join(dims[d.table].select(F.col(d.label_col).alias(name), d.id_col), name, "left")
    return conform(v, "dim_product")


def sale_first_lines(lines: DataFrame) -> DataFrame:
    return keep_first(lines.where(F.col("sale_id").isNotNull()), ["sale_id"], FILE_ORDER,
                      ["customer_id", "total_amount", "channel", "channel_campaigns"])


def campaign_lookup(first: DataFrame, key_map: DataFrame) -> DataFrame:
    """Each sale's campaign id from its first line's labels; null when missing or unknown."""
    labelled = first.withColumnRenamed("channel", "channel_name").withColumnRenamed(
        "channel_campaigns", "campaign_name")
    return labelled.join(key_map, ["channel_name", "campaign_name"], "left")


def sale_records(first_with_campaign: DataFrame, run_date: dt.date) -> DataFrame:
    recs = first_with_campaign.where(F.col("customer_id").isNotNull())
    return conform(recs.withColumn("sale_date", F.lit(run_date)), "fact_sale")


def item_records(lines: DataFrame) -> DataFrame:
    first = keep_first(lines.where(F.col("item_id").isNotNull()), ["item_id"], FILE_ORDER,
                       ["sale_id", "product_id", "quantity", "discount_percent"])
    recs = first.where(F.col("sale_id").isNotNull() & F.col("product_id").isNotNull())
    return conform(recs, "fact_sale_item")


# --------------------------------------------------------------------------- the plan

def derive_day(state: State, lines: DataFrame, run_date: dt.date,
               latest: bool = False) -> dict[str, DataFrame]:
    """The small frames a load derives from the day's lines and the current lookups."""
    members = D.members_of(state)
    added = D.new_members(members, D.line_labels(lines))
    dims = D.split_members(state, added)
    pairs = D.campaign_pairs(lines)
    resolved = D.resolve_channels(pairs, dims["dim_channel"])
    added_campaigns = D.new_campaigns(state["dim_campaign"], resolved)
    campaigns = state["dim_campaign"].unionByName(added_campaigns)
    key_map = D.campaign_key_map(pairs, dims["dim_channel"], campaigns)
    return {
        "added_members": added,
        "added_campaigns": added_campaigns,
        "campaign_map": key_map,
        "customers": customer_versions(lines, dims["dim_country"], latest),
        "products": product_versions(lines, dims, latest),
        "sale_first": campaign_lookup(sale_first_lines(lines), key_map),
        "items": item_records(lines),
    }


class Stager:
    """Materializes a set of small frames with one write, read back as short scans.

    The frames feed dozens of checks; reading them from storage keeps every later plan
    small and lets a lost executor re-read instead of re-deriving the day.
    """

    ROWS_PER_FILE = 2_000_000

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows = None  # the day's line count, once known: sizes the staged files

    def _files(self) -> int:
        return max(1, -(-(self.rows or 0) // self.ROWS_PER_FILE))

    def lines(self, lines: DataFrame) -> DataFrame:
        """Write a day's cleaned lines once, so later plans scan them instead of repeating
        the cleaning projection (a wide expression that is costly to compile) per branch."""
        path = f"{self.root}/lines-{uuid.uuid4().hex[:12]}"
        lines.write.parquet(path)
        back = self.spark.read.schema(lines.schema).parquet(path)
        self.rows = back.count()
        return back

    def __call__(self, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        parts = [df.withColumn("stage_kind", F.lit(k)) for k, df in frames.items()]
        union = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
        # Derived day frames are at most as large as the day: a few files per kind, rows dealt evenly.
        union = union.repartition(self._files())
        path = f"{self.root}/stage-{uuid.uuid4().hex[:12]}"
        union.write.partitionBy("stage_kind").parquet(path)
        back = self.spark.read.schema(union.schema).parquet(path)
        return {k: back.where(F.col("stage_kind") == k).select(*df.columns)
                for k, df in frames.items()}


@dataclass
class DayPlan:
    run_date: dt.date
    lines: DataFrame
    state: State
    frames: dict  # see derive_day
    batch: dict  # table -> rows the load writes
    next_state: State
    missing_columns: list[str] = field(default_factory=list)

    def violations(self, focused: bool = False) -> DataFrame:
        """Every violation that rejects the load (see ``load_violations``)."""
        return load_violations(self, focused)


def plan_day(state: State, lines: DataFrame, run_date: dt.date,
             missing_columns: list[str] | None = None, stage=None,
             latest: bool = False) -> DayPlan:
    """Everything a load of ``lines`` (the day's cleaned lines) derives, as lazy frames.

    ``stage`` (for example a ``Stager``) materializes the derived day frames first.
    ``latest`` settles several versions of one customer or product (see ``LoadRules``).
    """
    frames = derive_day(state, lines, run_date, latest)
    if stage is not None:
        frames = stage(frames)
    added = frames["added_members"]
    dims = D.split_members(state, added)
    campaigns = state["dim_campaign"].unionByName(frames["added_campaigns"])
    sales = sale_records(frames["sale_first"], run_date)

    batch = {d.table: added.where(F.col("dimension") == d.dimension).select(
        F.col("member_id").alias(d.id_col), F.col("label").alias(d.label_col))
        for d in LOOKUP_DIMS}
    batch.update({"dim_campaign": frames["added_campaigns"],
                  "dim_customer": frames["customers"], "dim_product": frames["products"],
                  "fact_sale": sales, "fact_sale_item": frames["items"]})
    nxt = dict(dims)
    nxt["dim_campaign"] = campaigns
    for t, key in [("dim_customer", "customer_id"), ("dim_product", "product_id"),
                   ("fact_sale", "sale_id"), ("fact_sale_item", "item_id")]:
        nxt[t] = upsert(state[t], batch[t], key)
    return DayPlan(run_date, lines, state, frames, batch, nxt, list(missing_columns or []))


# --------------------------------------------------------------------------- violations

def check_castable(lines: DataFrame) -> DataFrame:
    """Raw numbers the day's load reads but cannot parse, one row per (line, column).

    Discounts, customer and product ids and prices count on every line; sale ids and
    totals on each sale's first line; item ids, sale ids, product ids and quantities on
    each item's first line. Lines with the same unreadable id text form one sale or item,
    so the id is reported; lines without an id form none. Copies of a line give one row.
    """
    def unreadable(frame: DataFrame, cols: list[str]) -> DataFrame:
        hits = F.array_compact(F.array(*[
            F.when(F.array_contains("bad_columns", c),
                   F.struct(F.lit(f"cast:{c}").alias("rule"), F.col(f"raw_{c}").alias("value")))
            for c in cols]))
        return (frame.where(F.size("bad_columns") > 0)
                .select("src_file", "src_line", F.explode(hits).alias("h"))
                .select("src_file", "src_line", "h.rule", "h.value"))

    def first_lines(key: str, cols: list[str]) -> DataFrame:
        unread = F.when(F.array_contains("bad_columns", key), F.col(f"raw_{key}"))
        keyed = lines.withColumn("unread_id", F.when(F.col(key).isNull(), unread))
        return keep_first(keyed.where(F.col(key).isNotNull() | F.col("unread_id").isNotNull()),
                          [key, "unread_id"], FILE_ORDER,
                          ["src_file", "src_line", "bad_columns"] + [f"raw_{c}" for c in cols])

    sale_first = first_lines("sale_id", SALE_FIRST_LINE)
    item_first = first_lines("item_id", ITEM_FIRST_LINE)
    hits = (unreadable(lines, EVERY_LINE).unionByName(unreadable(sale_first, SALE_FIRST_LINE))
            .unionByName(unreadable(item_first, ITEM_FIRST_LINE)))
    return hits.select(
        F.lit("extract").alias("table_name"), "rule",
        F.concat_ws(":", "src_file", F.col("src_line").cast("string")).alias("key_value"),
        "value").distinct()


def required_column_violations(spark: SparkSession, missing: list[str]) -> DataFrame:
    rows = [("extract", "required_column", c, None) for c in missing]
    return spark.createDataFrame(rows, VIOLATION_SCHEMA)


def load_violations(plan: DayPlan, focused: bool = False) -> DataFrame:
    """The union of every check on the next state, the cast check and absent columns.

    ``focused`` tests only the rows this load writes (and the values they share with the
    rest of the state); it is exact when the current state passes every rule.
    """
    focus = plan.batch if focused else None
    spark = plan.lines.sparkSession
    out = check_state(plan.next_state, focus).unionByName(check_castable(plan.lines))
    if plan.missing_columns:
        out = out.unionByName(required_column_violations(spark, plan.missing_columns))
    return out.select(*VIOLATION_COLUMNS)


# --------------------------------------------------------------------------- running loads

NO_DATA, REJECTED, OK, INVALID = "NO_DATA", "REJECTED", "OK", "INVALID"


@dataclass
class Outcome:
    run_date: dt.date | None
    status: str
    raw_rows: int
    request_id: int | None = None

    def as_record(self) -> dict:
        return {"request_id": self.request_id,
                "run_date": None if self.run_date is None else self.run_date.isoformat(),
                "status": self.status, "raw_rows": self.raw_rows}

    @staticmethod
    def from_record(r: dict) -> "Outcome":
        d = None if r["run_date"] is None else dt.date.fromisoformat(r["run_date"])
        return Outcome(d, r["status"], int(r["raw_rows"]), r.get("request_id"))


class LoadRunner:
    """Applies daily loads one after another to a versioned warehouse folder.

    Each load reads the published state, writes the tables it changes to a fresh
    version folder and publishes a manifest naming all 11 tables together with the
    outcomes so far. A rejected or empty day publishes only its outcome. A run that
    stops at any point restarts from the last manifest: requests recorded there are
    never applied again.
    """

    def __init__(self, spark: SparkSession, root: str, day_source, base: State, *,
                 day_counts: dict | None = None, missing_columns: list[str] | None = None,
                 staged_source: bool = False, rules: LoadRules = STRICT):
        self.spark = spark
        self.rules = rules
        self.wh = Warehouse(spark, root)
        self.stage = Stager(spark, f"{root.rstrip('/')}/_stage")
        self.day_source = day_source  # run_date -> cleaned day lines (with raw copies)
        self.staged_source = staged_source  # whether day_source already reads stored lines
        self.day_counts = day_counts  # run_date -> raw lines, when known up front
        self.base = base  # the given starting state; manifests name it as location None
        self.missing_columns = list(missing_columns or [])
        self.published = self.wh.latest()
        if self.published is None:
            self.published = self.wh.publish(0, {t: None for t in TABLE_ORDER}, [])

    @property
    def outcomes(self) -> list[Outcome]:
        return [Outcome.from_record(r) for r in self.published.outcomes]

    def state(self) -> State:
        return self.wh.read(self.published, self.base)

    def publish(self, outcomes: list[Outcome], locations: dict | None = None,
                valid: bool | None = None) -> None:
        """Publish the next version: new outcomes, tables that moved, and whether all rules hold."""
        now = self.published
        self.published = self.wh.publish(
            now.version + 1, now.locations | (locations or {}),
            now.outcomes + [o.as_record() for o in outcomes], now.valid if valid is None else valid)

    def valid(self) -> bool:
        """Whether the published state passes every rule, checked once and then remembered."""
        if self.published.valid is None:
            self.publish([], valid=none_found(check_state(self.state())))
        return self.published.valid

    def load_day(self, run_date: dt.date, request_id: int | None = None) -> Outcome:
        """One daily load on the published state, published all or nothing."""
        state = self.state()
        lines = self.day_source(run_date)
        if not self.staged_source:
            lines = self.stage.lines(lines)
            raw_rows = self.stage.rows
        elif self.day_counts is not None:
            raw_rows = int(self.day_counts.get(run_date, 0))
        else:
            raw_rows = lines.count()
        self.stage.rows = raw_rows
        if raw_rows == 0:
            return self.record(Outcome(run_date, NO_DATA, 0, request_id))
        plan = plan_day(state, lines, run_date, self.missing_columns, self.stage,
                        self.rules.latest_version)
        # Until a state is known to pass every rule, the whole next state is checked;
        # after that, only the rows the load writes (exact for a passing state).
        if not none_found(plan.violations(focused=bool(self.published.valid))):
            return self.record(Outcome(run_date, REJECTED, raw_rows, request_id))
        version = self.published.version + 1
        changed = changed_tables(plan)
        locations = self.wh.write_state(
            version, self.published.locations, self.base,
            {t: plan.next_state[t] for t in changed if t not in KEYED},
            {t: plan.batch[t] for t in changed if t in KEYED})
        # An accepted state has no violations.
        return self.record(Outcome(run_date, OK, raw_rows, request_id), locations, True)

    def record(self, outcome: Outcome, *published) -> Outcome:
        self.publish([outcome], *published)
        return outcome


def changed_tables(plan: DayPlan) -> list[str]:
    """Tables a load changes: entity and fact tables, and dimensions with new members."""
    added = plan.frames["added_members"].select("dimension").unionByName(
        plan.frames["added_campaigns"].select(F.lit("campaign").alias("dimension")))
    grown = {r["dimension"] for r in added.distinct().collect()}  # at most 7 names
    out = []
    for t in TABLE_ORDER:
        lookup = next((d for d in LOOKUP_DIMS if d.table == t), None)
        if lookup is not None:
            if lookup.dimension in grown:
                out.append(t)
        elif t == "dim_campaign":
            if "campaign" in grown:
                out.append(t)
        else:
            out.append(t)
    return out


def stage_extract(spark: SparkSession, raw: DataFrame, root: str, rules: LoadRules = STRICT):
    """Clean the whole extract once into a folder partitioned by sale date.

    Returns (day source, raw line count per date, all staged lines). Every daily load
    then reads only its own partition, and days without lines are known without a job.
    Each attempt writes to a folder of its own under ``root``; a finished one is used
    again, so a run stopped while staging can start anew.
    """
    lines = clean_with_raw(raw, rules)
    loadable = F.size("reasons") == 0 if rules.set_aside else F.lit(True)
    lines = lines.withColumn("loadable", loadable & F.col("sale_date").isNotNull())
    path = finished_attempt(spark, root)
    if path is None:
        path = f"{root.rstrip('/')}/{uuid.uuid4().hex[:12]}"
        kept = lines if rules.set_aside else lines.where("loadable")
        # A few files for each date, however many tasks cleaned its lines.
        kept.hint("rebalance", "loadable", "sale_date").write.partitionBy("loadable", "sale_date").parquet(path)
    staged = spark.read.schema(lines.schema).parquet(path).where("loadable").drop("loadable")
    counts = {r["sale_date"]: r["count"] for r in staged.groupBy("sale_date").count().collect()}
    return (lambda d: staged.where(F.col("sale_date") == F.lit(d))), counts, staged


def finished_attempt(spark: SparkSession, root: str) -> str | None:
    """The folder under ``root`` that a write job completed, if any."""
    fs, p, jvm = _fs(spark, root)
    done = [st.getPath() for st in (fs.listStatus(p) if fs.exists(p) else [])
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return min((str(d) for d in done), default=None)


def lines_set_aside(spark: SparkSession, root: str) -> DataFrame:
    """The lines a tolerant load left out, with ``reasons``; ``root`` as given to ``stage_extract``."""
    staged = spark.read.parquet(finished_attempt(spark, root))
    return staged.where("NOT loadable").drop("loadable")
