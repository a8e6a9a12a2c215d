"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads the tables it needs from ``tables_dir`` (``<name>.parquet``) and
returns a DataFrame; loads that write state do so under the session's shared work
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.model import EXTRACT_COLUMNS
from salesloom.operators.quality import none_found
from salesloom.operators.clean import clean_extract
from salesloom.operators.dimensions import members_of
from salesloom.operators.star import sales_star as star_of
from salesloom.plans import load as L
from salesloom.plans import replay as RP
from salesloom.plans import requests as R
from salesloom.plans import extract_reports as XR
from salesloom.plans import reports as RPT
from salesloom.plans import mining as MN
from salesloom.plans import reconcile as RC
from salesloom.sources.tables import bind_extract, new_work_dir, read_table
from salesloom.sources.warehouse import empty_state, given_state

# The run date single-day jobs load unless told otherwise (a day inside the extract).
DEFAULT_RUN_DATE = "20250616"
# The run date of the flagship smoke query (a day that loads cleanly at the smallest scale).
FLAGSHIP_RUN_DATE = "20250313"

STATUS_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("status", T.StringType()),
    T.StructField("raw_rows", T.LongType()),
])


def extract(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """The raw extract bound by name as text, and the required columns it lacks."""
    raw = read_table(spark, tables_dir, "extract_lines")
    return bind_extract(raw)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _ = extract(spark, tables_dir)
    return clean_extract(raw)


# --------------------------------------------------------------------------- cleaning

def clean_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract line typed, with the columns whose text is unreadable."""
    return cleaned(spark, tables_dir)


# --------------------------------------------------------------------------- star view

def sales_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star view over the given warehouse state."""
    return star_of(given_state(spark, tables_dir))


# --------------------------------------------------------------------------- daily loads

def _day_source(raw: DataFrame):
    return lambda d: L.clean_with_raw(L.day_filter(raw, d))


def daily_load(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE,
               warehouse_dir: str | None = None) -> DataFrame:
    """Load one sale date onto the given warehouse state and report its status."""
    d = L.parse_run_date(run_date)
    raw, missing = extract(spark, tables_dir)
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    runner = L.LoadRunner(spark, root, _day_source(raw), given_state(spark, tables_dir),
                          missing_columns=missing)
    out = runner.load_day(d)
    return spark.createDataFrame([(out.run_date, out.status, out.raw_rows)], STATUS_SCHEMA)


def extract_to_star(spark: SparkSession, tables_dir: str,
                    run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Star-view rows of one sale date loaded into empty warehouse tables, without storing."""
    d = L.parse_run_date(run_date)
    raw, missing = extract(spark, tables_dir)
    state = empty_state(spark)
    stager = L.Stager(spark, new_work_dir(spark, "stage"))
    lines = stager.lines(L.clean_with_raw(L.day_filter(raw, d)))
    plan = L.plan_day(state, lines, d, missing, stager)
    star = star_of(plan.next_state)
    if stager.rows == 0 or not none_found(plan.violations(focused=True)):
        return spark.createDataFrame([], star.schema)
    return star


# --------------------------------------------------------------------------- request runs

def resolve_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load request's run date: the hand-given value when present, else the logical date."""
    return R.resolve_run_dates(read_table(spark, tables_dir, "load_requests"))


def _requests(spark: SparkSession, tables_dir: str) -> list:
    resolved = resolve_run_dates(spark, tables_dir).orderBy("request_id")
    # The request list is the run's control input: one row per requested load.
    return [RP.Request(r["request_id"], r["run_date"] if r["valid"] else None)
            for r in resolved.collect()]


def _run(spark: SparkSession, tables_dir: str, requests: list | None, base_state, root: str | None,
         stop_after: int | None = None, rules: L.LoadRules = L.STRICT):
    """Apply load requests, or every sale date in order if there are none given."""
    raw, missing = extract(spark, tables_dir)
    root = (root or new_work_dir(spark, "warehouse")).rstrip("/")
    source, counts, lines = L.stage_extract(spark, raw, f"{root}/_extract", rules)
    run = RP.RequestRun(spark, f"{root}/wh", lines, counts, source, base_state,
                        missing_columns=missing, rules=rules)
    decisions = run.run(_date_requests(sorted(counts)) if requests is None else requests, stop_after)
    return run, decisions


def incremental_load(spark: SparkSession, tables_dir: str,
                     warehouse_dir: str | None = None) -> DataFrame:
    """Apply the requested loads in request order on the given warehouse; last load wins."""
    _, decisions = _run(spark, tables_dir, _requests(spark, tables_dir),
                        given_state(spark, tables_dir), warehouse_dir)
    return RP.decisions_frame(spark, decisions)


def resume_incremental_load(spark: SparkSession, tables_dir: str,
                            warehouse_dir: str | None = None) -> DataFrame:
    """The requested loads, run as a job that is interrupted and restarted.

    The first attempt stops after its first published chunk; the restart reads the
    recorded outcomes from the warehouse folder and applies only the rest.
    """
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    requests = _requests(spark, tables_dir)
    base = given_state(spark, tables_dir)
    _run(spark, tables_dir, requests, base, root, stop_after=1)
    _, decisions = _run(spark, tables_dir, requests, base, root)
    return RP.decisions_frame(spark, decisions)


def load_window_summary(spark: SparkSession, tables_dir: str,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Outcomes of all requested loads in one row, and the rows each warehouse table gained."""
    base = given_state(spark, tables_dir)
    run, decisions = _run(spark, tables_dir, _requests(spark, tables_dir), base, warehouse_dir)
    return RC.load_window_summary(RP.decisions_frame(spark, decisions), base, run.state())


def _date_requests(days: list) -> list:
    return [RP.Request(None, d) for d in days]


def backfill_range(spark: SparkSession, tables_dir: str, from_date: str = "20250601",
                   to_date: str = "20250630", warehouse_dir: str | None = None) -> DataFrame:
    """Load every date of an inclusive range in ascending order on the given warehouse."""
    start, end = L.parse_run_date(from_date), L.parse_run_date(to_date)
    if start > end:
        raise ValueError("from_date must not be after to_date")
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    _, decisions = _run(spark, tables_dir, _date_requests(days), given_state(spark, tables_dir),
                        warehouse_dir)
    return RP.decisions_frame(spark, decisions).select("run_date", "status", "raw_rows")


def full_history_load(spark: SparkSession, tables_dir: str,
                      warehouse_dir: str | None = None) -> DataFrame:
    """Build the warehouse from empty tables by loading every extract sale date in order."""
    _, decisions = _run(spark, tables_dir, None, empty_state(spark), warehouse_dir)
    return RP.decisions_frame(spark, decisions).select("run_date", "status", "raw_rows")


def tolerant_history_star(spark: SparkSession, tables_dir: str,
                          warehouse_dir: str | None = None) -> DataFrame:
    """The star view over the whole extract, leaving out only the lines that cannot load.

    Those lines stay under the warehouse folder with their reasons (``load.lines_set_aside``).
    """
    run, _ = _run(spark, tables_dir, None, empty_state(spark), warehouse_dir, rules=L.TOLERANT)
    return star_of(run.state())


def verbatim_label_load(spark: SparkSession, tables_dir: str,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Members of the seven lookup dimensions when labels are stored exactly as written."""
    run, _ = _run(spark, tables_dir, None, empty_state(spark), warehouse_dir, rules=L.VERBATIM)
    state = run.state()
    campaigns = state["dim_campaign"].select(
        F.lit("campaign").alias("dimension"), F.col("campaign_id").alias("member_id"),
        F.col("campaign_name").alias("label"), F.col("channel_id").alias("parent_id"))
    return members_of(state).withColumn("parent_id", F.lit(None).cast("bigint")).unionByName(campaigns)


# --------------------------------------------------------------------------- one day in detail

class DayJob:
    """One day's load planned on the given warehouse state, for the per-step reports."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_date: str, state=None):
        self.spark = spark
        self.run_date = L.parse_run_date(run_date)
        raw, self.missing = extract(spark, tables_dir)
        self.raw = raw
        self.state = given_state(spark, tables_dir) if state is None else state
        stager = L.Stager(spark, new_work_dir(spark, "stage"))
        self.lines = stager.lines(L.clean_with_raw(L.day_filter(raw, self.run_date)))
        self.has_lines = stager.rows > 0
        self.plan = L.plan_day(self.state, self.lines, self.run_date, self.missing, stager)
        self._status = None

    def violations(self) -> DataFrame:
        """Every violation of the next state; a day without lines has none."""
        found = self.plan.violations()
        return found if self.has_lines else found.where(F.lit(False))

    def rejected(self) -> bool:
        """Whether validation rejects the day (a day without lines is never rejected)."""
        if self._status is None:
            self._status = not none_found(self.violations())
        return self._status

    def table_after(self, table: str) -> DataFrame:
        """The table after the load: the next state, or the current one when rejected."""
        return self.state[table] if self.rejected() else self.plan.next_state[table]


def load_violations(spark: SparkSession, tables_dir: str,
                    run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Every violation that rejects the day's load."""
    return DayJob(spark, tables_dir, run_date).violations()


def check_not_null(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """Rows of the next warehouse state with an empty required column."""
    from salesloom.operators.quality import check_not_null as chk
    return chk(DayJob(spark, tables_dir, run_date).plan.next_state)


def check_unique(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """Key values of the next warehouse state held by more than one row."""
    from salesloom.operators.quality import check_unique as chk
    return chk(DayJob(spark, tables_dir, run_date).plan.next_state)


def check_foreign_keys(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """Rows of the next warehouse state whose reference has no parent."""
    from salesloom.operators.quality import check_foreign_keys as chk
    return chk(DayJob(spark, tables_dir, run_date).plan.next_state)


def check_ranges(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """Rows of the next warehouse state whose amounts fall outside their range."""
    from salesloom.operators.quality import check_ranges as chk
    return chk(DayJob(spark, tables_dir, run_date).plan.next_state)


def check_castable(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """The day's raw numbers the load reads but cannot parse."""
    d = L.parse_run_date(run_date)
    raw, _ = extract(spark, tables_dir)
    return L.check_castable(L.clean_with_raw(L.day_filter(raw, d)))


def warehouse_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule violation of the given warehouse state."""
    from salesloom.operators.quality import check_state
    return check_state(given_state(spark, tables_dir))


def upsert_customer(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """The customer table after the day's load (unchanged when the day is rejected)."""
    return DayJob(spark, tables_dir, run_date).table_after("dim_customer")


def upsert_product(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """The product table after the day's load (unchanged when the day is rejected)."""
    return DayJob(spark, tables_dir, run_date).table_after("dim_product")


def upsert_sale(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """The sale table after the day's load (unchanged when the day is rejected)."""
    return DayJob(spark, tables_dir, run_date).table_after("fact_sale")


def upsert_sale_item(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """The sale item table after the day's load (unchanged when the day is rejected)."""
    return DayJob(spark, tables_dir, run_date).table_after("fact_sale_item")


def upsert_lookup_dims(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """The six simple lookup dimensions after inserting the day's new labels."""
    from salesloom.operators.dimensions import members_of
    job = DayJob(spark, tables_dir, run_date)
    return members_of(job.plan.next_state).select("dimension", "member_id", "label")


def upsert_campaign(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """The campaign table after inserting the day's new (channel, name) pairs."""
    return DayJob(spark, tables_dir, run_date).plan.next_state["dim_campaign"]


def member_key_map(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """The id, after the day's inserts, of every lookup label the day's lines use."""
    from salesloom.operators.dimensions import line_labels, members_of
    job = DayJob(spark, tables_dir, run_date)
    labels = line_labels(job.lines)
    members = members_of(job.plan.next_state)
    return labels.join(members, ["dimension", "label"], "inner").select(
        "dimension", "label", "member_id")


def campaign_channel_resolve(spark: SparkSession, tables_dir: str,
                             run_date: str = DEFAULT_RUN_DATE):
    """The day's (channel id, campaign name) pairs; pairs with an unknown channel drop out."""
    from salesloom.operators import dimensions as Dm
    job = DayJob(spark, tables_dir, run_date)
    return Dm.resolve_channels(Dm.campaign_pairs(job.lines), job.plan.next_state["dim_channel"])


def campaign_key_map(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """The campaign id, after the day's inserts, of every channel and campaign label pair."""
    return DayJob(spark, tables_dir, run_date).plan.frames["campaign_map"]


def campaign_lookup(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """Each of the day's sales with the campaign id of its first line."""
    return DayJob(spark, tables_dir, run_date).plan.frames["sale_first"].select(
        "sale_id", "campaign_id")


def dimension_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country, category, brand, color and size label of the extract, with its id."""
    from salesloom.operators.dimensions import members_of
    members = members_of(given_state(spark, tables_dir))
    lines = cleaned(spark, tables_dir)
    dims = ["country", "category", "brand", "color", "size"]
    arr = F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(n).alias("label")) for n in dims])
    labels = (lines.select(F.explode(arr).alias("m")).select("m.*")
              .where(F.col("label").isNotNull()).distinct())
    return labels.join(members, ["dimension", "label"], "left").select(
        "dimension", "label", "member_id")


def day_filter(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """The raw extract lines of one sale date, unchanged."""
    d = L.parse_run_date(run_date)
    raw = read_table(spark, tables_dir, "extract_lines")
    bound, _ = bind_extract(raw)
    return L.day_filter(bound, d)


def entity_split(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE):
    """The day's lines projected onto customer, product, sale and item records.

    One row per record: entity, its id, and the record's typed fields as JSON.
    """
    d = L.parse_run_date(run_date)
    raw, _ = extract(spark, tables_dir)
    lines = L.clean_with_raw(L.day_filter(raw, d))
    parts = {
        "customer": ("customer_id", ["first_name", "last_name", "email", "gender", "age_range",
                                     "signup_date", "country"]),
        "product": ("product_id", ["product_name", "category", "brand", "color", "size",
                                   "cost_price", "original_price"]),
        "sale": ("sale_id", ["sale_date", "total_amount", "customer_id", "channel",
                             "channel_campaigns"]),
        "item": ("item_id", ["sale_id", "product_id", "quantity", "discount_percent"]),
    }
    out = None
    for entity, (key, cols) in parts.items():
        df = lines.select(F.lit(entity).alias("entity"), "src_file", "src_line",
                          F.col(key).alias("entity_id"),
                          F.to_json(F.struct(*cols)).alias("record"))
        out = df if out is None else out.unionByName(df)
    return out


def _load_status_sql() -> str:
    from salesloom.operators.clean_sql import CLEAN_EXTRACT_SQL
    from salesloom.plans.requests import RESOLVE_RUN_DATES_SQL
    return f"""
WITH c AS ({CLEAN_EXTRACT_SQL}),
d AS (SELECT DISTINCT run_date FROM ({RESOLVE_RUN_DATES_SQL}) WHERE valid),
n AS (SELECT sale_date, COUNT(*) AS n FROM c WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT d.run_date,
       CASE WHEN coalesce(n.n, 0) = 0 THEN 'NO_DATA' ELSE 'OK:' || CAST(n.n AS VARCHAR) END AS status,
       CAST(coalesce(n.n, 0) AS BIGINT) AS raw_rows
FROM d LEFT JOIN n ON d.run_date = n.sale_date
"""


# Reference SQL (DuckDB) for load_status, used to test it.
LOAD_STATUS_SQL = _load_status_sql()


def load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status a daily load reports for each valid requested run date."""
    dates = (resolve_run_dates(spark, tables_dir).where("valid")
             .select("run_date").distinct())
    counts = (cleaned(spark, tables_dir).where(F.col("sale_date").isNotNull())
              .groupBy(F.col("sale_date").alias("run_date")).agg(F.count(F.lit(1)).alias("n")))
    joined = dates.join(counts, "run_date", "left")
    raw_rows = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    status = F.when(raw_rows == 0, F.lit("NO_DATA")).otherwise(
        F.concat(F.lit("OK:"), raw_rows.cast("string")))
    return joined.select("run_date", status.alias("status"), raw_rows.alias("raw_rows"))


def reload_day(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE,
               warehouse_dir: str | None = None) -> DataFrame:
    """Load one date twice in a row and compare the two resulting states."""
    from salesloom.plans.compare import state_difference
    d = L.parse_run_date(run_date)
    raw, missing = extract(spark, tables_dir)
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    runner = L.LoadRunner(spark, root, _day_source(raw), given_state(spark, tables_dir),
                          missing_columns=missing)
    runner.load_day(d)
    first = runner.state()
    runner.load_day(d)
    second = runner.state()
    diff = state_difference(first, second)
    return diff.select("table_name", F.col("rows_before").alias("rows_after_first"),
                       F.col("rows_after").alias("rows_after_second"), "changed_rows")


def atomic_publish(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE,
                   warehouse_dir: str | None = None) -> DataFrame:
    """Compare the warehouse before and after one published (or refused) daily load."""
    from salesloom.plans.compare import state_difference
    d = L.parse_run_date(run_date)
    raw, missing = extract(spark, tables_dir)
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    base = given_state(spark, tables_dir)
    runner = L.LoadRunner(spark, root, _day_source(raw), base, missing_columns=missing)
    outcome = runner.load_day(d)
    diff = state_difference(base, runner.state())
    return diff.select("table_name", F.lit(outcome.status).alias("status"), "changed_rows")


# --------------------------------------------------------------------------- extract reports

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract(spark, tables_dir)[0]


def clean_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw sale or signup date text with its date."""
    return XR.clean_dates(_raw(spark, tables_dir))


def clean_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw discount text with its fraction and whether it is a number."""
    return XR.clean_percent(_raw(spark, tables_dir))


def clean_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw total, cost and list price text with its two-place value."""
    return XR.clean_money(_raw(spark, tables_dir))


def clean_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw id or quantity text with its integer value."""
    return XR.clean_int(_raw(spark, tables_dir))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw dimension label with the label stored."""
    return XR.clean_text(_raw(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each raw extract column."""
    return XR.column_profile(_raw(spark, tables_dir))


def extract_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per landed extract file."""
    return XR.extract_file_manifest(cleaned(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale date: lines, lines that landed late, and the longest delay."""
    return XR.late_rows_report(cleaned(spark, tables_dir))


def duplicate_item_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item ids written on several extract lines, their versions and the line kept."""
    return XR.duplicate_item_report(cleaned(spark, tables_dir))


def null_key_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale date and entity, deduplicated records skipped for a missing key."""
    return XR.null_key_filter(cleaned(spark, tables_dir))


def blank_label_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension, extract lines whose label adds no member."""
    return XR.blank_label_filter(cleaned(spark, tables_dir))


def distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lookup labels and channel-campaign pairs present in the extract."""
    return XR.distinct_members(cleaned(spark, tables_dir))


def distinct_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale date, the number of distinct versions of each customer and product."""
    return XR.distinct_entities(cleaned(spark, tables_dir))


def keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale date, the first line in file order of every sale and item id."""
    return XR.keep_first_lines(cleaned(spark, tables_dir))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Split the extract into loadable and quarantined lines; returns the quarantined ones.

    Both sets are written under ``out_dir`` (``quarantine`` with reasons, ``clean``).
    """
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    lines = XR.quarantine_reasons(cleaned(spark, tables_dir))
    lines.write.parquet(f"{out_dir}/lines")
    staged = spark.read.parquet(f"{out_dir}/lines")
    bad = staged.where(F.size("reasons") > 0)
    bad.select("src_file", "src_line", "reasons").write.parquet(f"{out_dir}/quarantine")
    staged.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/quarantine")


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's attributes and prices with the dates they held."""
    return RC.product_history(cleaned(spark, tables_dir))


def functional_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each extract column determines each other one."""
    return RC.functional_dependencies(cleaned(spark, tables_dir))


def reload_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale dates to load again, or for the first time, because lines landed since."""
    requests = read_table(spark, tables_dir, "load_requests").select("request_id", "requested_at")
    return RC.reload_plan(cleaned(spark, tables_dir), resolve_run_dates(spark, tables_dir).select(
        "request_id", "run_date", "valid").join(requests, "request_id"))


def warehouse_extract_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale items that differ between the warehouse and the extract."""
    return RC.warehouse_extract_diff(cleaned(spark, tables_dir), *(
        read_table(spark, tables_dir, t) for t in ("wh_sale", "wh_sale_item")))


def email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses used by several customer ids, case and outer spaces ignored."""
    return XR.email_conflicts(cleaned(spark, tables_dir),
                              read_table(spark, tables_dir, "wh_customer"))


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels stored as different members that differ only in case or outer spaces."""
    return XR.label_variants(cleaned(spark, tables_dir),
                             read_table(spark, tables_dir, "wh_member"))


def campaign_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign names used under more than one channel."""
    return XR.campaign_name_collisions(cleaned(spark, tables_dir),
                                       read_table(spark, tables_dir, "wh_member"))


def sale_date_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose extract sale date differs from the warehouse or between lines."""
    return XR.sale_date_moves(cleaned(spark, tables_dir), read_table(spark, tables_dir, "wh_sale"))


def customer_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose latest extract attributes differ from the warehouse."""
    return XR.customer_change_log(cleaned(spark, tables_dir),
                                  read_table(spark, tables_dir, "wh_customer"),
                                  read_table(spark, tables_dir, "wh_member"))


def repricing_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products repriced in the extract and the change to their past net revenue."""
    return XR.repricing_impact(cleaned(spark, tables_dir),
                               read_table(spark, tables_dir, "wh_product"),
                               read_table(spark, tables_dir, "wh_sale_item"))


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for every lookup label the extract adds to the warehouse, in label order."""
    from salesloom.operators import dimensions as Dm
    lines = cleaned(spark, tables_dir).where(F.col("sale_date").isNotNull())
    members = Dm.members_of(given_state(spark, tables_dir))
    return Dm.new_members(members, Dm.line_labels(lines)).select("dimension", "label", "member_id")


# --------------------------------------------------------------------------- star analytics

def _star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_of(given_state(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale date: sales, items, units, gross and net revenue and discount."""
    return RPT.daily_revenue(_star(spark, tables_dir))


def revenue_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and net revenue per calendar month and category."""
    return RPT.revenue_by_category_month(_star(spark, tables_dir))


def revenue_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands ranked by net revenue, with share of all net revenue."""
    return RPT.revenue_by_brand(_star(spark, tables_dir))


def revenue_by_channel_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, items, net revenue and average net per sale per channel and campaign."""
    return RPT.revenue_by_channel_campaign(_star(spark, tables_dir))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying customers, sales and net revenue per customer country."""
    return RPT.revenue_by_country(_star(spark, tables_dir))


def discount_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounted against full-price items per category."""
    return RPT.discount_effect(_star(spark, tables_dir))


def product_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue, cost of goods and margin per product at current prices."""
    return RPT.product_margin(_star(spark, tables_dir))


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest net revenue in each category."""
    return RPT.top_products_by_category(_star(spark, tables_dir))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: sales, items, units, net spend, first and last sale dates."""
    return RPT.customer_summary(_star(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return RPT.rfm_scores(_star(spark, tables_dir))


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each signup-month cohort active in each later month."""
    return RPT.signup_cohort_retention(read_table(spark, tables_dir, "wh_customer"),
                                       read_table(spark, tables_dir, "wh_sale"))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales counted by the number of items they hold, with their units."""
    return RPT.basket_size_distribution(read_table(spark, tables_dir, "wh_sale"),
                                        read_table(spark, tables_dir, "wh_sale_item"))


def sale_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's loaded total against the sum of its item totals at current prices."""
    return RPT.sale_total_reconciliation(read_table(spark, tables_dir, "wh_sale"),
                                         read_table(spark, tables_dir, "wh_sale_item"),
                                         read_table(spark, tables_dir, "wh_product"))


def view_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse items the star view drops, with the link that drops each."""
    return RPT.view_exclusions(given_state(spark, tables_dir))


def discount_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale item: discounted flag, discount per unit and unit price."""
    from salesloom.operators.star import discount_measures as dm
    st = given_state(spark, tables_dir)
    rows = st["fact_sale_item"].join(st["dim_product"].select("product_id", "original_price"),
                                     "product_id")
    return dm(rows).select("item_id", "discounted", "discount_applied", "unit_price")


def line_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale item: gross amount at list price and net line total."""
    from salesloom.operators.star import line_measures as lm
    st = given_state(spark, tables_dir)
    rows = st["fact_sale_item"].join(st["dim_product"].select("product_id", "original_price"),
                                     "product_id")
    return lm(rows).select("item_id", "gross_amount", "item_total")


# --------------------------------------------------------------------------- mining and models

def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different products bought together in at least five sales."""
    return MN.product_pairs(read_table(spark, tables_dir, "wh_sale_item"))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product set bought together in at least one in a thousand sales."""
    return MN.frequent_itemsets(read_table(spark, tables_dir, "wh_sale_item"))


def approx_distinct_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale date, an estimate of the distinct buying customers."""
    return MN.approx_distinct_customers_daily(read_table(spark, tables_dir, "wh_sale"))


def approx_sale_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quantiles of the sale total."""
    return MN.approx_sale_total_quantiles(read_table(spark, tables_dir, "wh_sale"))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least one percent of all sale item rows."""
    return MN.approx_top_products(read_table(spark, tables_dir, "wh_sale_item"))


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids linked through shared e-mail addresses, as clusters."""
    pairs = XR.email_pairs(cleaned(spark, tables_dir), read_table(spark, tables_dir, "wh_customer"))
    return MN.customer_identity_clusters(pairs)


def revenue_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale dates whose net revenue departs from the trailing four weeks."""
    return MN.revenue_anomaly_days(RPT.daily_revenue(_star(spark, tables_dir)))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying customers clustered by recency, frequency and spend."""
    from salesloom.plans import models
    return models.customer_segments(_star(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units per category for the four weeks after the history."""
    from salesloom.plans import models
    return models.demand_forecast(_star(spark, tables_dir))


def repeat_purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's probability of buying again within thirty days."""
    from salesloom.plans import models
    return models.repeat_purchase_propensity(_star(spark, tables_dir))


def warehouse_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and id span per fact table and sale month of the given warehouse."""
    return RPT.warehouse_growth(read_table(spark, tables_dir, "wh_sale"),
                                read_table(spark, tables_dir, "wh_sale_item"))
