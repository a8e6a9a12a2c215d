import datetime as dt
from decimal import Decimal

from salesloom.model import EXTRACT_SCHEMA
from salesloom.streaming import landing


def _land(spark, folder, lines):
    rows = [{f.name: None for f in EXTRACT_SCHEMA} | {
        "src_file": "a.csv", "src_line": n, "landed_at": dt.datetime(2025, 6, day, 5), "sale_date": "2025-06-01",
        "quantity": "2", "original_price": "1.50"} for n, day in lines]
    spark.createDataFrame(rows, EXTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_copies_and_late_lines_over_micro_batches(spark, tmp_path):
    """Lines made up for the test: line 2 comes again in the second file, which also brings a late line."""
    folder = str(tmp_path / "landing")
    _land(spark, folder, [(2, 2), (3, 2), (3, 2)])
    _land(spark, folder, [(2, 2), (4, 9), (5, 1)])
    lines = landing.stream_dedup_lines(spark, folder, str(tmp_path / "lines")).collect()
    assert sorted(r["src_line"] for r in lines) == [2, 3, 4, 5]
    [day] = landing.stream_daily_revenue(spark, folder, str(tmp_path / "revenue")).collect()
    assert (day["lines"], day["units"], day["net"]) == (4, 8, Decimal(12))
    late = landing.stream_late_rows(spark, folder, str(tmp_path / "late")).collect()
    assert [(r["src_line"], r["lag_days"]) for r in late] == [(4, 8)]
    # Remembered lines lie in folders by landing day, of which a micro-batch reads its own, not in state that it loads whole.
    assert not (tmp_path / "lines" / "checkpoint" / "state").exists()
    assert (tmp_path / "lines" / "seen" / "batch=1" / "landed_on=2025-06-09").exists()
