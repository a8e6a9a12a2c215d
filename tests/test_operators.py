import random

from pyspark.sql import functions as F

import sqlcheck
from salesloom.operators.ranking import equal_groups, global_row_number, top_k_per_group


def test_ranking_matches_window_functions(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 20), rnd.choice("abc")) for i in range(203)]
    df = spark.createDataFrame(rows, "id bigint, v int, g string").repartition(7)
    order = [F.desc("v"), F.asc("id")]
    numbered = {r["id"]: r["row_number"] for r in global_row_number(df, order).collect()}
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert numbered == {r[0]: i + 1 for i, r in enumerate(ranked)}
    groups = {r["id"]: r["q"] for r in equal_groups(df, order, 5, "q").collect()}
    from pyspark.sql import Window
    want = {r["id"]: r["q"] for r in df.select(
        "id", F.ntile(5).over(Window.orderBy(*order)).alias("q")).collect()}
    assert groups == want
    top = {(r["g"], r["rank"]): r["id"] for r in
           top_k_per_group(df, ["g"], order, 3, spread=4, spread_key="id").collect()}
    for g in "abc":
        best = sorted((r for r in rows if r[2] == g), key=lambda r: (-r[1], r[0]))[:3]
        assert [top[(g, k + 1)] for k in range(len(best))] == [r[0] for r in best]
