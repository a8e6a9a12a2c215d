from pyspark.sql import functions as F

from salesloom.operators.components import connected_components
from salesloom.operators.ranking import global_row_number


def test_every_row_gets_its_own_number(spark):
    rows = spark.range(300_000, numPartitions=6).selectExpr("hash(id) AS h", "id", "CAST(id AS string) AS a", "id % 7 AS b")
    got = global_row_number(rows, [F.col("h"), F.col("id")]).agg(
        F.count("*"), F.countDistinct("row_number"), F.min("row_number"), F.max("row_number")).first()
    assert tuple(got) == (300_000, 300_000, 1, 300_000)


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(150).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(900, 901)], "a long, b long"))
    assert {(r["component"], r["count"]) for r in connected_components(edges).groupBy("component").count().collect()} == {(0, 151), (900, 2)}
