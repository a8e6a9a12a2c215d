"""Delivering the published warehouse to a relational database as keyed upserts.

Each table is first written in parallel to a staging table through Spark's JDBC
writer (batched inserts). One connection then merges every staging table into its
target, parents before children, inside a single transaction, so the database
sees all 11 tables change together or none of them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from salesloom.model import RULES, SCHEMAS, TABLE_ORDER

# Parents before children, so foreign keys hold after every statement.
EXPORT_ORDER = TABLE_ORDER


def merge_statement(table: str, staging: str, schema: str) -> str:
    """A standard SQL MERGE that inserts new keys and overwrites the other columns."""
    cols = SCHEMAS[table].fieldNames()
    key = RULES[table].key
    others = [c for c in cols if c != key]
    target = f"{schema}.{table}" if schema else table
    source = f"{schema}.{staging}" if schema else staging
    sets = ", ".join(f"{c} = s.{c}" for c in others)
    return (f"MERGE INTO {target} t USING {source} s ON t.{key} = s.{key} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) "
            f"VALUES ({', '.join('s.' + c for c in cols)})")


def export_warehouse(spark: SparkSession, tables: dict, url: str, properties: dict,
                     schema: str = "", batch_size: int = 1000) -> list[str]:
    """Stage every table over JDBC, then merge all of them in one transaction.

    Returns the executed MERGE statements. On any failure the transaction is rolled
    back and the error raised; staging tables are replaced on the next run.
    """
    staged = {}
    for t in EXPORT_ORDER:
        staging = f"stg_{t}"
        name = f"{schema}.{staging}" if schema else staging
        (tables[t].write.mode("overwrite").option("batchsize", batch_size)
         .jdbc(url, name, properties=properties))
        staged[t] = staging
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    statements = [merge_statement(t, staged[t], schema) for t in EXPORT_ORDER]
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.executeUpdate(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return statements
