"""Delivering a finished table to a relational database, merged by key.

Executors write the rows in parallel into a staging table, ``batchsize``
rows per round trip (500 by default, as the loads have always used). One
set-based statement then merges the staging table into the target inside a
single database transaction, so a load is applied whole or not at all, and
the target is never locked row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 500


def merge_statement(target: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """PostgreSQL ``INSERT ... ON CONFLICT`` merging ``staging`` into ``target`` by ``keys``."""
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c not in keys)
    action = f"DO UPDATE SET {updates}" if updates else "DO NOTHING"
    return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} ON CONFLICT ({', '.join(keys)}) {action}"


def publish(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    target: str,
    keys: Sequence[str],
    *,
    staging_prefix: str | None = None,
    properties: dict | None = None,
    batch_rows: int = BATCH_ROWS,
    writers: int = 8,
) -> None:
    """Write ``df`` to a new staging table over JDBC, then merge it into ``target`` in one transaction.

    The staging table is created by this load (``<prefix>_<id>``) and dropped
    by it after the merge. ``writers`` bounds the number of parallel
    connections the executors open. The merge runs through a single
    connection from the driver; only the SQL text crosses it, never the rows.
    """
    import uuid

    props = dict(properties or {})
    staging = f"{staging_prefix or target + '__stage'}_{uuid.uuid4().hex[:12]}"
    (
        df.repartition(writers)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", staging)
        .option("batchsize", batch_rows)
        .options(**props)
        .mode("errorifexists")
        .save()
    )
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, df.columns, keys))
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
