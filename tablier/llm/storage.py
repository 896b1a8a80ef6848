"""Intermediate tables on the shared storage that all executors see."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablier.session import scratch_dir, small_batches


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into a new folder and read it from there.

    Later steps then neither compute it again nor see other values, and a
    lost executor costs no more than its running tasks.
    """
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has written and needs no more.

    The shuffle files of the steps that read it go too: Spark removes them
    once the driver has collected its garbage.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    spark.sparkContext._jvm.System.gc()


def small(table: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``table``, to be sent to every executor if it has at most ``most_rows`` short rows.

    Counting reads ``table`` once more, so it should be a stored one.
    """
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table


def importable(spark: SparkSession) -> None:
    """Let Python workers import this package wherever the program was started.

    On a cluster the package has to be installed on the workers as usual.
    Texts are sent to workers in small batches from then on.
    """
    small_batches(spark)
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = [p for p in spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
