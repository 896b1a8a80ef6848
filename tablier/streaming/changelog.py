"""A table kept as an append-only log of keyed row versions.

Each micro-batch appends the rows it updated, tagged with its batch id; the
current table is the latest version of every key. Appending is safe to
repeat: a batch replayed after a failure appends the same rows under the
same id, which resolve to the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablier.operators.dedupe import last_per_key
from tablier.sinks.tables import exists, versions, write_version


def append_batch(table_dir: str):
    """A ``foreachBatch`` function appending each batch's rows to ``table_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("__batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(table_dir)

    return write


def current(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """The latest version of every key in the log."""
    log = spark.read.parquet(table_dir)
    return last_per_key(log, list(keys), ["__batch"]).drop("__batch")


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str], out_dir: str) -> str:
    """Fold the log into one stored version under ``out_dir`` (the current rows).

    The log itself is left as it is; readers can switch to the compacted
    version, and a later compaction starts from the whole log again.
    """
    return write_version(current(spark, table_dir, keys), out_dir)


def add_changes(changes: DataFrame, log_dir: str) -> str:
    """Write changes to the log as a new batch; returns its folder."""
    return write_version(changes, log_dir)


def waiting(spark: SparkSession, log_dir: str) -> list[str]:
    """Folders of the batches that no table holds yet, oldest first."""
    folded = f"{log_dir.rstrip('/')}/folded"
    done = {r["batch"] for r in spark.read.parquet(folded).collect()} if exists(spark, folded) else set()
    return [path for path in versions(spark, log_dir) if path.rsplit("/", 1)[1] not in done]


def fold(spark: SparkSession, log_dir: str, into: Callable[[DataFrame], None]) -> int:
    """Give all waiting changes to ``into``, which stores them, and drop them from the log.

    They are dropped only after ``into`` has ended, so a run that fails leaves
    them for the next one, as do changes that arrive meanwhile. Returns the
    number of batches folded.
    """
    batches = waiting(spark, log_dir)
    if batches:
        into(spark.read.parquet(*batches))
        names = spark.createDataFrame([(path.rsplit("/", 1)[1],) for path in batches], "batch string")
        names.write.mode("append").parquet(f"{log_dir.rstrip('/')}/folded")
    return len(batches)
