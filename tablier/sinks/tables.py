"""Stored tables on shared storage, written as whole versions.

A table folder holds one sub-folder per written version
(``version=<time>-<id>``). A version becomes visible only when its Spark
job has committed it (``_SUCCESS``), and readers take the latest committed
one, so a failed write never leaves a half table and nothing already written
is overwritten. Merges read the latest version and write the next one; old
versions stay for readers still using them and for audit.

Tables made by ``create`` or ``upsert`` are cut into slices, such as months. A
load then writes a folder ``changes=<time>-<id>`` with new copies of the slices
that it touches, and readers take each slice from the newest folder that has
it. ``compact`` copies all current slices into one folder, so that readers need
not look into older ones.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablier.operators.lifecycle import replace_range
from tablier.operators.merge import merge_by_key, stamp

# Column that a table is cut by; it names folders and is not in the table's files.
SLICE = "table_slice"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _folders(spark: SparkSession, path: str, prefixes: tuple[str, ...], committed: bool = False) -> list[str]:
    """Names of the folders under ``path`` that start with one of ``prefixes``."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [
        st.getPath().getName() for st in fs.listStatus(root)
        if st.isDirectory() and st.getPath().getName().startswith(prefixes)
        and (not committed or fs.exists(Path(st.getPath(), "_SUCCESS")))
    ]


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of all committed whole versions, oldest first."""
    root = table_dir.rstrip("/")
    return [f"{root}/{name}" for name in sorted(_folders(spark, root, ("version=",), committed=True))]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the latest committed whole version of a table, or None."""
    return max(versions(spark, table_dir), default=None)


def slice_folders(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The newest committed folder of each slice of a table cut into slices."""
    root, newest = table_dir.rstrip("/"), {}
    loads = sorted(_folders(spark, root, ("changes=", "complete="), committed=True), key=lambda name: name.split("=")[1])
    whole = max((k for k, name in enumerate(loads) if name.startswith("complete=")), default=0)
    for load in loads[whole:]:
        newest |= {part: f"{root}/{load}/{part}" for part in _folders(spark, f"{root}/{load}", (f"{SLICE}=",))}
    return newest


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as the latest committed write left it."""
    root = table_dir.rstrip("/")
    if exists(spark, f"{root}/schema/_SUCCESS"):
        empty = spark.read.parquet(f"{root}/schema")
        folders = sorted(slice_folders(spark, root).values())
        return spark.read.schema(empty.schema).parquet(*folders) if folders else empty
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(path)


def _new_name(kind: str) -> str:
    return f"{kind}={dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table; returns its folder."""
    path = f"{table_dir.rstrip('/')}/{_new_name('version')}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def rebuild(
    spark: SparkSession,
    table_dir: str,
    build: Callable[[], DataFrame],
    requires: Sequence[str] = (),
) -> str | None:
    """Replace a derived table in full; skipped (None) when a required input is missing.

    The new rows are computed and committed as a new version before readers
    can see them, so a failed rebuild leaves the previous table in place.
    """
    if any(not exists(spark, p) for p in requires):
        return None
    return write_version(build(), table_dir)


def merge_into(spark: SparkSession, table_dir: str, source: DataFrame, keys: Sequence[str], **merge_options) -> str:
    """Upsert ``source`` into the latest version of a stored table, writing the next version."""
    current = read_latest(spark, table_dir)
    return write_version(merge_by_key(current, source, keys, **merge_options), table_dir)


def month(day: str) -> Column:
    """Slices a table by the months of a day column."""
    return F.date_format(day, "yyyy-MM")


def is_sliced(spark: SparkSession, table_dir: str) -> bool:
    """Whether a table cut into slices exists under ``table_dir``."""
    return exists(spark, f"{table_dir.rstrip('/')}/schema/_SUCCESS")


def _write_slices(table: DataFrame, folder: str, slice_by: Column, empty: Sequence[str] = ()) -> None:
    """Write ``table`` in slices; those named in ``empty`` exist even if no row falls in them."""
    fs, root = _fs(table.sparkSession, folder)
    for part in empty:
        fs.mkdirs(table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(root, part))
    sliced = table.withColumn(SLICE, slice_by)
    sliced.hint("rebalance", F.col(SLICE)).write.mode("append").partitionBy(SLICE).parquet(folder)


def _read_slices(spark: SparkSession, table_dir: str, parts: Sequence[str]) -> DataFrame:
    """The stored rows of some slices."""
    empty, newest = spark.read.parquet(f"{table_dir}/schema"), slice_folders(spark, table_dir)
    held = [newest[part] for part in parts if part in newest]
    return spark.read.schema(empty.schema).parquet(*held) if held else empty


def create(spark: SparkSession, table_dir: str, rows: DataFrame, slice_by: Column) -> None:
    """Make a table cut into slices from its first rows, as they are."""
    root = table_dir.rstrip("/")
    _write_slices(rows, f"{root}/{_new_name('changes')}", slice_by)
    # Readers see the table once this is there.
    spark.createDataFrame([], rows.schema).write.parquet(f"{root}/schema")


def update(spark: SparkSession, table_dir: str, rows: DataFrame, slice_by: Column, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge ``rows`` into a table cut into slices, rewriting only the slices they fall in.

    ``merge`` gets the stored rows of these slices and the new rows, and returns
    what is to be stored. ``slice_by`` must follow from the merge's key alone, so
    that a stored row never moves to another slice.
    """
    root = table_dir.rstrip("/")
    # Written down first, the rows are computed once and their folders name the slices to read.
    load = f"{root}/{_new_name('load')}"
    _write_slices(rows, load, slice_by)
    touched = _folders(spark, load, (f"{SLICE}=",))
    if touched:
        loaded = spark.read.schema(rows.schema).parquet(*[f"{load}/{part}" for part in touched])
        _write_slices(merge(_read_slices(spark, root, touched), loaded), f"{root}/{_new_name('changes')}", slice_by)
    fs, made = _fs(spark, load)
    fs.delete(made, True)


def replace_days(spark: SparkSession, table_dir: str, rows: DataFrame, day: str, start: dt.date, end: dt.date) -> None:
    """Replace the days of ``[start, end)`` in a table sliced by the months of ``day``.

    Stored days that ``rows`` lacks become empty; rows outside the range are
    ignored. Months outside it keep their files; an empty range changes nothing.
    """
    if start >= end:
        return
    root, last = table_dir.rstrip("/"), end - dt.timedelta(days=1)
    count = (last.year - start.year) * 12 + last.month - start.month + 1
    numbers = [divmod(start.year * 12 + start.month - 1 + k, 12) for k in range(count)]
    parts = [f"{SLICE}={year:04}-{of_year + 1:02}" for year, of_year in numbers]
    stored = _read_slices(spark, root, parts)
    kept = replace_range(stored, rows, day, start, end)
    _write_slices(kept, f"{root}/{_new_name('changes')}", month(day), parts)


def compact(spark: SparkSession, table_dir: str, slice_by: Column) -> None:
    """Copy all current slices of a table into one folder, from which readers then start."""
    root = table_dir.rstrip("/")
    _write_slices(read_latest(spark, root), f"{root}/{_new_name('complete')}", slice_by)


def upsert(
    spark: SparkSession,
    table_dir: str,
    rows: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    *,
    keep_existing: Sequence[str] = (),
    stamp_column: str = "updated_at",
    run_ts=None,
) -> None:
    """Load ``rows`` into a stored table by ``keys``, rewriting only the slices they fall in.

    ``slice_by`` must follow from the key alone. The first load creates the
    table. Stored rows that ``rows`` lack stay, inserted and matched ones are
    stamped, and ``keep_existing`` columns are written on insert only.
    """
    if not is_sliced(spark, table_dir):
        create(spark, table_dir, stamp(rows, [stamp_column], run_ts), slice_by)
        return

    def merge(stored: DataFrame, loaded: DataFrame) -> DataFrame:
        return merge_by_key(stored, loaded, keys, keep_existing=keep_existing, stamp_column=stamp_column, run_ts=run_ts)

    update(spark, table_dir, rows, slice_by, merge)
