"""Courier delivery records and the measures built on them.

A delivery is keyed by restaurant, cooking-finish time and delivery number.
Records come from valid sales lines that reached the kitchen-finish stage and
have a courier other than the pickup label.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablier.functions.cleaning import minutes_between
from tablier.functions.predicates import period_condition, valid_sales_condition
from tablier.operators.dedupe import last_per_key
from tablier.operators.merge import merge_by_key
from tablier.schemas import (
    DELIVERY_COLUMNS, DELIVERY_FIELDS, DELIVERY_FIRST_ONLY, DELIVERY_KEY, PICKUP_COURIER,
)
from tablier.sinks.tables import exists
from tablier.sources.chunks import chunk_number, chunk_plan

YEAR_START = dt.date(2025, 1, 1)
YEAR_LAST = dt.date(2025, 12, 31)


def delivery_records(lines: DataFrame, start=YEAR_START, end=YEAR_LAST, departments=None) -> DataFrame:
    """Delivery records of a closed period: the 17 report columns of qualifying lines.

    An empty courier is kept; NULL and the pickup label are not.
    """
    cond = (
        valid_sales_condition()
        & period_condition("open_date", start, end, True, True)
        & F.col("delivery_cooking_finish_time").isNotNull()
        & F.col("delivery_courier").isNotNull()
        & (F.col("delivery_courier") != PICKUP_COURIER)
    )
    df = lines.where(cond)
    if departments:
        df = df.where(F.col("department").isin(list(departments)))
    return df.select(*DELIVERY_FIELDS)


def resolve_deliveries(records: DataFrame, *, first_only=DELIVERY_FIRST_ONLY) -> DataFrame:
    """One row per delivery key from its records, ordered by the 17 columns.

    Opening time, opening day and region come from the first record; every
    other column from the last, as when records are upserted one by one into
    a table that never updates those three columns.
    """
    return last_per_key(records, DELIVERY_KEY, list(DELIVERY_FIELDS), first_columns=first_only).select(*DELIVERY_COLUMNS)


def delivery_timeline(lines: DataFrame, start=YEAR_START, end=YEAR_LAST, departments=None, store: DataFrame | None = None, run_ts=None) -> DataFrame:
    """Distinct delivery records resolved per key, merged into ``store`` if given.

    The stored opening time, opening day and region of a key are never updated.
    """
    resolved = resolve_deliveries(delivery_records(lines, start, end, departments))
    if store is None:
        return resolved
    return merge_by_key(store, resolved, DELIVERY_KEY, keep_existing=DELIVERY_FIRST_ONLY, stamp_column="updated_at", run_ts=run_ts)


def _hour(time: Column) -> Column:
    """Start of the clock hour of a time without a zone."""
    return time - F.make_dt_interval(mins=F.minute(time), secs=F.date_part(F.lit("SECOND"), time))


def peak_couriers_hourly(deliveries: DataFrame, most_hours: int = 24) -> DataFrame:
    """Deliveries and couriers on the road per restaurant and clock hour, and the most couriers at one moment.

    Trips are cut at full hours, so every step works on one restaurant's hour.
    There, a courier's trip counts from where their earlier ones have ended; a
    running sum over starts and ends then gives the couriers at each moment. Trips
    without both times, or longer than ``most_hours``, are left out.
    """
    sent, came = F.col("delivery_send_time"), F.col("delivery_actual_time")
    trips = deliveries.where((came > sent) & (came - sent <= F.make_dt_interval(hours=F.lit(most_hours))))
    hour, tick = F.make_dt_interval(hours=F.lit(1)), F.expr("INTERVAL '0.000001' SECOND")
    cut = trips.select("department", F.col("delivery_courier").alias("courier"), sent.alias("start"), came.alias("end"), F.explode(F.sequence(_hour(sent), _hour(came - tick), hour)).alias("hour_start"))
    cut = cut.withColumn("start", F.greatest("start", "hour_start")).withColumn("end", F.least(F.col("end"), F.col("hour_start") + hour))
    own = Window.partitionBy("department", "hour_start", "courier").orderBy("start", "end")
    busy = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    cut = cut.select("*", F.row_number().over(own).alias("trip"), F.greatest("start", busy).alias("free"))
    sets_out = (F.col("free") < F.col("end")).cast("int")
    moves = F.array(F.struct(F.col("free").alias("at"), sets_out.alias("change")), F.struct(F.col("end").alias("at"), (-sets_out).alias("change")))
    events = cut.select("department", "hour_start", "trip", F.posexplode(moves).alias("last", "move")).select("*", "move.at", "move.change")
    # Of moves at one moment, those that end a trip come first.
    moment = Window.partitionBy("department", "hour_start").orderBy("at", "change").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("on_road", F.sum("change").over(moment)).groupBy("department", "hour_start").agg(
        F.count(F.when(F.col("last") == 0, 1)).alias("deliveries"),
        F.count(F.when((F.col("last") == 0) & (F.col("trip") == 1), 1)).alias("couriers"),
        F.max("on_road").alias("peak_couriers"),
    )


def delivery_backfill(lines: DataFrame, start=YEAR_START, end=YEAR_LAST, chunk_days: int = 7, departments=None) -> DataFrame:
    """The table a chunked backfill of ``[start, end]`` leaves, computed in one pass.

    Chunks apply in date order and each overwrites every non-key column, so a
    key ends with the record that sorts last by (chunk, 17 columns). This is
    the same table the chunk-by-chunk committer builds.
    """
    if start > end:
        return resolve_deliveries(delivery_records(lines, start, end, departments).limit(0), first_only=())
    records = delivery_records(lines, start, end, departments)
    records = records.withColumn("__chunk", chunk_number("open_date", start, chunk_days))
    order = ["__chunk", *DELIVERY_FIELDS]
    return last_per_key(records, DELIVERY_KEY, order).select(*DELIVERY_COLUMNS)


def run_chunked_backfill(
    spark: SparkSession,
    lines: DataFrame,
    table_dir: str,
    start=YEAR_START,
    end=YEAR_LAST,
    chunk_days: int = 7,
    departments=None,
    max_chunks: int | None = None,
    parallel_commits: int = 4,
    staged_chunks: int = 13,
) -> list[int]:
    """Load ``[start, end]`` chunk by chunk into ``table_dir``; each chunk commits alone.

    Chunks are resolved ``staged_chunks`` at a time, in one pass over their
    days, into a staging folder of this run, partitioned by chunk. Each chunk is then committed by
    its own Spark job writing a new folder ``chunk_no=<k>/run=<id>``; the
    output committer publishes the files and the ``_SUCCESS`` marker only
    when that job succeeds, so a stop never leaves half a chunk in the table,
    and a period that can't be read keeps the chunks committed before it.
    A rerun skips committed chunks and writes the others afresh; nothing
    already written is deleted or overwritten. ``max_chunks`` bounds how many
    chunks this run commits; ``parallel_commits`` how many chunk jobs run at
    once. Returns the chunks committed by this run; a reversed range has none.
    """
    base = table_dir.rstrip("/")
    records = delivery_records(lines, start, end, departments)
    empty = spark.createDataFrame([], records.select(*DELIVERY_COLUMNS).schema)
    if not exists(spark, f"{base}/schema/_SUCCESS"):
        empty.write.mode("overwrite").parquet(f"{base}/schema")
    done = set(committed_chunks(spark, base))
    todo = [c for c in chunk_plan(start, end, chunk_days) if c[0] not in done]
    if max_chunks is not None:
        todo = todo[:max_chunks]
    run = uuid.uuid4().hex[:12]

    def commit(staging: str, k: int) -> int:
        folder = f"{staging}/chunk_no={k}"
        # A chunk without records stages no folder.
        chunk = spark.read.parquet(folder) if exists(spark, folder) else empty
        chunk.select(*DELIVERY_COLUMNS).write.mode("errorifexists").parquet(f"{base}/chunk_no={k}/run={run}")
        return k

    committed = []
    # Chunks are independent folders and the table resolves them by chunk
    # number, so a few commit side by side; each is still its own job.
    with ThreadPoolExecutor(max_workers=max(1, parallel_commits)) as pool:
        for at in range(0, len(todo), staged_chunks):
            group = todo[at:at + staged_chunks]
            numbers, staging = [k for k, _, _ in group], f"{base}/_staging/run={run}/from={group[0][0]}"
            rows = delivery_records(lines, group[0][1], group[-1][2], departments)
            rows = rows.withColumn("chunk_no", chunk_number("open_date", start, chunk_days)).where(F.col("chunk_no").isin(numbers))
            last_per_key(rows, ["chunk_no", *DELIVERY_KEY], list(DELIVERY_FIELDS)).write.partitionBy("chunk_no").parquet(staging)
            committed += pool.map(partial(commit, staging), numbers)
    return committed


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed_runs(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """For each committed chunk, the folder of one run whose write finished."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return {}
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    out = {}
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("chunk_no=")):
            continue
        k = int(name.split("=", 1)[1])
        for run in sorted(fs.listStatus(st.getPath()), key=lambda r: r.getPath().getName()):
            if run.isDirectory() and fs.exists(Path(run.getPath(), "_SUCCESS")):
                out[k] = f"{table_dir.rstrip('/')}/{name}/{run.getPath().getName()}"
                break
    return out


def committed_chunks(spark: SparkSession, table_dir: str) -> list[int]:
    """Chunks with a finished write (a ``run=<id>`` folder holding ``_SUCCESS``)."""
    return sorted(_committed_runs(spark, table_dir))


def read_backfill(spark: SparkSession, table_dir: str) -> DataFrame:
    """The backfilled table: committed chunks resolved per key, later chunks winning; empty without any."""
    runs = _committed_runs(spark, table_dir)
    if not runs:
        return spark.read.parquet(f"{table_dir.rstrip('/')}/schema")
    parts = spark.read.option("basePath", table_dir).parquet(*[runs[k] for k in sorted(runs)]).drop("run")
    return last_per_key(parts, DELIVERY_KEY, ["chunk_no", *DELIVERY_FIELDS]).select(*DELIVERY_COLUMNS)


def delivery_lateness_daily(deliveries: DataFrame) -> DataFrame:
    """Per restaurant and day: deliveries, timed ones, late ones, mean lateness."""
    late_min = minutes_between("delivery_actual_time", "delivery_expected_time")
    timed = F.col("delivery_actual_time").isNotNull() & F.col("delivery_expected_time").isNotNull()
    late = timed & (F.col("delivery_actual_time") > F.col("delivery_expected_time"))
    return deliveries.groupBy("department", "open_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(timed, 1)).alias("timed"),
        F.count(F.when(late, 1)).alias("late"),
        F.avg(F.when(late, late_min)).cast("double").alias("late_minutes_avg"),
    )


def courier_daily_load(deliveries: DataFrame) -> DataFrame:
    """Per restaurant, day and courier: deliveries and minutes on the road."""
    road = minutes_between("delivery_actual_time", "delivery_send_time")
    return deliveries.groupBy("department", "open_date", "delivery_courier").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(road).cast("double").alias("road_minutes"),
    )


def delivery_stage_durations(deliveries: DataFrame) -> DataFrame:
    """Minutes in each stage of every delivery; negative values are kept."""
    return deliveries.select(
        *DELIVERY_KEY,
        minutes_between("delivery_print_time", "open_time").alias("to_print"),
        minutes_between("delivery_send_time", "delivery_cooking_finish_time").alias("to_send"),
        minutes_between("delivery_actual_time", "delivery_send_time").alias("on_road"),
        minutes_between("delivery_close_time", "delivery_actual_time").alias("handover"),
        minutes_between("delivery_actual_time", "delivery_expected_time").alias("vs_promise"),
    )


def delivery_time_quantiles(deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order-to-arrival minutes per month.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a busy restaurant never needs all its values in one
    place. The rank error is at most 1/``accuracy``.
    """
    d = deliveries.where(F.col("delivery_actual_time").isNotNull()).select(
        "department",
        F.trunc("open_date", "month").alias("month"),
        minutes_between("delivery_actual_time", "open_time").alias("minutes"),
    )
    q = d.groupBy("department", "month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("__q"),
    )
    return q.select(
        "department", "month", "deliveries",
        F.col("__q")[0].cast("double").alias("p50"), F.col("__q")[1].cast("double").alias("p90"),
    )
