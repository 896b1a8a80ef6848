"""Sales reports over point-of-sale lines.

Daily margin with courier and pickup channels, discount types, hourly load,
CRM order rows, order totals and data-quality counts. Inputs are DataFrames
with the POS line schema; periods and value lists are arguments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.functions.cleaning import discount_label, hour_label, phone_digits
from tablier.functions.predicates import include, period_condition, valid_sales_condition
from tablier.operators.dedupe import last_per_key
from tablier.operators.merge import merge_by_key
from tablier.operators.reports import channel_split, line_report
from tablier.schemas import (
    CRM_COLUMNS, CRM_DIMENSIONS, CRM_KEY, DELIVERY_ORDER_TYPES, MARGIN_COLUMNS, MARGIN_COURIER,
    MARGIN_KEY, MARGIN_PICKUP, MONEY,
)

YEAR_START = dt.date(2025, 1, 1)
YEAR_END = dt.date(2026, 1, 1)

# Sales lines that one task groups by order; their many text fields are held in memory.
LINES_PER_TASK = 200_000


def counted_lines(
    lines: DataFrame,
    start=None,
    end=None,
    *,
    include_high: bool = False,
    order_types: Sequence[str] | None = None,
    departments: Sequence[str] | None = None,
    department: str | None = "nonempty",
    need_date: bool = True,
) -> DataFrame:
    """Valid lines of a period, optionally of listed order types and departments.

    ``department`` is ``"nonempty"`` (drop NULL and empty), ``"notnull"`` or
    ``None`` (keep all).
    """
    cond = valid_sales_condition()
    if start is not None:
        cond = cond & period_condition("open_date", start, end, True, include_high)
    elif need_date:
        cond = cond & F.col("open_date").isNotNull()
    if department == "nonempty":
        cond = cond & F.col("department").isNotNull() & (F.col("department") != "")
    elif department == "notnull":
        cond = cond & F.col("department").isNotNull()
    df = lines.where(cond)
    if order_types:
        df = df.where(F.col("order_type").isin(list(order_types)))
    return include(df, "department", departments)


def margin_report(lines: DataFrame, start=YEAR_START, end=YEAR_END, departments=None, *, line_key: str | None = "line_id") -> DataFrame:
    """Daily revenue, discount and cost per restaurant: total, courier, pickup.

    All order types count in the total; a channel with no line is NULL.
    Copies of a line (same ``line_key``) count once; ``line_key=None`` keeps
    every row.
    """
    counted = counted_lines(lines, start, end, departments=departments).withColumnRenamed("open_date", "oper_day")
    return channel_split(counted, MARGIN_KEY, line_key=line_key).select(*MARGIN_COLUMNS)


def merge_margin(store: DataFrame, report: DataFrame, run_ts=None, *, base_default=None) -> DataFrame:
    """Merge a margin report into the stored margin table.

    Totals overwrite. Each channel's three columns overwrite only where the
    report has lines of that channel (its sums are not NULL); otherwise the
    stored values stay, NULL for a new key. Touched rows get ``run_ts``.
    """
    flagged = report.withColumn("__courier", F.col("revenue_courier").isNotNull()).withColumn(
        "__pickup", F.col("revenue_pickup").isNotNull()
    )
    guarded = {c: "__courier" for c in MARGIN_COURIER} | {c: "__pickup" for c in MARGIN_PICKUP}
    return merge_by_key(store, flagged, MARGIN_KEY, guarded=guarded, stamp_column="updated_at", run_ts=run_ts)


def margin_daily(lines: DataFrame, store: DataFrame, start=YEAR_START, end=YEAR_END, departments=None, run_ts=None) -> DataFrame:
    """The daily margin report merged into the stored margin table (whole table)."""
    return merge_margin(store, margin_report(lines, start, end, departments), run_ts)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Versions of margin rows folded into one row per key: each column's value from its last version that has one."""
    value = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("version"))).alias(c)
    return changes.groupBy(*MARGIN_KEY).agg(*[value(c) for c in MARGIN_COLUMNS if c not in MARGIN_KEY])


def merge_changes(store: DataFrame, changes: DataFrame, run_ts=None) -> DataFrame:
    """Merge ``latest_changes`` into the stored margin table; a column without a value stays as stored."""
    columns = [c for c in MARGIN_COLUMNS if c not in MARGIN_KEY]
    flagged = changes.select("*", *[F.col(c).isNotNull().alias(f"has_{c}") for c in columns])
    return merge_by_key(store, flagged, MARGIN_KEY, guarded={c: f"has_{c}" for c in columns}, stamp_column="updated_at", run_ts=run_ts)


def due_days(lines: DataFrame, store: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Restaurant days with a counted line that landed after their stored row was written, or without such a row."""
    counted = counted_lines(lines, start, end).withColumnRenamed("open_date", "oper_day")
    landed = counted.groupBy(*MARGIN_KEY).agg(F.max("exported_at").alias("landed_at"))
    known = store.groupBy(*MARGIN_KEY).agg(F.max("updated_at").alias("updated_at"))
    due = landed.join(known, list(MARGIN_KEY), "left").where("updated_at IS NULL OR updated_at < landed_at")
    return due.select(*MARGIN_KEY)


def discount_types_daily(
    lines: DataFrame,
    start=YEAR_START,
    end=YEAR_END,
    order_types: Sequence[str] = DELIVERY_ORDER_TYPES,
    departments=None,
) -> DataFrame:
    """Orders, revenue and discount per restaurant, day and cleaned discount type.

    The label is cleaned before grouping, so NULL and blank labels form one
    no-discount group instead of colliding after aggregation.
    """
    counted = counted_lines(lines, start, end, order_types=order_types, departments=departments)
    prepared = counted.select(
        "department", F.col("open_date").alias("oper_day"),
        discount_label("order_discount_type").alias("discount_type"),
        "order_id", "line_id", "dish_sum_int", "discount_sum",
    )
    return line_report(
        prepared, ["department", "oper_day", "discount_type"],
        {"revenue": "dish_sum_int", "discount_sum": "discount_sum"},
        order_key="order_id", orders_as="orders_count",
    )


def load_hourly(
    lines: DataFrame,
    start=YEAR_START,
    end=YEAR_END,
    order_types: Sequence[str] = DELIVERY_ORDER_TYPES,
    departments=None,
) -> DataFrame:
    """Orders, revenue and discount per restaurant, day and opening hour.

    The hour is the leading digits of the label, so ``09`` and ``9`` share a
    row. Hours without lines give no row.
    """
    counted = counted_lines(lines, start, end, order_types=order_types, departments=departments, department="notnull")
    prepared = counted.select(
        "department", F.col("open_date").alias("oper_day"), hour_label("hour_open").alias("hour"),
        "order_id", "line_id", "dish_sum_int", "discount_sum",
    )
    return line_report(
        prepared, ["department", "oper_day", "hour"],
        {"revenue": "dish_sum_int", "discount": "discount_sum"},
        order_key="order_id", orders_as="orders_count",
    )


def crm_report_rows(lines: DataFrame, start=YEAR_START, end=dt.date(2025, 12, 31), departments=None) -> DataFrame:
    """CRM report rows: valid lines of a closed period grouped by 14 order fields.

    Sums stay NULL when every line's measure is NULL. The rows are
    hash-partitioned on the four-column store key, which is a subset of the
    fourteen fields, so the grouping here and the last-wins step after it
    share one shuffle. More lines than the cores can take at once are dealt to
    more tasks, not to larger ones.
    """
    counted = counted_lines(lines, start, end, include_high=True, departments=departments, department=None)
    dims = list(CRM_DIMENSIONS)
    tasks = lines.count() // LINES_PER_TASK + 1
    number = [tasks] if tasks > lines.sparkSession.sparkContext.defaultParallelism else []
    p = counted.select(*dims, "line_id", "dish_sum_int", "discount_sum", "product_cost").repartition(*number, *CRM_KEY)
    p = p.groupBy(*dims, "line_id").agg(
        *[F.any_value(m).alias(m) for m in ("dish_sum_int", "discount_sum", "product_cost")]
    )
    return p.groupBy(*dims).agg(
        *[F.sum(m).cast(MONEY).alias(m) for m in ("dish_sum_int", "discount_sum", "product_cost")]
    )


def crm_orders(lines: DataFrame, start=YEAR_START, end=dt.date(2025, 12, 31), departments=None) -> DataFrame:
    """Order-level CRM rows stored under the four-column key, last row winning.

    Report rows sharing a key are not added up: the one whose fourteen fields
    sort last (ascending, NULL lowest) is kept.
    """
    rows = crm_report_rows(lines, start, end, departments)
    return last_per_key(rows.select(*CRM_COLUMNS), CRM_KEY, list(CRM_DIMENSIONS))


def crm_key_collisions(lines: DataFrame, start=YEAR_START, end=dt.date(2025, 12, 31)) -> DataFrame:
    """CRM keys that several report rows share, with the revenue behind them."""
    rows = crm_report_rows(lines, start, end)
    out = rows.groupBy(*CRM_KEY).agg(
        F.count(F.lit(1)).alias("report_rows"), F.sum("dish_sum_int").cast(MONEY).alias("dish_sum_total")
    )
    return out.where(F.col("report_rows") > 1)


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: its lines, its valid lines and their totals."""
    valid = valid_sales_condition()
    p = lines.select(
        "order_id", "line_id", "department", "open_date", "order_type",
        valid.alias("__valid"), *[F.col(m) for m in ("dish_sum_int", "discount_sum", "product_cost")],
    ).repartition("order_id")
    # Copies are identical, so the text columns can join the grouping key,
    # which keeps this full-size level a hash aggregation.
    per_line = p.groupBy("order_id", "line_id", "department", "open_date", "order_type", "__valid").agg(
        *[F.any_value(c).alias(c) for c in ("dish_sum_int", "discount_sum", "product_cost")]
    )

    def valid_sum(c):
        return F.sum(F.when(F.col("__valid"), F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0))).cast(MONEY)

    return per_line.groupBy("order_id").agg(
        F.min("department").alias("department"),
        F.min("open_date").alias("open_date"),
        F.min("order_type").alias("order_type"),
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("__valid"), 1)).alias("valid_lines"),
        valid_sum("dish_sum_int").alias("revenue"),
        valid_sum("discount_sum").alias("discount"),
        valid_sum("product_cost").alias("product_cost"),
    )


def sales_quality_counts(lines: DataFrame) -> DataFrame:
    """Daily data-quality counts of landed lines (NULL day is one row)."""
    p = lines.select(
        "open_date", "line_id",
        (F.col("storned") == "TRUE").alias("reversed"),
        ((F.col("deleted_with_writeoff") != "NOT_DELETED") | (F.col("order_deleted") != "NOT_DELETED")).alias("deleted"),
        (F.col("department").isNull() | (F.col("department") == "")).alias("no_department"),
        (F.col("dish_sum_int").isNull() | F.col("discount_sum").isNull() | F.col("product_cost").isNull()).alias("null_measure"),
        (F.to_date("exported_at") > F.date_add("open_date", 1)).alias("late"),
    )
    flags = ["reversed", "deleted", "no_department", "null_measure", "late"]
    per_line = p.groupBy("open_date", "line_id").agg(
        F.count(F.lit(1)).alias("__rows"), *[F.max(F.coalesce(F.col(f), F.lit(False))).alias(f) for f in flags]
    )
    out = per_line.groupBy("open_date").agg(
        F.sum("__rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("line_count"),
        *[F.count(F.when(F.col(f), 1)).alias(f) for f in flags],
    )
    return out.select(
        "open_date", "row_count", "line_count", (F.col("row_count") - F.col("line_count")).alias("repeated_rows"), *flags
    )


def missing_sales_days(lines: DataFrame, start=YEAR_START, end=dt.date(2025, 12, 31)) -> DataFrame:
    """Days of a closed period on which a selling restaurant has no valid line."""
    counted = counted_lines(lines, start, end, include_high=True)
    days = counted.select("department", F.col("open_date").alias("missing_day")).distinct()
    calendar = days.select("department").distinct().select(
        "department",
        F.explode(F.sequence(F.lit(_d(start)), F.lit(_d(end)))).alias("missing_day"),
    )
    return calendar.join(days, ["department", "missing_day"], "left_anti")


def weekday_hour_profile(lines: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Average orders per ISO weekday and opening hour for each restaurant.

    The divisor is the number of dates in the period with that weekday,
    computed arithmetically, so no calendar table is joined.
    """
    counted = counted_lines(lines, start, end)
    cells = counted.select(
        "department",
        F.dayofweek("open_date").alias("__dow"),
        F.hour("open_time").alias("hour"),
        "order_id",
    ).distinct()
    counts = cells.groupBy("department", "__dow", "hour").agg(F.count(F.lit(1)).alias("__orders"))
    s, e = _d(start), _d(end)
    ndays = (e - s).days
    iso = ((F.col("__dow") + 5) % 7) + 1  # Sunday=1 in Spark -> ISO Monday=1..Sunday=7
    first_iso = s.isoweekday()
    offset = (iso - F.lit(first_iso) + 7) % 7
    occurrences = F.lit(ndays // 7) + F.when(offset < F.lit(ndays % 7), 1).otherwise(0)
    return counts.select(
        "department", iso.cast("int").alias("weekday"), F.col("hour").cast("int").alias("hour"),
        (F.col("__orders") / occurrences).cast("double").alias("avg_orders"),
    )


def _d(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def discount_labels(lines: DataFrame) -> DataFrame:
    """Distinct raw discount labels (NULL as one) with their cleaned form."""
    raw = lines.select(F.col("order_discount_type").alias("raw_label")).distinct()
    return raw.select("raw_label", discount_label("raw_label").alias("label"))


def load_into(store: DataFrame, report: DataFrame, keys: Sequence[str], run_ts=None, stamp_column: str = "updated_at") -> DataFrame:
    """Upsert a report into its stored table by ``keys``, stamping written rows.

    Used for the discount-type, hourly, CRM and payroll tables: matched keys
    take every report column, even NULL; other stored rows stay as they are.
    """
    return merge_by_key(store, report, keys, stamp_column=stamp_column if stamp_column in store.columns else None, run_ts=run_ts)


def margin_store_drift(lines: DataFrame, store: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Stored margin rows of a period that a reload of the sales lines would change.

    ``status`` is ``missing`` (the report has a day the table lacks),
    ``stale`` (a total differs, or a channel with lines differs from the
    stored one) or ``orphan`` (a stored day without valid lines). A channel
    without lines is not a difference: the load leaves it as stored.
    """
    report = margin_report(lines, start, end).alias("f")
    stored = store.where(period_condition("oper_day", start, end)).alias("s")
    j = report.join(stored, (F.col("f.department") == F.col("s.department")) & (F.col("f.oper_day") == F.col("s.oper_day")), "full_outer")
    has_f, has_s = F.col("f.department").isNotNull(), F.col("s.department").isNotNull()

    def differs(c):
        return ~F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}"))

    stale = differs("revenue") | differs("discount") | differs("product_cost")
    for ch in ("courier", "pickup"):
        present = F.col(f"f.revenue_{ch}").isNotNull()
        stale = stale | (present & (differs(f"revenue_{ch}") | differs(f"discount_{ch}") | differs(f"product_cost_{ch}")))
    status = F.when(~has_s, "missing").when(~has_f, "orphan").when(stale, "stale")
    out = j.select(
        F.coalesce("f.department", "s.department").alias("department"), F.coalesce("f.oper_day", "s.oper_day").alias("oper_day"),
        F.col("s.revenue").alias("stored_revenue"), F.col("f.revenue").alias("fresh_revenue"),
        F.col("s.revenue_courier").alias("stored_revenue_courier"), F.col("f.revenue_courier").alias("fresh_revenue_courier"),
        F.col("s.revenue_pickup").alias("stored_revenue_pickup"), F.col("f.revenue_pickup").alias("fresh_revenue_pickup"),
        status.alias("status"),
    )
    return out.where(F.col("status").isNotNull())


def _restored(lines: DataFrame) -> DataFrame:
    """Lines with a missing restaurant or day taken from their order, where it has one."""
    named = lines.withColumn("department", F.nullif("department", F.lit("")))
    holes = F.col("department").isNull() | F.col("open_date").isNull()
    # Few orders have a line to mend, so only their values are joined.
    orders = named.groupBy("order_id").agg(
        F.min("department").alias("order_department"), F.min("open_date").alias("order_date"), F.bool_or(holes).alias("holes")
    ).where("holes").drop("holes")
    joined = named.join(orders, "order_id", "left").withColumn("repaired", holes)
    return joined.withColumns({
        "department": F.coalesce("department", "order_department"), "open_date": F.coalesce("open_date", "order_date"),
    }).drop("order_department", "order_date")


def curated_lines(lines: DataFrame) -> DataFrame:
    """Every sales line once, with cleaned fields beside the original ones.

    A missing restaurant or day is the least value that other lines of the
    order have. Lines that still lack either are left to ``unplaced_lines``.
    """
    usable = _restored(lines).where("department IS NOT NULL AND open_date IS NOT NULL").dropDuplicates(["line_id"])
    return usable.select(
        *lines.columns, hour_label("hour_open").alias("hour"), discount_label("order_discount_type").alias("discount_type"),
        phone_digits("delivery_phone").alias("phone"), F.coalesce(valid_sales_condition(), F.lit(False)).alias("valid"), "repaired",
    )


def unplaced_lines(lines: DataFrame) -> DataFrame:
    """Lines whose restaurant or day can't be restored, each once with what is missing."""
    rows = _restored(lines.select("line_id", "order_id", "department", "open_date"))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("department", "open_date")]))
    return rows.select("line_id", missing.alias("missing")).where(F.size("missing") > 0).distinct()
