"""Forecast and lateness model against their quality bars, on held-out months."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tablier import jobs
from tablier.plans.forecast import hourly_orders


def test_forecast_beats_four_week_same_slot_mean(spark, sf001):
    pred = jobs.hourly_orders_forecast(spark, sf001)
    lines = spark.read.parquet(os.path.join(sf001, "pos_lines.parquet"))
    actual = {(r.department, r.oper_day, r.hour): r.orders for r in hourly_orders(lines, dt.date(2025, 11, 3), dt.date(2026, 1, 1)).collect()}
    rows = pred.collect()
    assert len(rows) == len({(r.department, r.oper_day, r.hour) for r in rows})
    depts = {r.department for r in rows}
    assert len(rows) == len(depts) * 31 * 24
    assert all(r.predicted_orders >= 0 for r in rows)
    mae = sum(abs(r.predicted_orders - actual.get((r.department, r.oper_day, r.hour), 0)) for r in rows) / len(rows)
    base = 0.0
    start = dt.date(2025, 12, 1)
    for r in rows:
        past = [actual.get((r.department, start - dt.timedelta(days=7 * k - (r.oper_day.weekday() - start.weekday()) % 7), r.hour), 0) for k in range(1, 5)]
        base += abs(sum(past) / 4 - actual.get((r.department, r.oper_day, r.hour), 0))
    base /= len(rows)
    assert mae <= 1.05 * base


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    ranked = sorted((p, y) for p, y in pairs)
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_late_model_ranks_and_calibrates(spark, sf001):
    scored = jobs.late_delivery_model(spark, sf001)
    truth = jobs.delivery_timeline(spark, sf001).where(
        F.col("delivery_actual_time").isNotNull() & F.col("delivery_expected_time").isNotNull() & (F.col("open_date") >= "2025-11-01")
    ).select(*["department", "delivery_cooking_finish_time", "delivery_number"], (F.col("delivery_actual_time") > F.col("delivery_expected_time")).alias("late"))
    rows = scored.join(truth, ["department", "delivery_cooking_finish_time", "delivery_number"], "inner").collect()
    assert len(rows) == truth.count() == scored.count()
    pairs = [(r.late_probability, r.late) for r in rows]
    assert all(0 <= p <= 1 for p, _ in pairs)
    assert _auc(pairs) >= 0.65
    assert abs(sum(p for p, _ in pairs) / len(pairs) - sum(1 for _, y in pairs if y) / len(pairs)) <= 0.05


def test_reorder_model_ranks_like_order_counts_and_is_calibrated(spark, sf001):
    from tablier.plans.customers import phone_lines

    lines = phone_lines(spark.read.parquet(os.path.join(sf001, "pos_lines.parquet")), None)
    orders = {r.phone: r.n for r in lines.where("open_date < '2025-12-01'").groupBy("phone").agg(F.count_distinct("order_id").alias("n")).collect()}
    came = {r.phone for r in lines.where("open_date BETWEEN '2025-12-01' AND '2025-12-31'").select("phone").distinct().collect()}
    rows = {r.phone: r.reorder_probability for r in jobs.customer_reorder_model(spark, sf001).collect()}
    assert rows.keys() == orders.keys() and len(rows) >= 300 and all(0 <= p <= 1 for p in rows.values())
    assert _auc([(p, k in came) for k, p in rows.items()]) >= _auc([(n, k in came) for k, n in orders.items()]) - 0.03
    assert abs(sum(rows.values()) - len(came & rows.keys())) <= 0.05 * len(rows)


def test_reorder_model_reads_nothing_after_its_cutoff_and_works_without_history(spark, sf0001):
    from tablier.plans.reorder import reorder_probability

    lines = spark.read.parquet(os.path.join(sf0001, "pos_lines.parquet"))
    first = lines.agg(F.min("open_date")).first()[0]
    known = reorder_probability(lines, dt.date(2025, 9, 1))
    assert sorted(known.collect()) == sorted(reorder_probability(lines.where("open_date < '2025-09-01'"), dt.date(2025, 9, 1)).collect())
    early = reorder_probability(lines, first.replace(day=1) + dt.timedelta(days=31 if first.day == 1 else 32), months=1)
    assert all(0 <= r.reorder_probability <= 1 for r in early.collect())
