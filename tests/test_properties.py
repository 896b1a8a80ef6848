"""Laws the operators must keep, checked on the tables and on random inputs."""

import datetime as dt
import os
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablier import jobs
from tablier.operators.lifecycle import batch_balances


def test_rollup_preserves_turnover(spark, sf001):
    moves = spark.read.parquet(os.path.join(sf001, "stock_moves.parquet"))
    counted = moves.where("filter_day >= DATE'2025-01-01' AND filter_day < DATE'2026-01-01'").dropDuplicates(["move_id"])
    want = counted.agg(F.sum(F.coalesce("turnover", F.lit(0)))).first()[0]
    got = jobs.agg_document_rollup(spark, sf001).agg(F.sum("turnover")).first()[0]
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("3", "29"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(map(tuple, jobs.crm_orders(spark, sf001).collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def fifo(moves, first, last):
    """Brute-force FIFO: replay each day, issuing from the oldest batch.

    An issue larger than the stock leaves a shortfall that later receipts absorb.
    """
    days = sorted({d for d, _ in moves})
    net = {d: sum(q for dd, q in moves if dd == d) for d in days}
    out = {}
    batches = []
    short = 0
    day = min(days + [first])
    while day <= last:
        q = net.get(day, 0)
        if q > 0:
            paid = min(q, short)
            short -= paid
            batches.append([day, q - paid])
        elif q < 0:
            need = -q
            for b in batches:
                take = min(b[1], need)
                b[1] -= take
                need -= take
            short += need
        if day >= first:
            for b in batches:
                if b[1] > 0:
                    out[(day, b[0])] = b[1]
        day += dt.timedelta(days=1)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 14), st.integers(-9, 9)), min_size=1, max_size=14))
def test_fifo_balances_equal_brute_force(spark, raw):
    base = dt.date(2025, 1, 1)
    moves = [(base + dt.timedelta(days=d), q) for d, q in raw]
    rows = [(i, "R", "0001", "x", d, Decimal(q)) for i, (d, q) in enumerate(moves)]
    df = spark.createDataFrame(rows, "move_id long, department string, product_num string, product_name string, oper_day date, turnover decimal(18,4)")
    first, last = base + dt.timedelta(days=3), base + dt.timedelta(days=16)
    got = {(r.snapshot_day, r.production_day): r.qty_closing for r in batch_balances(df, first, last).collect()}
    want = {k: Decimal(v) for k, v in fifo(moves, first, last).items()}
    assert got == want
