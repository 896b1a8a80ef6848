"""Batch balances that restart at counts, against moving stock day by day."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablier.operators.lifecycle import balances_after_counts

DAY = dt.timedelta(days=1)


def day_by_day(postings, counts, start, end):
    """Hold every batch, take issues from the oldest, and replace all batches where a product was counted."""
    moved, names, counted = defaultdict(Decimal), defaultdict(set), defaultdict(dict)
    for move in {p["move_id"]: p for p in postings}.values():
        moved[move["department"], move["product_num"], move["oper_day"]] += move["turnover"] or 0
    for p in postings:
        names[p["department"], p["product_num"]].add(p["product_name"])
    for c in sorted(counts, key=lambda c: (c["entered_at"], c["count_id"])):
        if c["production_day"] and c["production_day"] <= c["anchor_day"]:
            counted[c["department"], c["product_num"], c["anchor_day"]][c["production_day"]] = c["qty_fact"]
    days = [k[2] for k in [*moved, *counted]]
    out = set()
    for product in {k[:2] for k in [*moved, *counted]}:
        received, issued = {}, Decimal(0)
        day = min([*days, start])
        while day <= end:
            net = moved.get((*product, day), Decimal(0))
            if net > 0:
                received[day] = net
            issued -= min(net, Decimal(0))
            if (*product, day) in counted:
                received, issued = {d: q for d, q in counted[(*product, day)].items() if q > 0}, Decimal(0)
            if day >= start:
                total = Decimal(0)
                for made, qty in sorted(received.items()):
                    total += qty
                    left = min(qty, total - issued)
                    if left > 0:
                        out.add((*product, min(filter(None, names[product]), default=None), day, made, left))
            day += DAY
    return out


def random_rows(seed):
    pick = random.Random(seed)
    day = lambda: dt.date(2024, 12, 20) + pick.randrange(45) * DAY
    product = lambda: {"department": pick.choice(["A", "a"]), "product_num": pick.choice(["1", "01"])}
    postings = [
        {**product(), "product_name": pick.choice([None, "x", "y"]), "oper_day": day(), "move_id": k, "turnover": pick.choice([None, Decimal(pick.randrange(-9, 12))])}
        for k in range(90)
    ]
    counts = []
    for k in range(14):
        anchor = day()
        made = pick.choice([None, anchor, anchor - pick.randrange(9) * DAY, anchor + DAY])
        counts.append({
            **product(), "count_id": k, "anchor_day": anchor, "production_day": made, "qty_fact": Decimal(pick.randrange(4)),
            "entered_at": dt.datetime(2025, 3, 1, pick.randrange(2)),
        })
        counts.append({**counts[-1], "count_id": k + 100, "qty_fact": Decimal(pick.randrange(4))})
    counts.append({**counts[0], "count_id": 999, "product_num": "never posted", "anchor_day": dt.date(2024, 12, 25), "production_day": dt.date(2024, 12, 1), "qty_fact": Decimal(3)})
    return postings + pick.sample(postings, 5), counts


@pytest.mark.parametrize("seed", range(4))
def test_equals_moving_stock_day_by_day(spark, seed):
    postings, counts = random_rows(seed)
    start, end = dt.date(2025, 1, 1), dt.date(2025, 2, 10)
    moves = spark.createDataFrame(postings, "department string, product_num string, product_name string, oper_day date, move_id bigint, turnover decimal(18,4)")
    counted = spark.createDataFrame(
        counts, "department string, product_num string, count_id bigint, anchor_day date, production_day date, qty_fact decimal(18,4), entered_at timestamp_ntz"
    )
    got = [tuple(r) for r in balances_after_counts(moves, counted, start, end).collect()]
    assert len(got) == len(set(got))
    assert set(got) == day_by_day(postings, counts, start, end)


def test_without_counts_it_is_the_plain_balance(spark, sf0001):
    from tablier import jobs

    moves, counts = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("stock_moves", "stock_counts"))
    plain, free = jobs.batch_lifecycle(spark, sf0001), balances_after_counts(moves, counts.limit(0), dt.date(2025, 1, 1), dt.date(2025, 12, 31))
    assert plain.exceptAll(free).count() == free.exceptAll(plain).count() == 0
    assert jobs.batch_balances_after_counts(spark, sf0001).where(F.col("qty_closing") <= 0).count() == 0
