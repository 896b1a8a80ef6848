"""Tracing issues to batches, against serving them one by one."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tablier import jobs
from tablier.operators.usage import batch_usage
from tablier.plans import oracles
from tests.oracle import compare


def one_by_one(postings):
    """Take each issue from the oldest batch with anything left."""
    moves = {p[0]: p for p in postings}.values()
    batches = defaultdict(lambda: defaultdict(Decimal))
    for _, dept, product, day, _, _, qty in moves:
        if qty and qty > 0:
            batches[dept, product][day] += qty
    out = set()
    for move, dept, product, day, document, kind, qty in sorted(moves, key=lambda p: (p[3], p[0])):
        wanted = -min(qty or 0, 0)
        for made in [*sorted(d for d in batches[dept, product] if d <= day), None]:
            took = wanted if made is None else min(wanted, batches[dept, product][made])
            if took:
                out.add((dept, product, made, move, day, document or None, kind, took))
                wanted -= took
                if made:
                    batches[dept, product][made] -= took
    return out


@pytest.mark.parametrize("seed", range(4))
def test_equals_serving_one_by_one(spark, seed):
    pick = random.Random(seed)
    rows = [
        (k, pick.choice("Aa"), pick.choice(["1", "01"]), dt.date(2025, 1, 1) + dt.timedelta(pick.randrange(25)), pick.choice([None, "", "d"]), "T",
         pick.choice([None, Decimal(pick.randrange(-9, 10))]))
        for k in range(200)
    ]
    rows += pick.sample(rows, 9)
    schema = "move_id bigint, department string, product_num string, oper_day date, document string, transaction_type string, turnover decimal(18,4)"
    got = [tuple(r) for r in batch_usage(spark.createDataFrame(rows, schema)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == one_by_one(rows)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    compare(jobs.batch_usage_trace(spark, base), oracles.sql("batch_usage_trace"), base)
