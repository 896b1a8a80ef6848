import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tablier import jobs
from tablier.plans import oracles
from tests.oracle import compare


@pytest.mark.parametrize("name", ["crm_customer_summary", "new_customers_monthly"])
def test_customer_job_matches_reference_sql(spark, sf001, name):
    compare(getattr(jobs, name)(spark, sf001), oracles.sql(name), sf001)


def _lines(base):
    return pq.read_table(os.path.join(base, "pos_lines.parquet")).to_pylist()


def _valid(r):
    return r["storned"] == "FALSE" and r["deleted_with_writeoff"] == "NOT_DELETED" and r["order_deleted"] == "NOT_DELETED"


def _digits(s):
    d = "".join(ch for ch in s if ch.isascii() and ch.isdigit()) if s is not None else ""
    return d or None


def test_distinct_customers_within_stated_error(spark, sf001):
    exact = defaultdict(set)
    for r in _lines(sf001):
        if _valid(r) and r["department"] and r["open_date"] and r["open_date"].year == 2025:
            p = _digits(r["delivery_phone"])
            if p:
                exact[(r["department"], r["open_date"])].add(p)
    got = {(r.department, r.open_date): r.customers_est for r in jobs.approx_distinct_customers_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    within = 0
    for k, est in got.items():
        n = len(exact[k])
        assert abs(est - n) <= max(0.15 * n, 1)
        within += abs(est - n) <= max(0.05 * n, 1)
    assert within >= 0.99 * len(got)


def test_order_value_quantiles_rank_error(spark, sf001):
    totals = jobs.order_totals(spark, sf001).where("valid_lines > 0 AND department IS NOT NULL").collect()
    vals = defaultdict(list)
    for r in totals:
        vals[r.department].append(float(r.revenue))
    for r in jobs.order_value_quantiles(spark, sf001).collect():
        v = vals[r.department]
        assert r.orders == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            assert x in v
            assert sum(1 for y in v if y < x) / len(v) <= q + 0.01
            assert sum(1 for y in v if y <= x) / len(v) >= q - 0.01


def test_identity_groups_equal_union_find(spark, sf001):
    lines = [r for r in _lines(sf001) if _valid(r) and (r["delivery_phone"] or r["delivery_customer_phone"] or r["delivery_email"])]
    names = defaultdict(set)
    per_line = []
    for r in lines:
        ids = []
        for c in ("delivery_phone", "delivery_customer_phone"):
            d = _digits(r[c])
            if d:
                ids.append((d, "phone"))
        if r["delivery_email"] is not None:
            e = r["delivery_email"].strip().lower()
            if e:
                ids.append((e, "email"))
        for i, _ in ids:
            if r["delivery_customer_name"] is not None:
                names[i].add(r["delivery_customer_name"])
        per_line.append((r["order_id"], ids))
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kinds = {}
    by_order = defaultdict(set)
    for oid, ids in per_line:
        for i, k in ids:
            if len(names[i]) > 20:
                continue
            kinds[i] = k
            parent.setdefault(i, i)
            by_order[oid].add(i)
    for members in by_order.values():
        m = sorted(members)
        for x in m[1:]:
            a, b = find(m[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for i in parent:
        comp[find(i)].append(i)
    want = {i: (kinds[i], min(c), len(c)) for c in comp.values() for i in c}
    got = {r.identifier: (r.kind, r.group_id, r.group_size) for r in jobs.customer_identity_groups(spark, sf001).collect()}
    assert got == want


def test_identity_groups_follow_long_chains(spark):
    from tablier.plans.customers import identity_groups

    # Made-up phones: order i carries phone i and phone i + 1, a chain of 41 phones;
    # one unrelated order has an e-mail only.
    rows = [(i, f"+7 900 {i:03d}", f"+7 900 {i + 1:03d}", None, f"name {i}") for i in range(40)]
    rows.append((99, None, None, " X@Mail.test ", "other"))
    cols = "order_id long, delivery_phone string, delivery_customer_phone string, delivery_email string, delivery_customer_name string"
    lines = spark.createDataFrame(rows, cols).selectExpr(
        "*", "'FALSE' AS storned", "'NOT_DELETED' AS deleted_with_writeoff", "'NOT_DELETED' AS order_deleted"
    )
    got = {r.identifier: (r.kind, r.group_id, r.group_size) for r in identity_groups(spark, lines).collect()}
    assert len(got) == 42
    assert got["x@mail.test"] == ("email", "x@mail.test", 1)
    assert all(v == ("phone", "7900000", 41) for k, v in got.items() if k != "x@mail.test")
