"""Distances between sources against the reference SQL and against looking at every term."""

import numpy as np
import pytest

from tablier.llm import divergence, jobs
from tests.llm.rows import ODD_TEXTS, prose, table
from tests.oracle import compare, duck


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    compare(jobs.source_differences(spark, base), jobs.reference_sql("source_differences"), base)


@pytest.mark.parametrize("groups, terms, filled", [(1, 5, 0.5), (2, 1, 1.0), (7, 90, 0.05), (20, 33, 0.3), (5, 64, 0.0), (3, 0, 0.0)])
def test_quadtree_gives_the_sum_over_all_terms(monkeypatch, groups, terms, filled):
    monkeypatch.setattr(divergence, "FRONTIER", 64)
    pick = np.random.default_rng(groups)
    has, empty = pick.random((groups, terms)) < filled, pick.integers(1, 10**6, groups)
    shares = np.where(has, pick.integers(1, 10**9, (groups, terms)), empty[:, None])
    got = divergence.compare_groups(shares, has, empty)
    for a in range(groups):
        for b in range(groups):
            p, q = shares[a].astype(object), shares[b].astype(object)
            assert got[a, b] == (sum((p - q) ** 2 // (p + q)) if a < b else 0)


def test_many_bands_and_blocks_of_groups(spark, tmp_path):
    texts = ODD_TEXTS * 2 + [prose(60, k, 30 + 5 * (k % 9)).upper() + " Éé" for k in range(150)]
    langs, sources = [("xx", None, "yy", "")[k % 4] for k in range(len(texts))], [f"s{k % 9}" for k in range(len(texts))]
    docs = table(spark, texts, lang=langs, source=sources)
    docs.write.parquet(f"{tmp_path}/documents.parquet/all")
    con = duck("")
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tmp_path}/documents.parquet/all/*.parquet')")
    expected = con.execute(jobs.reference_sql("source_differences")).fetchall()
    # Extra columns named like inner ones change nothing.
    extra = docs.withColumnsRenamed({"n_chars": "term"}).selectExpr("*", "1 AS n", "2 AS place", "3 AS share")
    assert sorted(map(tuple, divergence.source_divergence(extra, band_terms=16, block_groups=3).collect())) == sorted(expected)


def test_empty_table_and_too_few_documents(spark):
    assert divergence.source_divergence(table(spark, [])).count() == 0
    few = divergence.source_divergence(table(spark, ["a b", None, "c"], source=["x", "y", None], lang=["l"] * 3)).collect()
    assert {(r["source"], r["item"], r["value"]) for r in few} == {(a, b, 0) for a in ("", "x", "y") for b in ("", "x", "y") if a != b}
