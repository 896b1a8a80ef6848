"""Filter interactions against the reference SQL and against applying the filters one by one."""

import re
from collections import Counter

import pytest

from tablier.llm import jobs
from tablier.llm.filter_audit import combinations, every_order, later_copies
from tests.llm.rows import ODD_TEXTS, prose, table
from tests.oracle import compare


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    compare(jobs.filter_interactions(spark, base), jobs.reference_sql("filter_interactions"), base)


def failing(docs):
    """Letters of the filters that each document fails."""
    out = {}
    for doc, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[doc] = {
            *("A" * (len(words) < 200)), *("B" * (100 * len(set(words)) < 50 * len(words))), *("C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text))),
            *("D" * bool(re.search(r"[#$%&*|]", text))), *("E" * any((t or "") == text and d < doc for d, t, _ in docs)),
        }
    return out


def test_filters_applied_in_turn(spark):
    long, dull = prose(250, 1, 5000), prose(250, 2, 20)
    # One text has most of the rows; another stands in two parts.
    texts = ODD_TEXTS + [long, long, dull, dull.upper(), long + " #", *[long] * 40, *[dull] * 3]
    parts = [("web", "", None, "books")[k % 4] for k in range(len(texts))]
    docs = list(zip(range(len(texts)), texts, parts))
    labels = spark.createDataFrame([(d, d % 2, int(d % 3 == 0)) for d in range(0, len(texts), 2)], "doc_id bigint, quality int, toxic int")
    rows = every_order(combinations(table(spark, texts, source=parts), labels)).collect()
    assert len(rows) == 3 * 120 * 5
    fails, removed = failing(docs), Counter()
    for part in ("", "web", "books"):
        own = [d for d, _, p in docs if (p or "") == part]
        for order in sorted({r["filter_order"] for r in rows}):
            left = set(own)
            for step, letter in enumerate(order, 1):
                row = next(r for r in rows if (r["part"], r["filter_order"], r["step"]) == (part, order, step))
                gone = {d for d in left if letter in fails[d]}
                left -= gone
                removed[part, letter] += len(gone)
                assert (row["kept"], row["removed"]) == (len(left), len(gone))
                assert row["redundant"] == sum(letter in fails[d] for d in own) - len(gone)
                assert row["unique_fails"] == sum(fails[d] == {letter} for d in own)
                assert row["good_lost"] == sum(d % 2 == 1 and d % 2 == 0 for d in gone)
                assert row["toxic_lost"] == sum(d % 6 == 0 for d in gone)
    assert all(r["shapley"] == removed[r["part"], r["filter_order"][r["step"] - 1]] for r in rows)


def test_texts_that_share_a_hash_stay_apart(spark):
    rows = [(i, 7, ("x", "y", "z")[i % 3]) for i in range(30)] + [(None, 7, "x")]
    texts = spark.createDataFrame(rows, "id bigint, hash bigint, text string").repartition(4)
    counts = texts.groupBy("hash").count().withColumnRenamed("count", "n")
    assert sorted(r["id"] for r in later_copies(texts, counts).distinct().collect()) == list(range(3, 30))


def test_empty_tables_and_repeated_rows(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert every_order(combinations(table(spark, []), labels)).count() == 0
    found = combinations(table(spark, ["a", "a", "a", None], [1, 1, None, None]), labels)
    assert sum(r["docs"] for r in found.collect()) == 4
