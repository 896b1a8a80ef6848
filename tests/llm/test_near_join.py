"""Near-duplicate groups against comparing every pair of texts."""

import random
import re
from collections import Counter

import pyarrow as pa

from tablier.llm import near_join
from tablier.llm.components import components
from tablier.llm.near_join import near_groups
from tests.llm.rows import ODD_TEXTS, prose, table


def shingles(text, words):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def expected(texts, words, percent):
    sets, group = [shingles(t, words) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def edited(text, edits, seed):
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def texts():
    base, line = prose(150, 1, 5000), prose(20, 2, 5000)
    many = [edited(base, k % 6, k) for k in range(320)]
    lines = [line + " " + prose(40 + k, 100 + k, 5000) for k in range(60)]
    return ODD_TEXTS + ["A B", "a b", "a b c", "A b C", "x y z w", "x  y\nz w"] + many + many[:5] + lines


def test_groups_equal_those_of_all_pairs(spark):
    rows = texts()
    for words, percent in ((3, 90), (5, 80)):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_groups(table(spark, rows), words, percent).collect()}
        assert got == expected(rows, words, percent)


def test_no_link_is_lost_at_low_similarity(spark):
    """Sets of very different size, the smaller inside the larger, and texts that share half of their words."""
    whole = [prose(90, seed, 10**6) for seed in range(40)]
    rows = [" ".join(text.split()[: 90 * k // 10]) for text in whole for k in (10, 7, 5)] + [edited(text, k % 12, k) for k, text in enumerate(whole)]
    for percent in (50, 60):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_groups(table(spark, rows), 1, percent).collect()}
        assert got == expected(rows, 1, percent)


def test_a_common_passage_does_not_group_texts():
    line = prose(14, 1, 10**6)
    rows = [f"{prose(150 + k, k, 10**6)} {line} {prose(150, 1000 + k, 10**6)}" for k in range(2, 302)]
    for factor in near_join.ORDERS:
        marks = Counter(m for s in near_join._sets(pa.array(rows), 5) for m in near_join._marks(s, factor, 80).tolist())
        assert max(marks.values()) < len(rows) / 20


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 501), (502, 501), (9, 9)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {500: 500, 501: 500, 502: 500}


def test_repeated_ids_null_ids_and_empty_tables(spark):
    rows = near_groups(table(spark, ["a b c d e f"] * 4, [1, 1, None, 2])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (1, 1), (1, 1), (2, 1)]
    assert near_groups(table(spark, [])).count() == 0


def test_texts_stay_in_place_when_few_are_compared(spark):
    texts = table(spark, [prose(30, k) for k in range(20)]).selectExpr("doc_id AS id", "text")
    members = spark.range(6).selectExpr("id", "id % 2 AS part")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = near_join._similar(texts, members, 3, 90, "bigint", 1)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
