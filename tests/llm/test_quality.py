"""Measures against counting word by word; policies and ablations from the ledger."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tablier.llm.quality import BASE, MEASURES, RULES, STANDARD, ablation, ledger, passes
from tests.llm.rows import ODD_TEXTS, prose, table


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(inside)


def test_measures(spark):
    texts = ODD_TEXTS + [prose(300, 1, 4), prose(80, 2), "x y z x y z x y\nx y z x y z x y\n x y", "a b a b a b", prose(60, 3) + "\n" + prose(60, 3)]
    got = {r["doc_id"]: tuple(r[m] for m in MEASURES) for r in ledger(table(spark, texts)).collect()}
    assert got == {i: measured(t) for i, t in enumerate(texts)}


def test_policies_and_ablation_agree_with_the_rules(spark):
    texts = [prose(100, 1), "# " * 80, "short", ("a line\n" * 60), prose(55, 2) + " ### $$$ ***"]
    rows = ledger(table(spark, texts)).withColumn("kept", passes(STANDARD)).withColumn("base", passes(BASE))
    failed = {name: rows.where(F.expr(rule)).select("doc_id").toPandas().doc_id.tolist() for name, rule in RULES.items()}
    kept = [r["doc_id"] for r in rows.where("kept").collect()]
    assert sorted(kept) == [i for i in range(5) if not any(i in f for f in failed.values())] == [0]
    for row in ablation(rows, STANDARD).collect():
        others = {i for name, ids in failed.items() if name != row["rule"] for i in ids}
        assert row["failed"] == len(failed[row["rule"]])
        assert row["only_this_rule"] == len(set(failed[row["rule"]]) - others)


def test_empty_and_repeated_rows(spark):
    assert ledger(table(spark, [])).count() == 0
    assert ledger(table(spark, ["a", "a", None], [1, 1, None])).count() == 3
