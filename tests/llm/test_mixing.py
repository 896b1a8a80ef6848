"""Targets against pouring words one source at a time; mixtures against their targets."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tablier.llm import mixing
from tests.llm.rows import prose, table


def poured(sizes, share=1.5, weights=(5, 2, 1), passes=2):
    """Targets by repeated dealing: full sources stop, the rest is dealt again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, rest = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        total = sum(weight[s] for s in free)
        given = {s: rest * weight[s] / total for s in free} if free else {}
        over = [s for s in free if given[s] >= passes * sizes[s]]
        if not over:
            return full | given
        for s in over:
            full[s] = passes * sizes[s]
            rest -= full[s]


def documents(spark):
    sources = ["b", "a", None, "Z", "é", "b", "tiny", "none"]
    texts, of = [], []
    for i in range(240):
        source = "b" if i % 3 == 0 else sources[i % 7]
        texts.append(prose(50 + i * 7 % 400, i))
        of.append(source)
    return table(spark, texts + [None, "", "x"], source=of + ["none", "none", "tiny"])


def test_targets(spark):
    sizes = mixing.sized(documents(spark)).cache()
    total = defaultdict(int)
    for r in sizes.collect():
        total[r["source"]] += r["size"]
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    want = poured(total)
    assert got.keys() == want.keys()
    assert all(abs(got[s] - want[s]) < 1e-6 * (1 + want[s]) for s in want)


def test_taken_words_meet_the_targets_and_reruns_agree(spark):
    docs = documents(spark)
    rows = mixing.mixed_counts(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= mixing.BLOCK_WORDS for s in target)
    again = mixing.mixed_counts(docs.repartition(5)).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in rows}


def test_permutation_is_one_to_one_and_mixes(spark):
    for n in (1, 2, 7, 100):
        rows = spark.range(n).select("id", mixing.permuted(F.col("id"), F.lit(n), F.lit("s")).alias("to")).collect()
        assert sorted(r["to"] for r in rows) == list(range(n))
    assert sum(r["to"] == r["id"] for r in rows) < 10


def test_repeated_rows_and_empty_tables(spark):
    assert mixing.mixed_counts(table(spark, [])).count() == 0
    assert mixing.mixed_counts(table(spark, ["a b", "a b", None], [1, 1, None])).count() == 3
