"""How text filters interact: what each removes, in every order of applying them.

Each document's failures are bits of one number. Copies are the one failure
that a text alone doesn't show: a left-semi join finds every document whose
text another one with a smaller id has too. Its ids are united with the other
failures, and documents are then counted by their combination of bits. The
counts of all orders follow from these few combinations.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablier.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"

# A text with more than this share of all rows is joined in parts; there are fewer than 1 / HOT_SHARE such texts.
HOT_SHARE = 0.001


def standard_filters(text: Column) -> dict[str, Column]:
    """What fails each filter that looks at one text: short, repetitive, shouting, symbols."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    n_words = F.size(words)
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _later_copies(rows: DataFrame) -> DataFrame:
    """Rows whose ``text`` another one of the same ``hash`` and ``share`` has under a smaller id."""
    same = (F.col("a.hash") == F.col("b.hash")) & (F.col("a.share") == F.col("b.share")) & (F.col("a.text") == F.col("b.text"))
    return rows.alias("a").join(rows.alias("b"), same & (F.col("b.id") < F.col("a.id")), "left_semi").select("id", "hash")


def later_copies(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """``id, hash`` of every row whose text also stands under a smaller id.

    ``texts`` has ``id, hash, text`` and ``counts`` the number of rows of
    each hash. Rows of a very frequent hash are first joined in shares; the
    one left of each share, a few thousand in all, then among themselves.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    most = max(1, int(total * HOT_SHARE))
    # At most 1 / HOT_SHARE rows.
    hot = F.broadcast(counts.where(F.col("n") > most).select("hash", F.ceil(F.col("n") / most).alias("shares")))
    dealt = texts.join(hot, "hash", "left").withColumn("share", F.coalesce(F.pmod(F.xxhash64("id"), "shares"), F.lit(0))).drop("shares")
    copies = stored(_later_copies(dealt), "copies")
    alone = texts.where("id IS NOT NULL").join(hot, "hash").select("id", "hash")
    first = stored(alone.join(copies, ["id", "hash"], "left_anti").distinct(), "first-copies")
    if first.isEmpty():
        return copies
    left = texts.join(F.broadcast(first), ["id", "hash"], "left_semi").withColumn("share", F.lit(0))
    return copies.unionByName(_later_copies(left))


def combinations(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Documents of each part by their failures: ``part, failed, docs, good, toxic``.

    ``failed`` has a bit for each filter, the first one's lowest. ``good``
    and ``toxic`` count documents so labelled. A null text counts as empty, a
    null part as the empty one. Rows that repeat an id and text are counted
    each; rows with a null id are never copies and have no labels.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text(text_col)).alias("hash"), text(part_col).alias("part"), text(text_col).alias("text"))
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(standard_filters(F.col("text")).values())]
    failed = stored(texts.select("id", "hash", "part", sum(bits[1:], bits[0]).alias("failed"), F.lit(1).alias("rows")), "failures")
    counts = stored(failed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")), "text-counts")
    # The copies join the other failures as rows with a bit of their own that count for no document.
    copies = later_copies(texts.select("id", "hash", "text"), counts).distinct()
    copies = copies.select("id", "hash", F.lit(None).cast("string").alias("part"), F.lit(1 << len(bits)).alias("failed"), F.lit(0).alias("rows"))
    both = failed.unionByName(copies).repartition("id", "hash").groupBy("id", "hash", "part").agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("docs"))
    # One id and text may stand in several parts.
    parts = F.collect_list(F.when(F.col("docs") > 0, F.struct("part", "docs")))
    each = both.groupBy("id", "hash").agg(F.bit_or("failed").alias("failed"), parts.alias("parts")).select("id", "failed", F.inline("parts"))
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("of")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    each = each.join(known, F.col("id") == F.col("of"), "left")
    marked = lambda c: F.sum(F.when(F.col(c), F.col("docs")).otherwise(0)).alias(c)
    return each.groupBy("part", "failed").agg(F.sum("docs").alias("docs"), marked("good"), marked("toxic"))


def every_order(combined: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter does at each place of each order: one row per part, order and step.

    ``combined`` comes from ``combinations``; ``filters`` names its bits.
    Columns: ``part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley``. ``shapley`` sums what the
    step's filter removes over all orders.
    """
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = combined.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    bit = _by_letter({name: 1 << k for k, name in enumerate(filters)})
    earlier = F.aggregate(F.sequence(F.lit(0), F.lit(len(filters))), F.lit(0), lambda bits, at: F.when((at > 0) & (at < F.col("step")), bits + bit(at)).otherwise(bits))
    steps = steps.withColumn("own", bit(F.col("step"))).withColumn("earlier", earlier)
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) != 0
    # A document that fails k filters is removed by each of them in one of k orders.
    turns = F.lit(factorial(len(filters))).cast("bigint") / F.greatest(F.bit_count("failed"), F.lit(1))
    total = lambda value, name: F.sum(value).cast("bigint").alias(name)
    when = lambda condition, value="docs": F.when(condition, F.col(value)).otherwise(0)
    return steps.groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(
        total(when(~fails & ~gone), "kept"), total(when(fails & ~gone), "removed"), total(when(fails & gone), "redundant"),
        total(when(F.col("failed") == F.col("own")), "unique_fails"), total(when(fails & ~gone, "good"), "good_lost"),
        total(when(fails & ~gone, "toxic"), "toxic_lost"), total(F.when(fails, F.col("docs") * turns.cast("bigint")).otherwise(0), "shapley"),
    )


def _by_letter(values: Mapping[str, int]):
    """A function from a place in ``filter_order`` to the value of the letter there."""
    def value(at: Column) -> Column:
        letter, found = F.substring("filter_order", at, F.lit(1)), F.lit(0)
        for name, number in values.items():
            found = F.when(letter == name, number).otherwise(found)
        return found

    return value
