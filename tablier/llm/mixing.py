"""Mixing sources to target weights, block by block.

The words of each source are packed, document after document, into blocks of
fixed length. A target in words becomes a number of slots, which one
multinomial draw deals out over the output shards. Slot ``i`` of a source
takes the block that a pseudorandom permutation of the source's blocks puts
at place ``i``; every further pass over the source has a permutation of its
own. Slots and blocks then meet in a plain join on source and block index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablier.llm.storage import small, stored

BLOCK_WORDS = 128
SHARD_BLOCKS = 1024
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2

# Documents of a source whose sizes are summed in one window.
BUCKET_DOCS = 4096

# Rounds of the block permutation; each swaps about half of all pairs it forms.
PERMUTE_ROUNDS = 24

WORD = r"[^\x20\x09-\x0D]+"


def sized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id, source, size`` of every document; a null text has no words."""
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, passes: float = MOST_PASSES) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources in code-point order, null last, take the weights in turn and
    divide ``share`` times all words. No source gives more than ``passes``
    times its size; what it can't give goes to the others by their weights.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = sources.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * float(passes))
    # Filled in order of most / weight, a source is full if the level reached
    # by dividing the rest among it and all later ones is above its own.
    everyone = Window.partitionBy(F.lit(0))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    sources = sources.withColumn("turn", F.row_number().over(by_level))
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    later = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everyone) * float(share) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", rest / F.sum("weight").over(later))
    sources = sources.withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    level = F.min(F.when(~F.col("full"), F.struct("turn", "level"))).over(everyone)["level"]
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def packed(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``start``, each document's first word in its source's stream of words.

    Sizes are summed within buckets of documents and then over buckets, so a
    source with most of the rows is spread over many windows.
    """
    buckets = F.greatest(F.ceil(F.col("docs") / BUCKET_DOCS), F.lit(1))
    counts = stored(sizes.groupBy("source").agg(F.count(F.lit(1)).alias("docs")), "source-counts")
    rows = sizes.join(small(counts), sizes["source"].eqNullSafe(counts["source"])).select(
        sizes["*"], F.pmod(F.xxhash64("id", F.lit(seed)), buckets).alias("bucket")
    )
    inner = Window.partitionBy("source", "bucket").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("sum"))
    outer = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("of"), F.col("bucket").alias("at"), F.coalesce(F.sum("sum").over(outer), F.lit(0)).alias("before"))
    rows = rows.withColumn("within", F.coalesce(F.sum("size").over(inner), F.lit(0)))
    return rows.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at"))).select(
        *sizes.columns, (F.col("before") + F.col("within")).alias("start")
    )


def permuted(index: Column, size: Column, *keys: Column, rounds: int = PERMUTE_ROUNDS) -> Column:
    """Place of ``index`` in a pseudorandom permutation of ``0 .. size - 1``.

    Each round pairs every index with its mirror image around a random point
    and swaps the two or not by one random bit, so it maps one to one.
    """
    def swap(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(r, *keys), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, mirror), r, *keys).bitwiseAND(F.lit(1)) == 1, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("bigint"), swap)


def slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """Every slot of the mixture: ``source, shard, pass, block``.

    A source's slots are one multinomial draw over the shards, with the
    number of slots its target asks for as the total, so that the shards vary
    and the totals do not.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    plan = targets.where("source_size > 0").withColumn("blocks", blocks)
    # Blocks are as long as the source's average one, since its last is shorter.
    plan = plan.withColumn("n", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("bigint"))
    shards = F.greatest(F.ceil(F.sum("n").over(Window.partitionBy(F.lit(0))) / shard_blocks), F.lit(1))
    plan = plan.withColumn("shards", shards).where("n > 0")
    # Two steps, so that the slots of a large source are made by many tasks; with a stated number these are not joined again.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / 4096)))).repartition(tasks, "source", "run")
    last = F.least(F.col("n"), (F.col("run") + 1) * 4096) - 1
    each = runs.withColumn("slot", F.explode(F.sequence(F.col("run") * 4096, last)))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    place = permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("source"), turn, F.lit(seed))
    return each.select("source", F.pmod(F.xxhash64("source", "slot", F.lit(seed)), F.col("shards")).alias("shard"), turn.alias("pass"), place.alias("block"))


def mixture(docs: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The pieces of documents that fill the slots.

    ``docs`` has ``id, source, size`` (see ``sized``); other columns are not
    carried along. Adds ``shard, pass, block``, and ``first`` and ``words``:
    where the piece begins in its document and how long it is. Documents
    without words have no piece.
    """
    inside = packed(docs.where("size > 0").select("id", "source", "size"), seed)
    first = F.floor(F.col("start") / block_words)
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = inside.withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = pieces.withColumn("first", begin - F.col("start")).withColumn("words", end - begin).drop("start")
    # Written first, the slots have a known size, by which Spark chooses how to join them.
    drawn = stored(slots(targets, block_words, seed=seed).withColumnsRenamed({"source": "of", "block": "drawn"}), "slots")
    return pieces.join(drawn, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("drawn"))).drop("of", "drawn")


def mixed_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """How much of every document the mixture takes.

    Returns ``id_col, size, source_size, target, taken``. Documents without
    words are listed with ``taken`` 0. Ids are expected to be unique; rows that
    repeat one are listed as often, each with what the mixture takes of all.
    """
    sizes = stored(sized(docs, id_col, text_col, source_col), "text-sizes")
    targets = stored(source_targets(sizes), "source-targets")
    taken = mixture(sizes, targets, seed=seed).groupBy(F.col("id").alias("of_id")).agg(F.sum("words").alias("taken"))
    rows = sizes.join(small(targets).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    rows = rows.join(taken, F.col("id").eqNullSafe(F.col("of_id")), "left")
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
