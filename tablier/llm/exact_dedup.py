"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of fixed size. The distinct blocks are sorted and
numbered, so that equal blocks, and only they, share an integer name. Then
adjacent names are paired and the distinct pairs numbered in turn, halving
every text's names until one is left: its identity. Two texts have the same
identity exactly if they are equal, whatever any hash function does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablier.llm.storage import stored

BLOCK_CHARS = 16384

ROW = ["id", "digest", "blocks"]


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """Replace ``block`` by ``name``. Blocks travel once; later only their hashes do.

    A hash that belongs to several different blocks is found by having
    several names. Such blocks are named anew and matched by their text.
    """
    # Names are given by position, so they are written once and read from there on.
    position = F.monotonically_increasing_id()
    kinds = blocks.select("hash", "block").distinct().sortWithinPartitions("block")
    names = stored(kinds.select("hash", position.alias("name")), "block-names")
    shared = names.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    if shared.isEmpty():
        return blocks.drop("block").join(names, "hash").drop("hash")
    again = blocks.join(shared, "hash", "left_semi")
    anew = stored(again.select("hash", "block").distinct().sortWithinPartitions("block").withColumn("name", -1 - position), "shared-block-names")
    clear = blocks.drop("block").join(names.join(shared, "hash", "left_anti"), "hash").drop("hash")
    return clear.unionByName(again.join(anew, ["hash", "block"]).drop("hash", "block"))


def _name_pairs(names: DataFrame) -> DataFrame:
    """Replace each two adjacent names of a text by the name of their pair."""
    first = F.col("pos") % 2 == 0
    # Copies of a row share their names; the pair keeps how many they are.
    pairs = names.groupBy(*ROW, F.shiftright("pos", 1).alias("pos")).agg(
        F.max(F.when(first, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(~first, F.col("name"))), F.lit(-1)).alias("right"),
        F.sum(F.when(first, F.col("copies"))).alias("copies"),
    )
    kinds = pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
    named = stored(kinds.withColumn("name", F.monotonically_increasing_id()), "pair-names")
    return pairs.join(named, ["left", "right"]).drop("left", "right")


def identities(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per document and text: ``id, digest, blocks, name, copies``.

    Texts are equal exactly if both ``blocks`` and ``name`` are. ``digest`` is
    the SHA-256 of the normalised text, ``copies`` the number of rows with
    this id and text. ``fingerprint`` only speeds up matching.
    """
    text = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    cut = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    whole = text.select("id", F.unhex(F.sha2("text", 256)).alias("digest"), cut.alias("cut"))
    blocks = whole.select("id", "digest", F.size("cut").alias("blocks"), F.posexplode("cut").alias("pos", "block"))
    blocks = blocks.withColumn("hash", fingerprint(F.col("block"))).withColumn("copies", F.lit(1).cast("bigint"))
    names = stored(_name_blocks(blocks), "text-names")
    longest = names.agg(F.max("blocks")).first()[0] or 1
    done = [names.where("blocks = 1")]
    for level in range(1, (longest - 1).bit_length() + 1):
        reached = 1 << level
        names = stored(_name_pairs(names.where(F.col("blocks") > reached // 2)), "text-names")
        done.append(names.where(F.col("blocks") <= reached))
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found.groupBy(*ROW, "name").agg(F.sum("copies").alias("copies"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are compared after turning each run of ASCII white space into one
    space; null counts as empty. Of equal texts the row with the smallest id
    stays (null ids come last; of repeated rows, one stays). Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    rows = identities(docs, id_col, text_col, **options)
    groups = rows.groupBy("blocks", "name").agg(F.min("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    each = rows.join(groups, ["blocks", "name"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
