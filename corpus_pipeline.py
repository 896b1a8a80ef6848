"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept, written as
Parquet and read again, so a lost executor or a stopped run costs one stage
at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablier.llm import encoding, exact_dedup, mixing, near_join, toxicity
from tablier.llm.jobs import TOXIC_FROM, tokenizer_file, toxic_model
from tablier.llm.storage import importable, small, stored
from tablier.sources.tables import read_table, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; null texts stay."""
    model = toxic_model(docs, read_table(spark, table_path(sf_dir, "labels")))
    return toxicity.without_toxic(docs, model, TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the smallest id."""
    groups = exact_dedup.exact_groups(docs)
    # The id as text, so that a null id is a key like any other.
    key = lambda: F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id")
    unique = groups.groupBy(key()).agg(F.count(F.lit(1)).alias("_rows"), F.max(F.col("kept").cast("int")).alias("_kept"))
    unique = stored(unique, "kept-ids")
    alone = unique.where("_rows = 1 AND _kept = 1").select("_id")
    keyed = docs.select("*", key())
    stay = keyed.join(alone, "_id", "left_semi")
    # Rows that share an id are told apart by their text.
    shared = unique.where("_rows > 1").select("_id")
    if not shared.isEmpty():
        texts = groups.where("kept").select(F.col("text_sha256").alias("_text"), key()).join(shared, "_id", "left_semi")
        several = keyed.join(shared, "_id", "left_semi").withColumn("_text", F.sha2(exact_dedup.normalised(F.col("text")), 256))
        stay = stay.unionByName(several.join(texts, ["_text", "_id"], "left_semi").dropDuplicates(["_text", "_id"]).drop("_text"))
    return stay.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; documents without an id stay."""
    groups = near_join.near_groups(docs)
    gone = stored(groups.where("component_id <> doc_id").select("doc_id").distinct(), "near-copies")
    return docs.join(small(gone), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source the words its weight asks for.

    A document appears once for each pass over its source that takes any of
    it: as it is if the pass takes all of its words, else cut down to the
    stretches taken, each with the white space between its words; stretches
    that don't touch are joined by a line break.
    """
    sizes = stored(mixing.sized(docs), "text-sizes")
    pieces = mixing.mixture(sizes, stored(mixing.source_targets(sizes), "source-targets"))
    taken = pieces.groupBy(F.col("id").alias("_id"), "pass", "size").agg(
        F.sort_array(F.collect_list(F.struct("first", "words"))).alias("_ranges"), F.sum("words").alias("_taken")
    )
    mixed = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")))
    # Words with the white space behind them, so that joined again they give the text as it was.
    words = F.regexp_extract_all("text", F.lit(mixing.WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    stretches = F.transform("_ranges", lambda r: F.array_join(F.slice(words, (r["first"] + 1).cast("int"), r["words"].cast("int")), ""))
    joined = F.aggregate(F.arrays_zip("_ranges", stretches.alias("part")), F.struct(F.lit(0).cast("bigint").alias("end"), F.lit("").alias("text")), _append, lambda done: done["text"])
    text = F.when(F.col("_taken") >= F.col("size"), F.col("text")).otherwise(F.regexp_replace(joined, r"[\x20\x09-\x0D]+$", ""))
    mixed = mixed.withColumn("text", text)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def _append(done: Column, piece: Column) -> Column:
    """Add a stretch of words to the text so far, with a line break if words between them are left out."""
    first = piece["_ranges"]["first"]
    gap = F.when((done["text"] != "") & (first > done["end"]), "\n").otherwise("")
    return F.struct((first + piece["_ranges"]["words"]).alias("end"), F.concat(done["text"], gap, piece["part"]).alias("text"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    decoded = encoding.round_trip(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix_sources),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the last one's result."""
    importable(spark)
    docs = read_table(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
