"""Ready-to-run text jobs: each reads its tables under one folder and returns a DataFrame.

Like the jobs over restaurant data, every function takes ``(spark, base)``,
``base`` being the folder that holds ``<table>.parquet``. Tokenizer files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablier.llm import (
    divergence, encoding, exact_dedup, filter_audit, language, mixing, near_join, personal, quality, token_counts, token_files, toxicity, urls,
)
from tablier.llm.storage import importable
from tablier.session import scratch_dir
from tablier.sources.tables import read_table, table_path

# Tokens that fit a training context.
CONTEXT_TOKENS = 1024

# Score from which a document counts as toxic.
TOXIC_FROM = 0.3

# The id written after every document in token files.
END_ID = 2


# URL rules that hold whatever the pages are like.
URL_RULES = (
    urls.Rule("org", "/", "allow"), urls.Rule("example.org", "/es/", "block"), urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"), urls.Rule("com", "/de/", "block"),
)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    importable(spark)
    return read_table(spark, table_path(base, name))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept away from every model's training: a quarter, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_sql(job: str) -> str:
    """SQL that states what a job returns, over its tables registered as views."""
    return resources.files("tablier.llm").joinpath(f"{job}.sql").read_text(encoding="utf-8")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return exact_dedup.exact_groups(_t(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its group of near-duplicates: three-word shingles, nine tenths in common."""
    return near_join.near_groups(_t(spark, base, "documents"), words=3, percent=90)


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its measures, whether the base rules reject it and whether the standard policy keeps it."""
    rows = quality.ledger(_t(spark, base, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"), quality.passes(quality.STANDARD).alias("kept"),
        F.lit(quality.STANDARD.version).alias("policy"), "failed",
    )


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the words that the weighted mixture of sources takes of it."""
    return mixing.mixed_counts(_t(spark, base, "documents"))


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's URL with the rule or the path template that allows or blocks it.

    The number that ends a page's path is the document it shows, so the
    documents labelled as poor give the bad pages.
    """
    pages, labels = _t(spark, base, "pages"), _t(spark, base, "labels")
    shown = F.expr("try_cast(regexp_extract(url, '^[^?#]*/([0-9]+)[^/?#0-9]*/?([?#]|$)', 1) as bigint)")
    labelled = pages.select("url", shown.alias("doc_id")).join(labels, "doc_id").select("url", (F.col("quality") == 0).alias("bad"))
    judged = urls.judge_urls(pages, labelled, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "bad_share")


def toxic_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A toxicity model fitted on labelled documents that are not held out."""
    known = labels.select("doc_id", "toxic").where("toxic IS NOT NULL").where(~held_out())
    # A bounded draw of labels, small enough to go to every task beside the texts.
    counts = known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n"))
    drawn = known.join(counts, "toxic").where(F.pmod(F.xxhash64("doc_id"), F.col("n")) < 2 * toxicity.SAMPLE_DOCS)
    return toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "toxic")), "doc_id"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled documents."""
    docs = _t(spark, base, "documents")
    scores = toxicity.score(docs, toxic_model(docs, _t(spark, base, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = _t(spark, base, "documents")
    samples = language.language_samples(docs.where(~held_out()))
    found = language.identify(docs, samples)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("margin").alias("score"), "reliable")


def token_file_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place and checksum as read back from the token files it was written to."""
    folder = scratch_dir(spark, "token-files")
    token_files.write_tokens(_t(spark, base, "documents"), folder, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text decoded from them."""
    decoded = encoding.round_trip(_t(spark, base, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts_by_document(spark: SparkSession, base: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds a training context."""
    counts = token_counts.count_tokens(_t(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    return filter_audit.every_order(filter_audit.combinations(_t(spark, base, "documents"), _t(spark, base, "labels")))


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and each source's telling terms."""
    return divergence.source_divergence(_t(spark, base, "documents"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Every document's personal data: counts of the basic kinds, their digest and all spans."""
    found = personal.find_personal(_t(spark, base, "documents"))
    basic = F.filter("spans", lambda s: s["basic"])
    counts = [personal.count_kind(basic, kind).alias(f"n_{kind}") for kind in personal.BASIC]
    return found.select("doc_id", *counts, F.sha2(personal.listed(basic), 256).alias("base_sha256"), personal.listed(F.col("spans")).alias("spans"))
