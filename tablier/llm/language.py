"""Language identification by compression.

A text compresses best beside text of its own language. For every language a
sample of labelled text serves as a raw-content zstandard dictionary; a text
is compressed with each, and the smallest result names its language.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.llm.storage import small, stored
from tablier.llm.words import slices

# Bounds of the labelled sample that a dictionary is made of, for each language: texts drawn, and characters of those used.
SAMPLE_DOCS = 300
SAMPLE_CHARS = 180_000

# Text bytes compressed at once, so that a dictionary counts in every part of a long text.
PART_BYTES = 8192

# Marks and digits between words say nothing of a language; each run of them counts as a space.
NO_LETTERS = r"[^\p{L}\p{M}]+"

LEVEL = 5
UNKNOWN = "und"

# Below this share of bytes saved against the runner-up a result isn't relied on.
MIN_MARGIN = 0.01


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A text sample of each language from labelled rows.

    About ``SAMPLE_DOCS`` texts are drawn for each language by the hash of
    the text, and whole texts taken from them until the sample is full. Rows
    without text or language are ignored.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = stored(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "language-counts")
    # Texts are drawn where they are; only those drawn are moved.
    drawn = rows.join(small(counts), "lang").where(F.pmod(F.xxhash64("text"), F.col("n")) < SAMPLE_DOCS)
    samples = defaultdict(set)
    for row in drawn.select("lang", F.regexp_replace(F.lower("text"), NO_LETTERS, " ").alias("text")).distinct().toLocalIterator():
        samples[row["lang"]].add(row["text"])
    return {lang: _joined(texts) for lang, texts in sorted(samples.items())}


def _joined(texts: set[str]) -> bytes:
    """Whole texts of ``SAMPLE_CHARS`` characters in all, or one longer one; with equal samples no language is favoured."""
    chosen, held = [], 0
    for text in sorted(texts, key=lambda t: zlib.crc32(t.encode())):
        if not chosen or held + len(text) <= SAMPLE_CHARS:
            chosen.append(text)
            held += len(text)
    return "\n".join(chosen).encode()


@lru_cache(maxsize=2)
def _compressors(samples: tuple[tuple[str, bytes], ...]):
    import zstandard

    made = []
    for _, sample in samples:
        # Of raw content, at least eight bytes are needed.
        content = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False).compress)
    return made


def _classify(batches: Iterable[pa.RecordBatch], samples: tuple[tuple[str, bytes], ...]) -> Iterator[pa.RecordBatch]:
    languages, compressors = [lang for lang, _ in samples], _compressors(samples)
    for batch in slices(batches):
        found, margins = [], []
        letters = pc.match_substring_regex(batch.column("text"), r"\pL").to_pylist()
        for text, worded in zip(pc.replace_substring_regex(pc.utf8_lower(batch.column("text")), NO_LETTERS, " ").to_pylist(), letters):
            if not worded or not languages:
                found.append(UNKNOWN)
                margins.append(0.0)
                continue
            data = text.encode()
            parts = [data[at : at + PART_BYTES] for at in range(0, len(data), PART_BYTES)]
            sizes = [sum(len(compress(p)) for p in parts) for compress in compressors]
            best, *others = sorted(range(len(sizes)), key=sizes.__getitem__)
            found.append(languages[best])
            margins.append(1 - sizes[best] / sizes[others[0]] if others else 1.0)
        yield pa.record_batch({"id": batch.column("id"), "lang_pred": pa.array(found, pa.string()), "margin": pa.array(margins, pa.float64())})


def identify(docs: DataFrame, samples: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """Language of every whole text: ``id_col, lang_pred, margin, reliable``.

    ``lang_pred`` is one of the samples' languages, or ``und`` for null texts
    and texts without a letter. ``margin`` is the share of bytes saved against
    the second-best language; results below ``min_margin`` are rejected, that
    is, marked as not ``reliable``. Ties go to the first language by name.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind, fixed = narrow.schema["id"].dataType.simpleString(), tuple(sorted(samples.items()))
    rows = narrow.mapInArrow(lambda b: _classify(b, fixed), f"id {kind}, lang_pred string, margin double")
    return rows.withColumn("reliable", F.col("margin") >= min_margin).withColumnRenamed("id", id_col)
