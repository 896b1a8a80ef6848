"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.llm.words import slices

# Pieces of text that are encoded separately: contractions, letters, digits,
# other characters, white space. This is the published pattern of the ranks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters encoded in one call; longer texts are cut at the next safe place.
PART_CHARS = 200_000

# No piece goes on from a visible character into a following space or line feed.
SAFE_CUT = re.compile(r"\S(?=[ \n])")


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, most: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where no piece is divided; their ids put together are the text's ids."""
    start = 0
    while len(text) - start > most and (cut := SAFE_CUT.search(text, start + most - 1)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def _encode(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(path)
    for batch in slices(batches):
        found = [np.concatenate([encoding.encode_to_numpy(p, disallowed_special=()) for p in parts(t or "")]) for t in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
        yield pa.record_batch({"id": batch.column("id"), "ids": ids})


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col, ids``.

    ``ranks`` is the path of a rank file that every executor can open. Null
    and empty texts have no ids; special tokens are never recognised; repeated
    rows and null ids give one row each.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(lambda b: _encode(b, ranks), f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def _decode(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(path)
    for batch in batches:
        decoded = [encoding.decode_bytes(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"])


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for (null for null).

    Bytes and not text: ids may end within a character.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(lambda b: _decode(b, ranks), f"{schema}, decoded binary")


def round_trip(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode``, then ``decode``: ``id_col, ids, decoded``.

    Each task does both in one Python worker; one after the other, they would
    hold two workers with the ranks in each.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    both = narrow.mapInArrow(lambda b: _decode(_encode(b, ranks), ranks), f"id {kind}, ids array<int>, decoded binary")
    return both.withColumnRenamed("id", id_col)
