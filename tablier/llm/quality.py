"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one integer whose bit ``i`` says that rule ``i`` failed. A policy is a
named, versioned choice of rules: applying one, or asking what a rule costs,
reads only the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablier.llm.words import Words, slices, words_of

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Each rule is the condition under which a document fails it. A rule's place
# in this list is its bit, so new rules go to the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document stays if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bits of this policy's rules."""
        return sum(1 << list(RULES).index(name) for name in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_passages"))
STANDARD = Policy("2026-01", tuple(RULES))


def _repeat_words(words: Words) -> np.ndarray:
    """Words per text inside a three-word window that the text holds at least twice."""
    codes, n = words.codes, len(words.codes)
    if n < 3:
        return np.zeros(len(words.bounds) - 1, np.int64)
    owner = words.owners
    kinds = len(words.distinct) + 1
    pair, pairs = pd.factorize(codes[:-2] * kinds + codes[1:-1])
    window, found = pd.factorize((owner[:-2] * (len(pairs) + 1) + pair) * kinds + codes[2:])
    inside = owner[:-2] == owner[2:]
    often = (np.bincount(window[inside], minlength=len(found)) > 1)[window] & inside
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= often
    return words.sums(covered)


def _dup_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them equal to an earlier line, per text."""
    split = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    encoded = split.flatten().dictionary_encode()
    worded = pc.match_substring_regex(encoded.dictionary, r"[^\x09-\x0d\x20]").to_numpy(zero_copy_only=False)
    code = encoded.indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    real = worded[code] if len(code) else np.zeros(0, bool)
    code, owner = code[real], owner[real]
    lines = np.bincount(owner, minlength=len(texts))
    first = np.unique(owner * (len(worded) + 1) + code, return_index=True)[1]
    return lines, lines - np.bincount(owner[first], minlength=len(texts))


def _measure(batches: Iterable[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text_col):
        texts = batch.column(text_col)
        words = words_of(texts)
        per_kind = lambda counted: counted.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
        lines, dup_lines = _dup_lines(texts)
        values = [
            words.counts, words.sums(per_kind(pc.utf8_length(words.distinct))),
            words.sums(per_kind(pc.count_substring_regex(words.distinct, r"[#*$%&|<>]"))), lines, dup_lines, _repeat_words(words),
        ]
        kept = batch.drop_columns([text_col])
        columns = [*kept.columns, *(pa.array(v, pa.int64()) for v in values)]
        yield pa.RecordBatch.from_arrays(columns, names=[*kept.schema.names, *MEASURES])


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failure bits of every document: ``id_col``, the measures and ``failed``.

    A null text counts as empty: all measures are 0 and it fails for having
    too few words. Repeated rows and null ids give one ledger row each; other
    columns of ``docs`` are not read.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = ", ".join([f"id {narrow.schema['id'].dataType.simpleString()}", *(f"{m} bigint" for m in MEASURES)])
    measured = narrow.mapInArrow(lambda batches: _measure(batches, "text"), schema)
    bits = [F.expr(f"if({rule}, {1 << i}L, 0L)") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.select(F.col("id").alias(id_col), *MEASURES, failed.alias("failed"))


def passes(policy: Policy, failed: Column | str = "failed") -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    bits = F.col(failed) if isinstance(failed, str) else failed
    return bits.bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledgers: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: ``rule, failed, only_this_rule``.

    ``failed`` counts the documents that fail the rule, ``only_this_rule``
    those that would stay if the rule were left out. An empty ledger gives 0.
    """
    masked = ledgers.select(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits"))
    counts = []
    for rule in policy.rules:
        bit = F.lit(Policy(policy.version, (rule,)).mask)
        counts.append(F.struct(
            F.lit(rule).alias("rule"), F.count_if(F.col("bits").bitwiseAND(bit) != 0).alias("failed"),
            F.count_if(F.col("bits") == bit).alias("only_this_rule"),
        ))
    return masked.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))

