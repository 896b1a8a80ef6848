"""Counting byte-level BPE tokens without producing them.

A piece of text starts as a linked list of bytes. A heap holds the adjacent
pairs that may be merged; the pair of lowest rank, leftmost first, is merged
until none is left. Every merge takes one symbol away, so the count is the
number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.llm.encoding import SPLIT
from tablier.llm.words import slices

# White space as the split pattern understands it.
SPACE = "\t-\r \x85\xa0  -     　"

# Stretches whose pieces don't depend on what stands around them.
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

# Stretches whose count a worker remembers; beyond this it starts afresh.
REMEMBERED = 1_000_000


def byte_letters() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Counter:
    """Counts the tokens of texts under the merges of a tokenizer file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        # Symbols are numbers: a byte is itself, the result of merge r is 256 + r.
        symbols, self.ranks = {letter: byte for byte, letter in enumerate(byte_letters())}, {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[symbols[left], symbols[right]] = rank
            symbols.setdefault(left + right, 256 + rank)
        specials = [t["content"] for t in data["added_tokens"]]
        self.specials = re.compile("|".join(map(re.escape, specials))) if specials else None
        self.pieces, self.known = regex.compile(SPLIT), {}

    def piece(self, piece: str) -> int:
        """Tokens of one piece: its bytes minus the merges that apply."""
        symbols, rank_of = list(piece.encode()), self.ranks.get
        n = count = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # The rank of the pair that starts at each symbol; heap entries that no longer agree are stale.
        now = [rank_of(pair) for pair in zip(symbols, symbols[1:])] + [None]
        heap = [(rank, i) for i, rank in enumerate(now) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if now[i] != rank:
                continue
            count -= 1
            symbols[i], gone = 256 + rank, after[i]
            now[gone], now[i] = None, None
            after[i] = following = after[gone]
            if following < n:
                before[following] = i
                now[i] = new = rank_of((symbols[i], symbols[following]))
                if new is not None:
                    heapq.heappush(heap, (new, i))
            if (previous := before[i]) >= 0:
                now[previous] = new = rank_of((symbols[previous], symbols[i]))
                if new is not None:
                    heapq.heappush(heap, (new, previous))
        return count

    def _stretch(self, stretch: str) -> int:
        if stretch[-1] in ".," and stretch[-2:-1].isascii() and stretch[-2:-1].isalpha():
            # A full stop or comma after a letter is a piece of its own.
            stem = stretch[:-1]
            return 1 + (self.known.get(stem) or self._stretch(stem))
        # A space and letters are one piece.
        one = stretch.removeprefix(" ").isalpha()
        count = self.piece(stretch) if one else sum(map(self.piece, self.pieces.findall(stretch)))
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[stretch] = count
        return count

    def text(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        if self.specials and (found := self.specials.findall(text)):
            return len(found) + sum(map(self.text, self.specials.split(text)))
        known = self.known
        counts = [known.get(s) or self._stretch(s) for s in STRETCH.findall(text)]
        return sum(counts)


@lru_cache(maxsize=2)
def _counter(path: str) -> Counter:
    return Counter(path)


def _count(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    counter = _counter(path)
    for batch in slices(batches):
        texts = pc.fill_null(batch.column("text"), "")
        counts = np.fromiter(map(counter.text, texts.to_pylist()), np.int64, len(texts))
        yield pa.record_batch({"id": batch.column("id"), "n_bytes": pc.binary_length(texts).cast(pa.int64()), "n_tokens": pa.array(counts)})


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every whole text: ``id_col, n_bytes, n_tokens``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that every
    executor can open. Null and empty texts count 0; repeated rows and null
    ids give one row each.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(lambda b: _count(b, tokenizer), f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
