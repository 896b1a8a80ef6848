"""Words of many texts at once, as integer codes, for use inside Arrow tasks.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer single text is handled alone. Arrays over
# all words of a slice take some twenty times its size.
SLICE_BYTES = 1024 * 1024


def slices(batches: Iterable[pa.RecordBatch], text_col: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, n in enumerate(size.tolist()):
            if held and held + n > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


@dataclass
class Words:
    """The words of a slice of texts: text ``i`` holds ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """Sum of a number per word position, for each text."""
        total = np.concatenate(([0], np.cumsum(per_word, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def words_of(texts: pa.Array) -> Words:
    """Split texts into words; a null text has none."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat = split.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)))
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py() if len(texts) else np.zeros(1, np.int64)
    encoded = flat.filter(real).dictionary_encode()
    return Words(encoded.indices.to_numpy().astype(np.int64), kept[offsets], encoded.dictionary)
