"""How the sources of a language differ in their use of words.

Counts of terms by group form a matrix that is mostly zero: rare terms stand
in few sources. The matrix is cut into bands of terms, and each band's non-zero
cells are held as a quadtree. Two groups are compared by going down the tree
for both at once. Where both quadrants are empty, every term has the same
smoothed shares, so one multiplication prices them all; only leaves that are
filled for one of the two groups are looked at term by term.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablier.llm.storage import small, stored
from tablier.llm.words import slices, words_of

# Documents of a language that a term stands in at least.
LEAST_DOCS = 10

# Shares are whole numbers of this.
UNIT = 1_000_000_000

# Terms of a group that are listed.
TOP_TERMS = 10

# Terms and groups of one quadtree.
BAND_TERMS = 1024
BLOCK_GROUPS = 128

# Pairs of quadrants looked at in one go.
FRONTIER = 1 << 20

# Bytes of terms: ASCII letters in lower case and everything beyond ASCII; all others part them.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _plain(texts: pa.Array) -> pa.Array:
    """Texts with ASCII letters in lower case and other ASCII characters as spaces."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = memoryview(texts.buffers()[2] or b"")[ends[0] : ends[-1]]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(bytes(data).translate(LETTERS)))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group; a row without a term for each group."""
    for batch in slices(batches):
        group, kinds = pd.factorize(pd.MultiIndex.from_arrays([batch.column(name).to_pandas() for name in ("lang", "source")]))
        words = words_of(_plain(batch.column("text")))
        width = max(1, len(words.distinct))
        cells, times = np.unique(words.owners * width + words.codes, return_counts=True)
        of, inverse = np.unique(group[cells // width] * width + cells % width, return_inverse=True)
        lang, source = (pa.array(kinds.get_level_values(k), pa.string()) for k in (0, 1))
        rows, nothing = pa.array(of // width), np.zeros(len(kinds), np.int64)
        yield pa.record_batch({
            "lang": pa.concat_arrays([lang, lang.take(rows)]), "source": pa.concat_arrays([source, source.take(rows)]),
            "term": pa.concat_arrays([pa.nulls(len(kinds), pa.string()), words.distinct.take(pa.array(of % width)).cast(pa.string())]),
            "n": np.concatenate([nothing, np.bincount(inverse, times, len(of)).astype(np.int64)]),
            "docs": np.concatenate([nothing, np.bincount(inverse, minlength=len(of)).astype(np.int64)]),
        })


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term in a group and documents that have it.

    Nulls in the three columns count as empty. Every group also has a row
    with a null term.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    counted = rows.mapInArrow(_count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def smoothed(n: str, total: str, terms: str) -> Column:
    """Share of a term with ``n`` of ``total`` occurrences, as a whole number of ``1 / UNIT``."""
    return F.expr(f"1 + CAST(CAST({n} + 2 AS DECIMAL(28, 0)) * {UNIT} DIV ({total} + 2 * {terms}) AS BIGINT)")


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _tree(filled: np.ndarray) -> list[np.ndarray]:
    """Levels of a quadtree: which cells are filled, then which squares of 2, 4, 8 ... cells."""
    levels = [filled]
    while max(levels[-1].shape) > 1:
        below = levels[-1]
        even = np.pad(below, [(0, n % 2) for n in below.shape])
        levels.append(even[::2, ::2] | even[1::2, ::2] | even[::2, 1::2] | even[1::2, 1::2])
    return levels


def compare_groups(shares: np.ndarray, filled: np.ndarray, empty: np.ndarray) -> np.ndarray:
    """Distance of every two groups (rows) over all terms (columns); only ``[a, b]`` with ``a < b`` is set.

    ``empty`` has each group's share of a term that it lacks.
    """
    groups, terms = filled.shape
    out = np.zeros((groups, groups), np.int64)
    if not terms or not groups:
        return out
    levels = _tree(filled)
    # How many terms are empty for both of two blocks of groups, by level.
    blank = [np.zeros((len(level),) * 2, np.int64) for level in levels]
    todo = [(len(levels) - 1, *np.zeros((3, 1), np.int64))]
    while todo:
        level, a, b, c = todo.pop()
        bits = levels[level]
        some = bits[a, c] | bits[b, c]
        width = np.minimum((c + 1) << level, terms) - (c << level)
        side = len(bits)
        blank[level] += np.bincount((a * side + b)[~some], width[~some], side * side).astype(np.int64).reshape(side, side)
        a, b, c = a[some], b[some], c[some]
        if level == 0:
            p, q = shares[a, c], shares[b, c]
            # Sums of so few whole numbers are exact.
            out += np.bincount(a * side + b, (p - q) ** 2 // (p + q), side * side).astype(np.int64).reshape(side, side)
            continue
        below = levels[level - 1].shape
        for at in range(0, len(a), FRONTIER // 8):
            part = slice(at, at + FRONTIER // 8)
            x, y, z = (np.add.outer(2 * v[part], np.array(k)).ravel() for v, k in ((a, [0, 0, 0, 0, 1, 1, 1, 1]), (b, [0, 0, 1, 1, 0, 0, 1, 1]), (c, [0, 1] * 4)))
            real = (x <= y) & (y < below[0]) & (z < below[1])
            todo.append((level - 1, x[real], y[real], z[real]))
    row = np.arange(groups)
    both = sum(counts[np.ix_(row >> level, row >> level)] for level, counts in enumerate(blank))
    p, q = empty[:, None], empty[None, :]
    return np.triu(out + both * ((p - q) ** 2 // (p + q)), 1)


def _compare_band(rows: pd.DataFrame, block_groups: int) -> pd.DataFrame:
    """Distances over one band of terms; rows without a term name the groups."""
    heads = rows[rows.term.isna()].sort_values("place")
    cells = rows[rows.term.notna()]
    column, terms = pd.factorize(cells.term)
    row = np.searchsorted(heads.place.to_numpy(), cells.place.to_numpy())
    empty = heads.share.to_numpy()
    shares, filled = np.repeat(empty[:, None], len(terms), 1), np.zeros((len(heads), len(terms)), bool)
    shares[row, column], filled[row, column] = cells.share, True
    value = compare_groups(shares, filled, empty)
    a, b = np.triu_indices(len(heads), 1)
    place = heads.place.to_numpy()
    x, y = rows.x.iloc[0], rows.y.iloc[0]
    wanted = (place[a] // block_groups == x) & (place[b] // block_groups == y)
    a, b = a[wanted], b[wanted]
    return pd.DataFrame({"lang": rows.lang.iloc[0], "a": place[a], "b": place[b], "value": value[a, b]})


def _pairs(cells: DataFrame, groups: DataFrame, block_groups: int) -> DataFrame:
    """Distance of every two groups of a language: ``lang, a, b, value`` with ``a < b``."""
    band = F.pmod(F.xxhash64("term"), "bands")
    heads = groups.select("lang", "place", "blocks", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)).alias("band"), F.lit(None).cast("string").alias("term"), F.col("empty").alias("share"))
    rows = heads.unionByName(cells.select("lang", "place", "blocks", band.alias("band"), "term", "share"))
    # Each two blocks of groups meet in a task of their own.
    own, other = F.floor(F.col("place") / block_groups), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("own", own).withColumn("other", other).select("lang", "band", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "place", "term", "share")
    found = rows.groupBy("lang", "band", "x", "y").applyInPandas(lambda part: _compare_band(part, block_groups), "lang string, a bigint, b bigint, value bigint")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", band_terms: int = BAND_TERMS, block_groups: int = BLOCK_GROUPS
) -> DataFrame:
    """How each source of a language differs from the others, and by which terms.

    Returns ``lang, source, part, item, value, rank``. With part ``pair``,
    ``item`` is another source of the language and ``value`` their distance
    over all terms that at least ``LEAST_DOCS`` of the language's documents
    have. With part ``term``, ``item`` is one of the ``TOP_TERMS`` terms that
    the source uses most beyond the language as a whole. Ranks go by value,
    then by item. Nulls count as empty; repeated rows are documents of their
    own; an empty table gives an empty result. One task compares up to
    ``2 * block_groups`` sources by about ``band_terms`` terms.
    """
    counted = stored(term_counts(docs, text_col, lang_col, source_col), "term-counts")
    found = counted.where("term IS NOT NULL")
    terms = found.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCS)
    cells = stored(found.select("lang", "source", "term", "n").join(terms.drop("docs"), ["lang", "term"]), "kept-terms")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = cells.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = counted.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    whole = Window.partitionBy("lang")
    groups = stored(groups.select(
        "*", (F.row_number().over(whole.orderBy("source")) - 1).cast("bigint").alias("place"),
        F.ceil(F.count(F.lit(1)).over(whole) / block_groups).alias("blocks"), F.greatest(F.ceil(F.col("terms") / band_terms), F.lit(1)).alias("bands"),
        F.when(F.col("terms") > 0, smoothed("0", "total", "greatest(terms, 1)")).otherwise(1).alias("empty"),
    ), "term-groups")
    placed = cells.join(small(groups), ["lang", "source"]).withColumn("share", smoothed("n", "total", "terms"))
    pairs = _pairs(placed, groups, block_groups)
    both = pairs.unionByName(pairs.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    named = lambda place, name: small(groups.select("lang", F.col("place").alias(place), F.col("source").alias(name)))
    pairs = both.join(named("a", "source"), ["lang", "a"]).join(named("b", "item"), ["lang", "b"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    usual = placed.withColumn("usual", smoothed("lang_n", "lang_total", "terms")).where("share > usual")
    usual = usual.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("share"), F.col("usual")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(usual.select("*", rank).where(F.col("rank") <= TOP_TERMS))
