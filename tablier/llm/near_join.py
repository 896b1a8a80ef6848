"""Joining near-duplicate texts by the Jaccard similarity of their word shingles.

If two sets are similar enough, then under any order of all shingles the
first few of one hold a shingle that is among the first few of the other. More
than that: if the order is cut into a few more stretches than the sets can
differ on, both agree entirely on one of their fullest. Such marks tell texts
apart better than single shingles do, even those that share a passage. They
are what texts are grouped by, first under one order, then each group again
under the next: only texts that stay together under every order are compared.
Grouping works on links from each mark to one text, never on pairs of texts,
and loses no similar pair.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablier.llm.components import components
from tablier.llm.storage import remove, small, stored
from tablier.llm.words import slices, words_of
from tablier.session import scratch_dir

# One number per order; each mixes the shingles' hashes in its own way.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SUMMED = 0x165667B19E3779F9

# Set sizes in steps of half; sets of one step or of two neighbouring ones are cut alike.
STEPS = [1]
while STEPS[-1] < 1 << 40:
    STEPS.append(max(STEPS[-1] + 1, STEPS[-1] * 3 // 2))

# Texts compared with each other in one task, and shingles of small groups that share a task.
BLOCK_TEXTS = 1000
TASK_SHINGLES = 250_000

# A mark of more than this share of all texts is handled in parts.
HOT_SHARE = 0.001

# Sizes of compared sets in steps of so many times the greatest ratio of similar sets; wider steps move fewer sets twice.
WIDE = 2


def _mixed(values: np.ndarray, factor: int) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(factor)
    return values ^ (values >> np.uint64(29))


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text, repeats included, and where each text's begin.

    A text of fewer words than a shingle is one shingle; without words it has none.
    """
    found = words_of(pc.ascii_lower(texts))
    kinds = pd.util.hash_array(found.distinct.to_numpy(zero_copy_only=False)) if len(found.distinct) else np.zeros(0, np.uint64)
    code, counts = kinds[found.codes], found.counts
    full = np.zeros(len(code), np.uint64)
    for k in range(words):
        # Beyond the end of the table stands a constant; such windows are short texts' or dropped.
        part = np.zeros(len(code), np.uint64)
        part[: max(len(code) - k, 0)] = code[k:]
        # Words past a text's own end don't belong to its window.
        inside = np.arange(len(code)) + k < np.repeat(found.bounds[1:], counts)
        full = _mixed(full + np.where(inside, part, np.uint64(k + 1)), 0xD6E8FEB86659FD93)
    place = np.arange(len(code)) - np.repeat(found.bounds[:-1], counts)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    return full[place < np.repeat(sizes, counts)], np.concatenate(([0], np.cumsum(sizes)))


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    hashes, bounds = _shingles(texts, words)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _marks(shingles: np.ndarray, factor: int, percent: int) -> np.ndarray:
    """What a set is grouped by under one order: a sum of the shingles on some stretches.

    There are a few more stretches than similar sets of about this size can
    differ on. If all sets mark their fullest ones, as many as they can differ
    on and one more, similar sets still have a mark in common. A passage
    that many texts share easily fills a stretch of one or two shingles, but
    hardly one of many, so such texts seldom meet. Sets with too few filled
    stretches are marked by their first shingles too.
    """
    n = len(shingles)
    if not n:
        return shingles
    place = np.sort(_mixed(shingles, factor))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed(place, SUMMED))))
    step, first = bisect_right(STEPS, n), False
    marks = []
    # Similar sets of greater size may lie some steps on.
    for frame in range(step, bisect_right(STEPS, 100 * n // percent) + 1):
        most = STEPS[frame] - 1
        differ = (100 - percent) * 2 * most // (100 + percent)
        needed = (100 - percent) * (n + min(most, 100 * n // percent)) // (100 + percent) + 1
        stretches = differ + 1 + min(differ, 2) + differ // 16
        of = ((place >> np.uint64(32)) * np.uint64(stretches)) >> np.uint64(32)
        ends = np.searchsorted(of, np.arange(stretches + 1, dtype=np.uint64))
        held = np.diff(ends)
        name = np.arange(stretches, dtype=np.uint64) + np.uint64(frame << 40)
        sums_of = _mixed(sums[ends[1:]] - sums[ends[:-1]] + _mixed(name, factor), factor)
        fullest = np.lexsort((sums_of, -held))[:needed]
        marks.append(sums_of[fullest[held[fullest] > 0]])
        first |= len(marks[-1]) < needed
    if first:
        marks.append(place[: n - (percent * n + 99) // 100 + 1])
    return np.concatenate(marks)


def _sign(batches: Iterable[pa.RecordBatch], words: int, percent: int, factor: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = _sets(batch.column("text"), words)
        marks = [_marks(shingles, factor, percent).view(np.int64) for shingles in sets]
        ends = np.cumsum([0, *map(len, marks)], dtype=np.int32)
        yield pa.record_batch({
            "id": batch.column("id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            "marks": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *marks]))),
        })


def _frequent(signed: DataFrame) -> DataFrame:
    """Marks of many texts, by a sample: ``mark, parts``; at most ``1 / HOT_SHARE`` times a text's marks.

    It only decides how work is dealt out, never which texts are linked.
    """
    sample = signed.where(F.pmod(F.xxhash64("id"), F.lit(50)) == 0)
    counts = sample.select(F.explode("marks").alias("mark")).groupBy("mark").agg(F.count(F.lit(1)).alias("n"))
    least = max(5, sample.count() * HOT_SHARE)
    return stored(counts.where(F.col("n") >= least).select("mark", F.ceil(F.col("n") / least * 2).alias("parts")), "frequent-marks")


def _divided(signed: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Groups of texts that share marks under one more order: ``id, part``.

    With ``groups``, only texts of one group can stay together. Texts left
    alone are dropped.
    """
    rows = signed.select("id", "marks")
    if groups is not None:
        rows = rows.join(small(groups), "id")
    keys = ["mark"] if groups is None else ["part", "mark"]
    postings = rows.select("id", *keys[:-1], F.explode("marks").alias("mark")).join(small(_frequent(signed)), "mark", "left")
    postings = postings.withColumn("of", F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0)))
    # Every text is linked to the first one with its mark, and for frequent marks the first ones of all parts to each other.
    first = lambda *by: F.min("id").over(Window.partitionBy(*by)).alias("b")
    links = postings.select(F.col("id").alias("a"), first(*keys, "of"))
    heads = postings.where("parts > 1").groupBy(*keys, "of").agg(F.min("id").alias("id")).select(F.col("id").alias("a"), first(*keys))
    links = links.where("a <> b").unionByName(heads.where("a <> b")).distinct()
    return stored(components(links).withColumnsRenamed({"node": "id", "component": "part"}), "candidate-groups")


def _compare(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the similar texts among ``rows``, group by group."""
    out = []
    for _, group in rows.groupby("part", sort=False):
        ids, sets = group["id"].to_numpy(), group["shingles"].tolist()
        sizes = np.array([len(s) for s in sets], np.float64)
        kinds, code, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts > 1
        column, row = (np.cumsum(shared) - 1)[code], np.repeat(np.arange(len(sets)), sizes.astype(int))
        row, column = row[shared[code]], column[shared[code]]
        both = np.zeros((len(sets), len(sets)))
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for at in range(0, int(shared.sum()), 4096):
            a, b = np.searchsorted(column, (at, at + 4096))
            held = np.zeros((len(sets), 4096), np.float32)
            held[row[a:b], column[a:b] - at] = 1
            both += held @ held.T
        linked = np.eye(len(sets), dtype=bool)
        for at in range(0, len(sets), 256):
            rows_at = slice(at, at + 256)
            linked[rows_at] |= 100 * both[rows_at] >= percent * (sizes[rows_at, None] + sizes[None, :] - both[rows_at])
        del both
        label = np.arange(len(sets), dtype=np.int32)
        while (lower := np.where(linked, label[None, :], np.int32(len(sets))).min(axis=1)).tolist() != label.tolist():
            label = lower
        moved = label != np.arange(len(sets))
        out.append(pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]}))
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []})


def _similar(texts: DataFrame, members: DataFrame, words: int, percent: int, kind: str, tasks: int) -> DataFrame:
    """Links among the texts of each group: ``a, b``, enough to connect all that are similar.

    A group of many texts is divided into blocks, and each two blocks are
    compared in a task of their own. Small groups share ``tasks`` tasks.
    """
    sizes = members.groupBy("part").agg(F.count(F.lit(1)).alias("texts"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("texts") / BLOCK_TEXTS))
    placed = members.join(sizes.where("texts > 1"), "part").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).drop("texts")

    def to_sets(batches):
        for batch in slices(batches):
            sets = [s.view(np.int64) for s in _sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, pa.array(sets, pa.list_(pa.int64()))], names=["id", "part", "blocks", "block", "shingles"])

    # Unless very many texts have to be compared, the others needn't be moved to find them.
    chosen = texts.join(small(stored(placed, "placed-texts")), "id").select("id", "part", "blocks", "block", "text")
    sets = chosen.mapInArrow(to_sets, f"id {kind}, part bigint, blocks bigint, block bigint, shingles array<bigint>")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = sets.withColumn("other", other).select("id", "part", "shingles", "blocks", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    few = F.pmod(F.xxhash64("part"), F.lit(tasks))
    keyed = pairs.withColumn("task", F.when(F.col("blocks") > 1, F.xxhash64("part", "x", "y")).otherwise(few)).drop("blocks", "x", "y")
    return keyed.groupBy("task").applyInPandas(lambda rows: _compare(rows, percent), f"a {kind}, b {kind}")


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate texts: ``id_col, n_shingles, component_id``.

    Two texts are linked if their sets of ``words``-word shingles, ASCII
    letters in lower case, have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest id reachable by links. Null and empty
    texts have no shingles and no links. Rows that share an id count as one
    document in links and are each listed; rows with a null id are listed with
    a null component. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    spark, groups, signed = docs.sparkSession, None, None
    for factor in ORDERS:
        # Marks take as much room as the texts, so those of one order are removed before the next one's are written.
        folder = scratch_dir(spark, "signed-texts")
        sign = partial(_sign, words=words, percent=percent, factor=factor)
        texts.mapInArrow(lambda b, sign=sign: sign(b), f"id {kind}, n_shingles bigint, set_id binary, marks array<bigint>").write.parquet(folder)
        marked = spark.read.parquet(folder)
        signed = stored(marked.drop("marks"), "set-sizes") if signed is None else signed
        groups = _divided(marked.where("id IS NOT NULL AND n_shingles > 0"), groups)
        remove(spark, folder)
    linkable = signed.where("id IS NOT NULL AND n_shingles > 0")
    # Of equal sets only the first is compared with others.
    heads = stored(linkable.groupBy("set_id").agg(F.min("id").alias("head"), F.max("id").alias("last")), "equal-sets")
    copies = linkable.join(heads.where("head <> last"), "set_id").where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b"))
    # Similar sets are similar in size, so each set meets only those of its own range of sizes and the next, if near.
    ratio = WIDE * 1.0001 * math.log(100 / percent)
    steps = [F.floor(F.log(F.col("n_shingles") * size) / ratio) for size in (1, 100.01 / percent)] if percent < 100 else [F.col("n_shingles")]
    sized = linkable.join(heads.select("set_id", F.col("head").alias("id")), ["id", "set_id"], "left_semi").select("id", "n_shingles", F.explode(F.array_distinct(F.array(*steps))).alias("step")).distinct()
    groups = stored(groups.join(sized, "id").select("id", F.xxhash64("part", "step").alias("part"), "n_shingles"), "compared-groups")
    tasks = max(1, (groups.agg(F.sum("n_shingles")).first()[0] or 0) // TASK_SHINGLES)
    links = _similar(texts, groups.select("id", "part"), words, percent, kind, tasks).unionByName(copies)
    found = components(links).withColumnRenamed("node", "id")
    rows = signed.select("id", "n_shingles").join(found, "id", "left")
    return rows.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
