"""Token ids of whole documents in Arrow files of equal-length sequences.

A token folder holds Arrow IPC files and a Parquet index. Every file is the
ids of a run of documents in ascending id order, one after another, cut into
sequences of equal length; only the last sequence of a file is padded, and
its mask is false there. All batches but the last hold the same number of
sequences, so sequence ``i`` is row ``i % n`` of batch ``i // n`` and can be
memory-mapped without copying. The index says where each document lies.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablier.llm.words import slices, words_of

SEQUENCE = 2048
BATCH_SEQUENCES = 128

# Words whose ids a worker remembers; beyond this it starts afresh.
REMEMBERED_WORDS = 800_000


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Each distinct word is encoded once and remembered as the bytes of its
    ids; a text's ids are those of its words one after another.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.known: dict[str, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items() if suffix else ():
            self.closes[i] = token.endswith(suffix)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        # A word of letters alone ends with the one token that closes it, so
        # many such words can be encoded as one text and told apart again.
        joined = [w for w in words if w.isalpha()] if self.closes.any() else []
        for at in range(0, len(joined), 512):
            some = joined[at : at + 512]
            ids = self._ids([" ".join(some)])[0]
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(some):
                data, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
                self.known.update(zip(some, map(data.__getitem__, map(slice, [0, *ends], ends))))
        alone = [w for w in words if w not in self.known]
        for at in range(0, len(alone), 512):
            some = alone[at : at + 512]
            self.known.update(zip(some, (ids.tobytes() for ids in self._ids(some))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each text."""
        words = words_of(texts)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        whole = words.distinct
        # A full stop or comma after an ASCII letter is a piece of its own, so
        # the word before it needs no second entry.
        cut = pc.match_substring_regex(whole, r"[A-Za-z][.,]$")
        listed = lambda strings: strings.to_numpy(zero_copy_only=False).tolist()
        stems = listed(pc.if_else(cut, pc.utf8_slice_codeunits(whole, 0, -1), whole))
        tails = listed(pc.if_else(cut, pc.utf8_slice_codeunits(whole, -1), ""))
        known = self.known
        if new := [w for w in {*stems, *tails} if w not in known]:
            self._learn(new)
        found = [known[stem] + known[tail] for stem, tail in zip(stems, tails)]
        ids = np.frombuffer(b"".join(map(found.__getitem__, words.codes.tolist())), self.dtype)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        return ids, words.sums(sizes[words.codes])


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, which later tasks use again."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


class _Writer:
    """Cuts a stream of ids into sequences and writes them in equal batches."""

    def __init__(self, sink, dtype, length: int):
        value = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema({"ids": pa.list_(value, length), "mask": pa.list_(pa.bool_(), length)})
        self.file, self.length, self.held, self.size = ipc.new_file(sink, self.schema), length, [], 0
        self.total, self.value = 0, value

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        self.total += len(ids)
        if self.size >= (step := BATCH_SEQUENCES * self.length):
            ids = np.concatenate(self.held)
            full = len(ids) // step * step
            for at in range(0, full, step):
                self._write(ids[at : at + step], step)
            self.held, self.size = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        columns = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(ids, self.value), mask)]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.held)
            padded = np.zeros(-(-len(ids) // self.length) * self.length, ids.dtype)
            padded[: len(ids)] = ids
            self._write(padded, len(ids))
        self.file.close()


def _encode_partition(batches, folder: str, tokenizer: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    encoder, task = _encoder(tokenizer), TaskContext.get()
    # A repeated attempt writes a file of its own; the index names the one that counts.
    name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
    writer = sink = None
    for batch in slices(batches):
        if writer is None:
            system, root = fs.FileSystem.from_uri(folder)
            sink = system.open_output_stream(f"{root}/{name}")
            writer = _Writer(sink, encoder.dtype, length)
        ids, sizes = encoder.encode(batch.column("text"))
        first = writer.total
        ends = np.cumsum(sizes)
        writer.add(np.insert(ids, ends, end_id))
        sizes = sizes + 1
        yield pa.record_batch({
            "id": batch.column("id"), "part": pa.array([task.partitionId()] * len(sizes), pa.int32()),
            "file": pa.array([name] * len(sizes)), "offset": pa.array(first + np.cumsum(sizes) - sizes), "n_tokens": pa.array(sizes),
        })
    if writer is not None:
        writer.close()
        sink.close()


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write every document's ids, each followed by ``end_id``, into a new token folder.

    ``tokenizer`` is the path of a tokenizer file whose pieces never span white
    space; ``folder`` must be storage that all executors share. Documents lie
    in ascending id order, null ids first; a null or empty text is its end id
    alone; repeated rows are written as often as they occur. An empty table
    gives an empty index.
    """
    spark = docs.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    schema = f"id {ordered.schema['id'].dataType.simpleString()}, part int, file string, offset bigint, n_tokens bigint"
    index = ordered.mapInArrow(lambda b: _encode_partition(b, folder, tokenizer, end_id, length), schema)
    index.withColumnRenamed("id", id_col).write.parquet(f"{folder}/index")


def _read_partition(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, root = fs.FileSystem.from_uri(folder)
    name = reader = None
    for batch in batches:
        found = []
        for file, offset, size in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "n_tokens"))):
            if file != name:
                name, reader, held = file, ipc.open_file(system.open_input_file(f"{root}/{file}")), {}
                length = reader.schema.field("ids").type.list_size
            step = BATCH_SEQUENCES * length
            needed = range(offset // step, (offset + size - 1) // step + 1)
            held = {k: held[k] if k in held else reader.get_batch(k).column("ids").flatten().to_numpy() for k in needed}
            ids = np.concatenate([held[k] for k in needed]) if len(needed) > 1 else held[needed[0]]
            at = offset - needed[0] * step
            found.append(ids[at : at + size].astype("<u4").tobytes())
        kept = batch.drop_columns(["file", "offset"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.binary())], names=[*kept.schema.names, "ids"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token folder: its id, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it. ``ids`` holds the
    ids as read from the files, as little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    id_col = index.columns[0]
    # One row per file; files are as many as the writing job had partitions.
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    placed = index.join(before, "part").select(id_col, "file", "offset", "n_tokens", (F.col("before") + F.col("offset")).alias("start"))
    kind = index.schema[id_col].dataType.simpleString()
    return placed.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(
        lambda b: _read_partition(b, folder), f"`{id_col}` {kind}, n_tokens bigint, start bigint, ids binary"
    )
