"""Encoding, decoding, counting and token files against the tokenizer libraries."""

import os
import zlib

import numpy as np
import pytest

from tablier.llm import encoding, token_counts, token_files
from tablier.session import scratch_dir
from tests.llm.rows import ODD_TEXTS, prose, table

TEXTS = ODD_TEXTS + [prose(4000, 1), "x" * 3000, "Ab, cd. " * 50, "(a.) b.., c,."]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(path(name)).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_counts_equal_the_library(spark):
    rows = token_counts.count_tokens(table(spark, TEXTS), path("byte_bpe_50k.json")).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == dict(enumerate(map(len, library_ids("byte_bpe_50k.json"))))
    assert {r["doc_id"]: r["n_bytes"] for r in rows} == {i: len((t or "").encode()) for i, t in enumerate(TEXTS)}


def test_encoding_round_trip(spark):
    ranks = path("byte_bpe_50k.tiktoken")
    rows = encoding.decode(encoding.encode(table(spark, TEXTS), ranks), ranks).collect()
    assert sorted(encoding.round_trip(table(spark, TEXTS), ranks).collect()) == sorted(rows)
    library = encoding._encoding(ranks)
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


@pytest.mark.parametrize("most", [1, 7, 100])
def test_long_texts_are_cut_where_no_piece_is_divided(most):
    library = encoding._encoding(path("byte_bpe_50k.tiktoken"))
    for text in filter(None, TEXTS):
        cut = list(encoding.parts(text, most))
        assert "".join(cut) == text
        assert [i for part in cut for i in library.encode_ordinary(part)] == library.encode_ordinary(text)


def test_token_files_round_trip(spark):
    folder = scratch_dir(spark, "token-files-test")
    token_files.write_tokens(table(spark, TEXTS), folder, path("word_bpe_49k.json"), 2, length=16)
    rows = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r["doc_id"])
    start = 0
    for row, ids in zip(rows, library_ids("word_bpe_49k.json"), strict=True):
        whole = np.array([*ids, 2], "<u4").tobytes()
        assert (row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (start, len(ids) + 1, zlib.crc32(whole))
        start += len(ids) + 1


def test_sequences_are_equally_long_and_masked(spark):
    import pyarrow as pa
    from pyarrow import fs

    folder = scratch_dir(spark, "token-files-mask")
    token_files.write_tokens(table(spark, TEXTS).coalesce(1), folder, path("word_bpe_49k.json"), 2, length=16)
    system, root = fs.FileSystem.from_uri(folder)
    files = [f.path for f in system.get_file_info(fs.FileSelector(root)) if f.path.endswith(".arrow")]
    real = 0
    for file in files:
        with pa.memory_map(file) as source:
            reader = pa.ipc.open_file(source)
            sizes = [reader.get_batch(i).num_rows for i in range(reader.num_record_batches)]
            assert set(sizes[:-1]) <= {token_files.BATCH_SEQUENCES}
            table_ = reader.read_all()
            assert table_.schema.field("ids").type.list_size == table_.schema.field("mask").type.list_size == 16
            real += sum(sum(m) for m in table_["mask"].to_pylist())
    assert real == sum(len(ids) + 1 for ids in library_ids("word_bpe_49k.json"))


def test_empty_tables(spark):
    empty, folder = table(spark, []), scratch_dir(spark, "token-files-empty")
    token_files.write_tokens(empty, folder, path("word_bpe_49k.json"), 2)
    assert token_files.read_tokens(spark, folder).count() == 0
    assert encoding.encode(empty, path("byte_bpe_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(empty, path("byte_bpe_50k.json")).count() == 0
