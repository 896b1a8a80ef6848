"""Groups of equal texts against a plain dictionary of normalised texts."""

import hashlib
import re

from pyspark.sql import functions as F

from tablier.llm.exact_dedup import exact_groups
from tests.llm.rows import ODD_TEXTS, prose, table


def expected(rows):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for i, text in rows:
        groups.setdefault(plain(text), []).append(i)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        for n, i in enumerate(sorted(ids, key=lambda i: (i is None, i or 0))):
            out.append((i, keep, len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def got(df):
    return sorted(map(tuple, df.collect()), key=repr)


def texts():
    long = prose(900, 1)
    near = long[:-1] + "!"
    return ODD_TEXTS + [long, long.replace(" ", "\n\t"), near, long + " x", prose(300, 2), prose(300, 2)] + ["same"] * 40


def test_groups_equal_texts(spark):
    rows = list(enumerate(texts()))
    assert got(exact_groups(table(spark, [t for _, t in rows]), block_chars=64)) == expected(rows)


def test_hashes_shared_by_different_blocks_do_not_join_them(spark):
    rows = list(enumerate(texts()))
    found = exact_groups(table(spark, [t for _, t in rows]), block_chars=64, fingerprint=lambda c: F.xxhash64(F.length(c)))
    assert got(found) == expected(rows)


def test_repeated_rows_null_ids_and_other_columns(spark):
    long = prose(200, 3)
    rows = [(1, long), (1, long), (1, "b"), (None, "b"), (None, None), (2, "c"), (2, "c"), (3, long)]
    docs = table(spark, [t for _, t in rows], [i for i, _ in rows]).withColumn("id", F.lit(0)).withColumn("name", F.lit("x"))
    assert got(exact_groups(docs, block_chars=64)) == expected(rows)


def test_empty_table(spark):
    assert exact_groups(table(spark, [])).count() == 0
