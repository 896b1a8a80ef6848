"""Every text job over whole small tables with nulls, repeats and odd texts: columns, row counts and rules."""

import zlib

import pytest

from tablier.llm import jobs

COLUMNS = {
    "exact_duplicates": {"doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "kept": "boolean", "text_sha256": "string"},
    "near_duplicates": {"doc_id": "bigint", "n_shingles": "bigint", "component_id": "bigint"},
    "quality_rules": {c: "bigint" for c in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")} | {"base_failed": "boolean", "kept": "boolean"},
    "source_mixture": {"doc_id": "bigint", "size": "bigint", "source_size": "bigint", "target": "double", "taken": "bigint"},
    "page_url_verdicts": {c: "string" for c in ("host", "path", "rule", "verdict")} | {"page_id": "bigint"},
    "token_file_round_trip": {c: "bigint" for c in ("doc_id", "start", "n_tokens", "ids_crc32")},
    "document_toxicity": {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"},
    "document_languages": {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"},
    "bpe_round_trip": {"doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"},
    "token_counts_by_document": {"doc_id": "bigint", "n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean"},
    "personal_data": {c: "bigint" for c in ("doc_id", "n_email", "n_ip", "n_card", "n_phone")} | {"base_sha256": "string", "spans": "string"},
}


@pytest.mark.parametrize("name", COLUMNS)
def test_job_gives_a_row_for_every_row(spark, odd, name):
    result = getattr(jobs, name)(spark, odd)
    assert COLUMNS[name].items() <= dict(result.dtypes).items()
    rows = result.collect()
    key = result.columns[0]
    table = spark.read.parquet(f"{odd}/{'pages' if key == 'page_id' else 'documents'}.parquet")
    assert sorted(str(r[key]) for r in rows) == sorted(str(r[key]) for r in table.select(key).collect())
    for row in map(lambda r: r.asDict(), rows):
        if "held_out" in row:
            assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        if "score" in row:
            assert 0 <= row["score"] <= 1
        if "predicted" in row:
            assert row["predicted"] == (row["score"] >= 0.3)
        if "over_limit" in row:
            assert row["over_limit"] == (row["n_tokens"] > 1024)
        if "base_failed" in row:
            assert row["base_failed"] == (row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"])
            assert not (row["kept"] and row["base_failed"])


def test_url_rules_of_the_job(spark, odd):
    """The longest rule decides whatever the labels say."""
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    for row in jobs.page_url_verdicts(spark, odd).collect():
        fitting = [
            rule for rule in rules
            if f".{row['host']}".endswith("." + rule.split("/")[0]) and row["path"].startswith(rule[rule.index("/"):])
        ]
        assert row["rule"] == max(fitting, key=len, default=None)
        assert not fitting or row["verdict"] == rules[row["rule"]]
