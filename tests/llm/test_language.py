"""Languages told apart on held-out texts; rules for texts that have none."""

from tablier.llm import language
from tests.llm.rows import table

WORDS = {"en": "the of and that with from which there their would", "de": "der die und nicht mit sich auch werden einer durch", "fr": "le les des dans pour que une avec sont cette"}


def texts(lang, start, n):
    words = WORDS[lang].split()
    return [" ".join(words[(i * i + k * 7 + i * k) % 10] for i in range(30)) for k in range(start, start + n)]


def test_held_out_texts(spark):
    known = [(t, lang) for lang in WORDS for t in texts(lang, 0, 40)] + [(None, "en"), ("x y", None)]
    samples = language.language_samples(spark.createDataFrame(known, "text string, lang string"))
    assert sorted(samples) == sorted(WORDS)
    fresh = [(t, lang) for lang in WORDS for t in texts(lang, 100, 20)]
    rows = language.identify(table(spark, [t for t, _ in fresh]), samples).collect()
    right = sum(r["lang_pred"] == fresh[r["doc_id"]][1] for r in rows)
    assert right >= 0.95 * len(fresh)


def test_texts_without_letters_and_empty_tables(spark):
    samples = {"en": b"the of and", "de": b"der die und"}
    rows = {r["doc_id"]: r["lang_pred"] for r in language.identify(table(spark, [None, "", "12 !?", "é"]), samples).collect()}
    assert [rows[i] for i in range(3)] == ["und"] * 3 and rows[3] in samples
    assert language.identify(table(spark, []), samples).count() == 0
