"""A toxicity model learned from made-up texts with made-up insults, and odd rows."""

import random

from tablier.llm import toxicity
from tests.llm.rows import ODD_TEXTS, prose, table

# Invented for the test; they stand for insults.
INSULTS = ["zorgblat", "mufflewit", "grubnak"]


def examples(first, n):
    texts = [prose(60, first + k) for k in range(n)]
    return [t if k % 2 else t.replace(" ", f" {INSULTS[k % 3]} ", 1) for k, t in enumerate(texts)], [1 - k % 2 for k in range(n)]


def model():
    texts, toxic = examples(0, 200)
    return toxicity.fit_texts([t for t, y in zip(texts, toxic) if y], [t for t, y in zip(texts, toxic) if not y])


def test_held_out_texts_and_disguised_insults(spark):
    texts, toxic = examples(1000, 60)
    plain = prose(50, 5000)
    texts += [f"{plain} {w}" for w in ("zorgbblat", "z-o-r-g-b-l-a-t", "m u f f l e w i t", "GRUBNAK!", "grubbnak")]
    found = {r["doc_id"]: r["score"] >= 0.3 for r in toxicity.score(table(spark, texts), model()).collect()}
    assert [found[i] for i in range(len(texts))] == [bool(y) for y in toxic] + [True] * 5


def test_odd_rows_and_filter(spark):
    docs, fitted = table(spark, ODD_TEXTS + ["a mufflewit"]), model()
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, fitted).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == docs.count()
    kept = toxicity.without_toxic(docs, fitted, 0.3)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert toxicity.score(table(spark, []), fitted).count() == 0


def test_no_labels_call_nothing_toxic(spark):
    fitted = toxicity.fit(spark.createDataFrame([("a", None), (None, 1)], "text string, toxic int"))
    assert toxicity.score(table(spark, ["a b"]), fitted).first()["score"] < 0.3


def test_many_unlike_insults_and_rare_inflected_ones():
    # All words here are invented for the test; clean ones are made of the same letters as insults.
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abdefgiklmnoprstuvz", k=7))
    insults, usual = [word() for _ in range(45)], [word() for _ in range(400)]
    text = lambda *more: " ".join([*pick.choices(usual, k=40), *more])
    endings = ["en", "ov", "ita", "us", "ym", "ark", "esh", "ilo", "upt", "oda", "ews", "ibe"]
    said = insults * 20 + [f"drolqek{e}" for e in endings] * 2
    fitted = toxicity.fit_texts([text(w) for w in said], [text() for _ in range(1000)])
    assert [w for w in [*insults, "drolqekova", "drolqekip"] if fitted.margins([w])[0] <= 0] == []
    assert (fitted.margins(usual) > 0).mean() < 0.01


def test_norms_of_landmarks_are_computed_once(monkeypatch):
    fitted, plain = model(), ["garden", "window"]
    before, calls, own = fitted.margins(plain), [], toxicity._self_kernel
    monkeypatch.setattr(toxicity, "_self_kernel", lambda words: calls.append(len(words)) or own(words))
    assert fitted.margins(plain).tolist() == before.tolist() and not calls
