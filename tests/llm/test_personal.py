"""Personal data against plain regular expressions; all names, numbers and addresses are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tablier.llm.personal import BASIC, find_personal, listed, mask_personal, mask_text, personal_spans
from tests.llm.rows import ODD_TEXTS, table


def luhn(digits):
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        d *= 1 + k % 2
        total += d - 9 * (d > 9)
    return total % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def by_forms(text):
    return [(k, *m.span()) for k, (form, valid) in FORMS.items() for m in re.finditer(form, text or "") if valid(m.group())]


def basic(text):
    return [span[:3] for span in personal_spans(text) if span[3]]


# Luhn-valid test numbers of card makers, and others that fail one check each.
WRITTEN = [
    "ann.b+c@mail1.example.com", "a@b", "@x.y", "a@@b.cc", "a@b.c@d.ee", "a@b@c.dd", "x.@-.-..a", "10.0.0.255", "10.0.0.256", "1.2.3.4.5.6.7.8.9", "1.2.3",
    "0001.02.3.4", "1..2.3.4.5", "9.1.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111 7", "5 5 5 5 5 5 5 5 5 5 5 5 4 4 4 4", "4111  1111 1111 1111",
    "+1 (743) 555-3824", "+12", "+1(2)3 4.5-6-7 8)", "++1 234 567 89+1 234 567 890", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "1" * 4000 + ".2.3.4",
]


@pytest.mark.parametrize("text", WRITTEN)
def test_written_forms(text):
    assert basic(text) == by_forms(text)
    assert basic(f"é {text}\n{text}") == by_forms(f"é {text}\n{text}")


def test_random_strings():
    pick = random.Random(5)
    parts = ["@", ".", "-", " ", "+", "(", ")", "%", "a", "Z", "é", "_", "\n", "1", "25", "4111111111111111", "10.0.0.1", "b.co", "+49 30 1234567"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randrange(1, 16)))
        assert basic(text) == by_forms(text), text


@pytest.mark.parametrize("text, kind, value", [
    ("write to ann (at) example (dot) org now", "email", "ann (at) example (dot) org"),
    ("https://ann:pa55@host.example.org/x", "login", None),
    ("ssh://root:x@h/", "login", "root:x"),
    ("see http://[2001:db8::7]/a", "ip", "2001:db8::7"),
    ("IBAN: GB82 WEST 1234 5698 7654 32 PLEASE", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("IBAN GB83 WEST 1234 5698 7654 32", None, None),
    ("Account no. 12-345-678.", "account", "12-345-678"),
    ("token = \"04dbebab91ab85687d33\"", "secret", "04dbebab91ab85687d33"),
    ("token = something", None, None),
    ("http://[nothing]/ and (at) home", None, None),
])
def test_announced_kinds(text, kind, value):
    found = [(k, text[a:b]) for k, a, b, is_basic in personal_spans(text) if not is_basic]
    # A login that is also part of a basic e-mail address isn't listed again.
    assert found == ([(kind, value)] if value else [])


def test_spans_and_masks_of_a_table(spark):
    texts = ODD_TEXTS + ["a@b.cc " * 20_000, "+1 234 567 8901 token: abcdef123456", "+1 234 567 8901 token: abcdef123456"]
    docs = table(spark, texts).withColumn("id", F.lit("kept")).withColumn("spans", F.lit(1))
    got = {r["doc_id"]: r["all"] for r in find_personal(docs).select("doc_id", listed(F.col("spans")).alias("all")).collect()}
    assert got == {i: ",".join(f"{k}:{a}:{b}" for k, a, b, _ in personal_spans(t)) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in mask_personal(docs).collect()} == dict(enumerate(map(mask_text, texts)))
    assert mask_personal(docs).columns == docs.columns
    assert mask_text(texts[-1]) == "[phone] token: [secret]"


def test_empty_table_and_null_ids(spark):
    assert find_personal(table(spark, [])).count() == 0
    rows = find_personal(table(spark, ["a@b.cc", "a@b.cc", None], [None, None, 1])).collect()
    assert sorted(len(r["spans"]) for r in rows) == [0, 1, 1]
    assert BASIC == ("email", "ip", "card", "phone")
