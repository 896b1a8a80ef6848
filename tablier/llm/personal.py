"""Personal data found by expanding anchors.

One pass of an Aho-Corasick automaton over a text finds the few places where
personal data can stand: at-signs, URL schemes, words such as ``IBAN`` or
``token``, and digits beside digits. From each place a small parser expands to
both sides and checks what it finds, so most of a text is read only once.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablier.llm.words import slices

# Kinds in the order in which spans are listed: the basic ones, then those that words announce.
BASIC = ("email", "ip", "card", "phone")
ANNOUNCED = ("login", "account", "iban", "secret")
KINDS = BASIC + ANNOUNCED

DIGITS = "0123456789"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
FOUR_PARTS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
LONG_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Words that announce an identifier, in lower case.
ACCOUNT_WORDS = ("account", "acct", "konto", "cuenta", "compte")
SECRET_WORDS = ("token", "secret", "password", "passwd", "api key", "api_key", "api-key", "apikey", "access_key", "private_key")

ACCOUNT = re.compile(r"(?:[ \t]*(?:number|num|no|nr|n°|#)\.?)?[ \t]*[:=]?[ \t]*([0-9](?:[ -]?[0-9]){5,19})(?![0-9A-Za-z])", re.I)
IBAN = re.compile(r"[ \t]*[:=]?[ \t]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
SECRET = re.compile(r"[\"']?[ \t]*[:=][ \t]*[\"']?([A-Za-z0-9_+/.~-]{8,}=*)")
LOGIN = re.compile(r"([^\s/?#@:]+:[^\s/?#@]+)@")
BRACKETED = re.compile(r"\[([0-9A-Fa-f:.]{2,45})\]")
SPELLED_DOMAIN = re.compile(r" ?([A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]+)+)")


@dataclass
class Found:
    """Spans of one text: ``kind -> [(start, end)]``, and how far each kind has been read."""

    basic: dict[str, list[tuple[int, int]]] = field(default_factory=lambda: {k: [] for k in BASIC})
    added: set[tuple[str, int, int]] = field(default_factory=set)
    read: dict[str, int] = field(default_factory=lambda: dict.fromkeys(BASIC, 0))


def _local_part(text: str, end: int, least: int) -> int:
    """Where the mailbox name that ends at ``end`` begins."""
    start = end
    while start > least and text[start - 1] in LOCAL_PART:
        start -= 1
    return start


def _email(text: str, at: int, found: Found) -> None:
    start = _local_part(text, at, found.read["email"])
    if start < at and (domain := DOMAIN.match(text, at + 1)):
        found.basic["email"].append((start, domain.end()))
        found.read["email"] = domain.end()


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _ip(text: str, at: int, found: Found) -> None:
    """Addresses in the chain of dotted numbers around ``at``, four numbers each."""
    if at < found.read["ip"]:
        return
    start = at
    while start > found.read["ip"] and text[start - 1] in DIGITS:
        start -= 1
    end = DOTTED.match(text, start).end()
    found.read["ip"] = end
    for four in FOUR_PARTS.finditer(text, start, end):
        if all(map(_small, four.group().split("."))):
            found.basic["ip"].append(four.span())


def _passes_luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(number)]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def _card(text: str, at: int, found: Found) -> None:
    # The first two digits of a number are met first, so it begins here.
    if at < found.read["card"]:
        return
    end = LONG_NUMBER.match(text, at).end()
    found.read["card"] = end
    if end - at < 16:
        return
    number = text[at:end].replace(" ", "").replace("-", "")
    if 16 <= len(number) <= 19 and _passes_luhn(number):
        found.basic["card"].append((at, end))


def _phone(text: str, at: int, found: Found) -> None:
    if (number := PHONE.match(text, at)) and 8 <= sum(c in DIGITS for c in number.group()) <= 15:
        found.basic["phone"].append(number.span())


def _scheme(text: str, after: int, found: Found) -> None:
    """A login before the host of a URL, and a host written as an IPv6 address."""
    host = after
    if login := LOGIN.match(text, after):
        found.added.add(("login", *login.span(1)))
        host = login.end()
    if address := BRACKETED.match(text, host):
        try:
            ipaddress.IPv6Address(address.group(1))
        except ValueError:
            return
        found.added.add(("ip", *address.span(1)))


def _spelled_email(text: str, at: int, after: int, found: Found) -> None:
    """An address that writes ``(at)`` for its at-sign."""
    end = at - (text[at - 1 : at] == " ")
    start = _local_part(text, end, 0)
    if start < end and (domain := SPELLED_DOMAIN.match(text, after)):
        found.added.add(("email", start, domain.end()))


def _account(text: str, after: int, found: Found) -> None:
    if number := ACCOUNT.match(text, after):
        found.added.add(("account", *number.span(1)))


def _iban(text: str, after: int, found: Found) -> None:
    """The longest account number after the word whose check digits are right."""
    if not (number := IBAN.match(text, after)):
        return
    start, end = number.span(1)
    while end - start >= 15:
        plain = text[start:end].replace(" ", "")
        if len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            found.added.add(("iban", start, end))
            return
        # Words in capitals may follow the number.
        end = text.rfind(" ", start, end)


def _secret(text: str, after: int, found: Found) -> None:
    value = SECRET.match(text, after)
    if value and any(c in DIGITS for c in value.group(1)) and any(c.isalpha() for c in value.group(1)):
        found.added.add(("secret", *value.span(1)))


@cache
def _anchors():
    """The automaton; each anchor has its length and the parser that expands it."""
    import ahocorasick

    machine = ahocorasick.Automaton()
    # An anchor can announce several kinds.
    parsers: dict[str, list] = {"@": [lambda t, a, b, f: _email(t, a, f)]}
    parsers["://"] = [lambda t, a, b, f: _scheme(t, b, f)]
    for a in DIGITS:
        parsers["+" + a] = [lambda t, a, b, f: _phone(t, a, f)]
        for b in DIGITS:
            parsers[f"{a}.{b}"] = [lambda t, a, b, f: _ip(t, a, f)]
            for between in ("", " ", "-"):
                parsers[a + between + b] = [lambda t, a, b, f: _card(t, a, f)]
    for word in ("(at)", "[at]"):
        parsers[word] = parsers[word.upper()] = [lambda t, a, b, f: _spelled_email(t, a, b, f)]
    named = [(ACCOUNT_WORDS, _account), (("iban",), _iban), (SECRET_WORDS, _secret)]
    for words, parse in named:
        for word in words:
            for written in {word, word.upper(), word.capitalize()}:
                parsers.setdefault(written, []).append(lambda t, a, b, f, parse=parse: parse(t, b, f))
    for anchor, expand in parsers.items():
        machine.add_word(anchor, (len(anchor), expand))
    machine.make_automaton()
    return machine


def personal_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """Personal data in a text: ``kind, start, end, basic``, by kind and start.

    Positions count code points; ``end`` is exclusive. Spans that are not
    basic are left out where they touch a basic one or an earlier one.
    """
    if not text:
        return []
    found = Found()
    for last, (length, parsers) in _anchors().iter(text):
        for expand in parsers:
            expand(text, last + 1 - length, last + 1, found)
    spans = [(kind, *span, True) for kind in BASIC for span in found.basic[kind]]
    taken = bytearray(len(text) if found.added else 0)
    for _, start, end, _ in spans if found.added else ():
        taken[start:end] = b"x" * (end - start)
    for kind, start, end in sorted(found.added, key=lambda s: (s[1], -s[2], s[0])):
        if not any(taken[start:end]):
            spans.append((kind, start, end, False))
            taken[start:end] = b"x" * (end - start)
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("basic", pa.bool_())])


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.name for f in SPAN]
    for batch in slices(batches):
        spans = [[dict(zip(names, span)) for span in personal_spans(text)] for text in batch.column("text").to_pylist()]
        yield pa.record_batch({"id": batch.column("id"), "spans": pa.array(spans, pa.list_(SPAN))})


def find_personal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text: ``id_col, spans``.

    ``spans`` lists ``kind, start, end, basic``. Basic kinds follow fixed forms:
    e-mail addresses, IPv4 addresses, card numbers with a right check digit and
    international phone numbers. Others are added where a word or a URL scheme
    announces them: logins, account numbers, IBANs, secrets, IPv6 addresses and
    e-mail addresses written with ``(at)``. Null and empty texts have an empty
    list. Repeated rows and null ids give one row each; other columns of
    ``docs`` are not read.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    schema = f"id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, basic: boolean>>"
    return narrow.mapInArrow(_find, schema).withColumnRenamed("id", id_col)


def mask_text(text: str | None) -> str | None:
    """The text with each piece of personal data replaced by its kind, such as ``[email]``."""
    if not text:
        return text
    parts, at = [], 0
    # Spans of different basic kinds may overlap; they are masked as one.
    for kind, start, end, _ in sorted(personal_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with personal data in ``text_col`` masked; null texts stay null."""
    place = docs.columns.index(text_col)

    def masked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = pa.array(map(mask_text, batch.column(text_col).to_pylist()), batch.schema.field(text_col).type)
            yield batch.set_column(place, batch.schema.field(text_col), texts)

    return docs.mapInArrow(masked, docs.schema)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
