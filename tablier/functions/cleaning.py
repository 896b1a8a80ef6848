"""Cleansing expressions over whole columns.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and need no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablier.schemas import MONEY, NO_DISCOUNT

# Unicode white space, plus the separators Python also treats as space.
_WS = r"[\s\x{1C}-\x{1F}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"
# An optional sign, digits with at most one point, and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_LOCAL_DATE = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}|[0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def blank_to_null(c) -> Column:
    """NULL for NULL, empty or all-white-space text, else the stripped text."""
    s = strip_ws(c)
    return F.when(s != "", s)


def local_date(c) -> Column:
    """Read ``d.m.yyyy`` or ``d.m.yy`` text as a date; anything else is NULL.

    Two-digit years 69-99 are 1969-1999 and 00-68 are 2000-2068.
    """
    s = strip_ws(c)
    ok = s.rlike(_LOCAL_DATE)
    day = F.regexp_extract(s, _LOCAL_DATE, 1)
    month = F.regexp_extract(s, _LOCAL_DATE, 2)
    year = F.regexp_extract(s, _LOCAL_DATE, 3)
    year4 = (
        F.when(F.length(year) == 4, year)
        .when(year.cast("int") >= 69, F.concat(F.lit("19"), year))
        .otherwise(F.concat(F.lit("20"), year))
    )
    text = F.concat_ws(".", day, month, year4)
    return F.when(ok, F.try_to_date(text, "d.M.yyyy"))


def decimal_text(c) -> Column:
    """Decimal value of plain number text (sign, digits, one point, exponent).

    NULL when the text is anything else, such as ``nan``, ``1_000`` or ``0x10``.
    """
    s = _col(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("decimal(38,10)"))


def money_text(c) -> Column:
    """Amount of plain number text, rounded half up to four decimals in one step.

    NULL for other text; an amount too large for ``decimal(18,4)`` fails the job.
    """
    s = _col(c)
    too_large = F.raise_error(F.concat(F.lit("amount too large: "), s)).cast(MONEY)
    return F.when(s.rlike(NUMBER_PATTERN), F.coalesce(s.try_cast(MONEY), too_large))


def local_number(c) -> Column:
    """Read an amount written with spaces, no-break spaces and decimal commas.

    Ordinary spaces and U+00A0 are deleted, commas become points; the rest must
    be a plain number. Blank or invalid text gives 0. Rounded to 4 decimals.
    """
    s = F.translate(F.translate(strip_ws(c), ",", "."), " \u00a0", "")
    return F.coalesce(money_text(s), F.lit(0).cast(MONEY))


def hour_label(c) -> Column:
    """Integer of the leading ASCII digits of a stripped label; 0 when none."""
    digits = F.regexp_extract(strip_ws(c), r"^([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))


def business_day(c) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``; NULL when not a date."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def discount_label(c) -> Column:
    """Stripped discount label; blank or NULL becomes the no-discount label."""
    return F.coalesce(blank_to_null(c), F.lit(NO_DISCOUNT))


def canonical_code(c) -> Column:
    """Canonical product code: stripped, leading zeros dropped, one char kept."""
    return F.regexp_replace(strip_ws(c), r"^0+(?=.)", "")


def phone_digits(c) -> Column:
    """Digits of a phone number; NULL when there are none."""
    d = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(d != "", d)


def minutes_between(later, earlier) -> Column:
    """Minutes from ``earlier`` to ``later`` with fractions; NULL if either is.

    Works on zone-less timestamps, so the session time zone never shifts it.
    """
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(60_000_000.0)


def whole_part(c) -> Column:
    """Text of a plain number's whole part: what follows the point is dropped, not rounded."""
    s, num = _col(c), decimal_text(c)
    digits = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    by_value = F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num)).cast("string")
    return F.when(s.rlike("[eE]"), by_value).when(s.rlike(NUMBER_PATTERN), F.when(digits == "", "0").otherwise(digits))


def measure_amount(c, *, count: bool = False, blank=0, strict: bool = True) -> Column:
    """Read a report measure: NULL or empty gives ``blank``; numbers round to 4 places.

    A count is truncated toward zero first (``3.9`` gives 3). With ``strict``,
    any other text, white space included, fails the job; otherwise it gives NULL.
    """
    raw = _col(c)
    s = strip_ws(raw)
    value = money_text(whole_part(s) if count else s)
    if strict:
        value = F.when(value.isNull(), F.raise_error(F.concat(F.lit("not a number: "), raw))).otherwise(value)
    default = F.lit(blank).cast(MONEY) if blank is not None else F.lit(None).cast(MONEY)
    return F.when(raw.isNull() | (raw == ""), default).otherwise(value)


def timestamp_text(c) -> Column:
    """Zone-less timestamp from ``yyyy-mm-ddThh:mm:ss`` text with an optional fraction."""
    return _col(c).try_cast("timestamp_ntz")


def integer_text(c) -> Column:
    """Whole number from text such as ``1522`` or ``1522.0``; NULL otherwise."""
    return F.coalesce(_col(c).try_cast("bigint"), decimal_text(_col(c)).try_cast("bigint"))
