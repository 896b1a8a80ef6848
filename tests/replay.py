"""Plain-Python replays of report responses, applied one at a time in fetch order.

They state what the response jobs must produce without Spark, as a
brute-force check of the one-pass Spark plans.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

RUN_TS = dt.datetime(2026, 1, 1)
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def body_records(body):
    try:
        obj = json.loads(body, parse_float=str, parse_int=str, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "unreadable", None
    if not isinstance(obj, dict):
        return "unreadable", None
    if not isinstance(obj.get("data"), list):
        return "no_data", None
    return None, obj["data"]


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def applied(base, kinds):
    """(response, record_no, record) of usable responses of ``kinds`` in apply order."""
    rs = [r for r in table(base, "olap_responses") if r["report_kind"] in kinds and r["http_status"] == 200]
    rs.sort(key=lambda r: (r["fetched_at"], r["response_id"]))
    for r in rs:
        reason, data = body_records(r["body"])
        if reason:
            continue
        for i, rec in enumerate(data):
            if isinstance(rec, dict):
                yield r, i, {k: text(v) for k, v in rec.items()}


def amount(v, count=False, blank=Decimal(0)):
    if v is None or v == "":
        return blank
    s = v.strip()
    assert NUM.match(s), v
    d = Decimal(s)
    if count:
        d = Decimal(int(d))
    return d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def day(v):
    try:
        return dt.date.fromisoformat(v[:10])
    except (TypeError, ValueError):
        return None


def stamp(v):
    if v is None:
        return None
    try:
        return dt.datetime.fromisoformat(v)
    except ValueError:
        return None


def strip(v):
    return v.strip() if v is not None else None


def hour(v):
    m = re.match(r"^[0-9]+", v.strip())
    return int(m.group(0)) if m else 0
