"""Landed report responses: usability, and their records as rows.

A response is usable when its HTTP status is 200 and its body is exactly one
JSON object. Its records are the object members of its ``data`` list.

Body text is parsed by a small Python helper inside ``mapInPandas``: Spark
partitions the responses and each task parses its own bodies. Python's parser
keeps every number exactly as written (``1.50`` stays ``1.50``) and rejects
trailing text, which Spark's JSON reader would normalise or accept. All
further work on the rows is native Spark.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence
from itertools import islice

from pyspark import cloudpickle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.session import small_batches

REASON_STATUS = "status"
REASON_UNREADABLE = "unreadable"
REASON_NO_DATA = "no_data"

_META = ["response_id", "report_kind", "fetched_at"]

# Rows that a task gathers before it hands them on; a body may hold many thousands of records.
ROWS_AT_ONCE = 2000

# The parsers below run inside Python workers. Shipping this module by value
# means executors need nothing installed beyond PySpark itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name):
    raise ValueError(f"not a JSON number: {name}")


def parse_body(body):
    """``(reason, records)`` of a body: reason is None, 'unreadable' or 'no_data'."""
    if body is None:
        return REASON_UNREADABLE, None
    try:
        obj = json.loads(body, parse_float=str, parse_int=str, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return REASON_UNREADABLE, None
    if not isinstance(obj, dict):
        return REASON_UNREADABLE, None
    data = obj.get("data")
    if not isinstance(data, list):
        return REASON_NO_DATA, None
    return None, data


def value_text(v):
    """Text of a JSON value: strings as is, numbers as written, true/false, NULL for null."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``reason``: NULL when usable with a data list, else why not.

    Reasons, first that applies: ``status`` (HTTP status not 200),
    ``unreadable`` (body not one JSON object), ``no_data`` (no ``data`` list).
    """
    cols = responses.columns

    def run(batches):
        for pdf in batches:
            reasons = []
            counts = []
            for status, body in zip(pdf["http_status"], pdf["body"]):
                if status != 200:
                    reasons.append(REASON_STATUS)
                    counts.append(None)
                    continue
                reason, data = parse_body(body)
                reasons.append(reason)
                counts.append(None if data is None else len(data))
            out = pdf.drop(columns=["body"])
            out["reason"] = reasons
            out["records"] = counts
            yield out

    small_batches(responses.sparkSession)
    schema = responses.drop("body").schema.add("reason", "string").add("records", "long")
    return responses.mapInPandas(run, schema).select(*[c for c in cols if c != "body"], "reason", "records")


PARSED_SCHEMA = (
    "response_id bigint, report_kind string, fetched_at timestamp_ntz, http_status int, reason string, records int, "
    "record_no int, fields map<string, string>"
)


def _rows(frames):
    """Rows of ``PARSED_SCHEMA`` for the responses in ``frames``."""
    for pdf in frames:
        for r_id, kind, at, status, body in pdf.itertuples(index=False):
            reason, data = parse_body(body) if status == 200 else (REASON_STATUS, None)
            yield r_id, kind, at, status, reason, None if data is None else len(data), None, None
            for i, item in enumerate(data or ()):
                if isinstance(item, dict):
                    yield r_id, kind, at, status, None, None, i, {k: value_text(v) for k, v in item.items()}


def parse_frames(frames):
    """The rows of the responses in ``frames``, a limited number at a time."""
    import pandas as pd

    rows = _rows(frames)
    while some := list(islice(rows, ROWS_AT_ONCE)):
        out = pd.DataFrame(some, columns=[*_META, "http_status", "reason", "records", "record_no", "fields"])
        yield out.astype({"fetched_at": "datetime64[us]", "records": "Int32", "record_no": "Int32"})


def parse_responses(responses: DataFrame) -> DataFrame:
    """All that later steps need of the responses, each body parsed once.

    Every response has a row of its own with ``reason`` and ``records`` as
    ``classify_responses`` gives them, and one more row for each record that is
    an object: its place in the list (from 0) and its fields as text.
    """
    small_batches(responses.sparkSession)
    return responses.select(*_META, "http_status", "body").mapInPandas(parse_frames, PARSED_SCHEMA)


def parsed(responses: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Responses of some kinds, parsed now unless they already are."""
    chosen = responses.where(F.col("report_kind").isin(list(kinds))) if kinds else responses
    return chosen if "fields" in responses.columns else parse_responses(chosen)


def scan_fields(responses: DataFrame, kinds: Sequence[str] | None = None, fields: Sequence[str] | None = None) -> DataFrame:
    """One row per member of every record of usable responses.

    Columns: response_id, report_kind, fetched_at, record_no (0-based
    position in the list), field, value (text as written). A missing member
    gives no row; list elements that are not objects give none either.
    """
    rows = parsed(responses, kinds).where("record_no IS NOT NULL").select(*_META, "record_no", F.explode("fields").alias("field", "value"))
    return rows.where(F.col("field").isin(list(fields))) if fields else rows


def scan_records(responses: DataFrame, kinds: Sequence[str] | None, fields: Sequence[str]) -> DataFrame:
    """One row per record of usable responses, with ``fields`` as text columns.

    Columns: response_id, report_kind, fetched_at, record_no, then one column
    per field, named as the field with points turned into underscores
    (``OpenDate.Typed`` becomes ``OpenDate_Typed``). A missing member or
    JSON null is NULL.
    """
    rows = parsed(responses, kinds).where("record_no IS NOT NULL")
    return rows.select(*_META, "record_no", *[F.col("fields")[f].alias(column_name(f)) for f in fields])


def column_name(field: str) -> str:
    """Column name of a report field: points become underscores."""
    return field.replace(".", "_")
