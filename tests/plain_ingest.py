"""A plain-Python, one-record-at-a-time statement of the ingest rules.

Tests run it over small inputs and compare with the Spark transform.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import math

_ALPHABET = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=")


def _b64(data: str) -> bytes:
    cleaned = "".join(c for c in data if c in _ALPHABET)
    return base64.b64decode(cleaned)


def _points_text(value):
    if isinstance(value, bool) or value is None or isinstance(value, (list, dict)):
        return None
    return str(value)


def _float(text: str):
    try:
        return float(text)
    except ValueError:
        return None


def ingest(record_id, data, arrival_ts: dt.datetime):
    """(record_id, result, error_type, processing_date, payload_obj, data)."""
    day = arrival_ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d") if arrival_ts.tzinfo else arrival_ts.strftime("%Y-%m-%d")
    rid = record_id if record_id is not None else "unknown"

    def fail(kind):
        return (rid, "ProcessingFailed", kind, None, None, data if data is not None else "")

    if record_id is None or data is None:
        return fail("envelope")
    try:
        text = _b64(data).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return fail("encoding")
    try:
        obj = json.loads(text)
    except ValueError:
        return fail("json")
    if not isinstance(obj, dict):
        return fail("json")
    if "Puntos" in obj:
        t = _points_text(obj["Puntos"])
        v = None if t is None else _float(t.replace(",", ""))
        if v is None:
            return fail("number")
        obj["Puntos"] = v
    obj["processing_date"] = day
    return (rid, "Ok", None, day, obj, None)


def same_json(a, b) -> bool:
    """Equality of parsed JSON values, with NaN equal to NaN."""
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_json(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_json(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    return a == b


def decode_stage(record_id, data):
    """(failure, text) of the decode steps alone."""
    text = None
    if data is not None:
        try:
            text = _b64(data).decode("utf-8")
        except (binascii.Error, UnicodeDecodeError, ValueError):
            text = None
    if record_id is None or data is None:
        return "envelope", text
    if text is None:
        return "encoding", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "json", text
    if not isinstance(obj, dict):
        return "json", text
    return None, text


def points_text(obj):
    """(has, raw text, float or None) of the payload's points key."""
    if "Puntos" not in obj:
        return False, None, None
    v = obj["Puntos"]
    if v is None:
        raw = None
    elif isinstance(v, bool):
        raw = "true" if v else "false"
    elif isinstance(v, (list, dict)):
        raw = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    else:
        raw = v if isinstance(v, str) else json.dumps(v)
    t = _points_text(v)
    return True, raw, (None if t is None else _float(t.replace(",", "")))


def json_kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def combine_kinds(kinds):
    k = {x for x in kinds if x != "null"}
    if "number" in k and "integer" in k:
        k.discard("integer")
    if not k:
        return None
    return next(iter(k)) if len(k) == 1 else "mixed"
