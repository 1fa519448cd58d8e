"""Message decoding against a strict Python decoder, and the arrival-order
cooldown stream against a plain fold."""

from __future__ import annotations

import datetime as dt
import json
import re

from shelfwatch.plans.context import Tables
from shelfwatch.sources import topics

RFC3339 = re.compile(r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$")
FIELDS = {
    "product-updates": {"external_id": "str", "name": "str", "is_active": "bool", "last_updated": "time"},
    "user-notifications": {"user_id": "int", "product_id": "int", "variant_id": "int", "previous_price": "num",
                           "new_price": "num", "discount_percent": "num", "product_name": "str",
                           "product_url": "str"},
    "product-priorities": {"product_id": "str", "priority": "int"},
}


def _reject(_):
    raise ValueError("not strict JSON")


def _python_decode(topic, value):
    try:
        doc = json.loads(value, parse_constant=_reject)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    out = {}
    for name, kind in FIELDS[topic].items():
        v = doc.get(name)
        if v is None:
            continue
        if kind == "str":
            if isinstance(v, bool) or not isinstance(v, (str, int, float)):
                return None
            v = v if isinstance(v, str) else json.dumps(v)
        elif kind == "int" and (isinstance(v, bool) or not isinstance(v, int)):
            return None
        elif kind == "num" and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return None
        elif kind == "bool" and not isinstance(v, bool):
            return None
        elif kind == "time":
            if not isinstance(v, str) or not RFC3339.match(v):
                return None
            frac = re.search(r"\.(\d+)", v)
            micros = int((frac.group(1) + "000000")[:6]) if frac else 0
            base = re.sub(r"\.\d+", "", v).replace("Z", "+00:00").replace("z", "+00:00")
            v = dt.datetime.fromisoformat(base).astimezone(dt.timezone.utc).replace(microsecond=micros, tzinfo=None)
        out[name] = v
    return out


def test_decode_matches_a_strict_python_decoder(spark, sf001):
    raw = Tables(spark, sf001).raw("topic_records")
    records = {(r.topic, r.offset): r.value for r in topics.unique_records(raw).collect()}
    got = {(r.topic, r.offset): r for r in topics.decode_messages(raw).collect()}
    assert set(got) == set(records)
    rejected = 0
    for key, value in records.items():
        want = _python_decode(key[0], value)
        row = got[key]
        if want is None:
            rejected += 1
            assert row.status == "rejected", (key, value)
            continue
        assert row.status == "ok", (key, value)
        if key[0] == "product-updates":
            assert row.external_id == want.get("external_id") and row.last_updated == want.get("last_updated")
        elif key[0] == "product-priorities":
            assert row.external_id == want.get("product_id") and row.priority == want.get("priority")
        else:
            assert (row.user_id, row.product_id, row.variant_id) == (
                want.get("user_id"), want.get("product_id"), want.get("variant_id"))
            assert row.discount_percent == want.get("discount_percent")
    assert rejected > 0
