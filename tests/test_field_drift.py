"""Field types of order messages against a parse of every message by Python's JSON module."""

from __future__ import annotations

import json

from shoplane.plans import stream
from shoplane.streaming import checks

KINDS = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
EXPECTED = {"order_id": "number", "product": "string", "category": "string", "price": "number", "quantity": "number"}


def counted(messages):
    found = {}
    for value, time in messages:
        try:
            fields = json.loads(bytes(value or b"").decode())
        except ValueError:
            continue
        if isinstance(fields, dict):
            kinds = {**{f: "missing" for f in EXPECTED}, **{f: KINDS[type(v)] for f, v in fields.items()}}
            for key in kinds.items():
                n, first, last = found.get(key, (0, time, time))
                found[key] = (n + 1, min(first, time), max(last, time))
    return {(*key, EXPECTED.get(key[0]) == key[1], *values) for key, values in found.items()}


def test_stored_messages(spark, sf001, odd):
    for tables in (sf001, odd):
        messages = spark.read.parquet(f"{tables}/order_messages.parquet").select("value", "timestamp").collect()
        assert set(map(tuple, stream.message_field_drift(spark, tables).collect())) == counted(messages)


def test_odd_messages(spark):
    # Made-up payloads: repeated and nested names, other spellings, all JSON types, and no objects.
    payloads = ['{"order_id": 1, "order_id": "2", "a.b": [1], "o": {"order_id": 1}, "t": true, "price": 1e3}', "{}", "[]", "1", "", None,
                '{"Order_ID": 1, "price": null, "quantity": 12345678901234567890123}', '{"a": 1} {"a": 1}', '{"": 1.5}', '{"a": 1']
    rows = spark.createDataFrame([(None if p is None else p.encode(), i) for i, p in enumerate(payloads)], "value binary, n int").selectExpr(
        "value", "timestamp_seconds(n) as timestamp")
    assert set(map(tuple, checks.field_drift(rows).collect())) == counted(map(tuple, rows.collect()))
    assert checks.field_drift(rows.where("false")).count() == 0
