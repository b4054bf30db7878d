"""Order stream: codec, layers, restarts and checks, against a strict Python decoder."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import assert_same_as_sql, rows_match
from shoplane.functions.codec import decode_order_messages, encode_order_messages
from shoplane.plans import stream as plans
from shoplane.sources.topic import message_file_source
from shoplane.streaming import checks
from shoplane.streaming.medallion import (CUMULATIVE, LATEST_BATCH, StreamLayout, catch_up, drain, read_gold, read_layer,
                                          run_medallion, run_until_stopped,
                                          start_gold, start_medallion, stop_all)

FIELDS = ["order_id", "product", "category", "price", "quantity"]


def _reject_constant(name):
    raise ValueError(name)


def strict_decode(value):
    """Decode one payload by the strict rules, independently of Spark."""
    if value is None:
        return (None,) * 5
    try:
        obj = json.loads(bytes(value).decode("utf-8", errors="replace"), parse_constant=_reject_constant)
    except ValueError:
        return (None,) * 5
    if not isinstance(obj, dict):
        return (None,) * 5

    def integer(v, bits):
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)
        return v if ok else None

    price = obj.get("price")
    price = float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None
    text = lambda v: v if isinstance(v, str) else None
    return (integer(obj.get("order_id"), 64), text(obj.get("product")), text(obj.get("category")), price,
            integer(obj.get("quantity"), 32))


def _messages(tables_dir):
    con = duckdb.connect()
    return con.execute("SELECT partition, \"offset\", value FROM read_parquet(?)",
                       [os.path.join(tables_dir, "order_messages.parquet")]).fetchall()


def expected_bronze(tables_dir):
    out = []
    for _, _, value in _messages(tables_dir):
        row = strict_decode(value)
        total = row[3] * row[4] if row[3] is not None and row[4] is not None else None
        out.append(row + (total,))
    return out


def expected_silver(tables_dir):
    return [r for r in expected_bronze(tables_dir) if all(v is not None for v in r)]


def expected_gold(rows):
    totals = {}
    for r in rows:
        totals[r[2]] = totals.get(r[2], 0.0) + r[5]
    return list(totals.items())


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_json_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    got = _rows(plans.decode_json(spark, tables))
    expected = [(p, o) + strict_decode(v) for p, o, v in _messages(tables)]
    ok, why = rows_match(got, expected)
    assert ok, why


def test_decode_edge_cases(spark):
    # Payloads below are made up for the test, covering each decoding rule.
    cases = {
        '{"order_id":1,"price":2,"z":1}': (1, None, None, 2.0, None),
        '{"order_id":"x","price":2.5}': (None, None, None, 2.5, None),
        '{"order_id":1.5,"price":2.5}': (None, None, None, 2.5, None),
        '{"order_id":1,"quantity":3000000000}': (1, None, None, None, None),
        '{"order_id":"1","price":"2.5"}': (None,) * 5,
        '{"Order_ID":1}': (None,) * 5,
        '{bad': (None,) * 5,
        '': (None,) * 5,
        'null': (None,) * 5,
        '[{"order_id":1}]': (None,) * 5,
        '{"order_id":1} trailing': (None,) * 5,
        '{"price":"NaN","product":" Pad "}': (None, " Pad ", None, None, None),
        '{"price":NaN}': (None,) * 5,
        '{"order_id":1}{"order_id":2}': (None,) * 5,
        '{"order_id":1} {"order_id":2}': (None,) * 5,
        '{"order_id":7,"product":"a}{b","x":{"y":[1,{"z":2}]}}': (7, "a}{b", None, None, None),
    }
    df = spark.createDataFrame([(k.encode("utf-8"),) for k in cases] + [(None,)], "value binary")
    got = [tuple(r)[0:] for r in decode_order_messages(df, keep=["value"]).collect()]
    for row in got:
        key = None if row[0] is None else bytes(row[0]).decode()
        assert row[1:] == cases.get(key, (None,) * 5), (key, row[1:])


def test_encode_round_trip(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "order_feed.parquet"))
    encoded = encode_order_messages(feed)
    assert encoded.count() == feed.count()
    for r in encoded.limit(200).collect():
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert list(obj) == FIELDS
    finite = feed.where("price IS NULL OR NOT isnan(price)")
    back = decode_order_messages(encode_order_messages(finite))
    ok, why = rows_match(_rows(back), _rows(finite))
    assert ok, why


def test_encode_keeps_nulls_and_unicode(spark):
    # Made-up row with a null, a quote and non-ASCII text.
    df = spark.createDataFrame([(1, 'Tür "x"', None, 2.5, None)],
                               "order_id bigint, product string, category string, price double, quantity int")
    obj = json.loads(bytes(encode_order_messages(df).collect()[0].value).decode("utf-8"))
    assert obj == {"order_id": 1, "product": 'Tür "x"', "category": None, "price": 2.5, "quantity": None}


def test_topic_records(spark, sf001):
    records = plans.topic_publish(spark, sf001)
    assert records.columns == ["topic", "key", "value"]
    assert records.where("key IS NOT NULL OR topic <> 'shop.orders.v1'").count() == 0
    feed = spark.read.parquet(os.path.join(sf001, "order_feed.parquet"))
    decoded = [tuple(r) for r in decode_order_messages(records).collect()]
    # A NaN price is written as the JSON text "NaN", which strict decoding reads as a null price.
    expected = [tuple(None if (i == 3 and isinstance(v, float) and math.isnan(v)) else v for i, v in enumerate(r))
                for r in feed.collect()]
    ok, why = rows_match(decoded, expected)
    assert ok, why


def test_rejects_brute_force(spark, odd):
    got = [tuple(r) for r in plans.stream_rejects(spark, odd).collect()]
    expected = []
    for part, off, value in _messages(odd):
        row = strict_decode(value)
        if any(v is None for v in row) or row[3] * row[4] is None:
            text = None if value is None else bytes(value).decode("utf-8", errors="replace")
            expected.append((part, off, text))
    ok, why = rows_match(got, expected)
    assert ok, why


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_layers_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    ok, why = rows_match(_rows(plans.stream_bronze(spark, tables)), expected_bronze(tables))
    assert ok, why
    ok, why = rows_match(_rows(plans.stream_silver(spark, tables)), expected_silver(tables))
    assert ok, why
    ok, why = rows_match(_rows(plans.stream_gold_cumulative(spark, tables)), expected_gold(expected_silver(tables)))
    assert ok, why


def test_medallion_counts_and_rejects(spark, odd):
    counts = dict(_rows(plans.stream_medallion(spark, odd)))
    silver = expected_silver(odd)
    assert counts == {"bronze": len(_messages(odd)), "silver": len(silver), "gold": len(expected_gold(silver))}
    rejects = _rows(plans.stream_rejects(spark, odd))
    assert len(rejects) + len(silver) == len(_messages(odd))
    kept = {(p, o) for (p, o, v) in _messages(odd)
            if all(x is not None for x in strict_decode(v))
            and strict_decode(v)[3] is not None and strict_decode(v)[4] is not None}
    assert not kept & {(p, o) for p, o, _ in rejects}


def _split_messages(spark, tables_dir, folder, parts):
    msgs = spark.read.parquet(os.path.join(tables_dir, "order_messages.parquet"))
    ordered = msgs.orderBy("partition", "offset").coalesce(1)
    chunks = ordered.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part={i:03d}")
        chunk.write.parquet(path)
        paths.append(path)
    return paths


def test_multi_batch_restart_matches_single_run(spark, odd, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    staged = _split_messages(spark, odd, os.path.join(scratch_dir, "staged"), 4)
    layout = StreamLayout(os.path.join(scratch_dir, "layers"))
    # Deliver the files in two rounds, stopping between them.
    for i, path in enumerate(staged):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.makedirs(incoming, exist_ok=True)
                os.link(os.path.join(path, name), os.path.join(incoming, f"{i:03d}-{name}"))
        if i in (1, 3):
            run_medallion(spark, message_file_source(spark, incoming, max_files_per_trigger=1), layout,
                          CUMULATIVE, max_files_per_trigger=1)
    ok, why = rows_match(_rows(read_layer(spark, layout.silver)), expected_silver(odd))
    assert ok, why
    ok, why = rows_match(_rows(read_gold(spark, layout)), expected_gold(expected_silver(odd)))
    assert ok, why
    # Running again with nothing new changes nothing.
    counts = dict(_rows(run_medallion(spark, message_file_source(spark, incoming), layout, CUMULATIVE)))
    assert counts["bronze"] == len(_messages(odd))


def test_gold_modes(spark, scratch_dir):
    schema = "order_id bigint, product string, category string, price double, quantity int, total_price double"
    batches = [[(1, "p", "A", 10.0, 1, 10.0), (2, "p", "B", 5.0, 1, 5.0)], [(3, "p", "A", 1.0, 1, 1.0)]]
    results = {}
    for mode in (LATEST_BATCH, CUMULATIVE):
        mode_layout = StreamLayout(os.path.join(scratch_dir, mode))
        for rows in batches:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(mode_layout.silver)
            drain(start_gold(spark, mode_layout, mode))
        results[mode] = sorted(_rows(read_gold(spark, mode_layout)))
    assert results[LATEST_BATCH] == [("A", 1.0)]
    assert results[CUMULATIVE] == [("A", 11.0), ("B", 5.0)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_health(spark, request, which):
    tables = request.getfixturevalue(which)
    row = plans.bronze_parse_health(spark, tables).collect()[0]
    bronze = expected_bronze(tables)
    unparsed = sum(1 for r in bronze if all(v is None for v in r[:5]))
    complete = sum(1 for r in bronze if all(v is not None for v in r))
    assert tuple(row) == (len(bronze), unparsed, len(bronze) - unparsed - complete, complete)


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_duplicate_messages_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_as_sql(plans.stream_duplicate_messages(spark, tables), tables, plans.STREAM_DUPLICATE_MESSAGES_SQL)


def test_gold_agrees_with_batch(spark, odd):
    rows = plans.gold_vs_batch_check(spark, odd).collect()
    assert rows and all(r.agree for r in rows)


def test_gold_vs_batch_flags_difference(spark):
    gold = spark.createDataFrame([("A", 10.0), ("B", 1.0)], "category string, total_revenue double")
    silver = spark.createDataFrame([(1, "p", "A", 10.0, 1, 10.0), (1, "p", "C", 2.0, 1, 2.0)],
                                   "order_id bigint, product string, category string, price double, "
                                   "quantity int, total_price double")
    got = {r.category: (r.stream_revenue, r.batch_revenue, r.agree) for r in checks.gold_vs_batch(gold, silver).collect()}
    assert got == {"A": (10.0, 10.0, True), "B": (1.0, None, False), "C": (None, 2.0, False)}


def test_stream_quality_report(spark, odd):
    row = plans.stream_quality_report(spark, odd).collect()[0]
    bronze = expected_bronze(odd)
    names = FIELDS + ["total_price"]
    assert dict(row.null_check) == {n: sum(1 for r in bronze if r[i] is None) for i, n in enumerate(names)}
    ids = {}
    for r in bronze:
        ids[r[0]] = ids.get(r[0], 0) + 1
    assert row.duplicate_count == sum(1 for n in ids.values() if n > 1)
    silver = len(expected_silver(odd))
    assert row.reconciliation.asDict() == {"source_count": len(bronze), "target_count": silver,
                                           "difference": len(bronze) - silver}


@pytest.mark.parametrize("payload, expected", [
    ('{"order_id":1}}', (None, None, None)),
    ('{"order_id":1},{"order_id":2}', (None, None, None)),
    ('{"order_id":1}{"order_id":2}', (None, None, None)),
    ("{'order_id':1}", (None, None, None)),
    ('[{"order_id":1}]', (None, None, None)),
    ('{"order_id":1,"product":123,"price":2}', (1, None, 2.0)),
    ('{"order_id":1,"a":{"b":1,"b":2}}', (1, None, None)),
    ('{"order_id":1,"product":"a","order_id":2}', (2, "a", None)),
    ('{"order_id":1.5,"product":true,"price":"2"}', (None, None, None)),
    (' {"order_id":3,"product":{"a":1},"price":1e3}\n', (3, None, 1000.0)),
    ('{"order_id":4,"product":"' + "\\n" * 50_000 + '","price":0.5}', (4, "\n" * 50_000, 0.5)),
])
def test_decoding_is_strict(spark, payload, expected):
    # Made-up payloads, malformed on purpose.
    messages = spark.createDataFrame([(bytearray(payload.encode()),)], "value binary")
    row = decode_order_messages(messages).first()
    assert (row.order_id, row.product, row.price) == expected


def test_continuous_layers_follow_new_messages(spark, odd, scratch_dir):
    messages = spark.read.parquet(os.path.join(odd, "order_messages.parquet"))
    inbox = os.path.join(scratch_dir, "inbox")
    early, late = messages.where("offset % 2 = 0"), messages.where("offset % 2 = 1")
    early.write.parquet(inbox)
    layout = StreamLayout(os.path.join(scratch_dir, "stream"))
    queries = start_medallion(spark, message_file_source(spark, inbox), layout, trigger={"processingTime": "0 seconds"})
    try:
        catch_up(queries)
        late.write.mode("append").parquet(inbox)
        catch_up(queries)
    finally:
        stop_all(queries)
    ok, why = rows_match(_rows(read_gold(spark, layout)), expected_gold(expected_silver(odd)))
    assert ok, why


def test_one_failing_layer_stops_the_others(spark, odd, scratch_dir):
    source = message_file_source(spark, os.path.join(odd, "order_messages.parquet"))
    queries = start_medallion(spark, source, StreamLayout(scratch_dir), trigger={"processingTime": "0 seconds"})
    failing = source.select(F.raise_error(F.lit("broken layer")).cast("string").alias("x")).writeStream.format("noop")
    queries.append(failing.option("checkpointLocation", os.path.join(scratch_dir, "broken")).start())
    with pytest.raises(StreamingQueryException, match="broken layer"):
        run_until_stopped(queries)
    assert not any(q.isActive for q in queries)


def test_continuous_query(spark, odd):
    ok, why = rows_match(_rows(plans.stream_continuous(spark, odd)), expected_gold(expected_silver(odd)))
    assert ok, why
