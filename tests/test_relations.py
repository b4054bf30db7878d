"""Hourly revenue, product pairs and stale datasets against SQL and brute force."""

from __future__ import annotations

import datetime
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from compare import assert_same_as_sql, rows_match
from shoplane.operators import baskets, lineage
from shoplane.plans import lineage as lineage_plans
from shoplane.plans import sales, stream
from shoplane.sources.snapshots import Snapshots
from shoplane.sources.topic import message_file_source
from shoplane.streaming.hourly import read_hourly_revenue, start_hourly_revenue
from shoplane.streaming.medallion import StreamLayout, drain
from test_stream import strict_decode


def hourly_totals(messages):
    """Lines and revenue by hour and category, each value at its earliest time."""
    earliest, totals = {}, defaultdict(lambda: [0, 0.0])
    for value, sent in messages:
        line = strict_decode(value)
        if None not in line:
            earliest[bytes(value)] = min(sent, earliest.get(bytes(value), sent))
    for value, sent in earliest.items():
        line = strict_decode(value)
        total = totals[sent.replace(minute=0, second=0, microsecond=0), line[2]]
        total[0] += 1
        total[1] += line[3] * line[4]
    return [(*key, *total) for key, total in totals.items()]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_revenue(spark, request, which):
    tables = request.getfixturevalue(which)
    messages = spark.read.parquet(os.path.join(tables, "order_messages.parquet")).select("value", "timestamp").collect()
    ok, why = rows_match([tuple(r) for r in stream.stream_hourly_revenue(spark, tables).collect()], hourly_totals(messages))
    assert ok, why


def test_hourly_revenue_in_any_order_and_after_stops(spark, scratch_dir):
    rng = random.Random(1)
    start = datetime.datetime(2025, 3, 1)
    # Made-up messages; each is sent up to four times, hours apart and out of order.
    values = [f'{{"order_id":{i},"product":"p","category":"{rng.choice("AB")}","price":{i}.5,"quantity":2}}'.encode() for i in range(60)]
    sent = [(v, start + datetime.timedelta(minutes=rng.randrange(600))) for v in values for _ in range(rng.randrange(1, 5))]
    rng.shuffle(sent)
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    layout, inbox = StreamLayout(f"{scratch_dir}/stream"), f"{scratch_dir}/inbox"
    for part in range(4):
        rows = [(None, v, "t", 0, i, at, 0) for i, (v, at) in enumerate(sent) if i % 4 == part]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        run = lambda: drain(start_hourly_revenue(message_file_source(spark, inbox, 1), layout))
        if part == 2:
            publish = Snapshots.publish

            def publish_and_stop(*args):
                publish(*args)
                raise OSError("stopped before the batch was noted as done")

            with mock.patch.object(Snapshots, "publish", publish_and_stop), pytest.raises(StreamingQueryException):
                run()
        run()
    ok, why = rows_match([tuple(r) for r in read_hourly_revenue(spark, layout).collect()], hourly_totals(sent))
    assert ok, why


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_relations_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_as_sql(sales.products_bought_together(spark, tables), tables, sales.PRODUCTS_BOUGHT_TOGETHER_SQL)
    assert_same_as_sql(lineage_plans.stale_datasets(spark, tables), tables, lineage_plans.STALE_DATASETS_SQL)


def test_pairs_of_a_very_large_order(spark):
    rng = random.Random(2)
    orders = {0: set(range(1700)), **{i: set(rng.sample(range(40), rng.randrange(1, 5))) for i in range(1, 80)}}
    rows = [(o, p) for o, ps in orders.items() for p in ps for _ in range(1 + (p == 3))] + [(None, 1), (5, None)]
    found = {(r.product_a, r.product_b): (r.orders_together, r.lift)
             for r in baskets.bought_together(spark.createDataFrame(rows, "order_id long, product_id long")).collect()}
    together = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    holding = Counter(p for ps in orders.values() for p in ps)
    assert {pair: n for pair, (n, _) in found.items()} == together
    assert all(lift == pytest.approx(together[a, b] * len(orders) / holding[a] / holding[b]) for (a, b), (_, lift) in found.items())


def test_stale_datasets_on_cycles(spark):
    at = lambda day: datetime.datetime(2025, 1, day)
    rows = [("a", "t1", "b", at(1)), ("b", "t2", "c", at(3)), ("c", "t3", "b", at(2)), ("c", "t4", "d", at(5)), ("d", "t5", "e", at(4)),
            ("x", "t6", "y", at(1)), ("x", None, "y", at(9)), (None, "t6", "y", at(9))]
    log = spark.createDataFrame(rows * 2, "source string, transformation string, target string, recorded_at timestamp")
    assert {tuple(r) for r in lineage.staleness(log).collect()} == {
        ("b", at(2), at(3), True), ("c", at(3), at(3), False), ("d", at(5), at(3), False), ("e", at(4), at(5), True),
        ("y", at(1), None, False)}
    assert lineage.staleness(log.where("false")).count() == 0


def test_repeated_recordings_add_no_files(spark, scratch_dir):
    log = spark.createDataFrame([("a", "t", "b"), (None, "t", "b")], lineage.TRIPLE_SCHEMA)
    for _ in range(4):
        assert lineage.record_lineage(spark, log, scratch_dir).count() == 2
    assert [len(os.listdir(f"{scratch_dir}/{kind}")) for kind in ("edges", "set_aside")] == [1, 1]


def test_pairs_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(baskets, "ROWS_PER_TASK", 50)
    lines = spark.createDataFrame([(o, p) for o in range(100) for p in range(4)], "order_id long, product_id long")
    together = baskets.bought_together(lines)
    plan = together._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(product_a#\d+L, product_b#\d+L, (\d+)\), REPARTITION_BY_NUM", plan) == ["12"], plan
    assert {tuple(r) for r in together.collect()} == {(a, b, 100, 1.0) for a, b in combinations(range(4), 2)}
