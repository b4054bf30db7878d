"""Versions of datasets, and sales kept up to date by deliveries: equal to a rebuild, once, whole."""

from __future__ import annotations

import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplane.operators.joins import enrich_sales, enrich_stored_sales
from shoplane.plans import deliveries, jobs
from shoplane.schemas import CUSTOMER_FEED, ORDER_LINES, PRODUCT_FEED
from shoplane.sources.snapshots import WHOLE, Snapshots, Version


def _day(month, day=5):
    return datetime.date(2025, month, day)


@pytest.fixture()
def feeds(spark):
    customers = spark.createDataFrame([(1, "A", None, None, None, None), (2, "B", None, None, None, None)], CUSTOMER_FEED)
    products = spark.createDataFrame([(7, "p", "c", 2.0), (8, "q", "c", float("nan")), (9, "r", "c", None)], PRODUCT_FEED)
    return customers, products


def _deliver(spark, name, rows, feeds, warehouse):
    return deliveries.apply_delivery(spark, name, spark.createDataFrame(rows, ORDER_LINES), *feeds, warehouse)


def _months(spark, warehouse, delivery):
    return {r.month: (r.added_rows, r.total_rows, repr(r.total_revenue))
            for r in deliveries.monthly_revenue(spark, warehouse, delivery).collect()}


FIRST = [(1, 1, 7, 3, _day(1)), (1, 1, 7, 3, _day(1)), (2, 2, 9, 1, _day(2)), (3, None, 7, 1, None), (4, 1, 8, 1, _day(3))]
SECOND = [(5, 1, 7, 1, _day(1, 31)), (6, 2, 7, 2, _day(3)), (7, 2, 7, None, None), (8, 1, 5, 1, _day(4))]


def test_deliveries_equal_a_rebuild(spark, feeds, scratch_dir):
    warehouse = jobs.Warehouse(scratch_dir)
    before = _deliver(spark, "monday", FIRST, feeds, warehouse)
    after = _deliver(spark, "tuesday", SECOND, feeds, warehouse)
    expected = {_day(1, 1): (1, 3, "14.0"), _day(2, 1): (0, 1, "None"), None: (1, 2, "2.0"), _day(3, 1): (1, 2, "nan"),
                _day(4, 1): (1, 1, "None")}
    assert _months(spark, warehouse, "tuesday") == expected
    february = "2025-02-01"
    assert all(before.datasets[d][february] == after.datasets[d][february] for d in ("enriched_sales", "monthly_revenue"))
    rebuilt = enrich_sales(spark.createDataFrame(FIRST + SECOND, ORDER_LINES), *feeds)
    rows = lambda df: sorted(map(repr, df.select(rebuilt.columns).collect()))
    assert rows(warehouse.delivered.read(spark, "enriched_sales")) == rows(rebuilt)
    # Again: nothing changes, not even the version.
    assert _deliver(spark, "tuesday", SECOND, feeds, warehouse) == after
    # January, March and the undated lines came with two deliveries each.
    assert deliveries.merge_months(spark, warehouse, most=1) == ["2025-01-01", "2025-03-01", "undated"]
    assert deliveries.merge_months(spark, warehouse, most=1) == []
    assert rows(warehouse.delivered.read(spark, "enriched_sales")) == rows(rebuilt)
    assert rows(warehouse.delivered.read(spark, "enriched_sales", after)) == rows(rebuilt)
    assert _months(spark, warehouse, "tuesday") == expected


def test_a_delivery_that_fails_halfway_changes_nothing(spark, feeds, scratch_dir):
    warehouse = jobs.Warehouse(scratch_dir)
    _deliver(spark, "monday", FIRST, feeds, warehouse)
    before = _months(spark, warehouse, "monday")
    with mock.patch.object(Snapshots, "publish", side_effect=OSError("lost")), pytest.raises(OSError):
        _deliver(spark, "tuesday", SECOND, feeds, warehouse)
    assert _months(spark, warehouse, "monday") == before
    _deliver(spark, "tuesday", SECOND, feeds, warehouse)
    assert sum(n for n, *_ in _months(spark, warehouse, "tuesday").values()) == len(SECOND)


def test_an_empty_delivery(spark, feeds, scratch_dir):
    warehouse = jobs.Warehouse(scratch_dir)
    _deliver(spark, "monday", FIRST, feeds, warehouse)
    _deliver(spark, "nothing", [], feeds, warehouse)
    assert {n for n, *_ in _months(spark, warehouse, "nothing").values()} == {0}


def test_readers_see_whole_versions(spark, scratch_dir):
    store = Snapshots(scratch_dir)
    assert store.current(spark) == Version() and store.read(spark, "a") is None
    folders = lambda base, n: {name: {WHOLE: [store.write(spark.range(n), base, name)]} for name in ("a", "b")}
    first = store.publish(spark, Version(), folders(Version(), 3))
    reader = store.read(spark, "a")
    unpublished = folders(first, 5)
    assert store.read(spark, "a").count() == store.read(spark, "b").count() == 3
    second = store.publish(spark, first, unpublished)
    assert [store.read(spark, name).count() for name in ("a", "b")] == [5, 5] and reader.count() == 3
    with pytest.raises(AnalysisException):  # the second version came after the one this refresh began with
        store.publish(spark, first, folders(first, 7))
    store.restore(spark, first.version)
    assert store.read(spark, "a").count() == 3 and store.read(spark, "a", second).count() == 5
    with pytest.raises(ValueError, match="no version 99"):
        store.restore(spark, 99)


def test_slots_are_used_in_turn(spark, scratch_dir):
    store = Snapshots(scratch_dir, keep=3)
    for n in range(1, 8):
        base = store.current(spark)
        store.publish(spark, base, {"a": {WHOLE: [store.write(spark.range(n), base, "a")]}})
        assert store.read(spark, "a").count() == n
    assert sorted(r.version for r in store.versions(spark).collect()) == [5, 6, 7]


def test_a_delivery_is_gathered_by_month_before_it_gets_product_columns(spark, feeds):
    lines = spark.createDataFrame(FIRST, ORDER_LINES).withColumn("part", F.lit("2025-01-01"))
    plan = enrich_stored_sales(lines, *feeds, "part")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RebalancePartitions") > plan.index("Join LeftOuter")
