"""Quality alerts and quarantined order lines against SQL and small invented rows."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest

from compare import assert_same_as_sql
from shoplane.operators import quarantine
from shoplane.operators.alerts import quality_alerts
from shoplane.plans import jobs
from shoplane.schemas import CUSTOMER_FEED, ORDER_LINES, PRODUCT_FEED


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_jobs_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_as_sql(jobs.quality_alerts_query(spark, tables), tables, jobs.QUALITY_ALERTS_SQL)
    assert_same_as_sql(jobs.sales_quarantine_job_query(spark, tables), tables, jobs.SALES_QUARANTINE_JOB_SQL)


def _feeds(spark, prices):
    return (spark.createDataFrame([(1, "A", None, None, None, None)] * 2, CUSTOMER_FEED),
            spark.createDataFrame([(i, "p", "c", p) for i, p in prices], PRODUCT_FEED))


def test_days_without_lines_count_as_zero(spark):
    day = lambda n: datetime.date(2025, 1, 1) + datetime.timedelta(days=n)
    rows = [(1, 1, 7, 1, day(n)) for n in range(0, 60, 2)] + [(1, 2, 8, None, day(40))] * 9 + [(1, 1, 7, 1, None)]
    feeds = _feeds(spark, [(7, 1.0)])
    found = {(r.day, r.metric): r for r in quality_alerts(spark.createDataFrame(rows, ORDER_LINES), *feeds).collect()}
    assert len(found) == 3 * 59
    assert found[day(27), "lines"].usual is None and found[day(28), "lines"].usual == 0.5
    assert found[day(1), "lines"].value == 0 and found[day(40), "lines"].value == 10
    assert {key for key, r in found.items() if r.alert} == {(day(40), m) for m in ("lines", "incomplete", "unknown")}
    assert quality_alerts(spark.createDataFrame(rows[-1:], ORDER_LINES), *feeds).count() == 0


def test_quarantine(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(quarantine, "COPIES_TOGETHER", 4)
    today = datetime.date(2025, 1, 1)
    nan = float("nan")
    prices = [(7, 2.0), (7, 2.0), (7, nan), (7, None), (8, 1.0), (8, 3.0), (9, nan), (9, None)]
    rows = [(1, 1, 7, 3, today)] * 10 + [(2, 2, 8, 1, today), (3, 1, 9, 1, today), (None, 1, 5, 1, today), (None, 1, 5, 1, today)]
    warehouse = jobs.Warehouse(scratch_dir)
    found = jobs.sales_quarantine_job(spark, spark.createDataFrame(rows, ORDER_LINES), *_feeds(spark, prices), warehouse)
    assert Counter((r.order_id, r.total_price, ",".join(r.reasons)) for r in found.collect()) == {
        (1, 6.0, ""): 1, (1, 6.0, "repeated_row"): 9, (2, None, "price_conflict,unknown_customer"): 1, (3, None, "no_price"): 1,
        (None, None, "missing_value,unknown_product"): 1, (None, None, "missing_value,repeated_row,unknown_product"): 1}
    assert warehouse.curated(spark, "trusted_sales").count() == 1 and warehouse.curated(spark, "sales_quarantine").count() == 13
    jobs.sales_quarantine_job(spark, spark.createDataFrame(rows[:1], ORDER_LINES), *_feeds(spark, prices), warehouse)
    assert warehouse.curated(spark, "trusted_sales").count() == 1 and warehouse.curated(spark, "sales_quarantine") is None
