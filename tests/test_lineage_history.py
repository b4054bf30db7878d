"""Recordings that jobs add to one store at the same time, and merges of its files."""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

from shoplane.sources import lineage_history as store_

SCHEMA = "source string, transformation string, target string, recorded_at timestamp"


def at(day):
    return datetime.datetime(2025, 1, day)


def log(spark, days):
    return spark.createDataFrame([("a", "t", "b", at(d)) for d in days] + [("a", None, "b", at(1)), (" a", "t", "b", at(3))], SCHEMA)


def found(spark, store):
    return {(r.source, r.first_recorded.day, r.last_recorded.day, r.recordings) for r in store_.history(spark, store).collect()}


def test_no_recording_is_lost_or_counted_twice(spark, scratch_dir):
    assert found(spark, scratch_dir) == set()
    store_.merge(spark, scratch_dir)
    with ThreadPoolExecutor(4) as pool:
        jobs = [pool.submit(store_.record, spark, log(spark, [d, d, d + 1]), scratch_dir) for d in range(1, 9)]
        jobs[3:3] = [pool.submit(store_.merge, spark, scratch_dir) for _ in range(2)]
        for job in jobs:
            job.result()
    expected = {("a", 1, 9, 9), (" a", 3, 3, 1)}
    assert found(spark, scratch_dir) == expected
    store_.merge(spark, scratch_dir)
    assert found(spark, scratch_dir) == expected and len(store_.current_files(spark, scratch_dir)) == 1
    for _ in range(3):
        store_.record(spark, log(spark, [2, 5]), scratch_dir)
    assert len(store_.current_files(spark, scratch_dir)) == 1


def test_a_merge_leaves_files_that_come_meanwhile(spark, scratch_dir, monkeypatch):
    for day in (1, 2):
        store_.record(spark, log(spark, [day]), scratch_dir)
    seen = store_.current_files(spark, scratch_dir)
    store_.record(spark, log(spark, [7]), scratch_dir)
    with monkeypatch.context() as earlier:
        earlier.setattr(store_, "current_files", lambda *_: seen)
        store_.merge(spark, scratch_dir)
    assert found(spark, scratch_dir) == {("a", 1, 7, 3), (" a", 3, 3, 1)}
