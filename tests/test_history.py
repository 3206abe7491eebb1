"""The history of metadata versions, against states made anew for every month."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from opencatalog.operators import history as hs
from opencatalog.plans import harvest as jobs
from opencatalog.sources.state import State


def _file(path, mtime, *resources):
    """A catalog file with made-up resources: (id, name, page views) each."""
    page = {"results": [{"resource": {"id": i, "name": n, "page_views": v}, "metadata": {"domain": path[0]}} for i, n, v in resources]}
    return path, mtime, json.dumps(page).encode()


def test_versions_and_their_periods(spark, tmp_path):
    old = [_file("a/f.json", 1, ("r1", "one", 1), ("r2", "two", 1)), _file("b/f.json", 0, ("r1", "older", 1))]
    files = [
        _file("c/f.json", 10, ("r3", "new", 1), ("r2", "two", 2)),
        _file("a/f.json", 20, ("r2", "two", 3)),
        ("d/f.json", 20, b"{"),
        _file("b/f.json", 30, ("r1", "one", 9)),
        _file("e/f.json", 40, *[(f"x{i}", "many", 1) for i in range(50)]),
    ]
    stored = spark.createDataFrame(old, "path string, mtime bigint, blob binary").withColumn("blob_checksum", F.upper(F.sha1("blob")))
    listed = spark.createDataFrame(files, "path string, mtime bigint, content binary")
    new = hs.new_history(spark, str(tmp_path / "h"))
    half = hs.record_history(new, stored, listed, [15, 25])
    want = [
        ("r1", 0, 1, "a", "one"), ("r1", 2, None, "b", "older"),
        ("r2", 0, 0, "a", "two"), ("r2", 1, 1, "c", "two"), ("r2", 2, None, "a", "two"), ("r3", 1, None, "c", "new"),
    ]
    key = lambda r: tuple(map(str, r))
    assert sorted(map(key, (tuple(r)[:5] for r in half.table("history").collect()))) == sorted(map(key, want))
    # A later run goes on where the last one stopped, and rewrites only what changed.
    third = hs.record_history(State.current(spark, half.folder), stored, listed, [15, 25, 35])
    assert len(third.changed_buckets(half, "history")) == 1
    assert third.table("history").filter("resource_id = 'r1'").count() == 3
    whole = hs.record_history(State.current(spark, half.folder), stored, listed, [15, 25, 35, None])
    again = hs.record_history(hs.new_history(spark, str(tmp_path / "g")), stored, listed, [15, 25, 35, None])
    assert {key(r) for r in whole.table("history").collect()} == {key(r) for r in again.table("history").collect()}
    assert whole.table("history").count() == 57


def test_open_versions_are_the_current_catalog(spark, small, tmp_path):
    rows = jobs.resource_history(spark, small, str(tmp_path / "h")).collect()
    current = jobs.refreshed_catalog(spark, small, str(tmp_path / "c")).table("resources").collect()
    assert {(r.resource_id, r.domain, r.name) for r in rows if r.to_month is None} == {(r.resource_id, r.domain, r.name) for r in current}
    runs = {}
    for r in sorted(rows, key=lambda r: (r.resource_id, r.from_month)):
        assert r.from_month > runs.get(r.resource_id, -1)
        runs[r.resource_id] = 12 if r.to_month is None else r.to_month
        assert runs[r.resource_id] >= r.from_month
