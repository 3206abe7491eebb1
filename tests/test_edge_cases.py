"""Hand-made catalog pages and files covering the edge cases of each rule."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from opencatalog.operators import catalog_files as cf
from opencatalog.operators import ingest as ing
from opencatalog.operators import shred, summaries, typed
from opencatalog.sources.portals import read_catalog_folder, read_portal_directory

FILES = "path string, mtime bigint, size bigint, content binary"


def _files(spark, rows):
    return spark.createDataFrame([(p, m, len(c), bytearray(c)) for p, m, c in rows], FILES)


def _env(rid, domain="a.org", **resource):
    return {"resource": {"id": rid, "name": f"n-{rid}", **resource}, "metadata": {"domain": domain}, "permalink": f"https://{domain}/d/{rid}"}


def test_catalog_name_rule(spark):
    paths = ["a.org.json", "B.ORG.JSON", "abcd-1234.json", "x_metadata.json", "ab.json", "a.csv", "metadata/a.json"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    kept = {r.path for r in cf.select_catalog_files(df).collect()}
    assert kept == {"a.org.json", "B.ORG.JSON", "abcd-1234.json"}


def test_rejects_and_envelopes(spark):
    # Made-up catalog pages: valid, truncated, empty object, null results, not UTF-8, empty file.
    good = json.dumps({"results": [_env("aaaa-0001"), _env("aaaa-0002", domain=None)]}).encode()
    rows = [
        ("good.json", 10, good),
        ("trunc.json", 10, b'{"results":['),
        ("empty-object.json", 10, b"{}"),
        ("null-results.json", 10, b'{"results":null}'),
        ("latin1.json", 10, b'{"results":[{"resource":{"id":"caf\xe9"}}]}'),
        ("zero.json", 10, b""),
    ]
    files = _files(spark, rows)
    rejects = {(r.path, r.reason) for r in cf.catalog_rejects(files).collect()}
    assert rejects == {("trunc.json", "not_json"), ("latin1.json", "not_utf8"), ("zero.json", "not_json")}
    env = shred.all_envelopes(files)
    assert sorted(r.resource_id for r in env.collect()) == ["aaaa-0001", "aaaa-0002"]
    assert {r.domain for r in shred.domain_load(env).collect()} == {"a.org", None}
    timeline = shred.resource_timeline(files).collect()
    assert [r.resource_id for r in timeline] == ["aaaa-0001"]


def test_current_envelope_and_ragged_columns(spark):
    old = _env("abcd-0001", columns_name=["a"], columns_field_name=["a"], columns_datatype=["Text"], columns_description=["x"])
    new = _env(
        "abcd-0001",
        columns_name=["A", "B", "C"],
        columns_field_name=["a", "b", "c"],
        columns_datatype=["Number", "number", "Point"],
        columns_description=["one", "two"],
    )
    rows = [
        ("page-1.json", 100, json.dumps({"results": [old]}).encode()),
        ("page-2.json", 200, json.dumps({"results": [old, new]}).encode()),
    ]
    env = shred.all_envelopes(_files(spark, rows))
    cols = shred.column_load(env).orderBy("field_number").collect()
    assert [(c.field_number, c.name, c.description) for c in cols] == [(1, "A", "one"), (2, "B", "two"), (3, "C", None)]
    zipped = shred.column_zip_rows(env.filter(F.col("path") == "page-2.json").filter(F.col("pos") == 1)).collect()
    assert len(zipped) == 2
    kinds = typed.dataset_schemas(shred.column_rows(shred.current_resources(env), carry=("domain",)), spark.createDataFrame([], "domain string, namespace string"))
    assert [r.spark_type for r in kinds.orderBy("field_number").collect()] == ["bigint", "string", "string"]


def test_views_edge_cases(spark):
    envs = [
        _env("aaaa-0001", page_views={}),
        {**_env("aaaa-0002"), "classification": {"categories": ["a", "b"], "domain_tags": []}},
        _env("aaaa-0003", page_views={"page_views_total": 7}),
    ]
    env = shred.all_envelopes(_files(spark, [("page.json", 1, json.dumps({"results": envs}).encode())]))
    cur = shred.current_resources(env)
    pv = {r.resource_id: (r.page_views_last_week, r.page_views_total) for r in shred.resource_page_view(cur).collect()}
    assert pv == {"aaaa-0001": (None, None), "aaaa-0003": (None, 7)}
    cats = [(r.resource_id, r.category_ordinal, r.category) for r in shred.resource_category(cur).orderBy("category_ordinal").collect()]
    assert cats == [("aaaa-0002", 0, "a"), ("aaaa-0002", 1, "b")]
    assert shred.resource_domain_tag(cur).count() == 0


def test_screening_name_length(spark):
    names = ["x" * 99, "y" * 100]
    envs = [_env("aaaa-0001", columns_name=["a"], columns_field_name=[names[0]]), _env("aaaa-0002", columns_name=["b"], columns_field_name=[names[1]])]
    env = shred.all_envelopes(_files(spark, [("page.json", 1, json.dumps({"results": envs}).encode())]))
    got = {r.resource_id: (r.eligible, r.reason) for r in summaries.resource_screening(shred.current_resources(env)).collect()}
    assert got == {"aaaa-0001": (True, None), "aaaa-0002": (False, "long_field_name")}


def test_ingest_rules(spark):
    # Stored state and disk listing made up to cover each ingest action.
    state = spark.createDataFrame(
        [
            ("same.json", 100, bytearray(b"A"), "6DCD4CE23D88E2EE9568BA546C007C63D9131C1B"),
            ("changed.json", 100, bytearray(b"A"), "6DCD4CE23D88E2EE9568BA546C007C63D9131C1B"),
            ("late.json", 300, bytearray(b"A"), "6DCD4CE23D88E2EE9568BA546C007C63D9131C1B"),
            ("gone.json", 100, bytearray(b"A"), "6DCD4CE23D88E2EE9568BA546C007C63D9131C1B"),
        ],
        "path string, mtime bigint, blob binary, blob_checksum string",
    )
    files = _files(spark, [("same.json", 200, b"A"), ("changed.json", 200, b"B"), ("late.json", 200, b"C"), ("new.json", 50, b"D")])
    report = {r.path: r.action for r in ing.ingest_change_report(files, state).collect()}
    assert report == {"same.json": "touched", "changed.json": "replace", "late.json": "not_newer", "gone.json": "gone", "new.json": "insert"}
    new_state, _ = ing.ingest(files, state)
    got = {r.path: (r.mtime, bytes(r.blob)) for r in new_state.collect()}
    assert got == {"same.json": (100, b"A"), "changed.json": (200, b"B"), "late.json": (300, b"A"), "gone.json": (100, b"A"), "new.json": (50, b"D")}


def test_folder_sources(spark, tmp_path):
    # A made-up catalog download folder and portal directory response.
    (tmp_path / "cat" / "a.org").mkdir(parents=True)
    (tmp_path / "cat" / "a.org" / "a.org.json").write_bytes(json.dumps({"results": [_env("aaaa-0001")]}).encode())
    os.utime(tmp_path / "cat" / "a.org" / "a.org.json", (1_700_000_000, 1_700_000_000))
    listing = read_catalog_folder(spark, str(tmp_path / "cat")).collect()
    assert [(r.path, r.mtime) for r in listing] == [("a.org/a.org.json", 1_700_000_000)]
    (tmp_path / "portals.json").write_text(json.dumps({"results": [{"domain": "a.org", "count": 3}, {"domain": "b.org", "count": 0}]}))
    portals = {(r["domain"], r["count"]) for r in read_portal_directory(spark, str(tmp_path / "portals.json")).collect()}
    assert portals == {("a.org", 3), ("b.org", 0)}


def test_odd_element_does_not_hide_envelopes(spark):
    # A made-up page whose results hold a number and a string beside a real envelope.
    page = b'{"results": [3, "x", ' + json.dumps(_env("aaaa-0009")).encode() + b"]}"
    env = shred.all_envelopes(_files(spark, [("odd-page.json", 1, page)]))
    assert [(r.pos, r.resource_id) for r in env.filter(F.col("resource_id").isNotNull()).collect()] == [(2, "aaaa-0009")]
    assert cf.catalog_rejects(_files(spark, [("odd-page.json", 1, page)])).count() == 0


def test_spread_rows_only_when_scan_is_narrow(spark):
    from opencatalog.sources.tables import spread_rows

    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(10).coalesce(1)
    wide = spark.range(100).repartition(slots)
    assert spread_rows(narrow).rdd.getNumPartitions() == slots
    assert spread_rows(wide) is wide
