"""Load jobs store their tables, a rerun replaces them, and typed tables read back by name."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from opencatalog.operators import materialize
from opencatalog.plans import catalog, loader
from opencatalog.sources import versioned


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (catalog.catalog_rejects, "catalog_rejects"),
        (catalog.domain_load, "domains"),
        (catalog.resource_load, "resources"),
        (catalog.column_load, "resource_columns"),
        (loader.portal_payloads, "payloads"),
        (loader.envelope_load, "envelopes"),
        (loader.column_zip_load, "resource_columns"),
    ],
)
def test_job_stores_its_table(spark, small, tmp_path, job, table):
    first = job(spark, small, str(tmp_path))
    again = job(spark, small, str(tmp_path))
    stored = versioned.read_current(spark, f"{tmp_path}/{table}")
    assert len(versioned.list_versions(spark, f"{tmp_path}/{table}")) == 2
    assert sorted(map(str, stored.collect())) == sorted(map(str, again.collect())) == sorted(map(str, first.collect()))


def test_undecodable_payloads_are_listed(spark, tmp_path):
    # Made-up catalog pages: one cut short, one sound, one of a portal that isn't listed.
    portals = [("a.example", 1), ("b.example", 2)]
    pages = [("x/a.example.json", b'{"results": ['), ("b.example.json", b'{"results": []}'), ("c.example.json", b"{")]
    spark.createDataFrame(portals, "domain string, count bigint").write.parquet(str(tmp_path / "portal_list.parquet"))
    files = spark.createDataFrame([(p, 1, len(c), bytearray(c)) for p, c in pages], "path string, mtime bigint, size bigint, content binary")
    files.write.parquet(str(tmp_path / "catalog_files.parquet"))
    assert loader.envelope_load(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
    skipped = versioned.read_current(spark, str(tmp_path / "out" / "skipped_payloads"))
    assert [(r.path, r.reason) for r in skipped.collect()] == [("x/a.example.json", "not_json")]


def test_typed_table_has_named_typed_commented_columns(spark):
    records = spark.createDataFrame(
        [
            ("abcd-1234.csv", 0, 4, ["n", "Day", "N", None]),
            ("abcd-1234.csv", 1, 4, ["7", "2020-01-02", "x", "y"]),
            ("abcd-1234.csv", 2, 4, ["seven", None, None, "z"]),
        ],
        "path string, record bigint, width int, cells array<string>",
    )
    columns = [
        Row(path="abcd-1234.csv", cid=i, dataset_id="abcd-1234", column_name=n, target_type=t, comment=c)
        for i, (n, t, c) in enumerate([("n", "bigint", "How many"), ("Day", "date", None), ("N", "string", None), (None, "string", None)])
    ]
    mapping = spark.createDataFrame(
        columns, "path string, cid int, dataset_id string, column_name string, target_type string, comment string"
    )
    table = materialize.typed_table(materialize.typed_cells(records, mapping), columns)
    assert table.dtypes[2:] == [("n", "bigint"), ("Day", "date"), ("N_2", "string"), ("column_4", "string")]
    assert table.schema["n"].metadata == {"comment": "How many"}
    rows = [tuple(r)[2:] for r in table.orderBy("row_number").collect()]
    assert rows == [(7, dt.date(2020, 1, 2), "x", "y"), (None, None, None, "z")]


def test_whole_records_are_dealt_to_typed_tables(spark):
    records = spark.createDataFrame([("abcd-1234.csv", 1, 2, ["7", "x"])], "path string, record bigint, width int, cells array<string>")
    mapping = spark.createDataFrame([("abcd-1234.csv", i, "abcd-1234", t) for i, t in enumerate(("bigint", "date"))], "path string, cid int, dataset_id string, target_type string")
    cells = materialize.typed_cells(records, mapping)
    assert sorted((r.cid, r.as_bigint, r.failed) for r in cells.collect()) == [(0, 7, False), (1, None, True)]
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("RepartitionByExpression")
