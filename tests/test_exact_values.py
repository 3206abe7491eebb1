"""Hand-written expected values for inputs that are easy to get wrong; all texts are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from opencatalog.functions.cells import cell_type
from opencatalog.functions.text import fold
from opencatalog.operators import catalog_files, ingest
from opencatalog.plans import orders, streams


def test_cell_types(spark):
    cells = {
        "12": "integer", "12\n": "text", "1.0": "integer", "1e3": "integer", "0e50": "integer", "-0.0": "integer",
        "1e-19": "real", "1.0000000000000000001": "real", "1200e-2": "integer", "9223372036854775807": "integer",
        "9223372036854775808": "real", "1e19": "real", ".5": "real", "5.": "integer", "": "text", "1e99999999999": "real",
    }
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    assert {r.cell: r.kind for r in df.select("cell", cell_type(F.col("cell")).alias("kind")).collect()} == cells


def test_letters_fold_to_their_base(spark):
    assert spark.range(1).select(fold(F.lit("Ǽǿé Ł"))).first()[0] == "æøe ł"


def test_text_after_a_json_value_makes_a_file_invalid(spark):
    good = '{"results":[{"resource":{"id":"aaaa-0001"},"metadata":{"domain":"d"}}]}'
    texts = [good, good + " \n", good + " xyz", good + '{"a":1}', good + "}", "[1]", "1 2", "7", ""]
    rows = [(f"p{i}/p{i}.json", 1, len(t), t.encode()) for i, t in enumerate(texts)]
    files = spark.createDataFrame(rows, "path string, mtime bigint, size bigint, content binary")
    reasons = files.select("path", catalog_files.rejection_reason(F.col("content")).alias("r")).orderBy("path").collect()
    assert [r.r for r in reasons] == [None, None, "not_json", "not_json", "not_json", None, "not_json", None, "not_json"]
    assert catalog_files.parse_envelopes(files).count() == catalog_files.catalog_envelopes(files).count() == 2


def test_true_is_not_one(spark):
    page = lambda v: json.dumps({"results": [{"resource": {"id": "a", "flag": v, "page_views": {"n": v}}}]}).encode()
    files = spark.createDataFrame([("d/d.json", 1, 1, page(True))], "path string, mtime bigint, size bigint, content binary")
    state = spark.createDataFrame([("d/d.json", page(1))], "path string, blob binary")
    assert ingest.volatile_free_changes(files, state).first().content_changed


def test_order_ids_keep_every_digit(spark):
    ids = spark.createDataFrame([(7,), (123456789,), (123456781,)], "k bigint").select(orders.order_resource_id(F.col("k")))
    assert [r[0] for r in ids.collect()] == ["0000-0007", "1234-56789", "1234-56781"]


def test_orders_number_only_columns_with_a_part(spark):
    o = spark.createDataFrame([(1,)], "o_orderkey bigint")
    li = spark.createDataFrame([(1, 1, 9), (1, 2, 5), (1, 3, 5)], "l_orderkey bigint, l_linenumber int, l_partkey bigint")
    p = spark.createDataFrame([(5, "small widget", "B", None)], "p_partkey bigint, p_name string, p_brand string, p_type string")
    rows = orders.order_catalog_columns(o, li, p).orderBy("first").collect()
    assert [(r.l_linenumber, r["first"], r.description) for r in rows] == [(2, 1, None), (3, 2, None)]


def test_column_load_moves_no_unused_json(spark, small):
    from opencatalog.operators import shred
    from opencatalog.plans import catalog

    rows = shred.column_load(catalog.envelopes(spark, small, shred.COLUMN_ARRAYS))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "permalink" not in grouped and "resource#" not in grouped


def test_streams_read_tables_stored_as_folders(spark, small, tmp_path):
    for name in ("catalog_files", "search_requests"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (streams.catalog_stream_load, streams.search_requests_per_day):
        from_file, from_folder = (sorted(map(str, job(spark, root).collect())) for root in (small, str(tmp_path)))
        assert from_file == from_folder and from_file
