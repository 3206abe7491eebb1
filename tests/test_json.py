"""JSON documents that hold one value or not, and the canonical form of JSON values."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from opencatalog.functions.json import canonical_fields, canonical_json
from opencatalog.operators import catalog_files

# Made-up texts that only look like JSON: they go on after their value or close what is put around them.
MALFORMED = [
    '{"results":[{"a":1}]}],"x":[1', '{"results":[{"a":1}]}]', '{"results":[{"a":1}]}}', '{"results":[{"a":1}]}]}', '{"results":[{"a":1}]}]}]}',
    '{"results":[{"a":1}]}],"results":[{"a":1}', '{"results":[{"a":1}]},{"a":1}', '{"results":[{"a":1}]} x', "1],[2", "1,2", "[1,2", "", "  ", "1}",
]
WELL_FORMED = ['{"results":[{"a":1}]}', "[1]", "1", '"x"', "null", "true", ' {"results":null}\n', '{"a":{"b":[1,{}]}}', "[]", "{}"]


def test_only_single_values_are_valid(spark):
    rows = [(f"{i}/f.json", 1, 1, t.encode()) for i, t in enumerate(MALFORMED + WELL_FORMED)]
    files = spark.createDataFrame(rows, "path string, mtime bigint, size bigint, content binary")
    rejected = {r.path for r in catalog_files.catalog_rejects(files).collect()}
    assert rejected == {p for p, *_ in rows[: len(MALFORMED)]}
    for envelopes in (catalog_files.parse_envelopes(files), catalog_files.catalog_envelopes(files)):
        assert [r.path for r in envelopes.collect()] == [f"{len(MALFORMED)}/f.json"]


@pytest.mark.parametrize(
    "texts",
    [
        ['{"a":1,"b":[1.5,2]}', '{ "b" : [1.50, 2.0], "a" : 1e0 }', '{"b":[15e-1,0.2E1],"a":1.000}'],
        ["1000", "1e3", "1000.0", "1.0E+3", "10e2"], ["0.002", "2e-3", "0.0020"], ["0", "-0", "0.0", "-0.0", "0e5", "-0e0"],
        ["-12345678901", "-1.2345678901e10"], ["0.00001234", "1.234e-5"], ["25000000000", "2.5e10"], ["10000000000000000000000000", "1e25"],
        ['"1e3 \\" 1.0E3 \\\\"'], ['["\\\\",1.0E9]', '["\\\\",1000000000]'], ['"1000.0"'], ['"é"', '"\\u00e9"'], ["[2,1]"], ["[1,2]"], ["true"], ['{"a":"\\n"}'],
    ],
)
def test_canonical_form(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(canonical_json(F.col("t")).alias("c")).collect()
    forms = {r.c for r in rows}
    assert len(forms) == 1 and json.loads(forms.pop()) == json.loads(texts[0])


def test_canonical_fields(spark):
    rows = spark.createDataFrame([('{"b":{"y":1.0,"x":"1"},"a":"1","n":null,"m":1e1}',), ("[1]",), (None,)], "t string")
    got = [r[0] for r in rows.select(canonical_fields(F.col("t"))).collect()]
    assert got == [{"b": '{"x":"1","y":1}', "a": '"1"', "n": None, "m": "10"}, None, None]
