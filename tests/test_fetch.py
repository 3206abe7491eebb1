"""Fetching planned URLs: each distinct URL once, content or error recorded, never a failed job."""

from __future__ import annotations

from opencatalog.operators.fetch import fetch_urls


def test_fetch_file_urls(spark, tmp_path):
    # Made-up files standing in for downloaded catalog pages.
    (tmp_path / "a.json").write_bytes(b'{"results": []}')
    good = (tmp_path / "a.json").as_uri()
    missing = (tmp_path / "missing.json").as_uri()
    plan = spark.createDataFrame(
        [(good, "a/a.json"), (good, "a/a.json"), (missing, "m.json"), ("notascheme://x", "x.json")],
        "url string, target_path string",
    )
    rows = {r.url: r for r in fetch_urls(plan, partitions=2, timeout=2).collect()}
    assert set(rows) == {good, missing, "notascheme://x"}
    assert bytes(rows[good].content) == b'{"results": []}' and rows[good].error is None
    assert rows[missing].content is None and rows[missing].error
    assert rows["notascheme://x"].error
