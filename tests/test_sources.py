"""Listing folders, however their location is written."""

from __future__ import annotations

import pytest
from opencatalog.sources.tables import list_files


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_listed_paths_are_relative(spark, tmp_path, prefix):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "c.json").write_bytes(b"{}")
    (tmp_path / "d.json").write_bytes(b"[1]")
    rows = list_files(spark, f"{prefix}{tmp_path}", with_content=True).collect()
    assert {(r.path, r.size, bytes(r.content)) for r in rows} == {("a b/c.json", 2, b"{}"), ("d.json", 3, b"[1]")}
