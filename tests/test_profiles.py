"""Dependencies, column profiles, shared values, metadata fields and files read in parts, against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import brute
import pytest
from pyspark.sql import functions as F

from opencatalog.functions.delimited import split_records
from opencatalog.operators import dependencies, large_files
from opencatalog.plans import catalog, downloads
from opencatalog.sources.folders import file_contents, list_folder

RECORD = "path string, record bigint, width int, cells array<string>"


def _expected_dependencies(files):
    out = set()
    for path, (header, *rows) in files.items():
        rows = {tuple((r + [None] * len(header))[: len(header)]) for r in rows}
        n = [len({r[i] for r in rows}) for i in range(len(header))]
        found = {
            (a, b) for a, b in permutations(range(len(header)), 2)
            if n[a] < len(rows) and n[b] > 1 and len({(r[a], r[b]) for r in rows}) == n[a]
        }
        out |= {(path, a, b, header[a], header[b], n[a], n[b], (b, a) in found) for a, b in found}
    return out


def test_dependencies(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "FIRST_RECORDS", 5)
    drawn = random.Random(1)
    files = {}
    for f in range(12):
        rows = [["a", "b", None, "d", "a"]]
        for _ in range(drawn.choice([0, 1, 40])):
            a = drawn.choice(["x", "X", "x ", None, "y"])
            rows.append([a, str(a).lower(), drawn.choice("pq"), "same", drawn.choice([a, a, a, None if f % 2 else a])][: drawn.choice([5, 5, 5, 4 + f % 2])])
        files[f"{f}"] = rows
    records = [(p, i, len(rows[0]), r) for p, rows in files.items() for i, r in enumerate(rows)]
    got = dependencies.dataset_dependencies(spark.createDataFrame(records, RECORD)).collect()
    assert set(map(tuple, got)) == _expected_dependencies(files) and got


def test_dependencies_sort_no_cells(spark):
    records = spark.createDataFrame([("f", i, 3, [str(i % n) for n in (4, 2, 3)]) for i in range(1200)], RECORD)
    result = dependencies.dataset_dependencies(records)
    assert {(r.cid_a, r.cid_b) for r in result.collect()} == {(0, 1)}
    assert "SortAggregate" not in result._jdf.queryExecution().executedPlan().toString()


def _dataset_files(root):
    import re

    out = {}
    for r in brute.load(root, "dataset_files"):
        if re.search(r"(^|/)[a-z0-9]{4}-[a-z0-9]{4}\.(tsv|csv)\Z", r["path"]):
            rows = list(split_records(r["content"].decode(), "\t" if r["path"].endswith("tsv") else ","))
            if rows:
                out[r["path"]] = rows
    return out


def test_metadata_fields(spark, small):
    def walk(field, value, found):
        parts = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else ()
        for k, v in parts:
            name = field + k if k == "[]" and isinstance(value, list) else f"{field}.{k}".lstrip(".")
            kind = "null" if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float)) else "empty" if not v else {
                str: "string", list: "array", dict: "object"}[type(v)]
            found[name, kind] += 1
            walk(name, v, found)

    resources, occurrences = Counter(), Counter()
    for e in brute.current_envelopes(small).values():
        found = Counter()
        walk("", e, found)
        for (f, k), n in found.items():
            resources[brute.sub(e, "metadata", "domain"), f, k] += 1
            occurrences[brute.sub(e, "metadata", "domain"), f, k] += n
    got = {tuple(r)[:3]: (r.resources, r.occurrences) for r in catalog.metadata_field_profile(spark, small).collect()}
    assert got == {k: (n, occurrences[k]) for k, n in resources.items()}


# Made-up cells with line ends, quotes and separators at every place.
CELLS = ["a", "", "two\nlines", '"', '""', 'say "hi"\n', ",", "\n", "\n\n\"\n,\"", "é\r\nü", "plain text", 'ends with "', '"\n', "x" * 90 + "\n" + "y" * 90]


@pytest.mark.parametrize("part_bytes", [7, 64, 10_000])
def test_a_file_divided_anywhere_gives_the_same_records(spark, tmp_path, part_bytes):
    drawn = random.Random(part_bytes)
    rows = [["id", "first\ncolumn", "last"]] + [[str(i), drawn.choice(CELLS), drawn.choice(CELLS)] for i in range(40 if part_bytes < 10 else 400)]
    text = "\n".join(",".join(f'"{c.replace(chr(34), chr(34) * 2)}"' if set(c) & set(',"\r\n') else c for c in r) for r in rows)
    for end in ("", "\n"):
        path = tmp_path / f"export{len(end)}.csv"
        path.write_bytes((text + end).encode())
        got = sorted(map(tuple, large_files.read_large_file(spark, str(path), ",", part_bytes).coalesce(4).collect()))
        assert got == [(i, [c or None for c in r]) for i, r in enumerate(rows)]
        assert large_files.header(str(path)) == rows[0]
    table = downloads.load_large_export(spark, str(path), {"id": "bigint"}, part_bytes=10_000)
    assert table.columns == ["row_number", "id", "first\ncolumn", "last"] and table.agg(F.sum("id"), F.max("row_number")).first() == (
        sum(range(len(rows) - 1)), len(rows) - 1
    )


def test_download_folders(spark, tmp_path):
    for path, content in {"a/b/c.json": b'{"results":[1,2]}', "a/empty.json": b"", "top.json": b"[1]", "a/x.txt": b"{}", "a/bad.json": b"\xff"}.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    got = {r.file_path: tuple(r)[1:] for r in downloads.load_download_folder(spark, f"file:{tmp_path}").collect()}
    assert {p: (v[0], *v[2:]) for p, v in got.items()} == {
        "a/b/c.json": (17, "ok", 2), "a/empty.json": (0, "not_json", None), "top.json": (3, "ok", 0), "a/bad.json": (1, "not_utf8", None)
    }
    assert got["a/empty.json"][1] == "DA39A3EE5E6B4B0D3255BFEF95601890AFD80709"
    listed = list_folder(spark, str(tmp_path))
    assert {r.path for r in listed.collect()} == got.keys() | {"a/x.txt"}
    # Only named files are read: one is gone, and another may change.
    (tmp_path / "top.json").unlink()
    read = file_contents(str(tmp_path), "blob")(spark.createDataFrame([("a/x.txt",)], "path string")).collect()
    assert [(r.path, bytes(r.blob)) for r in read] == [("a/x.txt", b"{}")]
