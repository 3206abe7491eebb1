"""Incremental ingest: change report, new state, idempotence and incremental upkeep."""

from __future__ import annotations

import hashlib
import json

import brute
from pyspark.sql import functions as F

from opencatalog.operators import ingest as ing
from opencatalog.operators import search, shred
from opencatalog.plans import ingest as jobs
from opencatalog.sources.tables import read_table


def _brute_report(root):
    disk = {r["path"]: r for r in brute.load(root, "catalog_files") if brute.is_catalog_path(r["path"])}
    store = {r["path"]: r for r in brute.load(root, "blob_store")}
    out = {}
    for p in set(disk) | set(store):
        d, s = disk.get(p), store.get(p)
        if d is None:
            act = "gone"
        elif s is None:
            act = "insert"
        elif d["mtime"] <= s["mtime"]:
            act = "not_newer"
        elif hashlib.sha1(d["content"]).hexdigest().upper() != s["blob_checksum"]:
            act = "replace"
        else:
            act = "touched"
        out[p] = (act, d and d["mtime"], s and s["mtime"])
    return out


def test_change_report(spark, sf):
    got = {r.path: (r.action, r.disk_mtime, r.stored_mtime) for r in jobs.ingest_change_report(spark, sf).collect()}
    assert got == _brute_report(sf)


def test_ingest_state_and_rerun(spark, sf):
    files, state = read_table(spark, sf, "catalog_files"), read_table(spark, sf, "blob_store")
    new_state, _ = ing.ingest(files, state)
    report = _brute_report(sf)
    disk = {r["path"]: r for r in brute.load(sf, "catalog_files")}
    store = {r["path"]: r for r in brute.load(sf, "blob_store")}
    want = {}
    for p, (act, _, _) in report.items():
        if act in ("insert", "replace"):
            c = disk[p]["content"]
            want[p] = (disk[p]["mtime"], c, hashlib.sha1(c).hexdigest().upper())
        elif p in store:
            s = store[p]
            want[p] = (s["mtime"], s["blob"], s["blob_checksum"])
    got = {r.path: (r.mtime, bytes(r.blob), r.blob_checksum) for r in new_state.collect()}
    assert got == want
    # Ingesting the same files into the new state changes nothing.
    again, changed = ing.ingest(files, new_state)
    assert changed.count() == 0
    assert sorted(map(tuple, again.select("path", "mtime", "blob_checksum").collect())) == sorted(
        (p, v[0], v[2]) for p, v in want.items()
    )


def test_published_version_is_read_back(spark, sf, tmp_path):
    out = jobs.catalog_ingest(spark, sf, str(tmp_path / "blob_store"))
    assert (tmp_path / "blob_store").is_dir()
    assert out.count() == len({p for p, (a, _, _) in _brute_report(sf).items()})


def test_refresh_equals_full_shred(spark, sf, tmp_path):
    new_state, _ = ing.ingest(read_table(spark, sf, "catalog_files"), read_table(spark, sf, "blob_store"))
    envelopes = shred.all_envelopes(new_state.select("path", "mtime", F.col("blob").alias("content"))).cache()
    got = jobs.incremental_catalog_refresh(spark, sf, str(tmp_path))
    want = shred.resource_load(envelopes)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    # The index was kept by the same run; a second one finds nothing to do and reads it.
    maintained, rebuilt = jobs.text_index_maintenance(spark, sf, str(tmp_path)), search.column_text_index(shred.column_load(envelopes))
    assert maintained.exceptAll(rebuilt).count() == 0
    assert rebuilt.exceptAll(maintained).count() == 0


def test_volatile_free_changes(spark, sf):
    disk = {r["path"]: r["content"] for r in brute.load(sf, "catalog_files") if brute.is_catalog_path(r["path"])}
    store = {r["path"]: r["blob"] for r in brute.load(sf, "blob_store")}

    def strip(doc):
        res = doc.get("results") if isinstance(doc, dict) else None
        if not isinstance(res, list):
            return res
        return [
            {**e, "resource": {k: v for k, v in e["resource"].items() if k != "page_views"}}
            if isinstance(e, dict) and isinstance(e.get("resource"), dict)
            else e
            for e in res
        ]

    want = {}
    for p in set(disk) & set(store):
        a, b = disk[p], store[p]
        da, ra = brute.decode(a)
        db, rb = brute.decode(b)
        changed = a != b
        content = None if (ra or rb) else strip(da) != strip(db)
        want[p] = (changed, content, None if content is None else changed and not content)
    got = {r.path: (r.bytes_changed, r.content_changed, r.volatile_only) for r in jobs.volatile_free_changes(spark, sf).collect()}
    assert got == want


def test_checksum_of_known_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"abc"),)], "c binary")
    assert df.select(ing.checksum(F.col("c"))).first()[0] == "A9993E364706816ABA3E25717850C26C9CD0D89D"
    assert json.loads("[]") == []
