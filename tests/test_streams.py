"""Streaming jobs: arrival order, batch sizes and restarts do not change the result."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import brute
import pyarrow as pa
import pyarrow.parquet as pq

from opencatalog.functions.text import fold_py


def _split(rows, parts, seed):
    rows = list(rows)
    random.Random(seed).shuffle(rows)
    return [rows[i::parts] for i in range(parts)]


def _write_chunks(folder, name, chunks, schema, start=0):
    folder.mkdir(parents=True, exist_ok=True)
    for i, chunk in enumerate(chunks, start=start):
        pq.write_table(pa.Table.from_pylist(chunk, schema=schema), str(folder / f"{name}-{i:03d}.parquet"))


def _want_entries(sf):
    best = {}
    for path, mtime, pos, env in brute.all_envelopes(sf):
        rid = brute.sub(env, "resource", "id")
        if rid is None:
            continue
        key = (mtime, path, pos)
        if rid not in best or key > best[rid][0]:
            best[rid] = (key, env)
    return {
        rid: (brute.sub(e, "metadata", "domain"), brute.sub(e, "resource", "name"), e.get("permalink"), k[1], k[0])
        for rid, (k, e) in best.items()
    }


def test_catalog_stream_any_order_and_restart(spark, sf, tmp_path):
    table = pq.read_table(f"{sf}/catalog_files.parquet")
    chunks = _split(table.to_pylist(), 4, seed=7)
    src = tmp_path / "src"
    work = str(tmp_path / "work")
    _write_chunks(src, "catalog_files", chunks[:3], table.schema)
    first = _run(spark, src, work)
    assert first.count() > 0
    # New files arrive; the restarted stream picks up only those and the result is complete.
    _write_chunks(src, "catalog_files", [chunks[3]], table.schema, start=3)
    got = {r.resource_id: tuple(r)[1:] for r in _run(spark, src, work).collect()}
    assert got == _want_entries(sf)
    from opencatalog.streaming import catalog_stream

    rejected = sorted(r.path for r in catalog_stream.quarantined(spark, work).collect())
    want = sorted(p for p, _, _, _, reason in brute.catalog_docs(sf) if reason)
    assert rejected == want


def _run(spark, src, work):
    from opencatalog.streaming import catalog_stream

    q = catalog_stream.start_catalog_stream(spark, str(src), work, glob="catalog_files-*.parquet", files_per_batch=2)
    q.awaitTermination()
    return catalog_stream.current_entries(spark, work)


def test_search_log_counts(spark, sf, tmp_path):
    table = pq.read_table(f"{sf}/search_requests.parquet")
    rows = table.to_pylist()
    src = tmp_path / "log"
    _write_chunks(src, "search_requests", [rows], table.schema)
    from opencatalog.streaming import search_log

    q = search_log.start_search_log_stream(spark, str(src), str(tmp_path / "w"), glob="search_requests-*.parquet")
    q.awaitTermination()
    got = {(r.day, r.term_key): r.requests for r in search_log.current_counts(spark, str(tmp_path / "w")).collect()}
    seen, want = set(), defaultdict(int)
    for r in rows:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        key = " ".join(fold_py(t) for t in brute.TOKEN.findall(r["term"]))
        day = r["asked_at"].astimezone(datetime.timezone.utc).date()
        want[(day, key)] += 1
    assert got == dict(want)
