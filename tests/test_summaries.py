"""Summaries, nesting, integrity checks, typed schemas and the loader path, against brute force."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import brute
import pytest

from opencatalog.plans import catalog as jobs
from opencatalog.plans import loader


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def shredded(root):
    envs = brute.all_envelopes(root)
    return envs, brute.resource_load(root), brute.column_load(root)


def test_domain_summary_and_nesting(spark, root, shredded):
    envs, res, cols = shredded
    domains = {brute.as_text(brute.sub(e, "metadata", "domain")) for _, _, _, e in envs}
    ncols = Counter(c["resource_id"] for c in cols)
    want, ids = {}, defaultdict(list)
    for d in domains:
        rs = [r for r in res if r["domain"] == d]
        counts = [ncols[r["resource_id"]] for r in rs]
        want[d] = (len(rs), sum(1 for n in counts if n), sum(counts), max(counts, default=0))
        ids[d] = sorted(r["resource_id"] for r in rs)
    got = {r.domain: tuple(r)[1:] for r in jobs.domain_summary(spark, root).collect()}
    assert got == want
    nest = {r.domain: (list(r.resource_ids), r.resources) for r in jobs.domain_nesting(spark, root).collect()}
    assert nest == {d: (ids[d], len(ids[d])) for d in domains}


def test_type_mix_twins_collisions_screening(spark, root, shredded):
    _, res, cols = shredded
    dom = {r["resource_id"]: r["domain"] for r in res}
    mix = defaultdict(lambda: [0, set()])
    for c in cols:
        k = (dom[c["resource_id"]], c["data_type"])
        mix[k][0] += 1
        mix[k][1].add(c["resource_id"])
    got = {(r.domain, r.data_type): (r.columns, r.resources) for r in jobs.declared_type_mix(spark, root).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in mix.items()}

    sigs = defaultdict(list)
    per = defaultdict(list)
    for c in sorted(cols, key=lambda c: (c["resource_id"], c["field_number"])):
        per[c["resource_id"]].append(c["field_name"])
    for rid, names in per.items():
        sigs[tuple(names)].append(rid)
    want = {}
    for names, rids in sigs.items():
        if len(rids) > 1:
            for rid in rids:
                want[rid] = (min(rids), len(rids), len(names))
    assert {r.resource_id: tuple(r)[1:] for r in jobs.schema_twins(spark, root).collect()} == want

    coll = defaultdict(list)
    for c in cols:
        if c["field_name"] is not None:
            coll[(c["resource_id"], c["field_name"].lower())].append(c["field_number"])
    want = {k: (len(v), sorted(v)) for k, v in coll.items() if len(v) > 1}
    got = {(r.resource_id, r.field_name_key): (r.occurrences, list(r.field_numbers)) for r in jobs.field_name_collisions(spark, root).collect()}
    assert got == want

    want = {}
    for r in res:
        cs = [c for c in cols if c["resource_id"] == r["resource_id"]]
        lens = [len(c["field_name"]) for c in cs if c["field_name"] is not None]
        longest = max(lens) if lens else None
        reason = "no_columns" if not cs else ("long_field_name" if (longest or 0) >= 100 else None)
        want[r["resource_id"]] = (len(cs), longest, reason is None, reason)
    assert {r.resource_id: tuple(r)[1:] for r in jobs.resource_screening(spark, root).collect()} == want


def test_page_view_leaders(spark, root):
    rows = [r for r in jobs.resource_page_view(spark, root).collect() if r.page_views_total is not None and r.domain is not None]
    by = defaultdict(list)
    for r in rows:
        by[r.domain].append((-r.page_views_total, r.resource_id))
    want = {}
    for d, v in by.items():
        for rank, (neg, rid) in enumerate(sorted(v)[:10], start=1):
            want[(d, rank)] = (rid, -neg)
    got = {(r.domain, r.rank): (r.resource_id, r.page_views_total) for r in jobs.page_view_leaders(spark, root).collect()}
    assert got == want


def test_catalog_nesting(spark, root, shredded):
    _, res, cols = shredded
    per = defaultdict(list)
    for c in sorted(cols, key=lambda c: c["field_number"]):
        per[c["resource_id"]].append((c["field_number"], c["field_name"], c["data_type"], c["name"], c["description"]))
    got = {r.resource_id: (r.domain, [tuple(x) for x in r.columns]) for r in jobs.catalog_nesting(spark, root).collect()}
    assert got == {r["resource_id"]: (r["domain"], per[r["resource_id"]]) for r in res}


def test_integrity(spark, root, shredded):
    envs, res, cols = shredded
    keys = Counter()
    for _, _, _, e in envs:
        rid = brute.sub(e, "resource", "id")
        if rid is None:
            continue
        keys[("resources", rid)] += 1
        names = brute.sub(e, "resource", "columns_name")
        for i in range(len(names) if isinstance(names, list) else 0):
            keys[("resource_columns", f"{rid}/{i + 1}")] += 1
    got = {(r.table_name, r.key_value): r.occurrences for r in jobs.primary_key_violations(spark, root).collect()}
    assert got == {k: v for k, v in keys.items() if v > 1}
    nn = {(r.table_name, r.column_name): r.null_rows for r in jobs.not_null_violations(spark, root).collect()}
    assert nn == {
        ("resources", "resource_id"): 0,
        ("resources", "resource"): sum(r["resource"] is None for r in res),
        ("resource_columns", "resource_id"): 0,
        ("resource_columns", "field_number"): 0,
        ("resource_columns", "data_type"): sum(c["data_type"] is None for c in cols),
        ("resource_columns", "name"): sum(c["name"] is None for c in cols),
        ("resource_columns", "description"): sum(c["description"] is None for c in cols),
    }


def test_schemas(spark, root, shredded):
    _, res, cols = shredded
    dom = {r["resource_id"]: r["domain"] for r in res}
    ns = {r["domain"]: r["namespace"] for r in brute.load(root, "namespace_map")}
    tmap = {"Text": "string", "URL": "string", "Number": "bigint", "Date": "timestamp", "Calendar date": "date"}
    want = {
        (c["resource_id"], c["field_number"]): (
            ns.get(dom[c["resource_id"]], "default"),
            "r_" + c["resource_id"].replace("-", "_"),
            c["field_name"],
            tmap.get(c["data_type"], "string"),
            c["description"],
        )
        for c in cols
    }
    got = {(r.resource_id, r.field_number): (r.namespace, r.table_name, r.column_name, r.spark_type, r.comment) for r in jobs.dataset_schemas(spark, root).collect()}
    assert got == want
    pos = {(r.resource_id, r.field_number): r.column_name for r in jobs.positional_schemas(spark, root).collect()}
    assert pos == {(c["resource_id"], c["field_number"]): f"f_{c['field_number']}_{c['field_name']}" for c in cols}


def _loader_brute(root):
    portals = {r["domain"] for r in brute.load(root, "portal_list") if r["count"] > 0}
    payloads = []
    for f in brute.load(root, "catalog_files"):
        name = f["path"].rsplit("/", 1)[-1]
        for d in portals:
            if name == d + ".json":
                payloads.append((d, f))
    best = {}
    for d, f in payloads:
        doc, reason = brute.decode(f["content"])
        if reason:
            continue
        for pos, env in brute.envelopes_of(doc):
            rid = brute.sub(env, "resource", "id")
            if rid is None:
                continue
            key = (f["mtime"], f["path"], pos)
            if rid not in best or key > best[rid][0]:
                best[rid] = (key, env)
    return portals, payloads, {k: v[1] for k, v in best.items()}


def test_loader_path(spark, root):
    portals, payloads, best = _loader_brute(root)
    got = {r.path: (r.domain, r.mtime) for r in loader.portal_payloads(spark, root).collect()}
    assert got == {f["path"]: (d, f["mtime"]) for d, f in payloads}
    env = {r.resource_id: (r.domain, r.name, r.permalink) for r in loader.envelope_load(spark, root).collect()}
    assert env == {
        rid: (brute.sub(e, "metadata", "domain"), brute.sub(e, "resource", "name"), e.get("permalink")) for rid, e in best.items()
    }
    zipped = {}
    for rid, e in best.items():
        r = e.get("resource") or {}
        arrays = [r.get(k) for k in ("columns_field_name", "columns_datatype", "columns_name", "columns_description")]
        if not isinstance(arrays[0], list) or not arrays[0]:
            continue
        m = min(len(a) if isinstance(a, list) else 0 for a in arrays)
        for i in range(m):
            zipped[(rid, i + 1)] = tuple(brute.as_text(a[i]) for a in arrays)
    got = {(r.resource_id, r.field_number): (r.field_name, r.data_type, r.name, r.description) for r in loader.column_zip_load(spark, root).collect()}
    assert got == zipped
    doms = {d for d, _ in payloads}
    want_fk = {("resources", rid): brute.sub(e, "metadata", "domain") for rid, e in best.items() if brute.sub(e, "metadata", "domain") is not None and brute.sub(e, "metadata", "domain") not in doms}
    got_fk = {(r.table_name, r.key_value): r.missing_parent for r in loader.foreign_key_violations(spark, root).collect()}
    assert got_fk == want_fk


def test_portal_freshness(spark, root, shredded):
    import datetime as dt

    _, res, _ = shredded
    stamps = {}
    for r in res:
        t = brute.iso_timestamp((r["resource"] or {}).get("data_updated_at") if isinstance(r["resource"], dict) else None)
        stamps.setdefault(r["domain"], []).append(t)
    known = [t for ts in stamps.values() for t in ts if t is not None]
    newest = max(known)
    got = {r.domain: r for r in jobs.portal_freshness(spark, root).collect()}
    assert set(got) == set(stamps)
    for d, ts in stamps.items():
        g = got[d]
        dated = [t for t in ts if t is not None]
        assert (g.resources, g.dated_resources) == (len(ts), len(dated))
        stale = sum(1 for t in dated if (newest.date() - t.date()).days > 365)
        assert g.stale_resources == stale
        if dated:
            assert g.newest_update.astimezone(dt.timezone.utc).replace(tzinfo=None) == max(dated)
