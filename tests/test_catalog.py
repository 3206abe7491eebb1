"""Catalog shredding jobs against brute-force Python versions, on the test tables."""

from __future__ import annotations

import json
import os

import brute
import pytest

from opencatalog.plans import catalog


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _tuple_key(t):
    return tuple((x is None, str(x)) for x in t)


def _column_key(r):
    return (r["resource_id"], r["field_number"])


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_rejects(spark, root):
    got = {(r["path"], r["reason"]) for r in _rows(catalog.catalog_rejects(spark, root))}
    want = {(p, reason) for p, _, _, _, reason in brute.catalog_docs(root) if reason}
    assert got == want


def test_domain_load(spark, root):
    got = sorted(_rows(catalog.domain_load(spark, root)), key=lambda r: (r["domain"] is None, r["domain"] or ""))
    doms = {brute.as_text(brute.sub(e, "metadata", "domain")) for _, _, _, e in brute.all_envelopes(root)}
    want = sorted(({"domain": d} for d in doms), key=lambda r: (r["domain"] is None, r["domain"] or ""))
    assert got == want


def _norm_json(v):
    return None if v is None else json.loads(v)


def test_resource_load(spark, root):
    got = {r["resource_id"]: r for r in _rows(catalog.resource_load(spark, root))}
    want = {r["resource_id"]: r for r in brute.resource_load(root)}
    assert got.keys() == want.keys()
    for rid, w in want.items():
        g = got[rid]
        for k in ("domain", "name", "description", "permalink"):
            assert g[k] == w[k], (rid, k)
        for k in ("metadata", "classification", "owner", "creator", "resource"):
            assert _norm_json(g[k]) == w[k], (rid, k)


def test_column_load(spark, root):
    key = _column_key
    got = sorted(_rows(catalog.column_load(spark, root)), key=key)
    want = sorted(brute.column_load(root), key=key)
    assert got == want


def test_resource_timeline(spark, root):
    want = []
    for _, _, _, env in brute.all_envelopes(root):
        dom = brute.sub(env, "metadata", "domain")
        if dom is None:
            continue
        r = brute.sub(env, "resource") or {}
        want.append(
            (
                brute.as_text(r.get("id")),
                dom,
                brute.iso_timestamp(r.get("updatedAt"), True),
                brute.iso_timestamp(r.get("createdAt"), True),
                brute.iso_timestamp(r.get("metadata_updated_at"), True),
                brute.iso_timestamp(r.get("data_updated_at"), True),
                brute.as_text(r.get("name")),
                brute.as_text(env.get("permalink")),
            )
        )
    got = [tuple(r) for r in catalog.resource_timeline(spark, root).collect()]
    k = _tuple_key
    assert sorted(got, key=k) == sorted(want, key=k)


def test_resource_views(spark, root):
    cur = brute.current_envelopes(root)
    cats, tags, pvs = [], [], []
    for rid, env in cur.items():
        for i, c in enumerate(brute.sub(env, "classification", "categories") or []):
            cats.append((rid, i, brute.as_text(c)))
        for i, c in enumerate(brute.sub(env, "classification", "domain_tags") or []):
            tags.append((rid, i, brute.as_text(c)))
        pv = brute.sub(env, "resource", "page_views")
        if isinstance(pv, dict):
            pvs.append(
                (
                    brute.as_text(brute.sub(env, "metadata", "domain")),
                    rid,
                    brute.iso_timestamp(brute.sub(env, "resource", "updatedAt")),
                    pv.get("page_views_last_week"),
                    pv.get("page_views_last_month"),
                    pv.get("page_views_total"),
                )
            )
    k = _tuple_key
    assert sorted(map(tuple, catalog.resource_category(spark, root).collect()), key=k) == sorted(cats, key=k)
    assert sorted(map(tuple, catalog.resource_domain_tag(spark, root).collect()), key=k) == sorted(tags, key=k)
    assert sorted(map(tuple, catalog.resource_page_view(spark, root).collect()), key=k) == sorted(pvs, key=k)


def test_resource_cooked(spark, root):
    cur = brute.current_envelopes(root)
    want = []
    for rid, env in cur.items():
        r = brute.sub(env, "resource")
        if not isinstance(r, dict):
            continue
        want.append(
            (
                brute.as_text(brute.sub(env, "metadata", "domain")),
                rid,
                brute.as_text(env.get("permalink")),
                *[brute.as_text(r.get(f)) for f in (
                    "name", "id", "description", "attribution", "attribution_link", "type",
                    "lens_view_type", "lens_display_type", "blob_mime_type")],
                *[brute.iso_timestamp(r.get(f)) for f in (
                    "updatedAt", "createdAt", "metadata_updated_at", "data_updated_at")],
            )
        )
    k = _tuple_key
    got = sorted(map(tuple, catalog.resource_cooked(spark, root).collect()), key=k)
    assert got == sorted(want, key=k)


def test_column_search(spark, root):
    res = {r["resource_id"]: r for r in brute.resource_load(root)}
    hits = [c for c in brute.column_load(root) if "widget" in brute.folded_tokens(c["description"])]
    hits.sort(key=lambda c: (c["resource_id"], c["field_number"]))
    want = [
        (
            brute.highlight(c["description"], {"widget"}),
            c["resource_id"],
            res[c["resource_id"]]["name"],
            c["name"],
            c["field_number"],
            c["field_name"],
            c["description"],
        )
        for c in hits[:100]
    ]
    got = [tuple(r) for r in catalog.column_search(spark, root).collect()]
    got.sort(key=lambda t: (t[1], t[4]))
    assert got == want
