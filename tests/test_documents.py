"""PDF layout, Markdown link and request-plan jobs against brute-force versions."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import brute
from opencatalog.plans import loader


def _int(v):
    return int(v) if v is not None and re.fullmatch(r"[+-]?\d+", v) else None


def _layouts(root):
    out = {}
    for r in brute.load(root, "layout_docs"):
        try:
            out[r["doc_id"]] = ET.fromstring(re.sub(r"<!DOCTYPE[^>]*>", "", r["xml"]))
        except ET.ParseError:
            continue
    return out


def test_catalog_fetch_plan(spark, sf):
    rows = {(r["domain"], r["count"]) for r in brute.load(sf, "portal_list") if r["count"] > 0}
    got = {r.url: (r.domain, r.target_path) for r in loader.catalog_fetch_plan(spark, sf, "https://api.example.org").collect()}
    assert got == {
        f"https://api.example.org/api/catalog/v1?domains={d}&offset=0&limit={c}": (d, f"{d}/{d}.json") for d, c in rows
    }
