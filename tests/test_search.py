"""Search jobs against brute-force scans of the shredded catalog."""

from __future__ import annotations

import math
from collections import defaultdict

import brute
import pytest
from pyspark.sql import functions as F

from opencatalog.functions.text import fold, fold_py, highlight
from opencatalog.operators import search
from opencatalog.plans import search as jobs


@pytest.fixture(scope="module")
def catalog(sf):
    return brute.resource_load(sf), brute.column_load(sf)


def test_fold_and_highlight_rules(spark):
    df = spark.createDataFrame(
        [("Café, cafe", "cafe"), ("Water use; water_main waterfall", "water"), ("ÀÉÎÕÜ ñ", "aeiou")], "t string, term string"
    )
    rows = df.select(highlight(F.col("t"), F.array(F.col("term"))).alias("h"), fold(F.col("t")).alias("f")).collect()
    assert rows[0].h == "<b>Café</b>, <b>cafe</b>"
    assert rows[1].h == "<b>Water</b> use; <b>water</b>_main waterfall"
    assert rows[2].f == "aeiou n" and fold_py("ÀÉÎÕÜ ñ") == "aeiou n"


def test_resource_text_index(spark, sf, catalog, tmp_path):
    resources, _ = catalog
    want = {}
    for r in resources:
        for field in ("name", "description"):
            for pos, tok in enumerate(brute.folded_tokens(r[field])):
                want.setdefault((r["resource_id"], field, tok), []).append(pos)
    got = {(r.resource_id, r.field, r.term): list(r.positions) for r in jobs.resource_text_index(spark, sf, str(tmp_path / "idx")).collect()}
    assert got == want


def test_column_text_index(spark, sf, catalog, tmp_path):
    _, columns = catalog
    want = {}
    for c in columns:
        for field in ("field_name", "name", "description"):
            for pos, tok in enumerate(brute.folded_tokens(c[field])):
                want.setdefault((c["resource_id"], c["field_number"], field, tok), []).append(pos)
    got = {
        (r.resource_id, r.field_number, r.field, r.term): list(r.positions)
        for r in jobs.column_text_index(spark, sf, str(tmp_path / "cidx")).collect()
    }
    assert got == want


def test_resource_search(spark, sf, catalog):
    resources, _ = catalog
    want = {}
    for r in resources:
        for field in ("name", "description"):
            if "water" in brute.folded_tokens(r[field]):
                want[(r["resource_id"], field)] = brute.highlight(r[field], {"water"})
    got = {(r.resource_id, r.field): r.highlighted for r in jobs.resource_search(spark, sf).collect()}
    assert got == want


def test_phrase_and_prefix(spark, sf, catalog):
    _, columns = catalog
    phrase, pref = {}, {}
    for c in columns:
        toks = brute.folded_tokens(c["description"])
        n = sum(1 for i in range(len(toks) - 1) if toks[i] == "permit" and toks[i + 1] == "inspection")
        if n:
            phrase[(c["resource_id"], c["field_number"])] = n
        m = sorted({t for t in toks if t.startswith("park")})
        if m:
            pref[(c["resource_id"], c["field_number"])] = m
    assert {(r.resource_id, r.field_number): r.occurrences for r in jobs.phrase_search(spark, sf).collect()} == phrase
    assert {(r.resource_id, r.field_number): list(r.matched_terms) for r in jobs.prefix_search(spark, sf).collect()} == pref


def test_bm25(spark, sf, catalog):
    _, columns = catalog
    docs = [(c["resource_id"], c["field_number"], brute.folded_tokens(c["description"])) for c in columns]
    n_docs = len(docs)
    avgdl = sum(len(t) for _, _, t in docs) / n_docs
    n = sum(1 for _, _, t in docs if "hydrant" in t)
    idf = math.log((n_docs - n + 0.5) / (n + 0.5))
    idf = idf if idf > 0 else 1e-6
    scored = []
    for rid, fn, toks in docs:
        tf = toks.count("hydrant")
        if tf:
            scored.append((-(idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))), rid, fn))
    scored.sort()
    want = [(rid, fn, i + 1) for i, (_, rid, fn) in enumerate(scored[:100])]
    got = sorted(((r.resource_id, r.field_number, r.rank) for r in jobs.bm25_column_search(spark, sf).collect()), key=lambda x: x[2])
    assert got == want
    top = {(r.resource_id, r.field_number): r.score for r in jobs.bm25_column_search(spark, sf).collect()}
    for s, rid, fn in scored[:100]:
        assert abs(top[(rid, fn)] + s) < 1e-9


def _requests(sf):
    reqs = {}
    for r in brute.load(sf, "search_requests"):
        reqs[r["request_id"]] = r
    return reqs


def test_batch_search_and_stats(spark, sf, catalog):
    _, columns = catalog
    ordered = sorted(columns, key=lambda c: (c["resource_id"], c["field_number"]))
    tokset = [(c, set(brute.folded_tokens(c["description"]))) for c in ordered]
    want = {}
    stats = defaultdict(lambda: [0, 0, set()])
    by_key = {}
    for rid, r in _requests(sf).items():
        toks = brute.folded_tokens(r["term"])
        key = " ".join(toks)
        if key not in by_key:
            by_key[key] = [c for c, ts in tokset if toks and all(t in ts for t in toks)]
        stats[key][0] += 1
        k = r["max_rows"] if r["max_rows"] is not None else 5
        for rank, c in enumerate(by_key[key][:k], start=1):
            want[(rid, rank)] = (c["resource_id"], c["field_number"], brute.highlight(c["description"], set(toks)))
    got = {(r.request_id, r.rank): (r.resource_id, r.field_number, r.highlighted) for r in jobs.batch_column_search(spark, sf).collect()}
    assert got == want
    want_stats = {
        key: (v[0], len(by_key[key]), len({c["resource_id"] for c in by_key[key]})) for key, v in stats.items()
    }
    got_stats = {r.term_key: (r.requests, r.matching_columns, r.matching_resources) for r in jobs.search_term_stats(spark, sf).collect()}
    assert got_stats == want_stats


def test_terms_match_without_grouping(spark):
    columns = spark.createDataFrame([("r", 1, "Café water main"), ("r", 2, "main main"), ("s", 1, None), ("t", 1, "water")], "resource_id string, field_number int, description string")
    terms = {"water": ["water"], "main cafe": ["main", "cafe"], "main main": ["main", "main"], "": [], "main gas": ["main", "gas"]}
    matches = search.term_matches(columns, spark.createDataFrame(list(terms.items()), "term_key string, term_tokens array<string>"))
    assert sorted(map(tuple, matches.collect())) == [("main cafe", "r", 1), ("main main", "r", 1), ("main main", "r", 2), ("water", "r", 1), ("water", "t", 1)]
    assert "Aggregate" not in matches._jdf.queryExecution().optimizedPlan().toString()
