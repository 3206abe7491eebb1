"""Boolean search: index evaluation equals row evaluation equals a brute-force scan."""

from __future__ import annotations

import brute

from opencatalog.operators.boolean import Near, Term, search_index, search_rows
from opencatalog.operators.search import column_text_index
from opencatalog.plans import search as jobs
from opencatalog.plans.search import _columns

FIELDS = ("field_name", "name", "description")


def _brute(expr, row):
    toks = {f: brute.folded_tokens(row[f]) for f in FIELDS}
    kind = type(expr).__name__
    if kind == "Term":
        fs = [expr.field] if expr.field else FIELDS
        return any(brute.fold(expr.text) in toks[f] for f in fs)
    if kind == "Near":
        fs = [expr.field] if expr.field else FIELDS
        a, b = brute.fold(expr.left), brute.fold(expr.right)
        for f in fs:
            pa = [i for i, t in enumerate(toks[f]) if t == a]
            pb = [i for i, t in enumerate(toks[f]) if t == b]
            if any(abs(x - y) <= expr.distance and x != y for x in pa for y in pb):
                return True
        return False
    if kind == "And":
        return _brute(expr.left, row) and _brute(expr.right, row)
    if kind == "Or":
        return _brute(expr.left, row) or _brute(expr.right, row)
    return not _brute(expr.inner, row)


def test_boolean_search_three_ways(spark, sf):
    queries = [
        jobs.default_boolean_query(),
        Term("Permit") & Term("inspection", field="description"),
        ~(Term("water") | Term("sewer")) & Near("permit", "permit", 2),
    ]
    cols = _columns(spark, sf).cache()
    key = ["resource_id", "field_number"]
    postings = column_text_index(cols).cache()
    rows = brute.column_load(sf)
    for q in queries:
        want = {(r["resource_id"], r["field_number"]) for r in rows if _brute(q, r)}
        via_index = {tuple(r) for r in search_index(q, postings, cols.select(*key), key).collect()}
        via_rows = {tuple(r) for r in search_rows(q, cols, key, list(FIELDS)).collect()}
        assert via_index == want
        assert via_rows == want
    assert {tuple(r) for r in jobs.boolean_search(spark, sf).collect()} == {
        (r["resource_id"], r["field_number"]) for r in rows if _brute(jobs.default_boolean_query(), r)
    }
