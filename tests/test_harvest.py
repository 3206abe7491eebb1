"""Harvests that carry state, and the searches and reports that read it."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import brute
import pytest
from pyspark.sql import functions as F

from opencatalog.operators import harvest as hv
from opencatalog.operators.ranking import matching_documents
from opencatalog.plans import catalog, search
from opencatalog.plans import harvest as jobs
from opencatalog.sources.state import State

FILE = "path string, mtime bigint, size bigint, content binary"


def _file(path, mtime, *resources):
    """A catalog file with made-up resources: (id, description) each."""
    page = {"results": [
        {"resource": {"id": i, "name": f"n {i}", "description": d, "columns_name": ["c", d]}, "metadata": {"domain": path[0]}} for i, d in resources
    ]}
    content = json.dumps(page).encode()
    return path, mtime, len(content), content


def _files(spark, *rows):
    return spark.createDataFrame(rows, FILE)


def _tables(state):
    names = [n for n in hv.TABLES if n != "contents"]
    return {n: sorted((tuple(map(str, r)) for r in state.table(n).collect())) for n in names}


# r1 leaves its newest file, so that an older, untouched one holds it; r3 only changes its file's time; one file is broken.
MANY = [_file("x/f.json", 1, *[(f"x{i}", "words") for i in range(40)])]
FIRST = [*MANY, _file("a/f.json", 5, ("r1", "old words"), ("r2", "stays")), _file("b/f.json", 4, ("r1", "older words")), _file("c/f.json", 1, ("r3", "same"))]
SECOND = [*MANY, _file("a/f.json", 9, ("r2", "stays"), ("r4", "is new")), FIRST[2], ("c/f.json", 8, *FIRST[3][2:]), ("d/f.json", 8, 1, b"{")]


@pytest.fixture(scope="module")
def first(spark, tmp_path_factory):
    return hv.harvest(hv.new_state(spark, str(tmp_path_factory.mktemp("first"))), _files(spark, *FIRST))


def test_a_stopped_harvest_changes_nothing_for_readers(spark, first, monkeypatch):
    monkeypatch.setattr(hv, "resource_text_index", lambda resources: resources.select(F.raise_error(F.lit("stopped")).alias("resource_id")))
    with pytest.raises(Exception):
        hv.harvest(first, _files(spark, *SECOND))
    assert State.current(spark, first.folder).places == first.places


def test_harvests_build_on_each_other(spark, first, tmp_path, monkeypatch):
    parsed = []
    monkeypatch.setattr(hv, "_envelopes", lambda blobs, real=hv._envelopes: parsed.append(sorted(r.path for r in blobs.collect())) or real(blobs))
    after = hv.harvest(first, _files(spark, *SECOND))
    assert parsed == [["a/f.json", "d/f.json"], ["b/f.json"]]
    assert {r.resource_id: r.description for r in after.table("resources").collect() if r.resource_id < "x"} == {
        "r1": "older words", "r2": "stays", "r3": "same", "r4": "is new"
    }
    # Only the buckets of the resources that the changed file names or named are written again.
    assert len(after.places["resources"]) > 8 and 0 < len(after.changed_buckets(first, "column_postings")) <= 3
    whole = hv.harvest(hv.new_state(spark, str(tmp_path)), _files(spark, *SECOND[:3], FIRST[3], SECOND[4]))
    assert _tables(after) == _tables(whole) == _tables(State.current(spark, first.folder))
    assert hv.compare_states(first, after, "resources") == hv.Difference("resources", 1, 1, 0, 44)
    assert hv.compare_states(first, after, "domains") == hv.Difference("domains", 0, 0, 0, 4)
    assert hv.harvest(after, _files(spark, *SECOND)) is after


def test_only_changed_resources_are_compared_row_by_row(spark, first, tmp_path, monkeypatch):
    after = hv.harvest(hv.new_state(spark, str(tmp_path)), _files(spark, *MANY, _file("a/f.json", 5, ("r1", "new words"), ("r2", "stays")), FIRST[3]))
    compared = []
    monkeypatch.setattr(hv, "kept", lambda df, name, real=hv.kept: compared.extend(r[0] for r in df.collect()) or real(df, name))
    # The second column is named by the text, whose first word differs.
    assert hv.compare_states(first, after, "column_postings") == hv.Difference("column_postings", 1, 0, 1, after.table("column_postings").count())
    assert compared == ["r1"]


def test_tokens_stay_in_the_task_of_their_resource(spark, first):
    lots = hv._in_lots(first.table("resources"))
    columns, resources = hv.column_text_index(hv.column_rows(lots, ("lot",))), hv.resource_text_index(lots)
    moves = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (columns, resources, hv.document_terms(columns, resources))]
    assert moves == [1, 1, 2]


def test_a_task_indexes_few_texts(spark):
    # Made-up resources of a megabyte each.
    rows = spark.range(70).select(F.col("id").cast("string").alias("resource_id"), *[F.lit("x").alias(c) for c in ("name", "description")], F.repeat(F.lit("x"), F.lit(1 << 20)).alias("resource"))
    assert hv._in_lots(rows).rdd.getNumPartitions() == 2 * hv.BUCKETS


def test_documents_are_written_where_they_lie(spark, first, monkeypatch):
    changes = {}
    monkeypatch.setattr(State, "with_tables", lambda self, *new, real=State.with_tables: changes.update({c.table: c for c in new}) or real(self, *new))
    hv.apply_blobs(first, hv.kept(hv.changed_blobs(_files(spark, *SECOND), first), "changed"))
    for table in ("resources", "contents"):
        assert changes[table].in_place
        assert "Exchange hashpartitioning" not in changes[table].rows._jdf.queryExecution().executedPlan().toString()


def test_files_dealt_to_tasks_are_moved_once(spark, sf, tmp_path, monkeypatch):
    changed = []
    monkeypatch.setattr(hv, "apply_blobs", lambda state, blobs: changed.append(blobs) or state)
    monkeypatch.setattr(State, "publish", lambda self: self)
    jobs._from_stored_files(spark, sf, str(tmp_path))
    assert "Exchange" not in changed[0]._jdf.queryExecution().executedPlan().toString()


def test_only_terms_searched_for_are_moved(spark, first):
    keys = spark.createDataFrame([("old words", ["old", "words"]), ("same", ["same"])], "term_key string, term_tokens array<string>")
    found = matching_documents(first.table("document_terms"), keys)
    plan = found._jdf.queryExecution().executedPlan().toString()
    semi_joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)
    assert {(r.term_key, r.resource_id) for r in found.collect()} == {("old words", "r1"), ("same", "r3")}


@pytest.fixture(scope="module")
def stored(spark, sf, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalog"))
    return folder, jobs.stored_catalog(spark, sf, folder)


def test_stored_tables_equal_brute_force(stored, sf):
    _, state = stored
    got = {r.resource_id: (r.domain, r.name, r.description, json.loads(r.resource)) for r in state.table("resources").collect()}
    assert got == {r["resource_id"]: (r["domain"], r["name"], r["description"], r["resource"]) for r in brute.resource_load(sf)}
    columns = {(r.resource_id, r.field_number, r.field_name, r.name, r.description) for r in state.table("resource_columns").collect()}
    assert columns == {tuple(r[c] for c in ("resource_id", "field_number", "field_name", "name", "description")) for r in brute.column_load(sf)}


def test_ranked_search(spark, stored, sf):
    folder, _ = stored
    documents = {r["resource_id"]: Counter(brute.folded_tokens(r["name"]) + brute.folded_tokens(r["description"])) for r in brute.resource_load(sf)}
    for r in brute.column_load(sf):
        for c in ("field_name", "name", "description"):
            documents[r["resource_id"]].update(brute.folded_tokens(r[c]))
    names = {r["resource_id"]: r["name"] for r in brute.resource_load(sf)}
    holding = Counter(t for d in documents.values() for t in d)
    mean = sum(map(Counter.total, documents.values())) / len(documents)
    want = []
    for request, (term, k) in {r["request_id"]: (r["term"], r["max_rows"]) for r in brute.load(sf, "search_requests")}.items():
        tokens = sorted(set(brute.folded_tokens(term)))
        scores = []
        for i, d in documents.items():
            if tokens and all(t in d for t in tokens):
                s = 0.0
                for t in tokens:
                    idf = math.log((len(documents) - holding[t] + 0.5) / (holding[t] + 0.5))
                    s += (idf if idf > 0 else 1e-6) * d[t] * 2.2 / (d[t] + 1.2 * (0.25 + 0.75 * d.total() / mean))
                scores.append((-round(s, 12), i))
        want += [(request, n, i, names[i], -s) for n, (s, i) in enumerate(sorted(scores)[: 5 if k is None else k], 1)]
    result = jobs.ranked_dataset_search(spark, sf, folder)
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "content" not in plan
    got = {(r.request_id, r.rank): (r.resource_id, r.name, r.score) for r in result.collect()}
    assert got.keys() == {w[:2] for w in want}
    assert sum(got[w[:2]][:2] != w[2:4] or abs(got[w[:2]][2] - w[4]) > 2e-12 for w in want) == 0


def test_searches_of_the_stored_catalog(spark, stored, sf):
    folder, _ = stored
    searches = [
        (catalog.column_search, ("widget", 7)), (catalog.column_search, ("two words",)), (search.resource_search, ("Water",)), (search.phrase_search, ("the the",)),
        (search.phrase_search, ("permit inspection",)), (search.phrase_search, ("",)), (search.prefix_search, ("Park",)), (search.boolean_search, (None,)),
        (search.bm25_column_search, ("hydrant",)),
    ]
    for job, arguments in searches:
        result = job(spark, "no such folder", *arguments, state_dir=folder)
        got, want = ([tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()] for df in (result, job(spark, sf, *arguments)))
        assert sorted(map(str, got)) == sorted(map(str, want)), (job.__name__, arguments)
    plan = catalog.column_search(spark, "", state_dir=folder)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(term,widget)" in plan and "from_json" not in plan


def test_search_alerts(spark, stored, sf):
    folder, _ = stored
    tokens, seen = defaultdict(set), {}
    for r in brute.resource_load(sf):
        tokens[r["resource_id"]].update(brute.folded_tokens(r["name"]) + brute.folded_tokens(r["description"]))
    for r in brute.column_load(sf):
        tokens[r["resource_id"]].update(t for c in ("field_name", "name", "description") for t in brute.folded_tokens(r[c]))
    for _, mtime, _, e in brute.all_envelopes(sf):
        i = brute.sub(e, "resource", "id")
        seen[i] = min(mtime, seen.get(i, mtime))
    want = set()
    for r in brute.load(sf, "search_requests"):
        term = set(brute.folded_tokens(r["term"]))
        new = sorted((seen[i], i) for i, t in tokens.items() if term and term <= t and seen[i] > r["asked_at"].replace(tzinfo=dt.timezone.utc).timestamp())
        want.add((r["request_id"], len(new), *(new[0][::-1] if new else (None, None))))
    assert set(map(tuple, jobs.search_alerts(spark, sf, folder).collect())) == want


def test_resource_changes(spark, sf):
    stored = {r["path"]: (r["mtime"], r["blob"]) for r in brute.load(sf, "blob_store")}
    new = dict(stored)
    for r in brute.load(sf, "catalog_files"):
        if brute.is_catalog_path(r["path"]) and r["mtime"] > stored.get(r["path"], (0,))[0] and r["content"] != stored.get(r["path"], (0, None))[1]:
            new[r["path"]] = (r["mtime"], r["content"])

    def current(files):
        best = {}
        for path, (mtime, content) in files.items():
            doc, _ = brute.decode(content)
            for pos, e in brute.envelopes_of(doc):
                i = brute.sub(e, "resource", "id")
                if i is not None and (i not in best or best[i][0] < (mtime, path, pos)):
                    best[i] = ((mtime, path, pos), e)
        out = {}
        for i, (_, e) in best.items():
            fields = {c: e.get(c) for c in ("permalink", "metadata", "classification", "owner", "creator")} | {"domain": brute.sub(e, "metadata", "domain")}
            out[i] = fields | {f"resource.{k}": v for k, v in e["resource"].items() if k != "page_views"}
        return out

    old, now = current(stored), current(new)
    want = set()
    for i in old.keys() | now.keys():
        a, b = old.get(i), now.get(i)
        fields = tuple(sorted(k for k in a.keys() | b.keys() if a.get(k) != b.get(k))) if a and b else ()
        if fields or not (a and b):
            want.add((i, "changed" if fields else "removed" if a else "added", fields, a and a["domain"], b and b["domain"]))
    result = jobs.resource_changes(spark, sf)
    assert "Python" not in result._jdf.queryExecution().optimizedPlan().toString()
    assert {(r[0], r[1], tuple(r[2]), r[3], r[4]) for r in result.collect()} == want


def test_harvest_completeness(spark, stored, sf):
    folder, _ = stored
    listed = defaultdict(int)
    for r in brute.load(sf, "portal_list"):
        listed[r["domain"]] = max(listed[r["domain"]], r["count"])
    held = defaultdict(set)
    for *_, e in brute.all_envelopes(sf):
        if brute.sub(e, "resource", "id") is not None:
            held[brute.sub(e, "metadata", "domain")].add(brute.sub(e, "resource", "id"))
    broken = Counter(p.split("/")[-1] for p, *_, reason in brute.catalog_docs(sf) if reason)
    want = set()
    for d, n in listed.items():
        h = len(held[d])
        want.add((d, n, h, broken[f"{d}.json"], "complete" if h >= n else "short" if h else "missing"))
    assert set(map(tuple, jobs.harvest_completeness(spark, sf, folder).collect())) == want


def _replay(root):
    """The tables after the stored files, the earlier harvest and today's, as {key: other values}."""
    state = {r["path"]: (r["mtime"], r["blob"]) for r in brute.load(root, "blob_store")}
    disk = [r for r in brute.load(root, "catalog_files") if brute.is_catalog_path(r["path"])]
    for latest in (None, jobs.EARLIER, math.inf):
        for r in disk:
            mtime, blob = state.get(r["path"], (0, None))
            if latest and mtime < r["mtime"] < latest and r["content"] != blob:
                state[r["path"]] = (r["mtime"], r["content"])
        best, domains = {}, {}
        for path, (mtime, content) in state.items():
            for pos, e in brute.envelopes_of(brute.decode(content)[0]):
                domains[brute.sub(e, "metadata", "domain")] = ()
                i = brute.sub(e, "resource", "id")
                if i is not None and (i not in best or best[i][0] < (mtime, path, pos)):
                    best[i] = ((mtime, path, pos), e)
        columns, postings = {}, {}
        for i, (_, e) in best.items():
            r = e["resource"]
            arrays = [r.get(f"columns_{c}") or [] for c in ("field_name", "datatype", "name", "description")]
            for n in range(len(arrays[2])):
                row = columns[i, n + 1] = tuple(a[n] if n < len(a) else None for a in arrays)
                for field, text in zip(("field_name", "name", "description"), (row[0], *row[2:])):
                    for at, t in enumerate(brute.folded_tokens(text)):
                        postings.setdefault((i, n + 1, field, t), []).append(at)
        resources = {i: {k: v for k, v in e.items() if k != "link"} for i, (_, e) in best.items()}
        yield {"blobs": dict(state), "domains": domains, "resources": resources, "resource_columns": columns, "column_postings": postings}


def test_two_harvests_in_a_row(spark, sf):
    states = list(_replay(sf))
    want = set()
    for number, (old, new) in enumerate(zip(states, states[1:]), 1):
        for name in jobs.REPORTED:
            a, b = old[name], new[name]
            want.add((number, name, len(b.keys() - a.keys()), sum(a[k] != b[k] for k in a.keys() & b.keys()), len(a.keys() - b.keys()), len(b)))
    assert set(map(tuple, jobs.catalog_harvest(spark, sf).collect())) == want
