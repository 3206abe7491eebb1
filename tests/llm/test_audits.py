"""Exact duplicates, source divergence and whitening, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from opencatalog.llm import exact_dedup, jobs, source_audit, whitening

DOCUMENT = "doc_id bigint, text string, lang string, source string, digest string, run string"


def _documents(spark, rows, partitions=1):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCUMENT).repartition(partitions)


def _expected_copies(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0))
    out = []
    for text, found in groups.items():
        _, missing, keep = min(found)
        for i, (_, none, doc_id) in enumerate(sorted(found)):
            digest = hashlib.sha256(text.encode()).hexdigest()
            out.append((None if none else doc_id, None if missing else keep, len(found), i == 0, digest))
    return sorted(out, key=str)


# Made-up texts: alike but for white space, empty, with signs beyond one UTF-16 unit, and very long.
TEXTS = ["a b", "ab", "a\tb\n", "a b", "", None, " \x0b\x0c", "𝗮 b", "𝗮b", "x y " * 50_000, "xy" * 50_000]


@pytest.mark.parametrize("partitions", [1, 40])
def test_exact_copies(spark, partitions):
    drawn = random.Random(3)
    rows = [(i, drawn.choice(TEXTS), "en", "s") for i in range(300)] + [(i, f"own {i}", None, None) for i in range(300, 350)]
    rows += [(None, "ab", "en", "s"), (None, "nobody's", "en", "s"), (None, "nobody's", "en", "s"), (7, "twice", "en", "s"), (7, "twice", "en", "s")]
    got = exact_dedup.exact_duplicates(_documents(spark, rows, partitions)).collect()
    assert sorted(map(tuple, got), key=str) == _expected_copies(rows)


def test_exact_copies_of_no_documents_and_of_a_table(spark, small):
    assert exact_dedup.exact_duplicates(_documents(spark, [(1, "a", "b", "c")]).limit(0)).count() == 0
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    got = jobs.exact_copies(spark, small)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == _expected_copies(docs)


def _expected_audit(rows):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    groups = defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count, kept=kept):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (n + len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in sources - {s}]
            terms = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, math.inf), ("term", terms, 200)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found) if i < most]
    return sorted(out)


def test_source_audit(spark, monkeypatch):
    # Small blocks, so that the cube has many cells along each axis.
    monkeypatch.setattr(source_audit, "SOURCES_IN_BLOCK", 3)
    monkeypatch.setattr(source_audit, "TERMS_IN_BLOCK", 50)
    drawn = random.Random(5)
    words = [f"{a}{b}é" for a in "abcdefghijklmnopqrst" for b in "ABCDefghijklmnopqrst"] + ["ÀB", "İ", "你好", "x-y"]
    rows = []
    for i in range(400):
        source = drawn.choice([None, "", *"abcdefgh"])
        start = drawn.randrange(200)
        text = " ".join(drawn.choices(words[start : start + 200] + words[-4:], k=drawn.randrange(30)))
        rows.append((i, drawn.choice([None, text, text + " hot" * 500]), drawn.choice(["en", "en", "fr"]), source))
    # A language without terms, one without kept terms, and one with a single source.
    rows += [(1, "12 34", "no", s) for s in "abc"] + [(2, "once", None, s) for s in "ab"] + [(3, "same word", "one", "a")] * 3
    got = source_audit.audit_sources(_documents(spark, rows, 5))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _expected_audit(rows)
    assert source_audit.audit_sources(_documents(spark, rows).limit(0)).count() == 0


def test_source_audit_of_a_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang", "source").collect()
    assert sorted(map(tuple, jobs.source_divergences(spark, small).collect())) == _expected_audit(docs)


def _vectors(spark, rows, partitions=3):
    rows = [(i, v, 1.0) for i, v in rows]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, whitened double").repartition(partitions)


def _check_whitening(rows, vectors, components):
    x = np.array([np.floor(256 * np.array(v, np.float32).astype(float)) for _, v in vectors]).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    by_component = defaultdict(dict)
    for r in rows:
        by_component[r.component][r.vec_id] = r
    assert sorted(by_component) == list(range(1, components + 1))
    for c, found in by_component.items():
        e, axis = values[-c], axes[:, -c]
        want = (x - total / n) @ axis / np.sqrt(e)
        got = np.array([found[i].whitened for i, _ in vectors])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-8
        assert [found[i].deviation for i, _ in vectors] == [sum((n * int(a) - int(t)) ** 2 for a, t in zip(v, total)) for v in x]
        assert all(r.n == n and abs(r.explained - e / np.trace(covariance)) < 1e-9 and 0 <= r.identity_error < 1e-8 for r in found.values())


def test_whitening(spark):
    drawn = np.random.default_rng(4)
    x = drawn.normal(size=(200, 8)) * [3, 2.5, 2, 1.5, 1, 0.5, 0.2, 0.1] + 5
    vectors = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, x[:50].repeat(5, 0)]))]
    odd = [(900, None), (901, []), (902, [None] + [1.0] * 7), (903, [math.nan] + [1.0] * 7), (904, [math.inf] + [1.0] * 7), (905, [1.0, 2.0])]
    _check_whitening(whitening.whitened_vectors(_vectors(spark, vectors + odd)).collect(), vectors, 4)


def test_whitening_of_few_dimensions_and_equal_vectors(spark):
    plane = [(i, [float(i), float(i * i), 1.0]) for i in range(10)]
    _check_whitening(whitening.whitened_vectors(_vectors(spark, plane)).collect(), plane, 2)
    for rows in (plane[:1] * 3, plane[:0], [(1, None)]):
        assert whitening.whitened_vectors(_vectors(spark, rows)).count() == 0


def test_whitening_of_a_table(spark, small):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    _check_whitening(jobs.vector_components(spark, small).collect(), vectors, 4)


def test_sums_stay_exact_beyond_double_precision():
    x = np.array([[1 << 40, 3], [-(1 << 40) + 1, 5]])
    assert whitening.products(x).tolist() == [[(1 << 80) + ((1 << 40) - 1) ** 2, 3 * (1 << 40) - 5 * ((1 << 40) - 1)], [3 * (1 << 40) - 5 * ((1 << 40) - 1), 34]]


@pytest.mark.parametrize("diagonal", [[5, 5, 3, 3, 3, 1, 0], [1] * 8, [9], [2, 1]])
def test_repeated_eigenvalues(diagonal):
    turn, _ = np.linalg.qr(np.random.default_rng(6).normal(size=(len(diagonal),) * 2))
    matrix = turn @ np.diag(np.array(diagonal, float)) @ turn.T
    values, vectors = whitening.leading_eigenvectors(matrix, 4)
    assert np.allclose(values, diagonal[:4]) and np.allclose(matrix @ vectors, vectors * values)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)))
