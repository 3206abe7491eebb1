"""How much the sources of a language differ in their words, over a cube of tasks.

Each language has a matrix of sources by terms.  A task owns one cell of a
cube (block of sources, block of sources, block of terms): it gets the two
slices of the matrix, which are copied to every cell that needs them, and adds
up the divergence of each pair of sources over its terms.  The sums of the
cells along the term axis make the divergence.  So neither all terms of a
source nor all sources of a term need to fit in one task.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opencatalog.llm.storage import stored

# Runs of letters and of anything beyond ASCII, in UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
# Documents of a language that must hold a term.
LEAST_DOCUMENTS = 3
# What a share of 1 is written as.
WHOLE = 1_000_000_000
# Terms listed for each source.
TOP_TERMS = 200
SOURCES_IN_BLOCK = 16
TERMS_IN_BLOCK = 4096
# Counts a task holds before it passes them on.
COUNTS_HELD = 1_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of each term, and one row with a null term for each source."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            lang, source, texts = (c.cast(pa.binary()).to_pylist() for c in batch.columns)
            for group in zip(lang, source, texts):
                n, documents = seen.setdefault(group[:2], (Counter(), Counter()))
                # Of bytes, lower() changes A to Z only.
                terms = TERM.findall(group[2].lower())
                n.update(terms)
                documents.update(set(terms))
            if sum(len(n) for n, _ in seen.values()) > COUNTS_HELD:
                yield from rows(seen)
                seen.clear()
        yield from rows(seen)

    def rows(seen: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in seen.items():
            terms = [None, *n]
            names = [pa.array(x, pa.binary()).cast(pa.string()) for x in ([lang] * len(terms), [source] * len(terms), terms)]
            numbers = [pa.array([0, *map(c.__getitem__, n)], pa.int64()) for c in (n, documents)]
            yield pa.RecordBatch.from_arrays(names + numbers, names=["lang", "source", "term", "n", "documents"])

    partial = docs.select(text).mapInArrow(count, "lang string, source string, term string, n bigint, documents bigint")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: str, total: str, terms: str) -> Column:
    """1 + floor(WHOLE * (n + 1) / (total + terms)), exactly."""
    return F.expr(f"1 + CAST({WHOLE} AS DECIMAL(10,0)) * CAST({n} + 1 AS DECIMAL(19,0)) div greatest({total} + {terms}, 1)")


def term_shares(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The kept terms' shares in each source that has them, and all sources with their totals.

    (lang, source, term, p, q, p0, terms) with q the language's share; and
    (lang, source, p0, terms) with p0 the share of a term that the source lacks.
    """
    counts = stored(term_counts(docs), "term_counts")
    kept = counts.filter(F.col("term").isNotNull()).groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")
    )
    kept = stored(kept.filter(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "kept_terms")
    by_lang = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    found = stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept_counts")
    groups = counts.filter(F.col("term").isNull()).select("lang", "source")
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = groups.join(totals, ["lang", "source"], "left").join(by_lang, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    sizes = stored(sizes.withColumn("p0", share("0", "total", "terms")), "source_sizes")
    shares = found.join(sizes, ["lang", "source"]).select(
        "lang", "source", "term", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q"), "p0", "terms"
    )
    return stored(shares, "term_shares"), sizes.select("lang", "source", "p0", "terms")


def _cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Divergences of the pairs of sources in one cell, over its terms: (lang, source, item, value, seen, unseen, terms).

    ``seen`` counts the cell's terms, ``unseen`` is the value of a term that both sources lack.
    """
    sources = rows[["block", "source", "p0"]].drop_duplicates().reset_index(drop=True)
    at = pd.MultiIndex.from_frame(sources[["block", "source"]])
    held = rows[rows["term"].notna()]
    terms, _ = pd.factorize(held["term"])
    lines = at.get_indexer(pd.MultiIndex.from_frame(held[["block", "source"]]))
    p0 = sources["p0"].to_numpy(np.int64)
    p = np.repeat(p0[:, None], terms.max(initial=-1) + 1, axis=1)
    p[lines, terms] = held["p"].to_numpy(np.int64)
    first, second = rows["first"].iat[0], rows["second"].iat[0]
    block, names, out = sources["block"].to_numpy(), sources["source"].to_numpy(), []
    for i in range(len(sources)):
        # Both directions of a pair are computed here, since the other half of the cube has no tasks.
        others = np.flatnonzero(block == (second if block[i] == first else first))
        others = others[others != i]
        value = ((p[i] - p[others]) ** 2 // p[others]).sum(axis=1)
        out.append(pd.DataFrame({
            "source": names[i], "item": names[others], "value": value, "unseen": (p0[i] - p0[others]) ** 2 // p0[others],
        }))
    return pd.concat(out).assign(lang=rows["lang"].iat[0], seen=p.shape[1], terms=rows["terms"].iat[0])[
        ["lang", "source", "item", "value", "seen", "unseen", "terms"]
    ]


def source_pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value): the divergence of each source from each other source of its language."""
    blocks = F.ceil(F.count("*").over(Window.partitionBy("lang")) / SOURCES_IN_BLOCK)
    placed = stored(
        sources.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
        .withColumn("term_blocks", F.greatest(F.ceil(F.col("terms") / TERMS_IN_BLOCK), F.lit(1))),
        "source_blocks",
    )
    # Every source is in each cell of its blocks, also without terms there.
    marks = placed.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("term_blocks") - 1))).select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.lit(None).cast("bigint").alias("p"), "p0", "terms", "block", "blocks", "slice"
    )
    rows = shares.join(placed.select("lang", "source", "block", "blocks", "term_blocks"), ["lang", "source"]).withColumn(
        "slice", F.pmod(F.xxhash64("term"), "term_blocks")
    ).select(marks.columns)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    cells = rows.unionByName(marks).select("*", other).select(
        "lang", "source", "term", "p", "p0", "terms", "block", "slice",
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
    )
    parts = cells.groupBy("lang", "first", "second", "slice").applyInPandas(
        _cell, "lang string, source string, item string, value bigint, seen bigint, unseen bigint, terms bigint"
    )
    value = F.sum("value") + (F.first("terms") - F.sum("seen")) * F.first("unseen")
    return parts.groupBy("lang", "source", "item").agg(value.alias("value"))


def audit_sources(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's words differ from its language's and from other sources'.

    Part ``pair`` ranks all other sources of the language by divergence, part
    ``term`` the ``TOP_TERMS`` terms that the source uses more than its language does.
    Terms are runs of letters (A to Z in lower case) in at least
    ``LEAST_DOCUMENTS`` documents of the language.  Null text, lang and source count
    as empty; repeated rows count each; equal values rank by item.  A language
    without terms gives pairs of value 0, an empty table no rows; other columns are ignored.
    """
    shares, sources = term_shares(docs)
    over = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = over.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP_TERMS)
    pairs = source_pairs(shares, sources).withColumn("rank", F.row_number().over(order))
    names = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(names).unionByName(terms.withColumn("part", F.lit("term")).select(names))
