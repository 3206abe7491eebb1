"""Full-text search over resources and their columns.

The inverted index is a postings table with one row per (row key, field,
term) and the term's token positions; no second copy of the text is stored.
Searches over freshly shredded tables test each row's folded token array
directly (a narrow filter, no shuffle); searches over a stored index filter
the postings on term, which Parquet row-group statistics can skip when the
table is written sorted by term.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opencatalog.functions.text import fold_term_py, folded_tokens, highlight

COLUMN_FIELDS = ("field_name", "name", "description")
RESOURCE_FIELDS = ("name", "description")


def postings(df: DataFrame, keys: list[str], fields: tuple[str, ...]) -> DataFrame:
    """Inverted index: (keys..., field, term, positions) for each folded token.

    Null or empty fields give no rows.  Every token of a row comes from that
    row, so when the input is already partitioned by its first key (as the
    shredded tables are, by resource id) the grouping needs no shuffle; see
    :func:`sorted_for_storage` for the layout a stored index uses.
    """
    unpivot = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("text")) for f in fields])
    )
    tokens = (
        df.select(*keys, unpivot.alias("_f"))
        .select(*keys, F.col("_f.field").alias("field"), F.col("_f.text").alias("text"))
        .filter(F.col("text").isNotNull() & (F.col("text") != ""))
        .select(*keys, "field", F.posexplode(folded_tokens(F.col("text"))).alias("pos", "term"))
    )
    return tokens.groupBy(*keys, "field", "term").agg(
        F.sort_array(F.collect_list(F.col("pos").cast("int"))).alias("positions")
    )


def sorted_for_storage(postings: DataFrame, key: str = "resource_id", partitions: int | None = None) -> DataFrame:
    """Range partition postings on (term, key) and sort each partition by term.

    Each stored file then covers one stretch of terms, so a term filter
    skips whole files and row groups by their statistics; a very common term
    is split across files by the key.
    """
    cols = [F.col("term"), F.col(key)]
    ranged = postings.repartitionByRange(partitions, *cols) if partitions else postings.repartitionByRange(*cols)
    return ranged.sortWithinPartitions("term", key)


def _lot(df: DataFrame) -> list[str]:
    """The column by which rows were dealt to tasks, if there is one: grouping by it too moves no rows."""
    return [c for c in df.columns if c == "lot"]


def column_text_index(columns: DataFrame) -> DataFrame:
    """Postings over column field names, display names and descriptions; a column ``lot`` is kept."""
    return postings(columns, [*_lot(columns), "resource_id", "field_number"], COLUMN_FIELDS).select(
        *_lot(columns), "resource_id", "field_number", "field", "term", "positions"
    )


def resource_text_index(resources: DataFrame) -> DataFrame:
    """Postings over resource names and descriptions; a column ``lot`` is kept."""
    return postings(resources, [*_lot(resources), "resource_id"], RESOURCE_FIELDS).select(
        *_lot(resources), "resource_id", "field", "term", "positions"
    )


def _term_array(term: str) -> tuple[list[str], Column]:
    toks = fold_term_py(term)
    return toks, F.array(*[F.lit(t) for t in toks]) if toks else F.array().cast("array<string>")


def holds_token(text: Column, folded: str) -> Column:
    """True when some token of ``text`` folds to ``folded``."""
    return F.array_contains(folded_tokens(text), F.lit(folded))


def column_search(columns: DataFrame, term: str, n: int = 100) -> DataFrame:
    """First ``n`` columns (by resource_id, field_number) whose description holds ``term``.

    ``columns`` carries the column fields plus ``resource_name``.  The limit
    is applied before highlighting, so only ``n`` rows are highlighted.
    """
    toks, arr = _term_array(term)
    if len(toks) != 1:
        return columns.limit(0).select(
            F.lit(None).cast("string").alias("highlighted"), "resource_id", "resource_name",
            F.col("name").alias("column_name"), "field_number", "field_name", "description",
        )
    hits = columns.filter(holds_token(F.col("description"), toks[0]))
    top = hits.orderBy("resource_id", "field_number").limit(n)
    return top.select(
        highlight(F.col("description"), arr).alias("highlighted"),
        "resource_id",
        "resource_name",
        F.col("name").alias("column_name"),
        "field_number",
        "field_name",
        "description",
    )


def resource_search(resources: DataFrame, term: str) -> DataFrame:
    """(resource_id, field, highlighted) for each name or description holding ``term``."""
    toks, arr = _term_array(term)
    unpivot = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in RESOURCE_FIELDS]))
    rows = resources.select("resource_id", unpivot.alias("_f")).select(
        "resource_id", F.col("_f.field").alias("field"), F.col("_f.text").alias("text")
    )
    if len(toks) != 1:
        rows = rows.filter(F.lit(False))
    else:
        rows = rows.filter(holds_token(F.col("text"), toks[0]))
    return rows.select("resource_id", "field", highlight(F.col("text"), arr).alias("highlighted"))


def phrase_search(columns: DataFrame, phrase: str) -> DataFrame:
    """Columns whose description holds the phrase's tokens consecutively; counts start positions."""
    toks, arr = _term_array(phrase)
    k = len(toks)
    if k == 0:
        return columns.limit(0).select("resource_id", "field_number", F.lit(0).alias("occurrences"))
    ft = folded_tokens(F.col("description"))
    starts = F.when(
        F.size("_t") >= k,
        F.size(F.filter(F.sequence(F.lit(1), F.size("_t") - k + 1), lambda p: F.slice("_t", p, k) == arr)),
    ).otherwise(0)
    return (
        columns.select("resource_id", "field_number", ft.alias("_t"))
        .filter(F.array_contains("_t", toks[0]))
        .select("resource_id", "field_number", starts.cast("int").alias("occurrences"))
        .filter(F.col("occurrences") > 0)
    )


def prefix_search(columns: DataFrame, prefix: str) -> DataFrame:
    """Columns with a description token starting with ``prefix``, and the distinct matched terms."""
    toks = fold_term_py(prefix)
    if len(toks) != 1:
        return columns.limit(0).select("resource_id", "field_number", F.array().cast("array<string>").alias("matched_terms"))
    p = toks[0]
    matched = F.array_sort(F.array_distinct(F.filter(folded_tokens(F.col("description")), lambda t: t.startswith(p))))
    return columns.select("resource_id", "field_number", matched.alias("matched_terms")).filter(
        F.size("matched_terms") > 0
    )


def bm25_column_search(columns: DataFrame, term: str, limit: int = 100, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Rank columns whose description holds ``term`` by BM25 and keep the best ``limit``.

    Corpus statistics (N, average length, document frequency) are one global
    aggregate whose three numbers are read back and used as literals.
    """
    toks = fold_term_py(term)
    if len(toks) != 1:
        return columns.limit(0).select("resource_id", "field_number", F.lit(0.0).alias("score"), F.lit(0).alias("rank"))
    t = toks[0]
    docs = columns.select(
        "resource_id",
        "field_number",
        F.coalesce(F.size(folded_tokens(F.col("description"))), F.lit(0)).alias("dl"),
        F.coalesce(F.size(F.filter(folded_tokens(F.col("description")), lambda x: x == t)), F.lit(0)).alias("tf"),
    )
    stats = docs.agg(F.count("*").alias("N"), F.avg("dl").alias("avgdl"), F.count_if(F.col("tf") > 0).alias("n")).first()
    big_n, avgdl, n = stats["N"], stats["avgdl"] or 0.0, stats["n"]
    idf = math.log((big_n - n + 0.5) / (n + 0.5)) if big_n else 0.0
    idf = idf if idf > 0 else 1e-6
    norm = (1 - b) + b * F.col("dl") / F.lit(avgdl) if avgdl else F.lit(1 - b)
    score = F.lit(idf) * F.col("tf") * F.lit(k1 + 1) / (F.col("tf") + F.lit(k1) * norm)
    best = (
        docs.filter(F.col("tf") > 0)
        .select("resource_id", "field_number", score.alias("score"))
        .orderBy(F.desc("score"), "resource_id", "field_number")
        .limit(limit)
    )
    w = Window.orderBy(F.desc("score"), "resource_id", "field_number")
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def term_matches(columns: DataFrame, keys: DataFrame) -> DataFrame:
    """Columns whose description holds every token of each term key.

    ``keys`` has (term_key, term_tokens); keys without tokens match nothing.  A
    column is compared with the keys whose longest token it holds, and tells by
    its own tokens whether it holds the others, so no matches are kept for grouping.
    """
    longest = F.array_max(F.transform("term_tokens", lambda t: F.struct(F.length(t).alias("length"), t.alias("token"))))["token"]
    wanted = keys.select("term_key", "term_tokens", longest.alias("token"))
    held = columns.select("resource_id", "field_number", folded_tokens(F.col("description")).alias("held"))
    return (
        held.select("*", F.explode(F.array_distinct("held")).alias("token"))
        .join(wanted, "token")
        .filter(F.forall("term_tokens", lambda t: F.array_contains("held", t)))
        .select("term_key", "resource_id", "field_number")
    )


def top_per_key(matches: DataFrame, key: str, order: list[str], k: Column | int, salt_buckets: int = 16) -> DataFrame:
    """Rows ranked 1..k per ``key`` by ``order``, robust to a hot key.

    A first window runs per (key, salt) so each task keeps at most k rows of a
    salt bucket; the second window then ranks at most ``salt_buckets * k``
    rows per key.  ``k`` may be a column on ``matches``.
    """
    kcol = k if isinstance(k, Column) else F.lit(k)
    salt = F.pmod(F.hash(*[F.col(c) for c in matches.columns]), F.lit(salt_buckets))
    salted = matches.withColumn("_salt", salt).withColumn("_kk", kcol)
    w1 = Window.partitionBy(key, "_salt").orderBy(*order)
    first = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= F.col("_kk"))
    w2 = Window.partitionBy(key).orderBy(*order)
    return (
        first.withColumn("rank", F.row_number().over(w2).cast("int"))
        .filter(F.col("rank") <= F.col("_kk"))
        .drop("_salt", "_r1", "_kk")
    )


def stored_column_search(postings: DataFrame, columns: DataFrame, resources: DataFrame, term: str, n: int = 100) -> DataFrame:
    """:func:`column_search` over stored tables: the postings name the columns, and only those are highlighted."""
    toks, _ = _term_array(term)
    hits = _description_postings(postings, toks if len(toks) == 1 else []).select("resource_id", "field_number")
    top = hits.orderBy("resource_id", "field_number").limit(n)
    names = resources.select("resource_id", F.col("name").alias("resource_name"))
    return column_search(columns.join(top, ["resource_id", "field_number"]).join(names, "resource_id"), term, n)


def stored_resource_search(postings: DataFrame, resources: DataFrame, term: str) -> DataFrame:
    """:func:`resource_search` over stored tables: only resources that the postings name are looked at."""
    toks, _ = _term_array(term)
    hits = postings.filter(F.col("term").isin(toks if len(toks) == 1 else [])).select("resource_id").distinct()
    return resource_search(resources.join(hits, "resource_id"), term)


def stored_phrase_search(postings: DataFrame, phrase: str) -> DataFrame:
    """:func:`phrase_search` by the stored positions of the phrase's tokens alone."""
    toks, _ = _term_array(phrase)
    places = F.explode(F.filter(F.array(*[F.struct(F.lit(t).alias("t"), F.lit(i).alias("i")) for i, t in enumerate(toks)]), lambda x: x["t"] == F.col("term")))
    if not toks:
        return postings.limit(0).select("resource_id", "field_number", F.lit(0).alias("occurrences"))
    # Where the phrase would begin by each of its tokens; it does where all of them agree.
    begins = _description_postings(postings, toks).select("resource_id", "field_number", "positions", places.alias("p")).select(
        "resource_id", "field_number", F.explode(F.transform("positions", lambda x: x - F.col("p.i"))).alias("begin")
    )
    full = begins.groupBy("resource_id", "field_number", "begin").count().filter(F.col("count") == len(toks))
    return full.groupBy("resource_id", "field_number").agg(F.count("*").cast("int").alias("occurrences"))


def stored_prefix_search(postings: DataFrame, prefix: str) -> DataFrame:
    """:func:`prefix_search` by the stored terms alone."""
    toks = fold_term_py(prefix)
    hits = postings.filter((F.col("field") == "description") & (F.col("term").startswith(toks[0]) if len(toks) == 1 else F.lit(False)))
    return hits.groupBy("resource_id", "field_number").agg(F.array_sort(F.collect_set("term")).alias("matched_terms"))


def stored_bm25_search(postings: DataFrame, columns: DataFrame, term: str, limit: int = 100, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """:func:`bm25_column_search` over stored tables; lengths are summed for matching columns only."""
    toks = fold_term_py(term)
    hits = _description_postings(postings, toks if len(toks) == 1 else []).select("resource_id", "field_number", F.size("positions").alias("tf"))
    described = postings.filter(F.col("field") == "description")
    stats = described.agg(F.sum(F.size("positions")).alias("tokens")).first()
    documents, found = columns.count(), hits.count()
    mean = (stats["tokens"] or 0) / documents if documents else 0.0
    lengths = described.join(hits.select("resource_id", "field_number"), ["resource_id", "field_number"], "left_semi").groupBy(
        "resource_id", "field_number"
    ).agg(F.sum(F.size("positions")).alias("dl"))
    idf = math.log((documents - found + 0.5) / (found + 0.5)) if found else 0.0
    norm = (1 - b) + b * F.col("dl") / F.lit(mean or 1.0)
    score = F.lit(idf if idf > 0 else 1e-6) * F.col("tf") * F.lit(k1 + 1) / (F.col("tf") + F.lit(k1) * norm)
    order = [F.desc("score"), F.col("resource_id"), F.col("field_number")]
    best = hits.join(lengths, ["resource_id", "field_number"]).select("resource_id", "field_number", score.alias("score")).orderBy(*order).limit(limit)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _description_postings(postings: DataFrame, terms: list[str]) -> DataFrame:
    """Postings of these terms in descriptions; the filter reaches the scan, where files sorted by term skip most."""
    return postings.filter((F.col("field") == "description") & F.col("term").isin(terms))
