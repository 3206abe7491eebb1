"""Search jobs over the catalog under ``root``: indexes, term, phrase, prefix, ranked and batch search.

With ``state_dir``, the folder of a harvested catalog, a search reads its stored
tables and postings.  Without one it goes through the catalog files, which for
a single search is less work than making an index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.functions.text import folded_tokens
from opencatalog.operators import search as S
from opencatalog.operators import shred
from opencatalog.plans.catalog import envelopes
from opencatalog.session import new_run_dir
from opencatalog.sources.state import State
from opencatalog.sources.tables import read_table


def _columns(spark: SparkSession, root: str) -> DataFrame:
    return shred.column_load(envelopes(spark, root, shred.COLUMN_ARRAYS))


def _resources(spark: SparkSession, root: str) -> DataFrame:
    cur = shred.current_resources(envelopes(spark, root, ["name", "description"]), r_fields=["name", "description"], c_fields=[])
    return cur.select("resource_id", F.col("r.name").alias("name"), F.col("r.description").alias("description"))


def write_postings(postings: DataFrame, path: str) -> None:
    """Store a postings table range partitioned and sorted by term, so term filters skip files.

    The postings are kept while the ranges are found, which would otherwise compute them twice.
    """
    postings = postings.persist()
    S.sorted_for_storage(postings).write.mode("errorifexists").parquet(path)
    postings.unpersist()


def resource_text_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Postings over resource names and descriptions, written sorted by term."""
    index = S.resource_text_index(_resources(spark, root))
    path = out or new_run_dir(spark, "resource_text_index")
    write_postings(index, path)
    return spark.read.parquet(path)


def column_text_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Postings over column field names, display names and descriptions, written sorted by term."""
    index = S.column_text_index(_columns(spark, root))
    path = out or new_run_dir(spark, "column_text_index")
    write_postings(index, path)
    return spark.read.parquet(path)


def resource_search(spark: SparkSession, root: str, term: str = "water", state_dir: str | None = None) -> DataFrame:
    """Resources whose name or description holds ``term``, highlighted per field."""
    if state_dir:
        state = State.current(spark, state_dir)
        return S.stored_resource_search(state.table("resource_postings"), state.table("resources"), term)
    return S.resource_search(_resources(spark, root), term)


def phrase_search(spark: SparkSession, root: str, phrase: str = "permit inspection", state_dir: str | None = None) -> DataFrame:
    """Columns whose description holds the phrase as consecutive tokens."""
    if state_dir:
        return S.stored_phrase_search(State.current(spark, state_dir).table("column_postings"), phrase)
    return S.phrase_search(_columns(spark, root), phrase)


def prefix_search(spark: SparkSession, root: str, prefix: str = "park", state_dir: str | None = None) -> DataFrame:
    """Columns with a description token starting with ``prefix``."""
    if state_dir:
        return S.stored_prefix_search(State.current(spark, state_dir).table("column_postings"), prefix)
    return S.prefix_search(_columns(spark, root), prefix)


def bm25_column_search(
    spark: SparkSession, root: str, term: str = "hydrant", limit: int = 100, state_dir: str | None = None
) -> DataFrame:
    """The best ``limit`` columns for ``term`` by BM25 over descriptions."""
    if state_dir:
        state = State.current(spark, state_dir)
        return S.stored_bm25_search(state.table("column_postings"), state.table("resource_columns"), term, limit)
    return S.bm25_column_search(_columns(spark, root), term, limit)


def request_keys(requests: DataFrame) -> DataFrame:
    """Distinct requests with their folded term tokens and key (repeated rows are one request)."""
    toks = folded_tokens(F.col("term"))
    return requests.dropDuplicates(["request_id"]).select(
        "request_id", "term", "max_rows", "asked_at", toks.alias("term_tokens"), F.array_join(toks, " ").alias("term_key")
    )


def batch_column_search(spark: SparkSession, root: str, default_rows: int = 5) -> DataFrame:
    """Answer every logged column search at once, each with its own term and row limit.

    Requests are reduced to distinct term keys, each key is matched once,
    and the matches are ranked per key with a salted two-level top-k before
    being joined back to the requests.
    """
    reqs = request_keys(read_table(spark, root, "search_requests")).withColumn(
        "k", F.coalesce(F.col("max_rows"), F.lit(default_rows))
    )
    keys = reqs.groupBy("term_key").agg(F.first("term_tokens").alias("term_tokens"), F.max("k").alias("k"))
    # Both uses of the column table read the same projection, so the planner
    # shares its shuffle and the catalog is parsed once.
    cols = _columns(spark, root).select("resource_id", "field_number", "description")
    matches = S.term_matches(cols, keys.filter(F.size("term_tokens") > 0))
    ranked = S.top_per_key(
        matches.join(keys.select("term_key", "k"), "term_key"), "term_key", ["resource_id", "field_number"], F.col("k")
    )
    hits = ranked.join(cols, ["resource_id", "field_number"])
    out = reqs.select("request_id", "term_key", "term_tokens", "k").join(hits.drop("k"), "term_key")
    return out.filter(F.col("rank") <= F.col("k")).select(
        "request_id",
        "rank",
        "resource_id",
        "field_number",
        S.highlight(F.col("description"), F.col("term_tokens")).alias("highlighted"),
    )


def search_term_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per folded search term: requests, matching columns and matching resources."""
    reqs = request_keys(read_table(spark, root, "search_requests"))
    keys = reqs.groupBy("term_key").agg(
        F.count("*").alias("requests"), F.first("term_tokens").alias("term_tokens")
    )
    matches = S.term_matches(_columns(spark, root), keys.filter(F.size("term_tokens") > 0))
    per_key = matches.groupBy("term_key").agg(
        F.count("*").alias("matching_columns"), F.count_distinct("resource_id").alias("matching_resources")
    )
    return keys.join(per_key, "term_key", "left").select(
        "term_key",
        F.col("requests").cast("bigint"),
        F.coalesce(F.col("matching_columns"), F.lit(0)).cast("bigint").alias("matching_columns"),
        F.coalesce(F.col("matching_resources"), F.lit(0)).cast("bigint").alias("matching_resources"),
    )


def default_boolean_query():
    """The query run by :func:`boolean_search` when none is given."""
    from opencatalog.operators.boolean import Near, Term

    return (Term("permit") & ~Term("denied")) | Near("water", "main", 3) | Term("hydrant", field="name")


def boolean_search(spark: SparkSession, root: str, query=None, state_dir: str | None = None) -> DataFrame:
    """Columns matching a boolean query (AND, OR, NOT, NEAR, field filters), evaluated on the column index."""
    from opencatalog.operators.boolean import search_index

    key = ["resource_id", "field_number"]
    if state_dir:
        state = State.current(spark, state_dir)
        columns, postings = state.table("resource_columns"), state.table("column_postings")
    else:
        columns = _columns(spark, root)
        postings = S.column_text_index(columns)
    return search_index(query or default_boolean_query(), postings, columns.select(*key), key)


# Folded description tokens of the current column rows: tokens are runs of letters, digits and
# private-use characters, lower-cased with accents stripped (DuckDB dialect, continuing the
# current-envelope expressions of the catalog jobs).
_COLUMN_TOKENS_SQL = """
, toks AS (
  SELECT resource_id, field_number,
         list_transform(regexp_extract_all(description, '[\\p{L}\\p{N}\\p{Co}]+'), lambda x: lower(strip_accents(x))) AS t
  FROM column_rows WHERE description IS NOT NULL
)
"""


def _current_envelopes_sql() -> str:
    from opencatalog.plans.catalog import CURRENT_ENVELOPES_SQL

    return CURRENT_ENVELOPES_SQL


# Columns with a description token starting with 'park', and the distinct matched tokens.
PREFIX_SEARCH_SQL = _current_envelopes_sql() + _COLUMN_TOKENS_SQL + """
SELECT resource_id, field_number, list_sort(list_distinct(list_filter(t, lambda x: starts_with(x, 'park')))) AS matched_terms
FROM toks WHERE len(list_filter(t, lambda x: starts_with(x, 'park'))) > 0
"""

# Columns whose description holds 'permit inspection' as consecutive tokens, with the count of starts.
PHRASE_SEARCH_SQL = _current_envelopes_sql() + _COLUMN_TOKENS_SQL + """
SELECT resource_id, field_number,
       CAST(len(list_filter(range(1, len(t)), lambda i: t[i] = 'permit' AND t[i + 1] = 'inspection')) AS INTEGER) AS occurrences
FROM toks
WHERE len(list_filter(range(1, len(t)), lambda i: t[i] = 'permit' AND t[i + 1] = 'inspection')) > 0
"""

# The best hundred columns for 'hydrant' by BM25 over descriptions (k1 = 1.2, b = 0.75).
BM25_COLUMN_SEARCH_SQL = _current_envelopes_sql() + """
, docs AS (
  SELECT c.resource_id, c.field_number,
         coalesce(len(list_transform(regexp_extract_all(c.description, '[\\p{L}\\p{N}\\p{Co}]+'), lambda x: lower(strip_accents(x)))), 0) AS dl,
         coalesce(len(list_filter(list_transform(regexp_extract_all(c.description, '[\\p{L}\\p{N}\\p{Co}]+'), lambda x: lower(strip_accents(x))), lambda x: x = 'hydrant')), 0) AS tf
  FROM column_rows c
), stats AS (
  SELECT count(*) AS n_docs, avg(dl) AS avgdl, count(*) FILTER (WHERE tf > 0) AS n_hit FROM docs
), scored AS (
  SELECT d.resource_id, d.field_number,
         w.idf * d.tf * 2.2 / (d.tf + 1.2 * (0.25 + 0.75 * d.dl / s.avgdl)) AS score
  FROM docs d, stats s,
       (SELECT CASE WHEN ln((n_docs - n_hit + 0.5) / (n_hit + 0.5)) > 0 THEN ln((n_docs - n_hit + 0.5) / (n_hit + 0.5)) ELSE 1e-6 END AS idf FROM stats) AS w
  WHERE d.tf > 0
)
SELECT resource_id, field_number, score, CAST(row_number() OVER (ORDER BY score DESC, resource_id, field_number) AS INTEGER) AS rank
FROM scored
QUALIFY rank <= 100
"""
