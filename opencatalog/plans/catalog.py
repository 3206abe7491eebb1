"""Catalog jobs: each reads the input tables under ``root`` and returns its result.

Every job takes ``(spark, root)``, where ``root`` is a folder of Parquet
tables (``catalog_files``, ``blob_store``, ``portal_list`` ...).  Jobs whose
output is a table of record store it under ``out_dir`` and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.operators import catalog_files as cf
from opencatalog.operators import shred
from opencatalog.session import cut_lineage
from opencatalog.sources.state import State
from opencatalog.sources.tables import read_documents, read_table
from opencatalog.sources.versioned import store_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_documents(spark, root, "catalog_files")


def envelopes(spark: SparkSession, root: str, resource_fields: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Every envelope of the valid catalog files under ``root``, parsed.

    ``resource_fields`` limits the resource fields parsed (all by default).
    """
    return shred.all_envelopes(_files(spark, root), resource_fields=resource_fields)


def catalog_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Catalog files that are not UTF-8 or not well-formed JSON, stored as the quarantine table."""
    return store_table(spark, cf.catalog_rejects(_files(spark, root)), "catalog_rejects", out_dir)


def domain_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct portal domains named by catalog envelopes."""
    return store_table(spark, shred.domain_load(envelopes(spark, root, [])), "domains", out_dir)


def resource_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The resources table: current envelope per resource id."""
    rows = shred.resource_load(envelopes(spark, root, ["name", "description"]))
    return store_table(spark, rows, "resources", out_dir)


def column_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The resource_columns table, padding shorter arrays with NULL."""
    rows = shred.column_load(envelopes(spark, root, shred.COLUMN_ARRAYS))
    return store_table(spark, rows, "resource_columns", out_dir)


def resource_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every envelope flattened to id, domain, name, permalink and four timestamps."""
    return shred.resource_timeline(_files(spark, root))


def resource_cooked(spark: SparkSession, root: str) -> DataFrame:
    """Typed view of each resource's descriptive fields and timestamps."""
    fields = [
        "id", "name", "description", "attribution", "attribution_link", "type", "lens_view_type",
        "lens_display_type", "blob_mime_type", "updatedAt", "createdAt", "metadata_updated_at",
        "data_updated_at",
    ]
    env = shred.with_object_flag(envelopes(spark, root, fields))
    return shred.resource_cooked(shred.current_resources(env, ["permalink", "is_object"], r_fields=fields, c_fields=[]))


def resource_category(spark: SparkSession, root: str) -> DataFrame:
    """Classification categories per resource with zero-based ordinals."""
    cur = shred.current_resources(envelopes(spark, root, []), r_fields=[], c_fields=["categories"])
    return shred.resource_category(cur)


def resource_domain_tag(spark: SparkSession, root: str) -> DataFrame:
    """Portal-assigned tags per resource with zero-based ordinals."""
    cur = shred.current_resources(envelopes(spark, root, []), r_fields=[], c_fields=["domain_tags"])
    return shred.resource_domain_tag(cur)


def resource_page_view(spark: SparkSession, root: str) -> DataFrame:
    """Page-view counters per resource that reports them."""
    cur = shred.current_resources(envelopes(spark, root, ["page_views", "updatedAt"]), r_fields=["page_views", "updatedAt"], c_fields=[])
    return shred.resource_page_view(cur)


def columns_with_resource_name(spark: SparkSession, root: str) -> DataFrame:
    """column_load rows with their resource's name, from the same current envelope.

    Both come from one envelope per resource id, so the name needs no join.
    """
    fields = ["name", *shred.COLUMN_ARRAYS]
    cur = shred.current_resources(envelopes(spark, root, fields), r_fields=fields, c_fields=[])
    return shred.column_rows(cur.withColumn("resource_name", F.col("r.name")), carry=("resource_name",))


def column_search(spark: SparkSession, root: str, term: str = "widget", n: int = 100, state_dir: str | None = None) -> DataFrame:
    """Columns whose description holds ``term``, highlighted, first ``n`` by key; from the catalog stored in ``state_dir`` if given."""
    from opencatalog.operators.search import column_search as search
    from opencatalog.operators.search import stored_column_search

    if state_dir:
        state = State.current(spark, state_dir)
        return stored_column_search(state.table("column_postings"), state.table("resource_columns"), state.table("resources"), term, n)
    return search(columns_with_resource_name(spark, root), term, n)


def _current(spark: SparkSession, root: str, r_fields: list[str], c_fields: list[str] | None = None) -> DataFrame:
    return shred.current_resources(envelopes(spark, root, r_fields), r_fields=r_fields, c_fields=c_fields or [])


def metadata_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every metadata field that portals deliver, at any depth, with its kinds of value."""
    from opencatalog.operators.column_profile import metadata_field_profile as profile

    texts = cf.catalog_envelopes(_files(spark, root))
    parsed = shred.envelope_fields(texts)
    return profile(parsed.select("resource_id", "domain", "mtime", "path", "pos", "envelope"))


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Resource ids and column keys repeated among all envelopes."""
    from opencatalog.operators.integrity import primary_key_violations as check

    env = envelopes(spark, root, ["columns_name"])
    return check(env)


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the required columns of resources and resource_columns."""
    from opencatalog.operators.integrity import not_null_violations as check

    # Both tables come from one parse, stored once, instead of parsing twice.
    env = cut_lineage(spark, envelopes(spark, root, ["name", "description", *shred.COLUMN_ARRAYS]))
    return check(shred.resource_load(env), shred.column_load(env))


def domain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per domain: resources, tabular resources, columns, widest resource."""
    from opencatalog.operators.summaries import domain_summary as summary

    env = cut_lineage(spark, envelopes(spark, root, ["columns_name"]).select("path", "mtime", "pos", "resource_id", "domain", "r"))
    cur = shred.current_per_resource(env, ["domain", "r"])
    return summary(shred.domain_load(env), cur)


def declared_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Declared column types per portal, as written."""
    from opencatalog.operators.summaries import declared_type_mix as mix

    return mix(_current(spark, root, ["columns_name", "columns_datatype"]))


def schema_twins(spark: SparkSession, root: str) -> DataFrame:
    """Resources sharing the same ordered field-name list."""
    from opencatalog.operators.summaries import schema_twins as twins

    return twins(_current(spark, root, ["columns_name", "columns_field_name"]))


def page_view_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top ten resources per portal by total page views."""
    from opencatalog.operators.summaries import page_view_leaders as leaders

    return leaders(resource_page_view(spark, root))


def catalog_nesting(spark: SparkSession, root: str) -> DataFrame:
    """Each resource with its columns nested in field order."""
    from opencatalog.operators.summaries import catalog_nesting as nest

    return nest(_current(spark, root, list(shred.COLUMN_ARRAYS)))


def domain_nesting(spark: SparkSession, root: str) -> DataFrame:
    """Each domain with the sorted list of its resource ids."""
    from opencatalog.operators.summaries import domain_nesting as nest

    env = cut_lineage(spark, envelopes(spark, root, []).select("path", "mtime", "pos", "resource_id", "domain"))
    cur = shred.current_per_resource(env, ["domain"])
    return nest(shred.domain_load(env), cur.select("domain", "resource_id"))


def field_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Resources whose field names collide when case is ignored."""
    from opencatalog.operators.summaries import field_name_collisions as collisions

    return collisions(_current(spark, root, ["columns_name", "columns_field_name"]))


def resource_screening(spark: SparkSession, root: str) -> DataFrame:
    """Which resources can become typed tables, and why not."""
    from opencatalog.operators.summaries import resource_screening as screen

    return screen(_current(spark, root, ["columns_name", "columns_field_name"]))


def dataset_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Typed column definitions per resource, routed to a namespace by domain."""
    from opencatalog.operators.typed import dataset_schemas as schemas

    cur = _current(spark, root, list(shred.COLUMN_ARRAYS))
    cols = shred.column_rows(cur, carry=("domain",))
    return schemas(cols, read_table(spark, root, "namespace_map"))


def positional_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Collision-free text schema per resource, columns named by position."""
    from opencatalog.operators.typed import positional_schemas as schemas

    return schemas(column_load(spark, root))


def portal_freshness(spark: SparkSession, root: str, stale_days: int = 365) -> DataFrame:
    """Per portal: resources by age of their last data update, to find stale portals."""
    from opencatalog.operators.summaries import portal_freshness as freshness

    return freshness(_current(spark, root, ["data_updated_at"]), stale_days)


# Catalog files that cannot be shredded, in SQL over catalog_files (DuckDB dialect).
CATALOG_REJECTS_SQL = """
SELECT path, mtime, size,
       CASE WHEN try(decode(content)) IS NULL THEN 'not_utf8' ELSE 'not_json' END AS reason
FROM catalog_files
WHERE lower('./' || path) LIKE '%.json' AND lower('./' || path) NOT LIKE '%metadata%' AND length('./' || path) <> 9
  AND (try(decode(content)) IS NULL
       OR NOT coalesce(json_valid(try(decode(content))), false)
       OR trim(try(decode(content))) = '')
"""


# Distinct envelope domains of the valid catalog files, in SQL over catalog_files (DuckDB dialect).
DOMAIN_LOAD_SQL = """
WITH valid AS (
  SELECT try(decode(content)) AS txt
  FROM catalog_files
  WHERE lower('./' || path) LIKE '%.json' AND lower('./' || path) NOT LIKE '%metadata%' AND length('./' || path) <> 9
    AND try(decode(content)) IS NOT NULL AND coalesce(json_valid(try(decode(content))), false)
), envelopes AS (
  SELECT unnest(json_extract(txt, '$.results[*]')) AS env
  FROM valid
  WHERE json_type(json_extract(txt, '$.results')) = 'ARRAY'
)
SELECT DISTINCT json_extract_string(env, '$.metadata.domain') AS domain FROM envelopes
"""


# Categories of the current envelope per resource id, zero-based, in SQL over catalog_files (DuckDB dialect).
RESOURCE_CATEGORY_SQL = """
WITH valid AS (
  SELECT path, mtime, try(decode(content)) AS txt
  FROM catalog_files
  WHERE lower('./' || path) LIKE '%.json' AND lower('./' || path) NOT LIKE '%metadata%' AND length('./' || path) <> 9
    AND try(decode(content)) IS NOT NULL AND coalesce(json_valid(try(decode(content))), false)
    AND json_type(json_extract(try(decode(content)), '$.results')) = 'ARRAY'
), envelopes AS (
  SELECT path, mtime, pos - 1 AS pos, json_extract(txt, '$.results[' || (pos - 1) || ']') AS env
  FROM valid, range(1, CAST(json_array_length(txt, '$.results') AS BIGINT) + 1) AS t(pos)
), current AS (
  SELECT json_extract_string(env, '$.resource.id') AS resource_id, env,
         row_number() OVER (PARTITION BY json_extract_string(env, '$.resource.id') ORDER BY mtime DESC, path DESC, pos DESC) AS rn
  FROM envelopes
  WHERE json_extract_string(env, '$.resource.id') IS NOT NULL
), cats AS (
  SELECT resource_id, json_extract(env, '$.classification.categories') AS arr FROM current WHERE rn = 1
)
SELECT resource_id, CAST(i - 1 AS INTEGER) AS category_ordinal, json_extract_string(arr, '$[' || (i - 1) || ']') AS category
FROM cats, range(1, CAST(coalesce(json_array_length(arr), 0) AS BIGINT) + 1) AS t(i)
WHERE json_type(arr) = 'ARRAY'
"""


# Portal tags of the current envelope per resource id, zero-based, in SQL over catalog_files (DuckDB dialect).
RESOURCE_DOMAIN_TAG_SQL = """
WITH valid AS (
  SELECT path, mtime, try(decode(content)) AS txt
  FROM catalog_files
  WHERE lower('./' || path) LIKE '%.json' AND lower('./' || path) NOT LIKE '%metadata%' AND length('./' || path) <> 9
    AND try(decode(content)) IS NOT NULL AND coalesce(json_valid(try(decode(content))), false)
    AND json_type(json_extract(try(decode(content)), '$.results')) = 'ARRAY'
), envelopes AS (
  SELECT path, mtime, pos - 1 AS pos, json_extract(txt, '$.results[' || (pos - 1) || ']') AS env
  FROM valid, range(1, CAST(json_array_length(txt, '$.results') AS BIGINT) + 1) AS t(pos)
), current AS (
  SELECT json_extract_string(env, '$.resource.id') AS resource_id, env,
         row_number() OVER (PARTITION BY json_extract_string(env, '$.resource.id') ORDER BY mtime DESC, path DESC, pos DESC) AS rn
  FROM envelopes
  WHERE json_extract_string(env, '$.resource.id') IS NOT NULL
), tags AS (
  SELECT resource_id, json_extract(env, '$.classification.domain_tags') AS arr FROM current WHERE rn = 1
)
SELECT resource_id, CAST(i - 1 AS INTEGER) AS domain_tag_ordinal, json_extract_string(arr, '$[' || (i - 1) || ']') AS domain_tag
FROM tags, range(1, CAST(coalesce(json_array_length(arr), 0) AS BIGINT) + 1) AS t(i)
WHERE json_type(arr) = 'ARRAY'
"""


# Resources, tabular resources and columns per domain, in SQL over catalog_files (DuckDB dialect).
DOMAIN_SUMMARY_SQL = """
WITH valid AS (
  SELECT path, mtime, try(decode(content)) AS txt
  FROM catalog_files
  WHERE lower('./' || path) LIKE '%.json' AND lower('./' || path) NOT LIKE '%metadata%' AND length('./' || path) <> 9
    AND try(decode(content)) IS NOT NULL AND coalesce(json_valid(try(decode(content))), false)
    AND json_type(json_extract(try(decode(content)), '$.results')) = 'ARRAY'
), envelopes AS (
  SELECT path, mtime, pos - 1 AS pos, json_extract(txt, '$.results[' || (pos - 1) || ']') AS env
  FROM valid, range(1, CAST(json_array_length(txt, '$.results') AS BIGINT) + 1) AS t(pos)
), domains AS (
  SELECT DISTINCT json_extract_string(env, '$.metadata.domain') AS domain FROM envelopes
), current AS (
  SELECT json_extract_string(env, '$.metadata.domain') AS domain,
         CASE WHEN json_type(json_extract(env, '$.resource.columns_name')) = 'ARRAY'
              THEN json_array_length(env, '$.resource.columns_name') ELSE 0 END AS n,
         row_number() OVER (PARTITION BY json_extract_string(env, '$.resource.id') ORDER BY mtime DESC, path DESC, pos DESC) AS rn
  FROM envelopes
  WHERE json_extract_string(env, '$.resource.id') IS NOT NULL
), per_domain AS (
  SELECT domain, count(*) AS resources, count(*) FILTER (WHERE n > 0) AS tabular_resources,
         sum(n) AS columns, max(n) AS max_columns
  FROM current WHERE rn = 1 GROUP BY domain
)
SELECT d.domain,
       CAST(coalesce(p.resources, 0) AS BIGINT) AS resources,
       CAST(coalesce(p.tabular_resources, 0) AS BIGINT) AS tabular_resources,
       CAST(coalesce(p.columns, 0) AS BIGINT) AS columns,
       CAST(coalesce(p.max_columns, 0) AS BIGINT) AS max_columns
FROM domains d LEFT JOIN per_domain p ON d.domain IS NOT DISTINCT FROM p.domain
"""


# Current envelope per resource id (greatest mtime, path, position) of the valid catalog files,
# as DuckDB common table expressions that the statements below continue.
CURRENT_ENVELOPES_SQL = """
WITH valid AS (
  SELECT path, mtime, try(decode(content)) AS txt
  FROM catalog_files
  WHERE lower('./' || path) LIKE '%.json' AND lower('./' || path) NOT LIKE '%metadata%' AND length('./' || path) <> 9
    AND try(decode(content)) IS NOT NULL AND coalesce(json_valid(try(decode(content))), false)
    AND json_type(json_extract(try(decode(content)), '$.results')) = 'ARRAY'
), envelopes AS (
  SELECT path, mtime, pos - 1 AS pos, json_extract(txt, '$.results[' || (pos - 1) || ']') AS env
  FROM valid, range(1, CAST(json_array_length(txt, '$.results') AS BIGINT) + 1) AS t(pos)
), ranked AS (
  SELECT json_extract_string(env, '$.resource.id') AS resource_id,
         json_extract_string(env, '$.metadata.domain') AS domain,
         env,
         row_number() OVER (PARTITION BY json_extract_string(env, '$.resource.id') ORDER BY mtime DESC, path DESC, pos DESC) AS rn
  FROM envelopes
  WHERE json_extract_string(env, '$.resource.id') IS NOT NULL
), current AS (
  SELECT resource_id, domain, env FROM ranked WHERE rn = 1
), column_rows AS (
  SELECT c.resource_id, c.domain, CAST(i AS INTEGER) AS field_number,
         json_extract_string(c.env, '$.resource.columns_field_name[' || (i - 1) || ']') AS field_name,
         json_extract_string(c.env, '$.resource.columns_datatype[' || (i - 1) || ']') AS data_type,
         json_extract_string(c.env, '$.resource.columns_name[' || (i - 1) || ']') AS name,
         json_extract_string(c.env, '$.resource.columns_description[' || (i - 1) || ']') AS description
  FROM current c, range(1, CAST(coalesce(json_array_length(c.env, '$.resource.columns_name'), 0) AS BIGINT) + 1) AS t(i)
  WHERE json_type(json_extract(c.env, '$.resource.columns_name')) = 'ARRAY'
)
"""

# Declared column types per portal, as written.
DECLARED_TYPE_MIX_SQL = CURRENT_ENVELOPES_SQL + """
SELECT domain, data_type, count(*) AS columns, count(DISTINCT resource_id) AS resources
FROM column_rows GROUP BY domain, data_type
"""

# Whether each resource can become a typed table (no columns, or a field name of 100+ characters).
RESOURCE_SCREENING_SQL = CURRENT_ENVELOPES_SQL + """
, per_resource AS (
  SELECT c.resource_id, count(r.field_number) AS column_count, max(length(r.field_name)) AS longest
  FROM current c LEFT JOIN column_rows r ON c.resource_id = r.resource_id
  GROUP BY c.resource_id
)
SELECT resource_id, CAST(column_count AS BIGINT) AS column_count, CAST(longest AS INTEGER) AS max_field_name_length,
       column_count > 0 AND coalesce(longest, 0) < 100 AS eligible,
       CASE WHEN column_count = 0 THEN 'no_columns' WHEN coalesce(longest, 0) >= 100 THEN 'long_field_name' END AS reason
FROM per_resource
"""

# Column rows of the current envelopes, padded with NULL where arrays are short.
COLUMN_LOAD_SQL = CURRENT_ENVELOPES_SQL + """
SELECT resource_id, field_number, field_name, data_type, name, description FROM column_rows
"""

# Field names of one resource that collide when lower-cased.
FIELD_NAME_COLLISIONS_SQL = CURRENT_ENVELOPES_SQL + """
SELECT resource_id, lower(field_name) AS field_name_key, CAST(count(*) AS INTEGER) AS occurrences,
       list(field_number ORDER BY field_number) AS field_numbers
FROM column_rows WHERE field_name IS NOT NULL
GROUP BY resource_id, lower(field_name) HAVING count(*) > 1
"""

# Collision-free text schema: every column named by position and field name.
POSITIONAL_SCHEMAS_SQL = CURRENT_ENVELOPES_SQL + """
SELECT 'r_' || replace(resource_id, '-', '_') AS table_name, resource_id, field_number,
       'f_' || CAST(field_number AS VARCHAR) || '_' || coalesce(field_name, 'None') AS column_name,
       'string' AS spark_type, description AS comment
FROM column_rows
"""

# Resources sharing the same ordered list of field names.
SCHEMA_TWINS_SQL = CURRENT_ENVELOPES_SQL + """
, signatures AS (
  SELECT resource_id, to_json(list(field_name ORDER BY field_number)) AS sig, count(*) AS columns
  FROM column_rows GROUP BY resource_id
), groups AS (
  SELECT sig, min(resource_id) AS group_id, count(*) AS group_size FROM signatures GROUP BY sig HAVING count(*) > 1
)
SELECT s.resource_id, g.group_id, g.group_size, CAST(s.columns AS INTEGER) AS columns
FROM signatures s JOIN groups g ON s.sig = g.sig
"""

# Typed column definitions routed to a namespace by exact domain.
DATASET_SCHEMAS_SQL = CURRENT_ENVELOPES_SQL + """
SELECT coalesce(m.namespace, 'default') AS namespace, 'r_' || replace(c.resource_id, '-', '_') AS table_name,
       c.resource_id, c.field_number, c.field_name AS column_name,
       CASE c.data_type WHEN 'Text' THEN 'string' WHEN 'URL' THEN 'string' WHEN 'Number' THEN 'bigint'
                        WHEN 'Date' THEN 'timestamp' WHEN 'Calendar date' THEN 'date' ELSE 'string' END AS spark_type,
       c.description AS comment
FROM column_rows c LEFT JOIN namespace_map m ON c.domain = m.domain
"""

# Ten most viewed resources per portal by total page views, ties by resource id.
PAGE_VIEW_LEADERS_SQL = CURRENT_ENVELOPES_SQL + """
, views AS (
  SELECT domain, resource_id, TRY_CAST(json_extract_string(env, '$.resource.page_views.page_views_total') AS BIGINT) AS total
  FROM current WHERE json_type(json_extract(env, '$.resource.page_views')) = 'OBJECT'
), ranked_views AS (
  SELECT domain, resource_id, total, row_number() OVER (PARTITION BY domain ORDER BY total DESC, resource_id) AS rank
  FROM views WHERE total IS NOT NULL AND domain IS NOT NULL
)
SELECT domain, CAST(rank AS INTEGER) AS rank, resource_id, total AS page_views_total FROM ranked_views WHERE rank <= 10
"""
