"""Loader jobs: from the portal directory to envelopes and column rows.

Jobs with an ``out_dir`` store their table there and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opencatalog.operators import loader
from opencatalog.session import new_run_dir
from opencatalog.sources.tables import read_documents, read_table
from opencatalog.sources.versioned import store_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "portal_list"), read_documents(spark, root, "catalog_files")


def portal_payloads(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Listed portals paired with the catalog files named after them; their domains are stored beside the pairs."""
    out = out_dir or new_run_dir(spark, "portal_payloads")
    payloads = store_table(spark, loader.portal_payloads(*_inputs(spark, root)), "payloads", out)
    store_table(spark, payloads.select("domain").distinct(), "domains", out)
    return payloads


def _loaded(spark: SparkSession, root: str) -> DataFrame:
    return loader.envelope_load(loader.payload_envelopes(*_inputs(spark, root)))


def envelope_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One envelope row per resource id from the payload files, whole envelope kept.

    Payloads that can't be decoded are skipped and listed in the table ``skipped_payloads``.
    """
    out = out_dir or new_run_dir(spark, "envelope_load")
    store_table(spark, loader.skipped_payloads(*_inputs(spark, root)), "skipped_payloads", out)
    rows = _loaded(spark, root).select("domain", "resource_id", "name", "permalink", "metadata", "envelope")
    return store_table(spark, rows, "envelopes", out)


def column_zip_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Column rows of loaded envelopes, stopping at the shortest column array."""
    return store_table(spark, loader.column_zip_load(_loaded(spark, root)), "resource_columns", out_dir)


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Loaded resources without a loaded domain and columns without a loaded resource."""
    from opencatalog.operators.integrity import foreign_key_violations as check

    portal_list, files = _inputs(spark, root)
    domains = loader.portal_payloads(portal_list, files).select("domain").distinct()
    loaded = _loaded(spark, root)
    return check(domains, loaded.select("resource_id", "domain"), loader.column_zip_load(loaded))


def catalog_fetch_plan(spark: SparkSession, root: str, api_root: str | None = None) -> DataFrame:
    """One catalog request and target file per listed portal with resources."""
    from opencatalog.operators.documents import DEFAULT_CATALOG_API
    from opencatalog.operators.documents import catalog_fetch_plan as plan

    return plan(read_table(spark, root, "portal_list"), api_root or DEFAULT_CATALOG_API)


# The catalog request plan in SQL over the portal_list table (DuckDB dialect), with the default API root.
CATALOG_FETCH_PLAN_SQL = """
SELECT DISTINCT domain,
       'https://api.us.socrata.com/api/catalog/v1?domains=' || domain || '&offset=0&limit=' || CAST(count AS VARCHAR) AS url,
       domain || '/' || domain || '.json' AS target_path
FROM portal_list
WHERE count > 0
"""

# Listed portals paired with the catalog files named after them (DuckDB dialect).
PORTAL_PAYLOADS_SQL = """
SELECT p.domain, f.path, f.mtime
FROM (SELECT DISTINCT domain FROM portal_list WHERE count > 0) p
JOIN catalog_files f ON regexp_extract(f.path, '[^/]*$') = p.domain || '.json'
"""
