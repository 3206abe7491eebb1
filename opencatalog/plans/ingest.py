"""Ingest jobs: compare the catalog folder with the stored blob state and apply changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opencatalog.operators import ingest as ing
from opencatalog.operators import shred
from opencatalog.plans.harvest import refreshed_catalog
from opencatalog.session import new_run_dir
from opencatalog.sources.tables import read_table
from opencatalog.sources.versioned import read_current, write_version


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "catalog_files"), read_table(spark, root, "blob_store")


def ingest_change_report(spark: SparkSession, root: str) -> DataFrame:
    """What an ingest does with every path on disk or stored."""
    return ing.ingest_change_report(*_inputs(spark, root))


def volatile_free_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stored and current files whose bytes changed only in page-view counters."""
    return ing.volatile_free_changes(*_inputs(spark, root))


def catalog_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Ingest the catalog files into the blob state and publish it as a new version.

    The new state is written under ``state_dir`` (a fresh folder under the
    shared folder by default) and read back from the published version.
    """
    files, state = _inputs(spark, root)
    new_state, _ = ing.ingest(files, state)
    table_dir = state_dir or new_run_dir(spark, "blob_store")
    write_version(new_state, table_dir)
    return read_current(spark, table_dir)


def incremental_catalog_refresh(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Resources table after an ingest that parses only the changed files.

    Continues from the catalog stored in ``state_dir``; without one there, it
    starts from the files in ``blob_store``.  Domains, columns and text indexes are
    brought up to date and published with it.
    """
    return refreshed_catalog(spark, root, state_dir).table("resources").select(*shred.RESOURCE_COLUMNS)


def text_index_maintenance(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Column postings after the same ingest, in which only those of changed resources were written anew."""
    return refreshed_catalog(spark, root, state_dir).table("column_postings")


# The ingest change report in SQL over catalog_files and blob_store (DuckDB dialect).
INGEST_CHANGE_REPORT_SQL = """
WITH disk AS (
  SELECT path, mtime, upper(sha1(content)) AS checksum
  FROM catalog_files
  WHERE lower('./' || path) LIKE '%.json' AND lower('./' || path) NOT LIKE '%metadata%' AND length('./' || path) <> 9
)
SELECT coalesce(d.path, s.path) AS path,
       CASE WHEN d.path IS NULL THEN 'gone'
            WHEN s.path IS NULL THEN 'insert'
            WHEN d.mtime <= s.mtime THEN 'not_newer'
            WHEN d.checksum <> s.blob_checksum THEN 'replace'
            ELSE 'touched' END AS action,
       d.mtime AS disk_mtime,
       s.mtime AS stored_mtime
FROM disk d FULL OUTER JOIN blob_store s ON d.path = s.path
"""
