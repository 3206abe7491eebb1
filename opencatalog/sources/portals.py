"""Reading the portal directory response and catalog download folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.sources.tables import list_files

DIRECTORY_SCHEMA = "results array<struct<domain: string, count: bigint>>"


def read_portal_directory(spark: SparkSession, path: str) -> DataFrame:
    """The portal directory response (a JSON object with ``results[]``) as (domain, count) rows.

    Every listed portal is kept, repeated or empty ones included, so the
    result has the shape of the ``portal_list`` table.
    """
    doc = spark.read.schema(DIRECTORY_SCHEMA).option("multiLine", "true").json(path)
    return doc.select(F.inline("results")).select("domain", "count")


def listed_portals_with_resources(portals: DataFrame) -> DataFrame:
    """Portals reporting at least one resource."""
    return portals.filter(F.col("count") > 0)


def read_catalog_folder(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """A catalog download folder as the ``catalog_files`` table: (path, mtime, size[, content]).

    Paths are relative to ``folder`` and found recursively.  Listing without
    content reads no file bytes, which is what an incremental ingest needs to
    choose the files it will read.
    """
    return list_files(spark, folder, recursive=True, with_content=with_content)
