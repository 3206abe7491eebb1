"""The portal-list loader: pair listed portals with their catalog files and load them.

This path starts from the portal directory rather than from a folder scan:
only files named ``<domain>.json`` for a listed portal with resources are
loaded, and each keeps its whole envelope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opencatalog.functions.json import compute_once
from opencatalog.operators.catalog_files import explode_results, parse_catalog_pages, rejection_reason
from opencatalog.operators.shred import column_zip_rows, current_per_resource, envelope_fields


def listed_portals(portal_list: DataFrame) -> DataFrame:
    """Distinct domains of the portal list with a non-zero resource count."""
    return portal_list.filter(F.col("count") > 0).select("domain").distinct()


def _file_name(path: str = "path"):
    return F.substring_index(F.col(path), "/", -1)


def portal_payloads(portal_list: DataFrame, files: DataFrame) -> DataFrame:
    """(domain, path, mtime) for each catalog file named exactly ``<domain>.json``, in any folder."""
    portals = listed_portals(portal_list).select(F.concat(F.col("domain"), F.lit(".json")).alias("_fname"), "domain")
    return files.select("path", "mtime", _file_name().alias("_fname")).join(portals, "_fname").select(
        "domain", "path", "mtime"
    )


def payload_files(portal_list: DataFrame, files: DataFrame) -> DataFrame:
    """The catalog_files rows (with content) of the portals' payload files."""
    names = listed_portals(portal_list).select(F.concat(F.col("domain"), F.lit(".json")).alias("_fname"))
    return files.join(names, _file_name() == F.col("_fname"), "left_semi")


def skipped_payloads(portal_list: DataFrame, files: DataFrame) -> DataFrame:
    """(path, mtime, size, reason) of the payload files that can't be decoded."""
    payloads = payload_files(portal_list, files)
    return compute_once(payloads, ["path", "mtime", "size"], reason=rejection_reason(F.col("content"))).filter(
        F.col("reason").isNotNull()
    )


def payload_envelopes(portal_list: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed envelopes of the payload files; undecodable payloads are skipped whole."""
    pages = parse_catalog_pages(payload_files(portal_list, files))
    return envelope_fields(explode_results(pages).withColumnRenamed("element", "envelope"))


def envelope_load(envelopes: DataFrame) -> DataFrame:
    """The loader's envelopes table: one row per resource id, whole envelope kept.

    Columns: domain, resource_id, name, permalink, metadata, envelope, and the
    parsed resource struct ``r`` for the column loader.
    """
    rows = envelopes.withColumn("name", F.col("r.name"))
    return current_per_resource(rows, ["domain", "name", "permalink", "metadata", "envelope", "r"])


def column_zip_load(loaded: DataFrame) -> DataFrame:
    """The loader's column rows: stop at the shortest of the four column arrays."""
    return column_zip_rows(loaded)
