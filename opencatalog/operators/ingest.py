"""Incremental ingest of catalog files into the blob state.

The state (``path, mtime, blob, blob_checksum``) is compared with a listing
of the catalog folder.  Only files whose mtime is newer than the stored one
are candidates, and only candidates' bytes are hashed; a stored blob is
replaced only when its bytes changed.  Nothing is ever deleted.  The new
state is the old one minus replaced paths plus replaced and new rows, so
running the ingest again on its own output changes nothing.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from opencatalog.operators.catalog_files import rejection_reason, select_catalog_files


def checksum(content):
    """Upper-case hexadecimal SHA-1 of raw bytes."""
    return F.upper(F.sha1(content))


def compare_listing(files: DataFrame, state: DataFrame) -> DataFrame:
    """Full comparison of the catalog files on disk with the stored state, without bytes.

    Columns: path, disk_mtime, stored_mtime, blob_checksum (stored),
    candidate (disk mtime strictly newer than the stored one, 0 for new).
    """
    disk = select_catalog_files(files).select("path", F.col("mtime").alias("disk_mtime"))
    stored = state.select("path", F.col("mtime").alias("stored_mtime"), "blob_checksum")
    both = disk.join(stored, "path", "full_outer")
    cand = F.col("disk_mtime").isNotNull() & (F.col("disk_mtime") > F.coalesce(F.col("stored_mtime"), F.lit(0)))
    return both.withColumn("candidate", cand)


def candidate_files(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Candidates with their bytes and checksum: (path, disk_mtime, stored_mtime, blob_checksum, content, new_checksum).

    Bytes are fetched for candidate paths only, by a semi join that
    broadcasts the candidate list when it is small.
    """
    cand = listing.filter("candidate").select("path", "disk_mtime", "stored_mtime", "blob_checksum")
    content = files.select("path", "content")
    return content.join(cand, "path").withColumn("new_checksum", checksum(F.col("content")))


def ingest_change_report(files: DataFrame, state: DataFrame) -> DataFrame:
    """What an ingest does with every path on disk or in the state.

    action: insert, replace, touched, not_newer or gone.
    """
    listing = compare_listing(files, state)
    cand = candidate_files(files, listing).select("path", "new_checksum")
    rep = listing.join(cand, "path", "left")
    action = (
        F.when(F.col("disk_mtime").isNull(), F.lit("gone"))
        .when(F.col("stored_mtime").isNull(), F.lit("insert"))
        .when(~F.col("candidate"), F.lit("not_newer"))
        .when(F.col("new_checksum") != F.col("blob_checksum"), F.lit("replace"))
        .otherwise(F.lit("touched"))
    )
    return rep.select("path", action.alias("action"), "disk_mtime", "stored_mtime")


def ingest(files: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new state and the rows that changed in it.

    Returns ``(new_state, changed)`` where ``changed`` holds the inserted and
    replaced rows (path, mtime, blob, blob_checksum).
    """
    listing = compare_listing(files, state)
    cand = candidate_files(files, listing)
    changed = cand.filter(F.col("stored_mtime").isNull() | (F.col("new_checksum") != F.col("blob_checksum"))).select(
        "path",
        F.col("disk_mtime").alias("mtime"),
        F.col("content").alias("blob"),
        F.col("new_checksum").alias("blob_checksum"),
    )
    kept = state.join(changed.select("path"), "path", "left_anti")
    return kept.unionByName(changed), changed


@pandas_udf(BooleanType())
def _results_differ(old: pd.Series, new: pd.Series) -> pd.Series:
    """True when the results arrays differ once each resource's page_views is removed.

    Both sides are valid JSON here; comparison is of parsed values, so number
    formatting and key order do not matter.
    """

    def strip(text):
        try:
            doc = json.loads(text)
        except ValueError:
            return None
        res = doc.get("results") if isinstance(doc, dict) else None
        if not isinstance(res, list):
            return res
        out = []
        for env in res:
            if isinstance(env, dict) and isinstance(env.get("resource"), dict):
                env = dict(env)
                env["resource"] = {k: v for k, v in env["resource"].items() if k != "page_views"}
            out.append(env)
        return out

    def same(a, b):
        """Equality of JSON values: unlike in Python, true is not 1."""
        if isinstance(a, bool) or isinstance(b, bool):
            return a is b
        if isinstance(a, dict) and isinstance(b, dict):
            return a.keys() == b.keys() and all(same(v, b[k]) for k, v in a.items())
        if isinstance(a, list) and isinstance(b, list):
            return len(a) == len(b) and all(map(same, a, b))
        return a == b

    return pd.Series([not same(strip(a), strip(b)) for a, b in zip(old, new)], dtype="boolean")


def volatile_free_changes(files: DataFrame, state: DataFrame) -> DataFrame:
    """For paths on disk and stored: did the bytes change, did the content change beyond page views?

    The parsed comparison runs only for rows whose bytes differ and whose two
    versions are both valid JSON; identical bytes need no parse.
    """
    def valid(b):
        return rejection_reason(b).isNull()

    disk = select_catalog_files(files).select("path", "content")
    both = (
        disk.join(state.select("path", "blob"), "path")
        .withColumn("bytes_changed", F.col("content") != F.col("blob"))
        .withColumn("_valid", valid(F.col("content")) & valid(F.col("blob")))
    )
    # The Python comparison sees only rows whose bytes differ and parse on both sides.
    parsed = both.filter(F.col("bytes_changed") & F.col("_valid")).select(
        "path", "bytes_changed", _results_differ(F.col("blob").cast("string"), F.col("content").cast("string")).alias("content_changed")
    )
    direct = both.filter(~(F.col("bytes_changed") & F.col("_valid"))).select(
        "path", "bytes_changed", F.when(F.col("_valid"), F.lit(False)).alias("content_changed")
    )
    return parsed.unionByName(direct).select(
        "path", "bytes_changed", "content_changed", F.when(F.col("content_changed").isNotNull(), F.col("bytes_changed") & ~F.col("content_changed")).alias("volatile_only")
    )
