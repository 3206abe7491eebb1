"""Every version of every dataset's metadata, with the periods in which it held.

Periods are numbered.  Each continues from the tables that the last one
published: files with new bytes are parsed, and their envelopes replace those
of the same paths.  An envelope is kept as its place, a few fields and a digest
of all that counts as a version, so that a resource that falls back to an older
file needs no second look at that file.  Only the buckets of resources that the
changed files name or named are written again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.functions.json import canonical_fields, canonical_json
from opencatalog.operators.catalog_files import parse_envelopes
from opencatalog.operators.changes import DOCUMENTS, VOLATILE
from opencatalog.operators.harvest import changed_blobs, kept
from opencatalog.operators.shred import envelope_structs
from opencatalog.sources.state import Change, State, bucket_of

TABLES = {
    "blobs": "path string, mtime bigint, blob_checksum string",
    "versions": "resource_id string, mtime bigint, path string, pos int, domain string, name string, version string",
    "history": "resource_id string, from_period int, to_period int, domain string, name string, version string",
    "periods": "period int",
}


def new_history(spark: SparkSession, folder: str) -> State:
    """A history without periods."""
    empty = {name: spark.createDataFrame([], layout).schema for name, layout in TABLES.items()}
    return State(spark, folder, {name: {} for name in empty}, empty)


def version_digest() -> Column:
    """One text for all spellings of an envelope's content, volatile fields aside; a null field equals a missing one."""
    fields = F.map_filter(canonical_fields(F.col("resource")), lambda k, v: v.isNotNull() & ~k.isin(*VOLATILE))
    # An object without fields that count is the same as none.
    entries = F.coalesce(F.array_sort(F.map_entries(fields)), F.array().cast("array<struct<key:string,value:string>>"))
    documents = F.concat(F.lit("["), F.concat_ws(",", *[F.coalesce(c, F.lit("null")) for c in DOCUMENTS]), F.lit("]"))
    return F.sha2(F.to_json(F.struct("domain", "permalink", canonical_json(documents).alias("documents"), entries.alias("fields"))), 256)


def _versions(blobs: DataFrame) -> DataFrame:
    """Every envelope of stored files as its place and version."""
    parsed = envelope_structs(parse_envelopes(blobs.select("path", "mtime", F.col("blob").alias("content"))), ["name"])
    return parsed.filter(F.col("resource_id").isNotNull()).select(
        "resource_id", "mtime", "path", "pos", "domain", F.col("r.name").alias("name"), version_digest().alias("version")
    )


def add_period(history: State, period: int, changed: DataFrame) -> State:
    """The history after a period in which the stored table ``changed`` (path, mtime, blob, blob_checksum) came in; published."""
    done = Change("periods", history.spark.range(1).select(F.lit(period).alias("period")), "period", add=True)
    if changed.isEmpty():
        return history.with_tables(done).publish()
    paths = changed.select("path")
    new = kept(_versions(changed), "new_versions")
    ids = history.table("versions").join(paths, "path", "left_semi").select("resource_id").unionByName(new.select("resource_id"))
    touched = paths.select(F.lit("path").alias("key"), bucket_of("path")).unionByName(ids.select(F.lit("id").alias("key"), bucket_of("resource_id")))
    found = touched.distinct().collect()
    buckets, path_buckets = ({r["bucket"] for r in found if r["key"] == key} for key in ("id", "path"))

    blobs = history.table("blobs", path_buckets).join(paths, "path", "left_anti").unionByName(changed.drop("blob"))
    versions = history.table("versions", buckets).join(paths, "path", "left_anti").unionByName(new)
    runs = history.table("history", buckets)
    return history.with_tables(
        Change("blobs", blobs, "path", path_buckets),
        Change("versions", versions, "resource_id", buckets),
        Change("history", _next_runs(runs, versions, period), "resource_id", buckets),
        done,
    ).publish()


def _next_runs(runs: DataFrame, versions: DataFrame, period: int) -> DataFrame:
    """The runs after a period: an open run goes on while the resource's current version equals it."""
    now = versions.groupBy("resource_id").agg(F.max(F.struct("mtime", "path", "pos", "domain", "name", "version")).alias("now"))
    opened = runs.filter("to_period IS NULL").select("resource_id", F.struct(*runs.columns).alias("run"))
    both = opened.join(now, "resource_id", "full_outer")
    goes_on = F.coalesce(F.col("run.version") == F.col("now.version"), F.lit(False))

    def run(side: str, first: Column, last: Column) -> Column:
        return F.struct(
            "resource_id", first.alias("from_period"), last.cast("int").alias("to_period"), *[F.col(f"{side}.{c}") for c in ("domain", "name", "version")]
        )

    old = F.when(F.col("run").isNotNull(), run("run", F.col("run.from_period"), F.when(~goes_on, F.lit(period - 1))))
    new = F.when(F.col("now").isNotNull() & ~goes_on, run("now", F.lit(period), F.lit(None)))
    return runs.filter("to_period IS NOT NULL").unionByName(both.select(F.inline(F.array_compact(F.array(old, new)))))


def record_history(history: State, stored: DataFrame, files: DataFrame, ends: Iterable[int | None]) -> State:
    """The history of the files ``stored`` (period 0) and then of those in ``files`` older than each of ``ends`` (None: all).

    Periods that the history already holds are left as they are, so a run that
    was stopped goes on after the last one it published.
    """
    held = history.table("periods").agg(F.max("period")).first()[0]
    last = -1 if held is None else held
    if last < 0:
        history = add_period(history, 0, stored.select("path", "mtime", "blob", "blob_checksum"))
    for period, end in enumerate(ends, 1):
        if period > last:
            seen = files if end is None else files.filter(F.col("mtime") < end)
            history = add_period(history, period, kept(changed_blobs(seen, history), "changed_blobs"))
    return history
