"""Carrying a whole catalog from one harvest to the next.

The state holds the stored files, every envelope's place, and the tables made
from the current envelopes.  A harvest parses the files that changed, finds the
resources that they name or named, chooses these resources' current envelopes
anew from the places, and replaces their rows; all else stays as it was
written.  Files are stored by checksum, apart from the table that says which
file holds what, so unchanged bytes are neither read nor written again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.functions.json import LENIENT_JSON, canonical_json
from opencatalog.operators.catalog_files import catalog_rejects, parse_envelopes
from opencatalog.operators.ingest import checksum, compare_listing
from opencatalog.operators.ranking import document_terms
from opencatalog.operators.search import column_text_index, resource_text_index
from opencatalog.operators.shred import COLUMN_ARRAYS, RESOURCE_COLUMNS, column_rows, envelope_structs, resource_schema
from opencatalog.session import new_run_dir
from opencatalog.sources.state import BUCKETS, Change, State, bucket_of, found_buckets

PLACE = ["mtime", "path", "pos"]
# About so many bytes of resource documents are indexed by one task, whose tokens take about forty times that memory.
LOT_BYTES = 4 << 20
JSON_COLUMNS = ("metadata", "classification", "owner", "creator", "resource")
# The tables of a state that others read, with their keys.
KEYS = {
    "blobs": ["path"],
    "domains": ["domain"],
    "resources": ["resource_id"],
    "resource_columns": ["resource_id", "field_number"],
    "column_postings": ["resource_id", "field_number", "field", "term"],
    "resource_postings": ["resource_id", "field", "term"],
}
TABLES = {
    "blobs": "path string, mtime bigint, blob_checksum string",
    "contents": "blob_checksum string, blob binary",
    "rejects": "path string, mtime bigint, size bigint, reason string",
    "envelopes": "resource_id string, mtime bigint, path string, pos int, domain string",
    "domains": "domain string",
    "resources": ", ".join(f"{c} string" for c in RESOURCE_COLUMNS) + ", mtime bigint, path string, pos int",
    "resource_columns": "resource_id string, field_number int, field_name string, data_type string, name string, description string",
    "column_postings": "resource_id string, field_number int, field string, term string, positions array<int>",
    "resource_postings": "resource_id string, field string, term string, positions array<int>",
    "document_terms": "resource_id string, term string, tf bigint, dl bigint",
}


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder for this run and read back, so that several steps compute it once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_state(spark: SparkSession, folder: str) -> State:
    """A state with empty tables, before the first harvest."""
    empty = {name: spark.createDataFrame([], layout).schema for name, layout in TABLES.items()}
    return State(spark, folder, {name: {} for name in empty}, empty)


def changed_blobs(files: DataFrame, state: State, contents: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """(path, mtime, blob, blob_checksum) of files that are new or newer than stored, with other bytes.

    ``contents`` adds the bytes (``blob``) to rows that name files; by default
    they come from the column ``content`` of ``files``.
    """
    listing = compare_listing(files.select("path", "mtime"), state.table("blobs"))
    # Stored first, so that Spark knows how short the list is and need not move the files' bytes to join them.
    newer = kept(listing.filter("candidate").select("path", F.col("disk_mtime").alias("mtime"), F.col("blob_checksum").alias("stored")), "newer_files")
    with_bytes = contents(newer) if contents else newer.join(files.select("path", F.col("content").alias("blob")), "path")
    hashed = with_bytes.withColumn("blob_checksum", checksum(F.col("blob")))
    return hashed.filter(~F.col("blob_checksum").eqNullSafe(F.col("stored"))).select("path", "mtime", "blob", "blob_checksum")


def _envelopes(blobs: DataFrame) -> DataFrame:
    """Every envelope of stored files, with the columns of the resources table and its place."""
    parsed = envelope_structs(parse_envelopes(blobs.select("path", "mtime", F.col("blob").alias("content"))), ["name", "description"])
    return parsed.select(
        "domain", "resource_id", F.col("r.name").alias("name"), F.col("r.description").alias("description"),
        *RESOURCE_COLUMNS[4:], *PLACE,
    )


def _in_lots(resources: DataFrame) -> DataFrame:
    """The resources' texts and column arrays, dealt to tasks by ``lot``, a part of a bucket.

    All that is made from a resource stays in its task: these rows are far shorter than their tokens.
    """
    size = resources.agg(F.sum(F.octet_length("resource"))).first()[0] or 0
    lots = BUCKETS * max(1, -(-size // (BUCKETS * LOT_BYTES)))
    columns = F.from_json("resource", resource_schema(COLUMN_ARRAYS), LENIENT_JSON)
    return resources.select("resource_id", "name", "description", columns.alias("r"), bucket_of("resource_id", lots).alias("lot")).repartition(lots, "lot")


def apply_blobs(state: State, changed: DataFrame) -> State:
    """The state after storing ``changed`` (path, mtime, blob, blob_checksum), a stored table; not yet published."""
    paths = kept(changed.select("path"), "changed_paths")
    old = state.table("envelopes").join(paths, "path", "left_semi")
    new = kept(_envelopes(changed), "new_envelopes")
    named = kept(old.select("resource_id").unionByName(new.select("resource_id")).distinct(), "named_resources")
    buckets = found_buckets(named, "resource_id")
    affected = named.filter(F.col("resource_id").isNotNull())

    path_buckets = found_buckets(paths, "path")
    blobs = state.table("blobs", path_buckets).join(paths, "path", "left_anti").unionByName(changed.drop("blob"))
    rejects = catalog_rejects(changed.select("path", "mtime", F.octet_length("blob").cast("bigint").alias("size"), F.col("blob").alias("content")))
    rejects = state.table("rejects", path_buckets).join(paths, "path", "left_anti").unionByName(rejects)
    # One file of each new checksum, chosen by path.  The list of all others is short, so that the bytes stay where they are.
    chosen = changed.groupBy("blob_checksum").agg(F.min("path").alias("path")).join(
        state.table("contents").select("blob_checksum"), "blob_checksum", "left_anti"
    )
    copies = kept(paths.join(chosen, "path", "left_anti"), "known_contents")
    contents = changed.join(copies, "path", "left_anti").select("blob_checksum", "blob")
    places = state.table("envelopes", buckets).join(paths, "path", "left_anti").unionByName(new.select("resource_id", *PLACE, "domain"))
    after = state.with_tables(
        Change("blobs", blobs, "path", path_buckets),
        Change("rejects", rejects, "path", path_buckets),
        Change("contents", contents, "blob_checksum", add=True, in_place=True),
        Change("envelopes", places, "resource_id", buckets),
    )

    resources = kept(_current(state, after, new, affected, buckets), "current_resources")
    # Four tables are made from the lots.  They are kept on the disks of the tasks that hold them, so that rows are dealt once.
    lots = _in_lots(resources).persist(StorageLevel.DISK_ONLY)
    lots.count()
    columns = column_rows(lots, ("lot",))
    column_postings, resource_postings = column_text_index(columns), resource_text_index(lots)

    def changed_table(name: str, rows: DataFrame, *sort: str) -> Change:
        names = state.layouts[name].names
        rows = rows.select(names)
        if any(state.places[name].get(b) for b in buckets):
            stored = state.table(name, buckets)
            stay = _untouched(stored, paths, affected) if name == "resources" else stored.join(affected, "resource_id", "left_anti")
            rows = stay.select(names).unionByName(rows)
        return Change(name, rows, "resource_id", buckets, sort, in_place=True)

    whole = after.with_tables(
        Change("domains", after.table("envelopes").select("domain").distinct(), "domain"),
        changed_table("resources", resources),
        changed_table("resource_columns", columns),
        changed_table("column_postings", column_postings, "term"),
        changed_table("resource_postings", resource_postings, "term"),
        changed_table("document_terms", document_terms(column_postings, resource_postings), "term"),
    )
    lots.unpersist()
    return whole


def _untouched(resources: DataFrame, paths: DataFrame, affected: DataFrame) -> DataFrame:
    """Rows of the stored resources table that aren't affected by a change of the files ``paths``.

    Most affected resources lie in these files, which are far fewer; the others are found by their ids alone, without moving documents.
    """
    rows = resources.join(paths, "path", "left_anti")
    elsewhere = kept(rows.select("resource_id").join(affected, "resource_id", "left_semi"), "named_elsewhere")
    return rows.join(elsewhere, "resource_id", "left_anti")


def _current(state: State, after: State, new: DataFrame, affected: DataFrame, buckets: set[int]) -> DataFrame:
    """The resources table's rows of the affected resources that still have an envelope."""
    candidates = after.table("envelopes", buckets).join(affected, "resource_id", "left_semi")
    winners = kept(candidates.groupBy("resource_id").agg(F.max(F.struct(*PLACE)).alias("w")).select("resource_id", "w.*"), "winners")
    key = ["resource_id", *PLACE]
    names = [*RESOURCE_COLUMNS, *PLACE]
    new, stored = new.filter(F.col("resource_id").isNotNull()), state.table("resources", buckets)
    # Nearly all new envelopes win, and few stored ones win again: by these short lists, documents are picked where they lie.
    beaten = kept(new.select(key).join(winners, key, "left_anti"), "beaten_envelopes")
    again = kept(stored.select(key).join(winners, key, "left_semi"), "stored_winners")
    found = new.join(beaten, key, "left_anti").select(names).unionByName(stored.join(again, key, "left_semi").select(names))
    # A resource may have lost its newest envelope to an older one that was never current: only its file is read again.
    lost = kept(winners.join(new.select(key).unionByName(again), key, "left_anti"), "lost_winners")
    if lost.isEmpty():
        return found
    files = kept(after.table("blobs").join(lost.select("path").distinct(), "path", "left_semi"), "files_of_lost_winners")
    parsed = _envelopes(after.table("contents").join(files, "blob_checksum"))
    return found.unionByName(parsed.join(lost, key, "left_semi").select(names))


def harvest(state: State, files: DataFrame, contents: Callable[[DataFrame], DataFrame] | None = None) -> State:
    """Ingest the changed files of a listing, bring all tables up to date, and publish them together.

    ``files`` has path, mtime and, without ``contents``, content.  Without a changed file the state stays.
    """
    changed = kept(changed_blobs(files, state, contents), "changed_blobs")
    return state if changed.isEmpty() else apply_blobs(state, changed).publish()


@dataclass(frozen=True)
class Difference:
    """How many keys of a table came, changed and went between two states, and its rows in the second."""

    table: str
    inserted: int
    updated: int
    deleted: int
    rows: int


def compare_states(old: State, new: State, name: str) -> Difference:
    """What changed in a table, reading only the buckets that were written; JSON columns compare by value."""
    buckets = new.changed_buckets(old, name)
    key = KEYS[name]
    values = [c for c in new.layouts[name].names if c not in key and c not in (*PLACE[1:], *(["mtime"] if name == "resources" else []))]
    content = [(canonical_json(F.col(c)) if c in JSON_COLUMNS and name == "resources" else F.col(c)).alias(c) for c in values]
    # Two rows of one key are compared, so 64 bits tell them apart; a null doesn't change the hash, so nulls count by themselves.
    row = F.xxhash64(*content, *[F.col(c).isNull() for c in values]) if content else F.lit(0).cast("bigint")

    def side(state: State, number: int) -> DataFrame:
        return state.table(name, buckets).select(*key, row.alias("row"), F.lit(number).alias("side"))

    def versions(rows: DataFrame, by: list[str], value: Column, combine: Callable[[Column], Column]) -> DataFrame:
        return rows.groupBy(*by).agg(*[combine(F.when(F.col("side") == i, value)).alias(n) for i, n in enumerate(("old", "new"))])

    rows = side(old, 0).unionByName(side(new, 1))
    if len(key) > 1:
        # Most resources have the same rows in both states; only the others' rows are compared one by one.
        whole = versions(rows, key[:1], F.xxhash64(*key, "row"), F.bit_xor)
        rows = rows.join(kept(whole.filter(~F.col("old").eqNullSafe(F.col("new"))).select(key[0]), "changed_resources"), key[0], "left_semi")
    both = versions(rows, key, F.col("row"), F.max)
    n = both.agg(
        F.count_if(F.col("old").isNull()).alias("inserted"), F.count_if(F.col("old") != F.col("new")).alias("updated"),
        F.count_if(F.col("new").isNull()).alias("deleted"),
    ).first()
    return Difference(name, n["inserted"], n["updated"], n["deleted"], new.table(name).count())
