"""Shredding catalog files as they arrive, keeping one current entry per resource id.

Files are read with Structured Streaming from a folder of Parquet listings
(path, mtime, size, content).  Each micro-batch quarantines invalid files,
reduces its envelopes to one candidate per resource id, and upserts them
into the resources table: an id keeps the entry with the greatest (mtime,
path, position) over everything seen.  Taking that maximum is idempotent, so
a micro-batch replayed after a restart leaves the table as it was, and the
streaming checkpoint records which files have been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.operators.catalog_files import catalog_rejects
from opencatalog.operators.shred import all_envelopes, current_per_resource
from opencatalog.sources import versioned
from opencatalog.sources.state import Change, State, found_buckets

FILE_SCHEMA = "path string, mtime bigint, size bigint, content binary"
ENTRY_COLUMNS = ["resource_id", "domain", "name", "permalink", "path", "mtime", "pos"]


def batch_entries(files: DataFrame) -> DataFrame:
    """Candidate entry per resource id among one batch of files."""
    env = all_envelopes(files).withColumn("name", F.col("r.name"))
    return current_per_resource(env, ["domain", "name", "permalink"]).select(*ENTRY_COLUMNS)


def upsert_entries(spark: SparkSession, table_dir: str, entries: DataFrame) -> None:
    """Merge entries into the resources table, keeping the greatest (mtime, path, pos) per id.

    Only the buckets that the entries fall into are read and written.
    """
    state = State.current(spark, table_dir)
    buckets = found_buckets(entries, "resource_id")
    if state.places:
        entries = entries.unionByName(state.table("resources", buckets))
    best = current_per_resource(entries, ["domain", "name", "permalink"]).select(*ENTRY_COLUMNS)
    state.with_tables(Change("resources", best, "resource_id", buckets)).publish()


def start_catalog_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
):
    """Start the stream; returns the running query.  State lives under ``work_dir``."""
    reader = spark.readStream.schema(FILE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    table_dir = f"{work_dir}/resources"
    rejects_dir = f"{work_dir}/rejects"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # One versioned folder per micro-batch: a batch replayed after a restart
        # publishes a newer, identical version instead of adding rows twice.
        versioned.write_version(
            catalog_rejects(batch).withColumn("batch_id", F.lit(batch_id)), f"{rejects_dir}/batch-{batch_id:012d}"
        )
        entries = batch_entries(batch).persist()
        upsert_entries(spark, table_dir, entries)
        entries.unpersist()
        batch.unpersist()

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def quarantined(spark: SparkSession, work_dir: str) -> DataFrame:
    """Files the stream could not shred: (path, mtime, size, reason, batch_id)."""
    root = f"{work_dir}/rejects"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()) if fs.exists(path) else []
    current = [v for v in (versioned.current_version(spark, f"{root}/{b}") for b in batches) if v]
    if not current:
        return spark.createDataFrame([], "path string, mtime bigint, size bigint, reason string, batch_id bigint")
    return spark.read.parquet(*current)


def current_entries(spark: SparkSession, work_dir: str) -> DataFrame:
    """The resources table maintained by the stream."""
    return State.current(spark, f"{work_dir}/resources").table("resources").select(
        "resource_id", "domain", "name", "permalink", "path", "mtime"
    )
