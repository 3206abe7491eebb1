"""Counting distinct search requests per day and folded term from a stream of log rows.

Rows may arrive in any order; a row whose time is within the allowed
lateness of the newest time seen still counts.  Repeated rows of a request
are dropped by ``dropDuplicatesWithinWatermark`` and counts are kept per
(day window, term key) by a watermarked streaming aggregation, so state
older than the lateness is released.  Each micro-batch's updated groups are
upserted into a counts table; replacing a group's count by its latest value
is idempotent, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.functions.text import term_key
from opencatalog.sources import versioned

REQUEST_SCHEMA = "request_id bigint, term string, max_rows int, asked_at timestamp"


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily_request_counts(requests: DataFrame, lateness: str = "31 days") -> DataFrame:
    """Streaming (day, term_key, requests) over a stream of request rows."""
    deduped = requests.withWatermark("asked_at", lateness).dropDuplicatesWithinWatermark(["request_id"])
    keyed = deduped.select("asked_at", term_key(F.col("term")).alias("term_key"))
    return keyed.groupBy(F.window("asked_at", "1 day"), "term_key").agg(F.count("*").alias("requests")).select(
        utc_day(F.col("window.start")).alias("day"), "term_key", "requests"
    )


def upsert_counts(spark: SparkSession, table_dir: str, updates: DataFrame) -> None:
    """Replace the counts of updated (day, term_key) groups in the counts table."""
    current = versioned.current_version(spark, table_dir)
    out = updates
    if current is not None:
        old = spark.read.parquet(current)
        out = old.join(updates.select("day", "term_key"), ["day", "term_key"], "left_anti").unionByName(updates)
    versioned.write_version(out, table_dir)


def start_search_log_stream(spark: SparkSession, source_dir: str, work_dir: str, glob: str | None = None, lateness: str = "31 days"):
    """Start counting; the counts table and checkpoint live under ``work_dir``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    counts = daily_request_counts(reader.parquet(source_dir), lateness)
    table_dir = f"{work_dir}/counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_counts(spark, table_dir, batch)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    return versioned.read_current(spark, f"{work_dir}/counts").select("day", "term_key", F.col("requests").cast("bigint"))
