"""Stream jobs run to completion over the tables under ``root``.

Each job streams a table's Parquet files with an available-now trigger (all
present rows, in micro-batches), waits for the stream to finish and returns
the table it maintains.  ``work_dir`` holds the checkpoint and the tables; a
second run with the same ``work_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opencatalog.session import new_run_dir
from opencatalog.sources.tables import table_path
from opencatalog.sources.versioned import is_folder
from opencatalog.streaming import catalog_stream, search_log


def _source(spark: SparkSession, root: str, name: str) -> dict[str, str | None]:
    """Where to stream a table from: its folder of part files, or its single file in ``root``."""
    path = table_path(root, name)
    return {"source_dir": path, "glob": None} if is_folder(spark, path) else {"source_dir": root, "glob": f"{name}.parquet"}


def catalog_stream_load(spark: SparkSession, root: str, work_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Current catalog entry per resource id after streaming every catalog file."""
    work = work_dir or new_run_dir(spark, "catalog_stream")
    q = catalog_stream.start_catalog_stream(
        spark, work_dir=work, files_per_batch=files_per_batch, **_source(spark, root, "catalog_files")
    )
    q.awaitTermination()
    return catalog_stream.current_entries(spark, work)


def search_requests_per_day(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Distinct requests per UTC day and folded term after streaming the search log."""
    work = work_dir or new_run_dir(spark, "search_log")
    q = search_log.start_search_log_stream(spark, work_dir=work, **_source(spark, root, "search_requests"))
    q.awaitTermination()
    return search_log.current_counts(spark, work)
