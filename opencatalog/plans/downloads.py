"""Jobs that read real files: a download folder of catalog files, and one very large export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.operators.catalog_files import parse_catalog_pages, rejection_reason
from opencatalog.operators.ingest import checksum
from opencatalog.operators.large_files import PART_BYTES, header, read_large_file
from opencatalog.sources.folders import file_contents, list_folder
from opencatalog.sources.versioned import store_table


def load_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``.json`` file of a download folder, at any depth: size, checksum, whether it can be shredded, and its envelopes.

    status is 'ok', 'not_utf8' or 'not_json'; envelopes is null unless it is
    'ok'.  Other files are listed but not read; empty and broken ones have their row.
    """
    files = file_contents(folder)(list_folder(spark, folder).filter(F.col("path").endswith(".json")))
    checked = files.select(
        "path", "size", checksum(F.col("content")).alias("blob_checksum"), F.coalesce(rejection_reason(F.col("content")), F.lit("ok")).alias("status"), "content"
    )
    pages = parse_catalog_pages(checked)
    envelopes = F.when(F.col("status") == "ok", F.coalesce(F.array_size("results"), F.lit(0))).cast("bigint")
    return pages.select(F.col("path").alias("file_path"), "size", "blob_checksum", "status", envelopes.alias("envelopes"))


def load_large_export(
    spark: SparkSession, path: str, types: dict[str, str] | None = None, separator: str = ",", part_bytes: int = PART_BYTES, out_dir: str | None = None
) -> DataFrame:
    """Load one delimited file with many tasks and store its records as a table: row_number from 1, then the header's columns.

    ``types`` gives columns another type than string; empty cells, and those that aren't of their type, are null.
    """
    names = header(path, separator)
    rows = read_large_file(spark, path, separator, part_bytes).filter("record > 0")
    cells = [F.get("cells", F.lit(i)).try_cast((types or {}).get(n, "string")).alias(n) for i, n in enumerate(names)]
    return store_table(spark, rows.select(F.col("record").alias("row_number"), *cells), "large_export", out_dir)
