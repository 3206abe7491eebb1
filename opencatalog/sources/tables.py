"""Reading the catalog's input tables and file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` (a Parquet dataset) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def list_files(
    spark: SparkSession,
    directory: str,
    recursive: bool = True,
    glob: str | None = None,
    with_content: bool = False,
) -> DataFrame:
    """List a directory as a table of (path, mtime, size[, content]).

    ``path`` is relative to ``directory``; ``mtime`` is in whole epoch
    seconds.  Without ``with_content`` the file bytes are pruned from the scan,
    so listing a large folder reads no file contents.  Spark's file source
    skips empty files and names starting with ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(directory)
    # Listed paths are complete URIs: complete the directory's in the same way.
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(directory)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(folder).toString().rstrip("/") + "/"
    rel = F.when(F.col("path").startswith(root), F.substring("path", len(root) + 1, 2**31 - 1)).otherwise(F.col("path"))
    cols = [
        rel.alias("path"),
        F.unix_timestamp(F.col("modificationTime")).alias("mtime"),
        F.col("length").alias("size"),
    ]
    if with_content:
        cols.append(F.col("content"))
    return df.select(*cols)


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread a table of large per-row documents over all task slots.

    Each row of a file or document table is parsed on its own, so a scan
    with fewer partitions than the cluster has task slots (a table stored as
    one row group) leaves cores idle.  Such a scan is redistributed round
    robin; a scan that already has enough partitions is left as it is, so
    large inputs are never shuffled for this.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def read_documents(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table whose rows are whole files or documents, spread over the task slots."""
    return spread_rows(read_table(spark, root, name))
