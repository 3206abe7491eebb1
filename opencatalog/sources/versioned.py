"""Versioned table folders: write a new version, publish it only when complete.

A table lives in a folder holding one sub-folder per version
(``v-<sortable stamp>-<id>``).  Spark's job commit writes ``_SUCCESS`` last,
so a version without it - a write that stopped half way - is never read.
Readers take the newest complete version; an earlier version is never
overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from opencatalog.session import new_run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table of several part files."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in a folder."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)]


def list_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete versions of a table, oldest first."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v-"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(name)
    return [f"{table_dir.rstrip('/')}/{n}" for n in sorted(out)]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Newest complete version of a table, or None."""
    versions = list_versions(spark, table_dir)
    return versions[-1] if versions else None


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and return its path."""
    stamp = f"{time.time_ns():020d}"
    path = f"{table_dir.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def store_table(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as the newest version of table ``name`` under ``out_dir`` and read it back.

    A rerun with the same ``out_dir`` replaces the table for its readers; without
    one, the table gets a fresh folder under the shared folder.
    """
    path = write_version(df, f"{(out_dir or new_run_dir(spark, name)).rstrip('/')}/{name}")
    return spark.read.schema(df.schema).parquet(path)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the newest complete version of a table."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(path)
