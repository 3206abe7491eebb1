"""Writing the catalog tables of a namespace and snapshotting them.

A namespace is a folder holding one versioned folder per table.  The three
tables are written parents first (domains, resources, resource_columns) with
the key, foreign-key and not-null findings beside them, and published
together by a manifest written last: readers follow the newest manifest, so
they never see a partly written set.  A stopped run leaves no manifest and is
simply ignored; rerunning rewrites all tables.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from opencatalog.operators import integrity, shred
from opencatalog.plans.catalog import envelopes
from opencatalog.session import cut_lineage, new_run_dir
from opencatalog.sources import versioned

CATALOG_TABLES = ("domains", "resources", "resource_columns")


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs.rename(tmp, p)


def _read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def catalog_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The domains, resources and resource_columns tables derived from the catalog files."""
    # The three tables are written one after another: parse the files once.
    env = cut_lineage(spark, envelopes(spark, root))
    return {
        "domains": shred.domain_load(env),
        "resources": shred.resource_load(env),
        "resource_columns": shred.column_load(env),
    }


def write_namespace(spark: SparkSession, tables: dict[str, DataFrame], namespace_dir: str) -> dict[str, str]:
    """Write tables (parents first) and their checks, then publish a manifest; returns table paths."""
    paths = {}
    for name in CATALOG_TABLES:
        paths[name] = versioned.write_version(tables[name], f"{namespace_dir}/{name}")
    written = {name: spark.read.parquet(p) for name, p in paths.items()}
    checks = {
        "check_keys": integrity.key_violations(written["resources"], "resources", ["resource_id"]).unionByName(
            integrity.key_violations(written["resource_columns"], "resource_columns", ["resource_id", "field_number"])
        ),
        "check_not_null": integrity.not_null_violations(written["resources"], written["resource_columns"]),
        "check_foreign_keys": integrity.foreign_key_violations(
            written["domains"], written["resources"], written["resource_columns"]
        ),
    }
    for name, df in checks.items():
        paths[name] = versioned.write_version(df, f"{namespace_dir}/{name}")
    manifest = f"{namespace_dir}/_manifests/{time.time_ns():020d}.json"
    _write_text(spark, manifest, json.dumps(paths))
    return paths


def published_tables(spark: SparkSession, namespace_dir: str) -> dict[str, str]:
    """Table paths of the newest published manifest of a namespace."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{namespace_dir}/_manifests")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().endswith(".json"))
    return json.loads(_read_text(spark, f"{namespace_dir}/_manifests/{names[-1]}"))


def _row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    rows = [(name, spark.read.parquet(paths[name]).count()) for name in CATALOG_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def catalog_write(spark: SparkSession, root: str, namespace_dir: str | None = None) -> DataFrame:
    """Create and load the catalog tables of one namespace; rows written per table."""
    ns = namespace_dir or new_run_dir(spark, "namespace")
    paths = write_namespace(spark, catalog_tables(spark, root), ns)
    return _row_counts(spark, paths)


def snapshot_namespace(spark: SparkSession, namespace_dir: str, snapshot_dir: str) -> dict[str, str]:
    """Copy every published table of a namespace to ``snapshot_dir`` as its own namespace."""
    src = published_tables(spark, namespace_dir)
    tables = {name: spark.read.parquet(src[name]) for name in CATALOG_TABLES}
    copies = {name: versioned.write_version(df, f"{snapshot_dir}/{name}") for name, df in tables.items()}
    _write_text(spark, f"{snapshot_dir}/_manifests/{time.time_ns():020d}.json", json.dumps(copies))
    return copies


def namespace_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalog namespace, copy it to a snapshot, and count rows read back from the copy."""
    ns = new_run_dir(spark, "namespace")
    write_namespace(spark, catalog_tables(spark, root), ns)
    snap = new_run_dir(spark, "snapshot")
    copies = snapshot_namespace(spark, ns, snap)
    return _row_counts(spark, copies)
