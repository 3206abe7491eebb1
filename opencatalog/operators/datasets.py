"""Delimited dataset exports: registry, records, cells and their profiles.

A dataset file is registered when its name is a resource id.  Files are split
into records by a per-file helper running in ``mapInPandas`` (a file is one
unsplittable cell); everything after that - long-form cells, type census,
signatures, keys, audits - is DataFrame work that Spark partitions and
aggregates, with partial aggregation wherever a file may be very large.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opencatalog.functions.cells import cell_type
from opencatalog.functions.delimited import split_records

# Last path segment of a registered dataset: a resource id, then .tsv or .csv.
DATASET_NAME_PATTERN = r"(^|/)[a-z0-9]{4}-[a-z0-9]{4}\.(tsv|csv)$"

RECORD_SCHEMA = "path string, record bigint, width int, cells array<string>"


def _segment() -> Column:
    return F.substring_index(F.col("path"), "/", -1)


def dataset_id() -> Column:
    """Resource id a registered file is named after: the first 9 characters of its name."""
    return F.substring(_segment(), 1, 9)


def separator() -> Column:
    """Cell separator of a registered file: tab for .tsv, comma for .csv."""
    return F.when(_segment().endswith(".tsv"), F.lit("\t")).otherwise(F.lit(","))


def is_registered() -> Column:
    return F.col("path").rlike(DATASET_NAME_PATTERN)


def dataset_registry(files: DataFrame) -> DataFrame:
    """(dataset_id, table_name, path, sep) for each file named after a resource id."""
    return files.filter(is_registered()).select(
        dataset_id().alias("dataset_id"),
        F.concat(F.lit("r_"), F.replace(dataset_id(), F.lit("-"), F.lit("_"))).alias("table_name"),
        "path",
        separator().alias("sep"),
    )


def _split_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    chunk = 20_000
    for batch in batches:
        out_path, out_rec, out_width, out_cells = [], [], [], []
        for path, sep, content in zip(batch["path"], batch["sep"], batch["content"]):
            text = bytes(content).decode("utf-8", errors="replace")
            width = 0
            for i, rec in enumerate(split_records(text, sep)):
                if i == 0:
                    width = len(rec)
                out_path.append(path)
                out_rec.append(i)
                out_width.append(width)
                out_cells.append(rec)
                if len(out_path) >= chunk:
                    yield pd.DataFrame({"path": out_path, "record": out_rec, "width": out_width, "cells": out_cells})
                    out_path, out_rec, out_width, out_cells = [], [], [], []
        if out_path:
            yield pd.DataFrame({"path": out_path, "record": out_rec, "width": out_width, "cells": out_cells})


def dataset_records(files: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Every record of each registered file: (path, record, width, cells).

    ``record`` 0 is the header; ``width`` is the header's cell count.  The
    registration rule is applied to the file rows themselves, so file bytes
    never go through a join; each task splits one batch of files at a time.
    """
    src = files.filter(is_registered()).select("path", separator().alias("sep"), "content")
    return src.mapInPandas(_split_files, RECORD_SCHEMA)


def dataset_columns(records: DataFrame) -> DataFrame:
    """Header cells of every registered file: (dataset_id, path, cid, name), cid from 0."""
    header = records.filter(F.col("record") == 0).select("path", F.posexplode("cells").alias("cid", "name"))
    return header.select(dataset_id().alias("dataset_id"), "path", F.col("cid").cast("int"), "name")


def padded_cells(width: Column | None = None, cells: Column | None = None) -> Column:
    """A record's cells padded with NULL or cut to the header width."""
    width = F.col("width") if width is None else width
    cells = F.col("cells") if cells is None else cells
    return F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.get(cells, i))


def dataset_cells(records: DataFrame) -> DataFrame:
    """Long-form data cells: (path, row_number, cid, value), one per record and header position."""
    return records.filter(F.col("record") > 0).select(
        "path",
        F.col("record").alias("row_number"),
        F.posexplode(padded_cells()).alias("cid", "value"),
    ).withColumn("cid", F.col("cid").cast("int"))


def cell_type_census(records: DataFrame) -> DataFrame:
    """Per header column: cells counted by observed type (null, integer, real, text).

    One aggregation over header and data cells together: the header cell
    gives the column's name, data cells are counted, so the records are read
    once and every header column appears even in a file without data.
    """
    header = F.col("record") == 0
    kinds = ("null", "integer", "real", "text")
    # The type is a column of its own, so that it's found once and not for each count.
    cells = all_cells(records).withColumn("kind", F.when(~header, cell_type(F.col("value"))))
    return cells.groupBy("path", "cid").agg(
        F.max(F.when(header, F.col("value"))).alias("name"), *[F.count_if(F.col("kind") == k).alias(f"{k}_cells") for k in kinds]
    )


def all_cells(records: DataFrame) -> DataFrame:
    """Header cells (record 0) and padded data cells in long form: (path, record, cid, value)."""
    cells = F.when(F.col("record") == 0, F.col("cells")).otherwise(padded_cells())
    return records.select("path", "record", F.posexplode(cells).alias("cid", "value")).withColumn(
        "cid", F.col("cid").cast("int")
    )


def type_signature_profile(records: DataFrame, max_columns: int = 10) -> DataFrame:
    """Rows per (path, joint tuple of cell types over the profiled columns).

    Profiled columns have cid below ``max_columns`` and a header name other
    than '{'.  Records are first reduced to counts per distinct tuple of
    leading cell types (the header's leading names kept as one more tuple);
    the per-file choice of profiled positions is then applied to that small
    aggregate, so records are neither read twice nor joined.
    """
    is_header = F.col("record") == 0
    lead = F.sequence(F.lit(0), F.least(F.col("width"), F.lit(max_columns)) - 1)
    types = F.transform(lead, lambda i: cell_type(F.get(F.col("cells"), i)))
    names = F.transform(lead, lambda i: F.get(F.col("cells"), i))
    tuples = records.select(
        "path", is_header.alias("is_header"), F.when(is_header, names).otherwise(types).alias("t")
    ).groupBy("path", "is_header", "t").agg(F.count("*").alias("n"))
    headers = tuples.filter("is_header").select(
        "path",
        F.filter(
            F.sequence(F.lit(0), F.size("t") - 1), lambda i: ~F.get(F.col("t"), i).eqNullSafe(F.lit("{"))
        ).alias("profiled"),
    )
    data = tuples.filter(~F.col("is_header")).join(headers, "path")
    sig = F.array_join(F.transform(F.col("profiled"), lambda i: F.get(F.col("t"), i)), ",")
    return (
        data.filter(F.size("profiled") > 0)
        .groupBy("path", sig.alias("signature"))
        .agg(F.sum("n").cast("bigint").alias("rows"))
    )


def dataset_preview(records: DataFrame, n: int = 3) -> DataFrame:
    """First ``n`` data records of each file, cells padded to the header width."""
    return records.filter((F.col("record") > 0) & (F.col("record") <= n)).select(
        "path", F.col("record").alias("row_number"), padded_cells().alias("cells")
    )


def record_counts(records: DataFrame) -> DataFrame:
    """Per path: header width, data records, and records shorter or longer than the header."""
    data = F.col("record") > 0
    n = F.size("cells")
    return records.groupBy("path").agg(
        F.max("width").alias("header_columns"),
        F.count_if(data).alias("records"),
        F.count_if(data & (n < F.col("width"))).alias("short_records"),
        F.count_if(data & (n > F.col("width"))).alias("long_records"),
    )


def dataset_file_audit(files: DataFrame, registry: DataFrame, records: DataFrame) -> DataFrame:
    """One row per export file: registered or not, header width and record-length counts."""
    counts = record_counts(records)
    reg = registry.select("path", F.lit(True).alias("registered"))
    base = files.select("path").join(reg, "path", "left")
    out = base.join(counts, "path", "left")
    is_reg = F.coalesce(F.col("registered"), F.lit(False))
    return out.select(
        "path",
        is_reg.alias("registered"),
        F.when(is_reg, F.coalesce(F.col("header_columns"), F.lit(0))).cast("int").alias("header_columns"),
        *[F.when(is_reg, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in ("records", "short_records", "long_records")],
    )


def candidate_keys(records: DataFrame, max_columns: int = 10) -> DataFrame:
    """Leading columns (cid < ``max_columns``) filled in every record with pairwise distinct values.

    Cells are counted per (path, cid, value) in one aggregation that also
    carries the header cells; names, record counts and key tests are then
    derived from that aggregate, which spreads a large file over many tasks.
    """
    cells = all_cells(records).filter(F.col("cid") < max_columns)
    per_value = cells.groupBy("path", "cid", (F.col("record") == 0).alias("is_header"), "value").agg(
        F.count("*").alias("n")
    )
    names = per_value.filter("is_header").select("path", "cid", F.col("value").alias("name"))
    stats = per_value.filter(~F.col("is_header")).groupBy("path", "cid").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("value").isNull()).alias("_nulls"),
        F.max("n").alias("_maxdup"),
    )
    keys = stats.filter((F.col("_nulls") == 0) & (F.col("_maxdup") == 1) & (F.col("rows") > 0))
    return keys.join(names, ["path", "cid"]).select("path", "cid", "name", F.col("rows").cast("bigint"))
