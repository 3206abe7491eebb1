"""Typed tables for registered datasets, with a count of cells that fail conversion.

Each header column of a dataset is matched to a declared column of its
resource: first by field name, then by display name (outer blanks trimmed,
case kept); the declared type gives the target type, unmatched headers stay
text.  Cells are converted in long form and written as one Parquet table
partitioned by ``table_name``: each partition is one dataset's typed table,
so millions of datasets are written by one job rather than one job each.
``typed_table`` turns a partition into a row per record with named columns.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from opencatalog.functions.cells import cell_type, integer_value
from opencatalog.functions.timestamps import iso_timestamp
from opencatalog.operators.datasets import dataset_id
from opencatalog.operators.typed import spark_type, table_name

DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"

# Records of a dataset written to one file.
RECORDS_PER_FILE = 1_000_000

# Where typed_cells keeps the converted value of each target type.
VALUE_COLUMNS = {"string": "value", "bigint": "as_bigint", "timestamp": "as_timestamp", "date": "as_date"}


def column_mapping(records: DataFrame, columns: DataFrame) -> DataFrame:
    """(path, cid, dataset_id, column_name, target_type, comment) for datasets of known resources.

    ``columns`` are the catalog's column rows (resource_id, field_number,
    field_name, name, data_type, description).
    """
    header = records.filter(F.col("record") == 0).select(
        "path", dataset_id().alias("dataset_id"), F.posexplode("cells").alias("cid", "column_name")
    ).withColumn("_key", F.trim("column_name"))
    known = columns.select(F.col("resource_id").alias("dataset_id")).distinct()
    header = header.join(known, "dataset_id", "left_semi")

    def first_match(col: str, tag: str) -> DataFrame:
        return (
            columns.filter(F.col(col).isNotNull())
            .groupBy(F.col("resource_id").alias("dataset_id"), F.trim(col).alias("_key"))
            .agg(F.min(F.struct("field_number", "data_type", "description")).alias(tag))
        )

    by_field = first_match("field_name", "_f")
    by_name = first_match("name", "_n")
    m = header.join(by_field, ["dataset_id", "_key"], "left").join(by_name, ["dataset_id", "_key"], "left")
    chosen = F.coalesce(F.col("_f"), F.col("_n"))
    return m.select(
        "path",
        F.col("cid").cast("int").alias("cid"),
        "dataset_id",
        "column_name",
        F.when(chosen.isNotNull(), spark_type(chosen["data_type"])).otherwise(F.lit("string")).alias("target_type"),
        chosen["description"].alias("comment"),
    )


def typed_cells(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Data cells with their converted value in the column of their target type.

    Columns: table_name, path, row_number, cid, value, target_type,
    as_bigint, as_timestamp, as_date, failed.  Partitioned by table and block of
    records, so that a dataset is written to few files and a large one by many tasks.
    """
    per_file = mapping.groupBy("path", table_name(F.col("dataset_id")).alias("table_name")).agg(F.collect_list(F.struct("cid", "target_type")).alias("columns"))
    # Whole records are dealt to tasks, which split them into cells: there are far fewer of them.
    dealt = records.filter(F.col("record") > 0).join(per_file, "path").select(
        "table_name", "path", F.col("record").alias("row_number"), "cells", "columns"
    ).repartition("table_name", F.floor(F.col("row_number") / RECORDS_PER_FILE))
    cells = dealt.select("table_name", "path", "row_number", "cells", F.explode("columns").alias("c")).select(
        "table_name", "path", "row_number", "c.cid", F.get("cells", F.col("c.cid")).alias("value"), "c.target_type"
    )
    v = F.col("value")
    t = F.col("target_type")
    typed = cells.select(
        "*",
        F.when((t == "bigint") & (cell_type(v) == "integer"), integer_value(v)).alias("as_bigint"),
        F.when(t == "timestamp", iso_timestamp(v)).alias("as_timestamp"),
        F.when((t == "date") & v.rlike(DATE_PREFIX), F.substring(v, 1, 10).try_cast("date")).alias("as_date"),
    )
    # Only the column of the cell's own type can be set.
    is_typed = F.col("as_bigint").isNotNull() | F.col("as_timestamp").isNotNull() | F.col("as_date").isNotNull()
    return typed.withColumn("failed", v.isNotNull() & t.isin("bigint", "timestamp", "date") & ~is_typed)


def typed_table(cells: DataFrame, columns: list[Row]) -> DataFrame:
    """One dataset's typed cells as a row per record: path, row_number and its header's columns.

    ``columns`` are the dataset's ``column_mapping`` rows in order.  Columns have
    their target type and carry the description as the comment in their metadata.
    Files of one dataset share columns of equal name and type.  A column without a
    name is called ``column_<number>``; a name already taken, ignoring case, gets a number.
    """
    taken = {"path", "row_number"}
    labels, places, seen = {}, {}, Counter()
    for c in columns:
        seen[c.path, c.column_name] += 1
        key = (c.column_name, seen[c.path, c.column_name], c.target_type)
        if key not in labels:
            base = label = c.column_name or f"column_{c.cid + 1}"
            number = 1
            while label.lower() in taken:
                number += 1
                label = f"{base}_{number}"
            taken.add(label.lower())
            labels[key] = (label, c.comment)
        places.setdefault(key, {}).setdefault(c.cid, []).append(c.path)
    values = []
    for key, (label, comment) in labels.items():
        here = reduce(or_, [(F.col("cid") == cid) & F.col("path").isin(paths) for cid, paths in places[key].items()])
        value = F.max(F.when(here, F.col(VALUE_COLUMNS[key[2]])))
        values.append(value.alias(label, metadata={"comment": comment} if comment else {}))
    return cells.groupBy("path", "row_number").agg(*values)


def conversion_counts(typed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per dataset column: non-null cells and cells that failed conversion."""
    counts = typed.groupBy("path", "cid").agg(
        F.count("value").alias("cells"), F.count_if("failed").alias("failed")
    )
    return mapping.join(counts, ["path", "cid"], "left").select(
        "path",
        "cid",
        "dataset_id",
        "column_name",
        "target_type",
        F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("bigint").alias("failed"),
    )
