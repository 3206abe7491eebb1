"""Deriving typed table schemas from declared column metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Declared column type (exact, case-sensitive) to Spark type; anything else is string.
TYPE_MAP = {
    "Text": "string",
    "URL": "string",
    "Number": "bigint",
    "Date": "timestamp",
    "Calendar date": "date",
}

DEFAULT_NAMESPACE = "default"


def spark_type(data_type: Column) -> Column:
    """Spark type name for a declared data type; unknown or NULL types are string."""
    expr = F.lit("string")
    for declared, target in reversed(list(TYPE_MAP.items())):
        expr = F.when(data_type == F.lit(declared), F.lit(target)).otherwise(expr)
    return F.coalesce(expr, F.lit("string"))


def table_name(resource_id: Column) -> Column:
    """Table name of a resource: ``r_`` plus its id with ``-`` replaced by ``_``."""
    return F.concat(F.lit("r_"), F.replace(resource_id, F.lit("-"), F.lit("_")))


def route_namespace(df: DataFrame, namespace_map: DataFrame, domain_col: str = "domain") -> DataFrame:
    """Add ``namespace``: the mapped namespace of the row's domain (byte-exact), else 'default'."""
    m = namespace_map.select(F.col("domain").alias("_ns_domain"), F.col("namespace").alias("_ns"))
    joined = df.join(m, F.col(domain_col) == F.col("_ns_domain"), "left")
    return joined.withColumn("namespace", F.coalesce(F.col("_ns"), F.lit(DEFAULT_NAMESPACE))).drop("_ns_domain", "_ns")


def dataset_schemas(columns_with_domain: DataFrame, namespace_map: DataFrame) -> DataFrame:
    """One typed column definition per column row, routed to a namespace by domain."""
    routed = route_namespace(columns_with_domain, namespace_map)
    return routed.select(
        "namespace",
        table_name(F.col("resource_id")).alias("table_name"),
        "resource_id",
        "field_number",
        F.col("field_name").alias("column_name"),
        spark_type(F.col("data_type")).alias("spark_type"),
        F.col("description").alias("comment"),
    )


def positional_schemas(columns: DataFrame) -> DataFrame:
    """Collision-free text schema: ``f_<field_number>_<field_name>``, 'None' for a NULL name."""
    return columns.select(
        table_name(F.col("resource_id")).alias("table_name"),
        "resource_id",
        "field_number",
        F.concat(
            F.lit("f_"), F.col("field_number").cast("string"), F.lit("_"), F.coalesce(F.col("field_name"), F.lit("None"))
        ).alias("column_name"),
        F.lit("string").alias("spark_type"),
        F.col("description").alias("comment"),
    )
