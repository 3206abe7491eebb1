"""Key, foreign-key and not-null checks over the shredded catalog tables.

Spark does not enforce constraints, so each constraint is a query whose rows
are the violations.  Key checks are grouped counts (partial aggregation, so a
key repeated many times is combined map-side); foreign keys are anti joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(envelopes: DataFrame) -> DataFrame:
    """Resource ids and column keys occurring more than once among all envelopes.

    Columns: table_name, key_value, occurrences.  Column keys are
    ``<resource id>/<field number>`` for each position of columns_name.
    """
    with_id = envelopes.filter(F.col("resource_id").isNotNull())
    resources = with_id.select(F.lit("resources").alias("table_name"), F.col("resource_id").alias("key_value"))
    columns = (
        with_id.filter(F.size(F.col("r.columns_name")) > 0)
        .select("resource_id", F.explode(F.sequence(F.lit(1), F.size(F.col("r.columns_name")))).alias("n"))
        .select(
            F.lit("resource_columns").alias("table_name"),
            F.concat(F.col("resource_id"), F.lit("/"), F.col("n").cast("string")).alias("key_value"),
        )
    )
    return (
        resources.unionByName(columns)
        .groupBy("table_name", "key_value")
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def not_null_violations(resources: DataFrame, columns: DataFrame) -> DataFrame:
    """Null counts of every required column, zero counts included.

    One aggregate pass per table, unpivoted to (table_name, column_name, null_rows).
    """
    def counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        return agg.unpivot([], cols, "column_name", "null_rows").select(
            F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
        )

    return counts(resources, "resources", ["resource_id", "resource"]).unionByName(
        counts(columns, "resource_columns", ["resource_id", "field_number", "data_type", "name", "description"])
    )


def foreign_key_violations(domains: DataFrame, resources: DataFrame, columns: DataFrame) -> DataFrame:
    """Resources whose domain is not a domain, and columns whose resource is not a resource.

    NULL foreign keys pass.  Columns: table_name, key_value, missing_parent.
    """
    orphan_resources = (
        resources.filter(F.col("domain").isNotNull())
        .join(domains.select("domain").distinct(), "domain", "left_anti")
        .select(
            F.lit("resources").alias("table_name"),
            F.col("resource_id").alias("key_value"),
            F.col("domain").alias("missing_parent"),
        )
    )
    orphan_columns = (
        columns.filter(F.col("resource_id").isNotNull())
        .join(resources.select("resource_id").distinct(), "resource_id", "left_anti")
        .select(
            F.lit("resource_columns").alias("table_name"),
            F.concat(F.col("resource_id"), F.lit("/"), F.col("field_number").cast("string")).alias("key_value"),
            F.col("resource_id").alias("missing_parent"),
        )
    )
    return orphan_resources.unionByName(orphan_columns)


def key_violations(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values of a written table that occur more than once: (table_name, key_value, occurrences)."""
    key = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    return (
        df.groupBy(key.alias("key_value"))
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "occurrences")
    )
