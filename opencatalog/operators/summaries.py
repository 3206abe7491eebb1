"""Per-portal and per-resource summaries and nested views of the catalog.

Most of these work on the current envelope per resource id (the output of
``shred.current_resources``), where a resource's columns are still its
parallel arrays.  Counting or nesting columns then needs no explode and no
second grouping: the arrays already hold one resource's columns in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opencatalog.operators.search import top_per_key


def column_count(r: Column | None = None) -> Column:
    """Number of column rows a resource shreds to: the length of columns_name, 0 if missing."""
    r = F.col("r") if r is None else r
    return F.coalesce(F.size(r["columns_name"]), F.lit(0)).cast("bigint")


def _field_names(r: Column | None = None) -> Column:
    """field_name per column row (aligned with columns_name), NULL where missing."""
    r = F.col("r") if r is None else r
    return F.transform(r["columns_name"], lambda _x, i: F.get(r["columns_field_name"], i))


def domain_summary(domains: DataFrame, current: DataFrame) -> DataFrame:
    """Per domain: resources, tabular resources, columns and the widest resource.

    Every domain of ``domains`` appears, the NULL domain included, with zero
    counts when it has no current resources.
    """
    per_domain = current.select("domain", column_count().alias("_n")).groupBy("domain").agg(
        F.count("*").alias("resources"),
        F.count_if(F.col("_n") > 0).alias("tabular_resources"),
        F.sum("_n").alias("columns"),
        F.max("_n").alias("max_columns"),
    )
    d = domains.select(F.col("domain").alias("_d"))
    joined = d.join(per_domain, d["_d"].eqNullSafe(per_domain["domain"]), "left")
    return joined.select(
        F.col("_d").alias("domain"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("resources", "tabular_resources", "columns", "max_columns")],
    )


def declared_type_mix(current: DataFrame) -> DataFrame:
    """Column rows and distinct resources per (domain, declared data_type), as written."""
    r = F.col("r")
    types = F.transform(r["columns_name"], lambda _x, i: F.get(r["columns_datatype"], i))
    return (
        current.select("domain", "resource_id", F.explode(types).alias("data_type"))
        .groupBy("domain", "data_type")
        .agg(F.count("*").alias("columns"), F.count_distinct("resource_id").alias("resources"))
    )


def schema_twins(current: DataFrame) -> DataFrame:
    """Resources that share their ordered list of field names with another resource.

    Signatures are grouped with a partial aggregate; the group facts are then
    joined back on the signature's JSON text (an exact key in which NULL
    names compare equal).
    """
    sig = current.filter(column_count() > 0).select(
        "resource_id", F.to_json(_field_names()).alias("_sig"), F.size(F.col("r.columns_name")).alias("columns")
    )
    groups = (
        sig.groupBy("_sig")
        .agg(F.min("resource_id").alias("group_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return sig.join(groups, "_sig").select("resource_id", "group_id", "group_size", F.col("columns").cast("int"))


def page_view_leaders(page_views: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` resources per domain by total page views (ties by resource_id)."""
    rows = page_views.filter(F.col("page_views_total").isNotNull() & F.col("domain").isNotNull())
    ranked = top_per_key(rows, "domain", [F.desc("page_views_total"), F.asc("resource_id")], top)
    return ranked.select("domain", "rank", "resource_id", "page_views_total")


def catalog_nesting(current: DataFrame) -> DataFrame:
    """Each resource with its columns as an array of structs in field order.

    The array is built from the resource's own parallel arrays, in place.
    """
    r = F.col("r")
    cols = F.transform(
        r["columns_name"],
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("field_number"),
            F.get(r["columns_field_name"], i).alias("field_name"),
            F.get(r["columns_datatype"], i).alias("data_type"),
            x.alias("name"),
            F.get(r["columns_description"], i).alias("description"),
        ),
    )
    empty = F.array().cast(
        "array<struct<field_number:int,field_name:string,data_type:string,name:string,description:string>>"
    )
    return current.select("domain", "resource_id", F.coalesce(cols, empty).alias("columns"))


def domain_nesting(domains: DataFrame, resources: DataFrame) -> DataFrame:
    """Each domain with the ascending array of its resource ids (empty when none).

    The id list of one domain is by definition one output row, so its final
    merge happens in one task; ids are combined map-side first.
    """
    ids = resources.groupBy("domain").agg(F.sort_array(F.collect_list("resource_id")).alias("resource_ids"))
    d = domains.select(F.col("domain").alias("_d"))
    joined = d.join(ids, d["_d"].eqNullSafe(ids["domain"]), "left")
    arr = F.coalesce(F.col("resource_ids"), F.array().cast("array<string>"))
    return joined.select(F.col("_d").alias("domain"), arr.alias("resource_ids"), F.size(arr).cast("bigint").alias("resources"))


def field_name_collisions(current: DataFrame) -> DataFrame:
    """Field names of one resource that collide when lower-cased.

    The input is grouped by resource id already, so grouping by (resource id,
    key) adds no shuffle of its own.
    """
    names = _field_names()
    return (
        current.select("resource_id", F.posexplode(names).alias("_i", "field_name"))
        .filter(F.col("field_name").isNotNull())
        .groupBy("resource_id", F.lower("field_name").alias("field_name_key"))
        .agg(
            F.count("*").cast("int").alias("occurrences"),
            F.sort_array(F.collect_list((F.col("_i") + 1).cast("int"))).alias("field_numbers"),
        )
        .filter(F.col("occurrences") > 1)
    )


def resource_screening(current: DataFrame, max_name_length: int = 100) -> DataFrame:
    """Whether each resource can become a typed table, and why not.

    ``no_columns`` without columns; ``long_field_name`` when a field name has
    ``max_name_length`` or more characters.
    """
    n = column_count()
    longest = F.array_max(F.transform(_field_names(), lambda x: F.length(x)))
    reason = F.when(n == 0, F.lit("no_columns")).when(
        F.coalesce(longest, F.lit(0)) >= max_name_length, F.lit("long_field_name")
    )
    return current.select(
        "resource_id",
        n.alias("column_count"),
        F.when(n > 0, longest).cast("int").alias("max_field_name_length"),
        reason.isNull().alias("eligible"),
        reason.alias("reason"),
    )


def portal_freshness(current: DataFrame, stale_days: int = 365) -> DataFrame:
    """Per portal: how recently its resources' data were updated.

    Ages are measured against the newest data update in the whole catalog,
    so the report does not depend on when it runs.  Columns: domain,
    resources, dated_resources (with a readable data_updated_at),
    newest_update, oldest_update, median_age_days (approximate) and
    stale_resources (older than ``stale_days``).
    """
    from opencatalog.functions.timestamps import iso_timestamp

    dated = current.select("domain", iso_timestamp(F.col("r.data_updated_at")).alias("_t"))
    newest = dated.agg(F.max("_t").alias("m")).first()["m"]
    age = F.datediff(F.lit(newest).cast("timestamp"), F.col("_t")) if newest is not None else F.lit(None)
    return dated.withColumn("_age", age).groupBy("domain").agg(
        F.count("*").alias("resources"),
        F.count("_t").alias("dated_resources"),
        F.max("_t").alias("newest_update"),
        F.min("_t").alias("oldest_update"),
        F.percentile_approx("_age", 0.5).cast("int").alias("median_age_days"),
        F.count_if(F.col("_age") > stale_days).alias("stale_resources"),
    )
