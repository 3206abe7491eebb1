"""Shredding envelopes into the domain, resource and column tables and views.

Envelopes are first parsed into a wide row of scalars and JSON sub-documents
(Catalyst prunes the parse to the fields a query uses).  Where one row per
resource id is wanted, the current envelope is chosen by an aggregate over
``(mtime, path, pos)`` instead of a window: the aggregate combines map-side,
so an id repeated across many files never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from opencatalog.functions.json import (
    CLASSIFICATION_FIELDS,
    ENVELOPE_TEXT,
    LENIENT_JSON,
    METADATA_FIELDS,
    PAGE_VIEWS_FIELDS,
    RESOURCE_FIELDS,
    TIMELINE_PAGE,
    compute_once,
)
from opencatalog.functions.timestamps import iso_timestamp, iso_timestamp_seconds
from opencatalog.operators.catalog_files import (
    parse_catalog_pages,
    parse_envelopes,
    select_catalog_files,
)

COLUMN_ARRAYS = ("columns_name", "columns_field_name", "columns_datatype", "columns_description")


def envelope_fields(envelopes: DataFrame) -> DataFrame:
    """Parse envelope text into sub-document texts and the structs the jobs read.

    Adds: resource, classification, metadata, permalink, owner, creator (JSON
    text or scalar text), ``r`` (resource fields), ``c`` (classification
    fields), resource_id and domain.
    """
    keep = list(envelopes.columns)
    parts = compute_once(envelopes, keep, _e=F.from_json("envelope", ENVELOPE_TEXT, LENIENT_JSON)).select(
        *keep, *[F.col(f"_e.{f.name}").alias(f.name) for f in ENVELOPE_TEXT.fields]
    )
    return envelope_structs(parts)


def resource_schema(fields: list[str] | tuple[str, ...] | None = None) -> StructType:
    """The resource fields to parse: ``fields`` plus ``id``, or all known fields."""
    if fields is None:
        return RESOURCE_FIELDS
    wanted = set(fields) | {"id"}
    return StructType([f for f in RESOURCE_FIELDS.fields if f.name in wanted])


def envelope_structs(parts: DataFrame, resource_fields: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Parse the sub-document texts of envelopes into ``r``, ``c``, ``domain`` and ``resource_id``.

    ``resource_fields`` limits the resource fields parsed into ``r`` (the
    parser then skips the others, such as long column arrays, without
    building values for them).
    """
    parsed = compute_once(
        parts,
        list(parts.columns),
        r=F.from_json("resource", resource_schema(resource_fields), LENIENT_JSON),
        c=F.from_json("classification", CLASSIFICATION_FIELDS, LENIENT_JSON),
        domain=F.from_json("metadata", METADATA_FIELDS, LENIENT_JSON)["domain"],
    )
    return parsed.withColumn("resource_id", F.col("r.id"))


def all_envelopes(
    files: DataFrame, content_col: str = "content", resource_fields: list[str] | tuple[str, ...] | None = None
) -> DataFrame:
    """Every envelope of valid catalog files, parsed; no choice of a current one.

    Columns: path, mtime, pos, the sub-document texts, ``r``, ``c``,
    ``domain`` and ``resource_id`` (other file columns are kept too).
    """
    return envelope_structs(parse_envelopes(files, content_col), resource_fields)


def current_per_resource(envelopes: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-null resource_id: the envelope with the greatest (mtime, path, pos).

    ``columns`` are carried from the winning envelope.  The aggregate is a
    ``max`` over a struct led by the ordering keys, so it runs as a partial
    (map-side) aggregate followed by a final one.
    """
    payload = [c for c in columns if c not in ("resource_id",)]
    winner = F.max(F.struct("mtime", "path", "pos", *payload)).alias("_w")
    return (
        envelopes.filter(F.col("resource_id").isNotNull())
        .groupBy("resource_id")
        .agg(winner)
        .select("resource_id", *[F.col(f"_w.{c}").alias(c) for c in ["mtime", "path", "pos", *payload]])
    )


RESOURCE_COLUMNS = [
    "domain",
    "resource_id",
    "name",
    "description",
    "permalink",
    "metadata",
    "classification",
    "owner",
    "creator",
    "resource",
]


def resource_rows(envelopes: DataFrame) -> DataFrame:
    """Project parsed envelopes to the resources table's columns."""
    return envelopes.select(
        "domain",
        "resource_id",
        F.col("r.name").alias("name"),
        F.col("r.description").alias("description"),
        "permalink",
        "metadata",
        "classification",
        "owner",
        "creator",
        "resource",
        "mtime",
        "path",
        "pos",
    )


def resource_load(envelopes: DataFrame) -> DataFrame:
    """The resources table: the current envelope per resource id.

    Five scalars (domain, resource_id, name, description, permalink) and five
    JSON sub-documents (metadata, classification, owner, creator, resource).
    """
    rows = resource_rows(envelopes)
    return current_per_resource(rows, [c for c in RESOURCE_COLUMNS if c != "resource_id"]).select(
        *RESOURCE_COLUMNS
    )


def current_resources(
    envelopes: DataFrame,
    extra: list[str] | None = None,
    r_fields: list[str] | None = None,
    c_fields: list[str] | None = None,
) -> DataFrame:
    """Current envelope per resource id, keeping the parsed ``r`` and ``c`` structs.

    ``r_fields`` and ``c_fields`` narrow the structs before the shuffle, so
    only the fields a job reads travel to the grouping and the JSON parse is
    pruned to them.  ``extra`` names further columns that the job reads.
    """
    env = envelopes
    if r_fields is not None:
        env = env.withColumn("r", F.struct(*[F.col(f"r.{f}").alias(f) for f in r_fields if f in env.schema["r"].dataType.names]))
    if c_fields is not None:
        env = env.withColumn("c", F.struct(*[F.col(f"c.{f}").alias(f) for f in c_fields]))
    cols = ["domain", "r", *(extra or [])]
    if c_fields is None or c_fields:
        cols.append("c")
    return current_per_resource(env, cols)


def column_rows(resources: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Shred the parallel column arrays of ``r`` into numbered column rows.

    One row per position of columns_name; the other arrays give NULL where
    they are missing or shorter.  No cap on the number of columns.  ``carry``
    names resource-level columns copied onto every column row.
    """
    return resources.select(
        "resource_id",
        *carry,
        F.col("r.columns_field_name").alias("_fn"),
        F.col("r.columns_datatype").alias("_dt"),
        F.col("r.columns_description").alias("_de"),
        F.posexplode(F.col("r.columns_name")).alias("_i", "name"),
    ).select(
        "resource_id",
        (F.col("_i") + 1).cast("int").alias("field_number"),
        F.get(F.col("_fn"), F.col("_i")).alias("field_name"),
        F.get(F.col("_dt"), F.col("_i")).alias("data_type"),
        "name",
        F.get(F.col("_de"), F.col("_i")).alias("description"),
        *carry,
    )


def column_load(envelopes: DataFrame) -> DataFrame:
    """The resource_columns table from the current envelope per resource id."""
    return column_rows(current_resources(envelopes, r_fields=list(COLUMN_ARRAYS), c_fields=[]))


def domain_load(envelopes: DataFrame) -> DataFrame:
    """Distinct metadata.domain over all envelopes, a NULL domain included."""
    return envelopes.select("domain").distinct()


def column_zip_rows(envelopes: DataFrame) -> DataFrame:
    """Column rows that stop at the shortest of the four column arrays.

    Resources whose columns_field_name is missing or empty give no rows; a
    missing array counts as length 0.
    """
    sizes = [F.coalesce(F.size(F.col(f"r.{a}")), F.lit(0)) for a in COLUMN_ARRAYS]
    m = F.least(*[F.when(s < 0, 0).otherwise(s) for s in sizes])
    zipped = F.arrays_zip(*[F.slice(F.col(f"r.{a}"), 1, m).alias(a) for a in COLUMN_ARRAYS])
    return (
        envelopes.filter(F.size(F.col("r.columns_field_name")) > 0)
        .filter(m > 0)
        .select("resource_id", F.posexplode(zipped).alias("_i", "_z"))
        .select(
            "resource_id",
            (F.col("_i") + 1).cast("int").alias("field_number"),
            F.col("_z.columns_field_name").alias("field_name"),
            F.col("_z.columns_datatype").alias("data_type"),
            F.col("_z.columns_name").alias("name"),
            F.col("_z.columns_description").alias("description"),
        )
    )


def resource_timeline(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Flatten every envelope straight from the files: id, domain, name, permalink, 4 timestamps.

    One pass over each file with a narrow schema; no shuffle.  Envelopes with
    a NULL domain are dropped; repeated envelopes stay repeated.
    """
    pages = parse_catalog_pages(select_catalog_files(files), content_col, TIMELINE_PAGE)
    e = pages.select(F.explode("results").alias("e"))
    r = F.col("e.resource")
    return e.filter(F.col("e.metadata.domain").isNotNull()).select(
        r["id"].alias("resource_id"),
        F.col("e.metadata.domain").alias("resource_domain"),
        iso_timestamp_seconds(r["updatedAt"]).alias("updated_at"),
        iso_timestamp_seconds(r["createdAt"]).alias("created_at"),
        iso_timestamp_seconds(r["metadata_updated_at"]).alias("metadata_updated_at"),
        iso_timestamp_seconds(r["data_updated_at"]).alias("data_updated_at"),
        r["name"].alias("resource_name"),
        F.col("e.permalink").alias("permalink"),
    )


def _is_object(text: Column) -> Column:
    return F.ltrim(text).startswith("{")


def with_object_flag(envelopes: DataFrame) -> DataFrame:
    """Add ``is_object``: whether the resource sub-document is a JSON object, so that its text need not travel."""
    return envelopes.withColumn("is_object", _is_object(F.col("resource")))


def resource_cooked(current: DataFrame) -> DataFrame:
    """Typed view of descriptive fields and four timestamps per resource, from rows with ``is_object``.

    Rows whose resource sub-document is not a JSON object are left out.
    """
    r = F.col("r")
    return current.filter("is_object").select(
        "domain",
        "resource_id",
        "permalink",
        r["name"].alias("name"),
        r["id"].alias("id"),
        r["description"].alias("description"),
        r["attribution"].alias("attribution"),
        r["attribution_link"].alias("attribution_link"),
        r["type"].alias("type"),
        r["lens_view_type"].alias("lens_view_type"),
        r["lens_display_type"].alias("lens_display_type"),
        r["blob_mime_type"].alias("blob_mime_type"),
        iso_timestamp(r["updatedAt"]).alias("updated_at"),
        iso_timestamp(r["createdAt"]).alias("created_at"),
        iso_timestamp(r["metadata_updated_at"]).alias("metadata_updated_at"),
        iso_timestamp(r["data_updated_at"]).alias("data_updated_at"),
    )


def resource_category(current: DataFrame) -> DataFrame:
    """Classification categories with zero-based ordinals."""
    return current.select(
        "resource_id", F.posexplode(F.col("c.categories")).alias("category_ordinal", "category")
    ).withColumn("category_ordinal", F.col("category_ordinal").cast("int"))


def resource_domain_tag(current: DataFrame) -> DataFrame:
    """Portal-assigned tags with zero-based ordinals."""
    return current.select(
        "resource_id", F.posexplode(F.col("c.domain_tags")).alias("domain_tag_ordinal", "domain_tag")
    ).withColumn("domain_tag_ordinal", F.col("domain_tag_ordinal").cast("int"))


def resource_page_view(current: DataFrame) -> DataFrame:
    """Page-view counters for resources whose page_views is a JSON object."""
    pv = F.from_json(F.col("r.page_views"), PAGE_VIEWS_FIELDS, LENIENT_JSON)
    counters = [
        F.col(f"_pv.{f.name}").try_cast("bigint").alias(f.name) for f in PAGE_VIEWS_FIELDS.fields
    ]
    return (
        current.filter(_is_object(F.col("r.page_views")))
        .withColumn("_pv", pv)
        .select(
            "domain",
            "resource_id",
            iso_timestamp(F.col("r.updatedAt")).alias("updated_at"),
            *counters,
        )
    )

