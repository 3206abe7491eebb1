"""What changed in the catalog between two states of its files, resource by resource and field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opencatalog.functions.json import canonical_fields, canonical_json
from opencatalog.operators.catalog_files import parse_envelopes
from opencatalog.operators.ingest import ingest
from opencatalog.operators.shred import envelope_structs

DOCUMENTS = ("metadata", "classification", "owner", "creator")
# Fields of a resource that change without anyone's doing.
VOLATILE = ("page_views",)


def changed_fields(old: Column, new: Column) -> Column:
    """The names of the fields that differ between two versions of a resource, ascending.

    JSON compares by value; a missing field equals a null one.  The fields of the
    resource object count each by itself, as ``resource.<key>``.
    """
    whole = [F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in ("domain", "permalink")] + [
        F.when(~old[c].eqNullSafe(new[c]) & ~canonical_json(old[c]).eqNullSafe(canonical_json(new[c])), F.lit(c)) for c in DOCUMENTS
    ]
    nothing = F.create_map().cast("map<string,string>")
    fields = F.struct(*[F.coalesce(canonical_fields(v["resource"]), nothing).alias(n) for n, v in (("old", old), ("new", new))])

    def differing(f: Column) -> Column:
        names = F.array_except(F.array_union(F.map_keys(f["old"]), F.map_keys(f["new"])), F.array(*map(F.lit, VOLATILE)))
        differs = F.filter(names, lambda k: ~F.element_at(f["old"], k).eqNullSafe(F.element_at(f["new"], k)))
        return F.transform(differs, lambda k: F.concat(F.lit("resource."), k))

    # An array of one makes the maps once, not for every name.
    inside = F.when(old["resource"].eqNullSafe(new["resource"]), F.array().cast("array<string>")).otherwise(
        F.flatten(F.transform(F.array(fields), differing))
    )
    return F.array_sort(F.concat(F.array_compact(F.array(*whole)), inside))


def resource_changes(files: DataFrame, state: DataFrame) -> DataFrame:
    """(resource_id, change, changed_fields, old_domain, new_domain) of resources added, removed or changed by an ingest of ``files``.

    Stored files that stay are parsed once for both states.
    """
    _, changed = ingest(files, state)
    replaced = state.join(changed.select("path"), "path", "left_semi")
    kept = state.join(changed.select("path"), "path", "left_anti")

    def seen(blobs: DataFrame, old: bool, new: bool) -> DataFrame:
        return blobs.select("path", "mtime", F.col("blob").alias("content"), F.lit(old).alias("in_old"), F.lit(new).alias("in_new"))

    blobs = seen(kept, True, True).unionByName(seen(replaced, True, False)).unionByName(seen(changed, False, True))
    envelopes = envelope_structs(parse_envelopes(blobs), []).filter(F.col("resource_id").isNotNull())
    version = F.struct("mtime", "path", "pos", "domain", "permalink", *DOCUMENTS, "resource")
    both = envelopes.groupBy("resource_id").agg(
        F.max(F.when(F.col("in_old"), version)).alias("old"), F.max(F.when(F.col("in_new"), version)).alias("new")
    )
    old, new = F.col("old"), F.col("new")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    fields = F.when(old.isNull() | new.isNull(), F.array().cast("array<string>")).otherwise(changed_fields(old, new))
    # The same envelope of the same file needs no comparison.
    moved = ~F.struct(*[old[c] for c in ("mtime", "path", "pos")]).eqNullSafe(F.struct(*[new[c] for c in ("mtime", "path", "pos")]))
    return both.filter(moved).select(
        "resource_id", change.alias("change"), fields.alias("changed_fields"), old["domain"].alias("old_domain"), new["domain"].alias("new_domain")
    ).filter((F.col("change") != "changed") | (F.size("changed_fields") > 0))


def harvest_completeness(portals: DataFrame, envelopes: DataFrame, rejects: DataFrame) -> DataFrame:
    """(domain, listed, harvested, rejected_files, status) of every listed portal: what it lists and what was harvested.

    ``envelopes`` has domain and resource_id, ``rejects`` the paths of broken files.
    """
    listed = portals.groupBy("domain").agg(F.max("count").alias("listed"))
    harvested = envelopes.filter(F.col("resource_id").isNotNull()).select("domain", "resource_id").distinct().groupBy("domain").count()
    name = F.substring_index("path", "/", -1)
    rejected = rejects.filter(name.endswith(".json")).groupBy(F.substr(name, F.lit(1), F.length(name) - 5).alias("domain")).agg(
        F.count("*").alias("rejected_files")
    )
    out = listed.join(harvested.withColumnRenamed("count", "harvested"), "domain", "left").join(rejected, "domain", "left").fillna(0)
    short = F.when(F.col("harvested") == 0, "missing").otherwise("short")
    return out.select(
        "domain", "listed", "harvested", "rejected_files", F.when(F.col("harvested") < F.col("listed"), short).otherwise("complete").alias("status")
    )
