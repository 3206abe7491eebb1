"""Writing the catalog namespace, publishing it by manifest, and snapshotting it."""

from __future__ import annotations

import brute

from opencatalog.plans import namespace
from opencatalog.sources import versioned


def _want_counts(sf):
    domains = {brute.as_text(brute.sub(e, "metadata", "domain")) for _, _, _, e in brute.all_envelopes(sf)}
    return {"domains": len(domains), "resources": len(brute.resource_load(sf)), "resource_columns": len(brute.column_load(sf))}


def test_catalog_write_and_rerun(spark, sf, tmp_path):
    ns = str(tmp_path / "ns")
    first = {r.table_name: r.rows for r in namespace.catalog_write(spark, sf, ns).collect()}
    assert first == _want_counts(sf)
    # Writing again replaces the tables and publishes a newer manifest with the same counts.
    second = {r.table_name: r.rows for r in namespace.catalog_write(spark, sf, ns).collect()}
    assert second == first
    published = namespace.published_tables(spark, ns)
    assert all(p.startswith(ns) for p in published.values())
    assert len(versioned.list_versions(spark, f"{ns}/resources")) == 2
    checks = spark.read.parquet(published["check_not_null"]).count()
    assert checks == 7


def test_snapshot_is_readable_without_source(spark, sf, tmp_path):
    ns, snap = str(tmp_path / "ns"), str(tmp_path / "snap")
    namespace.catalog_write(spark, sf, ns)
    copies = namespace.snapshot_namespace(spark, ns, snap)
    src = namespace.published_tables(spark, ns)
    for name in namespace.CATALOG_TABLES:
        a = spark.read.parquet(src[name])
        b = spark.read.parquet(copies[name])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        assert copies[name].startswith(snap)
    assert namespace.published_tables(spark, snap) == copies


def test_unfinished_version_is_not_read(spark, tmp_path):
    table = tmp_path / "t"
    done = versioned.write_version(spark.range(3), str(table))
    # A version folder without its commit marker, as a stopped write leaves it.
    (table / "v-99999999999999999999-stopped").mkdir(parents=True)
    assert versioned.current_version(spark, str(table)) == done
    assert versioned.read_current(spark, str(table)).count() == 3
