"""Several tables published together, each stored in buckets of its keys.

A state says in which folders the buckets of its tables lie.  The next state
writes only the buckets that changed and shares all others, and becomes
visible by one small table of places, written last.  So readers see all tables
of one state or all of the next, a run that stops half way changes nothing for
them, and a change to one row rewrites one bucket.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opencatalog.session import new_run_dir
from opencatalog.sources.versioned import current_version, folder_names, write_version

BUCKETS = 16
PLACES = "table string, bucket int, path string, layout string"


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """The bucket of a key; null has one too."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def found_buckets(keys: DataFrame, key: str, buckets: int = BUCKETS) -> set[int]:
    """The buckets that hold any of ``keys``: at most ``buckets`` numbers."""
    return {r["bucket"] for r in keys.select(bucket_of(key, buckets)).distinct().collect()}


@dataclass(frozen=True)
class Change:
    """Rows that replace those buckets of a table (all by default) that they fall into, or with ``add`` join what is there.

    With ``in_place``, tasks write the rows that they hold, instead of bringing each bucket's rows together first.
    """

    table: str
    rows: DataFrame
    key: str
    buckets: set[int] | None = None
    sort: tuple[str, ...] = ()
    add: bool = False
    in_place: bool = False


@dataclass(frozen=True)
class State:
    """The tables of one published state, or of the next one while it is written."""

    spark: SparkSession
    folder: str
    # By table: by bucket, the folders that hold its rows.
    places: dict[str, dict[int, tuple[str, ...]]] = field(default_factory=dict)
    layouts: dict[str, StructType] = field(default_factory=dict)

    @classmethod
    def current(cls, spark: SparkSession, folder: str) -> State:
        """The newest published state in ``folder``; one without tables if there is none."""
        path = current_version(spark, f"{folder}/states")
        places: dict[str, dict[int, tuple[str, ...]]] = {}
        layouts = {}
        for r in spark.read.schema(PLACES).parquet(path).collect() if path else ():
            layouts[r["table"]] = StructType.fromDDL(r["layout"])
            buckets = places.setdefault(r["table"], {})
            if r["path"]:
                buckets[r["bucket"]] = (*buckets.get(r["bucket"], ()), r["path"])
        return cls(spark, folder, places, layouts)

    def table(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """A table's rows, or those in some of its buckets; no other files are listed or read."""
        held = self.places[name]
        paths = [p for b in (held if buckets is None else buckets) for p in held.get(b, ())]
        if not paths:
            return self.spark.createDataFrame([], self.layouts[name])
        return self.spark.read.schema(self.layouts[name]).parquet(*paths)

    def with_tables(self, *changes: Change) -> State:
        """A state with changed tables, which are written side by side."""
        with ThreadPoolExecutor(len(changes)) as pool:
            written = list(pool.map(self._write, changes))
        places, layouts = dict(self.places), dict(self.layouts)
        for c, new in zip(changes, written):
            held = dict(places.get(c.table, {}))
            if not c.add:
                held = {} if c.buckets is None else {b: p for b, p in held.items() if b not in c.buckets}
            places[c.table] = held | {b: (*held.get(b, ()), path) for b, path in new.items()}
            layouts[c.table] = _nullable(c.rows.schema)
        return State(self.spark, self.folder, places, layouts)

    def _write(self, change: Change) -> dict[int, str]:
        """The folder of each bucket that the change has rows for."""
        path = new_run_dir(self.spark, f"{change.table}_buckets")
        rows = change.rows.withColumn("bucket", bucket_of(change.key))
        dealt = rows if change.in_place else rows.repartition("bucket")
        dealt.sortWithinPartitions("bucket", *change.sort).write.partitionBy("bucket").parquet(path)
        names = [n for n in folder_names(self.spark, path) if n.startswith("bucket=")]
        return {int(n.partition("=")[2]): f"{path}/{n}" for n in names}

    def publish(self) -> State:
        """Make this the current state, for all its tables at once."""
        rows = [
            (name, bucket, path, self.layouts[name].toDDL())
            for name, held in self.places.items()
            for bucket, path in [(b, p) for b, paths in held.items() for p in paths] or [(None, None)]
        ]
        write_version(self.spark.createDataFrame(rows, PLACES).coalesce(1), f"{self.folder}/states")
        return self

    def changed_buckets(self, other: State, name: str) -> set[int]:
        """The buckets of a table that aren't the same files in both states."""
        here, there = self.places.get(name, {}), other.places.get(name, {})
        return {b for b in here.keys() | there.keys() if here.get(b) != there.get(b)}


def _nullable(schema: StructType) -> StructType:
    return StructType.fromDDL(schema.toDDL().replace(" NOT NULL", ""))
