"""Columns that determine other columns of the same dataset.

A column determines another when no value of the first stands beside two
values of the second: then there are as many different pairs of values as
values of the first.  Counts of distinct values rule out most columns, the first
records of a file, tested in one task, most others; only what is left of longer
files is tested on all records.
"""

from __future__ import annotations

from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opencatalog.operators.datasets import padded_cells
from opencatalog.session import cut_lineage

# Records of a file that pairs are tested on first.
FIRST_RECORDS = 500


def _determined(first: pd.DataFrame) -> pd.DataFrame:
    """(path, a, b) where column a determines column b in these few records of one file."""
    columns = [pd.factorize(pd.Series(c))[0] for c in zip_longest(*first["cells"])]
    counts = [len(set(c)) for c in columns]
    found = [
        (first["path"].iloc[0], a, b) for a, x in enumerate(columns) for b, y in enumerate(columns)
        if a != b and counts[b] <= counts[a] and len(set(zip(x, y))) == counts[a]
    ]
    return pd.DataFrame(found, columns=["path", "a", "b"])


def _value_pairs(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """(path, a, b, found): how many different pairs of values columns a and b have."""
    per_file = pairs.groupBy("path").agg(F.collect_list(F.struct("a", "b")).alias("pairs"))
    rows = records.join(per_file, "path").select("path", "cells", F.explode("pairs").alias("p")).select(
        "path", "p.a", "p.b", F.get("cells", F.col("p.a")).alias("value"), F.get("cells", F.col("p.b")).alias("other")
    )
    return rows.distinct().groupBy("path", "a", "b").agg(F.count("*").alias("found"))


def _comparable(cell: Column) -> Column:
    """A cell as text in which null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), cell), F.lit(""))


def dataset_dependencies(records: DataFrame) -> DataFrame:
    """(path, cid_a, cid_b, name_a, name_b, distinct_a, distinct_b, mutual) where column a determines column b.

    ``records`` are all records with their headers.  Equal records count once, null is a value.  Pairs
    that say nothing are left out: where a never repeats a value, or b has only one.
    """
    header = records.filter("record = 0").select("path", F.posexplode("cells").alias("cid", "name"))
    cells = F.transform(padded_cells(), _comparable)
    distinct = cut_lineage(records.sparkSession, records.filter("record > 0").groupBy("path", cells.alias("cells")).agg(F.min("record").alias("record")))
    sizes = distinct.groupBy("path").agg(F.count("*").alias("records"), F.max("record").alias("last"))
    values = distinct.select("path", F.posexplode("cells").alias("cid", "value")).distinct().groupBy("path", "cid").agg(F.count("*").alias("distinct"))
    columns = cut_lineage(records.sparkSession, values.join(header, ["path", "cid"]).join(sizes, "path"))

    def side(letter: str) -> DataFrame:
        return columns.select("path", "records", "last", F.col("cid").alias(letter), F.col("name").alias(f"name_{letter}"), F.col("distinct").alias(f"distinct_{letter}"))

    # A column with fewer values can't determine one with more.
    telling = (F.col("distinct_a") < F.col("records")) & (F.col("distinct_b") > 1) & (F.col("distinct_b") <= F.col("distinct_a"))
    pairs = side("a").join(side("b").drop("records", "last"), "path").filter(telling & (F.col("a") != F.col("b")))
    key = ["path", "a", "b"]
    first = distinct.filter(F.col("record") <= FIRST_RECORDS).groupBy("path").applyInPandas(_determined, "path string, a int, b int")
    likely = cut_lineage(records.sparkSession, pairs.join(first, key))
    is_long = F.col("last") > FIRST_RECORDS
    tested = likely.filter(is_long).join(_value_pairs(distinct, likely.filter(is_long)), key).filter(F.col("found") == F.col("distinct_a")).drop("found")
    return likely.filter(~is_long).unionByName(tested).select(
        "path", F.col("a").alias("cid_a"), F.col("b").alias("cid_b"), "name_a", "name_b", "distinct_a", "distinct_b",
        # With as many values on both sides, each stands beside one of the other.
        (F.col("distinct_a") == F.col("distinct_b")).alias("mutual"),
    )
