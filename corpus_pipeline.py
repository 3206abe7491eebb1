"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns the documents it keeps, with
their columns; the last returns where each document's tokens lie.  ``run``
writes every stage's result to the shared folder and reads it again for the
next, so a stage is computed once and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.llm import packing, quality, simhash, surrogates, toxicity
from opencatalog.llm.jobs import surrogate_key
from opencatalog.llm.storage import stored
from opencatalog.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality scorer doesn't reject."""
    return docs.filter(quality.learn_quality(docs).score(docs) >= 0.5)


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity, as learned from the labels table."""
    return docs.filter(toxicity.learn_toxicity(docs, read_table(spark, root, "labels")).score(docs) < 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates: the smallest doc_id, of equal ones the first; rows without one come last."""
    # Ids may be missing or repeated, so that only a number of its own names a row; it is stored to stay the same.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))
    groups = simhash.near_duplicates(rows.select(place.alias("doc_id"), "text"))
    others = groups.filter(F.col("doc_id.row") != F.col("component_id.row")).select(F.col("doc_id.row").alias("_row"))
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document, with surrogates for personal data and its length brought up to date."""
    new = surrogates.replace_personal_data(docs, surrogate_key())
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.char_length("text").cast("bigint"))
    return new.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document's tokens lie in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("SimHash near-dedup", one_of_each_group),
    ("PII", without_personal_data),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.lower().replace(" ", "_"))
    return docs
