"""Exact duplicates by a tree that merges sorted runs of text digests.

Every input partition is a run: its documents' digests in order, one row each
with the best identifier seen.  Rounds then merge the runs of ``FAN_IN``
neighbours (several binomial rounds at once) and keep the best identifier of
equal digests at every level, so a text repeated in millions of documents
reaches a merge as one row per run.  The winners go back down the same tree to
the documents, again one row per run and digest.  Everything is a DataFrame
operation, and every level is a table in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opencatalog.llm.storage import stored

# Runs merged into one by a round.
FAN_IN = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# What makes two texts equal: the digest, verified by the length in bytes.
TEXT = ["digest", "size"]
# Bits of a row number below the number of its partition.
PARTITION_SHIFT = 33


def normalised(text: Column) -> Column:
    """A text without its white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def digests(docs: DataFrame) -> DataFrame:
    """(run, row, doc_id, length, digest, size) of every document; ``row`` is a number of its own."""
    text = normalised(F.col("text"))
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).alias("length"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("size"),
    ).withColumn("run", F.shiftright("row", PARTITION_SHIFT))


def merged_runs(rows: DataFrame) -> list[DataFrame]:
    """The levels of the tree, from single runs to one: (run, digest, size, best, copies)."""
    # The longest text first, then the smallest id; rows without one come last, and the row settles repeated ids.
    rank = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    levels = [stored(rows.groupBy("run", *TEXT).agg(F.min(rank).alias("best"), F.count("*").alias("copies")), "digest_runs")]
    runs = (levels[0].agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        wider = levels[-1].groupBy(F.floor(F.col("run") / FAN_IN).alias("run"), *TEXT)
        levels.append(stored(wider.agg(F.min("best").alias("best"), F.sum("copies").alias("copies")), "digest_runs"))
        runs = -(-runs // FAN_IN)
    return levels


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs``.

    Texts are equal when they are the same without white space.  Of equal
    texts the longest original stays, then the one with the smallest doc_id;
    ``keep_id`` names it and ``kept`` marks exactly one row of each group, also
    where ids repeat or are missing (rows without an id stay only if no other
    can).  Null texts count as empty ones, and all of these are one group.  An
    empty table gives no rows; columns other than doc_id and text are ignored.
    """
    rows = stored(digests(docs.select("doc_id", "text")), "document_digests")
    *levels, top = merged_runs(rows)
    # Most texts occur once and need no answer from the tree.
    winners = top.filter("copies > 1").select("run", *TEXT, "best", "copies")
    for level in reversed(levels):
        above = winners.withColumnRenamed("run", "above")
        here = level.select("run", *TEXT, F.floor(F.col("run") / FAN_IN).alias("above"))
        winners = here.join(above, ["above", *TEXT]).select("run", *TEXT, "best", "copies")
    found = rows.join(winners, ["run", *TEXT], "left")
    single = F.col("copies").isNull()
    return found.select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        (single | (F.col("best.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
