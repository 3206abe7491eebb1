"""Ranked search over stored postings, many searches at once.

A resource is one document: all its tokens, in its name, description and
columns.  How often it holds each term is stored beside the postings, with the
document's length, so a search reads its own terms' rows and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opencatalog.operators.search import top_per_key
from opencatalog.sources.versioned import store_table

K1 = 1.2
B = 0.75
# Weight of a term that more than half of all documents hold.
LEAST_WEIGHT = 1e-6
# Microseconds.
DAY = 86_400_000_000


def document_terms(column_postings: DataFrame, resource_postings: DataFrame) -> DataFrame:
    """(resource_id, term, tf, dl): occurrences of each term in a resource's document, and the document's tokens.

    Both have a column ``lot``, the same for all rows of a resource; rows that lie together by lot aren't moved.
    """
    key = ["lot", "resource_id"]
    n = F.size("positions").cast("bigint").alias("n")
    both = column_postings.select(*key, "term", n).unionByName(resource_postings.select(*key, "term", n))
    terms = both.groupBy(*key, "term").agg(F.sum("n").alias("tf"))
    return terms.select("resource_id", "term", "tf", F.sum("tf").over(Window.partitionBy(*key)).alias("dl"))


def matching_documents(terms: DataFrame, keys: DataFrame) -> DataFrame:
    """(term_key, resource_id, token, tf, dl, n) where a document holds every token of a key, n being the token's documents.

    ``keys`` has term_key and term_tokens; a key without tokens matches nothing.
    Every match holds the key's rarest token, so the others are looked up in those documents only.
    """
    spark = terms.sparkSession
    # Stored first, so that Spark knows how short these lists are and need not move the documents' terms to join them.
    wanted = store_table(spark, keys.select("term_key", F.explode(F.array_distinct("term_tokens")).alias("term")), "wanted_terms")
    terms = terms.join(wanted.select("term").distinct(), "term", "left_semi")
    known = terms.groupBy("term").agg(F.count("*").alias("n"))
    # A token that no document holds leaves its key without matches.
    counted = store_table(spark, wanted.join(known, "term", "left"), "counted_terms")
    per_key = counted.groupBy("term_key").agg(
        F.count("*").alias("tokens"), F.min(F.struct("n", "term")).alias("rarest"), F.count_if(F.col("n").isNull()).alias("unknown")
    ).filter("unknown = 0")
    candidates = per_key.select("term_key", "tokens", F.col("rarest.term").alias("term"), F.col("rarest.n").alias("n")).join(terms, "term")
    token = F.struct("term", "tf", "dl", "n")
    # A key of one token is answered by that token's rows alone.
    single = candidates.filter("tokens = 1").select("term_key", "resource_id", F.array(token).alias("found"))
    several = candidates.filter("tokens > 1").select("term_key", "tokens", "resource_id")
    found = several.join(counted, "term_key").join(terms, ["term", "resource_id"])
    complete = found.groupBy("term_key", "resource_id", "tokens").agg(F.sort_array(F.collect_list(token)).alias("found"))
    return single.unionByName(complete.filter(F.size("found") == F.col("tokens")).select("term_key", "resource_id", "found"))


def ranked_search(requests: DataFrame, terms: DataFrame, resources: DataFrame, default_rows: int = 5) -> DataFrame:
    """(request_id, rank, resource_id, name, score): the most relevant documents of each request by BM25.

    ``requests`` has request_id, term_key, term_tokens and max_rows (null:
    ``default_rows``).  Equal terms are answered once.  Scores are rounded to 12
    decimals; equal ones rank by resource_id.
    """
    requests = requests.withColumn("k", F.coalesce("max_rows", F.lit(default_rows)))
    keys = requests.groupBy("term_key").agg(F.first("term_tokens").alias("term_tokens"), F.max("k").alias("k"))
    documents = resources.count()
    total = terms.agg(F.sum("tf")).first()[0] or 0
    mean = total / documents if documents else 0.0

    def part(x):
        weight = F.log((F.lit(documents) - x["n"] + 0.5) / (x["n"] + 0.5))
        norm = (1 - B) + B * x["dl"] / F.lit(mean or 1.0)
        return F.when(weight > 0, weight).otherwise(LEAST_WEIGHT) * x["tf"] * (K1 + 1) / (x["tf"] + K1 * norm)

    score = F.round(F.aggregate("found", F.lit(0.0), lambda sum_, x: sum_ + part(x)), 12)
    scored = matching_documents(terms, keys).select("term_key", "resource_id", score.alias("score"))
    best = top_per_key(scored.join(keys.select("term_key", "k"), "term_key"), "term_key", [F.desc("score"), F.col("resource_id")], F.col("k"))
    named = best.drop("k").join(resources.select("resource_id", "name"), "resource_id")
    return requests.select("request_id", "term_key", "k").join(named, "term_key").filter(F.col("rank") <= F.col("k")).select(
        "request_id", "rank", "resource_id", "name", "score"
    )


def search_alerts(requests: DataFrame, terms: DataFrame, envelopes: DataFrame) -> DataFrame:
    """(request_id, new_datasets, next_resource_id, next_seen): matching resources first seen after each request.

    ``envelopes`` has the mtime of every file that names a resource.  Requests
    and resources of a term are put in order day by day, so that neither a hot term
    nor its many requests are paired with each other or meet in one task.
    """
    first_seen = envelopes.filter(F.col("resource_id").isNotNull()).groupBy("resource_id").agg(F.min("mtime").alias("seen"))
    keys = requests.groupBy("term_key").agg(F.first("term_tokens").alias("term_tokens"))
    found = matching_documents(terms, keys).select("term_key", "resource_id").join(first_seen, "resource_id")
    asked = requests.select("request_id", "term_key", F.unix_micros("asked_at").alias("at"))
    seen = found.select("term_key", (F.col("seen") * 1_000_000).alias("at"), F.struct("seen", "resource_id").alias("new"))
    points = asked.select("term_key", "at").distinct().withColumn("new", F.lit(None).cast(seen.schema["new"].dataType))
    events = seen.unionByName(points).withColumn("day", F.floor(F.col("at") / DAY))
    counts = [F.count("new").alias("n"), F.min("new").alias("next")]

    days = events.groupBy("term_key", "day").agg(*counts)
    after = Window.partitionBy("term_key").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = days.select("term_key", "day", F.sum("n").over(after).alias("later_n"), F.min("next").over(after).alias("later_next"))
    # At equal times the request comes first, since only later resources are new to it.
    same_day = Window.partitionBy("term_key", "day").orderBy(F.desc("at"), F.col("new").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = events.select("term_key", "day", "at", "new", F.count("new").over(same_day).alias("n"), F.min("new").over(same_day).alias("next"))
    answers = within.filter(F.col("new").isNull()).join(later, ["term_key", "day"]).select(
        "term_key", "at", (F.col("n") + F.coalesce("later_n", F.lit(0))).alias("new_datasets"), F.coalesce("next", "later_next").alias("next")
    )
    return asked.join(answers, ["term_key", "at"]).select(
        "request_id", "new_datasets", F.col("next.resource_id").alias("next_resource_id"), F.col("next.seen").alias("next_seen")
    )
