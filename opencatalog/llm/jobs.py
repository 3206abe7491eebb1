"""The subpackage's operators applied to tables in a folder: each job takes (spark, root)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.llm import (
    bpe,
    exact_dedup,
    main_text,
    packing,
    quality,
    simhash,
    source_audit,
    surrogates,
    toxicity,
    url_filter,
    vector_join,
    vector_search,
    whitening,
)
from opencatalog.llm.url_filter import Rule
from opencatalog.sources.tables import read_table

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
# Words in host names of shops and bookmakers, whose pages go on the list of unwanted addresses.
UNWANTED_HOSTS = r"(^|[.-])(pills|pharmacy|bets|betting|casino|poker|loans)([.-]|$)"


def surrogate_key() -> str:
    """The secret that surrogates depend on, from the environment variable SURROGATE_KEY.

    Whoever knows the key can tell the values behind surrogates, so there is no
    fixed default: without the variable, a key is drawn and forgotten after
    the run, and surrogates agree within that run only.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex()


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(read_table(spark, root, "pages"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens: one row per piece with its place."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all embeddings of equal label whose cosine is at least 0.98."""
    return vector_join.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity, learning from labels outside the held-out fifth."""
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by surrogates of the same type."""
    return surrogates.replace_personal_data(read_table(spark, root, "documents"), surrogate_key())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality by what overlapping heuristic labellers agree on."""
    return quality.score_quality(read_table(spark, root, "documents"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page's URL by rules and, without one, by the list of pages on unwanted hosts."""
    pages = read_table(spark, root, "pages")
    unwanted = pages.filter(url_filter.url_host(F.col("url")).rlike(UNWANTED_HOSTS))
    return url_filter.judge_urls(pages, unwanted, URL_RULES)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents and decode them again: digests of ids and of the decoded text, to compare vocabularies."""
    coded = bpe.encode_and_decode(read_table(spark, root, "documents"))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def vector_components(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings whitened along the four greatest principal components."""
    return whitening.whitened_vectors(read_table(spark, root, "embeddings"))


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How the words of each source of documents differ from its language's and from other sources'."""
    return source_audit.audit_sources(read_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))
