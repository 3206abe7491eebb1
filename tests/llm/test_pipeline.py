"""Stages from raw documents to packed sequences, on made-up texts."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: ids are repeated, missing, or shared by different texts.
    once, twice, third = ("the harbour opens at dawn in spring", "seven lamps stood on the long table", "no rain fell all week")
    rows = [(1, once), (1, once), (None, once), (None, twice), (None, twice), (5, third), (2, third), (2, "a text of its own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(((r.doc_id or 0, r.text) for r in left)) == [
        (0, twice), (1, once), (2, "a text of its own"), (2, third),
    ]
