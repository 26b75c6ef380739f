"""The stages over small documents with odd rows and columns."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_survive_odd_rows(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None, "x"), (-2, "", "en", None, 0, "y"), (None, "the end of it", None, None, 3, None)], "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs = table.unionByName(odd, allowMissingColumns=True)
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = stage(spark, docs, sf0001).persist()
        assert docs.count() > 0, name
        if name != "token_ids":
            assert docs.columns == before, name
    assert docs.where("NOT round_trip").count() == 0


def test_stages_take_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
