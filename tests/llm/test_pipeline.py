"""The whole corpus pipeline on normal, odd and empty tables."""

from __future__ import annotations

import corpus_pipeline


def stages(spark, docs, folder: str) -> list:
    """The documents after each stage."""
    out = []
    for _, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, folder).toArrow())
        out.append(docs)
    return out


def test_sample_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    good, single, cut, mixed, encoded = stages(spark, docs, sf0001)
    assert all(frame.columns == docs.columns for frame in (good, single, cut, mixed))
    assert good.count() > single.count() == cut.count() >= mixed.count() == encoded.count() > 0.7 * single.count()
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    # This small table has eleven bad documents with a label.
    assert good.join(labels, "doc_id").where("quality = 0").count() < docs.join(labels, "doc_id").where("quality = 0").count() / 2


def test_odd_rows(spark, sf0001):
    # Rows of the sample, some delivered twice or without an id, source, language or text.
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(60)
    odd = docs.selectExpr("if(doc_id % 7 = 0, null, doc_id) as doc_id", "if(doc_id % 11 = 0, null, text) as text",
                          "if(doc_id % 3 = 0, null, lang) as lang", "if(doc_id % 5 = 0, null, source) as source", "n_chars")
    odd = spark.createDataFrame(odd.union(odd.where("doc_id % 2 = 0")).toArrow(), docs.schema)
    good, single, cut, mixed, encoded = stages(spark, odd, sf0001)
    assert single.count() == single.distinct().count() <= good.distinct().count()
    assert cut.count() == single.count() and encoded.count() == mixed.count() > 0


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    assert [frame.count() for frame in stages(spark, docs, sf0001)] == [0] * 5
