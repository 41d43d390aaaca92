"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_apply_their_decisions(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = corpus_pipeline.run(spark, root).cache()
    assert out.columns == [*docs.columns, "shard"]
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.groupBy("doc_id").count().where("count > 3").count() == 0
    assert out.where("shard is null or text is null").count() == 0


def test_every_stage_takes_odd_and_empty_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            result = stage(spark, table, root)
            assert result.columns[: len(docs.columns)] == docs.columns, name
            assert result.count() >= 0
