"""The stages together, on the small documents table."""

from __future__ import annotations

import corpus_pipeline
from placestats.llm import jobs


def test_stages_keep_columns_and_most_documents(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = jobs.read(spark, folder, "documents")
    done = corpus_pipeline.run(spark, folder)
    assert done.columns == [*docs.columns, "ids", "decoded"]
    assert 0.5 * docs.count() < done.count() < docs.count()
    assert done.where("decoded != text").count() == 0
    assert done.select("doc_id").distinct().count() == done.count()


def test_stages_take_empty_and_odd_tables(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = jobs.read(spark, folder, "documents")
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", None, "", 0), (3, "x" * 9, "y", "z", 1)], docs.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        stage(spark, odd, folder).collect()
