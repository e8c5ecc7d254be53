"""The corpus pipeline from documents to sequences."""

from conftest import data_dir

import corpus_pipeline
from lapse.session import read_table


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    root = data_dir("sf0.001")
    docs = read_table(spark, root, "documents")
    columns, before = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            assert 0.6 * before < docs.count() <= before
    assert docs.agg({"length": "max"}).first()[0] <= 4096
    assert docs.where("ids is null or length(ids) != 4 * length").isEmpty()


def test_stages_take_empty_tables(spark):
    root = data_dir("sf0.001")
    docs = read_table(spark, root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
