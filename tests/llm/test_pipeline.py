"""The whole corpus pipeline on odd rows and on an empty table."""

import pytest

import corpus_pipeline


@pytest.fixture
def tables_dir(spark, odd, tmp_path):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(1, 8)], "doc_id long, quality int, toxic int")

    def write(docs):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_every_stage_takes_odd_rows(spark, odd, tables_dir):
    folder = tables_dir(odd)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "packing":
            assert out.columns == docs.columns, name
        rows = out.count()
        # Only the quality and near-copy stages may drop documents.
        if name in ("line dedup", "personal data"):
            assert rows == docs.count(), name
        elif name != "packing":
            assert rows <= docs.count(), name


def test_an_empty_table_gives_no_sequences(spark, odd, tables_dir):
    assert corpus_pipeline.run(spark, tables_dir(odd.limit(0))).count() == 0
