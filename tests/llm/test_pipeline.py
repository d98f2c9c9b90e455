"""The pipeline and the queries on whole small tables, also with nulls and repeated rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import queries
from quarry.llm.batches import written


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stages_keep_clean_documents_and_columns(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    docs = queries.documents(spark, tables_dir)
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = written(stage(spark, docs, tables_dir), "test_pipeline")
        assert after.columns == docs.columns
        assert 0.7 * n < after.count() <= n, name
        assert after.filter(F.col("doc_id").isNull()).count() == 0
        docs, n = after, after.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir).count() == n


def test_held_out_languages(spark, data_root):
    found = queries.document_languages(spark, f"{data_root}/sf0.01")
    truth = queries.documents(spark, f"{data_root}/sf0.01").select("doc_id", "lang")
    held_out = found.filter("held_out").join(truth.filter("lang IS NOT NULL"), "doc_id")
    assert held_out.filter("lang = lang_pred").count() > 0.97 * held_out.count() > 0


def test_missing_languages_are_filled_in(spark, data_root):
    docs = queries.documents(spark, f"{data_root}/sf0.01").filter("lang IS NOT NULL")
    hidden = docs.withColumn("lang", F.when(F.crc32(F.col("doc_id").cast("string")) % 4 != 2, F.col("lang")))
    found = corpus_pipeline.keep_known_languages(spark, hidden, data_root)
    assert found.schema == hidden.schema
    same = found.select("doc_id", F.col("lang").alias("found")).join(docs, "doc_id")
    filled = same.join(hidden.filter("lang IS NULL").select("doc_id"), "doc_id")
    assert filled.filter("found = lang").count() > 0.97 * filled.count() > 0
    assert same.count() - same.filter("found = lang").count() == filled.filter("found <> lang").count()
