"""The corpus pipeline end to end on small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_shrink(spark, tmp_path):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name)
        stage(spark, docs, data_dir("sf0.001")).write.parquet(path)
        after = spark.read.parquet(path)
        assert after.schema == docs.schema, name
        assert after.count() <= docs.count()
        docs = after
    assert 0.3 * before < docs.count() < before
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_documents(spark, tmp_path):
    """Null texts and ids, repeated rows and further columns with common names."""
    docs = (spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(60)
            .withColumn("_id", F.lit("a")).withColumn("_fingerprint", F.lit(1))
            .withColumn("start", F.lit(None).cast("string")))
    odd = docs.limit(5)
    odd = (odd.union(odd).union(odd.withColumn("text", F.lit(None).cast("string")))
           .union(odd.withColumn("doc_id", F.lit(None).cast("long"))))
    docs.union(odd).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("t"))
    kept = kept.where("doc_id is not null").collect()
    assert kept and all(row.n == row.t for row in kept)


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
