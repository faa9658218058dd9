import corpus_pipeline
from tests.llm.rows import documents, odd_texts


def test_stages_keep_clean_documents(spark, data_root):
    tables, kept = f"{data_root}/sf0.01", {}
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = spark.createDataFrame(stage(spark, docs, tables).collect(), docs.schema)
        assert docs.columns == columns
        kept[i] = docs.count()
    assert 1000 > kept[0] == kept[1] > kept[2] > kept[3] > 600
    good = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1").count()
    assert good > 0


def test_stages_take_odd_rows(spark, data_root):
    for texts in (odd_texts(), []):
        docs = documents(spark, texts)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert (docs.count() > 0) == bool(texts)
