import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, sf):
    docs = before = spark.read.parquet(os.path.join(sf, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf)
        assert after.columns == docs.columns, name
        path = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"stage-test-{os.getpid()}-{name}")
        after.write.parquet(path)
        before = spark.read.parquet(path)
        assert before.count() > 0.85 * docs.count(), name
    assert before.filter("text LIKE '%@mail_.example.com%'").count() == 0
    assert corpus_pipeline.run(spark, sf).count() == before.count()
