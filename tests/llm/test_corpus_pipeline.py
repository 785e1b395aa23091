import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_pack_the_rest(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, base).cache()
        assert kept.columns == docs.columns and 0.7 * before <= kept.count() <= before, name
    packed = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.collect()}
