"""The stages together on real tables: what each keeps and what reaches the end."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from aerostar.llm.decontaminate import benchmark_hits


def test_stages_hand_on_documents_and_keep_clean_ones(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    # made up for this test: a document without letters
    docs = docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(-5).cast("long"), "text": F.lit("123 !!")}))
    store = corpus_pipeline.Stored(spark, "test-corpus")
    sizes = [docs.count()]
    given = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, small_dir))
        assert docs.dtypes == given.dtypes, name
        sizes.append(docs.count())
        if name == "language":
            assert docs.where("doc_id = -5").count() == 0
            assert docs.count() >= 0.98 * given.where("text IS NOT NULL").count()
    assert sizes[4] < sizes[3] <= sizes[2] < sizes[1]
    assert sizes[4] > 0.6 * sizes[0]
    assert benchmark_hits(docs, spark.read.parquet(f"{small_dir}/benchmark.parquet")).where("size(items) > 0").count() == 0
    encoded = corpus_pipeline.encode(spark, docs, small_dir).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.decoded for r in encoded} == texts
    assert all(np.frombuffer(r.ids, "<u4")[-1] == 2 for r in encoded)
