import corpus_pipeline
from ledgerlake.llm import contamination, personal_data, toxicity


def test_stages_take_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, odd_dir).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > sizes[0] // 2
    assert docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").count() == 0
    assert not any(s["kind"] != "credential" for r in personal_data.personal_data(docs).collect() for s in r["spans"])
    assert contamination.contamination(docs, spark.read.parquet(f"{odd_dir}/benchmark.parquet")).where("contaminated").count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_toxicity_without_labels_rejects_nothing(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").where("false")
    assert toxicity.toxic_documents(docs, labels).where("rejected").count() == 0
