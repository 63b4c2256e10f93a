import corpus_pipeline
from vigil.llm.tables import table


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = table(spark, folder, "documents").withColumnRenamed("lang", "document")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.schema.names, name
        docs = corpus_pipeline.saved(out, "stage")
        assert docs.count() > 500


def test_run_packs_all_that_is_left(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001)
    assert rows.where("length > 1024 or offset + length > 1024").count() == 0
    assert rows.count() > 100
