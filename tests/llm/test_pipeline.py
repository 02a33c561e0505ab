"""The whole corpus pipeline on a small table."""

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, sf_small)
        assert docs.columns == before.columns
    assert corpus_pipeline.run(spark, sf_small).count() > 500


def test_stages_keep_one_row_whatever_its_id(spark, sf_tiny):
    leak = spark.read.parquet(f"{sf_tiny}/benchmark.parquet").where("length(text) > 100").first()["text"]
    rows = [(None, "one text without an id and without a copy"), (1, "a row that occurs again"), (1, "a row that occurs again"),
            (1, "another text of the same id"), (None, leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    alone = corpus_pipeline.drop_near_duplicates(spark, docs, sf_tiny)
    assert sorted(r["text"] for r in alone.collect()) == sorted({text for _, text in rows})
    clean = corpus_pipeline.drop_benchmark_leaks(spark, alone, sf_tiny)
    assert sorted(r["text"] for r in clean.collect()) == sorted({text for _, text in rows} - {leak})


def test_stages_keep_odd_rows_and_columns(spark, sf_tiny):
    # made-up rows, and columns named like those that the stages add
    rows = [(1, None, "a", 5, "x", 1.0), (2, "", "a", 6, "y", 2.0), (None, None, None, None, None, None), (3, "a few words", None, 7, "z", 3.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int, kept string, score double")
    for name, stage in corpus_pipeline.STAGES[:3]:
        assert sorted(map(str, stage(spark, docs, sf_tiny).collect())) == sorted(map(str, docs.collect())), name
    mixed = corpus_pipeline.mix_sources(spark, docs, sf_tiny)
    assert mixed.columns == docs.columns and {r["copy"] for r in mixed.collect()} <= {5, 6, 7, None}
    assert corpus_pipeline.deal_shards(spark, docs, sf_tiny).count() == 4
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), sf_tiny).count() == 0, name
