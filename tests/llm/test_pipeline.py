"""The corpus pipeline over the tables, and each stage over none."""

import os

import pytest

import corpus_pipeline

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_one_row_of_each_group_of_near_copies_stays(spark):
    """Texts made up for the test: repeated rows, rows without an id, and one id for two texts."""
    a, b, c = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    rows = [(1, a), (1, a), (1, b), (2, a), (3, b), (None, a), (None, c), (None, c), (4, None), (5, ""), (6, "other words")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, group string").repartition(4)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(1, a), (1, b), (None, c), (4, None), (6, "other words")], key=str)


@needs_tokenizers
def test_stages_take_columns_of_any_name(spark, data_root):
    """Made-up documents with the names that operators give to their results."""
    text = " ".join(f"The {k} farms sell their milk and their bread at the market." for k in range(30))
    names = ("score", "predicted", "n_words", "n_removed", "lang_pred", "bits_per_byte", "length", "ids", "piece", "component_id", "fingerprint", "group")
    schema = "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame([(1, text, "en", *names), (1, text, "en", *names), (2, None, None, *names), (3, "", "en", *names)], schema)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, f"{data_root}/sf0.001")
        assert out.count() > 0
        if stage is not corpus_pipeline.pack:
            assert out.columns == docs.columns and {tuple(r)[3:] for r in out.collect()} == {names}, name


@needs_tokenizers
def test_pipeline_packs_what_the_stages_keep(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs.limit(0), folder)
        assert out.count() == 0
        if stage is not corpus_pipeline.pack:
            assert out.columns == docs.columns
