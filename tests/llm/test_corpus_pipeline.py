"""Stages of the corpus pipeline on repeated rows and rows without an id."""

from collections import Counter

import pytest

import corpus_pipeline

FOX = "the quick brown fox jumps over the lazy dog while the small cat sleeps near the old red barn door today"

#: Made-up documents: one row four times, a copy of it under another id and one without, and texts of their own without an id.
ROWS = [(2, FOX, "a")] * 4 + [(5, FOX, "a"), (None, FOX, "a"), (None, "a text of its own", "b"), (None, "another one", "b"), (7, "one more text here", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string")


def test_one_row_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([ROWS[0], *ROWS[6:]])


def test_mix_takes_every_row_for_itself(spark, docs):
    planned = corpus_pipeline.mix_sources(docs, [3, 1, 2]).selectExpr("sum(taken)").first()[0]
    mixed = Counter(map(tuple, corpus_pipeline.mix_to_weights(spark, docs, "").collect()))
    assert set(mixed) <= set(ROWS) and {r for r in mixed if r[0] is None}
    assert all(n <= 2 * ROWS.count(r) for r, n in mixed.items())
    words = sum(n * len(r[1].split()) for r, n in mixed.items())
    assert abs(words - planned) <= len(FOX.split())


def test_sequences_follow_the_order_of_the_mix(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "PACKED_TOGETHER", 4096)
    rows = [(i, "word " * (10 + i % 300), "a") for i in range(2000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/mix")
    pieces = corpus_pipeline.pack(spark, spark.read.parquet(f"{tmp_path}/mix"), "").orderBy("sequence_id").collect()
    highest = -1
    for p in pieces:
        highest = max(highest, p.doc_id)
        assert p.doc_id > highest - 300
    assert {p.doc_id for p in pieces} == set(range(2000))


@pytest.mark.parametrize("rows", [[], [(1, FOX, "en", "a", 3, "x", 0.5), (1, FOX, "en", "a", 3, "x", 0.5), (2, None, "en", "a", 0, "x", 0.5), (None, "", None, None, None, None, None)]])
def test_every_stage_takes_odd_rows_and_clashing_columns(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, score double")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, "")
        out.write.parquet(f"{tmp_path}/{i}")
        if stage is not corpus_pipeline.pack:
            assert out.columns == docs.columns
            docs = spark.read.parquet(f"{tmp_path}/{i}")


def test_the_whole_pipeline_packs_documents(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001).collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert pieces and {p.doc_id for p in pieces} <= ids and max(p.offset + p.length for p in pieces) <= 2048
