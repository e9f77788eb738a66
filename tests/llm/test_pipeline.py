"""Tests that each pipeline stage applies its filter and the remaining documents are packed in full."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rainlane.llm import jobs
from rainlane.llm.frames import store
from rainlane.operators.frames import create_literal_df
from rainlane.sources.folders import Folder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    read_rows,
    with_conflicting_columns,
)


def test_each_stage_drops_expected_documents(spark, sample_tables):
    quality = dict(read_rows(sample_tables, "labels", "doc_id", "quality"))
    rows = read_rows(sample_tables, "documents", "doc_id", "text", "lang")
    source_text = next(
        text
        for key, text, lang in rows
        if quality.get(key) and lang == "en" and len(text) > 3000
    )
    # Synthetic documents: a unique text, one in an unknown script, junk, an exact duplicate and a near-duplicate.
    text = " ".join(reversed(source_text.split()))
    synthetic_texts = [
        text + "\n",
        "σοφία λόγος " * 50,
        "$$$ ".join(text.split()),
        text,
        replace_random_words(text, 1, 3),
    ]
    rows += [(doc_id, text, None) for doc_id, text in enumerate(synthetic_texts, -5)]
    docs_df = with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string, lang string")
    )
    for dropped_id, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], -4):
        output_df = store(stage(spark, docs_df, sample_tables))
        assert output_df.dtypes == docs_df.dtypes
        assert sorted(
            row.doc_id for row in output_df.filter("doc_id < 0").collect()
        ) == [-5, *range(dropped_id + 1, 0)]
        docs_df = output_df
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, sample_tables)
    assert packed_df.select("doc_id").distinct().count() == docs_df.count()
    ids = np.frombuffer(
        b"".join(
            row.ids for row in packed_df.filter("doc_id = -5").sort("start").collect()
        ),
        "<u4",
    )
    assert ids.tolist() == [
        *Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
        .encode(text)
        .ids,
        2,
    ]


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    packed_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, odd_corpus).filter("start = 0").collect()
    ]
    assert packed_ids.count(10) == 2 and packed_ids.count(None) == 1
    assert (
        {12}
        <= set(packed_ids)
        <= {row[0] for row in EDGE_CASE_ROWS["documents"]} - {1, 2, 3, 4, 13}
    )


def test_intermediate_tables_are_cleaned_up_between_stages(
    spark, odd_corpus, tmp_path, monkeypatch
):
    files, exists_by_stage = [], []

    def stub_stage(spark, docs_df, sf_dir):
        intermediate_df = store(docs_df.selectExpr("1 AS length"))
        files.extend(
            df.inputFiles()[0].rpartition("/") for df in (docs_df, intermediate_df)
        )
        exists_by_stage.append(
            [Folder(spark, directory).has(name) for directory, _, name in files[1:]]
        )
        return intermediate_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", stub_stage)] * 3)
    corpus_pipeline.main(["--input", odd_corpus, "--output", str(tmp_path)])
    assert exists_by_stage == [
        [True],
        [False, True, True],
        [False, False, False, True, True],
    ]
    assert spark.read.parquet(str(tmp_path / "sequences.parquet")).count() == len(
        EDGE_CASE_ROWS["documents"]
    )


def test_empty_input_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
