"""Test exact deduplication, including that only candidate duplicates are fully hashed."""

import pytest

from rainlane.llm import exact_dedup, jobs, sql
from rainlane.llm.frames import wrap_row
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, assert_same_table


def test_job_matches_reference_sql(spark, any_corpus):
    assert_same_table(
        jobs.exact_duplicates(spark, any_corpus).toArrow(),
        run_sql(sql.EXACT_DUPLICATES, any_corpus),
    )


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_keeps_one_row_per_group_and_preserves_columns(
    spark, as_if_large, filter_words
):
    duplicates = [(100 + i, f"pair {i // 2}") for i in range(200)]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS + duplicates))
    deduplicated = exact_dedup.drop_exact_duplicates(docs, filter_words)
    assert deduplicated.columns == docs.columns
    expected_ids = [
        3,
        4,
        6,
        7,
        9,
        10,
        10,
        None,
        -7,
        2**62,
        11,
        12,
        13,
        *range(100, 300, 2),
    ]
    assert_same_rows(
        deduplicated.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in expected_ids],
    )
    marked = exact_dedup.mark_exact_duplicates(docs, filter_words)
    assert_same_rows(
        marked.filter("kept").select("doc_id", "lane"),
        [(doc_id, "extra") for doc_id in expected_ids],
    )


def test_fully_hashes_only_texts_with_matching_length_and_prefix(spark):
    base_text = generate_text(1, 100)
    docs = documents(
        spark,
        [
            (1, base_text + "a"),
            (2, base_text + " b"),
            (3, "c" + base_text),
            (4, base_text + "de"),
        ],
    )
    hashed = exact_dedup._with_full_hash(docs, wrap_row(docs), exact_dedup.FILTER_WORDS)
    assert_same_rows(
        hashed.filter("full_hash IS NOT NULL").select("row.doc_id"), [(1,), (2,)]
    )


def test_keeps_unique_text_that_shares_id_with_duplicate(spark):
    docs = documents(
        spark,
        [
            (1, "same"),
            (2, "same"),
            (2, "another"),
            (None, "same"),
            (None, "a third one"),
        ],
    )
    assert_same_rows(
        exact_dedup.drop_exact_duplicates(docs),
        [(1, "same"), (2, "another"), (None, "a third one")],
    )
