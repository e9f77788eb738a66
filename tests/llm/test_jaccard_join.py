"""Test that the Jaccard similarity join finds the same pairs and groups as a brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from rainlane.llm import jaccard_join, jobs, sql
from rainlane.llm.components import connected_components
from rainlane.llm.frames import store
from rainlane.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from rainlane.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, assert_same_table


def make_near_threshold_texts() -> list[str]:
    """Generate texts near the similarity threshold: prefixes across size bands, chains, variants and boilerplate."""
    words = [f"w{i}" for i in range(900)]
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    texts = [
        " ".join(words[:size])
        for size in [*range(1, 26), 36, 44, 54, 68, 84, 105, 132, 164, 205]
    ]
    texts += [
        " ".join(words[start : start + 94])
        for start in [*range(300, 600, 10), *range(601, 800, 11)]
    ]
    texts += [replace_random_words(base_text, seed, seed % 5) for seed in range(150)]
    texts += [
        f"{boilerplate} {generate_text(seed, 1 + seed % 40)}"
        for seed in range(100, 220)
    ]
    return random.Random(0).sample(texts, len(texts))


def brute_force_similar_pairs(texts, threshold, size=5):
    tokenized = [text.split() for text in texts]
    shingle_sets = [
        frozenset(
            tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
        )
        for words in tokenized
    ]
    pairs = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
    )
    return shingle_sets, [
        (a, b, float(jaccard))
        for a, b, jaccard in pairs
        if jaccard >= Fraction(str(threshold))
    ]


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def test_job_matches_reference_sql(spark, any_corpus):
    groups = jobs.near_duplicate_groups(spark, any_corpus).toArrow()
    assert_same_table(groups, run_sql(sql.NEAR_DUPLICATE_GROUPS, any_corpus))


def test_groups_match_brute_force_with_small_tiles(spark, as_if_large):
    texts = make_near_threshold_texts()
    shingle_sets, pairs = brute_force_similar_pairs(texts, 0.8)
    expected = zip(
        range(len(texts)),
        map(len, shingle_sets),
        label_connected_components(len(texts), pairs),
    )
    assert_same_rows(
        find_similar_groups(documents(spark, enumerate(texts)), tile=10_000), expected
    )


@pytest.mark.parametrize(("threshold", "size"), [(0.8, 5), (0.35, 2)])
def test_returns_each_similar_pair_of_distinct_sets_once(spark, threshold, size):
    texts = make_near_threshold_texts()
    shingle_sets, pairs = brute_force_similar_pairs(texts, threshold, size)
    set_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    result = find_similar_pairs(
        documents(spark, enumerate(texts)), threshold, size, tile=10_000
    )
    assert_same_rows(
        result.members, zip(range(len(texts)), map(len, shingle_sets), set_ids)
    )
    assert_same_rows(
        result.links, [pair for pair in pairs if {*pair[:2]} <= {*set_ids}]
    )


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, monkeypatch):
    row_counts = []
    original_compare = jaccard_join._compare

    def spy_compare(tiles, *args, **kwargs):
        row_counts.append(tiles.count())
        return original_compare(tiles, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_compare", spy_compare)
    base_text = generate_text(1, 150)
    groups = find_similar_groups(
        documents(
            spark,
            [
                (seed, replace_random_words(base_text, seed, min(seed, 2)))
                for seed in range(2000)
            ],
        )
    )
    assert_same_rows(groups.groupBy("component_id").count(), [(0, 2000)])
    assert row_counts[0] < 100


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [1, 2, 3, 4, 5, 7, 8, 9, 10, 10, None, -7, 11, 12]
    assert_same_rows(
        deduplicated.select("doc_id", "group"),
        [(doc_id, "extra") for doc_id in expected_ids],
    )


def test_long_chain_forms_one_connected_component(spark):
    edges = create_literal_df(
        spark, [*pairwise(range(300)), (400, 401), (500, 500)], "a bigint, b bigint"
    )
    sizes = (
        connected_components(edges, store).groupBy("component").count().select("count")
    )
    assert_same_rows(sizes, [(2,), (300,)])
