"""Test that the Jaccard similarity join finds the same links as a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.comparing import assert_matches_sql_definition, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    generate_near_duplicates,
    brute_force_components,
    generate_words,
)
from wardline.llm.jaccard import jaccard_components
from wardline.llm.queries import similar_documents
from wardline.llm.tiles import link_sets
from wardline.operators.sizing import materialize


@pytest.mark.parametrize(
    "width, percent, cell_shingles", [(4, 85, 1 << 19), (5, 80, 5000), (1, 50, 20_000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, cell_shingles
):
    rows = generate_near_duplicates(seed=width)
    components_df = jaccard_components(
        make_documents_df(spark, rows), width, percent / 100, cell_shingles
    )
    assert collect_sorted_rows(components_df) == brute_force_components(
        rows, width, percent
    )


@pytest.mark.parametrize("cell_shingles", [1 << 19, 1500])
def test_components_match_brute_force_without_link_counting(spark, cell_shingles):
    rows = generate_near_duplicates(seed=2)
    components_df = jaccard_components(
        make_documents_df(spark, rows), 4, 0.85, cell_shingles, count_links=False
    )
    assert collect_sorted_rows(components_df) == [
        row[:3] for row in brute_force_components(rows, 4, 85)
    ]


def test_counts_links_once_when_some_cells_are_empty(spark):
    rng = random.Random(0)
    word_lists = [generate_words(rng, 60) for _ in range(20)]
    rows = list(
        enumerate(
            " ".join(words[offset:]) for words in word_lists for offset in range(4)
        )
    )
    components_df = jaccard_components(
        make_documents_df(spark, rows), cell_shingles=200
    )
    assert collect_sorted_rows(components_df) == brute_force_components(rows, 5, 80)


def test_cluster_with_dense_core_and_outliers_matches_brute_force(spark):
    rng = random.Random(0)
    base_docs = [generate_words(rng, 150)]
    base_docs.append(base_docs[0][:135] + generate_words(rng, 15))
    word_lists = [
        apply_random_edits(rng, rng.choice(base_docs), rng.randrange(6), vocabulary=9)
        for _ in range(300)
    ]
    rows = list(enumerate(map(" ".join, word_lists)))
    components_df = jaccard_components(
        make_documents_df(spark, rows), 4, 0.85, cell_shingles=8000
    )
    assert collect_sorted_rows(components_df) == brute_force_components(rows, 4, 85)


def test_counts_clique_links_across_buckets_without_pairwise_comparison(spark):
    def fail_on_compare(tile):
        raise AssertionError("Sets of one core were compared.")

    shingle_sets = (np.delete(np.arange(1000), set_id) for set_id in range(300))
    rows = [
        (
            set_id,
            len(shingles),
            2,
            shingles.tobytes(),
            shingles[:150].tolist(),
            set_id % 3,
        )
        for set_id, shingles in enumerate(shingle_sets)
    ]
    schema = "set_id long, size long, copies long, shingles binary, keys array<long>, home long"
    sets_df = materialize(spark.createDataFrame(rows, schema))
    result_df = link_sets(
        sets_df, fail_on_compare, Fraction(85, 100), cell_shingles=20_000
    )
    assert collect_sorted_rows(result_df) == [(set_id, 0, 598) for set_id in range(300)]


def test_handles_exact_threshold_transitive_links_and_duplicate_or_null_ids(
    spark, large_input_plans
):
    words = list(dict.fromkeys(generate_words(random.Random(0), 200)))
    first, second, third = (
        " ".join(words[start : start + 17]) for start in (0, 50, 100)
    )
    rows = [
        # A similarity of 17/20 is exactly at the threshold; 17/21 is below it.
        (1, first),
        (2, f"{first} a b c"),
        (3, f"{first} d e f g"),
        # Two variants that do not match each other but are connected through a third document.
        (4, f"{second} h i"),
        (5, f"{second} j k"),
        (6, second),
        # Two variants that match neither each other nor any other document.
        (7, f"{third} l m"),
        (8, f"{third} n o"),
        (1, first),
        (1, None),
        (None, first),
    ]
    assert collect_sorted_rows(
        jaccard_components(make_documents_df(spark, rows), width=1, threshold=0.85)
    ) == [
        (1, 17, 1, 1),
        (2, 20, 1, 1),
        (3, 21, 3, 0),
        (4, 19, 4, 1),
        (5, 19, 4, 1),
        (6, 17, 4, 2),
        (7, 19, 7, 0),
        (8, 19, 8, 0),
    ]


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_sql_definition(spark, sample_extract):
    assert_matches_sql_definition(
        similar_documents(spark, sample_extract), similar_documents, sample_extract
    )
