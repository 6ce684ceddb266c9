"""MinHash signatures estimate Jaccard similarity, and LSH banding finds all near duplicates."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_near_duplicates,
    generate_words,
    get_shingles,
)
from wardline.llm.minhash import fingerprint, estimate_jaccard, find_near_duplicates


def test_estimate_is_close_to_exact_jaccard_similarity(spark):
    rng = random.Random(0)
    words = generate_words(rng, 40_000)
    texts = [
        " ".join(words[:n_shared] + generate_words(rng, 40_000 - n_shared))
        for n_shared in range(0, 40_001, 8000)
    ]
    pairs_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "whole", lit(texts[-1])
    )
    signatures_df = fingerprint(pairs_df, ["text", "whole"])
    estimates = dict(
        collect_sorted_rows(
            signatures_df,
            "doc_id",
            estimate_jaccard("text_signature", "whole_signature"),
        )
    )
    *_, reference = shingle_sets = [get_shingles(text, 5) for text in texts]
    expected = [
        len(shingles & reference) / len(shingles | reference)
        for shingles in shingle_sets
    ]
    assert list(estimates.values()) == pytest.approx(expected, abs=0.12)
    assert (estimates[0], estimates[5]) == (0, 1)


def test_fingerprint_is_deterministic_and_preserves_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "X")]
    signatures_df = fingerprint(
        make_documents_df(spark, rows).withColumn("text_hex", lit(0))
    )
    fingerprints = collect_sorted_rows(signatures_df, "doc_id", "text_hex")
    by_id = dict(fingerprints)
    assert len(fingerprints) == len(rows) and len(set(fingerprints)) == len(by_id)
    assert by_id[0] == by_id[1] == by_id[2] and by_id[None] == by_id[3]
    assert len(set(by_id.values())) == 4
    corpora.assert_extra_columns_preserved(signatures_df)


@pytest.mark.parametrize("cell_shingles", [1 << 19, 2000])
def test_clusters_match_brute_force(spark, cell_shingles):
    rows = generate_near_duplicates(seed=7)
    docs_df = make_documents_df(spark, [*rows, *rows[:20], (None, rows[0][1])])
    expected = [
        (doc_id, label)
        for doc_id, _, label, _ in corpora.brute_force_components(rows, 5, 80)
    ]
    assert (
        collect_sorted_rows(find_near_duplicates(docs_df, cell_shingles=cell_shingles))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint(make_documents_df(spark, [])).isEmpty()
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
