"""Multi-pass operators return the same rows when shuffle output is lost mid-job."""

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_near_duplicates,
    brute_force_components,
)
from tests.outages import losing_shuffles
from wardline.llm.jaccard import jaccard_components
from wardline.llm.substrings import remove_duplicate_substrings


def test_jaccard_join_recovers_from_shuffle_loss(spark):
    rows = generate_near_duplicates(seed=7)
    with losing_shuffles(spark):
        actual = collect_sorted_rows(
            jaccard_components(make_documents_df(spark, rows), cell_shingles=5000)
        )
    assert actual == brute_force_components(rows, 5, 80)


def test_substring_dedup_recovers_from_shuffle_loss(spark):
    docs_df = make_documents_df(spark, generate_near_duplicates(seed=7))
    columns = ("doc_id", "n_removed", "kept_text")
    with losing_shuffles(spark):
        actual = collect_sorted_rows(remove_duplicate_substrings(docs_df), *columns)
    assert actual == collect_sorted_rows(remove_duplicate_substrings(docs_df), *columns)
