"""Anchor-based substring deduplication matches a brute-force sliding-window search."""

import math
import random

import pytest
from pyspark.sql.functions import expr, lit

from tests.comparing import assert_matches_sql_definition, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_near_duplicates,
    generate_words,
    split_words,
)
from wardline.llm.queries import repeated_passages
from wardline.llm.substrings import remove_duplicate_substrings


def brute_force_substring_dedup(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            pos
            for pos, ngram in enumerate_ngrams(words)
            if first_doc_ids.get(ngram, math.inf) < doc_id
        ]
        removed_positions = {pos + offset for pos in starts for offset in range(window)}
        yield doc_id, len(words), len(removed_positions), [
            w for pos, w in enumerate(words) if pos not in removed_positions
        ]


@pytest.mark.parametrize("window", [1, 7, 8, 50])
def test_retained_words_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = generate_near_duplicates(seed=window)
    # A tiny vocabulary produces many overlapping matches at every offset.
    rows += [
        (1000 + i, " ".join(generate_words(rng, 60, vocabulary=3))) for i in range(40)
    ]
    passage = generate_words(rng, 50, vocabulary=10**6)
    for i in range(30):
        words = generate_words(rng, i) + passage[: 50 - i % 2] + generate_words(rng, 3)
        rows.append((2000 + i, " ".join(words)))
    result_df = remove_duplicate_substrings(make_documents_df(spark, rows), window)
    actual = collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_removed", "kept_text"
    )
    expected = sorted(brute_force_substring_dedup(rows, window))
    assert [(*row[:3], split_words(row[3])) for row in actual] == expected


def test_reports_spans_and_handles_whitespace_duplicates_and_null_ids(spark):
    rows = [
        (1, "a b c d a b c d "),
        (1, "a b c d a b c d "),
        (2, "x\n\na b\tc d  y\nz b c d"),
        (3, None),
        (None, "y z b q"),
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows).withColumn("n_words", lit("old")), window=3
    )
    spans = expr("flatten(transform(repeats, r -> array(r.start, r.end, r.source_id)))")
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "kept_text", spans) == [
        (None, 4, "q", [0, 3, 2]),
        (1, 8, "a b c d a b c d ", []),
        (1, 8, "a b c d a b c d ", []),
        (2, 10, "x\n\ny\nz", [1, 5, 1, 7, 10, 1]),
        (3, 0, None, []),
    ]
    assert_extra_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_text_shuffle_is_reused_across_all_three_passes(spark, sample_extract, capsys):
    result_df = repeated_passages(spark, sample_extract)
    assert_matches_sql_definition(result_df, repeated_passages, sample_extract)
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1
