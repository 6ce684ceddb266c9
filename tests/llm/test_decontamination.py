"""Test detection of verbatim and reparameterised benchmark items. All questions are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words, table
from wardline.llm.decontamination import find_benchmark_matches, flag_contaminated
from wardline.llm.queries import benchmark_leaks, read_table

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to meet {3}. Then {4} walks {5} {6} more with {7}. "
    "How far did {8} walk beyond the first {9} {10}?"
)
ORIGINAL_SLOT_VALUES = "Tom 12 miles Ann Tom 3.5 miles Ann Tom 12 miles"
SLOT_VALUE_CASES = {
    ORIGINAL_SLOT_VALUES: False,
    "Priya forty km Olu Priya 1,200 km Olu Priya forty km": True,
    "Ann 7 miles Tom Ann 7 miles Tom Ann 7 miles": True,
    # Inconsistent substitutions: one original value maps to several, or two names map to one.
    "Priya 40 km Olu Ravi 9 km Olu Mei 40 km": None,
    "Priya 40 km Olu Priya 9 km Olu Priya 41 km": None,
    "Priya 40 km Olu Priya 9 hours Olu Priya 40 km": None,
    "Olu 40 km Olu Olu 9 km Olu Olu 40 km": None,
}


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_reparameterised_items_match_only_with_consistent_substitutions(spark):
    texts = [
        f"some words before. {QUESTION_TEMPLATE.format(*values.split())} and after"
        for values in SLOT_VALUE_CASES
    ]
    benchmark_df = make_benchmark_df(
        spark, [(7, QUESTION_TEMPLATE.format(*ORIGINAL_SLOT_VALUES.split()))]
    )
    matches_df = find_benchmark_matches(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "reparameterised") == [
        (doc_id, 7, reparameterised)
        for doc_id, reparameterised in enumerate(SLOT_VALUE_CASES.values())
        if reparameterised is not None
    ]


def test_matches_reparameterised_questions_with_dense_slots(spark, either_plan):
    apples_template = (
        "{} has {} apples, {} has {} apples, {} has {} apples. Who has the most?"
    )
    mean_template = "Find the mean of these values: " + "{}, " * 12
    cases = [
        (apples_template, "Tom 5 Ann 7 Bob 9", "Mei 2 Olu 8 Ravi 4"),
        ("What is {}% of {} {}?", "15 240 dollars", "20 90 euros"),
        ("Simplify {}/{} + {}/{}", "3 4 5 6", "1 2 7 9"),
        (
            "Add {} {}, {} {} and {} {} {} {}",
            "1 km 2 m 3 cm 4 mm",
            "5 kg 6 g 7 lb 8 oz",
        ),
        (
            "{} owns {} hats. " * 5,
            "Al 1 Bo 2 Cy 3 Di 4 Ed 5",
            "Fay 6 Gus 7 Hal 8 Ida 9 Jo 2",
        ),
        (mean_template, "1 2 3 4 5 6 7 8 9 10 11 1", "9 8 7 6 5 4 3 2 1 20 30 9"),
    ]
    items = [template.format(*values.split()) for template, values, _ in cases]
    texts = [
        f"before. {template.format(*values.split())} after"
        for template, _, values in cases
    ]
    texts += [
        # Partial overlaps: an item's first 13 tokens, last 13 tokens and last 12 tokens.
        "Mei has 2 apples, Olu has 8 apples, Ravi has 4 apples. Who knew?",
        "apples, Olu has 8 apples, Ravi has 4 apples. Who has the most?",
        "Olu has 8 apples, Ravi has 4 apples. Who has the most?",
        # Substitutions that are inconsistent only in slots outside every selective window.
        apples_template.format(*"Mei 2 Mei 8 Ravi 4".split()),
        mean_template.format(*range(20, 32)),
    ]
    docs = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    assert collect_sorted_rows(find_benchmark_matches(docs, benchmark_df)) == [
        *[(index, index, 1.0, True) for index in range(len(cases))],
        (6, 0, 13 / 16, True),
        (7, 0, 13 / 16, True),
    ]


@pytest.mark.parametrize("block_windows", [4_000_000, 100])
def test_verbatim_match_requires_thirteen_words_or_entire_item(spark, block_windows):
    rng = random.Random(0)
    items = [generate_words(rng, length) for length in (4, 5, 7, 8, 12, 13, 40, 150)]
    rows, expected = [], []
    for doc_id in range(200):
        item_id = doc_id % len(items)
        length = min(rng.choice([6, 12, 13, 14, 30, 150]), len(items[item_id]))
        start = rng.randrange(len(items[item_id]) - length + 1)
        passage = items[item_id][start : start + length]
        words = (
            generate_words(rng, doc_id % 5) + passage + generate_words(rng, doc_id % 3)
        )
        rows.append(
            (doc_id, rng.choice([str, str.upper, str.title])(",\n".join(words)))
        )
        if length >= min(13, len(items[item_id])) >= 5:
            expected.append((doc_id, item_id, length / len(items[item_id]), False))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    matches_df = find_benchmark_matches(
        make_documents_df(spark, rows), benchmark_df, block_windows=block_windows
    )
    assert collect_sorted_rows(matches_df) == expected


def test_handles_edge_case_rows_and_numeric_only_items(spark, large_input_plans):
    german_text = "die große straße führt zum alten fluß hinab"
    numeric_text = "1 2 3 4 5 6 7 8 9"
    benchmark_df = make_benchmark_df(
        spark,
        [
            (None, german_text),
            (None, german_text),
            (2, numeric_text),
            *enumerate(EDGE_CASE_TEXTS, 3),
        ],
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, german_text.upper()),
        (10, numeric_text),
        (10, numeric_text),
        (11, numeric_text[::-1]),
    ]
    docs = make_documents_df(spark, [*rows, (12, "word " * 200_000 + german_text)])
    assert collect_sorted_rows(
        flag_contaminated(docs, benchmark_df),
        "doc_id",
        "contaminated",
        "matches.item_id",
    ) == [
        (None, True, [None]),
        *[(doc_id, False, []) for doc_id in range(len(EDGE_CASE_TEXTS))],
        (10, True, [2]),
        (11, False, []),
        (12, True, [None]),
    ]


def test_repetitive_items_match_only_verbatim_and_in_linear_time(spark):
    def format_rows(numbers):
        return " ".join(f"row {number}" for number in numbers)

    benchmark_df = make_benchmark_df(
        spark, [(1, "0 " * 2000), (2, format_rows(range(2000)))]
    )
    texts = [
        "0 " * 200_000,
        format_rows(range(100_000)),
        format_rows(range(5000, 100_000)),
    ]
    matches_df = find_benchmark_matches(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert collect_sorted_rows(matches_df) == [(0, 1, 1.0, False), (1, 2, 1.0, False)]


def test_handles_empty_inputs(spark):
    rows = [(1, "one short line of five words")]
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
    unmatched_df = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(unmatched_df) == [(1, False, [])]


def test_sample_corpus_contamination_matches_substring_search(spark, sample_extract):
    docs, benchmark_df = (
        read_table(spark, sample_extract, name) for name in ("documents", "benchmark")
    )
    item_texts = [row.text.upper() for row in benchmark_df.collect()]
    expected = [
        (doc_id, any(item_text in text.upper() for item_text in item_texts))
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    ]
    assert (
        collect_sorted_rows(
            benchmark_leaks(spark, sample_extract), "doc_id", "contaminated"
        )
        == expected
    )
