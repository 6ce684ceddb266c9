"""Test that PPM code lengths are exact and identify the language of held-out documents."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import assert_extra_columns_preserved, make_documents_df, table
from wardline.llm.language import identify_languages, train_languages
from wardline.llm.queries import document_languages, read_table


def make_labelled_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), lang=pa.string(), text=pa.string())


def reference_ppm_bits(training_texts, text, order):
    """Compute the code length of `text` in bits, byte by byte, using PPM method C with exclusions."""

    def get_context_byte_pairs(text):
        padded = b" " * order + text.encode()
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in get_context_byte_pairs(training_text)
    ):
        for offset in range(order + 1):
            counts_by_context[context[offset:]][byte] += 1
    bits = 0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[offset:]] for offset in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            excluded |= set(counts)
            if counts[byte]:
                break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 4])
def test_code_lengths_match_reference_implementation(spark, order):
    rng = random.Random(order)
    training_texts = ["".join(rng.choices("aaabbcé", k=300)) for _ in range(5)]
    texts = ["".join(rng.choices("aabcéz", k=length)) for length in (1, 2, 5, 40, 3000)]
    model = train_languages(
        make_labelled_df(spark, [(1, "x", text) for text in training_texts]), order
    )
    scored_df = identify_languages(make_documents_df(spark, enumerate(texts)), model)
    expected = [
        reference_ppm_bits(training_texts, text, order) / len(text.encode())
        for text in texts
    ]
    actual = [
        bits for _, bits in collect_sorted_rows(scored_df, "doc_id", "bits_per_byte")
    ]
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("max_grams, complete_order", [(1, 0), (4 + 16 + 64, 2)])
def test_model_at_ngram_limit_backs_off_to_complete_lower_order(
    spark, max_grams, complete_order
):
    rng = random.Random(0)
    training_text, text = (
        "".join(rng.choices("aabcd", k=length)) for length in (5000, 300)
    )
    # Leading space padding adds three n-grams to the one-byte and two-byte contexts.
    model = train_languages(
        make_labelled_df(spark, [(1, "x", training_text)]), max_grams=max_grams + 3
    )
    bits, _ = model.code_lengths(pa.array([text]))
    assert bits[0, 0] == pytest.approx(
        reference_ppm_bits([training_text], text, complete_order)
    )


def test_handles_edge_case_rows_and_tied_scores(spark):
    rows = [
        (1, "b", "ha ha"),
        (None, "a", "ha ha"),
        (3, "c", "zo zo"),
        (3, "c", "zo zo"),
    ]
    rows += [(4, None, "ha"), (5, "d", None), (6, "e", "1")]
    model = train_languages(make_labelled_df(spark, rows))
    texts = [None, "", "12 !", "HA, ha " * 200, "ha " * 50 + "zo " * 400_000]
    docs = make_documents_df(spark, [*enumerate(texts), (None, "zo"), (None, "zo")])
    result_df = identify_languages(docs.withColumn("score", lit("old")), model)
    assert collect_sorted_rows(
        result_df, "doc_id", "lang_pred", F.round("score", 1)
    ) == [
        (None, "c", 1),
        (None, "c", 1),
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "a", 0.5),
        (4, "c", 1),
    ]
    assert list(model.trees) == ["a", "b", "c"]
    assert_extra_columns_preserved(result_df)
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_language_is_undetermined_without_training_data(spark):
    result_df = identify_languages(
        make_documents_df(spark, [(1, "ha")]),
        train_languages(make_labelled_df(spark, [])),
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score", "bits_per_byte") == [
        ("und", 0, None)
    ]


def test_identifies_language_of_held_out_documents(spark, sample_extract):
    docs = read_table(spark, sample_extract, "documents")
    held_out_df = (
        document_languages(spark, sample_extract)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert count > 150 and accuracy >= 0.99


def test_remains_accurate_with_small_sample_and_model(spark, sample_extract):
    docs = read_table(spark, sample_extract, "documents")
    model = train_languages(docs, sample_bytes=30_000, max_grams=4000)
    (accuracy,) = (
        identify_languages(docs, model).selectExpr("avg(int(lang_pred = lang))").first()
    )
    assert accuracy > 0.98
