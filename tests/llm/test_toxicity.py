"""The toxicity model learns sparse weights from labels and scores texts without truncation."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_words,
    table,
)
from wardline.llm.queries import read_table, toxicity_scores
from wardline.llm.toxicity import FtrlConfig, score_toxicity, train_toxicity

# Synthetic insult: these words are toxic only when they appear close together and in this order.
FIRST, SECOND = "grumble", "turnip"


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def generate_comment(rng, is_toxic):
    phrase = [FIRST, *generate_words(rng, rng.randrange(3) if is_toxic else 9), SECOND]
    return " ".join(
        generate_words(rng, rng.randrange(40))
        + phrase
        + generate_words(rng, rng.randrange(40))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1200)]
    rows = [(doc_id, generate_comment(rng, is_toxic)) for doc_id, is_toxic in labels]
    docs_df = make_documents_df(
        spark, [*rows, *rows[:50], (None, "x"), (2000, None), (2001, "y")]
    )
    edge_case_labels = [(None, 1), (2000, 0), (2001, None), (2002, 1), (1, 7)]
    return train_toxicity(
        docs_df,
        make_labels_df(spark, labels + labels[:50] + edge_case_labels),
        sample_rows=800,
    )


def test_learns_skip_grams_with_sparse_weights(spark, model):
    rng = random.Random(1)
    docs_df = make_documents_df(
        spark, [(doc_id, generate_comment(rng, doc_id % 2)) for doc_id in range(200)]
    )
    scores = collect_sorted_rows(score_toxicity(docs_df, model), "doc_id", "score")
    assert all((score >= 0.5) == doc_id % 2 for doc_id, score in scores)
    assert 3 <= len(model.weights) <= 30


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = "calm " * 500_000 + f"{FIRST.upper()}, {SECOND}!"
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, long_text)]
    result_df = score_toxicity(
        make_documents_df(spark, rows).withColumn("score", lit("old")), model
    )
    toxic_score, *clean_scores = [
        score for _, score in collect_sorted_rows(result_df, "doc_id", "score")
    ]
    assert (
        toxic_score > 0.5
        and len(clean_scores) == len(rows) - 1
        and all(0 < s < 0.5 for s in clean_scores)
    )
    assert_extra_columns_preserved(result_df)
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("known", [[], [(1, 0)], [(2, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, known):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, None)])
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, make_labels_df(spark, known))
    )
    assert all(0 <= score < 0.5 for (score,) in collect_sorted_rows(scored_df, "score"))


def test_sample_size_is_bounded_with_hot_key_or_duplicate_rows(spark):
    class CountingFtrlConfig(FtrlConfig):
        """Stub that reports the number of training examples as the intercept."""

        def fit(self, batches):
            yield pa.record_batch(
                {"feature": [-1], "weight": [float(sum(map(len, batches)))]}
            )

    def count_examples(rows):
        labels_df = make_labels_df(spark, [(1, 1)])
        return train_toxicity(
            make_documents_df(spark, rows),
            labels_df,
            CountingFtrlConfig(),
            sample_rows=100,
        ).intercept

    assert 60 <= count_examples([(1, f"text {i}") for i in range(3000)]) <= 140
    assert count_examples([(1, "the same text")] * 3000) == 1


def test_held_out_precision_and_recall_meet_thresholds(spark, sample_extract):
    labels_df = read_table(spark, sample_extract, "labels")
    held_out_df = (
        toxicity_scores(spark, sample_extract)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.9 * predicted_positives
        and true_positives >= 0.7 * actual_positives > 0
    )
