"""Shards stay balanced when one hot key holds a third of the rows. All texts are synthetic."""

import random

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents_df, generate_words
from wardline.llm import shards
from wardline.llm.jaccard import jaccard_components
from wardline.llm.substrings import remove_duplicate_substrings

RNG = random.Random(0)
TEXTS = [" ".join(generate_words(RNG, 60)) for _ in range(200)]


@pytest.fixture
def docs(spark, monkeypatch):
    """Return 200 distinct texts, plus 200 copies of the first for each of ID 500 and a null ID."""
    monkeypatch.setattr(shards, "SHARD_BYTES", 20_000)
    return make_documents_df(
        spark, [*enumerate(TEXTS), *[(500, TEXTS[0]), (None, TEXTS[0])] * 200]
    )


def test_duplicate_rows_are_distributed_evenly(docs):
    sharded = shards.Shards.of(docs)
    shard_sizes = [
        count for _, count in collect_sorted_rows(sharded.rows.groupBy("shard").count())
    ]
    assert sum(shard_sizes) == 600 and max(shard_sizes) < 2 * 600 / sharded.count < 200


def test_substring_dedup_applies_to_every_duplicate_row(docs):
    assert collect_sorted_rows(
        remove_duplicate_substrings(docs), "doc_id", "n_removed"
    ) == [
        *[(None, 60)] * 200,
        *[(doc_id, 0) for doc_id in range(200)],
        *[(500, 60)] * 200,
    ]


def test_duplicate_id_is_linked_once(docs):
    linked_df = jaccard_components(docs).filter("n_links > 0")
    assert collect_sorted_rows(linked_df, "doc_id", "component_id", "n_links") == [
        (0, 0, 1),
        (500, 0, 1),
    ]
