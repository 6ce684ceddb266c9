"""Test that the backtracking BPE encoder matches tiktoken and that decoding restores the text."""

import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    table,
)
from wardline.llm import bpe
from wardline.llm.queries import read_table

# Synthetic fragments whose combinations cover every boundary type in the split pattern.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 '.-=0a字éß²",
    "  ",
    "'s",
    "'LL",
    "the",
    "ing",
    "123",
]
FRAGMENTS += [
    "\N{GRINNING FACE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|>",
    "привет",
    "\0",
]


@pytest.mark.parametrize("file", [bpe.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, sample_extract, file):
    ranks = bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"]) / file)
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "a" * 20_001, "=" * 777, " " * 500]
    texts.append("".join(rng.choices("eth", k=20_000)))
    texts += [
        row.text for row in read_table(spark, sample_extract, "documents").take(100)
    ]
    docs = make_documents_df(spark, [*enumerate(texts), (0, texts[0]), (None, "x")])
    encoded_df = bpe.encode(docs.withColumn("token_ids", lit("old")), ranks)
    actual = (
        bpe.decode(encoded_df, ranks).select("text", "token_ids", "decoded").collect()
    )

    reference_encoder = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert len(actual) == len(texts) + 2
    for text, token_ids, decoded in actual:
        assert token_ids == reference_encoder.encode_ordinary(text or ""), repr(text)
        assert decoded == (text or "").encode()


def test_unknown_ids_decode_to_null_and_null_arrays_to_empty_bytes(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    token_id_lists = [None, [], [104, 195], [104, 256], [-1], [None]]
    tokens_df = table(
        spark,
        enumerate(token_id_lists),
        doc_id=pa.int64(),
        token_ids=pa.list_(pa.int64()),
    )
    decoded_df = bpe.decode(tokens_df, ranks)
    assert dict(collect_sorted_rows(decoded_df, "doc_id", "decoded")) == dict(
        enumerate([b"", b"", b"h\xc3", None, None, None])
    )
    assert_extra_columns_preserved(decoded_df)
    assert bpe.decode(bpe.encode(make_documents_df(spark, []), ranks), ranks).isEmpty()
    assert collect_sorted_rows(
        bpe.encode(make_documents_df(spark, [(1, None)]), ranks), "token_ids"
    ) == [([],)]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(make_documents_df(spark, []), {b"a": 0})


def test_checks_adjacent_tokens_without_remerging_bytes(monkeypatch):
    ranks = bpe.read_ranks()
    encoder = bpe._Encoder(ranks)
    rng = random.Random(1)
    # Use random words so that almost none is a single token.
    text = " ".join("".join(rng.choices("etaoins", k=12)) for _ in range(2000))
    monkeypatch.setattr(
        encoder, "_merged", lambda piece: pytest.fail(f"merged {piece!r}")
    )
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert encoder(pa.array([text]))[0].to_pylist() == [
        reference_encoder.encode_ordinary(text)
    ]


def test_token_pair_check_matches_full_merge_for_random_ranks():
    rng = random.Random(2)
    for _ in range(100):
        tokens = sorted(
            {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)}
        )
        tokens.sort(key=lambda token: len(token) + 2 * rng.random())
        ranks = {bytes([byte]): byte for byte in range(256)}
        ranks.update((token.encode(), rank) for rank, token in enumerate(tokens, 256))
        encoder = bpe._Encoder(ranks)
        for left, right in product(["a", "b", *tokens], repeat=2):
            merged, _ = encoder._merged(left + right)
            assert encoder._stay_apart(left, right) == (merged == [left, right])
