"""Byte-level byte-pair encoding (BPE) and decoding of a text column.

A token sequence is the BPE encoding of a text if and only if every adjacent pair is compatible,
meaning that running BPE on the pair's bytes returns the same two tokens. The encoder therefore does
not apply merges to the text. It greedily takes the longest token at each position, using the trie
of an Aho-Corasick automaton, and backtracks to shorter tokens when a pair is incompatible. No
position is entered twice, so the running time is linear in the text length.
"""

from __future__ import annotations

import base64
import math
import os
import string
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, size

from wardline.llm.arrays import RaggedArray, distinct, lengths_to_offsets
from wardline.llm.frames import annotate, text_of

# Pre-tokenizes into separately encoded pieces: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Per-task LRU cache sizes. The larger is for encoded pieces. The smaller is for multi-piece words
# and token pairs, which are cheaper to recompute.
MAX_CACHE_ENTRIES = 1 << 18
MAX_SHORT_CACHE_ENTRIES = 1 << 16

_BYTES = [bytes([byte]) for byte in range(256)]
_PUNCTUATION = string.punctuation.encode()
# ASCII alphanumerics are class 3, punctuation is class 2 and whitespace is class 1. A piece never
# continues into a lower class. All other bytes are class 0 and do not imply a boundary.
_BYTE_CLASSES = np.array(
    [
        3 * byte.isalnum() + 2 * (byte in _PUNCTUATION) + byte.isspace()
        for byte in _BYTES
    ],
    np.uint8,
)

Ranks = dict[bytes, int]
# (rank, left token, right token)
_Merge = tuple[float, str, str]


def read_ranks(path: str | Path | None = None) -> Ranks:
    """Read a file with one base64 token and its rank per line, from TOKENIZER_DIR by default."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS)
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add a `token_ids` column encoding the full `text`, without special tokens.

    Null or empty text yields no tokens. All rows, including duplicates, and all other columns are
    preserved. An existing `token_ids` column is replaced.
    """
    return annotate(docs, text_of(), "token_ids array<int>", _Encoder(ranks))


def decode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Truncated input may give invalid UTF-8.

    The result is empty for a null or empty list, and null if any id is null or out of vocabulary.
    """
    ids = coalesce(col("token_ids").cast("array<int>"), array())
    return annotate(docs, ids, "decoded binary", _Decoder(ranks), size=size(ids) * 4)


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Apply `encode` and then `decode` in one Python worker instead of two."""
    encoder = _Encoder(ranks)
    decoder = _Decoder(ranks)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        (ids,) = encoder(texts)
        return [ids, *decoder(ids)]

    return annotate(
        docs, text_of(), "token_ids array<int>, decoded binary", encode_and_decode
    )


class _Decoder:
    """Decodes arrays of token id lists."""

    def __init__(self, ranks: Ranks) -> None:
        self._ids = pa.array(ranks.values(), pa.int32())
        self._tokens = pa.array(ranks.keys(), pa.binary())

    def __call__(self, id_lists: pa.ListArray) -> list[pa.Array]:
        tokens = self._tokens.take(pc.index_in(id_lists.flatten(), self._ids))
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return [pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")]


class _Encoder:
    """Encodes arrays of texts. Tokens are stored as Latin-1 strings, one character per byte."""

    def __init__(self, ranks: Ranks) -> None:
        if any(byte not in ranks for byte in _BYTES):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._last_merges = {
            token: merge for token in self._ranks if (merge := self._last_merge(token))
        }

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """Split texts into words at guaranteed piece boundaries and encode each distinct word once."""
        text_bytes = RaggedArray.of_bytes(texts)
        classes = _BYTE_CLASSES[text_bytes.values]
        word_ends = np.flatnonzero((classes[1:] < classes[:-1]) & (classes[1:] > 0)) + 1
        word_offsets = distinct(np.append(word_ends, text_bytes.offsets))
        words = (
            RaggedArray(text_bytes.values, word_offsets).to_binary().dictionary_encode()
        )
        packed = list(
            map(self._word_ids, words.dictionary.to_numpy(zero_copy_only=False))
        )
        id_offsets = lengths_to_offsets(list(map(len, packed))) // 4
        ids = RaggedArray(np.frombuffer(b"".join(packed), "<i4"), id_offsets).take(
            words.indices.to_numpy()
        )
        return [
            RaggedArray(
                ids.values,
                ids.offsets[np.searchsorted(word_offsets, text_bytes.offsets)],
            ).to_lists()
        ]

    @cached_property
    def _word_ids(self) -> Callable[[bytes], bytes]:
        """A function that encodes a word as token ids, packed as little-endian integers."""
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        packed_ids = {
            token: rank.to_bytes(4, "little") for token, rank in self._ranks.items()
        }

        @lru_cache(MAX_CACHE_ENTRIES)
        def encode_piece(piece: bytes) -> bytes:
            return b"".join(map(packed_ids.get, self._tokens(piece.decode("latin-1"))))

        @lru_cache(MAX_SHORT_CACHE_ENTRIES)
        def split_and_encode(word: bytes) -> bytes:
            return b"".join(
                [encode_piece(piece.encode()) for piece in pretokenize(word.decode())]
            )

        def encode_word(word: bytes) -> bytes:
            return (
                encode_piece(word)
                if word.removeprefix(b" ").isalpha()
                else split_and_encode(word)
            )

        return encode_word

    @cached_property
    def _longest(self) -> Callable[[str, int], str]:
        """A function that finds the longest token starting at a given position in a piece."""
        ranks = self._ranks
        max_token_length = max(map(len, self._ranks))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in ranks:
            automaton.add_word(token)
        longest_prefix_length = automaton.longest_prefix

        def find_longest_token(piece: str, pos: int) -> str:
            lookahead = piece[pos : pos + max_token_length]
            token = lookahead[: longest_prefix_length(lookahead)]
            while token not in ranks:
                token = token[:-1]
            return token

        return find_longest_token

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """Each token's longest proper prefix in the vocabulary; empty for single-byte tokens."""
        prefixes = {}
        for token in self._ranks:
            prefix = token[:-1]
            while prefix and prefix not in self._ranks:
                prefix = prefix[:-1]
            prefixes[token] = prefix
        return prefixes

    @cached_property
    def _compatible(self) -> Callable[[str, str], bool]:
        return lru_cache(MAX_SHORT_CACHE_ENTRIES)(self._stay_apart)

    def _tokens(self, piece: str) -> list[str]:
        if piece in self._ranks:
            return [piece]
        find_longest_token = self._longest
        is_compatible = self._compatible
        prefixes = self._shorter
        # Each prefix has a unique encoding, so a position is never revisited after backtracking.
        tokens = [""]
        pos = 0
        token = find_longest_token(piece, 0)
        while token is not None:
            if not token:
                pos -= len(tokens[-1])
                token = prefixes[tokens.pop()]
            elif is_compatible(tokens[-1], token):
                tokens.append(token)
                pos += len(token)
                token = find_longest_token(piece, pos) if pos < len(piece) else None
            else:
                token = prefixes[token]
        return tokens[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes `left + right` as these two tokens. `left` may be empty.

        Undoes the tokens' merges in reverse order. At every step, the two subtokens at the boundary
        must not have a merge that precedes the one just undone. Ties go to the leftmost merge.
        """
        merges = self._last_merges
        get_rank = self._ranks.get
        inf = math.inf
        left_merge = merges.get(left)
        right_merge = merges.get(right)
        if right_merge and not left:
            return True
        rank_limit = inf
        left_suffix = left
        right_prefix = right
        while left_merge and right_merge:
            if get_rank(left_suffix + right_prefix, inf) < rank_limit:
                return False
            if left_merge[0] > right_merge[0]:
                rank_limit, _, left_suffix = left_merge
                left_merge = merges.get(left_suffix)
            elif len(right_prefix) > 1:
                rank_limit = right_merge[0] + 1
                right_prefix = right_merge[1]
                right_merge = merges.get(right_prefix)
            else:
                return True
        return self._merged(left + right)[0] == ([left, right] if left else [right])

    def _last_merge(self, token: str) -> _Merge | None:
        """Return the token's final merge, or None unless BPE builds it in non-decreasing rank order."""
        tokens, merges = self._merged(token)
        if len(tokens) > 1 or any(
            previous[0] > current[0] for previous, current in pairwise(merges)
        ):
            return None
        return merges[-1] if merges else (-math.inf, "", "")

    def _merged(self, piece: str) -> tuple[list[str], list[_Merge]]:
        """Run standard BPE on `piece` and return its tokens and the merges in the order applied."""
        get_rank = self._ranks.get
        tokens = list(piece)
        merges = []
        pair_ranks = [
            get_rank(left + right, math.inf) for left, right in zip(tokens, tokens[1:])
        ]
        while (min_rank := min(pair_ranks, default=math.inf)) < math.inf:
            i = pair_ranks.index(min_rank)
            merges.append((min_rank, tokens[i], tokens[i + 1]))
            tokens[i] += tokens.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(tokens[i - 1] + tokens[i], math.inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(tokens[i] + tokens[i + 1], math.inf)
        return tokens, merges
