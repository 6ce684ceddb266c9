"""64-bit hashing of words and word n-grams (shingles). Words are split on ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardline.llm.arrays import (
    RaggedArray,
    distinct,
    iter_text_slices,
    lengths_to_offsets,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Tokenize `texts` and return the vocabulary and each text's words as indices into it."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]
    return encoded.dictionary, RaggedArray(encoded.indices.to_numpy()[is_word], offsets)


def hash_texts(texts: pa.Array) -> np.ndarray:
    text_bytes = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, text_bytes), np.uint64, len(text_bytes)
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash every word in each text."""
    hashes = [np.empty(0, np.uint64)]
    lengths = [np.empty(0, np.int64)]
    for vocabulary, word_ids in map(split_words, iter_text_slices(texts)):
        hashes.append(hash_texts(vocabulary)[word_ids.values])
        lengths.append(word_ids.lengths)
    return RaggedArray(
        np.concatenate(hashes), lengths_to_offsets(np.concatenate(lengths))
    )


def hash_ngrams(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every `width`-word n-gram in each row. Shorter rows produce no n-grams."""
    count = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_RATIO
        hashes += words.values[offset : offset + count]
    lengths = np.maximum(words.lengths - width + 1, 0)
    return RaggedArray(
        _mix_hashes(hashes[concat_ranges(words.offsets[:-1], lengths)]),
        lengths_to_offsets(lengths),
    )


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return _mix_hashes(first * _FIRST_MIX + second)


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct `width`-word shingles as sorted hashes, with A-Z lowercased.

    A text with fewer than `width` words becomes one shingle. A text with no words has none.
    """
    words = hash_words(pc.ascii_lower(texts))
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    ngrams = hash_ngrams(
        RaggedArray(padded, lengths_to_offsets(words.lengths + pad_lengths)), width
    )
    return RaggedArray.of_rows([distinct(row) for row in ngrams], np.uint64)


def set_digest(shingles: np.ndarray, set_size: int) -> bytes:
    """Return an order-sensitive 128-bit digest of `shingles`, seeded with `set_size`."""
    return xxhash.xxh3_128_digest(shingles.tobytes(), seed=set_size)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> 30)) * _FIRST_MIX
    hashes = (hashes ^ (hashes >> 27)) * _SECOND_MIX
    return hashes ^ (hashes >> 31)
