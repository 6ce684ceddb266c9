"""Remove passages duplicated from an earlier document, using fixed-size blocks as anchors.

1. Index: split each document into non-overlapping blocks of half a window. Every window in the
   document fully contains at least one block.
2. Probe: look up every block-length n-gram in the block index. Most have no match, so the
   surrounding text needs no further comparison.
3. Extend: expand each matching n-gram and its block to every full window that contains them. A
   window is a confirmed duplicate if an earlier document produced the same window. Confirmed
   windows are merged into maximal duplicate spans.

Matches are extended by hash rather than pairwise, so a block shared by millions of documents
costs one step per document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardline.llm.arrays import (
    RaggedArray,
    distinct,
    find_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from wardline.llm.shards import (
    Records,
    Shards,
    hashes_to_addresses,
    combine_addresses,
    split_addresses,
)
from wardline.llm.shingles import pair_hashes, hash_ngrams, hash_words

_OUTPUT_FIELDS = (
    "n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long, source_id: long>>, kept_text string"
)
_MAX_ID_SENTINEL = np.iinfo(np.int64).max


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Adds `n_words`, `n_removed`, `repeats` and `kept_text`. Each entry in `repeats` is a maximal
    span [`start`, `end`) of removed words, with the id of the earliest document containing its
    first window. Remaining text keeps its original whitespace. Words are compared without
    normalisation, and windows are matched against the input text. Matching uses 64-bit hashes in
    buckets of about a million, giving a false positive rate of about 1 in 10^13.

    Null text has no words and stays null; text shorter than a window is unchanged. Duplicates
    within a text or between rows with the same id are not removed. Null ids sort last. All rows and
    other columns are preserved; existing columns with the four output names are replaced.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    added_schema = StructType.fromDDL(_OUTPUT_FIELDS)
    input_df = docs.drop(*added_schema.names)
    # Rename passthrough columns by position to avoid collisions with internal columns.
    aliases = [
        name if name == "text" else f"_{i}" for i, name in enumerate(input_df.columns)
    ]
    aliased_df = input_df.select("*", col("doc_id").cast("long")).toDF(
        *aliases, "doc_id"
    )
    shards = Shards.of(aliased_df.withColumn("text", col("text").cast("string")))
    search = _AnchorSearch(window, shards.count)

    probes = shards.ask(search.blocks_and_probes, "code int, is_block boolean")
    hits = shards.answer(probes, _find_block_matches, "code int")
    candidates = shards.ask(
        search.extend_hits, "key long, first_id long, again boolean", hits
    )
    duplicates = shards.answer(
        candidates, _find_duplicate_windows, "key long, first_id long"
    )
    result = shards.each(
        search.cut,
        StructType(shards.rows.schema.fields + added_schema.fields),
        duplicates,
    )
    return result.select(*aliases, *added_schema.names).toDF(
        *input_df.columns, *added_schema.names
    )


@dataclass(frozen=True)
class _AnchorSearch:
    """The three passes run on each document shard: index and probe, extend, and remove."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """Window length minus block length, in words."""
        return self.window - self.block

    def blocks_and_probes(self, docs: pa.Table, _: Records) -> Records:
        ngrams = hash_ngrams(_hash_document_words(docs), self.block)
        addresses = hashes_to_addresses(ngrams.values, self.buckets)
        is_aligned = ngrams.positions() % self.block == 0
        blocks, counts = np.unique(addresses[is_aligned], return_counts=True)
        probes = distinct(np.append(addresses[~is_aligned], blocks[counts > 1]))
        is_block = np.repeat([True, False], [len(blocks), len(probes)])
        return {**split_addresses(np.append(blocks, probes)), "is_block": is_block}

    def extend_hits(self, docs: pa.Table, hits: Records) -> Records:
        ngrams = hash_ngrams(_hash_document_words(docs), self.block)
        hit_idx, _ = find_hashes(
            distinct(combine_addresses(hits)),
            hashes_to_addresses(ngrams.values, self.buckets),
        )
        cumulative_hits = lengths_to_offsets(
            np.bincount(hit_idx, minlength=len(ngrams.values))
        )
        starts = self._window_starts(ngrams)
        starts = starts[
            cumulative_hits[starts + self.reach + 1] > cumulative_hits[starts]
        ]

        heads = ngrams.values[starts]
        tails = ngrams.values[starts + self.reach]
        keys, first_idx, counts = np.unique(
            pair_hashes(heads, tails), return_index=True, return_counts=True
        )
        return {
            "bucket": (
                pair_hashes(tails[first_idx], heads[first_idx]) % self.buckets
            ).astype(np.int32),
            "key": keys.view(np.int64),
            "first_id": _ids(docs)[ngrams.rows_at(starts[first_idx])],
            "again": counts > 1,
        }

    def cut(self, docs: pa.Table, duplicates: Records) -> pa.Table:
        words = _hash_document_words(docs)
        rows, starts, source_ids = self._confirmed_windows(
            words, _ids(docs), duplicates
        )
        is_span_start = run_starts(rows) | (np.diff(starts, prepend=0) > self.window)
        is_span_end = np.roll(is_span_start, -1)
        offsets = lengths_to_offsets(
            np.bincount(rows[is_span_start], minlength=len(words))
        )
        span_starts = RaggedArray(starts[is_span_start], offsets)
        span_ends = RaggedArray(starts[is_span_end] + self.window, offsets)

        texts = docs["text"].cast(pa.binary()).to_pylist()
        for row in np.flatnonzero(span_starts.lengths):
            texts[row] = _remove_word_spans(
                texts[row], span_starts[row], span_ends[row]
            )
        spans = pa.StructArray.from_arrays(
            [span_starts.values, span_ends.values, source_ids[is_span_start]],
            ["start", "end", "source_id"],
        )
        added_columns = {
            "n_words": words.lengths,
            "n_removed": span_starts.sums(span_ends.values - span_starts.values),
            "repeats": pa.ListArray.from_arrays(offsets.astype(np.int32), spans),
            "kept_text": pa.array(texts, pa.binary()).view(pa.string()),
        }
        return pa.table({**dict(zip(docs.column_names, docs.columns)), **added_columns})

    def _confirmed_windows(
        self, words: RaggedArray, doc_ids: np.ndarray, duplicates: Records
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and source id of each window seen in an earlier document, in order."""
        ngrams = hash_ngrams(words, self.block)
        starts = self._window_starts(ngrams)
        keys = pair_hashes(
            ngrams.values[starts], ngrams.values[starts + self.reach]
        ).view(np.int64)
        order = np.argsort(duplicates["key"])
        match_idx, key_idx = find_hashes(duplicates["key"][order], keys)
        starts = starts[match_idx]
        source_ids = duplicates["first_id"][order[key_idx]]
        rows = ngrams.rows_at(starts)
        is_duplicate = doc_ids[rows] > source_ids
        return (
            rows[is_duplicate],
            (starts - ngrams.offsets[rows])[is_duplicate],
            source_ids[is_duplicate],
        )

    def _window_starts(self, ngrams: RaggedArray) -> np.ndarray:
        return concat_ranges(
            ngrams.offsets[:-1], np.maximum(ngrams.lengths - self.reach, 0)
        )


def _find_block_matches(records: Records) -> Records:
    """Find blocks that match a probe or another block, returning both sides of each match."""
    match_idx, block_idx = find_hashes(
        distinct(records["code"][records["is_block"]]), records["code"]
    )
    hit_idx = match_idx[np.bincount(block_idx)[block_idx] > 1]
    return {"shard": records["shard"][hit_idx], "code": records["code"][hit_idx]}


def _find_duplicate_windows(records: Records) -> Records:
    """Return each window's earliest document id for every shard that may hold a later duplicate."""
    keys, window_idx = np.unique(records["key"], return_inverse=True)
    first_ids = np.full(len(keys), _MAX_ID_SENTINEL)
    np.minimum.at(first_ids, window_idx, records["first_id"])
    may_have_duplicate = records["again"] | (
        records["first_id"] > first_ids[window_idx]
    )
    return {
        "shard": records["shard"][may_have_duplicate],
        "key": records["key"][may_have_duplicate],
        "first_id": first_ids[window_idx[may_have_duplicate]],
    }


def _hash_document_words(docs: pa.Table) -> RaggedArray:
    return hash_words(docs["text"].combine_chunks())


def _ids(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].fill_null(_MAX_ID_SENTINEL).to_numpy()


def _remove_word_spans(
    text: bytes, span_starts: np.ndarray, span_ends: np.ndarray
) -> bytes:
    """Remove the given word spans and their trailing whitespace."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_offsets = np.append(np.flatnonzero(in_word & run_starts(in_word)), len(text))
    retained_ranges = zip(
        [0, *word_offsets[span_ends]], [*word_offsets[span_starts], len(text)]
    )
    return b"".join(text[start:end] for start, end in retained_ranges).rstrip()
