"""An exact Jaccard similarity self-join on word shingles that uses set relations to prune work.

Shingles are ordered by ascending corpus frequency for prefix filtering: two sets can match only if
their prefixes overlap. Within a tile, the join applies both skipping techniques from Wang et al.,
"Leveraging Set Relations in Exact Set Similarity Join" (2017):

- Index-level skipping: a shingle's posting list is split into blocks by set size, each sorted by
  the shingle's position in its set. Once a position is too high to reach the threshold, the rest of
  the block is skipped.
- Answer-level skipping: a set that is similar to an earlier probe does not query the index. It
  reuses that probe's overlaps, adjusted for the few shingles added and removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit
from pyspark.sql.pandas.types import from_arrow_schema

from wardline.llm.arrays import (
    RaggedArray,
    distinct,
    find_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from wardline.llm.frames import settled, text_of
from wardline.llm.shards import (
    Records,
    Shards,
    hashes_to_addresses,
    combine_addresses,
    split_addresses,
)
from wardline.llm.shingles import set_digest, build_shingle_sets
from wardline.llm.tiles import (
    CELL_SHINGLES,
    Tile,
    as_fraction,
    connect_sets,
    min_required_overlap,
    link_sets,
)
from wardline.operators.lookups import lookup_join
from wardline.operators.sizing import materialize_with_cleanup

_ORDERED_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "twins_link": pa.bool_(),
        "shingles": pa.binary(),
        "keys": pa.list_(pa.int64()),
        "home": pa.int64(),
    }
)


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    cell_shingles: int = CELL_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their `width`-word shingle sets.

    Returns (doc_id, n_shingles, component_id, n_links): the set size, the smallest id in the
    connected component, and the number of directly linked documents. Documents link if their
    similarity is at least `threshold`. A-Z is lowercased. A text with too few words is one shingle;
    a null or wordless text has none and never links. Duplicate ids are deduplicated by keeping the
    lexicographically greatest text. Rows with a null id are dropped, and other columns are ignored.

    Sets of the same size that differ only in shingles found in no other set are equivalent, and are
    compared as one set. This includes exact duplicates, so they add no comparisons. Close members
    of a large cluster are counted without being compared; see `link_sets`. If `count_links` is
    false, `n_links` is omitted and already connected sets are not compared; see `connect_sets`.
    """
    exact_threshold = as_fraction(threshold)
    matcher = partial(_skipping_join, threshold=exact_threshold)

    def compute_components() -> DataFrame:
        ordered_sets = _build_ordered_sets(docs, width, exact_threshold)
        sets = _deduplicate_sets(ordered_sets)
        if count_links:
            return _assign_document_components(
                ordered_sets,
                sets,
                link_sets(sets, matcher, exact_threshold, cell_shingles),
            )
        components = connect_sets(sets, matcher, cell_shingles).withColumn(
            "n_links", lit(0)
        )
        return _assign_document_components(ordered_sets, sets, components).drop(
            "n_links"
        )

    return materialize_with_cleanup(docs.sparkSession, compute_components)


def _build_ordered_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    valid_docs = docs.select(
        col("doc_id").cast("long"), text_of().alias("text")
    ).dropna()
    shards = Shards.of(
        valid_docs, lambda df: df.groupBy("doc_id").agg(F.max("text").alias("text"))
    )
    ordering = _ShingleOrdering(width, threshold, shards.count)
    counts = shards.ask(ordering.count_shingles, "code int, sets int")
    shared_shingles = shards.answer(
        counts, _find_shared_shingles, "code int, level byte"
    )
    return settled(
        shards.each(
            ordering.order_sets,
            from_arrow_schema(_ORDERED_SETS_SCHEMA),
            shared_shingles,
        )
    )


def _deduplicate_sets(ordered_sets: DataFrame) -> DataFrame:
    set_columns = ("size", "twins_link", "shingles", "keys", "home")
    return settled(
        ordered_sets.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("copies"),
            *(first(name, ignorenulls=True).alias(name) for name in set_columns),
        )
    )


def _assign_document_components(
    ordered_sets: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign each document its component id and link count.

    Equivalent sets share a component if they link with each other or with any other set.
    """
    set_components = sets.join(components, "set_id", "left").selectExpr(
        "digest",
        "coalesce(component_id, if(twins_link, set_id, NULL)) AS component_id",
        "coalesce(n_links, 0) + if(twins_link, copies - 1, 0) AS n_links",
    )
    docs = ordered_sets.select("doc_id", "size", "digest")
    doc_components = lookup_join(
        docs.where("digest IS NOT NULL"), set_components, ["digest"]
    )
    return doc_components.unionByName(
        docs.where("digest IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


@dataclass(frozen=True)
class _ShingleOrdering:
    """Sorts each set's shingles into the global frequency order in two passes over a shard."""

    width: int
    threshold: Fraction
    buckets: int

    def count_shingles(self, docs: pa.Table, _: Records) -> Records:
        _, sets = self._sets(docs)
        shingles, counts = np.unique(
            hashes_to_addresses(sets.values, self.buckets), return_counts=True
        )
        return {**split_addresses(shingles), "sets": counts.astype(np.int32)}

    def order_sets(self, docs: pa.Table, shared_shingles: Records) -> pa.Table:
        """Sort each set by shingle frequency, dropping unshared shingles, which would sort first.

        A set whose prefix has only unshared shingles cannot link and gets no digest. Among
        equivalent sets, only the first stores its shingles.
        """
        doc_ids, sets = self._sets(docs)
        shared_addresses = combine_addresses(shared_shingles)
        order = np.argsort(shared_addresses)
        found, indices = find_hashes(
            shared_addresses[order], hashes_to_addresses(sets.values, self.buckets)
        )
        all_levels = np.zeros(len(sets.values), np.int8)
        all_levels[found] = shared_shingles["level"][order[indices]]

        rows, seen_digests = [], set()
        for doc_id, shingles, levels in zip(
            doc_ids, sets, RaggedArray(all_levels, sets.offsets)
        ):
            size = len(shingles)
            rows.append(row := {"doc_id": doc_id, "size": size})
            n_unshared = size - np.count_nonzero(levels)
            prefix_length = size - math.ceil(self.threshold * size) + 1
            if n_unshared >= min(prefix_length, size):
                continue
            frequency_order = np.argsort(levels, kind="stable")[n_unshared:]
            shingles = shingles[frequency_order].view(np.int64)
            levels = levels[frequency_order]
            row["digest"] = set_digest(shingles, size)
            if row["digest"] not in seen_digests:
                seen_digests.add(row["digest"])
                row["twins_link"] = len(shingles) >= min_required_overlap(
                    self.threshold, 2 * size
                )
                row["shingles"], row["keys"] = (
                    shingles.tobytes(),
                    shingles[: prefix_length - n_unshared],
                )
                # A median-frequency shingle is representative of the set's cluster: it is neither
                # a document-specific edit nor boilerplate.
                row["home"] = shingles[
                    np.searchsorted(levels, levels[len(levels) // 2])
                ]
        return pa.Table.from_pylist(rows, _ORDERED_SETS_SCHEMA)

    def _sets(self, docs: pa.Table) -> tuple[list[int], RaggedArray]:
        docs = docs.filter(run_starts(docs["doc_id"].to_numpy()))
        return docs["doc_id"].to_pylist(), build_shingle_sets(
            docs["text"].combine_chunks(), self.width
        )


def _find_shared_shingles(records: Records) -> Records:
    """Return the shingles in more than one set, with log2 of their document frequency as `level`."""
    _, shingle_ids = np.unique(records["code"], return_inverse=True)
    levels = np.log2(np.bincount(shingle_ids, records["sets"])).astype(np.int8)[
        shingle_ids
    ]
    is_shared = levels > 0
    return {
        "shard": records["shard"][is_shared],
        "code": records["code"][is_shared],
        "level": levels[is_shared],
    }


def _skipping_join(tile: Tile, threshold: Fraction) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's matches, smallest set first, reusing the last index lookup when similar."""
    index = _BlockIndex(tile, threshold)
    inverted_index = _build_inverted_index(tile)
    cached_probe = None
    for probe in tile.probes[np.argsort(tile.sizes[tile.probes], kind="stable")]:
        matches = cached_probe.derive(probe, inverted_index) if cached_probe else None
        if matches is None:
            cached_probe = _CachedProbe(tile, threshold, probe, index.candidates(probe))
            matches = cached_probe.partners
        yield probe, matches


def _build_inverted_index(tile: Tile) -> RaggedArray:
    """Map each shingle in the tile to the indexed sets that contain it."""
    entries = tile.shingles.take(tile.indexed)
    set_indices = tile.indexed[entries.row_numbers()][np.argsort(entries.values)]
    return RaggedArray(
        set_indices,
        lengths_to_offsets(np.bincount(entries.values, minlength=tile.vocabulary)),
    )


class _BlockIndex:
    """An inverted index of prefix shingles, sorted by shingle, set size and position."""

    def __init__(self, tile: Tile, threshold: Fraction) -> None:
        self._tile, self._threshold = tile, threshold
        self._unshared = tile.sizes - tile.shingles.lengths
        entries = tile.keys.take(tile.indexed)
        set_indices = tile.indexed[entries.row_numbers()]
        positions = entries.positions() + self._unshared[set_indices]
        order = np.lexsort((positions, tile.sizes[set_indices], entries.values))
        self._owners = set_indices[order]
        keys = entries.values[order]
        sizes = tile.sizes[self._owners]

        is_block_start = run_starts(keys) | run_starts(sizes)
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_keys = keys[is_block_start]
        self._block_sizes = sizes[is_block_start]
        self._block_and_position = (np.cumsum(is_block_start) - 1) << 32 | positions[
            order
        ]

    def candidates(self, probe: int) -> np.ndarray:
        """Return the sets that pass the prefix and positional filters for `probe`."""
        keys = self._tile.keys[probe]
        size = self._tile.sizes[probe]
        first_blocks = np.searchsorted(self._block_keys, keys)
        block_counts = (
            np.searchsorted(self._block_keys, keys, side="right") - first_blocks
        )
        blocks = concat_ranges(first_blocks, block_counts)
        probe_positions = np.repeat(
            np.arange(len(keys)) + self._unshared[probe], block_counts
        )

        min_overlaps = min_required_overlap(
            self._threshold, size + self._block_sizes[blocks]
        )
        max_positions = self._block_sizes[blocks] - min_overlaps
        is_eligible = (probe_positions <= size - min_overlaps) & (max_positions >= 0)
        blocks = blocks[is_eligible]
        max_positions = max_positions[is_eligible]
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._block_and_position, blocks << 32 | max_positions, side="right"
        )
        return distinct(self._owners[concat_ranges(starts, ends - starts)])


class _CachedProbe:
    """Caches one probe's overlaps so that matches for similar sets can be derived incrementally."""

    def __init__(
        self, tile: Tile, threshold: Fraction, probe: int, candidates: np.ndarray
    ) -> None:
        self._tile = tile
        self._threshold = threshold
        self._own = probe
        self._overlaps = np.full(len(tile.ids), -1)
        self.partners = self._reaching(
            probe, candidates, self._overlaps_with(candidates)
        )

    def derive(self, probe: int, inverted_index: RaggedArray) -> np.ndarray | None:
        """Return the probe's matches, or None if it differs from the cached set by over half its size.

        The probe must be no smaller than the cached set, so it needs at least as much overlap with
        any other set. Each match therefore also matches the cached set or has an added shingle.
        """
        cached = self._tile.shingles[self._own]
        current = self._tile.shingles[probe]
        added = current[~np.isin(current, cached)]
        removed = cached[~np.isin(cached, current)]
        if 2 * (len(added) + len(removed)) > len(current):
            return None
        added_counts, removed_counts = (
            np.bincount(
                inverted_index.take(shingles).values, minlength=len(self._overlaps)
            )
            for shingles in (added, removed)
        )
        candidates = distinct(np.append(self.partners, np.flatnonzero(added_counts)))
        overlaps = (
            self._overlaps_with(candidates)
            + (added_counts - removed_counts)[candidates]
        )
        return self._reaching(probe, candidates, overlaps)

    def _overlaps_with(self, candidates: np.ndarray) -> np.ndarray:
        uncached = candidates[self._overlaps[candidates] < 0]
        if len(uncached):
            self._overlaps[uncached] = self._tile.overlaps(self._own, uncached)
        return self._overlaps[candidates]

    def _reaching(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        sizes = self._tile.sizes
        return candidates[
            overlaps
            >= min_required_overlap(self._threshold, sizes[probe] + sizes[candidates])
        ]
