"""MinHash fingerprinting and near-duplicate detection with locality-sensitive hashing (LSH)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    octet_length,
    size,
    struct,
    xxhash64,
    zip_with,
)

from wardline.llm.arrays import RaggedArray, distinct, concat_ranges, slice_by_size
from wardline.llm.frames import annotate, settled, text_of
from wardline.llm.shingles import pair_hashes, set_digest, build_shingle_sets
from wardline.llm.tiles import (
    CELL_SHINGLES,
    Matcher,
    Tile,
    as_fraction,
    connect_sets,
    min_required_overlap,
)
from wardline.operators.lookups import lookup_join
from wardline.operators.sizing import materialize_with_cleanup

# Permute shingles in batches of this size so that they stay in the CPU cache.
_CACHED_SHINGLES = 1 << 14


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures of `width`-word shingles using `bands` * `rows` permutations.

    With the defaults, two sets of similarity 0.8 share a band with probability 0.99993.
    """

    width: int = 5
    bands: int = 24
    rows: int = 5
    seed: int = 0

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return each set's minimum 32-bit hash per permutation; all bits are set if it is empty.

        Each permutation takes the high 32 bits of (a * x + b) mod 2^64, a strongly universal hash
        family for 32-bit x (Dietzfelbinger, 1996).
        """
        num_perm = self.bands * self.rows
        random_values = [
            xxhash.xxh3_64_intdigest(str(n).encode(), self.seed)
            for n in range(2 * num_perm)
        ]
        coefficients = np.array(random_values, np.uint64).reshape(num_perm, 2)
        min_hashes = np.full((num_perm, len(shingle_sets)), np.iinfo(np.uint64).max)
        non_empty = np.flatnonzero(shingle_sets.lengths)
        for batch_slice in slice_by_size(
            shingle_sets.lengths[non_empty], _CACHED_SHINGLES
        ):
            rows = non_empty[batch_slice]
            batch = shingle_sets.take(rows)
            keys = batch.values >> 32
            starts = batch.offsets[:-1]
            permuted = np.empty_like(keys)
            for minima, (a, b) in zip(min_hashes, coefficients):
                np.multiply(keys, a, out=permuted)
                permuted += b
                minima[rows] = np.minimum.reduceat(permuted, starts)
        return (min_hashes.T >> 32).astype(np.uint32, order="C")

    def band_hashes(self, signatures: np.ndarray) -> np.ndarray:
        by_band = signatures.reshape(len(signatures), self.bands, self.rows).astype(
            np.uint64
        )
        band_ids = np.arange(self.bands, dtype=np.uint64)
        return reduce(pair_hashes, np.moveaxis(by_band, 2, 0), band_ids).view(np.int64)


def fingerprint(
    docs: DataFrame, columns: Sequence[str] = ("text",), hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Add each text column's MinHash as `<column>_signature` and, hex-encoded, as `<column>_hex`.

    Uses the full text with A-Z lowercased; text shorter than the shingle width is one shingle.
    Null, empty and whitespace-only texts share one fingerprint. All rows, including duplicates,
    and other columns are preserved; existing output columns are overwritten.
    """

    def compute_signatures(texts: pa.StructArray) -> Iterator[pa.Array]:
        for column in texts.flatten():
            signatures = hasher.signatures(build_shingle_sets(column, hasher.width))
            yield _to_list_array(signatures.view(np.int32))
            yield pa.array([row.tobytes().hex() for row in signatures.astype(">u4")])

    texts = list(map(text_of, columns))
    fields = ", ".join(
        f"{name}_signature array<int>, {name}_hex string" for name in columns
    )
    return annotate(
        docs, struct(*texts), fields, compute_signatures, sum(map(octet_length, texts))
    )


def estimate_jaccard(signature: Column | str, other: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two signatures match."""
    matches = array_remove(zip_with(signature, other, lambda a, b: a == b), False)
    return size(matches) / size(signature)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    hasher: MinHasher = MinHasher(),
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return (doc_id, cluster_id), labelling each connected component with its smallest id.

    Documents that share a band are linked as near duplicates if the exact Jaccard similarity of
    their shingles is at least `threshold`. Large LSH buckets are never skipped. A null or blank
    text forms a singleton cluster. Rows are deduplicated by id, keeping the text with the highest
    hash. Rows with a null id are dropped, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), text_of().alias("text")).dropna()
    texts = texts.withColumn("version", xxhash64("text"))
    verify = partial(_verify_candidates, threshold=as_fraction(threshold))
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _cluster_texts(texts, hasher, verify, cell_shingles)
    )


def _cluster_texts(
    texts: DataFrame, hasher: MinHasher, verify: Matcher, cell_size: int
) -> DataFrame:
    members = materialize_with_cleanup(
        texts.sparkSession, lambda: _build_set_members(texts, hasher)
    )
    candidates = members.filter("keys IS NOT NULL")
    join_keys = ["doc_id", "version"]
    candidate_texts = settled(
        texts.join(candidates, join_keys).dropDuplicates(join_keys)
    )
    shingle_sets = settled(
        annotate(
            candidate_texts,
            text_of(),
            "size long, shingles binary",
            partial(_serialize_shingle_sets, hasher),
        )
        .withColumnRenamed("doc_id", "set_id")
        .drop("text")
    )
    components = shingle_sets.join(
        connect_sets(shingle_sets, verify, cell_size), "set_id"
    )
    labels = (
        members.filter("copies > 1")
        .select("digest", "doc_id")
        .union(components.select("digest", "component_id"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("cluster_id"))
    )
    return lookup_join(members.select("doc_id", "digest"), labels, ["digest"]).select(
        "doc_id", coalesce("cluster_id", "doc_id").alias("cluster_id")
    )


def _build_set_members(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return (doc_id, version, digest), plus (copies, keys, home) for each set's smallest id."""
    banded_docs = settled(
        annotate(
            texts,
            text_of(),
            "digest binary, bands array<long>",
            partial(_compute_band_hashes, hasher),
        )
        .groupBy("doc_id")
        .agg(F.max(struct("version", "digest", "bands")).alias("chosen"))
        .select("doc_id", "chosen.*")
    )
    unique_sets = settled(
        banded_docs.filter("digest IS NOT NULL")
        .groupBy("digest", "bands")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    representatives = unique_sets.select("doc_id", "copies").join(
        _find_lsh_candidates(unique_sets), "doc_id", "left"
    )
    return banded_docs.drop("bands").join(representatives, "doc_id", "left")


def _compute_band_hashes(hasher: MinHasher, texts: pa.Array) -> list[pa.Array]:
    shingle_sets = build_shingle_sets(texts, hasher.width)
    digests = [
        set_digest(shingles, len(shingles)) if len(shingles) else None
        for shingles in shingle_sets
    ]
    return [
        pa.array(digests, pa.binary()),
        _to_list_array(hasher.band_hashes(hasher.signatures(shingle_sets))),
    ]


def _serialize_shingle_sets(
    hasher: MinHasher, texts: pa.Array
) -> list[pa.Array | np.ndarray]:
    shingle_sets = build_shingle_sets(texts, hasher.width)
    return [
        shingle_sets.lengths,
        RaggedArray(
            shingle_sets.values.view(np.uint8), shingle_sets.offsets * 8
        ).to_binary(),
    ]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def _find_lsh_candidates(unique_sets: DataFrame) -> DataFrame:
    """Return (doc_id, keys, home) for each set that shares an LSH band with another.

    `keys` holds the shared bands. `home` is the most frequent band of any set it collides with, so
    that similar sets get the same `home` even when no band is common to all of them.
    """
    doc_bands = unique_sets.select("doc_id", explode("bands").alias("band"))
    bucket_sizes = doc_bands.groupBy("band").count().filter("count > 1")
    candidates = _with_max_band_priority(
        doc_bands, bucket_sizes.select("band", struct("count", "band").alias("bid"))
    )
    shared_bands = candidates.select("doc_id", "bid", explode("keys").alias("band"))
    propagated_priorities = shared_bands.groupBy("band").agg(F.max("bid").alias("bid"))
    candidates = _with_max_band_priority(
        shared_bands.drop("bid"), propagated_priorities
    )
    return candidates.selectExpr("doc_id", "keys", "bid.band AS home")


def _with_max_band_priority(doc_bands: DataFrame, priorities: DataFrame) -> DataFrame:
    """Return (doc_id, keys, bid): each document's bands in `priorities` and their max priority."""
    joined_df = lookup_join(
        doc_bands, settled(priorities), ["band"], "inner", spread_like=doc_bands
    )
    agg_exprs = collect_list("band").alias("keys"), F.max("bid").alias("bid")
    return settled(joined_df.groupBy("doc_id").agg(*agg_exprs))


def _verify_candidates(
    tile: Tile, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Verify the sets that share a band with each probe, skipping those already in its component.

    The batch size doubles on each iteration, so a probe needs only a few comparisons to join a
    large cluster.
    """
    entries = tile.keys.take(tile.indexed)
    order = np.argsort(entries.values)
    bands = entries.values[order]
    set_indices = tile.indexed[entries.row_numbers()][order]
    for probe in tile.probes:
        starts = np.searchsorted(bands, tile.keys[probe])
        counts = np.searchsorted(bands, tile.keys[probe], side="right") - starts
        pending = distinct(set_indices[concat_ranges(starts, counts)])
        batch_size = 4
        while len(pending := pending[tile.roots[pending] != tile.roots[probe]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            min_overlap = min_required_overlap(
                threshold, tile.sizes[probe] + tile.sizes[batch]
            )
            yield probe, batch[tile.overlaps(probe, batch) >= min_overlap]
