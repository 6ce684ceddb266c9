"""Compare sets that share a key in bounded-size tasks, without materialising candidate pairs.

Similar sets share a partition key, `home`. Each partition forms one cell, or is salted into several
if it is too large. Two partitions are neighbours if any of their sets share a key, and each cell is
paired with every cell of its neighbours to form tiles. A task finds the links within one tile and
returns only the link count per set and a spanning forest. Each set is shuffled once per tile rather
than once per key or match.

`link_sets` and `connect_sets` take a materialised table:
(set_id, size, copies, shingles, keys, home).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from wardline.llm.arrays import RaggedArray
from wardline.llm.frames import settled
from wardline.operators.graphs import connected_components
from wardline.operators.lookups import lookup_join, with_group_totals

# Target number of shingles per cell. Each set counts as at least MIN_SET_LOAD shingles.
CELL_SHINGLES = 1 << 19
MIN_SET_LOAD = 256

_SHUFFLE_COLUMNS = ("set_id", "size", "copies", "shingles", "keys")
_LOAD_EXPR = f"sum(greatest(size, {MIN_SET_LOAD}))"
# Expressions selecting which cells of a neighbouring partition a set's cell is paired with.
_ALL_CELLS = "sequence(0, other_cells - 1)"
_ADJACENT_CELLS = (
    "filter(array(part - 1, part, part + 1), p -> p >= 0 AND p < other_cells)"
)
_CELLS_OUTSIDE_CORE = f"if(core IS NOT NULL AND home = other, array(), {_ALL_CELLS})"


class Tile:
    """The sets from one or two cells, indexed in `set_id` order.

    `probes` are looked up in `indexed`; in a single-cell tile both hold the same sets. Either may
    be empty. `shingles` holds each set's shingles, dictionary-encoded into [0, `vocabulary`).
    """

    def __init__(self, sets: pa.Table) -> None:
        sets = sets.sort_by("set_id")
        self.ids, self.sizes, self.copies = (
            sets[name].to_numpy() for name in ("set_id", "size", "copies")
        )
        self.keys = RaggedArray.of_lists(sets["keys"].combine_chunks())
        hashes = _unpack_shingles(sets["shingles"])
        encoded = pa.array(hashes.values).dictionary_encode()
        self.shingles = RaggedArray(encoded.indices.to_numpy(), hashes.offsets)
        self.vocabulary = len(encoded.dictionary)
        cells = sets["cell"].to_numpy()
        self.probes = np.flatnonzero(cells == sets["low"].to_numpy())
        self.indexed = np.flatnonzero(cells == sets["high"].to_numpy())
        # Union-find roots: the lowest index in each set's component, given the links found so far.
        self.roots = np.arange(len(cells))

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles the probe set shares with each candidate."""
        in_probe = np.zeros(self.vocabulary, bool)
        in_probe[self.shingles[probe]] = True
        candidate_shingles = self.shingles.take(candidates)
        return candidate_shingles.sums(in_probe[candidate_shingles.values])


# Yields each probe in a tile with its matching indexed sets, possibly including the probe itself.
# If link counts are not needed, it may skip sets already connected to the probe in `roots`.
Matcher = Callable[[Tile], Iterator[tuple[int, np.ndarray]]]


def as_fraction(threshold: float) -> Fraction:
    """Convert a Jaccard threshold to an exact fraction, removing floating-point error."""
    if not 0 < threshold <= 1:
        raise ValueError("A similarity threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def min_required_overlap(
    threshold: Fraction, total_size: np.ndarray | int
) -> np.ndarray | int:
    """Return the overlap two sets need to meet the threshold, given the sum of their sizes."""
    return -(
        -total_size
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def link_sets(
    sets: DataFrame, matcher: Matcher, threshold: Fraction, cell_shingles: int
) -> DataFrame:
    """Return (set_id, component_id, n_links) for linked sets, weighting matches by their `copies`.

    Sets close to the centroid of a large cluster are guaranteed to meet `threshold` pairwise.
    They form a core whose links are counted by aggregation in linear time. Every other pair of sets
    that shares a key is compared in exactly one tile.
    """
    assigned = _assign_cells(sets, cell_shingles)
    multi_cell = assigned.filter("cells > 1")
    single_cell = assigned.filter("cells = 1").select(*sets.columns)
    if multi_cell.select("home").isEmpty():
        forest = _link_tiles(
            assigned, _find_neighbour_partitions(assigned), _ALL_CELLS, matcher
        )
    else:
        with_cores = settled(_partition_by_core(_with_cores(multi_cell, threshold)))
        assigned = _assign_cells(
            with_cores.unionByName(single_cell, allowMissingColumns=True), cell_shingles
        )
        forest = _link_tiles(
            assigned, _find_neighbour_partitions(assigned), _CELLS_OUTSIDE_CORE, matcher
        )
        forest = forest.unionByName(_links_within_cores(with_cores))
    link_counts = forest.groupBy(col("a").alias("set_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    return _find_components(forest).join(link_counts, "set_id")


def connect_sets(sets: DataFrame, matcher: Matcher, cell_shingles: int) -> DataFrame:
    """Return the same (set_id, component_id) as `link_sets`, in linear time for a linked cluster.

    The first pass compares only cells with adjacent indices, which connects a large cluster's core.
    The second covers the remaining tiles, skipping those within a core as it is already connected.
    """
    assigned = _assign_cells(sets, cell_shingles)
    neighbours = _find_neighbour_partitions(assigned)
    forest = _link_tiles(assigned, neighbours, _ADJACENT_CELLS, matcher)
    components = _find_components(forest)
    pending_partitions = (
        neighbours.filter("greatest(cells, other_cells) > 2").select("home").distinct()
    )
    if pending_partitions.isEmpty():
        return components

    set_sizes = sets.select("set_id", "size").join(components, "set_id")
    cores = with_group_totals(set_sizes, ["component_id"], {"load": expr(_LOAD_EXPR)})
    cores = cores.filter(col("load") > cell_shingles).selectExpr(
        "set_id", "component_id AS core"
    )
    pending_sets = lookup_join(sets, pending_partitions, ["home"], "inner").join(
        cores, "set_id", "left"
    )
    assigned = _assign_cells(settled(_partition_by_core(pending_sets)), cell_shingles)
    extra_edges = _link_tiles(
        assigned, _find_neighbour_partitions(assigned), _CELLS_OUTSIDE_CORE, matcher
    )
    return _find_components(
        components.toDF("a", "b").union(extra_edges.select("a", "b"))
    )


def _find_components(forest: DataFrame) -> DataFrame:
    return connected_components(forest).toDF("set_id", "component_id")


def _assign_cells(sets: DataFrame, cell_shingles: int) -> DataFrame:
    """Add `cells`, the cell count of each set's partition, and `part`, the set's cell index."""
    cell_counts = sets.groupBy("home").agg(
        ceil(expr(_LOAD_EXPR) / cell_shingles).alias("cells")
    )
    with_counts = lookup_join(
        sets, settled(cell_counts.filter("cells > 1")), ["home"]
    ).fillna(1, ["cells"])
    return with_counts.withColumn("part", pmod(xxhash64("set_id"), "cells"))


def _find_neighbour_partitions(assigned: DataFrame) -> DataFrame:
    """Return (home, cells, other, other_cells) for partition pairs where two sets share a key."""
    exploded = assigned.select(explode("keys").alias("key"), "home", "cells")
    key_counts = exploded.groupBy(*exploded.columns).count()
    return settled(
        key_counts.join(
            key_counts.toDF("key", "other", "other_cells", "other_count"), "key"
        )
        .filter("home <> other OR least(count, other_count) > 1")
        .select("home", "cells", "other", "other_cells")
        .distinct()
    )


def _partition_by_core(sets: DataFrame) -> DataFrame:
    """Assign each `core` its own partition key."""
    return sets.withColumn("home", expr("nvl2(core, xxhash64(core), home)"))


def _with_cores(multi_cell: DataFrame, threshold: Fraction) -> DataFrame:
    """Add `core`, the largest neighbouring partition whose centroid is close to the set."""
    sample = multi_cell.filter("part = 0").selectExpr("home AS other", "shingles")
    centroids = sample.groupBy("other").applyInArrow(
        _compute_centroid, "other long, centre binary"
    )
    offers = settled(
        lookup_join(
            _find_neighbour_partitions(multi_cell), centroids, ["other"], "inner"
        ).selectExpr(
            "home",
            "explode(sequence(0, cells - 1)) AS part",
            "other",
            "other_cells",
            "centre",
        )
    )
    cogrouped = multi_cell.groupBy("home", "part").cogroup(
        offers.groupBy("home", "part")
    )
    schema = multi_cell.withColumn("core", lit(None).cast("long")).schema
    return cogrouped.applyInArrow(partial(_mark_cores, threshold), schema).drop(
        "cells", "part"
    )


def _compute_centroid(cell: pa.Table) -> pa.Table:
    """Return the shingles in most of a cell's sets. A poor centroid affects speed, not results."""
    shingles, counts = np.unique(
        _unpack_shingles(cell["shingles"]).values, return_counts=True
    )
    centroid = shingles[2 * counts > len(cell)].tobytes()
    return pa.table({"other": cell["other"][:1], "centre": [centroid]})


def _mark_cores(threshold: Fraction, cell: pa.Table, offers: pa.Table) -> pa.Table:
    """Assign each set a `core` from the candidate centroids in `offers`, or null if none is close.

    Two sets containing x and y of a centroid's c shingles overlap by at least x + y - c. A set is
    close if this bound, with y = x, meets the overlap required for two sets of its size.
    """
    core_ids = np.zeros(len(cell), np.int64)
    has_core = np.zeros(len(cell), bool)
    sets = _unpack_shingles(cell["shingles"])
    min_overlap = min_required_overlap(threshold, 2 * cell["size"].to_numpy())
    offers = offers.sort_by([("other_cells", "ascending"), ("other", "ascending")])
    for partition_key, centroid in zip(
        offers["other"].to_pylist(), _unpack_shingles(offers["centre"])
    ):
        is_close = (
            2 * sets.sums(np.isin(sets.values, centroid)) - len(centroid) >= min_overlap
        )
        core_ids[is_close], has_core[is_close] = partition_key, True
    return cell.append_column("core", pa.array(core_ids, mask=~has_core))


def _links_within_cores(sets: DataFrame) -> DataFrame:
    """Return (a, b, n_links) in the tile output format, treating each core as a clique."""
    members = sets.filter("core IS NOT NULL").select("set_id", "copies", "core")
    aggregations = {"first": F.min("set_id"), "all_copies": F.sum("copies")}
    return (
        with_group_totals(members, ["core"], aggregations)
        .filter("all_copies > copies")
        .selectExpr("set_id AS a", "first AS b", "all_copies - copies AS n_links")
    )


def _unpack_shingles(sets: pa.ChunkedArray) -> RaggedArray:
    packed = RaggedArray.of_bytes(sets.combine_chunks())
    return RaggedArray(packed.values.view(np.uint64), packed.offsets // 8)


def _link_tiles(
    assigned: DataFrame, neighbours: DataFrame, pairing_expr: str, matcher: Matcher
) -> DataFrame:
    """Return (a, b, n_links) for each linked set `a` in each tile, where `b` is its root."""
    cell = xxhash64("home", "part")
    other_cell = xxhash64("other", "other_part")
    return settled(
        lookup_join(
            assigned, neighbours.drop("cells"), ["home"], "inner", spread_like=assigned
        )
        .withColumn("other_part", explode(expr(pairing_expr)))
        .select(
            least(cell, other_cell).alias("low"),
            greatest(cell, other_cell).alias("high"),
            cell.alias("cell"),
            *_SHUFFLE_COLUMNS,
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda table: _link_tile(Tile(table), matcher),
            "a long, b long, n_links long",
        )
    )


def _link_tile(tile: Tile, matcher: Matcher) -> pa.Table:
    link_counts = np.zeros(len(tile.ids), np.int64)
    is_cross_cell = not np.array_equal(tile.probes, tile.indexed)
    for probe, matches in matcher(tile):
        matches = matches[matches != probe]
        link_counts[probe] += tile.copies[matches].sum()
        if is_cross_cell:
            link_counts[matches] += tile.copies[probe]
        merge_mask = np.zeros(len(link_counts), bool)
        merge_mask[tile.roots[matches]] = merge_mask[tile.roots[probe]] = True
        tile.roots[merge_mask[tile.roots]] = merge_mask.argmax()
    is_connected = np.bincount(tile.roots)[tile.roots] > 1
    return pa.table(
        {"a": tile.ids, "b": tile.ids[tile.roots], "n_links": link_counts}
    ).filter(is_connected)
