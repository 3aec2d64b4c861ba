"""Exact, size-aware Jaccard set similarity self-join, based on Deng, Tao and Li (SIGMOD 2018).

1. Tokens are sorted by ascending global frequency for prefix filtering. Two similar sets must share one
   token within their prefixes, and two tokens within prefixes extended by one.
2. Small sets generate candidates by enumerating those token pairs. Large sets probe an inverted index of
   single tokens. The size boundary between the two is chosen to minimize the estimated cost.
3. Posting lists reference cells of related sets rather than individual sets, so candidate pairs are never
   shuffled. Each set probes its candidate cells and is compared with all their members at once. A dense cell
   and its probes are partitioned into tiles that run in separate tasks. Each tile is bounded in size and
   holds at most about one task's share of the total work.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.llm.arrays import (
    from_list_array,
    counts_to_row_indices,
    ranges,
    row_sums,
    slice_by_cost,
)
from campusworks.llm.columns import bind_once
from campusworks.operators.components import merge_roots
from campusworks.session import get_shuffle_partitions, get_max_task_rows
from campusworks.sources.scratch import materialize, materialize_with_cleanup

# Token pairs grow quadratically with prefix length, so above this size the inverted index is always cheaper.
_MAX_SMALL_SET_SIZE = 256
# Probing one posting list entry costs about as much as shuffling this many signatures.
_PROBE_COST = 8
# A cell with more sets than this is considered dense.
_DENSE_CELL_SETS = 64
# Fixed weight added to each set's token count. This also bounds the number of sets per tile.
_BASE_SET_WEIGHT = 32
_WEIGHT_PER_TASK_ROW = 4
# Below this weight, distributing a tile costs more than comparing its sets.
_MIN_TILE_WEIGHT = _DENSE_CELL_SETS * _BASE_SET_WEIGHT
# Tokens found in more than this fraction of a tile's members are counted by matrix multiplication.
_HEAVY_TOKEN_FRACTION = 1 / 16
_MATRIX_CELLS_PER_BATCH = 1 << 21


def find_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    spanning: bool = False,
    boundary: int | None = None,
) -> DataFrame:
    """Return the unique pairs ``a``, ``b`` of different sets with Jaccard similarity of at least ``threshold``.

    ``sets`` is a materialized table with a unique ``node``, its distinct ``tokens`` and a ``rank``. Low-rank sets
    become cell centres, which only affects performance. ``boundary`` overrides the cost-based size boundary.

    With ``spanning``, edges between sets that are already connected may be omitted. A cluster of
    near-duplicates then takes linear time, whereas its full edge list is quadratic.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0.5 and at most 1.")
    spark = sets.sparkSession
    max_tile_weight = _WEIGHT_PER_TASK_ROW * get_max_task_rows(spark)

    def assign_cells() -> DataFrame:
        ordered_sets = _order_tokens_by_frequency(sets, threshold).withColumn(
            "hub", F.lit(None).cast("long")
        )
        return (
            _split_dense_cells(materialize(ordered_sets), threshold)
            if spanning
            else ordered_sets
        )

    assigned_sets = materialize_with_cleanup(spark, assign_cells)
    boundary = (
        choose_size_boundary(assigned_sets, threshold) if boundary is None else boundary
    )
    candidates = materialize(_find_candidate_cells(assigned_sets, threshold, boundary))

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, threshold, spanning)

    edges = (
        _assign_tiles(assigned_sets, candidates, max_tile_weight)
        .groupBy("cell", "row", "column")
        .applyInArrow(verify_tile, "a long, b long")
    )
    return edges.union(
        assigned_sets.filter(F.col("hub") != F.col("node")).select("node", "hub")
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(size * fraction)`` using only integer arithmetic."""
    scaled = size.cast("long") * fraction.numerator + fraction.denominator - 1
    return F.call_function("div", scaled, F.lit(fraction.denominator))


def _prefix_length(min_overlap: Fraction) -> Column:
    """Return the length of the ``shared`` prefix that any match with ``min_overlap`` of the set's tokens must intersect."""
    return (F.size("shared") - _ceil_fraction(F.col("size"), min_overlap) + 1).cast(
        "int"
    )


def _set_weight() -> Column:
    return F.size("shared") + _BASE_SET_WEIGHT


def _order_tokens_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that could have a match, with the tokens they share with other sets sorted rarest first.

    A set's ``cell`` is the minimum rank among the sets that contain one of its prefix tokens.
    """
    tokens = sets.select("node", "rank", F.explode("tokens").alias("token"))
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("n_sets"), F.min("rank").alias("leader")
    )
    shared_tokens = tokens.drop("rank").join(
        materialize(token_counts.filter(F.col("n_sets") > 1)), "token"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("n_sets", "token", "leader")))
    token_lists = shared_tokens.groupBy("node").agg(rarest_first.alias("list"))
    ordered_sets = token_lists.join(
        sets.select("node", "rank", F.size("tokens").alias("size")), "node"
    )
    ordered_sets = ordered_sets.withColumn("shared", F.col("list.token")).filter(
        _prefix_length(threshold) > 0
    )
    cell = F.array_min(F.slice("list.leader", 1, _prefix_length(threshold)))
    return ordered_sets.select("node", "rank", "size", "shared", cell.alias("cell"))


def _split_dense_cells(ordered_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Move the members of a dense cell that match its centre into a new cell, recording the centre as their ``hub``."""
    centre = F.min(F.struct("rank", "node", "size", "shared")).alias("centre")
    cells = ordered_sets.groupBy("cell").agg(centre, F.count("*").alias("n_sets"))
    dense_cells = materialize(
        cells.filter(F.col("n_sets") > _DENSE_CELL_SETS).drop("n_sets")
    )
    overlap = F.size(F.array_intersect("shared", "centre.shared"))
    matches_centre = overlap >= _ceil_fraction(
        F.col("size") + F.col("centre.size"), threshold / (1 + threshold)
    )
    members = ordered_sets.join(dense_cells, "cell", "left").withColumn(
        "hub", F.when(matches_centre, F.col("centre.node"))
    )
    cell = F.when(F.col("hub").isNull(), F.col("cell")).otherwise(
        F.xxhash64("cell", "hub")
    )
    return members.select("node", "size", "shared", "hub", cell.alias("cell"))


def _single_token_signatures(min_overlap: Fraction) -> Column:
    return F.slice("shared", 1, F.greatest(_prefix_length(min_overlap), F.lit(0)))


def _token_pair_signatures(min_overlap: Fraction) -> Column:
    def hash_pairs(tokens: Column) -> Column:
        def hash_with_preceding(token: Column, index: Column) -> Column:
            return F.transform(
                F.slice(tokens, 1, index),
                lambda preceding: F.xxhash64(preceding, token),
            )

        return F.flatten(F.transform(tokens, hash_with_preceding))

    return bind_once(
        F.slice("shared", 1, F.greatest(_prefix_length(min_overlap) + 1, F.lit(0))),
        hash_pairs,
    )


def _index_overlap_threshold(threshold: Fraction) -> Fraction:
    """Return the stricter overlap fraction for the indexed side, which is always the smaller set of a pair."""
    return 2 * threshold / (1 + threshold)


def choose_size_boundary(assigned_sets: DataFrame, threshold: Fraction) -> int:
    """Return the largest set size that should use token pairs, comparing both strategies' total cost per size."""
    postings = assigned_sets.select(
        "cell",
        F.explode(_single_token_signatures(_index_overlap_threshold(threshold))).alias(
            "token"
        ),
    )
    posting_lengths = postings.groupBy("token").agg(
        F.count_distinct("cell").alias("n_cells")
    )
    probes = assigned_sets.filter(F.col("size") <= _MAX_SMALL_SET_SIZE).select(
        "size", F.posexplode(_single_token_signatures(threshold))
    )
    probes = probes.groupBy("size", F.col("col").alias("token")).agg(
        F.count("*").alias("n_probes"), F.sum(F.col("pos") + 1).alias("n_pairs")
    )
    scan_cost = F.col("n_probes") * (
        1 + _PROBE_COST * (F.coalesce("n_cells", F.lit(1)) - 1)
    )
    savings_by_size = (
        probes.join(posting_lengths, "token", "left")
        .groupBy("size")
        .agg(F.sum(scan_cost - F.col("n_pairs")))
    )
    sizes, savings = zip((0, 0), *sorted(savings_by_size.collect()))
    return sizes[int(np.argmax(np.cumsum(savings)))]


def _find_candidate_cells(
    assigned_sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Pair each ``node`` with every ``cell`` that may contain a match of equal or smaller size."""
    size = F.col("size")
    index_overlap = _index_overlap_threshold(threshold)
    empty_array = F.array().cast("array<long>")
    is_small = size <= boundary
    can_match_large = size >= _ceil_fraction(F.lit(boundary + 1), threshold)
    pair_signatures = F.when(is_small, _token_pair_signatures(index_overlap))
    token_signatures = F.when(can_match_large, _single_token_signatures(index_overlap))
    index_signatures = F.concat(
        pair_signatures.otherwise(empty_array), token_signatures.otherwise(empty_array)
    )
    postings = assigned_sets.select(
        "cell", "size", F.explode(index_signatures).alias("signature")
    ).groupBy("signature", "cell")
    postings = materialize(
        postings.agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    )

    probes = assigned_sets.select(
        "node",
        "size",
        F.size("shared").alias("n_shared"),
        F.when(F.col("hub").isNotNull(), F.col("cell")).alias("own_core"),
        F.explode(
            F.when(is_small, _token_pair_signatures(threshold)).otherwise(
                _single_token_signatures(threshold)
            )
        ).alias("signature"),
    )
    is_candidate = (
        (F.col("smallest") <= size)
        & (F.col("largest") >= _ceil_fraction(size, threshold))
        & (
            F.col("n_shared")
            >= _ceil_fraction(size + F.col("smallest"), threshold / (1 + threshold))
        )
        & ~F.col("cell").eqNullSafe(F.col("own_core"))
    )
    candidates = probes.join(postings, "signature").filter(is_candidate)
    return candidates.select(
        "node", "cell", (F.col("n_shared") + _BASE_SET_WEIGHT).alias("weight")
    ).distinct()


def plan_tile_grids(
    members: DataFrame, probes: DataFrame, max_weight: int
) -> DataFrame:
    """Compute each cell's tile grid: the number of ``rows`` for its probes and ``columns`` for its members.

    Both inputs have a ``cell`` and a ``weight`` per set. A cell's work is the product of its two total weights.
    Tiles are square and hold one shuffle partition's share of the total work, with sides capped at ``max_weight``.
    """
    spark = members.sparkSession
    totals = F.struct(F.count("*").alias("n_sets"), F.sum("weight").alias("weight"))
    sides = {"rows": probes, "columns": members}
    row_totals, column_totals = (
        sets.groupBy("cell").agg(totals.alias(side)) for side, sets in sides.items()
    )
    cells = materialize(row_totals.join(column_totals, "cell"))
    total_work = (
        cells.agg(
            F.sum(F.col("rows.weight").cast("double") * F.col("columns.weight"))
        ).first()[0]
        or 0
    )
    tile_weight = min(
        max(math.sqrt(total_work / get_shuffle_partitions(spark)), _MIN_TILE_WEIGHT),
        max_weight,
    )
    split_counts = {
        side: F.least(
            F.ceil(F.col(f"{side}.weight") / tile_weight), F.col(f"{side}.n_sets")
        )
        for side in sides
    }
    return cells.withColumns(split_counts)


def _assign_tiles(
    assigned_sets: DataFrame, candidates: DataFrame, max_tile_weight: int
) -> DataFrame:
    """Assign sets to tiles keyed by ``cell``, ``row`` and ``column``. Each probe-member pair is in exactly one tile."""
    grids = plan_tile_grids(
        assigned_sets.select("cell", _set_weight().alias("weight")),
        candidates,
        max_tile_weight,
    )

    def replicate_to_tiles(
        sets: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return sets.join(grids, "cell").select(
            "cell",
            F.pmod(F.xxhash64("node"), F.col(f"{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
            F.lit(hash_axis == "row").alias("visits"),
            "node",
            "size",
            "shared",
        )

    probes = candidates.join(assigned_sets.drop("cell"), "node")
    return replicate_to_tiles(assigned_sets, "column", "row").unionByName(
        replicate_to_tiles(probes, "row", "column")
    )


def _find_links_in_tile(
    tile: pa.Table, threshold: Fraction, spanning: bool
) -> pa.Table:
    """Return the edges from a tile's probes to smaller matching members; with ``spanning``, only a spanning forest."""
    members = tile.filter(pc.invert(tile["visits"]))
    probes = tile.filter(tile["visits"])
    member_sizes, probe_sizes = (
        side["size"].to_numpy().astype(np.int64) for side in (members, probes)
    )
    nodes = np.unique(tile["node"].to_numpy())
    member_nodes, probe_nodes = (
        np.searchsorted(nodes, side["node"].to_numpy()) for side in (members, probes)
    )

    roots = np.arange(len(nodes))
    edges = [np.empty((2, 0), np.int64)]
    for batch, overlaps in _count_overlaps(members["shared"], probes["shared"]):
        size = probe_sizes[batch, None]
        node = probe_nodes[batch, None]
        is_similar = (
            overlaps * threshold.denominator
            >= (size + member_sizes - overlaps) * threshold.numerator
        )
        probe_idx, member_idx = np.nonzero(
            is_similar
            & ((size > member_sizes) | (size == member_sizes) & (node > member_nodes))
        )
        batch_edges = np.stack([node[probe_idx, 0], member_nodes[member_idx]])
        if spanning:
            roots = merge_roots(roots, *batch_edges)
        else:
            edges.append(batch_edges)
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    a, b = nodes[np.hstack([*edges, np.stack([non_roots, roots[non_roots]])])]
    return pa.table({"a": a, "b": b})


def _count_overlaps(
    members: pa.ChunkedArray, probes: pa.ChunkedArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch of probes as a slice, with its probe-by-member matrix of intersection sizes.

    Light (infrequent) tokens are counted by scanning posting lists. Heavy tokens have long lists, so use a matrix product.
    """
    if not len(members) or not len(probes):
        return
    tokens, offsets = from_list_array(members)
    vocabulary, token_ids, posting_lengths = np.unique(
        tokens.to_numpy(), return_inverse=True, return_counts=True
    )
    member_idx = counts_to_row_indices(np.diff(offsets))
    is_heavy = posting_lengths > _HEAVY_TOKEN_FRACTION * len(members)
    postings = member_idx[np.argsort(token_ids)]
    posting_starts = np.cumsum(posting_lengths) - posting_lengths
    heavy_idx = np.cumsum(is_heavy) - 1
    member_matrix = np.zeros((is_heavy.sum(), len(members)))
    member_matrix[
        heavy_idx[token_ids[is_heavy[token_ids]]], member_idx[is_heavy[token_ids]]
    ] = 1

    tokens, offsets = from_list_array(probes)
    token_ids = np.minimum(
        np.searchsorted(vocabulary, tokens.to_numpy()), len(vocabulary) - 1
    )
    in_vocabulary = vocabulary[token_ids] == tokens.to_numpy()
    probe_idx = counts_to_row_indices(np.diff(offsets))
    in_matrix = in_vocabulary & is_heavy[token_ids]
    scan_lengths = posting_lengths[token_ids] * (in_vocabulary & ~is_heavy[token_ids])
    for batch in slice_by_cost(
        row_sums(scan_lengths, offsets) + sum(member_matrix.shape),
        _MATRIX_CELLS_PER_BATCH,
    ):
        token_slice = slice(offsets[batch.start], offsets[batch.stop])
        batch_size = batch.stop - batch.start
        batch_rows = probe_idx[token_slice] - batch.start
        probe_matrix = np.zeros((batch_size, len(member_matrix)))
        probe_matrix[
            batch_rows[in_matrix[token_slice]],
            heavy_idx[token_ids[token_slice][in_matrix[token_slice]]],
        ] = 1
        hits = (
            np.repeat(batch_rows, scan_lengths[token_slice]) * len(members)
            + postings[
                ranges(
                    posting_starts[token_ids[token_slice]], scan_lengths[token_slice]
                )
            ]
        )
        light_overlaps = np.bincount(hits, minlength=batch_size * len(members)).reshape(
            batch_size, -1
        )
        yield batch, light_overlaps + (probe_matrix @ member_matrix).astype(np.int64)
