"""Exact connected components of similar sets within groups of any size.

Sets are compared in *tiles* of bounded size. Each tile emits at most one edge per set, pointing to
the smallest id reachable within the tile, so pairwise comparisons are never materialised as rows.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatseat.functions.arrays import flat_map, make_struct
from flatseat.llm.arrays import (
    mix,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    segmented_reduce,
    run_offsets,
)
from flatseat.llm.components import connected_components
from flatseat.llm.frames import Batches, broadcast_if_small, map_batches, map_groups
from flatseat.sources.workspace import Scratch

# When sizing blocks, this many features count as one additional member.
_FEATURES_PER_MEMBER = 1000
# Tile cost is quadratic in size, so a large group's initial blocks use only this fraction of the
# capacity. The later cross-block comparison is cheaper with full blocks.
_FIRST_BLOCK_FRACTION = 0.25
# Approximate number of members replicated to every block of a large group.
_NUM_ANCHORS = 32
# Features that occur more often than this in a batch are treated as shared. This is conservative:
# it can only add comparisons.
_RARE_FEATURE_THRESHOLD = 32
# Bit flags that make up a member's class. Pairs with a flag in common are skipped: either both have
# too many private features to be similar, or they are already connected in the main component.
_DISTINCTIVE, _IN_MAIN = 1, 2


def find_similar_components(
    members: DataFrame, threshold: Fraction, scratch: Scratch, block_members: int = 1000
) -> DataFrame:
    """Cluster members of the same group whose Jaccard similarity is at least `threshold`.

    `members` has `group`, `id` and `features`, a non-empty array of distinct bigints. An id may
    appear in several groups. Returns `id` and `component` for each id with at least one edge.

    A group of up to `block_members` is processed as one tile. Larger groups are hash-partitioned
    into blocks that share a few anchors, so a large cluster of near-duplicates merges in linear
    time. To keep the result exact, members outside the group's main component are then compared
    with every block, unless their number of private features (those found in no other component)
    already rules out a match.
    """
    capacity = block_members * _FEATURES_PER_MEMBER
    members = scratch.stage(
        members.withColumn("load", _FEATURES_PER_MEMBER + F.size("features"))
    )
    sizes = members.groupBy("group").agg(
        F.count("*").alias("members"), F.sum("load").alias("load")
    )
    n_blocks = F.ceil(F.col("load") / (capacity * _FIRST_BLOCK_FRACTION)).alias(
        "blocks"
    )
    large_groups = scratch.cache(
        sizes.filter(F.col("load") > capacity).select("group", "members", n_blocks)
    )
    n_large_groups = large_groups.count()
    sized_members = members.join(
        broadcast_if_small(large_groups, n_large_groups), "group", "left"
    )
    edges = scratch.stage(_link_tiles(_assign_initial_tiles(sized_members), threshold))
    components = connected_components(edges, scratch)
    if not n_large_groups:
        return components

    large_group_members = sized_members.filter(F.col("blocks") > 1).join(
        broadcast_if_small(components), "id", "left"
    )
    labelled = large_group_members.withColumn(
        "component", F.coalesce("component", "id")
    )
    candidates = scratch.stage(_filter_link_candidates(labelled, threshold))
    edges = scratch.stage(
        _link_tiles(_build_block_pairs(candidates, n_large_groups, capacity), threshold)
    )
    if edges.isEmpty():
        return components
    return connected_components(components.union(edges), scratch)


def _assign_initial_tiles(sized_members: DataFrame) -> DataFrame:
    """Assign each member to its block's tile and replicate anchors to every tile of their group."""
    n_blocks = F.coalesce("blocks", F.lit(1))
    is_anchor = F.pmod(F.xxhash64("group", "id"), F.col("members")) < _NUM_ANCHORS
    own_block = F.array(_hash_bucket(n_blocks))
    block = F.explode(
        F.when(is_anchor, F.sequence(F.lit(0), n_blocks - 1)).otherwise(own_block)
    )
    tile = F.xxhash64("group", "block").alias("tile")
    return sized_members.withColumn("block", block).select(tile, "id", "features")


def _filter_link_candidates(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep members that share enough features with other components in their group to match.

    Two sets can reach threshold t only if their ratios of private to shared features sum to at
    most (1 - t) / t. Members that use more than half of this budget are flagged `distinctive`.
    """
    members = members.withColumn("member", F.xxhash64("id", "features"))
    occurrences = map_batches(
        members.select("group", "member", "component", "features"),
        _emit_feature_occurrences,
        "feature bigint, group bigint, member bigint, component bigint",
    )
    feature_window = Window.partitionBy("feature")
    component = F.col("component")
    in_one_component = F.min(component).over(feature_window) == F.max(component).over(
        feature_window
    )
    private_counts = (
        occurrences.withColumn(
            "private",
            in_one_component & F.every(component.isNotNull()).over(feature_window),
        )
        .distinct()
        .groupBy("group", "member")
        .agg(F.count_if("private").alias("private"))
    )
    n_private = F.zeroifnull("private")
    cost = n_private * threshold.numerator
    budget = (F.size("features") - n_private) * (
        threshold.denominator - threshold.numerator
    )
    with_counts = members.join(
        private_counts.hint("merge"), ["group", "member"], "left"
    )
    return with_counts.filter(cost <= budget).select(
        "group",
        "id",
        "features",
        "load",
        "component",
        (2 * cost > budget).alias("distinctive"),
    )


def _emit_feature_occurrences(batches: Batches) -> Batches:
    """Emit one row per occurrence of each feature that is private within its batch.

    A shared feature produces a single row with nulls in all other columns.
    """
    for batch in filter(len, batches):
        rows = parent_indices(
            lengths_to_offsets(batch["features"].value_lengths().to_numpy())
        )
        salts = mix(batch["group"].to_numpy().view(np.uint64)).view(np.int64)
        features = batch["features"].flatten().to_numpy() ^ salts[rows]
        order = np.argsort(features)
        features, rows = features[order], rows[order]
        runs, component = run_offsets(features), batch["component"].to_numpy()[rows]
        min_ids, max_ids = (
            segmented_reduce(ufunc, component, runs)
            for ufunc in (np.minimum, np.maximum)
        )
        is_shared = np.repeat(
            (min_ids < max_ids) | (np.diff(runs) > _RARE_FEATURE_THRESHOLD),
            np.diff(runs),
        )
        emit_mask = ~is_shared | is_run_start(features)
        occurrences = batch.drop_columns("features").take(
            pa.array(rows[emit_mask], mask=is_shared[emit_mask])
        )
        yield occurrences.add_column(0, "feature", pa.array(features[emit_mask]))


def _build_block_pairs(
    candidates: DataFrame, n_groups: int, capacity: int
) -> DataFrame:
    """Partition each group's classes into blocks and assign a tile to each pair that may match.

    Member ids are replaced with component ids, so matches within a component produce no edges.
    """
    loads = candidates.groupBy("group", "component").agg(
        F.sum(F.col("load") * (~F.col("distinctive")).cast("int")).alias("plain"),
        F.sum(F.col("load") * F.col("distinctive").cast("int")).alias("distinctive"),
    )
    main = F.max(F.struct("plain", "distinctive", "component"))
    other_loads = [F.sum(kind) - main[kind] for kind in ("plain", "distinctive")]
    main_loads = [main[kind] for kind in ("plain", "distinctive")]
    blocks_per_class = F.array(
        *(F.ceil(load / capacity) for load in other_loads + main_loads)
    )
    plans = loads.groupBy("group").agg(
        main["component"].alias("main"), blocks_per_class.alias("blocks")
    )

    in_main = F.col("component") == F.col("main")
    member_class = (
        F.col("distinctive").cast("int") * _DISTINCTIVE + in_main.cast("int") * _IN_MAIN
    )

    def get_partner_blocks(n_blocks: Column, partner_class: Column) -> Column:
        block_ids = F.sequence(F.lit(0), n_blocks - 1)
        blocks = F.transform(
            block_ids, lambda block_id: make_struct(of=partner_class, number=block_id)
        )
        return F.when(
            (n_blocks > 0) & (partner_class.bitwiseAND(member_class) == 0), blocks
        )

    block = make_struct(
        of=member_class, number=_hash_bucket(F.col("blocks")[member_class])
    )
    tile = F.xxhash64("group", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        candidates.join(broadcast_if_small(plans, n_groups), "group")
        .withColumn("partner", F.explode(flat_map("blocks", get_partner_blocks)))
        .select(tile.alias("tile"), F.col("component").alias("id"), "features")
    )


def _hash_bucket(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), n_blocks)


def _link_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    find_links = partial(_find_tile_links, threshold=threshold)
    return map_groups(tiles, "tile", find_links, "id bigint, component bigint")


def _find_tile_links(batches: Batches, threshold: Fraction) -> Batches:
    for batch in batches:
        ids = batch["id"].to_numpy()
        features = batch["features"].flatten().to_numpy()
        offsets = lengths_to_offsets(batch["features"].value_lengths().to_numpy())
        min_ids = ids.copy()
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
            bounds = offsets[start : end + 1]
            adjacency = _build_adjacency_matrix(
                features[bounds[0] : bounds[-1]], bounds - bounds[0], threshold
            )
            min_ids[start:end] = _min_reachable_ids(adjacency, ids[start:end])
        is_linked = min_ids != ids
        yield pa.record_batch({"id": ids[is_linked], "component": min_ids[is_linked]})


def _build_adjacency_matrix(
    features: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the set pairs that meet the Jaccard threshold.

    Intersection sizes come from multiplying the shared-feature incidence matrix by its transpose.
    """
    sizes = np.diff(offsets)
    order = np.argsort(features)
    is_start = is_run_start(features[order])
    is_shared = ~(is_start & np.append(is_start[1:], True))
    rows = parent_indices(offsets)[order][is_shared]
    columns = np.cumsum(is_start[is_shared]) - 1
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_width = (1 << 22) // len(sizes)
    for start, end in pairwise(run_offsets(columns // chunk_width)):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] % chunk_width + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] % chunk_width] = 1
        np.add(overlap, incidence @ incidence.T, out=overlap, casting="unsafe")
    overlap *= threshold.numerator + threshold.denominator
    scaled_sizes = sizes * threshold.numerator
    return overlap >= scaled_sizes[:, None] + scaled_sizes


def _min_reachable_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = ids.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.argsort(ids):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            min_ids[frontier], unvisited[frontier] = ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_ids
