"""Match windows against all earlier ones in min-hash buckets of three or more windows.

The earliest window in a bucket may share only a line with a given window, while a later one contains
its whole passage. Three steps prune most pairs in a bucket without losing any match:

1. Each shingle in these windows is looked up among all the others. A window is a *query* only if it
   has words not yet removed (`uncut`) in a run made up mostly of shingles from earlier documents,
   and a *source* only if it has a run made up mostly of repeated shingles. This filters out a
   boilerplate line in otherwise unique text.
2. Source windows with the same repeated shingles are deduplicated, keeping the earliest.
3. Each bucket is split into tiles, in which a query is compared with the sources, earliest first,
   until all its words are removed. In a large tile, a shingle index skips the sources that cannot
   remove any more words, which among near-duplicates is almost all of them.

For the lookup, documents are hash-partitioned into *blocks*. A block sends each *shard* of the hash
space one row with its distinct shingles, so a frequent shingle costs one entry per block.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatseat.llm.arrays import (
    from_binary,
    mix,
    lengths_to_offsets,
    parent_indices,
    segmented_reduce,
    run_offsets,
    concat_ranges,
    to_binary,
)
from flatseat.llm.compact_windows import covered, overlap_mask
from flatseat.llm.frames import Batches, broadcast_if_small, map_groups
from flatseat.llm.passage_search import PassageSearch, matching
from flatseat.llm.source_screen import SourceFilter
from flatseat.llm.text import sliding_hashes
from flatseat.sources.workspace import Scratch

_BLOCK_BYTES = 1 << 20
# Break-even point: comparing this many window pairs takes about as long as indexing their tile.
_SMALL_TILE_PAIRS = 128
# Shingle states: it also occurs in another block, or in an earlier document of another block.
_ELSEWHERE, _EARLIER = 1, 2


def find_remaining_passages(
    candidates: DataFrame,
    found: DataFrame,
    codes: DataFrame,
    search: PassageSearch,
    scratch: Scratch,
) -> DataFrame:
    """Find passages that remove words beyond those already `found` against the earliest windows."""
    buckets = candidates.groupBy("key", "source.id", "source.first", "source.count")
    earliest = scratch.stage(
        buckets.agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    later = candidates.drop("source").join(
        broadcast_if_small(earliest.select("key")), "key"
    )
    windows = scratch.stage(later.unionByName(earliest))
    ranges = scratch.stage(
        _find_candidate_ranges(windows, found, codes, search, scratch)
    )

    queries = ranges.filter("uncut IS NOT NULL").drop("content")
    latest_query_ids = scratch.stage(
        queries.groupBy("key").agg(F.max("id").alias("latest"))
    )
    sources = (
        ranges.filter("uncut IS NULL")
        .join(broadcast_if_small(latest_query_ids), "key")
        .filter("id < latest")
        .groupBy("key", "content")
        .agg(F.min(F.struct("id", "start", "end")).alias("earliest"))
        .select("key", "earliest.*")
    )
    members = scratch.stage(queries.unionByName(sources, allowMissingColumns=True))
    return map_groups(
        _assign_tiles(members, codes, search, scratch),
        "tile",
        partial(_match_tiles, search=search),
        "id bigint, start bigint, end bigint, source bigint",
    )


def _find_candidate_ranges(
    windows: DataFrame,
    found: DataFrame,
    codes: DataFrame,
    search: PassageSearch,
    scratch: Scratch,
) -> DataFrame:
    """Narrow windows to query ranges with an `uncut` mask and source ranges with a `content` hash."""
    total_bytes = codes.agg(F.sum(F.octet_length("codes"))).first()[0] or 0
    n_blocks = total_bytes // _BLOCK_BYTES + int(
        codes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    rows = codes.unionByName(windows, allowMissingColumns=True).withColumn(
        "block", block
    )
    sharded = map_groups(
        rows.drop("key"),
        "block",
        partial(_shard_shingles, search=search, shards=n_blocks),
        "shard bigint, block bigint, shingles binary, ids binary",
    )
    states = map_groups(
        sharded,
        "shard",
        _compute_shingle_states,
        "shard bigint, block bigint, states binary",
    )
    for extra_rows in (
        scratch.stage(states),
        found.drop("source").withColumn("block", block),
    ):
        rows = rows.unionByName(extra_rows, allowMissingColumns=True)
    return map_groups(
        rows,
        "block",
        partial(_narrow_windows, search=search),
        "key bigint, id bigint, start bigint, end bigint, content bigint, uncut binary",
    )


class _Block:
    """A block's concatenated documents and the positions in its windows, sorted by shingle hash."""

    def __init__(self, rows: pa.RecordBatch, search: PassageSearch) -> None:
        docs = _filter_not_null(rows, "codes").sort_by("id")
        self.windows = _filter_not_null(rows, "first")
        codes, self.offsets = from_binary(docs["codes"], np.uint16)
        self.ids, self.row = docs["id"].to_numpy(), parent_indices(self.offsets)
        self.first = self.located(self.windows, "first")
        self.end = self.first + self.windows["count"].to_numpy()

        self.shingles = sliding_hashes(codes, search.shingle_words)
        positions = np.flatnonzero(
            self.marked(self.first, self.end + search.min_shingles - 1)
        )
        self.places = positions[np.argsort(self.shingles[positions])]
        self.equal = run_offsets(self.shingles[self.places])
        self.holders = self.ids[self.row[self.places]]
        self.earliest = segmented_reduce(np.minimum, self.holders, self.equal)

    def located(self, rows: pa.RecordBatch, column: str) -> np.ndarray:
        """Convert document-relative positions to block-relative positions."""
        doc_starts = self.offsets[np.searchsorted(self.ids, rows["id"].to_numpy())]
        return doc_starts + rows[column].to_numpy()

    def marked(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the positions covered by any of the ranges."""
        positions = np.arange(len(self.row))
        return overlap_mask(positions, positions + 1, covered(starts, ends, 1))

    def ranges(
        self, window_idx, start, end, content=None, uncut=None
    ) -> pa.RecordBatch:
        """Build the output rows of `_find_candidate_ranges` for the selected windows."""
        doc_idx, count = self.row[start], len(start)
        return pa.record_batch(
            {
                "key": self.windows["key"].take(window_idx),
                "id": self.ids[doc_idx],
                "start": start - self.offsets[doc_idx],
                "end": end - self.offsets[doc_idx],
                "content": pa.nulls(count, pa.int64()) if content is None else content,
                "uncut": pa.nulls(count, pa.binary()) if uncut is None else uncut,
            }
        )


def _shard_shingles(batches: Batches, search: PassageSearch, shards: int) -> Batches:
    for rows in _iter_groups(batches, "block"):
        block = _Block(rows, search)
        shingles = block.shingles[block.places[block.equal[:-1]]]
        # Shards are hash ranges, so the sorted shingles are also sorted by shard.
        shard = ((shingles >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(
            np.int64
        )
        shard_offsets = run_offsets(shard)
        yield pa.record_batch(
            {
                "shard": shard[shard_offsets[:-1]],
                "block": pa.repeat(rows["block"][0], len(shard_offsets) - 1),
                "shingles": to_binary(shingles, shard_offsets),
                "ids": to_binary(block.earliest, shard_offsets),
            }
        )


def _compute_shingle_states(batches: Batches) -> Batches:
    for shard_rows in _iter_groups(batches, "shard"):
        shingles, offsets = from_binary(shard_rows["shingles"], np.uint64)
        ids, _ = from_binary(shard_rows["ids"], np.int64)
        shingle_idx = pa.array(shingles).dictionary_encode().indices.to_numpy()
        earliest_ids = np.full(len(ids), ids.max())
        np.minimum.at(earliest_ids, shingle_idx, ids)
        in_other_block = np.bincount(shingle_idx)[shingle_idx] > 1
        states = np.where(
            earliest_ids[shingle_idx] < ids, _EARLIER, _ELSEWHERE * in_other_block
        )
        states = to_binary(states.astype(np.uint8), offsets)
        yield shard_rows.select(["shard", "block"]).append_column("states", states)


def _narrow_windows(batches: Batches, search: PassageSearch) -> Batches:
    tail_words = search.shingle_words - 1
    for rows in _iter_groups(batches, "block"):
        block = _Block(rows, search)
        removed = _filter_not_null(rows, "start")
        states, _ = from_binary(
            _filter_not_null(rows, "states").sort_by("shard")["states"]
        )
        shingle_idx = parent_indices(block.equal)
        is_repeated, seen_earlier = np.zeros((2, len(block.row)), bool)
        is_repeated[block.places] = (
            (states >= _ELSEWHERE) | (np.diff(block.equal) > 1)
        )[shingle_idx]
        seen_earlier_in_block = block.holders > block.earliest[shingle_idx]
        seen_earlier[block.places] = (
            seen_earlier_in_block | (states == _EARLIER)[shingle_idx]
        )

        min_repeated = math.ceil(search.threshold * search.min_shingles - 1e-9)
        window_idx, start, end = _find_dense_ranges(
            is_repeated, min_repeated, block, search
        )
        prefix_sums = np.zeros(len(is_repeated) + 1, np.int64)
        prefix_sums[1:][is_repeated] = mix(
            block.shingles[np.flatnonzero(is_repeated)]
        ).view(np.int64)
        np.cumsum(prefix_sums, out=prefix_sums)
        yield block.ranges(
            window_idx,
            start,
            end + tail_words,
            content=prefix_sums[end] - prefix_sums[start],
        )

        uncut = ~block.marked(
            block.located(removed, "start"), block.located(removed, "end")
        )
        uncut_cumsum = lengths_to_offsets(uncut)
        window_idx, start, end = _find_dense_ranges(
            seen_earlier, search.min_matches, block, search
        )
        is_query = (end - start >= search.min_shingles) & (
            uncut_cumsum[end + tail_words] > uncut_cumsum[start]
        )
        window_idx = window_idx[is_query]
        start = start[is_query]
        end = end[is_query] + tail_words
        flags = uncut[concat_ranges(start, end - start)].view(np.uint8)
        yield block.ranges(
            window_idx,
            start,
            end,
            uncut=to_binary(flags, lengths_to_offsets(end - start)),
        )


def _find_dense_ranges(
    marks: np.ndarray, min_marks: int, block: _Block, search: PassageSearch
):
    """Return the windows with at least `min_marks` marked shingles in a run, and the marks' span."""
    prefix_sums = lengths_to_offsets(marks)
    run_length = search.min_shingles
    is_dense = prefix_sums[run_length:] - prefix_sums[:-run_length] >= min_marks
    window_idx, start, end = _trim_ranges(is_dense, block.first, block.end)
    return window_idx, *_trim_ranges(marks, start, end + run_length - 1)[1:]


def _trim_ranges(marks: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Return the indices of ranges containing a mark, with bounds trimmed to the first and last mark."""
    prefix_sums = lengths_to_offsets(marks)
    positions = np.flatnonzero(marks)
    indices = np.flatnonzero(prefix_sums[end] > prefix_sums[start])
    return (
        indices,
        positions[prefix_sums[start[indices]]],
        positions[prefix_sums[end[indices]] - 1] + 1,
    )


def _assign_tiles(
    members: DataFrame, codes: DataFrame, search: PassageSearch, scratch: Scratch
) -> DataFrame:
    """Attach excerpts and replicate rows so that each query-source pair of a key shares one tile."""
    is_query = F.col("uncut").isNotNull()
    grids = members.groupBy("key").agg(
        F.ceil(F.count_if(is_query) / search.tile_members).alias("rows"),
        F.ceil(F.count_if(~is_query) / search.tile_members).alias("columns"),
    )
    grids = broadcast_if_small(scratch.stage(grids.filter(F.col("columns") > 0)))
    salt = F.pmod(
        F.xxhash64("id", "start"),
        F.when(is_query, F.col("rows")).otherwise(F.col("columns")),
    )
    other_salts = F.sequence(
        F.lit(0), F.when(is_query, F.col("columns")).otherwise(F.col("rows")) - 1
    )
    tile = F.when(is_query, F.xxhash64("key", salt, "other")).otherwise(
        F.xxhash64("key", "other", salt)
    )
    excerpt = F.substring(
        "codes", 2 * F.col("start") + 1, 2 * (F.col("end") - F.col("start"))
    )
    return (
        members.join(codes.hint("merge"), "id")
        .select(*members.columns, excerpt.alias("excerpt"))
        .join(grids, "key")
        .withColumn("other", F.explode(other_salts))
        .select(tile.alias("tile"), "id", "start", "end", "excerpt", "uncut")
    )


def _match_tiles(batches: Batches, search: PassageSearch) -> Batches:
    """Match all small tiles together, and each large tile separately using its own index."""
    for batch in batches:
        offsets = run_offsets(batch["tile"].to_numpy())
        n_queries = np.diff(
            lengths_to_offsets(np.asarray(batch["uncut"].is_valid()))[offsets]
        )
        is_large = n_queries * (np.diff(offsets) - n_queries) > _SMALL_TILE_PAIRS
        yield from _match_windows(
            batch.filter(~is_large[parent_indices(offsets)]), search, screened=False
        )
        for start, end in zip(offsets[:-1][is_large], offsets[1:][is_large]):
            yield from _match_windows(
                batch.slice(start, end - start), search, screened=True
            )


def _match_windows(
    members: pa.RecordBatch, search: PassageSearch, screened: bool
) -> Batches:
    """Iteratively compare each query that has words remaining with the next source in its tile.

    If `screened`, skip sources that cannot remove any remaining word. This requires a single tile.
    """
    sort_keys = [(name, "ascending") for name in ("tile", "id", "start", "end")]
    queries = _filter_not_null(members, "uncut")
    sources = members.filter(members["uncut"].is_null()).sort_by(sort_keys)
    codes, offsets = from_binary(queries["excerpt"], np.uint16)
    uncut = from_binary(queries["uncut"])[0].astype(bool)
    query_ids = queries["id"].to_numpy()
    source_ids = sources["id"].to_numpy()
    shift = queries["start"].to_numpy() - offsets[:-1]
    tiles = sources["tile"].to_numpy(), queries["tile"].to_numpy()
    cursor = np.searchsorted(*tiles)
    stop = np.searchsorted(*tiles, side="right")
    source_filter = screened and SourceFilter(
        queries["excerpt"], uncut, sources["excerpt"], search
    )

    def filter_active_queries(query_idx: np.ndarray) -> np.ndarray:
        if source_filter and len(query_idx):
            cursor[query_idx] = source_filter.next_sources(query_idx, cursor, uncut)
        query_idx = query_idx[cursor[query_idx] < stop[query_idx]]
        return query_idx[source_ids[cursor[query_idx]] < query_ids[query_idx]]

    active = np.arange(len(queries))
    while len(active := filter_active_queries(active)):
        excerpts = sources["excerpt"].take(cursor[active])
        matched, start, end = matching(
            codes, offsets[active], offsets[active + 1], excerpts, search
        )
        word_idx = concat_ranges(start, end - start)
        removes_words = segmented_reduce(
            np.logical_or, uncut[word_idx], lengths_to_offsets(end - start)
        )
        if removes_words.any():
            uncut[word_idx] = False
            matched = active[matched[removes_words]]
            start = start[removes_words]
            end = end[removes_words]
            passages = [
                query_ids[matched],
                start + shift[matched],
                end + shift[matched],
                source_ids[cursor[matched]],
            ]
            yield pa.record_batch(passages, ["id", "start", "end", "source"])
            active = active[segmented_reduce(np.logical_or, uncut, offsets)[active]]
        cursor[active] += 1


def _iter_groups(batches: Batches, key: str) -> Batches:
    for batch in batches:
        for start, end in pairwise(run_offsets(batch[key].to_numpy())):
            yield batch.slice(start, end - start)


def _filter_not_null(rows: pa.RecordBatch, column: str) -> pa.RecordBatch:
    return rows.filter(rows[column].is_valid())
