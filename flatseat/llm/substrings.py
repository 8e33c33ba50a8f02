"""Remove passages that are exact or near duplicates of text in a document with a smaller id.

1. Encode each text as one 16-bit code per word, so the search never shuffles raw text.
2. For each of several hash functions, group passages into compact windows by min-hash. A window is
   a *duplicate* if an earlier one has the same min-hash; the earliest one is its *source*.
3. Merge each document's duplicate windows into single-source candidate passages with an interval
   join, then verify the candidates by comparing shingles.
4. A passage whose min-hashes are all duplicates may match a document that is not the source of any
   of them. If step 3 left any of its words unmatched, look it up by exact fingerprint.
5. Compare windows that still have unmatched words with all other earlier windows that share their
   min-hash.
"""

import uuid
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatseat.llm.arrays import (
    from_binary,
    merge_intervals,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    random_uint64,
    segmented_reduce,
    run_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from flatseat.llm.compact_windows import build_compact_windows, covered
from flatseat.llm.crowded_windows import find_remaining_passages
from flatseat.llm.frames import (
    Batches,
    broadcast_if_small,
    chunks,
    as_id_column,
    map_batches,
    map_groups,
    as_text_column,
    with_computed_columns,
)
from flatseat.llm.passage_search import PassageSearch, matching
from flatseat.llm.text import (
    code_point_counter,
    find_words,
    shingle_hashes,
    sliding_hashes,
    word_hashes,
)
from flatseat.sources.workspace import Scratch, releasing_shuffles, stage

# Offset each group into a disjoint position range so all intervals can be processed in one pass.
_POSITION_STRIDE = 1 << 32


def repeated_passages(
    docs: DataFrame,
    search: PassageSearch = PassageSearch(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return duplicate passages as `doc_id`, `start` and `end` word offsets, and `source` document.

    Passages may overlap. Once they are removed, no run of `min_words` input words remains intact
    in two documents. Duplicates within a document are not reported. Rows with the same id and text
    count as one document; null ids and ids with conflicting texts are ignored.
    """
    texts = docs.select(
        as_id_column(id_col).alias("id"), as_text_column(text_col).alias("text")
    ).dropna()
    with Scratch(docs.sparkSession, "passages") as scratch, releasing_shuffles(
        docs.sparkSession
    ):
        codes = scratch.stage(_encode_documents(texts, search))
        with Scratch(docs.sparkSession, "windows") as step_scratch:
            duplicate_windows = scratch.stage(
                _find_duplicate_windows(codes, search, step_scratch)
            )
        candidates = map_groups(
            duplicate_windows.drop("key"),
            "id",
            partial(_merge_intervals, search=search),
            "id bigint, start int, end int, source bigint, source_start int, source_end int",
        )
        with Scratch(docs.sparkSession, "candidates") as step_scratch:
            verified = step_scratch.stage(
                _verify_candidates(step_scratch.stage(candidates), codes, search)
            )
            near_matches = verified.select("id", F.inline("passages"))
            exact_matches = _find_exact_duplicates(
                verified.select("id", F.inline("standing")), search, step_scratch
            )
            matches = scratch.stage(near_matches.unionByName(exact_matches))
        remaining = find_remaining_passages(
            duplicate_windows, matches, codes, search, scratch
        )
        return stage(
            matches.unionByName(remaining).withColumnRenamed("id", "doc_id"), "passages"
        )


def remove_repeated_passages(
    docs: DataFrame,
    search: PassageSearch = PassageSearch(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `clean_text` (the text without `repeated_passages`), `n_removed_words` and `removed`.

    `removed` lists the removed spans, each with `start` and `end` in code points of the original
    text and its smallest `source`. All other characters are preserved, so a text without duplicates
    is unchanged and a full duplicate becomes empty. Null text produces an empty string.
    """
    passages = repeated_passages(docs, search, id_col, text_col)
    join_key, spans_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "cuts"))
    spans_by_doc = passages.groupBy(F.col("doc_id").alias(join_key)).agg(
        F.collect_list(F.struct("start", "end", "source")).alias(spans_col)
    )
    spans_by_doc = broadcast_if_small(spans_by_doc, passages.count())
    return with_computed_columns(
        docs.join(spans_by_doc, as_id_column(id_col) == F.col(join_key), "left"),
        _apply_cuts,
        "clean_text string, n_removed_words bigint, "
        "removed array<struct<start: bigint, end: bigint, source: bigint>>",
        text=as_text_column(text_col),
        cuts=F.coalesce(spans_col, F.array()),
    ).drop(join_key, spans_col)


def _encode_documents(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Return one row of word codes per document that is long enough to contain a passage."""
    encoded = map_batches(texts, _encode_batches, "id bigint, codes binary")
    digest = F.xxhash64("codes")
    deduplicated = encoded.groupBy("id").agg(
        F.first("codes").alias("codes"),
        (F.min(digest) == F.max(digest)).alias("one_text"),
    )
    has_min_words = F.octet_length("codes") >= 2 * search.min_words
    return deduplicated.filter(F.col("one_text") & has_min_words).drop("one_text")


def _encode_batches(batches: Batches) -> Batches:
    for batch in chunks(batches, "text", 1 << 20):
        hashes, offsets = word_hashes(batch["text"])
        codes = to_binary(hashes.astype(np.uint16), offsets)
        yield pa.record_batch({"id": batch["id"], "codes": codes})


def _find_duplicate_windows(
    codes: DataFrame, search: PassageSearch, scratch: Scratch
) -> DataFrame:
    """Return all but the earliest window for each min-hash, with the earliest as `source`.

    Each task first links the windows in a batch to their *leader*, the earliest in that batch with
    the same min-hash. Only leaders are partitioned by min-hash alone, which limits skew: a line
    that appears in every document contributes one row per batch to its partition.
    """
    window_type = "struct<id: bigint, first: int, count: int>"
    schema = f"key bigint, own {window_type}, leader {window_type}"
    windows = map_batches(codes, partial(_generate_windows, search=search), schema)
    follower_id = F.when(F.col("leader").isNotNull(), F.col("own.id"))
    window_spec = Window.partitionBy("key", follower_id)
    with_source = windows.withColumn(
        "source", F.coalesce("leader", F.min("own").over(window_spec))
    )
    duplicates = scratch.stage(
        with_source.filter(F.col("source") != F.col("own")).select(
            "key", "own", "source", F.col("leader").isNull().alias("leads")
        )
    )
    leaders = duplicates.filter("leads")
    lookup = leaders.select(
        "key", F.col("own").alias("source"), F.col("source").alias("earliest")
    )
    followers = duplicates.filter("NOT leads").join(
        lookup.hint("merge"), ["key", "source"], "left"
    )
    return leaders.select("key", "own.*", "source").unionByName(
        followers.select(
            "key", "own.*", F.coalesce("earliest", "source").alias("source")
        )
    )


def _generate_windows(batches: Batches, search: PassageSearch) -> Batches:
    """Emit one row per window. Its shortest passages start at words `[first, first + count)`."""
    multipliers = random_uint64(search.hashes, search.seed) | np.uint64(1)
    for batch in chunks(batches, "codes", 2 << 20):
        codes, word_offsets = from_binary(batch["codes"], np.uint16)
        shingles, offsets = shingle_hashes(codes, word_offsets, search.shingle_words)
        ids, columns = batch["id"].to_numpy(), []
        for multiplier in multipliers:
            hashes = shingles * multiplier
            windows = build_compact_windows(hashes, offsets, search.min_shingles)
            first, end = windows.starts(search.min_shingles)
            key = hashes[offsets[windows.row] + windows.center].view(np.int64)
            columns.append(np.stack([key, ids[windows.row], first, end - first]))
        columns = np.concatenate(columns, axis=1)
        key, *fields = columns[:, np.lexsort(columns[2::-1])]
        groups = run_offsets(key)
        locations = pa.StructArray.from_arrays(
            [fields[0], fields[1].astype(np.int32), fields[2].astype(np.int32)],
            ["id", "first", "count"],
        )
        leaders = locations.take(
            pa.array(groups[parent_indices(groups)], mask=is_run_start(key))
        )
        yield pa.record_batch({"key": key, "own": locations, "leader": leaders})


def _merge_intervals(batches: Batches, search: PassageSearch) -> Batches:
    """Merge duplicate windows into candidate word ranges for verification.

    A range whose min-hashes are all duplicates is also emitted with its own document as the source.
    """
    tail_words = search.min_words - 1
    for batch in batches:
        window_cols = (batch[name].to_numpy() for name in ("id", "first", "count"))
        columns = np.stack(
            [*window_cols, *(col.to_numpy() for col in batch["source"].flatten())]
        )
        order = np.lexsort((columns[3], columns[0]))
        ids, first, count, source, source_first, source_count = columns[:, order]
        global_starts = np.cumsum(is_run_start(ids)) * _POSITION_STRIDE + first
        pair_base = np.cumsum(is_run_start(ids, source)) * _POSITION_STRIDE

        fully_covered = covered(global_starts, global_starts + count, search.hashes)

        source_end = source_first + source_count + tail_words
        order, passages = merge_intervals(
            pair_base + source_first, pair_base + source_end
        )
        is_cross_doc = segmented_reduce(np.logical_or, (source != ids)[order], passages)
        fields = (
            ids,
            first,
            first + count + tail_words,
            source,
            source_first,
            source_end,
        )
        reducers = (np.minimum, np.minimum, np.maximum) * 2
        yield _build_candidate_batch(
            *(
                segmented_reduce(op, field[order], passages)[is_cross_doc]
                for op, field in zip(reducers, fields)
            )
        )

        _, runs = merge_intervals(*fully_covered)
        starts = fully_covered[0][runs[:-1]]
        ends = fully_covered[1][runs[1:] - 1]
        ids = ids[is_run_start(ids)][starts // _POSITION_STRIDE - 1]
        zeros = np.zeros(len(starts))
        yield _build_candidate_batch(
            ids,
            starts % _POSITION_STRIDE,
            ends % _POSITION_STRIDE + tail_words,
            ids,
            zeros,
            zeros,
        )


def _build_candidate_batch(
    ids, start, end, source, source_start, source_end
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "id": ids,
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
            "source": source,
            "source_start": source_start.astype(np.int32),
            "source_end": source_end.astype(np.int32),
        }
    )


def _verify_candidates(
    candidates: DataFrame, codes: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return verified `passages` and unmatched fingerprints (`standing`) per candidate document."""
    sources = codes.select(F.col("id").alias("source"), "codes")
    num_words = F.col("source_end") - F.col("source_start")
    excerpt = F.substring("codes", 2 * F.col("source_start") + 1, 2 * num_words).alias(
        "excerpt"
    )
    candidates_by_doc = (
        candidates.join(sources.hint("merge"), "source")
        .select("id", F.struct("start", "end", "source", excerpt).alias("candidate"))
        .groupBy("id")
        .agg(F.collect_list("candidate").alias("candidates"))
    )
    return map_batches(
        candidates_by_doc.join(codes.hint("merge"), "id"),
        partial(_verify_batches, search=search),
        "id bigint, passages array<struct<start: bigint, end: bigint, source: bigint>>, "
        "standing array<struct<fingerprint: bigint, starts: array<int>>>",
    )


def _verify_batches(batches: Batches, search: PassageSearch) -> Batches:
    for batch in chunks(batches, "codes", 128 << 10):
        codes, offsets = from_binary(batch["codes"], np.uint16)
        start, end, source, excerpts = batch["candidates"].flatten().flatten()
        row = parent_indices(
            lengths_to_offsets(batch["candidates"].value_lengths().to_numpy())
        )
        start = offsets[row] + start
        end = offsets[row] + end
        source = source.to_numpy()
        is_self = source == batch["id"].to_numpy()[row]

        excerpts = excerpts.filter(~is_self)
        matched, starts, ends = matching(
            codes, start[~is_self], end[~is_self], excerpts, search
        )
        matched_rows = row[~is_self][matched]
        passages = {
            "start": starts - offsets[matched_rows],
            "end": ends - offsets[matched_rows],
            "source": source[~is_self][matched],
        }

        is_removed = np.zeros(len(codes), bool)
        is_removed[concat_ranges(starts, ends - starts)] = True
        removed_cumsum = lengths_to_offsets(is_removed)
        pos = concat_ranges(
            start[is_self], end[is_self] - start[is_self] - search.min_words + 1
        )
        pos = pos[
            removed_cumsum[pos + search.min_words] - removed_cumsum[pos]
            < search.min_words
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "passages": _to_struct_lists(passages, matched_rows, len(batch)),
                "standing": _compute_fingerprints(
                    codes, offsets, pos, search.min_words
                ),
            }
        )


def _compute_fingerprints(
    codes: np.ndarray, offsets: np.ndarray, positions: np.ndarray, width: int
) -> pa.Array:
    """Fingerprint the passages at `positions`, grouping their starts by document and fingerprint."""
    positions = np.sort(positions)
    runs = run_offsets(positions - np.arange(len(positions)))
    lengths = np.diff(runs) + width - 1
    hashes = sliding_hashes(
        codes[concat_ranges(positions[runs[:-1]], lengths)], width
    ).view(np.int64)
    fingerprints = hashes[
        concat_ranges(lengths_to_offsets(lengths)[:-1], np.diff(runs))
    ]
    rows = np.searchsorted(offsets, positions, side="right") - 1
    order = np.lexsort((fingerprints, rows))
    rows, fingerprints, starts = (
        rows[order],
        fingerprints[order],
        (positions - offsets[rows])[order],
    )
    groups = run_offsets(rows, fingerprints)
    fields = {
        "fingerprint": fingerprints[groups[:-1]],
        "starts": to_lists(starts.astype(np.int32), groups),
    }
    return _to_struct_lists(fields, rows[groups[:-1]], len(offsets) - 1)


def _to_struct_lists(fields: dict, rows: np.ndarray, row_count: int) -> pa.Array:
    offsets = np.searchsorted(rows, np.arange(row_count + 1))
    return to_lists(pa.record_batch(fields).to_struct_array(), offsets)


def _find_exact_duplicates(
    unmatched: DataFrame, search: PassageSearch, scratch: Scratch
) -> DataFrame:
    """Return unmatched passages that share a fingerprint with one in a lower-id document."""
    fingerprint_stats = unmatched.groupBy("fingerprint").agg(
        F.min("id").alias("source"), F.count("*").alias("holders")
    )
    repeated = scratch.stage(
        fingerprint_stats.filter(F.col("holders") > 1).drop("holders")
    )
    duplicates = unmatched.join(broadcast_if_small(repeated), "fingerprint").filter(
        "id > source"
    )
    passages = duplicates.select("id", "source", F.explode("starts").alias("start"))
    return passages.withColumn("end", F.col("start") + search.min_words)


def _apply_cuts(batches: Batches) -> Batches:
    for batch in chunks(batches, "text", 1 << 20):
        data, offsets = from_binary(batch["text"])
        words = find_words(data, offsets)
        row = parent_indices(
            lengths_to_offsets(batch["cuts"].value_lengths().to_numpy())
        )
        start, end, source = (
            field.to_numpy() for field in batch["cuts"].flatten().flatten()
        )
        order, merged = merge_intervals(
            row * _POSITION_STRIDE + start, row * _POSITION_STRIDE + end
        )
        row = row[order][merged[:-1]]
        source = segmented_reduce(np.minimum, source[order], merged)
        first = words.offsets[row] + start[order][merged[:-1]]
        end = words.offsets[row] + segmented_reduce(np.maximum, end[order], merged)

        keep_mask = np.ones(len(data), bool)
        for i, span in zip(row.tolist(), zip(first.tolist(), end.tolist())):
            keep_mask[
                slice(*_removal_byte_range(data, offsets[i : i + 2], words, i, *span))
            ] = False
        lengths = [
            np.count_nonzero(keep_mask[a:b]) for a, b in pairwise(offsets.tolist())
        ]

        count_code_points = code_point_counter(data)
        removed = {
            "start": count_code_points(words.starts[first])
            - count_code_points(offsets[row]),
            "end": count_code_points(words.ends[end - 1])
            - count_code_points(offsets[row]),
            "source": source,
        }
        yield pa.record_batch(
            {
                "clean_text": to_binary(
                    data[keep_mask], lengths_to_offsets(lengths)
                ).view(pa.string()),
                "n_removed_words": np.bincount(row, end - first, len(batch)).astype(
                    np.int64
                ),
                "removed": _to_struct_lists(removed, row, len(batch)),
            }
        )


def _removal_byte_range(
    data, bounds, words, row: int, first: int, end: int
) -> tuple[int, int]:
    """Return the byte range to remove for a word span, preserving an adjacent line break."""
    if end == words.offsets[row + 1]:
        return (
            words.ends[first - 1] if first > words.offsets[row] else bounds[0]
        ), bounds[1]
    if (
        first > words.offsets[row]
        and 0x0A in data[words.ends[end - 1] : words.starts[end]]
    ):
        return words.ends[first - 1], words.ends[end - 1]
    return words.starts[first], words.starts[end]
