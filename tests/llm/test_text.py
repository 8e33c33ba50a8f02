import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flatseat.llm.arrays import from_varints, lengths_to_offsets, to_varints
from flatseat.llm.frames import BATCH_BYTES_SETTING, chunks, map_batches, rebatch_by_key
from flatseat.llm.text import shingle_hashes, word_hashes
from tests.llm.corpus import lower_words

text_lists = st.lists(st.text("abAé \n\x00\x0b ", max_size=30), max_size=6)


@given(text_lists, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    hashes, offsets = shingle_hashes(*word_hashes(pa.array(["cut", *texts])[1:]), width)
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(lower_words, texts)
    ]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    flattened = [shingle for shingles in expected for shingle in shingles]
    assert len(set(flattened)) == len(set(hashes)) == len(set(zip(flattened, hashes)))


@given(st.lists(st.integers(0, 4), max_size=20), st.integers(1, 5))
def test_rebatch_by_key_keeps_each_group_in_one_batch(keys, batch_rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = table.to_batches(batch_rows)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_chunks_do_not_split_rows():
    batch = pa.record_batch({"text": ["aa", "", "b" * 50, "cc", "dd"]})
    actual = [
        chunk["text"].to_pylist() for chunk in chunks([batch, batch[:0]], "text", 10)
    ]
    assert actual == [["aa", "", "b" * 50], ["cc", "dd"]]


@given(
    st.lists(st.text("ab", max_size=12), max_size=20),
    st.integers(1, 5),
    st.integers(1, 20),
)
def test_chunks_are_independent_of_input_batch_size(rows, batch_rows, chunk_size):
    table = pa.table({"text": pa.array(rows, pa.string())})
    from_single_batch, from_small_batches = (
        [
            chunk["text"].to_pylist()
            for chunk in chunks(table.to_batches(limit), "text", chunk_size)
        ]
        for limit in (None, batch_rows)
    )
    assert (
        from_single_batch == from_small_batches and sum(from_single_batch, []) == rows
    )


def test_chunk_row_count_is_capped_for_empty_texts():
    batch = pa.record_batch({"text": [""] * 5_000})
    assert [len(chunk) for chunk in chunks([batch] * 5, "text", 1000)] == [
        10_000,
        10_000,
        5_000,
    ]


def test_map_batches_limits_batch_bytes_unless_overridden_by_session(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    def get_max_batch_size(session) -> int:
        docs = session.range(100, numPartitions=1).selectExpr(
            "repeat('x', 100000) AS text"
        )
        return max(
            size
            for (size,) in map_batches(docs, get_batch_sizes, "rows bigint").collect()
        )

    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_SETTING, "32m")
    assert get_max_batch_size(spark.newSession()) <= 11
    assert get_max_batch_size(configured_session) == 100


@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.sampled_from([0, 127, 128, 2**14]))
    )
)
def test_varint_encoding_round_trips_per_row(rows):
    counts = np.array(sum(rows, []), np.int64)
    encoded = to_varints(counts, lengths_to_offsets([len(row) for row in rows]))
    assert [from_varints(encoded[i : i + 1]).tolist() for i in range(len(rows))] == rows
