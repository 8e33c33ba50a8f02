import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatseat.llm import jobs
from flatseat.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from flatseat.llm.token_ids import WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    generate_words,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, table_rows

WORD_BPE = "word_bpe_49k.json"


def encode_texts(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_BPE, True), ("byte_bpe_50k.json", False)]
)
def test_sequences_match_concatenated_document_tokens(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|> ΟΔΟΣ 12 'll",
        " ".join(generate_words(0, 20_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "ids", "offset", "part")
    tokenizer_path = get_tokenizer_path(name)
    pieces_df = pack_documents(
        docs_df, tokenizer_path, end_id=1, sequence_length=64, by_word=by_word
    )
    sequences = collect_sorted_rows(
        assemble_sequences(pieces_df, pad_id=7, sequence_length=64)
    )
    doc_tokens = encode_texts(name, texts)
    expected_ids = sum(doc_tokens, [])
    assert [row[0] for row in sequences] == list(range(len(sequences)))
    actual_ids = np.frombuffer(b"".join(row[1] for row in sequences), ID_TYPE).tolist()
    assert actual_ids == expected_ids + [7] * (-len(expected_ids) % 64)
    for _, ids, n_tokens, boundaries in sequences:
        segments = [
            doc_tokens[b.doc_id][b.start : b.start + b.length] for b in boundaries
        ]
        assert sum(segments, []) == np.frombuffer(ids, ID_TYPE)[:n_tokens].tolist()


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(get_tokenizer_path(WORD_BPE)).read_text("utf-8")
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


FRAGMENTS = st.sampled_from(
    [" ", "the", "'s", "'", ".", "!!", "İ", "Σ", "<|endoftext|>", "7"]
)


@given(
    parts=st.lists(FRAGMENTS | st.characters(max_codepoint=0x540) | st.text(max_size=2))
)
@example(parts=[f"{c} {c}{c}, x{c}x " for c in map(chr, range(0x540))])
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(encoders, parts):
    (word_encoder, tokenizer), text = encoders, "".join(parts)
    [(_, ids, _)] = word_encoder.encode(pa.record_batch({"text": [text]}))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packs_rows_with_duplicate_or_null_ids(spark):
    docs_df = make_docs_df(spark, [(1, "a"), (1, "a"), (None, None)])
    pieces_df = pack_documents(
        docs_df, get_tokenizer_path(WORD_BPE), end_id=1, sequence_length=3
    )
    assert collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "doc_id", "start", "length"
    ) == [
        (0, 0, 1, 0, 2),
        (0, 2, 1, 0, 1),
        (1, 0, 1, 1, 1),
        (1, 1, None, 0, 1),
    ]
    assert pack_documents(
        docs_df.limit(0), get_tokenizer_path(WORD_BPE), end_id=1
    ).isEmpty()


def test_job_packs_each_token_once_without_shuffle(spark, sample_dir):
    result_df = jobs.packed_pieces(spark, sample_dir)
    assert "Exchange hashpartitioning" not in get_physical_plan(result_df)
    rows = table_rows(sample_dir, "documents")
    tokens_by_id = dict(
        zip(
            (r["doc_id"] for r in rows),
            encode_texts(WORD_BPE, (r["text"] for r in rows)),
        )
    )
    position = 0
    packed_counts = dict.fromkeys(tokens_by_id, 0)
    for piece in result_df.orderBy("sequence_id", "offset").collect():
        ids = np.array(tokens_by_id[piece.doc_id], ID_TYPE)
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert piece.offset + piece.length <= 2048
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_id.items()}
