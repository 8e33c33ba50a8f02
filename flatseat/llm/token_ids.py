"""Encode batches of texts as token ids using a `tokenizers` vocabulary."""

import string
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flatseat.llm.arrays import from_binary, lengths_to_offsets, to_lists
from flatseat.llm.frames import chunks

EncodedBatches = Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]

# End of the Latin, Greek and Cyrillic Unicode blocks. Their letters never combine when normalized.
_ALPHABETS_END = 0x530


class TextEncoder:
    """Encode whole texts without adding special tokens.

    The tokenizer is serialized as its JSON definition. When broadcast, it loads once per worker.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    def encode(self, batch: pa.RecordBatch) -> EncodedBatches:
        """Yield chunks of a batch, each with the token ids and offsets for its `text` column."""
        for chunk in chunks([batch], "text", 1 << 20):
            yield chunk, *from_binary(
                _encode_deduplicated(self._text_ids, chunk["text"]), np.uint32
            )

    def _text_ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordEncoder(TextEncoder):
    """Faster equivalent of `TextEncoder` for tokenizers that drop whitespace and split punctuation.

    Each distinct word in a batch is encoded once. Words of plain letters are passed directly to the
    tokenizer's model, since normalization and pre-tokenization would cost more than the merges.
    """

    def encode(self, batch: pa.RecordBatch) -> EncodedBatches:
        words = pc.ascii_split_whitespace(batch["text"])
        word_offsets = words.offsets.to_numpy()
        words = words.values.dictionary_encode()
        ids_by_word = self._word_ids(words.dictionary)
        batch = batch.append_column("words", to_lists(words.indices, word_offsets))
        for chunk in chunks([batch], "text", 2 << 20):
            ids, offsets = from_binary(
                ids_by_word.take(chunk["words"].flatten()), np.uint32
            )
            yield chunk, ids, offsets[
                lengths_to_offsets(chunk["words"].value_lengths().to_numpy())
            ]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        char_map = self._spelling
        suffixes = pc.utf8_ltrim(words, "".join(map(chr, char_map)))
        use_fast_path = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
        letters = pc.if_else(
            use_fast_path, pc.ascii_rtrim(words, string.punctuation), ""
        )
        normalized = pa.array(
            " ".join(letters.to_pylist()).translate(char_map).split(" ")
        )
        remainder_ids = _encode_deduplicated(
            self._text_ids, pc.if_else(use_fast_path, suffixes, words)
        )
        return pc.binary_join_element_wise(
            _encode_deduplicated(self._model_ids, normalized), remainder_ids, b""
        )

    @cached_property
    def _model_ids(self) -> Callable[[str], bytes]:
        tokenize = self._tokenizer.model.tokenize
        return lambda word: array(
            "I", [t.id for t in tokenize(word)] if word else []
        ).tobytes()

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Map each letter to its normalized form, if that is the same alone and inside a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        forms = {
            c: "".join(preprocess(c))
            for c in map(chr, range(_ALPHABETS_END))
            if c.isalpha()
        }
        return {
            ord(c): form
            for c, form in forms.items()
            if preprocess(f"a{c}a") == [f"a{form}a"]
        }


def _encode_deduplicated(encode: Callable[[str], bytes], texts: pa.Array) -> pa.Array:
    """Return the encoding of each text, encoding each distinct value only once."""
    distinct = texts.dictionary_encode()
    encoded = pa.array(map(encode, distinct.dictionary.to_pylist()), pa.binary())
    return encoded.take(distinct.indices)
