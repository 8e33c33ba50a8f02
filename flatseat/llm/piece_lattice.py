"""SentencePiece segmentation lattice with forward-filtering, backward-sampling."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from flatseat.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix,
    lengths_to_offsets,
    local_indices,
    to_binary,
)

_SPACE_BYTE = 0x20
# Probabilities are compared as fixed-point integers so that sampling is independent of batching.
_PROBABILITY_SCALE = 1 << 32


class _Lattice(NamedTuple):
    """Lattice edges grouped by end byte, with `first` indexing the first edge of each group.

    Sampling selects the first edge in a group whose cumulative `threshold` exceeds the draw.
    """

    first: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    threshold: np.ndarray


@dataclass
class PieceModel:
    """A SentencePiece vocabulary with byte fallback.

    `pieces` holds the bytes of each piece, indexed by id, with the whitespace marker replaced by a
    space. `log_probabilities` is NaN for special ids (control, unknown, unused and byte ids).
    """

    pieces: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "PieceModel":
        """Load a SentencePiece model file.

        Unigram models provide their own probabilities. BPE models only rank pieces by merge order,
        so their probabilities are derived from that rank using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in normal_ids])
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf / zipf.sum())

        pieces = [b""] * len(model)
        log_probabilities = np.full(len(model), np.nan)
        log_probabilities[normal_ids] = scores
        for i in normal_ids:
            pieces[i] = model.id_to_piece(i).replace("▁", " ").encode()
        for byte, i in enumerate(byte_ids):
            pieces[i] = bytes([byte])
        return cls(pieces, log_probabilities, np.array(byte_ids, np.int32))

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float):
        """Sample one segmentation per text and return the flattened piece ids and their offsets.

        A segmentation's probability is proportional to the product of its piece probabilities,
        raised to `alpha`. The lattice splits into independent segments at byte boundaries that no
        piece can span, so the forward pass runs once per distinct segment and the backward pass
        once per occurrence. Each random draw is a hash of the text's seed and the byte position
        within the text.
        """
        data, offsets = from_binary(texts)
        non_empty = np.diff(offsets) > 0
        # As in SentencePiece, prepend a space so the first word is tokenised like any other.
        data = np.insert(data, offsets[:-1][non_empty], _SPACE_BYTE)
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned[data[:-1].astype(np.intp) << 8 | data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = to_binary(data, bounds).dictionary_encode()
        distinct_data, distinct_offsets = from_binary(segments.dictionary)
        lattice = self._filter_forward(distinct_data, distinct_offsets, alpha)

        text_seeds = seeds - offsets[:-1].view(np.uint64) * GOLDEN_RATIO_64
        segment_seeds = np.repeat(text_seeds, np.diff(np.searchsorted(bounds, offsets)))
        node = distinct_offsets[1:][segments.indices.to_numpy()] - 1
        pos, start = bounds[1:] - 1, bounds[:-1]
        sampled_ids = np.full(len(data), -1, np.int32)
        while len(pos):
            draw = (
                mix(segment_seeds + pos.view(np.uint64) * GOLDEN_RATIO_64)
                >> np.uint64(32)
            ).view(np.int64)
            edge = lattice.first[node]
            pending = np.flatnonzero(lattice.threshold[edge] <= draw)
            while len(pending):
                edge[pending] += 1
                pending = pending[lattice.threshold[edge[pending]] <= draw[pending]]
            sampled_ids[pos], length = lattice.piece[edge], lattice.length[edge]
            pos, node = pos - length, node - length
            active = np.flatnonzero(pos >= start)
            pos = pos[active]
            node = node[active]
            start = start[active]
            segment_seeds = segment_seeds[active]
        ends = np.flatnonzero(sampled_ids >= 0)
        return sampled_ids[ends], np.searchsorted(ends, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids to bytes and strip the leading space."""
        in_vocab = (ids >= 0) & (ids < len(self.pieces))
        piece_bytes = self._spelling.take(np.where(in_vocab, ids, len(self.pieces)))
        data, piece_offsets = from_binary(piece_bytes)
        texts = to_binary(data, piece_offsets[offsets])
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> _Lattice:
        """Compute edge sampling probabilities by summing over all segmentations of each prefix."""
        level = local_indices(offsets)
        nodes = np.argsort(
            level.astype(np.min_scalar_type(level.max(initial=0))), kind="stable"
        )
        matches = self._matches(data, offsets)
        degree = np.zeros(len(data), np.int64)
        for _, ends, _ in matches:
            degree[ends] += 1
        # Store edges in level order so each step of the forward pass reads one contiguous slice.
        nodes = nodes[degree[nodes] > 0]
        degree = degree[nodes]
        first_edge = np.empty(len(data), np.int64)
        edge_offsets = lengths_to_offsets(degree)
        first_edge[nodes] = edge_offsets[:-1]
        piece, length, predecessor = np.empty((3, edge_offsets[-1]), np.int64)
        next_slot = first_edge.copy()
        for size, ends, ids in reversed(matches):
            edges = next_slot[ends]
            piece[edges], length[edges], next_slot[ends] = ids, size, edges + 1
            predecessor[edges] = np.where(level[ends] >= size, ends - size, len(data))

        min_log_prob = np.nanmin(self.log_probabilities)
        edge_scores = (alpha * np.nan_to_num(self.log_probabilities, nan=min_log_prob))[
            piece
        ]
        forward = np.zeros(len(data) + 1)
        for low, high in pairwise(
            lengths_to_offsets(np.bincount(level[nodes])).tolist()
        ):
            edges = slice(edge_offsets[low], edge_offsets[high])
            in_degree = degree[low:high]
            starts = edge_offsets[low:high] - edges.start
            weight = edge_scores[edges] + forward[predecessor[edges]]
            max_weight = np.maximum.reduceat(weight, starts)
            weight = np.exp(weight - max_weight.repeat(in_degree))
            total = np.add.reduceat(weight, starts)
            forward[nodes[low:high]] = max_weight + np.log(total)
            edge_scores[edges] = weight / total.repeat(in_degree)

        cumulative = lengths_to_offsets(
            (edge_scores * _PROBABILITY_SCALE).astype(np.int64)
        )
        threshold = cumulative[1:] - cumulative[edge_offsets[:-1]].repeat(degree)
        threshold[edge_offsets[1:] - 1] = _PROBABILITY_SCALE
        return _Lattice(first_edge, piece, length, threshold)

    def _matches(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple]:
        """Find all piece matches in the segments, as (byte length, end positions, ids) tuples."""
        children, state_piece_ids = self._trie
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        has_next = np.ones(len(data), bool)
        has_next[offsets[1:] - 1] = False
        char_index = np.cumsum(is_char_start)
        has_piece = np.zeros(char_index[-1] + 1, bool)

        matches = []
        pos = np.flatnonzero(is_char_start[:-1])
        state = np.zeros(len(pos), np.intp)
        while len(pos):
            state = children[state << 8 | data[pos]].astype(np.intp)
            matched = np.flatnonzero(state_piece_ids[state] >= 0)
            size, ends = len(matches) + 1, pos[matched]
            matches.append((size, ends, state_piece_ids[state[matched]]))
            if size <= 4:
                has_piece[
                    char_index[ends] * (char_index[ends] == char_index[ends - size + 1])
                ] = True
            active = np.flatnonzero((state > 0) & has_next[pos])
            pos, state = pos[active] + 1, state[active]
        fallback_pos = np.flatnonzero(~has_piece[char_index[:-1]])
        return [(1, fallback_pos, self.byte_ids[data[fallback_pos]]), *matches]

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte trie as a transition table (0 if no child) and a piece id per state (-1 if none)."""
        transitions, terminals = {}, {}
        for i in np.flatnonzero(~np.isnan(self.log_probabilities)).tolist():
            state = 0
            for byte in self.pieces[i]:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminals[state] = i
        children = np.zeros(
            len(transitions) + 1 << 8, np.min_scalar_type(len(transitions))
        )
        children[list(transitions)] = list(transitions.values())
        state_piece_ids = np.full(len(transitions) + 1, -1, np.int32)
        state_piece_ids[list(terminals)] = list(terminals.values())
        return children, state_piece_ids

    @cached_property
    def _spanned(self) -> np.ndarray:
        """Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character."""
        spanned = np.zeros((256, 256), bool)
        spanned[:, 0x80:0xC0] = True
        for pair in {pair for piece in self.pieces for pair in pairwise(piece)}:
            spanned[pair] = True
        return spanned.ravel()

    @cached_property
    def _spelling(self) -> pa.Array:
        return pa.array([*self.pieces, b""], pa.binary())
