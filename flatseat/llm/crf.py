"""A skip-chain conditional random field (Sutton and McCallum, 2004) over a batch of texts.

Adjacent tokens are linked in a linear chain. Skip edges also link each capitalised or numeric token
to the highest-confidence mention of the same word in its document, and that mention to the
highest-confidence one among all similar words. The graph has cycles, so marginals are estimated by
loopy belief propagation. This lets one mention in an informative context determine the label of any
number of other mentions.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatseat.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix,
    lengths_to_offsets,
    parent_indices,
    random_uint64,
    segmented_reduce,
    run_offsets,
    to_binary,
)
from flatseat.llm.text import Spans, find_spans, hash_spans, is_space

_SLOT_BITS = 20
# Size of the feature context window. Texts are separated by this many padding nodes with label 0.
_PADDING_NODES = 3
# Words are similar if they share a prefix of this many bytes.
_STEM_BYTES = 5
# Cap (in log odds) on the evidence against any entity label of a repeated word. Without it, many
# mentions in uninformative contexts would outweigh the one informative mention.
_MAX_PENALTY = 4.0
# A token's chain-edge and skip-edge rewards sum to at most that penalty, so repetition alone never
# produces an entity.
_MAX_REWARDS = np.array(
    [0.3, _MAX_PENALTY - 0.3, _MAX_PENALTY - 0.3], np.float32
).reshape(3, 1, 1)
# Training margin: subtracted from the true label's score so that it learns to win by this much.
_HANDICAP = 3.0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_JOINER = 8
_CAPITALISED = 16

_BYTE_CLASS = np.zeros(256, np.uint8)
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[0x80:] = _LOWER
_BYTE_CLASS[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASS[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASS[[ord("-"), ord("_")]] = _JOINER


class Graph(NamedTuple):
    """The CRF graph of a batch of texts. Token `i` is node `nodes[i]`; other nodes are padding.

    `edges` holds the endpoints of the chain edges, the same-word edges and the similar-word edges.
    Skip edges form stars, stored contiguously with the hub as the first endpoint. The hub is
    initially the first mention; the model reassigns it to the highest-confidence mention.
    """

    tokens: Spans
    nodes: np.ndarray
    features: np.ndarray
    edges: tuple[tuple[slice | np.ndarray, slice | np.ndarray], ...]


def build_graph(texts: pa.Array) -> Graph:
    """Tokenize texts into words, punctuation and line breaks, and build their features and edges."""
    data, text_offsets = from_binary(texts)
    in_token = ~(is_space(data) & (data != 0x0A) | _is_wide_punctuation(data))
    tokens = find_spans(in_token, in_token & (_BYTE_CLASS[data] > 0), text_offsets)
    encoded = to_binary(
        data[in_token], lengths_to_offsets(tokens.ends - tokens.starts)
    ).dictionary_encode()

    text_idx = parent_indices(tokens.offsets)
    nodes = np.arange(len(text_idx)) + _PADDING_NODES * (text_idx + 1)
    vocab_idx = np.full(
        len(text_idx) + _PADDING_NODES * (len(texts) + 1), len(encoded.dictionary)
    )
    vocab_idx[nodes] = encoded.indices.to_numpy()
    word, stem, shape, length_bucket = (
        np.append(attr, np.uint64(0))[vocab_idx]
        for attr in _compute_token_attributes(encoded.dictionary)
    )

    mentions = np.flatnonzero(shape[nodes] & np.uint64(_CAPITALISED | _DIGIT))
    doc_hash = mix(text_idx[mentions].view(np.uint64))
    mentions = nodes[mentions]
    word_edges = _build_star_edges(mentions, doc_hash + word[mentions])
    is_first_mention = ~np.isin(mentions, word_edges[1])
    stem_edges = _build_star_edges(
        mentions[is_first_mention], (doc_hash + stem[mentions])[is_first_mention]
    )
    edges = ((slice(0, -1), slice(1, None)), word_edges, stem_edges)
    return Graph(tokens, nodes, _build_feature_keys(word, shape, length_bucket), edges)


@dataclass
class SkipChainCRF:
    """A skip-chain CRF with weights per (feature, label) and per (edge type, label pair).

    `features` holds the keys of the known features in ascending order of frequency. Unknown
    features share one extra, final weight row, which stays zero.
    """

    features: np.ndarray
    feature_weights: np.ndarray
    edge_weights: np.ndarray
    # Number of message-passing iterations. Fixed, so that no result depends on the rest of its batch.
    sweeps: int = 12

    @classmethod
    def fit(
        cls,
        batches: list[tuple[Graph, np.ndarray]],
        n_labels: int,
        epochs: int,
        learning_rate: float = 1.0,
    ) -> "SkipChainCRF":
        """Maximise the likelihood of labelled tokens with AdaGrad, using beliefs as the marginals."""
        keys, counts = np.unique_counts(
            np.concatenate([g.features.ravel() for g, _ in batches])
        )
        features = keys[np.argsort(counts, kind="stable")][
            np.count_nonzero(counts < 3) :
        ]
        weights = np.zeros((len(features) + 1, n_labels), np.float32)
        edge_weights = np.zeros((3, n_labels, n_labels), np.float32)
        model = cls(features, weights, edge_weights)

        # Some edge weights are frozen: features already score transitions into and out of an entity,
        # two non-entity tokens score zero, and two mentions of one entity get the maximum reward.
        trainable = np.ones_like(edge_weights)
        entity_labels = np.arange(1, n_labels)
        trainable[0, 0] = trainable[0, :, 0] = trainable[:, 0, 0] = trainable[
            1, entity_labels, entity_labels
        ] = 0
        edge_weights[1] = -2 * _MAX_PENALTY * (1 - np.eye(n_labels))
        edge_weights[1, entity_labels, entity_labels] = _MAX_REWARDS[1]
        grad_sq_sum = np.ones_like(weights)
        edge_grad_sq_sum = np.ones_like(edge_weights)
        for graph, token_labels in batches * epochs:
            gradient, edge_gradient = model._gradient(graph, token_labels)
            grad_sq_sum += gradient**2
            weights[:-1] += (learning_rate * gradient / np.sqrt(grad_sq_sum))[:-1]
            edge_grad_sq_sum += edge_gradient**2
            edge_weights += (
                learning_rate * trainable * edge_gradient / np.sqrt(edge_grad_sq_sum)
            )
            np.clip(edge_weights, -2 * _MAX_PENALTY, _MAX_REWARDS, out=edge_weights)
        return cls(features, weights, edge_weights)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the probability of each label (rows) for each token (columns)."""
        unary = self._local_potentials(graph, self._rows(graph.features))
        edges = _recentre_stars(graph.edges, unary)
        beliefs, _ = propagate_beliefs(
            unary, edges, np.exp(self.edge_weights), self.sweeps
        )
        return beliefs[:, graph.nodes]

    def _gradient(
        self, graph: Graph, token_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts for the features and for the label pairs on edges."""
        labels = np.zeros(graph.features.shape[1], np.int64)
        labels[graph.nodes] = token_labels
        observed = np.eye(self.feature_weights.shape[1], dtype=np.float32)[:, labels]
        rows = self._rows(graph.features)
        potentials = np.exp(self.edge_weights)
        unary = self._local_potentials(graph, rows, -_HANDICAP * observed)
        edges = _recentre_stars(graph.edges, unary)
        beliefs, messages = propagate_beliefs(unary, edges, potentials, self.sweeps)

        residuals = np.tile(observed - beliefs, len(rows))
        gradient = [
            np.bincount(rows.ravel(), residual, len(self.feature_weights))
            for residual in residuals
        ]
        edge_gradient = []
        for (a, b), (to_a, to_b), potential in zip(edges, messages, potentials):
            from_a = _normalise(beliefs[:, a] / to_a)
            from_b = _normalise(beliefs[:, b] / to_b)
            from_a /= (from_a * (potential @ from_b)).sum(axis=0)
            edge_gradient.append(
                observed[:, a] @ observed[:, b].T - potential * (from_a @ from_b.T)
            )
        return np.column_stack(gradient).astype(np.float32), np.array(edge_gradient)

    def _local_potentials(
        self, graph: Graph, rows: np.ndarray, score_offset=np.float32(0)
    ) -> np.ndarray:
        scores = sum(self.feature_weights.take(row, axis=0) for row in rows).T.copy()
        scores += score_offset
        unary = np.exp(np.maximum(scores - scores.max(axis=0), -20))
        skip_nodes = np.concatenate(
            [endpoint for endpoints in graph.edges[1:] for endpoint in endpoints]
        )
        min_potential = unary[0, skip_nodes] / np.exp(_MAX_PENALTY)
        unary[1:, skip_nodes] = np.maximum(unary[1:, skip_nodes], min_potential)
        is_padding = np.ones(unary.shape[1], bool)
        is_padding[graph.nodes] = False
        unary[:, is_padding] = np.eye(len(unary), 1)
        return unary

    def _rows(self, keys: np.ndarray) -> np.ndarray:
        rows = self._slots.take(_feature_slot(keys))
        return np.where(self.features.take(rows) == keys, rows, len(self.features))

    @cached_property
    def _slots(self) -> np.ndarray:
        """Hash table of weight row indices. On a collision, the more frequent feature is kept."""
        slots = np.zeros(1 << _SLOT_BITS, np.int32)
        np.maximum.at(
            slots,
            _feature_slot(self.features),
            np.arange(len(self.features), dtype=np.int32),
        )
        return slots


def propagate_beliefs(
    unary: np.ndarray, edges: tuple, potentials: np.ndarray, sweeps: int
):
    """Run sum-product message passing over nodes (columns of `unary`) and several edge types.

    Each edge type is either a chain, given as slices, or a set of stars, whose hubs pool incoming
    messages. Returns the beliefs and, per edge type, the messages to the first and second endpoints.
    """
    beliefs = unary.copy()
    messages = [np.ones((2, *unary[:, a].shape), unary.dtype) for a, _ in edges]
    star_offsets = [None if isinstance(a, slice) else run_offsets(a) for a, _ in edges]
    for _ in range(sweeps):
        for (a, b), (to_a, to_b), potential in zip(edges, messages, potentials):
            from_a = beliefs[:, a] / to_a
            from_b = beliefs[:, b] / to_b
            _normalise(np.matmul(potential, from_b, out=to_a))
            _normalise(np.matmul(potential.T, from_a, out=to_b))
        beliefs[:] = unary
        for (a, b), (to_a, to_b), offsets in zip(edges, messages, star_offsets):
            if offsets is None:
                beliefs[:, a] *= to_a
            elif len(a):
                pooled, to_a[:] = _pool_messages(to_a, offsets)
                beliefs[:, a[offsets[:-1]]] *= pooled
            beliefs[:, b] *= to_b
    return _normalise(beliefs), messages


def _pool_messages(
    messages: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the product of each hub's incoming messages, and the factor each message contributes.

    A label's pooled log odds are floored at its highest log odds in any single message. All
    uninformative mentions of a word together therefore penalise the hub no more than one does.
    """

    def to_clipped_potentials(total: np.ndarray, floor: np.ndarray) -> np.ndarray:
        scores = np.maximum(total, floor)
        return np.exp(np.maximum(scores - scores.max(axis=0), -20))

    star_idx = parent_indices(offsets)
    starts = offsets[:-1]
    log_odds = np.log(messages / messages[0])
    total = np.add.reduceat(log_odds, starts, axis=1)
    best = np.maximum.reduceat(log_odds, starts, axis=1)
    is_best = log_odds == best[:, star_idx]
    is_best &= (np.add.reduceat(is_best, starts, axis=1) == 1)[:, star_idx]
    second_best = np.maximum.reduceat(
        np.where(is_best, -np.inf, log_odds), starts, axis=1
    )
    pooled = to_clipped_potentials(total, best)
    leave_one_out = to_clipped_potentials(
        total[:, star_idx] - log_odds,
        np.where(is_best, second_best[:, star_idx], best[:, star_idx]),
    )
    return pooled, pooled[:, star_idx] / leave_one_out


def _recentre_stars(edges: tuple, unary: np.ndarray) -> tuple:
    """Return the edges with each star's hub reassigned to the node most likely to be an entity."""
    chain_edges, word_edges, stem_edges = edges
    entity_odds = unary[1:].max(axis=0, initial=0) / unary[0]
    node_map = np.arange(unary.shape[1])
    recentred = [chain_edges]
    for a, b in (word_edges, stem_edges):
        a, b = node_map[a], node_map[b]
        hubs = np.unique(a)
        nodes = np.append(hubs, b)
        star_keys = np.append(hubs, a)
        order = np.argsort(-entity_odds[nodes], kind="stable")
        a, b = _build_star_edges(nodes[order], star_keys[order])
        node_map[hubs] = a[run_offsets(a)[:-1]]
        recentred.append((a, b))
    return tuple(recentred)


def _normalise(weights: np.ndarray) -> np.ndarray:
    weights /= weights.sum(axis=0)
    return weights


def _is_wide_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a byte mask for U+0080 to U+00BF and U+2000 to U+203F (quotes, dashes and spaces)."""
    mask = np.zeros(len(data), bool)
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = True
    return mask


def _compute_token_attributes(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the word hash, stem hash, shape flags and length bucket of each distinct token."""
    words = words.view(pa.string())
    data, offsets = from_binary(words)
    classes = _BYTE_CLASS[data]
    classes[offsets[:-1]] &= ~np.uint8(_UPPER)
    is_capitalised = pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1))
    shape = segmented_reduce(np.bitwise_or, classes, offsets).astype(np.uint64)
    shape[is_capitalised.to_numpy(zero_copy_only=False)] |= np.uint64(_CAPITALISED)
    length_bucket = np.searchsorted(
        [1, 2, 3, 6, 9, 13, 20], np.diff(offsets), side="right"
    )

    data, offsets = from_binary(pc.utf8_lower(words))
    starts, ends = offsets[:-1], offsets[1:]
    stem = hash_spans(data, starts, np.minimum(ends, starts + _STEM_BYTES))
    return hash_spans(data, starts, ends), stem, shape, length_bucket.astype(np.uint64)


def _build_feature_keys(
    word: np.ndarray, shape: np.ndarray, length_bucket: np.ndarray
) -> np.ndarray:
    """Return the 64-bit feature keys of each node, one row per feature template.

    Context features are always crossed with the node's own shape, and punctuation with the
    preceding word. An unseen context therefore contributes nothing to the score.
    """
    shape_hash = mix(shape + GOLDEN_RATIO_64)
    # The word itself or, for punctuation, the phrase since the last word, such as "Dr." or "token =".
    phrase = word
    for _ in range(_PADDING_NODES - 1):
        phrase = np.where(
            (shape > 0) | (word == 0), word, word + np.roll(phrase, 1) * GOLDEN_RATIO_64
        )
    prev_phrase = np.roll(phrase, 1)
    prev2_phrase = np.roll(phrase, 2) * GOLDEN_RATIO_64
    templates = (
        np.full_like(word, GOLDEN_RATIO_64),
        word,
        shape_hash,
        shape_hash + length_bucket,
        shape_hash + prev_phrase,
        shape_hash + prev_phrase + length_bucket,
        shape_hash + prev_phrase + prev2_phrase,
        shape_hash + prev2_phrase + np.roll(shape, 1),
    )
    features = np.empty((len(templates), len(word)), np.uint64)
    for row, template, multiplier in zip(
        features, templates, random_uint64(len(templates), seed=2)
    ):
        np.multiply(template, multiplier | np.uint64(1), out=row)
    return features


def _feature_slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _build_star_edges(
    nodes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from the first node of each key to all other nodes with that key, in key order."""
    order = np.argsort(keys, kind="stable")
    nodes = nodes[order]
    offsets = run_offsets(keys[order])
    hubs = nodes[offsets[parent_indices(offsets)]]
    return hubs[hubs != nodes], nodes[hubs != nodes]
