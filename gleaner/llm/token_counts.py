"""Counts tokens per document under a unigram model, without materializing the tokens.

Each text is split into pre-tokens at every byte pair that appears in no vocabulary piece, so the
counts match the optimal segmentation of the whole text. Each task builds a trie of the distinct
pre-tokens in a batch. The Viterbi forward score of a prefix doesn't depend on what follows, so it
is computed once per trie node, and a pre-token's terminal node holds its token count. Counting
requires no shuffle.

Texts are not truncated, and null or empty texts have zero tokens. Rows with null or duplicate ids
are counted separately. Other columns are ignored. Empty input produces empty output.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from gleaner.llm.batches import (
    MEGABYTE,
    Batches,
    to_binary_array,
    flat_bytes,
    bounds_to_run_ids,
    run_bounds,
    sum_runs,
    slice_batches_by_bytes,
)
from gleaner.llm.corpus import with_doc_key
from gleaner.operators.layout import repartition_if_needed

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


def read_piece_scores(model_file: str) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model and their log-probabilities.

    A unigram model stores these directly. A BPE model stores only its merge order, which follows
    frequency, so its probabilities are estimated from that rank using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(i).replace(_SPACE_MARKER, " "): model.get_score(i)
        for i in range(model.get_piece_size())
        if not any(is_special(i) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
    by_frequency = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic) for rank, piece in enumerate(by_frequency, 1)
    }


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and total ``log_probability`` per document.

    As in SentencePiece, a leading space is added, out-of-vocabulary characters fall back to one
    token per byte, and ties between segmentations go to the longer final piece. No other
    normalization is applied. The vocabulary is broadcast; its size is fixed by the model.
    """
    automaton_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(_build_piece_automaton(piece_scores))
    )

    def count_partition_tokens(batches: Batches) -> Batches:
        automaton = _PieceAutomaton(*automaton_broadcast.value)
        for batch in slice_batches_by_bytes(batches, 4 * MEGABYTE):
            pre_tokens, bounds = _pre_tokenize(batch["text"], automaton.joinable)
            scores, counts = _score_pre_tokens(pre_tokens.dictionary, automaton)
            codes = pre_tokens.indices.to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": sum_runs(counts[codes], bounds),
                    "log_probability": sum_runs(scores[codes], bounds),
                }
            )

    schema = "doc_id long, n_bytes long, n_tokens long, log_probability double"
    return repartition_if_needed(
        with_doc_key(docs).select("doc_id", "text")
    ).mapInArrow(count_partition_tokens, schema)


class _PieceAutomaton(NamedTuple):
    """An Aho-Corasick automaton whose states are piece prefixes. State 0 is the empty prefix."""

    moves: (
        np.ndarray
    )  # Sorted ``256 * state + byte``; transition ``i`` leads to state ``i``.
    fallback: np.ndarray  # Failure link: the longest proper suffix that is a state.
    longest_piece: np.ndarray  # The longest suffix that is a piece, or 0.
    length: np.ndarray
    score: np.ndarray
    byte_score: np.ndarray  # Score of each byte as a byte-fallback token.
    joinable: (
        np.ndarray
    )  # Indexed by ``256 * byte + next byte``: whether any piece has that pair.

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        next_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            lookup_keys = 256 * states + next_bytes[pending]
            transition = np.searchsorted(self.moves, lookup_keys, side="right") - 1
            exists = self.moves[transition] == lookup_keys
            next_states[pending[exists]] = transition[exists]
            retry = ~exists & (states > 0)
            pending = pending[retry]
            states = self.fallback[states[retry]]
        return next_states


def _build_piece_automaton(piece_scores: Mapping[str, float]) -> _PieceAutomaton:
    scores = {piece.encode(): score for piece, score in piece_scores.items() if piece}
    prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)} | {
        b""
    }
    states = {p: i for i, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))}
    transitions = np.full(len(states), -1)
    fallback, longest_piece = np.zeros((2, len(states)), np.int64)
    joinable = np.zeros(256 * 256, bool)
    for prefix, state in list(states.items())[1:]:
        transitions[state] = 256 * states[prefix[:-1]] + prefix[-1]
        suffixes = (prefix[start:] for start in range(1, len(prefix) + 1))
        fallback[state] = next(
            states[suffix] for suffix in suffixes if suffix in states
        )
        longest_piece[state] = (
            state if prefix in scores else longest_piece[fallback[state]]
        )
        if len(prefix) > 1:
            joinable[256 * prefix[-2] + prefix[-1]] = True

    is_continuation_byte = np.arange(256) >> 6 == 0b10
    unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
    return _PieceAutomaton(
        transitions,
        fallback,
        longest_piece,
        length=np.array([len(prefix) for prefix in states]),
        score=np.array([scores.get(prefix, -np.inf) for prefix in states]),
        byte_score=np.where(is_continuation_byte, 0.0, unknown_score),
        joinable=joinable,
    )


def _pre_tokenize(
    texts: pa.Array, joinable: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded pre-tokens of all texts and the bounds of each text."""
    data, bounds = flat_bytes(pc.replace_substring(texts, _SPACE_MARKER, " "))
    is_nonempty = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][is_nonempty], ord(" "))
    bounds[1:] += np.cumsum(is_nonempty)

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[bounds] = True
    split_points = np.flatnonzero(is_boundary)
    return to_binary_array(data, split_points).dictionary_encode(), np.searchsorted(
        split_points, bounds
    )


def _score_pre_tokens(
    pre_tokens: pa.Array, automaton: _PieceAutomaton
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Viterbi score and token count for each of the distinct ``pre_tokens``.

    The trie is built one level at a time, and all nodes in a level are scored together. ``path``
    stores the nodes each pre-token visits, starting at the root, for ancestor lookups.
    """
    data, bounds = flat_bytes(pre_tokens)
    lengths = np.diff(bounds)
    path_start = bounds[:-1] + np.arange(len(lengths))
    path = np.zeros(len(data) + len(lengths), np.int64)
    state, n_tokens = np.zeros((2, len(data) + 1), np.int64)
    forward_score = np.zeros(len(data) + 1)

    active = pc.sort_indices(pre_tokens).to_numpy()
    n_nodes = 1
    for depth in range(lengths.max(initial=0)):
        active = active[lengths[active] > depth]
        path_index = path_start[active] + depth + 1
        parent, byte = path[path_index - 1], data[bounds[active] + depth]
        node_bounds = run_bounds(parent, byte)
        path[path_index] = n_nodes + bounds_to_run_ids(node_bounds)
        path_index, parent, byte = (
            column[node_bounds[:-1]] for column in (path_index, parent, byte)
        )
        node = path[path_index]
        n_nodes += len(node)

        state[node] = automaton.advance(state[parent], byte)
        forward_score[node] = forward_score[parent] + automaton.byte_score[byte]
        n_tokens[node] = n_tokens[parent] + 1
        piece = automaton.longest_piece[state[node]]
        while len(matched := np.flatnonzero(piece)):
            piece, node, path_index = piece[matched], node[matched], path_index[matched]
            ancestor = path[path_index - automaton.length[piece]]
            score = forward_score[ancestor] + automaton.score[piece]
            is_better = score > forward_score[node]
            forward_score[node[is_better]] = score[is_better]
            n_tokens[node[is_better]] = n_tokens[ancestor[is_better]] + 1
            piece = automaton.longest_piece[automaton.fallback[piece]]

    terminal = path[path_start + lengths]
    return forward_score[terminal], n_tokens[terminal]
