"""Count tokens under a unigram tokenizer (Kudo, 2018) without tokenizing any text twice.

The best segmentation of a word's prefix does not depend on the rest of the word. Each task therefore
builds a trie of its distinct words and runs the Viterbi forward pass over the nodes. A prefix shared
by many words is scored once, and each word's terminal node holds its token count. No shuffle is
required.
"""

from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ordersieve.llm import arrays, words
from ordersieve.llm.tables import with_text_metrics

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Log-probability penalty for an unknown character relative to the rarest piece, in nats.
UNKNOWN_PENALTY = 10
_CHARACTER_BITS = 21
_UTF8_LENGTH_THRESHOLDS = (0, 0x80, 0x800, 0x10000)


class PrefixTrie:
    """A trie built from sorted, distinct words, with nodes numbered in level order.

    Each node stores its last `character` and its `parent`, where -1 is the root. `level_bounds`
    delimits the nodes at each depth, and `terminals` holds the node at which each word ends.
    """

    def __init__(self, sorted_words: pa.Array):
        utf8 = arrays.from_binary_array(sorted_words)[0].tobytes()
        characters = np.frombuffer(utf8.decode().encode("utf-32-le"), np.int32)
        lengths = pc.utf8_length(sorted_words).to_numpy().astype(np.int64)
        starts = arrays.lengths_to_offsets(lengths)[:-1]

        # Each word only adds nodes after its longest common prefix (LCP) with the previous word.
        prev_lengths = np.append(0, lengths[:-1])
        prev_characters = characters[
            np.arange(len(characters)) - np.repeat(prev_lengths, lengths)
        ]
        mismatches = np.append(
            np.flatnonzero(characters != prev_characters), len(characters)
        )
        lcp_lengths = np.minimum(
            mismatches[np.searchsorted(mismatches, starts)] - starts, prev_lengths
        )
        num_words = len(lengths)
        node_word_ids = np.repeat(np.arange(num_words), lengths - lcp_lengths)
        keys = np.sort(
            arrays.concat_ranges(lcp_lengths, lengths - lcp_lengths) * num_words
            + node_word_ids
        )

        depths, word_ids = np.divmod(keys, num_words)
        self.character = characters[starts[word_ids] + depths]
        self.parent = np.searchsorted(keys, keys - num_words, "right") - 1
        self.level_bounds = arrays.run_offsets(depths)
        self.terminals = np.searchsorted(
            keys, (lengths - 1) * num_words + np.arange(num_words)
        )


class UnigramVocabulary:
    """Vocabulary pieces and their log-probabilities, stored in a trie of reversed pieces.

    Weights are complex numbers with the cost as the real part and the token count as the imaginary
    part, so NumPy adds them component-wise and orders them lexicographically.
    """

    def __init__(self, log_probs: Mapping[str, float], *, byte_fallback: bool = True):
        """Count an unknown character as one token, or one per UTF-8 byte with `byte_fallback`."""
        transitions: dict[int, int] = {}
        costs = {}
        for piece, log_prob in log_probs.items():
            state = 0
            for character in reversed(piece):
                key = state << _CHARACTER_BITS | ord(character)
                state = transitions.setdefault(key, len(transitions) + 1)
            costs[state] = -log_prob
        self._steps = np.array(sorted(transitions))
        self._states = np.array([transitions[key] for key in sorted(transitions)])
        self._costs = np.array(
            [costs.get(state, np.inf) for state in self._states.tolist()]
        )
        self._unknown_cost = max(costs.values()) + UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    def _arcs(self, trie: PrefixTrie) -> list[np.ndarray]:
        """Return the lattice arcs: the end node, source node and weight of each matching piece."""
        ends = nodes = np.arange(len(trie.parent))
        state, arcs = np.zeros(len(ends), np.int64), []
        while len(ends):
            transition = arrays.find(
                self._steps, state << _CHARACTER_BITS | trie.character[nodes]
            )
            ends = ends[transition >= 0]
            nodes = trie.parent[nodes[transition >= 0]]
            transition = transition[transition >= 0]
            is_piece = np.isfinite(self._costs[transition])
            arcs.append(
                (
                    ends[is_piece],
                    nodes[is_piece],
                    self._costs[transition[is_piece]] + 1j,
                )
            )
            ends, nodes, state = (
                ends[nodes >= 0],
                nodes[nodes >= 0],
                self._states[transition[nodes >= 0]],
            )

        unknown_nodes = np.delete(np.arange(len(trie.parent)), arcs[0][0])
        byte_lengths = np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, trie.character[unknown_nodes], "right"
        )
        token_counts = (
            byte_lengths if self._byte_fallback else np.ones_like(byte_lengths)
        )
        arcs.append(
            (
                unknown_nodes,
                trie.parent[unknown_nodes],
                self._unknown_cost + 1j * token_counts,
            )
        )
        return [np.concatenate(column) for column in zip(*arcs, strict=True)]

    def forward(self, trie: PrefixTrie) -> np.ndarray:
        """Run the Viterbi forward pass and return the best segmentation weight for each prefix."""
        ends, sources, weights = self._arcs(trie)
        order = np.argsort(ends, kind="stable")
        sources, weights = sources[order], weights[order]
        arc_bounds = arrays.run_offsets(ends[order])
        best_weights = np.zeros(len(trie.parent) + 1, complex)
        for start, end in pairwise(trie.level_bounds.tolist()):
            arcs = slice(arc_bounds[start], arc_bounds[end])
            candidates = best_weights[sources[arcs]] + weights[arcs]
            best_weights[start:end] = np.minimum.reduceat(
                candidates, arc_bounds[start:end] - arcs.start
            )
        return best_weights


def read_pieces(model_file: str) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model and their log-probabilities.

    BPE models store integer ranks instead, which are converted to probabilities using Zipf's law.
    Token counts then reflect the most likely segmentation rather than the BPE merge rules.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return dict(
        zip(model.id_to_piece(ids), scores.astype(np.float32).tolist(), strict=True)
    )


def _count_batch_tokens(
    texts: pa.Array, vocabulary: UnigramVocabulary
) -> list[pa.Array]:
    distinct_words, word_ids, bounds = words.dictionary_encode_words(texts)
    weights = np.zeros(len(distinct_words), complex)
    if len(distinct_words):
        order = pc.sort_indices(distinct_words)
        trie = PrefixTrie(
            pc.binary_join_element_wise(WORD_START, distinct_words.take(order), "")
        )
        weights[order.to_numpy()] = vocabulary.forward(trie)[trie.terminals]
    totals = arrays.list_sums(weights[word_ids], bounds)
    columns = (np.diff(bounds), totals.imag.astype(np.int64), 0 - totals.real)
    return list(map(pa.array, columns))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add `n_words`, `n_tokens` and the total token `log_prob`, computed over each full `text`.

    Each word is prefixed with `WORD_START` and segmented into its most likely pieces, with ties
    broken by fewest tokens. Null and blank texts get 0 in all three columns. Rows are counted
    independently, including duplicates. No other column is read, and empty input produces empty
    output.
    """
    schema = "n_words long, n_tokens long, log_prob double"
    return with_text_metrics(
        docs, partial(_count_batch_tokens, vocabulary=vocabulary), schema
    )
