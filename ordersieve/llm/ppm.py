"""Prediction by partial matching over bytes (Cleary and Witten 1984; Moffat's method C, 1990).

An n-gram is a context of up to `order` bytes plus the next byte, packed into one integer with a
leading sentinel bit. Shifting right by one byte gives the n-gram's context; the empty context is 1.
Texts are left-padded with 0xFF, which never occurs in UTF-8.
"""

import numpy as np
import pyarrow as pa

from ordersieve.llm import arrays

MAX_ORDER = 6
_ALPHABET_SIZE = 256
_LEADING_BITS = 1 << 8 * np.arange(MAX_ORDER + 2)


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-order n-gram ending at each byte, and per-text offsets."""
    data, offsets = arrays.from_binary_array(texts.fill_null(""))
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    ngrams = np.ndarray(len(data), ">i8", padded, strides=(1,)).astype(np.int64)
    for position in range(order):
        ngrams[offsets[:-1][np.diff(offsets) > position] + position] |= -1 << 8 * (
            position + 1
        )
    return last_bytes(ngrams, order + 1), offsets


def last_bytes(ngrams: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Truncate each packed n-gram or context to its last `num_bytes` bytes."""
    leading_bit = _LEADING_BITS[num_bytes]
    return ngrams & (leading_bit - 1) | leading_bit


def _drop_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    return last_bytes(ngrams, np.searchsorted(_LEADING_BITS, ngrams, "right") - 2)


class ContextTree:
    """Static PPM model for one language, stored as symbol and escape code lengths in bits.

    A context seen n times with d distinct symbols gives each symbol probability count / (n + d),
    and escapes to the next shorter context with probability d / (n + d). Symbols seen in the longer
    context are then excluded. Since the counts are fixed, the saving from exclusion is a constant
    that is included in the escape cost. The empty context escapes to a uniform distribution over
    unseen bytes.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """Build the model from `ngrams`, which must include all their lower-order suffixes."""
        self._grams, counts = arrays.sum_by_key(ngrams, counts)
        offsets = arrays.run_offsets(self._grams >> 8)
        self._contexts = self._grams[offsets[:-1]] >> 8
        context_idx = arrays.parent_indices(offsets)
        num_symbols = np.diff(offsets)
        totals = arrays.list_sums(counts, offsets) + num_symbols
        self._symbol_bits = np.log2(totals[context_idx] / counts)

        has_parent = self._grams >= _LEADING_BITS[2]
        parent_idx = arrays.find(
            self._grams, _drop_oldest_byte(self._grams[has_parent])
        )
        excluded_counts = np.zeros(len(counts))
        excluded_counts[has_parent] = counts[parent_idx]
        parent_totals = np.ones(len(totals))
        parent_totals[context_idx[has_parent]] = totals[context_idx[parent_idx]]
        remaining_mass = (
            parent_totals - arrays.list_sums(excluded_counts, offsets)
        ) / parent_totals
        self._escape_bits = np.log2(totals / num_symbols * remaining_mass)
        self._novel_bits = np.log2(
            max(_ALPHABET_SIZE - np.count_nonzero(~has_parent), 1)
        )

    def __len__(self) -> int:
        return len(self._grams)

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the ideal arithmetic code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending_idx = np.arange(len(ngrams))
        for context_length in range(order, -1, -1):
            suffixes = last_bytes(ngrams[pending_idx], context_length + 1)
            symbol_idx = arrays.find(self._grams, suffixes)
            is_seen = symbol_idx >= 0
            bits[pending_idx[is_seen]] += self._symbol_bits[symbol_idx[is_seen]]
            pending_idx = pending_idx[~is_seen]
            context_idx = arrays.find(self._contexts, suffixes[~is_seen] >> 8)
            bits[pending_idx[context_idx >= 0]] += self._escape_bits[
                context_idx[context_idx >= 0]
            ]
        bits[pending_idx] += self._novel_bits
        return bits
