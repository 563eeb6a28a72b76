"""Vectorized whitespace tokenization and word n-gram fingerprinting.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordersieve.llm import arrays

# Bytes of text a task processes per batch. Temporary arrays use about 30 times this much memory.
TEXT_BATCH_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROW_BYTES = 32


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_batch_slices(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return slices that group whole texts into batches of about `batch_bytes`."""
    # A reused worker would otherwise hold freed memory in Arrow's pool, where NumPy cannot use it.
    pa.default_memory_pool().release_unused()
    return arrays.batch_slices(text_sizes(texts) + _ROW_BYTES, batch_bytes)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's index into it, and the word offsets of each text."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = text_sizes(tokens.flatten()) > 0
    token_offsets = arrays.lengths_to_offsets(tokens.value_lengths().to_numpy())
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        arrays.lengths_to_offsets(is_word)[token_offsets],
    )


class KarpRabin:
    """Rolling hash that computes a 64-bit fingerprint of any token span in constant time."""

    def __init__(self, tokens: np.ndarray):
        num_prefixes = len(tokens) + 1
        self._sums = np.zeros(num_prefixes, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(num_prefixes - 1, _BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._unscale = np.cumprod(np.full(num_prefixes, _INVERSE_BASE, np.uint64))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the fingerprints of the spans with the given starts and lengths."""
        scaled = self._sums[starts + lengths] - self._sums[starts]
        return arrays.splitmix64(scaled * self._unscale[starts])


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word i is `data[starts[i]:ends[i]]`. `bounds` holds each text's word offsets and `text_bounds`
    its byte offsets, which include one appended space.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.data, self.text_bounds = arrays.from_binary_array(padded)
        word_boundaries = np.flatnonzero(
            np.diff(_is_whitespace(self.data), prepend=True)
        )
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = arrays.splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offset = 8 * arrays.concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        masks = _LOW_BYTE_MASKS[(lengths[word_idx] - offset).clip(max=8)]
        chunk_hashes = arrays.splitmix64(
            uint64_view[self.starts[word_idx] + offset] & masks
        )
        positional_hashes = arrays.splitmix64(chunk_hashes + offset.astype(np.uint64))
        hashes[long_words] += arrays.list_sums(
            positional_hashes, arrays.lengths_to_offsets(extra_chunks)
        )
        return hashes + lengths.astype(np.uint64) * np.uint64(_INVERSE_BASE)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word n-gram within a text, and per-text offsets."""
        counts = (self.counts - width + 1).clip(min=0)
        return arrays.concat_ranges(
            self.bounds[:-1], counts
        ), arrays.lengths_to_offsets(counts)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by one space, and their byte offsets in the result."""
        keep_mask = ~_is_whitespace(self.data)
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = arrays.lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = 0x20
        return data.tobytes(), offsets
