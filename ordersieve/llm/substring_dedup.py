"""Remove long duplicate substrings, found as deep internal nodes of the corpus suffix tree.

A repeat is maximal if it cannot be extended to the left or right. Its start is therefore
left-diverse (the same words occur after different words), and the tree only needs the suffixes that
start at such positions. An initial shuffle of eight bytes per word identifies them. Each suffix is
truncated just before the end of the next one's first `min_words` words, which keeps the tree about
the size of the duplicated text. The tree compares the actual words to determine which of these
suffixes repeat, and for how many words.

As a result there are no false positives. A repeat is missed only if its differing left contexts
collide on a 32-bit fingerprint, a one in four billion chance regardless of corpus size.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordersieve.llm import arrays
from ordersieve.llm.blocks import TextBlocks
from ordersieve.llm.suffix_tree import find_repeated_prefixes
from ordersieve.llm.tables import compute_num_groups, grouped_evenly, materialize_table
from ordersieve.llm.words import TEXT_BATCH_BYTES, KarpRabin, TokenizedTexts
from ordersieve.sources.scratch import temporary_folder

# Sentinel left contexts for windows with no preceding word or with several different contexts.
_TEXT_START, _DIVERSE = 0, 1
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, length long>>"


def _merge_left_contexts(
    keys: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, each with its windows' common left context or `_DIVERSE`."""
    order = np.argsort(keys)
    bounds = arrays.run_offsets(keys[order])
    run_starts = bounds[:-1]
    contexts = contexts[order]
    min_context = np.minimum.reduceat(contexts, run_starts)
    max_context = np.maximum.reduceat(contexts, run_starts)
    min_context[
        (min_context != max_context)
        | ((min_context == _TEXT_START) & (np.diff(bounds) > 1))
    ] = _DIVERSE
    return keys[order[run_starts]], min_context


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class _RepeatStartFinder:
    """Finds left-diverse word windows. Each window's key packs a bucket id and a 32-bit tag."""

    width: int
    buckets: int

    def _keys(self, fingerprints: KarpRabin, starts: np.ndarray) -> np.ndarray:
        window_hashes = fingerprints.of(starts, self.width)
        bucket = (window_hashes >> 32) * np.uint64(self.buckets) >> 32
        return (bucket << 32 | window_hashes & 0xFFFFFFFF).view(np.int64)

    def _windows(self, texts: pa.Array) -> pa.Table:
        words = TokenizedTexts(texts)
        fingerprints = KarpRabin(words.hashes())
        starts, bounds = words.windows(self.width)
        extended_hashes = fingerprints.of(starts - 1, self.width + 1)
        left_contexts = extended_hashes.astype(np.uint32).clip(min=_DIVERSE + 1)
        left_contexts[bounds[:-1][np.diff(bounds) > 0]] = _TEXT_START
        keys, left_contexts = _merge_left_contexts(
            self._keys(fingerprints, starts), left_contexts
        )
        bounds = arrays.run_offsets(keys >> 32)
        return pa.table(
            {
                "bucket": (keys[bounds[:-1]] >> 32).astype(np.int32),
                "tags": arrays.to_binary_array(keys.astype(np.uint32), bounds),
                "lefts": arrays.to_binary_array(left_contexts, bounds),
            }
        )

    @staticmethod
    def _left_diverse(bucket: pa.Table) -> pa.Table:
        tags, bounds = arrays.from_binary_array(bucket["tags"], np.uint32)
        distinct_tags, left_contexts = _merge_left_contexts(
            tags, arrays.from_binary_array(bucket["lefts"], np.uint32)[0]
        )
        is_diverse = _is_in(tags, distinct_tags[left_contexts == _DIVERSE])
        counts = arrays.list_sums(is_diverse, bounds)
        keys = bucket["bucket"][0].as_py() << 32 | tags[is_diverse].astype(np.int64)
        keys_by_block = arrays.to_list_array(keys, arrays.lengths_to_offsets(counts))
        return pa.table({"block": bucket["block"], "keys": keys_by_block}).filter(
            counts > 0
        )

    def _suffixes(self, texts: pa.Array, candidate_keys: pa.Table) -> pa.Table:
        words = TokenizedTexts(texts)
        starts, bounds = words.windows(self.width)
        keys = self._keys(KarpRabin(words.hashes()), starts)
        is_candidate = _is_in(keys, arrays.from_list_array(candidate_keys["keys"])[0])
        starts = starts[is_candidate]
        ends = words.bounds[1:][arrays.parent_indices(bounds)[is_candidate]]
        ends[:-1] = np.minimum(ends[:-1], starts[1:] + self.width - 1)

        normalized_text, offsets = words.single_spaced()
        starts_by_suffix = defaultdict(list)
        for start, byte_start, byte_end in np.column_stack(
            [starts, offsets[starts], offsets[ends]]
        ).tolist():
            starts_by_suffix[normalized_text[byte_start:byte_end]].append(start)
        return pa.table(
            {
                "starts": pa.array(starts_by_suffix.values(), pa.list_(pa.int32())),
                "suffix": pa.array(starts_by_suffix.keys(), pa.binary()),
            }
        )

    def suffixes(self, blocks: TextBlocks, folder: str) -> DataFrame:
        """Return the candidate suffixes at which a maximal repeat may start."""
        windows = blocks.ask(self._windows, "bucket int, tags binary, lefts binary")
        buckets = grouped_evenly(windows, "bucket", self.buckets)
        diverse_keys = buckets.applyInArrow(
            self._left_diverse, "block int, keys array<long>"
        )
        candidate_keys = materialize_table(diverse_keys, folder)
        return blocks.follow_up(
            candidate_keys, self._suffixes, "starts array<int>, suffix binary"
        )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions in any [start, end) range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _remove_spans(texts: pa.Array, repeats: pa.Table) -> pa.Table:
    """Remove the words covered by `repeats` from a block's texts and report the removed spans."""
    words = TokenizedTexts(texts)
    starts, bounds = arrays.from_list_array(repeats["starts"])
    ends = starts + np.repeat(repeats["length"].to_numpy(), np.diff(bounds))
    is_removed = _coverage_mask(starts, ends, len(words.starts))

    text_indices = arrays.parent_indices(words.bounds)
    run_bounds = arrays.run_offsets(2 * text_indices + is_removed)
    first_words = run_bounds[:-1][is_removed[run_bounds[:-1]]]
    last_words = run_bounds[1:][is_removed[run_bounds[:-1]]] - 1
    spans = {
        "start": first_words - words.bounds[text_indices[first_words]],
        "length": last_words - first_words + 1,
    }

    separator_offsets = words.text_bounds[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[last_words + 1]
    span_byte_ends = np.minimum(
        next_word_starts, separator_offsets[text_indices[last_words]]
    )
    keep_mask = ~_coverage_mask(
        words.starts[first_words], span_byte_ends, len(words.data)
    )
    keep_mask[separator_offsets] = False
    cleaned_bounds = arrays.lengths_to_offsets(
        arrays.list_sums(keep_mask, words.text_bounds)
    )
    cleaned_texts = arrays.to_binary_array(words.data[keep_mask], cleaned_bounds).view(
        pa.string()
    )
    removed_spans = pa.StructArray.from_arrays(list(spans.values()), list(spans))
    return pa.table(
        {
            "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
            "n_words": words.counts,
            "n_removed": arrays.list_sums(is_removed, words.bounds),
            "removed": arrays.to_list_array(
                removed_spans, np.searchsorted(first_words, words.bounds)
            ),
        }
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_words: int = 35,
    block_bytes: int = TEXT_BATCH_BYTES,
    group_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove from `text` every span of at least `min_words` words that is repeated in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Each
    span is removed with its trailing whitespace; everything else is preserved byte for byte. Adds
    `n_words`, `n_removed` and the `removed` spans (`start` and `length`, in words of the original
    text).

    Null and blank texts are unchanged and have zero words. Duplicate rows match each other, so all
    their words are removed if they have at least `min_words`. No other column is read, and empty
    input produces empty output. `block_bytes` and `group_bytes` control task size and never affect
    the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spark = docs.sparkSession
    blocks = TextBlocks(docs, block_bytes)
    with temporary_folder(spark, "repeats") as folder:
        start_finder = _RepeatStartFinder(
            min_words, compute_num_groups(spark, blocks.text_bytes, 2 * block_bytes)
        )
        suffixes = start_finder.suffixes(blocks, folder)
        repeats = materialize_table(
            find_repeated_prefixes(suffixes, min_words, group_bytes, folder)
        )
    return blocks.conclude(repeats, _remove_spans, _RESULT_SCHEMA)
