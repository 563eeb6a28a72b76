"""Pack tokenized documents into training sequences, splitting only those longer than a sequence.

Only the histogram of chunk lengths is collected to the driver. The resulting packing plan maps the
n-th chunk of each length to a sequence, and chunks are matched to their slots by length and rank.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersieve.llm import arrays, words
from ordersieve.llm.cutting_stock import Configuration, pack_histogram
from ordersieve.llm.tables import nest_row, materialize_table, unnest_row
from ordersieve.sources.inputs import inline_rows

SEQUENCE_TOKENS = 4096
_TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHED_WORDS, _WORDS_PER_CALL = 1_000_000, 512
_SEPARATOR = "~"
_LETTER, _MARK = 1, 2
_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, ranks long, per_sequence long, first_sequence long, offset long"


class Encoder:
    """Encodes texts as a flat array of token ids with per-text offsets."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = self._ids(_SEPARATOR)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        split_chars = set(punctuation).difference(
            *(token.content for token in added_tokens)
        )
        char_classes = dict.fromkeys(ascii_letters, _LETTER) | dict.fromkeys(
            split_chars, _MARK
        )
        self._kinds = bytes(char_classes.get(chr(byte), 0) for byte in range(256))
        self._forget_words()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text in full with a separate tokenizer call."""
        encoded = [self._ids(text or "") for text in texts.to_pylist()]
        return np.concatenate(encoded), arrays.lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts using a per-word cache, tokenizing only the cache misses."""
        if len(self._words) > _CACHED_WORDS:
            self._forget_words()
        unique_words, word_idx, text_offsets = words.dictionary_encode_words(
            self._marks_apart(texts)
        )
        cache_idx = (
            pc.index_in(unique_words, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = unique_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._each_word, batches)]
        )
        self._words = pa.concat_arrays([self._words, misses])
        ids, id_offsets = arrays.from_binary_array(
            self._word_ids.take(cache_idx).take(word_idx), _TOKEN_ID_DTYPE
        )
        return ids, id_offsets[text_offsets]

    def _marks_apart(self, texts: pa.Array) -> pa.Array:
        """Insert a space between a letter and punctuation, so `end.` is not cached as one word."""
        data, offsets = arrays.from_binary_array(texts.fill_null(""))
        char_classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        split_points = 1 + np.flatnonzero(
            (char_classes[:-1] == _LETTER) & (char_classes[1:] == _MARK)
        )
        spaced = np.insert(data, split_points, ord(" "))
        return arrays.to_binary_array(
            spaced, offsets + np.searchsorted(split_points, offsets)
        ).view(pa.string())

    def _forget_words(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)

    def _each_word(self, word_batch: pa.Array) -> pa.Array:
        """Encode words in one call, or individually if one could be mistaken for the separator."""
        ids = self._ids(
            f" {_SEPARATOR} ".join([*word_batch.to_numpy(zero_copy_only=False), ""])
        )
        is_word_token = ~np.isin(ids, self._separator_ids)
        end_offsets = arrays.lengths_to_offsets(is_word_token)[:-1][~is_word_token]
        if len(end_offsets) != len(word_batch):
            return arrays.to_binary_array(*self.whole(word_batch))
        return arrays.to_binary_array(ids[is_word_token], np.append(0, end_offsets))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into chunks of up to `capacity` tokens.

    Returns `doc_id`, the chunk index (`piece`), its `start` token offset in the document, its
    `length`, and its `ids` as little-endian 32-bit integers. Only a document's last chunk can be
    shorter than `capacity`. `by_word` encodes each distinct word only once, which is several times
    faster. It is exact for tokenizers that discard whitespace and split both on whitespace and
    between a letter and the punctuation after it.

    A null or empty text produces one chunk containing only `end_id`. Every row is encoded,
    including those with null or duplicate ids. Only `doc_id` and `text` are read, and empty input
    produces empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        encode = encoder.by_word if by_word else encoder.whole
        for batch in batches:
            for row_slice in words.text_batch_slices(batch["text"]):
                ids, offsets = encode(batch["text"][row_slice])
                token_counts = np.diff(offsets) + 1
                chunk_counts = -(-token_counts // capacity)
                doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                chunk_idx = arrays.concat_ranges(
                    np.zeros_like(chunk_counts), chunk_counts
                )
                lengths = (token_counts[doc_idx] - chunk_idx * capacity).clip(
                    max=capacity
                )
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": chunk_idx * capacity,
                        "length": lengths,
                        "ids": arrays.to_binary_array(
                            ids_with_eos, arrays.lengths_to_offsets(lengths)
                        ),
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(chunk_batches, _CHUNKS_SCHEMA)


def _generate_slots(plan: Mapping[Configuration, int]) -> Iterator[tuple]:
    """Yield the chunk rank range and its placement for each length in each configuration."""
    next_rank, first_sequence = Counter(), 0
    for configuration, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in configuration:
            yield length, next_rank[
                length
            ], count * num_sequences, count, first_sequence, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences


def pack_sequences(chunks: DataFrame, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack rows into sequences by `length`, adding `sequence_id` and `offset` columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own
    slot, including duplicates, and rows of equal length are assigned in read order. Lengths that
    are null or outside 1 to `capacity` are rejected. Empty input produces empty output.
    """
    numbered = materialize_table(
        nest_row(chunks, "length").withColumn("number", F.monotonically_increasing_id())
    )
    # Cap each window partition at about a million chunks, however skewed the lengths are.
    sliced = numbered.withColumn("slice", F.shiftright("number", 20))
    slice_counts = materialize_table(sliced.groupBy("length", "slice").count())
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = dict(slice_counts.groupBy(length_or_zero).sum("count").collect())
    # A plan has a few configurations per distinct length, so `capacity` alone bounds its size.
    plan = pack_histogram(histogram, capacity)
    slots = F.broadcast(
        inline_rows(chunks.sparkSession, list(_generate_slots(plan)), _SLOTS_SCHEMA)
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    rank_in_slice = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("number")) - 1
    )
    ranked = sliced.join(
        slice_counts.withColumn("earlier", rank_offset), ["length", "slice"]
    ).withColumn("rank", F.col("earlier") + rank_in_slice)
    with_slots = ranked.join(slots, "length").withColumn(
        "place", F.expr("rank - first_rank")
    )
    return unnest_row(
        with_slots.filter("place >= 0 AND place < ranks"),
        sequence_id=F.expr("first_sequence + place DIV per_sequence"),
        offset=F.expr("offset + place % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids`, chunk `doc_ids` and `lengths`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
