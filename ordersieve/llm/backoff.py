"""Join-based document scoring with a stupid-backoff language model (Brants et al., EMNLP 2007).

The model is one count table per n-gram length and is never collected to the driver. Document
n-grams are hash-partitioned the same way as the count tables and joined to them, then word scores
are summed per document. Each n-gram is represented by a 63-bit fingerprint.

N-grams are deduplicated within each block of documents before the shuffle, which avoids hot keys.
A block's n-grams are packed into one binary value per partition, and the join returns only their
counts, in the same order.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm import arrays
from ordersieve.llm.blocks import TextBlocks
from ordersieve.llm.tables import compute_num_groups, grouped_evenly, materialize_table
from ordersieve.llm.words import (
    TEXT_BATCH_BYTES,
    KarpRabin,
    TokenizedTexts,
    text_batch_slices,
)

# Approximate amount of input text per hash partition.
PARTITION_BYTES = 8 << 20
# Fingerprint text in chunks so that each chunk reuses the previous one's working memory.
_CHUNK_BYTES = 512 << 10
_PACKED_SCHEMA = "partition int, ngrams binary, counts binary"
_SCORES_SCHEMA = "n_words long, n_unknown long, log10_score double, perplexity double"


class NgramCounts(NamedTuple):
    """N-gram counts and corpus size. `tables[n - 1]` holds `ngram` and `count` for length n."""

    tables: list[DataFrame]
    n_words: int
    text_bytes: int


def _extract_ngrams(texts: pa.Array, *lengths: int) -> list[np.ndarray]:
    """Return the word count of each text, then one array of n-grams per length, in text order."""

    def extract_chunk(words: TokenizedTexts) -> list[np.ndarray]:
        hasher = KarpRabin(words.hashes())
        fingerprints = (hasher.of(words.windows(n)[0], n) for n in lengths)
        return [
            words.counts,
            *((hashes >> 1).view(np.int64) for hashes in fingerprints),
        ]

    chunks = [
        extract_chunk(TokenizedTexts(texts[chunk]))
        for chunk in text_batch_slices(texts, _CHUNK_BYTES)
    ]
    return [np.concatenate(parts) for parts in zip(*chunks, strict=True)]


def _pack_counts(
    ngrams: np.ndarray, counts: np.ndarray, num_partitions: int
) -> pa.Table:
    """Pack sorted n-grams and their counts into one row per hash partition."""
    partition_ids = (ngrams >> 32) * num_partitions >> 31
    offsets = arrays.run_offsets(partition_ids)
    return pa.table(
        {
            "partition": partition_ids[offsets[:-1]].astype(np.int32),
            "ngrams": arrays.to_binary_array(ngrams, offsets),
            "counts": arrays.to_binary_array(counts, offsets),
        }
    )


def _merge_packed_counts(
    packed: pa.Table, count_dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Merge rows from `_pack_counts` into sorted distinct n-grams and their total counts."""
    ngrams, sort_indices = arrays.sort_hashes(
        arrays.from_binary_array(packed["ngrams"], np.int64)[0]
    )
    prefix_sums = arrays.lengths_to_offsets(
        arrays.from_binary_array(packed["counts"], count_dtype)[0][sort_indices]
    )
    offsets = arrays.run_offsets(ngrams)
    return ngrams[offsets[:-1]], np.diff(prefix_sums[offsets])


def _partition_ngrams(texts: pa.Array, n: int, num_partitions: int) -> pa.Table:
    ngrams, counts = arrays.sum_by_key(_extract_ngrams(texts, n)[1])
    return _pack_counts(ngrams, counts.astype(np.int32), num_partitions)


def _build_count_table(
    texts: DataFrame, n: int, num_partitions: int, min_count: int
) -> DataFrame:
    """Count each n-gram. Counts below `min_count` are summed into rows with a null `ngram`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_batch_slices(batch["text"]):
                yield from _partition_ngrams(
                    batch["text"][batch_slice], n, num_partitions
                ).to_batches()

    def merge_counts(partition: pa.Table) -> pa.Table:
        ngrams, counts = _merge_packed_counts(partition, np.int32)
        frequent = pa.table({"ngram": ngrams, "count": counts}).filter(
            counts >= min_count
        )
        rare = {"ngram": [None], "count": [counts[counts < min_count].sum()]}
        return pa.concat_tables([frequent, pa.table(rare, frequent.schema)])

    partitioned = grouped_evenly(
        texts.mapInArrow(count_batches, _PACKED_SCHEMA), "partition", num_partitions
    )
    return partitioned.applyInArrow(merge_counts, "ngram long, count long")


def count_ngrams(
    docs: DataFrame, *, order: int = 3, min_count: int = 1, folder: str | None = None
) -> NgramCounts:
    """Count n-grams of 1 to `order` words in each full `text`, dropping those below `min_count`.

    Words are matched exactly. Null and blank texts are ignored, and duplicate rows are all counted.
    The tables are materialized in `folder`, which defaults to the session's shared folder.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select("text")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = compute_num_groups(docs.sparkSession, text_bytes, PARTITION_BYTES)
    lengths = range(1, order + 1)
    tables = [
        materialize_table(
            _build_count_table(texts, n, num_partitions, min_count), folder
        )
        for n in lengths
    ]
    n_words = tables[0].agg(F.sum("count")).first()[0] or 0
    return NgramCounts(
        [table.filter("ngram IS NOT NULL") for table in tables], n_words, text_bytes
    )


def _select_count_dtype(corpus_words: int) -> type:
    """Return an integer dtype wide enough for any count in a corpus of this size."""
    return np.uint32 if corpus_words < 1 << 32 else np.int64


def _join_model_counts(
    blocks: TextBlocks, model: NgramCounts, n: int, num_partitions: int
) -> DataFrame:
    """Look up model counts for the n-grams of each block and partition. Unseen n-grams get 0."""
    count_dtype = _select_count_dtype(model.n_words)

    def extract_join_keys(texts: pa.Array) -> pa.Table:
        return _partition_ngrams(texts, n, num_partitions).drop_columns(["counts"])

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams, sort_indices = arrays.sort_hashes(batch["ngram"].to_numpy())
            yield from _pack_counts(
                ngrams, batch["count"].to_numpy()[sort_indices], num_partitions
            ).to_batches()

    def join_partition(block_rows: pa.Table, model_rows: pa.Table) -> pa.Table:
        keys, counts = _merge_packed_counts(model_rows, np.int64)
        ngrams, offsets = arrays.from_binary_array(block_rows["ngrams"], np.int64)
        matched_counts = np.append(counts, 0).astype(count_dtype)[
            arrays.find(keys, ngrams)
        ]
        packed_counts = arrays.to_binary_array(matched_counts, offsets)
        return block_rows.select(["block", "partition"]).append_column(
            "counts", packed_counts
        )

    block_ngrams = blocks.ask(extract_join_keys, "partition int, ngrams binary")
    counts = (
        model.tables[n - 1]
        .selectExpr("ngram", "bigint(count)")
        .mapInArrow(pack_batches, _PACKED_SCHEMA)
    )
    grouped_ngrams, grouped_counts = (
        grouped_evenly(df, "partition", num_partitions) for df in (block_ngrams, counts)
    )
    joined = grouped_ngrams.cogroup(grouped_counts).applyInArrow(
        join_partition, "block int, partition int, counts binary"
    )
    return materialize_table(joined.withColumn("n", F.lit(n)))


def _lookup_occurrence_counts(
    ngrams: np.ndarray, model_counts: np.ndarray, text_indices: np.ndarray | None
) -> np.ndarray:
    """Return each occurrence's count, given `model_counts` for the sorted distinct n-grams.

    If given, `text_indices` maps each occurrence to its text, and that text's own occurrences are
    subtracted from the count (leave-one-out).
    """
    sorted_ngrams, sort_indices = arrays.sort_hashes(ngrams)
    rank = np.cumsum(np.diff(sorted_ngrams, prepend=sorted_ngrams[:1]) != 0)
    matched_counts = model_counts[rank]
    if text_indices is not None:
        in_text_counts = np.diff(
            arrays.run_offsets(rank << 32 | text_indices[sort_indices])
        )
        matched_counts = (
            matched_counts - np.repeat(in_text_counts, in_text_counts)
        ).clip(min=0)
    counts = np.empty_like(model_counts, shape=len(ngrams))
    counts[sort_indices] = matched_counts
    return counts


def _score_block(
    texts: pa.Array,
    joined: pa.Table,
    order: int,
    corpus_words: int,
    alpha: float,
    leave_out: bool,
) -> pa.Table:
    n_words, *ngrams_by_length = _extract_ngrams(texts, *range(1, order + 1))
    offsets = arrays.lengths_to_offsets(n_words)
    text_indices = np.arange(len(texts), dtype=np.int32)
    joined = joined.sort_by("partition")

    # Unigrams have an empty context, whose count is the number of words in the corpus.
    context_counts = np.repeat(
        (corpus_words - leave_out * n_words).clip(min=1), n_words
    )
    scores = 1 / context_counts
    for n, ngrams in enumerate(ngrams_by_length, 1):
        ngrams_per_text = (n_words - n + 1).clip(min=0)
        starts = arrays.concat_ranges(offsets[:-1], ngrams_per_text)
        packed_counts = joined["counts"].filter(joined["n"].to_numpy() == n)
        model_counts = arrays.from_binary_array(
            packed_counts, _select_count_dtype(corpus_words)
        )[0]
        leave_out_indices = (
            np.repeat(text_indices, ngrams_per_text) if leave_out else None
        )
        counts = _lookup_occurrence_counts(ngrams, model_counts, leave_out_indices)
        if n == 1:
            is_unknown = counts == 0
        last_word = starts + n - 1
        frequency = counts / context_counts[starts].clip(min=1)
        scores[last_word] = np.where(counts > 0, frequency, alpha * scores[last_word])
        context_counts[starts] = counts

    log10_scores = arrays.list_sums(np.log10(scores), offsets)
    perplexity = 10 ** (-log10_scores / n_words.clip(min=1))
    return pa.table(
        {
            "n_words": n_words,
            "n_unknown": arrays.list_sums(is_unknown, offsets),
            "log10_score": log10_scores,
            "perplexity": pa.array(perplexity, mask=n_words == 0),
        }
    )


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    *,
    alpha: float = 0.4,
    leave_out: bool = False,
    block_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_unknown`, `log10_score` (summed over all words) and `perplexity` columns.

    A word's score is the count of the longest known n-gram ending at that word divided by the count
    of its context, multiplied by `alpha` for each backoff step. An out-of-vocabulary word backs off
    once more, to a corpus count of 1. Contexts never cross document boundaries.

    Set `leave_out` if the model was trained on these same documents. Each document is then scored
    with its own counts excluded, so it cannot inflate its own score. Singleton n-grams then have no
    effect, and a model with `min_count=2` gives the same scores.

    A null or blank text has no words, a score of 0 and a null perplexity. Duplicate rows are
    treated as separate documents. Only `text` is used, and empty input gives empty output. The
    result no longer depends on the model's tables.
    """
    blocks = TextBlocks(docs, block_bytes)
    larger_side_bytes = max(blocks.text_bytes, model.text_bytes)
    num_partitions = compute_num_groups(
        docs.sparkSession, larger_side_bytes, PARTITION_BYTES
    )
    order = len(model.tables)
    # Join the longest n-grams first, so the largest shuffle runs with the most free disk space.
    lengths = range(order, 0, -1)
    joined = [_join_model_counts(blocks, model, n, num_partitions) for n in lengths]
    score_fn = partial(
        _score_block,
        order=order,
        corpus_words=model.n_words,
        alpha=alpha,
        leave_out=leave_out,
    )
    return blocks.conclude(reduce(DataFrame.union, joined), score_fn, _SCORES_SCHEMA)
