"""Near-duplicate detection with HyperMinHash candidate generation and exact Jaccard verification.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH bucket are
compared by sketch, and likely matches form candidate clusters. Only then are the candidates' texts
read again, to split each cluster by exact similarity.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm import arrays, hyperminhash
from ordersieve.llm.bloom import build_bloom_predicate
from ordersieve.llm.linkage import LinkPredicate, CandidateFilter, cluster_groups
from ordersieve.llm.overlap import filter_by_overlap_bound
from ordersieve.llm.tables import (
    nest_row,
    row_key,
    materialize_table,
    with_text_metrics,
)
from ordersieve.llm.words import KarpRabin, TokenizedTexts
from ordersieve.operators.lookup import salted_join
from ordersieve.sources.scratch import temporary_folder

# A task compares at most two chunks at once, each limited to this many documents or shingles.
CHUNK_DOCUMENTS = 512
CHUNK_SHINGLES = 400_000
# A pair is verified unless its estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and per-text offsets."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, (words.counts - width + 1).clip(min=1), 0)
    starts = arrays.concat_ranges(words.bounds[:-1], counts)
    offsets = arrays.lengths_to_offsets(counts)
    hashes = KarpRabin(words.hashes()).of(
        starts, np.repeat(words.counts.clip(max=width), counts)
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = np.zeros(len(hashes) + 1, bool)
    is_run_start[arrays.run_offsets(hashes)] = is_run_start[offsets] = True
    return hashes[is_run_start[:-1]], arrays.lengths_to_offsets(is_run_start)[offsets]


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _nodes(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each shingle set, used as its node id."""
    sums = [
        arrays.list_sums(values, offsets)
        for values in (hashes, arrays.splitmix64(hashes))
    ]
    return _matrix_to_binary_array(np.column_stack(sums))


def _build_sketch_columns(texts: pa.Array, width: int) -> list[pa.Array]:
    hashes, offsets = compute_shingle_sets(texts, width)
    registers = hyperminhash.compute_sketches(hashes, offsets)
    return [
        pa.array(np.diff(offsets)),
        _nodes(hashes, offsets),
        _matrix_to_binary_array(registers),
    ]


def _build_binary_shingle_columns(texts: pa.Array, width: int) -> list[pa.Array]:
    hashes, offsets = compute_shingle_sets(texts, width)
    return [_nodes(hashes, offsets), arrays.to_binary_array(hashes, offsets)]


def _build_list_shingle_columns(texts: pa.Array, width: int) -> list[pa.Array]:
    hashes, offsets = compute_shingle_sets(texts, width)
    return [
        _nodes(hashes, offsets),
        arrays.to_list_array(hashes.view(np.int64), offsets),
    ]


def _registers(payloads: pa.Array) -> np.ndarray:
    return arrays.from_binary_array(payloads, np.uint16)[0].reshape(
        -1, hyperminhash.NUM_BUCKETS
    )


def _build_sketch_predicate(payloads: pa.Array, threshold: float) -> LinkPredicate:
    sketches = hyperminhash.Sketches(_registers(payloads))
    std_error = math.sqrt(threshold * (1 - threshold) / hyperminhash.NUM_BUCKETS)

    def is_linked(probe: int, candidates: np.ndarray) -> np.ndarray:
        estimates, bucket_counts = sketches.jaccard(probe, candidates)
        return estimates + 1 / bucket_counts >= threshold - _ESTIMATE_MARGIN * std_error

    return is_linked


def _build_jaccard_predicate(payloads: pa.Array, threshold: float) -> LinkPredicate:
    hashes, offsets = arrays.from_binary_array(payloads, np.uint64)
    encoded = pa.array(hashes).dictionary_encode()
    shingle_sets = arrays.to_list_array(encoded.indices, offsets)
    sizes = np.diff(offsets)

    def is_linked(probe: int, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(encoded.dictionary), bool)
        in_probe[shingle_sets[probe].values.to_numpy()] = True
        candidate_shingles, candidate_offsets = arrays.from_list_array(
            shingle_sets.take(candidates)
        )
        overlap = arrays.list_sums(in_probe[candidate_shingles], candidate_offsets)
        return overlap / (sizes[probe] + sizes[candidates] - overlap) >= threshold

    return is_linked


def _group_by_lsh_bucket(nodes: DataFrame, band_size: int) -> DataFrame:
    """Return (group, node) for LSH buckets with multiple nodes, deduplicating identical buckets."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hyperminhash.compute_band_keys(
                _registers(batch["payload"]), band_size
            )
            row_idx = np.repeat(np.arange(len(keys)), keys.shape[1])
            yield pa.record_batch(
                {"bucket": keys.ravel(), "node": batch["node"].take(row_idx)}
            )

    entries = nodes.mapInArrow(assign_buckets, "bucket long, node binary")
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    shared_buckets = buckets.filter("size > 1").hint("shuffle_hash")
    return (
        salted_join(entries, shared_buckets, ["bucket"], "inner")
        .select("group", "node")
        .distinct()
    )


def _prefilter_texts(candidates: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Filter `texts` to the row keys in `candidates`, plus a few Bloom filter false positives.

    The result is materialized because a task with two Python steps needs two workers, and an
    executor retains every worker, and its memory, for the rest of the application.
    """
    return materialize_table(
        texts.filter(build_bloom_predicate(candidates, "row_key")), folder
    )


def _build_overlap_filter(
    nodes: DataFrame, texts: DataFrame, width: int, threshold: float, folder: str
) -> CandidateFilter:
    """Build a filter that prunes group members using an upper bound on their shingle overlap."""

    def filter_members(members: DataFrame) -> DataFrame:
        labels = members.select("node", "component").distinct()
        labels = materialize_table(
            labels.join(nodes.select("node", "row_key"), "node"), folder
        )
        member_texts = _prefilter_texts(labels, texts, folder)
        schema = "node binary, shingles array<long>"
        shingle_sets = with_text_metrics(
            member_texts, partial(_build_list_shingle_columns, width=width), schema
        )
        unique_sets = shingle_sets.select("node", "shingles").dropDuplicates(["node"])
        return filter_by_overlap_bound(
            members,
            materialize_table(unique_sets.join(labels, "node"), folder),
            threshold,
            folder,
        )

    return filter_members


def _find_candidates(
    nodes: DataFrame,
    threshold: float,
    band_size: int,
    candidate_filter: CandidateFilter,
    folder: str,
) -> DataFrame:
    """Cluster nodes by sketch similarity and return the matched nodes with their `component`."""
    sketches = nodes.select("node", "payload")
    bucket_members = _group_by_lsh_bucket(sketches, band_size).withColumn(
        "load", F.lit(1 / CHUNK_DOCUMENTS)
    )
    criterion = partial(_build_sketch_predicate, threshold=threshold)
    components = cluster_groups(
        bucket_members, sketches, criterion, candidate_filter, folder
    )
    return materialize_table(nodes.drop("payload").join(components, "node"), folder)


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
    candidate_filter: CandidateFilter,
    folder: str,
) -> DataFrame:
    """Return the `node` and `component` of each candidate confirmed by exact Jaccard similarity."""
    candidate_texts = _prefilter_texts(candidates, texts, folder)
    shingle_sets = with_text_metrics(
        candidate_texts,
        partial(_build_binary_shingle_columns, width=width),
        "node binary, payload binary",
    )
    load = F.greatest(F.col("n_shingles") / CHUNK_SHINGLES, F.lit(1 / CHUNK_DOCUMENTS))
    members = candidates.select(
        F.xxhash64("component").alias("group"), "node", load.alias("load")
    )
    payloads = materialize_table(
        shingle_sets.select("node", "payload"), folder
    ).dropDuplicates(["node"])
    criterion = partial(_build_jaccard_predicate, threshold=threshold)
    return cluster_groups(members, payloads, criterion, candidate_filter, folder)


def _with_representatives(
    rows: DataFrame, components: DataFrame, folder: str
) -> DataFrame:
    """Add `keeper`, the smallest row key in each row's cluster, with null ids sorted last."""
    labelled = salted_join(rows, components, ["node"]).select(
        "row_key", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    labelled = materialize_table(labelled, folder)
    nulls_last_key = F.struct(F.isnull("row_key.doc_id"), "row_key")
    representatives = labelled.groupBy("component").agg(
        F.min(nulls_last_key)["row_key"].alias("keeper")
    )
    return salted_join(
        labelled, materialize_table(representatives, folder), ["component"]
    ).drop("component")


def _cluster_documents(
    docs: DataFrame, width: int, threshold: float, band_size: int
) -> DataFrame:
    """Return each document's `row_key`, `n_shingles` and cluster representative (`keeper`)."""
    if (
        width < 1
        or not 0 < threshold <= 1
        or not 1 <= band_size <= hyperminhash.NUM_BUCKETS
    ):
        raise ValueError(
            "need shingle_words >= 1, 0 < threshold <= 1 and 1 <= band_size <= 256"
        )
    texts = docs.select(row_key(), "text")
    with temporary_folder(docs.sparkSession, "near-duplicates") as folder:
        schema = "n_shingles long, node binary, payload binary"
        sketches = with_text_metrics(
            texts, partial(_build_sketch_columns, width=width), schema
        )
        sketches = materialize_table(sketches.drop("text"), folder)
        non_empty_docs = sketches.filter("n_shingles > 0")
        nodes = materialize_table(non_empty_docs.dropDuplicates(["node"]), folder)
        overlap_filter = _build_overlap_filter(nodes, texts, width, threshold, folder)
        candidates = _find_candidates(
            nodes, threshold, band_size, overlap_filter, folder
        )
        components = _verify_candidates(
            candidates, texts, width, threshold, overlap_filter, folder
        )
        clustered = _with_representatives(non_empty_docs, components, folder)
        empty_docs = sketches.filter("n_shingles = 0").select("row_key", "n_shingles")
        return materialize_table(
            clustered.unionByName(empty_docs.withColumn("keeper", F.col("row_key")))
        )


def find_near_duplicate_clusters(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    band_size: int = 6,
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` and `kept`, which flags the representative.

    A document's shingles are its distinct n-grams of `shingle_words` words, after ASCII
    lowercasing; a shorter text is one shingle. Documents are linked if the Jaccard similarity of
    their shingle sets is at least `threshold`, and `component_id` is the smallest id in the
    connected component. With the defaults, the false negative rate is a few per million at the
    threshold and two per billion at 0.85. Use a smaller `band_size` for a lower threshold.

    Null or blank texts have no shingles and are never linked. There is one output row per input
    row, including duplicates, and a shared id does not link rows. Null ids sort last. Only `doc_id`
    and `text` are read, and empty input produces empty output.
    """
    return _cluster_documents(docs, shingle_words, threshold, band_size).selectExpr(
        "row_key.doc_id AS doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "row_key.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    band_size: int = 6,
) -> DataFrame:
    """Keep one unchanged row per cluster, even if rows or ids are duplicated.

    See `find_near_duplicate_clusters` for how clusters are defined.
    """
    clusters = _cluster_documents(docs, shingle_words, threshold, band_size)
    key_counts = clusters.groupBy("row_key", "keeper").count()
    duplicate_keys = materialize_table(
        key_counts.filter("count > 1 OR row_key <> keeper")
    )
    rows = nest_row(docs, row_key())
    maybe_duplicate = build_bloom_predicate(duplicate_keys, "row_key")
    keys_to_drop = duplicate_keys.filter("row_key <> keeper")
    deduplicated = (
        rows.filter(maybe_duplicate)
        .dropDuplicates(["row_key"])
        .join(keys_to_drop, "row_key", "anti")
    )
    return rows.filter(~maybe_duplicate).unionByName(deduplicated).select("row.*")
