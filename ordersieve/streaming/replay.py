"""Helpers for replaying retained messages in batches, in their original arrival order."""

import math
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.sources import files
from ordersieve.sources.topics import FolderTopic, lookup_by_partition


def split_by_offset_range(messages: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split each partition's offset range into `num_chunks` contiguous chunks, earliest first."""
    offset = F.col("kafka_offset")
    ranges = (
        messages.groupBy("kafka_partition").agg(F.min(offset), F.max(offset)).collect()
    )

    def get_boundary(index: int) -> Column:
        return lookup_by_partition(
            {p: low + (high + 1 - low) * index // num_chunks for p, low, high in ranges}
        )

    boundaries = pairwise(map(get_boundary, range(num_chunks + 1)))
    return [
        messages.filter((offset >= start) & (offset < end)) for start, end in boundaries
    ]


def limit_batch_size(
    spark: SparkSession, topic: FolderTopic, num_batches: int
) -> FolderTopic:
    """Return the topic rate-limited to about `num_batches` batches, if it has enough files."""
    file_count = files.count(spark, topic.path)
    return replace(topic, files_per_batch=max(1, round(file_count / num_batches)))


def _target_file_count(spark: SparkSession, num_batches: int) -> int:
    return num_batches * spark.sparkContext.defaultParallelism


def create_topic_for_batches(
    spark: SparkSession, path: str, message_count: int, num_batches: int
) -> FolderTopic:
    """Create a topic with files small enough for each batch to use every core."""
    per_file = max(1, math.ceil(message_count / _target_file_count(spark, num_batches)))
    return FolderTopic(
        path, messages_per_file=min(per_file, FolderTopic.messages_per_file)
    )


def prepare_batched_topic(
    spark: SparkSession, topic: FolderTopic, num_batches: int, spare_path: str
) -> FolderTopic:
    """Rate-limit the topic with `limit_batch_size`.

    If the topic has too few files, use a copy written as smaller files at `spare_path`.
    """
    messages = topic.read(spark)
    if files.count(spark, topic.path) < _target_file_count(spark, num_batches):
        topic = create_topic_for_batches(
            spark, spare_path, messages.count(), num_batches
        )
        topic.append(messages)
    return limit_batch_size(spark, topic, num_batches)
