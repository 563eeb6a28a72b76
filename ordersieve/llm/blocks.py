"""Document blocks for operators that need a corpus-wide lookup for every word.

Lookup keys are combined within each block before the shuffle. A phrase therefore produces one entry
per block regardless of its frequency, and the results are joined back on the block ID.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from ordersieve.llm import arrays, words
from ordersieve.llm.tables import (
    nest_row,
    grouped_evenly,
    materialize_table,
    unnest_row,
)
from ordersieve.session import shuffle_partitions

_BLOCKS_PER_TASK = 4


def _with_block_id(table: pa.Table, block_id: pa.Scalar) -> pa.Table:
    return table.append_column("block", pa.repeat(block_id, len(table)))


class TextBlocks:
    """Consecutive documents materialized in blocks of about `block_bytes` of text each."""

    def __init__(self, docs: DataFrame, block_bytes: int):
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (
                batch["row"][batch_slice]
                for batch in batches
                for batch_slice in words.text_batch_slices(
                    batch["row"].field("text"), block_bytes
                )
            )
            for index, rows in enumerate(blocks):
                size = int(words.text_sizes(rows.field("text")).sum())
                nested_rows = arrays.to_list_array(rows, np.array([0, len(rows)]))
                yield pa.record_batch(
                    {"index": [index], "size": [size], "rows": nested_rows}
                )

        schema = StructType.fromDDL("index long, size long").add(
            "rows", ArrayType(docs.schema)
        )
        blocks_df = nest_row(docs).mapInArrow(build_blocks, schema)
        table = materialize_table(blocks_df.withColumn("task", F.spark_partition_id()))
        totals = table.selectExpr("sum(size)", "max(index) + 1", "count(*)").first()
        self.text_bytes, max_blocks_per_task, num_blocks = (
            total or 0 for total in totals
        )
        self._table = table.selectExpr(
            f"int(task * {max_blocks_per_task} + index) AS block", "rows"
        )
        min_tasks = min(num_blocks, shuffle_partitions(docs.sparkSession))
        self._tasks = max(math.ceil(num_blocks / _BLOCKS_PER_TASK), min_tasks, 1)

    def ask(self, func: Callable[[pa.Array], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block's texts and append the `block` ID to the output rows."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, texts in zip(batch["block"], batch["text"], strict=True):
                    yield from _with_block_id(func(texts.values), block_id).to_batches()

        texts = self._table.select("block", "rows.text")
        return texts.mapInArrow(map_blocks, f"{schema}, block int")

    def follow_up(
        self,
        results: DataFrame,
        func: Callable[[pa.Array, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like `ask`, but also pass `func` the rows of `results` with a matching block ID."""

        def process_block(block: pa.Table, block_results: pa.Table) -> pa.Table:
            return _with_block_id(
                func(block["text"][0].values, block_results), block["block"][0]
            )

        texts = self._table.select("block", "rows.text")
        return self._beside(texts, results).applyInArrow(
            process_block, f"{schema}, block int"
        )

    def conclude(
        self,
        results: DataFrame,
        func: Callable[[pa.Array, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Return the documents plus columns `func` computes from each block's texts and results."""
        row_type = self._table.schema["rows"].dataType.elementType
        # Timestamps arrive in the session time zone, but Spark only accepts UTC in the output.
        output_type = to_arrow_type(row_type)

        def process_block(block: pa.Table, block_results: pa.Table) -> pa.Table:
            rows = block["rows"][0].values
            return func(rows.field("text"), block_results).append_column(
                "row", rows.cast(output_type)
            )

        added_schema = StructType.fromDDL(schema)
        output_schema = StructType(list(added_schema)).add("row", row_type)
        enriched = self._beside(self._table, results).applyInArrow(
            process_block, output_schema
        )
        return unnest_row(
            enriched, **{name: F.col(name) for name in added_schema.names}
        )

    def _beside(self, blocks: DataFrame, results: DataFrame):
        grouped_blocks, grouped_results = (
            grouped_evenly(df, "block", self._tasks) for df in (blocks, results)
        )
        return grouped_blocks.cogroup(grouped_results)
