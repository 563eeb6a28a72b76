"""Lag, lead and running aggregates over groups that are too large for one task.

A window function sorts a whole group in one task. This module splits groups into consecutive
blocks, runs the window within each, and carries state between them in one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordersieve.sources.scratch import materialize


@dataclass(frozen=True)
class WindowStep:
    """A window function decomposed for block-wise evaluation."""

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def lag_step(value_col: str) -> WindowStep:
    """Build a lag step over a non-null column; a group's first row gets null."""
    return WindowStep(
        within=lambda window: F.lag(value_col).over(window),
        summarise=lambda sort_key: F.max_by(value_col, sort_key),
        carry=lambda summary_col, window: F.lag(summary_col).over(window),
        combine=F.coalesce,
    )


def lead_step(value_col: str) -> WindowStep:
    """Build a lead step over a non-null column; a group's last row gets null."""
    return WindowStep(
        within=lambda window: F.lead(value_col).over(window),
        summarise=lambda sort_key: F.min_by(value_col, sort_key),
        carry=lambda summary_col, window: F.lead(summary_col).over(window),
        combine=F.coalesce,
    )


def running_sum(value_col: Column | str) -> WindowStep:
    """Build a running sum step over a non-null column, including the current row."""
    return WindowStep(
        within=lambda window: F.sum(value_col).over(_cumulative_frame(window, 0)),
        summarise=lambda _: F.sum(value_col),
        carry=lambda summary_col, window: F.sum(summary_col).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda local_sum, carried_sum: local_sum
        + F.coalesce(carried_sum, F.lit(0)),
    )


def running_max(value_col: str) -> WindowStep:
    """Build a running maximum step, including the current row."""
    return WindowStep(
        within=lambda window: F.max(value_col).over(_cumulative_frame(window, 0)),
        summarise=lambda _: F.max(value_col),
        carry=lambda summary_col, window: F.max(summary_col).over(
            _cumulative_frame(window, -1)
        ),
        combine=F.greatest,
    )


def with_range_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a `block` column for `apply_window_steps` when no expression guarantees balanced blocks.

    Spark picks range partition boundaries by sampling, so the result is materialized to fix them.
    """
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def apply_window_steps(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    **steps: WindowStep,
) -> DataFrame:
    """Add one column per step, partitioning by `keys` and sorting by `order` ascending.

    `order` must be unique within a key, and `block` must be non-decreasing in that order. The rows
    of a block and the blocks of a key should each fit in one task. None uses one block per key.
    """
    if block is None:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: step.within(key_window) for name, step in steps.items()}
        )

    with_blocks = rows.withColumn("_block", block)
    # Struct equality treats null fields as equal, so null keys still join to their summaries.
    block_key = F.struct("_block", *keys).alias("_place")
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    summaries = with_blocks.groupBy(*keys, "_block").agg(
        *(step.summarise(sort_key).alias(name) for name, step in steps.items())
    )
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    carry_values = summaries.select(
        block_key,
        *(
            step.carry(name, cross_block_window).alias(f"_to_{name}")
            for name, step in steps.items()
        ),
    )
    within_block_window = Window.partitionBy("_place").orderBy(*order)
    partial_results = with_blocks.select("*", block_key).withColumns(
        {name: step.within(within_block_window) for name, step in steps.items()}
    )
    return partial_results.join(carry_values, "_place", "left").select(
        *rows.columns,
        *(
            step.combine(F.col(name), F.col(f"_to_{name}")).alias(name)
            for name, step in steps.items()
        ),
    )
