"""Row-level validation that records every rule a row violates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.barrier import filter_without_pushdown


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row must meet, and the error code for rows that fail it.

    A condition that evaluates to null counts as a violation.
    """

    code: str
    condition: str

    @property
    def broken(self) -> Column:
        """Whether the row violates this rule; never null."""
        return F.expr(f"({self.condition}) IS NOT TRUE")


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true if a row passes every rule, and false otherwise."""
    return F.expr(
        " AND ".join(f"({rule.condition}) IS TRUE" for rule in rules) or "true"
    )


def filter_by_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, without computing error reasons."""
    return filter_without_pushdown(df, passes_rules(rules))


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `error_reason`: comma-separated codes of violated rules in order, or an empty string."""
    error_codes = (F.when(rule.broken, rule.code) for rule in rules)
    return df.withColumn("error_reason", F.concat_ws(",", *error_codes))


def get_passed_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the `error_reason` column."""
    return validated.filter("error_reason = ''").drop("error_reason")


def get_failed_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed at least one rule."""
    return validated.filter("error_reason <> ''")
