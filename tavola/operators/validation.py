"""Rule-based validation that splits rows into accepted and quarantined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose check is false or NULL; NULL when all pass."""
    return F.coalesce(
        *[F.when(~F.coalesce(check, F.lit(False)), F.lit(name)) for name, check in rules]
    )


def split_by_rules(
    df: DataFrame, rules: Sequence[tuple[str, Column]], rule_col: str = "broken_rule"
) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with the first broken rule in ``rule_col``)."""
    tagged = df.withColumn(rule_col, first_broken_rule(rules))
    accepted = tagged.where(F.col(rule_col).isNull()).drop(rule_col)
    rejected = tagged.where(F.col(rule_col).isNotNull())
    return accepted, rejected
