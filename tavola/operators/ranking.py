"""Winners with ties, overall top-1 and ordered string lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_ties_first(
    df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    """Rows ranked first within each partition, keeping every tie.

    Spark plans ``rank() == 1`` as a window group limit that runs before and
    after the shuffle, so only first-ranked candidates cross the network. Call
    it on pre-aggregated rows (one per key and value), never on raw fact rows of
    a skewed key.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def alphabetical(name: Column) -> list[Column]:
    """Case-blind alphabetical order, with exact text breaking ties."""
    return [F.lower(name).asc(), name.asc()]


def top_one(df: DataFrame, order_cols: Sequence[Column]) -> DataFrame:
    """The first row in the given order; an explicit tie-break makes it deterministic."""
    return df.orderBy(*order_cols).limit(1)


def join_sorted(items: Column, text_field: str, sep: str = ", ") -> Column:
    """Sort an array of structs and join one of its fields into text.

    The struct's fields, in declaration order, are the sort key, so put the
    ordering fields first. An empty or NULL array gives NULL.
    """
    names = F.transform(F.array_sort(items), lambda s: s[text_field])
    return F.when(F.size(names) > 0, F.array_join(names, sep))
