"""Dense row ids 1..n in a total order, without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition. Instead the rows are cut into ranges of their leading (integral)
sort key at approximate quantiles, so each range holds about the same number
of rows however the key values are spread. Each range is counted, a running
sum over the small table of range counts gives each range's first id, and ids
inside a range come from a ``row_number()`` partitioned by range. The quantiles
are those of a sample of bounded size, and there are at most ``MOST_RANGES``
ranges, so neither finding them nor broadcasting their table grows with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges at most, and the accuracy of their cut points.
MOST_RANGES = 10_000
#: About so many keys, spread over all tasks, tell where to cut.
SAMPLED_KEYS = 1_000_000


def _range_column(
    df: DataFrame, leading_key: str, rows_per_range: int, min_rows_per_range: int
) -> tuple[DataFrame, int]:
    """(``df`` with ``_range``, number of ranges): 0 for a NULL key, else the key's quantile range from 1."""
    n = df.count()
    # Enough ranges to keep every core busy once there are enough rows, and never
    # more rows per range than ``rows_per_range`` (one range is sorted by one task).
    cores = df.sparkSession.sparkContext.defaultParallelism
    wanted = max(-(-n // rows_per_range), min(4 * cores, n // min_rows_per_range))
    ranges = max(1, min(MOST_RANGES, wanted))
    if ranges == 1:
        return df.withColumn("_range", F.when(F.col(leading_key).isNull(), 0).otherwise(1)), 1
    probabilities = [i / ranges for i in range(1, ranges)]
    # Cut points only balance the ranges; whatever their error, no row is lost or counted twice.
    sampled = df.select(leading_key).sample(min(1.0, SAMPLED_KEYS / n), seed=1)
    cuts = sampled.agg(F.percentile_approx(leading_key, probabilities, MOST_RANGES).alias("cuts")).first()["cuts"]
    splits = [float("-inf")] + sorted({float(c) for c in cuts or [] if c is not None}) + [float("inf")]
    keyed = df.withColumn("_key_d", F.col(leading_key).cast("double"))
    bucketed = Bucketizer(
        splits=splits, inputCol="_key_d", outputCol="_bucket", handleInvalid="keep"
    ).transform(keyed)
    ranged = bucketed.withColumn(
        "_range",
        F.when(F.col(leading_key).isNull(), 0).otherwise(F.col("_bucket").cast("int") + 1),
    ).drop("_key_d", "_bucket")
    return ranged, len(splits) - 1


def with_dense_ids(
    df: DataFrame,
    leading_key: str,
    order_cols: Sequence[Column],
    *,
    id_col: str = "id",
    rows_per_range: int = 2_000_000,
    min_rows_per_range: int = 50_000,
) -> DataFrame:
    """Add ``id_col`` numbering rows 1..n by ``order_cols``.

    ``order_cols`` must start with ``leading_key`` ascending (NULLs first), and
    rows that tie on all of ``order_cols`` must be identical, so that the result
    does not depend on partitioning. Converting the key to double for the range
    cut keeps the ranges in key order, since the conversion never reverses two
    values.
    """
    ranged, ranges = _range_column(df, leading_key, rows_per_range, min_rows_per_range)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # The range table is small (see MOST_RANGES): one task may sum it.
    running = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_range").orderBy(*order_cols)
    # One partition per range (plus NULL keys), dealt by its number: nothing has
    # to be sampled first. The window reuses this partitioning only if both name
    # the same column; an expression of it would shuffle every row again.
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .repartitionById(ranges + 1, "_range")
        .withColumn(id_col, F.col("_offset") + F.row_number().over(within))
        .drop("_range", "_offset")
    )
