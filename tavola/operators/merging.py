"""Merging batches of rows into a stored table.

A merge reads the stored table and the batch, reduces each key's rows to one and
writes the outcome as the table's next version. A merge that stops halfway leaves
the version before it in force. With a reduction that gives the same row when a
batch comes again, merging it again changes nothing; so a streaming micro-batch
can be replayed after a failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.sources.tables import TableStore

#: Tells the batch's rows from stored ones while both are being reduced.
IS_NEW = "is_new"


def newest_row(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A reduction that replaces a key's stored row by that of the batch."""

    def reduce(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, IS_NEW)]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), IS_NEW).alias("row")).select(*keys, "row.*")

    return reduce


def merge_batch(store: TableStore, name: str, batch: DataFrame, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge a batch into table ``name`` and return the table.

    ``reduce`` gets the stored rows and those of the batch with the column
    ``is_new`` and returns the rows to store, without it. The first batch makes
    the table.
    """
    rows = batch.withColumn(IS_NEW, F.lit(True))
    if store.exists(name):
        rows = store.read(name).withColumn(IS_NEW, F.lit(False)).unionByName(rows)
    return store.write(name, reduce(rows))
