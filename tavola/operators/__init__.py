"""Reusable Spark steps shared by the jobs."""

from tavola.operators.dense_ids import with_dense_ids
from tavola.operators.merging import merge_batch, newest_row
from tavola.operators.ranking import alphabetical, join_sorted, keep_ties_first, top_one
from tavola.operators.validation import first_broken_rule, split_by_rules

__all__ = [
    "alphabetical",
    "first_broken_rule",
    "join_sorted",
    "keep_ties_first",
    "merge_batch",
    "newest_row",
    "split_by_rules",
    "top_one",
    "with_dense_ids",
]
