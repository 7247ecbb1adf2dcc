"""Bounded training samples and hold-out marks for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``folds``; NULL without an id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def in_fold(doc_id: Column, folds: int, number: int) -> Column:
    """Whether the document lies in one fold; false without an id."""
    return F.coalesce(fold(doc_id, folds) == number, F.lit(False))


def training_passes(texts: int) -> int:
    """How often to read a training sample: about 32,000 texts in all, 3 to 30 times each."""
    return max(3, min(30, 32_000 // max(texts, 1)))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key``, so that a rerun takes the same ones.

    One count fixes the share to keep; the filter then runs inside the scan and
    no row is sorted or sent anywhere to be chosen.
    """
    total = rows.count()
    if total <= limit:
        return rows
    kept = int(limit / total * (1 << 30))
    return rows.where(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) < kept)


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, train: Column, limit: int, max_chars: int, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Texts and 0/1 labels to fit a classifier on: (text, label, *extra), at most about ``limit`` rows.

    ``train`` is a condition on doc_id. Texts over ``max_chars`` are left out of
    the sample (never cut), which bounds what a fit holds in memory. The sampled
    ids are few by construction, so they are broadcast to the scan of texts.
    """
    known = labels.where(F.col(label).isin(0, 1) & train).select("doc_id", F.col(label).alias("label")).distinct()
    chosen = F.broadcast(bounded_sample(known, "doc_id", limit))
    texts = documents.select("doc_id", "text", *extra).where(F.length("text") <= max_chars)
    return texts.join(chosen, "doc_id").select("text", "label", *extra)
