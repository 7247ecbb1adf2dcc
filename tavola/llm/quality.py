"""Text quality: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

A text's features are its words and word pairs, hashed into a fixed number of
weights; a word that follows itself counts as one shared feature, whatever the
word. A score is the sparse dot product of n-gram shares and weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.byte_text import TokenHasher, byte_classes, mix, row_sums, text_pieces, tokens
from tavola.llm.samples import in_fold, labelled_texts, training_passes

#: Weights of the model; n-grams share one when their hashes meet.
BUCKETS = 1 << 18
#: Labelled texts to train on, and the longest text among them.
TRAIN_TEXTS = 8000
TRAIN_CHARS = 50_000

_SPACE = bytes(range(33)) + b"\x7f"
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
#: 0 for white space and control bytes, 1 for marks, 2 for letters and digits.
CLASSES = byte_classes(_SPACE, _MARKS, rest=2)
_REPEAT = np.uint64(1)


def ngram_features(data: np.ndarray, bounds: np.ndarray, hasher: TokenHasher) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all n-grams of some texts, and where each text's begin."""
    starts, ends, first = tokens(data, bounds, CLASSES)
    words = hasher.spans(hasher.sums(data), starts, ends)
    pairs = np.zeros_like(words)
    if len(words) > 1:
        pairs[1:] = words[1:] * np.uint64(3) + words[:-1]
        pairs[1:][words[1:] == words[:-1]] = _REPEAT
    pairs[first[:-1][first[:-1] < len(pairs)]] = 0  # the first word of a text follows nothing
    both = np.stack([words, mix(pairs)], axis=1).reshape(-1)
    return (both % np.uint64(BUCKETS)).astype(np.int64), first * 2


def train(texts: list[str], labels: list[int], rate: float = 0.5, l1: float = 0.02, l2: float = 1.0) -> np.ndarray:
    """Weights by per-coordinate FTRL updates, one text at a time; the last is the bias.

    Few texts are read more often. The L1 term keeps the weight of an n-gram at
    zero until enough texts speak for it.
    """
    leaders = np.zeros(BUCKETS + 1)
    squares = np.zeros(BUCKETS + 1)
    hasher, examples = TokenHasher(), []
    for _, data, bounds in text_pieces(pa.array(texts, pa.string())):
        features, first = ngram_features(data, bounds, hasher)
        for low, high in zip(first[:-1], first[1:], strict=True):
            found, counts = np.unique(features[low:high], return_counts=True)
            examples.append((np.append(found, BUCKETS), np.append(_share(counts, high - low), 1.0)))
    order = np.random.default_rng(7)

    def weights(at) -> np.ndarray:
        lead = leaders[at]
        return np.where(np.abs(lead) <= l1, 0.0, (np.sign(lead) * l1 - lead) / (l2 + np.sqrt(squares[at]) / rate))

    for _ in range(training_passes(len(examples))):
        for pick in order.permutation(len(examples)):
            at, values = examples[pick]
            now = weights(at)
            error = 1 / (1 + np.exp(-np.clip(values @ now, -30, 30))) - labels[pick]
            grads = error * values
            grown = squares[at] + grads * grads
            leaders[at] += grads - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    return weights(slice(None)).astype(np.float32)


def _share(counts, total):
    """How much a feature weighs in a text: its share of the n-grams, tenfold."""
    return 10.0 * counts / np.maximum(total, 1)


def score_texts(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Chance that each whole text has label 1: (doc_id, score). NULL and empty texts get the bias alone."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TokenHasher()
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for row, data, bounds in text_pieces(batch.column("text")):
                features, first = ngram_features(data, bounds, hasher)
                total = row_sums(weights[features], first)
                score[row : row + len(total)] = total * _share(1, np.diff(first))
            score = 1 / (1 + np.exp(-np.clip(score + float(weights[-1]), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def document_quality(documents: DataFrame, labels: DataFrame, held_out_fold: int = 1, folds: int = 3) -> DataFrame:
    """Train on labels outside one fold and score all documents: (doc_id, held_out, score, predicted)."""
    held_out = in_fold(F.col("doc_id"), folds, held_out_fold)
    sample = labelled_texts(documents, labels, "quality", ~held_out, TRAIN_TEXTS, TRAIN_CHARS).toPandas()
    sample = sample[sample["text"].notna()]
    weights = train(list(sample["text"]), [int(x) for x in sample["label"]])
    return score_texts(documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
