"""Toxicity: a convolutional text classifier over hashed word embeddings.

Every word is the sum of two hashed vectors, one for the word and one for its
first letters, so that inflected forms share strength. Filters one, two and
three words wide slide over the text; the largest response of each filter is
what the output layer sees. Trained in numpy; the zero point of a score is then
calibrated per language on all labelled texts that were set aside for it, the
language being told from the text's words alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.byte_text import TokenHasher, byte_classes, mix, row_maxima, row_sums, text_pieces, tokens
from tavola.llm.samples import in_fold, labelled_texts, training_passes

BUCKETS = 1 << 16
PREFIX_BYTES = 5
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Labelled texts to train on, and the longest text among them.
TRAIN_TEXTS = 8000
TRAIN_CHARS = 10_000
#: A hashed word gets a vector of its own when so many training texts hold it.
LEAST_TEXTS = 3

#: 0 for white space and ASCII marks, 1 for letters, digits and all non-ASCII bytes.
CLASSES = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()), rest=1)


@dataclass
class ToxicityModel:
    vectors: np.ndarray  # bucket, dimension; the last bucket is the zero vector
    filters: list[np.ndarray]  # per width: word within the filter, dimension, filter
    offsets: list[np.ndarray]  # per width: filter
    output: np.ndarray  # all filters
    bias: float
    known: np.ndarray  # bucket: whether it has a vector
    language_words: np.ndarray  # bucket, language: log share of the word in the language
    zero_points: np.ndarray  # language: the log odds that count as even


def word_buckets(data: np.ndarray, bounds: np.ndarray, hasher: TokenHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word and of its first bytes (words by 2), and each text's first word."""
    starts, ends, first = tokens(data, bounds, CLASSES)
    sums = hasher.sums(data)
    whole = hasher.spans(sums, starts, ends)
    head = mix(hasher.spans(sums, starts, np.minimum(starts + PREFIX_BYTES, ends)))
    return (np.stack([whole, head], axis=1) % np.uint64(BUCKETS)).astype(np.int32), first


def _responses(words: np.ndarray, first: np.ndarray, weights: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Response of each filter at each word; a filter that runs past its text's end sees zero vectors there."""
    total = words @ weights[0] + offset
    for step in range(1, len(weights)):
        ahead = words @ weights[step]
        total[:-step] += ahead[step:]
        for back in range(1, step + 1):  # take back what reached into the next text
            last = first[1:] - back
            last = last[(last >= first[:-1]) & (last + step < len(words))]
            total[last] -= ahead[last + step]
    return total


def _log_odds(model: ToxicityModel, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    words = model.vectors[np.where(model.known[buckets], buckets, BUCKETS)].sum(axis=1)
    tops = [row_maxima(_responses(words, first, w, o), first) for w, o in zip(model.filters, model.offsets, strict=True)]
    return np.maximum(np.concatenate(tops, axis=1), 0) @ model.output + model.bias


def _tops(responses: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text and filter the largest response, at least 0, and the word where it begins (-1 if none is above 0)."""
    best = np.zeros((len(first) - 1, responses.shape[1]), np.float32)
    place = np.full(best.shape, -1)
    for text, (low, high) in enumerate(zip(first[:-1], first[1:], strict=True)):
        if high > low:
            place[text] = low + responses[low:high].argmax(axis=0)
            best[text] = responses[place[text], np.arange(best.shape[1])]
    place[best <= 0] = -1
    return np.maximum(best, 0), place


def text_odds(model: ToxicityModel, data: np.ndarray, bounds: np.ndarray, hasher: TokenHasher) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of toxicity of each text, and the number of its likeliest language."""
    buckets, first = word_buckets(data, bounds, hasher)
    languages = row_sums(model.language_words[buckets[:, 0]], first).argmax(axis=1)
    return _log_odds(model, buckets, first), languages


def train(texts: list[str], labels: np.ndarray, languages: list[str], size: int = 8, batch: int = 32, seed: int = 7) -> ToxicityModel:
    """Fit by AdaGrad; zero points stay at 0."""
    random, hasher = np.random.default_rng(seed), TokenHasher()
    buckets, counts = [np.zeros((0, 2), np.int32)], []
    for _, data, bounds in text_pieces(pa.array(texts, pa.string())):
        found, first = word_buckets(data, bounds, hasher)
        buckets.append(found)
        counts.append(np.diff(first))
    words = np.concatenate(buckets)
    first = np.concatenate([[0], np.cumsum(np.concatenate([*counts, np.zeros(0, np.int64)]))]).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    holding = np.unique((owner[:, None] * (BUCKETS + 1) + words).reshape(-1)) % (BUCKETS + 1)
    known = np.bincount(holding, minlength=BUCKETS + 1)[: BUCKETS + 1] >= LEAST_TEXTS
    names = sorted(set(languages)) or [""]
    spoken = np.full((BUCKETS + 1, len(names)), 0.5)
    np.add.at(spoken, (words[:, 0], np.array([names.index(x) for x in languages], np.int64)[owner]), 1)
    model = ToxicityModel(
        random.normal(0, 0.1, (BUCKETS + 1, size)).astype(np.float32),
        [random.normal(0, 0.5, (w, size, FILTERS)).astype(np.float32) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        random.normal(0, 0.5, FILTERS * len(WIDTHS)).astype(np.float32),
        0.0,
        known,
        np.log(spoken / spoken.sum(axis=0)).astype(np.float32),
        np.zeros(len(names)),
    )
    model.vectors[~known] = 0
    model.vectors[BUCKETS] = 0
    learn = np.arange(len(texts))
    if not len(learn):
        return model
    labels = np.asarray(labels, np.float32)
    model.bias = float(np.log((labels[learn].sum() + 0.5) / (len(learn) - labels[learn].sum() + 0.5)))
    heavy = np.where(labels > 0, np.float32(3), np.float32(1))
    past = [np.full_like(x, 1e-3) for x in (model.vectors, *model.filters, *model.offsets, model.output)]
    past_bias, rate = 1e-3, 0.1

    def descend(weight, seen, grad, at=slice(None)):
        seen[at] += grad * grad
        weight[at] -= rate * grad / np.sqrt(seen[at])

    for _ in range(training_passes(len(learn))):
        for chosen in np.array_split(random.permutation(learn), max(1, len(learn) // batch)):
            spans = [words[first[i] : first[i + 1]] for i in chosen]
            ids = np.concatenate(spans)
            ids = np.where(known[ids], ids, BUCKETS)
            inner = np.concatenate([[0], np.cumsum([len(x) for x in spans])])
            found = model.vectors[ids].sum(axis=1)
            tops = [_tops(_responses(found, inner, w, o), inner) for w, o in zip(model.filters, model.offsets, strict=True)]
            pooled = np.concatenate([x for x, _ in tops], axis=1)
            error = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30))) - labels[chosen]
            error *= heavy[chosen] / len(chosen)
            back = error[:, None] * model.output
            moved_at, moved = [], []
            for number, (weights, (_, place)) in enumerate(zip(model.filters, tops, strict=True)):
                grad = back[:, number * FILTERS : (number + 1) * FILTERS]
                text, column = np.nonzero(place >= 0)
                at, slope = place[text, column], grad[text, column]
                grad_filter = np.zeros_like(weights)
                for step in range(len(weights)):
                    inside = at + step < inner[1:][text]
                    here, up, which = at[inside] + step, slope[inside], column[inside]
                    np.add.at(grad_filter[step].T, which, up[:, None] * found[here])
                    moved.append(np.repeat(up[:, None] * weights[step].T[which], 2, axis=0))
                    moved_at.append(ids[here].reshape(-1))
                descend(weights, past[1 + number], grad_filter)
                grad_offset = np.bincount(column, slope, FILTERS).astype(np.float32)
                descend(model.offsets[number], past[1 + len(WIDTHS) + number], grad_offset)
            at, where = np.unique(np.concatenate(moved_at), return_inverse=True)
            grads = np.zeros((len(at), size), np.float32)
            np.add.at(grads, where, np.concatenate(moved))
            descend(model.vectors, past[0], grads, at)
            model.vectors[BUCKETS] = 0
            descend(model.output, past[-1], error @ pooled)
            past_bias += float(error.sum()) ** 2
            model.bias -= rate * float(error.sum()) / past_bias**0.5
    return model


def measured_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Log odds, likeliest language and score of each whole text: (doc_id, odds, language, score)."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TokenHasher()
        for batch in batches:
            odds, language = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int32)
            for row, data, bounds in text_pieces(batch.column("text")):
                found, spoken = text_odds(model, data, bounds, hasher)
                odds[row : row + len(found)], language[row : row + len(found)] = found, spoken
            score = 1 / (1 + np.exp(-np.clip(odds - model.zero_points[language], -30, 30)))
            columns = [batch.column("doc_id"), pa.array(odds), pa.array(language), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "odds", "language", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, odds double, language int, score double")


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Chance that each whole text is toxic: (doc_id, score), 0.5 being its language's threshold.

    Only the text is read. NULL and empty texts get what a text without words gets.
    """
    return measured_texts(documents, model).select("doc_id", "score")


def zero_points(documents: DataFrame, labels: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Per language, the log odds that part toxic from other texts with the fewest mistakes, over all labelled documents.

    Texts are counted per hundredth of log odds, so the driver sees counts only.
    A language with under five texts of either kind keeps its zero point.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    measured = measured_texts(documents.where(F.col("text").isNotNull()), model).join(known, "doc_id")
    kinds = (F.count_if(F.col("toxic") == label).alias(name) for label, name in ((1, "toxic"), (0, "clean")))
    counts = measured.groupBy("language", F.round("odds", 2).alias("odds")).agg(*kinds).toPandas()
    points = model.zero_points.copy()
    for language, mine in counts.sort_values("odds").groupby("language"):
        value, toxic, clean = (mine[c].to_numpy() for c in ("odds", "toxic", "clean"))
        if min(toxic.sum(), clean.sum()) < 5:
            continue
        mistakes = np.concatenate([[0], np.cumsum(toxic)]) + clean.sum() - np.concatenate([[0], np.cumsum(clean)])
        cut = int(np.median(np.flatnonzero(mistakes == mistakes.min())))
        edges = np.concatenate([[value[0] - 1], value, [value[-1] + 1]])
        points[language] = (edges[cut] + edges[cut + 1]) / 2
    return points


def document_toxicity(documents: DataFrame, labels: DataFrame, held_out_fold: int = 0, folds: int = 5) -> DataFrame:
    """Train on labels outside one fold and score all documents: (doc_id, held_out, score, predicted).

    A fifth of the other documents is set aside to find the zero points.
    """
    held_out = in_fold(F.col("doc_id"), folds, held_out_fold)
    aside = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("zero point")), F.lit(5)) == 0
    sample = labelled_texts(documents, labels, "toxic", ~held_out & ~aside, TRAIN_TEXTS, TRAIN_CHARS, ("lang",)).toPandas()
    sample = sample[sample["text"].notna()]
    model = train(list(sample["text"]), sample["label"].to_numpy(np.float32), list(sample["lang"].fillna("")))
    model.zero_points = zero_points(documents.where(~held_out & aside), labels, model)
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
