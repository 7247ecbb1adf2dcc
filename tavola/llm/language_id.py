"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes forwards and backwards, gives every byte
position a probability per language, and pools those into the document's
probabilities. It is trained here, in numpy, by backpropagation through time on
a bounded sample of short windows; scoring runs in the tasks that read the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tavola.llm.byte_text import text_pieces
from tavola.llm.samples import bounded_sample, in_fold

#: Bytes that one recurrence runs over; longer texts are read in such segments.
SEGMENT = 256
#: Documents that give a training window each, at most.
TRAIN_DOCUMENTS = 8000
#: Characters of a training window, cut at a hashed place of the text.
WINDOW_CHARS = 160
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Weights of the two directions (index 0 forwards, 1 backwards) and of the output layer."""

    languages: list[str]
    inputs: np.ndarray  # direction, byte, gate and candidate units
    recurrent: np.ndarray  # direction, gate and candidate units, hidden units
    output: np.ndarray  # language, hidden units of both directions
    bias: np.ndarray  # language


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _run(data: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States before each step and the last one, gates and candidates; ``data`` is step by lane."""
    steps, lanes = data.shape
    hidden = recurrent.shape[1]
    states = np.zeros((steps + 1, hidden, lanes), np.float32)
    gates = np.empty((steps, hidden, lanes), np.float32)
    candidates = np.empty((steps, hidden, lanes), np.float32)
    for step in range(steps):
        units = recurrent @ states[step] + inputs[data[step]].T
        gates[step] = _sigmoid(units[:hidden])
        candidates[step] = np.tanh(units[hidden:])
        states[step + 1] = states[step] + gates[step] * (candidates[step] - states[step])
    return states, gates, candidates


def _back(data, run, recurrent, grad_states) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte inputs and recurrent weights, from those of every state."""
    states, gates, candidates = run
    steps, lanes = data.shape
    hidden = recurrent.shape[1]
    grad_inputs = np.zeros((256, 2 * hidden), np.float32)
    grad_recurrent = np.zeros_like(recurrent)
    flowing = np.zeros((hidden, lanes), np.float32)
    units = np.empty((steps, 2 * hidden, lanes), np.float32)
    for step in range(steps - 1, -1, -1):
        flowing += grad_states[step]
        gate, candidate = gates[step], candidates[step]
        units[step, :hidden] = flowing * (candidate - states[step]) * gate * (1 - gate)
        units[step, hidden:] = flowing * gate * (1 - candidate * candidate)
        grad_recurrent += units[step] @ states[step].T
        flowing = flowing * (1 - gate) + recurrent.T @ units[step]
    flat = units.transpose(0, 2, 1).reshape(-1, 2 * hidden)
    order = np.argsort(data.reshape(-1), kind="stable")
    seen, first = np.unique(data.reshape(-1)[order], return_index=True)
    grad_inputs[seen] = np.add.reduceat(flat[order], first, axis=0)
    return grad_inputs, grad_recurrent


def train(
    windows: list[bytes],
    languages: list[str],
    hidden: int = 8,
    steps: int = 64,
    lanes: int = 256,
    rounds: int = 400,
    rate: float = 0.02,
    seed: int = 7,
) -> LanguageModel:
    """Fit the network: every byte of a window should name the window's language.

    Each round takes ``lanes`` windows and ``steps`` bytes of each, runs both
    directions and applies one Adam update. Without any window the model names
    no language.
    """
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    scale = 0.3
    model = LanguageModel(
        names,
        random.normal(0, scale, (2, 256, 2 * hidden)).astype(np.float32),
        random.normal(0, scale, (2, 2 * hidden, hidden)).astype(np.float32),
        random.normal(0, scale, (len(names), 2 * hidden)).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    model.inputs[:, 0, :hidden] = -30  # a zero byte leaves the state as it is: padding
    usable = [(np.frombuffer(w, np.uint8), names.index(x)) for w, x in zip(windows, languages, strict=True) if w]
    if not usable or len(names) < 2:
        return model
    weights = [model.inputs, model.recurrent, model.output, model.bias]
    means = [np.zeros_like(w) for w in weights]
    squares = [np.zeros_like(w) for w in weights]
    for turn in range(1, rounds + 1):
        data = np.zeros((steps, lanes), np.uint8)
        truth = np.empty(lanes, np.int64)
        for lane, pick in enumerate(random.integers(0, len(usable), lanes)):
            window, truth[lane] = usable[pick]
            at = random.integers(0, max(1, len(window) - steps + 1))
            part = window[at : at + steps]
            data[: len(part), lane] = part
        runs = [_run(data, model.inputs[0], model.recurrent[0]), _run(data[::-1], model.inputs[1], model.recurrent[1])]
        both = np.concatenate([runs[0][0][1:], runs[1][0][1:][::-1]], axis=1)
        scores = np.einsum("ch,thb->tcb", model.output, both) + model.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        scores[:, truth, np.arange(lanes)] -= 1
        scores *= (data != 0)[:, None, :] / np.float32(max(1, np.count_nonzero(data)))
        grad_both = np.einsum("ch,tcb->thb", model.output, scores)
        forward = _back(data, runs[0], model.recurrent[0], grad_both[:, :hidden])
        backward = _back(data[::-1], runs[1], model.recurrent[1], grad_both[::-1, hidden:])
        grads = [
            np.stack([forward[0], backward[0]]),
            np.stack([forward[1], backward[1]]),
            np.einsum("tcb,thb->ch", scores, both),
            scores.sum(axis=(0, 2)),
        ]
        grads[0][:, 0] = 0
        pace = rate * min(1.0, 2 * (1 - turn / (rounds + 1)))
        for weight, grad, mean, square in zip(weights, grads, means, squares, strict=True):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            weight -= (pace / (1 - 0.9**turn)) * mean / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return model


def _step(state, units, moved, data, inputs, recurrent) -> None:
    """One recurrence step in place; gate weights are halved beforehand, so one tanh serves gate and candidate."""
    hidden = len(state)
    np.matmul(recurrent, state, out=units)
    units += np.take(inputs, data, axis=1, out=moved, mode="clip")
    np.tanh(units, out=units)
    gate, candidate = units[:hidden], units[hidden:]
    gate += 1
    gate *= 0.5
    candidate -= state
    candidate *= gate
    state += candidate


def score_bytes(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean probability per language over all byte positions of each text (rows by languages).

    ``data`` holds the texts one after another, ``bounds`` where each begins.
    Empty texts get zeros.
    """
    sizes = np.diff(bounds)
    parts = -(-sizes // SEGMENT)
    out = np.zeros((len(sizes), len(model.languages)))
    lanes = int(parts.sum())
    if not lanes or not len(model.languages):
        return out
    owner = np.repeat(np.arange(len(sizes)), parts)
    first = np.concatenate([[0], np.cumsum(parts)])
    begins = bounds[:-1][owner] + (np.arange(lanes) - first[:-1][owner]) * SEGMENT
    lengths = np.minimum(bounds[1:][owner] - begins, SEGMENT)
    padded = np.concatenate([data, np.zeros(SEGMENT, np.uint8)])
    grid = np.lib.stride_tricks.sliding_window_view(padded, SEGMENT)[begins].T.astype(np.intp)
    grid[np.arange(SEGMENT)[:, None] >= lengths] = 0
    hidden = model.recurrent.shape[2]
    half = np.ones(2 * hidden, np.float32)
    half[:hidden] = 0.5
    inputs = np.ascontiguousarray((model.inputs * half).transpose(0, 2, 1))
    recurrent = model.recurrent * half[:, None]
    units, moved = np.empty((2, 2 * hidden, lanes), np.float32)
    states = np.empty((SEGMENT, hidden, lanes), np.float32)
    state = np.zeros((hidden, lanes), np.float32)
    for step in range(SEGMENT):
        _step(state, units, moved, grid[step], inputs[0], recurrent[0])
        states[step] = state
    state[:] = 0
    total = np.zeros((len(model.languages), lanes), np.float32)
    ahead, behind = model.output[:, :hidden].copy(), model.output[:, hidden:].copy()
    for step in range(SEGMENT - 1, -1, -1):
        _step(state, units, moved, grid[step], inputs[1], recurrent[1])
        label = ahead @ states[step]
        label += behind @ state
        label += model.bias[:, None]
        np.exp(label, out=label)
        weight = (grid[step] != 0) / label.sum(axis=0)
        label *= weight
        total += label
    held = parts > 0
    out[held] = np.add.reduceat(total.T.astype(np.float64), first[:-1][held], axis=0)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-9)


def training_windows(documents: DataFrame, train_on: Column, limit: int = TRAIN_DOCUMENTS) -> DataFrame:
    """One short window per sampled document with a known language: (lang, piece)."""
    known = documents.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & train_on)
    spare = F.greatest(F.length("text") - WINDOW_CHARS, F.lit(0)) + 1
    at = F.pmod(F.xxhash64("doc_id"), spare).cast("int") + 1
    return bounded_sample(known, "doc_id", limit).select("lang", F.substring("text", at, F.lit(WINDOW_CHARS)).alias("piece"))


def fit_language_model(documents: DataFrame, train_on: Column, limit: int = TRAIN_DOCUMENTS) -> LanguageModel:
    """Train on about ``limit`` windows at most, fetched to the driver (a few megabytes)."""
    rows = training_windows(documents, train_on, limit).where(F.col("piece").rlike(r"\p{L}")).toPandas()
    return train([x.encode() for x in rows["piece"]], list(rows["lang"]))


def label_rows(documents: DataFrame, model: LanguageModel, columns: list[str]) -> DataFrame:
    """The language of every row's text: (row, lang_pred, score), ``row`` holding the named columns as they are.

    Predictions read whole texts and no other column. ``score`` is the mean
    probability of the named language over all positions. A NULL text, or one
    without a letter, is ``und`` with score 0. Repeated rows are scored each.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            best = np.full(batch.num_rows, len(names) - 1)
            share = np.zeros(batch.num_rows)
            for first, data, bounds in text_pieces(batch.column("text")):
                pooled = score_bytes(model, data, bounds)
                if pooled.shape[1]:
                    rows = slice(first, first + len(pooled))
                    share[rows] = pooled.max(axis=1)
                    best[rows] = np.where(share[rows] > 0, pooled.argmax(axis=1), len(names) - 1)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            best[~lettered] = len(names) - 1
            share[best == len(names) - 1] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names[best], pa.string()), pa.array(np.minimum(share, 1.0))],
                names=["row", "lang_pred", "score"],
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    texts = documents.select(F.struct(*columns).alias("row"), "text", lettered)
    return texts.mapInArrow(scored, StructType().add("row", texts.schema["row"].dataType).add("lang_pred", "string").add("score", "double"))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text, by document: (doc_id, lang_pred, score); see :func:`label_rows`."""
    return label_rows(documents, model, ["doc_id"]).select("row.doc_id", "lang_pred", "score")


def document_languages(documents: DataFrame, held_out_fold: int = 0, folds: int = 5) -> DataFrame:
    """Train outside one fold of documents and name the language of all: (doc_id, held_out, lang_pred, score)."""
    held_out = in_fold(F.col("doc_id"), folds, held_out_fold)
    model = fit_language_model(documents, ~held_out & F.col("doc_id").isNotNull())
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
