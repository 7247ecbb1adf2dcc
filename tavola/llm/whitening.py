"""Whitening of embeddings along their principal components.

The components are the leading eigenvectors of the embeddings' covariance, found by
Jacobi-Davidson iteration. The covariance is never formed: all that the iteration
needs are its products with a few vectors, which Spark sums over the centred
embeddings. The driver holds vectors of one embedding's length, nothing per row.

Each round takes the best approximations within a subspace (Rayleigh-Ritz), locks
those whose residual is down to rounding errors, solves the correction equation of
the others roughly by MINRES, and widens the subspace by the solutions. The wanted
components go through these steps together, so a step costs one pass over the data
however many they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.sources.tables import store_for

#: Entries are rounded down to steps of 1 / GRID and moved by OFFSET, so that sums over them are exact in any order.
GRID, OFFSET = 64, 1_000_000
COMPONENTS = 16

#: Residuals below this share of the largest eigenvalue are rounding errors.
PRECISION = 1e-14
MAX_ROUNDS = 60
INNER_STEPS = 4
#: The subspace starts anew from the best approximations when it is so many times the components.
WIDEST = 6

Product = Callable[[np.ndarray], np.ndarray]


def minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions of symmetric systems, one per column of ``right``, by ``steps`` steps of MINRES each."""
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    eta = beta.copy()
    before, now = np.zeros_like(right), right / np.maximum(beta, tiny)
    older, old, solution = (np.zeros_like(right) for _ in range(3))
    cosine = cosine_before = np.ones_like(beta)
    sine = sine_before = np.zeros_like(beta)
    beta = np.zeros_like(beta)
    for _ in range(steps):
        image = apply(now)
        alpha = np.sum(now * image, axis=0)
        image = image - alpha * now - beta * before
        following = np.linalg.norm(image, axis=0)
        delta = cosine * alpha - cosine_before * sine * beta
        length = np.maximum(np.hypot(delta, following), tiny)
        direction = (now - sine_before * beta * older - (sine * alpha + cosine_before * cosine * beta) * old) / length
        cosine_before, sine_before, cosine, sine = cosine, sine, delta / length, following / length
        solution = solution + cosine * eta * direction
        eta = -sine * eta
        older, old, before, now, beta = old, direction, now, image / np.maximum(following, tiny), following
    return np.where(np.isfinite(solution), solution, 0.0)


def _orthogonal(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``basis``."""
    lengths = np.linalg.norm(vectors, axis=0)
    vectors = vectors[:, lengths > 0] / lengths[lengths > 0]
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    left = left[:, sizes > 1e-10]
    left = left - basis @ (basis.T @ left)
    return np.linalg.qr(left)[0] if left.shape[1] else left


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric operator given by its products.

    Raises an error if residuals do not come down to rounding errors.
    """
    wanted = min(wanted, size)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, min(2 * wanted, size))))[0]
    images = product(basis)
    for _ in range(MAX_ROUNDS):
        inner = basis.T @ images
        values, mixed = np.linalg.eigh((inner + inner.T) / 2)
        mixed = mixed[:, ::-1]
        values, best = values[::-1][:wanted], mixed[:, :wanted]
        vectors = basis @ best
        residuals = images @ best - vectors * values
        is_open = np.linalg.norm(residuals, axis=0) > PRECISION * np.sqrt(size) * max(values[0], 0.0)
        if not is_open.any() or basis.shape[1] == size:
            return values, vectors / np.linalg.norm(vectors, axis=0)
        if basis.shape[1] + is_open.sum() > WIDEST * wanted:
            kept = mixed[:, : 2 * wanted]
            basis, images = basis @ kept, images @ kept

        def corrected(v: np.ndarray, shifts=values[is_open], held=vectors) -> np.ndarray:
            v = v - held @ (held.T @ v)
            image = product(v) - shifts * v
            return image - held @ (held.T @ image)

        added = _orthogonal(minres(corrected, -residuals[:, is_open], INNER_STEPS), basis)
        if not added.shape[1]:
            added = _orthogonal(residuals[:, is_open], basis)
        if not added.shape[1]:
            return values, vectors
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
    raise ArithmeticError("the components' residuals do not reach double precision")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part`` over blocks of vectors, as a flat array. Tasks send one sum each, which Spark adds up entry by entry."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("x"), size)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["at", "value"])

    added = vectors.select("x").mapInArrow(summed, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return added["value"].to_numpy()[np.argsort(added["at"].to_numpy())]


def on_grid(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x): whole embeddings as integers. NULL vectors and those with NULL or non-finite entries are left out."""
    entry = F.transform("embedding", lambda c: c.cast("double"))
    whole = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    held = embeddings.where(F.coalesce(whole, F.lit(False)) & (F.size("embedding") > 0))
    return held.select("vec_id", F.transform(entry, lambda c: F.floor(GRID * c) + OFFSET).alias("x"))


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Uncorrelated coordinates of variance 1: (vec_id, component, n, deviation, whitened, explained, identity_error).

    Components are fitted on each distinct vector once, ``n`` in all, and
    numbered from 1 by falling variance; ``explained`` is their share of it.
    ``deviation`` is the vector's squared distance from the mean, times n squared.
    ``identity_error`` says how far the covariance of the coordinates is from the
    identity at most. Every whole vector gets a row for each component, repeated
    rows too. Components without variance are left out. Of vectors of different
    lengths, only those of the most frequent length take part.
    """
    store = store_for(embeddings.sparkSession, "whitening")
    rows = on_grid(embeddings)
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    size = lengths["size"]
    rows = rows.where(F.size("x") == size)
    fit = store.write("distinct-vectors", rows.select("x").distinct())
    n = fit.count()
    sums = _total(fit, size, lambda x: x.sum(axis=0), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def product(vectors: np.ndarray) -> np.ndarray:
        return _total(fit, size, lambda x: centred(x).T @ (centred(x) @ vectors)).reshape(vectors.shape) / n

    spread = _total(fit, size, lambda x: np.square(centred(x)).sum(keepdims=True)).item() / n
    values, vectors = leading_eigenpairs(product, size, components) if spread else (np.zeros(0), np.zeros((size, 0)))
    held = values > size * np.finfo(float).eps * spread
    values, axes = values[held], vectors[:, held] / np.sqrt(values[held])
    count = len(values)
    error = float(np.abs(axes.T @ product(axes) - np.eye(count)).max()) if count else 0.0

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            from_mean = n * _matrix(batch.column("x"), size) - sums
            each = np.repeat(np.arange(batch.num_rows), count)
            columns = [
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(each), n)),
                pa.array(np.square(from_mean).sum(axis=1)[each]),
                pa.array((from_mean / n @ axes).ravel()),
                pa.array(np.tile(values / spread, batch.num_rows)),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(projected, schema)
