"""Exact top-k search by inner product: branch-and-bound over dimension blocks.

Vectors are laid out by dimension. Scores grow block by block; after each block
the mass that is left in a query and a candidate bounds what the rest can add,
and candidates that can no longer reach the k-th best are dropped. Queries and
candidates meet in tiles of bounded size, so neither side has to fit anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Candidates and queries of one tile, about.
TILE_CANDIDATES = 1 << 15
TILE_QUERIES = 1 << 12
#: Dimensions added between two rounds of dropping candidates.
BLOCK = 16


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Each component in whole steps of 1/``steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Per query the places of its k best vectors and their scores, own row excluded, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    columns, ids = np.ascontiguousarray(vectors[order].T), ids[order]
    dims = len(columns)
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * dims
    if largest < 2**52:  # float sums of whole numbers are exact here, and faster
        columns, queries = columns.astype(np.float64), queries.astype(np.float64)
    edges = list(range(0, dims, BLOCK)) + [dims]
    rest = [np.sqrt((columns[low:].astype(np.float64) ** 2).sum(axis=0)) for low in edges[1:]]
    found = []
    for number, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[number])
        score = query[: edges[1]] @ columns[: edges[1]][:, alive] if len(alive) else np.zeros(0)
        for step, low in enumerate(edges[1:-1]):
            left = rest[step][alive] * (float(np.sqrt((query[low:].astype(np.float64) ** 2).sum())) * (1 + 1e-9))
            if len(alive) > k:
                sure = np.partition(score - left, len(alive) - k)[len(alive) - k]
                kept = score + left >= sure - 1e-6 * abs(sure)
                alive, score = alive[kept], score[kept]
            high = edges[step + 2]
            score = score + query[low:high] @ columns[low:high][:, alive]
        top = np.argsort(-score, kind="stable")[:k]
        found.append((np.full(len(top), query_ids[number]), ids[alive[top]], score[top].astype(np.int64)))
    return [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k candidates with the highest inner product for each query: (query_id, rank, vec_id, score).

    Both inputs hold (vec_id long, vector array<long>). A query never finds its
    own id; ties go to the smaller id; with fewer candidates all are returned.
    Vectors only meet others of as many dimensions. Each copy of a repeated
    candidate takes a rank of its own; a repeated query is answered once.
    """
    candidates = candidates.select("vec_id", "vector")
    queries = queries.select("vec_id", "vector").distinct()
    across = max(1, -(-candidates.count() // TILE_CANDIDATES))
    down = max(1, -(-queries.count() // TILE_QUERIES))
    own, other = F.pmod(F.xxhash64("vec_id"), F.lit(across)), F.pmod(F.xxhash64("vec_id"), F.lit(down))
    dims = F.size("vector").alias("dims")
    columns = candidates.select("vec_id", "vector", dims, own.alias("column"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("line"))
    lines = queries.select("vec_id", "vector", dims, F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("column"), other.alias("line"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors = table.column("vector").combine_chunks()
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(len(vectors), -1), table.column("vec_id").to_numpy()

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            found = [np.zeros(0, np.int64)] * 3
        else:
            found = best_of_tile(*matrix(left), *matrix(right), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ("dims", "column", "line")
    found = lines.groupBy(*keys).cogroup(columns.groupBy(*keys)).applyInArrow(tile, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """Top k of all rows for every row whose id is divisible by ``every``; unusable vectors take no part."""
    held = embeddings.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = held.select(F.col("vec_id").cast("long").alias("vec_id"), whole_steps(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
