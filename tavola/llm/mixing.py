"""Mixing sources to target weights by temperature.

Each source's share of tokens is raised to an exponent and normalised: 1 keeps
the natural mix, 0 makes all sources equal. Bisection finds the exponent that
meets a target entropy or a limit on how often a source is repeated. The weights
are then realised exactly to a token budget: whole copies of a source first,
then blocks of its documents in a random order up to the last document that fits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tavola.sources.tables import store_for

#: Tokens of one block of documents, about.
BLOCK_TOKENS = 1 << 18
#: Pieces of a source whose tokens are summed before those of the whole source are.
SHELF_PIECES = 1 << 10


def weights_at(shares: Sequence[float], exponent: float) -> list[float]:
    """Shares raised to ``exponent``, normalised; sources without tokens stay at 0."""
    top = max(shares, default=0.0)
    raised = [(s / top) ** exponent if s > 0 else 0.0 for s in shares]
    total = sum(raised)
    return [r / total for r in raised] if total else raised


def entropy(weights: Sequence[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def repeats(weights: Sequence[float], shares: Sequence[float], budget: float) -> float:
    """How often the most repeated source is read, for a budget given in multiples of all tokens."""
    return max((w * budget / s for w, s in zip(weights, shares, strict=True) if s > 0), default=0.0)


def _smallest(holds: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] from which ``holds`` is true; 1 if it never is."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def mixing_weights(
    shares: Sequence[float], budget: float = 1.0, target_entropy: float | None = None, max_repeats: float | None = None
) -> list[float]:
    """The flattest temperature weights within both limits.

    ``target_entropy`` is in nats and is met exactly where an exponent between 0
    and 1 can; ``max_repeats`` bounds the copies of any source. A budget beyond
    that many times the input cannot keep the limit, and is refused.
    """
    if max_repeats is not None and max_repeats < budget:
        raise ValueError(f"a mix of {budget} times the input repeats some source more than {max_repeats} times")

    def holds(exponent: float) -> bool:
        weights = weights_at(shares, exponent)
        calm = target_entropy is None or entropy(weights) <= target_entropy
        return calm and (max_repeats is None or repeats(weights, shares, budget) <= max_repeats)

    return weights_at(shares, _smallest(holds))


def _sum_before(column: str, order: str, *within: str) -> Column:
    """The sum of a column over the earlier rows of the same group."""
    return F.coalesce(F.sum(column).over(W.partitionBy(*within).orderBy(order).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))


def mix_sources(
    documents: DataFrame,
    budget: float = 1.0,
    target_entropy: float | None = None,
    max_repeats: float | None = 4.0,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 7,
) -> DataFrame:
    """The documents to read, with repetitions: (doc_id, source, copy, block, n_tokens).

    ``budget`` is the size of the mix in multiples of the input's tokens, which
    are runs of non-blank characters. Reading the blocks in order gives a random
    permutation of the mix. A source misses its share by less than one document.
    A NULL source is a source of its own; documents without tokens (NULL or
    blank text) are left out; repeated rows count each. The figures of the
    sources, one row each, are all that reaches the driver.
    """
    counted = documents.select("doc_id", "source", F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("n_tokens"))
    sized = store_for(documents.sparkSession, "source-mix").write("token-counts", counted.where("n_tokens > 0"))
    sources = sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).collect()
    total = sum(r.tokens for r in sources)
    shares = [r.tokens / total for r in sources]
    weights = mixing_weights(shares, budget, target_entropy, max_repeats)
    plan = []
    for row, weight in zip(sources, weights, strict=True):
        wanted = round(weight * budget * total)
        plan.append((row.source, wanted // row.tokens, wanted % row.tokens, -(-row.tokens // block_tokens)))
    kind = documents.schema["source"].dataType.simpleString()
    plans = documents.sparkSession.createDataFrame(plan, f"from_source {kind}, copies long, rest long, blocks long")
    blocks_in_mix = max(1, round(budget * total / block_tokens))

    piece = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks"))
    dealt = sized.join(plans, F.col("source").eqNullSafe(F.col("from_source"))).withColumn("piece", piece)
    # Documents fall into pieces at random, so the order of pieces is one already. Their tokens are summed up in two levels.
    pieces = dealt.groupBy("from_source", "piece").agg(F.sum("n_tokens").alias("piece_tokens")).withColumn("shelf", F.expr(f"piece div {SHELF_PIECES}"))
    shelves = pieces.groupBy("from_source", "shelf").agg(F.sum("piece_tokens").alias("shelf_tokens"))
    shelves = shelves.select(F.col("from_source").alias("shelf_source"), F.col("shelf").alias("place"), _sum_before("shelf_tokens", "shelf", "from_source").alias("ahead"))
    on_shelf = F.col("from_source").eqNullSafe(F.col("shelf_source")) & (F.col("shelf") == F.col("place"))
    pieces = pieces.withColumn("earlier", _sum_before("piece_tokens", "piece", "from_source", "shelf")).join(shelves, on_shelf)
    pieces = pieces.select(F.col("from_source").alias("piece_source"), F.col("piece").alias("number"), (F.col("ahead") + F.col("earlier")).alias("before"))
    same = F.col("from_source").eqNullSafe(F.col("piece_source")) & (F.col("piece") == F.col("number"))
    within = W.partitionBy("from_source", "piece").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "n_tokens").rowsBetween(W.unboundedPreceding, 0)
    placed = dealt.join(pieces, same).withColumn("reached", F.col("before") + F.sum("n_tokens").over(within))
    times = F.col("copies") + (F.col("reached") <= F.col("rest")).cast("long")
    copies = placed.withColumn("times", times).where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
    block = F.pmod(F.xxhash64("doc_id", "copy", F.lit(seed + 2)), F.lit(blocks_in_mix))
    return copies.select("doc_id", "source", "copy", block.alias("block"), "n_tokens")
