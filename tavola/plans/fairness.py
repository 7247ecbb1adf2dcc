"""Courier ratings corrected for the customers who gave them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.plans.cleaning import clean_items, validate_ratings
from tavola.sources.feeds import Feeds
from tavola.sources.tables import TableStore, store_for

#: Ratings that a courier or customer needs before half of their deviation is believed.
WEIGHT = 10.0
#: The solution is exact to this share of the first error.
TOLERANCE = 1e-12


def _couriers_answer(cells: DataFrame, couriers: DataFrame, weight: float) -> DataFrame:
    """``couriers`` with ``image``: their ``step`` seen through the ratings, customers adapting to it."""
    moved = cells.join(couriers.select("runner_id", "step"), "runner_id")
    customers = moved.groupBy("customer_id").agg((F.sum(F.col("n") * F.col("step")) / (F.sum("n") + weight)).alias("follows"))
    back = cells.join(customers, "customer_id").groupBy("runner_id").agg(F.sum(F.col("n") * F.col("follows")).alias("back"))
    return couriers.join(back, "runner_id").withColumn("image", F.col("scale") * F.col("step") - F.col("back")).drop("back")


def fair_courier_ratings(store: TableStore, ratings: DataFrame, items: DataFrame, weight: float = WEIGHT) -> DataFrame:
    """Mean and fair rating of each courier: (runner_id, ratings, avg_rating, fair_rating).

    A rating is explained as the mean of all, plus how good the courier is, plus
    how generous the customer is. Both parts minimise the squared errors plus
    ``weight`` times their own squares, so a few ratings say little. The
    customers' parts follow from the couriers', which conjugate gradients find:
    each step passes once over the ratings, summed up per courier and customer,
    and is written to ``store``. Ratings of orders without items are left out.
    """
    customers = items.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    cells = ratings.join(customers, "order_id").groupBy("runner_id", "customer_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    cells = store.write("cells", cells)
    mean = cells.agg(F.sum("total") / F.sum("n")).scalar()
    cells = cells.withColumn("mean", mean).withColumn("above", F.col("total") - F.col("n") * F.col("mean"))

    generous = cells.groupBy("customer_id").agg((F.sum("above") / (F.sum("n") + weight)).alias("generous"))
    couriers = cells.join(generous, "customer_id").groupBy("runner_id").agg(
        F.sum("n").alias("ratings"),
        F.sum("total").alias("total"),
        F.first("mean").alias("mean"),
        (F.sum("n") + weight).cast("double").alias("scale"),
        F.sum(F.col("above") - F.col("n") * F.col("generous")).alias("error"),
    )
    state = couriers.withColumns({"part": F.lit(0.0), "step": F.col("error") / F.col("scale")})

    def product(a: str, b: str):
        return F.coalesce(F.sum(F.col(a) * F.col(b) / F.col("scale")), F.lit(0.0))

    first = None
    while True:
        seen = store.write("couriers", _couriers_answer(cells, state, weight))
        now = seen.agg(
            product("error", "error").alias("error"), product("error", "image").alias("mixed"), product("image", "image").alias("image"),
            F.sum(F.col("step") * F.col("image")).alias("curve"), F.max(F.abs("error")).alias("largest"),
        ).first()
        first = now.error if first is None else first
        if not now.largest or now.largest < 1e-9 or now.error <= TOLERANCE**2 * first:
            break
        length = now.error / now.curve
        turn = max(now.error - 2 * length * now.mixed + length**2 * now.image, 0.0) / now.error
        state = seen.withColumns({"part": F.col("part") + length * F.col("step"), "error": F.col("error") - length * F.col("image")})
        state = state.drop("image").withColumn("step", F.col("error") / F.col("scale") + turn * F.col("step"))
    return seen.select("runner_id", "ratings", (F.col("total") / F.col("ratings")).alias("avg_rating"), (F.col("mean") + F.col("part")).alias("fair_rating"))


def run_fair_courier_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Fair ratings from the ratings of 1 to 5 that pass validation."""
    feeds = Feeds(spark, folder)
    accepted, _ = validate_ratings(feeds.runner_ratings, strict=True)
    return fair_courier_ratings(store_for(spark, "fair-ratings"), accepted, clean_items(feeds.customer_orders))
