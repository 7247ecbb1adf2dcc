"""Merging batches of feed records into keyed tables.

The feeds arrive in batches that may overlap or be sent again. Each batch is
cleaned with the batch job's rules, reduced to one row per key and merged into the
stored table (``tavola.operators.merging``): trips by order id, members by
customer id, and the order facts, one row per delivery order that brings orders,
trips and ratings together in whatever order they arrive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.text import list_entry_count
from tavola.operators.merging import merge_batch, newest_row
from tavola.plans.cleaning import CLEAN_TRIPS_SQL, DELIVERY_CTES_SQL, VALIDATED_RATINGS_SQL, clean_items, validate_ratings
from tavola.plans.pricing import price_of, price_sql
from tavola.sources.feeds import Feeds
from tavola.sources.tables import TableStore, checkpoint_root
from tavola.streaming.jobs import clean_trip_columns

# The whole feed is merged as this many disjoint batches, every row included.
BATCHES = 3


def latest_trip_per_order(records: DataFrame) -> DataFrame:
    """Cleaned dispatch records, one per order id (the largest record wins when they differ)."""
    cleaned = clean_trip_columns(records)
    cols = [c for c in cleaned.columns if c != "order_id"]
    return (
        cleaned.groupBy("order_id")
        .agg(F.max(F.struct(*cols)).alias("r"))
        .select("order_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def _earliest_join(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))


def merge_trips(store: TableStore, batches: Iterable[DataFrame]) -> DataFrame:
    """Merge raw dispatch batches into ``trips`` by order id; a later record replaces an earlier one."""
    for batch in batches:
        merge_batch(store, "trips", latest_trip_per_order(batch), newest_row("order_id"))
    return store.read("trips")


def merge_members(store: TableStore, batches: Iterable[DataFrame]) -> DataFrame:
    """Merge membership batches into ``members`` by customer id; the earliest join date is kept."""
    for batch in batches:
        merge_batch(store, "members", batch.select("customer_id", "join_date"), _earliest_join)
    return store.read("members")


# --- order facts ---------------------------------------------------------------------------

# What batches add to an order, and how two parts of one order make one.
ORDER_PARTS = {
    "customer_id": F.min,
    "order_time": F.min,
    "pizzas": F.sum,
    "revenue": F.sum,
    "extras_charge": F.sum,
    "trip": F.max,
    "ratings": F.sum,
    "rating_sum": F.sum,
}


def _reduced_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("order_id", "batch").agg(*(how(c).alias(c) for c, how in ORDER_PARTS.items()))


def ordered_parts(orders: DataFrame, names: DataFrame) -> DataFrame:
    """What rows of the order feed tell about their orders; pizzas without a name earn nothing."""
    items = clean_items(orders).join(names.select("pizza_id", F.lit(True).alias("known")), "pizza_id", "left")
    earned = {"revenue": price_of(F.col("pizza_id")), "extras_charge": list_entry_count("extras")}
    return items.select(
        "order_id", "customer_id", "order_time", F.lit(1).cast("bigint").alias("pizzas"),
        *(F.coalesce(F.when(F.col("known"), v), F.lit(0)).cast("bigint").alias(c) for c, v in earned.items()),
    )


def dispatched_parts(records: DataFrame) -> DataFrame:
    """What dispatch records tell about their orders."""
    trip = F.struct("runner_id", "pickup_time", "distance", "duration", "cancellation")
    return clean_trip_columns(records).select("order_id", trip.alias("trip"))


def rated_parts(ratings: DataFrame) -> DataFrame:
    """What ratings tell about their orders; only accepted ones count."""
    accepted, _ = validate_ratings(ratings)
    return accepted.select("order_id", F.lit(1).cast("bigint").alias("ratings"), F.col("rating").cast("bigint").alias("rating_sum"))


def merge_order_parts(store: TableStore, batch: str, parts: DataFrame) -> None:
    """Merge the named batch of parts into the table ``order_parts``, unless it is there already.

    The names of merged batches are rows of the same table, so a batch and its
    name are committed together.
    """
    if store.exists("order_parts") and not store.read("order_parts").where(F.col("batch") == batch).isEmpty():
        return
    template = "order_id long, batch string, customer_id long, order_time timestamp_ntz, pizzas long, revenue long, extras_charge long, " \
        "trip struct<runner_id: long, pickup_time: timestamp_ntz, distance: decimal(9,2), duration: int, cancellation: string>, ratings long, rating_sum long"
    name = parts.sparkSession.createDataFrame([(None, batch, *[None] * len(ORDER_PARTS))], template)
    merge_batch(store, "order_parts", name.unionByName(parts, allowMissingColumns=True), _reduced_parts)


def order_facts(store: TableStore) -> DataFrame:
    """One row per order of the order feed, as far as merged batches tell."""
    trip = F.col("trip")
    status = F.when(trip.isNull(), "no trip").when(trip["cancellation"].isNull(), "delivered").otherwise("cancelled")
    ratings = F.coalesce("ratings", F.lit(0)).cast("bigint")
    return store.read("order_parts").where("pizzas > 0").select(
        "order_id", "customer_id", "order_time", status.alias("status"), "pizzas", "revenue", "extras_charge",
        *(trip[c].alias(c) for c in ("runner_id", "pickup_time", "distance", "duration")),
        ratings.alias("ratings"), (F.col("rating_sum").cast("double") / F.col("ratings")).alias("avg_rating"),
    )


# --- jobs over a folder of feeds -----------------------------------------------------------


def _store(spark: SparkSession, job: str, folder: str) -> TableStore:
    digest = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return TableStore(spark, f"{checkpoint_root(spark)}/tavola/merges/{job}-{digest}")


def _batches(df: DataFrame, *key: str, n: int = BATCHES) -> list[DataFrame]:
    """The whole feed cut into ``n`` disjoint batches by a hash of ``key``; together they hold every row."""
    number = F.pmod(F.hash(*key), F.lit(n))
    return [df.where(number == i) for i in range(n)]


def run_upsert_latest_trips(spark: SparkSession, folder: str) -> DataFrame:
    feed = Feeds(spark, folder).runner_orders
    return merge_trips(_store(spark, "trips", folder), _batches(feed, "order_id"))


def run_upsert_members(spark: SparkSession, folder: str) -> DataFrame:
    feed = Feeds(spark, folder).diner_members
    return merge_members(_store(spark, "members", folder), _batches(feed, "customer_id"))


def run_maintain_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all three feeds in batches that cut through orders; ratings and trips come before the orders' last items."""
    feeds, store = Feeds(spark, folder), _store(spark, "order-facts", folder)
    first, last = _batches(ordered_parts(feeds.customer_orders, feeds.pizza_names), "order_id", "extras_charge", "revenue", n=2)
    merge_order_parts(store, "ratings", rated_parts(feeds.runner_ratings))
    merge_order_parts(store, "orders 1", first)
    merge_order_parts(store, "trips", dispatched_parts(feeds.runner_orders))
    merge_order_parts(store, "orders 2", last)
    return order_facts(store)


UPSERT_LATEST_TRIPS_SQL = CLEAN_TRIPS_SQL

UPSERT_MEMBERS_SQL = """
SELECT customer_id, min(join_date) AS join_date FROM diner_members GROUP BY customer_id
"""

MAINTAIN_ORDER_FACTS_SQL = f"""{DELIVERY_CTES_SQL},
o AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS pizzas,
             CAST(coalesce(sum({price_sql('i.pizza_id')}) FILTER (n.pizza_id IS NOT NULL), 0) AS BIGINT) AS revenue,
             CAST(coalesce(sum(len(string_split(extras, ','))) FILTER (n.pizza_id IS NOT NULL), 0) AS BIGINT) AS extras_charge
      FROM items i LEFT JOIN pizza_names n ON i.pizza_id = n.pizza_id GROUP BY 1),
r AS (SELECT order_id, count(*) AS ratings, avg(rating) AS avg_rating FROM ({VALIDATED_RATINGS_SQL}) GROUP BY 1)
SELECT order_id, customer_id, order_time,
       CASE WHEN t.order_id IS NULL THEN 'no trip' WHEN cancellation IS NULL THEN 'delivered' ELSE 'cancelled' END AS status,
       pizzas, revenue, extras_charge, runner_id, pickup_time, distance, duration, coalesce(ratings, 0) AS ratings, avg_rating
FROM o LEFT JOIN trips t USING (order_id) LEFT JOIN r USING (order_id)
"""
