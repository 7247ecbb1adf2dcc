"""Upkeep of the delivery feeds: contradictions between them, and customers to forget."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.text import blank_to_null_trimmed, parse_local_timestamp
from tavola.plans.cleaning import DELIVERY_CTES_SQL, clean_items
from tavola.sources.feeds import Feeds
from tavola.sources.tables import store_for

# --- contradictions ------------------------------------------------------------------------


def feed_contradictions(orders: DataFrame, dispatches: DataFrame, arrivals: DataFrame, ratings: DataFrame) -> DataFrame:
    """What is wrong with which order, by the four raw feeds together: (order_id, issue).

    The feeds are stacked and summed up per order in one step, so each row is
    shuffled at most once, and an order with very many rows is summed up before
    the shuffle. All dispatch records of one order are copies of each other. An
    unknown value contradicts nothing.
    """
    items = clean_items(orders).select("order_id", F.lit(1).alias("item"), "customer_id", "order_time")
    trips = dispatches.select(
        "order_id",
        F.lit(1).alias("record"),
        F.col("runner_id").alias("courier"),
        parse_local_timestamp("pickup_time").alias("pickup_time"),
        blank_to_null_trimmed("cancellation").isNull().alias("is_delivered"),
    )
    loads = arrivals.select("order_id", F.lit(1).alias("load"))
    rated = ratings.select("order_id", F.lit(1).alias("rating"), F.col("runner_id").alias("rated_courier"))
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [items, trips, loads, rated])
    known = facts.groupBy("order_id").agg(
        *(F.count(c).alias(c) for c in ("item", "record", "load", "rating")),
        *(F.min(c).alias(f"first_{c}") for c in ("customer_id", "order_time", "pickup_time", "courier", "rated_courier")),
        *(F.max(c).alias(f"last_{c}") for c in ("customer_id", "order_time", "rated_courier")),
        F.coalesce(F.bool_or("is_delivered"), F.lit(False)).alias("is_delivered"),
    )
    other_courier = (F.col("first_rated_courier") != F.col("first_courier")) | (F.col("last_rated_courier") != F.col("first_courier"))
    issues = {
        "no items": F.col("item") == 0,
        "no dispatch": (F.col("item") > 0) & (F.col("record") == 0),
        "load count": F.col("record") != F.col("load"),
        "several customers": F.col("first_customer_id") != F.col("last_customer_id"),
        "several times": F.col("first_order_time") != F.col("last_order_time"),
        "early pickup": F.col("first_pickup_time") < F.col("first_order_time"),
        "rated undelivered": (F.col("rating") > 0) & ~F.col("is_delivered"),
        "rated again": F.col("rating") > 1,
        "other courier": other_courier,
    }
    found = F.array_compact(F.array(*(F.when(holds, F.lit(issue)) for issue, holds in issues.items())))
    return known.select("order_id", F.explode(found).alias("issue"))


RECONCILE_DELIVERY_FEEDS_SQL = f"""{DELIVERY_CTES_SQL},
ids AS (SELECT order_id FROM items UNION SELECT order_id FROM trips UNION SELECT order_id FROM dispatch_arrivals UNION SELECT order_id FROM runner_ratings),
i AS (SELECT order_id, count(DISTINCT customer_id) AS customers, count(DISTINCT order_time) AS times, min(order_time) AS placed FROM items GROUP BY 1),
raw AS (SELECT order_id, count(*) AS n FROM runner_orders GROUP BY 1),
loads AS (SELECT order_id, count(*) AS n FROM dispatch_arrivals GROUP BY 1),
r AS (SELECT order_id, count(*) AS n FROM runner_ratings GROUP BY 1)
SELECT order_id, 'no items' AS issue FROM ids WHERE order_id NOT IN (SELECT order_id FROM items)
UNION ALL SELECT order_id, 'no dispatch' FROM i WHERE order_id NOT IN (SELECT order_id FROM trips)
UNION ALL SELECT order_id, 'load count' FROM ids LEFT JOIN raw USING (order_id) LEFT JOIN loads USING (order_id) WHERE coalesce(raw.n, 0) <> coalesce(loads.n, 0)
UNION ALL SELECT order_id, 'several customers' FROM i WHERE customers > 1
UNION ALL SELECT order_id, 'several times' FROM i WHERE times > 1
UNION ALL SELECT DISTINCT order_id, 'early pickup' FROM i JOIN trips USING (order_id) WHERE pickup_time < placed
UNION ALL SELECT order_id, 'rated undelivered' FROM r WHERE order_id NOT IN (SELECT order_id FROM trips WHERE cancellation IS NULL)
UNION ALL SELECT order_id, 'rated again' FROM r WHERE n > 1
UNION ALL SELECT DISTINCT order_id, 'other courier' FROM runner_ratings q JOIN trips t USING (order_id) WHERE q.runner_id <> t.runner_id
"""


# --- customers to forget -------------------------------------------------------------------

INACTIVE_BEFORE = dt.date(2025, 1, 1)


def without_inactive_customers(feeds: dict[str, DataFrame], cutoff: dt.date = INACTIVE_BEFORE) -> dict[str, DataFrame]:
    """The feeds without customers whose orders all date from before ``cutoff``.

    ``feeds`` has ``customer_orders`` and any feeds with an ``order_id``. An order
    without a time keeps its customer. Rows of other feeds go when every item of
    their order goes; rows of orders that ``customer_orders`` never held stay.
    Other rows stay as they are, repeated ones included.
    """
    orders = feeds["customer_orders"]
    is_old = F.coalesce(F.col("order_time") < F.lit(cutoff), F.lit(False))
    inactive = orders.groupBy("customer_id").agg(F.bool_and(is_old).alias("is_inactive")).where("is_inactive").select("customer_id")
    kept = orders.join(inactive, "customer_id", "left_anti").select(orders.columns)
    items = orders.select("order_id", "customer_id").join(inactive.withColumn("is_gone", F.lit(True)), "customer_id", "left")
    all_gone = F.bool_and(F.col("is_gone").isNotNull()).alias("all_gone")
    # Every other feed needs these orders, so they are worked out once.
    gone = items.groupBy("order_id").agg(all_gone).where("all_gone").select("order_id").checkpoint(eager=True)
    others = {name: feed.join(gone, "order_id", "left_anti").select(feed.columns) for name, feed in feeds.items() if name != "customer_orders"}
    return {"customer_orders": kept, **others}


FORGET_INACTIVE_CUSTOMERS_SQL = f"""
WITH kept AS (SELECT * FROM customer_orders WHERE customer_id NOT IN (
    SELECT customer_id FROM customer_orders GROUP BY 1 HAVING bool_and(coalesce(order_time < '{INACTIVE_BEFORE}', false)))),
gone AS (SELECT order_id FROM customer_orders EXCEPT SELECT order_id FROM kept)
SELECT 'customer_orders' AS table_name, (SELECT count(*) FROM kept) AS rows_kept, count(*) - (SELECT count(*) FROM kept) AS rows_removed FROM customer_orders
""" + "".join(
    f"UNION ALL SELECT '{name}', count(*) FILTER (order_id NOT IN (FROM gone)), count(*) FILTER (order_id IN (FROM gone)) FROM {name}\n"
    for name in ("runner_orders", "dispatch_arrivals", "runner_ratings")
)


# --- jobs over a folder of feeds -----------------------------------------------------------


def run_reconcile_delivery_feeds(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return feed_contradictions(feeds.customer_orders, feeds.runner_orders, feeds.dispatch_arrivals, feeds.runner_ratings)


def run_forget_inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four delivery feeds without inactive customers; returns (table_name, rows_kept, rows_removed).

    The new tables come into force together, after the last one is written.
    """
    source = Feeds(spark, folder)
    feeds = {name: getattr(source, name) for name in ("customer_orders", "runner_orders", "dispatch_arrivals", "runner_ratings")}
    written = store_for(spark, "retention").write_all(without_inactive_customers(feeds))
    counts = []
    for name, feed in feeds.items():
        rows = feed.select(F.lit(0).alias("kept")).unionAll(spark.read.parquet(written[name]).select(F.lit(1)))
        kept = F.coalesce(F.sum("kept"), F.lit(0))
        counts.append(rows.agg(kept.alias("rows_kept"), (F.count("*") - 2 * kept).alias("rows_removed")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionAll, counts)
