"""Declared schemas of the raw feeds.

The feeds are never read with schema inference: each table has one declared
``StructType`` and a reader that finds other columns or types fails before any
table is written.
"""

from __future__ import annotations

from pyspark.sql import types as T

DINER_SALES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.IntegerType()),
    ]
)

DINER_MENU = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.IntegerType()),
    ]
)

DINER_MEMBERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]
)

RUNNERS = T.StructType(
    [
        T.StructField("runner_id", T.LongType()),
        T.StructField("registration_date", T.DateType()),
    ]
)

CUSTOMER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("pizza_id", T.IntegerType()),
        T.StructField("exclusions", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
    ]
)

RUNNER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("cancellation", T.StringType()),
    ]
)

RUNNER_RATINGS = T.StructType(
    [
        T.StructField("runner_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("comments", T.StringType()),
        T.StructField("rating", T.IntegerType()),
    ]
)

PIZZA_NAMES = T.StructType(
    [
        T.StructField("pizza_id", T.IntegerType()),
        T.StructField("pizza_name", T.StringType()),
    ]
)

PIZZA_RECIPES = T.StructType(
    [
        T.StructField("pizza_id", T.IntegerType()),
        T.StructField("toppings", T.StringType()),
    ]
)

PIZZA_TOPPINGS = T.StructType(
    [
        T.StructField("topping_id", T.IntegerType()),
        T.StructField("topping_name", T.StringType()),
    ]
)

# When each dispatch record was loaded; one row per record, re-sent copies included.
DISPATCH_ARRIVALS = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

TOPPING_COSTS = T.StructType(
    [
        T.StructField("topping_id", T.LongType()),
        T.StructField("cost_cents", T.IntegerType()),
    ]
)

# Cleaned tables written by the cleaning jobs.
ITEMS = T.StructType(
    [T.StructField("id", T.LongType())] + list(CUSTOMER_ORDERS.fields)
)

TRIPS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.TimestampNTZType()),
        T.StructField("distance", T.DecimalType(9, 2)),
        T.StructField("duration", T.IntegerType()),
        T.StructField("cancellation", T.StringType()),
    ]
)

LOYALTY_FEEDS = {
    "diner_sales": DINER_SALES,
    "diner_menu": DINER_MENU,
    "diner_members": DINER_MEMBERS,
}

DELIVERY_FEEDS = {
    "runners": RUNNERS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runner_ratings": RUNNER_RATINGS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}

# Read by single reports; not part of the stored feeds.
SIDE_FEEDS = {
    "dispatch_arrivals": DISPATCH_ARRIVALS,
    "topping_costs": TOPPING_COSTS,
}

ALL_FEEDS = {**LOYALTY_FEEDS, **DELIVERY_FEEDS, **SIDE_FEEDS}
