"""Order volume reports over cleaned items and trips.

``items`` are cleaned order rows (one per pizza, a bag) and ``trips`` cleaned
dispatch records (one per order). "Delivered" means the trip's cancellation is
NULL.

Scale notes. One corporate account holds about a tenth of all rows, so nothing
here runs a window over all orders of one customer: per-customer reports use
partial aggregation, and sessions are stitched from per-(customer, day) pieces.
Item-to-trip joins go through ``order_id``, which is spread evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.times import epoch_seconds
from tavola.plans.cleaning import (
    DELIVERY_CTES_SQL,
    ITEMS_CTE_SQL,
    clean_items,
    clean_trips,
    delivered,
    trip_outcomes,
)
from tavola.sources.feeds import Feeds

PIVOT_PIZZA_IDS = (1, 2, 3, 4, 5)  # one count column per pizza id
SESSION_GAP_MINUTES = 60  # a longer gap between orders starts a new session


def delivered_items(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Items whose order has a delivered trip."""
    return items.join(delivered(trips).select("order_id"), "order_id", "left_semi")


def order_sizes(items: DataFrame) -> DataFrame:
    """One row per order: its customer, time and number of items."""
    return items.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("num_pizzas"),
    )


# --- counts --------------------------------------------------------------------------------


def items_ordered(items: DataFrame) -> DataFrame:
    return items.agg(F.count(F.lit(1)).alias("pizzas_ordered"))


ITEMS_ORDERED_SQL = "SELECT CAST(count(*) AS BIGINT) AS pizzas_ordered FROM customer_orders"


def unique_orders(items: DataFrame) -> DataFrame:
    return items.agg(F.count_distinct("order_id").alias("unique_orders"))


UNIQUE_ORDERS_SQL = (
    "SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS unique_orders FROM customer_orders"
)


def courier_delivered_orders(trips: DataFrame) -> DataFrame:
    """Distinct delivered orders per courier."""
    return (
        delivered(trips)
        .groupBy("runner_id")
        .agg(F.count_distinct("order_id").alias("orders_delivered"))
    )


COURIER_DELIVERED_ORDERS_SQL = f"""{DELIVERY_CTES_SQL}
SELECT runner_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders_delivered
FROM trips WHERE cancellation IS NULL GROUP BY runner_id
"""


def items_by_product(
    items: DataFrame, names: DataFrame, trips: DataFrame | None = None
) -> DataFrame:
    """Items per pizza name; with ``trips``, only items of delivered orders."""
    if trips is not None:
        items = delivered_items(items, trips)
    per_pizza = items.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("n"))
    out = "pizzas_ordered" if trips is None else "pizzas_delivered"
    return (
        per_pizza.join(names, "pizza_id")
        .groupBy("pizza_name")
        .agg(F.sum("n").cast("bigint").alias(out))
    )


ITEMS_BY_PRODUCT_SQL = f"""WITH {ITEMS_CTE_SQL}
SELECT n.pizza_name, CAST(count(*) AS BIGINT) AS pizzas_ordered
FROM items i JOIN pizza_names n USING (pizza_id) GROUP BY n.pizza_name
"""

ITEMS_BY_PRODUCT_DELIVERED_SQL = f"""{DELIVERY_CTES_SQL}
SELECT n.pizza_name, CAST(count(*) AS BIGINT) AS pizzas_delivered
FROM items i JOIN pizza_names n USING (pizza_id)
WHERE i.order_id IN (SELECT order_id FROM trips WHERE cancellation IS NULL)
GROUP BY n.pizza_name
"""


def customer_product_pivot(
    items: DataFrame, pizza_ids: Sequence[int] = PIVOT_PIZZA_IDS
) -> DataFrame:
    """Per customer, zero-filled item counts in one column per pizza id."""
    return items.groupBy("customer_id").agg(
        *[
            F.count_if(F.col("pizza_id") == pid).cast("bigint").alias(f"pizza_{pid}")
            for pid in pizza_ids
        ]
    )


CUSTOMER_PRODUCT_PIVOT_SQL = "SELECT customer_id, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE pizza_id = {p}) AS BIGINT) AS pizza_{p}" for p in PIVOT_PIZZA_IDS
) + " FROM customer_orders GROUP BY customer_id"


def largest_delivered_order(items: DataFrame, trips: DataFrame) -> DataFrame:
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return delivered_items(sizes, trips).agg(F.max("n").cast("bigint").alias("most_pizzas"))


LARGEST_DELIVERED_ORDER_SQL = f"""{DELIVERY_CTES_SQL}
SELECT CAST(max(n) AS BIGINT) AS most_pizzas FROM (
    SELECT order_id, count(*) AS n FROM items
    WHERE order_id IN (SELECT order_id FROM trips WHERE cancellation IS NULL)
    GROUP BY order_id)
"""


def _changed():
    return F.col("exclusions").isNotNull() | F.col("extras").isNotNull()


def customer_change_split(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered items per customer with at least one change, and with none."""
    return (
        delivered_items(items, trips)
        .groupBy("customer_id")
        .agg(
            F.count_if(_changed()).cast("bigint").alias("changes"),
            F.count_if(~_changed()).cast("bigint").alias("no_changes"),
        )
    )


CUSTOMER_CHANGE_SPLIT_SQL = f"""{DELIVERY_CTES_SQL}
SELECT customer_id,
       CAST(count(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS BIGINT) AS changes,
       CAST(count(*) FILTER (WHERE exclusions IS NULL AND extras IS NULL) AS BIGINT) AS no_changes
FROM items WHERE order_id IN (SELECT order_id FROM trips WHERE cancellation IS NULL)
GROUP BY customer_id
"""


def items_with_both_changes(items: DataFrame, trips: DataFrame) -> DataFrame:
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return delivered_items(items, trips).agg(F.count_if(both).cast("bigint").alias("both_changes"))


ITEMS_WITH_BOTH_CHANGES_SQL = f"""{DELIVERY_CTES_SQL}
SELECT CAST(count(*) FILTER (WHERE exclusions IS NOT NULL AND extras IS NOT NULL) AS BIGINT)
           AS both_changes
FROM items WHERE order_id IN (SELECT order_id FROM trips WHERE cancellation IS NULL)
"""


def hourly_item_volume(items: DataFrame) -> DataFrame:
    """Items per hour of day; NULL times form their own row."""
    return items.groupBy(F.hour("order_time").alias("hour_ordered")).agg(
        F.count(F.lit(1)).alias("volume")
    )


HOURLY_ITEM_VOLUME_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_ordered, CAST(count(*) AS BIGINT) AS volume
FROM customer_orders GROUP BY 1
"""


def weekday_order_volume(items: DataFrame) -> DataFrame:
    """Distinct (order, time) pairs per English weekday name; NULL times form their own row."""
    pairs = items.select("order_id", "order_time").distinct()
    return pairs.groupBy(F.date_format("order_time", "EEEE").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("orders")
    )


WEEKDAY_ORDER_VOLUME_SQL = """
SELECT dayname(order_time) AS day_of_week, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT DISTINCT order_id, order_time FROM customer_orders) GROUP BY 1
"""


# --- customers -----------------------------------------------------------------------------


def repeat_order_customers(items: DataFrame) -> DataFrame:
    """Per customer: orders, pizzas, first and last order time and a repeat flag."""
    per_order = items.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("order_time").alias("first_t"),
        F.max("order_time").alias("last_t"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("n").cast("bigint").alias("pizzas"),
        F.min("first_t").alias("first_order_time"),
        F.max("last_t").alias("last_order_time"),
    )
    return per_customer.withColumn(
        "repeat_customer", F.when(F.col("orders") >= 2, "Y").otherwise("N")
    )


REPEAT_ORDER_CUSTOMERS_SQL = """
SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS pizzas, min(order_time) AS first_order_time,
       max(order_time) AS last_order_time,
       CASE WHEN count(DISTINCT order_id) >= 2 THEN 'Y' ELSE 'N' END AS repeat_customer
FROM customer_orders GROUP BY customer_id
"""


def customer_order_sessions(items: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each customer's orders grouped into sessions split by gaps of more than ``gap_minutes``.

    An order opens a session when the previous order is more than the gap
    before it; an order's session starts at the latest opening at or before it.
    Windows never run over all orders of one customer, so a very busy account
    is spread over many tasks:

    1. within each (customer, day), a window finds the openings that follow an
       earlier order of the same day;
    2. one row per (customer, day) (first and last time, latest such opening) is
       aggregated on the same partitioning;
    3. a window over those day rows decides whether each day's first order opens
       a session (gap from the previous day's last order) and carries the latest
       opening of earlier days forward;
    4. the day rows are joined back and orders are grouped by session start.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    orders = (
        items.where(F.col("order_time").isNotNull())
        .groupBy("customer_id", "order_id", "order_time")
        .agg(F.count(F.lit(1)).alias("pizzas"))
        .withColumn("day", F.to_date("order_time"))
    )
    in_day = Window.partitionBy("customer_id", "day").orderBy("order_time")
    prev = F.lag("order_time").over(in_day)
    inner_open = F.when(prev.isNotNull() & (F.col("order_time") > prev + gap), F.col("order_time"))
    upto_now = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = orders.withColumn("inner_open", inner_open).withColumn(
        "inner_open_so_far", F.max("inner_open").over(upto_now)
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    earlier_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = (
        marked.groupBy("customer_id", "day")
        .agg(
            F.min("order_time").alias("first_t"),
            F.max("order_time").alias("last_t"),
            F.max("inner_open").alias("last_inner_open"),
        )
        .withColumn("prev_last", F.lag("last_t").over(by_day))
        .withColumn(
            "first_open",
            F.when(
                F.col("prev_last").isNull() | (F.col("first_t") > F.col("prev_last") + gap),
                F.col("first_t"),
            ),
        )
        .withColumn("day_open", F.coalesce("last_inner_open", "first_open"))
        .withColumn("carried_open", F.max("day_open").over(earlier_days))
        .select("customer_id", "day", "first_open", "carried_open")
    )
    sessions = marked.join(days, ["customer_id", "day"]).withColumn(
        "session_start",
        F.coalesce(F.greatest("inner_open_so_far", "first_open"), F.col("carried_open")),
    )
    return sessions.groupBy("customer_id", "session_start").agg(
        F.max("order_time").alias("session_end"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("pizzas").cast("bigint").alias("pizzas"),
    )


CUSTOMER_ORDER_SESSIONS_SQL = f"""
WITH o AS (
    SELECT customer_id, order_id, order_time, count(*) AS pizzas
    FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1, 2, 3
), f AS (
    SELECT *, CASE WHEN lag(order_time) OVER w IS NULL
                     OR order_time > lag(order_time) OVER w + INTERVAL {SESSION_GAP_MINUTES} MINUTE
                   THEN 1 ELSE 0 END AS opens
    FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_time)
), g AS (
    SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY order_time
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM f
)
SELECT customer_id, min(order_time) AS session_start, max(order_time) AS session_end,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(pizzas) AS BIGINT) AS pizzas
FROM g GROUP BY customer_id, sid
"""


def customer_reorder_interval(items: DataFrame) -> DataFrame:
    """Per delivery customer with two or more timed orders: mean and longest days between orders.

    Orders are the distinct (order_id, order_time) pairs with a time. The mean
    gap between consecutive orders telescopes to (last - first) / (orders - 1),
    so it needs no ordering; the longest gap is the larger of the longest gap
    inside a day (a window per customer and day) and the longest gap from one
    day's last order to the next day's first (a window over per-day rows).
    """
    seconds = F.col("order_seconds")
    orders = (
        items.where(F.col("order_time").isNotNull())
        .select("customer_id", "order_id", "order_time")
        .distinct()
        .select(
            "customer_id",
            F.to_date("order_time").alias("day"),
            epoch_seconds(F.col("order_time")).alias("order_seconds"),
        )
    )
    in_day = Window.partitionBy("customer_id", "day").orderBy("order_seconds")
    days = (
        orders.withColumn("gap", seconds - F.lag(seconds).over(in_day))
        .groupBy("customer_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(seconds).alias("first_s"),
            F.max(seconds).alias("last_s"),
            F.max("gap").alias("inner_gap"),
        )
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = days.withColumn("cross_gap", F.col("first_s") - F.lag("last_s").over(by_day))
    per_customer = days.groupBy("customer_id").agg(
        F.sum("n").alias("orders"),
        F.min("first_s").alias("first_s"),
        F.max("last_s").alias("last_s"),
        F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("longest"),
    )
    return per_customer.where(F.col("orders") >= 2).select(
        "customer_id",
        F.col("orders").cast("bigint").alias("orders"),
        ((F.col("last_s") - F.col("first_s")) / (F.col("orders") - 1) / 86400.0).alias(
            "avg_days_between"
        ),
        (F.col("longest") / 86400.0).alias("longest_days_between"),
    )


CUSTOMER_REORDER_INTERVAL_SQL = """
WITH o AS (
    SELECT DISTINCT customer_id, order_id, order_time FROM customer_orders
    WHERE order_time IS NOT NULL
), g AS (
    SELECT customer_id, epoch_us(order_time) // 1000000 AS s,
           epoch_us(order_time) // 1000000
             - lag(epoch_us(order_time) // 1000000) OVER (PARTITION BY customer_id ORDER BY order_time)
             AS gap
    FROM o
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders,
       (max(s) - min(s)) / (count(*) - 1) / 86400.0 AS avg_days_between,
       max(gap) / 86400.0 AS longest_days_between
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""


def run_customer_reorder_interval(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reorder_interval(_items(spark, folder))


REGULAR_FROM_ORDERS = 2  # customers with at least this many orders are regular
FREQUENT_FROM_ORDERS = 10  # ... and with at least this many, frequent


def pizza_mix_by_customer_segment(items: DataFrame, names: DataFrame) -> DataFrame:
    """Each customer segment's pizzas by type, with the type's share of the segment.

    Customers are one-off (one order), regular (2 to 9 orders) or frequent (10 or
    more). Items are first counted per (customer, pizza) and orders per customer,
    so a very large account is reduced to a few rows before any join; items of
    pizzas missing from pizza_names are left out of the mix.
    """
    per_customer_pizza = items.groupBy("customer_id", "pizza_id").agg(
        F.count(F.lit(1)).alias("pizzas")
    )
    orders_per_customer = items.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders")
    )
    segment = (
        F.when(F.col("orders") >= FREQUENT_FROM_ORDERS, "frequent")
        .when(F.col("orders") >= REGULAR_FROM_ORDERS, "regular")
        .otherwise("one-off")
    )
    mix = (
        per_customer_pizza.join(names, "pizza_id")
        .join(orders_per_customer.select("customer_id", segment.alias("segment")), "customer_id")
        .groupBy("segment", "pizza_name")
        .agg(F.sum("pizzas").cast("bigint").alias("pizzas"))
    )
    in_segment = Window.partitionBy("segment")
    return mix.withColumn("share", F.col("pizzas") / F.sum("pizzas").over(in_segment))


PIZZA_MIX_BY_CUSTOMER_SEGMENT_SQL = f"""
WITH c AS (
    SELECT customer_id,
           CASE WHEN count(DISTINCT order_id) >= {FREQUENT_FROM_ORDERS} THEN 'frequent'
                WHEN count(DISTINCT order_id) >= {REGULAR_FROM_ORDERS} THEN 'regular'
                ELSE 'one-off' END AS segment
    FROM customer_orders GROUP BY customer_id
), m AS (
    SELECT c.segment, n.pizza_name, count(*) AS pizzas
    FROM customer_orders o JOIN pizza_names n USING (pizza_id) JOIN c USING (customer_id)
    GROUP BY 1, 2
)
SELECT segment, pizza_name, CAST(pizzas AS BIGINT) AS pizzas,
       pizzas / sum(pizzas) OVER (PARTITION BY segment) AS share
FROM m
"""


def run_pizza_mix_by_customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    return pizza_mix_by_customer_segment(_items(spark, folder), Feeds(spark, folder).pizza_names)


# --- approximate reports -------------------------------------------------------------------

EXACT_BELOW = 200  # days whose estimate is below this are counted exactly


def approx_distinct_customers_per_day(
    customer_orders: DataFrame, *, lg_config_k: int = 12, exact_below: int = EXACT_BELOW
) -> DataFrame:
    """Per day: exact distinct orders and an HLL estimate of distinct customers.

    The HLL sketch with 2^12 buckets has a relative standard error of about
    1.6%; sketches merge across partitions, so only one small sketch per day
    and task crosses the shuffle. Days whose estimate is small are recounted
    exactly over just their rows.
    """
    rows = customer_orders.where(F.col("order_time").isNotNull()).select(
        F.to_date("order_time").alias("order_date"), "order_id", "customer_id"
    )
    # One pass: one row per order and customer, as an order id can stand for
    # several customers; the first row of each order counts the order. The
    # per-day table is tiny and is read twice below, so it is checkpointed
    # rather than recomputed.
    nth = F.row_number().over(Window.partitionBy("order_date", "order_id").orderBy("customer_id"))
    estimate = (
        rows.distinct()
        .withColumn("nth", nth)
        .groupBy("order_date")
        .agg(
            F.count_if(F.col("nth") == 1).alias("orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("estimate"),
        )
        .checkpoint(eager=True)
    )
    small_days = estimate.where(F.col("estimate") < exact_below).select("order_date")
    exact_small = (
        rows.join(small_days, "order_date", "left_semi")
        .select("order_date", "customer_id")
        .distinct()
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return estimate.join(exact_small, "order_date", "left").select(
        "order_date",
        "orders",
        F.coalesce("exact", "estimate").cast("bigint").alias("customers"),
    )


def approx_top_customers(customer_orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most pizzas; ties go to the smaller id.

    Counts are exact: each task sums its own rows per customer before the
    shuffle, so one row per customer and task moves, however busy a customer is.
    """
    counts = customer_orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
    return counts.agg(F.count(F.lit(1)).alias("pizzas")).orderBy(F.desc("pizzas"), "customer_id").limit(k)


# --- retention -----------------------------------------------------------------------------


def customer_retention_cohorts(items: DataFrame) -> DataFrame:
    """Share of each month's new customers who order again in each later month.

    A customer belongs to the calendar month of their first order. Orders are
    first reduced to one row per customer and month, so a busy account weighs
    no more than any other. Items without an order time are left out.
    """
    timed = items.where(F.col("order_time").isNotNull())
    month = F.trunc(F.col("order_time").cast("date"), "month")
    active = timed.groupBy("customer_id", month.alias("month")).agg(F.lit(1).alias("seen"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    number = F.year("month") * 12 + F.month("month")
    since = number - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    counted = (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # Everyone of a cohort is active in month 0, the largest count of all.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


CUSTOMER_RETENTION_COHORTS_SQL = f"""WITH {ITEMS_CTE_SQL},
c AS (SELECT customer_id, date_trunc('month', min(order_time)) AS cohort FROM items
      WHERE order_time IS NOT NULL GROUP BY customer_id),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort, order_time) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention
FROM items JOIN c USING (customer_id) JOIN n USING (cohort)
WHERE order_time IS NOT NULL GROUP BY 1, 2
"""


# --- jobs over a folder of feeds -----------------------------------------------------------


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return clean_items(Feeds(spark, folder).customer_orders)


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return clean_trips(Feeds(spark, folder).runner_orders)


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return trip_outcomes(Feeds(spark, folder).runner_orders)


def run_items_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return items_ordered(_items(spark, folder))


def run_unique_orders(spark: SparkSession, folder: str) -> DataFrame:
    return unique_orders(_items(spark, folder))


def run_courier_delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    return courier_delivered_orders(_trips(spark, folder))


def run_items_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return items_by_product(_items(spark, folder), Feeds(spark, folder).pizza_names)


def run_items_by_product_delivered(spark: SparkSession, folder: str) -> DataFrame:
    return items_by_product(
        _items(spark, folder), Feeds(spark, folder).pizza_names, _outcomes(spark, folder)
    )


def run_customer_product_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return customer_product_pivot(_items(spark, folder))


def run_largest_delivered_order(spark: SparkSession, folder: str) -> DataFrame:
    return largest_delivered_order(_items(spark, folder), _outcomes(spark, folder))


def run_customer_change_split(spark: SparkSession, folder: str) -> DataFrame:
    return customer_change_split(_items(spark, folder), _outcomes(spark, folder))


def run_items_with_both_changes(spark: SparkSession, folder: str) -> DataFrame:
    return items_with_both_changes(_items(spark, folder), _outcomes(spark, folder))


def run_hourly_item_volume(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_item_volume(_items(spark, folder))


def run_weekday_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_order_volume(_items(spark, folder))


def run_customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return customer_retention_cohorts(_items(spark, folder))


def run_repeat_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_order_customers(_items(spark, folder))


def run_customer_order_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return customer_order_sessions(_items(spark, folder))


def run_approx_distinct_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers_per_day(Feeds(spark, folder).customer_orders)


def run_approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_customers(Feeds(spark, folder).customer_orders)
