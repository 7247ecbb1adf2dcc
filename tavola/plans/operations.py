"""Operational jobs: raw-feed quality counts and the full delivery refresh.

The quality report counts problems per (table, column, issue). The order feed
is first reduced to one row per distinct (exclusions, extras, pizza, time
known) combination with its row count, so the list checks run on a small table
and the big table is scanned once. The dispatch feed is grouped by all six raw
columns, which yields both the copy count and the per-column checks in one
shuffle.

The refresh runs the cleaning, validation and summary steps in order and writes
each result through the table store. The summary is built from the written
tables, which also cuts the lineage between steps, so a rerun after a stop at
any point produces the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.text import (
    is_blank,
    listed_numbers,
    parse_km,
    parse_local_timestamp,
    parse_minutes,
    unparsed_list_tokens,
)
from tavola.functions.times import whole_minutes
from tavola.plans.cleaning import (
    DELIVERY_CTES_SQL,
    VALIDATED_RATINGS_SQL,
    clean_items,
    clean_order_items,
    clean_trips,
    delivered,
    validate_ratings,
)
from tavola.plans.orders import order_sizes
from tavola.plans.pricing import DELIVERY_SUMMARY_SQL, delivery_summary
from tavola.plans.sql_text import id_list_sql
from tavola.sources.feeds import Feeds
from tavola.sources.tables import TableStore, store_for

LIST_COLUMNS = ("exclusions", "extras")
TRIP_TEXT_COLUMNS = ("pickup_time", "distance", "duration", "cancellation")
TRIP_PARSERS = {"pickup_time": parse_local_timestamp, "distance": parse_km, "duration": parse_minutes}


def _blank_text(c: Column) -> Column:
    """Empty or ``null`` text (not a real NULL)."""
    return c.isNotNull() & is_blank(c)


def _unparsed_list(c: Column) -> Column:
    """Non-blank list text with at least one token that is not a whole number."""
    return c.isNotNull() & ~is_blank(c) & (unparsed_list_tokens(c) > 0)


def _to_rows(table: str, counts: DataFrame) -> DataFrame:
    """One-row DataFrame of ``column|issue`` counts → rows (table_name, column_name, issue, rows)."""
    long = counts.unpivot([], counts.columns, "key", "rows")
    return long.select(
        F.lit(table).alias("table_name"),
        F.split("key", r"\|")[0].alias("column_name"),
        F.split("key", r"\|")[1].alias("issue"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def order_feed_quality(orders: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    known_pizzas = names.select("pizza_id").distinct().withColumn("pizza_known", F.lit(True))
    shapes = (
        orders.join(known_pizzas, "pizza_id", "left")
        .groupBy(
            "exclusions",
            "extras",
            F.coalesce("pizza_known", F.lit(False)).alias("pizza_known"),
            F.col("order_time").isNull().alias("time_missing"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
        # Small (one row per distinct combination) and read by every check below.
        .checkpoint(eager=True)
    )
    texts = (
        shapes.select(F.explode(F.array("exclusions", "extras")).alias("text"))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    unknown_texts = (
        texts.select("text", F.explode(listed_numbers("text")).alias("topping_id"))
        # A number too large for an id is NULL here, matches nothing and so is unknown.
        .join(toppings.select("topping_id"), "topping_id", "left_anti")
        .select("text")
        .distinct()
    )
    flagged = shapes
    for col in LIST_COLUMNS:
        flags = unknown_texts.select(F.col("text").alias(col), F.lit(True).alias(f"{col}_unknown"))
        flagged = flagged.join(flags, col, "left")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    aggs = []
    for col in LIST_COLUMNS:
        c = F.col(col)
        aggs += [
            weighted(c.isNull()).alias(f"{col}|null"),
            weighted(_blank_text(c)).alias(f"{col}|blank"),
            weighted(_unparsed_list(c)).alias(f"{col}|unparsed"),
            weighted(F.col(f"{col}_unknown").isNotNull()).alias(f"{col}|unknown"),
        ]
    aggs += [
        weighted(~F.col("pizza_known")).alias("pizza_id|unknown"),
        weighted(F.col("time_missing")).alias("order_time|null"),
    ]
    return _to_rows("customer_orders", flagged.agg(*aggs))


def dispatch_feed_quality(runner_orders: DataFrame) -> DataFrame:
    records = runner_orders.groupBy(*runner_orders.columns).agg(F.count(F.lit(1)).alias("n"))

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    aggs = []
    for col in TRIP_TEXT_COLUMNS:
        c = F.col(col)
        aggs += [
            weighted(c.isNull()).alias(f"{col}|null"),
            weighted(_blank_text(c)).alias(f"{col}|blank"),
        ]
        if col in TRIP_PARSERS:
            aggs.append(
                weighted(~is_blank(c) & TRIP_PARSERS[col](c).isNull()).alias(f"{col}|unparsed")
            )
    aggs.append(F.sum(F.col("n") - 1).alias("*|copy"))
    return _to_rows("runner_orders", records.agg(*aggs))


def ratings_feed_quality(ratings: DataFrame) -> DataFrame:
    counts = ratings.agg(
        F.count_if(F.col("runner_id").isNull()).alias("runner_id|null"),
        F.count_if(F.col("rating").isNull()).alias("rating|null"),
    )
    return _to_rows("runner_ratings", counts)


def raw_feed_quality_report(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    runner_ratings: DataFrame,
    names: DataFrame,
    toppings: DataFrame,
) -> DataFrame:
    """Counts of missing, blank, unparsed, unknown and copied values in the delivery feeds."""
    return (
        order_feed_quality(customer_orders, names, toppings)
        .unionByName(dispatch_feed_quality(runner_orders))
        .unionByName(ratings_feed_quality(runner_ratings))
    )


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _blank_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND lower({_trim(c)}) IN ('', 'null'))"


def _nonblank_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND lower({_trim(c)}) NOT IN ('', 'null'))"


def _list_unparsed_sql(c: str) -> str:
    tokens = f"list_transform(string_split({c}, ','), lambda t: {_trim('t')})"
    return (
        f"({_nonblank_sql(c)} AND "
        f"len(list_filter({tokens}, lambda t: NOT regexp_full_match(t, '[0-9]+'))) > 0)"
    )


def _list_unknown_sql(c: str) -> str:
    known = "(SELECT list(topping_id) FROM pizza_toppings)"
    return f"(NOT list_has_all({known}, {id_list_sql(c)}))"


def _quality_sql() -> str:
    parts = []

    def add(table, column, issue, cond):
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{issue}' AS issue, "
            f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS rows FROM {table}"
        )

    for c in LIST_COLUMNS:
        add("customer_orders", c, "null", f"{c} IS NULL")
        add("customer_orders", c, "blank", _blank_sql(c))
        add("customer_orders", c, "unparsed", _list_unparsed_sql(c))
        add("customer_orders", c, "unknown", f"{_nonblank_sql(c)} AND {_list_unknown_sql(c)}")
    add("customer_orders", "pizza_id", "unknown", "pizza_id NOT IN (SELECT pizza_id FROM pizza_names)")
    add("customer_orders", "order_time", "null", "order_time IS NULL")
    patterns = {
        "pickup_time": "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
        "distance": "[0-9]+(\\.[0-9]+)?\\s*(km)?",
        "duration": "[0-9]+\\s*[a-z]*",
    }
    for c in TRIP_TEXT_COLUMNS:
        add("runner_orders", c, "null", f"{c} IS NULL")
        add("runner_orders", c, "blank", _blank_sql(c))
        if c in patterns:
            text = f"lower({_trim(c)})" if c != "pickup_time" else _trim(c)
            parsed = f"regexp_full_match({text}, '{patterns[c]}')"
            if c == "pickup_time":
                parsed = f"({parsed} AND TRY_CAST({_trim(c)} AS TIMESTAMP) IS NOT NULL)"
            add("runner_orders", c, "unparsed", f"{_nonblank_sql(c)} AND NOT {parsed}")
    parts.append(
        "SELECT 'runner_orders', '*', 'copy', "
        "CAST((SELECT count(*) FROM runner_orders) - "
        "(SELECT count(*) FROM (SELECT DISTINCT * FROM runner_orders)) AS BIGINT)"
    )
    add("runner_ratings", "runner_id", "null", "runner_id IS NULL")
    add("runner_ratings", "rating", "null", "rating IS NULL")
    return "\nUNION ALL\n".join(parts)


RAW_FEED_QUALITY_REPORT_SQL = _quality_sql()


# --- the delivery refresh ------------------------------------------------------------------

MART_TABLES = ("items", "trips", "ratings", "delivery_summary")


def refresh_delivery_marts(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Clean items and trips, validate ratings and build the summary; returns table row counts."""
    feeds = Feeds(spark, folder)
    items = store.write("items", clean_order_items(feeds.customer_orders))
    trips = store.write("trips", clean_trips(feeds.runner_orders))
    accepted, rejected = validate_ratings(feeds.runner_ratings)
    written = store.write_all({"ratings": accepted, "ratings_quarantine": rejected})
    ratings = spark.read.parquet(written["ratings"])
    store.write("delivery_summary", delivery_summary(ratings, items, trips))
    counts = [
        store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in MART_TABLES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


REFRESH_DELIVERY_MARTS_SQL = f"""
SELECT 'items' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM customer_orders
UNION ALL SELECT 'trips', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM runner_orders)
UNION ALL SELECT 'ratings', CAST(count(*) AS BIGINT) FROM ({VALIDATED_RATINGS_SQL})
UNION ALL SELECT 'delivery_summary', CAST(count(*) AS BIGINT) FROM ({DELIVERY_SUMMARY_SQL})
"""


# --- late dispatch records -----------------------------------------------------------------


def late_dispatch_records(arrivals: DataFrame, pickups: DataFrame) -> DataFrame:
    """Per day of arrival: dispatch records, those sent again, and those out of pickup order.

    A record is late when one that arrived earlier has a later pickup. Records
    sent again never have a later pickup than their order's first, so one row per
    order, with its first arrival and its pickup, tells what was picked up by when.
    That is followed per day, and within a day per load, so no window sees more
    than the days of the feed or the loads of one day. ``pickups`` has (order_id,
    pickup_time), where an order's rows are copies of each other.
    """
    day = F.to_date("arrived_at").alias("arrival_date")
    records = arrivals.groupBy(day).agg(F.count(F.lit(1)).alias("records"))
    known = pickups.where(F.col("order_id").isNotNull()).select("order_id", "pickup_time")
    facts = arrivals.select("order_id", "arrived_at").unionByName(known, allowMissingColumns=True)
    firsts = facts.groupBy("order_id").agg(F.min("arrived_at").alias("arrived_at"), F.max("pickup_time").alias("pickup_time"))
    firsts = firsts.where(F.col("arrived_at").isNotNull())
    loads = firsts.groupBy(day, "arrived_at").agg(F.max("pickup_time").alias("latest"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = loads.groupBy("arrival_date").agg(F.max("latest").alias("latest"))
    days = days.select("arrival_date", F.max("latest").over(before.orderBy("arrival_date")).alias("before_day"))
    in_day = before.partitionBy("arrival_date").orderBy("arrived_at")
    loads = loads.join(days, "arrival_date").select(
        "arrived_at", F.greatest("before_day", F.max("latest").over(in_day)).alias("before")
    )
    late = F.col("before") > F.col("pickup_time")
    per_day = firsts.join(loads, "arrived_at").groupBy(day).agg(
        F.count(F.lit(1)).alias("firsts"),
        F.count_if(late).cast("bigint").alias("late"),
        F.max(F.when(late, whole_minutes(F.col("pickup_time"), F.col("before")))).alias("max_minutes_late"),
    )
    return records.join(per_day, "arrival_date", "left").select(
        "arrival_date",
        "records",
        (F.col("records") - F.coalesce("firsts", F.lit(0))).alias("resent"),
        F.coalesce("late", F.lit(0)).alias("late"),
        "max_minutes_late",
    )


LATE_DISPATCH_RECORDS_SQL = f"""{DELIVERY_CTES_SQL},
r AS (SELECT a.*, t.pickup_time,
             row_number() OVER (PARTITION BY a.order_id ORDER BY arrived_at) > 1 AS again,
             max(t.pickup_time) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING
                                      AND INTERVAL 1 MICROSECOND PRECEDING) AS before
      FROM dispatch_arrivals a LEFT JOIN trips t USING (order_id))
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS records,
       count(*) FILTER (WHERE again) AS resent,
       count(*) FILTER (WHERE NOT again AND before > pickup_time) AS late,
       max((epoch_us(before) - epoch_us(pickup_time)) // 60000000)
           FILTER (WHERE NOT again AND before > pickup_time) AS max_minutes_late
FROM r GROUP BY 1
"""


# --- kitchen backlog -----------------------------------------------------------------------


def kitchen_backlog(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Per day, the most orders that waited for pickup at one moment, and when that was first so.

    An order waits from its order time until just before its pickup. Changes are
    summed per moment first; the running number is kept per hour, on top of what
    the hours before left over, so a busy day is not one task's work.
    """
    picked = delivered(trips).select("order_id", "pickup_time")
    waits = order_sizes(items).join(picked, "order_id").where("pickup_time > order_time")
    last_moment = F.col("pickup_time") - F.expr("INTERVAL '0.000001' SECOND")
    days = F.sequence(F.to_date("order_time"), F.to_date(last_moment), F.expr("INTERVAL 1 DAY"))
    per_day = waits.select("order_time", "pickup_time", F.explode(days).alias("day"))
    starts = F.greatest("order_time", F.col("day").cast("timestamp_ntz"))
    placed = F.struct(starts.alias("at"), F.lit(1).alias("change"))
    fetched = F.struct(F.col("pickup_time").alias("at"), F.lit(-1).alias("change"))
    changes = per_day.select("day", F.inline(F.array(placed, fetched))).where(F.to_date("at") == F.col("day"))
    moments = changes.groupBy("day", F.hour("at").alias("hour"), "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("day", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    moments = moments.withColumn("in_hour", F.sum("change").over(so_far))
    hours = moments.groupBy("day", "hour").agg(
        F.sum("change").alias("left"), F.max("in_hour").alias("peak"), F.min_by("at", F.struct(-F.col("in_hour"), "at")).alias("at")
    )
    earlier = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.col("peak") + F.coalesce(F.sum("left").over(earlier), F.lit(0))
    return (
        hours.select("day", "at", peak.alias("peak"))
        .groupBy("day")
        .agg(F.max("peak").alias("peak_orders"), F.min_by("at", F.struct(-F.col("peak"), "at")).alias("peak_time"))
    )


KITCHEN_BACKLOG_SQL = f"""{DELIVERY_CTES_SQL},
o AS (SELECT order_id, min(order_time) AS order_time FROM items GROUP BY order_id),
w AS (SELECT order_time, pickup_time FROM o JOIN trips USING (order_id)
      WHERE cancellation IS NULL AND pickup_time > order_time),
d AS (SELECT unnest(generate_series(date_trunc('day', order_time),
                                    pickup_time - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day, * FROM w),
e AS (SELECT day, greatest(day, order_time) AS moment, 1 AS change FROM d
      UNION ALL SELECT day, pickup_time, -1 FROM d),
r AS (SELECT day, moment, sum(sum(change)) OVER (PARTITION BY day ORDER BY moment) AS waiting
      FROM e GROUP BY day, moment)
SELECT CAST(day AS DATE) AS day, CAST(max(waiting) AS BIGINT) AS peak_orders,
       arg_min(moment, (-waiting, moment)) AS peak_time
FROM r GROUP BY day
"""


# --- jobs over a folder of feeds -----------------------------------------------------------


def run_raw_feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return raw_feed_quality_report(
        f.customer_orders, f.runner_orders, f.runner_ratings, f.pizza_names, f.pizza_toppings
    )


def run_refresh_delivery_marts(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_delivery_marts(spark, folder, store_for(spark, "marts"))


def run_late_dispatch_records(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    pickups = f.runner_orders.select("order_id", parse_local_timestamp("pickup_time").alias("pickup_time"))
    return late_dispatch_records(f.dispatch_arrivals, pickups)


def run_kitchen_backlog(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return kitchen_backlog(clean_items(f.customer_orders), clean_trips(f.runner_orders))
