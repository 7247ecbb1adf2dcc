"""Courier and customer-experience reports over cleaned items, trips, runners and ratings.

Waits run from an order's time (taken from its items) to the trip's pickup
time, in whole minutes truncated toward zero. Averages are over orders, never
over item rows, so items are first reduced to one row per order.

Means and ratios are rounded with exact integer arithmetic (see
``tavola.functions.numbers``), so ties follow the stated rule rather than
floating-point representation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.numbers import round_ratio, to_hundredths
from tavola.functions.times import epoch_seconds, from_epoch_seconds, week_number, whole_minutes
from tavola.plans.cleaning import (
    DELIVERY_CTES_SQL,
    VALIDATED_RATINGS_STRICT_SQL,
    clean_items,
    clean_trips,
    delivered,
    trip_outcomes,
    validate_ratings,
)
from tavola.plans.orders import order_sizes
from tavola.plans.sql_text import hundredths_sql, round_ratio_sql, whole_minutes_sql
from tavola.sources.feeds import Feeds

# A word of a comment: letters and digits of any script, with their combining marks.
COMMENT_WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"
SIGNUP_ORIGIN = "2023-01-02"  # day 0 of sign-up week 1
AUDIT_SAMPLE_SIZE = 5  # orders drawn per courier for the audit
AUDIT_SEED = 20240101  # default seed of the audit draw
QUANTILE_ACCURACY = 10_000  # percentile_approx accuracy: rank error about 1/10,000 of the waits


# --- sign-ups ------------------------------------------------------------------------------


def weekly_courier_signups(runners: DataFrame, origin: str = SIGNUP_ORIGIN) -> DataFrame:
    """Couriers registered per seven-day period from ``origin`` (days 0-6 are week 1)."""
    return runners.groupBy(week_number(F.col("registration_date"), origin).alias("week")).agg(
        F.count(F.lit(1)).alias("sign_ups")
    )


WEEKLY_COURIER_SIGNUPS_SQL = f"""
SELECT CAST(floor((registration_date - DATE '{SIGNUP_ORIGIN}') / 7.0) + 1 AS BIGINT) AS week,
       CAST(count(*) AS BIGINT) AS sign_ups
FROM runners GROUP BY 1
"""


# --- waits ---------------------------------------------------------------------------------


def order_waits(items: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per trip whose order has items: runner, order, size and wait in minutes."""
    return trips.join(order_sizes(items), "order_id").select(
        "runner_id",
        "order_id",
        "num_pizzas",
        "pickup_time",
        whole_minutes(F.col("order_time"), F.col("pickup_time")).alias("wait"),
    )


_ORDER_WAITS_SQL = f"""
waits AS (
    SELECT t.runner_id, t.order_id, o.num_pizzas, t.pickup_time,
           {whole_minutes_sql('o.order_time', 't.pickup_time')} AS wait
    FROM trips t JOIN (SELECT order_id, min(order_time) AS order_time,
                              count(*) AS num_pizzas FROM items GROUP BY order_id) o
         USING (order_id)
)"""


def courier_pickup_minutes(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean order-to-pickup wait per courier, whole minutes, halves away from zero."""
    return order_waits(items, trips).groupBy("runner_id").agg(
        round_ratio(F.sum("wait"), F.count("wait")).alias("avg_pickup_minutes")
    )


COURIER_PICKUP_MINUTES_SQL = f"""{DELIVERY_CTES_SQL}, {_ORDER_WAITS_SQL}
SELECT runner_id, {round_ratio_sql('sum(wait)', 'count(wait)')} AS avg_pickup_minutes
FROM waits GROUP BY runner_id
"""


def order_prep_minutes(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Size and wait of each order that was picked up."""
    return (
        order_waits(items, trips)
        .where(F.col("pickup_time").isNotNull())
        .select("order_id", "num_pizzas", F.col("wait").alias("prep_minutes"))
    )


ORDER_PREP_MINUTES_SQL = f"""{DELIVERY_CTES_SQL}, {_ORDER_WAITS_SQL}
SELECT order_id, CAST(num_pizzas AS BIGINT) AS num_pizzas, wait AS prep_minutes
FROM waits WHERE pickup_time IS NOT NULL
"""


def prep_minutes_by_size(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean wait per order size, whole minutes, halves away from zero."""
    return order_prep_minutes(items, trips).groupBy("num_pizzas").agg(
        round_ratio(F.sum("prep_minutes"), F.count("prep_minutes")).alias("prep_minutes"),
        F.count(F.lit(1)).alias("orders"),
    )


PREP_MINUTES_BY_SIZE_SQL = f"""{DELIVERY_CTES_SQL}, {_ORDER_WAITS_SQL}
SELECT CAST(num_pizzas AS BIGINT) AS num_pizzas,
       {round_ratio_sql('sum(wait)', 'count(wait)')} AS prep_minutes,
       CAST(count(*) AS BIGINT) AS orders
FROM waits WHERE pickup_time IS NOT NULL GROUP BY num_pizzas
"""


def approx_pickup_wait_quantiles(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Per courier: number of known waits and approximate median and 90th percentile."""
    waits = order_waits(items, trips).where(F.col("wait").isNotNull())
    q = F.percentile_approx("wait", [0.5, 0.9], QUANTILE_ACCURACY)
    return waits.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("waits"), q.alias("q")
    ).select(
        "runner_id",
        "waits",
        F.col("q")[0].cast("bigint").alias("wait_p50"),
        F.col("q")[1].cast("bigint").alias("wait_p90"),
    )


# --- distances and durations ---------------------------------------------------------------


def customer_avg_distance(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean trip distance per customer over their orders (not their pizzas)."""
    customer_orders = items.select("customer_id", "order_id").distinct()
    return (
        customer_orders.join(trips, "order_id")
        .groupBy("customer_id")
        .agg((F.sum("distance").cast("double") / F.count("distance")).alias("avg_distance"))
    )


CUSTOMER_AVG_DISTANCE_SQL = f"""{DELIVERY_CTES_SQL}
SELECT customer_id, CAST(sum(distance) AS DOUBLE) / count(distance) AS avg_distance
FROM (SELECT DISTINCT customer_id, order_id FROM items) JOIN trips USING (order_id)
GROUP BY customer_id
"""


def delivery_duration_range(trips: DataFrame) -> DataFrame:
    return trips.agg((F.max("duration") - F.min("duration")).cast("bigint").alias("duration_range"))


DELIVERY_DURATION_RANGE_SQL = f"""{DELIVERY_CTES_SQL}
SELECT CAST(max(duration) - min(duration) AS BIGINT) AS duration_range FROM trips
"""


def _pace(duration, distance):
    """Minutes per km to 2 places, halves to even; NULL for unknown or zero distance."""
    return round_ratio(duration * 100, to_hundredths(distance), 2, half_even=True)


def delivery_pace(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Each delivered trip with items: pizzas, distance, duration and minutes per km."""
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("num_pizzas"))
    return delivered(trips).join(sizes, "order_id").select(
        "runner_id",
        "order_id",
        "num_pizzas",
        "distance",
        "duration",
        _pace(F.col("duration"), F.col("distance")).alias("pace"),
    )


DELIVERY_PACE_SQL = f"""{DELIVERY_CTES_SQL}
SELECT t.runner_id, t.order_id, CAST(s.n AS BIGINT) AS num_pizzas, t.distance, t.duration,
       {round_ratio_sql('t.duration * 100', hundredths_sql('t.distance'), 2, half_even=True)} AS pace
FROM trips t JOIN (SELECT order_id, count(*) AS n FROM items GROUP BY order_id) s USING (order_id)
WHERE t.cancellation IS NULL
"""


def courier_trip_count(trips: DataFrame) -> DataFrame:
    return delivered(trips).groupBy("runner_id").agg(F.count(F.lit(1)).alias("orders_delivered"))


COURIER_TRIP_COUNT_SQL = f"""{DELIVERY_CTES_SQL}
SELECT runner_id, CAST(count(*) AS BIGINT) AS orders_delivered
FROM trips WHERE cancellation IS NULL GROUP BY runner_id
"""


def courier_trip_averages(trips: DataFrame) -> DataFrame:
    """Mean duration and distance of each courier's deliveries, 2 places, halves to even."""
    return delivered(trips).groupBy("runner_id").agg(
        round_ratio(F.sum("duration"), F.count("duration"), 2, half_even=True).alias("avg_duration"),
        round_ratio(
            F.sum(to_hundredths(F.col("distance"))), F.count("distance") * 100, 2, half_even=True
        ).alias("avg_distance"),
    )


COURIER_TRIP_AVERAGES_SQL = f"""{DELIVERY_CTES_SQL}
SELECT runner_id,
       {round_ratio_sql('sum(duration)', 'count(duration)', 2, half_even=True)} AS avg_duration,
       {round_ratio_sql(f"sum({hundredths_sql('distance')})", 'count(distance) * 100', 2,
                        half_even=True)} AS avg_distance
FROM trips WHERE cancellation IS NULL GROUP BY runner_id
"""


def courier_avg_pace(trips: DataFrame) -> DataFrame:
    """Mean over deliveries of minutes per km (a mean of ratios), 2 places, halves to even."""
    ratio = F.col("duration") / F.when(F.col("distance") != 0, F.col("distance").cast("double"))
    return delivered(trips).groupBy("runner_id").agg(F.bround(F.avg(ratio), 2).alias("avg_pace"))


COURIER_AVG_PACE_SQL = f"""{DELIVERY_CTES_SQL}
SELECT runner_id,
       round_even(avg(duration / NULLIF(CAST(distance AS DOUBLE), 0)), 2) AS avg_pace
FROM trips WHERE cancellation IS NULL GROUP BY runner_id
"""


def courier_success_rate(trips: DataFrame) -> DataFrame:
    """Delivered share of each courier's trips, whole percent, halves away from zero."""
    return trips.groupBy("runner_id").agg(
        round_ratio(
            F.count_if(F.col("cancellation").isNull()) * 100, F.count(F.lit(1))
        ).alias("delivery_percentage")
    )


COURIER_SUCCESS_RATE_SQL = f"""{DELIVERY_CTES_SQL}
SELECT runner_id,
       {round_ratio_sql('count(*) FILTER (WHERE cancellation IS NULL) * 100', 'count(*)')}
           AS delivery_percentage
FROM trips GROUP BY runner_id
"""


def delivery_speed_kmh(trips: DataFrame) -> DataFrame:
    """Speed of each delivery in km per hour, 2 places, halves to even."""
    speed = round_ratio(
        to_hundredths(F.col("distance")) * 60, F.col("duration") * 100, 2, half_even=True
    )
    return delivered(trips).select("runner_id", "order_id", speed.alias("speed_kmh"))


DELIVERY_SPEED_KMH_SQL = f"""{DELIVERY_CTES_SQL}
SELECT runner_id, order_id,
       {round_ratio_sql(f"{hundredths_sql('distance')} * 60", 'duration * 100', 2, half_even=True)}
           AS speed_kmh
FROM trips WHERE cancellation IS NULL
"""


def delivery_duration_fit(trips: DataFrame) -> DataFrame:
    """Least-squares line of duration (minutes) on distance (km) over delivered trips."""
    known = delivered(trips).where(
        F.col("distance").isNotNull() & F.col("duration").isNotNull()
    ).select(F.col("distance").cast("double").alias("x"), F.col("duration").cast("double").alias("y"))
    n = F.count(F.lit(1))
    return known.agg(
        n.alias("n"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r2"),
    ).select(
        "n",
        *[F.when(F.col("n") >= 2, F.col(c)).alias(c) for c in ("intercept", "slope", "r2")],
    )


DELIVERY_DURATION_FIT_SQL = f"""{DELIVERY_CTES_SQL}
SELECT CAST(count(*) AS BIGINT) AS n,
       regr_intercept(CAST(duration AS DOUBLE), CAST(distance AS DOUBLE)) AS intercept,
       regr_slope(CAST(duration AS DOUBLE), CAST(distance AS DOUBLE)) AS slope,
       regr_r2(CAST(duration AS DOUBLE), CAST(distance AS DOUBLE)) AS r2
FROM trips WHERE cancellation IS NULL AND distance IS NOT NULL AND duration IS NOT NULL
"""


# --- cancellations, audits, scorecard ------------------------------------------------------


def cancellation_breakdown(trips: DataFrame) -> DataFrame:
    """Cancelled trips per courier and reason, with their share of the courier's trips."""
    per_reason = trips.groupBy("runner_id", "cancellation").agg(F.count(F.lit(1)).alias("n"))
    courier = Window.partitionBy("runner_id")
    return (
        per_reason.withColumn("total", F.sum("n").over(courier))
        .where(F.col("cancellation").isNotNull())
        .select(
            "runner_id",
            F.col("cancellation").alias("reason"),
            F.col("n").alias("cancelled"),
            (F.col("n") / F.col("total")).alias("share"),
        )
    )


CANCELLATION_BREAKDOWN_SQL = f"""{DELIVERY_CTES_SQL}
SELECT runner_id, cancellation AS reason, CAST(count(*) AS BIGINT) AS cancelled,
       count(*) / (SELECT count(*) FROM trips t2 WHERE t2.runner_id = t.runner_id) AS share
FROM trips t WHERE cancellation IS NOT NULL GROUP BY runner_id, cancellation
"""


def sampled_order_audit(
    trips: DataFrame, k: int = AUDIT_SAMPLE_SIZE, seed: int = AUDIT_SEED
) -> DataFrame:
    """Up to ``k`` delivered orders per courier, drawn uniformly without replacement.

    Each order gets a seeded hash as its random key and the ``k`` smallest keys
    win; Spark applies the per-courier limit before and after the shuffle.
    """
    orders = delivered(trips).select("runner_id", "order_id").distinct()
    key = F.xxhash64(F.lit(seed), F.col("order_id"))
    w = Window.partitionBy("runner_id").orderBy(key, F.col("order_id"))
    return (
        orders.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") <= k)
        .select("runner_id", "order_id")
    )


def courier_scorecard(
    runners: DataFrame, items: DataFrame, trips: DataFrame, accepted_ratings: DataFrame
) -> DataFrame:
    """One row per courier in ``runners`` or in the trips, with deliveries, success, waits, pace and ratings.

    All trip measures come from one aggregation over trips joined to their
    orders (so the dispatch feed is read and shuffled once); they equal
    courier_delivered_orders, courier_success_rate, courier_pickup_minutes and
    courier_avg_pace.
    """
    is_delivered = F.col("cancellation").isNull()
    wait = whole_minutes(F.col("order_time"), F.col("pickup_time"))
    ratio = F.col("duration") / F.when(F.col("distance") != 0, F.col("distance").cast("double"))
    per_trip = trips.join(order_sizes(items).select("order_id", "order_time"), "order_id", "left")
    trip_measures = per_trip.groupBy("runner_id").agg(
        F.count_if(is_delivered).alias("orders_delivered"),  # trips hold one row per order
        round_ratio(F.count_if(is_delivered) * 100, F.count(F.lit(1))).alias("delivery_percentage"),
        round_ratio(F.sum(wait), F.count(wait)).alias("avg_pickup_minutes"),
        F.bround(F.avg(F.when(is_delivered, ratio)), 2).alias("avg_pace"),
    )
    ratings = accepted_ratings.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")
    )
    joined = (
        runners.select("runner_id", "registration_date")
        .join(trip_measures, "runner_id", "full")
        .join(ratings, "runner_id", "left")
    )
    return joined.select(
        "runner_id",
        "registration_date",
        F.coalesce("orders_delivered", F.lit(0)).cast("bigint").alias("orders_delivered"),
        "delivery_percentage",
        "avg_pickup_minutes",
        "avg_pace",
        F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        "avg_rating",
    )


def courier_delivered_counts(trips: DataFrame) -> DataFrame:
    return (
        delivered(trips)
        .groupBy("runner_id")
        .agg(F.count_distinct("order_id").alias("orders_delivered"))
    )


COURIER_SCORECARD_SQL = f"""{DELIVERY_CTES_SQL}, {_ORDER_WAITS_SQL},
ids AS (SELECT runner_id FROM runners UNION SELECT runner_id FROM trips),
deliv AS (SELECT runner_id, count(DISTINCT order_id) AS n FROM trips
          WHERE cancellation IS NULL GROUP BY 1),
rate AS (SELECT runner_id,
                {round_ratio_sql('count(*) FILTER (WHERE cancellation IS NULL) * 100', 'count(*)')}
                    AS p
         FROM trips GROUP BY 1),
pick AS (SELECT runner_id, {round_ratio_sql('sum(wait)', 'count(wait)')} AS m
         FROM waits GROUP BY 1),
pace AS (SELECT runner_id, round_even(avg(duration / NULLIF(CAST(distance AS DOUBLE), 0)), 2) AS v
         FROM trips WHERE cancellation IS NULL GROUP BY 1),
rt AS (SELECT runner_id, count(*) AS c, avg(rating) AS a FROM runner_ratings
       WHERE runner_id IS NOT NULL AND order_id IS NOT NULL AND rating IS NOT NULL
         AND rating <= 5 AND (comments IS NULL OR length(comments) <= 200)
       GROUP BY 1)
SELECT ids.runner_id, r.registration_date, CAST(coalesce(deliv.n, 0) AS BIGINT) AS orders_delivered,
       rate.p AS delivery_percentage, pick.m AS avg_pickup_minutes, pace.v AS avg_pace,
       CAST(coalesce(rt.c, 0) AS BIGINT) AS ratings, rt.a AS avg_rating
FROM ids LEFT JOIN runners r USING (runner_id) LEFT JOIN deliv USING (runner_id)
LEFT JOIN rate USING (runner_id) LEFT JOIN pick USING (runner_id)
LEFT JOIN pace USING (runner_id) LEFT JOIN rt USING (runner_id)
"""


# --- jobs over a folder of feeds -----------------------------------------------------------


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return clean_items(Feeds(spark, folder).customer_orders)


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return clean_trips(Feeds(spark, folder).runner_orders)


def run_weekly_courier_signups(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_courier_signups(Feeds(spark, folder).runners)


def run_courier_pickup_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return courier_pickup_minutes(_items(spark, folder), _trips(spark, folder))


def run_order_prep_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return order_prep_minutes(_items(spark, folder), _trips(spark, folder))


def run_prep_minutes_by_size(spark: SparkSession, folder: str) -> DataFrame:
    return prep_minutes_by_size(_items(spark, folder), _trips(spark, folder))


def run_approx_pickup_wait_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_pickup_wait_quantiles(_items(spark, folder), _trips(spark, folder))


def run_customer_avg_distance(spark: SparkSession, folder: str) -> DataFrame:
    return customer_avg_distance(_items(spark, folder), _trips(spark, folder))


def run_delivery_duration_range(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_duration_range(_trips(spark, folder))


def run_delivery_pace(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_pace(_items(spark, folder), _trips(spark, folder))


def run_courier_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    return courier_trip_count(_trips(spark, folder))


def run_courier_trip_averages(spark: SparkSession, folder: str) -> DataFrame:
    return courier_trip_averages(_trips(spark, folder))


def run_courier_avg_pace(spark: SparkSession, folder: str) -> DataFrame:
    return courier_avg_pace(_trips(spark, folder))


def run_courier_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return courier_success_rate(_trips(spark, folder))


def run_delivery_speed_kmh(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_speed_kmh(_trips(spark, folder))


def run_delivery_duration_fit(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_duration_fit(_trips(spark, folder))


def run_cancellation_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_breakdown(_trips(spark, folder))


def run_sampled_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    return sampled_order_audit(trip_outcomes(Feeds(spark, folder).runner_orders, "runner_id"))


def run_courier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    accepted, _ = validate_ratings(feeds.runner_ratings)
    return courier_scorecard(feeds.runners, _items(spark, folder), _trips(spark, folder), accepted)


# --- time to door -------------------------------------------------------------------------


def daily_time_to_door(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Per day of order: delivered orders with a known time to door, its mean and its longest.

    Time to door is the whole minutes from order to pickup plus the trip's
    duration; orders missing either part are left out.
    """
    sizes = order_sizes(items).select("order_id", "order_time")
    door = (
        delivered(trips)
        .join(sizes, "order_id")
        .select(
            F.to_date("order_time").alias("order_date"),
            (whole_minutes(F.col("order_time"), F.col("pickup_time")) + F.col("duration")).alias(
                "minutes"
            ),
        )
        .where(F.col("minutes").isNotNull())
    )
    return door.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("minutes").alias("avg_minutes"),
        F.max("minutes").cast("bigint").alias("max_minutes"),
    )


DAILY_TIME_TO_DOOR_SQL = f"""{DELIVERY_CTES_SQL},
o AS (SELECT order_id, min(order_time) AS order_time FROM items GROUP BY order_id),
d AS (SELECT CAST(o.order_time AS DATE) AS order_date,
             {whole_minutes_sql('o.order_time', 't.pickup_time')} + t.duration AS minutes
      FROM trips t JOIN o USING (order_id) WHERE t.cancellation IS NULL)
SELECT order_date, CAST(count(*) AS BIGINT) AS orders, avg(minutes) AS avg_minutes,
       CAST(max(minutes) AS BIGINT) AS max_minutes
FROM d WHERE minutes IS NOT NULL GROUP BY order_date
"""


def run_daily_time_to_door(spark: SparkSession, folder: str) -> DataFrame:
    return daily_time_to_door(_items(spark, folder), _trips(spark, folder))


# --- hourly load ---------------------------------------------------------------------------


def courier_hourly_load(trips: DataFrame) -> DataFrame:
    """Per courier and clock hour: delivery trips on the road and their minutes in that hour.

    A delivered trip with a pickup time and a duration is on the road from
    pickup to pickup plus duration. Each trip is expanded into the few clock
    hours it overlaps (an interval join against hour buckets, done inside the
    row), then counted per (courier, hour); hours with no overlap have no row.
    """
    on_road = delivered(trips).where(
        F.col("pickup_time").isNotNull() & F.col("duration").isNotNull()
    ).select(
        "runner_id",
        epoch_seconds(F.col("pickup_time")).alias("s"),
        (epoch_seconds(F.col("pickup_time")) + F.col("duration") * 60).alias("e"),
    )
    hour = F.col("hour")
    overlap = F.least(F.col("e"), (hour + 1) * 3600) - F.greatest(F.col("s"), hour * 3600)
    per_hour = (
        on_road.withColumn(
            "hour",
            F.explode(
                F.sequence(
                    ((F.col("s") - F.col("s") % 3600) / 3600).cast("bigint"),
                    ((F.col("e") - F.col("e") % 3600) / 3600).cast("bigint"),
                )
            ),
        )
        .withColumn("overlap", overlap)
        .where(F.col("overlap") > 0)
    )
    return per_hour.groupBy("runner_id", "hour").agg(
        F.count(F.lit(1)).alias("trips"), (F.sum("overlap") / 60.0).alias("busy_minutes")
    ).select(
        "runner_id",
        from_epoch_seconds(F.col("hour") * 3600).alias("hour_start"),
        "trips",
        "busy_minutes",
    )


_ON_ROAD_SQL = """
t AS (SELECT runner_id, epoch_us(pickup_time) // 1000000 AS s,
             epoch_us(pickup_time) // 1000000 + duration * 60 AS e
      FROM trips
      WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration IS NOT NULL),
h AS (SELECT runner_id, s, e, unnest(range(s // 3600, e // 3600 + 1)) AS hr FROM t),
o AS (SELECT runner_id, hr, make_timestamp(CAST(hr * 3600 * 1000000 AS BIGINT)) AS hour_start,
             least(e, (hr + 1) * 3600) - greatest(s, hr * 3600) AS overlap
      FROM h)"""

COURIER_HOURLY_LOAD_SQL = f"""{DELIVERY_CTES_SQL}, {_ON_ROAD_SQL.strip()}
SELECT runner_id, hour_start, CAST(count(*) AS BIGINT) AS trips, sum(overlap) / 60.0 AS busy_minutes
FROM o WHERE overlap > 0 GROUP BY runner_id, hour_start
"""


def run_courier_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    return courier_hourly_load(_trips(spark, folder))


def courier_shift_coverage(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Per weekday and hour of day: courier hours on the road against orders placed.

    Courier hours are the busy minutes of courier_hourly_load over 60; orders are
    distinct orders placed in that weekday and hour (orders without a time are
    left out). orders_per_courier_hour is NULL where no courier was on the road.
    """
    # Whole seconds add up to the same hours in any order of rows.
    busy_seconds = F.round(F.col("busy_minutes") * 60).cast("bigint")
    load = courier_hourly_load(trips).groupBy(
        F.date_format("hour_start", "EEEE").alias("day_of_week"),
        F.hour("hour_start").alias("hour_of_day"),
    ).agg((F.sum(busy_seconds) / 60.0 / 60.0).alias("courier_hours"))
    placed = (
        items.where(F.col("order_time").isNotNull())
        .select("order_id", "order_time")
        .distinct()
        .groupBy(
            F.date_format("order_time", "EEEE").alias("day_of_week"),
            F.hour("order_time").alias("hour_of_day"),
        )
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    both = placed.join(load, ["day_of_week", "hour_of_day"], "full")
    return both.select(
        "day_of_week",
        "hour_of_day",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("courier_hours", F.lit(0.0)).alias("courier_hours"),
        F.try_divide(F.coalesce("orders", F.lit(0)), F.col("courier_hours")).alias(
            "orders_per_courier_hour"
        ),
    )


def run_courier_shift_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return courier_shift_coverage(_items(spark, folder), _trips(spark, folder))


# --- idle gaps -----------------------------------------------------------------------------


def courier_idle_gaps(trips: DataFrame) -> DataFrame:
    """Per courier: gaps between the end of one delivery and the next pickup on the same day.

    Delivered trips with a pickup time and a duration are taken in pickup order
    (order id breaks ties) within each (courier, day); a gap is the next pickup
    minus the previous trip's end (pickup plus duration). Negative gaps are
    pickups made before the previous delivery ended. Windows run per (courier,
    day), so no task holds all trips of a courier.
    """
    timed = delivered(trips).where(
        F.col("pickup_time").isNotNull() & F.col("duration").isNotNull()
    ).select(
        "runner_id",
        "order_id",
        F.to_date("pickup_time").alias("day"),
        epoch_seconds(F.col("pickup_time")).alias("s"),
        (epoch_seconds(F.col("pickup_time")) + F.col("duration") * 60).alias("e"),
    )
    in_day = Window.partitionBy("runner_id", "day").orderBy("s", "order_id")
    gaps = timed.withColumn("gap", F.col("s") - F.lag("e").over(in_day)).where(
        F.col("gap").isNotNull()
    )
    return gaps.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        (F.avg("gap") / 60.0).alias("avg_idle_minutes"),
        F.count_if(F.col("gap") < 0).cast("bigint").alias("overlapping"),
    )


COURIER_IDLE_GAPS_SQL = f"""{DELIVERY_CTES_SQL},
t AS (SELECT runner_id, order_id, CAST(pickup_time AS DATE) AS day,
             epoch_us(pickup_time) // 1000000 AS s,
             epoch_us(pickup_time) // 1000000 + duration * 60 AS e
      FROM trips
      WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration IS NOT NULL),
g AS (SELECT runner_id, s - lag(e) OVER (PARTITION BY runner_id, day ORDER BY s, order_id) AS gap
      FROM t)
SELECT runner_id, CAST(count(*) AS BIGINT) AS gaps, avg(gap) / 60.0 AS avg_idle_minutes,
       CAST(count(*) FILTER (WHERE gap < 0) AS BIGINT) AS overlapping
FROM g WHERE gap IS NOT NULL GROUP BY runner_id
"""


def run_courier_idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return courier_idle_gaps(_trips(spark, folder))


# --- rating trend --------------------------------------------------------------------------


def courier_rating_trend(accepted_ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Accepted ratings per courier and week of the rated order, with their mean.

    A rating has no time of its own, so it takes the week (starting Monday) of
    its order's time; ratings of orders without items or without a time are
    left out.
    """
    order_time = items.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    rated = accepted_ratings.join(order_time, "order_id").where(F.col("order_time").isNotNull())
    return rated.groupBy(
        "runner_id", F.date_trunc("week", "order_time").cast("date").alias("week_start")
    ).agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))


COURIER_RATING_TREND_SQL = f"""{DELIVERY_CTES_SQL},
o AS (SELECT order_id, min(order_time) AS order_time FROM items GROUP BY order_id),
r AS (SELECT * FROM runner_ratings
      WHERE runner_id IS NOT NULL AND order_id IS NOT NULL AND rating IS NOT NULL
        AND rating <= 5 AND (comments IS NULL OR length(comments) <= 200))
SELECT r.runner_id, CAST(date_trunc('week', o.order_time) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS ratings, avg(r.rating) AS avg_rating
FROM r JOIN o USING (order_id) WHERE o.order_time IS NOT NULL
GROUP BY 1, 2
"""


def run_courier_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    accepted, _ = validate_ratings(Feeds(spark, folder).runner_ratings)
    return courier_rating_trend(accepted, _items(spark, folder))


def rating_comment_words(accepted_ratings: DataFrame) -> DataFrame:
    """Each word of the rating comments, with the ratings whose comment has it and their mean.

    A word counts once per comment. Words are lower-cased but keep their accents.
    """
    found = F.regexp_extract_all("comments", F.lit(COMMENT_WORD), F.lit(0))
    words = F.array_distinct(F.transform(found, lambda w: F.lower(w)))
    return (
        accepted_ratings.select(F.explode(words).alias("word"), "rating")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    )


RATING_COMMENT_WORDS_SQL = f"""
WITH a AS ({VALIDATED_RATINGS_STRICT_SQL}),
w AS (SELECT unnest(list_distinct(list_transform(regexp_extract_all(comments, '{COMMENT_WORD}'), lambda x: lower(x)))) AS word,
             rating FROM a WHERE comments IS NOT NULL)
SELECT word, count(*) AS ratings, avg(rating) AS avg_rating FROM w GROUP BY word
"""


def run_rating_comment_words(spark: SparkSession, folder: str) -> DataFrame:
    accepted, _ = validate_ratings(Feeds(spark, folder).runner_ratings, strict=True)
    return rating_comment_words(accepted)



COURIER_SHIFT_COVERAGE_SQL = f"""{DELIVERY_CTES_SQL}, {_ON_ROAD_SQL.strip()},
load AS (SELECT dayname(hour_start) AS day_of_week, CAST(hour(hour_start) AS INTEGER) AS hour_of_day,
                sum(overlap) / 60.0 / 60.0 AS courier_hours
         FROM o WHERE overlap > 0 GROUP BY 1, 2),
placed AS (SELECT dayname(order_time) AS day_of_week, CAST(hour(order_time) AS INTEGER) AS hour_of_day,
                  count(*) AS orders
           FROM (SELECT DISTINCT order_id, order_time FROM items WHERE order_time IS NOT NULL)
           GROUP BY 1, 2)
SELECT coalesce(p.day_of_week, l.day_of_week) AS day_of_week,
       coalesce(p.hour_of_day, l.hour_of_day) AS hour_of_day,
       CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
       coalesce(l.courier_hours, 0.0) AS courier_hours,
       coalesce(p.orders, 0) / NULLIF(l.courier_hours, 0) AS orders_per_courier_hour
FROM placed p FULL JOIN load l ON p.day_of_week = l.day_of_week AND p.hour_of_day = l.hour_of_day
"""
