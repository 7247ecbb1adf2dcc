"""Revenue, ratings summary and daily operations reports.

Prices are a parameter (a price per pizza id), applied as a CASE expression so
the lookup stays inside generated code. Items are reduced to one row per order
before they meet trips, so each join carries orders, not pizzas.
"""

from __future__ import annotations

from collections.abc import Mapping
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.numbers import round_ratio, to_hundredths
from tavola.functions.text import list_entry_count
from tavola.functions.times import hms_text
from tavola.plans.cleaning import (
    DELIVERY_CTES_SQL,
    ITEMS_CTE_SQL,
    ITEMS_WITH_IDS_CTE_SQL,
    clean_items,
    clean_order_items,
    clean_trips,
    delivered,
    trip_outcomes,
    validate_ratings,
)
from tavola.plans.ingredients import per_item_weights_sql, with_portions, with_recipe
from tavola.plans.orders import delivered_items, order_sizes
from tavola.plans.sql_text import hundredths_sql, round_ratio_sql
from tavola.sources.feeds import Feeds
from tavola.sources.tables import store_for

LIST_PRICES = {1: 12, 2: 10, 3: 14, 4: 9}  # price per pizza id; other pizzas are unpriced
COURIER_PAY_PER_KM = "0.30"  # courier pay per km travelled, exact decimal


def price_of(pizza_id: Column, prices: Mapping[int, int] = LIST_PRICES) -> Column:
    """The list price of a pizza id, NULL for unpriced pizzas."""
    cases = [(pizza_id == pid, F.lit(p)) for pid, p in prices.items()]
    first, *rest = cases
    expr = F.when(*first)
    for cond, value in rest:
        expr = expr.when(cond, value)
    return expr


def price_sql(col: str = "pizza_id", prices: Mapping[int, int] = LIST_PRICES) -> str:
    whens = " ".join(f"WHEN {pid} THEN {p}" for pid, p in prices.items())
    return f"CASE {col} {whens} END"


def _known(items: DataFrame, names: DataFrame) -> DataFrame:
    return items.join(names.select("pizza_id"), "pizza_id", "left_semi")


def _pay(distance: Column) -> Column:
    return F.lit(COURIER_PAY_PER_KM).cast("decimal(3,2)") * distance


# --- revenue -------------------------------------------------------------------------------


def gross_revenue(
    items: DataFrame,
    names: DataFrame,
    trips: DataFrame | None = None,
    prices: Mapping[int, int] = LIST_PRICES,
) -> DataFrame:
    """Sum of list prices over items of known pizzas; with ``trips``, delivered items only."""
    known = _known(items, names)
    if trips is not None:
        known = delivered_items(known, trips)
    return known.agg(F.sum(price_of(F.col("pizza_id"), prices)).cast("bigint").alias("money_made"))


_KNOWN_ITEMS_SQL = "FROM items WHERE pizza_id IN (SELECT pizza_id FROM pizza_names)"
_DELIVERED_SQL = " AND order_id IN (SELECT order_id FROM trips WHERE cancellation IS NULL)"

GROSS_REVENUE_SQL = f"""WITH {ITEMS_CTE_SQL}
SELECT CAST(sum({price_sql()}) AS BIGINT) AS money_made {_KNOWN_ITEMS_SQL}
"""
GROSS_REVENUE_DELIVERED_SQL = f"""{DELIVERY_CTES_SQL}
SELECT CAST(sum({price_sql()}) AS BIGINT) AS money_made {_KNOWN_ITEMS_SQL}{_DELIVERED_SQL}
"""


def revenue_with_extras(
    items: DataFrame,
    names: DataFrame,
    trips: DataFrame | None = None,
    prices: Mapping[int, int] = LIST_PRICES,
) -> DataFrame:
    """List prices plus one unit per listed extra (repeats and unknown ids included)."""
    known = _known(items, names)
    if trips is not None:
        known = delivered_items(known, trips)
    return known.agg(
        (
            F.coalesce(F.sum(price_of(F.col("pizza_id"), prices)), F.lit(0))
            + F.coalesce(F.sum(list_entry_count("extras")), F.lit(0))
        ).cast("bigint").alias("money_made")
    )


_EXTRAS_SQL = "coalesce(len(string_split(extras, ',')), 0)"
REVENUE_WITH_EXTRAS_SQL = f"""WITH {ITEMS_CTE_SQL}
SELECT CAST(coalesce(sum({price_sql()}), 0) + coalesce(sum({_EXTRAS_SQL}), 0) AS BIGINT)
           AS money_made {_KNOWN_ITEMS_SQL}
"""
REVENUE_WITH_EXTRAS_DELIVERED_SQL = f"""{DELIVERY_CTES_SQL}
SELECT CAST(coalesce(sum({price_sql()}), 0) + coalesce(sum({_EXTRAS_SQL}), 0) AS BIGINT)
           AS money_made {_KNOWN_ITEMS_SQL}{_DELIVERED_SQL}
"""


def order_revenue(items: DataFrame, names: DataFrame, prices=LIST_PRICES) -> DataFrame:
    """Orders with at least one item of a known pizza, with the sum of their prices."""
    return (
        _known(items, names)
        .groupBy("order_id")
        .agg(F.sum(price_of(F.col("pizza_id"), prices)).alias("revenue"))
    )


def _money(c: Column) -> Column:
    """Round half away from zero to 2 places, as decimal(38,2)."""
    return F.round(c, 2).cast("decimal(38,2)")


def net_revenue(
    items: DataFrame, names: DataFrame, trips: DataFrame, prices=LIST_PRICES, by_courier: bool = False
) -> DataFrame:
    """Revenue of delivered orders less courier pay per km."""
    orders = order_revenue(items, names, prices).join(
        delivered(trips).select("order_id", "runner_id", "distance"), "order_id"
    )
    keys = ["runner_id"] if by_courier else []
    aggs = [
        _money(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)")
            - F.coalesce(F.sum(_pay(F.col("distance"))), F.lit(0))
        ).alias("money_made")
    ]
    if by_courier:
        aggs.insert(0, F.count(F.lit(1)).alias("orders"))
    return orders.groupBy(*keys).agg(*aggs)


_ORDER_REVENUE_SQL = f"""
orev AS (SELECT order_id, sum({price_sql()}) AS revenue {_KNOWN_ITEMS_SQL} GROUP BY order_id)"""

NET_REVENUE_SQL = f"""{DELIVERY_CTES_SQL}, {_ORDER_REVENUE_SQL.strip()}
SELECT CAST(round(coalesce(sum(o.revenue), 0) - coalesce(sum({COURIER_PAY_PER_KM} * t.distance), 0), 2)
            AS DECIMAL(38,2)) AS money_made
FROM orev o JOIN trips t USING (order_id) WHERE t.cancellation IS NULL
"""

NET_REVENUE_BY_COURIER_SQL = f"""{DELIVERY_CTES_SQL}, {_ORDER_REVENUE_SQL.strip()}
SELECT t.runner_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(round(coalesce(sum(o.revenue), 0) - coalesce(sum({COURIER_PAY_PER_KM} * t.distance), 0), 2)
            AS DECIMAL(38,2)) AS money_made
FROM orev o JOIN trips t USING (order_id) WHERE t.cancellation IS NULL
GROUP BY t.runner_id
"""


def net_revenue_as_published(
    items: DataFrame, names: DataFrame, trips: DataFrame, prices=LIST_PRICES
) -> DataFrame:
    """Revenue less courier pay summed over every (order, trip) pair with different order ids.

    That sum is computed in linear time: an order's revenue counts once per
    trip of another order (all trips minus its own), and a trip's pay once per
    order other than its own (all orders minus one when its order has items).
    """
    orders = order_revenue(items, names, prices)
    paired = trips.select("order_id", _pay(F.col("distance")).alias("pay")).join(orders.withColumn("is_order", F.lit(True)), "order_id", "left")

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,4)").alias(name)

    of_trips = paired.agg(
        total(F.lit(1), "T"), total(F.col("pay"), "C"), total(F.col("revenue"), "Pn"), total(F.when(F.col("is_order"), F.col("pay")), "Cm")
    )
    of_orders = orders.agg(total(F.lit(1), "O"), total(F.col("revenue"), "P"))
    both = of_trips.unionByName(of_orders, allowMissingColumns=True)  # two rows, with other columns filled
    totals = both.agg(*(F.max(c).alias(c) for c in both.columns))
    money = (F.col("T") * F.col("P") - F.col("Pn")) - (F.col("O") * F.col("C") - F.col("Cm"))
    return totals.select(_money(money).alias("money_made"))


NET_REVENUE_AS_PUBLISHED_SQL = f"""{DELIVERY_CTES_SQL}, {_ORDER_REVENUE_SQL.strip()},
n_trips AS (SELECT count(*) AS t FROM trips),
n_orders AS (SELECT count(*) AS o FROM orev),
order_side AS (
    SELECT sum(o.revenue * ((SELECT t FROM n_trips)
                            - (SELECT count(*) FROM trips t WHERE t.order_id = o.order_id))) AS v
    FROM orev o),
trip_side AS (
    SELECT sum({COURIER_PAY_PER_KM} * t.distance
               * ((SELECT o FROM n_orders)
                  - (SELECT count(*) FROM orev o WHERE o.order_id = t.order_id))) AS v
    FROM trips t)
SELECT CAST(round(CAST(coalesce((SELECT v FROM order_side), 0) AS DECIMAL(38,4))
                  - coalesce((SELECT v FROM trip_side), 0), 2) AS DECIMAL(38,2)) AS money_made
"""


def monthly_revenue_by_pizza(
    items: DataFrame, names: DataFrame, trips: DataFrame, prices=LIST_PRICES
) -> DataFrame:
    """Per month and pizza: items ordered, items delivered and delivered revenue.

    Items meet the deliveries with their month and pizza id alone and are counted
    at once; names and prices join the few counts.
    """
    delivered_ids = delivered(trips).select("order_id").distinct().withColumn("delivered", F.lit(True))
    counts = (
        items.where(F.col("order_time").isNotNull() & F.col("pizza_id").isNotNull())
        .select("order_id", "pizza_id", F.trunc(F.to_date("order_time"), "month").alias("month"))
        .join(delivered_ids, "order_id", "left")
        .groupBy("month", "pizza_id")
        .agg(F.count(F.lit(1)).alias("ordered"), F.count("delivered").alias("delivered"))
        .withColumn("price", price_of(F.col("pizza_id"), prices))
    )
    return counts.join(names, "pizza_id").groupBy("month", "pizza_name").agg(
        F.sum("ordered").alias("pizzas_ordered"),
        F.sum("delivered").alias("pizzas_delivered"),
        F.sum(F.col("price") * F.col("delivered")).cast("bigint").alias("revenue"),
    )


MONTHLY_REVENUE_BY_PIZZA_SQL = f"""{DELIVERY_CTES_SQL},
d AS (SELECT DISTINCT order_id FROM trips WHERE cancellation IS NULL),
r AS (SELECT CAST(date_trunc('month', i.order_time) AS DATE) AS month, n.pizza_name,
             d.order_id IS NOT NULL AS delivered, {price_sql('i.pizza_id')} AS price
      FROM items i JOIN pizza_names n USING (pizza_id) LEFT JOIN d USING (order_id)
      WHERE i.order_time IS NOT NULL)
SELECT month, pizza_name, CAST(count(*) AS BIGINT) AS pizzas_ordered,
       CAST(count(*) FILTER (WHERE delivered) AS BIGINT) AS pizzas_delivered,
       CAST(CASE WHEN max(price) IS NULL THEN NULL
                 ELSE coalesce(sum(price) FILTER (WHERE delivered), 0) END AS BIGINT) AS revenue
FROM r GROUP BY month, pizza_name
"""


def daily_operations_report(
    items: DataFrame, names: DataFrame, trips: DataFrame, prices=LIST_PRICES
) -> DataFrame:
    """Per day of order: orders, pizzas, delivered and cancelled orders, revenue, mean duration."""
    known_ids = names.select("pizza_id").distinct().withColumn("known", F.lit(True))
    price = F.when(F.col("known"), price_of(F.col("pizza_id"), prices))
    per_order_day = (
        items.where(F.col("order_time").isNotNull())
        .join(known_ids, "pizza_id", "left")
        .groupBy("order_id", F.to_date("order_time").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("pizzas"), F.sum(price).alias("revenue"))
    )
    trip = trips.select("order_id", "cancellation", "duration", F.lit(True).alias("has_trip"))
    is_delivered = F.col("has_trip").isNotNull() & F.col("cancellation").isNull()
    return (
        per_order_day.join(trip, "order_id", "left")
        .withColumn("is_delivered", is_delivered)
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("pizzas").cast("bigint").alias("pizzas"),
            F.count_if("is_delivered").cast("bigint").alias("delivered_orders"),
            F.count_if(F.col("cancellation").isNotNull()).cast("bigint").alias("cancelled_orders"),
            F.coalesce(F.sum(F.when(F.col("is_delivered"), F.col("revenue"))), F.lit(0))
            .cast("bigint")
            .alias("revenue"),
            F.avg(F.when(F.col("is_delivered"), F.col("duration"))).alias("avg_duration"),
        )
    )


DAILY_OPERATIONS_REPORT_SQL = f"""{DELIVERY_CTES_SQL},
od AS (SELECT order_id, CAST(order_time AS DATE) AS order_date, count(*) AS pizzas,
              sum(CASE WHEN pizza_id IN (SELECT pizza_id FROM pizza_names)
                       THEN {price_sql()} END) AS revenue
       FROM items WHERE order_time IS NOT NULL GROUP BY 1, 2),
j AS (SELECT od.*, t.order_id IS NOT NULL AS has_trip, t.cancellation, t.duration
      FROM od LEFT JOIN trips t USING (order_id))
SELECT order_date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(pizzas) AS BIGINT) AS pizzas,
       CAST(count(*) FILTER (WHERE has_trip AND cancellation IS NULL) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE cancellation IS NOT NULL) AS BIGINT) AS cancelled_orders,
       CAST(coalesce(sum(revenue) FILTER (WHERE has_trip AND cancellation IS NULL), 0) AS BIGINT)
           AS revenue,
       avg(duration) FILTER (WHERE has_trip AND cancellation IS NULL) AS avg_duration
FROM j GROUP BY order_date
"""


# --- delivery summary ----------------------------------------------------------------------


def delivery_summary(accepted_ratings: DataFrame, items: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per distinct accepted (order, courier, rating) of a delivered order with items."""
    rated = accepted_ratings.select("order_id", "runner_id", "rating").distinct()
    trip = delivered(trips).select("order_id", "pickup_time", "distance", "duration")
    j = rated.join(order_sizes(items), "order_id").join(trip, "order_id")
    speed = round_ratio(to_hundredths(F.col("distance")), F.col("duration") * 100, 2, half_even=True)
    return j.select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        hms_text(F.col("order_time"), F.col("pickup_time")).alias("time_between_order_and_pickup"),
        "duration",
        speed.alias("average_speed"),
        F.col("num_pizzas").alias("total_number_pizzas"),
    )


def _hms_sql(start: str, end: str) -> str:
    s = f"((epoch_us({end}) - epoch_us({start})) // 1000000)"
    a = f"abs({s})"
    return (
        f"CASE WHEN {s} IS NULL THEN NULL ELSE "
        f"(CASE WHEN {s} < 0 THEN '-' ELSE '' END) || lpad(CAST(CAST({a} // 3600 AS BIGINT) AS VARCHAR), 2, '0')"
        f" || ':' || lpad(CAST(CAST(({a} % 3600) // 60 AS BIGINT) AS VARCHAR), 2, '0')"
        f" || ':' || lpad(CAST(CAST({a} % 60 AS BIGINT) AS VARCHAR), 2, '0') || '.000000' END"
    )


DELIVERY_SUMMARY_SQL = f"""{DELIVERY_CTES_SQL},
rated AS (SELECT DISTINCT order_id, runner_id, rating FROM runner_ratings
          WHERE runner_id IS NOT NULL AND order_id IS NOT NULL AND rating IS NOT NULL
            AND rating <= 5 AND (comments IS NULL OR length(comments) <= 200)),
o AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time,
             count(*) AS n FROM items GROUP BY order_id)
SELECT o.customer_id, r.order_id, r.runner_id, r.rating, o.order_time, t.pickup_time,
       {_hms_sql('o.order_time', 't.pickup_time')} AS time_between_order_and_pickup,
       t.duration,
       {round_ratio_sql(hundredths_sql('t.distance'), 't.duration * 100', 2, half_even=True)}
           AS average_speed,
       CAST(o.n AS BIGINT) AS total_number_pizzas
FROM rated r JOIN o USING (order_id) JOIN trips t USING (order_id)
WHERE t.cancellation IS NULL
"""


# --- topping cost --------------------------------------------------------------------------


def topping_cost_of_goods(
    items: DataFrame,
    names: DataFrame,
    recipes: DataFrame,
    toppings: DataFrame,
    costs: DataFrame,
    trips: DataFrame,
    prices: Mapping[int, int] = LIST_PRICES,
) -> DataFrame:
    """What the toppings of each delivered pizza cost, and what its list price leaves.

    Portions without a known cost add nothing and are counted. The price list is
    small and travels with each pizza of the catalogue as a map, so every item is
    costed within its own row.
    """
    known_costs = toppings.select("topping_id").join(costs, "topping_id", "left")
    entries = F.collect_list(F.struct(F.col("topping_id").cast("int"), F.col("cost_cents").cast("bigint")))
    pizzas = with_recipe(names, recipes).withColumn("costs", known_costs.agg(F.map_from_entries(entries)).scalar())
    known = F.array_intersect(F.concat("once", "twice"), F.map_keys("costs"))
    doubled = F.array_intersect("twice", F.map_keys("costs"))
    cents = F.transform(F.concat(known, doubled), lambda t: F.col("costs")[t])
    costed = with_portions(delivered_items(items, trips).join(pizzas, "pizza_id")).select(
        "id", "order_id", "pizza_name", price_of(F.col("pizza_id"), prices).cast("bigint").alias("price"), cents.alias("cents")
    )
    total = F.aggregate("cents", F.lit(0).cast("bigint"), lambda sum_, c: sum_ + F.coalesce(c, F.lit(0)))
    cost = (total.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,2)")
    return costed.select(
        "id",
        "order_id",
        "pizza_name",
        "price",
        cost.alias("topping_cost"),
        (F.size("cents") - F.size(F.array_compact("cents"))).cast("bigint").alias("uncosted_portions"),
        (F.col("price").cast("decimal(20,2)") - cost).cast("decimal(38,2)").alias("margin"),
    )


def margin_by_pizza(costed_items: DataFrame) -> DataFrame:
    """Pizzas, revenue, topping cost and margin per pizza name."""
    return costed_items.groupBy("pizza_name").agg(
        F.count(F.lit(1)).alias("pizzas"),
        *(F.sum(c).alias(name) for c, name in (("price", "revenue"), ("topping_cost", "topping_cost"), ("margin", "margin"))),
    )


TOPPING_COST_OF_GOODS_SQL = f"""{DELIVERY_CTES_SQL}, {ITEMS_WITH_IDS_CTE_SQL.strip()},
d AS (SELECT i.id AS rid, i.*, n.pizza_name FROM items_id i JOIN pizza_names n USING (pizza_id)
      WHERE i.order_id IN (SELECT order_id FROM trips WHERE cancellation IS NULL)),
w AS (SELECT DISTINCT * FROM ({per_item_weights_sql('d')})),
nets AS (SELECT rid, topping_id, sum(w) AS net FROM w JOIN pizza_toppings USING (topping_id)
         GROUP BY 1, 2 HAVING sum(w) > 0),
c AS (SELECT rid, coalesce(sum(net * cost_cents), 0) AS cents,
             coalesce(sum(net) FILTER (WHERE cost_cents IS NULL), 0) AS uncosted
      FROM nets LEFT JOIN topping_costs USING (topping_id) GROUP BY rid),
p AS (SELECT d.*, CAST({price_sql()} AS BIGINT) AS price,
             CAST(coalesce(cents, 0) AS DECIMAL(18,2)) * 0.01 AS cost, coalesce(uncosted, 0) AS uncosted
      FROM d LEFT JOIN c USING (rid))
SELECT id, order_id, pizza_name, price, cost AS topping_cost,
       CAST(uncosted AS BIGINT) AS uncosted_portions, price - cost AS margin FROM p
"""


# --- jobs over a folder of feeds -----------------------------------------------------------


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return clean_items(Feeds(spark, folder).customer_orders)


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return clean_trips(Feeds(spark, folder).runner_orders)


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return trip_outcomes(Feeds(spark, folder).runner_orders)


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).pizza_names


def run_gross_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return gross_revenue(_items(spark, folder), _names(spark, folder))


def run_gross_revenue_delivered(spark: SparkSession, folder: str) -> DataFrame:
    return gross_revenue(_items(spark, folder), _names(spark, folder), _outcomes(spark, folder))


def run_revenue_with_extras(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_with_extras(_items(spark, folder), _names(spark, folder))


def run_revenue_with_extras_delivered(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_with_extras(_items(spark, folder), _names(spark, folder), _outcomes(spark, folder))


def run_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return net_revenue(_items(spark, folder), _names(spark, folder), _trips(spark, folder))


def run_net_revenue_by_courier(spark: SparkSession, folder: str) -> DataFrame:
    return net_revenue(
        _items(spark, folder), _names(spark, folder), _trips(spark, folder), by_courier=True
    )


def run_net_revenue_as_published(spark: SparkSession, folder: str) -> DataFrame:
    return net_revenue_as_published(_items(spark, folder), _names(spark, folder), _trips(spark, folder))


def run_monthly_revenue_by_pizza(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue_by_pizza(_items(spark, folder), _names(spark, folder), _outcomes(spark, folder))


def run_daily_operations_report(spark: SparkSession, folder: str) -> DataFrame:
    return daily_operations_report(_items(spark, folder), _names(spark, folder), _trips(spark, folder))


def run_topping_cost_of_goods(spark: SparkSession, folder: str) -> DataFrame:
    """Cost every delivered pizza; the totals per pizza are kept as the ``margin_by_pizza`` table."""
    f, store = Feeds(spark, folder), store_for(spark)
    costed = topping_cost_of_goods(
        clean_order_items(f.customer_orders),
        f.pizza_names,
        f.pizza_recipes,
        f.pizza_toppings,
        f.topping_costs,
        _outcomes(spark, folder),
    )
    stored = store.write("topping_costs_of_items", costed)
    store.write("margin_by_pizza", margin_by_pizza(stored))
    return stored


def run_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the summary, store it and register it as the ``delivery_summary`` view."""
    accepted, _ = validate_ratings(Feeds(spark, folder).runner_ratings)
    summary = delivery_summary(accepted, _items(spark, folder), _trips(spark, folder))
    stored = store_for(spark).write("delivery_summary", summary)
    stored.createOrReplaceTempView("delivery_summary")
    return stored
