"""Forecasts: what customers will buy next, how much stock the kitchen will need, and when an order will arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.times import elapsed_micros
from tavola.plans.cleaning import clean_items, clean_trips, trip_outcomes
from tavola.plans.ingredients import weekly_ingredient_demand
from tavola.sources.feeds import Feeds
from tavola.sources.tables import store_for

# --- menu recommendations ------------------------------------------------------------------

RECOMMENDATIONS_FROM = dt.date(2025, 7, 1)
RECOMMENDATIONS = 5
# Common buyers that two products need before what they have in common counts half.
SETTLED_BUYERS = 200


def menu_recommendations(sales: DataFrame, menu: DataFrame, cutoff: dt.date = RECOMMENDATIONS_FROM, k: int = RECOMMENDATIONS) -> DataFrame:
    """The ``k`` menu products that each customer is most likely to buy next: (customer_id, rank, product_id).

    A product the customer has not bought yet scores by how much of it is sold,
    times how much more often than by chance its buyers also bought what the
    customer did. Pairs with few common buyers hardly count, so without such
    habits the best sellers come first. Only sales before ``cutoff`` are used.
    Each customer is one row with their products; the menu is small, and what is
    known about its products is one value that those rows share.
    """
    past = sales.where(F.col("order_date") < F.lit(cutoff)).join(menu.select("product_id").distinct(), "product_id", "left_semi")
    bought = past.groupBy("customer_id", "product_id").agg(F.count("*").alias("sold"))
    baskets = bought.groupBy("customer_id").agg(F.collect_set("product_id").alias("basket"))
    products = menu.select("product_id").distinct().join(bought.groupBy("product_id").agg(F.sum("sold").alias("sold"), F.count("*").alias("buyers")), "product_id", "left")

    # Buyers of both products, against what chance would bring together.
    shapes = baskets.groupBy(F.array_sort("basket").alias("basket")).agg(F.count("*").alias("customers"))
    pairs = shapes.select("basket", "customers", F.explode("basket").alias("one")).select("one", "customers", F.explode("basket").alias("other"))
    both = pairs.where("one != other").groupBy("one", "other").agg(F.sum("customers").alias("both"))
    buyers = products.select("product_id", "buyers")
    customers = baskets.agg(F.count("*").alias("customers")).scalar()
    expected = F.col("a.buyers") * F.col("b.buyers") / F.col("customers")
    lift = F.log((F.col("both") + SETTLED_BUYERS) / (expected + SETTLED_BUYERS))
    habits = (
        both.join(buyers.alias("a"), F.col("one") == F.col("a.product_id"))
        .join(buyers.alias("b"), F.col("other") == F.col("b.product_id"))
        .withColumn("customers", customers)
        .groupBy("one")
        .agg(F.map_from_entries(F.collect_list(F.struct("other", lift.alias("lift")))).alias("habits"))
    )
    known = products.join(habits, F.col("product_id") == F.col("one"), "left")
    catalogue = known.agg(F.collect_list(F.struct("product_id", F.coalesce("sold", F.lit(0)).alias("sold"), "habits")).alias("products"))

    def score(product):
        shared = F.transform("basket", lambda other: F.coalesce(F.element_at(product["habits"], other), F.lit(0.0)))
        return F.log1p(product["sold"]) + F.aggregate(shared, F.lit(0.0), lambda total, x: total + x) / F.size("basket")

    open_products = F.filter("products", lambda p: ~F.array_contains("basket", p["product_id"]))
    ranked = F.sort_array(F.transform(open_products, lambda p: F.struct(score(p).alias("score"), (-p["product_id"]).alias("id"))), asc=False)
    best = baskets.withColumn("products", catalogue.scalar()).select("customer_id", F.posexplode(F.slice(ranked, 1, k)).alias("at", "best"))
    return best.select("customer_id", (F.col("at") + 1).alias("rank"), (-F.col("best.id")).alias("product_id"))


# --- ingredient demand ---------------------------------------------------------------------

FORECAST_FROM = dt.date(2025, 12, 1)
FORECAST_WEEKS = 4
# Numbers of past weeks whose mean may serve as the forecast, and the weeks on which they are tried out.
MEMORIES = (2, 4, 8, 13, 26)
TRIED_WEEKS = 12


def ingredient_demand_forecast(demand: DataFrame, cutoff: dt.date = FORECAST_FROM, horizon: int = FORECAST_WEEKS) -> DataFrame:
    """Portions of each topping expected in each of the ``horizon`` weeks from ``cutoff``: (week_start, topping_name, forecast).

    ``demand`` has num_used per week_start and topping_name; weeks without a row
    count as none used. The forecast is the mean of a topping's last weeks. How
    many is chosen per topping: the number that would have done best so far, each
    of the last weeks being forecast ``horizon`` weeks ahead. Only weeks before
    ``cutoff`` are used.
    """
    past = demand.where(F.col("week_start") < F.lit(cutoff))
    span = past.groupBy("topping_name").agg(F.min("week_start").alias("first"))
    last = F.date_sub(F.lit(cutoff), 7)
    weeks = span.select("topping_name", F.explode(F.sequence("first", last, F.expr("interval 7 days"))).alias("week_start"))
    series = weeks.join(past, ["topping_name", "week_start"], "left").select("topping_name", "week_start", F.coalesce("num_used", F.lit(0)).alias("used"))

    in_time = Window.partitionBy("topping_name").orderBy("week_start")
    means = {n: F.avg("used").over(in_time.rowsBetween(1 - n, 0)) for n in MEMORIES}
    tried = {n: F.avg("used").over(in_time.rowsBetween(1 - n - horizon, -horizon)) for n in MEMORIES}
    errors = series.select("topping_name", "week_start", *(m.alias(f"mean_{n}") for n, m in means.items()), *(F.abs(F.col("used") - m).alias(f"error_{n}") for n, m in tried.items()))
    is_tried = F.col("week_start") >= F.date_sub(F.lit(cutoff), 7 * TRIED_WEEKS)
    chosen = errors.groupBy("topping_name").agg(
        F.array_min(F.array(*(
            F.struct(F.coalesce(F.sum(F.when(is_tried, F.col(f"error_{n}"))), F.lit(float("inf"))), F.max_by(f"mean_{n}", "week_start").alias("forecast"))
            for n in MEMORIES
        ))).alias("best")
    )
    ahead = F.explode(F.array(*(F.lit(cutoff + dt.timedelta(weeks=n)) for n in range(horizon))))
    return chosen.select(ahead.alias("week_start"), "topping_name", F.col("best.forecast").alias("forecast"))


# --- delivery promises ---------------------------------------------------------------------

PROMISES_FROM = dt.date(2025, 10, 1)
KEPT_SHARE = 0.9
# Distances fall into so many bands with about as many earlier orders in each; orders of more pizzas count as of the most.
DISTANCE_BANDS, MOST_PIZZAS = 50, 10
# Earlier orders that a band and size need for a promise of their own, and the minutes promised before there is any order.
SETTLED_ORDERS, FIRST_PROMISE = 200, 60.0


def delivery_promises(items: DataFrame, trips: DataFrame, cutoff: dt.date = PROMISES_FROM, share: float = KEPT_SHARE) -> DataFrame:
    """Minutes to the door to promise for each order from ``cutoff`` on: (order_id, promised_minutes).

    An order gets the time within which ``share`` of the earlier orders over a
    similar distance and of as many pizzas arrived; where those are few, of any
    number of pizzas, and failing that, of all orders. Only orders placed before
    ``cutoff`` are learned from.
    """
    orders = items.groupBy("order_id").agg(F.min("order_time").alias("order_time"), F.least(F.count("*"), F.lit(MOST_PIZZAS)).alias("pizzas"))
    waited = F.when(F.col("cancellation").isNull(), elapsed_micros(F.col("order_time"), F.col("pickup_time")) / 60e6 + F.col("duration"))
    placed = orders.where("order_time is not null").join(trips, "order_id", "left").select("order_id", "order_time", "pizzas", "distance", waited.alias("minutes"))
    placed = store_for(items.sparkSession, "promises").write("orders", placed)  # read several times below
    past = placed.where((F.col("order_time") < F.lit(cutoff)) & F.col("minutes").isNotNull())
    cuts = past.agg(F.percentile_approx("distance", [n / DISTANCE_BANDS for n in range(1, DISTANCE_BANDS)])).scalar()

    def in_bands(rows: DataFrame) -> DataFrame:
        band = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<decimal(9,2)>")), lambda cut: cut < F.col("distance")))
        return rows.withColumn("cuts", cuts).withColumn("band", F.when(F.col("distance").isNull(), -1).otherwise(band)).drop("cuts")

    enough = F.percentile_approx(F.greatest("minutes", F.lit(0.0)), share).alias("enough")
    learned = in_bands(past).rollup("band", "pizzas").agg(enough, F.count("*").alias("orders"), F.grouping_id().alias("level"))
    settled = learned.where(F.col("orders") >= SETTLED_ORDERS)
    # At most a row for each band and size, so each order can have them at hand.
    by_size = F.broadcast(settled.where("level = 0").select("band", "pizzas", F.col("enough").alias("by_size")))
    by_band = F.broadcast(settled.where("level = 1").select("band", F.col("enough").alias("by_band")))
    overall = past.agg(enough).scalar()
    asked = in_bands(placed.where(F.col("order_time") >= F.lit(cutoff))).join(by_size, ["band", "pizzas"], "left").join(by_band, "band", "left")
    return asked.withColumn("overall", overall).select("order_id", F.coalesce("by_size", "by_band", "overall", F.lit(FIRST_PROMISE)).alias("promised_minutes"))


# --- jobs over a folder of feeds -----------------------------------------------------------


def run_menu_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return menu_recommendations(feeds.diner_sales, feeds.diner_menu)


def run_ingredient_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    items = clean_items(feeds.customer_orders).where(F.col("order_time") < F.lit(FORECAST_FROM))
    demand = weekly_ingredient_demand(items, feeds.pizza_names, feeds.pizza_recipes, feeds.pizza_toppings, trip_outcomes(feeds.runner_orders))
    return ingredient_demand_forecast(demand)


def run_delivery_promises(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return delivery_promises(clean_items(feeds.customer_orders), clean_trips(feeds.runner_orders))
