"""Every report on the worked example, against the results published for these sample rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tavola.plans import cleaning, couriers, ingredients, loyalty, orders, pricing
from tests.worked_example import delivery_tables, loyalty_tables


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.fixture(scope="module")
def diner(spark):
    return loyalty_tables(spark)


@pytest.fixture(scope="module")
def delivery(spark):
    t = delivery_tables(spark)
    t["items"] = cleaning.clean_items(t["customer_orders"])
    t["items_id"] = cleaning.clean_order_items(t["customer_orders"])
    t["trips"] = cleaning.clean_trips(t["runner_orders"])
    return t


# --- loyalty -------------------------------------------------------------------------------


def test_spend_visits_points(diner):
    sales, menu, _ = diner
    assert as_dict(loyalty.customer_spend(sales, menu), "customer_id", "total_spent") == {
        "A": 76, "B": 74, "C": 36}
    assert as_dict(loyalty.customer_visit_days(sales), "customer_id", "visits") == {
        "A": 4, "B": 6, "C": 2}
    assert as_dict(loyalty.loyalty_points(sales, menu), "customer_id", "points") == {
        "A": 860, "B": 940, "C": 360}


def test_first_purchase_top_item_favourites(diner):
    sales, menu, _ = diner
    assert as_dict(loyalty.first_purchase_items(sales, menu), "customer_id", "first_purchase") == {
        "A": "curry, sushi", "B": "curry", "C": "ramen"}
    assert [tuple(r) for r in loyalty.top_selling_item(sales, menu).collect()] == [("ramen", 8)]
    assert as_dict(loyalty.favourite_items(sales, menu), "customer_id", "fav_items") == {
        "A": "ramen", "B": "sushi, curry, ramen", "C": "ramen"}


def test_purchases_around_joining(diner):
    sales, menu, members = diner
    assert as_dict(loyalty.first_items_as_member(sales, menu, members), "customer_id", "items") == {
        "A": "curry", "B": "sushi"}
    assert as_dict(
        loyalty.last_items_before_joining(sales, menu, members), "customer_id", "items"
    ) == {"A": "sushi, curry", "B": "sushi"}
    before = {r[0]: (r[1], r[2]) for r in loyalty.spend_before_joining(sales, menu, members).collect()}
    assert before == {"A": (2, 25), "B": (3, 40)}


def test_promo_points(diner):
    sales, menu, members = diner
    base = loyalty.promo_points(sales, menu, members, cutoff="2021-02-01")
    assert as_dict(base, "customer_id", "points") == {"A": 1520, "B": 1240}
    week = loyalty.promo_points(sales, menu, members, cutoff="2021-02-01", first_week_only=True)
    assert as_dict(week, "customer_id", "points") == {"A": 1370, "B": 820}


def test_ledgers(diner):
    sales, menu, members = diner
    ledger = loyalty.ranked_purchase_ledger(sales, menu, members).collect()
    assert len(ledger) == 15
    assert sum(r["member"] == "Y" for r in ledger) == 7
    ranks = {}
    for r in sorted(ledger, key=lambda r: (r["customer_id"], r["order_date"])):
        ranks.setdefault(r["customer_id"], []).append(r["ranking"])
    assert [x for x in ranks["A"] if x is not None] == [1, 2, 3, 3]
    assert [x for x in ranks["B"] if x is not None] == [1, 2, 3]
    assert all(x is None for x in ranks["C"])


# --- order metrics -------------------------------------------------------------------------


def test_order_counts(delivery):
    items, trips, names = delivery["items"], delivery["trips"], delivery["pizza_names"]
    assert orders.items_ordered(items).first()[0] == 14
    assert orders.unique_orders(items).first()[0] == 10
    assert as_dict(orders.courier_delivered_orders(trips), "runner_id", "orders_delivered") == {
        1: 4, 2: 3, 3: 1}
    assert as_dict(orders.items_by_product(items, names), "pizza_name", "pizzas_ordered") == {
        "Meatlovers": 10, "Vegetarian": 4}
    assert as_dict(
        orders.items_by_product(items, names, trips), "pizza_name", "pizzas_delivered"
    ) == {"Meatlovers": 9, "Vegetarian": 3}
    assert orders.largest_delivered_order(items, trips).first()[0] == 3
    assert orders.items_with_both_changes(items, trips).first()[0] == 1


def test_pivot_and_changes(delivery):
    items, trips = delivery["items"], delivery["trips"]
    pivot = {r[0]: (r[1], r[2]) for r in orders.customer_product_pivot(items, (1, 2)).collect()}
    assert pivot == {101: (2, 1), 102: (2, 1), 103: (3, 1), 104: (3, 0), 105: (0, 1)}
    split = {r[0]: (r[1], r[2]) for r in orders.customer_change_split(items, trips).collect()}
    assert split == {101: (0, 2), 102: (0, 3), 103: (3, 0), 104: (2, 1), 105: (1, 0)}


def test_volumes(delivery):
    items = delivery["items"]
    assert as_dict(orders.hourly_item_volume(items), "hour_ordered", "volume") == {
        11: 1, 13: 3, 18: 3, 19: 1, 21: 3, 23: 3}
    assert as_dict(orders.weekday_order_volume(items), "day_of_week", "orders") == {
        "Wednesday": 5, "Thursday": 2, "Friday": 1, "Saturday": 2}


# --- couriers ------------------------------------------------------------------------------


def test_signups_and_waits(delivery):
    items, trips = delivery["items"], delivery["trips"]
    assert as_dict(
        couriers.weekly_courier_signups(delivery["runners"], "2021-01-01"), "week", "sign_ups"
    ) == {1: 2, 2: 1, 3: 1}
    assert as_dict(couriers.courier_pickup_minutes(items, trips), "runner_id", "avg_pickup_minutes") == {
        1: 14, 2: 20, 3: 10}
    assert as_dict(couriers.order_prep_minutes(items, trips), "order_id", "prep_minutes") == {
        1: 10, 2: 10, 3: 21, 4: 29, 5: 10, 7: 10, 8: 20, 10: 15}
    assert as_dict(couriers.prep_minutes_by_size(items, trips), "num_pizzas", "prep_minutes") == {
        1: 12, 2: 18, 3: 29}
    assert as_dict(couriers.courier_success_rate(trips), "runner_id", "delivery_percentage") == {
        1: 100, 2: 75, 3: 50}


def test_distances_and_pace(delivery):
    items, trips = delivery["items"], delivery["trips"]
    assert as_dict(couriers.customer_avg_distance(items, trips), "customer_id", "avg_distance") == (
        pytest.approx({101: 20.0, 102: 18.4, 103: 23.4, 104: 10.0, 105: 25.0})
    )
    assert couriers.delivery_duration_range(trips).first()[0] == 30
    assert as_dict(couriers.delivery_pace(items, trips), "order_id", "pace") == {
        1: 1.6, 2: 1.35, 3: 1.49, 4: 1.71, 5: 1.5, 7: 1.0, 8: 0.64, 10: 1.0}
    averages = {r[0]: (r[1], r[2]) for r in couriers.courier_trip_averages(trips).collect()}
    assert averages == {1: (22.25, 15.85), 2: (26.67, 23.93), 3: (15.0, 10.0)}
    assert as_dict(couriers.courier_avg_pace(trips), "runner_id", "avg_pace") == {
        1: 1.36, 2: 1.12, 3: 1.5}
    speeds = as_dict(couriers.delivery_speed_kmh(trips), "order_id", "speed_kmh")
    assert speeds[1] == 37.5 and speeds[8] == 93.6


# --- ingredients ---------------------------------------------------------------------------


def test_recipes_and_most_common(delivery):
    names, recipes, toppings = (delivery[k] for k in ("pizza_names", "pizza_recipes", "pizza_toppings"))
    std = as_dict(ingredients.standard_ingredients(recipes, names, toppings), "pizza_name", "ingredients")
    assert std["Vegetarian"].endswith("Tomatoes, Tomato Sauce")
    items = delivery["items"]
    assert ingredients.most_common_extra(items, names, toppings).first()[0] == "Bacon"
    assert ingredients.most_common_exclusion(items, names, toppings).first()[0] == "Cheese"


def test_labels_and_ingredient_lists(delivery):
    names, recipes, toppings = (delivery[k] for k in ("pizza_names", "pizza_recipes", "pizza_toppings"))
    decoded = ingredients.decoded_order_items(delivery["items_id"], names, toppings)
    labels = as_dict(ingredients.order_item_labels(decoded), "id", "order_item")
    assert labels[14] == "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese"
    assert labels[1] == "Meatlovers"
    lists = as_dict(
        ingredients.item_ingredient_lists(delivery["items_id"], names, recipes, toppings),
        "id",
        "ingredient_list",
    )
    assert lists[14] == "Meatlovers: 2xBacon, Beef, 2xCheese, Chicken, Pepperoni, Salami"


def test_ingredient_usage(delivery):
    args = [delivery[k] for k in ("items", "pizza_names", "pizza_recipes", "pizza_toppings", "trips")]
    usage = as_dict(ingredients.ingredient_usage(*args), "topping_name", "num_used")
    expected = dict(zip(
        ["Bacon", "BBQ Sauce", "Beef", "Cheese", "Chicken", "Mushrooms", "Onions",
         "Pepperoni", "Peppers", "Salami", "Tomatoes", "Tomato Sauce"],
        [10, 8, 9, 9, 9, 11, 3, 9, 3, 9, 3, 3],
    ))
    assert usage == expected
    multiset = as_dict(ingredients.ingredient_usage_multiset(*args), "topping_name", "num_used")
    assert multiset["Bacon"] == 12 and multiset["Cheese"] == 10


# --- pricing and ratings -------------------------------------------------------------------


def test_revenue(delivery):
    items, names, trips = delivery["items"], delivery["pizza_names"], delivery["trips"]
    assert pricing.gross_revenue(items, names).first()[0] == 160
    assert pricing.gross_revenue(items, names, trips).first()[0] == 138
    assert pricing.revenue_with_extras(items, names).first()[0] == 166
    assert pricing.revenue_with_extras(items, names, trips).first()[0] == 142
    assert pricing.net_revenue_as_published(items, names, trips).first()[0] == Decimal("1047.96")
    assert pricing.net_revenue(items, names, trips).first()[0] == Decimal("94.44")


def test_ratings_and_summary(delivery):
    accepted, rejected = cleaning.validate_ratings(delivery["runner_ratings"])
    assert accepted.count() == 8 and rejected.count() == 0
    summary = pricing.delivery_summary(accepted, delivery["items"], delivery["trips"])
    speeds = as_dict(summary, "order_id", "average_speed")
    assert speeds == {1: 0.62, 2: 0.74, 3: 0.67, 4: 0.58, 5: 0.67, 7: 1.0, 8: 1.56, 10: 1.0}
    first = summary.where("order_id = 1").first()
    assert first["time_between_order_and_pickup"] == "00:10:32.000000"
    assert first["order_time"] == dt.datetime(2020, 1, 1, 18, 5, 2)
