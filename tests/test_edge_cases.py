"""Edge cases on small made-up rows: each test builds the few rows it needs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tavola.plans import cleaning, couriers, ingredients, loyalty, orders, pricing
from tavola.sources import schemas

D = dt.date
T = dt.datetime
MENU = [(1, "Sushi", 10), (2, "curry", 15), (3, "ramen", 10), (4, "tea", None)]


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.fixture(scope="module")
def menu(spark):
    return spark.createDataFrame(MENU, schemas.DINER_MENU)


# --- loyalty -------------------------------------------------------------------------------


def test_promo_window_around_a_month_end(spark, menu):
    # Made-up member joining on 31 January, buying ramen (10) on days -1, 0, 6, 7 and 8.
    join = D(2024, 1, 31)
    sales = spark.createDataFrame(
        [("m", join + dt.timedelta(days=d), 3) for d in (-1, 0, 6, 7, 8)], schemas.DINER_SALES
    )
    members = spark.createDataFrame([("m", join)], schemas.DINER_MEMBERS)
    base = loyalty.promo_points(sales, menu, members, cutoff="2024-03-01")
    assert base.first()["points"] == 4 * 200 + 100
    week = loyalty.promo_points(sales, menu, members, cutoff="2024-03-01", first_week_only=True)
    assert week.first()["points"] == 2 * 200 + 3 * 100


def test_rank_leaves_a_gap_after_a_tie(spark, menu):
    # Made-up member purchases on three days, two on the second.
    rows = [("m", D(2024, 2, 1), 3), ("m", D(2024, 2, 2), 3), ("m", D(2024, 2, 2), 2),
            ("m", D(2024, 2, 3), 1), ("m", D(2024, 1, 1), 1)]
    sales = spark.createDataFrame(rows, schemas.DINER_SALES)
    members = spark.createDataFrame([("m", D(2024, 2, 1))], schemas.DINER_MEMBERS)
    ledger = loyalty.ranked_purchase_ledger(sales, menu, members).collect()
    ranks = sorted((r.order_date, r.ranking) for r in ledger)
    assert [r for _, r in ranks] == [None, 1, 2, 2, 4]


def test_repeated_items_on_the_deciding_day(spark, menu):
    # Made-up customer: sushi twice on the join day, curry twice the day before.
    rows = [("x", D(2024, 3, 1), 1), ("x", D(2024, 3, 1), 1),
            ("x", D(2024, 2, 29), 2), ("x", D(2024, 2, 29), 2), ("x", D(2024, 2, 29), 99)]
    sales = spark.createDataFrame(rows, schemas.DINER_SALES)
    members = spark.createDataFrame([("x", D(2024, 3, 1))], schemas.DINER_MEMBERS)
    assert loyalty.first_purchase_items(sales, menu).first()["first_purchase"] == "curry"
    assert loyalty.first_items_as_member(sales, menu, members).first()["items"] == "Sushi, Sushi"
    assert loyalty.last_items_before_joining(sales, menu, members).first()["items"] == "curry, curry"


def test_unknown_products_and_unpriced_items(spark, menu):
    # Made-up sales of a product missing from the menu (99) and an unpriced one (4).
    rows = [("u", D(2024, 1, 1), 99), ("u", D(2024, 1, 2), 4), ("v", D(2024, 1, 1), 4)]
    sales = spark.createDataFrame(rows, schemas.DINER_SALES)
    members = spark.createDataFrame([], schemas.DINER_MEMBERS)
    ledger = loyalty.purchase_ledger(sales, menu, members).collect()
    assert len(ledger) == 3 and sum(r.product_name is None for r in ledger) == 1
    assert as_dict(loyalty.customer_spend(sales, menu), "customer_id", "total_spent") == {
        "u": None, "v": None}
    assert as_dict(loyalty.customer_visit_days(sales), "customer_id", "visits") == {"u": 2, "v": 1}


def test_bonus_product_name_ignores_case_and_spaces(spark):
    menu = spark.createDataFrame([(1, "  SUSHI ", 10), (2, "sushi roll", 10)], schemas.DINER_MENU)
    sales = spark.createDataFrame([("a", D(2024, 1, 1), 1), ("a", D(2024, 1, 1), 2)], schemas.DINER_SALES)
    assert loyalty.loyalty_points(sales, menu).first()["points"] == 200 + 100


def test_empty_inputs(spark, menu):
    sales = spark.createDataFrame([], schemas.DINER_SALES)
    assert loyalty.customer_spend(sales, menu).count() == 0
    assert loyalty.top_selling_item(sales, menu).count() == 0
    items = spark.createDataFrame([], schemas.CUSTOMER_ORDERS)
    trips = spark.createDataFrame([], schemas.TRIPS)
    names = spark.createDataFrame([(1, "A")], schemas.PIZZA_NAMES)
    assert pricing.gross_revenue(items, names).first()["money_made"] is None
    assert orders.items_with_both_changes(items, trips).first()["both_changes"] == 0
    assert orders.largest_delivered_order(items, trips).first()["most_pizzas"] is None


# --- delivery ------------------------------------------------------------------------------


def _delivery(spark, order_rows, dispatch_rows):
    items = cleaning.clean_items(spark.createDataFrame(order_rows, schemas.CUSTOMER_ORDERS))
    trips = cleaning.clean_trips(spark.createDataFrame(dispatch_rows, schemas.RUNNER_ORDERS))
    return items, trips


def test_signup_weeks_long_waits_and_wide_durations(spark):
    runners = spark.createDataFrame(
        [(1, D(2023, 1, 2)), (2, D(2023, 3, 3)), (3, D(2022, 12, 31))], schemas.RUNNERS
    )
    assert as_dict(couriers.weekly_courier_signups(runners, "2023-01-02"), "week", "sign_ups") == {
        1: 1, 9: 1, 0: 1}
    # Made-up orders: a 75-minute wait, durations 9 and 100, a zero distance.
    items, trips = _delivery(
        spark,
        [(1, 5, 1, None, None, T(2024, 1, 1, 10, 0)), (2, 5, 1, None, None, T(2024, 1, 1, 11, 0))],
        [(1, 7, "2024-01-01 11:15:30", "0km", "9 mins", None),
         (2, 7, "2024-01-01 11:10:00", "12.5 km", "100minutes", "null")],
    )
    assert couriers.order_prep_minutes(items, trips).orderBy("order_id").collect()[0]["prep_minutes"] == 75
    assert couriers.delivery_duration_range(trips).first()[0] == 91
    pace = as_dict(couriers.delivery_pace(items, trips), "order_id", "pace")
    assert pace == {1: None, 2: 8.0}
    speed = as_dict(couriers.delivery_speed_kmh(trips), "order_id", "speed_kmh")
    assert speed == {1: 0.0, 2: 7.5}


def test_lists_repeats_spacing_and_unknown_ids(spark):
    toppings = spark.createDataFrame([(i, f"T{i:02d}") for i in range(1, 13)], schemas.PIZZA_TOPPINGS)
    names = spark.createDataFrame([(1, "P1"), (5, "P5")], schemas.PIZZA_NAMES)
    recipes = spark.createDataFrame([(1, "1, 2, 3"), (5, "4")], schemas.PIZZA_RECIPES)
    # Made-up items: repeated id, no space, two-digit ids, an unknown id, an exclusion off the recipe.
    rows = [
        (1, 9, 1, None, "1, 1", T(2024, 1, 1, 12, 0)),
        (2, 9, 1, "4", "1,5", T(2024, 1, 1, 12, 0)),
        (3, 9, 1, None, "11, 12", None),
        (4, 9, 5, "null", "99, 2", T(2024, 1, 1, 12, 0)),
    ]
    dispatch = [(o, 1, "2024-01-01 12:30:00", "5", "10", None) for o in (1, 2, 3, 4)]
    items, trips = _delivery(spark, rows, dispatch)
    with_ids = cleaning.clean_order_items(spark.createDataFrame(rows, schemas.CUSTOMER_ORDERS))
    decoded = as_dict(ingredients.decoded_order_items(with_ids, names, toppings), "id", "extras")
    assert decoded == {1: "T01", 2: "T01, T05", 3: "T11, T12", 4: "T02"}
    lists = as_dict(ingredients.item_ingredient_lists(with_ids, names, recipes, toppings), "id", "ingredient_list")
    assert lists[1] == "P1: 2xT01, T02, T03"
    assert lists[2] == "P1: 2xT01, T02, T03, T05"
    usage = as_dict(ingredients.ingredient_usage(items, names, recipes, toppings, trips), "topping_name", "num_used")
    assert usage["T04"] == 1 - 1  # excluded once off the recipe, on the recipe of pizza 5 once
    multiset = as_dict(
        ingredients.ingredient_usage_multiset(items, names, recipes, toppings, trips), "topping_name", "num_used"
    )
    assert multiset["T01"] == 2 + 2 + 1 and "T99" not in multiset
    # Extras are charged per listed entry, repeats and unknown ids included, unpriced pizza 5 too.
    assert pricing.revenue_with_extras(items, names).first()["money_made"] == 12 * 3 + (2 + 2 + 2 + 2)
    weekdays = as_dict(orders.weekday_order_volume(items), "day_of_week", "orders")
    assert weekdays == {"Monday": 3, None: 1}


def test_custom_recipes_leave_out_recipes_and_empty_sets(spark):
    toppings = spark.createDataFrame([(i, f"T{i}") for i in range(1, 6)], schemas.PIZZA_TOPPINGS)
    names = spark.createDataFrame([(1, "P1"), (2, "P2"), (3, "no recipe")], schemas.PIZZA_NAMES)
    recipes = spark.createDataFrame([(1, "1, 2, 3"), (2, "2,1"), (2, "2,1")], schemas.PIZZA_RECIPES)
    # Made-up items; the second recipe is there twice, and so are its items.
    rows = [
        (1, 9, 1, None, None, None),
        (2, 9, 1, "3", "", None),  # the toppings of P2
        (3, 9, 1, None, "4", None),
        (4, None, 1, None, "4, 4", None),
        (4, None, 1, None, "4, 4", None),
        (5, 8, 1, "1,2,3", None, None),  # nothing left
        (6, 8, 1, "null", "99", None),  # an unknown topping
        (7, 8, 2, "1", "5, 4", None),
        (8, 8, 3, None, "4", None),
        (8, 8, 3, None, None, None),
        (9, 8, 77, None, "4", None),  # an unknown pizza
    ]
    items = cleaning.clean_items(spark.createDataFrame(rows, schemas.CUSTOMER_ORDERS))
    custom = ingredients.custom_pizza_recipes(items, names, recipes, toppings)
    assert sorted(map(tuple, custom.collect())) == [("1, 2, 3, 4", 3, 2), ("2, 4, 5", 2, 1), ("4", 1, 1)]
    without_recipes = ingredients.custom_pizza_recipes(items, names, recipes.limit(0), toppings)
    assert sorted(map(tuple, without_recipes.collect())) == [("4", 4, 3), ("4, 5", 1, 1)]


def test_orders_without_trips_and_trips_without_orders(spark):
    names = spark.createDataFrame([(1, "P1")], schemas.PIZZA_NAMES)
    # Made-up: order 1 has a trip, order 2 has none, trip 3 has no items.
    items, trips = _delivery(
        spark,
        [(1, 9, 1, None, None, T(2024, 1, 1, 12, 0)), (2, 9, 1, None, None, T(2024, 1, 1, 12, 0))],
        [(1, 1, "2024-01-01 12:30:00", "10", "10", None), (3, 1, "2024-01-01 13:30:00", "20", "10", None)],
    )
    # Pairs with different ids: (o1, t3), (o2, t1), (o2, t3): revenue 3 * 12, pay 0.3 * (20 + 10 + 20).
    assert pricing.net_revenue_as_published(items, names, trips).first()[0] == Decimal("21.00")
    assert pricing.net_revenue(items, names, trips).first()[0] == Decimal("9.00")


def test_rating_rules(spark):
    # Made-up ratings covering each rule, with a 201-character comment.
    rows = [(1, 1, None, 0), (1, 2, None, 6), (1, 3, None, None), (None, 4, None, 5),
            (1, 5, "x" * 201, 5), (1, 6, "x" * 200, 5), (1, 6, "x" * 200, 5)]
    ratings = spark.createDataFrame(rows, schemas.RUNNER_RATINGS)
    accepted, rejected = cleaning.validate_ratings(ratings)
    assert sorted(r.order_id for r in accepted.collect()) == [1, 6, 6]
    assert as_dict(rejected, "order_id", "broken_rule") == {
        2: "rating_above_max", 3: "rating_missing", 4: "runner_id_missing", 5: "comment_too_long"}
    strict, strict_rejected = cleaning.validate_ratings(ratings, strict=True)
    assert sorted(r.order_id for r in strict.collect()) == [6, 6]
    assert as_dict(strict_rejected, "order_id", "broken_rule")[1] == "rating_below_min"


def test_reorder_interval_across_and_within_days(spark):
    # Made-up orders: two on 1 March (10:00, 12:00), one on 3 March at 12:00, and
    # a second customer with two orders at the same instant.
    rows = [
        (1, 5, 1, None, None, T(2024, 3, 1, 10, 0)), (1, 5, 2, None, None, T(2024, 3, 1, 10, 0)),
        (2, 5, 1, None, None, T(2024, 3, 1, 12, 0)), (3, 5, 1, None, None, T(2024, 3, 3, 12, 0)),
        (4, 6, 1, None, None, T(2024, 3, 1, 9, 0)), (5, 6, 1, None, None, T(2024, 3, 1, 9, 0)),
        (6, 7, 1, None, None, T(2024, 3, 1, 9, 0)), (7, 7, 1, None, None, None),
    ]
    items = cleaning.clean_items(spark.createDataFrame(rows, schemas.CUSTOMER_ORDERS))
    got = {r.customer_id: (r.orders, r.avg_days_between, r.longest_days_between)
           for r in orders.customer_reorder_interval(items).collect()}
    assert got[5] == (3, pytest.approx(50 / 48), pytest.approx(2.0))
    assert got[6] == (2, 0.0, 0.0)
    assert 7 not in got
