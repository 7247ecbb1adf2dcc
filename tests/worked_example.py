"""A small worked example of both businesses, as DataFrames.

Loyalty: three customers (A and B join the programme, C never does), three
products, 15 sales in January and February 2021. Delivery: ten orders in
January 2020 with four couriers, mixed unit spellings, blank spellings and two
cancellations. These are published sample rows of a SQL exercise;
``test_worked_example.py`` holds the results published for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tavola.sources import schemas

D = dt.date
T = dt.datetime


def loyalty_tables(spark: SparkSession):
    sales_rows = [
        ("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 7), 2),
        ("A", D(2021, 1, 10), 3), ("A", D(2021, 1, 11), 3), ("A", D(2021, 1, 11), 3),
        ("B", D(2021, 1, 1), 2), ("B", D(2021, 1, 2), 2), ("B", D(2021, 1, 4), 1),
        ("B", D(2021, 1, 11), 1), ("B", D(2021, 1, 16), 3), ("B", D(2021, 2, 1), 3),
        ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 7), 3),
    ]
    menu_rows = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
    member_rows = [("A", D(2021, 1, 7)), ("B", D(2021, 1, 9))]
    return (
        spark.createDataFrame(sales_rows, schemas.DINER_SALES),
        spark.createDataFrame(menu_rows, schemas.DINER_MENU),
        spark.createDataFrame(member_rows, schemas.DINER_MEMBERS),
    )


TOPPINGS = [
    "Bacon", "BBQ Sauce", "Beef", "Cheese", "Chicken", "Mushrooms",
    "Onions", "Pepperoni", "Peppers", "Salami", "Tomatoes", "Tomato Sauce",
]


def delivery_tables(spark: SparkSession) -> dict:
    runners = [(1, D(2021, 1, 1)), (2, D(2021, 1, 3)), (3, D(2021, 1, 8)), (4, D(2021, 1, 15))]
    orders = [
        (1, 101, 1, "", "", T(2020, 1, 1, 18, 5, 2)),
        (2, 101, 1, "", "", T(2020, 1, 1, 19, 0, 52)),
        (3, 102, 1, "", "", T(2020, 1, 2, 23, 51, 23)),
        (3, 102, 2, "", None, T(2020, 1, 2, 23, 51, 23)),
        (4, 103, 1, "4", "", T(2020, 1, 4, 13, 23, 46)),
        (4, 103, 1, "4", "", T(2020, 1, 4, 13, 23, 46)),
        (4, 103, 2, "4", "", T(2020, 1, 4, 13, 23, 46)),
        (5, 104, 1, "null", "1", T(2020, 1, 8, 21, 0, 29)),
        (6, 101, 2, "null", "null", T(2020, 1, 8, 21, 3, 13)),
        (7, 105, 2, "null", "1", T(2020, 1, 8, 21, 20, 29)),
        (8, 102, 1, "null", "null", T(2020, 1, 9, 23, 54, 33)),
        (9, 103, 1, "4", "1, 5", T(2020, 1, 10, 11, 22, 59)),
        (10, 104, 1, "null", "null", T(2020, 1, 11, 18, 34, 49)),
        (10, 104, 1, "2, 6", "1, 4", T(2020, 1, 11, 18, 34, 49)),
    ]
    dispatch = [
        (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
        (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
        (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
        (5, 3, "2020-01-08 21:10:57", "10", "15", None),
        (6, 3, "null", "null", "null", "Restaurant Cancellation"),
        (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
        (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
        (9, 2, "null", "null", "null", "Customer Cancellation"),
        (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
    ]
    # Made-up rating comments for the example.
    ratings = [
        (1, 1, "quick", 5), (1, 2, "hot", 5), (1, 3, None, 4), (2, 4, "late", 2),
        (3, 5, None, 4), (2, 7, None, 5), (2, 8, "great", 5), (1, 10, None, 5),
    ]
    names = [(1, "Meatlovers"), (2, "Vegetarian")]
    recipes = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
    toppings = list(enumerate(TOPPINGS, start=1))
    make = spark.createDataFrame
    return {
        "runners": make(runners, schemas.RUNNERS),
        "customer_orders": make(orders, schemas.CUSTOMER_ORDERS),
        "runner_orders": make(dispatch, schemas.RUNNER_ORDERS),
        "runner_ratings": make(ratings, schemas.RUNNER_RATINGS),
        "pizza_names": make(names, schemas.PIZZA_NAMES),
        "pizza_recipes": make(recipes, schemas.PIZZA_RECIPES),
        "pizza_toppings": make(toppings, schemas.PIZZA_TOPPINGS),
    }
