"""Forgotten customers, fair ratings and delivery promises against brute force."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from tavola.plans import fairness, forecasts, upkeep
from tavola.plans.cleaning import DELIVERY_CTES_SQL, VALIDATED_RATINGS_STRICT_SQL
from tavola.sources import TableStore
from tavola.sources.feeds import Feeds
from tests.compare import duckdb_rows, normalised


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forgetting_twice_removes_nothing_more(spark, data_root, folder, tmp_path):
    source = Feeds(spark, os.path.join(data_root, folder))
    feeds = {name: getattr(source, name) for name in ("customer_orders", "runner_orders", "dispatch_arrivals", "runner_ratings")}
    once = TableStore(spark, str(tmp_path)).write_all(upkeep.without_inactive_customers(feeds))
    once = {name: spark.read.parquet(path) for name, path in once.items()}
    for name, again in upkeep.without_inactive_customers(once).items():
        assert again.schema.names == feeds[name].schema.names
        assert normalised(map(tuple, again.collect())) == normalised(map(tuple, once[name].collect()))
        assert once[name].exceptAll(feeds[name]).isEmpty()


def test_orders_to_forget_are_worked_out_once(spark, data_root):
    source = Feeds(spark, os.path.join(data_root, "sf0.001"))
    kept = upkeep.without_inactive_customers({"customer_orders": source.customer_orders, "runner_orders": source.runner_orders})
    assert "customer_id" not in kept["runner_orders"]._jdf.queryExecution().executedPlan().toString()


def solved(ratings: list[tuple], weight: float) -> dict:
    """Fair ratings by one dense least-squares problem over (courier, customer, rating)."""
    couriers, customers = sorted({r[0] for r in ratings}), sorted({r[1] for r in ratings})
    design = np.zeros((len(ratings), len(couriers) + len(customers)))
    for row, (courier, customer, _) in enumerate(ratings):
        design[row, couriers.index(courier)] = design[row, len(couriers) + customers.index(customer)] = 1
    values = np.array([float(r[2]) for r in ratings])
    parts = np.linalg.solve(design.T @ design + weight * np.eye(design.shape[1]), design.T @ (values - values.mean()))
    return {c: values.mean() + parts[n] for n, c in enumerate(couriers)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fair_ratings_solve_the_least_squares_problem(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    _, ratings = duckdb_rows(path, f"""SELECT runner_id, c, rating FROM ({VALIDATED_RATINGS_STRICT_SQL})
        JOIN (SELECT order_id, min(customer_id) AS c FROM customer_orders GROUP BY 1) USING (order_id)""")
    expected = solved(ratings, 10)
    got = {r.runner_id: r for r in fairness.run_fair_courier_ratings(spark, path).collect()}
    assert got.keys() == expected.keys() and sum(r.ratings for r in got.values()) == len(ratings)
    assert max(abs(got[c].fair_rating - expected[c]) for c in got) < 1e-9


def test_fair_ratings_of_few_equal_or_no_ratings(spark, tmp_path):
    """Made-up ratings: courier 2 is rated by a strict customer only."""
    items = spark.createDataFrame([(n, n % 3) for n in range(60)], "order_id long, customer_id long")

    def fair(rows, weight=10.0):
        ratings = spark.createDataFrame(rows, "runner_id long, order_id long, rating int")
        return {r.runner_id: r.fair_rating for r in fairness.fair_courier_ratings(TableStore(spark, str(tmp_path)), ratings, items, weight).collect()}

    assert fair([]) == {}
    assert fair([(1, 3, 4), (2, 4, 4), (2, 99, 1)]) == {1: 4.0, 2: 4.0}
    rows = [(1, n, 2 if n % 3 == 0 else 5) for n in range(60)] + [(2, n, 2) for n in range(0, 60, 3)]
    expected = solved([(c, o % 3, r) for c, o, r in rows], 0.01)
    got = fair(rows, 0.01)
    assert all(abs(got[c] - expected[c]) < 1e-9 for c in (1, 2)) and abs(got[1] - got[2]) < 0.1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_promises_are_kept_and_better_than_one_for_all(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    _, orders = duckdb_rows(path, f"""{DELIVERY_CTES_SQL}, o AS (SELECT order_id, min(order_time) AS placed FROM items GROUP BY 1)
        SELECT order_id, placed >= '2025-10-01', CASE WHEN cancellation IS NULL THEN epoch(pickup_time - placed) / 60 + duration END
        FROM o LEFT JOIN trips USING (order_id) WHERE placed IS NOT NULL""")
    promised = dict(map(tuple, forecasts.run_delivery_promises(spark, path).collect()))
    assert promised.keys() == {o for o, is_new, _ in orders if is_new} and min(promised.values()) >= 0
    took = [(promised[o], t) for o, is_new, t in orders if is_new and t is not None]
    one = np.quantile([t for _, is_new, t in orders if not is_new and t is not None], 0.9)

    def cost(pairs):
        return sum(0.9 * (t - p) if t > p else 0.1 * (p - t) for p, t in pairs)

    assert abs(np.mean([t <= p for p, t in took]) - 0.9) <= 0.03
    assert cost(took) <= 0.95 * cost([(one, t) for _, t in took])


def test_promises_without_earlier_orders(spark):
    items = spark.createDataFrame([(1, dt.datetime(2025, 11, 1)), (2, None)], "order_id long, order_time timestamp_ntz")
    trips = spark.createDataFrame([], "order_id long, pickup_time timestamp_ntz, distance decimal(9,2), duration int, cancellation string")
    assert [tuple(r) for r in forecasts.delivery_promises(items, trips).collect()] == [(1, forecasts.FIRST_PROMISE)]
