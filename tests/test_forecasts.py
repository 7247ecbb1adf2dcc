"""Recommendations and demand forecasts against simple ones, and pay runs over several weeks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tavola.plans import forecasts, pay
from tavola.sources import TableStore
from tavola.sources.feeds import Feeds
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recommendations_hit_as_often_as_best_sellers(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {(r.customer_id, r.product_id): r.rank for r in forecasts.run_menu_recommendations(spark, path).collect()}
    _, sales = duckdb_rows(path, "SELECT customer_id, product_id, order_date < '2025-07-01' FROM diner_sales WHERE product_id IN (SELECT product_id FROM diner_menu)")
    sold, bought, later = {}, {}, set()
    for customer, product, is_past in sales:
        if is_past:
            sold[product] = sold.get(product, 0) + 1
            bought.setdefault(customer, set()).add(product)
        else:
            later.add((customer, product))
    best = sorted(sold, key=lambda p: -sold[p])
    assert {c for c, _ in got} == {c for c, held in bought.items() if len(held) < 40}
    assert not any(p in bought[c] for c, p in got) and set(got.values()) == {1, 2, 3, 4, 5}
    simple = {(c, p) for c, held in bought.items() for p in [p for p in best if p not in held][:5]}
    assert len(later & got.keys()) >= 0.9 * len(later & simple)


def test_recommendations_follow_habits(spark):
    """Made-up sales: buyers of 1 also buy 2, buyers of 3 also buy 4."""
    day = dt.date(2025, 1, 1)
    sales = [(f"c{n}", day, p) for n in range(4000) for p in ((1, 2) if n % 2 else (3, 4))]
    sales += [("x", day, 1), ("y", day, 3), ("z", day, 99), ("z", dt.date(2025, 8, 1), 1)]
    frames = spark.createDataFrame(sales, "customer_id string, order_date date, product_id int"), spark.createDataFrame([(p,) for p in (1, 2, 3, 4)], "product_id int")
    got = {(r.customer_id, r.rank): r.product_id for r in forecasts.menu_recommendations(*frames, k=1).collect()}
    assert (got["x", 1], got["y", 1]) == (2, 4) and ("z", 1) not in got


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_demand_forecast_is_about_as_good_as_recent_means(spark, data_root, folder):
    from tavola.plans import ingredients

    path = os.path.join(data_root, folder)
    demand = {(r.topping_name, r.week_start): r.num_used for r in ingredients.run_weekly_ingredient_demand(spark, path).collect()}
    got = forecasts.run_ingredient_demand_forecast(spark, path).collect()
    cutoff = dt.date(2025, 12, 1)
    assert len(got) == 4 * len({t for t, w in demand if w < cutoff}) and all(r.forecast >= 0 for r in got)
    recent = {t: sum(demand.get((t, cutoff - dt.timedelta(weeks=n)), 0) for n in range(1, 9)) / 8 for t, _ in demand}
    error = sum(abs(r.forecast - demand.get((r.topping_name, r.week_start), 0)) for r in got)
    simple = sum(abs(recent[r.topping_name] - demand.get((r.topping_name, r.week_start), 0)) for r in got)
    assert error <= 1.3 * simple


def test_closed_weeks_stay_as_they_were_paid(spark, data_root):
    feeds = Feeds(spark, os.path.join(data_root, "sf0.001"))
    trips = pay.clean_trips(feeds.runner_orders)
    whole = sorted(map(tuple, pay.weekly_statements(trips, feeds.dispatch_arrivals).collect()), key=repr)
    store = TableStore(spark, tempfile.mkdtemp(prefix="tavola-store-"))
    for until in ("2024-06-05", "2025-03-01", "2026-12-31", "2026-12-31"):
        paid = pay.pay_run(store, trips, feeds.dispatch_arrivals.where(f"arrived_at < '{until}'"))
    assert sorted(map(tuple, paid.collect()), key=repr) == whole
    changed = pay.pay_run(store, trips.where("order_id % 2 = 0"), feeds.dispatch_arrivals)
    last = max(r[0] for r in whole)
    assert sorted((tuple(r) for r in changed.where(f"week_start < '{last}'").collect()), key=repr) == [r for r in whole if r[0] < last]
