"""Checks of jobs whose output is not fixed row by row, against brute force.

Approximate counts and quantiles are compared with exact answers computed by
DuckDB; samples, clusters and the risk model are checked for the properties
they promise. Also: dense ids, atomic tables, streaming restarts, idempotent
merges, sessions and plan shapes.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tavola.operators.dense_ids import with_dense_ids
from tavola.operators.merging import merge_batch, newest_row
from tavola.plans import cleaning, couriers, ingredients, loyalty, merges, orders, pricing
from tavola.sources import SchemaMismatch, ScratchStore, TableStore, schemas
from tavola.sources.feeds import Feeds
from tests.compare import duckdb_rows


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


# --- approximate reports -------------------------------------------------------------------


def test_approx_distinct_customers_per_day(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in orders.run_approx_distinct_customers_per_day(spark, sf001).collect()}
    _, exact = duckdb_rows(
        sf001,
        "SELECT CAST(order_time AS DATE), count(DISTINCT order_id), count(DISTINCT customer_id) "
        "FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {r[0] for r in exact}
    within5 = 0
    for day, n_orders, n_customers in exact:
        g_orders, g_customers = got[day]
        assert g_orders == n_orders
        if n_customers < 100:
            assert g_customers == n_customers
        rel = abs(g_customers - n_customers) / n_customers
        assert rel <= 0.10
        within5 += rel <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_customer_sketch_alone_meets_the_error_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    feed = Feeds(spark, folder).customer_orders
    got = {r[0]: r[2] for r in orders.approx_distinct_customers_per_day(feed, exact_below=0).collect()}
    _, exact = duckdb_rows(
        folder,
        "SELECT CAST(order_time AS DATE), count(DISTINCT customer_id) "
        "FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1",
    )
    errors = [abs(got[day] - n) / n for day, n in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_all_customers_of_an_order_id_are_counted(spark):
    rows = spark.range(3000).selectExpr("id div 3 as order_id", "id as customer_id", "timestamp'2021-01-01 12:00:00' as order_time")
    (day,) = orders.approx_distinct_customers_per_day(rows.union(rows)).collect()
    assert day.orders == 1000
    assert abs(day.customers - 3000) <= 0.05 * 3000


def test_approx_top_customers(spark, sf001):
    k = 20
    got = orders.run_approx_top_customers(spark, sf001).collect()
    _, exact = duckdb_rows(sf001, "SELECT customer_id, count(*) FROM customer_orders GROUP BY 1")
    counts = dict(exact)
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[k - 1]
    returned = {r.customer_id: r.pizzas for r in got}
    assert len(returned) == k
    for cid, pizzas in returned.items():
        assert abs(pizzas - counts[cid]) <= 0.001 * n
        assert counts[cid] >= kth - 0.002 * n
    for cid, c in counts.items():
        if c > kth + 0.002 * n:
            assert cid in returned


def test_top_customers_are_all_returned_when_equally_busy(spark):
    made_up = spark.range(5000).selectExpr("id % 1000 AS customer_id")
    got = orders.approx_top_customers(made_up, 20).collect()
    assert [(r.customer_id, r.pizzas) for r in got] == [(i, 5) for i in range(20)]


def test_affinity_never_gathers_basket_shapes(spark, sf001):
    plan = loyalty.run_menu_item_affinity_lift(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_approx_pickup_wait_quantiles(spark, sf001):
    items = cleaning.clean_items(Feeds(spark, sf001).customer_orders)
    trips = cleaning.clean_trips(Feeds(spark, sf001).runner_orders)
    waits = couriers.order_waits(items, trips).where("wait IS NOT NULL")
    by_courier = {}
    for r in waits.select("runner_id", "wait").collect():
        by_courier.setdefault(r[0], []).append(r[1])
    got = couriers.approx_pickup_wait_quantiles(items, trips).collect()
    assert {r.runner_id for r in got} == set(by_courier)
    for r in got:
        values = sorted(by_courier[r.runner_id])
        n = len(values)
        assert r.waits == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r.wait_p50), (0.9, r.wait_p90)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - slack <= target <= hi + slack


# --- sampling and models -------------------------------------------------------------------


def test_sampled_order_audit(spark, sf001):
    trips = cleaning.clean_trips(Feeds(spark, sf001).runner_orders)
    delivered = Counter(r[0] for r in cleaning.delivered(trips).select("runner_id").collect())
    first = couriers.sampled_order_audit(trips, k=5, seed=1).collect()
    again = couriers.sampled_order_audit(trips, k=5, seed=1).collect()
    other = couriers.sampled_order_audit(trips, k=5, seed=2).collect()
    assert sorted(first) == sorted(again)
    assert sorted(first) != sorted(other)
    per_courier = Counter(r.runner_id for r in first)
    assert per_courier == {rid: min(5, n) for rid, n in delivered.items()}
    pairs = {(r.runner_id, r.order_id) for r in first}
    assert len(pairs) == len(first)
    valid = {tuple(r) for r in cleaning.delivered(trips).select("runner_id", "order_id").collect()}
    assert pairs <= valid


def test_sample_is_uniform(spark):
    # Made-up trips: 400 couriers with 40 delivered orders each; every courier
    # draws 4, so each order position should be drawn about 40 times.
    rows = [(c * 1000 + i, c, None, None, None, None) for c in range(400) for i in range(40)]
    trips = spark.createDataFrame(rows, schemas.TRIPS)
    picked = couriers.sampled_order_audit(trips, k=4, seed=3).collect()
    hits = Counter(r.order_id % 1000 for r in picked)
    expected = 400 * 4 / 40
    assert len(picked) == 1600 and len(hits) == 40
    assert all(abs(c - expected) < 5 * np.sqrt(expected) for c in hits.values())


def test_duration_fit_matches_least_squares(spark, sf001):
    trips = cleaning.clean_trips(Feeds(spark, sf001).runner_orders)
    pts = cleaning.delivered(trips).where("distance IS NOT NULL AND duration IS NOT NULL")
    xy = np.array([(float(r.distance), float(r.duration)) for r in pts.collect()])
    slope, intercept = np.polyfit(xy[:, 0], xy[:, 1], 1)
    resid = xy[:, 1] - (intercept + slope * xy[:, 0])
    r2 = 1 - (resid**2).sum() / ((xy[:, 1] - xy[:, 1].mean()) ** 2).sum()
    got = couriers.delivery_duration_fit(trips).first()
    assert got.n == len(xy)
    assert got.slope == pytest.approx(slope) and got.intercept == pytest.approx(intercept)
    assert got.r2 == pytest.approx(r2)


# --- dense ids, tables, merges -------------------------------------------------------------


def test_dense_ids_do_not_depend_on_partitioning(spark, sf0001):
    raw = Feeds(spark, sf0001).customer_orders
    key = [F.col(c).asc_nulls_first() for c in cleaning.ITEM_ORDER]
    a = cleaning.clean_order_items(raw).collect()
    b = with_dense_ids(cleaning.clean_items(raw).repartition(7), "order_id", key, rows_per_range=50)
    b = b.select(*cleaning.clean_order_items(raw).columns).collect()
    assert sorted(r.id for r in a) == list(range(1, raw.count() + 1))
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_dense_ids_with_gaps_and_nulls_in_the_key(spark):
    # Made-up keys: two far-apart id blocks, repeated keys and NULL keys.
    keys = [None, None] + list(range(10)) * 3 + [10**15 + i for i in range(40)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, v long")
    order = [F.col("k").asc_nulls_first(), F.col("v").asc()]
    got = with_dense_ids(df, "k", order, rows_per_range=10).collect()
    expected = sorted(keys, key=lambda k: (k is not None, k if k is not None else 0))
    by_id = [r.k for r in sorted(got, key=lambda r: r.id)]
    assert [r.id for r in sorted(got, key=lambda r: r.id)] == list(range(1, len(keys) + 1))
    assert by_id == expected


def test_ingest_fails_on_schema_mismatch_and_keeps_tables(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tavola-store-"))
    cleaning.ingest_feeds(spark, sf0001, store, schemas.LOYALTY_FEEDS)
    before = store.current("diner_sales")
    wrong = {**schemas.LOYALTY_FEEDS, "diner_menu": schemas.DINER_MEMBERS}
    with pytest.raises(SchemaMismatch):
        cleaning.ingest_feeds(spark, sf0001, store, wrong)
    assert store.current("diner_sales") == before


def test_create_like_makes_an_empty_table_with_the_same_columns(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tavola-store-"))
    like = Feeds(spark, sf0001).runner_orders
    table = store.create_like("dispatch", like)
    assert table.count() == 0 and table.schema == like.schema


def test_refresh_rerun_after_a_stop_gives_the_same_tables(spark, sf0001):
    from tavola.plans import operations

    store = TableStore(spark, tempfile.mkdtemp(prefix="tavola-marts-"))
    first = {r.table_name: r.rows for r in operations.refresh_delivery_marts(spark, sf0001, store).collect()}
    before = {n: sorted(map(tuple, store.read(n).collect()), key=repr) for n in first}
    # A version folder left without its commit marker, as by a run stopped mid-write.
    spark.range(1).write.parquet(f"{store.root}/trips/v999999999999999-stopped")
    second = {r.table_name: r.rows for r in operations.refresh_delivery_marts(spark, sf0001, store).collect()}
    assert first == second
    assert set(first) == {"items", "trips", "ratings", "delivery_summary"}
    for name, rows in before.items():
        assert sorted(map(tuple, store.read(name).collect()), key=repr) == rows


def test_uncommitted_versions_are_invisible(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tavola-store-"))
    store.write("t", spark.range(3))
    # A version folder without its commit marker, as left by a job that stopped.
    spark.range(10).write.parquet(f"{store.root}/t/v9999999999999-partial")
    assert store.read("t").count() == 3


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="tavola-store-"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merges_are_idempotent(spark, sf0001):
    feed = Feeds(spark, sf0001).runner_orders
    first, second = feed.randomSplit([1.0, 1.0], 3)
    trips = merges.merge_trips(_store(spark), [first, second, first, second])
    assert _rows(trips) == _rows(cleaning.clean_trips(feed))
    members = Feeds(spark, sf0001).diner_members
    table = merges.merge_members(_store(spark), [members, members])
    assert table.count() == members.select("customer_id").distinct().count()


def test_merged_rows_replace_stored_ones(spark):
    """Made-up keyed rows; a version without its marker stands for a merge that stopped."""
    store = _store(spark)
    for rows in ([("a", 1, 1), ("b", 2, 2)], [("a", 3, None)], [("a", 3, None)], [("c", 0, 0)]):
        merge_batch(store, "t", spark.createDataFrame(rows, "id string, n int, m int"), newest_row("id"))
    spark.createDataFrame([("z", 9, 9)], "id string, n int, m int").write.parquet(f"{store.root}/t/v999999999999999-stopped")
    assert _rows(store.read("t")) == [("a", 3, None), ("b", 2, 2), ("c", 0, 0)]


def test_order_facts_do_not_depend_on_batches(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    parts = {
        "orders": merges.ordered_parts(feeds.customer_orders, feeds.pizza_names),
        "trips": merges.dispatched_parts(feeds.runner_orders),
        "ratings": merges.rated_parts(feeds.runner_ratings),
    }
    whole = _store(spark)
    for name, rows in parts.items():
        merges.merge_order_parts(whole, name, rows)
    cut = _store(spark)
    batches = [(f"{name} {n}", piece) for name, rows in parts.items() for n, piece in enumerate(rows.randomSplit([1.0, 2.0], 4))]
    for name, rows in [*reversed(batches), *batches[:2]]:
        merges.merge_order_parts(cut, name, rows)
    facts = merges.order_facts(whole)
    assert _rows(facts) == _rows(merges.order_facts(cut))
    earned = facts.agg(F.sum(F.col("revenue") + F.col("extras_charge"))).first()[0]
    assert earned == pricing.revenue_with_extras(cleaning.clean_items(feeds.customer_orders), feeds.pizza_names).first()[0]


def test_hourly_load_splits_trips_at_hour_boundaries(spark):
    # Made-up trips: across an hour, ending exactly on the hour, zero minutes, cancelled.
    t = dt.datetime
    rows = [
        (1, 7, t(2024, 1, 1, 10, 50), None, 20, None),
        (2, 7, t(2024, 1, 1, 11, 30), None, 30, None),
        (3, 7, t(2024, 1, 1, 11, 0), None, 0, None),
        (4, 7, t(2024, 1, 1, 11, 0), None, 15, "Customer Cancelled"),
        (5, 8, None, None, 15, None),
    ]
    trips = spark.createDataFrame(rows, schemas.TRIPS)
    got = sorted(tuple(r) for r in couriers.courier_hourly_load(trips).collect())
    assert got == [(7, t(2024, 1, 1, 10), 1, 10.0), (7, t(2024, 1, 1, 11), 2, 40.0)]


# --- sessions and ledger invariants --------------------------------------------------------


def test_sessions_split_on_gaps_longer_than_an_hour(spark):
    # Made-up orders of two customers, across midnight and at exactly one hour apart.
    t = dt.datetime
    rows = [
        (1, 7, 1, None, None, t(2024, 1, 1, 23, 30)),
        (2, 7, 1, None, None, t(2024, 1, 2, 0, 30)),  # exactly 60 minutes later: same session
        (3, 7, 1, None, None, t(2024, 1, 2, 1, 31)),  # 61 minutes later: new session
        (4, 7, 2, None, None, t(2024, 1, 2, 1, 31)),  # same instant: same session
        (4, 7, 2, None, None, t(2024, 1, 2, 1, 31)),
        (5, 8, 1, None, None, t(2024, 1, 2, 1, 0)),
        (6, 8, 1, None, None, None),
    ]
    items = spark.createDataFrame(rows, schemas.CUSTOMER_ORDERS)
    got = sorted(tuple(r) for r in orders.customer_order_sessions(items).collect())
    assert got == [
        (7, t(2024, 1, 1, 23, 30), t(2024, 1, 2, 0, 30), 2, 2),
        (7, t(2024, 1, 2, 1, 31), t(2024, 1, 2, 1, 31), 2, 3),
        (8, t(2024, 1, 2, 1, 0), t(2024, 1, 2, 1, 0), 1, 1),
    ]


def test_ledger_keeps_every_sale(spark, sf0001):
    f = Feeds(spark, sf0001)
    ledger = loyalty.ranked_purchase_ledger(f.diner_sales, f.diner_menu, f.diner_members)
    assert ledger.count() == f.diner_sales.count()
    assert ledger.repartition(5).count() == f.diner_sales.count()


def test_net_revenue_as_published_equals_the_pair_sum(spark, sf0001):
    f = Feeds(spark, sf0001)
    items, trips = cleaning.clean_items(f.customer_orders), cleaning.clean_trips(f.runner_orders)
    orev = pricing.order_revenue(items, f.pizza_names).collect()
    pays = [(r.order_id, r.distance) for r in trips.collect()]
    total = 0
    for o in orev:
        for oid, dist in pays:
            if o.order_id != oid:
                total += (o.revenue or 0) - (float(dist) * 0.30 if dist is not None else 0)
    got = pricing.net_revenue_as_published(items, f.pizza_names, trips).first()[0]
    assert float(got) == pytest.approx(total, abs=0.01)


# --- plan shapes ---------------------------------------------------------------------------


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf0001):
    f = Feeds(spark, sf0001)
    plan = _plan(loyalty.promo_points(f.diner_sales, f.diner_menu, f.diner_members))
    assert "PushedFilters: [IsNotNull(order_date), LessThan(order_date" in plan


def test_list_texts_are_never_join_keys(spark, sf0001):
    f = Feeds(spark, sf0001)
    items = cleaning.clean_items(f.customer_orders).withColumn("id", F.monotonically_increasing_id())
    for result in (
        ingredients.decoded_order_items(items, f.pizza_names, f.pizza_toppings),
        ingredients.item_ingredient_lists(items, f.pizza_names, f.pizza_recipes, f.pizza_toppings),
    ):
        joins = [line for line in _plan(result).splitlines() if "Join " in line]
        assert joins
        assert not any("exclusions" in line or "extras" in line for line in joins)


def test_scratch_tables_take_space_only_while_needed(spark, tmp_path):
    others = TableStore(spark, str(tmp_path))
    others.write("rows", spark.range(3))
    scratch = ScratchStore(spark, str(tmp_path))
    first = scratch.write("rows", spark.range(5))
    second = scratch.write("rows", first.groupBy("id").count())
    assert second.count() == 5
    assert len(list(tmp_path.glob("rows/v*"))) == 2
    scratch.drop("rows", "never written")
    assert others.read("rows").count() == 3
