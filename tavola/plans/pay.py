"""Weekly pay statements of the couriers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.times import week_start_monday
from tavola.plans.cleaning import TRIPS_CTE_SQL, clean_trips, delivered
from tavola.plans.pricing import COURIER_PAY_PER_KM
from tavola.sources.feeds import Feeds
from tavola.sources.tables import TableStore, checkpoint_root


def weekly_statements(trips: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Pay per week and courier: (week_start, runner_id, deliveries, late_deliveries, distance, pay).

    A delivery is paid in the week in which its record was first loaded, which may
    be after that of the trip; copies loaded later change nothing.
    """
    reported = arrivals.groupBy("order_id").agg(week_start_monday(F.min("arrived_at")).alias("week_start"))
    paid = delivered(trips).join(reported, "order_id")
    totals = paid.groupBy("week_start", "runner_id").agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("pickup_time") < F.col("week_start")).alias("late_deliveries"),
        F.coalesce(F.sum("distance"), F.lit(0)).cast("decimal(38,2)").alias("distance"),
    )
    pay = F.round(F.lit(COURIER_PAY_PER_KM).cast("decimal(3,2)") * F.col("distance").cast("decimal(30,2)"), 2)
    return totals.withColumn("pay", pay.cast("decimal(38,2)"))


def pay_run(store: TableStore, trips: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Bring the table ``pay_statements`` up to date and return it.

    The newest week of the table is still open; those before it are closed and
    stay as they were paid, whatever the feeds say now.
    """
    statements = weekly_statements(trips, arrivals)
    if store.exists("pay_statements"):
        paid = store.read("pay_statements")
        open_week = paid.agg(F.max("week_start")).first()[0]
        if open_week is not None:
            statements = paid.where(F.col("week_start") < F.lit(open_week)).unionByName(statements.where(F.col("week_start") >= F.lit(open_week)))
    return store.write("pay_statements", statements)


def run_courier_pay_run(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    store = TableStore(spark, f"{checkpoint_root(spark)}/tavola/pay-{hashlib.sha1(folder.encode()).hexdigest()[:12]}")
    return pay_run(store, clean_trips(feeds.runner_orders), feeds.dispatch_arrivals)


COURIER_PAY_RUN_SQL = f"""WITH {TRIPS_CTE_SQL},
r AS (SELECT order_id, CAST(date_trunc('week', min(arrived_at)) AS DATE) AS week_start FROM dispatch_arrivals GROUP BY 1)
SELECT week_start, runner_id, count(*) AS deliveries, count(*) FILTER (pickup_time < week_start) AS late_deliveries,
       coalesce(sum(distance), 0) AS distance, round({COURIER_PAY_PER_KM} * coalesce(sum(distance), 0), 2) AS pay
FROM trips JOIN r USING (order_id) WHERE cancellation IS NULL GROUP BY 1, 2
"""
