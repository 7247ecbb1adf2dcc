"""Cleaning and loading of the delivery feeds.

* ``clean_items``: the pizza-order feed with blank list spellings as NULL. Every
  delivery report starts from it. ``clean_order_items`` adds dense ids and
  writes the table; reports that only count skip the ids and their sort.
* ``clean_trips``: the dispatch feed as typed trips, re-sent copies collapsed.
  The raw rows are shuffled once by ``order_id``; the de-duplication and the
  joins to orders that follow reuse that partitioning.
* ``validated_ratings``: ratings checked against the rating rules, with a
  quarantine for the rest.
* ``extend_catalogue`` and the two ingest jobs write tables through the
  versioned table store, so readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.text import (
    blank_to_null,
    blank_to_null_trimmed,
    parse_km,
    parse_local_timestamp,
    parse_minutes,
)
from tavola.operators.dense_ids import with_dense_ids
from tavola.operators.validation import split_by_rules
from tavola.sources import schemas
from tavola.sources.feeds import Feeds, check_schema, feed_path
from tavola.sources.tables import TableStore, store_for

# Rating rules: highest accepted rating, lowest under the strict rules, longest comment.
MAX_RATING = 5
MIN_RATING_STRICT = 1
MAX_COMMENT_CHARS = 200

# --- order items ---------------------------------------------------------------------------


def clean_items(customer_orders: DataFrame) -> DataFrame:
    """Order rows with NULL for blank exclusions and extras; other columns unchanged."""
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        blank_to_null("exclusions").alias("exclusions"),
        blank_to_null("extras").alias("extras"),
        "order_time",
    )


# Sort order of the dense item ids (NULLs first).
ITEM_ORDER = ("order_id", "pizza_id", "exclusions", "extras", "order_time")


def clean_order_items(customer_orders: DataFrame) -> DataFrame:
    """Cleaned order rows with a dense id 1..n in (order_id, pizza_id, exclusions, extras, time) order."""
    items = clean_items(customer_orders)
    ordered = with_dense_ids(
        items, "order_id", [F.col(c).asc_nulls_first() for c in ITEM_ORDER]
    )
    return ordered.select("id", *schemas.CUSTOMER_ORDERS.fieldNames())


# DuckDB: a blank test over trimmed, lower-cased text.
def _blank_sql(col: str) -> str:
    return f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')) IN ('', 'null')"


ITEMS_CTE_SQL = f"""
items AS (
    SELECT order_id, customer_id, pizza_id,
           CASE WHEN {_blank_sql('exclusions')} THEN NULL ELSE exclusions END AS exclusions,
           CASE WHEN {_blank_sql('extras')} THEN NULL ELSE extras END AS extras,
           order_time
    FROM customer_orders
)"""

ITEMS_WITH_IDS_CTE_SQL = """
items_id AS (
    SELECT CAST(row_number() OVER (ORDER BY order_id NULLS FIRST, pizza_id NULLS FIRST,
                exclusions NULLS FIRST, extras NULLS FIRST, order_time NULLS FIRST) AS BIGINT) AS id,
           order_id, customer_id, pizza_id, exclusions, extras, order_time
    FROM items
)"""

CLEAN_ORDER_ITEMS_SQL = f"WITH {ITEMS_CTE_SQL}, {ITEMS_WITH_IDS_CTE_SQL} SELECT * FROM items_id"


# --- trips ---------------------------------------------------------------------------------


def clean_trips(runner_orders: DataFrame) -> DataFrame:
    """Typed trips, one per distinct raw record (re-sent copies count once).

    Copies are found next to each other in records sorted by order. A sort can
    spill and serves the joins by order that follow, where hashing would hold
    every record in memory.
    """
    copies = Window.partitionBy("order_id", *(c for c in runner_orders.columns if c != "order_id")).orderBy("order_id")
    numbered = runner_orders.repartition("order_id").withColumn("copy", F.row_number().over(copies))
    distinct_records = numbered.where(F.col("copy") == 1)
    return distinct_records.select(
        "order_id",
        "runner_id",
        parse_local_timestamp("pickup_time").alias("pickup_time"),
        parse_km("distance").alias("distance"),
        parse_minutes("duration").alias("duration"),
        blank_to_null_trimmed("cancellation").alias("cancellation"),
    )


def trip_outcomes(runner_orders: DataFrame, *others: str) -> DataFrame:
    """(order_id, *others, cancellation) of every dispatch record, re-sent copies included.

    Enough to tell which orders were delivered, without collapsing the copies.
    """
    return runner_orders.select("order_id", *others, blank_to_null_trimmed("cancellation").alias("cancellation"))


def delivered(trips: DataFrame) -> DataFrame:
    """Trips whose cleaned cancellation is NULL."""
    return trips.where(F.col("cancellation").isNull())


def _trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


TRIPS_CTE_SQL = f"""
trips AS (
    SELECT order_id, runner_id,
           TRY_CAST(CASE WHEN regexp_full_match({_trim_sql('pickup_time')},
                    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                    THEN {_trim_sql('pickup_time')} END AS TIMESTAMP) AS pickup_time,
           TRY_CAST(NULLIF(regexp_extract(lower({_trim_sql('distance')}),
                    '^([0-9]+(\\.[0-9]+)?)\\s*(km)?$', 1), '') AS DECIMAL(9,2)) AS distance,
           TRY_CAST(NULLIF(regexp_extract(lower({_trim_sql('duration')}),
                    '^([0-9]+)\\s*[a-z]*$', 1), '') AS INTEGER) AS duration,
           CASE WHEN {_blank_sql('cancellation')} THEN NULL
                ELSE {_trim_sql('cancellation')} END AS cancellation
    FROM (SELECT DISTINCT * FROM runner_orders)
)"""

CLEAN_TRIPS_SQL = f"WITH {TRIPS_CTE_SQL} SELECT * FROM trips"

DELIVERY_CTES_SQL = f"WITH {ITEMS_CTE_SQL}, {TRIPS_CTE_SQL}"


# --- ratings -------------------------------------------------------------------------------


def rating_rules(*, strict: bool = False):
    """Rules in the order they are checked; the first broken one is reported."""
    rules = [
        ("runner_id_missing", F.col("runner_id").isNotNull()),
        ("order_id_missing", F.col("order_id").isNotNull()),
        ("rating_missing", F.col("rating").isNotNull()),
        ("rating_above_max", F.col("rating") <= MAX_RATING),
    ]
    if strict:
        rules.append(("rating_below_min", F.col("rating") >= MIN_RATING_STRICT))
    rules.append(
        (
            "comment_too_long",
            F.col("comments").isNull() | (F.char_length("comments") <= MAX_COMMENT_CHARS),
        )
    )
    return rules


def validate_ratings(ratings: DataFrame, *, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted ratings, rejected ratings with ``broken_rule``); rows are never changed."""
    return split_by_rules(ratings, rating_rules(strict=strict))


def _ratings_sql(strict: bool) -> str:
    low = f" AND rating >= {MIN_RATING_STRICT}" if strict else ""
    return f"""
SELECT runner_id, order_id, comments, rating FROM runner_ratings
WHERE runner_id IS NOT NULL AND order_id IS NOT NULL AND rating IS NOT NULL
  AND rating <= {MAX_RATING}{low}
  AND (comments IS NULL OR length(comments) <= {MAX_COMMENT_CHARS})
"""


VALIDATED_RATINGS_SQL = _ratings_sql(strict=False)
VALIDATED_RATINGS_STRICT_SQL = _ratings_sql(strict=True)


# --- catalogue -----------------------------------------------------------------------------

# Default new pizza for extend_catalogue: id, name and topping list.
NEW_PIZZA_ID = 6
NEW_PIZZA_NAME = "House Special"
NEW_PIZZA_TOPPINGS = "1, 4, 8, 14, 22"


def extend_catalogue(
    spark: SparkSession,
    names: DataFrame,
    recipes: DataFrame,
    *,
    pizza_id: int = NEW_PIZZA_ID,
    pizza_name: str = NEW_PIZZA_NAME,
    toppings: str = NEW_PIZZA_TOPPINGS,
) -> tuple[DataFrame, DataFrame]:
    """Names and recipes with the new pizza added, unless its id already has a name."""
    known = names.select("pizza_id")
    new_name = spark.createDataFrame([(pizza_id, pizza_name)], schemas.PIZZA_NAMES)
    new_recipe = spark.createDataFrame([(pizza_id, toppings)], schemas.PIZZA_RECIPES)
    return (
        names.unionByName(new_name.join(known, "pizza_id", "left_anti")),
        recipes.unionByName(new_recipe.join(known, "pizza_id", "left_anti")),
    )


def catalogue_view(names: DataFrame, recipes: DataFrame) -> DataFrame:
    """One row per pizza in either table, with its name and topping list."""
    return names.join(recipes, "pizza_id", "full").select("pizza_id", "pizza_name", "toppings")


EXTEND_CATALOGUE_SQL = f"""
WITH new_row AS (
    SELECT {NEW_PIZZA_ID} AS pizza_id WHERE NOT EXISTS (
        SELECT 1 FROM pizza_names WHERE pizza_id = {NEW_PIZZA_ID})
), n AS (
    SELECT pizza_id, pizza_name FROM pizza_names
    UNION ALL SELECT pizza_id, '{NEW_PIZZA_NAME}' FROM new_row
), r AS (
    SELECT pizza_id, toppings FROM pizza_recipes
    UNION ALL SELECT pizza_id, '{NEW_PIZZA_TOPPINGS}' FROM new_row
)
SELECT coalesce(n.pizza_id, r.pizza_id) AS pizza_id, n.pizza_name, r.toppings
FROM n FULL JOIN r ON n.pizza_id = r.pizza_id
"""


# --- ingestion -----------------------------------------------------------------------------


def ingest_feeds(
    spark: SparkSession, folder: str, store: TableStore, declared: dict
) -> DataFrame:
    """Check every feed's schema, then write all of them; returns (table_name, rows).

    A mismatch raises before anything is written, so earlier tables stay in force.
    """
    for name, schema in declared.items():
        check_schema(spark.read.parquet(feed_path(folder, name)).schema, schema, name)
    frames = {
        name: spark.read.schema(schema).parquet(feed_path(folder, name))
        for name, schema in declared.items()
    }
    written = store.write_all(frames)
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, path in written.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _row_counts_sql(names) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {n}" for n in names
    )


INGEST_LOYALTY_TABLES_SQL = _row_counts_sql(schemas.LOYALTY_FEEDS)
INGEST_DELIVERY_FEEDS_SQL = _row_counts_sql(schemas.DELIVERY_FEEDS)


# --- jobs over a folder of feeds -----------------------------------------------------------


def run_clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the order feed, number its rows and replace the ``items`` table."""
    items = clean_order_items(Feeds(spark, folder).customer_orders)
    return store_for(spark).write("items", items)


def run_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the dispatch feed and replace the ``trips`` table."""
    trips = clean_trips(Feeds(spark, folder).runner_orders)
    return store_for(spark).write("trips", trips)


def _run_validation(spark: SparkSession, folder: str, strict: bool) -> DataFrame:
    accepted, rejected = validate_ratings(Feeds(spark, folder).runner_ratings, strict=strict)
    suffix = "_strict" if strict else ""
    written = store_for(spark).write_all(
        {f"ratings{suffix}": accepted, f"ratings{suffix}_quarantine": rejected}
    )
    return spark.read.parquet(written[f"ratings{suffix}"])


def run_validated_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted ratings (upper bound only); rejected rows go to the quarantine table."""
    return _run_validation(spark, folder, strict=False)


def run_validated_ratings_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted ratings within 1 to 5; rejected rows go to the quarantine table."""
    return _run_validation(spark, folder, strict=True)


def run_extend_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Append the new pizza to the names and recipes tables and return the catalogue."""
    feeds = Feeds(spark, folder)
    names, recipes = extend_catalogue(spark, feeds.pizza_names, feeds.pizza_recipes)
    written = store_for(spark).write_all({"pizza_names": names, "pizza_recipes": recipes})
    return catalogue_view(
        spark.read.parquet(written["pizza_names"]), spark.read.parquet(written["pizza_recipes"])
    )


def run_ingest_loyalty_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three loyalty feeds as typed tables."""
    return ingest_feeds(spark, folder, store_for(spark, "raw"), schemas.LOYALTY_FEEDS)


def run_ingest_delivery_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seven delivery feeds as typed tables."""
    return ingest_feeds(spark, folder, store_for(spark, "raw"), schemas.DELIVERY_FEEDS)
