"""Ingredient reports: decoded lists, labels, per-item ingredient lists, usage and topping cost.

The topping catalogue has a fixed, small number of rows. It travels with each
pizza of the catalogue as a map, so an item's lists are decoded within the
item's own row, with array functions: list texts are never join keys, and the
commonest ones (most items have no changes) weigh on no single task. Usage
reports first count items per combination of (pizza_id, exclusions, extras),
with partial aggregation before the shuffle, and then weight each combination's
toppings by its count.

Topping lists are parsed as comma lists of whole numbers; ids missing from the
topping catalogue are ignored, and a list names an id once however often it
repeats it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.text import parse_id_list
from tavola.functions.times import week_start_monday
from tavola.operators.ranking import alphabetical, join_sorted, top_one
from tavola.plans.cleaning import (
    DELIVERY_CTES_SQL,
    ITEMS_CTE_SQL,
    ITEMS_WITH_IDS_CTE_SQL,
    clean_items,
    clean_order_items,
    trip_outcomes,
)
from tavola.plans.orders import delivered_items
from tavola.plans.sql_text import id_list_sql
from tavola.sources.feeds import Feeds
from tavola.sources.tables import store_for

# An item's ingredients depend only on these columns.
COMBO = ["pizza_id", "exclusions", "extras"]


def _ids(c: str) -> Column:
    return F.coalesce(F.array_distinct(parse_id_list(c)), F.array().cast("array<int>"))


def _weighted(ids: Column, weight: int) -> Column:
    return F.transform(ids, lambda t: F.struct(t.alias("topping_id"), F.lit(weight).alias("w")))


def _with_topping_names(pizzas: DataFrame, toppings: DataFrame) -> DataFrame:
    """Catalogue rows with ``topping_names`` on each: a map from every topping id to its name."""
    entries = F.collect_list(F.struct("topping_id", "topping_name"))
    return pizzas.withColumn("topping_names", toppings.agg(F.map_from_entries(entries)).scalar())


def _known_names(ids: Column) -> Column:
    """The names of those ids that the catalogue row's ``topping_names`` has."""
    return F.array_compact(F.transform(ids, lambda t: F.col("topping_names")[t]))


def _listed(names: Column) -> Column:
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


# --- decoding lists ------------------------------------------------------------------------


def decoded_order_items(items: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Items with pizza and topping ids replaced by names; items of unknown pizzas are dropped.

    A list's names are in topping id order; NULL when it names no known topping.
    """
    return items.join(_with_topping_names(names, toppings), "pizza_id").select(
        "id",
        "order_id",
        "customer_id",
        "pizza_name",
        "order_time",
        *(_listed(_known_names(F.array_sort(_ids(c)))).alias(c) for c in ("exclusions", "extras")),
    )


_DECODED_LISTS_SQL = f"""
texts AS (
    SELECT DISTINCT text FROM (SELECT exclusions AS text FROM items_id
                               UNION ALL SELECT extras FROM items_id) WHERE text IS NOT NULL
), text_ids AS (
    SELECT DISTINCT text, unnest({id_list_sql('text')}) AS topping_id FROM texts
), decoded AS (
    SELECT text, string_agg(tp.topping_name, ', ' ORDER BY tp.topping_id) AS names
    FROM text_ids JOIN pizza_toppings tp USING (topping_id) GROUP BY text
), decoded_items AS (
    SELECT i.id, i.order_id, i.customer_id, n.pizza_name, i.order_time,
           de.names AS exclusions, dx.names AS extras
    FROM items_id i JOIN pizza_names n USING (pizza_id)
    LEFT JOIN decoded de ON de.text = i.exclusions
    LEFT JOIN decoded dx ON dx.text = i.extras
)"""

DECODED_ORDER_ITEMS_SQL = f"""WITH {ITEMS_CTE_SQL},
{ITEMS_WITH_IDS_CTE_SQL},
{_DECODED_LISTS_SQL.strip()}
SELECT * FROM decoded_items
"""


def order_item_labels(decoded: DataFrame) -> DataFrame:
    """``<pizza>[ - Exclude <names>][ - Extra <names>]`` for each decoded item."""
    label = F.concat_ws(
        "",
        F.col("pizza_name"),
        F.when(F.col("exclusions").isNotNull(), F.concat(F.lit(" - Exclude "), "exclusions")),
        F.when(F.col("extras").isNotNull(), F.concat(F.lit(" - Extra "), "extras")),
    )
    return decoded.select("id", "pizza_name", "extras", "exclusions", label.alias("order_item"))


ORDER_ITEM_LABELS_SQL = DECODED_ORDER_ITEMS_SQL.replace(
    "SELECT * FROM decoded_items",
    """SELECT id, pizza_name, extras, exclusions,
       pizza_name || coalesce(' - Exclude ' || exclusions, '') || coalesce(' - Extra ' || extras, '')
           AS order_item
FROM decoded_items""",
)


def standard_ingredients(recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each named pizza's recipe as topping names in topping id order."""
    ids = recipes.select("pizza_id", F.explode(_ids("toppings")).alias("topping_id"))
    return (
        ids.join(toppings, "topping_id")
        .join(names, "pizza_id")
        .groupBy("pizza_id", "pizza_name")
        .agg(
            join_sorted(
                F.collect_list(F.struct("topping_id", "topping_name")), "topping_name"
            ).alias("ingredients")
        )
        .select("pizza_name", "ingredients")
    )


STANDARD_INGREDIENTS_SQL = f"""
WITH r AS (SELECT DISTINCT pizza_id, unnest({id_list_sql('toppings')}) AS topping_id
           FROM pizza_recipes)
SELECT n.pizza_name, string_agg(tp.topping_name, ', ' ORDER BY tp.topping_id) AS ingredients
FROM r JOIN pizza_toppings tp USING (topping_id) JOIN pizza_names n USING (pizza_id)
GROUP BY n.pizza_id, n.pizza_name
"""


def most_common_topping(
    items: DataFrame, names: DataFrame, toppings: DataFrame, list_col: str, out: str
) -> DataFrame:
    """The topping named most often in ``list_col`` over items of known pizzas."""
    per_text = (
        items.join(names.select("pizza_id"), "pizza_id", "left_semi")
        .where(F.col(list_col).isNotNull())
        .groupBy(list_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_topping = (
        per_text.select("n", F.explode(_ids(list_col)).alias("topping_id"))
        .join(toppings, "topping_id")
        .groupBy("topping_id", "topping_name")
        .agg(F.sum("n").alias("n"))
    )
    name = F.col("topping_name")
    return top_one(per_topping, [F.desc("n"), *alphabetical(name)]).select(name.alias(out))


def most_common_extra(items: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    return most_common_topping(items, names, toppings, "extras", "most_common_extra")


def most_common_exclusion(items: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    return most_common_topping(items, names, toppings, "exclusions", "most_common_exclusion")


def _most_common_sql(col: str, out: str) -> str:
    return f"""WITH {ITEMS_CTE_SQL},
rows AS (SELECT row_number() OVER () AS rid, i.{col} FROM items i
         WHERE i.pizza_id IN (SELECT pizza_id FROM pizza_names) AND i.{col} IS NOT NULL),
ids AS (SELECT DISTINCT rid, unnest({id_list_sql(col)}) AS topping_id FROM rows)
SELECT tp.topping_name AS {out}
FROM ids JOIN pizza_toppings tp USING (topping_id)
GROUP BY tp.topping_id, tp.topping_name
ORDER BY count(*) DESC, lower(tp.topping_name), tp.topping_name
LIMIT 1
"""


MOST_COMMON_EXTRA_SQL = _most_common_sql("extras", "most_common_extra")
MOST_COMMON_EXCLUSION_SQL = _most_common_sql("exclusions", "most_common_exclusion")


# --- topping arithmetic --------------------------------------------------------------------


def with_portions(rows: DataFrame) -> DataFrame:
    """Rows with the ids of the toppings that go on ``once`` and ``twice``, from ``recipe_ids``, ``extras`` and ``exclusions``.

    The recipe and the extras give a portion each, an exclusion takes one away.
    The lists are parsed in a projection of their own, so each is parsed once.
    """
    parsed = rows.withColumns({"extra_ids": _ids("extras"), "excluded_ids": _ids("exclusions"), "standard_ids": _recipe_ids()})
    both = F.array_intersect("standard_ids", "extra_ids")
    portions = parsed.withColumn("twice", F.array_except(both, "excluded_ids"))
    some = F.array_union(F.array_except(F.array_union("standard_ids", "extra_ids"), "excluded_ids"), both)
    return portions.withColumn("once", F.array_except(some, "twice"))


def _recipe_ids() -> Column:
    return F.coalesce("recipe_ids", F.array().cast("array<int>"))


def with_recipe(rows: DataFrame, recipes: DataFrame) -> DataFrame:
    """Rows with the recipe of their pizza as ``recipe_ids``, NULL for pizzas without one."""
    return rows.join(recipes.select("pizza_id", _ids("toppings").alias("recipe_ids")), "pizza_id", "left")


def item_ingredient_lists(
    items: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Each item's remaining toppings, alphabetical, with ``2x`` before doubled ones.

    Items without any topping left are dropped.
    """
    # Names and recipes are joined one by one: of a join of the two, Spark only guesses
    # the size, and may shuffle all items by pizza instead of broadcasting it.
    named = with_recipe(items.join(_with_topping_names(names, toppings), "pizza_id"), recipes)

    def labelled(ids: Column, prefix: str) -> Column:
        return F.transform(
            _known_names(ids),
            lambda n: F.struct(F.lower(n).alias("k1"), n.alias("k2"), F.concat(F.lit(prefix), n).alias("label")),
        )

    labels = join_sorted(F.concat(labelled(F.col("once"), ""), labelled(F.col("twice"), "2x")), "label")
    text = F.concat("pizza_name", F.lit(": "), labels)
    # Exploding a list of one drops NULL texts; a filter would have every text built twice.
    return with_portions(named).select(
        "id", "order_id", F.explode(F.array_compact(F.array(text))).alias("ingredient_list")
    )


def per_item_weights_sql(source: str) -> str:
    """Rows (rid, topping_id, w, src) for the items of ``source`` (which has rid)."""
    return f"""
    SELECT d.rid, unnest({id_list_sql('r.toppings')}) AS topping_id, 1 AS w, 'r' AS src
    FROM {source} d JOIN pizza_recipes r USING (pizza_id)
    UNION ALL SELECT rid, unnest({id_list_sql('extras')}), 1, 'x' FROM {source}
    UNION ALL SELECT rid, unnest({id_list_sql('exclusions')}), -1, 'e' FROM {source}"""


ITEM_INGREDIENT_LISTS_SQL = f"""WITH {ITEMS_CTE_SQL},
{ITEMS_WITH_IDS_CTE_SQL},
d AS (SELECT i.id AS rid, i.*, n.pizza_name FROM items_id i JOIN pizza_names n USING (pizza_id)),
w AS (SELECT DISTINCT * FROM ({per_item_weights_sql('d')})),
nets AS (SELECT rid, tp.topping_id, tp.topping_name, sum(w) AS net
         FROM w JOIN pizza_toppings tp USING (topping_id) GROUP BY 1, 2, 3 HAVING sum(w) > 0),
lists AS (SELECT rid, string_agg(CASE WHEN net > 1 THEN net || 'x' || topping_name
                                      ELSE topping_name END,
                                 ', ' ORDER BY lower(topping_name), topping_name) AS l
          FROM nets GROUP BY rid)
SELECT d.id, d.order_id, d.pizza_name || ': ' || lists.l AS ingredient_list
FROM d JOIN lists USING (rid)
"""


def _delivered_combo_counts(
    items: DataFrame, names: DataFrame, trips: DataFrame, extra_keys: list[Column] = ()
) -> DataFrame:
    """Delivered items of known pizzas counted per combination (and any extra keys)."""
    known = delivered_items(items, trips).join(names.select("pizza_id"), "pizza_id", "left_semi")
    return known.groupBy(*extra_keys, *COMBO).agg(F.count(F.lit(1)).alias("items"))


def _used(counts: DataFrame, weighted: Column, toppings: DataFrame, keys: list[str]) -> DataFrame:
    """Items times weight, summed per known topping and ``keys``."""
    return (
        counts.select(*keys, "items", F.inline(weighted))
        .join(toppings, "topping_id")
        .groupBy(*keys, "topping_name")
        .agg(F.sum(F.col("w") * F.col("items")).cast("bigint").alias("num_used"))
    )


def _portions_used(counts: DataFrame, recipes: DataFrame, toppings: DataFrame, keys: list[str]) -> DataFrame:
    weighted = F.concat(_weighted(F.col("once"), 1), _weighted(F.col("twice"), 2))
    return _used(with_portions(with_recipe(counts, recipes)), weighted, toppings, keys)


def ingredient_usage(
    items: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame, trips: DataFrame
) -> DataFrame:
    """Net topping use over delivered items, each item giving distinct (topping, ±1) pairs."""
    counts = _delivered_combo_counts(items, names, trips)
    named = F.array_union(_recipe_ids(), _ids("extras"))
    weighted = F.concat(_weighted(named, 1), _weighted(_ids("exclusions"), -1))
    return _used(with_recipe(counts, recipes), weighted, toppings, [])


_DELIVERED_KNOWN_SQL = """
d AS (SELECT row_number() OVER () AS rid, i.* FROM items i
      WHERE i.pizza_id IN (SELECT pizza_id FROM pizza_names)
        AND i.order_id IN (SELECT order_id FROM trips WHERE cancellation IS NULL))"""

INGREDIENT_USAGE_SQL = f"""{DELIVERY_CTES_SQL}, {_DELIVERED_KNOWN_SQL.strip()},
p AS (SELECT DISTINCT rid, topping_id, w FROM ({per_item_weights_sql('d')}))
SELECT tp.topping_name, CAST(sum(w) AS BIGINT) AS num_used
FROM p JOIN pizza_toppings tp USING (topping_id) GROUP BY tp.topping_name
"""


def ingredient_usage_multiset(
    items: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame, trips: DataFrame
) -> DataFrame:
    """Topping use over delivered items, summing each item's portions (doubled counts 2)."""
    return _portions_used(_delivered_combo_counts(items, names, trips), recipes, toppings, [])


INGREDIENT_USAGE_MULTISET_SQL = f"""{DELIVERY_CTES_SQL}, {_DELIVERED_KNOWN_SQL.strip()},
w AS (SELECT DISTINCT * FROM ({per_item_weights_sql('d')})),
nets AS (SELECT rid, topping_id, sum(w) AS net FROM w GROUP BY 1, 2)
SELECT tp.topping_name, CAST(sum(net) AS BIGINT) AS num_used
FROM nets JOIN pizza_toppings tp USING (topping_id) WHERE net > 0 GROUP BY tp.topping_name
"""


def weekly_ingredient_demand(
    items: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame, trips: DataFrame
) -> DataFrame:
    """Portions of each topping on delivered items per week starting Monday."""
    week = week_start_monday(F.col("order_time")).alias("week_start")
    counts = _delivered_combo_counts(items.where(F.col("order_time").isNotNull()), names, trips, [week])
    return _portions_used(counts, recipes, toppings, ["week_start"])


WEEKLY_INGREDIENT_DEMAND_SQL = f"""{DELIVERY_CTES_SQL}, {_DELIVERED_KNOWN_SQL.strip()},
w AS (SELECT DISTINCT * FROM ({per_item_weights_sql('d')})),
nets AS (SELECT rid, topping_id, sum(w) AS net FROM w GROUP BY 1, 2)
SELECT CAST(date_trunc('week', d.order_time) AS DATE) AS week_start, tp.topping_name,
       CAST(sum(net) AS BIGINT) AS num_used
FROM nets JOIN pizza_toppings tp USING (topping_id) JOIN d USING (rid)
WHERE net > 0 AND d.order_time IS NOT NULL
GROUP BY 1, 2 HAVING sum(net) > 0
"""


# --- combinations that customers build -----------------------------------------------------


def custom_pizza_recipes(items: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Sets of toppings that customers ordered and no recipe has: (toppings, pizzas, customers).

    ``toppings`` lists the ids as recipes do. Each changed item becomes its set
    where it is read (an unchanged one is its recipe), and sets that a recipe
    has are left out there, so that only new ones are shuffled. They are counted
    per customer first, so that a favourite of very many customers is never
    gathered in one place.
    """
    known = toppings.agg(F.collect_set("topping_id")).scalar()

    def spelt(ids: Column) -> Column:
        return F.array_join(F.sort_array(F.array_intersect(ids, known)), ", ")

    changed = items.where("exclusions IS NOT NULL OR extras IS NOT NULL").join(names.select("pizza_id"), "pizza_id", "left_semi")
    built = with_portions(with_recipe(changed, recipes)).select("customer_id", spelt(F.concat("once", "twice")).alias("toppings"))
    totals = built.groupBy("toppings", "customer_id").agg(F.count("*").alias("pizzas"))
    totals = totals.groupBy("toppings").agg(F.sum("pizzas").alias("pizzas"), F.count("*").alias("customers"))
    # The empty set is no pizza either. A filter on it would have every set built twice.
    empty = items.sparkSession.range(0, 1, 1, 1).select(F.lit("").alias("toppings"))
    return totals.join(recipes.select(spelt(_ids("toppings")).alias("toppings")).union(empty), "toppings", "left_anti")


CUSTOM_PIZZA_RECIPES_SQL = f"""WITH {ITEMS_CTE_SQL},
d AS (SELECT row_number() OVER () AS rid, i.* FROM items i WHERE pizza_id IN (SELECT pizza_id FROM pizza_names)),
w AS (SELECT DISTINCT * FROM ({per_item_weights_sql('d')})),
nets AS (SELECT rid, topping_id FROM w WHERE topping_id IN (SELECT topping_id FROM pizza_toppings) GROUP BY 1, 2 HAVING sum(w) > 0),
built AS (SELECT rid, string_agg(topping_id, ', ' ORDER BY topping_id) AS toppings FROM nets GROUP BY 1),
listed AS (SELECT DISTINCT pizza_id, unnest({id_list_sql('toppings')}) AS topping_id FROM pizza_recipes),
standard AS (SELECT string_agg(topping_id, ', ' ORDER BY topping_id) AS toppings FROM listed
             WHERE topping_id IN (SELECT topping_id FROM pizza_toppings) GROUP BY pizza_id)
SELECT toppings, count(*) AS pizzas, count(DISTINCT customer_id) AS customers
FROM built JOIN d USING (rid) WHERE toppings NOT IN (SELECT toppings FROM standard) GROUP BY 1
"""


# --- jobs over a folder of feeds -----------------------------------------------------------


def _catalogue(spark: SparkSession, folder: str):
    f = Feeds(spark, folder)
    return f.pizza_names, f.pizza_recipes, f.pizza_toppings


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return clean_items(Feeds(spark, folder).customer_orders)


def _items_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    return clean_order_items(Feeds(spark, folder).customer_orders)


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return trip_outcomes(Feeds(spark, folder).runner_orders)


def run_decoded_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the items and keep them as the ``decoded_items`` table for later steps."""
    names, _, toppings = _catalogue(spark, folder)
    decoded = decoded_order_items(_items_with_ids(spark, folder), names, toppings)
    return store_for(spark).write("decoded_items", decoded)


def run_order_item_labels(spark: SparkSession, folder: str) -> DataFrame:
    names, _, toppings = _catalogue(spark, folder)
    decoded = decoded_order_items(_items_with_ids(spark, folder), names, toppings)
    return order_item_labels(decoded)


def run_standard_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    names, recipes, toppings = _catalogue(spark, folder)
    return standard_ingredients(recipes, names, toppings)


def run_most_common_extra(spark: SparkSession, folder: str) -> DataFrame:
    names, _, toppings = _catalogue(spark, folder)
    return most_common_extra(_items(spark, folder), names, toppings)


def run_most_common_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    names, _, toppings = _catalogue(spark, folder)
    return most_common_exclusion(_items(spark, folder), names, toppings)


def run_item_ingredient_lists(spark: SparkSession, folder: str) -> DataFrame:
    names, recipes, toppings = _catalogue(spark, folder)
    return item_ingredient_lists(_items_with_ids(spark, folder), names, recipes, toppings)


def run_ingredient_usage(spark: SparkSession, folder: str) -> DataFrame:
    names, recipes, toppings = _catalogue(spark, folder)
    return ingredient_usage(_items(spark, folder), names, recipes, toppings, _trips(spark, folder))


def run_ingredient_usage_multiset(spark: SparkSession, folder: str) -> DataFrame:
    names, recipes, toppings = _catalogue(spark, folder)
    return ingredient_usage_multiset(
        _items(spark, folder), names, recipes, toppings, _trips(spark, folder)
    )


def run_weekly_ingredient_demand(spark: SparkSession, folder: str) -> DataFrame:
    names, recipes, toppings = _catalogue(spark, folder)
    return weekly_ingredient_demand(
        _items(spark, folder), names, recipes, toppings, _trips(spark, folder)
    )


def run_custom_pizza_recipes(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return custom_pizza_recipes(clean_items(feeds.customer_orders), feeds.pizza_names, feeds.pizza_recipes, feeds.pizza_toppings)
