"""Loyalty programme reports over sales, menu and members.

Inputs: ``sales`` (customer_id, order_date, product_id; a bag, one row per item
bought), ``menu`` (product_id, product_name, price) and ``members``
(customer_id, join_date).

Scale notes. A single card can hold a few percent of all sales, so no report
runs a window over raw sales rows of one customer. Reports first aggregate to
one row per (customer, day) or (customer, day, product), which partial
aggregation computes before the shuffle, and only then rank or join. The menu
is a small dimension that Spark broadcasts once its size is known; members
grow with customers and are joined by whatever strategy AQE picks.

Each ``*_SQL`` constant states the same report in DuckDB SQL over the raw
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.text import strip_space
from tavola.operators.ranking import alphabetical, join_sorted, keep_ties_first, top_one
from tavola.sources.feeds import Feeds

BONUS_PRODUCT = "sushi"  # the product that earns double points, matched trimmed and case-blind
POINTS_PER_UNIT = 10  # points per unit of price
BONUS_POINTS_PER_UNIT = 20  # on the bonus product and inside the join promotion
PROMO_CUTOFF = "2025-02-01"  # promotion reports count sales strictly before this day


def _is_bonus(name: Column) -> Column:
    return F.lower(strip_space(name)) == BONUS_PRODUCT


def points_rate(name: Column) -> Column:
    return F.when(_is_bonus(name), BONUS_POINTS_PER_UNIT).otherwise(POINTS_PER_UNIT)


def _daily_lines(sales: DataFrame) -> DataFrame:
    """One row per (customer, day, product) with the number of items bought."""
    return sales.groupBy("customer_id", "order_date", "product_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def _alphabetical_names(names: Column) -> Column:
    keyed = F.transform(names, lambda n: F.struct(F.lower(n).alias("k"), n.alias("name")))
    return join_sorted(keyed, "name")


def _names_by_product(lines: Column) -> Column:
    """Names of (product_id, n, product_name) structs in product order, each repeated n times."""
    ordered = F.array_sort(lines)
    repeated = F.flatten(F.transform(ordered, lambda s: F.array_repeat(s["product_name"], s["n"].cast("int"))))
    return F.when(F.size(repeated) > 0, F.array_join(repeated, ", "))


# --- spend, visits, first purchases, favourites -------------------------------------------


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total list price of each customer's purchases of menu products."""
    return (
        sales.join(menu, "product_id")
        .groupBy("customer_id")
        .agg(F.sum("price").cast("bigint").alias("total_spent"))
    )


CUSTOMER_SPEND_SQL = """
SELECT s.customer_id, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM diner_sales s JOIN diner_menu m USING (product_id)
GROUP BY s.customer_id
"""


def customer_visit_days(sales: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, whatever the product."""
    days = sales.select("customer_id", "order_date").distinct()
    return days.groupBy("customer_id").agg(F.count(F.lit(1)).alias("visits"))


CUSTOMER_VISIT_DAYS_SQL = """
SELECT customer_id, CAST(count(DISTINCT order_date) AS BIGINT) AS visits
FROM diner_sales GROUP BY customer_id
"""


def first_purchase_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct menu names bought on each customer's first day, alphabetical."""
    named = sales.join(menu.select("product_id", "product_name"), "product_id", "left")
    per_day = named.groupBy("customer_id", "order_date").agg(
        F.collect_set("product_name").alias("names")
    )
    first_day = per_day.groupBy("customer_id").agg(
        F.min_by("names", "order_date").alias("names")
    )
    return first_day.select(
        "customer_id", _alphabetical_names(F.col("names")).alias("first_purchase")
    ).where(F.col("first_purchase").isNotNull())


FIRST_PURCHASE_ITEMS_SQL = """
WITH first_day AS (
    SELECT customer_id, min(order_date) AS d FROM diner_sales GROUP BY customer_id
), names AS (
    SELECT DISTINCT s.customer_id, m.product_name
    FROM diner_sales s
    JOIN first_day f ON s.customer_id = f.customer_id AND s.order_date = f.d
    JOIN diner_menu m ON s.product_id = m.product_id
)
SELECT customer_id,
       string_agg(product_name, ', ' ORDER BY lower(product_name), product_name) AS first_purchase
FROM names GROUP BY customer_id
"""


def top_selling_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The most bought menu name and its purchases; ties go to the alphabetically first."""
    per_product = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = (
        per_product.join(menu, "product_id")
        .groupBy("product_name")
        .agg(F.sum("n").cast("bigint").alias("purchases"))
    )
    name = F.col("product_name")
    return top_one(per_name, [F.desc("purchases"), *alphabetical(name)]).select(
        name.alias("item"), "purchases"
    )


TOP_SELLING_ITEM_SQL = """
SELECT m.product_name AS item, CAST(count(*) AS BIGINT) AS purchases
FROM diner_sales s JOIN diner_menu m USING (product_id)
GROUP BY m.product_name
ORDER BY purchases DESC, lower(item), item
LIMIT 1
"""


def favourite_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Every menu item tied for a customer's most frequent purchase, in product id order."""
    per_product = sales.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    top = keep_ties_first(per_product, ["customer_id"], [F.desc("n")])
    named = top.join(menu.select("product_id", "product_name"), "product_id")
    return named.groupBy("customer_id").agg(
        join_sorted(
            F.collect_list(F.struct("product_id", "product_name")), "product_name"
        ).alias("fav_items")
    )


FAVOURITE_ITEMS_SQL = """
WITH counts AS (
    SELECT customer_id, product_id, count(*) AS n FROM diner_sales GROUP BY 1, 2
), top AS (
    SELECT customer_id, product_id FROM counts c
    WHERE n = (SELECT max(n) FROM counts c2 WHERE c2.customer_id = c.customer_id)
)
SELECT t.customer_id, string_agg(m.product_name, ', ' ORDER BY t.product_id) AS fav_items
FROM top t JOIN diner_menu m USING (product_id)
GROUP BY t.customer_id
"""


# --- purchases around the join date ----------------------------------------------------------


def _member_day_items(
    sales: DataFrame, menu: DataFrame, members: DataFrame, *, on_or_after: bool
) -> DataFrame:
    lines = _daily_lines(sales).join(members, "customer_id")
    if on_or_after:
        window_lines = lines.where(F.col("order_date") >= F.col("join_date"))
        order = F.col("order_date").asc()
    else:
        window_lines = lines.where(F.col("order_date") < F.col("join_date"))
        order = F.col("order_date").desc()
    chosen = keep_ties_first(window_lines, ["customer_id"], [order])
    named = chosen.join(menu.select("product_id", "product_name"), "product_id")
    return named.groupBy("customer_id").agg(
        _names_by_product(F.collect_list(F.struct("product_id", "n", "product_name"))).alias(
            "items"
        )
    )


def first_items_as_member(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought on each member's first purchase day on or after joining; repeats kept."""
    return _member_day_items(sales, menu, members, on_or_after=True)


def last_items_before_joining(
    sales: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Items bought on each member's last purchase day strictly before joining; repeats kept."""
    return _member_day_items(sales, menu, members, on_or_after=False)


_MEMBER_DAY_ITEMS_SQL = """
WITH d AS (
    SELECT s.customer_id, {pick}(s.order_date) AS d
    FROM diner_sales s JOIN diner_members mb USING (customer_id)
    WHERE s.order_date {cmp} mb.join_date
    GROUP BY s.customer_id
)
SELECT s.customer_id, string_agg(m.product_name, ', ' ORDER BY s.product_id) AS items
FROM diner_sales s
JOIN d ON s.customer_id = d.customer_id AND s.order_date = d.d
JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""
FIRST_ITEMS_AS_MEMBER_SQL = _MEMBER_DAY_ITEMS_SQL.format(pick="min", cmp=">=")
LAST_ITEMS_BEFORE_JOINING_SQL = _MEMBER_DAY_ITEMS_SQL.format(pick="max", cmp="<")


def spend_before_joining(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items and spend of each member's menu purchases strictly before joining."""
    before = (
        _daily_lines(sales)
        .join(members, "customer_id")
        .where(F.col("order_date") < F.col("join_date"))
        .join(menu, "product_id")
    )
    return before.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("total_items"),
        F.sum(F.col("price") * F.col("n")).cast("bigint").alias("total_spent"),
    )


SPEND_BEFORE_JOINING_SQL = """
SELECT s.customer_id, CAST(count(*) AS BIGINT) AS total_items,
       CAST(sum(m.price) AS BIGINT) AS total_spent
FROM diner_sales s
JOIN diner_members mb USING (customer_id)
JOIN diner_menu m USING (product_id)
WHERE s.order_date < mb.join_date
GROUP BY s.customer_id
"""


# --- points --------------------------------------------------------------------------------


def loyalty_points(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """10 points per unit spent, 20 on the bonus product; membership plays no part."""
    return (
        sales.join(menu, "product_id")
        .groupBy("customer_id")
        .agg(F.sum(F.col("price") * points_rate(F.col("product_name"))).cast("bigint").alias("points"))
    )


_SUSHI_SQL = "lower(regexp_replace(m.product_name, '^\\s+|\\s+$', '', 'g')) = 'sushi'"

LOYALTY_POINTS_SQL = f"""
SELECT s.customer_id,
       CAST(sum(m.price * CASE WHEN {_SUSHI_SQL} THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM diner_sales s JOIN diner_menu m USING (product_id)
GROUP BY s.customer_id
"""


def promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    *,
    cutoff: str = PROMO_CUTOFF,
    first_week_only: bool = False,
) -> DataFrame:
    """Members' points before ``cutoff``, doubled on the bonus product and around joining.

    By default every purchase up to seven days after joining is doubled, with no
    lower bound, so purchases before joining are doubled too. With
    ``first_week_only`` the double rate covers only days 0 to 6 from joining.
    """
    lines = (
        _daily_lines(sales.where(F.col("order_date") < F.lit(cutoff).cast("date")))
        .join(menu, "product_id")
        .join(members, "customer_id")
    )
    day, joined = F.col("order_date"), F.col("join_date")
    if first_week_only:
        promo = (day >= joined) & (day <= F.date_add(joined, 6))
    else:
        promo = day <= F.date_add(joined, 7)
    rate = F.when(_is_bonus(F.col("product_name")) | promo, BONUS_POINTS_PER_UNIT).otherwise(
        POINTS_PER_UNIT
    )
    return lines.groupBy("customer_id").agg(
        F.sum(F.col("price") * rate * F.col("n")).cast("bigint").alias("points")
    )


_PROMO_POINTS_SQL = """
SELECT s.customer_id,
       CAST(sum(m.price * CASE WHEN {sushi} OR {window} THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM diner_sales s
JOIN diner_menu m USING (product_id)
JOIN diner_members mb USING (customer_id)
WHERE s.order_date < DATE '{cutoff}'
GROUP BY s.customer_id
"""
PROMO_POINTS_SQL = _PROMO_POINTS_SQL.format(
    sushi=_SUSHI_SQL, window="s.order_date <= mb.join_date + 7", cutoff=PROMO_CUTOFF
)
PROMO_POINTS_FIRST_WEEK_SQL = _PROMO_POINTS_SQL.format(
    sushi=_SUSHI_SQL,
    window="(s.order_date >= mb.join_date AND s.order_date <= mb.join_date + 6)",
    cutoff=PROMO_CUTOFF,
)


def member_points_running_total(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Points per customer and purchase day, with each customer's running total."""
    daily = (
        sales.join(menu, "product_id")
        .groupBy("customer_id", "order_date")
        .agg(
            F.coalesce(
                F.sum(F.col("price") * points_rate(F.col("product_name"))), F.lit(0)
            ).cast("bigint").alias("day_points")
        )
    )
    upto = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_points", F.sum("day_points").over(upto).cast("bigint"))


MEMBER_POINTS_RUNNING_TOTAL_SQL = f"""
WITH daily AS (
    SELECT s.customer_id, s.order_date,
           CAST(coalesce(sum(m.price * CASE WHEN {_SUSHI_SQL} THEN 20 ELSE 10 END), 0) AS BIGINT)
               AS day_points
    FROM diner_sales s JOIN diner_menu m USING (product_id)
    GROUP BY 1, 2
)
SELECT customer_id, order_date, day_points,
       CAST(sum(day_points) OVER (PARTITION BY customer_id ORDER BY order_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS running_points
FROM daily
"""


# --- ledgers -------------------------------------------------------------------------------


def _member_days(sales: DataFrame, members: DataFrame) -> DataFrame:
    """One row per (customer, day) with purchases: items bought and the member flag.

    Whether a sale is a member purchase depends only on its customer and day, so
    members are joined to these day rows rather than to every sale; a very busy
    card contributes one row per day here.
    """
    days = sales.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    member = F.when(
        F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date")), "Y"
    ).otherwise("N")
    return days.join(members, "customer_id", "left").select(
        "customer_id", "order_date", "n", member.alias("member")
    )


def _ledger(sales: DataFrame, menu: DataFrame, days: DataFrame) -> DataFrame:
    """Sales joined back to their (customer, day) row, spread by customer and day, plus the menu."""
    return sales.join(days, ["customer_id", "order_date"], "left").join(
        menu.select("product_id", "product_name", "price"), "product_id", "left"
    )


def purchase_ledger(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every sale with its product name and price, flagged 'Y' from the join date onward."""
    joined = _ledger(sales, menu, _member_days(sales, members).drop("n"))
    return joined.select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        F.coalesce("member", F.lit("N")).alias("member"),
    )


PURCHASE_LEDGER_SQL = """
SELECT s.customer_id, s.order_date, m.product_name, m.price,
       CASE WHEN mb.join_date IS NOT NULL AND s.order_date >= mb.join_date THEN 'Y' ELSE 'N' END
           AS member
FROM diner_sales s
LEFT JOIN diner_members mb USING (customer_id)
LEFT JOIN diner_menu m USING (product_id)
"""


def ranked_purchase_ledger(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The ledger with a rank, with gaps, over each customer's member purchases by date.

    The rank of a member day is 1 plus the member purchases on earlier days. It is
    computed on one row per (customer, day), with the member flag, and joined back
    to the sales once on (customer, day), so no window or join handles all sales
    of one customer in one task.
    """
    earlier = Window.partitionBy("customer_id", "member").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = _member_days(sales, members).withColumn(
        "ranking",
        F.when(
            F.col("member") == "Y",
            (F.lit(1) + F.coalesce(F.sum("n").over(earlier), F.lit(0))).cast("bigint"),
        ),
    ).drop("n")
    return _ledger(sales, menu, days).select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        F.coalesce("member", F.lit("N")).alias("member"),
        "ranking",
    )


RANKED_PURCHASE_LEDGER_SQL = f"""
WITH ledger AS ({PURCHASE_LEDGER_SQL})
SELECT *, CASE WHEN member = 'Y' THEN CAST(rank() OVER (
              PARTITION BY customer_id, member ORDER BY order_date) AS BIGINT) END AS ranking
FROM ledger
"""


# --- profiles and baskets ------------------------------------------------------------------


def customer_360(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One profile row per customer: visits, spend, points, join date, first and last days."""
    daily = (
        sales.join(menu.select("product_id", "product_name", "price"), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(
            F.sum("price").alias("spent"),
            F.sum(F.col("price") * points_rate(F.col("product_name"))).alias("points"),
        )
    )
    with_join = daily.join(members, "customer_id", "left")
    return with_join.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"),
        F.sum("spent").cast("bigint").alias("total_spent"),
        F.sum("points").cast("bigint").alias("points"),
        F.max("join_date").alias("join_date"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum(F.when(F.col("order_date") < F.col("join_date"), F.col("spent")))
        .cast("bigint")
        .alias("spend_before_joining_total"),
    )


CUSTOMER_360_SQL = f"""
WITH c AS (SELECT customer_id, CAST(count(DISTINCT order_date) AS BIGINT) AS visits,
                  min(order_date) AS first_order_date, max(order_date) AS last_order_date
           FROM diner_sales GROUP BY 1),
     spend AS ({CUSTOMER_SPEND_SQL}),
     pts AS ({LOYALTY_POINTS_SQL}),
     before AS ({SPEND_BEFORE_JOINING_SQL})
SELECT c.customer_id, c.visits, spend.total_spent, pts.points, mb.join_date,
       c.first_order_date, c.last_order_date, before.total_spent AS spend_before_joining_total
FROM c
LEFT JOIN spend USING (customer_id)
LEFT JOIN pts USING (customer_id)
LEFT JOIN diner_members mb USING (customer_id)
LEFT JOIN before USING (customer_id)
"""


def basket_shapes(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Baskets (customer, day) reduced to their sorted set of menu products, counted per set."""
    baskets = (
        sales.join(menu.select("product_id"), "product_id", "left_semi")
        .groupBy("customer_id", "order_date")
        .agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    )
    return baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("baskets"))


def _pairs_of_shapes(shapes: DataFrame) -> DataFrame:
    """(product_a, product_b, baskets) summed over shapes; a < b within each sorted shape."""
    n = F.size("basket")
    pairs = shapes.where(n >= 2).select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), n - 2),
                    lambda i: F.transform(
                        F.sequence(i + 1, n - 1),
                        lambda j: F.struct(
                            F.element_at("basket", i + 1).alias("product_a"),
                            F.element_at("basket", j + 1).alias("product_b"),
                        ),
                    ),
                )
            )
        ).alias("pair"),
        "baskets",
    )
    return pairs.groupBy(
        F.col("pair.product_a").alias("product_a"), F.col("pair.product_b").alias("product_b")
    ).agg(F.sum("baskets").cast("bigint").alias("baskets"))


def product_pairs_same_day(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Baskets (customer, day) in which each pair of different menu products was bought together.

    Baskets are first reduced to their sorted set of products and counted per
    distinct set, so the pairs are expanded once per basket shape rather than
    once per basket. A basket holds at most the menu's products, which bounds
    the pairs of one shape.
    """
    return _pairs_of_shapes(basket_shapes(sales, menu))


PRODUCT_PAIRS_SAME_DAY_SQL = """
WITH b AS (
    SELECT DISTINCT s.customer_id, s.order_date, s.product_id
    FROM diner_sales s JOIN diner_menu m USING (product_id)
)
SELECT a.product_id AS product_a, c.product_id AS product_b, CAST(count(*) AS BIGINT) AS baskets
FROM b a JOIN b c
  ON a.customer_id = c.customer_id AND a.order_date = c.order_date AND a.product_id < c.product_id
GROUP BY 1, 2
"""


JOIN_WINDOW_DAYS = 30  # days compared before and after joining


def member_join_effect(
    sales: DataFrame, menu: DataFrame, members: DataFrame, days: int = JOIN_WINDOW_DAYS
) -> DataFrame:
    """Each member's visits, spend and spend per visit in the ``days`` before and after joining.

    Before covers join_date - days to the day before joining, after covers the
    join date and the following days - 1 days; a visit is a day with a purchase.
    Members without a purchase in either window have no row.
    """
    daily = (
        sales.join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price").alias("spent"))
        .join(members, "customer_id")
    )
    offset = F.datediff("order_date", "join_date")
    before = (offset >= -days) & (offset < 0)
    after = (offset >= 0) & (offset < days)
    per_member = (
        daily.where(before | after)
        .groupBy("customer_id")
        .agg(
            F.count_if(before).cast("bigint").alias("visits_before"),
            F.sum(F.when(before, F.col("spent"))).cast("bigint").alias("spent_before"),
            F.count_if(after).cast("bigint").alias("visits_after"),
            F.sum(F.when(after, F.col("spent"))).cast("bigint").alias("spent_after"),
        )
    )
    return per_member.select(
        "*",
        F.try_divide("spent_before", "visits_before").alias("spend_per_visit_before"),
        F.try_divide("spent_after", "visits_after").alias("spend_per_visit_after"),
    )


MEMBER_JOIN_EFFECT_SQL = f"""
WITH daily AS (
    SELECT s.customer_id, s.order_date, sum(m.price) AS spent, mb.join_date
    FROM diner_sales s LEFT JOIN diner_menu m USING (product_id)
    JOIN diner_members mb USING (customer_id)
    GROUP BY s.customer_id, s.order_date, mb.join_date
), w AS (
    SELECT *, order_date - join_date AS off FROM daily
    WHERE order_date - join_date >= -{JOIN_WINDOW_DAYS} AND order_date - join_date < {JOIN_WINDOW_DAYS}
), agg AS (
    SELECT customer_id,
           CAST(count(*) FILTER (WHERE off < 0) AS BIGINT) AS visits_before,
           CAST(sum(spent) FILTER (WHERE off < 0) AS BIGINT) AS spent_before,
           CAST(count(*) FILTER (WHERE off >= 0) AS BIGINT) AS visits_after,
           CAST(sum(spent) FILTER (WHERE off >= 0) AS BIGINT) AS spent_after
    FROM w GROUP BY customer_id
)
SELECT *, spent_before / NULLIF(visits_before, 0) AS spend_per_visit_before,
       spent_after / NULLIF(visits_after, 0) AS spend_per_visit_after
FROM agg
"""


def menu_item_affinity_lift(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """How much more often two menu products share a basket than chance would give.

    A basket is a (customer, day) with at least one menu purchase. For each pair
    seen together: baskets with both, support (their share of all baskets) and
    lift (baskets with both times all baskets, over baskets with each). All
    counts come from the table of basket shapes, which is small (one row per
    distinct product set) and is checkpointed once. Its total, one number, is
    all that is fetched.
    """
    shapes = basket_shapes(sales, menu).checkpoint(eager=True)
    total = F.lit(shapes.agg(F.sum("baskets")).first()[0])
    per_product = (
        shapes.select(F.explode("basket").alias("product_id"), "baskets")
        .groupBy("product_id")
        .agg(F.sum("baskets").alias("with_product"))
    )
    a = per_product.select(F.col("product_id").alias("product_a"), F.col("with_product").alias("with_a"))
    b = per_product.select(F.col("product_id").alias("product_b"), F.col("with_product").alias("with_b"))
    joined = _pairs_of_shapes(shapes).join(a, "product_a").join(b, "product_b")
    return joined.select(
        "product_a",
        "product_b",
        "baskets",
        (F.col("baskets") / total).alias("support"),
        (F.col("baskets") * total / (F.col("with_a") * F.col("with_b"))).alias("lift"),
    )


MENU_ITEM_AFFINITY_LIFT_SQL = f"""
WITH b AS (
    SELECT DISTINCT s.customer_id, s.order_date, s.product_id
    FROM diner_sales s JOIN diner_menu m USING (product_id)
), n AS (
    SELECT count(*) AS total FROM (SELECT DISTINCT customer_id, order_date FROM b)
), p AS (
    SELECT product_id, count(*) AS c FROM b GROUP BY product_id
), pairs AS ({PRODUCT_PAIRS_SAME_DAY_SQL})
SELECT pairs.product_a, pairs.product_b, pairs.baskets,
       pairs.baskets / n.total AS support,
       pairs.baskets * n.total / (pa.c * pb.c) AS lift
FROM pairs CROSS JOIN n
JOIN p pa ON pa.product_id = pairs.product_a
JOIN p pb ON pb.product_id = pairs.product_b
"""


# --- jobs over a folder of feeds -----------------------------------------------------------


def _loyalty_inputs(spark: SparkSession, folder: str):
    f = Feeds(spark, folder)
    return f.diner_sales, f.diner_menu, f.diner_members


def run_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    sales, menu, _ = _loyalty_inputs(spark, folder)
    return customer_spend(sales, menu)


def run_customer_visit_days(spark: SparkSession, folder: str) -> DataFrame:
    sales, _, _ = _loyalty_inputs(spark, folder)
    return customer_visit_days(sales)


def run_first_purchase_items(spark: SparkSession, folder: str) -> DataFrame:
    sales, menu, _ = _loyalty_inputs(spark, folder)
    return first_purchase_items(sales, menu)


def run_top_selling_item(spark: SparkSession, folder: str) -> DataFrame:
    sales, menu, _ = _loyalty_inputs(spark, folder)
    return top_selling_item(sales, menu)


def run_favourite_items(spark: SparkSession, folder: str) -> DataFrame:
    sales, menu, _ = _loyalty_inputs(spark, folder)
    return favourite_items(sales, menu)


def run_first_items_as_member(spark: SparkSession, folder: str) -> DataFrame:
    return first_items_as_member(*_loyalty_inputs(spark, folder))


def run_last_items_before_joining(spark: SparkSession, folder: str) -> DataFrame:
    return last_items_before_joining(*_loyalty_inputs(spark, folder))


def run_spend_before_joining(spark: SparkSession, folder: str) -> DataFrame:
    return spend_before_joining(*_loyalty_inputs(spark, folder))


def run_loyalty_points(spark: SparkSession, folder: str) -> DataFrame:
    sales, menu, _ = _loyalty_inputs(spark, folder)
    return loyalty_points(sales, menu)


def run_promo_points(spark: SparkSession, folder: str) -> DataFrame:
    return promo_points(*_loyalty_inputs(spark, folder))


def run_promo_points_first_week(spark: SparkSession, folder: str) -> DataFrame:
    return promo_points(*_loyalty_inputs(spark, folder), first_week_only=True)


def run_purchase_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_ledger(*_loyalty_inputs(spark, folder))


def run_ranked_purchase_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ranked_purchase_ledger(*_loyalty_inputs(spark, folder))


def run_customer_360(spark: SparkSession, folder: str) -> DataFrame:
    return customer_360(*_loyalty_inputs(spark, folder))


def run_member_points_running_total(spark: SparkSession, folder: str) -> DataFrame:
    sales, menu, _ = _loyalty_inputs(spark, folder)
    return member_points_running_total(sales, menu)


def run_member_join_effect(spark: SparkSession, folder: str) -> DataFrame:
    return member_join_effect(*_loyalty_inputs(spark, folder))


def run_menu_item_affinity_lift(spark: SparkSession, folder: str) -> DataFrame:
    sales, menu, _ = _loyalty_inputs(spark, folder)
    return menu_item_affinity_lift(sales, menu)


def run_product_pairs_same_day(spark: SparkSession, folder: str) -> DataFrame:
    sales, menu, _ = _loyalty_inputs(spark, folder)
    return product_pairs_same_day(sales, menu)
