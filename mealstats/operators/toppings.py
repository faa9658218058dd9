"""Toppings: changes to pizzas, portions used and kitchen tickets.

`exclusions` and `extras` hold topping ids as typed at the till: comma lists with any spacing,
plus placeholders such as '', ' ', 'null' and 'NaN' that name no topping. A list item counts
when, with spaces trimmed, it is a whole number; the same topping typed twice on one pizza
counts once for that pizza.

Both lists of a line are turned into one array of (change, topping) pairs and exploded once, so
the table is scanned once; the aggregate has one row per (change, topping), and partial
aggregation collapses every task's lines to that size before the shuffle, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealstats.operators.delivery import delivered_lines
from mealstats.plans.joins import lookup_join

# A topping id is a whole number; numbers beyond BIGINT name no topping.
TOPPING_ID_PATTERN = r"\A[0-9]+\z"


def topping_ids(text: str | Column) -> Column:
    """Distinct topping ids named in a customisation list; empty for null or placeholder text."""
    items = F.transform(F.split(F.col(text) if isinstance(text, str) else text, ","), lambda x: F.trim(x))
    ids = F.filter(items, lambda x: x.rlike(TOPPING_ID_PATTERN))
    return F.array_distinct(F.array_compact(F.transform(ids, lambda x: x.try_cast("bigint"))))


def _tagged(change: str, text: str) -> Column:
    return F.transform(
        F.coalesce(topping_ids(text), F.array().cast("array<bigint>")),
        lambda t: F.struct(F.lit(change).alias("change"), t.alias("topping_id")),
    )


def topping_change_counts(customer_orders: DataFrame) -> DataFrame:
    """Pizzas per (change, topping_id): change is 'exclusion' (removed) or 'extra' (added)."""
    pairs = customer_orders.select(
        F.explode(F.concat(_tagged("exclusion", "exclusions"), _tagged("extra", "extras"))).alias(
            "__p"
        )
    )
    return pairs.groupBy(
        F.col("__p.change").alias("change"), F.col("__p.topping_id").alias("topping_id")
    ).agg(F.count(F.lit(1)).alias("pizzas"))


TOPPING_CHANGE_COUNTS_SQL = """
WITH lines AS (
    SELECT row_number() OVER () AS line, exclusions, extras FROM customer_orders
), items AS (
    SELECT line, 'exclusion' AS change, unnest(string_split(exclusions, ',')) AS item FROM lines
    UNION ALL
    SELECT line, 'extra' AS change, unnest(string_split(extras, ',')) AS item FROM lines
)
SELECT change, TRY_CAST(trim(item) AS BIGINT) AS topping_id, COUNT(DISTINCT line) AS pizzas
FROM items
WHERE regexp_full_match(trim(item), '[0-9]+') AND TRY_CAST(trim(item) AS BIGINT) IS NOT NULL
GROUP BY ALL
"""


def ingredient_usage(
    customer_orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Portions of each topping on delivered pizzas.

    A pizza has one portion of every topping in its recipe that is not excluded, and one more of
    every extra. Pizzas without a recipe have their extras only.
    """
    lines = delivered_lines(customer_orders, runner_orders)
    kinds = lines.groupBy("pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("pizzas"))
    none = F.array().cast("array<bigint>")
    recipe, excluded, extra = (
        F.coalesce(c, none)
        for c in (F.array_compact("toppings"), topping_ids("exclusions"), topping_ids("extras"))
    )
    used = lookup_join(kinds, pizza_recipes, "pizza_id", "left").select(
        "pizzas", F.explode(F.concat(F.array_except(recipe, excluded), extra)).alias("topping_id")
    )
    totals = used.groupBy("topping_id").agg(F.sum("pizzas").alias("quantity"))
    return lookup_join(totals, toppings, "topping_id", "left").select(
        "topping_id", "topping_name", "quantity"
    )


INGREDIENT_USAGE_SQL = """
WITH lines AS (
    SELECT row_number() OVER () AS line, pizza_id, exclusions, extras FROM customer_orders
    WHERE order_id IN (SELECT order_id FROM runner_orders WHERE rtrim(distance, ' ') <> '0')
), typed AS (
    SELECT line, 'exclusion' AS change, trim(unnest(string_split(exclusions, ',')), ' ') AS item FROM lines
    UNION ALL
    SELECT line, 'extra' AS change, trim(unnest(string_split(extras, ',')), ' ') AS item FROM lines
), changes AS (
    SELECT DISTINCT line, change, TRY_CAST(item AS BIGINT) AS topping_id FROM typed
    WHERE regexp_full_match(item, '[0-9]+') AND TRY_CAST(item AS BIGINT) IS NOT NULL
), recipe AS (
    SELECT line, unnest(toppings) AS topping_id FROM lines JOIN pizza_recipes USING (pizza_id)
), used AS (
    (SELECT line, topping_id FROM recipe WHERE topping_id IS NOT NULL
     EXCEPT SELECT line, topping_id FROM changes WHERE change = 'exclusion')
    UNION ALL SELECT line, topping_id FROM changes WHERE change = 'extra'
)
SELECT topping_id, topping_name, COUNT(*) AS quantity
FROM used LEFT JOIN toppings USING (topping_id) GROUP BY topping_id, topping_name
"""


def _names_by_id(toppings: DataFrame) -> Column:
    """The toppings as one map from topping id to name; a topping without a name has its id."""
    name = F.coalesce("topping_name", F.col("topping_id").cast("string"))
    named = (
        toppings.where(F.col("topping_id").isNotNull()).groupBy("topping_id")
        .agg(F.array_join(F.array_sort(F.collect_list(name)), ", ").alias("name"))
    )
    return named.agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "name")))).scalar()


def kitchen_tickets(customer_orders: DataFrame, pizza_names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each ordered pizza as the kitchen reads it, such as 'Margherita - Exclude Basil - Extra Ham'.

    Toppings and pizzas without a known name appear by their ids. Topping names are looked up line by line: most
    lines have the same few texts, or none, so a join on the texts would send these lines to one task.
    """
    lines = customer_orders.withColumns({
        "names": _names_by_id(toppings),
        "without": F.array_sort(topping_ids("exclusions")), "added": F.array_sort(topping_ids("extras")),
    })

    def change(label: str, ids: str) -> Column:
        listed = F.transform(ids, lambda t: F.coalesce(F.try_element_at("names", t), t.cast("string")))
        return F.when(F.size(ids) > 0, F.concat(F.lit(label), F.array_join(listed, ", "))).otherwise("")

    item = F.concat(
        F.coalesce("pizza_name", F.concat(F.lit("Pizza "), F.col("pizza_id").cast("string")), F.lit("Pizza")),
        "changes",
    )
    lines = lines.withColumn("changes", F.concat(change(" - Exclude ", "without"), change(" - Extra ", "added")))
    lines = lines.select("order_id", "customer_id", "pizza_id", "order_time", "changes")
    return lookup_join(lines, pizza_names, "pizza_id", "left").select(
        "order_id", "customer_id", "pizza_id", "order_time", item.alias("item")
    )


KITCHEN_TICKETS_SQL = """
WITH lines AS (
    SELECT row_number() OVER () AS line, * FROM customer_orders
), typed AS (
    SELECT line, 'exclusion' AS change, trim(unnest(string_split(exclusions, ',')), ' ') AS item FROM lines
    UNION ALL
    SELECT line, 'extra' AS change, trim(unnest(string_split(extras, ',')), ' ') AS item FROM lines
), changes AS (
    SELECT DISTINCT line, change, TRY_CAST(item AS BIGINT) AS topping_id FROM typed
    WHERE regexp_full_match(item, '[0-9]+') AND TRY_CAST(item AS BIGINT) IS NOT NULL
), listed AS (
    SELECT line, change, string_agg(COALESCE(topping_name, CAST(topping_id AS VARCHAR)), ', '
                                    ORDER BY topping_id) AS names
    FROM changes LEFT JOIN toppings USING (topping_id) GROUP BY line, change
)
SELECT order_id, customer_id, l.pizza_id, order_time,
       COALESCE(pizza_name, 'Pizza ' || l.pizza_id, 'Pizza')
           || COALESCE(' - Exclude ' || e.names, '') || COALESCE(' - Extra ' || x.names, '') AS item
FROM lines l LEFT JOIN pizza_names p ON l.pizza_id = p.pizza_id
LEFT JOIN listed e ON l.line = e.line AND e.change = 'exclusion'
LEFT JOIN listed x ON l.line = x.line AND x.change = 'extra'
"""
