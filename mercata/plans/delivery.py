"""Pizza delivery jobs: cleaning, order metrics, couriers, ingredients and pricing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.operators import delivery as ops
from mercata.operators import delivery_quality as quality
from mercata.plans.common import source_state, warehouse
from mercata.sources import read_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _recipes(spark, folder) -> DataFrame:
    return ops.recipe_components(_t(spark, folder, "pizza_recipes"), _t(spark, folder, "pizza_toppings"))


def _lines(spark, folder) -> DataFrame:
    """The stored numbered lines; they are made first where the raw orders have changed since, or were never stored."""
    stored = warehouse(spark, folder).read_tag("lines", source_state(spark, folder, "customer_orders"))
    return clean_order_lines(spark, folder) if stored is None else stored


# ---- DuckDB statements of the cleaning rules ------------------------------------------
_DELIVERIES = r"""
deliveries AS (
  SELECT order_id, runner_id, pickup_time,
    TRY_CAST(trim(rtrim(lower(distance), 'km')) AS DECIMAL(12,3)) AS distance_km,
    CASE WHEN regexp_replace(duration, '[^0-9]', '', 'g') <> ''
         THEN TRY_CAST(regexp_replace(duration, '[^0-9]', '', 'g') AS DECIMAL(12,3)) END AS duration_mins,
    CASE trim(cancellation) WHEN 'Restaurant Cancellation' THEN 'rc' WHEN 'Customer Cancellation' THEN 'cc' END
      AS cancellation,
    CASE WHEN regexp_matches(pickup_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_ts
  FROM runner_orders),
delivered AS (SELECT * FROM deliveries WHERE cancellation IS NULL)"""

_LINES = """
lines AS (
  SELECT order_id, customer_id, pizza_id,
    row_number() OVER (ORDER BY order_id NULLS LAST, customer_id NULLS LAST, pizza_id NULLS LAST,
                       exclusions NULLS LAST, extras NULLS LAST, order_time NULLS LAST) AS record_id,
    CASE WHEN exclusions NOT IN ('', 'null', 'NaN') THEN exclusions END AS exclusions,
    CASE WHEN extras NOT IN ('', 'null', 'NaN') THEN extras END AS extras, order_time
  FROM customer_orders)"""

_RECIPES = """
recipes AS (
  SELECT r.pizza_id, r.pizza_name, t.topping_id, t.topping_name
  FROM (SELECT pizza_id, pizza_name, trim(unnest(string_split(toppings, ','))) AS token FROM pizza_recipes) r
  LEFT JOIN pizza_toppings t ON t.topping_id::VARCHAR = r.token)"""


def _minutes(a: str, b: str) -> str:
    """Whole minutes from a to b, truncated toward zero."""
    return f"(trunc((epoch_us({b}) - epoch_us({a})) / 60000000.0)::BIGINT)"


def _r2(n: str, d: str) -> str:
    """Exact n / d (integers) rounded half away from zero to 2 places."""
    d = f"(({d})::HUGEINT)"
    return (f"(CASE WHEN {d} <> 0 THEN (sign({n}) * sign({d}) * ((200 * abs(({n})::HUGEINT) + abs({d}))"
            f" // (2 * abs({d}))) / 100.0)::DOUBLE END)")


_PRICE = "(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END)"
# km per minute rounded half up to 9 places, in units of 1e-9 (distance has 3 places)
_SPEED9 = ("(CASE WHEN duration_mins > 0 AND distance_km IS NOT NULL THEN "
           "(2 * (distance_km * 1000)::HUGEINT * 1000000 + duration_mins::HUGEINT) // (2 * duration_mins::HUGEINT) END)")


# ---- cleaning ---------------------------------------------------------------------------

def clean_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric distance (km) and duration (minutes) and coded cancellations ('rc', 'cc', NULL)."""
    store = warehouse(spark, folder)
    store.write("deliveries", ops.clean_deliveries(_t(spark, folder, "runner_orders")))
    return store.read("deliveries")


CLEAN_DELIVERIES_SQL = f"""WITH {_DELIVERIES}
SELECT order_id, runner_id, pickup_time, distance_km, duration_mins, cancellation FROM deliveries
"""


def clean_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with missing modifiers as NULL and a record_id numbering them 1..n."""
    store, state = warehouse(spark, folder), source_state(spark, folder, "customer_orders")
    store.write("lines", ops.clean_order_lines(_t(spark, folder, "customer_orders")), tag=state)
    return store.read_tag("lines", state)


CLEAN_ORDER_LINES_SQL = f"WITH {_LINES} SELECT * FROM lines"


def recipe_components(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trimmed recipe token, named through the toppings; unknown tokens keep a NULL row."""
    store = warehouse(spark, folder)
    store.write("recipes", _recipes(spark, folder))
    return store.read("recipes")


RECIPE_COMPONENTS_SQL = f"WITH {_RECIPES} SELECT * FROM recipes"


def explode_extras(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw (untrimmed) extras token of each cleaned line."""
    store = warehouse(spark, folder)
    store.write("extras", ops.explode_extras(_lines(spark, folder)))
    return store.read("extras")


EXPLODE_EXTRAS_SQL = f"""WITH {_LINES}
SELECT record_id, unnest(string_split(extras, ',')) AS topping_id FROM lines WHERE extras IS NOT NULL
"""


def explode_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw (untrimmed) exclusions token of each cleaned line."""
    store = warehouse(spark, folder)
    store.write("exclusions", ops.explode_exclusions(_lines(spark, folder)))
    return store.read("exclusions")


EXPLODE_EXCLUSIONS_SQL = f"""WITH {_LINES}
SELECT record_id, unnest(string_split(exclusions, ',')) AS topping_id FROM lines WHERE exclusions IS NOT NULL
"""


def refresh_delivery_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the five cleaned delivery tables every delivery report reads.

    The lines are numbered once and stored first; extras and exclusions are
    exploded from the stored lines, so all three share record_id. Every table
    is published as a new committed version: a rerun replaces, never appends.
    """
    store = warehouse(spark, folder)
    clean_deliveries(spark, folder)
    lines = clean_order_lines(spark, folder)
    recipe_components(spark, folder)
    store.write("extras", ops.explode_extras(lines))
    store.write("exclusions", ops.explode_exclusions(lines))
    names = ["deliveries", "lines", "recipes", "extras", "exclusions"]
    counts = None
    for n in names:
        c = store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


REFRESH_DELIVERY_TABLES_SQL = f"""WITH {_DELIVERIES}, {_LINES}, {_RECIPES}
SELECT 'deliveries' AS table_name, count(*) AS row_count FROM deliveries
UNION ALL SELECT 'lines', count(*) FROM lines
UNION ALL SELECT 'recipes', count(*) FROM recipes
UNION ALL SELECT 'extras', count(*) FROM (SELECT unnest(string_split(extras, ',')) FROM lines WHERE extras IS NOT NULL)
UNION ALL SELECT 'exclusions', count(*) FROM (SELECT unnest(string_split(exclusions, ',')) FROM lines
                                                WHERE exclusions IS NOT NULL)
"""


# ---- order metrics --------------------------------------------------------------------

def items_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines with a pizza, cancelled orders included."""
    return ops.items_ordered(_t(spark, folder, "customer_orders"))


ITEMS_ORDERED_SQL = "SELECT count(pizza_id) AS total_pizzas_ordered FROM customer_orders"


def unique_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct delivered orders."""
    return ops.unique_orders(_t(spark, folder, "runner_orders"))


UNIQUE_ORDERS_SQL = f"WITH {_DELIVERIES} SELECT count(DISTINCT order_id) AS total_orders_made FROM delivered"


def deliveries_by_runner(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct delivered orders per courier."""
    return ops.deliveries_by_runner(_t(spark, folder, "runner_orders"))


DELIVERIES_BY_RUNNER_SQL = f"""WITH {_DELIVERIES}
SELECT runner_id, count(DISTINCT order_id) AS orders_delivered FROM delivered GROUP BY 1
"""


def delivered_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines per pizza that has a recipe, with its name."""
    return ops.delivered_by_product(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"),
                                    _t(spark, folder, "pizza_recipes"))


DELIVERED_BY_PRODUCT_SQL = f"""WITH {_DELIVERIES}
SELECT c.pizza_id, r.pizza_name, count(*) AS pizza_num_delivered
FROM customer_orders c JOIN delivered d USING (order_id) JOIN pizza_recipes r USING (pizza_id)
GROUP BY c.pizza_id, r.pizza_name
"""


def customer_product_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per customer and pizza for orders that reached dispatch, cancelled or not."""
    return ops.customer_product_mix(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"),
                                    _t(spark, folder, "pizza_recipes"))


CUSTOMER_PRODUCT_MIX_SQL = """
SELECT c.customer_id, c.pizza_id, r.pizza_name, count(*) AS pizza_type_ordered
FROM customer_orders c JOIN runner_orders d USING (order_id) JOIN pizza_recipes r USING (pizza_id)
GROUP BY c.customer_id, c.pizza_id, r.pizza_name
"""


def largest_order(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered order with most pizzas; ties to the lowest order_id (a top-1 report)."""
    return ops.largest_order(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"))


LARGEST_ORDER_SQL = f"""WITH {_DELIVERIES}
SELECT c.order_id, count(c.pizza_id) AS pizzas_delivered
FROM customer_orders c JOIN delivered d USING (order_id)
GROUP BY c.order_id ORDER BY pizzas_delivered DESC, c.order_id ASC LIMIT 1
"""

_LABELLED = f"""{_DELIVERIES},
labelled AS (
  SELECT c.customer_id,
    CASE WHEN c.order_time IS NULL THEN NULL
         WHEN {{cond}} THEN 'Changes' ELSE 'No Changes' END AS changes
  FROM delivered d LEFT JOIN customer_orders c USING (order_id))"""
_PRESENT = "coalesce({c} NOT IN ('', 'null', 'NaN'), false)"


def changes_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines with any modifier ('Changes') against none, per customer."""
    return ops.changes_by_customer(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"))


CHANGES_BY_CUSTOMER_SQL = "WITH " + _LABELLED.replace(
    "{cond}", f"{_PRESENT.format(c='c.exclusions')} OR {_PRESENT.format(c='c.extras')}") + """
SELECT customer_id, changes, count(changes) AS count_changes FROM labelled GROUP BY 1, 2
"""


def both_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines with both an exclusion and an extra ('Changes') against the rest; (NULL, 0) when a delivered order has no lines.
    """
    return ops.both_changes(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"))


BOTH_CHANGES_SQL = "WITH " + _LABELLED.replace(
    "{cond}", f"{_PRESENT.format(c='c.exclusions')} AND {_PRESENT.format(c='c.extras')}") + """
SELECT changes, count(changes) AS changes_count FROM labelled GROUP BY 1
"""


def volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a pizza per hour of day, all days merged."""
    return ops.volume_by_hour(_t(spark, folder, "customer_orders"))


VOLUME_BY_HOUR_SQL = """
SELECT hour(order_time)::INTEGER AS hour_of_day, count(pizza_id) AS pizzas_ordered FROM customer_orders GROUP BY 1
"""


def volume_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a pizza per weekday (0 Sunday) with the padded English day name."""
    return ops.volume_by_weekday(_t(spark, folder, "customer_orders"))


VOLUME_BY_WEEKDAY_SQL = """
SELECT dayofweek(order_time)::INTEGER AS day_of_week, rpad(dayname(order_time), 9, ' ') AS dow,
       count(pizza_id) AS pizzas_ordered
FROM customer_orders GROUP BY 1, 2
"""


# ---- couriers -------------------------------------------------------------------------

def signups_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Courier registrations per ISO week number, years merged."""
    return ops.signups_by_week(_t(spark, folder, "runners"))


SIGNUPS_BY_WEEK_SQL = """
SELECT weekofyear(registration_date)::INTEGER AS week, count(*) AS runner_count FROM runners GROUP BY 1
"""


def signups_by_period_week(spark: SparkSession, folder: str) -> DataFrame:
    """Courier registrations per 7-day period counted from ``anchor`` (period 1 starts on it)."""
    return ops.signups_by_period_week(_t(spark, folder, "runners"))


SIGNUPS_BY_PERIOD_WEEK_SQL = """
SELECT (floor((registration_date - DATE '2021-01-01') / 7) + 1)::INTEGER AS period, count(*) AS runner_count
FROM runners GROUP BY 1
"""


def pickup_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean over delivered lines of the minutes field of (pickup - order time), per courier."""
    return ops.pickup_latency(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"))


PICKUP_LATENCY_SQL = f"""WITH {_DELIVERIES}
SELECT d.runner_id, avg({_minutes('c.order_time', 'd.pickup_ts')} % 60) AS avg_time_taken_by_runner_minutes
FROM customer_orders c JOIN delivered d USING (order_id) GROUP BY d.runner_id
"""


def prep_time(spark: SparkSession, folder: str) -> DataFrame:
    """Preparation time per courier, measured exactly as the pickup latency (minutes field per line)."""
    return ops.pickup_latency(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"))


PREP_TIME_SQL = PICKUP_LATENCY_SQL

_ORDER_FACTS = f"""{_DELIVERIES},
facts AS (
  SELECT o.order_id, o.order_time, o.lines, o.total_pizzas, o.customer_id, d.runner_id, d.pickup_time,
         d.distance_km, d.duration_mins, {_minutes('o.order_time', 'd.pickup_ts')} AS wait_minutes
  FROM (SELECT order_id, min(order_time) AS order_time, count(*) AS lines, count(pizza_id) AS total_pizzas,
               min(customer_id) AS customer_id FROM customer_orders GROUP BY 1) o
  JOIN delivered d USING (order_id))"""


def pickup_wait_total_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Mean whole-minute wait from an order's first line to pickup, per courier, each order once."""
    return ops.pickup_wait_total_minutes(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"))


PICKUP_WAIT_TOTAL_MINUTES_SQL = f"""WITH {_ORDER_FACTS}
SELECT runner_id, avg(wait_minutes) AS avg_wait_minutes FROM facts GROUP BY 1
"""


def prep_time_by_order_size(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders and their mean whole-minute wait to pickup, by number of lines."""
    return ops.prep_time_by_order_size(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"))


PREP_TIME_BY_ORDER_SIZE_SQL = f"""WITH {_ORDER_FACTS}
SELECT lines AS pizzas, count(*) AS orders, avg(wait_minutes) AS avg_prep_minutes FROM facts GROUP BY 1
"""


def customer_avg_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance per customer over lines of delivered orders (big orders weigh more), exact, 2 places."""
    return ops.customer_avg_distance(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"))


CUSTOMER_AVG_DISTANCE_SQL = f"""WITH {_DELIVERIES},
a AS (SELECT c.customer_id, sum(d.distance_km * 1000)::HUGEINT AS n, count(d.distance_km) * 1000 AS k
      FROM customer_orders c JOIN delivered d USING (order_id) GROUP BY 1)
SELECT customer_id, {_r2('n', 'k')} AS avg_distance_travelled FROM a
"""


def duration_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Longest and shortest delivered duration and their difference, as one row even on empty input."""
    return ops.duration_spread(_t(spark, folder, "runner_orders"))


DURATION_SPREAD_SQL = f"""WITH {_DELIVERIES}
SELECT max(duration_mins) AS max_duration, min(duration_mins) AS min_duration,
       (max(duration_mins) - min(duration_mins))::DECIMAL(13,3) AS max_min_duration
FROM delivered
"""


def runner_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean km per minute of each courier's delivered orders (each speed at 9 places), 2 places."""
    return ops.runner_speed(_t(spark, folder, "runner_orders"))


RUNNER_SPEED_SQL = f"""WITH {_DELIVERIES},
s AS (SELECT runner_id, sum({_SPEED9}) AS n, count({_SPEED9}) AS k FROM delivered GROUP BY 1)
SELECT runner_id, CASE WHEN k > 0 THEN ((200 * n + k * 1000000000) // (2 * k * 1000000000) / 100.0)::DOUBLE END
  AS avg_speed FROM s
"""


def runner_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered fraction of each courier's dispatch rows and mean km per minute over rows with both values, 2 places.
    """
    return ops.runner_success_rate(_t(spark, folder, "runner_orders"))


RUNNER_SUCCESS_RATE_SQL = f"""WITH {_DELIVERIES},
s AS (SELECT runner_id, count(*) FILTER (WHERE cancellation IS NULL) AS ok, count(*) AS n_all,
             sum({_SPEED9}) AS n, count({_SPEED9}) AS k FROM deliveries GROUP BY 1)
SELECT runner_id, {_r2('ok', 'n_all')} AS successful_delivery_percentage,
       CASE WHEN k > 0 THEN ((200 * n + k * 1000000000) // (2 * k * 1000000000) / 100.0)::DOUBLE END AS avg_speed
FROM s
"""


def runner_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per registered courier: workload, success, mean speed and mean valid rating."""
    return ops.runner_scorecard(_t(spark, folder, "runners"), _t(spark, folder, "runner_orders"),
                                _t(spark, folder, "ratings"))


RUNNER_SCORECARD_SQL = f"""WITH {_DELIVERIES},
w AS (SELECT runner_id, count(*) AS assigned, count(*) FILTER (WHERE cancellation IS NULL) AS ok,
             sum({_SPEED9}) FILTER (WHERE cancellation IS NULL) AS n,
             count({_SPEED9}) FILTER (WHERE cancellation IS NULL) AS k
      FROM deliveries GROUP BY 1),
r AS (SELECT d.runner_id, avg(g.rating) AS avg_rating FROM ratings g JOIN delivered d USING (order_id)
      WHERE g.rating BETWEEN 1 AND 5 GROUP BY 1)
SELECT u.runner_id, u.registration_date, coalesce(w.assigned, 0) AS orders_assigned,
       coalesce(w.ok, 0) AS orders_delivered,
       CASE WHEN w.assigned > 0 THEN w.ok::DOUBLE / w.assigned END AS success_fraction,
       CASE WHEN w.k > 0 THEN w.n::DOUBLE / (w.k * 1000000000) END AS avg_speed, r.avg_rating
FROM runners u LEFT JOIN w USING (runner_id) LEFT JOIN r USING (runner_id)
"""


def delivery_speed_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """km/h of every delivered order (distance / duration x 60, 2 places; NULL without both or at duration 0).
    """
    return ops.delivery_speed_per_order(_t(spark, folder, "runner_orders"))


DELIVERY_SPEED_PER_ORDER_SQL = f"""WITH {_DELIVERIES}
SELECT order_id, runner_id, distance_km, duration_mins,
       {_r2('(distance_km * 60000)', '(duration_mins * 1000)')} AS speed_kmh
FROM delivered
"""


def order_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered order with lines: customer, courier, times, wait, distance, duration, km/h, pizzas and valid ratings.
    """
    return ops.order_delivery_summary(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"),
                                      _t(spark, folder, "ratings"))


ORDER_DELIVERY_SUMMARY_SQL = f"""WITH {_ORDER_FACTS},
r AS (SELECT order_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM ratings
      WHERE rating BETWEEN 1 AND 5 GROUP BY 1)
SELECT f.order_id, f.customer_id, f.runner_id, f.order_time, f.pickup_time, f.wait_minutes, f.duration_mins,
       f.distance_km,
       CASE WHEN f.duration_mins <> 0 THEN (f.distance_km * 60)::DOUBLE / f.duration_mins::DOUBLE END AS avg_speed_kmh,
       f.total_pizzas, coalesce(r.rating_count, 0) AS rating_count, r.avg_rating
FROM facts f LEFT JOIN r USING (order_id)
"""


# ---- ingredients ----------------------------------------------------------------------

def shared_components(spark: SparkSession, folder: str) -> DataFrame:
    """Toppings (named or not) appearing on more than one recipe row."""
    return ops.shared_components(_recipes(spark, folder))


SHARED_COMPONENTS_SQL = f"""WITH {_RECIPES}
SELECT topping_id, topping_name, count(*) AS topping_count FROM recipes GROUP BY 1, 2 HAVING count(*) > 1
"""


def top_extra(spark: SparkSession, folder: str) -> DataFrame:
    """The most requested extra, named through the recipe rows that use it (one row per such row)."""
    return ops.top_extra(_t(spark, folder, "customer_orders"), _recipes(spark, folder))


def _top_sql(col: str) -> str:
    return f"""
top AS (
  SELECT token, count(DISTINCT order_id) AS number_of_orders
  FROM (SELECT order_id, unnest(string_split(CASE WHEN {col} NOT IN ('', 'null', 'NaN') THEN {col} END, ','))
               AS token FROM customer_orders)
  GROUP BY token ORDER BY number_of_orders DESC, token ASC LIMIT 1)"""


TOP_EXTRA_SQL = f"""WITH {_RECIPES}, {_top_sql('extras')}
SELECT t.token AS unnested_extras, r.topping_name, t.number_of_orders
FROM top t LEFT JOIN recipes r ON r.topping_id::VARCHAR = t.token
"""


def top_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """The most excluded token (ties to the smallest text) with the topping it names; no row if it names none.
    """
    return ops.top_exclusion(_t(spark, folder, "customer_orders"), _t(spark, folder, "pizza_toppings"))


TOP_EXCLUSION_SQL = f"""WITH {_top_sql('exclusions')}
SELECT t.token AS unnested_exclusions, p.topping_name, t.number_of_orders
FROM top t JOIN pizza_toppings p ON p.topping_id::VARCHAR = t.token
"""


def order_item_label(spark: SparkSession, folder: str) -> DataFrame:
    """'Name-Exclude a, b-Extra c' per line of a known pizza; names sorted, repeats kept."""
    return ops.order_item_label(_lines(spark, folder), _t(spark, folder, "pizza_recipes"),
                                _t(spark, folder, "pizza_toppings"))


ORDER_ITEM_LABEL_SQL = f"""WITH {_LINES},
tok AS (
  SELECT record_id, 'x' AS kind, unnest(string_split(exclusions, ',')) AS token FROM lines WHERE exclusions IS NOT NULL
  UNION ALL
  SELECT record_id, 'e', unnest(string_split(extras, ',')) FROM lines WHERE extras IS NOT NULL),
named AS (
  SELECT record_id, string_agg(CASE WHEN kind = 'x' THEN p.topping_name END, ', ' ORDER BY p.topping_name) AS x,
         string_agg(CASE WHEN kind = 'e' THEN p.topping_name END, ', ' ORDER BY p.topping_name) AS e
  FROM tok JOIN pizza_toppings p ON p.topping_id::VARCHAR = tok.token GROUP BY record_id)
SELECT l.record_id, l.order_id,
       r.pizza_name || coalesce('-Exclude ' || n.x, '') || coalesce('-Extra ' || n.e, '') AS pizza_and_toppings
FROM lines l JOIN pizza_recipes r USING (pizza_id) LEFT JOIN named n USING (record_id)
"""


def ingredient_list(spark: SparkSession, folder: str) -> DataFrame:
    """'Name: a,2xb' per line: recipe minus excluded toppings, 2x where also an extra."""
    return ops.ingredient_list(_lines(spark, folder), _recipes(spark, folder))


INGREDIENT_LIST_SQL = f"""WITH {_LINES}, {_RECIPES},
rows AS (
  SELECT l.record_id, l.order_id, r.pizza_name, r.topping_id, r.topping_name,
         list_contains(coalesce(string_split(l.extras, ','), []), r.topping_id::VARCHAR) AS twice
  FROM lines l JOIN recipes r USING (pizza_id)
  WHERE NOT coalesce(list_contains(string_split(l.exclusions, ','), r.topping_id::VARCHAR), false)
    AND (l.exclusions IS NULL OR r.topping_id IS NOT NULL))
SELECT record_id, order_id,
       first(pizza_name) || ': ' || coalesce(string_agg(CASE WHEN twice THEN '2x' ELSE '' END || topping_name, ','
                                                 ORDER BY topping_name), '') AS pizza_and_ingredients
FROM rows GROUP BY record_id, order_id
"""


def ingredient_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe toppings over delivered lines, leaving out those also ordered as extras."""
    return ops.ingredient_usage(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"),
                                _recipes(spark, folder))


INGREDIENT_USAGE_SQL = f"""WITH {_DELIVERIES}, {_RECIPES},
l AS (SELECT c.pizza_id, CASE WHEN c.extras NOT IN ('', 'null', 'NaN') THEN c.extras END AS extras
      FROM customer_orders c JOIN delivered d USING (order_id))
SELECT r.topping_id, r.topping_name, count(*) AS total_quantity
FROM l JOIN recipes r USING (pizza_id)
WHERE NOT coalesce(list_contains(string_split(l.extras, ','), r.topping_id::VARCHAR), false)
  AND (l.extras IS NULL OR r.topping_id IS NOT NULL)
GROUP BY 1, 2
"""


def ingredient_usage_net(spark: SparkSession, folder: str) -> DataFrame:
    """Toppings actually used: recipe minus exclusions plus extras, with tokens trimmed."""
    return ops.ingredient_usage_net(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"),
                                    _t(spark, folder, "pizza_recipes"), _recipes(spark, folder),
                                    _t(spark, folder, "pizza_toppings"))


INGREDIENT_USAGE_NET_SQL = f"""WITH {_DELIVERIES}, {_RECIPES},
l AS (SELECT c.pizza_id,
        list_transform(string_split(CASE WHEN c.exclusions NOT IN ('', 'null', 'NaN') THEN c.exclusions END, ','),
                       lambda t: trim(t)) AS x,
        list_transform(string_split(CASE WHEN c.extras NOT IN ('', 'null', 'NaN') THEN c.extras END, ','),
                       lambda t: trim(t)) AS e
      FROM customer_orders c JOIN delivered d USING (order_id)
      WHERE c.pizza_id IN (SELECT pizza_id FROM pizza_recipes)),
used AS (
  SELECT r.topping_id::VARCHAR AS token FROM l JOIN recipes r USING (pizza_id)
  WHERE r.topping_id IS NOT NULL AND NOT coalesce(list_contains(l.x, r.topping_id::VARCHAR), false)
  UNION ALL SELECT unnest(e) FROM l)
SELECT p.topping_id, p.topping_name, count(*) AS total_quantity
FROM used JOIN pizza_toppings p ON p.topping_id::VARCHAR = used.token GROUP BY 1, 2
"""


# ---- pricing ----------------------------------------------------------------------------

def base_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """List-price revenue of delivered lines whose pizza has a recipe (12 for pizza 1, else 10)."""
    return ops.base_revenue(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"),
                            _t(spark, folder, "pizza_recipes"))


BASE_REVENUE_SQL = f"""WITH {_DELIVERIES}
SELECT sum({_PRICE})::BIGINT AS total_money_made
FROM customer_orders c JOIN delivered d USING (order_id) WHERE c.pizza_id IN (SELECT pizza_id FROM pizza_recipes)
"""


def revenue_with_extras(spark: SparkSession, folder: str) -> DataFrame:
    """List price plus 1 per extras token (named or not) over every delivered line."""
    return ops.revenue_with_extras(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"))


REVENUE_WITH_EXTRAS_SQL = f"""WITH {_DELIVERIES}
SELECT sum({_PRICE} + coalesce(len(string_split(CASE WHEN extras NOT IN ('', 'null', 'NaN') THEN extras END, ',')), 0))
       ::BIGINT AS total_earning
FROM customer_orders c JOIN delivered d USING (order_id)
"""


def delivery_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per delivered line and rating of its order (unrated lines keep one row)."""
    return ops.delivery_detail(_lines(spark, folder), _t(spark, folder, "runner_orders"),
                               _t(spark, folder, "ratings"))


DELIVERY_DETAIL_SQL = f"""WITH {_DELIVERIES}, {_LINES},
x AS (SELECT l.*, d.runner_id, d.pickup_time, d.pickup_ts, d.duration_mins, d.distance_km, g.rating,
             ({_minutes('l.order_time', 'd.pickup_ts')} % 60)::INTEGER AS diff
      FROM lines l JOIN delivered d USING (order_id) LEFT JOIN ratings g USING (order_id))
SELECT customer_id, record_id, runner_id, rating, order_time, pickup_time, diff AS order_pickup_diff,
       duration_mins, distance_km,
       CASE WHEN duration_mins + diff <> 0 THEN distance_km::DOUBLE / (duration_mins + diff)::DOUBLE END AS avg_speed,
       {_PRICE}::INTEGER AS pizza_price, (0.3 * distance_km)::DECIMAL(14,4) AS delivery_fee,
       ({_PRICE} + 0.3 * distance_km)::DECIMAL(15,4) AS total_fee_with_delivery
FROM x
"""


def revenue_with_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """List price plus 0.3 per km for every delivered line with a known distance."""
    return ops.revenue_with_delivery(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"))


REVENUE_WITH_DELIVERY_SQL = f"""WITH {_DELIVERIES}
SELECT sum({_PRICE} + 0.3 * distance_km)::DECIMAL(20,4) AS total_earning
FROM customer_orders c JOIN delivered d USING (order_id) WHERE d.distance_km IS NOT NULL
"""


def runner_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """List-price revenue minus courier pay of 0.3 per km, once per delivered order with lines."""
    return ops.runner_net_revenue(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"))


RUNNER_NET_REVENUE_SQL = f"""WITH {_DELIVERIES},
rev AS (SELECT coalesce(sum({_PRICE}), 0)::BIGINT AS revenue FROM customer_orders c JOIN delivered d USING (order_id)),
cost AS (SELECT coalesce(sum(coalesce(0.3 * distance_km, 0)), 0)::DECIMAL(20,4) AS runner_cost FROM delivered
         WHERE order_id IN (SELECT order_id FROM customer_orders))
SELECT revenue, runner_cost, (revenue - runner_cost)::DECIMAL(21,4) AS net_left_over FROM rev, cost
"""


def ratings_table(spark: SparkSession, folder: str, state: str | None = None, delivery: str | None = None) -> DataFrame:
    """Append the ratings table to a typed ratings store, and read the whole store back.

    The store lies in ``state`` and is made when absent; without ``state`` it is a
    new one. ``delivery`` names the rows that ``folder`` holds now: sent again
    under that name they are stored once. A lasting store needs it.
    """
    from mercata.operators.ratings import append_ratings
    from mercata.session import run_folder
    from mercata.sources.store import TableStore

    if state and not delivery:
        raise ValueError("a lasting ratings store needs the name of the delivery")
    store = TableStore(spark, state or run_folder(spark, "ratings_table"))
    return append_ratings(store, _t(spark, folder, "ratings"), delivery or "ratings")


RATINGS_TABLE_SQL = "SELECT order_id, rating FROM ratings"


def runner_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier and week (Monday of the order's first line): delivered orders, km/h and rating."""
    return ops.runner_weekly_trend(_t(spark, folder, "customer_orders"), _t(spark, folder, "runner_orders"),
                                   _t(spark, folder, "ratings"))


RUNNER_WEEKLY_TREND_SQL = f"""WITH {_ORDER_FACTS},
f AS (SELECT *, date_trunc('week', order_time)::DATE AS week_start FROM facts),
p AS (SELECT runner_id, week_start, count(*) AS orders_delivered,
             sum(distance_km * 60000) FILTER (WHERE distance_km IS NOT NULL AND duration_mins > 0) AS n,
             sum(duration_mins * 1000) FILTER (WHERE distance_km IS NOT NULL AND duration_mins > 0) AS d
      FROM f GROUP BY 1, 2),
r AS (SELECT f.runner_id, f.week_start, avg(g.rating) AS avg_rating FROM ratings g JOIN f USING (order_id)
      WHERE g.rating BETWEEN 1 AND 5 GROUP BY 1, 2)
SELECT p.runner_id, p.week_start, p.orders_delivered, {_r2('p.n', 'p.d')} AS avg_speed_kmh, r.avg_rating
FROM p LEFT JOIN r USING (runner_id, week_start)
"""


def runner_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier, ratings of their delivered orders by value: 1-5 each, and invalid (other or NULL)."""
    return ops.runner_rating_distribution(_t(spark, folder, "runner_orders"), _t(spark, folder, "ratings"))


RUNNER_RATING_DISTRIBUTION_SQL = f"""WITH {_DELIVERIES}
SELECT d.runner_id,
  count(*) FILTER (WHERE g.rating = 1) AS rating_1, count(*) FILTER (WHERE g.rating = 2) AS rating_2,
  count(*) FILTER (WHERE g.rating = 3) AS rating_3, count(*) FILTER (WHERE g.rating = 4) AS rating_4,
  count(*) FILTER (WHERE g.rating = 5) AS rating_5,
  count(*) FILTER (WHERE g.rating IS NULL OR g.rating NOT BETWEEN 1 AND 5) AS invalid
FROM ratings g JOIN delivered d USING (order_id) GROUP BY d.runner_id
"""


# ---- published reports ------------------------------------------------------------------

# Reports and the columns that hold their key and their figure; None where the report is one figure.
PUBLISHED = {
    "deliveries_by_runner": ("runner_id", "orders_delivered"),
    "delivered_by_product": ("pizza_id", "pizza_num_delivered"),
    "volume_by_hour": ("hour_of_day", "pizzas_ordered"),
    "volume_by_weekday": ("day_of_week", "pizzas_ordered"),
    "ingredient_usage_net": ("topping_id", "total_quantity"),
    "revenue_with_extras": (None, "total_earning"),
}


def publish_delivery_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and store the delivery tables once, publish the standard reports from them, and list all their figures.

    The reports read stored tables only, and each is stored under its own name. A
    run publishes new versions, so running again replaces tables, and a run that
    stopped half-way leaves the previous ones readable.
    """
    store = warehouse(spark, folder)
    deliveries, lines, recipes = clean_deliveries(spark, folder), clean_order_lines(spark, folder), recipe_components(spark, folder)
    for lookup in ("pizza_recipes", "pizza_toppings"):
        store.write(lookup, _t(spark, folder, lookup))
    pizzas, toppings = store.read("pizza_recipes"), store.read("pizza_toppings")
    reports = {
        "deliveries_by_runner": ops.deliveries_by_runner(deliveries),
        "delivered_by_product": ops.delivered_by_product(lines, deliveries, pizzas),
        "volume_by_hour": ops.volume_by_hour(lines),
        "volume_by_weekday": ops.volume_by_weekday(lines),
        "ingredient_usage_net": ops.ingredient_usage_net(lines, deliveries, pizzas, recipes, toppings),
        "revenue_with_extras": ops.revenue_with_extras(lines, deliveries),
    }
    figures = []
    for name, report in reports.items():
        store.write(name, report)
        key, value = PUBLISHED[name]
        item = F.col(key).cast("string") if key else F.lit("all")
        figures.append(store.read(name).select(F.lit(name).alias("report"), item.alias("item"), F.col(value).cast("bigint").alias("value")))
    return reduce(DataFrame.unionByName, figures)


PUBLISH_DELIVERY_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {f'{key}::VARCHAR' if key else repr('all')} AS item, {value}::BIGINT AS value FROM ({globals()[f'{name.upper()}_SQL']})"
    for name, (key, value) in PUBLISHED.items())


def delivery_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Hold the raw delivery tables against each other, set failing rows aside, and count them by check.

    The failing rows of each raw table are stored as ``quarantine_<table>``, with
    the names of all checks that they fail.
    """
    names = ("customer_orders", "runner_orders", "runners", "ratings", "pizza_recipes", "pizza_toppings")
    raw = {name: _t(spark, folder, name) for name in names}
    store = warehouse(spark, folder)
    counts = []
    for name, failing in quality.failing_rows(**raw).items():
        store.write(f"quarantine_{name}", failing)
        counts.append(quality.counted(store.read(f"quarantine_{name}"), raw[name], quality.CHECKS[name]))
    return reduce(DataFrame.unionByName, counts)


_CHECKS_SQL = {
    ("customer_orders", "line_without_dispatch"): "order_id IS NULL OR order_id NOT IN (SELECT order_id FROM runner_orders WHERE order_id IS NOT NULL)",
    ("customer_orders", "unknown_pizza"): "pizza_id IS NULL OR pizza_id NOT IN (SELECT pizza_id FROM pizza_recipes WHERE pizza_id IS NOT NULL)",
    ("customer_orders", "unknown_topping"): """EXISTS (
      SELECT 1 FROM (SELECT trim(unnest(string_split(concat_ws(',', CASE WHEN t.exclusions NOT IN ('', 'null', 'NaN') THEN t.exclusions END,
                                                                    CASE WHEN t.extras NOT IN ('', 'null', 'NaN') THEN t.extras END), ','))) AS token)
      WHERE (t.exclusions NOT IN ('', 'null', 'NaN') OR t.extras NOT IN ('', 'null', 'NaN'))
        AND token NOT IN (SELECT topping_id::VARCHAR FROM pizza_toppings))""",
    ("runner_orders", "dispatch_without_lines"): "order_id IS NULL OR order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)",
    ("runner_orders", "unknown_runner"): "runner_id IS NULL OR runner_id NOT IN (SELECT runner_id FROM runners WHERE runner_id IS NOT NULL)",
    ("deliveries", "unreadable_delivery"): "cancellation IS NULL AND (distance_km IS NULL OR duration_mins IS NULL OR pickup_ts IS NULL)",
    ("ratings", "invalid_rating"): "rating IS NULL OR rating NOT BETWEEN 1 AND 5",
    ("ratings", "repeated_rating"): "order_id IN (SELECT order_id FROM ratings GROUP BY order_id HAVING count(*) > 1)",
    ("ratings", "rating_without_delivery"): "order_id IS NULL OR order_id NOT IN (SELECT order_id FROM delivered WHERE order_id IS NOT NULL)",
}
DELIVERY_DATA_QUALITY_SQL = f"WITH {_DELIVERIES} " + " UNION ALL ".join(
    f"SELECT '{check}' AS check_name, count(*) FILTER (WHERE {rule}) AS failing_rows, count(*) AS total_rows FROM {table} t"
    for (table, check), rule in _CHECKS_SQL.items())


def courier_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When each courier worked: pickups up to two hours apart belong to one shift."""
    return ops.courier_shifts(_t(spark, folder, "runner_orders"))


COURIER_SHIFTS_SQL = f"""WITH {_DELIVERIES},
p AS (SELECT runner_id, pickup_ts, distance_km FROM delivered WHERE pickup_ts IS NOT NULL),
s AS (SELECT *, coalesce(pickup_ts > lag(pickup_ts) OVER w + INTERVAL 2 HOUR, true) AS starts
      FROM p WINDOW w AS (PARTITION BY runner_id ORDER BY pickup_ts)),
n AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY runner_id ORDER BY pickup_ts) AS shift FROM s)
SELECT runner_id, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup, count(*) AS pickups,
       sum(distance_km)::DECIMAL(22,3) AS distance_km
FROM n GROUP BY runner_id, shift
"""
