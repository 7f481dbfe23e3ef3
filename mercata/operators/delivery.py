"""Pizza delivery: cleaning, order metrics, courier performance, ingredients and pricing.

Raw inputs: ``customer_orders`` (one row per pizza ordered, modifiers typed as
comma-separated topping ids), ``runner_orders`` (one dispatch row per order,
with distance, duration and cancellation typed as free text), the fixed
``pizza_recipes`` and ``pizza_toppings`` lookups, ``runners`` and ``ratings``.

An order is delivered when its dispatch row carries no recognised cancellation.
Lookups are joined by broadcast after a size check; line-level facts are
joined to order-level facts on ``order_id``, which is unique on the order side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.cleaning import (
    CANCELLATION_CODES, cancellation_code, distance_km, duration_mins, is_present, minute_field, missing_to_null,
    pickup_timestamp, tokens, trimmed_tokens, whole_minutes,
)
from mercata.functions.numeric import exact_quotient, exact_ratio
from mercata.operators.common import with_row_id

# List prices: pizza 1 costs 12, every other pizza 10; 1 per extra; couriers get 0.3 per km.
SPECIAL_PIZZA_ID = 1
SPECIAL_PIZZA_PRICE = 12
PIZZA_PRICE = 10
EXTRA_PRICE = 1
FEE_PER_KM = Decimal("0.3")
SPEED_DIGITS = 9

LINE_COLUMNS = ("order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time")


def pizza_price(pizza_id: str = "pizza_id") -> Column:
    """List price of a line: 12 for pizza 1, otherwise 10 (also when the pizza is unknown)."""
    return F.when(F.col(pizza_id) == SPECIAL_PIZZA_ID, SPECIAL_PIZZA_PRICE).otherwise(PIZZA_PRICE).cast("int")


def _fee(distance: str = "distance_km") -> Column:
    return (F.lit(FEE_PER_KM).cast("decimal(1,1)") * F.col(distance)).cast("decimal(14,4)")


# ---- cleaning ----------------------------------------------------------------------

def clean_deliveries(runner_orders: DataFrame, codes: dict[str, str] = CANCELLATION_CODES) -> DataFrame:
    """Numeric distance (km) and duration (minutes) and coded cancellations ('rc', 'cc', NULL).

    ``codes`` maps the texts that mean a cancellation to their codes; any other text means delivered.
    """
    return runner_orders.select(
        "order_id", "runner_id", "pickup_time",
        distance_km("distance").alias("distance_km"),
        duration_mins("duration").alias("duration_mins"),
        cancellation_code("cancellation", codes).alias("cancellation"))


def delivered(runner_orders: DataFrame) -> DataFrame:
    """Cleaned dispatch rows of delivered orders, from raw dispatch rows or from cleaned ones."""
    cleaned = runner_orders if "distance_km" in runner_orders.columns else clean_deliveries(runner_orders)
    return cleaned.where(F.col("cancellation").isNull())


def clean_order_lines(customer_orders: DataFrame) -> DataFrame:
    """Lines with missing modifiers as NULL and a record_id numbering them 1..n.

    Numbering follows the raw columns in ascending order, NULLs last, so the
    same input always gets the same ids (identical rows are interchangeable).
    """
    order = [F.col(c).asc_nulls_last() for c in LINE_COLUMNS]
    numbered = with_row_id(customer_orders.select(*LINE_COLUMNS), order, "record_id", collapse=False)
    return numbered.select(
        "order_id", "customer_id", "pizza_id", "record_id",
        missing_to_null("exclusions").alias("exclusions"),
        missing_to_null("extras").alias("extras"), "order_time")


def recipe_components(pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """One row per trimmed recipe token, named through the toppings; unknown tokens keep a NULL row."""
    toks = pizza_recipes.select("pizza_id", "pizza_name", F.explode(trimmed_tokens("toppings")).alias("token"))
    tops = pizza_toppings.select(F.col("topping_id").cast("string").alias("token"),
                                        "topping_id", "topping_name")
    return toks.join(tops, "token", "left").select("pizza_id", "pizza_name", "topping_id", "topping_name")


def _pieces(column: str, trim_tokens: bool) -> Column:
    return trimmed_tokens(column) if trim_tokens else tokens(column)


def _explode_modifier(lines: DataFrame, column: str, trim_tokens: bool) -> DataFrame:
    return lines.select("record_id", F.explode(_pieces(column, trim_tokens)).alias("topping_id"))


def explode_extras(lines: DataFrame, trim_tokens: bool = False) -> DataFrame:
    """One row per extras token of each cleaned line, untrimmed (' 5' stays) unless ``trim_tokens``."""
    return _explode_modifier(lines, "extras", trim_tokens)


def explode_exclusions(lines: DataFrame, trim_tokens: bool = False) -> DataFrame:
    """One row per exclusions token of each cleaned line, untrimmed unless ``trim_tokens``."""
    return _explode_modifier(lines, "exclusions", trim_tokens)


# ---- order metrics -------------------------------------------------------------------

def items_ordered(orders: DataFrame) -> DataFrame:
    """Number of lines with a pizza, cancelled orders included."""
    return orders.agg(F.count("pizza_id").alias("total_pizzas_ordered"))


def unique_orders(runner_orders: DataFrame, delivered_only: bool = True) -> DataFrame:
    """Number of distinct delivered orders (all dispatched orders when ``delivered_only`` is off)."""
    rows = delivered(runner_orders) if delivered_only else runner_orders
    return rows.agg(F.count_distinct("order_id").alias("total_orders_made"))


def deliveries_by_runner(runner_orders: DataFrame) -> DataFrame:
    """Distinct delivered orders per courier."""
    return delivered(runner_orders).groupBy("runner_id").agg(F.count_distinct("order_id").alias("orders_delivered"))


def _recipe_names(pizza_recipes: DataFrame) -> DataFrame:
    return pizza_recipes.select("pizza_id", "pizza_name")


def delivered_lines(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Order lines of delivered orders with their dispatch facts."""
    return orders.join(delivered(runner_orders), "order_id")


def lines_per_order(orders: DataFrame, *cols: str) -> DataFrame:
    """Order lines reduced to one row per (order_id, cols) with their number in ``lines``.

    Joining these to the dispatch rows instead of the raw lines moves fewer
    rows through the join; Spark does not push an aggregate below a join itself.
    """
    return orders.groupBy("order_id", *cols).agg(F.count(F.lit(1)).alias("lines"))


def _delivered_ids(runner_orders: DataFrame) -> DataFrame:
    return delivered(runner_orders).select("order_id")


def delivered_by_product(orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """Delivered lines per pizza that has a recipe, with its name."""
    per = lines_per_order(orders, "pizza_id").join(_delivered_ids(runner_orders), "order_id", "left_semi")
    counts = per.groupBy("pizza_id").agg(F.sum("lines").alias("pizza_num_delivered"))
    return counts.join(_recipe_names(pizza_recipes), "pizza_id").select(
        "pizza_id", "pizza_name", "pizza_num_delivered")


def customer_product_mix(orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """Lines per customer and pizza for orders that reached dispatch, cancelled or not."""
    per = lines_per_order(orders, "customer_id", "pizza_id").join(
        runner_orders.select("order_id"), "order_id", "left_semi")
    counts = per.groupBy("customer_id", "pizza_id").agg(F.sum("lines").alias("pizza_type_ordered"))
    return counts.join(_recipe_names(pizza_recipes), "pizza_id").select(
        "customer_id", "pizza_id", "pizza_name", "pizza_type_ordered")


def largest_order(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """The delivered order with most pizzas; ties to the lowest order_id (a top-1 report)."""
    per = orders.groupBy("order_id").agg(F.count("pizza_id").alias("pizzas_delivered")).join(
        _delivered_ids(runner_orders), "order_id", "left_semi")
    return per.orderBy(F.col("pizzas_delivered").desc(), F.col("order_id").asc()).limit(1)


def _delivered_with_lines(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered orders left-joined to their lines: an order without lines keeps one NULL row."""
    return delivered(runner_orders).select("order_id").join(orders, "order_id", "left")


def changes_by_customer(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered lines with any modifier ('Changes') against none, per customer.

    A delivered order without lines gives the row (NULL, NULL, 0).
    """
    rows = _delivered_with_lines(orders, runner_orders)
    changed = is_present("exclusions") | is_present("extras")
    label = F.when(F.col("order_time").isNotNull(), F.when(changed, "Changes").otherwise("No Changes"))
    return rows.select("customer_id", label.alias("changes")).groupBy("customer_id", "changes").agg(
        F.count("changes").alias("count_changes"))


def both_changes(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered lines with both an exclusion and an extra ('Changes') against the rest; (NULL, 0) when a delivered order has no lines."""
    rows = _delivered_with_lines(orders, runner_orders)
    both = is_present("exclusions") & is_present("extras")
    label = F.when(F.col("order_time").isNotNull(), F.when(both, "Changes").otherwise("No Changes"))
    return rows.select(label.alias("changes")).groupBy("changes").agg(F.count("changes").alias("changes_count"))


def volume_by_hour(orders: DataFrame) -> DataFrame:
    """Lines with a pizza per hour of day, all days merged."""
    return orders.groupBy(F.hour("order_time").cast("int").alias("hour_of_day")).agg(
        F.count("pizza_id").alias("pizzas_ordered"))


def volume_by_weekday(orders: DataFrame) -> DataFrame:
    """Lines with a pizza per weekday (0 Sunday) with the padded English day name."""
    from mercata.functions.calendar import weekday_name, weekday_sunday0
    return orders.groupBy(weekday_sunday0("order_time").alias("day_of_week"),
                          weekday_name("order_time").alias("dow")).agg(F.count("pizza_id").alias("pizzas_ordered"))


# ---- courier performance ---------------------------------------------------------------

def signups_by_week(runners: DataFrame) -> DataFrame:
    """Courier registrations per ISO week number, years merged."""
    return runners.groupBy(F.weekofyear("registration_date").cast("int").alias("week")).agg(
        F.count(F.lit(1)).alias("runner_count"))


def signups_by_period_week(runners: DataFrame, anchor: str = "2021-01-01") -> DataFrame:
    """Courier registrations per 7-day period counted from ``anchor`` (period 1 starts on it)."""
    period = F.floor(F.datediff("registration_date", F.lit(anchor).cast("date")) / 7) + 1
    return runners.groupBy(period.cast("int").alias("period")).agg(F.count(F.lit(1)).alias("runner_count"))


def pickup_latency(orders: DataFrame, runner_orders: DataFrame, total_minutes: bool = False,
                   grain: str = "line") -> DataFrame:
    """Mean over delivered lines of the minutes field of (pickup - order time), per courier.

    By default a 75-minute wait counts as 15 and big orders weigh more, as in
    the standard report. ``total_minutes=True`` uses whole minutes (75); ``grain='order'``
    averages over orders (first line's time), each order once.
    """
    if grain == "order":
        rows = delivered_order_facts(orders, runner_orders).withColumn("lines", F.lit(1))
    elif grain == "line":
        rows = lines_per_order(orders, "order_time").join(delivered(runner_orders), "order_id")
    else:
        raise ValueError("grain must be 'line' or 'order'")
    start, end = F.col("order_time"), pickup_timestamp("pickup_time")
    wait = whole_minutes(start, end) if total_minutes else minute_field(start, end)
    weighted = F.sum(wait * F.col("lines"))
    counted = F.sum(F.when(wait.isNotNull(), F.col("lines")))
    return rows.groupBy("runner_id").agg(
        exact_ratio(weighted, counted, None).alias("avg_time_taken_by_runner_minutes"))


def delivered_order_facts(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per delivered order with at least one line: line counts, first order time, wait."""
    per = orders.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("lines"),
        F.count("pizza_id").alias("total_pizzas"), F.min("customer_id").alias("customer_id"))
    facts = per.join(delivered(runner_orders), "order_id")
    return facts.withColumn("wait_minutes", whole_minutes("order_time", pickup_timestamp("pickup_time")))


def pickup_wait_total_minutes(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean whole-minute wait from an order's first line to pickup, per courier, each order once."""
    f = delivered_order_facts(orders, runner_orders)
    return f.groupBy("runner_id").agg(F.avg("wait_minutes").alias("avg_wait_minutes"))


def prep_time_by_order_size(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered orders and their mean whole-minute wait to pickup, by number of lines."""
    f = delivered_order_facts(orders, runner_orders)
    return f.groupBy(F.col("lines").alias("pizzas")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("wait_minutes").alias("avg_prep_minutes"))


def customer_avg_distance(orders: DataFrame, runner_orders: DataFrame, grain: str = "line") -> DataFrame:
    """Mean distance per customer over lines of delivered orders (big orders weigh more), exact, 2 places.

    ``grain='order'`` counts each of the customer's delivered orders once.
    """
    if grain not in ("line", "order"):
        raise ValueError("grain must be 'line' or 'order'")
    per = lines_per_order(orders, "customer_id")
    if grain == "order":
        per = per.withColumn("lines", F.lit(1).cast("bigint"))
    rows = per.join(delivered(runner_orders), "order_id")
    known = F.col("distance_km").isNotNull()
    return rows.groupBy("customer_id").agg(
        exact_ratio(F.sum(F.col("distance_km") * F.col("lines")), F.sum(F.when(known, F.col("lines"))), 2,
                    "decimal(30,3)").alias("avg_distance_travelled"))


def duration_spread(runner_orders: DataFrame) -> DataFrame:
    """Longest and shortest delivered duration and their difference, as one row even on empty input."""
    d = delivered(runner_orders)
    return d.agg(F.max("duration_mins").alias("max_duration"), F.min("duration_mins").alias("min_duration")) \
        .withColumn("max_min_duration", (F.col("max_duration") - F.col("min_duration")).cast("decimal(13,3)"))


def speed_per_minute(distance: str = "distance_km", duration: str = "duration_mins") -> Column:
    """km per minute rounded to 9 places; NULL when a part is NULL or the duration is 0."""
    return F.round(F.try_divide(F.col(distance), F.col(duration)), SPEED_DIGITS)


def _mean_speed(digits: int | None) -> Column:
    return exact_ratio(F.sum(speed_per_minute()), F.count(speed_per_minute()), digits, "decimal(30,9)")


def runner_speed(runner_orders: DataFrame) -> DataFrame:
    """Mean km per minute of each courier's delivered orders (each speed at 9 places), 2 places."""
    return delivered(runner_orders).groupBy("runner_id").agg(_mean_speed(2).alias("avg_speed"))


def runner_success_rate(runner_orders: DataFrame, as_percent: bool = False) -> DataFrame:
    """Delivered fraction of each courier's dispatch rows and mean km per minute over rows with both values, 2 places."""
    d = clean_deliveries(runner_orders)
    return d.groupBy("runner_id").agg(
        exact_ratio(F.count_if(F.col("cancellation").isNull()).cast("decimal(20,0)") * (100 if as_percent else 1),
                    F.count(F.lit(1))).alias("successful_delivery_percentage"),
        _mean_speed(2).alias("avg_speed"))


def runner_scorecard(runners: DataFrame, runner_orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per registered courier: workload, success, mean speed and mean valid rating."""
    d = clean_deliveries(runner_orders)
    ok = F.col("cancellation").isNull()
    work = d.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders_assigned"), F.count_if(ok).alias("orders_delivered"),
        F.sum(F.when(ok, speed_per_minute())).alias("__speed_sum"),
        F.count(F.when(ok, speed_per_minute())).alias("__speed_n"))
    valid = ratings.where(F.col("rating").between(1, 5))
    rated = valid.join(d.where(ok).select("order_id", "runner_id"), "order_id").groupBy("runner_id").agg(
        F.avg("rating").alias("avg_rating"))
    out = runners.join(work, "runner_id", "left").join(rated, "runner_id", "left")
    return out.select(
        "runner_id", "registration_date",
        F.coalesce("orders_assigned", F.lit(0)).alias("orders_assigned"),
        F.coalesce("orders_delivered", F.lit(0)).alias("orders_delivered"),
        exact_ratio("orders_delivered", "orders_assigned", None).alias("success_fraction"),
        exact_ratio("__speed_sum", "__speed_n", None, "decimal(30,9)").alias("avg_speed"),
        "avg_rating")


def delivery_speed_per_order(runner_orders: DataFrame) -> DataFrame:
    """km/h of every delivered order (distance / duration x 60, 2 places; NULL without both or at duration 0)."""
    d = delivered(runner_orders)
    kmh = exact_ratio(F.col("distance_km") * 60, "duration_mins", 2, "decimal(16,3)", "decimal(12,3)")
    return d.select("order_id", "runner_id", "distance_km", "duration_mins", kmh.alias("speed_kmh"))


def order_delivery_summary(orders: DataFrame, runner_orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per delivered order with lines: customer, courier, times, wait, distance, duration, km/h, pizzas and valid ratings."""
    f = delivered_order_facts(orders, runner_orders)
    r = ratings.where(F.col("rating").between(1, 5)).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"))
    kmh = exact_quotient(F.col("distance_km") * 60, "duration_mins", "decimal(16,3)", "decimal(12,3)")
    return f.join(r, "order_id", "left").select(
        "order_id", "customer_id", "runner_id", "order_time", "pickup_time", "wait_minutes",
        "duration_mins", "distance_km", kmh.alias("avg_speed_kmh"), "total_pizzas",
        F.coalesce("rating_count", F.lit(0)).alias("rating_count"), "avg_rating")


# ---- ingredients ------------------------------------------------------------------------

def shared_components(recipes: DataFrame) -> DataFrame:
    """Toppings (named or not) appearing on more than one recipe row."""
    return recipes.groupBy("topping_id", "topping_name").agg(F.count(F.lit(1)).alias("topping_count")).where(
        F.col("topping_count") > 1)


def _top_token(orders: DataFrame, column: str) -> DataFrame:
    """The modifier token in most distinct orders (ties to the smallest text), as one row."""
    toks = orders.select("order_id", F.explode(tokens(missing_to_null(column))).alias("token"))
    per = toks.groupBy("token").agg(F.count_distinct("order_id").alias("number_of_orders"))
    return per.orderBy(F.col("number_of_orders").desc(), F.col("token").asc()).limit(1)


def top_extra(orders: DataFrame, recipes: DataFrame) -> DataFrame:
    """The most requested extra, named through the recipe rows that use it (one row per such row)."""
    top = _top_token(orders, "extras")
    names = recipes.where(F.col("topping_id").isNotNull()).select(
        F.col("topping_id").cast("string").alias("token"), "topping_name")
    return top.join(names, "token", "left").select(
        F.col("token").alias("unnested_extras"), "topping_name", "number_of_orders")


def top_exclusion(orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The most excluded token (ties to the smallest text) with the topping it names; no row if it names none."""
    top = _top_token(orders, "exclusions")
    names = pizza_toppings.select(F.col("topping_id").cast("string").alias("token"), "topping_name")
    return top.join(names, "token").select(
        F.col("token").alias("unnested_exclusions"), "topping_name", "number_of_orders")


def _topping_names(pizza_toppings: DataFrame) -> DataFrame:
    return pizza_toppings.select(F.col("topping_id").cast("string").alias("token"), "topping_name")


def order_item_label(lines: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame,
                     part_sep: str = "-", name_sep: str = ", ", trim_tokens: bool = False) -> DataFrame:
    """'Name-Exclude a, b-Extra c' per line of a known pizza; names sorted, repeats kept.

    Only lines with modifiers are exploded and regrouped; the rest keep the bare name.
    Of '1, 5', only '1' names a topping unless ``trim_tokens``.
    """
    mods = lines.where(F.col("exclusions").isNotNull() | F.col("extras").isNotNull()).select(
        "record_id", F.explode(F.array(
            F.struct(F.lit("x").alias("kind"), _pieces("exclusions", trim_tokens).alias("toks")),
            F.struct(F.lit("e").alias("kind"), _pieces("extras", trim_tokens).alias("toks")))).alias("m"))
    toks = mods.select("record_id", F.col("m.kind").alias("kind"), F.explode("m.toks").alias("token"))
    named = toks.join(_topping_names(pizza_toppings), "token")
    parts = named.groupBy("record_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("kind") == "x", F.col("topping_name")))).alias("excl"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "e", F.col("topping_name")))).alias("extra"))
    base = lines.join(_recipe_names(pizza_recipes), "pizza_id").join(parts, "record_id", "left")

    def part(prefix: str, names: str) -> Column:
        return F.when(F.size(names) > 0, F.concat(F.lit(prefix), F.array_join(names, name_sep))).otherwise(F.lit(""))

    label = F.concat(F.col("pizza_name"), part(f"{part_sep}Exclude ", "excl"), part(f"{part_sep}Extra ", "extra"))
    return base.select("record_id", "order_id", label.alias("pizza_and_toppings"))


def _recipe_arrays(recipes: DataFrame) -> DataFrame:
    """One row per pizza with its recipe rows as an array of (id text, id, name)."""
    return recipes.groupBy("pizza_id", "pizza_name").agg(F.collect_list(F.struct(
        F.col("topping_id").cast("string").alias("id_text"), "topping_id", "topping_name")).alias("recipe"))


def _extras_off_recipe(lines: DataFrame, recipes: DataFrame, pizza_toppings: DataFrame, trim_tokens: bool) -> DataFrame:
    """(record_id, added): the extras of each line that its pizza's recipe lacks, each once."""
    extras = lines.select("record_id", "pizza_id", F.explode(F.array_distinct(_pieces("extras", trim_tokens))).alias("id_text"))
    on_recipe = recipes.select("pizza_id", F.col("topping_id").cast("string").alias("id_text"))
    toppings = pizza_toppings.select(F.col("topping_id").cast("string").alias("id_text"), "topping_id", "topping_name")
    return extras.join(on_recipe, ["pizza_id", "id_text"], "left_anti").join(toppings, "id_text").groupBy("record_id").agg(
        F.collect_list(F.struct("id_text", "topping_id", "topping_name")).alias("added"))


def ingredient_list(lines: DataFrame, recipes: DataFrame, sep: str = ",", trim_tokens: bool = False,
                    pizza_toppings: DataFrame | None = None) -> DataFrame:
    """'Name: a,2xb' per line: recipe minus excluded toppings, 2x where also an extra.

    Each line meets its pizza's recipe as an array through a broadcast join, so
    the filtering and rendering happen in place without another shuffle. Extras
    that are not on the recipe are left out, unless ``pizza_toppings`` is given to
    name them; they are then listed once, without 2x. An exclusion also removes an
    extra. Of '1, 5', only '1' names a topping unless ``trim_tokens``.
    """
    x = _pieces("exclusions", trim_tokens)
    e = _pieces("extras", trim_tokens)
    rows = lines.join(_recipe_arrays(recipes), "pizza_id")
    doubled = e
    if pizza_toppings is not None:
        rows = rows.join(_extras_off_recipe(lines, recipes, pizza_toppings, trim_tokens), "record_id", "left").withColumn(
            "recipe", F.concat("recipe", F.coalesce("added", F.array())))
        doubled = F.array_except(e, F.coalesce(F.transform("added", lambda r: r["id_text"]), F.array()))
    has_x = F.col("exclusions").isNotNull()
    kept = F.filter("recipe", lambda r: ~F.coalesce(F.array_contains(x, r["id_text"]), F.lit(False))
                    & (~has_x | r["topping_id"].isNotNull()))
    shown = F.filter(kept, lambda r: r["topping_name"].isNotNull())
    sorted_rows = F.array_sort(shown, lambda a, b: F.when(a["topping_name"] < b["topping_name"], -1)
                               .when(a["topping_name"] > b["topping_name"], 1).otherwise(0))
    names = F.transform(sorted_rows, lambda r: F.when(
        F.coalesce(F.array_contains(doubled, r["id_text"]), F.lit(False)),
        F.concat(F.lit("2x"), r["topping_name"])).otherwise(r["topping_name"]))
    rows = rows.select("record_id", "order_id", "pizza_name", kept.alias("kept"), names.alias("names"))
    return rows.where(F.size("kept") > 0).select(
        "record_id", "order_id",
        F.concat(F.col("pizza_name"), F.lit(": "), F.array_join("names", sep)).alias("pizza_and_ingredients"))


def ingredient_usage(orders: DataFrame, runner_orders: DataFrame, recipes: DataFrame) -> DataFrame:
    """Recipe toppings over delivered lines, leaving out those also ordered as extras.

    Counted with the standard report's rule: exclusions are ignored. Delivered lines are
    reduced to distinct (pizza, extras) combinations with a count before they
    meet the recipes, so the recipe fan-out runs over few rows.
    """
    per = lines_per_order(orders, "pizza_id", "extras").join(_delivered_ids(runner_orders), "order_id", "left_semi")
    combos = per.groupBy("pizza_id", "extras").agg(F.sum("lines").alias("lines"))
    e = tokens(missing_to_null("extras"))
    has_e = missing_to_null("extras").isNotNull()
    rows = combos.select("pizza_id", "lines", e.alias("e"), has_e.alias("has_e")).join(
        recipes.select("pizza_id", F.col("topping_id").cast("string").alias("id_text"),
                              "topping_id", "topping_name"), "pizza_id")
    kept = rows.where(~F.coalesce(F.array_contains("e", F.col("id_text")), F.lit(False))
                      & (~F.col("has_e") | F.col("topping_id").isNotNull()))
    return kept.groupBy("topping_id", "topping_name").agg(F.sum("lines").alias("total_quantity"))


def ingredient_usage_net(orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame,
                         recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Toppings actually used: recipe minus exclusions plus extras, with tokens trimmed.

    Delivered lines are reduced to distinct (pizza, exclusions, extras)
    combinations with a count before the recipe fan-out.
    """
    per = lines_per_order(orders, "pizza_id", "exclusions", "extras").join(
        _delivered_ids(runner_orders), "order_id", "left_semi").join(
        pizza_recipes.select("pizza_id"), "pizza_id", "left_semi")
    combos = per.groupBy("pizza_id", "exclusions", "extras").agg(F.sum("lines").alias("lines"))
    combos = combos.select("pizza_id", "lines", trimmed_tokens(missing_to_null("exclusions")).alias("x"),
                           trimmed_tokens(missing_to_null("extras")).alias("e"))
    base = combos.join(recipes.where(F.col("topping_id").isNotNull()).select(
        "pizza_id", F.col("topping_id").cast("string").alias("token")), "pizza_id").where(
        ~F.coalesce(F.array_contains("x", F.col("token")), F.lit(False))).select("token", "lines")
    extras = combos.select(F.explode("e").alias("token"), "lines")
    used = base.unionByName(extras).groupBy("token").agg(F.sum("lines").alias("total_quantity"))
    tops = pizza_toppings.select(F.col("topping_id").cast("string").alias("token"),
                                        "topping_id", "topping_name")
    return used.join(tops, "token").select("topping_id", "topping_name", "total_quantity")


# ---- pricing ----------------------------------------------------------------------------

def base_revenue(orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """List-price revenue of delivered lines whose pizza has a recipe (12 for pizza 1, else 10)."""
    per = lines_per_order(orders, "pizza_id").join(_delivered_ids(runner_orders), "order_id", "left_semi").join(
        pizza_recipes.select("pizza_id"), "pizza_id", "left_semi")
    return per.agg(F.sum(pizza_price() * F.col("lines")).cast("bigint").alias("total_money_made"))


def revenue_with_extras(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """List price plus 1 per extras token (named or not) over every delivered line."""
    per = lines_per_order(orders, "pizza_id", "extras").join(_delivered_ids(runner_orders), "order_id", "left_semi")
    n_extras = F.when(missing_to_null("extras").isNull(), 0).otherwise(F.size(tokens(missing_to_null("extras"))))
    line_price = pizza_price() + EXTRA_PRICE * n_extras
    return per.agg(F.sum(line_price * F.col("lines")).cast("bigint").alias("total_earning"))


def delivery_detail(lines: DataFrame, runner_orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """One wide row per delivered line and rating of its order (unrated lines keep one row)."""
    rows = lines.join(delivered(runner_orders), "order_id").join(ratings, "order_id", "left")
    diff = minute_field("order_time", pickup_timestamp("pickup_time"))
    speed = exact_quotient("distance_km", F.col("duration_mins") + diff, "decimal(12,3)", "decimal(20,3)")
    price = pizza_price()
    return rows.select(
        "customer_id", "record_id", "runner_id", "rating", "order_time", "pickup_time",
        diff.alias("order_pickup_diff"), "duration_mins", "distance_km", speed.alias("avg_speed"),
        price.alias("pizza_price"), _fee().alias("delivery_fee"),
        (price + _fee()).cast("decimal(15,4)").alias("total_fee_with_delivery"))


def revenue_with_delivery(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """List price plus 0.3 per km for every delivered line with a known distance."""
    lines = delivered_lines(orders, runner_orders).where(F.col("distance_km").isNotNull())
    return lines.agg(F.sum(pizza_price() + _fee()).cast("decimal(20,4)").alias("total_earning"))


def runner_net_revenue(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """List-price revenue minus courier pay of 0.3 per km, once per delivered order with lines.

    Lines are priced per order first, so one join to the dispatch rows and one
    aggregate give both sides of the account.
    """
    per_order = orders.groupBy("order_id").agg(F.sum(pizza_price()).alias("revenue"))
    rows = per_order.join(delivered(runner_orders).select("order_id", "distance_km"), "order_id")
    totals = rows.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(F.sum(F.coalesce(_fee(), F.lit(0))), F.lit(0)).cast("decimal(20,4)").alias("runner_cost"))
    return totals.withColumn("net_left_over", (F.col("revenue") - F.col("runner_cost")).cast("decimal(21,4)"))


def runner_weekly_trend(orders: DataFrame, runner_orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per courier and week (Monday of the order's first line): delivered orders, km/h and rating.

    Speed is total distance over total driving time of the week's orders with
    both values (a ratio of sums, 2 places); the rating is the mean of valid
    1-5 ratings of those orders.
    """
    f = delivered_order_facts(orders, runner_orders).withColumn(
        "week_start", F.date_trunc("week", "order_time").cast("date"))
    timed = F.col("distance_km").isNotNull() & (F.col("duration_mins") > 0)
    per = f.groupBy("runner_id", "week_start").agg(
        F.count(F.lit(1)).alias("orders_delivered"),
        F.sum(F.when(timed, F.col("distance_km") * 60)).alias("__km60"),
        F.sum(F.when(timed, F.col("duration_mins"))).alias("__mins"))
    rated = ratings.where(F.col("rating").between(1, 5)).join(
        f.select("order_id", "runner_id", "week_start"), "order_id").groupBy("runner_id", "week_start").agg(
        F.avg("rating").alias("avg_rating"))
    return per.join(rated, ["runner_id", "week_start"], "left").select(
        "runner_id", "week_start", "orders_delivered",
        exact_ratio("__km60", "__mins", 2, "decimal(30,3)", "decimal(30,3)").alias("avg_speed_kmh"), "avg_rating")


def runner_rating_distribution(runner_orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per courier, ratings of their delivered orders by value: 1-5 each, and invalid (other or NULL).

    Ratings are reduced per order first, so the join to dispatch rows sees one
    row per rated order.
    """
    r = F.col("rating")
    per_order = ratings.groupBy("order_id").agg(
        *[F.count_if(r == v).alias(f"rating_{v}") for v in range(1, 6)],
        F.count_if(r.isNull() | ~r.between(1, 5)).alias("invalid"))
    rated = per_order.join(delivered(runner_orders).select("order_id", "runner_id"), "order_id")
    cols = [f"rating_{v}" for v in range(1, 6)] + ["invalid"]
    return rated.groupBy("runner_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def courier_shifts(runner_orders: DataFrame, gap: str = "2 hours", late: str = "1 day") -> DataFrame:
    """Each courier's shifts: runs of pickups with no more than ``gap`` from one to the next.

    Works on a stream of dispatch rows as well. There a pickup that arrives up to
    ``late`` after younger ones still joins its shift, or joins two shifts by
    closing the gap between them, and a shift is complete after that time.
    """
    pickups = delivered(runner_orders).withColumn("pickup", pickup_timestamp("pickup_time")).where(F.col("pickup").isNotNull())
    # the wall clock read as UTC: watermarks need an instant, and days keep 24 hours in every session time zone
    since_epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("pickup"))
    pickups = pickups.withColumn("instant", F.timestamp_seconds(since_epoch)).withWatermark("instant", late)
    shifts = pickups.groupBy("runner_id", F.session_window("instant", gap)).agg(
        F.min("pickup").alias("first_pickup"), F.max("pickup").alias("last_pickup"), F.count(F.lit(1)).alias("pickups"),
        F.sum("distance_km").cast("decimal(22,3)").alias("distance_km"))
    return shifts.drop("session_window")
