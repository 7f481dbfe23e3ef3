"""Checks of the raw delivery tables against each other, before anything is cleaned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.cleaning import cancellation_code, distance_km, duration_mins, is_present, pickup_timestamp, trimmed_tokens
from mercata.operators.delivery import delivered

# The checks of each raw table, in the order of the conditions below.
CHECKS = {
    "customer_orders": ("line_without_dispatch", "unknown_pizza", "unknown_topping"),
    "runner_orders": ("dispatch_without_lines", "unknown_runner", "unreadable_delivery"),
    "ratings": ("invalid_rating", "repeated_rating", "rating_without_delivery"),
}


def _flagged(rows: DataFrame, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """``rows`` with ``flag``: true where ``column`` is among ``keys`` (a table of one column), NULL elsewhere."""
    known = keys.toDF(f"__{flag}").where(F.col(f"__{flag}").isNotNull()).distinct().withColumn(flag, F.lit(True))
    return rows.join(known, F.col(column) == F.col(f"__{flag}"), "left").drop(f"__{flag}")


def _failing(table: str, rows: DataFrame, columns: list[str], *failed: Column) -> DataFrame:
    names = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in zip(CHECKS[table], failed, strict=True)]))
    return rows.select(*columns, names.alias("failed_checks")).where(F.size("failed_checks") > 0)


def failing_rows(customer_orders: DataFrame, runner_orders: DataFrame, runners: DataFrame, ratings: DataFrame,
                 pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> dict[str, DataFrame]:
    """For each checked table, its rows that fail a check, with the names of these in ``failed_checks``.

    Topping lists are checked once for each distinct text, not for each line.
    """
    typed = customer_orders.select(F.explode(F.array("exclusions", "extras")).alias("typed")).where(is_present("typed")).distinct()
    wrong = typed.select("typed", F.explode(trimmed_tokens("typed")).alias("token")).join(
        pizza_toppings.select(F.col("topping_id").cast("string").alias("token")), "token", "left_anti").select("typed")
    lines = _flagged(customer_orders, runner_orders.select("order_id"), "order_id", "dispatched")
    lines = _flagged(lines, pizza_recipes.select("pizza_id"), "pizza_id", "has_recipe")
    lines = _flagged(_flagged(lines, wrong, "exclusions", "wrong_exclusion"), wrong, "extras", "wrong_extra")

    trips = _flagged(runner_orders, customer_orders.select("order_id"), "order_id", "has_lines")
    trips = _flagged(trips, runners.select("runner_id"), "runner_id", "registered")
    unreadable = distance_km("distance").isNull() | duration_mins("duration").isNull() | pickup_timestamp("pickup_time").isNull()

    repeated = ratings.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("order_id")
    rated = _flagged(ratings, repeated, "order_id", "repeated")
    rated = _flagged(rated, delivered(runner_orders).select("order_id"), "order_id", "arrived")
    return {
        "customer_orders": _failing("customer_orders", lines, customer_orders.columns, F.col("dispatched").isNull(),
                                    F.col("has_recipe").isNull(), F.coalesce("wrong_exclusion", "wrong_extra").isNotNull()),
        "runner_orders": _failing("runner_orders", trips, runner_orders.columns, F.col("has_lines").isNull(),
                                  F.col("registered").isNull(), cancellation_code("cancellation").isNull() & unreadable),
        "ratings": _failing("ratings", rated, ratings.columns, F.col("rating").isNull() | ~F.col("rating").between(1, 5),
                            F.col("repeated").isNotNull(), F.col("arrived").isNull()),
    }


def counted(failing: DataFrame, checked: DataFrame, checks: tuple[str, ...]) -> DataFrame:
    """(check_name, failing_rows, total_rows) of each of a table's checks, also of those that no row fails."""
    failed = failing.agg(*[F.count_if(F.array_contains("failed_checks", name)).alias(name) for name in checks])
    pairs = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failing_rows")) for name in checks])
    return failed.select(F.inline(pairs)).withColumn("total_rows", checked.select(F.count(F.lit(1))).scalar())
