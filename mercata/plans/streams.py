"""Streaming jobs run over the raw tables: each processes every row present, then stops.

With a ``state`` folder a job goes on where its last run on that folder stopped,
and takes only files that are new since; without one it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.session import run_folder
from mercata.sources.tables import table_path
from mercata.streaming import dispatch, ledger, orders
from mercata.streaming.common import file_glob


def streaming_closing_balances(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream the transactions table into a balance table and return the month-end balances."""
    root = state or run_folder(spark, "streaming_closing_balances")
    ledger.start(spark, file_glob(table_path(folder, "customer_transactions")), f"{root}/table", f"{root}/checkpoint")
    return ledger.balances(spark, f"{root}/table")


def streaming_runner_status(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream the dispatch table into a status table and return the per-courier counts."""
    root = state or run_folder(spark, "streaming_runner_status")
    dispatch.start(spark, file_glob(table_path(folder, "runner_orders")), f"{root}/table", f"{root}/checkpoint")
    return dispatch.status(spark, f"{root}/table")


def streaming_order_volume(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream the order lines into an hourly table and return pizzas and orders per hour."""
    root = state or run_folder(spark, "streaming_order_volume")
    orders.start(spark, file_glob(table_path(folder, "customer_orders")), f"{root}/table", f"{root}/checkpoint")
    return orders.hourly_volume(spark, f"{root}/table")


def _closing_sql() -> str:
    from mercata.plans.banking import CLOSING_BALANCES_SQL
    return CLOSING_BALANCES_SQL


STREAMING_CLOSING_BALANCES_SQL = _closing_sql()

STREAMING_RUNNER_STATUS_SQL = """
SELECT runner_id, count(*) AS dispatched,
       count(*) FILTER (WHERE coalesce(trim(cancellation) NOT IN ('Restaurant Cancellation', 'Customer Cancellation'),
                                       true)) AS delivered,
       count(*) FILTER (WHERE trim(cancellation) = 'Restaurant Cancellation') AS restaurant_cancelled,
       count(*) FILTER (WHERE trim(cancellation) = 'Customer Cancellation') AS customer_cancelled
FROM runner_orders GROUP BY runner_id
"""

STREAMING_ORDER_VOLUME_SQL = """
SELECT date_trunc('hour', order_time) AS window_start, count(pizza_id) AS pizzas, count(DISTINCT order_id) AS orders
FROM customer_orders GROUP BY 1
"""
