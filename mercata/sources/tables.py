"""Declared schemas of the raw tables and Parquet readers that enforce them.

Reading with a declared schema (instead of inferring it from the files) keeps
column types stable across deliveries and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables of the five domains, as Spark DDL.
RAW_SCHEMAS: dict[str, str] = {
    "diner_sales": "customer_id string, order_date date, product_id bigint, product_name string, price int",
    "members": "customer_id string, join_date date",
    "customer_orders": (
        "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, "
        "extras string, order_time timestamp_ntz"
    ),
    "runner_orders": (
        "order_id bigint, runner_id bigint, pickup_time string, distance string, "
        "duration string, cancellation string"
    ),
    "runners": "runner_id bigint, registration_date date",
    "ratings": "order_id bigint, rating int",
    "pizza_recipes": "pizza_id bigint, pizza_name string, toppings string",
    "pizza_toppings": "topping_id bigint, topping_name string",
    "subscriptions": (
        "customer_id bigint, plan_id bigint, plan_name string, price decimal(10,2), start_date date"
    ),
    "customer_nodes": (
        "customer_id bigint, region_id bigint, region_name string, node_id bigint, "
        "start_date date, end_date date"
    ),
    "customer_transactions": "customer_id bigint, txn_date date, txn_type string, txn_amount bigint",
    "weekly_sales": (
        "week_date string, region string, platform string, segment string, "
        "transactions bigint, sales bigint"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Path of raw table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several raw tables from ``folder``, in the order named."""
    return [read_table(spark, folder, n) for n in names]
