"""Invariants that hold on any input, checked on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mercata.operators import banking, delivery, retail, subscriptions
from mercata.sources import read_table
from tests.helpers import assert_same_bag, spark_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_last_closing_balance_is_the_signed_total(spark, folder):
    txns = read_table(spark, folder, "customer_transactions")
    last = banking.closing_balances(txns).groupBy("customer_id").agg(
        F.max_by("closing_balance", "month_end").alias("last"))
    total = txns.groupBy("customer_id").agg(F.sum(banking.signed_amount()).alias("total"))
    bad = last.join(total, "customer_id").where(~F.col("last").eqNullSafe(F.col("total")))
    assert bad.count() == 0


def test_filled_balances_agree_with_active_months(spark, folder):
    txns = read_table(spark, folder, "customer_transactions")
    filled = banking.filled_monthly_balances(txns).select(
        "customer_id", "month_end", F.col("closing_balance").alias("filled"))
    active = banking.closing_balances(txns).where(F.col("closing_balance").isNotNull())
    joined = active.join(filled, ["customer_id", "month_end"], "left").where(
        ~F.col("closing_balance").eqNullSafe(F.col("filled")))
    assert joined.count() == 0


def test_present_and_missing_weeks_cover_the_year(spark, folder):
    clean = retail.clean_weekly_sales(read_table(spark, folder, "weekly_sales"))
    missing = {r[0] for r in retail.missing_weeks(clean).collect()}
    present = {r[0] for r in clean.select("week_number").distinct().collect() if r[0] is not None}
    assert missing | (present - {53}) == set(range(1, 53))
    assert not missing & present


def test_snapshot_counts_add_up_to_customers_seen(spark, folder):
    subs = read_table(spark, folder, "subscriptions")
    snap = subscriptions.plan_snapshot(subs).agg(F.sum("customer_count")).first()[0]
    seen = subs.where("start_date <= DATE'2020-12-31'").select("customer_id").distinct().count()
    retired = subs.where("start_date <= DATE'2020-12-31'").groupBy("customer_id").agg(
        F.max(F.struct("start_date", "plan_id")).alias("s")).where("s.plan_id NOT IN (0, 1, 2, 3, 4)").count()
    assert snap + retired == seen


def test_repartitioning_changes_no_result(spark, folder):
    orders = read_table(spark, folder, "customer_orders")
    ro = read_table(spark, folder, "runner_orders")
    a = delivery.changes_by_customer(orders, ro)
    b = delivery.changes_by_customer(orders.repartition(13, "customer_id"), ro.repartition(3))
    assert_same_bag(spark_rows(a), spark_rows(b), "repartitioned")
    lines_a = delivery.clean_order_lines(orders)
    lines_b = delivery.clean_order_lines(orders.repartition(11))
    assert_same_bag(spark_rows(lines_a), spark_rows(lines_b), "numbering")


def test_stored_delivery_tables_share_record_ids(spark, folder, scratch):
    from mercata.plans import delivery as jobs
    first = {r[0]: r[1] for r in jobs.refresh_delivery_tables(spark, folder).collect()}
    again = {r[0]: r[1] for r in jobs.refresh_delivery_tables(spark, folder).collect()}
    assert first == again
    assert first["lines"] == read_table(spark, folder, "customer_orders").count()


def test_every_customer_gets_one_journey_description(spark, folder):
    subs = read_table(spark, folder, "subscriptions")
    out = subscriptions.journey_descriptions(subs)
    assert out.count() == subs.select("customer_id").distinct().count() == out.select("customer_id").distinct().count()
    assert out.where(F.col("description").isNull() | (F.length("description") < 20)).count() == 0
    events = out.agg(F.sum("events")).first()[0]
    assert events == subs.count()
