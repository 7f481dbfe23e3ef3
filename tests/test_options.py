"""Keyword options that switch an operator from its standard rule to the evident intent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercata.operators import banking, delivery, retail, subscriptions
from tests.helpers import frame

D = dt.date


def _subs(spark, rows_):
    name = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}
    price = {0: Decimal("0.00"), 1: Decimal("9.00"), 2: Decimal("18.00"), 3: Decimal("180.00"), 4: None}
    return frame(spark, "subscriptions", [(c, p, name[p], price[p], d) for c, p, d in rows_])


def test_shares_as_percent(spark):
    s = _subs(spark, [(1, 0, D(2020, 1, 1)), (1, 4, D(2020, 1, 8)), (2, 0, D(2020, 1, 1)), (3, 0, D(2020, 1, 1))])
    assert subscriptions.churn_rate(s, as_percent=True).first()[1] == 33.3
    assert subscriptions.post_trial_plans(s, as_percent=True).first()["percentage_of_customer_plans"] == 33.33
    assert round(subscriptions.post_trial_churn(s, as_percent=True).first()[1], 9) == round(100 / 3, 9)


def test_trials_by_year_keep_years_apart(spark):
    s = _subs(spark, [(1, 0, D(2020, 3, 1)), (2, 0, D(2021, 3, 1))])
    assert subscriptions.trial_starts_by_month(s).collect()[0]["count_of_trial_plans"] == 2
    by_year = sorted(tuple(r) for r in subscriptions.trial_starts_by_month(s, by_year=True).collect())
    assert by_year == [(2020, 3, 1), (2021, 3, 1)]


def test_move_period_bounds_the_move_date(spark):
    s = _subs(spark, [(1, 2, D(2019, 12, 1)), (1, 3, D(2019, 12, 20)), (2, 2, D(2020, 12, 20)), (2, 1, D(2021, 1, 5))])
    year = (D(2020, 1, 1), D(2020, 12, 31))
    assert subscriptions.annual_upgrades(s).first()[0] == 1
    assert subscriptions.annual_upgrades(s, period=year).first()[0] == 0
    assert subscriptions.downgrades(s).first()[0] == 1
    assert subscriptions.downgrades(s, period=year).first()[0] == 0


def test_right_closed_buckets(spark):
    s = _subs(spark, [(1, 0, D(2020, 1, 1)), (1, 3, D(2020, 1, 31)), (2, 0, D(2020, 1, 1)), (2, 3, D(2020, 1, 1))])
    got = sorted(tuple(r) for r in subscriptions.days_to_annual_buckets(s, right_closed=True).collect())
    assert got == [("1-30 days", 2)]


def test_before_after_with_pivot_week_in_after(spark):
    w = frame(spark, "weekly_sales", [("8/6/20", "R", "Retail", "C1", 1, 100), ("15/6/20", "R", "Retail", "C1", 1, 999),
                                      ("22/6/20", "R", "Retail", "C1", 1, 120)])
    r = retail.before_after_impact(retail.clean_weekly_sales(w), pivot_in_after=True).first()
    assert (r["before_sales_4"], r["after_sales_4"]) == (100, 1119)


def test_region_month_sales_by_year(spark):
    w = frame(spark, "weekly_sales", [("1/6/20", "R", "Retail", "C1", 1, 5), ("3/6/19", "R", "Retail", "C1", 1, 7)])
    clean = retail.clean_weekly_sales(w)
    assert [tuple(r) for r in retail.sales_by_region_month(clean).collect()] == [("R", 6, 12)]
    assert sorted(tuple(r) for r in retail.sales_by_region_month(clean, by_year=True).collect()) == [
        ("R", 2019, 6, 7), ("R", 2020, 6, 5)]


def test_monthly_active_by_year(spark):
    rows = [(1, D(y, 2, d), t, 10) for y in (2020, 2021) for d, t in ((1, "deposit"), (2, "deposit"), (3, "purchase"))]
    t = frame(spark, "customer_transactions", rows)
    assert banking.monthly_active_customers(t).count() == 0
    got = sorted((r["year"], r["month_id"], r["cust_cnt"]) for r in
                 banking.monthly_active_customers(t, by_year=True).collect())
    assert got == [(2020, 2, 1), (2021, 2, 1)]


def test_trimmed_tokens_and_all_dispatched_orders(spark):
    co = frame(spark, "customer_orders", [(1, 7, 1, None, "1, 5", dt.datetime(2021, 1, 1))])
    lines = delivery.clean_order_lines(co)
    assert sorted(r[1] for r in delivery.explode_extras(lines, trim_tokens=True).collect()) == ["1", "5"]
    ro = frame(spark, "runner_orders", [(1, 1, "null", "null", "null", "Customer Cancellation"),
                                        (2, 1, "2021-01-01 12:00:00", "5", "10", None)])
    assert delivery.unique_orders(ro).first()[0] == 1
    assert delivery.unique_orders(ro, delivered_only=False).first()[0] == 2
    assert delivery.runner_success_rate(ro, as_percent=True).first()["successful_delivery_percentage"] == 50.0


def test_latency_in_total_minutes_per_order(spark):
    ts = dt.datetime
    co = frame(spark, "customer_orders", [(1, 7, 1, None, None, ts(2021, 1, 1, 12)), (1, 7, 1, None, None, ts(2021, 1, 1, 12)),
                                          (2, 7, 1, None, None, ts(2021, 1, 1, 12, 45))])
    ro = frame(spark, "runner_orders", [(1, 3, "2021-01-01 13:15:00", "4", "10", None),
                                        (2, 3, "2021-01-01 13:15:00", "10", "10", None)])
    assert delivery.pickup_latency(co, ro).first()[1] == 20.0
    assert delivery.pickup_latency(co, ro, total_minutes=True).first()[1] == 60.0
    assert delivery.pickup_latency(co, ro, total_minutes=True, grain="order").first()[1] == 52.5
    assert delivery.customer_avg_distance(co, ro).first()[1] == 6.0
    assert delivery.customer_avg_distance(co, ro, grain="order").first()[1] == 7.0


def test_label_separators(spark):
    recipes = frame(spark, "pizza_recipes", [(1, "Classic", "1, 2")])
    toppings = frame(spark, "pizza_toppings", [(1, "A"), (2, "B")])
    co = frame(spark, "customer_orders", [(1, 7, 1, "1", "2,2", dt.datetime(2021, 1, 1))])
    lines = delivery.clean_order_lines(co)
    label = delivery.order_item_label(lines, recipes, toppings, part_sep=" - ").first()[2]
    assert label == "Classic - Exclude A - Extra B, B"
    comps = delivery.recipe_components(recipes, toppings)
    assert delivery.ingredient_list(lines, comps, sep=", ").first()[2] == "Classic: 2xB"


def test_trimmed_tokens_and_extras_off_the_recipe(spark):
    lines = spark.createDataFrame(
        [(1, 10, 1, "2, 3", "1, 4, 4"), (2, 10, 1, None, "4"), (3, 11, 1, "1,2,3", "4"), (4, 11, 1, "4", "4"), (5, 12, 1, None, None)],
        "record_id bigint, order_id bigint, pizza_id bigint, exclusions string, extras string")
    recipes = frame(spark, "pizza_recipes", [(1, "Classic", "1, 2, 3")])
    toppings = frame(spark, "pizza_toppings", [(1, "A"), (2, "B"), (3, "C"), (4, "D")])
    components = delivery.recipe_components(recipes, toppings)

    def listed(**options):
        return {r[0]: r[2] for r in delivery.ingredient_list(lines, components, **options).collect()}

    assert listed() == {1: "Classic: 2xA,C", 2: "Classic: A,B,C", 4: "Classic: A,B,C", 5: "Classic: A,B,C"}
    assert listed(trim_tokens=True)[1] == "Classic: 2xA"
    assert listed(trim_tokens=True, pizza_toppings=toppings) == {
        1: "Classic: 2xA,D", 2: "Classic: A,B,C,D", 3: "Classic: D", 4: "Classic: A,B,C", 5: "Classic: A,B,C"}
    labels = {r[0]: r[2] for r in delivery.order_item_label(lines, recipes, toppings, trim_tokens=True).collect()}
    assert labels[1] == "Classic-Exclude B, C-Extra A, D, D" and labels[5] == "Classic"
