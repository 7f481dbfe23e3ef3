"""Hand-worked cases for the rules that are easiest to get wrong.

All inputs are small literal rows built here, so each expected value can be
checked by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercata.operators import banking, delivery, retail, subscriptions
from tests.helpers import frame

D = dt.date
TS = dt.datetime


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ---- loyalty -------------------------------------------------------------------------


# ---- delivery ------------------------------------------------------------------------

def _runner_orders(spark, rows_):
    return frame(spark, "runner_orders", rows_)


def test_clean_deliveries_units_and_codes(spark):
    ro = _runner_orders(spark, [
        (1, 1, "2021-01-01 12:00:00", "7km", "14 mins", None),
        (2, 1, "2021-01-01 12:00:00", "8.5 KM", "12.5", " Customer Cancellation "),
        (3, 1, "null", "null", "null", "Restaurant cancellation")])
    out = delivery.clean_deliveries(ro)
    got = rows(out, "order_id", "distance_km", "duration_mins", "cancellation")
    assert got == [(1, Decimal("7.000"), Decimal("14.000"), None), (2, Decimal("8.500"), Decimal("125.000"), "cc"),
                   (3, None, None, None)]


def test_identical_lines_get_distinct_record_ids(spark):
    co = frame(spark, "customer_orders", [(1, 7, 1, "", "NaN", TS(2021, 1, 1, 12))] * 2
               + [(2, 7, 2, "null", "1, 5", TS(2021, 1, 1, 13))])
    lines = delivery.clean_order_lines(co)
    got = rows(lines, "record_id", "order_id", "exclusions", "extras")
    assert got == [(1, 1, None, None), (2, 1, None, None), (3, 2, None, "1, 5")]
    tokens = rows(delivery.explode_extras(lines), "record_id", "topping_id")
    assert tokens == [(3, " 5"), (3, "1")]


def _menu(spark):
    recipes = frame(spark, "pizza_recipes", [(1, "Classic", "1, 2,3"), (2, "Garden", "3, 6")])
    toppings = frame(spark, "pizza_toppings", [(1, "A"), (2, "B"), (3, "C"), (6, "Basil")])
    return recipes, toppings


def test_item_label_and_extras_revenue(spark):
    recipes, toppings = _menu(spark)
    co = frame(spark, "customer_orders", [(1, 7, 1, None, "6, 8", TS(2021, 1, 1, 12))])
    ro = _runner_orders(spark, [(1, 1, "2021-01-01 12:20:00", "10", "20", None)])
    lines = delivery.clean_order_lines(co)
    label = delivery.order_item_label(lines, recipes, toppings).first()["pizza_and_toppings"]
    assert label == "Classic-Extra Basil"
    assert delivery.revenue_with_extras(co, ro).first()[0] == 14


def test_delivered_order_without_lines_gives_empty_change_row(spark):
    co = frame(spark, "customer_orders", [(1, 7, 1, "2", None, TS(2021, 1, 1, 12))])
    ro = _runner_orders(spark, [(1, 1, "2021-01-01 12:20:00", "10", "20", None),
                                (2, 1, "2021-01-01 12:20:00", "10", "20", "null")])
    got = sorted(delivery.changes_by_customer(co, ro).collect(), key=lambda r: r["count_changes"])
    assert [tuple(r) for r in got] == [(None, None, 0), (7, "Changes", 1)]


def test_signup_weeks_are_iso(spark):
    runners = spark.createDataFrame([(1, D(2021, 1, 1)), (2, D(2021, 1, 4))], "runner_id bigint, registration_date date")
    assert rows(delivery.signups_by_week(runners), "week", "runner_count") == [(1, 1), (53, 1)]
    assert rows(delivery.signups_by_period_week(runners), "period", "runner_count") == [(1, 2)]


def test_pickup_latency_uses_minutes_field(spark):
    co = frame(spark, "customer_orders", [(1, 7, 1, None, None, TS(2021, 1, 1, 12)),
                                          (1, 7, 1, None, None, TS(2021, 1, 1, 12)),
                                          (2, 7, 1, None, None, TS(2021, 1, 1, 12, 45))])
    ro = _runner_orders(spark, [(1, 3, "2021-01-01 13:15:00", "5", "10", None),
                                (2, 3, "2021-01-01 13:15:00", "5", "10", None)])
    assert delivery.pickup_latency(co, ro).first()["avg_time_taken_by_runner_minutes"] == 20.0
    waits = delivery.pickup_wait_total_minutes(co, ro).first()["avg_wait_minutes"]
    assert waits == (75 + 30) / 2


def test_top_extra_named_through_each_recipe(spark):
    recipes, toppings = _menu(spark)
    comps = delivery.recipe_components(recipes, toppings)
    co = frame(spark, "customer_orders", [(1, 7, 1, None, "3", TS(2021, 1, 1)), (2, 7, 1, None, "3, 1", TS(2021, 1, 1))])
    out = delivery.top_extra(co, comps)
    assert rows(out, "unnested_extras", "topping_name", "number_of_orders") == [("3", "C", 2)] * 2


def test_ingredient_list_and_source_usage(spark):
    recipes, toppings = _menu(spark)
    comps = delivery.recipe_components(recipes, toppings)
    co = frame(spark, "customer_orders", [(1, 7, 1, "2", "1", TS(2021, 1, 1, 12))])
    ro = _runner_orders(spark, [(1, 1, "2021-01-01 12:20:00", "10", "20", None)])
    lines = delivery.clean_order_lines(co)
    assert delivery.ingredient_list(lines, comps).first()["pizza_and_ingredients"] == "Classic: 2xA,C"
    usage = rows(delivery.ingredient_usage(co, ro, comps), "topping_name", "total_quantity")
    assert usage == [("B", 1), ("C", 1)]
    net = rows(delivery.ingredient_usage_net(co, ro, recipes, comps, toppings), "topping_name", "total_quantity")
    assert net == [("A", 2), ("C", 1)]


def test_delivery_fee_per_line_and_net_per_order(spark):
    co = frame(spark, "customer_orders", [(1, 7, 1, None, None, TS(2021, 1, 1, 12))] * 2)
    ro = _runner_orders(spark, [(1, 1, "2021-01-01 12:20:00", "10km", "20", None)])
    assert delivery.revenue_with_delivery(co, ro).first()[0] == Decimal("30.0000")
    net = delivery.runner_net_revenue(co, ro).first()
    assert (net["revenue"], net["runner_cost"], net["net_left_over"]) == (24, Decimal("3.0000"), Decimal("21.0000"))


# ---- subscriptions -------------------------------------------------------------------

def _subs(spark, rows_):
    price = {0: Decimal("0.00"), 1: Decimal("9.00"), 2: Decimal("18.00"), 3: Decimal("180.00"), 4: None}
    name = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}
    return frame(spark, "subscriptions", [(c, p, name[p], price[p], d) for c, p, d in rows_])


def test_churn_rate_rounds_fraction_to_one_place(spark):
    s = _subs(spark, [(1, 0, D(2020, 1, 1)), (2, 0, D(2020, 1, 1)), (3, 0, D(2020, 1, 1)), (3, 4, D(2020, 1, 8))])
    r = subscriptions.churn_rate(s).first()
    assert (r[0], r[1]) == (1, 0.3)


def test_days_to_annual_buckets_are_labelled_off_by_one(spark):
    s = _subs(spark, [(1, 0, D(2020, 1, 1)), (1, 3, D(2020, 1, 1)),
                      (2, 0, D(2020, 1, 1)), (2, 3, D(2020, 1, 30)),
                      (3, 0, D(2020, 1, 1)), (3, 3, D(2020, 1, 31))])
    out = rows(subscriptions.days_to_annual_buckets(s), "days", "number_days")
    assert out == [("1-30 days", 2), ("31-60 days", 1)]


def _payments(spark, rows_):
    out = subscriptions.payment_schedule(_subs(spark, rows_))
    return sorted((r["payment_date"], r["plan_id"], r["payment_order"]) for r in out.collect())


def test_chained_billing_dates_never_recover(spark):
    got = _payments(spark, [(1, 1, D(2020, 1, 31)), (1, 4, D(2020, 6, 15))])
    assert [g[0] for g in got] == [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 29), D(2020, 4, 29), D(2020, 5, 29)]


def test_billing_stops_a_month_before_year_end(spark):
    got = _payments(spark, [(1, 1, D(2020, 10, 30))])
    assert [g[0] for g in got] == [D(2020, 10, 30), D(2020, 11, 30)]


def test_annual_plan_bills_once_after_monthly(spark):
    got = _payments(spark, [(1, 1, D(2020, 3, 10)), (1, 3, D(2020, 5, 10))])
    assert got == [(D(2020, 3, 10), 1, 1), (D(2020, 4, 10), 1, 2), (D(2020, 5, 10), 3, 3)]


def test_returning_customer_rebills_from_first_start(spark):
    got = _payments(spark, [(1, 1, D(2020, 1, 5)), (1, 4, D(2020, 2, 1)), (1, 1, D(2020, 3, 5)), (1, 4, D(2020, 4, 1))])
    assert got == [(D(2020, 1, 5), 1, 1), (D(2020, 1, 5), 1, 1), (D(2020, 2, 5), 1, 3), (D(2020, 3, 5), 1, 4)]


def test_anchored_billing_keeps_the_start_day(spark):
    out = subscriptions.payment_schedule_anchored(_subs(spark, [(1, 1, D(2020, 1, 31)), (1, 4, D(2020, 5, 1))]))
    dates = sorted(r["payment_date"] for r in out.collect())
    assert dates == [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31), D(2020, 4, 30)]


def test_repeated_trial_row_steps_to_its_twin(spark):
    s = _subs(spark, [(1, 0, D(2020, 1, 1)), (1, 0, D(2020, 1, 1)), (1, 4, D(2020, 1, 8))])
    plans = rows(subscriptions.post_trial_plans(s), "next_plan", "next_plans")
    assert plans == [(0, 1), (4, 1)]
    assert subscriptions.post_trial_churn(s).first()["count_cust_churn"] == 1


def test_current_plan_merge_is_order_independent(spark):
    a = _subs(spark, [(1, 0, D(2020, 1, 1)), (1, 2, D(2020, 3, 1))])
    b = _subs(spark, [(1, 1, D(2020, 1, 8)), (2, 0, D(2020, 2, 1))])
    empty = spark.createDataFrame([], subscriptions.CURRENT_PLAN_SCHEMA)
    ab = subscriptions.merge_current_plans(subscriptions.merge_current_plans(empty, a), b)
    ba = subscriptions.merge_current_plans(subscriptions.merge_current_plans(empty, b), a)
    cols = ("customer_id", "plan_id", "since", "events_seen")
    assert rows(ab, *cols) == rows(ba, *cols) == [(1, 2, D(2020, 3, 1), 3), (2, 0, D(2020, 2, 1), 1)]


def test_journey_description_mentions_each_step(spark):
    s = _subs(spark, [(1, 0, D(2020, 1, 1)), (1, 1, D(2020, 1, 8)), (1, 2, D(2020, 3, 1)), (1, 4, D(2020, 6, 1)),
                      (2, 0, D(2020, 2, 1))])
    text = {r["customer_id"]: r["description"] for r in subscriptions.journey_descriptions(s).collect()}
    assert text[1] == ("Started a free trial on 2020-01-01. First paid plan: basic monthly from 2020-01-08 "
                       "(7 days after the trial began). Tried 2 paid plans. Churned on 2020-06-01. "
                       "Latest plan: churn since 2020-06-01 (4 events).")
    assert text[2] == ("Started a free trial on 2020-02-01. Never paid for a plan. "
                       "Latest plan: trial since 2020-02-01 (1 events).")


# ---- banking ---------------------------------------------------------------------------

def _txns(spark, rows_):
    return frame(spark, "customer_transactions", rows_)


def test_closing_balances_skip_quiet_months(spark):
    t = _txns(spark, [(1, D(2020, 1, 3), "deposit", 100), (1, D(2020, 1, 9), "purchase", 30),
                      (1, D(2020, 3, 2), "withdrawal", 90)])
    assert rows(banking.closing_balances(t), "month_end", "closing_balance") == [(D(2020, 1, 31), 70),
                                                                                (D(2020, 3, 31), -20)]
    filled = rows(banking.filled_monthly_balances(t), "month_end", "closing_balance", "month_net")
    assert filled == [(D(2020, 1, 31), 70, 70), (D(2020, 2, 29), 70, 0), (D(2020, 3, 31), -20, -90)]


def test_balance_growth_counts_negative_previous_months(spark):
    t = _txns(spark, [(1, D(2020, 1, 1), "deposit", 100), (1, D(2020, 2, 1), "deposit", 10),
                      (1, D(2020, 3, 1), "withdrawal", 160), (1, D(2020, 4, 1), "deposit", 70)])
    assert banking.balance_growth_share(t).first()[0] == 33.33
    c = banking.balance_growth_customers(t).first()
    assert (c[0], c[1], c[2]) == (1, 1, 100.0)


def test_node_tenure_statistics(spark):
    nodes = spark.createDataFrame([
        (1, 1, "R", 1, D(2020, 1, 1), D(2020, 1, 2)), (2, 1, "R", 1, D(2020, 1, 1), D(2020, 1, 3)),
        (3, 1, "R", 1, D(2020, 1, 1), D(2020, 1, 11)), (4, 1, "R", 1, D(2020, 1, 1), D(9999, 12, 31))],
        "customer_id bigint, region_id bigint, region_name string, node_id bigint, start_date date, end_date date")
    r = banking.node_tenure_percentiles(nodes).first()
    assert r["avg_days"] == 4.33
    assert (r["median"], round(r["eighty_perc"], 9), round(r["ninety_fifth_perc"], 9)) == (2.0, 6.8, 9.2)


# ---- retail ------------------------------------------------------------------------------

def _weekly(spark, rows_):
    return frame(spark, "weekly_sales", rows_)


def test_clean_weekly_sales_decodes_one_row(spark):
    w = _weekly(spark, [("2/3/20", "ASIA", "Retail", "F4", 3, 10), ("31/2/20", "ASIA", "Retail", "null", 0, 5)])
    got = {r["segment"]: r for r in retail.clean_weekly_sales(w).collect()}
    r = got["F4"]
    assert (r["week_date"], r["week_number"], r["day_of_week"], r["age_band"], r["demographic"],
            r["avg_transaction"]) == (D(2020, 3, 2), 10, "Monday   ", "Retirees", "Families", Decimal("3.33"))
    bad = got["null"]
    assert (bad["week_date"], bad["age_band"], bad["demographic"], bad["avg_transaction"]) == (
        None, "unknown", "unknown", None)


def test_missing_weeks_is_null_aware(spark):
    def clean(rows_):
        return retail.clean_weekly_sales(_weekly(spark, rows_))
    present = [((D(2019, 12, 30) + dt.timedelta(weeks=i)).strftime("%-d/%-m/%y"), "R", "Retail", "C1", 1, 1)
               for i in range(50)]
    assert rows(retail.missing_weeks(clean(present)), "week_number") == [(51,), (52,)]
    assert retail.missing_weeks(clean(present + [("x", "R", "Retail", "C1", 1, 1)])).count() == 0


def test_before_after_excludes_the_pivot_week(spark):
    w = _weekly(spark, [("8/6/20", "R", "Retail", "C1", 1, 100), ("15/6/20", "R", "Retail", "C1", 1, 999),
                        ("22/6/20", "R", "Retail", "C1", 1, 120)])
    r = retail.before_after_impact(retail.clean_weekly_sales(w)).first()
    assert (r["calendar_year"], r["before_sales_4"], r["after_sales_4"], r["change_4"], r["percentage_change_4"]) == (
        "2020", 100, 120, 20, 20.0)


def test_quality_report_and_quarantine_agree(spark):
    w = _weekly(spark, [("2/3/20", "R", "Retail", "C1", 1, 1)] * 3 + [("3/3/20", "R", "Retail", "X9", 0, 1),
                                                                      ("bad", "R", "Retail", None, 1, 1)])
    report = {r["check_name"]: r["failing_rows"] for r in retail.weekly_sales_quality(w).collect()}
    assert report == {"unparsable_week_date": 1, "not_monday": 1, "unknown_segment": 2, "null_segment_text": 0,
                      "zero_transactions": 1, "repeated_row": 2}
    quarantine = retail.weekly_sales_quarantine(w).groupBy("check_name").count().collect()
    assert {r[0]: r[1] for r in quarantine} == {k: v for k, v in report.items() if v}


def test_balance_allocation_policies(spark):
    t = _txns(spark, [(1, D(2020, 1, 1), "deposit", 100), (1, D(2020, 1, 16), "withdrawal", 150),
                      (1, D(2020, 2, 10), "deposit", 10)])
    got = {r["month_end"]: tuple(r)[1:] for r in banking.balance_allocation(t).collect()}
    assert got == {D(2020, 1, 31): (1, 0, 22.58, 100), D(2020, 2, 29): (1, 0, 0.0, 0)}
