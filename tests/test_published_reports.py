"""Stored delivery tables: reports follow their input, and failing rows are set aside."""

import datetime as dt
import os

import pytest

from mercata.plans import delivery
from mercata.plans.common import warehouse
from tests.helpers import frame, spark_rows

AT = dt.datetime(2021, 1, 1, 12)


def _store(spark, folder: str, tables: dict[str, list[tuple]]) -> None:
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def folder(spark, scratch):
    """Made-up raw tables of two orders, one delivered and one cancelled, with faults in each table."""
    trip = ("2021-01-01 12:10:00", "3km", "10 mins")
    _store(spark, scratch, {
        "customer_orders": [(1, 7, 1, "", "2", AT), (1, 7, 1, "", "2", AT), (1, 7, 5, "null", "2, 9", AT), (3, 8, None, "NaN", None, AT)],
        "runner_orders": [(1, 4, *trip, None), (2, 99, "null", "null", "null", "Customer Cancellation"), (4, 4, "soon", "3km", "10", "")],
        "runners": [(4, dt.date(2020, 1, 1))],
        "ratings": [(1, 5), (1, 6), (2, None)],
        "pizza_recipes": [(1, "Plain", "1, 2")],
        "pizza_toppings": [(1, "Cheese"), (2, "Basil")],
    })
    return scratch


def test_quality_checks_and_quarantine(spark, folder):
    assert dict((r[0], r[1:]) for r in spark_rows(delivery.delivery_data_quality(spark, folder))) == {
        "line_without_dispatch": (1, 4), "unknown_pizza": (2, 4), "unknown_topping": (1, 4),
        "dispatch_without_lines": (2, 3), "unknown_runner": (1, 3), "unreadable_delivery": (1, 3),
        "invalid_rating": (2, 3), "repeated_rating": (2, 3), "rating_without_delivery": (1, 3)}
    set_aside = warehouse(spark, folder).read("quarantine_customer_orders").select("order_id", "extras", "failed_checks").orderBy("order_id")
    assert spark_rows(set_aside) == [(1, "2, 9", ["unknown_pizza", "unknown_topping"]), (3, None, ["line_without_dispatch", "unknown_pizza"])]


def test_reports_are_replaced_when_the_input_changes(spark, folder):
    first = set(spark_rows(delivery.publish_delivery_reports(spark, folder)))
    assert first == {("deliveries_by_runner", "4", 2), ("delivered_by_product", "1", 2), ("volume_by_hour", "12", 3), ("volume_by_weekday", "5", 3),
                     ("ingredient_usage_net", "1", 2), ("ingredient_usage_net", "2", 4), ("revenue_with_extras", "all", 38)}
    assert set(spark_rows(delivery.publish_delivery_reports(spark, folder))) == first
    assert warehouse(spark, folder).read("volume_by_hour").count() == 1

    labels = delivery.order_item_label(spark, folder).count()
    numbered = warehouse(spark, folder).versions("lines")
    assert delivery.ingredient_list(spark, folder).count() == labels
    assert warehouse(spark, folder).versions("lines") == numbered  # the stored lines serve both
    _store(spark, folder, {"customer_orders": [(1, 7, 1, None, None, AT)]})
    assert delivery.order_item_label(spark, folder).count() == 1
    assert ("revenue_with_extras", "all", 12) in spark_rows(delivery.publish_delivery_reports(spark, folder))
