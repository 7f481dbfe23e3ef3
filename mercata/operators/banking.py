"""Bank ledger and node allocation analytics.

Transactions carry unsigned amounts; a deposit adds and every other type
subtracts. Balances are built by netting each customer's month first (partial
aggregation absorbs a customer with millions of rows), then running a window
over the few monthly rows per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.calendar import month_name_of_number
from mercata.functions.numeric import exact_percent, exact_ratio

CREDIT_TYPE = "deposit"
OPEN_END = dt.date(9999, 12, 31)
GROWTH_THRESHOLD_PERCENT = 5


def signed_amount(txn_type: str = "txn_type", amount: str = "txn_amount") -> Column:
    """+amount for a deposit, -amount for every other type; NULL stays NULL."""
    return F.when(F.col(txn_type) == CREDIT_TYPE, F.col(amount)).otherwise(-F.col(amount))


# ---- node allocation ---------------------------------------------------------

def unique_nodes(nodes: DataFrame) -> DataFrame:
    """Number of distinct node numbers over all regions."""
    return nodes.agg(F.count_distinct("node_id").alias("unique_node_cnt"))


def _distinct_per_region(nodes: DataFrame, key: str, out: str) -> DataFrame:
    """Distinct ``key`` values per region, reduced per (region, key) first to avoid row expansion."""
    pairs = nodes.groupBy("region_id", key).agg(F.max("region_name").alias("region_name"))
    return pairs.groupBy("region_id").agg(F.max("region_name").alias("region_name"), F.count(key).alias(out))


def nodes_by_region(nodes: DataFrame) -> DataFrame:
    """Distinct node numbers per region, with the region's greatest name."""
    return _distinct_per_region(nodes, "node_id", "unique_node_cnt")


def customers_by_region(nodes: DataFrame) -> DataFrame:
    """Distinct customers per region, with the region's greatest name."""
    return _distinct_per_region(nodes, "customer_id", "unique_cust_cnt")


def node_tenures(nodes: DataFrame, keys: tuple[str, ...] = ("customer_id", "node_id"),
                 open_end: dt.date = OPEN_END) -> DataFrame:
    """Days spent per ``keys``: closed stays only, separate stays on one node summed."""
    closed = nodes.where(F.col("end_date").isNotNull() & (F.col("end_date") != F.lit(open_end)))
    extra = [F.max("region_name").alias("region_name")] if "region_id" in keys else []
    return closed.groupBy(*keys).agg(
        F.sum(F.datediff("end_date", "start_date")).alias("tenure"), *extra)


def avg_node_tenure(nodes: DataFrame) -> DataFrame:
    """Mean days per (customer, node) over closed stays, separate stays on a node summed, 2 places."""
    t = node_tenures(nodes)
    return t.agg(exact_ratio(F.sum("tenure"), F.count("tenure")).alias("avg_days"))


def node_tenure_percentiles(nodes: DataFrame) -> DataFrame:
    """Mean and exact interpolated percentiles of tenure per region."""
    t = node_tenures(nodes, ("customer_id", "region_id", "node_id"))
    p = F.percentile("tenure", [0.5, 0.8, 0.95])
    return t.groupBy("region_id").agg(
        F.max("region_name").alias("region_name"),
        exact_ratio(F.sum("tenure"), F.count("tenure")).alias("avg_days"),
        p.alias("__p"),
    ).select("region_id", "region_name", "avg_days",
             F.col("__p")[0].alias("median"), F.col("__p")[1].alias("eighty_perc"),
             F.col("__p")[2].alias("ninety_fifth_perc"))


def approx_node_tenure_percentiles(nodes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles from a bounded-memory sketch; rank error at most n / accuracy."""
    t = node_tenures(nodes, ("customer_id", "region_id", "node_id"))
    p = F.percentile_approx("tenure", [0.5, 0.8, 0.95], accuracy)
    return t.groupBy("region_id").agg(F.count("tenure").alias("tenures"), p.alias("__p")).select(
        "region_id", "tenures",
        F.col("__p")[0].cast("double").alias("median"),
        F.col("__p")[1].cast("double").alias("eighty_perc"),
        F.col("__p")[2].cast("double").alias("ninety_fifth_perc"))


# ---- transactions --------------------------------------------------------------

def txn_summary(txns: DataFrame) -> DataFrame:
    """Row count and total amount per transaction type."""
    return txns.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("txn_cnt"), F.sum("txn_amount").alias("total_amount"))


def avg_deposits(txns: DataFrame) -> DataFrame:
    """Mean deposit count and mean deposit total per depositing customer, 2 places, one 'deposit' row."""
    per_customer = (
        txns.where(F.col("txn_type") == CREDIT_TYPE)
        .groupBy("txn_type", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("amount"))
    )
    return per_customer.groupBy("txn_type").agg(
        exact_ratio(F.sum("n"), F.count("n")).alias("avg_deposit_cnt"),
        exact_ratio(F.sum("amount"), F.count("amount")).alias("avg_amt_deposit"))


def monthly_active_customers(txns: DataFrame, by_year: bool = False) -> DataFrame:
    """Per month number: customers with more than one deposit and exactly one other row.

    Years merge by default; ``by_year=True`` adds the year and counts each year's month apart.
    """
    is_credit = F.col("txn_type") == CREDIT_TYPE
    year = [F.year("txn_date").cast("int").alias("year")] if by_year else []
    per = txns.groupBy("customer_id", *year, F.month("txn_date").alias("month_id")).agg(
        F.count_if(is_credit).alias("deposits"), F.count_if(~is_credit).alias("others"))
    return (
        per.where((F.col("deposits") > 1) & (F.col("others") == 1))
        .groupBy(*(["year"] if by_year else []), "month_id").agg(F.count(F.lit(1)).alias("cust_cnt"))
        .select(*(["year"] if by_year else []), F.col("month_id").cast("int"),
                month_name_of_number("month_id").alias("month_name"), "cust_cnt")
    )


def monthly_nets(txns: DataFrame) -> DataFrame:
    """(customer_id, month_end, month_net): the signed total of each active month."""
    return txns.groupBy("customer_id", F.last_day("txn_date").alias("month_end")).agg(
        F.sum(signed_amount()).alias("month_net"))


def running_balance(nets: DataFrame, net: str = "month_net") -> Column:
    """Running total of ``net`` over each customer's months, in month order."""
    w = (Window.partitionBy("customer_id").orderBy("month_end")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(net).over(w)


def closing_balances(txns: DataFrame) -> DataFrame:
    """Closing balance at the end of every month in which a customer transacted."""
    nets = monthly_nets(txns)
    return nets.select("customer_id", "month_end",
                       running_balance(nets).cast("bigint").alias("closing_balance"))


def _with_previous(balances: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy("month_end")
    return balances.withColumn("previous", F.lag("closing_balance").over(w))


def _growth_flags(balances: DataFrame, threshold_percent: int) -> DataFrame:
    cur = F.col("closing_balance").cast("decimal(38,0)")
    prev = F.col("previous").cast("decimal(38,0)")
    counted = F.col("previous").isNotNull() & (F.col("previous") != 0)
    grew = counted & (cur > prev) & (prev > 0) & ((cur - prev) * 100 > prev * threshold_percent)
    return _with_previous(balances).select(
        "customer_id", counted.alias("counted"), F.coalesce(grew, F.lit(False)).alias("grew"))


def balance_growth_share(txns: DataFrame, threshold_percent: int = GROWTH_THRESHOLD_PERCENT) -> DataFrame:
    """Percent of counted customer-months whose balance grew more than the threshold."""
    flags = _growth_flags(closing_balances(txns), threshold_percent).where("counted")
    return flags.agg(exact_percent(F.count_if("grew"), F.count(F.lit(1))).alias("more_than_5_percent"))


def balance_growth_customers(txns: DataFrame, threshold_percent: int = GROWTH_THRESHOLD_PERCENT) -> DataFrame:
    """Share of customers with at least one month of growth above the threshold."""
    per = _growth_flags(closing_balances(txns), threshold_percent).groupBy("customer_id").agg(
        F.bool_or("counted").alias("counted"), F.bool_or("grew").alias("grew"))
    return per.agg(
        F.count_if("counted").alias("customers_counted"),
        F.count_if("grew").alias("customers_growing"),
    ).withColumn("pct_growing", exact_percent("customers_growing", "customers_counted"))


def filled_monthly_balances(txns: DataFrame) -> DataFrame:
    """Month-end balances for every month from a customer's first through the table's last month."""
    nets = monthly_nets(txns)
    last_month = txns.select(F.trunc(F.max("txn_date"), "month")).scalar()
    months = nets.groupBy("customer_id").agg(F.min("month_end").alias("first_end")).select(
        "customer_id",
        F.explode(F.sequence(F.trunc("first_end", "month"), last_month,
                             F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    ).select("customer_id", F.last_day("month_start").alias("month_end"))
    grid = months.join(nets, ["customer_id", "month_end"], "left").withColumn(
        "month_net", F.coalesce("month_net", F.lit(0)).cast("bigint"))
    return grid.select("customer_id", "month_end",
                       running_balance(grid).cast("bigint").alias("closing_balance"), "month_net")


def customer_regions(nodes: DataFrame) -> DataFrame:
    """Each customer's region: that of the stay with the latest start, ties to the greatest region."""
    latest = nodes.groupBy("customer_id").agg(
        F.max(F.struct("start_date", "region_id", "region_name")).alias("s"))
    return latest.select("customer_id", F.col("s.region_id").alias("region_id"),
                         F.col("s.region_name").alias("region_name"))


def region_balance_summary(nodes: DataFrame, txns: DataFrame) -> DataFrame:
    """Per region (of the customer's latest stay) and month: active customers and their total closing balance."""
    balances = closing_balances(txns)
    return (
        balances.join(customer_regions(nodes), "customer_id", "left")
        .groupBy("region_id", "month_end")
        .agg(F.max("region_name").alias("region_name"),
             F.count(F.lit(1)).alias("active_customers"),
             F.sum("closing_balance").alias("total_closing_balance"))
        .select("region_id", "region_name", "month_end", "active_customers", "total_closing_balance")
    )


def node_reallocations(nodes: DataFrame) -> DataFrame:
    """Per region and month: stays that moved a customer to a different node than the stay before.

    Windows run per customer over stays, which number at most one per start date.
    """
    w = Window.partitionBy("customer_id").orderBy("start_date", "node_id")
    moved = nodes.withColumn("__prev", F.lag("node_id").over(w)).where(
        F.col("__prev").isNotNull() & (F.col("__prev") != F.col("node_id")))
    return moved.groupBy("region_id", F.trunc("start_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("reallocations"), F.count_distinct("customer_id").alias("customers"))


def balance_allocation(txns: DataFrame) -> DataFrame:
    """Per month: the storage to allocate under three balance policies, summed over customers.

    A customer's end-of-day balance holds from a transaction day to the day
    before their next one (the last one through the table's last month).
    For every month from the customer's first transaction: the month-end
    balance, the mean end-of-day balance over the month's days (from the first
    transaction on, exact, 2 places) and the highest end-of-day balance.
    Negative balances need no storage, so each policy sums the positive values.
    NULL amounts count as nothing.

    Balances are built per (customer, transaction day) and spread over months
    as intervals, so the work grows with transaction days rather than with
    customers times calendar days.
    """
    daily = txns.groupBy("customer_id", "txn_date").agg(
        F.sum(F.coalesce(signed_amount(), F.lit(0))).alias("net"))
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_day = txns.select(F.last_day(F.max("txn_date"))).scalar()
    spans = daily.select(
        "customer_id", F.col("txn_date").alias("start"),
        F.sum("net").over(running).alias("balance"),
        F.coalesce(F.date_sub(F.lead("txn_date").over(w), 1), last_day).alias("end"))
    months = spans.withColumn("month", F.explode(F.sequence(
        F.trunc("start", "month"), F.trunc("end", "month"), F.expr("INTERVAL 1 MONTH"))))
    first = F.greatest("start", "month")
    last = F.least("end", F.last_day("month"))
    pieces = months.select("customer_id", F.last_day("month").alias("month_end"), "balance",
                           first.alias("from_day"), (F.datediff(last, first) + 1).alias("days"))
    per = pieces.groupBy("customer_id", "month_end").agg(
        F.max_by("balance", "from_day").alias("closing"),
        F.round(F.try_divide(F.sum(F.col("balance").cast("decimal(38,0)") * F.col("days")).cast("decimal(38,0)"),
                             F.sum("days").cast("decimal(20,0)")), 2).alias("average"),
        F.max("balance").alias("peak"))
    def positive(c: str) -> Column:
        return F.greatest(F.col(c), F.lit(0))

    return per.groupBy("month_end").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(positive("closing")).cast("bigint").alias("month_end_allocation"),
        F.sum(positive("average")).cast("double").alias("average_allocation"),
        F.sum(positive("peak")).cast("bigint").alias("peak_allocation"))


def region_net_flow(nodes: DataFrame, txns: DataFrame) -> DataFrame:
    """Per region (of the customer's latest stay) and month: money in and out and the net change.

    Transactions are summed per (customer, month, type) before the join to
    regions, so the join sees a handful of rows per customer and month.
    """
    t = F.col("txn_type")
    per = txns.groupBy("customer_id", F.trunc("txn_date", "month").alias("month_start")).agg(
        F.sum(F.when(t == CREDIT_TYPE, F.col("txn_amount"))).alias("deposits"),
        F.sum(F.when(t == "purchase", F.col("txn_amount"))).alias("purchases"),
        F.sum(F.when(t == "withdrawal", F.col("txn_amount"))).alias("withdrawals"),
        F.sum(signed_amount()).alias("net"))
    rows = per.join(customer_regions(nodes), "customer_id", "left")
    return rows.groupBy("region_id", "month_start").agg(
        F.max("region_name").alias("region_name"),
        F.count(F.lit(1)).alias("customers"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("deposits", "purchases", "withdrawals")],
        F.sum("net").cast("bigint").alias("net_change"),
    ).select("region_id", "region_name", "month_start", "customers", "deposits", "purchases", "withdrawals",
             "net_change")


def cohort_balances(txns: DataFrame, offsets: tuple[int, ...] = (1, 3, 6)) -> DataFrame:
    """Per cohort (month of first transaction): customers, and their mean month-end balance k months on.

    Balances are the filled month-end balances (quiet months carried). For each
    k in ``offsets`` the mean is over the cohort's customers, exact to 2 places;
    NULL when month k lies beyond the table's last month. The earliest month is
    a window over the filled rows, which are already partitioned by customer.
    """
    filled = filled_monthly_balances(txns)
    first = F.min("month_end").over(Window.partitionBy("customer_id"))
    rows = filled.withColumn("cohort_end", first).withColumn(
        "k", F.months_between("month_end", "cohort_end").cast("int"))
    aggs = [F.count_if(F.col("k") == 0).alias("customers")]
    for k in offsets:
        at_k = F.col("k") == k
        aggs.append(exact_ratio(F.sum(F.when(at_k, F.col("closing_balance"))), F.count_if(at_k), 2,
                                "decimal(38,0)").alias(f"avg_balance_{k}"))
    return rows.groupBy(F.trunc("cohort_end", "month").alias("cohort_month")).agg(*aggs)


def overdraft_spells(txns: DataFrame) -> DataFrame:
    """Each unbroken run of days on which a customer's end-of-day balance was below zero.

    A balance holds from one day with transactions to the day before the next, so
    runs are found over these intervals and no row is made for each day. Days are
    netted first: a customer with millions of transactions has one row a day. A
    run that lasts to the latest date of the table has no ``end_date``.
    """
    daily = txns.where(F.col("txn_date").isNotNull()).groupBy("customer_id", "txn_date").agg(
        F.sum(F.coalesce(signed_amount(), F.lit(0))).alias("net"))
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = daily.select("customer_id", "txn_date", F.lead("txn_date").over(w).alias("next_date"), F.sum("net").over(upto).alias("balance"))
    # intervals below zero with none at or above zero in between share this count
    runs = spans.withColumn("run", F.count_if(F.col("balance") >= 0).over(upto)).where(F.col("balance") < 0)
    spells = runs.groupBy("customer_id", "run").agg(
        F.min("txn_date").alias("start_date"), F.max_by("next_date", "txn_date").alias("next_date"),
        F.min("balance").cast("bigint").alias("lowest_balance"))
    after_last = F.date_add(txns.select(F.max("txn_date")).scalar(), 1)
    return spells.select(
        "customer_id", "start_date", F.date_sub("next_date", 1).alias("end_date"),
        F.datediff(F.coalesce("next_date", after_last), "start_date").cast("bigint").alias("days"), "lowest_balance")
