"""Bank ledger and node allocation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.operators import banking as ops
from mercata.sources import read_table


def _nodes(spark, folder):
    return read_table(spark, folder, "customer_nodes")


def _txns(spark, folder):
    return read_table(spark, folder, "customer_transactions")


def unique_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct node numbers over all regions."""
    return ops.unique_nodes(_nodes(spark, folder))


UNIQUE_NODES_SQL = "SELECT count(DISTINCT node_id) AS unique_node_cnt FROM customer_nodes"


def nodes_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct node numbers per region, with the region's greatest name."""
    return ops.nodes_by_region(_nodes(spark, folder))


NODES_BY_REGION_SQL = """
SELECT region_id, max(region_name) AS region_name, count(DISTINCT node_id) AS unique_node_cnt
FROM customer_nodes GROUP BY region_id
"""


def customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per region, with the region's greatest name."""
    return ops.customers_by_region(_nodes(spark, folder))


CUSTOMERS_BY_REGION_SQL = """
SELECT region_id, max(region_name) AS region_name, count(DISTINCT customer_id) AS unique_cust_cnt
FROM customer_nodes GROUP BY region_id
"""


def avg_node_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days per (customer, node) over closed stays, separate stays on a node summed, 2 places."""
    return ops.avg_node_tenure(_nodes(spark, folder))


AVG_NODE_TENURE_SQL = """
WITH t AS (
  SELECT customer_id, node_id, sum(end_date - start_date)::HUGEINT AS tenure
  FROM customer_nodes
  WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31'
  GROUP BY customer_id, node_id)
SELECT CASE WHEN count(*) > 0 THEN
  (sign(sum(tenure)) * ((200 * abs(sum(tenure)) + count(*)) // (2 * count(*))) / 100.0)::DOUBLE END AS avg_days
FROM t
"""


def node_tenure_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and exact interpolated percentiles of tenure per region."""
    return ops.node_tenure_percentiles(_nodes(spark, folder))


NODE_TENURE_PERCENTILES_SQL = """
WITH t AS (
  SELECT customer_id, region_id, node_id, max(region_name) AS region_name,
         sum(end_date - start_date)::HUGEINT AS tenure
  FROM customer_nodes
  WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31'
  GROUP BY customer_id, region_id, node_id)
SELECT region_id, max(region_name) AS region_name,
  (sign(sum(tenure)) * ((200 * abs(sum(tenure)) + count(*)) // (2 * count(*))) / 100.0)::DOUBLE AS avg_days,
  quantile_cont(tenure::DOUBLE, 0.5) AS median,
  quantile_cont(tenure::DOUBLE, 0.8) AS eighty_perc,
  quantile_cont(tenure::DOUBLE, 0.95) AS ninety_fifth_perc
FROM t GROUP BY region_id
"""


def approx_node_tenure_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles from a bounded-memory sketch; rank error at most n / accuracy."""
    return ops.approx_node_tenure_percentiles(_nodes(spark, folder))


def txn_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and total amount per transaction type."""
    return ops.txn_summary(_txns(spark, folder))


TXN_SUMMARY_SQL = """
SELECT txn_type, count(*) AS txn_cnt, sum(txn_amount)::BIGINT AS total_amount
FROM customer_transactions GROUP BY txn_type
"""


def avg_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Mean deposit count and mean deposit total per depositing customer, 2 places, one 'deposit' row."""
    return ops.avg_deposits(_txns(spark, folder))


AVG_DEPOSITS_SQL = """
WITH c AS (
  SELECT customer_id, count(*)::HUGEINT AS n, sum(txn_amount)::HUGEINT AS amount
  FROM customer_transactions WHERE txn_type = 'deposit' GROUP BY customer_id)
SELECT 'deposit' AS txn_type,
  (sign(sum(n)) * ((200 * abs(sum(n)) + count(n)) // (2 * count(n))) / 100.0)::DOUBLE AS avg_deposit_cnt,
  CASE WHEN count(amount) > 0 THEN
    (sign(sum(amount)) * ((200 * abs(sum(amount)) + count(amount)) // (2 * count(amount))) / 100.0)::DOUBLE
  END AS avg_amt_deposit
FROM c HAVING count(*) > 0
"""


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month number: customers with more than one deposit and exactly one other row."""
    return ops.monthly_active_customers(_txns(spark, folder))


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH per AS (
  SELECT customer_id, month(txn_date) AS month_id,
         count(*) FILTER (WHERE txn_type = 'deposit') AS deposits,
         count(*) FILTER (WHERE txn_type <> 'deposit') AS others
  FROM customer_transactions GROUP BY 1, 2)
SELECT month_id::INTEGER AS month_id, rpad(monthname(make_date(2000, month_id::INTEGER, 1)), 9, ' ') AS month_name,
       count(*) AS cust_cnt
FROM per WHERE deposits > 1 AND others = 1 GROUP BY month_id
"""

_NETS_SQL = """
nets AS (
  SELECT customer_id, last_day(txn_date) AS month_end,
         sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END)::HUGEINT AS month_net
  FROM customer_transactions GROUP BY 1, 2),
bal AS (
  SELECT customer_id, month_end,
         sum(month_net) OVER (PARTITION BY customer_id ORDER BY month_end
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing_balance
  FROM nets)"""


def closing_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Closing balance at the end of every month in which a customer transacted."""
    return ops.closing_balances(_txns(spark, folder))


CLOSING_BALANCES_SQL = f"""
WITH {_NETS_SQL}
SELECT customer_id, month_end, closing_balance::BIGINT AS closing_balance FROM bal
"""

_GROWTH_SQL = f"""
WITH {_NETS_SQL},
prev AS (
  SELECT customer_id, closing_balance AS cur,
         lag(closing_balance) OVER (PARTITION BY customer_id ORDER BY month_end) AS prev
  FROM bal),
flags AS (
  SELECT customer_id, (prev IS NOT NULL AND prev <> 0) AS counted,
         coalesce(prev IS NOT NULL AND prev > 0 AND cur > prev AND (cur - prev) * 100 > prev * 5, false) AS grew
  FROM prev)"""


def balance_growth_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of counted customer-months whose balance grew more than the threshold."""
    return ops.balance_growth_share(_txns(spark, folder))


BALANCE_GROWTH_SHARE_SQL = f"""
{_GROWTH_SQL},
c AS (SELECT count(*) FILTER (WHERE grew)::HUGEINT AS n, count(*)::HUGEINT AS d FROM flags WHERE counted)
SELECT CASE WHEN d > 0 THEN ((200 * 100 * n + d) // (2 * d) / 100.0)::DOUBLE END AS more_than_5_percent FROM c
"""


def balance_growth_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers with at least one month of growth above the threshold."""
    return ops.balance_growth_customers(_txns(spark, folder))


BALANCE_GROWTH_CUSTOMERS_SQL = f"""
{_GROWTH_SQL},
per AS (SELECT customer_id, bool_or(counted) AS counted, bool_or(grew) AS grew FROM flags GROUP BY customer_id),
c AS (SELECT count(*) FILTER (WHERE counted)::HUGEINT AS d, count(*) FILTER (WHERE grew)::HUGEINT AS n FROM per)
SELECT d::BIGINT AS customers_counted, n::BIGINT AS customers_growing,
       CASE WHEN d > 0 THEN ((200 * 100 * n + d) // (2 * d) / 100.0)::DOUBLE END AS pct_growing
FROM c
"""


def filled_monthly_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end balances for every month from a customer's first through the table's last month."""
    return ops.filled_monthly_balances(_txns(spark, folder))


_FILLED_CTE = """
nets AS (
  SELECT customer_id, last_day(txn_date) AS month_end,
         sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END)::HUGEINT AS month_net
  FROM customer_transactions GROUP BY 1, 2),
bounds AS (SELECT customer_id, date_trunc('month', min(month_end))::DATE AS first_month FROM nets GROUP BY 1),
last AS (SELECT date_trunc('month', max(txn_date))::DATE AS last_month FROM customer_transactions),
grid AS (
  SELECT customer_id, last_day(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE) AS month_end
  FROM bounds, last),
g AS (SELECT g.customer_id, g.month_end, coalesce(n.month_net, 0) AS month_net
      FROM grid g LEFT JOIN nets n USING (customer_id, month_end)),
filled AS (
  SELECT customer_id, month_end,
         sum(month_net) OVER (PARTITION BY customer_id ORDER BY month_end
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS closing_balance,
         month_net::BIGINT AS month_net
  FROM g)"""

FILLED_MONTHLY_BALANCES_SQL = f"WITH {_FILLED_CTE} SELECT * FROM filled"


def region_balance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per region (of the customer's latest stay) and month: active customers and their total closing balance.
    """
    return ops.region_balance_summary(_nodes(spark, folder), _txns(spark, folder))


REGION_BALANCE_SUMMARY_SQL = f"""
WITH {_NETS_SQL},
reg AS (
  SELECT customer_id, arg_max(region_id, (start_date, region_id, region_name)) AS region_id,
         arg_max(region_name, (start_date, region_id, region_name)) AS region_name
  FROM customer_nodes GROUP BY customer_id)
SELECT r.region_id, max(r.region_name) AS region_name, b.month_end, count(*) AS active_customers,
       sum(b.closing_balance)::BIGINT AS total_closing_balance
FROM bal b LEFT JOIN reg r USING (customer_id)
GROUP BY r.region_id, b.month_end
"""


def node_reallocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and month: stays that moved a customer to a different node than the stay before."""
    return ops.node_reallocations(_nodes(spark, folder))


NODE_REALLOCATIONS_SQL = """
WITH s AS (SELECT *, lag(node_id) OVER (PARTITION BY customer_id ORDER BY start_date, node_id) AS prev
           FROM customer_nodes)
SELECT region_id, date_trunc('month', start_date)::DATE AS month_start, count(*) AS reallocations,
       count(DISTINCT customer_id) AS customers
FROM s WHERE prev IS NOT NULL AND prev <> node_id GROUP BY 1, 2
"""


def balance_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: the storage to allocate under three balance policies, summed over customers."""
    return ops.balance_allocation(_txns(spark, folder))


BALANCE_ALLOCATION_SQL = """
WITH daily AS (
  SELECT customer_id, txn_date AS d,
         sum(coalesce(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END, 0))::HUGEINT AS net
  FROM customer_transactions GROUP BY 1, 2),
bounds AS (SELECT customer_id, min(d) AS first_day FROM daily GROUP BY 1),
last AS (SELECT last_day(max(txn_date)) AS last_day FROM customer_transactions),
grid AS (SELECT customer_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS d FROM bounds, last),
days AS (
  SELECT g.customer_id, g.d, sum(coalesce(n.net, 0)) OVER (PARTITION BY g.customer_id ORDER BY g.d
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM grid g LEFT JOIN daily n USING (customer_id, d)),
per AS (
  SELECT customer_id, last_day(d) AS month_end, arg_max(b, d) AS closing, max(b) AS peak,
         sum(b)::HUGEINT AS s, count(*)::HUGEINT AS k
  FROM days GROUP BY 1, 2)
SELECT month_end, count(*) AS customers,
       sum(greatest(closing, 0))::BIGINT AS month_end_allocation,
       (sum(greatest(sign(s) * ((200 * abs(s) + k) // (2 * k)), 0)) / 100.0)::DOUBLE AS average_allocation,
       sum(greatest(peak, 0))::BIGINT AS peak_allocation
FROM per GROUP BY month_end
"""


def region_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Per region (of the customer's latest stay) and month: money in and out and the net change."""
    return ops.region_net_flow(_nodes(spark, folder), _txns(spark, folder))


REGION_NET_FLOW_SQL = """
WITH reg AS (
  SELECT customer_id, arg_max(region_id, (start_date, region_id, region_name)) AS region_id,
         arg_max(region_name, (start_date, region_id, region_name)) AS region_name
  FROM customer_nodes GROUP BY customer_id),
per AS (
  SELECT customer_id, date_trunc('month', txn_date)::DATE AS month_start,
         sum(txn_amount) FILTER (WHERE txn_type = 'deposit') AS deposits,
         sum(txn_amount) FILTER (WHERE txn_type = 'purchase') AS purchases,
         sum(txn_amount) FILTER (WHERE txn_type = 'withdrawal') AS withdrawals,
         sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END) AS net
  FROM customer_transactions GROUP BY 1, 2)
SELECT r.region_id, max(r.region_name) AS region_name, p.month_start, count(*) AS customers,
       sum(deposits)::BIGINT AS deposits, sum(purchases)::BIGINT AS purchases,
       sum(withdrawals)::BIGINT AS withdrawals, sum(net)::BIGINT AS net_change
FROM per p LEFT JOIN reg r USING (customer_id) GROUP BY r.region_id, p.month_start
"""


def cohort_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort (month of first transaction): customers, and their mean month-end balance 1, 3, 6 months on."""
    return ops.cohort_balances(_txns(spark, folder))


COHORT_BALANCES_SQL = f"""WITH {_FILLED_CTE},
c AS (SELECT *, min(month_end) OVER (PARTITION BY customer_id) AS cohort_end FROM filled),
k AS (SELECT *, datediff('month', cohort_end, month_end) AS k FROM c),
a AS (SELECT date_trunc('month', cohort_end)::DATE AS cohort_month, count(*) FILTER (WHERE k = 0) AS customers,
        sum(closing_balance) FILTER (WHERE k = 1)::HUGEINT AS s1, count(*) FILTER (WHERE k = 1) AS n1,
        sum(closing_balance) FILTER (WHERE k = 3)::HUGEINT AS s3, count(*) FILTER (WHERE k = 3) AS n3,
        sum(closing_balance) FILTER (WHERE k = 6)::HUGEINT AS s6, count(*) FILTER (WHERE k = 6) AS n6
      FROM k GROUP BY 1)
SELECT cohort_month, customers,
  CASE WHEN n1 > 0 THEN (sign(s1) * ((200 * abs(s1) + n1) // (2 * n1)) / 100.0)::DOUBLE END AS avg_balance_1,
  CASE WHEN n3 > 0 THEN (sign(s3) * ((200 * abs(s3) + n3) // (2 * n3)) / 100.0)::DOUBLE END AS avg_balance_3,
  CASE WHEN n6 > 0 THEN (sign(s6) * ((200 * abs(s6) + n6) // (2 * n6)) / 100.0)::DOUBLE END AS avg_balance_6
FROM a
"""


def overdraft_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which a customer's balance stayed below zero, with its length and lowest point."""
    return ops.overdraft_spells(_txns(spark, folder))


OVERDRAFT_SPELLS_SQL = """
WITH daily AS (
  SELECT customer_id, txn_date AS d,
         sum(coalesce(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END, 0))::HUGEINT AS net
  FROM customer_transactions GROUP BY 1, 2),
last AS (SELECT max(txn_date) AS last_day FROM customer_transactions),
grid AS (SELECT customer_id, unnest(generate_series(min(d), max(last_day), INTERVAL 1 DAY))::DATE AS d
         FROM daily, last GROUP BY customer_id),
days AS (SELECT customer_id, d, sum(coalesce(net, 0)) OVER (PARTITION BY customer_id ORDER BY d) AS b
         FROM grid LEFT JOIN daily USING (customer_id, d)),
below AS (SELECT *, d - row_number() OVER (PARTITION BY customer_id ORDER BY d)::INTEGER AS island FROM days WHERE b < 0)
SELECT customer_id, min(d) AS start_date, CASE WHEN max(d) < max(last_day) THEN max(d) END AS end_date, count(*) AS days,
       min(b)::BIGINT AS lowest_balance
FROM below, last GROUP BY customer_id, island
"""
