"""Weekly retail sales jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.operators import retail as ops
from mercata.plans.common import warehouse
from mercata.sources import read_table
from mercata.sources.store import TableStore


def _clean(spark, folder) -> DataFrame:
    return ops.clean_weekly_sales(read_table(spark, folder, "weekly_sales"))


def store_clean_weekly_sales(store: TableStore, weekly: DataFrame) -> DataFrame:
    """Rebuild the stored cleaned table; readers switch to it only once it is complete.

    The table is laid out by calendar year, so readers of some years skip the rest.
    """
    store.write("clean_weekly_sales", ops.clean_weekly_sales(weekly), partition_by=("calendar_year",))
    return store.read("clean_weekly_sales", ops.CLEAN_SCHEMA)


def clean_weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned row per raw row: parsed date, calendar parts, decoded segment, average ticket."""
    return store_clean_weekly_sales(warehouse(spark, folder), read_table(spark, folder, "weekly_sales"))


_CLEAN_CTE = r"""
clean AS (
  WITH p AS (
    SELECT *, CASE WHEN regexp_matches(week_date, '^\d{1,2}/\d{1,2}/\d{1,2}$') THEN
      TRY_CAST(printf('%04d-%02d-%02d',
        CASE WHEN split_part(week_date, '/', 3)::INT >= 70 THEN 1900 ELSE 2000 END + split_part(week_date, '/', 3)::INT,
        split_part(week_date, '/', 2)::INT, split_part(week_date, '/', 1)::INT) AS DATE) END AS d
    FROM weekly_sales)
  SELECT region, platform, d AS week_date, weekofyear(d)::INTEGER AS week_number,
    rpad(dayname(d), 9, ' ') AS day_of_week, month(d)::INTEGER AS month_number,
    year(d)::INTEGER AS calendar_year, segment,
    CASE WHEN segment = 'null' THEN 'unknown' WHEN right(segment, 1) = '1' THEN 'Young Adults'
         WHEN right(segment, 1) = '2' THEN 'Middle Aged' WHEN right(segment, 1) IN ('3', '4') THEN 'Retirees' END AS age_band,
    CASE WHEN segment = 'null' THEN 'unknown' WHEN left(segment, 1) = 'C' THEN 'Couples'
         WHEN left(segment, 1) = 'F' THEN 'Families' END AS demographic,
    transactions, sales,
    CASE WHEN transactions <> 0 THEN
      ((sign(sales) * sign(transactions) * ((200 * abs(sales::HUGEINT) + abs(transactions)) // (2 * abs(transactions))))::DECIMAL(20,0)
        * 0.01::DECIMAL(3,2))::DECIMAL(22,2) END AS avg_transaction
  FROM p)"""

CLEAN_WEEKLY_SALES_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"


def _pct(n: str, d: str) -> str:
    """Exact 100 * n / d rounded half away from zero, as DuckDB SQL."""
    return (f"(CASE WHEN ({d}) <> 0 THEN (sign({n}) * sign({d}) * ((200 * 100 * abs(({n})::HUGEINT) + abs({d}))"
            f" // (2 * abs({d}))) / 100.0)::DOUBLE END)")


def _ratio(n: str, d: str) -> str:
    return (f"(CASE WHEN ({d}) <> 0 THEN (sign({n}) * sign({d}) * ((200 * abs(({n})::HUGEINT) + abs({d}))"
            f" // (2 * abs({d}))) / 100.0)::DOUBLE END)")


def week_date_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned row's week date and its day of the month."""
    return ops.week_date_day(_clean(spark, folder))


WEEK_DATE_DAY_SQL = f"WITH {_CLEAN_CTE} SELECT week_date, day(week_date)::INTEGER AS day_of_week FROM clean"


def missing_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Week numbers 1..last_week that no row has; empty if any row has an unknown week."""
    return ops.missing_weeks(_clean(spark, folder))


MISSING_WEEKS_SQL = f"""WITH {_CLEAN_CTE}
SELECT w::INTEGER AS week_number FROM range(1, 53) t(w)
WHERE w NOT IN (SELECT week_number FROM clean)
"""


def transactions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per calendar year (unknown years form one group)."""
    return ops.transactions_by_year(_clean(spark, folder))


TRANSACTIONS_BY_YEAR_SQL = f"""WITH {_CLEAN_CTE}
SELECT calendar_year, sum(transactions)::BIGINT AS total_transactions FROM clean GROUP BY 1
"""


def sales_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per region and month number, years merged."""
    return ops.sales_by_region_month(_clean(spark, folder))


SALES_BY_REGION_MONTH_SQL = f"""WITH {_CLEAN_CTE}
SELECT region, month_number, sum(sales)::BIGINT AS total_sales FROM clean GROUP BY 1, 2
"""


def transactions_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per platform."""
    return ops.transactions_by_platform(_clean(spark, folder))


TRANSACTIONS_BY_PLATFORM_SQL = f"""WITH {_CLEAN_CTE}
SELECT platform, sum(transactions)::BIGINT AS total_transactions FROM clean GROUP BY 1
"""


def platform_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of each month's sales made on Shopify and in Retail, 2 places."""
    return ops.platform_share(_clean(spark, folder))


PLATFORM_SHARE_SQL = f"""WITH {_CLEAN_CTE},
a AS (SELECT calendar_year, month_number,
        sum(CASE WHEN platform = 'Shopify' THEN sales ELSE 0 END) AS s,
        sum(CASE WHEN platform = 'Retail' THEN sales ELSE 0 END) AS r, sum(sales) AS t
      FROM clean GROUP BY 1, 2)
SELECT calendar_year, month_number, {_pct('s', 't')} AS shopify_sales_percentage,
       {_pct('r', 't')} AS retail_sales_percentage FROM a
"""


def demographic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of each year's sales from couples, families and unknown segments, 2 places."""
    return ops.demographic_share(_clean(spark, folder))


DEMOGRAPHIC_SHARE_SQL = f"""WITH {_CLEAN_CTE},
a AS (SELECT calendar_year,
        sum(CASE WHEN demographic = 'Couples' THEN sales ELSE 0 END) AS c,
        sum(CASE WHEN demographic = 'Families' THEN sales ELSE 0 END) AS f,
        sum(CASE WHEN demographic = 'unknown' THEN sales ELSE 0 END) AS u, sum(sales) AS t
      FROM clean WHERE calendar_year IS NOT NULL GROUP BY 1)
SELECT calendar_year, {_pct('c', 't')} AS couples_sales_percentage, {_pct('f', 't')} AS families_sales_percentage,
       {_pct('u', 't')} AS unknown_sales_percentage FROM a
"""


def retail_segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Retail sales per age band and demographic over rows with a segment code."""
    return ops.retail_segment_sales(_clean(spark, folder))


RETAIL_SEGMENT_SALES_SQL = f"""WITH {_CLEAN_CTE}
SELECT age_band, demographic, sum(CASE WHEN platform = 'Retail' THEN sales ELSE 0 END)::BIGINT AS retail_sales
FROM clean WHERE segment IS NOT NULL AND segment <> 'null' GROUP BY 1, 2
"""


def avg_transaction_size(spark: SparkSession, folder: str) -> DataFrame:
    """Sales over transactions per year and platform, a ratio of sums, 2 places."""
    return ops.avg_transaction_size(_clean(spark, folder))


AVG_TRANSACTION_SIZE_SQL = f"""WITH {_CLEAN_CTE},
a AS (SELECT calendar_year,
        sum(sales) FILTER (WHERE platform = 'Retail') AS rs, sum(transactions) FILTER (WHERE platform = 'Retail') AS rt,
        sum(sales) FILTER (WHERE platform = 'Shopify') AS ss, sum(transactions) FILTER (WHERE platform = 'Shopify') AS st
      FROM clean GROUP BY 1)
SELECT calendar_year, {_ratio('rs', 'rt')} AS retail_avg_transaction_size,
       {_ratio('ss', 'st')} AS shopify_avg_transaction_size FROM a
"""


def before_after_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Sales in the N weeks before and after each year's pivot date, within that calendar year."""
    return ops.before_after_impact(_clean(spark, folder))


def _ba_cols(n: int) -> str:
    b = f"sum(CASE WHEN week_date >= pv - {7 * n} AND week_date < pv THEN sales ELSE 0 END)"
    a = f"sum(CASE WHEN week_date > pv AND week_date <= pv + {7 * n} THEN sales ELSE 0 END)"
    return (f"{b}::BIGINT AS before_sales_{n}, {a}::BIGINT AS after_sales_{n}, ({a} - {b})::BIGINT AS change_{n}, "
            f"{_pct(f'({a} - {b})', b)} AS percentage_change_{n}")


BEFORE_AFTER_IMPACT_SQL = f"""WITH {_CLEAN_CTE},
p AS (SELECT * FROM (VALUES (2018, DATE '2018-06-15'), (2019, DATE '2019-06-15'), (2020, DATE '2020-06-15')) v(y, pv))
SELECT y::VARCHAR AS calendar_year, {_ba_cols(4)}, {_ba_cols(12)}
FROM clean JOIN p ON clean.calendar_year = p.y GROUP BY y
"""


def before_after_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Before/after sales around one pivot, broken down by each dimension in turn."""
    return ops.before_after_by_dimension(_clean(spark, folder))


def _dim_sql(dim: str) -> str:
    return (f"SELECT '{dim}' AS dimension, {dim}::VARCHAR AS value, "
            "sum(CASE WHEN week_date < DATE '2020-06-15' THEN sales ELSE 0 END) AS b, "
            "sum(CASE WHEN week_date > DATE '2020-06-15' THEN sales ELSE 0 END) AS a FROM w GROUP BY 1, 2")


BEFORE_AFTER_BY_DIMENSION_SQL = f"""WITH {_CLEAN_CTE},
w AS (SELECT * FROM clean WHERE (week_date >= DATE '2020-06-15' - 84 AND week_date < DATE '2020-06-15')
                             OR (week_date > DATE '2020-06-15' AND week_date <= DATE '2020-06-15' + 84)),
u AS ({_dim_sql('region')} UNION ALL {_dim_sql('platform')} UNION ALL {_dim_sql('age_band')}
      UNION ALL {_dim_sql('demographic')})
SELECT dimension, value, b::BIGINT AS before_sales, a::BIGINT AS after_sales, (a - b)::BIGINT AS change,
       {_pct('(a - b)', 'b')} AS percentage_change FROM u
"""


def refresh_weeks(store: TableStore, batch: DataFrame, batch_id: str | None = None,
                  read_back: bool = True) -> DataFrame | None:
    """Load a batch of raw weeks into the stored cleaned table, replacing only those weeks.

    Each batch is stored partitioned by its raw week text; for every week the
    newest committed copy wins, so untouched weeks are never rewritten and a
    batch replayed after a stop leaves the same table. A ``batch_id`` already
    committed is skipped outright. With ``read_back`` the refreshed table is
    returned (listing its newest week folders); a loader of many batches can
    skip that until the last one.
    """
    from pyspark.sql import functions as F

    name = "clean_weekly_sales_by_week"
    if batch_id is None or not store.has_tag(name, batch_id):
        keyed = ops.clean_weekly_sales(batch.withColumn("week_key", F.hex("week_date")), carry=["week_key"])
        store.write_partitions(name, keyed, "week_key", tag=batch_id)
    return store.read_partitions(name, ops.CLEAN_SCHEMA) if read_back else None


def weekly_sales_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report on the raw weekly table; failing rows go to a quarantine table."""
    weekly = read_table(spark, folder, "weekly_sales")
    warehouse(spark, folder).write("weekly_sales_quarantine", ops.weekly_sales_quarantine(weekly))
    return ops.weekly_sales_quality(weekly)


WEEKLY_SALES_QUALITY_SQL = r"""
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(week_date, '^\d{1,2}/\d{1,2}/\d{1,2}$') THEN
    TRY_CAST(printf('%04d-%02d-%02d',
      CASE WHEN split_part(week_date, '/', 3)::INT >= 70 THEN 1900 ELSE 2000 END + split_part(week_date, '/', 3)::INT,
      split_part(week_date, '/', 2)::INT, split_part(week_date, '/', 1)::INT) AS DATE) END AS d
  FROM weekly_sales),
c AS (
  SELECT count(*) FILTER (WHERE d IS NULL) AS unparsable_week_date,
         count(*) FILTER (WHERE d IS NOT NULL AND isodow(d) <> 1) AS not_monday,
         count(*) FILTER (WHERE segment IS NULL OR segment NOT IN ('C1','C2','C3','C4','F1','F2','F3','F4','null')) AS unknown_segment,
         count(*) FILTER (WHERE segment = 'null') AS null_segment_text,
         count(*) FILTER (WHERE transactions = 0) AS zero_transactions,
         count(*) AS total_rows
  FROM p),
r AS (SELECT coalesce(sum(n - 1), 0) AS repeated_row FROM (
        SELECT count(*) AS n FROM weekly_sales GROUP BY week_date, region, platform, segment, transactions, sales))
SELECT check_name, failing_rows::BIGINT AS failing_rows, total_rows::BIGINT AS total_rows FROM (
  SELECT 'unparsable_week_date' AS check_name, unparsable_week_date AS failing_rows, total_rows FROM c
  UNION ALL SELECT 'not_monday', not_monday, total_rows FROM c
  UNION ALL SELECT 'unknown_segment', unknown_segment, total_rows FROM c
  UNION ALL SELECT 'null_segment_text', null_segment_text, total_rows FROM c
  UNION ALL SELECT 'zero_transactions', zero_transactions, total_rows FROM c
  UNION ALL SELECT 'repeated_row', repeated_row, total_rows FROM c, r)
"""


def weekly_sales_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per region, platform and ISO week against the same week number a year earlier."""
    return ops.weekly_sales_yoy(_clean(spark, folder))


WEEKLY_SALES_YOY_SQL = f"""WITH {_CLEAN_CTE},
w AS (SELECT region, platform, isoyear(week_date)::INT AS iso_year, weekofyear(week_date)::INT AS week_number, sum(sales) AS sales
      FROM clean WHERE week_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT w.region, w.platform, w.iso_year, w.week_number, w.sales::BIGINT AS sales,
       p.sales::BIGINT AS prev_year_sales, {_pct('(w.sales - p.sales)', 'p.sales')} AS yoy_change_percentage
FROM w LEFT JOIN w p ON p.region IS NOT DISTINCT FROM w.region AND p.platform IS NOT DISTINCT FROM w.platform
  AND p.week_number = w.week_number AND p.iso_year = w.iso_year - 1
"""


def expected_sales_after_change(spark: SparkSession, folder: str) -> DataFrame:
    """What earlier sales let expect for the 12 weeks after 15 June 2020, beside actual sales."""
    return ops.expected_sales_after_change(_clean(spark, folder))
