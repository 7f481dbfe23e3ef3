"""Weekly retail sales mart: cleaning, sales mix, and before/after impact.

The raw table holds weekly sub-totals with text dates ('2/3/20'), coded
segments and upper-case regions. ``clean_weekly_sales`` is the single place
where those are decoded; every report reads its output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.calendar import parse_day_month_year, weekday_name
from mercata.functions.numeric import exact_percent, exact_ratio
from mercata.operators.common import expand_copies

# Segment decoding: last character gives the age band, first the demographic.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN_SEGMENT_TEXT = "null"
UNKNOWN_LABEL = "unknown"
KNOWN_SEGMENTS = ("C1", "C2", "C3", "C4", "F1", "F2", "F3", "F4")

# The change was introduced on 15 June of each year.
PIVOTS = (dt.date(2018, 6, 15), dt.date(2019, 6, 15), dt.date(2020, 6, 15))
WINDOW_WEEKS = (4, 12)

CLEAN_COLUMNS = ("region", "platform", "week_date", "week_number", "day_of_week", "month_number",
                 "calendar_year", "segment", "age_band", "demographic", "transactions", "sales",
                 "avg_transaction")
CLEAN_SCHEMA = (
    "region string, platform string, week_date date, week_number int, day_of_week string, "
    "month_number int, calendar_year int, segment string, age_band string, demographic string, "
    "transactions bigint, sales bigint, avg_transaction decimal(22,2)"
)


def _decode(code: Column, table: dict[str, str]) -> Column:
    out = None
    for k, v in table.items():
        out = (F.when if out is None else out.when)(code == k, F.lit(v))
    return out


def age_band(segment: Column) -> Column:
    """Age band decoded from the segment's last character; 'unknown' for the text 'null'."""
    return F.when(segment == UNKNOWN_SEGMENT_TEXT, F.lit(UNKNOWN_LABEL)).otherwise(
        _decode(F.right(segment, F.lit(1)), AGE_BANDS))


def demographic(segment: Column) -> Column:
    """Demographic decoded from the segment's first character; 'unknown' for the text 'null'."""
    return F.when(segment == UNKNOWN_SEGMENT_TEXT, F.lit(UNKNOWN_LABEL)).otherwise(
        _decode(F.left(segment, F.lit(1)), DEMOGRAPHICS))


def clean_weekly_sales(weekly: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One cleaned row per raw row: parsed date, calendar parts, decoded segment, average ticket.

    Columns named in ``carry`` are passed through after the cleaned ones.
    """
    d = parse_day_month_year("week_date")
    seg = F.col("segment")
    avg = F.round(F.try_divide(F.col("sales").cast("decimal(20,0)"),
                               F.col("transactions").cast("decimal(20,0)")), 2)
    return weekly.select(
        "region", "platform",
        d.alias("week_date"),
        F.weekofyear(d).cast("int").alias("week_number"),
        weekday_name(d).alias("day_of_week"),
        F.month(d).cast("int").alias("month_number"),
        F.year(d).cast("int").alias("calendar_year"),
        "segment",
        age_band(seg).alias("age_band"),
        demographic(seg).alias("demographic"),
        "transactions", "sales",
        avg.cast("decimal(22,2)").alias("avg_transaction"),
        *carry,
    )


def week_date_day(clean: DataFrame) -> DataFrame:
    """Each cleaned row's week date and its day of the month."""
    return clean.select("week_date", F.dayofmonth("week_date").cast("int").alias("day_of_week"))


def missing_weeks(clean: DataFrame, last_week: int = 52) -> DataFrame:
    """Week numbers 1..last_week that no row has; empty if any row has an unknown week.

    The NULL rule follows SQL ``NOT IN``. Both inputs are bounded by the number
    of week numbers, so the anti join is small whatever the table size.
    """
    spark = clean.sparkSession
    present = clean.select("week_number").distinct()
    any_unknown = clean.select(F.count_if(F.col("week_number").isNull()) > 0).scalar()
    weeks = spark.range(1, last_week + 1).select(F.col("id").cast("int").alias("week_number"))
    return weeks.join(F.broadcast(present), "week_number", "left_anti").where(~any_unknown)


def transactions_by_year(clean: DataFrame) -> DataFrame:
    """Transactions per calendar year (unknown years form one group)."""
    return clean.groupBy("calendar_year").agg(F.sum("transactions").cast("bigint").alias("total_transactions"))


def sales_by_region_month(clean: DataFrame, by_year: bool = False) -> DataFrame:
    """Sales per region and month number, years merged (``by_year=True`` keeps years apart)."""
    keys = ["region", "calendar_year", "month_number"] if by_year else ["region", "month_number"]
    return clean.groupBy(*keys).agg(F.sum("sales").cast("bigint").alias("total_sales"))


def transactions_by_platform(clean: DataFrame) -> DataFrame:
    """Transactions per platform."""
    return clean.groupBy("platform").agg(F.sum("transactions").cast("bigint").alias("total_transactions"))


def _sum_where(cond: Column, value: str = "sales") -> Column:
    return F.sum(F.when(cond, F.col(value)).otherwise(0))


def platform_share(clean: DataFrame) -> DataFrame:
    """Percent of each month's sales made on Shopify and in Retail, 2 places."""
    p = F.col("platform")
    agg = clean.groupBy("calendar_year", "month_number").agg(
        _sum_where(p == "Shopify").alias("shopify"), _sum_where(p == "Retail").alias("retail"),
        F.sum("sales").alias("total"))
    return agg.select("calendar_year", "month_number",
                      exact_percent("shopify", "total").alias("shopify_sales_percentage"),
                      exact_percent("retail", "total").alias("retail_sales_percentage"))


def demographic_share(clean: DataFrame) -> DataFrame:
    """Percent of each year's sales from couples, families and unknown segments, 2 places."""
    d = F.col("demographic")
    agg = clean.where(F.col("calendar_year").isNotNull()).groupBy("calendar_year").agg(
        _sum_where(d == "Couples").alias("c"), _sum_where(d == "Families").alias("f"),
        _sum_where(d == UNKNOWN_LABEL).alias("u"), F.sum("sales").alias("total"))
    return agg.select("calendar_year",
                      exact_percent("c", "total").alias("couples_sales_percentage"),
                      exact_percent("f", "total").alias("families_sales_percentage"),
                      exact_percent("u", "total").alias("unknown_sales_percentage"))


def retail_segment_sales(clean: DataFrame) -> DataFrame:
    """Retail sales per age band and demographic over rows with a segment code."""
    known = clean.where(F.col("segment").isNotNull() & (F.col("segment") != UNKNOWN_SEGMENT_TEXT))
    return known.groupBy("age_band", "demographic").agg(
        _sum_where(F.col("platform") == "Retail").cast("bigint").alias("retail_sales"))


def avg_transaction_size(clean: DataFrame) -> DataFrame:
    """Sales over transactions per year and platform, a ratio of sums, 2 places."""
    p = F.col("platform")
    agg = clean.groupBy("calendar_year").agg(
        F.sum(F.when(p == "Retail", F.col("sales"))).alias("rs"),
        F.sum(F.when(p == "Retail", F.col("transactions"))).alias("rt"),
        F.sum(F.when(p == "Shopify", F.col("sales"))).alias("ss"),
        F.sum(F.when(p == "Shopify", F.col("transactions"))).alias("st"))
    return agg.select("calendar_year",
                      exact_ratio("rs", "rt").alias("retail_avg_transaction_size"),
                      exact_ratio("ss", "st").alias("shopify_avg_transaction_size"))


def _window_flags(pivot: Column, weeks: int, pivot_in_after: bool = False) -> tuple[Column, Column]:
    d = F.col("week_date")
    before = (d >= F.date_sub(pivot, 7 * weeks)) & (d < pivot)
    if pivot_in_after:
        after = (d >= pivot) & (d < F.date_add(pivot, 7 * weeks))
    else:
        after = (d > pivot) & (d <= F.date_add(pivot, 7 * weeks))
    return before, after


def before_after_impact(clean: DataFrame, pivots: Sequence[dt.date] = PIVOTS,
                        weeks: Sequence[int] = WINDOW_WEEKS, pivot_in_after: bool = False) -> DataFrame:
    """Sales in the N weeks before and after each year's pivot date, within that calendar year.

    A week dated on the pivot belongs to neither period, unless
    ``pivot_in_after`` makes the after period [pivot, pivot + N weeks). One scan
    and one conditional aggregate serve every pivot and window length.
    """
    pivot_of_year = F.create_map(*[x for p in pivots for x in (F.lit(p.year), F.lit(p))])
    rows = clean.where(F.col("calendar_year").isin(*[p.year for p in pivots])).withColumn(
        "pivot", F.element_at(pivot_of_year, F.col("calendar_year")))
    aggs, outs = [], []
    for n in weeks:
        before, after = _window_flags(F.col("pivot"), n, pivot_in_after)
        aggs += [_sum_where(before).alias(f"before_sales_{n}"), _sum_where(after).alias(f"after_sales_{n}")]
        change = F.col(f"after_sales_{n}") - F.col(f"before_sales_{n}")
        outs += [F.col(f"before_sales_{n}").cast("bigint").alias(f"before_sales_{n}"),
                 F.col(f"after_sales_{n}").cast("bigint").alias(f"after_sales_{n}"),
                 change.cast("bigint").alias(f"change_{n}"),
                 exact_percent(change, f"before_sales_{n}").alias(f"percentage_change_{n}")]
    agg = rows.groupBy("calendar_year").agg(*aggs)
    return agg.select(F.col("calendar_year").cast("string").alias("calendar_year"), *outs)


BEFORE_AFTER_DIMENSIONS = ("region", "platform", "age_band", "demographic")


def before_after_by_dimension(clean: DataFrame, pivot: dt.date = dt.date(2020, 6, 15), weeks: int = 12,
                              dimensions: Sequence[str] = BEFORE_AFTER_DIMENSIONS) -> DataFrame:
    """Before/after sales around one pivot, broken down by each dimension in turn.

    Rows are first reduced to one per combination of all dimensions, then each
    combination is fanned out to one row per dimension and reduced again.
    """
    before, after = _window_flags(F.lit(pivot), weeks)
    combos = clean.where(before | after).groupBy(*dimensions).agg(
        _sum_where(before).alias("before_sales"), _sum_where(after).alias("after_sales"))
    fanned = combos.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                            for d in dimensions])).alias("dv"),
        "before_sales", "after_sales")
    agg = fanned.groupBy(F.col("dv.dimension").alias("dimension"), F.col("dv.value").alias("value")).agg(
        F.sum("before_sales").alias("before_sales"), F.sum("after_sales").alias("after_sales"))
    change = F.col("after_sales") - F.col("before_sales")
    return agg.select("dimension", "value", F.col("before_sales").cast("bigint"),
                      F.col("after_sales").cast("bigint"), change.cast("bigint").alias("change"),
                      exact_percent(change, "before_sales").alias("percentage_change"))


# ---- data quality ------------------------------------------------------------------

RAW_COLUMNS = ("week_date", "region", "platform", "segment", "transactions", "sales")
QUALITY_CHECKS = ("unparsable_week_date", "not_monday", "unknown_segment", "null_segment_text",
                  "zero_transactions", "repeated_row")


def _check_flags() -> dict[str, Column]:
    d = parse_day_month_year("week_date")
    seg = F.col("segment")
    return {
        "unparsable_week_date": d.isNull(),
        "not_monday": d.isNotNull() & (F.dayofweek(d) != 2),
        "unknown_segment": seg.isNull() | ~seg.isin(*KNOWN_SEGMENTS, UNKNOWN_SEGMENT_TEXT),
        "null_segment_text": F.coalesce(seg == UNKNOWN_SEGMENT_TEXT, F.lit(False)),
        "zero_transactions": F.coalesce(F.col("transactions") == 0, F.lit(False)),
    }


def _distinct_with_copies(weekly: DataFrame) -> DataFrame:
    flags = _check_flags()
    return weekly.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).select(
        *RAW_COLUMNS, "copies", *[v.alias(k) for k, v in flags.items()])


def weekly_sales_quality(weekly: DataFrame) -> DataFrame:
    """Rows failing each check (all six checks always listed) and the table's row count.

    Identical rows are collapsed with a count first, so each check is a sum over
    distinct rows and repeated rows cost one partial aggregate per task.
    """
    rows = _distinct_with_copies(weekly)
    sums = [F.sum(F.when(F.col(k), F.col("copies")).otherwise(0)).alias(k) for k in QUALITY_CHECKS[:-1]]
    one = rows.agg(*sums, F.sum(F.col("copies") - 1).alias("repeated_row"),
                   F.sum("copies").alias("total_rows"))
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("check_name"),
                                           F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("failing_rows"))
                                  for k in QUALITY_CHECKS]))
    return one.select(stacked.alias("c"), F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows")) \
        .select("c.check_name", "c.failing_rows", "total_rows")


def weekly_sales_quarantine(weekly: DataFrame) -> DataFrame:
    """Every failing raw row with the check it fails; a repeated row's extra copies fail 'repeated_row'."""
    rows = _distinct_with_copies(weekly)
    per_check = F.array(*[F.when(F.col(k), F.struct(F.lit(k).alias("check_name"),
                                                    F.col("copies").alias("n")))
                          for k in QUALITY_CHECKS[:-1]],
                        F.when(F.col("copies") > 1, F.struct(F.lit("repeated_row").alias("check_name"),
                                                            (F.col("copies") - 1).alias("n"))))
    failing = rows.select(*RAW_COLUMNS, F.explode(F.filter(per_check, lambda x: x.isNotNull())).alias("f"))
    flat = failing.select(F.col("f.check_name").alias("check_name"), *RAW_COLUMNS, F.col("f.n").alias("__n"))
    return expand_copies(flat, "__n").drop("__n")


def weekly_sales_yoy(clean: DataFrame) -> DataFrame:
    """Sales per region, platform and ISO week against the same week number a year earlier.

    ``iso_year`` is the year that the week's Thursday is in, so a week that
    begins in December can be the first of the next year. Both sides are the
    small weekly aggregate, joined on (region, platform, week, year - 1).
    """
    thursday = F.date_add(F.date_trunc("week", "week_date").cast("date"), 3)
    weekly = clean.where(F.col("week_date").isNotNull()).groupBy(
        "region", "platform", F.year(thursday).alias("iso_year"), F.weekofyear("week_date").alias("week_number")).agg(F.sum("sales").alias("sales"))
    cur = weekly.alias("cur")
    prev = weekly.select(*[F.col(k).alias(f"p_{k}") for k in ("region", "platform", "week_number")],
                         (F.col("iso_year") + 1).alias("p_iso_year"),
                         F.col("sales").alias("prev_year_sales"))
    keys = ["region", "platform", "iso_year", "week_number"]
    on = [cur[k].eqNullSafe(prev[f"p_{k}"]) for k in keys]
    out = cur.join(prev, on, "left").select(
        *[cur[k] for k in keys], cur["sales"].cast("bigint").alias("sales"),
        prev["prev_year_sales"].cast("bigint").alias("prev_year_sales"))
    return out.withColumn("yoy_change_percentage",
                          exact_percent(F.col("sales") - F.col("prev_year_sales"), "prev_year_sales"))


# ---- expected sales ----------------------------------------------------------------

FORECAST_DAYS = 84
YEAR_DAYS = 364  # 52 weeks: the same weekday
SEASON_DAYS = 28
LEVEL_DAYS = 182


def _median(values: Column) -> Column:
    """The middle of an array of numbers; NULL for an empty one."""
    ranked, n = F.array_sort(values), F.size(values)
    middle = (F.get(ranked, F.floor((n - 1) / 2).cast("int")) + F.get(ranked, F.floor(n / 2).cast("int"))) / 2
    return F.when(n > 0, middle)


def expected_sales_after_change(clean: DataFrame, pivot: dt.date = PIVOTS[-1], days: int = FORECAST_DAYS) -> DataFrame:
    """What each region and platform would have sold in the weeks after ``pivot``, learnt from the weeks before it.

    The forecast is the mean of two medians: of the weeks around the same date in
    the two years before (the season), and of the last half year (the level).
    Medians keep single outstanding weeks from moving it. Where one of the two has
    no weeks the other stands alone; without any history nothing is expected.

    Sales are summed by week first, so each pair has one row with at most one
    entry for each week, and its forecasts are made in place.
    """
    weekly = clean.groupBy("region", "platform", "week_date").agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("sales"))
    week = F.when(F.col("week_date").isNotNull(), F.struct("week_date", "sales"))
    pairs = weekly.groupBy("region", "platform").agg(F.map_from_entries(F.collect_list(week)).alias("sold"))
    weeks = weekly.select(F.array_sort(F.collect_set("week_date"))).scalar()
    change = F.lit(pivot)

    known = pairs.withColumn("weeks", weeks).withColumns({
        "before": F.filter("weeks", lambda w: w < change),
        "week_date": F.explode(F.filter("weeks", lambda w: (w > change) & (w <= F.date_add(change, days)))),
    })

    def sales(chosen: Column) -> Column:
        return F.transform(chosen, lambda w: F.coalesce(F.element_at("sold", w), F.lit(0)))

    def in_season(w: Column) -> Column:
        ago = [F.abs(F.datediff(F.date_sub("week_date", years * YEAR_DAYS), w)) <= SEASON_DAYS for years in (1, 2)]
        return ago[0] | ago[1]

    season = _median(sales(F.filter("before", in_season)))
    level = _median(sales(F.filter("before", lambda w: w >= F.date_sub(change, LEVEL_DAYS))))
    expected = (F.coalesce(season, level, F.lit(0)) + F.coalesce(level, season, F.lit(0))) / 2
    return known.select("region", "platform", "week_date", F.coalesce(F.element_at("sold", F.col("week_date")), F.lit(0)).alias("actual_sales"),
                        F.greatest(expected, F.lit(0)).cast("double").alias("expected_sales"))
