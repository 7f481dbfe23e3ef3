"""Streaming-service subscriptions: journeys, churn, upgrades, billing and growth.

The input is a plan change log: a row holds until the customer's next row, in
the order (start_date, plan_id). Repeated rows are separate events, so a
repeated row's next event is its twin.

Per-customer windows run over *distinct* (date, plan) keys with a copy count,
never over raw rows: a customer with an enormous log still has at most one key
per day and plan, so no task receives a hot customer's whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.numeric import exact_percent, exact_ratio
from mercata.operators.common import expand_copies

TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4
# The plan catalogue: id, name, monthly or annual price.
PLANS = (
    (0, "trial", "0.00"),
    (1, "basic monthly", "9.00"),
    (2, "pro monthly", "18.00"),
    (3, "pro annual", "180.00"),
    (4, "churn", None),
)
CATALOGUE_IDS = tuple(p[0] for p in PLANS)
AS_OF = dt.date(2020, 12, 31)
BILLING_YEAR = 2020
BUCKET_DAYS = 30

ORDER = ("start_date", "plan_id")
EVENT_KEY = ("customer_id", "start_date", "plan_id")


def catalogue_name(plan_id: str | Column = "plan_id") -> Column:
    """The catalogue name of a plan id (NULL for ids outside the catalogue), as a map literal."""
    plan_id = F.col(plan_id) if isinstance(plan_id, str) else plan_id
    names = F.create_map(*[x for i, n, _ in PLANS for x in (F.lit(i).cast("bigint"), F.lit(n))])
    return F.element_at(names, plan_id)


def event_keys(subs: DataFrame) -> DataFrame:
    """Distinct (customer, start_date, plan_id) events with their number of copies."""
    return subs.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("copies"))


def transitions(subs: DataFrame) -> DataFrame:
    """Every (event -> next event) step, weighted.

    Columns: customer_id, start_date, plan_id, first_start, next_start,
    next_plan, weight. Copies of one event step to each other (weight
    copies - 1, same date and plan); the last copy steps to the next distinct
    event (weight 1). ``first_start`` is the customer's earliest event. One
    shuffle by customer serves the lead, the earliest start and both kinds of
    step.
    """
    keys = event_keys(subs)
    w = Window.partitionBy("customer_id").orderBy(*ORDER)
    nxt = keys.select(*EVENT_KEY, "copies",
                      F.min("start_date").over(Window.partitionBy("customer_id")).alias("first_start"),
                      F.lead("start_date").over(w).alias("__lead_start"),
                      F.lead("plan_id").over(w).alias("__lead_plan"))
    step = F.explode(F.array(
        F.struct(F.col("start_date").alias("next_start"), F.col("plan_id").alias("next_plan"),
                 (F.col("copies") - 1).alias("weight")),
        F.struct(F.col("__lead_start").alias("next_start"), F.col("__lead_plan").alias("next_plan"),
                 F.lit(1).cast("bigint").alias("weight"))))
    return nxt.select(*EVENT_KEY, "first_start", step.alias("s")).select(
        *EVENT_KEY, "first_start", "s.next_start", "s.next_plan", "s.weight").where(
        (F.col("weight") > 0) & F.col("next_plan").isNotNull())


def _customers(subs: DataFrame) -> Column:
    return subs.select(F.count_distinct("customer_id")).scalar()


# ---- lifecycle -----------------------------------------------------------------

def customer_journeys(subs: DataFrame) -> DataFrame:
    """Each customer's catalogue-plan history numbered 1..n in (start_date, plan_id) order."""
    cols = ("customer_id", "start_date", "plan_id", "plan_name", "price")
    distinct = subs.where(F.col("plan_id").isin(*CATALOGUE_IDS)).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"))
    w = (Window.partitionBy("customer_id")
         .orderBy("start_date", "plan_id", F.col("plan_name").asc_nulls_last(), F.col("price").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = distinct.withColumn("__end", F.sum("copies").over(w))
    rows = expand_copies(ends, "copies", index="__i")
    return rows.select(
        "customer_id", (F.col("__end") - F.col("copies") + 1 + F.col("__i")).cast("bigint").alias("event_order"),
        "plan_id", "plan_name", "price", "start_date")


def total_customers(subs: DataFrame) -> DataFrame:
    """Number of distinct customers in the log."""
    return subs.agg(F.count_distinct("customer_id").alias("total_customers"))


def trial_starts_by_month(subs: DataFrame, by_year: bool = False) -> DataFrame:
    """Trial events per month number, years merged (``by_year=True`` keeps years apart)."""
    keys = [F.year("start_date").cast("int").alias("year")] if by_year else []
    return subs.where(F.col("plan_id") == TRIAL).groupBy(
        *keys, F.month("start_date").cast("int").alias("month")).agg(F.count(F.lit(1)).alias("count_of_trial_plans"))


def plan_events_after(subs: DataFrame, year: int = BILLING_YEAR) -> DataFrame:
    """Events per catalogue plan dated after ``year``, with the catalogue name."""
    after = subs.where((F.col("start_date") >= F.lit(dt.date(year + 1, 1, 1)))
                       & F.col("plan_id").isin(*CATALOGUE_IDS))
    counts = after.groupBy("plan_id").agg(F.count(F.lit(1)).alias("events_per_plan"))
    return counts.select("plan_id", catalogue_name().alias("plan_name"), "events_per_plan")


def _share(n: str | Column, d: str | Column, digits: int | None, as_percent: bool) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    return exact_ratio(n.cast("decimal(20,0)") * 100 if as_percent else n, d, digits)


def churn_rate(subs: DataFrame, as_percent: bool = False) -> DataFrame:
    """Churn events over distinct customers, rounded to one place.

    The share is a fraction (0.3 for 34%) unless ``as_percent`` is set.
    """
    return subs.agg(
        F.count_if(F.col("plan_id") == CHURN).alias("customer_churn_count"),
        F.count_distinct("customer_id").alias("__customers"),
    ).select("customer_churn_count",
             _share("customer_churn_count", "__customers", 1, as_percent).alias("percentage_cust_churned"))


def post_trial_churn(subs: DataFrame, as_percent: bool = False) -> DataFrame:
    """Trial events followed directly by churn, and their share of all customers (unrounded fraction)."""
    t = transitions(subs).where((F.col("plan_id") == TRIAL) & (F.col("next_plan") == CHURN))
    n = F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint")
    return t.agg(n.alias("count_cust_churn")).select(
        "count_cust_churn",
        _share("count_cust_churn", _customers(subs), None, as_percent).alias("percentage_cust_churn"))


def post_trial_plans(subs: DataFrame, as_percent: bool = False) -> DataFrame:
    """The plan that directly follows each trial event, counted, and as a share of all customers (2 places)."""
    t = transitions(subs).where(F.col("plan_id") == TRIAL)
    counts = t.groupBy(F.col("next_plan").alias("next_plan")).agg(F.sum("weight").cast("bigint").alias("next_plans"))
    return counts.select("next_plan", "next_plans",
                         _share("next_plans", _customers(subs), 2, as_percent).alias("percentage_of_customer_plans"))


def plan_snapshot(subs: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers on each catalogue plan at ``as_of``, as a percent of customers seen by then."""
    kept = subs.where(F.col("start_date") <= F.lit(as_of))
    current = kept.groupBy("customer_id").agg(F.max(F.struct(*ORDER)).alias("s")).select(
        "customer_id", F.col("s.plan_id").alias("plan_id"))
    seen = current.select(F.count(F.lit(1))).scalar()
    counts = current.where(F.col("plan_id").isin(*CATALOGUE_IDS)).groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("customer_count"))
    return counts.select("plan_id", catalogue_name().alias("plan_name"), "customer_count",
                         exact_percent("customer_count", seen).alias("percentage"))


def _in_period(c: str, period: tuple[dt.date, dt.date] | None) -> Column:
    if period is None:
        return F.lit(True)
    return F.col(c).between(F.lit(period[0]), F.lit(period[1]))


def annual_upgrades(subs: DataFrame, as_of: dt.date = AS_OF,
                    period: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Distinct customers with a step onto the annual plan dated on or before ``as_of``.

    ``period`` (first, last day) additionally bounds the date of the move.
    """
    t = transitions(subs).where((F.col("next_plan") == PRO_ANNUAL) & (F.col("next_start") <= F.lit(as_of))
                                & _in_period("next_start", period))
    return t.agg(F.count_distinct("customer_id").alias("customers"))


def _days_to_annual(subs: DataFrame) -> DataFrame:
    moves = transitions(subs).where(F.col("next_plan") == PRO_ANNUAL)
    return moves.select(F.datediff("next_start", "first_start").alias("days"), "weight")


def days_to_annual(subs: DataFrame) -> DataFrame:
    """Mean days from a customer's first event to each step onto the annual plan (unrounded)."""
    d = _days_to_annual(subs)
    return d.agg(exact_ratio(F.sum(F.col("days") * F.col("weight")), F.sum("weight"), None)
                 .alias("avg_days_to_annual"))


def days_to_annual_buckets(subs: DataFrame, width: int = BUCKET_DAYS, right_closed: bool = False) -> DataFrame:
    """Histogram of days to the annual plan; bucket g is labelled '{w*g+1}-{w*g+w} days'.

    By default g = floor(days / w), so day 30 lands in '31-60 days' as in the
    standard report; ``right_closed=True`` puts days 1..30 (and day 0) in '1-30 days'.
    """
    g = (F.greatest(F.ceil(F.col("days") / width) - 1, F.lit(0)) if right_closed
         else F.floor(F.col("days") / width))
    d = _days_to_annual(subs).withColumn("g", g)
    label = F.concat((F.col("g") * width + 1).cast("string"), F.lit("-"),
                     (F.col("g") * width + width).cast("string"), F.lit(" days"))
    return d.groupBy(label.alias("days")).agg(F.sum("weight").cast("bigint").alias("number_days"))


def downgrades(subs: DataFrame, as_of: dt.date = AS_OF,
               period: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Steps from pro monthly to basic monthly where the pro plan began by ``as_of``.

    ``period`` (first, last day) additionally bounds the date of the move itself.
    """
    t = transitions(subs).where((F.col("plan_id") == PRO_MONTHLY) & (F.col("next_plan") == BASIC_MONTHLY)
                                & (F.col("start_date") <= F.lit(as_of)) & _in_period("next_start", period))
    return t.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("customers_downgrade"))


def monthly_growth(subs: DataFrame) -> DataFrame:
    """Customers with any event per month and percent change on the previous month present.

    The lag runs over one row per month, so its single partition stays tiny.
    """
    per = subs.groupBy(F.year("start_date").cast("int").alias("year"),
                       F.month("start_date").cast("int").alias("month")).agg(
        F.count_distinct("customer_id").alias("current_month_customers"))
    prev = F.lag("current_month_customers").over(Window.orderBy("year", "month"))
    out = per.withColumn("prev_month_customers", prev)
    return out.withColumn("monthly_growth_rate", exact_percent(
        F.col("current_month_customers") - F.col("prev_month_customers"), "prev_month_customers"))


def approx_monthly_customers(subs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month from a HyperLogLog++ sketch (relative error ``rsd``)."""
    return subs.groupBy(F.year("start_date").cast("int").alias("year"),
                        F.month("start_date").cast("int").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


# Up to 2^14 customers of a month are counted exactly; beyond that the standard error is 0.8 %.
SKETCH_SIZE = 14
SKETCH_SCHEMA = "month_start date, customers binary"


def customer_sketches(subs: DataFrame) -> DataFrame:
    """One small sketch for each month of a batch of events, from which its distinct customers can be estimated."""
    return subs.where(F.col("start_date").isNotNull()).groupBy(F.trunc("start_date", "month").alias("month_start")).agg(
        F.theta_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"))


def customers_of_sketches(sketches: DataFrame) -> DataFrame:
    """Distinct customers per month over all batches whose sketches are given.

    The estimate does not depend on how the events were split into batches, nor
    on the order of these: merged sketches keep the same smallest hashes.
    """
    return sketches.groupBy("month_start").agg(
        F.theta_sketch_estimate(F.theta_union_agg("customers", F.lit(SKETCH_SIZE))).cast("bigint").alias("approx_customers"))


def journey_descriptions(subs: DataFrame) -> DataFrame:
    """A one-paragraph English description of each customer's journey.

    Built from per-customer aggregates (trial start, first paid plan, churn,
    number of changes, current plan), so its size does not grow with the log.
    """
    paid = F.col("plan_id").isin(BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)
    facts = subs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date"))).alias("trial_start"),
        F.min(F.when(paid, F.struct(*ORDER))).alias("first_paid"),
        F.min(F.when(F.col("plan_id") == CHURN, F.col("start_date"))).alias("churned"),
        F.max(F.struct(*ORDER)).alias("current"),
        F.count_distinct(F.when(paid, F.col("plan_id"))).alias("paid_plans"),
    )
    def name(plan: Column) -> Column:
        return F.coalesce(catalogue_name(plan), F.concat(F.lit("plan "), plan.cast("string")))

    def d(c: str) -> Column:
        return F.col(c).cast("string")

    trial = F.when(F.col("trial_start").isNotNull(),
                   F.concat(F.lit("Started a free trial on "), d("trial_start"), F.lit(".")))
    first = F.when(F.col("first_paid").isNotNull(), F.concat(
        F.lit("First paid plan: "), name(F.col("first_paid.plan_id")), F.lit(" from "), d("first_paid.start_date"),
        F.when(F.col("trial_start").isNotNull(), F.concat(
            F.lit(" ("), F.datediff("first_paid.start_date", "trial_start").cast("string"),
            F.lit(" days after the trial began)"))).otherwise(F.lit("")),
        F.lit(".")))
    never_paid = F.when(F.col("first_paid").isNull(), F.lit("Never paid for a plan."))
    tried = F.when(F.col("paid_plans") > 1, F.concat(
        F.lit("Tried "), F.col("paid_plans").cast("string"), F.lit(" paid plans.")))
    churn = F.when(F.col("churned").isNotNull(), F.concat(F.lit("Churned on "), d("churned"), F.lit(".")))
    now = F.concat(F.lit("Latest plan: "), name(F.col("current.plan_id")), F.lit(" since "),
                   d("current.start_date"), F.lit(" ("), F.col("events").cast("string"), F.lit(" events)."))
    return facts.select("customer_id", "events",
                        F.concat_ws(" ", trial, first, never_paid, tried, churn, now).alias("description"))


# ---- billing -------------------------------------------------------------------

PAYMENT_SCHEMA = ("customer_id bigint, plan_id bigint, plan_name string, payment_date date, "
                  "amount decimal(10,2), payment_order bigint")


def _rank_payments(payments: DataFrame, order: tuple[str, ...], weight: str | None = None) -> DataFrame:
    """``rank()`` of payments within the customer by ``order``, ties sharing a rank.

    ``weight`` names a column counting identical copies of a row; copies are
    ranked as one row of that weight and expanded afterwards. The rank is the
    weight of all earlier payments plus one: a running sum with a range frame
    (peers included) minus the peers' own weight. Both windows are partitioned
    by the customer (and the order keys), which the input already is, so no
    shuffle or join-back is needed.
    """
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    upto = Window.partitionBy("customer_id").orderBy(*order).rangeBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    peers = Window.partitionBy("customer_id", *order)
    rank = (F.sum(w).over(upto) - F.sum(w).over(peers) + 1).cast("bigint")
    ranked = payments.withColumn("payment_order", rank)
    if weight:
        ranked = expand_copies(ranked, weight)
    return ranked.select("customer_id", "plan_id", "plan_name", "payment_date", "amount", "payment_order")


def payment_schedule(subs: DataFrame, year: int = BILLING_YEAR) -> DataFrame:
    """Payments of ``year`` under the chained billing rules (monthly dates chained, no proration).

    A row's next date is the next row's start (a repeated row's next is its
    twin), capped at the year end. Each kept paid row bills first on the
    customer's earliest start of that plan, then a month later (chained, so
    Jan 31, Feb 29, Mar 29) while the last payment is more than a month before
    the next date; annual plans bill once.

    After one shuffle by customer every step runs in place: the earliest start
    per plan is a window over (customer, plan) on the same partitioning.
    """
    year_end = F.lit(dt.date(year, 12, 31))
    cols = ("customer_id", "start_date", "plan_id", "plan_name", "price")
    rows = subs.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy("customer_id").orderBy(
        "start_date", "plan_id", F.col("plan_name").asc_nulls_last(), F.col("price").asc_nulls_last())
    rows = rows.withColumn("__lead", F.lead("start_date").over(w))
    # copies - 1 twins step to the same date; the last copy steps to the next row
    steps = rows.select(*cols, F.explode(F.array(
        F.struct(F.col("start_date").alias("next_date"), (F.col("copies") - 1).alias("n")),
        F.struct(F.col("__lead").alias("next_date"), F.lit(1).cast("bigint").alias("n")))).alias("s")
    ).select(*cols, "s.next_date", "s.n").where(F.col("n") > 0)
    kept = steps.where(F.col("plan_name").isNotNull() & ~F.col("plan_name").isin("trial", "churn"))
    kept = kept.withColumn("next_date", F.when(F.col("next_date").isNull() | (F.col("next_date") > year_end),
                                               year_end).otherwise(F.col("next_date")))
    kept = kept.withColumn("first_date", F.min("start_date").over(Window.partitionBy("customer_id", "plan_id")))
    stop = F.add_months(F.col("next_date"), -1)
    steps_max = F.greatest(F.lit(0), F.ceil(F.months_between(F.col("next_date"), F.col("first_date"))) + 1)
    dates = F.aggregate(
        F.sequence(F.lit(0), steps_max.cast("int")),
        F.array(F.col("first_date")),
        lambda acc, _: F.when((F.element_at(acc, -1) < stop) & (F.col("plan_id") != PRO_ANNUAL),
                              F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), 1)))).otherwise(acc))
    payments = kept.select(
        "customer_id", "plan_id", "plan_name", F.col("price").alias("amount"), "n",
        F.explode(dates).alias("payment_date"),
    ).where(F.year("payment_date") == year)
    return _rank_payments(payments, ("payment_date",), weight="n")


def payment_schedule_anchored(subs: DataFrame, year: int = BILLING_YEAR) -> DataFrame:
    """Payments of ``year`` on each period's own start plus whole months (or years), clamped.

    Identical rows count once. A paid period ends at the next row's start;
    payments fall strictly before that end and on or before the year end.
    """
    year_end = F.lit(dt.date(year, 12, 31))
    cols = ("customer_id", "start_date", "plan_id", "plan_name", "price")
    rows = subs.select(*cols).distinct()
    w = Window.partitionBy("customer_id").orderBy(
        "start_date", "plan_id", F.col("plan_name").asc_nulls_last(), F.col("price").asc_nulls_last())
    periods = rows.withColumn("period_end", F.lead("start_date").over(w)).where(
        F.col("plan_id").isin(BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL))
    step = F.when(F.col("plan_id") == PRO_ANNUAL, 12).otherwise(1)
    bound = F.least(F.coalesce(F.col("period_end"), year_end), year_end)
    k_max = F.greatest(F.lit(0), F.floor(F.months_between(bound, F.col("start_date")) / step).cast("int") + 1)
    dates = F.transform(F.sequence(F.lit(0), k_max),
                        lambda k: F.add_months(F.col("start_date"), k * step))
    pay = periods.select("customer_id", "plan_id", "plan_name", F.col("price").alias("amount"), "period_end",
                         F.explode(dates).alias("payment_date"))
    pay = pay.where((F.col("payment_date") <= year_end) & (F.year("payment_date") == year)
                    & (F.col("period_end").isNull() | (F.col("payment_date") < F.col("period_end"))))
    return _rank_payments(pay.drop("period_end"), ("payment_date", "plan_id"))


def monthly_payment_revenue(payments: DataFrame) -> DataFrame:
    """Payments, paying customers and revenue per month and plan of a payments table."""
    per = payments.groupBy(F.trunc("payment_date", "month").alias("month_start"), "plan_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("customer_id").alias("paying_customers"),
        F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    return per.select("month_start", "plan_id", catalogue_name().alias("plan_name"), "payments",
                      "paying_customers", "revenue")


# ---- maintained current-plan table ------------------------------------------------

CURRENT_PLAN_SCHEMA = ("customer_id bigint, plan_id bigint, plan_name string, price decimal(10,2), "
                       "since date, events_seen bigint")


def current_plan_state(events: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Reduce subscription events to one row per customer: latest event and events seen."""
    latest = F.max(F.struct("start_date", "plan_id", "plan_name", "price"))
    return events.groupBy(*extra_keys, "customer_id").agg(
        latest.alias("s"), F.count(F.lit(1)).alias("events_seen")).select(
        *extra_keys, "customer_id", F.col("s.plan_id").alias("plan_id"), F.col("s.plan_name").alias("plan_name"),
        F.col("s.price").alias("price"), F.col("s.start_date").alias("since"), "events_seen")


def merge_current_plans(current: DataFrame, batch: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Merge a batch of events into the current-plan table (order and split independent).

    Both sides are reduced per customer and combined with associative
    operations (latest by (since, plan_id, name, price); counts added), so an
    older event never overwrites a newer one. ``extra_keys`` are carried
    through and grouped on (for a bucket column derived from customer_id).
    """
    incoming = current_plan_state(batch, extra_keys)
    both = current.unionByName(incoming)
    latest = F.max(F.struct("since", "plan_id", "plan_name", "price"))
    return both.groupBy(*extra_keys, "customer_id").agg(
        latest.alias("s"), F.sum("events_seen").alias("events_seen")).select(
        *extra_keys, "customer_id", F.col("s.plan_id").alias("plan_id"), F.col("s.plan_name").alias("plan_name"),
        F.col("s.price").alias("price"), F.col("s.since").alias("since"),
        F.col("events_seen").cast("bigint").alias("events_seen"))


def plan_tenure(subs: DataFrame) -> DataFrame:
    """Days customers stay on each paid plan before their next event, per plan.

    Identical rows count once. A period is a distinct (customer, start_date,
    plan) event on a paid plan; it closes at the customer's next distinct event.
    Open periods (no later event) are counted apart and have no length.
    """
    keys = event_keys(subs)
    w = Window.partitionBy("customer_id").orderBy(*ORDER)
    periods = keys.select("plan_id", F.datediff(F.lead("start_date").over(w), "start_date").alias("days")).where(
        F.col("plan_id").isin(BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL))
    return periods.groupBy("plan_id").agg(
        F.count("days").alias("closed_periods"), F.count_if(F.col("days").isNull()).alias("open_periods"),
        exact_ratio(F.sum("days"), F.count("days")).alias("avg_days"),
        F.percentile("days", 0.5).alias("median_days"),
    ).select("plan_id", catalogue_name().alias("plan_name"), "closed_periods", "open_periods", "avg_days",
             "median_days")


def trial_conversion_by_month(subs: DataFrame) -> DataFrame:
    """Per month of trial start, where trials lead: next plan (NULL when none yet), count and percent.

    Every trial event counts (repeated rows are separate events, so a repeated
    trial's next event is its twin); percent is of the month's trial events.
    """
    trials = event_keys(subs).where(F.col("plan_id") == TRIAL)
    w = Window.partitionBy("customer_id").orderBy(*ORDER)
    keys = event_keys(subs).select(*EVENT_KEY, "copies", F.lead("plan_id").over(w).alias("lead_plan"))
    trial_keys = keys.where(F.col("plan_id") == TRIAL)
    steps = trial_keys.select(
        F.trunc("start_date", "month").alias("trial_month"),
        F.explode(F.array(
            F.struct(F.lit(TRIAL).cast("bigint").alias("next_plan"), (F.col("copies") - 1).alias("n")),
            F.struct(F.col("lead_plan").alias("next_plan"), F.lit(1).cast("bigint").alias("n")))).alias("s")
    ).select("trial_month", "s.next_plan", "s.n").where(F.col("n") > 0)
    totals = trials.groupBy(F.trunc("start_date", "month").alias("trial_month")).agg(
        F.sum("copies").alias("trials"))
    moves = steps.groupBy("trial_month", "next_plan").agg(F.sum("n").cast("bigint").alias("moves"))
    return moves.join(totals, "trial_month").select(
        "trial_month", "next_plan", catalogue_name("next_plan").alias("next_plan_name"),
        F.col("trials").cast("bigint").alias("trials"), "moves",
        exact_percent("moves", "trials").alias("percentage"))


def recurring_revenue_movement(subs: DataFrame) -> DataFrame:
    """Per month, what changed the monthly value of all subscriptions: new, returning, upgraded, downgraded and lost.

    A customer's value can change only in months with an event, so each customer
    has one row for each of these months; the months in between follow from sums
    over time. Annual plans count a twelfth of their price each month.
    """
    price = F.coalesce("price", F.lit(0)).cast("decimal(20,2)")
    value = F.when(F.col("plan_id").isin(BASIC_MONTHLY, PRO_MONTHLY), price).when(
        F.col("plan_id") == PRO_ANNUAL, F.round(price / 12, 2)).otherwise(0).cast("decimal(20,2)")
    prices = subs.groupBy("plan_id").agg(F.max("price").alias("price"))
    month_ends = subs.groupBy("customer_id", F.trunc("start_date", "month").alias("month_start")).agg(
        F.max(F.struct("start_date", "plan_id")).alias("last")).select("customer_id", "month_start", F.col("last.plan_id").alias("plan_id"))
    values = month_ends.join(prices, "plan_id", "left").select("customer_id", "month_start", value.alias("value"))

    w = Window.partitionBy("customer_id").orderBy("month_start")
    before = F.coalesce(F.lag("value").over(w), F.lit(0))
    paid_before = F.coalesce(F.max("value").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) > 0
    change = values.select("month_start", "value", before.alias("before"), paid_before.alias("paid_before"))
    by = F.col("value") - F.col("before")
    started, ended = (F.col("before") == 0) & (by > 0), (F.col("value") == 0) & (by < 0)
    kinds = {
        "new_revenue": F.when(started & ~F.col("paid_before"), by), "returning": F.when(started & F.col("paid_before"), by),
        "upgraded": F.when(~started & (by > 0), by), "downgraded": F.when(~ended & (by < 0), -by), "lost": F.when(ended, -by),
    }
    moved = change.groupBy("month_start").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)").alias(k) for k, c in kinds.items()])

    # one row for each calendar month from here on
    months = subs.agg(F.trunc(F.min("start_date"), "month").alias("first"), F.trunc(F.max("start_date"), "month").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    rows = months.join(moved, "month_start", "left").na.fill(0, list(kinds))
    net = F.col("new_revenue") + F.col("returning") + F.col("upgraded") - F.col("downgraded") - F.col("lost")
    closing = F.sum(net).over(Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("closing", closing).select(
        "month_start", (F.col("closing") - net).cast("decimal(20,2)").alias("opening"), *kinds, F.col("closing").cast("decimal(20,2)"))


def customer_cohort_retention(subs: DataFrame, months: tuple[int, ...] = (1, 3, 6)) -> DataFrame:
    """Percent of each month's trial customers on a paid plan so many months after their own trial began.

    All check dates of a customer are answered in one pass over their events. A
    share is NULL while the month that it looks at has not ended in the log.
    """
    keys = subs.select(*EVENT_KEY).distinct()
    trial = F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date"))).over(Window.partitionBy("customer_id"))
    events = keys.withColumn("trial_start", trial).where(F.col("trial_start").isNotNull())
    plans = [F.max(F.when(F.col("start_date") <= F.add_months("trial_start", n), F.struct("start_date", "plan_id"))).alias(f"at_{n}")
             for n in months]
    customers = events.groupBy("customer_id").agg(F.trunc(F.first("trial_start"), "month").alias("cohort_month"), *plans)
    paying = [F.count_if(F.col(f"at_{n}.plan_id").isin(BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)).alias(f"paying_{n}") for n in months]
    latest = subs.select(F.max("start_date")).scalar()
    cohorts = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("trial_customers"), *paying)
    return cohorts.select("cohort_month", "trial_customers", *[
        F.when(F.last_day(F.add_months("cohort_month", n)) <= latest, exact_percent(f"paying_{n}", "trial_customers")).alias(f"retained_pct_{n}")
        for n in months])


def plan_survival(subs: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per paid plan: the share of periods that last longer than so many days.

    A period runs from an event to the customer's next one. Periods that are
    still open at the latest date of the log count as at risk up to their length
    so far, which a mean over closed periods would leave out. One row for each
    length at which a period ended.
    """
    latest = subs.select(F.max("start_date")).scalar()
    w = Window.partitionBy("customer_id").orderBy(*ORDER)
    periods = subs.select(*EVENT_KEY).distinct().withColumn("next_start", F.lead("start_date").over(w)).where(
        F.col("plan_id").isin(BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL))
    lengths = periods.groupBy("plan_id", F.datediff(F.coalesce("next_start", latest), "start_date").alias("days")).agg(
        F.count("next_start").alias("ended"), F.count_if(F.col("next_start").isNull()).alias("still_open"))
    # at most one row for each plan and number of days
    by_days = Window.partitionBy("plan_id").orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum(F.col("ended") + F.col("still_open")).over(
        by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    lasting = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.withColumn("survival", lasting).where("ended > 0").select(
        "plan_id", catalogue_name().alias("plan_name"), "days", "at_risk", "ended", "survival")
