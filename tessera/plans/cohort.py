"""Monthly first-order cohorts: sizes, activity, retention and revenue.

Input is any orders-shaped DataFrame with ``user_external_id``, ``order_date`` and
``total_amount``; users are compared exactly.  The window is half-open, [start, end).

Orders are reduced to one row per user and month before any join on the user, so a single
very active account (a wholesale buyer can hold a sizeable share of all orders) never
concentrates its orders in one task: map-side partial aggregation collapses it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER, DATE, AMOUNT = "user_external_id", "order_date", "total_amount"
REPORT_OFFSETS = 12


def _in_window(orders: DataFrame, start: str, end: str) -> DataFrame:
    d = F.col(DATE)
    return orders.filter((d >= F.lit(start).cast("timestamp_ntz"))
                         & (d < F.lit(end).cast("timestamp_ntz")))


def _month(c: Column) -> Column:
    return F.trunc(c, "month")


def _ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den in decimal arithmetic, rounded half up."""
    return F.round(num.cast("decimal(25,2)") / den.cast("decimal(20,0)"), scale)


def first_orders(orders: DataFrame) -> DataFrame:
    """Each ordering user with the time of their first order over all history."""
    return (orders.filter(F.col(USER).isNotNull())
            .groupBy(USER).agg(F.min(DATE).alias("first_order_date")))


def first_order_cohorts(orders: DataFrame) -> DataFrame:
    """Every ordering user with the month of their first order and that cohort's size."""
    firsts = first_orders(orders).withColumn("cohort_month", _month(F.col("first_order_date")))
    sizes = firsts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return firsts.join(sizes, "cohort_month").select(
        USER, "first_order_date", "cohort_month", "cohort_size")


def cohorts(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Users whose first order (over all history) falls inside the window, with its month."""
    firsts = first_orders(orders)
    return (_in_window(firsts.withColumnRenamed("first_order_date", DATE), start, end)
            .select(USER, _month(F.col(DATE)).alias("cohort_month")))


def cohort_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))


def _user_months(orders: DataFrame, start: str, end: str) -> DataFrame:
    """One row per user and calendar month with an order inside the window."""
    return (_in_window(orders, start, end)
            .groupBy(USER, _month(F.col(DATE)).alias("month"))
            .agg(F.count("*").alias("orders")))


def cohort_activity(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Active users per cohort and calendar-month offset inside the window."""
    members = cohorts(orders, start, end)
    active = _user_months(orders, start, end).join(members, USER)
    return (active.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
        .groupBy("cohort_month", "month_offset").agg(F.count("*").alias("active_users")))


def monthly_revenue(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Revenue of all users' orders per calendar month inside the window."""
    return (_in_window(orders, start, end)
            .groupBy(_month(F.col(DATE)).alias("month"))
            .agg(F.sum(AMOUNT).alias("revenue")))


def cohort_monthly_revenue(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Calendar-month revenue for months that are also cohort months, per cohort member."""
    sizes = cohort_sizes(cohorts(orders, start, end)).withColumnRenamed("cohort_month", "month")
    return monthly_revenue(orders, start, end).join(sizes, "month").select(
        "month", "revenue", "cohort_size",
        _ratio(F.col("revenue"), F.col("cohort_size")).cast("decimal(25,2)").alias("revenue_per_customer"))


def cohort_own_revenue(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Revenue each cohort's own members bring inside the window (any month)."""
    members = cohorts(orders, start, end)
    per_user = _in_window(orders, start, end).groupBy(USER).agg(F.sum(AMOUNT).alias("amount"))
    own = (per_user.join(members, USER).groupBy("cohort_month")
           .agg(F.sum("amount").cast("decimal(25,2)").alias("own_revenue")))
    return cohort_sizes(members).join(own, "cohort_month", "left").select(
        "cohort_month", "cohort_size", "own_revenue",
        _ratio(F.col("own_revenue"), F.col("cohort_size")).cast("decimal(25,2)").alias("own_revenue_per_customer"))


def cohort_retention_report(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Cohort sizes, retention percentages for offsets 0 to 11 (NULL when nobody ordered)
    and calendar-month revenue with its per-member share."""
    members = cohorts(orders, start, end)
    sizes = cohort_sizes(members)
    active = (_user_months(orders, start, end).join(members, USER)
              .select("cohort_month",
                      F.months_between("month", "cohort_month").cast("int").alias("k"))
              .filter(F.col("k") < REPORT_OFFSETS)
              .groupBy("cohort_month", "k").agg(F.count("*").alias("active")))
    pct = active.join(sizes, "cohort_month").select(
        "cohort_month", "k",
        F.round(F.col("active").cast("decimal(20,0)") * F.lit(100)
                / F.col("cohort_size").cast("decimal(20,0)"), 2)
        .cast("decimal(8,2)").alias("pct"))
    matrix = pct.groupBy("cohort_month").agg(*[
        F.max(F.when(F.col("k") == k, F.col("pct"))).alias(f"period_{k}_pct")
        for k in range(REPORT_OFFSETS)])
    revenue = monthly_revenue(orders, start, end).withColumnRenamed("month", "cohort_month")
    report = (sizes.join(matrix, "cohort_month", "left")
              .join(revenue, "cohort_month", "left"))
    return report.select(
        "cohort_month", "cohort_size",
        *[f"period_{k}_pct" for k in range(REPORT_OFFSETS)],
        F.col("revenue").cast("decimal(25,2)").alias("total_cohort_revenue"),
        _ratio(F.col("revenue"), F.col("cohort_size")).cast("decimal(25,2)")
        .alias("avg_revenue_per_customer"),
    )


def user_month_spine(orders: DataFrame, end_month: str) -> DataFrame:
    """One row per user and month from the month of their first order through
    ``end_month``, with that month's order count and amount (0 when none)."""
    end = F.lit(end_month).cast("date")
    firsts = first_orders(orders).select(USER, _month(F.col("first_order_date")).alias("first"))
    spine = firsts.filter(F.col("first") <= end).select(
        USER, "first",
        F.explode(F.sequence(F.col("first"), end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    monthly = (orders.filter(F.col(USER).isNotNull())
               .groupBy(USER, _month(F.col(DATE)).alias("month"))
               .agg(F.count("*").alias("orders"), F.sum(AMOUNT).alias("amount")))
    return spine.join(monthly, [USER, "month"], "left").select(
        USER, "month",
        F.months_between("month", "first").cast("int").alias("month_offset"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("amount", F.lit(0)).cast("decimal(25,2)").alias("amount"),
    )
