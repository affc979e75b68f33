"""Column expressions shared by every report.

The measures are defined once here and reused by the order-grain, monthly,
lifetime and craftsman reports, so the grains cannot drift apart. All of them
are built-in expressions: they stay inside whole-stage code generation, and
every aggregate (the exact median included) combines partially on the map side
before the shuffle, so a customer holding a large share of all orders never
lands in one task as raw rows.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from atelier.schemas import FEE, SUM_PRICE

# Platform fee: 10% of what the customer paid, kept exact in decimal.
FEE_RATE = Decimal("0.1")

# Order statuses of the marketplace, compared exactly (case and blanks matter).
STATUS_CREATED = "created"
STATUS_IN_PROGRESS = "in progress"
STATUS_DELIVERY = "delivery"
STATUS_DONE = "done"
CANONICAL_STATUSES = [STATUS_CREATED, STATUS_IN_PROGRESS, STATUS_DELIVERY, STATUS_DONE]
OPEN_STATUSES = [STATUS_CREATED, STATUS_IN_PROGRESS, STATUS_DELIVERY]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(day: str | Column) -> Column:
    """First day of the date's month: a compact grouping key for monthly reports."""
    return F.trunc(_col(day), "month")


def format_month(day: str | Column) -> Column:
    """Year and month as text, e.g. ``2022-03`` (``MM`` is month; ``mm`` would be minutes)."""
    return F.date_format(_col(day), "yyyy-MM")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``; NULL when either date is NULL."""
    return F.datediff(_col(end), _col(start)).cast("bigint")


def completion_days() -> Column:
    return days_between("order_created_date", "order_completion_date")


def platform_fee(amount: str | Column, rate: Decimal = FEE_RATE) -> Column:
    """``amount * rate`` in exact decimal arithmetic (a float literal would make it a double)."""
    return (_col(amount).cast(SUM_PRICE) * F.lit(rate)).cast(FEE)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def median_of(values: str | Column) -> Column:
    """Exact interpolated median; NULLs are skipped and an empty input gives NULL.

    Spark's ``percentile`` keeps a map of distinct values to counts per group,
    which merges across partitions; day counts have few distinct values, so the
    state stays small even for a very large group.
    """
    return F.percentile(_col(values), F.lit(0.5))


def count_where(condition: Column) -> Column:
    """Rows where the condition is true; NULL conditions count as false."""
    return F.count_if(condition)


ORDER_SUMS = ["n", "price_sum", "n_priced", "n_in_progress", "n_delivery", "n_done", "n_not_done"]


def order_sums(sold: Column, price: str = "product_price", status: str = "order_status") -> list[Column]:
    """What one order adds to the ``ORDER_SUMS`` that reports are made from, if ``sold``; otherwise nothing."""
    status_col, price_col = F.col(status), F.col(price)

    def one(condition: Column) -> Column:
        return F.when(sold & condition, F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    sums = [
        one(F.lit(True)), price_col.cast(SUM_PRICE), one(price_col.isNotNull()),
        *[one(status_col == F.lit(s)) for s in (STATUS_IN_PROGRESS, STATUS_DELIVERY, STATUS_DONE)],
        one(status_col != F.lit(STATUS_DONE)),
    ]
    return [c.alias(name) for name, c in zip(ORDER_SUMS, sums)]


def report_measures(days: str = "days", rate: Decimal = FEE_RATE) -> list[Column]:
    """The ten report measures, in output order, over rows of :func:`order_sums`.

    A row stands for one order or for several with equal completion days; the
    exact median takes their number as the frequency of these days.
    """
    price_sum = F.sum("price_sum").cast(SUM_PRICE)
    n_orders = F.sum("n").cast("bigint")
    return [
        price_sum.alias("sum_paid"),
        platform_fee(price_sum, rate).alias("sum_got"),
        n_orders.alias("q_orders"),
        safe_ratio(price_sum, F.sum("n_priced")).alias("av_sum_per_order"),
        F.percentile(F.col(days), F.lit(0.5), F.col("n")).alias("median_days_complete_order"),
        n_orders.alias("count_order_created"),
        F.sum("n_in_progress").cast("bigint").alias("count_order_in_progress"),
        F.sum("n_delivery").cast("bigint").alias("count_order_delivery"),
        F.sum("n_done").cast("bigint").alias("count_order_done"),
        F.sum("n_not_done").cast("bigint").alias("count_order_not_done"),
    ]


def single_order_measures(
    price: str = "product_price",
    status: str = "order_status",
    days: str | Column = "days",
    rate: Decimal = FEE_RATE,
) -> list[Column]:
    """The report measures of one order without grouping (same values as a group of one)."""
    status_col = F.col(status)
    price_col = F.col(price)
    days_col = _col(days)

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    return [
        price_col.cast(SUM_PRICE).alias("sum_paid"),
        platform_fee(price_col, rate).alias("sum_got"),
        F.lit(1).cast("bigint").alias("q_orders"),
        price_col.cast("double").alias("av_sum_per_order"),
        days_col.cast("double").alias("median_days_complete_order"),
        F.lit(1).cast("bigint").alias("count_order_created"),
        flag(status_col == F.lit(STATUS_IN_PROGRESS)).alias("count_order_in_progress"),
        flag(status_col == F.lit(STATUS_DELIVERY)).alias("count_order_delivery"),
        flag(status_col == F.lit(STATUS_DONE)).alias("count_order_done"),
        flag(status_col != F.lit(STATUS_DONE)).alias("count_order_not_done"),
    ]


def latest_of(*columns: str | Column) -> Column:
    """Latest non-NULL value among the columns; a single column passes through."""
    cols = [_col(c) for c in columns]
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def timestamp_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal: wall-clock time, independent of any time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def current_time() -> datetime:
    """Now, in UTC like every load time, so that no change of clocks or place puts a load before an earlier one."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def date_literal(value: date | str) -> Column:
    return F.lit(value.isoformat() if isinstance(value, date) else str(value)).cast("date")
