"""Reusable aggregate measures of the marts and reports.

Money is summed as DECIMAL(38, 10) and turned back into a double at the end,
so totals are exact and do not depend on partitioning or task order. All
measures are algebraic or have bounded buffers, so Spark runs them as a
partial (map-side) plus final aggregate: a hot merchant or customer is
combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions import rules as R

MONEY = "decimal(38,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def n(c: str | Column = "transaction_id") -> Column:
    """Transaction count: non-NULL ids."""
    return F.count(_col(c))


def rows() -> Column:
    return F.count(F.lit(1))


def count_where(pred: Column) -> Column:
    """Rows where the predicate holds; a NULL predicate counts as false."""
    return F.count_if(F.coalesce(pred, F.lit(False)))


def money_sum(c: str | Column = "amount", pred: Column | None = None) -> Column:
    """Exact sum of an amount (optionally over rows matching pred); 0.0 when none."""
    value = _col(c).cast(MONEY)
    if pred is not None:
        value = F.when(pred, value)
    return F.coalesce(F.sum(value), F.lit(0).cast(MONEY)).cast("double")


def money_sum_or_null(c: str | Column = "amount") -> Column:
    """Exact sum of an amount; NULL when every value is NULL."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def mean(c: str | Column = "amount") -> Column:
    """Mean of an amount, from its exact sum; NULL when there is no value."""
    return F.try_divide(money_sum_or_null(c), F.count(_col(c)))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator, NULL when the denominator is 0."""
    return F.try_divide(numerator, denominator) * F.lit(100)


def status_is(label: str) -> Column:
    return F.col("transaction_status") == F.lit(label)


def gmv() -> Column:
    """Gross merchandise value: successful amounts only, refunds not netted."""
    return money_sum("amount", status_is(R.SUCCESS))


def uniq(c: str | Column) -> Column:
    """Exact distinct count, ignoring NULL."""
    return F.count_distinct(_col(c))


def most_frequent(c: str | Column) -> Column:
    """Most frequent non-NULL value; ties go to the smallest value."""
    return F.mode(_col(c), True)
