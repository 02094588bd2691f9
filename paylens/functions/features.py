"""Calendar, time-of-day and amount features of the gold fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions import rules as R


def time_segment(hour: Column) -> Column:
    """Morning 6-11, Afternoon 12-16, Evening 17-21, else (NULL too) Night."""
    expr = None
    for first, last, label in R.TIME_SEGMENTS:
        cond = hour.between(first, last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(R.NIGHT))


def is_peak(segment: Column) -> Column:
    """Peak hours are the morning and evening segments; never NULL."""
    return segment.isin(*R.PEAK_SEGMENTS)


def amount_bucket(amount: Column) -> Column:
    """Right-closed amount band label; above the last band (or NULL) overflows."""
    expr = None
    for upper, label in R.AMOUNT_BANDS:
        cond = amount <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(R.OVERFLOW_BUCKET))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Date parts of an event time, in gold order. The week is ISO while the
    year is the calendar year, so 2024-12-30 is week 1 of 2024."""
    hour = F.hour(ts)
    segment = time_segment(hour)
    return {
        "transaction_date": F.to_date(ts),
        "transaction_hour": hour,
        "transaction_day_name": F.date_format(ts, "EEEE"),
        "transaction_month": F.month(ts),
        "transaction_quarter": F.quarter(ts),
        "transaction_year": F.year(ts),
        "transaction_week_of_year": F.weekofyear(ts),
        "is_weekend": F.dayofweek(ts).isin(1, 7),
        "time_segment": segment,
        "is_peak_hour": is_peak(segment),
    }


def iso_day_of_week(date: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.pmod(F.dayofweek(date) + 5, F.lit(7)) + 1
