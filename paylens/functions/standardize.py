"""Column expressions that standardize raw feed text.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and are evaluated once per row with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions import rules as R


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map_aliases(norm: Column, aliases: dict[str, tuple[str, ...]], default: Column) -> Column:
    expr = None
    for label, spellings in aliases.items():
        cond = norm.isin(*spellings)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(default)


def title_case(c: str | Column) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word
    and lower-case the rest ('navi-mumbai' -> 'Navi-mumbai')."""
    return F.initcap(F.trim(_col(c)))


def currency_text(c: str | Column) -> Column:
    """Currency text trimmed of spaces and upper-cased."""
    return F.upper(F.trim(_col(c)))


def currency_from_text(norm: str | Column) -> Column:
    """Map normalized currency text to a code; unknown values pass through."""
    norm = _col(norm)
    return _map_aliases(norm, R.CURRENCY_ALIASES, norm)


def currency_code(c: str | Column) -> Column:
    """Map currency text or symbol to a code; unknown values pass through
    trimmed and upper-cased, NULL stays NULL."""
    return currency_from_text(currency_text(c))


def customer_city(c: str | Column) -> Column:
    """Title-cased city; NULL becomes the unknown-city sentinel, blank stays blank."""
    return F.coalesce(title_case(c), F.lit(R.UNKNOWN_CITY))


def device_text(c: str | Column) -> Column:
    return title_case(c)


def device_from_text(norm: str | Column) -> Column:
    return _map_aliases(_col(norm), R.DEVICE_ALIASES, F.lit(R.UNKNOWN_DEVICE))


def device_type(c: str | Column) -> Column:
    """Map device text to Android / IOS / Website / USSD, else Unknown Device."""
    return device_from_text(device_text(c))


def method_text(c: str | Column) -> Column:
    """Method text with '_' and '-' as spaces, trimmed and title-cased."""
    return title_case(F.regexp_replace(_col(c), "[_-]", " "))


def method_from_text(norm: str | Column) -> Column:
    return _map_aliases(_col(norm), R.METHOD_ALIASES, F.lit(R.OTHER_METHOD))


def payment_method(c: str | Column) -> Column:
    """Map method text to one of five labels, else Other Method (NULL included)."""
    return method_from_text(method_text(c))


def transaction_status(c: str | Column) -> Column:
    """Title-cased status, open vocabulary; NULL becomes Unknown Status."""
    return F.coalesce(title_case(c), F.lit(R.UNKNOWN_STATUS))


def merchant_id(c: str | Column) -> Column:
    """Transaction merchant id, unchanged, with NULL as the unknown-merchant id."""
    return F.coalesce(_col(c), F.lit(R.UNKNOWN_MERCHANT))


def event_time_format(c: str | Column) -> Column:
    """Recognized format of a raw event-time text (untrimmed); first match wins."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(R.TS_MISSING))
        .when(c.rlike(R.TS_PREFIX_ISO), F.lit(R.TS_FORMAT_ISO))
        .when(c.rlike(R.TS_EXACT_DMY_SECONDS), F.lit(R.TS_FORMAT_DMY_SECONDS))
        .when(c.rlike(R.TS_EXACT_DMY_MINUTES), F.lit(R.TS_FORMAT_DMY_MINUTES))
        .otherwise(F.lit(R.TS_OTHER))
    )


def event_time(c: str | Column) -> Column:
    """Parse a mixed-format event time in the session zone (UTC). The text must
    be exactly one of the three formats and name a real date and time;
    anything else gives NULL.

    Day-first texts are put in ISO order, as a cast reads that several times
    faster than a parser with a pattern."""
    c = _col(c)
    day_first = F.concat(c.substr(7, 4), F.lit("-"), c.substr(4, 2), F.lit("-"), c.substr(1, 2), c.substr(11, 9))
    return F.when(c.rlike(R.TS_EXACT_ISO), c).when(c.rlike(R.TS_EXACT_DMY), day_first).try_cast("timestamp")


def amount_number(c: str | Column) -> Column:
    """The number in an amount text, or NULL when the text is not a plain
    decimal (NaN, INF, '1,250.00', '₹499', blank...)."""
    c = _col(c)
    return F.when(c.rlike(R.AMOUNT_NUMBER), c.try_cast("double"))


def is_valid_amount(number: Column) -> Column:
    """True when a parsed amount lies in (0, limit]; NULL counts as invalid."""
    return F.coalesce((number > 0) & (number <= R.AMOUNT_LIMIT), F.lit(False))


def amount_reject_reason(c: str | Column) -> Column:
    """Why an amount text fails validation, or NULL when it is valid."""
    c = _col(c)
    number = amount_number(c)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(number.isNull(), F.lit("not a number"))
        .when(number <= 0, F.lit("not positive"))
        .when(number > R.AMOUNT_LIMIT, F.lit("above limit"))
    )
