"""The standardization rules written as portable SQL text.

These build reference queries in plain SQL (DuckDB dialect) from the same rule
data as the Spark expressions, so an independent engine can check the Spark
results. Nothing in the Spark jobs uses them.
"""

from __future__ import annotations

from paylens.functions import rules as R

WHITESPACE = r"\s"


def quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def in_list(values) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def trim_spaces(x: str) -> str:
    return f"trim({x}, ' ')"


def title_case(x: str) -> str:
    """Trim spaces, lower-case, then upper-case the first letter of each
    space-separated word."""
    return (
        f"array_to_string(list_transform(string_split(lower({trim_spaces(x)}), ' '), "
        f"lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')"
    )


def _case_map(norm: str, aliases: dict[str, tuple[str, ...]], default: str) -> str:
    whens = " ".join(f"WHEN {norm} IN {in_list(v)} THEN {quote(k)}" for k, v in aliases.items())
    return f"CASE {whens} ELSE {default} END"


def currency_code(x: str) -> str:
    norm = f"upper({trim_spaces(x)})"
    return _case_map(norm, R.CURRENCY_ALIASES, norm)


def device_type(x: str) -> str:
    return _case_map(title_case(x), R.DEVICE_ALIASES, quote(R.UNKNOWN_DEVICE))


def payment_method(x: str) -> str:
    norm = title_case(f"regexp_replace({x}, '[_-]', ' ', 'g')")
    return _case_map(norm, R.METHOD_ALIASES, quote(R.OTHER_METHOD))


def customer_city(x: str) -> str:
    return f"coalesce({title_case(x)}, {quote(R.UNKNOWN_CITY)})"


def transaction_status(x: str) -> str:
    return f"coalesce({title_case(x)}, {quote(R.UNKNOWN_STATUS)})"


AMOUNT_FULL = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def amount_number(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '{AMOUNT_FULL}') "
        f"THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


def event_time(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({x}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({x}, '%d-%m-%Y %H:%M:%S') "
        f"WHEN regexp_full_match({x}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({x}, '%d-%m-%Y %H:%M') END"
    )


def event_time_format(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN {quote(R.TS_MISSING)} "
        f"WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN {quote(R.TS_FORMAT_ISO)} "
        f"WHEN regexp_full_match({x}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN {quote(R.TS_FORMAT_DMY_SECONDS)} "
        f"WHEN regexp_full_match({x}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}') THEN {quote(R.TS_FORMAT_DMY_MINUTES)} "
        f"ELSE {quote(R.TS_OTHER)} END"
    )


def time_segment(hour: str) -> str:
    whens = " ".join(f"WHEN {hour} BETWEEN {a} AND {b} THEN {quote(s)}" for a, b, s in R.TIME_SEGMENTS)
    return f"CASE {whens} ELSE {quote(R.NIGHT)} END"


def amount_bucket(x: str) -> str:
    whens = " ".join(f"WHEN {x} <= {u} THEN {quote(s)}" for u, s in R.AMOUNT_BANDS)
    return f"CASE {whens} ELSE {quote(R.OVERFLOW_BUCKET)} END"


# Measures, matching paylens.functions.measures operation for operation.

def money(x: str, cond: str | None = None) -> str:
    value = f"CAST({x} AS DECIMAL(38,10))"
    if cond:
        value = f"CASE WHEN {cond} THEN {value} END"
    return f"CAST(coalesce(sum({value}), 0) AS DOUBLE)"


def mean(x: str = "amount") -> str:
    return f"(CAST(sum(CAST({x} AS DECIMAL(38,10))) AS DOUBLE) / NULLIF(count({x}), 0))"


def count_where(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


def pct(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF({den}, 0) * 100)"


def mode(x: str) -> str:
    return f"mode({x} ORDER BY {x})"


SUCCESS = f"transaction_status = {quote(R.SUCCESS)}"
FAILED = f"transaction_status = {quote(R.FAILED)}"
REFUNDED = f"transaction_status = {quote(R.REFUNDED)}"
GMV = money("amount", SUCCESS)
