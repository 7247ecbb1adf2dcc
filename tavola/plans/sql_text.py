"""Fragments of DuckDB SQL shared by the reference queries of the plans.

The reference queries restate each report in plain SQL so tests can check the
Spark plans against an independent engine. These helpers spell the exact tie
rules of ``tavola.functions.numbers`` in SQL.
"""

from __future__ import annotations


def round_ratio_sql(num: str, den: str, places: int = 0, *, half_even: bool = False) -> str:
    """SQL for ``num / den`` rounded to ``places`` with an exact tie rule (integral operands)."""
    scale = 10**places
    a = f"abs(CAST({num} AS HUGEINT) * {scale})"
    b = f"abs(CAST(NULLIF({den}, 0) AS HUGEINT))"
    q = f"({a} // {b})"
    r = f"({a} % {b})"
    if half_even:
        up = f"(2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1))"
    else:
        up = f"(2 * {r} >= {b})"
    magnitude = f"({q} + CASE WHEN {up} THEN 1 ELSE 0 END)"
    signed = f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -{magnitude} ELSE {magnitude} END)"
    if places == 0:
        return f"CAST({signed} AS BIGINT)"
    return f"CAST({signed} AS DOUBLE) / {float(scale)}"


def whole_minutes_sql(start: str, end: str) -> str:
    """Whole minutes from start to end, truncated toward zero."""
    us = f"(epoch_us({end}) - epoch_us({start}))"
    return f"CAST(sign({us}) * (abs({us}) // 60000000) AS BIGINT)"


def hundredths_sql(col: str) -> str:
    return f"CAST({col} * 100 AS BIGINT)"


def id_list_sql(col: str) -> str:
    """Whole-number tokens of a comma list as a list of integers (NULL stays NULL)."""
    tokens = f"list_transform(string_split({col}, ','), lambda t: regexp_replace(t, '^\\s+|\\s+$', '', 'g'))"
    numeric = f"list_filter({tokens}, lambda t: regexp_full_match(t, '[0-9]+'))"
    return f"list_filter(list_transform({numeric}, lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL)"
