"""Column expressions shared by the jobs."""

from tavola.functions.numbers import round_ratio, to_hundredths
from tavola.functions.text import (
    blank_to_null,
    blank_to_null_trimmed,
    is_blank,
    list_entry_count,
    listed_numbers,
    parse_id_list,
    parse_km,
    parse_local_timestamp,
    parse_minutes,
    strip_space,
)
from tavola.functions.times import hms_text, week_number, week_start_monday, whole_minutes

__all__ = [
    "blank_to_null",
    "blank_to_null_trimmed",
    "hms_text",
    "is_blank",
    "list_entry_count",
    "listed_numbers",
    "parse_id_list",
    "parse_km",
    "parse_local_timestamp",
    "parse_minutes",
    "round_ratio",
    "strip_space",
    "to_hundredths",
    "week_number",
    "week_start_monday",
    "whole_minutes",
]
