"""Text cleaning expressions for the raw feeds.

The feeds spell "nothing" three ways: NULL, an empty string and the text
``null``. Id lists are topping ids separated by commas, usually with a space.
Measures carry units in several spellings (``13.4km``, ``13.4 km``, ``25 mins``).
All of it is handled with built-in expressions so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, as Java regular expressions see it.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


# One anchored pattern per check: a blank spelling is optional white space,
# optionally the word null (any case), then optional white space.
_BLANK = r"(?i)^\s*(null)?\s*$"


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or ``null`` text (trimmed, case ignored)."""
    c = _col(c)
    return c.isNull() | c.rlike(_BLANK)


def blank_to_null(c: Column | str) -> Column:
    """NULL for the three blank spellings; any other value unchanged."""
    c = _col(c)
    return F.when(~c.rlike(_BLANK), c)


def blank_to_null_trimmed(c: Column | str) -> Column:
    """NULL for the three blank spellings; otherwise the trimmed text."""
    c = _col(c)
    return F.when(~c.rlike(_BLANK), strip_space(c))


def list_tokens(c: Column | str) -> Column:
    """Split a comma list into trimmed tokens; NULL stays NULL."""
    return F.transform(F.split(_col(c), ","), lambda t: strip_space(t))


def listed_numbers(c: Column | str) -> Column:
    """Whole-number tokens of a comma list as ``array<int>``; NULL entries stand for numbers too large for an int."""
    numeric = F.filter(list_tokens(c), lambda t: t.rlike(r"^[0-9]+$"))
    return F.transform(numeric, lambda t: t.try_cast("int"))


def parse_id_list(c: Column | str) -> Column:
    """Whole-number tokens of a comma list as ``array<int>``, in list order.

    Tokens are trimmed; tokens that are not whole numbers are skipped, as are
    numbers too large for an int. Repeats are kept. NULL gives NULL.
    """
    return F.filter(listed_numbers(c), lambda x: x.isNotNull())


def unparsed_list_tokens(c: Column | str) -> Column:
    """Number of tokens of a comma list that are not whole numbers."""
    return F.size(F.filter(list_tokens(c), lambda t: ~t.rlike(r"^[0-9]+$")))


def list_entry_count(c: Column | str) -> Column:
    """Number of comma-separated entries, repeats and unknown ids included; 0 for NULL."""
    return F.coalesce(F.size(F.split(_col(c), ",")), F.lit(0))


def parse_km(c: Column | str) -> Column:
    """Kilometres as decimal(9,2) from ``13.4``, ``13.4km``, ``13.4 km`` and the like.

    Blank spellings and text that is not a number with an optional ``km`` give NULL.
    """
    number = F.regexp_extract(_col(c), r"(?i)^\s*([0-9]+(?:\.[0-9]+)?)\s*(?:km)?\s*$", 1)
    return number.try_cast("decimal(9,2)")


def parse_minutes(c: Column | str) -> Column:
    """Whole minutes as int from ``25``, ``25 mins``, ``25minutes`` and the like.

    The leading whole number counts, whatever unit follows it (``25 mins.``);
    a fraction is cut off. Blank spellings and other text give NULL.
    """
    number = F.regexp_extract(_col(c), r"^\s*([0-9]+)(?:\.[0-9]+)?(?![.0-9])[^0-9]*$", 1)
    return number.try_cast("int")


def parse_local_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` as timestamp_ntz; blanks and other text give NULL."""
    stamp = F.regexp_extract(
        _col(c), r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\s*$", 1
    )
    return stamp.try_cast("timestamp_ntz")
