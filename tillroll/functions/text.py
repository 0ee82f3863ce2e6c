"""Column expressions that read the messy operational texts.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation next to the scan; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The text that the source systems write for a missing value.
NULL_TEXT = "null"
#: Texts that stand for "no value" in a list column besides SQL NULL and blanks.
LIST_SENTINELS = ("null", "NaN")

_TIMESTAMP_TEXT = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_LEADING_DECIMAL = r"^([0-9]+(\.[0-9]*)?)"
_LEADING_INT = r"^([0-9]+)"
_STRIP = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(_col(c), _STRIP, "")


def is_null_text(c: Column | str) -> Column:
    """True when the value is exactly the text ``'null'`` (NULL for SQL NULL)."""
    return _col(c) == F.lit(NULL_TEXT)


def is_missing(c: Column | str) -> Column:
    """True for SQL NULL or the text ``'null'``; never NULL itself."""
    c = _col(c)
    return c.isNull() | (c == F.lit(NULL_TEXT))


def digit_tokens(c: Column | str) -> Column:
    """The digit-only tokens of a comma-separated list, trimmed, in written
    order with repeats; any other token is dropped. NULL, sentinels and
    blank texts give an empty array."""
    tokens = F.split(F.coalesce(_col(c), F.lit("")), ",")
    trimmed = F.transform(tokens, lambda t: F.regexp_replace(t, _STRIP, ""))
    return F.filter(trimmed, lambda t: t.rlike(r"\A[0-9]+\z"))


def parse_id_list(c: Column | str) -> Column:
    """A list text as ``array<bigint>`` of its digit-only tokens."""
    ids = F.transform(digit_tokens(c), lambda t: t.try_cast("bigint"))
    return F.filter(ids, lambda x: x.isNotNull())


def marks_change(c: Column | str) -> Column:
    """True when a raw list text is non-empty and made only of ASCII digits,
    commas and spaces, the rule the order reports use to spot a change.
    NULL counts as no change."""
    return F.coalesce(_col(c).rlike(r"\A[0-9, ]+\z"), F.lit(False))


def leading_decimal(c: Column | str, precision: int = 12, scale: int = 3) -> Column:
    """The leading decimal number of a text after trimming (``'12.2km'`` is
    12.2, ``'7'`` is 7), units and trailing text ignored; NULL if none."""
    text = F.regexp_extract(strip(c), _LEADING_DECIMAL, 1)
    return F.nullif(text, F.lit("")).try_cast(f"decimal({precision},{scale})")


def leading_int(c: Column | str) -> Column:
    """The leading whole number of a text, all its digits (``'120 minute'``
    is 120); NULL if the text does not start with a digit."""
    text = F.regexp_extract(strip(c), _LEADING_INT, 1)
    return F.nullif(text, F.lit("")).try_cast("int")


def parse_timestamp(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; NULL when the
    text has another shape or names an impossible time."""
    c = _col(c)
    return F.when(c.rlike(_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def delivery_status(pickup: Column | str, distance: Column | str, duration: Column | str) -> Column:
    """``'failed'`` if any text is ``'null'``, else ``'unknown'`` if any is SQL
    NULL, else ``'delivered'``."""
    cols = [_col(pickup), _col(distance), _col(duration)]
    any_failed = F.lit(False)
    any_null = F.lit(False)
    for c in cols:
        any_failed = any_failed | F.coalesce(c == F.lit(NULL_TEXT), F.lit(False))
        any_null = any_null | c.isNull()
    return (F.when(any_failed, F.lit("failed"))
            .when(any_null, F.lit("unknown"))
            .otherwise(F.lit("delivered")))


def is_delivered(pickup: Column | str, distance: Column | str, duration: Column | str) -> Column:
    """None of the three delivery texts is SQL NULL or ``'null'``; whether they
    parse does not matter."""
    return ~(is_missing(pickup) | is_missing(distance) | is_missing(duration))
