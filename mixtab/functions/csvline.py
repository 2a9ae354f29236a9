"""Splitting and validating CSV text lines with Spark's own string functions (no Python per row).

A line is split on commas; a field wrapped in double quotes may hold commas and loses its quotes (a doubled
quote inside stands for one quote).  Fields are trimmed of surrounding spaces and an empty field is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match, each match consuming the comma before it (the line gets a leading comma), so no
# match is ever empty: either a quoted field followed by a comma or the end of the line, or the plain
# characters up to the next comma.  Possessive quantifiers keep long fields linear.
_FIELD = r',(\s*+"(?:[^"]++|"")*+"\s*+(?=,|$)|[^,]*+)'

INT_PATTERN = r"^[+-]?[0-9]+$"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return (a length check, no scan of the line)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Array of raw fields of a CSV line (quotes still on, spaces kept)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def fields(line: Column) -> Column:
    """Array of the fields of a CSV line, quote-aware.

    Lines without a double quote (nearly all) take a plain split on commas; only a line holding a quote goes
    through the quote-aware regex and has each field unquoted.  Fields still need :func:`field_value`.
    """
    return F.when(
        line.contains('"'), F.transform(split_fields(line), clean_field)
    ).otherwise(F.split(line, ",", -1))


def field_value(raw: Column) -> Column:
    """A field trimmed of surrounding spaces; empty as null.  Null (a missing field) stays null."""
    t = F.trim(raw)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def clean_field(raw: Column) -> Column:
    """Trim spaces, strip one pair of surrounding double quotes (undoubling inner quotes), trim again;
    an empty result is null."""
    t = F.trim(raw)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.regexp_extract(t, r'(?s)^"(.*)"$', 1), '""', '"')
    value = F.trim(F.when(quoted, inner).otherwise(t))
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def is_int(value: Column) -> Column:
    """True when the text is a signed integer within int range (null text is not)."""
    return F.coalesce(value.rlike(INT_PATTERN) & value.try_cast("int").isNotNull(), F.lit(False))


def is_bigint(value: Column) -> Column:
    return F.coalesce(value.rlike(INT_PATTERN) & value.try_cast("bigint").isNotNull(), F.lit(False))
