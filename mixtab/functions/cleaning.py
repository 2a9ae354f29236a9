"""Optional clean-up of categorical text before encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_MARKER = "?"


def clean_text(col: Column, unknown: str = UNKNOWN_MARKER) -> Column:
    """Trim white space around the text; a value that is then exactly the unknown marker becomes null.

    White space means spaces, tabs and line breaks at either end; case and Unicode form are kept.
    """
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(trimmed == F.lit(unknown), F.lit(None).cast("string")).otherwise(trimmed)


def clean_text_columns(df: DataFrame, columns: Sequence[str], unknown: str = UNKNOWN_MARKER) -> DataFrame:
    return df.withColumns({c: clean_text(F.col(f"`{c}`"), unknown) for c in columns})
