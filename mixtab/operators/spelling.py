"""Category values that differ from a known one only in case, punctuation, spaces or Unicode form."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtab.session import fresh_path


def plain_spelling(value: str) -> str | None:
    """The value in composed lower case, with one space for each run of other characters than letters, combining marks
    and digits; None if it has no letter or digit."""
    text = unicodedata.normalize("NFC", unicodedata.normalize("NFC", value).lower())
    kinds = [unicodedata.category(c) for c in text]
    if not any(k[0] == "L" or k == "Nd" for k in kinds):
        return None
    return " ".join("".join(c if k[0] in "LM" or k == "Nd" else " " for c, k in zip(text, kinds)).split())


def spelling_repairs(unknown: DataFrame, vocabularies: dict[str, Sequence[str]]) -> DataFrame:
    """``(column_name, value, repaired)`` for the values of ``unknown`` (column_name, value) that match a known one.

    Each vocabulary lists its values by rank; of several matches the first wins.  Values are compared once each, however
    many rows hold them.  The repairs are written first, so that Spark knows their size when they are joined.
    """
    known: dict[tuple[str, str], str] = {}
    for column, values in vocabularies.items():
        for value in values:
            known.setdefault((column, plain_spelling(value)), value)

    def match(columns: pd.Series, values: pd.Series) -> pd.Series:
        spelt = ((c, plain_spelling(v)) for c, v in zip(columns, values))
        return pd.Series([None if s[1] is None else known.get(s) for s in spelt], dtype=object)

    distinct = unknown.where("value is not null").select("column_name", "value").distinct()
    found = distinct.withColumn("repaired", F.pandas_udf(match, "string")("column_name", "value")).where("repaired is not null")
    path = fresh_path(unknown.sparkSession, "spelling-repairs")
    found.write.parquet(path)
    return unknown.sparkSession.read.parquet(path)


def repair_spellings(rows: DataFrame, repairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows with repaired values, and ``n_repaired``, the number of values replaced in each."""
    out, marks = rows, []
    for i, c in enumerate(columns):
        own = repairs.where(F.col("column_name") == c).select(F.col("value").alias(f"_value_{i}"), F.col("repaired").alias(f"_repaired_{i}"))
        out = out.join(own, F.col(f"`{c}`") == F.col(f"_value_{i}"), "left")
        marks.append(f"_repaired_{i}")
    count: Column = sum((F.col(m).isNotNull().cast("int") for m in marks), F.lit(0))
    fixed = {c: F.coalesce(F.col(m), F.col(f"`{c}`")) for c, m in zip(columns, marks)}
    return out.select(*(fixed[c].alias(c) if c in fixed else F.col(f"`{c}`") for c in rows.columns), count.alias("n_repaired"))
