"""CSV files with a header: reading, and inferring column types from every value.

Type inference is one aggregation over all rows: each column is int when every non-null value is a signed
integer within int range, bigint when within bigint range, and string otherwise (also when it holds no values).
Text values may contain spaces.  Files are inferred separately, so two files can disagree; the report says so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixtab.functions.csvline import is_bigint, is_int

_SPARK_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType()}


def read_csv_text(spark: SparkSession, path: str, comment: str | None = "#") -> DataFrame:
    """All columns as text, names from the header; spaces around values are kept."""
    reader = spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
    if comment:
        reader = reader.option("comment", comment)
    return reader.csv(path)


def infer_types(df: DataFrame) -> list[tuple[int, str, str]]:
    """``(position, column_name, data_type)`` for a text table, from one pass over all its values."""
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(f"`{c}`")
        aggs.append(F.min(F.when(v.isNull(), 1).otherwise(is_int(v).cast("int"))).alias(f"i{i}"))
        aggs.append(F.min(F.when(v.isNull(), 1).otherwise(is_bigint(v).cast("int"))).alias(f"b{i}"))
        aggs.append(F.count(v).alias(f"n{i}"))
    row = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(df.columns):
        if row[f"n{i}"] and row[f"i{i}"] == 1:
            t = "int"
        elif row[f"n{i}"] and row[f"b{i}"] == 1:
            t = "bigint"
        else:
            t = "string"
        out.append((i + 1, c, t))
    return out


def schema_of(types: Sequence[tuple[int, str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, _SPARK_TYPES[t]) for _, name, t in types])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, comment: str | None = "#") -> DataFrame:
    """Read a CSV file with a header, typed by ``schema`` or else by inference over every value.

    With a schema the header is checked against it (``enforceSchema`` off), so a file whose columns moved is
    refused rather than read into the wrong columns.
    """
    if schema is None:
        schema = schema_of(infer_types(read_csv_text(spark, path, comment)))
    reader = spark.read.option("header", True).option("enforceSchema", False).schema(schema)
    if comment:
        reader = reader.option("comment", comment)
    return reader.csv(path)


def schema_report(spark: SparkSession, sources: dict[str, str], reference: str) -> DataFrame:
    """``(source, position, column_name, data_type, same_as_train)`` for several CSV files; a column agrees when
    the reference file has the same name and type at that position."""
    inferred = {name: infer_types(read_csv_text(spark, path)) for name, path in sources.items()}
    ref = {pos: (col, t) for pos, col, t in inferred[reference]}
    rows = [
        (name, pos, col, t, ref.get(pos) == (col, t))
        for name, types in inferred.items()
        for pos, col, t in types
    ]
    schema = "source string, position int, column_name string, data_type string, same_as_train boolean"
    return spark.createDataFrame(rows, schema)
