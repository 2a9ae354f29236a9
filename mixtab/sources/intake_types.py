"""Type drift of landed CSV files: infer each file's column types from its own values.

One aggregation grouped by file and column position over the exploded fields of every data line (earliest
delivery only); a file holds at most a few thousand lines, so no group is large, and the partial aggregation
collapses each file's values before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtab.functions.csvline import drop_trailing_cr, field_value, fields, is_bigint, is_int
from mixtab.sources.intake import CENSUS_FIELDS, data_lines, earliest_deliveries

# Expected type of each census field in header order: numbers are int, everything else string.
_EXPECTED = [(i + 1, name, "int" if numeric else "string") for i, (name, numeric) in enumerate(CENSUS_FIELDS)]


def file_type_drift(lines: DataFrame) -> DataFrame:
    """``(file_name, office_code, position, column_name, inferred_type, expected_type, drifted, n_lines_left_out)``.

    ``column_name`` is the file's own header name; a column drifts when its inferred type differs from the
    census type at that position.  A line with a field too many or too few says nothing about the types of the
    columns and is left out.  If that leaves no line of a file, the file has drifted as a whole: one row without a
    position says so.
    """
    first = earliest_deliveries(lines)
    header = (
        first.where(F.col("line_no") == 1)
        .select("file_name", F.posexplode(F.transform(fields(drop_trailing_cr(F.col("line"))), field_value)))
        .select("file_name", (F.col("pos") + 1).cast("int").alias("position"), F.col("col").alias("column_name"))
    )
    complete = F.size(fields(F.col("_text"))) == len(CENSUS_FIELDS)
    files = data_lines(first).groupBy("file_name").agg(
        F.max("office_code").alias("office_code"), F.count_if(~complete).alias("n_lines_left_out")
    )
    values = (
        data_lines(first)
        .where(complete)
        .select(
            "file_name",
            F.posexplode(fields(F.col("_text"))).alias("pos", "raw"),
        )
        .withColumn("position", (F.col("pos") + 1).cast("int"))
        .withColumn("value", field_value(F.col("raw")))
    )
    per_column = values.groupBy("file_name", "position").agg(
        F.count("value").alias("n_values"),
        F.min(F.when(F.col("value").isNull(), 1).otherwise(is_int(F.col("value")).cast("int"))).alias("all_int"),
        F.min(F.when(F.col("value").isNull(), 1).otherwise(is_bigint(F.col("value")).cast("int"))).alias("all_bigint"),
    )
    inferred = (
        F.when((F.col("n_values") > 0) & (F.col("all_int") == 1), F.lit("int"))
        .when((F.col("n_values") > 0) & (F.col("all_bigint") == 1), F.lit("bigint"))
        .otherwise(F.lit("string"))
    )
    expected = F.broadcast(
        lines.sparkSession.createDataFrame(_EXPECTED, "position int, census_column string, expected_type string")
    )
    out = (
        per_column.withColumn("inferred_type", inferred)
        .join(header, ["file_name", "position"], "left")
        .join(expected, "position", "left")
    )
    out = files.join(out, "file_name", "left")
    return out.select(
        "file_name",
        "office_code",
        "position",
        "column_name",
        "inferred_type",
        "expected_type",
        (F.col("expected_type").isNull() | (F.col("inferred_type") != F.col("expected_type"))).alias("drifted"),
        "n_lines_left_out",
    )
