"""How far the values of groups of rows lie from those of a reference table, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtab.operators.vocabulary import stack_values

#: Neighbouring whole numbers whose counts are added up together, so that no task sorts all values of a column.
VALUES_TOGETHER = 4096


def distribution_distances(
    rows: DataFrame, reference: DataFrame, by: str, numeric: Sequence[str], text: Sequence[str]
) -> DataFrame:
    """``(by, column_name, n_records, distance)`` for each group and column with a non-null value.

    For whole-number columns the distance is the largest difference between the shares of values up to any number, in
    the group and in the reference.  For text columns, trimmed of outer spaces, it is half the sum of the differences
    between the shares of each value.  Shares are of non-null values, and repeated rows count.  Rows with a null ``by``
    are a group.  Distances lie between 0 and 1; without reference values they are 1.

    Rows are counted by value first, so only counts are shuffled and joined, whatever group or value most rows have.
    """
    return _number_distances(rows, reference, by, numeric).unionByName(_text_distances(rows, reference, by, text))


def _counts(rows: DataFrame, columns: Sequence[str], value, *keep: str) -> DataFrame:
    """How many rows have each value, per column and ``keep``."""
    stacked = stack_values(rows, columns, keep).withColumn("value", value).where("value is not null")
    return stacked.groupBy(*keep, "column_name", "value").agg(F.count("*").alias("n"))


def _text_distances(rows: DataFrame, reference: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    value = F.trim("value")
    shares = _with_share(_counts(reference, columns, value)).select("column_name", "value", F.col("share").alias("usual"))
    own = _with_share(_counts(rows, columns, value, by), by).join(shares, ["column_name", "value"], "left")
    # Values that only the reference has add what the group's own values leave of its shares.
    distance = F.expr("(sum(abs(share - coalesce(usual, 0))) + 1 - sum(coalesce(usual, 0))) / 2")
    return _per_column(own, by, distance)


def _number_distances(rows: DataFrame, reference: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    value = F.col("value").cast("long")
    own = _counts(rows, columns, value, by)
    # The reference's shares are needed at each value of the groups, also where the reference has no such value.
    asked = own.select("column_name", "value").distinct().withColumn("n", F.lit(0))
    counts = _counts(reference, columns, value).unionByName(asked).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    usual = _shares_up_to(counts).select("column_name", "value", F.col("below").alias("usual_below"), F.col("up_to").alias("usual_up_to"))
    # Between two of the group's values its share stays and the reference's grows, so the extremes lie at the values.
    distance = F.max(F.greatest(F.abs(F.col("up_to") - F.col("usual_up_to")), F.abs(F.col("below") - F.col("usual_below"))))
    return _per_column(_shares_up_to(own, by).join(usual, ["column_name", "value"]), by, distance)


def _per_column(shares: DataFrame, by: str, distance) -> DataFrame:
    within = F.least(F.greatest(distance, F.lit(0.0)), F.lit(1.0))  # against rounding
    return shares.groupBy(by, "column_name").agg(F.sum("n").alias("n_records"), within.alias("distance"))


def _with_share(counts: DataFrame, *by: str) -> DataFrame:
    """Counts with the share of each value in its column."""
    total = counts.groupBy(*by, "column_name").agg(F.sum("n").alias("total"))
    return _beside(counts, total, [*by, "column_name"]).withColumn("share", F.col("n") / F.col("total"))


def _shares_up_to(counts: DataFrame, *by: str) -> DataFrame:
    """Counts with the shares of smaller values, ``below``, and of values ``up_to`` this one.

    Running sums go over a block of neighbouring values and over the blocks' totals.
    """
    keys = [*by, "column_name"]
    parts = counts.withColumn("block", F.expr(f"floor(value / {VALUES_TOGETHER})"))
    blocks = parts.groupBy(*keys, "block").agg(F.sum("n").alias("in_block"))
    over = ", ".join(f"`{k}`" for k in keys)
    blocks = blocks.withColumns(
        {
            "before": F.expr(f"sum(in_block) over (partition by {over} order by block) - in_block"),
            "total": F.expr(f"sum(in_block) over (partition by {over})"),
        }
    )
    running = parts.withColumn("sum", F.expr(f"sum(n) over (partition by {over}, block order by value)"))
    share = lambda count: F.coalesce(F.try_divide(count, F.col("total")), F.lit(0.0))
    joined = _beside(running, blocks, [*keys, "block"])
    up_to = F.col("before") + F.col("sum")
    return joined.select(*keys, "value", "n", share(up_to - F.col("n")).alias("below"), share(up_to).alias("up_to"))


def _beside(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join where null keys match each other."""
    renamed = others.withColumnsRenamed({k: f"other_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"other_{k}"))
    return rows.join(renamed, same).drop(*(f"other_{k}" for k in keys))
