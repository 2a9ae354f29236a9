"""Category vocabularies learnt from a training table.

A vocabulary lists a column's values by row count descending, ties by value ascending in binary string order,
and gives each value its 0-based rank.  Values match exactly as stored: case, surrounding spaces and Unicode
form all matter, and repeated rows count each time.

Counting is one aggregation over all indexed columns at once: the columns are stacked into
``(column_name, value)`` pairs and grouped, so the map-side partial aggregation collapses every partition to at
most one row per distinct value before the shuffle, however skewed a value is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixtab.spec import FeatureSpec


def stack_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: ``(*keep, column_name, value)``; values cast to string."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns]
    )
    return df.select(*[F.col(f"`{k}`") for k in keep], F.explode(pairs).alias("_kv")).select(
        *[F.col(f"`{k}`") for k in keep], "_kv.column_name", "_kv.value"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n_rows)`` for every non-null value of every column."""
    return (
        stack_values(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def rank_values(counts: DataFrame) -> DataFrame:
    """Add ``idx``: rank within the column by count descending, then value ascending, from 0.

    The window is partitioned by column over already aggregated counts, so each task holds one vocabulary.
    """
    order = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def vocabulary_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, idx, n_rows)`` for the given columns of a training table."""
    return rank_values(value_counts(df, columns)).select("column_name", "value", "idx", "n_rows")


def order_vocabulary(pairs: Sequence[tuple[str, int]]) -> list[str]:
    """Values of ``(value, n_rows)`` pairs by count descending, then value ascending.

    Python compares strings by code point, which is the same order as Spark's binary comparison of UTF-8.
    """
    return [v for v, _ in sorted(pairs, key=lambda p: (-p[1], p[0]))]


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Learn the vocabulary of each column in one job; only the distinct values reach the driver."""
    columns = list(dict.fromkeys(columns))
    rows = value_counts(df, columns).collect()
    grouped: dict[str, list[tuple[str, int]]] = {c: [] for c in columns}
    for r in rows:
        grouped[r["column_name"]].append((r["value"], r["n_rows"]))
    vocab = {c: order_vocabulary(grouped[c]) for c in columns}
    for c, values in vocab.items():
        if not values:
            raise ValueError(f"column {c!r} has no values to learn a vocabulary from")
    return vocab


def fit_label_vocabulary(df: DataFrame, label: str) -> list[str]:
    """The two label values, commoner first (ties: smaller value first); fails unless exactly two occur.

    Three values are enough to know that there are too many, so no more reach the driver.
    """
    rows = value_counts(df, [label]).limit(3).collect()
    if len(rows) != 2:
        raise ValueError(f"label column {label!r} must hold exactly two values, found {'more' if rows[2:] else len(rows)}")
    return order_vocabulary([(r["value"], r["n_rows"]) for r in rows])


def label_index_table(df: DataFrame, label: str) -> DataFrame:
    """``(label, idx, n_rows)`` for a two-valued label; the job fails unless exactly two labels occur."""
    ranked = vocabulary_table(df, [label])
    n_labels = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    checked = ranked.withColumn(
        "idx",
        F.when(n_labels == 2, F.col("idx")).otherwise(
            F.raise_error(F.concat(F.lit("label must hold exactly two values, found "), n_labels.cast("string")))
        ),
    )
    return checked.select(F.col("value").alias(label), F.col("idx").cast("int"), "n_rows")


def _java_string_arrays(arrays: Sequence[Sequence[str]]):
    """A ``String[][]`` whose rows keep their own lengths (PySpark's own helper pads them to one length)."""
    gateway = SparkContext._active_spark_context._gateway
    string_class = gateway.jvm.java.lang.String
    outer = gateway.new_array(string_class, len(arrays), 0)
    for i, values in enumerate(arrays):
        inner = gateway.new_array(string_class, len(values))
        for j, v in enumerate(values):
            inner[j] = v
        outer[i] = inner
    return outer


def indexer_models(
    vocabularies: dict[str, list[str]], columns: Sequence[str], handle_invalid: str
) -> list[StringIndexerModel]:
    """One stock multi-column ``StringIndexerModel`` holding every column's vocabulary, so the encoder saves,
    loads and filters unseen values as a single stage."""
    columns = list(columns)
    if not columns:
        return []
    model = StringIndexerModel._create_from_java_class(
        "org.apache.spark.ml.feature.StringIndexerModel", _java_string_arrays([vocabularies[c] for c in columns])
    )
    model.setInputCols(columns)
    model.setOutputCols([FeatureSpec.index_col(c) for c in columns])
    model.setHandleInvalid(handle_invalid)
    return [model]


def label_indexer_model(values: list[str], label: str, output: str = "label_idx") -> StringIndexerModel:
    """Indexer for the target.  A value outside the two labels (or null) maps to index 2 rather than failing,
    so unlabelled rows can still be scored; evaluation counts only indices 0 and 1."""
    return StringIndexerModel.from_labels(values, inputCol=label, outputCol=output, handleInvalid="keep")
