"""Tables written between steps, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixtab.session import fresh_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return a reader of it.

    Later steps start from these files, so a lost executor never replays the steps before them.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
