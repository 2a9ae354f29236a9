"""Structured Streaming versions of the intake jobs.

Source: a landing folder receiving Parquet files of intake lines (the landing-table schema), read as a
file stream in arrival order.  Every job keeps its progress in a caller-given checkpoint folder, so a job can be
stopped and restarted at any point and neither loses nor repeats lines.

* :func:`start_ingest` appends valid records and quarantined lines to two tables.
* :func:`start_scoring` appends predictions of saved (never refitted) artifacts to a table.
* :func:`start_daily_monitor` keeps per-collection-day error counts and finalises a day once no more lines
  can count for it.

All three first keep only each file's earliest delivery.  That needs memory across batches and restarts:
a small per-file state (the first arrival time seen for the file) kept by ``applyInPandasWithState`` in the
checkpointed state store.  A file's lines pass while they carry that arrival time; a later delivery of the
file is dropped whenever it comes.  The rest of the work is the same Spark expressions as the batch jobs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from mixtab.operators.encoding import LABEL_IDX
from mixtab.operators.scoring import score_with_labels
from mixtab.sources import artifacts
from mixtab.sources.intake import (
    QUARANTINE_COLUMNS,
    RECORD_COLUMNS,
    data_lines,
    parse_lines,
)
from mixtab.sources.tables import INTAKE_SCHEMA

_LINE_COLUMNS = [f.name for f in INTAKE_SCHEMA.fields]
_STATE_SCHEMA = "first_arrival_us long"
_DELIVERY_OUTPUT = "file_name string, office_code string, collected_on date, arrival_us long, line_no int, line string"


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of intake lines from a landing folder, with the declared landing schema (no inference)."""
    reader = spark.readStream.schema(INTAKE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _keep_first_delivery(key: tuple[Any, ...], chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Lines of one file in one micro-batch: pass those of the file's first delivery only."""
    lines = pd.concat(list(chunks), ignore_index=True)
    if state.exists:
        first = int(state.get[0])
    else:
        first = int(lines["arrival_us"].min())
        state.update((first,))
    yield lines[lines["arrival_us"] == first]


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery, remembered per file across batches and restarts.

    A file's lines come from one delivery at a time (a file holds at most a few thousand lines), so each
    group handed to Python is bounded by the size of one file.
    """
    keyed = lines.select(
        "file_name", "office_code", "collected_on", F.unix_micros("arrived_at").alias("arrival_us"), "line_no", "line"
    )
    kept = keyed.groupBy("file_name").applyInPandasWithState(
        _keep_first_delivery, _DELIVERY_OUTPUT, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return kept.withColumn("arrived_at", F.timestamp_micros("arrival_us")).drop("arrival_us")


def parsed_stream(lines: DataFrame) -> DataFrame:
    """Earliest deliveries, data lines only, split and validated (``reason`` null for a valid record)."""
    return parse_lines(data_lines(first_deliveries(lines)))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    records_path: str,
    quarantine_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append valid records and quarantined lines to their tables as files land.

    Each micro-batch writes to its own ``batch_id=N`` folder in overwrite mode, so a batch replayed after a
    failure replaces its own earlier attempt: the tables get every line exactly once.
    """
    parsed = parsed_stream(read_landing(spark, landing_dir, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(F.col("reason").isNull()).select(*RECORD_COLUMNS).write.mode("overwrite").parquet(
                _batch_path(records_path, batch_id)
            )
            batch.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
                _batch_path(quarantine_path, batch_id)
            )
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_scoring(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    encoder_path: str,
    model_path: str,
    predictions_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append predictions of the saved encoder and model (loaded once, at start) to a Parquet table.

    The file sink commits each batch in its metadata log, so readers of ``predictions_path`` see every scored
    line exactly once across restarts.
    """
    encoder = artifacts.load_encoder(encoder_path)
    model = artifacts.load_model(model_path)
    records = parsed_stream(read_landing(spark, landing_dir, max_files_per_trigger)).where(F.col("reason").isNull())
    out = score_with_labels(encoder, model, records).select(
        "file_name", "line_no", "predict", "predicted_label", "probability"
    )
    writer = (
        out.writeStream.format("parquet")
        .option("path", predictions_path)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Daily monitor -----------------------------------------------------------------------------------------------

_DAILY_COLUMNS = ("collected_on", "n_scored", "n_labelled", "n_wrong")


def _latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The totals of the newest finished batch, or None before the first."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(hpath, "batch_id=*/_SUCCESS")) or []
    ids = [int(status.getPath().getParent().getName().split("=", 1)[1]) for status in done]
    return spark.read.parquet(_batch_path(root, max(ids))) if ids else None


def deadline_micros(day, days_after: int):
    """Microseconds since the epoch of midnight UTC starting ``day + days_after`` (independent of the session
    time zone)."""
    return (F.unix_date(day) + F.lit(days_after)).cast("long") * F.lit(86_400_000_000)


def start_daily_monitor(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    encoder_path: str,
    model_path: str,
    daily_path: str,
    late_after_days: int = 8,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per collection day: lines scored, labelled, and wrong, for files that arrive in time.

    A line counts when its collection day is known and its file arrived before midnight UTC starting
    ``collected_on + late_after_days``; later files are ignored.  Each micro-batch is aggregated per day
    (a JVM aggregation) and merged into a small totals table with one row per day, versioned by batch id
    in ``daily_path/totals``.  The arrival clock is the latest arrival seen; once it reaches a day's deadline
    no more lines can count for that day, so the day is marked final and appended to ``daily_path/final``.
    """
    encoder = artifacts.load_encoder(encoder_path)
    model = artifacts.load_model(model_path)
    lines = read_landing(spark, landing_dir, max_files_per_trigger)
    first = first_deliveries(lines)
    # The arrival clock advances with every scored line of a first delivery, whether it counts or is late.
    clocked = first.withColumn("_clock_us", F.unix_micros("arrived_at"))
    parsed = parse_lines(data_lines(clocked))
    records = parsed.where(F.col("reason").isNull())
    deadline_us = deadline_micros(F.col("collected_on"), late_after_days)
    scored = score_with_labels(encoder, model, records)
    totals_root = f"{daily_path.rstrip('/')}/totals"
    final_root = f"{daily_path.rstrip('/')}/final"
    session = spark

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            stats = batch.agg(F.max("_clock_us").alias("clock")).first()
            counts = (
                batch.where(F.col("_counted"))
                .groupBy("collected_on")
                .agg(
                    F.count(F.lit(1)).alias("n_scored"),
                    F.sum((F.col(LABEL_IDX) < 2).cast("long")).alias("n_labelled"),
                    F.sum(((F.col(LABEL_IDX) < 2) & (F.col("predict") != F.col(LABEL_IDX))).cast("long")).alias(
                        "n_wrong"
                    ),
                )
            )
            # Every batch writes its totals before the next one starts.
            previous = session.read.parquet(_batch_path(totals_root, batch_id - 1)) if batch_id else None
            clock = stats["clock"]
            if previous is not None:
                prev_clock = previous.agg(F.max("clock_us")).first()[0]
                if prev_clock is not None and (clock is None or prev_clock > clock):
                    clock = prev_clock
                merged = previous.select(*_DAILY_COLUMNS, "final").unionByName(counts.withColumn("final", F.lit(False)))
            else:
                merged = counts.withColumn("final", F.lit(False))
            clock_lit = F.lit(clock).cast("long")
            day_deadline_us = deadline_micros(F.col("collected_on"), late_after_days)
            totals = (
                merged.groupBy("collected_on")
                .agg(
                    F.sum("n_scored").cast("long").alias("n_scored"),
                    F.sum("n_labelled").cast("long").alias("n_labelled"),
                    F.sum("n_wrong").cast("long").alias("n_wrong"),
                    F.max(F.col("final").cast("int")).alias("was_final"),
                )
                .withColumn("final", F.coalesce(clock_lit >= day_deadline_us, F.lit(False)))
                .withColumn("clock_us", clock_lit)
            ).persist()
            try:
                totals.select(*_DAILY_COLUMNS, "final", "clock_us").write.mode("overwrite").parquet(
                    _batch_path(totals_root, batch_id)
                )
                newly_final = totals.where(F.col("final") & (F.col("was_final") == 0)).select(*_DAILY_COLUMNS)
                newly_final.write.mode("overwrite").parquet(_batch_path(final_root, batch_id))
            finally:
                totals.unpersist()
        finally:
            batch.unpersist()

    marked = scored.select(
        "collected_on",
        "predict",
        LABEL_IDX,
        "_clock_us",
        (F.col("collected_on").isNotNull() & (F.col("_clock_us") < deadline_us)).alias("_counted"),
    )
    writer = marked.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    """Latest per-day counts with the error rate; ``final`` tells whether a day can still change."""
    latest = _latest_version(spark, f"{daily_path.rstrip('/')}/totals")
    if latest is None:
        return spark.createDataFrame(
            [], "collected_on date, n_scored bigint, n_labelled bigint, n_wrong bigint, error_rate double, final boolean"
        )
    return latest.select(
        *_DAILY_COLUMNS,
        F.try_divide(F.col("n_wrong").cast("double"), F.col("n_labelled")).alias("error_rate"),
        "final",
    )
