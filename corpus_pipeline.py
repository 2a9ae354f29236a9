"""Corpus preparation end to end: each stage reads what the one before it wrote.

    corpus_pipeline.run(spark, "/data/corpus")

The folder holds ``documents`` and, for the quality model, ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtab.llm import jobs
from mixtab.llm.jaccard_join import one_per_component
from mixtab.llm.line_dedup import without_near_lines
from mixtab.llm.mixing import mixed
from mixtab.llm.packing import packed, word_tokenizer_json
from mixtab.llm.quality_model import of_quality
from mixtab.llm.staging import staged
from mixtab.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model rejects go."""
    return of_quality(jobs.fitted_quality_model(spark, sf_dir, docs), docs)


def drop_near_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that repeat one kept elsewhere go, and so do documents that lose every line."""
    left = without_near_lines(docs).where("removed_lines = 0 or text <> ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.expr("if(removed_lines = 0, n_chars, length(text))").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return one_per_component(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are repeated or left out until each source has its target share of the words."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenised documents find their places in training sequences."""
    return packed(docs, word_tokenizer_json())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_near_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
