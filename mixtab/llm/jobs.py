"""Jobs over a folder of Parquet tables: each applies one operator with production parameters to whole tables."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtab.llm import (
    filter_audit,
    jaccard_join,
    line_dedup,
    link_trust,
    mixing,
    outliers,
    packing,
    phrases,
    pseudonyms,
    quality_model,
    secrets,
    token_counts,
    vector_forest,
)
from mixtab.sources.tables import read_table

#: Labels of these documents are kept for measuring the quality model and never learned from.
HELD_OUT = "crc32(cast(doc_id as string)) % 3 = 1"

#: Setting that holds the secret key of the pseudonyms.  Without it a random one is set, which links values in this session only.
PSEUDONYM_KEY = "spark.mixtab.pseudonymKey"


def statistical_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return outliers.judged(read_table(spark, data_dir, "documents"))


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    if not spark.conf.get(PSEUDONYM_KEY, None):
        spark.conf.set(PSEUDONYM_KEY, token_hex())
    return pseudonyms.pseudonymised(read_table(spark, data_dir, "documents"), spark.conf.get(PSEUDONYM_KEY))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and places."""
    return secrets.secret_spans(read_table(spark, data_dir, "documents"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings: number of links and component of each."""
    return vector_forest.linked_vectors(read_table(spark, data_dir, "embeddings"))


def tokens_of_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every section of every document."""
    return token_counts.section_tokens(read_table(spark, data_dir, "documents"), token_counts.byte_ranks())


def near_copies_by_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: shingle count and component of each."""
    return jaccard_join.jaccard_components(read_table(spark, data_dir, "documents"))


def documents_without_near_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that repeat, exactly or nearly, a line kept elsewhere."""
    return line_dedup.without_near_lines(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.mixed_copies(docs).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def fitted_quality_model(spark: SparkSession, data_dir: str, docs: DataFrame):
    """The quality model fitted on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(f"not ({HELD_OUT})")
    return quality_model.fit_quality(docs, labels)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and predicted label of every document."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality_model.quality_scores(fitted_quality_model(spark, data_dir, docs), docs, "doc_id")
    return scores.select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    return packing.packed(read_table(spark, data_dir, "documents"), packing.word_tokenizer_json())


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language in every order they could run in."""
    return filter_audit.audited(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than apart."""
    return phrases.phrases(read_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL filters allow or block each page."""
    return link_trust.judged_pages(read_table(spark, data_dir, "pages"))
