"""Document quality by a factorisation machine over hashed words, text structure and metadata.

The model scores single features and all their pairs; pairs act through short factor vectors, so that a document
is scored in time linear in its features: half of (square of the sum - sum of the squares) for each factor.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, MaxAbsScaler, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a fit uses, chosen by the hash of their text; more change a fit very little.
MOST_LABELLED = 10_000
HASHED_WORDS = 1 << 12
FACTORS = 4
ITERATIONS = 120

STRUCTURE = ["n_words_log", "word_length", "distinct_share", "symbol_share", "capital_share", "mark_share", "words_per_line_log"]
METADATA = ["n_chars_log", "n_chars_known"]


def _share(part: Column, whole: str) -> Column:
    return part / F.greatest(F.col(whole), F.lit(1))


def features(docs: DataFrame, *keep: str) -> DataFrame:
    """The model's inputs for each document, besides the columns named.  A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    known = F.col("n_chars").try_cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    base = docs.select(*keep, text.alias("_text"), known.alias("_known"))
    split = base.select(
        *keep, "_text", "_known", F.filter(F.split("_text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words")
    ).withColumns({"_n": F.size("words"), "_chars": F.length("_text")})
    without = lambda letters: F.col("_chars") - F.length(F.translate("_text", letters, ""))
    return split.select(
        *keep,
        "words",
        F.log1p("_n").alias("n_words_log"),
        _share(F.col("_chars"), "_n").alias("word_length"),
        _share(F.size(F.array_distinct("words")), "_n").alias("distinct_share"),
        _share(without("#*$%&|<>"), "_n").alias("symbol_share"),
        _share(without("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "_chars").alias("capital_share"),
        _share(without(".,!?;:"), "_n").alias("mark_share"),
        F.log1p(F.col("_n") / (without("\n") + 1)).alias("words_per_line_log"),
        F.log1p(F.greatest(F.coalesce("_known", F.lit(0.0)), F.lit(0.0))).alias("n_chars_log"),
        F.col("_known").isNotNull().cast("double").alias("n_chars_known"),
    )


def fit_quality(docs: DataFrame, labels: DataFrame) -> PipelineModel | None:
    """Fit on the documents that ``labels`` (doc_id, quality) marks 1 or 0; None if it lacks either of them."""
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label")).distinct()
    n = marked.count()
    share = min(1.0, MOST_LABELLED / max(n, 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)
    # The sample has a fixed size, so a few partitions hold it; each of the many passes starts a task for each.
    inputs = docs.select("doc_id", *(c for c in ("text", "n_chars") if c in docs.columns))
    rows = features(inputs.join(marked.where(drawn), "doc_id"), "label").repartition(8).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return _stages().fit(rows)
    finally:
        rows.unpersist()


def _stages() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="_counts", numFeatures=HASHED_WORDS),
            Normalizer(inputCol="_counts", outputCol="_hashed"),
            VectorAssembler(inputCols=STRUCTURE + METADATA, outputCol="_numbers"),
            MaxAbsScaler(inputCol="_numbers", outputCol="_scaled"),
            VectorAssembler(inputCols=["_scaled", "_hashed"], outputCol="_features"),
            FMClassifier(
                featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_class",
                factorSize=FACTORS, maxIter=ITERATIONS, stepSize=0.05, regParam=1e-4, seed=1,
            ),
        ]
    )


def of_quality(model: PipelineModel | None, docs: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more, unchanged."""
    whole = docs.withColumn("doc", F.struct(*docs.columns))
    return quality_scores(model, whole, "doc").where("score >= 0.5").select("doc.*")


def quality_scores(model: PipelineModel | None, docs: DataFrame, *keep: str) -> DataFrame:
    """The columns named and ``score``, the probability of label 1; without a model every document gets 0.5."""
    if model is None:
        return docs.select(*keep, F.lit(0.5).alias("score"))
    return model.transform(features(docs, *keep)).select(*keep, vector_to_array("_probability")[1].alias("score"))
