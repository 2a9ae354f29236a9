"""Documents whose text statistics lie far from their language and source, by robust multivariate distances.

Ordinary means and covariances are pulled towards the outliers that they should expose.  The minimum covariance
determinant takes them from the most compact part of each group instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtab.llm.staging import staged

WINDOW_WORDS = 8
#: Transformed statistics, and the deviation below which differences in each do not count.
STATISTICS = {"s_words": 0.3, "s_distinct": 0.1, "s_length": 0.05, "s_symbols": 0.1, "s_capitals": 0.05}
K = len(STATISTICS)
#: Part of a group that the estimate rests on.
CORE = 0.75
CONCENTRATIONS = 3
#: Groups of fewer documents are judged with the other small ones of their language.
LEAST_GROUP = 100
#: Median of the chi-squared distribution with 5 degrees of freedom, and the squared distance that rejects
#: (one in a million regular documents under normality; real statistics have heavier tails, hence the margin).
MEDIAN, REJECTED = 4.351, 60.0


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts over each whole text, a null text counting as empty: n_words, word_chars (code points in words),
    n_symbols, n_dup_lines (lines with a word that equal an earlier one), n_repeat_words (words in windows of 8 words
    that the text holds twice or more), and the transformed statistics.
    """
    text = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    split = text.withColumn("_words", F.filter(F.split("_text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.when(
        F.size("_words") > WINDOW_WORDS,
        F.transform(
            F.sequence(F.lit(1), F.size("_words") - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW_WORDS))
        ),
    )
    counted = split.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _count_of("#*$%&|<>").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.coalesce(_with(windows, _repeated), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("_words")).alias("_distinct"),
        _count_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("_capitals"),
    )
    chars = F.greatest("word_chars", F.lit(1))
    return counted.withColumns(
        {
            "s_words": F.log1p("n_words"),
            "s_distinct": F.log1p("_distinct"),
            "s_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
            "s_symbols": F.sqrt(F.col("n_symbols") / chars),
            "s_capitals": F.sqrt(F.col("_capitals") / chars),
        }
    ).drop("_distinct", "_capitals")


def judged(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts, ``base_failed``, the robust squared ``distance`` and ``kept``.

    ``base_failed`` marks documents of fewer than 20 words and those with over 30% repeated words; they take no part
    in the estimates.  The others are kept unless their distance within their language and source exceeds the limit.
    A null language or source is a value of its own.  Documents in a language with fewer than 100 to estimate from
    have a null distance and are kept.
    """
    base = text_statistics(docs.select("doc_id", "lang", "source", "text"), "doc_id", "lang", "source").withColumn(
        "base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    )
    rows = staged(base, "statistics")
    sizes = rows.where("not base_failed").groupBy("lang", "source").count()
    pooled = staged(
        sizes.withColumn("pool", F.expr(f"if(count >= {LEAST_GROUP}, xxhash64(lang, source, 1), xxhash64(lang, 2))")), "pools"
    )
    pools = pooled.groupBy("pool").agg(F.sum("count").alias("n")).where(F.col("n") >= LEAST_GROUP)
    named = pooled.join(pools, "pool").select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "pool")
    grouped = staged(rows.join(named, F.expr("lang <=> _lang and source <=> _source"), "left").drop("_lang", "_source"), "grouped")
    estimates = covariance_estimates(grouped.where("pool is not null and not base_failed").select("pool", *STATISTICS))
    joined = grouped.join(estimates, "pool", "left").withColumn("distance", _distance() / F.col("scale"))
    kept = F.expr("not base_failed") & F.coalesce(F.col("distance") <= REJECTED, F.lit(True))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return joined.select("doc_id", *counts, "base_failed", kept.alias("kept"), "distance")


def covariance_estimates(rows: DataFrame) -> DataFrame:
    """Per pool the centre (m0..), the whitening matrix (w00..) and the scale of the least covariance determinant.

    Two starts, by the sum and by the largest of the deviations from the median, are concentrated: the nearest three
    quarters of a group give new means and covariances, which give new distances.  The start that ends with the
    smaller determinant counts.  ``scale`` makes the median distance what it is for normal data.
    """
    names = list(STATISTICS)
    middle = rows.groupBy("pool").agg(*(F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q_{c}") for c in names))
    away = [F.abs(F.col(c) - F.col(f"q_{c}")[1]) / F.greatest(F.col(f"q_{c}")[2] - F.col(f"q_{c}")[0], F.lit(least)) for c, least in STATISTICS.items()]
    starts = rows.join(middle, "pool").select(
        "pool", *names, F.posexplode(F.array(reduce(Column.__add__, (a * a for a in away)), F.greatest(*away))).alias("start", "d")
    )
    estimates = _concentrated(starts)
    for _ in range(CONCENTRATIONS):
        estimates = _concentrated(rows.join(estimates, "pool").select("pool", "start", *names, _distance().alias("d")))
    best = staged(estimates.groupBy("pool").agg(F.min_by(F.struct(*estimates.columns[1:]), F.struct("determinant", "start")).alias("e")).select("pool", "e.*"), "estimate")
    medians = rows.join(best, "pool").groupBy("pool").agg(F.percentile_approx(_distance(), 0.5, 1000).alias("median"))
    return best.join(medians.select("pool", F.greatest(F.col("median") / MEDIAN, F.lit(1e-3)).alias("scale")), "pool")


def _concentrated(measured: DataFrame) -> DataFrame:
    """Means, whitening matrix and log determinant of the nearest part of each pool, for each start."""
    limits = measured.groupBy("pool", "start").agg(F.percentile_approx("d", CORE, 1000).alias("limit"))
    near = measured.join(limits, ["pool", "start"]).where("d <= limit")
    names = list(STATISTICS)
    moments = near.groupBy("pool", "start").agg(
        *(F.avg(c).alias(f"m{i}") for i, c in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i in range(K) for j in range(i + 1)),
    )
    return staged(_whitening(moments), "estimates")


def _whitening(moments: DataFrame) -> DataFrame:
    """The inverse Cholesky factor (w00, w10, w11, ...) of each covariance matrix, by rows."""
    out = moments
    for i, least in enumerate(STATISTICS.values()):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            # The least deviation keeps groups with a constant statistic regular.
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + least**2) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(K):
        for j in range(i + 1):
            inner = sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"w{i}{j}", ((1.0 if i == j else 0.0) - inner) / F.col(f"l{i}{i}"))
    determinant = reduce(Column.__add__, (F.log(f"l{i}{i}") for i in range(K)))
    return out.select("pool", "start", determinant.alias("determinant"), *(f"m{i}" for i in range(K)), *(f"w{i}{j}" for i in range(K) for j in range(i + 1)))


def _distance() -> Column:
    """Squared Mahalanobis distance from the estimate joined to a row."""
    away = [F.col(c) - F.col(f"m{i}") for i, c in enumerate(STATISTICS)]
    white = [reduce(Column.__add__, (F.col(f"w{i}{j}") * away[j] for j in range(i + 1))) for i in range(K)]
    return reduce(Column.__add__, (w * w for w in white))


def _with(value: Column, use) -> Column:
    """Compute ``value`` once for an expression that uses it more than once."""
    return F.transform(F.array(value), use)[0]


def _count_of(characters: str) -> Column:
    return (F.length("_text") - F.length(F.translate("_text", characters, ""))).cast("long")


def _repeated(windows: Column) -> Column:
    """Words that windows with an equal one cover."""
    same = lambda s, e, i: F.coalesce(F.get(s, i)["h"] == e["h"], F.lit(False))
    numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = _with(numbered, lambda s: F.filter(s, lambda e, i: same(s, e, i - 1) | same(s, e, i + 1)))
    covered = lambda p: F.aggregate(
        F.transform(p, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW_WORDS)))),
        F.lit(0), lambda total, n: total + n,
    )
    found = _with(F.sort_array(F.transform(twice, lambda e: e["i"])), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)
