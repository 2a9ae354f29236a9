"""Physical-plan checks: no Python or shuffle in scoring, pruned scans, no shuffle of landed line text."""

from mixtab.operators import evaluation as ev
from mixtab.operators.encoding import fit_encoder
from mixtab.operators.logistic import fit_logistic
from mixtab.operators.scoring import score
from mixtab.operators.vocabulary import value_counts
from mixtab.plans import census
from mixtab.plans.census_spec import PARITY


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_narrow_and_jvm_only(spark, sf0001):
    train, test = census.census_tables(spark, sf0001)
    enc = fit_encoder(train, PARITY)
    model = fit_logistic(enc.transform(train), 0.1)
    p = plan(score(model, enc.transform(test)))
    assert "Exchange" not in p
    assert "Python" not in p and "ArrowEval" not in p


def test_error_rate_scans_test_once_with_partial_aggregation(spark, sf0001):
    train, test = census.census_tables(spark, sf0001)
    enc = fit_encoder(train, PARITY)
    model = fit_logistic(enc.transform(train), 0.1)
    p = plan(ev.error_rate(score(model, enc.transform(test))))
    assert p.count("FileScan parquet") == 1
    assert "partial_count" in p


def test_vocabulary_scan_reads_only_its_columns(spark, sf0001):
    train, _ = census.census_tables(spark, sf0001)
    p = plan(value_counts(train, ["workclass", "sex"]))
    read = p[p.index("ReadSchema"):].split("\n")[0]
    assert "workclass" in read and "sex" in read and "age" not in read and "label" not in read
    assert "partial_count" in p


def test_exact_auc_never_gathers_rows_in_one_partition(spark):
    import random

    rng = random.Random(1)
    df = spark.createDataFrame(
        [(rng.random(), int(rng.random() < 0.4)) for _ in range(2000)], "margin double, label_idx int"
    ).repartition(6)
    p = plan(ev.auc_by_group(df))
    assert "rangepartitioning" in p
    # nothing below the global sort (the rows and their distinct scores) is gathered into one partition
    assert "SinglePartition" not in p.split("rangepartitioning")[-1]
