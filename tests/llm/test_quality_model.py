import random

from mixtab.llm.quality_model import fit_quality, of_quality, quality_scores

# "label", "words" and "score" are also names that the model uses for its own columns.
SCHEMA = "doc_id long, text string, n_chars int, label string, words int, score string"
GOOD = "river garden window letter morning story teacher village bread winter music road".split()
BAD = "click free offer buy now winner cash bonus cheap deal prize subscribe".split()


def made_up_documents(n, seed=3):
    """Made-up documents: even doc_ids hold mostly plain words, odd ones mostly advertising."""
    rng = random.Random(seed)
    for i in range(n):
        often, seldom = (GOOD, BAD) if i % 2 == 0 else (BAD, GOOD)
        text = " ".join(rng.choice(often if rng.random() < 0.8 else seldom) for _ in range(rng.randint(10, 60)))
        yield i, text, len(text), "x", 1, "y"


def test_scores_documents_that_it_was_not_fitted_on(spark):
    rows = list(made_up_documents(400))
    odd = [(1000, None, None, None, None, None), (1001, "", 0, "x", 1, "y"), (None, "river garden", None, "x", 1, "y"), rows[0]]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    labels = [(i, 1 - i % 2) for i in range(0, 300)] + [(5, None), (7, 2), (None, 1), (0, 1)]
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))

    scores = quality_scores(model, docs, "doc_id").collect()
    assert len(scores) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 for r in scores)
    held_out = [r for r in scores if r.doc_id is not None and 300 <= r.doc_id < 400]
    right = sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in held_out)
    assert right >= 95

    kept = of_quality(model, docs)
    assert kept.schema == docs.schema
    good = sorted((r.doc_id or -1) for r in scores if r.score >= 0.5)
    assert sorted((r.doc_id or -1) for r in kept.collect()) == good


def test_without_both_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame(list(made_up_documents(4)), SCHEMA)
    labels = spark.createDataFrame([(0, 1), (2, 1)], "doc_id long, quality int")
    for found in (labels, labels.limit(0)):
        assert fit_quality(docs, found) is None
    assert [r.score for r in quality_scores(None, docs, "doc_id").collect()] == [0.5] * 4
    assert of_quality(None, docs).count() == 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    assert fit_quality(docs, labels) is None and of_quality(None, docs).count() == 0
