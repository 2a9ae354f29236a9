import numpy as np
import pytest
from pyspark.sql import functions as F

from mixtab.operators.encoding import encoder_vocabularies, fit_encoder
from mixtab.plans import documents
from tests.oracle import design, fit_l2


def test_document_quality_matches_exact_fit(spark, sf001):
    got = documents.document_quality_train_evaluate(spark, sf001).first()
    rows = documents.labelled_documents(spark, sf001).withColumn("quality", F.col("quality").cast("string"))
    pdf = rows.toPandas()
    test_mask = (pdf["doc_id"] % 4 == 0).to_numpy()
    train, test = pdf[~test_mask], pdf[test_mask]
    enc = fit_encoder(rows.where(F.pmod("doc_id", 4) != 0), documents.DOCUMENT_QUALITY)
    vocabs = encoder_vocabularies(enc)
    spec = documents.DOCUMENT_QUALITY
    x = design(train, spec.numeric, spec.encoded, vocabs, keep_unseen=True)
    y = (train["quality"] == vocabs["quality"][1]).astype(float).to_numpy()
    b, w, _ = fit_l2(x, y, 0.1)
    m = b + design(test, spec.numeric, spec.encoded, vocabs, keep_unseen=True) @ w
    yt = (test["quality"] == vocabs["quality"][1]).astype(int).to_numpy()
    near = np.abs(m) < 1e-4
    wrong = int((((m > 0).astype(int)) != yt)[~near].sum())
    assert got["n_rows"] == len(test)
    assert abs(got["n_wrong"] - wrong) <= int(near.sum())
    assert got["error_rate"] == pytest.approx(got["n_wrong"] / got["n_rows"])
