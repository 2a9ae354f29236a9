import pytest

from mixtab.operators.encoding import fit_encoder, nonzero_slots, one_hot_slots
from mixtab.operators.vocabulary import fit_vocabularies, label_index_table, vocabulary_table
from mixtab.plans import census, census_sql
from mixtab.spec import FeatureSpec
from tests.oracle import duck, rows_equal


def test_ties_break_by_value_in_binary_order(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), ("B",), ("B",)], "c string")
    assert fit_vocabularies(df, ["c"])["c"] == ["B", "z", "a", "b"]


def test_values_match_exactly_and_repeats_count(spark):
    # Made-up values with padding, case and Unicode-form variants of one word.
    rows = [("Ésteria",), ("Ésteria",), (" Ésteria",), ("ÉSTERIA",), ("Ésteria",)]
    df = spark.createDataFrame(rows, "c string")
    vocab = fit_vocabularies(df, ["c"])["c"]
    assert vocab[0] == "Ésteria" and len(vocab) == 4


def test_vocabulary_laws(spark, sf001):
    train, _ = census.census_tables(spark, sf001)
    rows = vocabulary_table(train, ["workclass", "native_country"]).collect()
    for col in ("workclass", "native_country"):
        part = sorted((r["idx"], r["n_rows"]) for r in rows if r["column_name"] == col)
        assert [i for i, _ in part] == list(range(len(part)))
        assert all(a[1] >= b[1] for a, b in zip(part, part[1:]))


def test_label_index_requires_two_labels(spark):
    one = spark.createDataFrame([("x",), ("x",)], "label string")
    with pytest.raises(Exception):
        label_index_table(one, "label").collect()
    three = spark.createDataFrame([("x",), ("y",), ("z",)], "label string")
    with pytest.raises(Exception):
        label_index_table(three, "label").collect()
    two = spark.createDataFrame([("1",), ("1",), ("0",)], "label string")
    assert {r["label"]: r["idx"] for r in label_index_table(two, "label").collect()} == {"1": 0, "0": 1}


def test_label_tie_goes_to_smaller_value(spark):
    df = spark.createDataFrame([(">50K",), ("<=50K",)], "label string")
    assert {r["label"]: r["idx"] for r in label_index_table(df, "label").collect()} == {"<=50K": 0, ">50K": 1}


def test_one_hot_drops_last_index(spark):
    df = spark.createDataFrame([(1, "z", "p"), (2, "z", "q"), (3, "b", "p"), (4, "a", "q")], "row_id long, c string, label string")
    spec = FeatureSpec(numeric=(), encoded=("c",))
    enc = fit_encoder(df, spec)
    got = {(r["row_id"], r["slot"]) for r in one_hot_slots(enc.transform(df), enc, spec, ["row_id"]).collect()}
    # vocabulary z, a, b: z -> slot 0, a -> slot 1, b (last) -> nothing
    assert got == {(1, 0), (2, 0), (4, 1)}


def test_a_column_with_one_value_has_no_slots(spark):
    df = spark.createDataFrame([(1, "z", "u", "p"), (2, "y", "u", "q"), (3, "z", "u", "p")], "row_id long, c string, one string, label string")
    for invalid, width in (("skip", 1), ("keep", 3)):
        spec = FeatureSpec(numeric=("row_id",), encoded=("one", "c"), invalid=invalid)
        enc = fit_encoder(df, spec)
        encoded = enc.transform(df)
        dense = {(r["row_id"], i, v) for r in encoded.collect() for i, v in enumerate(r["features"].toArray()) if v}
        assert encoded.first()["features"].size == width + 1
        assert {tuple(r) for r in nonzero_slots(encoded, enc, spec, ["row_id"]).collect()} == dense


def test_unseen_values_fail_when_asked_to(spark):
    df = spark.createDataFrame([("a", "p"), ("b", "q")], "c string, label string")
    encoder = fit_encoder(df, FeatureSpec(numeric=(), encoded=("c",), invalid="error"))
    with pytest.raises(Exception):
        encoder.transform(spark.createDataFrame([("new", "p")], df.schema)).collect()


def test_a_label_like_an_identifier_is_refused(spark):
    df = spark.range(1000).selectExpr("'a' as c", "cast(id as string) as label")
    with pytest.raises(ValueError, match="found more"):
        fit_encoder(df, FeatureSpec(numeric=(), encoded=("c",)))


def test_string_index_matches_sql(spark, sf001):
    got = census.string_index(spark, sf001).select("column_name", "value", "idx", "n_rows").collect()
    rows_equal(got, duck(sf001).sql(census_sql.VOCABULARY_SQL).fetchall())


def test_label_index_matches_sql(spark, sf001):
    rows_equal(census.label_index(spark, sf001).collect(), duck(sf001).sql(census_sql.LABEL_INDEX_SQL).fetchall())


def test_unseen_categories_match_sql(spark, sf001):
    got = census.unseen_categories(spark, sf001).select("column_name", "value", "n_test_rows").collect()
    rows_equal(got, duck(sf001).sql(census_sql.UNSEEN_TEST_VALUES_SQL).fetchall())


def test_one_hot_encode_matches_sql(spark, sf001):
    got = census.one_hot_encode(spark, sf001).collect()
    rows_equal(got, duck(sf001).sql(census_sql.ONE_HOT_SLOTS_SQL).fetchall())


def test_assemble_features_matches_sql(spark, sf001):
    got = census.assemble_features(spark, sf001).collect()
    rows_equal(got, duck(sf001).sql(census_sql.PARITY_TRAIN_SLOTS_SQL).fetchall())
    # slots 2 and 3 always carry the same value
    by_row = {}
    for r in got:
        by_row.setdefault(r["row_id"], {})[r["slot"]] = r["value"]
    assert all(s.get(2) == s.get(3) for s in by_row.values())


def test_encode_features_matches_sql(spark, sf001):
    got = census.encode_features(spark, sf001).collect()
    rows_equal(got, duck(sf001).sql(census_sql.PARITY_SLOTS_BOTH_SQL).fetchall())


def test_clean_values_matches_sql_and_is_idempotent(spark, sf001):
    from mixtab.functions.cleaning import clean_text_columns

    got = census.clean_census_values(spark, sf001)
    rows_equal(got.collect(), duck(sf001).sql(census_sql.CLEANED_CENSUS_SQL).fetchall())
    text = [c for c in census_sql._TEXT]
    again = clean_text_columns(got, text)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    train, test = census.census_tables(spark, sf001)
    assert counts == {"train": train.count(), "test": test.count()}
