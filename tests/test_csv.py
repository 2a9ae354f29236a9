import pytest

from mixtab.sources.csv import infer_types, read_csv, read_csv_text, schema_report


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text)
    return str(path)


def test_types_from_every_value(spark, tmp_path):
    # Made-up CSV: a padded text value, a bigint id, an int column with one worded value further down.
    path = _write(
        tmp_path,
        "a.csv",
        "id,age,w,n\n3000000000,39, X,77516\n1,50,?,83311\n2,41,Y,forty\n",
    )
    types = infer_types(read_csv_text(spark, path))
    assert types == [(1, "id", "bigint"), (2, "age", "int"), (3, "w", "string"), (4, "n", "string")]


def test_comment_lines_skipped_and_short_rows_padded(spark, tmp_path):
    path = _write(tmp_path, "b.csv", "a,b\n#c,y\n2\n3,y\n")
    rows = read_csv(spark, path).collect()
    assert [(r["a"], r["b"]) for r in rows] == [(2, None), (3, "y")]


def test_schema_report_flags_disagreeing_columns(spark, tmp_path):
    train = _write(tmp_path, "train.csv", "x,y\n1,a\n2,b\n")
    test = _write(tmp_path, "test.csv", "x,z\n1.5,a\n2,b\n")
    rows = {(r["source"], r["position"]): r for r in schema_report(spark, {"train": train, "test": test}, "train").collect()}
    assert rows[("train", 1)]["same_as_train"] and rows[("train", 2)]["same_as_train"]
    assert rows[("test", 1)]["data_type"] == "string" and not rows[("test", 1)]["same_as_train"]
    assert not rows[("test", 2)]["same_as_train"]


def test_declared_schema_checks_the_header(spark, tmp_path):
    from pyspark.sql import types as T

    path = _write(tmp_path, "c.csv", "b,a\n1,2\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    with pytest.raises(Exception):
        read_csv(spark, path, schema).collect()
