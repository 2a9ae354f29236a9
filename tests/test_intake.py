import datetime as dt


from mixtab.plans import intake_jobs, intake_sql
from mixtab.sources.tables import INTAKE_SCHEMA
from tests.oracle import duck, rows_equal

HEADER = "age,workclass,fnlwgt,education,education-num,marital-status,occupation,relationship,race,sex,capital-gain,capital-loss,hours-per-week,native-country,label"


def _lines(spark, rows):
    return spark.createDataFrame(rows, INTAKE_SCHEMA)


def test_ingest_matches_sql(spark, sf001):
    con = duck(sf001)
    con.execute("SET TimeZone = 'UTC'")
    records = intake_jobs.ingest_intake(spark, sf001).collect()
    rows_equal(records, con.sql(intake_sql.INTAKE_RECORDS_SQL).fetchall())


def test_quarantine_matches_sql(spark, sf001):
    bad = intake_jobs.intake_quarantine(spark, sf001).collect()
    rows_equal(bad, duck(sf001).sql(intake_sql.INTAKE_QUARANTINE_SQL).fetchall())


def test_intake_unseen_matches_sql(spark, sf001):
    got = intake_jobs.intake_unseen_categories(spark, sf001).collect()
    rows_equal(got, duck(sf001).sql(intake_sql.INTAKE_UNSEEN_VALUES_SQL).fetchall())


def test_odd_tables_parse_the_same(spark):
    from tests.conftest import data_dir

    odd = data_dir("odd")
    got = intake_jobs.ingest_intake(spark, odd).collect()
    rows_equal(got, duck(odd).sql(intake_sql.INTAKE_RECORDS_SQL).fetchall())


def test_type_drift_flags_files_whose_numbers_are_text(spark):
    from mixtab.sources.intake_types import file_type_drift

    t = dt.datetime(2026, 2, 1, 8, 0, 0)
    good = "30,Private,1000,HS,9,Married,Sales,Husband,White,Male,0,0,40,Nowhere,<=50K"
    wordy = "forty,Private,1000,HS,9,Married,Sales,Husband,White,Male,0,0,40,Nowhere,<=50K"
    # Two made-up files: one clean, one with a worded age.
    rows = [("a.csv", "A", dt.date(2026, 1, 30), t, 1, HEADER), ("a.csv", "A", dt.date(2026, 1, 30), t, 2, good)]
    rows += [("b.csv", "B", dt.date(2026, 1, 30), t, 1, HEADER), ("b.csv", "B", dt.date(2026, 1, 30), t, 2, good),
             ("b.csv", "B", dt.date(2026, 1, 30), t, 3, wordy)]
    # A line with a field too many is no drift.
    rows += [("a.csv", "A", dt.date(2026, 1, 30), t, 3, good + ",extra")]
    # In a made-up third file every line gained a column, and nothing is left to infer types from.
    rows += [("c.csv", None, None, t, 1, HEADER + ",more")] + [("c.csv", None, None, t, n, good + ",1") for n in (2, 3)]
    whole = [r for r in file_type_drift(_lines(spark, rows)).collect() if r["file_name"] == "c.csv"]
    assert [(r["position"], r["drifted"], r["n_lines_left_out"]) for r in whole] == [(None, True, 2)]
    out = [r for r in file_type_drift(_lines(spark, rows)).collect() if r["file_name"] != "c.csv"]
    assert {(r["file_name"], r["n_lines_left_out"]) for r in out} == {("a.csv", 1), ("b.csv", 0)}
    by = {(r["file_name"], r["position"]): r for r in out}
    assert by[("a.csv", 1)]["inferred_type"] == "int" and not by[("a.csv", 1)]["drifted"]
    assert by[("b.csv", 1)]["inferred_type"] == "string" and by[("b.csv", 1)]["drifted"]
    assert by[("b.csv", 5)]["column_name"] == "education-num"
    assert sum(r["drifted"] for r in out) == 1
