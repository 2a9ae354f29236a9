import zlib

from pyspark.sql import functions as F

from mixtab.llm import jobs
from tests.conftest import data_dir


def test_labels_held_out_do_not_reach_the_quality_scores(spark, tmp_path):
    folder = data_dir("sf0.001")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.expr(jobs.HELD_OUT)
    turned = labels.withColumn("quality", F.when(held, 1 - F.col("quality")).otherwise(F.col("quality")))
    for name, table in {"documents": spark.read.parquet(f"{folder}/documents.parquet"), "labels": turned}.items():
        table.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    before, after = ({r.doc_id: r for r in jobs.document_quality_scores(spark, f).collect()} for f in (folder, str(tmp_path)))
    assert before.keys() == after.keys() and len(before) == 200
    for doc_id, r in before.items():
        assert r.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1
        assert abs(r.score - after[doc_id].score) < 1e-6


def test_source_mix_counts_the_words_it_takes(spark):
    rows = jobs.source_mix(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 200 and all(r.taken == r.size * r.copies <= 3 * r.size for r in rows)
    assert sum(r.size for r in rows) == sum({r.source: r.source_size for r in rows}.values())
