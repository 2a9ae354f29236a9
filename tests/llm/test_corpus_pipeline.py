from pyspark.sql import functions as F

import corpus_pipeline
from mixtab.llm.jaccard_join import jaccard_components
from mixtab.llm.line_dedup import without_near_lines
from mixtab.llm.mixing import source_targets, word_count
from tests.conftest import data_dir


def test_each_stage_works_on_what_the_one_before_it_kept(spark, monkeypatch):
    seen = []

    def watched(stage):
        def run(spark, docs, folder):
            seen.append(docs)
            return stage(spark, docs, folder)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    folder = data_dir("sf0.001")
    packed = corpus_pipeline.run(spark, folder).collect()
    docs, good, fewer_lines, single, mix = seen
    assert all(d.dtypes == docs.dtypes for d in seen)

    ids = [{r.doc_id for r in d.select("doc_id").collect()} for d in seen]
    assert all(after <= before for before, after in zip(ids, ids[1:]))
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = {q: [d in ids[1] for d in ids[0] if quality.get(d) == q] for q in (0, 1)}
    assert sum(kept[1]) > 0.9 * len(kept[1]) and sum(kept[0]) < 0.1 * len(kept[0])

    assert without_near_lines(fewer_lines).agg(F.sum("removed_lines")).first()[0] == 0
    assert jaccard_components(single).where("doc_id <> component_id").count() == 0

    sizes = lambda d: d.select("source", word_count(F.col("text")).alias("size"))
    taken = {r.source: r.n for r in sizes(mix).groupBy("source").agg(F.sum("size").alias("n")).collect()}
    largest = max(r.size for r in sizes(single).collect())
    for r in source_targets(sizes(single)).collect():
        assert abs(taken.get(r.source, 0) - r.target) <= 2 * largest

    # Every copy in the mix is packed, and no sequence has gaps or is too long.
    assert sum(r.piece == 0 for r in packed) == mix.count()
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
