"""The corpus pipeline stage by stage on a small table."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality", "exact duplicates", "near duplicates", "mixing", "packing"]
    before = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = corpus_pipeline.stored(stage(spark, before, sf_small), "stage")
        assert after.columns == docs.columns
        assert 0 < after.count() <= before.count() and after.exceptAll(before).count() == 0
        before = after
    assert before.select("text").distinct().count() == before.count()
    assert corpus_pipeline.run(spark, sf_small).where("length > 0").count() > 0
