"""The whole pipeline on a small folder, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_packs(spark, tiny, odd):
    for folder in (tiny, odd):
        docs = corpus_pipeline.read_documents(spark, folder)
        columns, before = docs.columns, docs.count()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
            assert docs.columns == columns
            assert before // 4 < docs.count() <= before, name
            before = docs.count()
        assert corpus_pipeline.run(spark, folder).where("length > 0").count() >= before
