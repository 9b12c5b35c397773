"""One document of each near-duplicate group stays, and the stages fit together."""

from __future__ import annotations

import os

import corpus_pipeline
from gridlens.llm.simhash import drop_near_duplicates


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(3, text), (1, text), (2, "other words here"), (2, "other words here"), (None, text), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, component_id string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["1", "2", "5", "None"]


def test_stages_over_a_table(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tokens = corpus_pipeline.run(spark, root)
    ids = [r.doc_id for r in tokens.collect()]
    assert 0 < len(ids) == len(set(ids)) < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), root).columns == docs.columns
