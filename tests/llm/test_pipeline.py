"""The stages one after another, and the report on what each of them removes."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_and_their_report_agree(spark):
    base = os.path.join(data_root(), "odd")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    tokens = corpus_pipeline.run(spark, base)
    rows = corpus_pipeline.source_report(spark, base).collect()
    assert tokens.select("doc_id").distinct().count() == tokens.count() > 0
    assert tokens.join(documents, "doc_id", "left_anti").isEmpty()
    left = documents.count()
    for place, (name, _) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        own = [r for r in rows if r.place == place]
        assert {r.stage for r in own} == {name} and len({r.source for r in own}) == len(own)
        assert sum(r.n_documents for r in own) == left
        assert all(0 <= r.n_removed <= r.n_documents and r.n_characters_removed >= 0 for r in own)
        left -= sum(r.n_removed for r in own)
    assert tokens.count() == left


def test_no_documents_at_all(spark, tmp_path):
    base = os.path.join(data_root(), "odd")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert corpus_pipeline.source_report(spark, str(tmp_path)).isEmpty()
