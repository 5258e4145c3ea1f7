"""The corpus pipeline from documents to packed sequences, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import SCHEMA, sentence


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    # Made-up texts with one case for each stage.
    plain = [sentence(rng, 150) for _ in range(12)]
    item, shared = sentence(rng, 20, "uy"), sentence(rng, 60, "uy")
    texts = [*plain, plain[0], plain[1] + " end", f"{plain[2][::-1]} {shared}", f"{plain[3][::-1]} {shared}", f"{item} {sentence(rng, 30)}", None, "12 34 !!", ""]
    rows = [(i, t, "en", "s", None if t is None else len(t), None) for i, t in enumerate(texts)]
    rows.append(rows[5])  # the same row once more
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == before.schema.names
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(left["language"]) == set(range(17))
    assert set(left["near_copies"]) == {*range(12), 14, 15, 16}
    assert shared in left["repeated_strings"][14] and shared not in left["repeated_strings"][15]
    assert set(left["test_items"]) == {*range(12), 14, 15}
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == set(left["test_items"])
