"""Learned operators by held-out accuracy, and vectors against all pairs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.llm import languages, likelihood, quality, vectors
from carepulse.llm.text import read_table


@pytest.fixture(scope="module")
def stored_docs(sf001) -> str:
    return sf001


def test_languages_of_held_out_documents(spark, stored_docs):
    found = languages.document_languages(spark, stored_docs).join(read_table(spark, stored_docs, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark, docs, no_docs):
    profiles = languages.language_profiles(docs)
    got = {r["doc_id"]: r["lang_pred"] for r in languages.identify_language(docs, profiles).collect()}
    assert {k for k, lang in got.items() if lang == "und"} == {39, 40, 41, 43}
    assert languages.identify_language(docs, {}).where("lang_pred != 'und'").count() == 0
    assert languages.keep_identified(docs, profiles).columns == docs.columns


def test_quality_of_held_out_documents(spark, stored_docs):
    found = quality.document_quality(spark, stored_docs).join(read_table(spark, stored_docs, "labels"), "doc_id").where("held_out and quality is not null")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    assert found.where("score < 0 or score > 1").count() == 0


def test_quality_without_labels(spark, docs):
    stats = quality.document_statistics(docs)
    model = quality.fit_quality(stats.limit(0).withColumn("label", F.lit(1)))
    assert {r["score"] for r in quality.score_quality(stats, model).collect()} == {0.5}


def test_shuffled_words_are_less_likely(spark):
    # Made-up sentences with a fixed word order, and the same words out of order.
    rng = random.Random(1)
    verse = "the old man walks down to the green river and waits there for a small boat".split()
    rows = [(i, " ".join(verse[i % 5:] * 3)) for i in range(3000)] + [(5000 + i, " ".join(rng.sample(verse * 3, 48))) for i in range(20)] + [(9000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = likelihood.corpus_vocabulary(docs)
    got = {r["doc_id"]: r for r in likelihood.score_likelihood(docs, words, likelihood.train(docs, words)).collect()}
    mean = lambda ids: np.mean([got[i]["mean_log_likelihood"] for i in ids])
    assert mean(range(3000)) > mean(range(5000, 5020)) + 0.3
    assert got[9000]["n_words"] == 0 and got[9000]["mean_log_likelihood"] is None


def test_every_text_is_learned_from(spark):
    # Made-up texts, each a table of its own.
    for i in range(3):
        docs = spark.createDataFrame([(i, "one two three four " * 20)], "doc_id long, text string")
        assert likelihood.train(docs, likelihood.corpus_vocabulary(docs)).outer.any()


def test_rarer_words_are_scored_by_their_counts(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "VOCABULARY", 2)
    monkeypatch.setattr(likelihood, "GROWTH", 0)
    monkeypatch.setattr(likelihood, "CLASSES", 6)  # one class for all rarer words
    times = {"a": 90, "b": 80, "c": 40, "d": 5, "e": 1}
    docs = spark.createDataFrame([(i, w) for i, (w, n) in enumerate(times.items()) for _ in range(n)], "doc_id long, text string")
    words = likelihood.corpus_vocabulary(docs)
    found = likelihood.score_likelihood(docs, words, likelihood.train(docs, words)).collect()
    assert len(found) == sum(times.values())
    score = {r["doc_id"]: r["log_likelihood"] for r in found}
    assert score[2] - score[4] == pytest.approx(np.log(40)) and score[3] - score[4] == pytest.approx(np.log(5))


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 16))
    x = np.vstack([x, x[:80] + rng.normal(0, 0.07, (80, 16)), x[:5], 2 * x[5:8]]).astype(np.float32)
    label = np.arange(len(x)) % 2 * 0 + 1
    rows = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(x, label, strict=True))]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, x[0].tolist(), None), (n + 4, [None] * 16, 1), (n + 5, [], 1), (n + 6, x[0].tolist(), 2)]
    got = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors.unit_rows(x)
    want = (unit @ unit.T >= vectors.COSINE).sum(axis=1) - 1
    links = np.array([got[i]["n_links"] for i in range(n)])
    assert (links <= want).all() and links.sum() >= 0.97 * want.sum() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(n, n + 7))


@pytest.mark.parametrize("block", [20_000, 150])
def test_links_of_a_group_that_spreads_over_many_clusters(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "CLUSTER", 40)
    monkeypatch.setattr(vectors, "BLOCK", block, raising=False)
    rng = np.random.default_rng(6)
    x = np.vstack([rng.normal(size=16) + rng.normal(0, 0.2, (400, 16)), rng.normal(size=(100, 16))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    got = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors.unit_rows(x)
    want = (unit @ unit.T >= vectors.COSINE).sum(axis=1) - 1
    links = np.array([got[i]["n_links"] for i in range(len(x))])
    assert (links <= want).all() and links.sum() >= vectors.RECALL * want.sum() > 10_000


def test_both_ends_of_a_link_count_it(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CLUSTER", 300)
    monkeypatch.setattr(vectors, "BLOCK", 150)
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(size=16) + rng.normal(0, 0.29, (60, 16)) for _ in range(15)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    got = [r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()]
    size = {}
    for r in got:
        size[r["component_id"]] = size.get(r["component_id"], 0) + 1
    assert sum(r["n_links"] for r in got) % 2 == 0
    assert all((r["n_links"] > 0) == (size[r["component_id"]] > 1) for r in got) and 1 in size.values()
