"""Language identification by rank-order n-gram profiles.

Every language has a profile: its most frequent n-grams in order of frequency,
counted over all labelled texts. A text's own profile is compared with each of
them by the out-of-place distance: how far each n-gram's rank lies from its rank
in the language profile, with the profile's length for n-grams that are not in
it. The nearest profile wins; ties go to the language first in alphabet.

N-grams are one to four bytes of the folded text: ASCII letters lower-cased,
other ASCII characters one space, no n-gram with a space inside.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.text import pieces, read_table, record, text_bytes

PROFILE = 300
ORDERS = 4
UNKNOWN = "und"
_FOLD = np.full(256, 32, np.uint64)
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _grams(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one text and their counts."""
    x = np.concatenate([_FOLD[[32]], _FOLD[text], _FOLD[[32]]])
    space = x == 32
    x = x[~(space & np.roll(space, 1))] if len(x) > 2 else x
    space, found, gram = x == 32, [], x
    found.append(x[~space])
    inner = np.zeros(len(x), bool)
    for n in range(2, ORDERS + 1):
        gram = (gram[:-1] << np.uint64(8)) | x[n - 1:]
        inner = inner[:-1] | (space[n - 2: -1] if n > 2 else False)
        found.append(gram[~inner])
    return np.unique(np.concatenate(found), return_counts=True)


def _top(gram: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, in order; ties by n-gram."""
    if len(gram) > PROFILE:
        least = np.partition(count, -PROFILE)[-PROFILE]
        gram, count = gram[count >= least], count[count >= least]
    return gram[np.lexsort((gram, -count))][:PROFILE]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
    total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for i, j in pieces(batch):
            data, offsets = text_bytes(batch.column("text").slice(i, j - i))
            by: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for k in range(j - i):
                by.setdefault(langs[i + k], []).append(_grams(data[offsets[k]: offsets[k + 1]]))
            for lang, found in by.items():
                found += [total[lang]] if lang in total else []
                gram, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.zeros(len(gram), np.int64)
                np.add.at(n, at, np.concatenate([c for _, c in found]))
                total[lang] = gram, n
    for lang, (gram, n) in total.items():
        yield record(schema, pa.array([lang] * len(gram)), gram.astype(np.int64), n)


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The profile of every non-null ``lang`` over all its texts.

    A profile has ``PROFILE`` n-grams at most, so what reaches the driver depends
    on the number of languages only. Rows without text or lang are left out.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE)
    found: dict[str, list[tuple[int, int]]] = {}
    for r in top.collect():
        found.setdefault(r["lang"], []).append((r["rank"], r["gram"]))
    return {lang: np.array([g for _, g in sorted(found[lang])], np.uint64) for lang in sorted(found)}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``und`` with score 0 is given to a null text, a text without any letter, and
    to all texts if there are no profiles. The score is 1 for a text whose profile
    equals the language's and 0 for one that shares nothing with it.
    """
    predict = _predictor(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])
        for batch in batches:
            found = predict(batch)
            yield record(schema, batch.column("doc_id"), [x for x, _ in found], [s for _, s in found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with all their columns."""
    predict = _predictor(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([lang != UNKNOWN for lang, _ in predict(batch)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _predictor(profiles: dict[str, np.ndarray]) -> Callable[[pa.RecordBatch], list[tuple[str, float]]]:
    """A function that gives the language and score of each text of a batch."""
    langs = list(profiles)
    known = np.unique(np.concatenate(list(profiles.values()))) if langs else np.zeros(0, np.uint64)
    ranks = np.full((len(known) + 1, len(langs)), -1, np.int64)
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def predict(text: np.ndarray) -> tuple[str, float]:
        if not len(known) or not _has_letter(text):
            return UNKNOWN, 0.0
        top = _top(*_grams(text))
        if not len(top):
            return langs[0], 0.0
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        rank = ranks[at]
        away = np.where(rank < 0, PROFILE, np.abs(rank - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return langs[best], 1.0 - float(away[best]) / (PROFILE * len(top))

    def run(batch: pa.RecordBatch) -> list[tuple[str, float]]:
        found = []
        for i, j in pieces(batch):
            data, offsets = text_bytes(batch.column("text").slice(i, j - i))
            found += [predict(data[offsets[k]: offsets[k + 1]]) for k in range(j - i)]
        return found

    return run


def _has_letter(text: np.ndarray) -> bool:
    if (((text | 32) >= 97) & ((text | 32) <= 122) & (text < 128)).any():
        return True
    return bool((text >= 128).any()) and any(c.isalpha() for c in text.tobytes().decode("utf-8", "ignore"))


def id_share(parts: int) -> Column:
    """A number from 0 to parts - 1 that depends on the document's id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them.

    Returns doc_id, held_out (true for the quarter that profiles never see),
    lang_pred and score.
    """
    docs = read_table(spark, data_dir, "documents")
    profiles = language_profiles(docs.where(id_share(4) != 2))
    return identify_language(docs, profiles).select(
        "doc_id", (id_share(4) == 2).alias("held_out"), "lang_pred", "score")
