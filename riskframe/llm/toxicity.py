"""Toxicity by compression distance: a passage is closer to the kind of text whose dictionary compresses it better.

Two zstandard dictionaries share a stock of ordinary text. One also holds the
words that set toxic text apart, the other those of ordinary text, so lengths
differ only where a passage, or a part of a word, is typical of one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.components import settled

#: Labelled rows of each class that a model is fitted on, at most, in the order of their hash.
MAX_ROWS_PER_CLASS = 6000
WINDOW_WORDS = 6
#: Letters at a word's beginning that count by themselves: they catch words with many endings.
BEGINNING = 5
#: How many standard errors a word's log ratio between the classes must lie from that of all words.
MIN_Z = 3.5
WORD_BYTES, SHARED_BYTES = 8000, 32_000
_LEVEL = 3
_WORD = r"[\p{L}\p{M}]+"


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries of ordinary and toxic text, and the weights that turn lengths into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    prepared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    prepared.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=prepared, write_content_size=False, write_dict_id=False)


class _Distance:
    """Features of a text from the compressed lengths of its windows."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        self._ordinary, self._toxic = _compressor(ordinary), _compressor(toxic)

    def features(self, text: str | None) -> tuple[float, ...]:
        words = (text or "").lower().split()
        if not words:
            return 0.0, 0.0, 0.0, 0.0
        windows = [f" {' '.join(words[i: i + WINDOW_WORDS])} ".encode("utf-8", "replace")
                   for i in range(0, len(words), WINDOW_WORDS)]
        closer = np.array([len(self._ordinary.compress(w)) - len(self._toxic.compress(w)) for w in windows], float)
        far = np.maximum(closer - 2, 0)
        return (float(np.clip(closer.mean(), -2, 2)), min(closer.max(), 8.0), float(np.log1p(far.sum())),
                float(np.sqrt(far.mean())))


def _typical_words(sample: DataFrame) -> dict[int, list[str]]:
    """Words and word beginnings of each class, least telling first, by how many different places they stand in.

    A place is the whole word and its neighbours.
    Copies of one document add no new neighbours, so words that are frequent only in copies don't count.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))
    at = sample.select("label", words.alias("w")).select("label", F.posexplode("w").alias("i", "word"), "w")
    place = F.xxhash64(F.get("w", F.col("i") - 1), F.col("word"), F.get("w", F.col("i") + 1))
    parts = F.array_distinct(F.array("word", F.substring("word", 1, BEGINNING)))
    found = settled(at.select("label", F.explode(parts).alias("word"), place.alias("place")).distinct().groupBy("word").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("toxic"), F.count(F.when(F.col("label") == 0, 1)).alias("ordinary")))
    totals = found.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first()
    ratio = F.log((F.col("toxic") + 0.5) / (F.col("ordinary") + 0.5)) - float(
        np.log(((totals["toxic"] or 0) + 0.5) / ((totals["ordinary"] or 0) + 0.5)))
    score = ratio / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("ordinary") + 0.5))
    telling = found.select("word", ratio.alias("ratio"), score.alias("score")) \
        .where((F.abs("ratio") > 2) & (F.abs("score") > MIN_Z))
    most = {1: telling.where("score > 0").orderBy(F.desc("score"), "word"),
            0: telling.where("score < 0").orderBy("score", "word")}
    return {label: [r["word"] for r in rows.limit(WORD_BYTES // 4).collect()][::-1] for label, rows in most.items()}


def _fit_weights(features: np.ndarray, labels: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge; the last weight is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.01 * row_weights.sum() / max(1, len(x))] * x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (row_weights * (labels - p)) - ridge @ weights
        step = np.linalg.solve((x.T * (row_weights * p * (1 - p))) @ x + ridge + 1e-9 * np.eye(len(weights)), slope)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows_per_class: int = MAX_ROWS_PER_CLASS) -> ToxicityModel:
    """Learn the dictionaries and the calibration from documents labelled 1 (toxic) or 0.

    ``labels`` has the ids and labels. Of each class at most
    ``max_rows_per_class`` documents are used, in the order of their ids' hash;
    their weights restore the classes' true shares. Rows without an id, a text
    or a label are left out, repeated texts count once, and an id with several
    labels counts as toxic. Without labelled texts every text scores 0.5.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("text")
    chosen = known.where("label = 1").orderBy(F.xxhash64("id")).limit(max_rows_per_class) \
        .union(known.where("label = 0").orderBy(F.xxhash64("id")).limit(max_rows_per_class))
    sample = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null") \
        .join(F.broadcast(chosen), "id").dropDuplicates(["text", "label"]).select("text", "label").persist()
    try:
        words = _typical_words(sample)
        start = F.pmod(order, F.greatest(F.length("text") - 100, F.lit(1))) + 1
        pieces = sample.where("label = 0").orderBy(order).limit(SHARED_BYTES // 80) \
            .select(F.lower(F.substring(F.col("text"), start.cast("int"), F.lit(110))).alias("piece")).collect()
        shared = " ".join(r["piece"] for r in pieces).encode()[:SHARED_BYTES]
        own = {label: f" {' '.join(w)} ".encode()[-WORD_BYTES:] for label, w in words.items()}
        size = max(len(b) for b in own.values())
        ordinary, toxic = (shared + own[label].rjust(size) for label in (0, 1))
        measured = _with_features(sample, ordinary, toxic, "text").select("features", "label").toPandas()
    finally:
        sample.unpersist()
    labels = measured["label"].to_numpy(float)
    if not len(labels):
        return ToxicityModel(ordinary, toxic, (0.0,) * 5)
    taken = {label: max(1, int((labels == label).sum())) for label in (0, 1)}
    row_weights = np.where(labels == 1, counts.get(1, 0) / taken[1], counts.get(0, 0) / taken[0])
    weights = _fit_weights(np.array(measured["features"].tolist(), float), labels, row_weights)
    return ToxicityModel(ordinary, toxic, tuple(map(float, weights)))


def _with_features(rows: DataFrame, ordinary: bytes, toxic: bytes, text_col: str) -> DataFrame:
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distance = _Distance(ordinary, toxic)
        for texts in batches:
            yield pd.Series([distance.features(text) for text in texts], dtype=object)

    return rows.withColumn("features", F.pandas_udf(measure, "array<double>")(F.col(text_col)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text",
                   output: str = "score") -> DataFrame:
    """Add the probability, from 0 to 1, that each text is toxic, from all windows of the whole text.

    Null and empty texts get the score of a text without any telling window.
    All rows and other columns stay; a column of the output's name is replaced.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distance, weights = _Distance(model.ordinary, model.toxic), np.array(model.weights)
        for texts in batches:
            features = np.array([(*distance.features(text), 1.0) for text in texts], float).reshape(-1, len(weights))
            yield pd.Series(1 / (1 + np.exp(-np.clip(features @ weights, -30, 30))))

    return documents.withColumn(output, F.pandas_udf(score, "double")(F.col(text_col)))
