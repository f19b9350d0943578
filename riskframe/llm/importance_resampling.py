"""Importance resampling: draw the documents that look most like a target collection.

Texts are described by how often their words and word pairs fall into hashed
buckets. A bucket's gain is the log-ratio of its shares in the target and in
the corpus, and a document's weight is the mean gain of its features.

The vocabulary has a head and a tail. Frequent words carry their checksum, and
pairs of two frequent words their bucket; both tables have a fixed size and go
to every task. All other features are checksummed where they occur. The tables
only save time: a feature's bucket is the same either way.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.text_hashes import in_blocks
from riskframe.plans.base import materialise

BUCKETS = 10_000
HEAD_WORDS = 2048
MIN_WORDS = 20
SHARE_PERCENT = 25
SEED = 7
#: A task's word counter is cut back to its most frequent words when it has grown to this size.
_MAX_COUNTED = 300_000
#: Bytes of a UTF-8 text: A-Z become a-z, ASCII characters other than letters and digits become spaces.
_WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words (A-Z only) between ASCII characters that are neither letters nor digits."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class Head(NamedTuple):
    """Frequent words: their numbers, their checksums, and the bucket of every pair of them."""

    numbers: dict[bytes, int]
    checksums: np.ndarray
    pairs: np.ndarray
    buckets: int


def build_head(words: Sequence[bytes], buckets: int = BUCKETS) -> Head:
    """The tables of some words; a pair's checksum goes on from that of its first word and a space."""
    checksums = [crc32(word) for word in words]
    pairs = np.zeros((len(words), len(words)), np.uint32)
    for i, checksum in enumerate(checksums):
        pairs[i] = np.fromiter(map(crc32, words, repeat(crc32(b" ", checksum))), np.uint32, len(words))
    return Head({word: i for i, word in enumerate(words)}, np.array(checksums, np.uint32), pairs % buckets, buckets)


def _some_frequent_words(documents: DataFrame, text_col: str, size: int) -> list[bytes]:
    """Words that are frequent over all texts, by counts that leave out what is rare within a task."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(split_words(text))
                if len(total) > _MAX_COUNTED:
                    total = Counter(dict(total.most_common(_MAX_COUNTED // 4)))
        yield pd.DataFrame(total.most_common(4 * size), columns=["word", "n"])

    counted = documents.select(F.col(text_col).alias("text")).mapInPandas(count, "word binary, n bigint")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [bytes(row.word) for row in top.collect()]


def text_features(texts: Sequence[str | None], head: Head) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words of the texts, buckets of each word with the next one, and where each text's words begin.

    The last word of a text has no next one: its pair's bucket is -1.
    """
    split = [split_words(text) for text in texts]
    bounds = np.concatenate([[0], np.cumsum([len(words) for words in split], dtype=np.int64)])
    words = [word for own in split for word in own]
    numbers = np.fromiter(map(head.numbers.get, words, repeat(-1)), np.int64, len(words))
    checksums = np.zeros(len(words), np.uint32)
    frequent = numbers >= 0
    checksums[frequent] = head.checksums[numbers[frequent]]
    tail = np.flatnonzero(~frequent)
    checksums[tail] = np.fromiter((crc32(words[i]) for i in tail.tolist()), np.uint32, len(tail))

    pairs = np.full(len(words), -1, np.int64)
    has_next = np.ones(len(words), bool)
    has_next[bounds[1:][np.diff(bounds) > 0] - 1] = False
    both = np.flatnonzero(has_next[:-1] & frequent[:-1] & frequent[1:])
    pairs[both] = head.pairs[numbers[both], numbers[both + 1]]
    other = np.flatnonzero(has_next[:-1] & ~(frequent[:-1] & frequent[1:]))
    starts = checksums[other].tolist()
    found = (crc32(b" " + words[i + 1], start) for i, start in zip(other.tolist(), starts, strict=True))
    pairs[other] = np.fromiter(found, np.int64, len(other)) % head.buckets
    return (checksums % head.buckets).astype(np.int64), pairs, bounds


def bucket_totals(texts: DataFrame, text_col: str, head) -> np.ndarray:
    """How many features of all texts fall into each bucket. ``head`` is a broadcast ``Head``."""
    buckets = head.value.buckets

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            own = batch["text"].tolist()
            for start, stop in in_blocks(own):
                words, pairs, _ = text_features(own[start:stop], head.value)
                total += np.bincount(words, minlength=buckets + 1)
                total += np.bincount(np.where(pairs < 0, buckets, pairs), minlength=buckets + 1)
        found = np.flatnonzero(total[:buckets])
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    counted = texts.select(F.col(text_col).alias("text")).where("text is not null") \
        .mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row a bucket at most
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    buckets = len(corpus)
    all_corpus, all_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, head, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down; 0 without words) of each document."""
    table = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, n_words, n_features, weights = batch["text"].tolist(), [], [], []
            for start, stop in in_blocks(own):
                words, pairs, bounds = text_features(own[start:stop], head.value)
                gain = table.value[words] + np.where(pairs < 0, 0, table.value[pairs])
                sums = np.diff(np.concatenate([[0], np.cumsum(gain)])[bounds])
                n = np.diff(bounds)
                features = np.maximum(2 * n - 1, 0)
                n_words.append(n)
                n_features.append(features)
                weights.append(sums // np.maximum(features, 1))
            yield pd.DataFrame({"id": batch["id"], **{
                name: np.concatenate(parts) if parts else np.zeros(0, np.int64)
                for name, parts in (("n_words", n_words), ("n_features", n_features), ("weight", weights))}})

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInPandas(weigh_texts, f"id {kind}, n_words bigint, n_features bigint, weight bigint") \
        .withColumnRenamed("id", id_col)


def _ranked(scored: DataFrame, id_col: str, min_words: int, share_percent: int) -> DataFrame:
    """Rank the best share of the documents that have enough words.

    Scores are whole numbers within a range of some ten thousand, so a table of
    their counts is small. It tells how many documents stand before each score,
    and only documents of one score have to be put in order together.
    """
    enough = F.col("n_words") >= min_words
    counts = sorted(((r.score, r["count"]) for r in scored.where(enough).groupBy("score").count().collect()), reverse=True)
    wanted = sum(n for _, n in counts) * share_percent // 100
    before, offsets = 0, []
    for score, n in counts:
        if before >= wanted:
            break
        offsets.append((score, before))
        before += n
    lowest = offsets[-1][0] if offsets else None
    near = F.coalesce(enough & (F.col("score") >= F.lit(lowest)), F.lit(False))
    table = scored.sparkSession.createDataFrame(offsets, "score bigint, before bigint")
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last(id_col)))
    best = scored.where(near).join(F.broadcast(table), "score") \
        .withColumn("rank", F.when(place <= wanted, place)).select(*scored.columns, "rank")
    return best.unionByName(scored.where(~near).withColumn("rank", F.lit(None).cast("bigint")))


def resample(documents: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED, buckets: int = BUCKETS, head_words: int = HEAD_WORDS) -> DataFrame:
    """Draw ``share_percent`` of the documents, the likelier the more they look like the texts of ``target``.

    The result has one row per document: the id, ``n_words``, ``n_features``,
    ``weight``, ``score`` (the weight plus seeded Gumbel noise, in thousandths)
    and ``rank``, from 1 for the highest score, null for documents that aren't
    drawn. Ties go to the smaller id. Documents of fewer than ``min_words`` words are
    never drawn; null and empty texts have no words and weight 0. An empty
    target or corpus only has smoothed shares. Repeated rows count and are drawn
    as often as they occur; a null id is hashed as an empty one. Other columns
    are not looked at.
    """
    spark = documents.sparkSession
    head = spark.sparkContext.broadcast(build_head(_some_frequent_words(documents, text_col, head_words), buckets))
    gains = bucket_gains(bucket_totals(documents, text_col, head), bucket_totals(target, target_text_col, head))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
                                .cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    # scored once: the table of scores and the ranks both come from it
    scored = materialise(weigh(documents, gains, head, id_col, text_col)
                         .withColumn("score", F.col("weight") + noise), "weighed_documents")
    return _ranked(scored, id_col, min_words, share_percent)
