"""Phrase collocations: the runs of 2 to 5 words that occur together far more often than apart.

A phrase of count a in n words scores a * n / (l * r) at its weakest cut, where
l and r are the counts of its two parts. As a is at most r, no phrase can score
more than n / l for any of its beginnings, nor more than n / r for any of its
ends: the counts of its first and last word bound what a phrase can reach.

So phrases grow best first: a language's rarer words, whose bounds are highest,
are expanded to the phrases that begin or end with them. If the last of the
wanted scores then lies above the bound of all other words, the result is
settled. If not, that score tells which words can still matter, and one more
round with these settles it.

Texts are read once for words, and twice a round for phrases: word pairs are first
counted by hashes, and a filter of fixed size then lets only runs of frequent
pairs be counted as texts. A filter may let through too much, never too little,
so all counts are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.text_hashes import hash_words, mix
from riskframe.plans.base import materialise

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
#: The first round expands the frequent words of each language up to this quantile of their counts.
FIRST_QUANTILE = 0.95
UNKNOWN_LANGUAGE = "und"

_BREAKS = re.compile(r"[.,;:!?\x0A-\x0D]+")
_BREAK = b"."
_BREAK_HASH = hash_words(["."])[0][0]
_PAIR_ODD = np.uint64(0x9FB21C651E98DF25)
#: Characters that are looked at together, and hashes that a task holds before it hands on their counts.
_BLOCK_CHARS = 1_000_000
_MAX_HELD = 1_000_000
#: Bits of a filter as a power of two: 16 MB.
_FILTER_BITS = 27


class HashFilter:
    """A set of hashes in a table of fixed size, which may also hold some that were never put in."""

    def __init__(self, parts: np.ndarray, bits: np.ndarray) -> None:
        self._table = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
        self._table[parts] = bits

    @classmethod
    def of(cls, hashes: DataFrame) -> HashFilter:
        """Built from the only column of a table; what reaches the driver has at most the filter's size."""
        name = hashes.columns[0]
        places = F.array(F.col(name).bitwiseAND((1 << _FILTER_BITS) - 1), F.shiftrightunsigned(name, 64 - _FILTER_BITS))
        found = hashes.select(F.explode(places).alias("place")) \
            .groupBy(F.shiftright("place", 6).alias("part")) \
            .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toPandas()
        return cls(found["part"].to_numpy(np.int64), found["bits"].to_numpy(np.int64).view(np.uint64))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for places in (hashes & np.uint64((1 << _FILTER_BITS) - 1), hashes >> np.uint64(64 - _FILTER_BITS)):
            found &= (self._table[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1
        return found


def _language_blocks(batch: pd.DataFrame) -> Iterator[tuple[str, str]]:
    """The texts of each language in blocks, with a full stop between spaces wherever no phrase may go on.

    A long text is cut at such places only.
    """
    for language, texts in batch.groupby("lang")["text"]:
        held, size = [], 0
        for text in texts:
            start = 0
            while start < len(text):
                stop = _BREAKS.search(text, start + _BLOCK_CHARS) if len(text) - start > _BLOCK_CHARS else None
                part = text[start: stop.end() if stop else len(text)]
                start += len(part)
                held.append(_BREAKS.sub(" . ", part))
                size += len(part)
                if size > _BLOCK_CHARS:
                    yield language, " . ".join(held)
                    held, size = [], 0
        if held:
            yield language, " . ".join(held)


def _words(block: str) -> list[bytes]:
    return block.encode("utf-8", "surrogatepass").lower().split()


def _language_hash(language: str) -> np.uint64:
    return mix(np.array([crc32(language.encode("utf-8", "surrogatepass"))], np.uint64))[0]


def _hashes(language: str, block: str) -> np.ndarray:
    """A hash of each word of the block for this language, and 0 for each full stop between phrases."""
    found, _ = hash_words([block])
    return np.where(found == _BREAK_HASH, np.uint64(0), mix(found ^ _language_hash(language)))


def _count(texts: DataFrame, schema: str, take: Callable[[str, str], Counter]) -> DataFrame:
    """Sum what ``take`` counts in each language's blocks, by language and the counted values."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, Counter] = {}
        for batch in batches:
            for language, block in _language_blocks(batch):
                total.setdefault(language, Counter()).update(take(language, block))
                if sum(map(len, total.values())) > _MAX_HELD:
                    yield from tables(total)
                    total.clear()
        yield from tables(total)

    def tables(total: dict[str, Counter]) -> Iterator[pd.DataFrame]:
        for language, counts in total.items():
            if not counts:
                continue
            yield pd.DataFrame({"lang": language, "phrase": [own.decode("utf-8", "surrogatepass") for own in counts],
                                "a": list(counts.values())})

    return texts.mapInPandas(count, schema).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language, as ``lang``, ``phrase`` and ``a``."""
    def take(_: str, block: str) -> Counter:
        found = Counter(_words(block))
        del found[_BREAK]
        return found

    return _count(texts, "lang string, phrase string, a bigint", take)


def _word_hashes(words: DataFrame) -> DataFrame:
    """Hashes of the words in ``phrase``, as texts have them."""
    def hash_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, own in batch.groupby("lang")["phrase"]:
                yield pd.DataFrame({"hash": _hashes(language, "\n".join(own)).view(np.int64)})

    return words.select("lang", "phrase").mapInPandas(hash_rows, "hash bigint")


def _pairs(hashes: np.ndarray, frequent: HashFilter, ends: HashFilter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all neighbours, whether both are frequent words, and which words are to be expanded."""
    known = (hashes != 0) & frequent.holds(hashes)
    return mix(hashes[:-1] * _PAIR_ODD + hashes[1:]), known[:-1] & known[1:], known & ends.holds(hashes)


def _frequent_pairs(texts: DataFrame, frequent, ends, min_count: int) -> DataFrame:
    """Hashes of the word pairs that occur often enough and begin or end with a word to be expanded."""
    def merged(held: list[tuple]) -> pd.DataFrame:
        hashes, place = np.unique(np.concatenate([own for own, _ in held]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([n for _, n in held]), len(hashes))
        return pd.DataFrame({"pair": hashes.view(np.int64), "a": counts.astype(np.int64)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        for batch in batches:
            for language, block in _language_blocks(batch):
                pairs, known, expanded = _pairs(_hashes(language, block), frequent.value, ends.value)
                held.append(np.unique(pairs[known & (expanded[:-1] | expanded[1:])], return_counts=True))
                if sum(len(own) for own, _ in held) > _MAX_HELD:
                    yield merged(held)
                    held = []
        if held:
            yield merged(held)

    return texts.mapInPandas(count, "pair bigint, a bigint").groupBy("pair").agg(F.sum("a").alias("a")) \
        .where(F.col("a") >= min_count).select("pair")


def count_phrases(texts: DataFrame, words: DataFrame, expanded: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Counts of all phrases of 2 to ``max_words`` words that are frequent and begin or end with an expanded word.

    ``words`` are all frequent words, ``expanded`` some of them. Some phrases of
    other words may be among the result too.
    """
    context = texts.sparkSession.sparkContext
    frequent = context.broadcast(HashFilter.of(_word_hashes(words)))
    ends = context.broadcast(HashFilter.of(_word_hashes(expanded)))
    pairs = context.broadcast(HashFilter.of(_frequent_pairs(texts, frequent, ends, min_count)))

    def take(language: str, block: str) -> Counter:
        words = _words(block)
        neighbours, known, end = _pairs(_hashes(language, block), frequent.value, ends.value)
        counted = end[:-1] | end[1:]  # other pairs have no count yet: they may be frequent
        known[known] = pairs.value.holds(neighbours[known]) | ~counted[known]
        found: Counter = Counter()
        run = known
        for length in range(2, max_words + 1):
            if length > 2:
                run = run[:-1] & known[length - 2:]
            places = np.flatnonzero(run & (end[:len(run)] | end[length - 1:])).tolist()
            found.update(b" ".join(words[i: i + length]) for i in places)
        return found

    return _count(texts, "lang string, phrase string, a bigint", take).where(F.col("a") >= min_count)


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(phrases: DataFrame, words: DataFrame, limits: DataFrame) -> DataFrame:
    """The phrases that no longer one makes needless, with the counts and the score of their weakest cut.

    ``limits`` has each language's number of words ``n`` and the highest count
    ``upto`` of an expanded word; only phrases between two such words are scored.
    """
    split = phrases.withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    # a longer phrase of the same count has one of the same count that is longer by one word only
    longer = split.where(size > 2).select("lang", "a", F.explode(F.array(
        _part(F.col("words"), 1, size - 1), _part(F.col("words"), 2, size - 1))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    parts = words.select("lang", "phrase", "a").unionByName(phrases)
    cuts = split.select("lang", "phrase", "a", size.alias("size"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")) \
        .select("lang", "phrase", "a", "size", "k", _part(F.col("words"), 1, F.col("k")).alias("first"),
                _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    scored = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"]) \
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]) \
        .join(F.broadcast(limits), "lang") \
        .where((F.col("k") > 1) | (F.col("l") <= F.col("upto"))) \
        .where((F.col("k") < F.col("size") - 1) | (F.col("r") <= F.col("upto"))) \
        .withColumn("score", F.expr("(cast(1000 as decimal(4)) * cast(a as decimal(17)) * cast(n as decimal(17)))"
                                    " div (cast(l as decimal(19)) * cast(r as decimal(19)))")) \
        .groupBy("lang", "phrase", "a", "n", "size") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.count("*").alias("cuts")) \
        .where(F.col("cuts") == F.col("size") - 1)
    return scored.join(longer, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (F.col("longer") < F.col("a"))) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _best(scored: DataFrame, top: int) -> DataFrame:
    """Rank each language's best phrases; parts of a language are cut to their best first, so that none is sorted whole."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = scored.withColumn("part", part) \
        .withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("place") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")) \
        .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _limits(spark: SparkSession, upto: dict[str, int], totals: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(language, totals[language], limit) for language, limit in upto.items()],
                                 "lang string, n bigint, upto bigint")


def mine_phrases(documents: DataFrame, text_col: str = "text", language_col: str = "lang", top: int = TOP,
                 min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 first_quantile: float = FIRST_QUANTILE) -> DataFrame:
    """Each language's ``top`` phrases by score, ties by count, then by the phrase's bytes.

    The result has ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and
    ``r`` (the counts of the parts at its weakest cut), ``n`` (the words of the
    language) and ``score``, in thousandths and rounded down. Phrases that
    always stand inside one longer phrase are left out. Words are lower-cased
    (A-Z), lie between spaces or tabs and don't cross punctuation or lines. A null
    language counts as "und"; null and empty texts have no words, and tables
    without frequent phrases give no rows. Repeated rows count as often as they
    occur; other columns are not looked at. Languages must be few enough to be listed.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(language_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                             F.col(text_col).alias("text")).where("text is not null")
    counted = materialise(count_words(texts), "word_counts")
    frequent = F.when(F.col("a") >= min_count, F.col("a"))
    languages = counted.groupBy("lang").agg(
        F.sum("a").alias("n"), F.max(frequent).alias("most"),
        F.percentile_approx(frequent, first_quantile).alias("first")).where("most is not null").collect()
    totals, most = {r.lang: r.n for r in languages}, {r.lang: r.most for r in languages}
    words = counted.where(F.col("a") >= min_count)
    upto, results = {r.lang: r.first for r in languages}, []
    while upto:
        limits = _limits(spark, upto, totals)
        own_words = words.join(F.broadcast(limits.select("lang", "upto")), "lang")
        phrases = materialise(count_phrases(texts.where(F.col("lang").isin(list(upto))), own_words,
                                            own_words.where(F.col("a") <= F.col("upto")), min_count, max_words), "phrases")
        best = materialise(_best(score_phrases(phrases, words, limits), top), "collocations")
        reached = {r.lang: r.score for r in best.where(F.col("rank") == top).select("lang", "score").collect()}
        further = {}
        for language, limit in upto.items():
            last = reached.get(language, 0)
            if limit < most[language] and last <= 1000 * totals[language] // (limit + 1):
                further[language] = min(most[language], 1000 * totals[language] // last) if last else most[language]
        results.append(best.where(~F.col("lang").isin(list(further))))
        upto = further
    found = spark.createDataFrame([], "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint")
    for result in results:
        found = found.unionByName(result)
    return found
