"""Benchmark decontamination: find the word windows of test items in training texts, and take them out.

The windows of all items form a hash table that is sent to every task, so that
training texts are scanned where they are read; only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.words import windows, word_hashes, words

WINDOW_WORDS = 10
#: A window table of up to this many rows (about 150 bytes each) is sent to every task; a larger one is shuffled.
MAX_BROADCAST_WINDOWS = 500_000


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Distinct windows of the items: their word hashes and the sorted ids of the items that hold them.

    An item with fewer words than a window is one window; one without words has none.
    """
    hashed = items.select(F.col(id_col).cast("string").alias("item"), word_hashes(words(F.col(text_col))).alias("h"))
    grams = F.when(F.size("h") >= size, windows(F.col("h"), size)).when(F.size("h") > 0, F.array(F.col("h")))
    return hashed.select("item", F.explode(grams).alias("item_window")).groupBy("item_window") \
        .agg(F.array_sort(F.collect_set("item")).alias("items")) \
        .select("item_window", "items", F.xxhash64("item_window").alias("window_hash"),
                F.size("item_window").alias("length"))


def find_items(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Which test items occur in each document, and which of its words belong to them.

    An item occurs where one of its windows of ``size`` consecutive words does
    (lower-cased, without punctuation); each word inside an occurrence is hit.
    The result has one row per input row: the id, ``text_hash``, ``n_words``,
    ``n_hit``, ``items`` (sorted ids, as text) and ``spans`` (disjoint word
    ranges that are hit, in order, each with its first word and the word after
    its last). Null and empty texts have no words and no hits, and an empty item table gives
    none. Repeated rows each get their row; other columns are not looked at.
    """
    spark = documents.sparkSession
    known = item_windows(items, item_id_col, item_text_col, size)
    extent = known.agg(F.count("*").alias("rows"), F.collect_set("length").alias("lengths")).first()
    # the empty window matches every document, which keeps those without hits and counts repeated rows
    none = spark.range(1).select(F.expr("cast(array() as array<bigint>)").alias("item_window"),
                                 F.expr("cast(array() as array<string>)").alias("items")) \
        .select("*", F.xxhash64("item_window").alias("window_hash"), F.lit(0).alias("length"))
    known = known.unionByName(none)
    if extent["rows"] <= MAX_BROADCAST_WINDOWS:
        known = F.broadcast(known)

    hashed = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                              word_hashes(words(F.col(text_col))).alias("h"))
    at = [F.transform(windows(F.col("h"), n), lambda w, i: F.struct(i.alias("start"), w.alias("window")))
          for n in sorted(extent["lengths"])]
    grams = F.concat(F.array(F.struct(F.lit(-1).alias("start"), F.slice("h", 1, 0).alias("window"))), *at)
    document = ["id", "text_hash", "n_words"]
    hits = hashed.select("id", "text_hash", F.size("h").alias("n_words"), F.explode(grams).alias("gram")) \
        .select(*document, "gram.*").withColumn("window_hash", F.xxhash64("window")) \
        .join(known, "window_hash").where(F.col("window") == F.col("item_window")) \
        .groupBy(*document, "start", "length", "items").agg(F.count("*").alias("copies"))
    stop = F.col("start") + F.col("length")
    earlier = Window.partitionBy(*document).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    first = F.greatest(F.col("start"), F.coalesce(F.max(stop).over(earlier), F.lit(0)))
    fresh = F.when((F.col("length") > 0) & (F.col("stop") > F.col("first")), F.struct(
        F.col("first").alias("start"), F.col("stop").alias("stop")))
    return hits.select("*", first.alias("first"), stop.alias("stop")).withColumn("span", fresh) \
        .groupBy(*document).agg(
            F.max(F.when(F.col("start") < 0, F.col("copies"))).alias("copies"),
            F.coalesce(F.sum(F.col("span.stop") - F.col("span.start")), F.lit(0)).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            F.array_sort(F.collect_list("span")).alias("spans")) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))) \
        .select(F.col("id").alias(id_col), "text_hash", F.col("n_words").cast("bigint").alias("n_words"), "n_hit",
                "items", "spans")


def without_words(text: Column, spans: Column) -> Column:
    """The text without the words in ``spans`` and the separators that follow them."""
    pieces = F.regexp_extract_all(text, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7FA-Z]|[A-Z])+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"),
                                  F.lit(0))
    before = F.regexp_extract(text, r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    kept = F.filter(pieces, lambda piece, i: ~F.exists(spans, lambda s: (s["start"] <= i) & (i < s["stop"])))
    return F.concat(before, F.array_join(kept, ""))


def decontaminate(documents: DataFrame, items: DataFrame, action: str = "drop", id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                  size: int = WINDOW_WORDS) -> DataFrame:
    """The documents without what they share with the test items, with the columns they came with.

    ``action`` "drop" leaves out every document in which an item occurs;
    "remove" keeps all documents and takes the words that are hit out of their
    texts. Documents without hits stay as they are, null and empty texts among
    them.
    """
    if action not in ("drop", "remove"):
        raise ValueError(f"action must be 'drop' or 'remove', not {action!r}")
    hit = find_items(documents, items, id_col, text_col, item_id_col, item_text_col, size).where("n_hit > 0") \
        .select(F.col(id_col).alias("_hit_id"), F.col("text_hash").alias("_hit_text"), F.col("spans").alias("_spans"))
    same = documents[id_col].eqNullSafe(hit["_hit_id"]) & (F.xxhash64(documents[text_col]) == hit["_hit_text"])
    if action == "drop":
        return documents.join(hit, same, "left_anti")
    one_each = hit.dropDuplicates(["_hit_id", "_hit_text"])
    cleaned = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(without_words(F.col(text_col), F.col("_spans")))
    return documents.join(one_each, same, "left").withColumn(text_col, cleaned).select(*documents.columns)
