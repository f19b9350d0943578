"""Jobs over a folder of corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (byte_pairs, collocations, decontamination, fingerprints, importance_resampling, language,
                           license_scan, main_text, near_duplicates, packing, toxicity)
from riskframe.sources.tables import read_table

#: From this probability on a document counts as toxic: missing one costs more than looking at two clean ones.
TOXIC_FROM = 0.3


def _fold(key: str, folds: int):
    """A document's fold, from the checksum of its id as text: it stays the same in every run."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they find them.

    The edited text has its second half replaced by the beginning of the next
    document: it shows what half a text in common does to a fingerprint.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = fingerprints.with_next_row(documents, "doc_id", {"sketch": fingerprints.sketch(F.col("text"))},
                                        ["text", "sketch"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    return paired.withColumn("edited", edited) \
        .withColumn("edited_sketch", fingerprints.sketch(F.col("edited"))) \
        .select("doc_id", F.char_length("text").cast("bigint").alias("n_chars"),
                F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                fingerprints.to_text(F.col("sketch")).alias("fingerprint"),
                fingerprints.to_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
                fingerprints.containment(F.col("edited_sketch"), F.col("sketch")).alias("edited_in_text"),
                fingerprints.distinct_shingles(F.col("sketch")).alias("distinct_shingles"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents")) \
        .drop("text_key", "group_key")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labelled documents of three folds of four."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(_fold("doc_id", 4) != 2)
    model = toxicity.fit_toxicity(documents, labels)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in the training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the known languages of two folds of three."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(documents.where(_fold("doc_id", 3) != 1))
    return language.identify_language(documents.drop("lang"), model).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that are labelled as good ones."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair tokens of every document, and the text that they decode to, as checksums."""
    encoded = byte_pairs.encode(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_bytes", 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decoded(F.col("token_bytes")), 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_phrases(read_table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn the likelier the more they look like the benchmark's texts."""
    return importance_resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")) \
        .select("doc_id", "n_features", "weight", "score", "rank")
