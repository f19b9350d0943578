"""Near-duplicate documents by HyperMinHash and exact verification.

Each document's word shingles are reduced to registers of 16 bits: the number
of leading zeros of a bucket's smallest hash, and the bits after them. Bands of
registers propose documents that may be alike, the share of equal registers,
corrected for chance collisions, estimates how alike they are, and the full
shingle sets decide. Equal sets are one class from the start, however many
documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.components import connected_components, settled
from riskframe.llm.text_hashes import frugal, in_blocks, mix, shingle_sets

SHINGLE_WORDS = 5
#: Documents are linked from this many hundredths of Jaccard similarity on.
SIMILARITY_PERCENT = 75
#: 32 bands of 4 registers: a pair of similarity 0.75 has no equal band once in 190,000 times.
BANDS, BAND_REGISTERS = 32, 4
MANTISSA_BITS = 10
#: Equal registers of unlike sets, as a share, for mantissas of r bits: 0.169919487 / 2^r.
_COLLISIONS = 0.169919487159739 / 2**MANTISSA_BITS
#: Pairs estimated below this are not looked at further. It lies 6 standard errors under 0.75.
ESTIMATE_FROM = 0.5
#: Shingles that one verification task takes of each of its two blocks of documents.
BLOCK_SHINGLES = 4_000_000
#: Members of a band that one comparison task takes of each of its two blocks.
BLOCK_MEMBERS = 8_000
#: Bits that mark the documents whose texts are verified.
MARKS = 1 << 24


def registers(shingles: np.ndarray, count: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """HyperMinHash registers of a set of 64-bit hashes that isn't empty."""
    i = np.arange(1, count + 1, dtype=np.uint64)
    factors, shifts = mix(i) | np.uint64(1), mix(i + np.uint64(count))
    least = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):  # bounds the memory that a long document takes
        part = shingles[start: start + 2048, None] * factors + shifts
        least = np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0))
    # 64 - bit length; the conversion to floats could round up, so the value is cut to its first 53 bits before
    top = least & ~np.uint64(0x7FF)
    zeros = np.where(top > 0, 64 - np.frexp(top.astype(np.float64))[1], 53).astype(np.uint64)
    mantissa = (least << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the registers of pairs, one pair per row, corrected for collisions."""
    equal = (left == right).mean(axis=1)
    return np.maximum(0, (equal - _COLLISIONS) / (1 - _COLLISIONS))


def _signatures(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each document's number of distinct shingles, the key of its shingle set, and its registers."""
    @frugal
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in in_blocks(texts):
                rows = batch.iloc[start:stop].drop(columns="text")
                sets = shingle_sets(texts[start:stop], SHINGLE_WORDS)
                keys = [int(mix(s * np.uint64(3) + np.uint64(len(s))).sum().astype(np.int64)) if len(s) else None
                        for s in sets]
                yield rows.assign(n_shingles=[len(s) for s in sets], set_key=pd.array(keys, "Int64"),
                                  registers=[registers(s).tobytes() if len(s) else None for s in sets])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                            F.col(text_col).alias("text")) \
        .mapInPandas(sign, f"id {kind}, text_key bigint, n_shingles bigint, set_key bigint, registers binary")


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs of classes that are alike by their registers."""
    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                left, right = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(len(batch), -1)
                               for c in ("left", "right"))
                yield batch.loc[estimated_similarity(left, right) >= ESTIMATE_FROM, ["one", "other"]]

    of = lambda key, name: classes.select(F.col("set_key").alias(key), F.col("registers").alias(name))
    return pairs.join(of("one", "left"), "one").join(of("other", "right"), "other") \
        .mapInPandas(estimate, "one bigint, other bigint")


def links_between(keys: np.ndarray, found: np.ndarray, groups: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all groups of sets with members alike by their registers, one row of ``found`` per set."""
    columns = np.ascontiguousarray(found.T)
    _, group = np.unique(groups, return_inverse=True)
    least = int(np.ceil(len(columns) * (ESTIMATE_FROM * (1 - _COLLISIONS) + _COLLISIONS)))
    links = []
    for start in range(0, len(keys), 32):
        if (group == group[0]).all():
            break
        rows = columns[:, start: start + 32]
        equal = np.zeros((rows.shape[1], len(keys) - start), np.uint16)
        for own, others in zip(rows, columns[:, start:], strict=True):
            equal += own[:, None] == others
        for one, near in enumerate(equal >= least, start):
            others = start + np.flatnonzero(near & (group[start:] != group[one]))
            joined, first = np.unique(group[others], return_index=True)
            links += [(int(keys[one]), int(keys[other])) for other in others[first]]
            if len(joined):
                group[np.isin(group, joined)] = group[one]
    return links


def _alike(classes: DataFrame) -> DataFrame:
    """Links that connect all classes which share a band and are alike by their registers, directly or over others.

    Members of a band are compared with its smallest and largest first, which
    connects large groups of near copies. Where a band's members are not all
    connected by then, each is compared with all others: they may share common
    passages with the ends, and be alike among themselves.
    """
    width = 2 * BAND_REGISTERS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(
        band, F.substring(F.col("registers"), band * width + 1, F.lit(width))))
    members = classes.select("set_key", F.explode(bands).alias("band"))
    shared = members.groupBy("band").agg(
        F.min("set_key").alias("low"), F.max("set_key").alias("high"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("set_key")).alias("content")).where("low < high") \
        .groupBy("low", "high", "n", "content").agg(F.min("band").alias("band"))  # the same members count once
    # most bands have one member: those of the others are few, and only they are dealt out again
    together = settled(members.join(shared.drop("content"), "band"))
    pairs = together.select(F.col("set_key").alias("one"), F.explode(F.array("low", "high")).alias("other")) \
        .where("one != other").select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")) \
        .distinct()
    to_ends = settled(_estimated(pairs, classes))

    # up to three members have all been compared with each other
    grouped = together.where("n > 3").drop("low", "high") \
        .join(connected_components(to_ends), F.col("set_key") == F.col("node"), "left") \
        .select("band", "n", "set_key", F.coalesce("component", "set_key").alias("group"))
    mixed = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")) \
        .where("low < high").select("band")
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    dealt = grouped.join(mixed, "band").join(classes.select("set_key", "registers"), "set_key") \
        .select("band", "set_key", "group", "registers", F.explode(F.transform(
            F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
                F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))).alias("pair")) \
        .select("band", "pair.a", "pair.b", "set_key", "group", "registers")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = np.frombuffer(b"".join(part["registers"]), np.uint16).reshape(len(part), -1)
        return pd.DataFrame(links_between(part["set_key"].to_numpy(), found, part["group"].to_numpy()),
                            columns=["one", "other"], dtype="int64")

    return to_ends.union(dealt.groupBy("band", "a", "b").applyInPandas(compare, "one bigint, other bigint"))


def verified_links(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which can reach each other by similarities of ``percent`` hundredths or more.

    Sets are compared with all others until only the largest component has
    members that weren't: any further link would lie inside it.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(place, kind="stable")
    holders, first = owner[order], np.searchsorted(place[order], np.arange(len(shingles) + 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    component, compared, links = np.arange(len(sets)), np.zeros(len(sets), bool), []
    while True:
        largest = np.bincount(component).argmax()
        rest = np.flatnonzero(~compared & (component != largest))
        if not len(rest):
            return links
        for one in rest:
            if component[one] == largest:
                continue
            compared[one] = True
            own = place[bounds[one]: bounds[one + 1]]
            counts = first[own + 1] - first[own]
            at = np.repeat(first[own] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
            common = np.bincount(holders[at], minlength=len(sets))
            near = np.flatnonzero(100 * common >= percent * (sizes + sizes[one] - common))
            for other in near:
                if component[other] != component[one]:
                    links.append((int(keys[one]), int(keys[other])))
                    component[component == component[other]] = component[one]
            largest = component[one] if len(near) > len(sets) // 2 else largest


def _marked(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys may be among those of ``wanted``: all that are, and few others.

    Each wanted key sets one of MARKS bits, a table of 2 MB for any number of
    keys, so that rows are left out where they are read. The more keys there
    are, the more other rows stay; a join has to follow.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(MARKS)) + 1
    marks = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("_bucket")) \
        .where(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0).drop("_bucket", "_marks")


def _verified(documents: DataFrame, classes: DataFrame, groups: DataFrame, id_col: str, text_col: str,
              percent: int) -> DataFrame:
    """Links between the classes of each group, by their full shingle sets.

    Each group is dealt out in blocks of a bounded number of shingles, and each
    pair of its blocks is one task's work: no group has to fit into one task.
    """
    sized = groups.join(classes, groups["node"] == classes["set_key"])
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    wanted = settled(sized.join(blocks, "component").select(
        "component", "blocks", "set_key", F.col("sample.id").alias("_id"), F.col("sample.text_key").alias("_text_key")))
    texts = documents.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text_key"),
                             F.col(text_col).alias("text"))
    texts = _marked(texts, wanted, ["_id", "_text_key"])
    same = texts["_id"].eqNullSafe(wanted["_id"]) & (texts["_text_key"] == wanted["_text_key"])
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    dealt = texts.join(wanted, same).select("component", "set_key", "text", F.explode(pairs).alias("pair")) \
        .select("component", "pair.a", "pair.b", "set_key", "text")

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_key")
        texts = group["text"].tolist()
        sets = [s for start, stop in in_blocks(texts) for s in shingle_sets(texts[start:stop], SHINGLE_WORDS)]
        return pd.DataFrame(verified_links(group["set_key"].to_numpy(), sets, percent), columns=["one", "other"])

    return dealt.groupBy("component", "a", "b").applyInPandas(verify, "one bigint, other bigint")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles are alike, directly or over others.

    Words stand between white space, with A-Z in lower case; a text with fewer
    than five words is one shingle. Two documents are linked if their sets have
    at least ``percent`` hundredths of their union in common. The result has one
    row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id
    that links lead to, the document's own included) and ``kept`` (whether the
    document has that id). Null, empty and blank texts have no shingles and no
    links. Rows that repeat an id are told apart by their texts; rows without an
    id take part, and a group of only such rows has no component id. Other
    columns are not looked at. ``text_key`` and ``group_key`` tell texts and
    groups apart; a text without shingles has no group key.
    """
    signed = settled(_signatures(documents, id_col, text_col))
    classes = settled(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("id", "text_key")).alias("sample"), F.min("id").alias("least_id"),
        F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")))
    groups = connected_components(_alike(classes))
    linked = connected_components(_verified(documents, classes, groups, id_col, text_col, percent))
    found = classes.join(linked, classes["set_key"] == linked["node"], "left") \
        .select("set_key", F.coalesce("component", "set_key").alias("component"), "least_id")
    least = found.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_class = found.join(least, "component").select("set_key", "component_id", F.col("component").alias("group_key"))
    component_id = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return signed.select("id", "n_shingles", "set_key", "text_key").join(of_class, "set_key", "left") \
        .select(F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"),
                F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"), "text_key", "group_key")


def keep_first(documents: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group that ``near_duplicates`` found in these documents: that of the smallest id.

    Texts without shingles are no duplicates and all stay. Columns stay as they are.
    """
    named = groups.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key"), "group_key")
    first = named.where("group_key is not null").groupBy("group_key") \
        .agg(F.min(F.struct(F.col("_id").isNull().alias("without"), "_id", "_key")).alias("first")).select("first.*")
    key = F.xxhash64(documents[text_col])
    chosen = documents.join(first, documents[id_col].eqNullSafe(first["_id"]) & (key == first["_key"]), "left_semi") \
        .withColumn("_row", F.row_number().over(Window.partitionBy(F.col(id_col), key).orderBy(key)))
    blank = F.coalesce(F.trim(F.translate(F.col(text_col), "\t\n\x0b\f\r", "     ")), F.lit("")) == ""
    return chosen.where("_row = 1").drop("_row").unionByName(documents.where(blank))
