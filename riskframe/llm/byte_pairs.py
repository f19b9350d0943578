"""Byte-level BPE: token ids of whole texts by a file of merge ranks, and texts from ids.

A merge always joins the pair of lowest rank, the leftmost first. The pairs of
many words wait together in one queue with a bucket for each rank; a bitmap of
two levels tells which buckets hold something, so that its lowest set bits name
the next rank. Tokens form a linked list: joining two changes only their
neighbours, and pairs that no longer exist are skipped when their turn comes.
A word of n bytes thus takes time in proportion to n log n, however long it is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text_hashes import in_blocks

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How texts are split before merging; no token crosses the matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose token ids a worker process remembers at a time, and the longest that it remembers.
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64


class RankQueue:
    """Buckets of positions in order of their rank; ranks lie below ``size``."""

    def __init__(self, size: int) -> None:
        self._shift = (size.bit_length() + 1) // 2
        self._low = (1 << self._shift) - 1
        self._used = 0
        self._parts = [0] * ((size >> self._shift) + 1)
        #: positions by rank; ``push`` is for ranks that have none yet
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, positions: list[int]) -> None:
        self.buckets[rank] = positions
        part = rank >> self._shift
        self._parts[part] |= 1 << (rank & self._low)
        self._used |= 1 << part

    def __bool__(self) -> bool:
        return self._used != 0

    def pop(self) -> tuple[int, list[int]]:
        """Take out the lowest rank with its positions, from left to right."""
        part = (self._used & -self._used).bit_length() - 1
        ranks = self._parts[part]
        lowest = ranks & -ranks
        rank = (part << self._shift) | (lowest.bit_length() - 1)
        self._parts[part] = ranks ^ lowest
        if not self._parts[part]:
            self._used ^= 1 << part
        positions = self.buckets.pop(rank)
        positions.sort()
        return rank, positions


@cache
def token_bytes_by_id(ranks_file: str) -> dict[int, bytes]:
    """A file's tokens: its lines have a token's bytes in base64 and its rank, which is its id."""
    with open(ranks_file, "rb") as lines:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}


def decode(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that little-endian 32-bit ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class BytePairs:
    """Encoder for one file of ranks."""

    def __init__(self, ranks_file: str, pattern: str = PATTERN) -> None:
        import regex

        self._ranks = {token: rank for rank, token in token_bytes_by_id(ranks_file).items()}
        self._split = regex.compile(pattern).findall
        self._size = max(self._ranks.values()) + 1
        self._width = self._size.bit_length()
        #: rank of the token that two tokens make together, by both their ids in one number
        self._merges = {}
        for token, rank in self._ranks.items():
            for cut in range(1, len(token)):
                left, right = self._ranks.get(token[:cut]), self._ranks.get(token[cut:])
                if left is not None and right is not None:
                    self._merges[left << self._width | right] = rank
        self._bytes = np.array([self._ranks[bytes([b])] for b in range(256)])
        self._byte_merges = np.array([[self._merges.get(a << self._width | b, -1) for b in self._bytes.tolist()]
                                      for a in self._bytes.tolist()])
        self._known: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word. All words are merged together; a mark after each keeps them apart."""
        width, find, mark = self._width, self._merges.get, self._size
        data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        first = self._bytes[data]
        first[ends] = mark
        first_ranks = np.append(self._byte_merges[data[:-1], data[1:]], -1)
        first_ranks[ends] = first_ranks[ends[ends > 0] - 1] = -1
        tokens, waiting = first.tolist(), first_ranks.tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))

        queue = RankQueue(self._size)
        by_rank = np.argsort(first_ranks, kind="stable")
        ranks, starts = np.unique(first_ranks[by_rank], return_index=True)
        for rank, positions in zip(ranks.tolist(), np.split(by_rank, starts[1:]), strict=True):
            if rank >= 0:
                queue.push(rank, positions.tolist())
        buckets, push = queue.buckets, queue.push
        while queue:
            rank, positions = queue.pop()
            lower = rank
            for done, position in enumerate(positions, 1):
                if waiting[position] != rank:
                    continue  # one of the pair's tokens has been joined to another since
                gone = after[position]
                follower = after[gone]
                tokens[position] = rank
                tokens[gone] = waiting[gone] = -1
                after[position] = follower
                before[follower] = position
                waiting[position] = found = find(rank << width | tokens[follower], -1)
                if found >= 0:
                    if found in buckets:
                        buckets[found].append(position)
                    else:
                        push(found, [position])
                        lower = min(lower, found)
                earlier = before[position]
                if earlier >= 0:
                    waiting[earlier] = found = find(tokens[earlier] << width | rank, -1)
                    if found >= 0:
                        if found in buckets:
                            buckets[found].append(earlier)
                        else:
                            push(found, [earlier])
                            lower = min(lower, found)
                if lower < rank:  # the new pair comes before the rest of this rank
                    if done < len(positions):
                        push(rank, positions[done:])
                    break
        merged = np.array(tokens)
        merged = merged[merged >= 0]
        ends = np.flatnonzero(merged == mark)
        return [ids[:-1] for ids in np.split(merged.astype("<u4"), ends[:-1] + 1)]

    def _encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        found, left = {}, []
        for word in words:
            data = word.encode("utf-8", "surrogatepass")
            rank = self._ranks.get(data)
            if rank is None:
                left.append((word, data))
            else:
                found[word] = rank.to_bytes(4, "little")
        if left:
            for (word, _), ids in zip(left, self.merge([data for _, data in left]), strict=True):
                found[word] = ids.tobytes()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = [self._split(text) for text in texts]
        new = set().union(*split).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED_WORDS:  # frequent words came first: they stay
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS // 2))
            new = set().union(*split).difference(self._known)
        self._known.update(self._encode_words(new))
        found = [b"".join(map(self._known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self._known[word]
        return found


@cache
def byte_pairs(ranks_file: str, pattern: str = PATTERN) -> BytePairs:
    """One encoder for all tasks that a worker process runs, with the words it remembers."""
    return BytePairs(ranks_file, pattern)


def _ranks_path(ranks_file: str | None) -> str:
    return ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(documents: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = PATTERN) -> DataFrame:
    """The id, ``n_tokens`` and ``token_bytes`` (little-endian 32-bit ids) of each document's whole text.

    ``ranks_file`` lies on a path that every executor has; by default it is
    byte_bpe_multi_50k.tiktoken in the folder that TOKENIZER_DIR names there.
    Names of special tokens are ordinary text. Null and empty texts have no
    tokens. Repeated rows each get their row; other columns are not looked at.
    """
    def encode_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_pairs(_ranks_path(ranks_file), pattern)
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            for start, stop in in_blocks(texts):
                found = encoder.encode(texts[start:stop])
                yield pd.DataFrame({"id": batch["id"].iloc[start:stop].array, "n_tokens": [len(ids) // 4 for ids in found],
                                    "token_bytes": found})

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInPandas(encode_texts, f"id {kind}, n_tokens bigint, token_bytes binary").withColumnRenamed("id", id_col)


def decoded(token_bytes: Column, ranks_file: str | None = None) -> Column:
    """The UTF-8 bytes of the text that ``token_bytes`` encodes; null stays null."""
    def decode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = token_bytes_by_id(_ranks_path(ranks_file))
        for ids in batches:
            yield pd.Series([None if own is None else decode(own, tokens) for own in ids], dtype=object)

    return F.pandas_udf(decode_ids, "binary")(token_bytes)
