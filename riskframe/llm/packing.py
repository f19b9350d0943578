"""Packing: tokenise documents and lay their tokens into sequences of one capacity, by harmonic classes.

A piece of length n belongs to the class of the reciprocal 1/j of the capacity
with j = floor(capacity / n), and a sequence of class j takes exactly j pieces
of that class. Documents are cut into pieces whose lengths are the capacity,
its halves, quarters and so on, which fill their sequences without a gap; only
the last, short piece of a document leaves a little. Each task fills its own
sequences, so nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskframe.llm.text_hashes import frugal, in_blocks

CAPACITY = 2048
END_OF_DOCUMENT = 1
SMALLEST_CUT = 64
#: Characters whose words are told apart at once, and words that the vocabulary gets in one call.
BLOCK_CHARS, WORDS_PER_CALL = 6_000_000, 100
_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
_LETTER = np.isin(_BYTES, [*range(0x41, 0x5B), *range(0x61, 0x7B)])
#: Marks that make a piece of their own after letters, however many follow each other.
_MARK = np.isin(_BYTES, [ord(mark) for mark in punctuation if mark != "'"])
#: The letters from U+00C0 to U+00FF have this byte first in UTF-8, then one of these.
_ACCENTED, _ACCENT = 0xC3, np.isin(_BYTES, [*range(0x80, 0x97), *range(0x98, 0xB7), *range(0xB8, 0xC0)])
#: Byte-level vocabularies write a byte as the character of its number, or after U+00FF if that one can't be seen.
_SEEN = np.isin(_BYTES, [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
_WRITTEN = np.where(_SEEN, _BYTES, 0xFF + np.cumsum(~_SEEN)).astype("<u4")
#: Sequences that one task may number: more than it can fill from a partition of 16 TB.
_NUMBERS_PER_TASK = 1 << 33
_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_bytes binary"


def _second_bytes(data: np.ndarray) -> np.ndarray:
    """Where the second byte of an accented letter stands."""
    found = np.zeros(len(data), bool)
    found[1:] = (data[:-1] == _ACCENTED) & _ACCENT[data[1:]]
    return found


class WordTokens:
    """Token ids of texts, for byte-level vocabularies of lower-case word pieces that drop white space and mark the end of each word.

    Texts are cut into words between white space, and marks after letters are
    words of their own. Each distinct word of a block of texts is encoded once.
    Words of Latin letters go straight to the model: there is nothing left to
    split or to compose in them. The tokenizer does all the others.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._letters = Tokenizer(self._tokenizer.model)
        self._letters.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends_word[[i for piece, i in self._tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of Latin letters, which follow each other in ``data``, and how many each word has."""
        capital = _LETTER[data] & (data < 0x61) | _second_bytes(data) & (data < 0x9F)
        line = np.full(len(data) + len(sizes), ord(" "), "<u4")
        line[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = _WRITTEN[data + 0x20 * capital.astype(np.uint8)]
        text, starts = line.tobytes().decode("utf-32-le"), np.concatenate([[0], np.cumsum(sizes + 1)])
        cuts = [*starts[:-1:WORDS_PER_CALL].tolist(), len(text)]
        calls = [text[start: stop - 1] for start, stop in pairwise(cuts)]
        found = self._letters.encode_batch_fast(calls, add_special_tokens=False)
        ids = np.array([i for call in found for i in call.ids], "<u4")
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words, and where each word's ids start and how many there are."""
        offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        other = np.concatenate([[0], np.cumsum(~(_LETTER[data] | (data == _ACCENTED) | _second_bytes(data)))])
        latin = (other[offsets[1:]] == other[offsets[:-1]]) & (data[offsets[1:] - 1] != _ACCENTED)
        sizes = np.diff(offsets)
        ids, counts = self._encode_letters(data[np.repeat(latin, sizes)], sizes[latin])
        rest = self._encode([word.decode() for word in words.filter(pa.array(~latin)).to_pylist()])
        order = np.concatenate([np.flatnonzero(latin), np.flatnonzero(~latin)])
        counts = np.concatenate([counts, np.array([len(own) for own in rest], np.int64)])
        start, count = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        start[order], count[order] = np.cumsum(counts) - counts, counts
        return np.concatenate([ids, *rest]), start, count

    def ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        encoded = [text.encode() for text in texts]
        data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
        space, letter = _SPACE[data], _LETTER[data] | _second_bytes(data)
        starts = np.flatnonzero(~space[1:] & (space[:-1] | letter[:-1] & _MARK[data[1:]])) + 1
        if not len(starts):
            return [b""] * len(texts)
        held = np.cumsum(~space, dtype=np.int32)
        offsets = np.append(held[starts] - 1, held[-1]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~space])])
        words = words.dictionary_encode()
        ids, start, count = self._encode_words(words.dictionary)
        word = words.indices.to_numpy()
        stops = np.cumsum(count[word])
        ids = ids[np.repeat(start[word] - stops + count[word], count[word]) + np.arange(stops[-1])]
        first_words = np.searchsorted(starts, 1 + np.cumsum([0, *(len(text) + 1 for text in encoded)]))
        bounds = np.concatenate([[0], stops])[first_words].tolist()
        found = [ids[a:b].tobytes() for a, b in pairwise(bounds)]
        for i, text in enumerate(texts):
            if any(token in text for token in self._special):  # its marks belong to it
                found[i] = self._encode([text])[0].tobytes()
        return found


@cache
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One encoder for all tasks that a worker process runs."""
    return WordTokens(tokenizer_file)


def forget_words() -> None:
    """Drop the encoders of this process."""
    word_tokens.cache_clear()


def cut_lengths(total: int, capacity: int, smallest: int) -> list[int]:
    """Lengths of the pieces of a document: whole capacities, then falling halves; the last has up to twice ``smallest``."""
    cuts, half = [capacity] * (total // capacity), capacity
    rest = total % capacity
    while rest >= 2 * smallest:
        half //= 2
        if rest >= half:
            cuts.append(half)
            rest -= half
    return cuts + [rest] * (rest > 0)


class _Bins:
    """The sequences that one task fills."""

    def __init__(self, first_id: int, capacity: int) -> None:
        self.next_id, self.capacity, self.open = first_id, capacity, {}

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Put a piece (key, start, doc_tokens, ids) into its class; yields the rows of a sequence that is full."""
        per_bin = self.capacity // (len(piece[3]) // 4)
        waiting = self.open.setdefault(per_bin, [])
        waiting.append(piece)
        if len(waiting) == per_bin:
            yield from self._sequence(waiting)
            waiting.clear()

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, start, doc_tokens, ids in pieces:
            yield key, start, len(ids) // 4, doc_tokens, self.next_id, offset, ids
            offset += len(ids) // 4
        self.next_id += 1

    def close(self) -> Iterator[tuple]:
        """Join what waits in all classes end to end; the last, short sequences have powers of two as their lengths."""
        waiting = [piece for per_bin in sorted(self.open) for piece in self.open[per_bin]]
        left = sum(len(piece[3]) // 4 for piece in waiting)
        room, sequence = 0, []
        for key, start, doc_tokens, ids in waiting:
            while ids:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                    left -= room
                part, ids = ids[: 4 * room], ids[4 * room:]
                sequence.append((key, start, doc_tokens, part))
                start, room = start + len(part) // 4, room - len(part) // 4
                if not room:
                    yield from self._sequence(sequence)
                    sequence = []
        self.open.clear()


def pack(documents: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY, smallest_cut: int = SMALLEST_CUT, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Lay the tokens of all documents into sequences of at most ``capacity`` tokens, a power of two.

    ``tokenizer_file`` is a vocabulary as :class:`WordTokens` reads it, on a
    path that every executor has; by default word_bpe_49k.json in the folder
    that TOKENIZER_DIR names there. Each document gets ``end_id`` at its end, so
    null and empty texts have that one token. The result has one row per piece:
    the id, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, and
    ``token_bytes`` (little-endian 32-bit ids). Every token lies in one piece.
    Repeated rows are packed as often as they occur; an empty table gives no
    rows. Other columns are not looked at.
    """
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = word_tokens(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        bins = _Bins(TaskContext.get().partitionId() * _NUMBERS_PER_TASK, capacity)
        end = np.array([end_id], "<u4").tobytes()
        names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "token_bytes"]
        rows: list[tuple] = []
        for batch in batches:
            keys = batch["id"].astype(object).where(batch["id"].notna(), None).tolist()
            texts = [text or "" for text in batch["text"]]
            for first, last in in_blocks(texts, BLOCK_CHARS):
                for key, ids in zip(keys[first:last], tokens.ids(texts[first:last]), strict=True):
                    ids += end
                    start, total = 0, len(ids) // 4
                    for length in cut_lengths(total, capacity, smallest_cut):
                        rows += bins.add((key, start, total, ids[4 * start: 4 * (start + length)]))
                        start += length
                if len(rows) > 5000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows + list(bins.close()), columns=names)

    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    return texts.mapInPandas(frugal(fill, forget_words), f"`{id_col}` {kind}, {_SCHEMA}")
