"""Language identification by unigram pieces, summed over all ways to cut a word.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all its segmentations into pieces, which a
forward pass computes without listing them; a text's is the product over its
words. Piece probabilities are learnt by expectation maximisation on words of
known language, with counts that Spark sums over all tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.components import settled
from riskframe.llm.text_hashes import frugal, mix

#: Different texts of each language that a model is fitted on, at most, in the order of their hash.
MAX_ROWS_PER_LANGUAGE = 2000
STEPS = 3
#: The longest piece, in characters; longer ones of the vocabulary are left out.
MAX_PIECE = 8
#: Longer words are cut into parts of this length.
MAX_WORD = 24
#: Words whose likelihoods a task remembers at a time.
REMEMBERED_WORDS = 200_000
UNKNOWN = "und"
_WORD = regex.compile(r"[\p{L}\p{M}]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Piece hashes in order, and for each language (by name, in order) the probability of each piece.

    The last row of ``pieces`` stands for any single character outside the vocabulary.
    """

    languages: tuple[str, ...]
    hashes: np.ndarray
    pieces: np.ndarray


def vocabulary(piece_file: str) -> np.ndarray:
    """Sorted hashes of the letter pieces of a sentencepiece vocabulary, in lower case."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    pieces = {processor.id_to_piece(i).lstrip("▁").lower() for i in range(processor.get_piece_size())}
    kept = sorted(p for p in pieces if len(p) <= MAX_PIECE and _WORD.fullmatch(p))
    return np.unique([_hash_ranges(_codes([p]), len(p))[0, 0] for p in kept])


def _codes(words: list[str]) -> np.ndarray:
    """Characters of words as a table of numbers, one word per row, filled up with zeros."""
    width = max(map(len, words))
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def _hash_ranges(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` characters of every word."""
    value = np.zeros((len(codes), codes.shape[1] - length + 1), np.uint64)
    for i in range(length):
        value = value * _ODD + codes[:, i: i + value.shape[1]].astype(np.uint64) + np.uint64(1)
    return mix(value)


def _lattice(words: list[str], hashes: np.ndarray) -> list[np.ndarray]:
    """For each piece length, the row in ``pieces`` of the piece that starts at each character; -1 for none."""
    codes = _codes(words)
    found = []
    for length in range(1, min(MAX_PIECE, codes.shape[1]) + 1):
        runs = _hash_ranges(codes, length)
        at = np.minimum(np.searchsorted(hashes, runs), max(0, len(hashes) - 1))
        known = hashes[at] == runs if len(hashes) else np.zeros(runs.shape, bool)
        found.append(np.where(known, at, len(hashes) if length == 1 else -1))
    return found


def _forward(lattice: list[np.ndarray], pieces: np.ndarray, width: int) -> np.ndarray:
    """Probability of all segmentations of each word's first n characters, for every n and language."""
    total = np.zeros((width + 1, len(lattice[0]), pieces.shape[1]))
    total[0] = 1
    table = np.vstack([pieces, np.zeros(pieces.shape[1])])  # -1 finds the zeros
    for end in range(1, width + 1):
        for length in range(1, min(end, len(lattice)) + 1):
            total[end] += total[end - length] * table[lattice[length - 1][:, end - length]]
    return total


def word_likelihoods(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log-probability of each word in each language."""
    result = np.zeros((len(words), len(model.languages)))
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):  # words of one length form a full table
        rows = np.flatnonzero(lengths == length)
        part = [words[i] for i in rows]
        result[rows] = np.log(_forward(_lattice(part, model.hashes), model.pieces, length)[length] + 1e-300)
    return result


def _expected_counts(words: list[str], seen: np.ndarray, own: np.ndarray, model: LanguageModel) -> np.ndarray:
    """How often each piece is expected in words of known language (``own``), over all their segmentations."""
    counts = np.zeros((len(model.languages), len(model.hashes) + 2))
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        lattice = _lattice([words[i] for i in rows], model.hashes)
        language = own[rows]
        columns = np.arange(len(rows))
        ahead = _forward(lattice, model.pieces, length)[:, columns, language]
        table = np.vstack([model.pieces, np.zeros(model.pieces.shape[1])])
        behind = np.zeros((length + 1, len(rows)))
        behind[length] = seen[rows] / np.maximum(ahead[length], 1e-300)
        for start in range(length - 1, -1, -1):
            for size in range(1, min(length - start, len(lattice)) + 1):
                piece = lattice[size - 1][:, start]
                along = table[piece, language] * behind[start + size]
                behind[start] += along
                np.add.at(counts, (language, piece), ahead[start] * along)
    return counts[:, :-1]


def _split_words(text: str | None) -> list[str]:
    words = (w for w in _WORD.findall((text or "").lower()) if w[0].isalpha() or any(map(str.isalpha, w)))  # not marks alone
    return [w[i: i + MAX_WORD] for w in words for i in range(0, len(w), MAX_WORD)]


def fit_languages(labelled: DataFrame, text_col: str = "text", language_col: str = "lang",
                  piece_file: str | None = None, max_rows_per_language: int = MAX_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn piece probabilities from texts of known language.

    ``piece_file`` is a sentencepiece vocabulary; by default piece_bpe_32k.model
    in the folder that TOKENIZER_DIR names. Rows without a text or a language
    are left out. Of each language at most ``max_rows_per_language`` rows are
    used, repeated texts once. Without any row there are no languages, and all texts are undetermined.
    """
    hashes = vocabulary(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")) \
        .where("text is not null and language is not null")
    languages = tuple(r["language"] for r in rows.select("language").distinct().orderBy("language").collect())
    if not languages:
        return LanguageModel((), hashes, np.zeros((len(hashes) + 1, 0)))
    # only hashes are sorted: texts would fill the memory of the tasks that sort them
    hashed = rows.withColumn("_hash", F.xxhash64("text"))
    last = {language: hashed.where(F.col("language") == language).select("_hash").distinct().orderBy("_hash")
            .limit(max_rows_per_language).agg(F.max("_hash")).first()[0] for language in languages}
    limits = F.create_map(*[F.lit(x) for pair in last.items() for x in pair])
    sample = hashed.where(F.col("_hash") <= limits[F.col("language")]).dropDuplicates(["language", "_hash"])

    @frugal
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"language": batch["language"], "word": batch["text"].map(_split_words)}).explode("word") \
                .dropna().groupby(["language", "word"], as_index=False).size()

    counted = settled(sample.repartition(8).mapInPandas(split, "language string, word string, size bigint")
                      .groupBy("language", "word").agg(F.sum("size").alias("seen")))
    place = {language: i for i, language in enumerate(languages)}
    # one piece of n characters starts as likely as n pieces of one character
    model = LanguageModel(languages, hashes, np.full((len(hashes) + 1, len(languages)), 1 / (len(hashes) + 1)))
    for _ in range(STEPS):
        def expect(batches: Iterator[pd.DataFrame], model: LanguageModel = model) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(languages), len(hashes) + 1))
            for batch in batches:
                if len(batch):
                    total += _expected_counts(batch["word"].tolist(), batch["seen"].to_numpy(float),
                                              batch["language"].map(place).to_numpy(), model)
            language, piece = np.nonzero(total)
            yield pd.DataFrame({"language": language, "piece": piece, "n": total[language, piece]})

        summed = counted.mapInPandas(expect, "language int, piece int, n double") \
            .groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full((len(hashes) + 1, len(languages)), 0.01)
        counts[summed["piece"], summed["language"]] += summed["n"]
        model = LanguageModel(languages, hashes, counts / counts.sum(axis=0))
    return model


def identify_language(documents: DataFrame, model: LanguageModel, text_col: str = "text",
                      output: str = "lang_pred", score: str = "score", likelihood: str | None = None) -> DataFrame:
    """Add the most likely language of each whole text, and its probability among the learnt ones.

    Texts without a letter, null and empty ones among them, are "und" with the
    score 0. The score compares languages by their mean over the text's words,
    so that a long text is not surer than its words are. ``likelihood`` names a
    column for the log-probability per letter in that language, which also tells
    how usual the text is for it; null without a letter. All rows and other
    columns stay; columns of the output's names are replaced.
    """
    @frugal
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        values = np.zeros((0, len(model.languages)))
        for texts in batches:
            languages, scores, likelihoods = [], [], []
            for start in range(0, len(texts), 200):
                split = [_split_words(text) for text in texts.iloc[start: start + 200]]
                new = list({w for words in split for w in words if w not in known})
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known, values = {}, values[:0]
                    new = list({w for words in split for w in words})
                if new and model.languages:
                    known.update(zip(new, range(len(values), len(values) + len(new)), strict=True))
                    values = np.vstack([values, word_likelihoods(new, model)])
                for words in split:
                    if not words or not model.languages:
                        languages.append(UNKNOWN)
                        scores.append(0.0)
                        likelihoods.append(None)
                        continue
                    mean = values[[known[w] for w in words]].mean(axis=0)
                    best = int(mean.argmax())
                    languages.append(model.languages[best])
                    scores.append(float(1 / np.exp(mean - mean[best]).sum()))
                    likelihoods.append(float(mean[best] * len(words) / sum(map(len, words))))
            yield pd.DataFrame({"language": languages, "score": scores,
                                "likelihood": pd.array(likelihoods, "Float64")})

    found = F.pandas_udf(identify, "language string, score double, likelihood double")(F.col(text_col))
    named = {output: F.col("_language.language"), score: F.col("_language.score")}
    if likelihood:
        named[likelihood] = F.col("_language.likelihood")
    return documents.withColumn("_language", found).withColumns(named).drop("_language")


def least_likelihoods(labelled: DataFrame, model: LanguageModel, share: float, text_col: str = "text",
                      language_col: str = "lang") -> dict[str, float]:
    """For each language, the log-probability per letter that only ``share`` of its labelled texts lie below."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")) \
        .where("text is not null and language is not null")
    judged = identify_language(rows, model, text_col="text", output="_found", likelihood="_likelihood")
    return {r["language"]: r["least"] for r in judged.where("_found = language").groupBy("language").agg(
        F.percentile_approx("_likelihood", share, 10_000).alias("least")).collect()}
