"""Byte pairs, collocations and resampling on small made-up rows, against plain versions of what they compute."""

import base64
import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from riskframe.llm import byte_pairs, collocations, importance_resampling

SCHEMA = "doc_id bigint, text string, lang string, a string, id string, score string, hash string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(spark, texts, languages=("en",)):
    rows = [(i, t, languages[i % len(languages)], "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n ", "one", "One", "İstanbul Naïve\x1cÉ 中文 ü", "a" * 3000, "It's 12ab, don't...  two   spaces \n\n x",
             "<|endoftext|> 🙂🙂   y"]


def test_tokens_equal_those_of_a_reference_encoder(spark):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    random = np.random.default_rng(4)
    texts = ODD_TEXTS + ["".join(random.choice(list("aab bcé'st1\n中"), 80)) for _ in range(200)] \
        + ["".join(random.choice(list("abn"), 20_000))]
    rows = made_up(spark, texts)
    rows = rows.unionByName(rows.limit(5))
    encoded = byte_pairs.encode(rows)
    found = encoded.select("*", byte_pairs.decoded(encoded["token_bytes"]).alias("text")).collect()
    assert len(found) == len(texts) + 5
    for r in found:
        ids = np.frombuffer(r.token_bytes, "<u4").tolist()
        assert ids == reference.encode_ordinary(texts[r.doc_id] or "") and len(ids) == r.n_tokens
        assert bytes(r.text).decode() == (texts[r.doc_id] or "")
    assert byte_pairs.encode(rows.limit(0)).count() == 0


def test_the_queue_gives_the_lowest_rank_first():
    queue, random = byte_pairs.RankQueue(70_000), np.random.default_rng(1)
    ranks = random.permutation(70_000)[:500].tolist()
    for rank in ranks:
        queue.push(rank, [rank + 1, rank])
    assert [queue.pop() for _ in ranks] == [(rank, [rank, rank + 1]) for rank in sorted(ranks)] and not queue


def phrases_by_brute_force(rows, top, min_count, max_words):
    counts, found = {}, []
    for text, language in rows:
        own = counts.setdefault(language or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(" ".join(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    for language, f in counts.items():
        n = sum(a for phrase, a in f.items() if " " not in phrase)
        candidates = {phrase: a for phrase, a in f.items() if " " in phrase and a >= min_count}
        inside = {p for p in candidates for q in candidates if p != q and f" {p} " in f" {q} " and f[q] >= f[p]}
        ranked = []
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            if phrase not in inside:
                ranked.append((-score, -a, phrase.encode(), phrase, left, right))
        found += [(language, i + 1, phrase, -a, left, right, n, -score)
                  for i, (score, a, _, phrase, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


@pytest.mark.parametrize("top, quantile", [(12, 0.3), (3, 0.6), (10_000, 0.5)])
def test_phrases_equal_brute_force(spark, top, quantile):
    random = np.random.default_rng(8)
    texts = []
    for i in range(240):
        words = [f"w{int(x)}" for x in random.zipf(1.4, 60) if x < 500]
        words[3:3] = [["New", "york", "city"], ["at", "the", "end", "of", "the", "day"], ["é", "ü"]][i % 3]
        texts.append("".join(w + random.choice([" ", "\t", "  ", " ", ", ", ".\n"]) for w in words))
    rows = made_up(spark, ODD_TEXTS + texts + texts[:9], ("en", None, "de"))
    expected = phrases_by_brute_force([(r.text, r.lang) for r in rows.collect()], top, 5, 5)
    found = collocations.mine_phrases(rows, top=top, min_count=5, first_quantile=quantile).collect()
    assert sorted(tuple(r) for r in found) == expected and len(expected) >= 3 * min(top, 30)


def test_phrases_of_tables_without_any(spark):
    assert collocations.mine_phrases(made_up(spark, ODD_TEXTS)).count() == 0
    assert collocations.mine_phrases(made_up(spark, ["a"]).limit(0)).count() == 0


def test_long_texts_are_cut_between_phrases(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(collocations, "_BLOCK_CHARS", 10)
    text = "one two three four, five six! seven eight nine ten eleven; twelve"
    blocks = [own for _, own in collocations._language_blocks(pd.DataFrame({"lang": ["x"], "text": [text]}))]
    pieces = [piece.split() for own in blocks for piece in own.split(" . ") if piece.strip()]
    assert len(blocks) > 1 and pieces == [piece.split() for piece in re.split("[,!;]", text)]


def test_draws_equal_a_plain_version(spark):
    random = np.random.default_rng(6)
    texts = ODD_TEXTS + [" ".join(f"W{x}é" if x % 7 else "a-b" for x in random.integers(0, 300, random.integers(5, 90)))
                         for _ in range(300)]
    rows, target = made_up(spark, texts + texts[20:30]), made_up(spark, [None, *texts[-20:]])

    def features(text):
        words = WORD.findall(lower(text))
        return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    own = {r.doc_id: features(r.text) for r in rows.collect()}
    corpus, wanted = Counter(), Counter()
    for _, f in own.values():
        corpus.update(f)
    for r in target.collect():
        wanted.update(features(r.text)[1])
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in corpus}
    expected = {}
    for i, (_, f) in own.items():
        weight = sum(map(gain.get, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((i for i in own if own[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    rank = {i: place + 1 for place, i in enumerate(able[:25 * len(able) // 100])}
    for head_words in (0, 50):  # the head only saves time
        found = importance_resampling.resample(rows, target, head_words=head_words).collect()
        assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == \
            {i: (*expected[i], rank.get(i)) for i in own}
    assert importance_resampling.resample(rows.limit(0), target).count() == 0
