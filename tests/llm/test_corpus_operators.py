"""Corpus operators on small made-up rows, against brute force, exact round trips or known answers."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm import (decontamination, fingerprints, language, license_scan, main_text, near_duplicates, packing,
                            )
from riskframe.llm.text_hashes import frugal
from riskframe.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, id string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, words: int, stock: int = 400) -> str:
    random = np.random.default_rng(seed)
    return " ".join(f"w{i}x" for i in random.integers(0, stock, words))


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with nulls, repeats, blanks, a very long text, and columns that clash with names of results."""
    long = prose(1, 20_000, 5000)
    texts = [None, "", " \n ", "one", "One", "a b c d e", long, long + " tail", prose(2, 60), prose(2, 60) + " more",
             prose(3, 80), "The code is Under the MIT License. Apache License, Version 2.0! CC BY-NC 4.0 cc by nc"]
    rows = [(i, t, "en" if i % 2 else None, "s", None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], rows[8], (None, texts[8], None, None, None, None, None)], SCHEMA)


def test_near_duplicates_equal_brute_force(spark, documents):
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = documents.where("doc_id is not null").select("doc_id", "text").distinct().collect()
    sets = {r.doc_id: shingles(r.text) for r in rows}
    least = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
    groups = near_duplicates.near_duplicates(documents)
    found = groups.collect()
    assert len(found) == documents.count()
    for r in found:
        if r.doc_id is not None:
            assert (r.component_id, r.n_shingles, r.kept) == (least[r.doc_id], len(sets[r.doc_id]), least[r.doc_id] == r.doc_id)
    kept = [r.doc_id for r in near_duplicates.keep_first(documents, groups).collect()]
    assert sorted(kept) == sorted(i for i in least if least[i] == i)


def test_near_copies_among_documents_of_common_lines(spark):
    random = np.random.default_rng(11)
    lines = random.integers(0, 2**63, 200).astype(np.uint64)
    chosen = [random.permutation(200)[:110] for _ in range(3000)]
    sets = [lines[own[:100]] for own in chosen] + [lines[own[11:]] for own in chosen[:200]]  # 89 of 110 in common
    keys = random.permutation(len(sets)).tolist()
    classes = spark.createDataFrame([(key, near_duplicates.registers(s).tobytes()) for key, s in zip(keys, sets, strict=True)],
                                    "set_key bigint, registers binary")
    found = {r.node: r.component for r in connected_components(near_duplicates._alike(classes)).collect()}
    assert [i for i in range(200) if found.get(keys[i], -1) != found.get(keys[3000 + i], -2)] == []


def test_wanted_texts_are_marked(spark):
    rows = spark.range(20_000).selectExpr("if(id = 0, null, id) as a", "id * 7 as b")
    wanted = rows.where("a is null or a % 100 = 3")
    found = {r.b for r in near_duplicates._marked(rows, wanted, ["a", "b"]).collect()}
    assert {r.b for r in wanted.collect()} <= found and len(found) < 220
    assert near_duplicates._marked(rows, wanted.limit(0), ["a", "b"]).count() == 0


def test_registers_estimate_similarity():
    random = np.random.default_rng(5)
    values = random.integers(0, 2**63, 3000).astype(np.uint64)
    left, right = near_duplicates.registers(values[:2400], 4096), near_duplicates.registers(values[600:], 4096)
    assert near_duplicates.estimated_similarity(left[None], right[None])[0] == pytest.approx(0.6, abs=0.05)


def test_items_are_found_where_brute_force_finds_them(spark, documents):
    item = " ".join(prose(3, 80).split()[20:45])
    items = spark.createDataFrame([(1, item), (2, "ONE!"), (3, None), (4, "..."), (5, prose(9, 30)), (6, item)],
                                  "item_id bigint, text string")
    windows = []
    for i, text in items.collect():
        words = WORD.findall((text or "").lower())
        windows += [(str(i), words[k:k + 10]) for k in range(max(1, len(words) - 9)) if words]
    found = decontamination.find_items(documents, items).collect()
    assert len(found) == documents.count()
    expected = {}
    for r in documents.where("length(text) < 5000 or text is null").collect():
        words = WORD.findall((r.text or "").lower())
        hit, ids = set(), set()
        for i, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    ids.add(i)
        expected[r.doc_id] = (len(words), len(hit), sorted(ids))
    for r in found:
        if r.doc_id in expected:
            assert (r.n_words, r.n_hit, r["items"]) == expected[r.doc_id]
            assert sum(s.stop - s.start for s in r.spans) == r.n_hit
    cleaned = decontamination.decontaminate(documents, items, "remove")
    assert cleaned.columns == documents.columns and cleaned.count() == documents.count()
    assert decontamination.find_items(cleaned, items).where("n_hit > 0").count() == 0
    left = {r.doc_id for r in decontamination.decontaminate(documents, items).collect()}
    assert left == {r.doc_id for r in found if not r.n_hit}


def test_licence_phrases_and_notices(spark, documents):
    notice = next(t for t, label in license_scan.NOTICES.items() if label == "bsd")
    changed = notice.replace("source and binary", "source and also binary")
    rows = documents.unionByName(spark.createDataFrame([(90, changed, None, None, None, None, None)], SCHEMA))
    found = {r.doc_id: r for r in license_scan.scan_licenses(rows).collect()}
    words = WORD.findall(documents.where("doc_id = 11").first().text.lower())
    starts = [i for phrase in license_scan.PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    assert (found[11].n_base, found[11].first_word, found[11].last_word) == (len(starts), min(starts), max(starts))
    assert found[11].base_labels == ["apache-2", "cc-by-nc", "mit"] and found[11].score == 1
    assert found[90].labels == ["bsd"] and found[90].base_labels == [] and found[90].first_word is None
    assert found[0].n_words == 0 and found[0].labels == [] and found[0].score == 0
    assert license_scan.scan_licenses(rows).count() == rows.count()


def test_fingerprints_merge_and_estimate(spark):
    words = prose(4, 900, 10**6).split()
    rows = spark.createDataFrame([(" ".join(words), " ".join(words[:450]), "", None)], "a string, b string, c string, d string")
    a, b, c, d = (fingerprints.sketch(F.col(x)) for x in "abcd")
    got = rows.select(fingerprints.resemblance(a, a), fingerprints.resemblance(a, b), fingerprints.containment(b, a),
                      fingerprints.distinct_shingles(a), fingerprints.resemblance(c, d), fingerprints.resemblance(a, c),
                      fingerprints.merge(a, b) == a).first()
    assert got[0] == 1 and got[1] == pytest.approx(0.5, abs=0.15) and got[2] > 0.7
    assert got[3] == pytest.approx(896, rel=0.3) and got[4] == 1 and got[5] == 0 and got[6]


def test_each_row_meets_the_next_one(spark):
    ids = [5, 1, 9, 30, 31, 32, 100, 7, 8]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id bigint, text string")
    found = fingerprints.with_next_row(rows, "doc_id", {"n": F.length("text")}, ["text"], rows_per_range=2).collect()
    ordered = sorted(ids)
    assert {r.doc_id: r.next_text for r in found} == {i: f"t{j}" for i, j in zip(ordered, ordered[1:] + ordered[:1])}
    assert fingerprints.with_next_row(rows.limit(0), "doc_id", {}, ["text"]).count() == 0


def test_packing_is_an_exact_round_trip(spark, documents):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(60, "It's 12ab, don't... İstanbul \x1c x١y A.B.C. naïve é 中文", None, None, None, None, None)]
    rows = documents.unionByName(spark.createDataFrame(odd, SCHEMA)).where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack(rows, file).toPandas()
    tokenizer = Tokenizer.from_file(file)
    for r in rows.collect():
        own = pieces[pieces.doc_id == r.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.token_bytes), "<u4").tolist()
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and set(own.doc_tokens) == {len(ids)}
    padding = 0
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        total = int(sequence.length.sum())
        assert total <= packing.CAPACITY
        padding += packing.CAPACITY - total if total & (total - 1) else 0
    assert padding <= 0.02 * pieces.length.sum()


def test_marks_at_the_end_of_words_are_encoded_once():
    """The words are made up; the dotted capital I gets an accent in lower case, which belongs to the marks after it."""
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain, encoded = tokens._encode, []
    tokens._encode = lambda texts: encoded.extend(texts) or plain(texts)
    words = [f"word{chr(97 + i)}" for i in range(26)]
    text = " ".join([f"{word}$$$ {word},&&&" for word in words] + ["Éİ?", "İ$%"])
    assert tokens.ids([text]) == [plain([text])[0].tobytes()]
    assert sorted(encoded) == sorted(["$$$", ",&&&", "İ$%", "Éİ?"])


def test_words_of_latin_letters_are_split_and_composed_by_nobody():
    """The texts are made up, of characters that a tokenizer composes, splits or keeps together."""
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain, encoded = tokens._encode, []
    tokens._encode = lambda texts: encoded.extend(texts) or plain(texts)
    assert tokens.ids(["Été naïve ÞÿßÀ", "", "Word été"]) == [own.tobytes() for own in plain(["Été naïve ÞÿßÀ", "", "Word été"])]
    assert not encoded
    random = np.random.default_rng(4)
    parts = [*"abZÉéß×÷İŉΣς’.,!$&-<|\u0338\u0331\u0301\x1c\x85\xa0\u3000\t\x0b1²٣中ÃTH\x00=", "'s", "'ll", "<|endoftext|>", *" " * 8]
    texts = ["".join(random.choice(parts, n)) for n in random.integers(0, 30, 3000)]
    assert tokens.ids(texts) == [own.tobytes() for own in plain(texts)]


def test_main_text_leaves_out_what_surrounds_an_article():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header>Site</header><nav><a>Home</a></nav>
    <div id="cookie-notice">We use cookies, and many of them, all the time.</div>
    <div class="content"><h2>Title</h2><p>First &eacute;  text,<br>with a break.<p>Second <b>bold</b> one.<script>x("</p>")</script></div>
    <div class="sidebar"><p>Buy this, now!</p></div><ol id="comments"><li>I like it, very much, really very much.</li></ol>
    <form><label>Mail</label></form><footer>&copy;</footer>"""
    assert main_text.main_text(page) == "Title\n\nFirst é text, with a break.\n\nSecond bold one."
    assert [main_text.main_text(x) for x in (None, "", "<nav>a</nav>", "plain <i>text</i>")] == ["", "", "", "plain text"]


def test_main_text_of_several_sections_without_an_article_element():
    body = "".join(f"<p>{prose(i, 60)}, and so on.</p>" for i in range(8))
    page = f"""<body><div class="menu"><a>Home</a></div><div class="content"><h1>Title</h1>
    <div class="intro"><p>What this is about, in short.</p></div><div class="body">{body}</div>
    <div class="end"><p>That was all, thank you.</p></div></div><div id="footer-left"><p>Imprint, and more.</p></div>"""
    found = main_text.main_text(page).split("\n\n")
    assert found[:2] == ["Title", "What this is about, in short."] and found[-1] == "That was all, thank you."
    assert len(found) == 11


def test_main_text_keeps_sections_named_after_their_headings():
    text = f"<p>{prose(5, 60)}, and so on.</p>"
    page = f"""<body><article><h1>Title</h1>{text}<section id="related-work"><h2>Related work</h2>{text}</section>
    <h2 id="search-results">Search results</h2>{text}<div id="comments-on-the-data"><h2>On the data</h2>{text}</div>
    <div class="share-buttons"><p>Share this, now.</p></div><ul class="sd-sharing-on"><li>Mail</li></ul>
    <div id="comments"><p>I like it, really.</p></div></article>"""
    found = main_text.main_text(page).split("\n\n")
    assert [x for x in found if len(x) < 30] == ["Title", "Related work", "Search results", "On the data"]
    assert len(found) == 8


def test_words_have_a_letter():
    assert language._split_words("e\u0301t\u00e9 \u0301\u0302 7 \u0301a, \u0301") == ["e\u0301t\u00e9", "\u0301a"]
    assert language._split_words("\u0301" * 50_000) == language._split_words(None) == []


def test_segmentations_are_summed():
    hashes = np.unique([language._hash_ranges(language._codes([p]), len(p))[0, 0] for p in ("a", "b", "ab")])
    model = language.LanguageModel(("x",), hashes, np.full((4, 1), 0.25))
    got = np.exp(language.word_likelihoods(["ab", "aab", "c"], model))[:, 0]
    assert got == pytest.approx([0.25**2 + 0.25, 0.25**3 + 0.25**2, 0.25])


def test_texts_in_a_language_that_was_not_learnt_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and length(text) > 200")
    for other in [r.lang for r in docs.select("lang").distinct().collect() if r.lang != "en"][:1]:
        rows = docs.withColumn("source", F.col("lang")).withColumn("lang", F.when(F.col("lang") != other, F.col("lang")))
        before = {r.source: r["count"] for r in rows.groupBy("source").count().collect()}
        after = {r.source: r["count"] for r in corpus_pipeline.keep_known_languages(spark, rows, "")
                 .groupBy("source").count().collect()}
        assert after.get(other, 0) <= 0.1 * before[other], (before, after)
        assert all(after[name] >= 0.97 * n for name, n in before.items() if name != other), (before, after)


def test_quality_filter_scores_each_text_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, small_dir)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("ArrowEvalPython [") == 1


def test_the_least_likely_of_all_texts_counts(spark):
    letter = language._hash_ranges(language._codes(["a"]), 1)[0]
    model = language.LanguageModel(("en",), letter, np.array([[0.9], [0.1]]))
    usual = spark.range(4000).selectExpr("concat('a ', id) as text")
    odd = spark.range(1, 20).selectExpr("repeat('b', int(id)) as text").where("pmod(xxhash64(text, 'likelihood'), 1000000) >= 500000").limit(1)
    least = language.least_likelihoods(usual.union(odd).selectExpr("text", "'en' as lang"), model, 0.0)
    assert abs(least["en"] - np.log(0.1)) < 1e-6


def test_words_remembered_for_packing_are_dropped_by_other_work():
    dropped = []
    assert list(frugal(lambda batches: iter(batches), lambda: dropped.append(1))([1])) == [1]

    def other(batches):
        yield from batches

    assert not dropped and list(frugal(other)([2])) == [2] and dropped == [1]
