"""Operators on single texts: fingerprints, licences, languages, quality and personal data.

All texts, names, numbers and addresses here are made up for the tests.
"""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from scdflow.llm import language, licenses, private_data, quality
from scdflow.llm.fingerprints import containment, fingerprint, merge, sketch
from scdflow.llm.word_hashes import shingle_sets

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ban", "den", "fir", "gol", "hut", "jas", "kem")]


def prose(n, seed=0):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


# fingerprints

def test_sketches_keep_the_same_share_of_any_text_and_merge(spark):
    a, b = prose(3000, 1), prose(600, 2)
    row = spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, ab string").select(
        *[sketch(F.col(c)).alias(c) for c in ("a", "b", "ab")]).select(
        "*", merge(F.col("a"), F.col("b")).alias("merged"), containment(F.col("b"), F.col("ab")).alias("inside"),
        containment(F.col("a"), F.col("b")).alias("apart")).first()
    assert 600 < len(row.a) < 900 and 100 < len(row.b) < 200
    assert set(row.merged) <= set(row.ab) and len(row.ab) - len(row.merged) <= 4
    assert row.inside == 1 and row.apart < 0.05


def test_fingerprints_of_odd_texts(spark):
    rows = docs_of(spark, [None, "", "one", "one", "one two three four", prose(50), "  \n "]).select(
        "doc_id", fingerprint(sketch(F.col("text"))).alias("f")).orderBy("doc_id").collect()
    found = [r.f for r in rows]
    assert found[0] == found[1] and found[2] == found[3] != found[4] and all(found)


def test_short_texts_without_a_kept_hash(spark):
    short = [(f"{w} {v}", prose(400, i)) for i, (w, v) in enumerate(zip(WORDS, reversed(WORDS)))]
    a, b, ab = (sketch(F.col(c)) for c in ("a", "b", "ab"))
    rows = spark.createDataFrame([(s, t, f"{s} {t}") for s, t in short], "a string, b string, ab string").select(
        a.alias("a"), b.alias("b"), merge(a, b).alias("merged"), containment(a, b).alias("apart"), containment(a, a).alias("same"),
        merge(a, a).alias("twice")).collect()
    limit = -(1 << 63) + (1 << 62)
    assert {r.a[0] < limit for r in rows} == {True, False}
    for r in rows:
        assert r.merged == sorted({h for h in r.a + r.b if h < limit}) and r.twice == r.a and r.same == 1
        assert r.apart == (0 if r.a[0] < limit else None)


# licences

def test_license_places_match_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["MIT", "license", "License,", "apache", "General", "public", "é", "mit-license", "x"]
    texts = [None, "", "mit", "MIT License", *(" ".join(rng.choice(parts) for _ in range(rng.randrange(2, 40))) for _ in range(60))]
    got = {r.doc_id: tuple(r)[1:6] for r in licenses.scan_licenses(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        assert got[i] == (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                          ",".join(sorted({label for _, label in places})))


def test_a_notice_is_found_with_words_inserted_and_missing(spark):
    notice = licenses.NOTICES["bsd-text"].split()
    changed = " ".join([*notice[:6], "really", *notice[6:12], *notice[13:]])
    found = licenses.scan_licenses(docs_of(spark, [prose(30) + " " + changed + " " + prose(30), " ".join(notice[:6])])).orderBy("doc_id").collect()
    assert found[0].labels == "bsd-text" and 0.7 <= found[0].score < 1 and found[0].n_base == 0
    assert found[1].labels == "" and found[1].score == 0


def test_licenses_of_an_empty_table(spark):
    assert licenses.scan_licenses(docs_of(spark, []).withColumn("words", F.lit(1)).withColumn("label", F.lit(2))).count() == 0


# languages

SYLLABLES = {"aa": ("tion", "ing", "the"), "bb": ("sch", "ung", "ein"), "cc": ("eux", "elle", "oi")}


def spoken(lang, n, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_held_out_texts_get_their_language(spark):
    rows = [(k, spoken(lang, 30, k), lang, "s", 0) for k, lang in enumerate(list(SYLLABLES) * 40)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit_language_model(docs.filter(~language.held_out(F.col("doc_id"))))
    test = docs.filter(language.held_out(F.col("doc_id")))
    assert language.identify_languages(test, model).filter("lang_pred = lang and score > 0.5").count() == test.count() > 10


def test_languages_of_odd_texts(spark):
    docs = docs_of(spark, [None, "", "12 34", "é", spoken("aa", 5, 1)]).withColumn("score", F.lit(5))
    model = language.LanguageModel([spoken(x, 40, k) for x in SYLLABLES for k in range(5)], [x for x in SYLLABLES for _ in range(5)])
    found = language.identify_languages(docs.drop("score"), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, True, False, False]
    nothing_learned = language.fit_language_model(docs.filter("false"))
    assert {r.lang_pred for r in language.identify_languages(docs.drop("score"), nothing_learned).collect()} == {"und"}


def test_copies_of_a_text_take_one_place_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCS", 5)
    monkeypatch.setattr(language, "LanguageModel", lambda texts, languages: list(zip(languages, texts)))
    texts = [spoken("aa", 30, k) for k in range(5)]
    docs = spark.createDataFrame([(k, t, "aa", "s", 0) for k, t in enumerate(texts * 6)], DOCS)
    assert sorted(language.fit_language_model(docs)) == sorted(("aa", t) for t in texts)


def test_codewords_differ_in_several_bits():
    for n in (2, 4, 30):
        codes = language.codewords(n)
        assert min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i)) >= 5


# quality

def labelled(spark, n):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(n):
        bad = i % 3 == 0
        text = " ".join(w.upper() + "!!" for w in prose(40, i).split()) if bad else prose(40, i) + "."
        rows.append((i, text, "xx", f"s{rng.randrange(4)}", 0))
        labels.append((i, int(not bad), 0))
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_separates_unseen_documents(spark):
    docs, labels = labelled(spark, 300)
    model = quality.fit_quality_model(docs.filter("doc_id < 200"), labels)
    found = quality.score_quality(docs.filter("doc_id >= 200"), model).collect()
    assert all(r.keep == (r.doc_id % 3 != 0) for r in found) and len(found) == 100


def test_long_clean_texts_are_kept():
    rng = np.random.default_rng(3)
    vocabulary = np.array([a + b + c for a in WORDS for b in WORDS for c in ("", "s", "ta")])
    chosen = 1 / np.arange(1, len(vocabulary) + 1)

    def clean(n):
        return " ".join(rng.choice(vocabulary, n, p=chosen / chosen.sum()))

    def repeating(n):
        line = clean(12)
        return " ".join([line] * (n // 12))

    sizes = [int(n) for n in rng.integers(50, 2000, 300)]
    model = quality.QualityModel([(clean, repeating)[i % 2](n) for i, n in enumerate(sizes)], np.arange(300) % 2 == 0)
    found = model.chances([clean(300), clean(20_000), clean(200_000), repeating(300), repeating(200_000), None])
    assert (found[:3] > 0.9).all() and (found[3:5] < 0.1).all() and len(model.chances([])) == 0


def test_sparse_sections_are_shrunk_towards_their_site(spark):
    docs, labels = labelled(spark, 120)
    model = quality.fit_quality_model(docs, labels)
    good, bad = prose(40, 500), "!! ".join(prose(40, 501).upper().split())
    rows = [(i, good, "many", "site", 0) for i in range(400)] + [(900, bad, "few", "site", 0), (901, None, None, None, 0), (902, " ", None, "site", 0)]
    found = {r.doc_id: r for r in quality.score_quality(spark.createDataFrame(rows, DOCS), model).collect()}
    assert found[900].evidence < found[900].section_quality < found[0].section_quality
    assert found[900].section_quality > 0.8 and not found[901].keep and not found[902].keep and len(found) == 403


def test_quality_without_labels_or_documents(spark):
    docs, labels = labelled(spark, 5)
    model = quality.fit_quality_model(docs, labels.filter("false"))
    assert quality.score_quality(docs, model).count() == 5
    assert quality.score_quality(docs.filter("false"), model).count() == 0


# personal data

PATTERNS = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))


def plain_search(text):
    spans = []
    for kind, pattern in PATTERNS:
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or max(map(int, m[0].split("."))) < 256, "phone": 10 <= len(digits) <= 15,
                    "card": 14 <= len(digits) <= 19 and private_data.passes_luhn(digits)}[kind]:
                spans.append((kind, *m.span()))
    return private_data.in_order(spans)


def test_patterns_match_a_plain_search():
    rng = random.Random(2)
    parts = ["a", "1", "22", "4444", ".", "@", "-", "+", " ", "(", ")", "b.c", "255", "+1 555 ", "\n", "é", "4111111111111111"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(3, 26)))
        assert private_data.pattern_spans(text) == plain_search(text), text


def test_patterns_take_linear_time():
    assert private_data.pattern_spans("a" * 500_000 + " " + "1" * 500_000 + "@") == []
    assert private_data.pattern_spans("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]


def test_luhn():
    assert private_data.passes_luhn("4111111111111111") and not private_data.passes_luhn("4111111111111112")


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(6)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    values = [lambda: f"mail{number(2)}@host{number(1)}.example.com", lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: number(16),
              lambda: ".".join(str(rng.randrange(256)) for _ in range(4)), lambda: f"version {number(1)}.{number(1)}"]
    return private_data.fit_span_tagger(docs_of(spark, [f"{prose(9, i)} {values[i % 5]()} {prose(9, -i)}" for i in range(400)]))


def test_the_tagger_finds_irregular_forms_and_leaves_others(tagger):
    texts = ["kaban reden 4111 1111 1111 1112 sogol miban", "loden call (212) 555-0187 mikem", "mihut version 4.0 in 2024 sofir"]
    found = private_data.find_spans(texts, tagger)
    assert [[s[0] for s in further] for _, further in found] == [["card"], ["phone"], []]
    assert texts[0][slice(*found[0][1][0][1:])] == "4111 1111 1111 1112"


@pytest.mark.parametrize("address", ["ann (at) host (dot) com", "bob.lee [at] mail.example.org", "eve(at)host(dot)example(dot)net", "ANN [AT] HOST [DOT] COM"])
def test_spelled_out_addresses_are_found(tagger, address):
    for before, after in (("", ""), ("loden ", " sogol miban"), (prose(60) + ": ", ", " + prose(60))):
        ((sure, further),) = private_data.find_spans([before + address + after], tagger)
        assert (sure, further) == ([], [("email", len(before), len(before) + len(address))])
    assert private_data.find_spans([f"{prose(9)} (at) {prose(9)} (dot)"], None) == [([], [])]


def test_gradients_match_finite_differences():
    tagger, rng = private_data.SpanTagger(), np.random.default_rng(1)
    x, y = rng.integers(0, 5, (2, 6)), rng.integers(0, 3, (2, 6))

    def loss():
        states = np.concatenate((tagger._read(x, "f")[0], tagger._read(x, "b")[0]), axis=2)
        score, move, total = states @ tagger.p["out"] + tagger.p["bias"], tagger.p["move"], 0.0
        for i in range(len(x)):
            alpha = score[0, i]
            for t in range(1, x.shape[1]):
                alpha = np.log(np.exp(alpha[:, None] + move).sum(axis=0)) + score[t, i]
            path = score[np.arange(x.shape[1]), i, y[i]].sum() + move[y[i, :-1], y[i, 1:]].sum()
            total += np.log(np.exp(alpha).sum()) - path
        return total / len(x)

    grads = tagger._gradients(x, y)
    for name, at in (("inf", (2, 3)), ("recb", (1, 40)), ("out", (5, 1)), ("move", (0, 1)), ("recf", (3, 50)), ("inb", (1, 20))):
        tagger.p[name][at] += 1e-5
        up = loss()
        tagger.p[name][at] -= 2e-5
        assert grads[name][at] == pytest.approx((up - loss()) / 2e-5, rel=1e-3, abs=1e-7)
        tagger.p[name][at] += 1e-5


def test_redaction_and_report_of_odd_texts(spark, tagger):
    docs = docs_of(spark, [None, "", "write to ann@mail.example.com, 10.0.0.1", "x " * 50_000 + "10.0.0.1"]).withColumn("spans", F.lit(1))
    clean = {r.doc_id: r for r in private_data.redact_private_data(docs, tagger).collect()}
    assert clean[0].text is None and clean[1].text == "" and clean[2].text == "write to <EMAIL>, <IP>" and clean[2].n_chars == 22
    assert clean[3].text.endswith("x <IP>") and clean[3].spans == 1
    report = {r.doc_id: r for r in private_data.find_private_data(docs, None).collect()}
    assert report[2].spans == "email:9:29,ip:31:39" and report[0].base_sha256 == report[1].base_sha256 and report[3].n_ip == 1
    assert private_data.fit_span_tagger(docs.filter("doc_id < 2")) is None


# word hashes

def test_shingles_depend_on_the_words_alone():
    a, b, short, none = shingle_sets([b"One two, THREE four five six", b"-- one two three four five SIX!", b"one two", b"..."], 5)
    assert len(a) == 2 and (a == b).all() and len(short) == 1 and len(none) == 0
    long_word = b"w" * 1000
    assert len(shingle_sets([long_word + b" a b c d"], 5)[0]) == 1


def test_texts_full_of_addresses_take_linear_time():
    text = " ".join(f"u{i} (at) h{i}.com, v{i}@h.org" for i in range(50_000))  # made up, as are all addresses here
    began = time.perf_counter()
    (sure, further), = private_data.find_spans([text], None)
    assert len(sure) == len(further) == 50_000 and time.perf_counter() - began < 30


def test_long_spelled_out_addresses_are_found_whole():
    assert private_data.spelled_out_emails("by " + "x" * 5000 + " [dot] y (at) host.com") == [("email", 3, 5025)]
