"""Operators over whole tables: near duplicates, packing, mixing, chat examples, search and the pipeline.

All texts and conversations here are made up for the tests.
"""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from scdflow.llm import chat, language, mixing, near_duplicates, packing, private_data, quality, search
from scdflow.llm.components import connected_components
from scdflow.llm.word_hashes import shingle_sets
from scdflow.llm.working_tables import stored_place, written

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ban", "den", "fir", "gol", "hut", "jas", "kem")]


def prose(n, seed=0):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def docs_of(spark, texts, sources=("s",)):
    return spark.createDataFrame([(i, t, "xx", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)], DOCS)


# near duplicates

def edited(text, edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{seed}"
    return " ".join(words)


def test_links_and_classes_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)  # several blocks for the larger group
    texts = [edited(prose(120, 1), k % 4, k) for k in range(60)] + [prose(80, 100 + k) for k in range(30)]
    texts += [edited(prose(60, 7), k, 200 + k) for k in range(6)] + ["a b", "a b", "a c", None, "", " ", None]
    sets = [set(s.tolist()) for s in shingle_sets([(t or "").encode() for t in texts], 5)]
    links, first = defaultdict(set), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            same = texts[i] == texts[j] and (texts[i] or "").strip() != ""
            if same or sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                if not same:
                    links[i].add(texts[j]), links[j].add(texts[i])
                a, b = first[i], first[j]
                first = [min(a, b) if f in (a, b) else f for f in first]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs_of(spark, texts)).collect()}
    assert got == {i: (first[i], len(links[i])) for i in range(len(texts))}


def test_one_row_of_each_class_stays(spark):
    text = prose(50, 3)
    docs = docs_of(spark, [text, text, edited(text, 1, 5), prose(50, 4), None, None]).withColumn("key", F.lit("x"))
    docs = docs.unionByName(docs.filter("doc_id in (0, 3)"))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5]
    assert near_duplicates.near_duplicates(docs.filter("false")).count() == 0


def test_prefixes_are_as_long_as_the_recall_allows():
    depth = near_duplicates.prefix_depth(0.8, 32, 8, 0.9999)
    assert 1 - (1 - 0.8 ** depth) ** 32 >= 0.9999 > 1 - (1 - 0.8 ** (depth + 1)) ** 32


def test_components_of_a_chain_a_ring_and_loops(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 200), (-5, 40)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{k: -5 for k in range(41)}, -5: -5, 100: 100, 101: 100, 102: 100}


# packing

@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_is_exact_and_tight(spark, tokenizer_path, monkeypatch):
    monkeypatch.setattr(packing, "MERGE_ITEMS", 10)  # several groups and rounds
    texts = [prose(n % 90 + 1, n) for n in range(300)] + [None, "", "  \n\tÉcole  <|endoftext|>x y don't", prose(900, 1), prose(900, 1)]
    docs = docs_of(spark, texts).withColumn("pieces", F.lit(0)).repartition(7)
    rows = packing.pack_documents(docs, tokenizer_path, capacity=256, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    found, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        found[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids)) and r.start == 256 * r.piece
    for i, wanted in ids.items():
        own = [found[i][k] for k in range(len(found[i]))]
        assert np.frombuffer(b"".join(bytes(r.ids) for r in own), dtype="<u4").tolist() == wanted
        assert all(r.length == 256 for r in own[:-1])
    for places in sequences.values():
        ends = [0] + [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / 256 + 1


def test_packing_nothing(spark, tokenizer_path):
    assert packing.pack_documents(docs_of(spark, []), tokenizer_path).count() == 0


def test_best_fit_takes_the_fullest_bin_with_room():
    assert [sorted(b) for b in packing.best_fit([60, 50, 40, 30, 10], 100)] == [[0, 2], [1, 3, 4]]


# mixing

def reshared(sizes, weights, most):
    """Targets by repeated resharing, as a person would do it by hand."""
    total, capped, share = sum(sizes), set(), [0.0] * len(sizes)
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        rest = total - sum(most * sizes[i] for i in capped)
        for i in free:
            share[i] = rest * weights[i] / sum(weights[j] for j in free)
        above = {i for i in free if share[i] > most * sizes[i] + 1e-9}
        if not above:
            return [most * sizes[i] if i in capped else share[i] for i in range(len(sizes))]
        capped |= above


def test_targets_match_repeated_resharing(spark):
    rng = random.Random(8)
    for n in (1, 2, 5, 12):
        sizes = [rng.choice((0, 1, 10, 100, 1000, 5000)) for _ in range(n)]
        rows = [(None if i == n - 1 else f"s{i:02}", s) for i, s in enumerate(sizes)]
        got = mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()
        found = {r.source: r.target for r in got}
        for (source, _), target in zip(rows, reshared(sizes, [i % 3 + 1 for i in range(n)], 3)):
            assert found[source] == pytest.approx(target)


def test_taken_words_meet_targets_and_positions_follow_demand(spark):
    texts = [prose(n % 50 + 1, n) for n in range(900)] + [None, "", prose(3000)]
    docs = docs_of(spark, texts, ("a", "a", "a", "a", "b", "c", None)).withColumn("taken", F.lit("x"))
    mixed = mixing.mixed_sizes(docs).collect()
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.taken
        assert r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 3 * r.size
    assert len(mixed) == len(texts) and all(abs(taken[r.source] - r.target) <= 1 for r in mixed)
    rows = mixing.mix_documents(docs).collect()
    assert Counter(r.source for r in rows for _ in (r.text or "").split()) == taken
    late = {s: np.mean([i for i, r in enumerate(rows) if r.source == s]) for s in ("a", "b", "c")}
    assert late["a"] < late["b"] < late["c"]
    assert all(texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text) for r in rows)


def test_repeated_rows_each_count_towards_the_target(spark):
    docs = docs_of(spark, [prose(5, 1), prose(40, 2), "x y z"], ("a", "b", "a"))
    docs = docs.unionByName(docs.filter("doc_id = 0")).unionByName(docs.filter("doc_id = 0"))
    taken = Counter()
    for r in mixing.mixed_sizes(docs).collect():
        taken[r.source] += r.taken
    rows = mixing.mix_documents(docs).collect()
    assert Counter(r.source for r in rows for _ in r.text.split()) == taken and taken["a"] == 19


def test_demand_is_inverted(spark):
    for slope in (-0.5, 0.0, 0.5, 1.0):
        t = spark.range(1).select(mixing.training_position(F.lit(0.3), F.lit(slope))).first()[0]
        assert (1 - slope) * t + slope * t * t == pytest.approx(0.3)


def test_mixing_nothing(spark):
    assert mixing.mix_documents(docs_of(spark, [])).count() == 0
    assert mixing.mix_documents(docs_of(spark, [None, ""])).count() == 0


# chat

def test_control_strings_survive_the_round_trip(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(("<", "|", "\\", ">", "im_end", "im_start", "<|im_end|>\n", "é")) for _ in range(12)) for _ in range(300)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e")).select("t", "e", chat.unescape(F.col("e")).alias("u")).collect()
    assert all(r.u == r.t and "<|" not in r.e for r in rows) and len({r.e for r in rows}) == len(set(texts))


def test_every_answer_is_trained_once_with_its_context(spark):
    turns = [(1, 0, "system", "s"), (1, 1, "user", "q1"), (1, 2, "assistant", "a1"), (1, 3, "user", "q2"), (1, 4, "assistant", "a2<|im_end|>"), (1, 5, "user", "bye"),
             (2, 0, "user", None), (None, None, None, None), (3, 0, "assistant", ""), (1, 1, "user", "q1")]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("example", F.lit(0))
    rows = chat.chat_examples(turns).filter("conv_id = 1").orderBy("example").collect()
    trained = [r.text[r.loss_start:r.loss_start + r.loss_length] for r in rows]
    assert trained == ["a1", "a2<\\|im_end|>", ""] and [r.n_turns for r in rows] == [4, 6, 7]
    assert rows[0].text == ("<|im_start|>system\ns<|im_end|>\n" + 2 * "<|im_start|>user\nq1<|im_end|>\n" + "<|im_start|>assistant\na1<|im_end|>\n")
    digests = {r.conv_id: r for r in chat.chat_digests(turns).collect()}
    assert digests[1].n_turns == 7 and digests[1].loss_chars == 14 and digests[2].loss_chars == 0 and set(digests) == {1, 2, 3, None}
    assert chat.chat_digests(turns.filter("false")).count() == 0


# search

def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 700)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 12)
    monkeypatch.setattr(search, "WARM_UP", 50)
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate((rng.normal(0, 1, (2000, 16)) * (rng.random(16) ** 4)).astype(np.float32))]
    rows += [(100, rows[100][1]), (100, rows[5][1]), (2001, None), (2100, [float("nan")] * 16), (None, rows[1][1]), (2200, [1.0, 2.0]), (2201, [1.0, 2.0]), (2202, [None, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = frame.select("vec_id", search.whole_numbers(F.col("embedding")).alias("vector"))
    got = sorted(tuple(r) for r in search.top_matches(vectors, F.col("vec_id") % 100 == 0).collect())
    usable = [(i, np.floor(1024 * np.array(v, dtype=float))) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    wanted = []
    for k, (i, q) in enumerate(usable):
        if i % 100 == 0:
            best = sorted((-int(q @ v), j) for n, (j, v) in enumerate(usable) if n != k and len(v) == len(q))[:10]
            wanted += [(i, r + 1, j, -s) for r, (s, j) in enumerate(best)]
    assert got == sorted(wanted)
    assert search.top_matches(vectors.filter("false"), F.lit(True)).count() == 0


def test_large_numbers_are_searched_exactly(spark):
    big = 1 << 29
    vectors = spark.createDataFrame([(0, [big, 1]), (1, [big, 3]), (2, [big, 2]), (3, [-big, 9])], "vec_id long, vector array<long>")
    rows = search.top_matches(vectors, F.col("vec_id") == 0, 2).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in rows] == [(1, big * big + 3), (2, big * big + 2)]


# any other columns

def test_columns_of_any_name_pass_through(spark, tokenizer_path):
    taken_names = ("prior", "site_quality", "section_quality", "_source", "quality", "keep", "evidence", "site", "_mix", "_words", "_pass", "_position",
                   "position", "words", "_key", "_text_key", "key", "_found", "found", "lang_pred", "score", "row", "text_key", "place", "a.b")
    docs = docs_of(spark, [prose(30, k) + f" mail a{k}@b.cd" for k in range(8)] + [None], ("a", "b"))
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in taken_names])
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(8)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality_model(docs, labels)
    same = {"near duplicates": near_duplicates.drop_near_duplicates(docs), "mix": mixing.mix_documents(docs),
            "personal data": private_data.redact_private_data(docs, None), "quality": quality.keep_fit(docs, model)}
    for name, result in same.items():
        assert result.columns == docs.columns, name
        assert all(r[n] == f"{n}{r.doc_id}" for r in result.collect() for n in taken_names), name
    replaced = {"language": (language.identify_languages(docs, language.fit_language_model(docs)), {"lang_pred", "score", "ambiguous"}),
                "quality": (quality.score_quality(docs, model), {"evidence", "site_quality", "section_quality", "quality", "keep"})}
    for name, (result, new) in replaced.items():
        assert len(result.columns) == len(set(result.columns)) == len({*docs.columns} | new), name
        assert all(r[n] == f"{n}{r.doc_id}" for r in result.collect() for n in taken_names if n not in new), name
    assert packing.pack_documents(docs, tokenizer_path).count() == 9


# pipeline

def test_sequences_hold_the_mixed_texts_in_training_order(spark, data_root, tokenizer_path, monkeypatch):
    monkeypatch.setattr(packing, "LOCAL_ITEMS", 20)
    monkeypatch.setattr(packing, "MERGE_ITEMS", 10)
    docs = written(mixing.mix_documents(docs_of(spark, [prose(n % 400 + 300, n) for n in range(300)], ("a", "b", "c"))).repartition(1), "stage")
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, data_root).collect()
    tokenizer, found = Tokenizer.from_file(tokenizer_path), defaultdict(dict)
    for r in rows:
        found[r.place][r.piece] = bytes(r.ids)
    texts = {r.place: r.text for r in docs.select("text", stored_place().alias("place")).collect()}
    assert found.keys() == texts.keys() and len(texts) > 250
    for place, text in texts.items():
        ids = np.frombuffer(b"".join(found[place][k] for k in range(len(found[place]))), dtype="<u4")
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    tokens, places = Counter(), Counter()
    for r in rows:
        tokens[r.sequence_id] += r.length
        places[r.sequence_id] += r.length * r.place
    means = [places[s] / tokens[s] for s in sorted(tokens)]
    assert means == pytest.approx(sorted(means)) and means[-1] - means[0] > 100


def test_stages_keep_the_columns_of_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, tables), "stage")
        assert docs.columns == columns and docs.count() > 50, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() >= docs.count()
