"""Whitening, hard negatives and URL rules against brute force, on rows made up for the tests."""

import itertools
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from scdflow.llm import hard_negatives as negatives
from scdflow.llm import url_filter
from scdflow.llm.whitening import refined_eigenvectors, whiten


def matrix_with(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    np.arange(1, 31.0), np.ones(30), np.r_[np.ones(10), np.full(10, 2), 2 + 1e-9 * np.arange(10)], np.r_[np.zeros(15), np.arange(15.0)],
    10.0 ** np.arange(-15, 15), [3.0]])
def test_eigenvectors_are_exact_to_double_precision(values):
    matrix = matrix_with(np.asarray(values))
    found, vectors = refined_eigenvectors(matrix)
    assert np.abs(matrix @ vectors - vectors * found).max() < 4e-15 * np.abs(matrix).max()
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 4e-15
    assert (np.diff(found) <= 1e-14 * np.abs(matrix).max()).all()


def test_whitened_vectors_match_numpy(spark):
    x = np.random.default_rng(1).integers(-50, 50, (300, 6)) * [1, 2, 3, 5, 8, 13] + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, []), (302, [1, 2]), (303, x[0].tolist())]
    got = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("total", F.lit(1)), 4).toPandas()
    got = got.sort_values("vec_id")
    x = np.vstack((x, x[:1]))
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert table.index.tolist() == [*range(300), 303] and set(got.n) == {301}
    assert np.abs(np.abs(table.to_numpy()) - np.abs(want)).max() < 1e-9 and got.identity_error.max() < 1e-12
    assert got[got.component == 1].deviation.tolist() == ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("rows", [[], [(1, [5, 5])], [(1, [5, 5]), (2, [5, 5])], [(1, None)]])
def test_nothing_varies(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).count() == 0


@pytest.mark.parametrize("axes, bits", [(2, 3), (3, 2), (4, 1)])
def test_the_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    places = negatives.hilbert_place(cells, bits)
    assert sorted(places.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    for name, value in {"BLOCK_BITS": 3, "SHARD_BITS": 2, "CHUNK_ANCHORS": 4, "PLAN_ZONES": 10}.items():
        monkeypatch.setattr(negatives, name, value)  # many blocks, shards and chunks
    rng = np.random.default_rng(2)
    centres = rng.integers(-30, 30, (6, 12))
    rows = [(i, i % 5, (centres[i % 6] + rng.integers(-8, 8, 12)).tolist()) for i in range(240)]
    rows += [(240 + i, 1, rows[7][2]) for i in range(12)] + [(255, 2, [0] * 12)]  # ties and a row without direction
    odd = [(500, None, rows[0][2]), (510, 1, None), (520, 1, []), (530, 1, [1, 2])]
    got = negatives.hard_negatives(spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").withColumn("row", F.lit(0)),
                                   F.col("vec_id") % 10 == 0)
    ids, labels, x = (np.array(part) for part in zip(*rows))
    want = Counter()
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[anchor]
        order = [at for at in np.lexsort((ids, -scores)) if at != anchor]
        for positive in [at for at in order if labels[at] == labels[anchor]][:5]:
            near = [at for at in order if labels[at] != labels[anchor] and 80 * scores[positive] <= 100 * scores[at] <= 100 * scores[positive]]
            want.update((ids[anchor], ids[positive], rank + 1, ids[at], scores[positive], scores[at]) for rank, at in enumerate(near[:5]))
    assert Counter(map(tuple, got.collect())) == want and len(want) > 50


def test_bounds_hold_every_score():
    rng = np.random.default_rng(3)
    rows, anchors = rng.normal(size=(50, 9)), rng.normal(size=(20, 9))
    lower, upper = negatives.score_bounds(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = anchors @ rows.T
    assert (lower <= scores + 1e-12).all() and (scores <= upper + 1e-12).all()


URLS = ["https://a.example.org/es/1?x", "http://EXAMPLE.org/en/12", "http://example.org/en/2#t", "http://badexample.org", "http://org/", "x://shop.com/fr/?a",
        "x://com.com/de/", "//com/fr/", None, "", "://", "http://example.org:80/es/", "http://a..org/", "http://org?/", "http://é.org/es/\n/", "http://com/fr/://b.org/"]


def test_judged_urls_match_sql(spark, tmp_path):
    pages = spark.createDataFrame([(i, url, "rule") for i, url in enumerate(URLS * 2)], "page_id long, url string, rule string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{tmp_path}/pages.parquet/*.parquet')")
    assert Counter(map(tuple, url_filter.judged_pages(spark, str(tmp_path)).collect())) == Counter(con.execute(url_filter.JUDGED_PAGES_SQL).fetchall())


def test_rules_that_share_a_digest_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: 7)
    one = url_filter.RuleList.__new__(url_filter.RuleList)
    texts = [b"a.org/ block", b"b.org/ allow"]
    one.digests, one.texts = np.array([7, 7]), np.frombuffer(b"".join(texts), np.uint8)
    one.ends = np.cumsum([0, *map(len, texts)])
    assert list(one.look_up(np.array([7, 7, 7]), ["b.org/", "c.org/", "a.org/"])) == [(0, "allow"), (2, "block")]


def test_many_rules_and_none(spark):
    rules = [(f"site{k}.example/{'x' * (k % 5)}", ("allow", "block")[k % 2]) for k in range(3000)] + [(None, "block"), ("", "block"), ("SITE1.example/x", "allow")]
    pages = spark.createDataFrame([(k, f"http://www.Site{k}.example/{'x' * 4}") for k in range(3100)], "page_id long, url string")
    judged = url_filter.judge_urls(pages, url_filter.publish_rules(spark.createDataFrame(rules, "rule string, verdict string")), "unknown")
    want = {k: (f"site{k}.example/{'x' * (k % 5)}", ("allow", "block")[k % 2]) if k < 3000 else (None, "unknown") for k in range(3100)}
    assert {r.page_id: (r.rule, r.verdict) for r in judged.collect()} == want
    none = url_filter.publish_rules(spark.createDataFrame([], "rule string, verdict string"))
    assert {r.verdict for r in url_filter.judge_urls(pages, none).collect()} == {"allow"}
