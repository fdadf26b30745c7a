"""Quality classifier: a document's own evidence, corrected by what its site is like.

A logistic classifier fitted on labelled documents gives each text a probability
of being fit for training.  These probabilities are averaged by site and by
section of a site, each shrunk towards the level above by ``PRIOR_DOCS`` imaginary
documents: a section with few documents looks like its site, a site with few like
the whole corpus.  The section's posterior then takes the place of the global
prior in the document's odds.

In the ``documents`` table the site is ``source`` and its sections are languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.llm.rows import carried, hashed_piece, unpacked
from scdflow.llm.word_hashes import chunks, words
from scdflow.llm.working_tables import written
from scdflow.sources.tables import read_table

SITE, SECTION = "source", "lang"
PRIOR_DOCS = 50.0
#: Labelled documents, and characters of each, that the classifier is fitted on.
SAMPLE_DOCS = 6000
SAMPLE_CHARS = 20_000
#: Words typical of rejected documents that count as features, and in how many of those they must occur.
MARKERS = 200
MARKER_DOCS = 4
KEEP_FROM = 0.5


def text_shape(group: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Shares of capitals, marks, digits, repeated words and the like in each text, and each text's distinct word hashes."""
    hashes, at = words(group)
    shape, distinct = np.zeros((len(group), 9)), []
    for k, text in enumerate(group):
        own = hashes[at[k]:at[k + 1]]
        distinct.append(np.unique(own))
        counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) if text else np.zeros(256)
        upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
        marks = counts[33:127].sum() - upper - lower - digits
        stops = counts[[44, 46]].sum()
        n, size = max(1, len(own)), max(1, len(text))
        again = (own[1:] == own[:-1]).sum() / n
        shape[k] = (upper / max(1, upper + lower), (marks - stops) / size, np.sqrt((marks - stops) / size), digits / size, stops / n,
                    np.sqrt(again), 1 - len(distinct[-1]) / n if n > 20 else 0, np.log1p(len(own)) / 10, size / n / 20)
    return shape, distinct


class QualityModel:
    """A logistic classifier over text shapes and marker words."""

    def __init__(self, texts: list[str], fit: np.ndarray):
        parts = [text_shape(group) for _, group in chunks(texts)]
        shape = np.concatenate([p[0] for p in parts]) if parts else np.zeros((0, 9))
        distinct = [d for p in parts for d in p[1]]
        self.markers = self._typical(distinct, fit)
        self.mean, self.spread = (shape.mean(axis=0), shape.std(axis=0) + 1e-6) if len(shape) else (np.zeros(9), np.ones(9))
        self.weights = np.zeros(1 + 2 * 9 + len(self.markers))
        if 0 < fit.sum() < len(fit):
            self._fit(self._features(shape, distinct), fit)

    @staticmethod
    def _typical(distinct: list[np.ndarray], fit: np.ndarray) -> np.ndarray:
        bad, good = (Counter(h for d, f in zip(distinct, fit) if f == want for h in d.tolist()) for want in (0, 1))
        n_bad, n_good = max(1, (fit == 0).sum()), max(1, (fit == 1).sum())
        lift = {h: (n / n_bad) / ((good[h] + 1) / n_good) for h, n in bad.items() if n >= MARKER_DOCS}
        chosen = sorted((h for h in lift if lift[h] > 5), key=lambda h: (-lift[h] * np.sqrt(bad[h]), h))[:MARKERS]
        return np.array(sorted(chosen), dtype=np.uint64)

    def _features(self, shape: np.ndarray, distinct: list[np.ndarray]) -> np.ndarray:
        scaled = np.clip((shape - self.mean) / self.spread, -8, 8)
        marked = np.array([np.isin(self.markers, d) for d in distinct], dtype=float).reshape(len(distinct), len(self.markers))
        return np.hstack((np.ones((len(shape), 1)), scaled, scaled ** 2 / 4, marked))

    def _fit(self, x: np.ndarray, y: np.ndarray) -> None:
        penalty = np.full(x.shape[1], 1.0)
        penalty[0] = 0.01
        for _ in range(25):  # Newton's method on the penalized likelihood
            p = self._chance(x)
            curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
            step = np.linalg.solve(curvature, x.T @ (y - p) - penalty * self.weights)
            self.weights += step * min(1.0, 3 / (np.abs(step).max() + 1e-9))

    def _chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -12, 12)))

    def chances(self, texts: list[str | None]) -> np.ndarray:
        """Each text's probability of being fit for training, from the text alone.

        Shares of repeated words, and the chance to meet a marker, grow with a text's
        length.  A text longer than those the model was fitted on is therefore read
        whole, but in equal pieces of at most their length, and gets the pieces' mean.
        """
        texts = [t or "" for t in texts]
        n_pieces = np.array([max(1, -(-len(t) // SAMPLE_CHARS)) for t in texts], dtype=np.int64)
        pieces = [t[len(t) * k // n:len(t) * (k + 1) // n] for t, n in zip(texts, n_pieces.tolist()) for k in range(n)]
        found = np.concatenate([np.zeros(0), *(self._chance(self._features(*text_shape(group))) for _, group in chunks(pieces))])
        return np.bincount(np.repeat(np.arange(len(texts)), n_pieces), found, len(texts)) / n_pieces


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from the first ``SAMPLE_DOCS`` labelled documents by a hash of their id; fit are those of good quality that aren't toxic."""
    fit = (F.coalesce("quality", F.lit(0)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.filter("quality is not null").select("doc_id", fit.cast("int").alias("fit"), F.xxhash64("doc_id").alias("turn"))
    known = known.orderBy("turn", "fit").limit(SAMPLE_DOCS)
    rows = docs.select("doc_id", hashed_piece(F.col("text"), SAMPLE_CHARS).alias("text")).join(F.broadcast(known), "doc_id").filter("text != ''")
    rows = rows.select("turn", "fit", "text").toPandas().sort_values(["turn", "text"])
    return QualityModel(rows["text"].tolist(), rows["fit"].to_numpy())


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _scored(docs: DataFrame, model: QualityModel, site: str, section: str, columns: list[str]) -> DataFrame:
    """``(row, evidence, site_quality, section_quality, quality, keep)`` with ``columns`` of ``docs`` in ``row``.

    Every text is classified once; what the classifier says is written with the row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def chance(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(shared.value.chances(batch.tolist()))

    says = F.coalesce(F.trim("text"), F.lit("")) != ""
    scored = written(docs.select(carried(docs, columns), F.col(site).alias("site"), F.col(section).alias("section"),
                                 F.when(says, chance(F.col("text"))).alias("evidence")), "quality-evidence")
    sections = scored.groupBy("site", "section").agg(F.coalesce(F.sum("evidence"), F.lit(0.0)).alias("fit"), F.count("evidence").alias("n"))
    sites = sections.groupBy("site").agg(F.sum("fit").alias("site_fit"), F.sum("n").alias("site_n"))
    corpus = sites.agg(((F.sum("site_fit") + 1) / (F.sum("site_n") + 2)).alias("prior"))
    shrunk = lambda fit, n, prior: (F.col(fit) + PRIOR_DOCS * F.col(prior)) / (F.col(n) + PRIOR_DOCS)
    sites = sites.join(F.broadcast(corpus), F.lit(True)).select(
        F.col("site").alias("of_site"), "prior", shrunk("site_fit", "site_n", "prior").alias("site_quality"))
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).select(
        "of_site", F.col("section").alias("of_section"), "prior", "site_quality", shrunk("fit", "n", "site_quality").alias("section_quality"))

    joined = scored.join(sections, F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section")))
    odds = _log_odds(F.col("evidence")) - _log_odds(F.col("prior")) + _log_odds(F.col("section_quality"))
    quality = F.coalesce(1 / (1 + F.exp(-odds)), F.lit(0.0)).alias("quality")
    return joined.select("row", "evidence", "site_quality", "section_quality", quality).withColumn("keep", F.col("quality") >= KEEP_FROM)


def score_quality(docs: DataFrame, model: QualityModel, site: str = SITE, section: str = SECTION, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all by default) with ``evidence`` (from the text alone), ``site_quality``, ``section_quality``, ``quality`` and ``keep``.

    All are probabilities but ``keep``, which is true from a ``quality`` of
    ``KEEP_FROM``.  A null or blank text is never kept and says nothing about its
    site.  Null sites and sections are sites and sections of their own.  Columns
    of ``docs`` named like a result are replaced by it.
    """
    scored = _scored(docs, model, site, section, columns or docs.columns)
    return unpacked(scored, {name: F.col(name) for name in ("evidence", "site_quality", "section_quality", "quality", "keep")})


def keep_fit(docs: DataFrame, model: QualityModel, site: str = SITE, section: str = SECTION) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with their columns as they are."""
    return _scored(docs, model, site, section, docs.columns).filter("keep").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model, columns=["doc_id", SITE, SECTION])
