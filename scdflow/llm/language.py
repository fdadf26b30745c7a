"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1.  One binary classifier for each bit
predicts it from the character trigrams of a text.  Decoding adds up each
codeword's loss over all bits, weighted by how reliable the bit was in training,
and chooses the language with the least.  A text whose two best codewords are
close is flagged as ambiguous.

The classifiers are fitted on a bounded sample of labelled documents
(``SAMPLE_DOCS`` for each language, ``SAMPLE_CHARS`` characters of each); every
text is then read as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scdflow.llm.rows import carried, hashed_piece, unpacked
from scdflow.sources.tables import read_table

SAMPLE_DOCS = 400
SAMPLE_CHARS = 3000
FEATURES = 1 << 13
MIN_BITS = 15
EPOCHS = 60
#: Margin between the two best scores under which a text is ambiguous.
AMBIGUOUS = 0.1

_PIECE = 1 << 20


def trigram_shares(text: str) -> np.ndarray:
    """Square roots of the shares of hashed character trigrams in the lower-cased text, digits and marks taken as blanks."""
    counts = np.zeros(FEATURES)
    for at in range(0, len(text), _PIECE):  # pieces overlap by two characters
        codes = np.frombuffer(text[at:at + _PIECE + 2].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.where((codes < 97) | ((codes > 122) & (codes < 170)), np.uint32(32), codes)
        codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))] if len(codes) else codes
        if len(codes) > 2:
            hashed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
            hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(hashed >> np.uint32(19), minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum()))


def codewords(n: int) -> np.ndarray:
    """``n`` codewords that differ in many bits; no bit is the same for all of them.

    The best of a fixed number of draws with a fixed seed.
    """
    rng, bits = np.random.default_rng(11), max(MIN_BITS, 4 * int(np.ceil(np.log2(max(n, 2)))))
    best, apart = np.ones((n, bits)), -1
    for _ in range(200 if n > 1 else 0):
        drawn = rng.choice((-1.0, 1.0), (n, bits))
        drawn[0, np.abs(drawn.sum(axis=0)) == n] *= -1
        distance = (bits - drawn @ drawn.T)[np.triu_indices(n, 1)].min() / 2
        if distance > apart:
            best, apart = drawn, distance
    return best


class LanguageModel:
    """Languages, their codewords, and a linear classifier and a weight for each bit."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        self.codes = codewords(len(self.languages))
        self.weights, self.bias = np.zeros((FEATURES, self.codes.shape[1])), np.zeros(self.codes.shape[1])
        self.trust = np.ones(self.codes.shape[1])
        if not texts:
            return
        features = np.array([trigram_shares(t) for t in texts])
        wanted = self.codes[np.searchsorted(self.languages, languages)]
        for epoch in range(EPOCHS):  # full-batch descent on the logistic loss
            error = wanted / (1 + np.exp(np.clip(wanted * (features @ self.weights + self.bias), -30, 30)))
            self.weights += 40 / (1 + 0.02 * epoch) * (features.T @ error / len(texts) - 1e-5 * self.weights)
            self.bias += error.mean(axis=0)
        right = ((features @ self.weights + self.bias) * wanted > 0).mean(axis=0)
        self.trust = np.clip(2 * right - 1, 0.01, 1)

    def decode(self, text: str) -> tuple[str, float, float]:
        """The most likely language, its probability, and the runner-up's."""
        margins = np.clip(trigram_shares(text) @ self.weights + self.bias, -30, 30)
        losses = np.log1p(np.exp(-self.codes * margins)) @ self.trust
        chances = np.exp(losses.min() - losses)
        chances /= chances.sum()
        first, *others = np.argsort(-chances, kind="stable")
        return self.languages[first], float(chances[first]), float(chances[others[0]]) if others else 0.0


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """A model of all languages in ``labelled(doc_id, text, lang)``, from the first ``SAMPLE_DOCS`` different texts of each by their hash."""
    usable = labelled.filter("lang is not null and text rlike '\\\\p{L}'")
    texts = usable.select("lang", hashed_piece(F.col("text"), SAMPLE_CHARS).alias("text")).withColumn("turn", F.xxhash64("text"))
    turns = texts.select("lang", "turn").distinct().withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("turn")))
    sample = texts.join(F.broadcast(turns.filter(F.col("n") <= SAMPLE_DOCS)), ["lang", "turn"])
    sample = sample.groupBy("lang", "n").agg(F.min("text").alias("text")).orderBy("lang", "n").collect()
    return LanguageModel([r.text for r in sample], [r.lang for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its probability) and ``ambiguous``; only the texts are looked at.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if the model knows no language.  Columns of ``docs`` named like a result are
    replaced by it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [shared.value.decode(t) if t else ("und", 0.0, 0.0) for t in batch]
            yield pd.DataFrame({"lang_pred": [f[0] for f in found], "score": [f[1] for f in found], "ambiguous": [f[1] - f[2] < AMBIGUOUS for f in found]})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    undecided = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    found = docs.select(carried(docs), has_letter.alias("has_letter"), predict(F.when(has_letter, F.col("text"))).alias("found"))
    found = found.select("row", F.when(F.col("has_letter"), F.col("found")).otherwise(undecided).alias("found"))
    return unpacked(found, {name: F.col("found")[name] for name in ("lang_pred", "score", "ambiguous")})


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify_languages(rows, model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
