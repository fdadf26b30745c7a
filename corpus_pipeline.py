"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next begins, so a failed stage can be repeated alone.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scdflow.llm.mixing import mix_documents
from scdflow.llm.near_duplicates import drop_near_duplicates
from scdflow.llm.packing import pack_documents
from scdflow.llm.private_data import fit_span_tagger, redact_private_data
from scdflow.llm.quality import fit_quality_model, keep_fit
from scdflow.llm.working_tables import stored_place, written
from scdflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on ``labels``, finds fit for training."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return keep_fit(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without personal data."""
    return redact_private_data(docs, fit_span_tagger(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights, in training order."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences with their token ids, numbered in training order; ``docs`` is read from files in that order."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, keep_ids=True, order=stored_place())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("personal data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
