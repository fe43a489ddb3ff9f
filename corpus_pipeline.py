"""The training corpus pipeline: from raw documents to packed token sequences.

Each stage takes the documents that the one before it left, and all but the last
return the columns of ``documents``. A stage's result is written before the next
one reads it, so a lost executor never costs more than its own stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.boilerplate import remove_boilerplate
from aforo.llm.packing import pack_documents
from aforo.llm.quality import judge_quality
from aforo.llm.rows import free_name
from aforo.llm.similarity import keep_one_of_each
from aforo.llm.surrogates import replace_entities, secret_key
from aforo.sources.tables import checkpoint_dir, output_dir, read_table


def _keeping_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """The columns of ``docs`` after ``operator``. Those named like the ones that
    it adds stay as they are, under another name while it runs."""
    aside = {c: free_name(docs, c) for c in docs.columns if c.lower() in added}
    return operator(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlying documents."""
    return _keeping_columns(docs, lambda d: judge_quality(d).where("kept"), "measured", "distance", "kept")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many sources share."""
    return _keeping_columns(docs, remove_boilerplate, "removed_lines")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return _keeping_columns(docs, lambda d: replace_entities(d, secret_key(spark)), "replaced")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens, which the result holds, in sequences of at most 4096."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{(checkpoint_dir(spark) or output_dir(spark)).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
