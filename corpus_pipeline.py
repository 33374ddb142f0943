"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept.  All but the last return documents;
the last returns where each piece of a document goes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from zonecast.llm import decontamination, near_duplicates, packing, pseudonyms, toxicity
from zonecast.llm.scratch import stored


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity grammar, fitted to the labels, rejects."""
    grammar = toxicity.fit_grammar(toxicity.labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return toxicity.remove_toxic(docs, grammar)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages from the texts; the rest of each document stays."""
    return decontamination.remove_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, pseudonyms.secret_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in training sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read back before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
