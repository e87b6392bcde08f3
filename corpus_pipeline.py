"""A training corpus from raw documents, in five stages.

Documents without a recognisable language go; lines that many documents repeat
stay in one of them; of each group of near duplicates one document stays;
documents that contain benchmark items go; what is left is packed into training
sequences. Every stage's result is written as a table, from which the next
stage starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.language import UNDETERMINED, has_letter, identify_languages, learn_languages
from slotwatch.llm.leaks import find_leaks
from slotwatch.llm.lines import drop_repeated_lines
from slotwatch.llm.packing import pack_documents
from slotwatch.llm.similar import one_of_each
from slotwatch.llm.storage import in_small_batches, read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: null, empty or letterless texts.

    Where no document names its language there is nothing to compare with, and
    every text with a letter stays.
    """
    model = learn_languages(docs)
    if not model.languages:
        return in_small_batches(docs).where(has_letter(F.col("text")))
    judged = identify_languages(docs, model)
    return judged.where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated lines, and documents of which nothing else is left."""
    kept = drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    changed = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id.

    Rows that share an id but hold different texts are judged each by its text.
    Documents without an id can't be named as part of a group and stay.
    """
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path, keep_ids=False)


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_common_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
