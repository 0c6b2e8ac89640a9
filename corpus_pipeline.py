"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written to shared storage before the next one reads it.  ``run`` goes through
all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stowage.llm import byte_bpe, exact, language, mixing, near
from stowage.llm.tables import place_in_files, read, stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without one likely language."""
    return language.with_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order in which the sources keep to their target weights."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to.

    The stored documents are in the order of the mixture, which a later reading
    does not keep: sorting by ``position`` restores it.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.round_trip(docs, ranks, with_ids=True, beside=[place_in_files().alias("position")])


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
