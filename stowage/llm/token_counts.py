"""Token counts with a lasting cache of digests.

Documents are joined to stored counts on two digests, that of their content and
that of the tokenizer, so a text is encoded once per tokenizer, however often
it comes back.  Only distinct texts without a stored count are encoded; their
counts are then appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.tables import read, shipped, stored, text_of
from stowage.session import Files, work_dir

CACHE = "tokenizer string, digest binary, n_tokens bigint"


def tokenizer_counter(model: bytes, kind: str) -> Callable[[str], int]:
    """A function that counts the tokens of one text, for a tokenizer file's bytes and its extension."""
    if kind == ".json":
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda text: len(pieces.encode(text))
    raise ValueError(f"no tokenizer library for {kind} files")


def _library_version(kind: str) -> str:
    from importlib.metadata import version

    return version("tokenizers" if kind == ".json" else "sentencepiece")


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str, id: str = "doc_id", text: str = "text", limit: int = 4096
) -> DataFrame:
    """Count the tokens of every text, encoding only what ``cache`` has no count for.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file on the driver;
    its bytes, a few megabytes, travel with the tasks.  ``cache`` is a folder in
    shared storage, made on first use; runs may share it and append at the same
    time.  Returns per row of ``docs``: the id, ``n_bytes`` of the text in UTF-8,
    ``n_tokens`` without special tokens, ``over_limit`` (more than ``limit``
    tokens) and ``cached`` (whether an earlier run had the count).  A null text
    counts as empty; null and repeated ids are returned as they are.
    """
    spark = shipped(docs.sparkSession)
    kind = os.path.splitext(tokenizer)[1]
    with open(tokenizer, "rb") as f:
        model = f.read()
    version = hashlib.sha256(f"{kind} {_library_version(kind)} ".encode() + model).hexdigest()
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("bigint")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = tokenizer_counter(shared.value, kind)
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    if not Files(spark).exists(cache):
        spark.createDataFrame([], CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache)
    known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version).select("digest")
    known = stored(known.distinct(), "known-digests")

    texts = docs.select(text_of(text).alias("_text")).select(F.unhex(F.sha2("_text", 256)).alias("digest"), "_text")
    missing = texts.groupBy("digest").agg(F.first("_text").alias("_text")).join(known, "digest", "left_anti")
    missing = missing.select(F.lit(version).alias("tokenizer"), "digest", n_tokens("_text").alias("n_tokens"))
    missing.write.mode("append").partitionBy("tokenizer").parquet(cache)

    # Runs that append at the same time may both have counted a text.
    counts = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    counts = counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    counts = counts.join(known.withColumn("cached", F.lit(True)), "digest", "left")
    counts = stored(counts, "token-counts")
    rows = docs.select(F.col(id).alias("_id"), text_of(text).alias("_text"))
    rows = rows.select("_id", F.octet_length("_text").cast("bigint").alias("n_bytes"), F.unhex(F.sha2("_text", 256)).alias("digest"))
    return rows.join(counts, "digest").select(
        F.col("_id").alias(id),
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        F.coalesce("cached", F.lit(False)).alias("cached"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary, with a cache of this run's own."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read(spark, folder, "documents"), tokenizer, work_dir(spark, "token-cache"))
