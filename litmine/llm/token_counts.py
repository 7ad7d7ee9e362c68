"""Token counts of documents, with a cache of counts by content.

A text's digest and the digest of the tokenizer's settings are looked up in the cache; only distinct texts that it
lacks are encoded, and their counts are appended to it.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.common import map_batches
from litmine.llm.encoding import encoder

_CACHE = "digest string, n_tokens long, tokenizer string"


def cached_counts(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """``(digest, n_tokens)`` that the cache holds for a tokenizer's digest; a cache not yet written is empty."""
    try:
        cache = spark.read.schema(_CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(F.lit("").alias("digest"), F.col("id").alias("n_tokens"))
    return cache.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, collapse_space: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens`` of every whole ``text``, in place of any column of that name.

    ``collapse_space`` lets texts that differ only in the length and kind of their white space share a count; set it for
    tokenizers that drop white space.  Null texts are empty.  The cache may be shared by runs and tokenizers;
    runs at the same time may both count a text, which does no harm.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = file.read()
    version, shared = sha256(settings.encode()).hexdigest(), spark.sparkContext.broadcast(settings)
    text = F.coalesce("text", F.lit(""))
    if collapse_space:
        text = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")
    docs = docs.drop("n_tokens").withColumn("digest", F.sha2(text, 256))

    def columns(batch: pa.RecordBatch) -> list:
        return [list(map(len, encoder(shared.value).encode_all(batch.column("text"))))]

    misses = docs.select("digest", "text").join(cached_counts(spark, cache_path, version), "digest", "left_anti")
    counted = map_batches(misses.dropDuplicates(["digest"]), columns, [T.StructField("n_tokens", T.LongType())], ["digest"])
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache_path)
    return docs.join(cached_counts(spark, cache_path, version), "digest").drop("digest")
