"""From raw documents to token files: reject poor texts, drop near duplicates and benchmark leaks, mix sources, encode.

Each stage is written as Parquet and read again before the next one, so a lost executor or a
stopped run costs one stage at most.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.llm import decontamination, mixing, near_duplicates, quality, queries, token_files
from litmine.llm.common import written
from litmine.session import new_run_dir, read_table


def without_clashes(stage: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """``stage`` on ``doc_id, text, source`` alone; the other columns of the rows it returns keep their values.

    They travel in one column, so that none can clash with a column that the stage adds.
    """
    def run(docs: DataFrame) -> DataFrame:
        others = [c for c in docs.columns if c not in ("doc_id", "text", "source")]
        packed = docs.select("doc_id", "text", "source", F.struct(*others).alias("_others")) if others else docs
        return stage(packed).select([F.col("_others")[c].alias(c) if c in others else c for c in docs.columns])
    return run


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    labelled = read_table(spark, tables, "documents")
    model = quality.train_quality_model(labelled, read_table(spark, tables, "labels"))
    accepted = without_clashes(lambda rows: quality.quality_scores(rows, model).where(F.col("score") >= quality.THRESHOLD))
    return accepted(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return near_duplicates.without_near_duplicates(docs, width=5, percent=80)


def clean_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of ten words from a benchmark item.

    Shorter items, such as one-word answers, are too common in clean texts to reject any.
    """
    benchmark = read_table(spark, tables, "benchmark")
    clean = without_clashes(lambda rows: decontamination.mark_benchmark_words(rows, benchmark, span=10, short_items=False)
                            .where("not contaminated"))
    return clean(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or thinned to the sources' weights, one row per copy."""
    words, weights = F.regexp_count("text", F.lit(queries.WORD)), queries.alternating_weights(docs)
    mixed = without_clashes(lambda rows: mixing.mixed_documents(rows, words, weights, share=1.5, most=2.0).where("copies > 0")
                            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    return mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' places in newly written token files."""
    path = new_run_dir(spark, "token-ids")
    token_files.write_token_ids(docs, path, queries.tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_documents(spark, path)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("token-id output", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in order over the ``documents`` table; returns the last one's result."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables), "corpus-pipeline")
    return docs
