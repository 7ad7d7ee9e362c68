"""The corpus jobs with production settings over the whole tables of a folder.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.  Tokenizer files are
looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litmine.llm import (conversation_repair, decontamination, mixing, near_duplicates, personal_data, prefix_trie, quality,
                         repeated_lines, sharding, shingle_join, token_counts, token_files, top_k)
from litmine.llm.common import written
from litmine.llm.turns import joined_digests
from litmine.session import new_run_dir, read_table

WORD = r"[^\x20\x09-\x0D]+"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85% alike."""
    docs = read_table(spark, tables, "documents")
    return (near_duplicates.near_duplicates(docs, width=3, percent=85, bands=25, rows=5)
            .select("doc_id", "n_shingles", "component_id", "kept"))


def held_out() -> Column:
    """Whether a document is kept from training, to measure the model on it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents never trains the model."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(~held_out())
    scored = quality.quality_scores(docs, quality.train_quality_model(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def alternating_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, 3, ... of the sources in code-point order, null last; one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)),
                                                                          place % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that each document gives to a mix of one and a half times the corpus at set source weights."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source")
    mixed = mixing.mixed_documents(docs, F.regexp_count("text", F.lit(WORD)), alternating_weights(docs), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document inside ten-word passages of benchmark items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    marked = decontamination.mark_benchmark_words(docs, read_table(spark, tables, "benchmark"), span=10, gram=5)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document lies in the corpus's token files, read back from the files."""
    path = new_run_dir(spark, "token-ids")
    token_files.write_token_ids(read_table(spark, tables, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_documents(spark, path)


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    docs = read_table(spark, tables, "documents").withColumnRenamed("source", "site")
    return (repeated_lines.without_boilerplate(docs, min_sites=10)
            .select("doc_id", "site", "n_lines", "n_removed", "text"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 2,048 tokens."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")),
                                        tokenizer_file("word_bpe_49k.json"), new_run_dir(spark, "token-counts"), collapse_space=True)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others, in steps of 1/64."""
    vectors = read_table(spark, tables, "embeddings").where("vec_id is not null and embedding is not null")
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = written(vectors.where(sound).select("vec_id", whole.alias("vector"), F.monotonically_increasing_id().alias("row")), "top-k")
    return top_k.top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes; equal texts share a shard unless they outweigh a tenth of one."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.monotonically_increasing_id().alias("row"))
    docs = written(docs, "sharding")
    total = docs.agg(F.sum("size")).first()[0] or 1
    shards = sharding.kd_tree_shards(docs, [F.log2("size"), F.col("text_crc32")], F.col("size"), F.col("row"), total / 16, F.col("text_hash"))
    return (sharding.with_slots(written(shards, "sharding"), F.col("row"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.personal_data(read_table(spark, tables, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined(F.concat("base", "further")).alias("spans"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of each of ``conversations(conv_id)``, and the cheapest edits that mend its ``turns``."""
    repaired, costs = conversation_repair.repaired_conversations(turns)
    repaired = written(repaired, "repair")
    fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    script = F.translate(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "edits"))), lambda t: t["edits"]), ""), "UAua", "RRII")
    found = repaired.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *map(fault, ("blank", "duplicate", "truncated")), script.alias("audit"))
    initial = F.substring("role", 1, 1)
    following = repaired.select("conv_id", (F.col("position") - 1).alias("position"), initial.alias("next"))
    illegal = (repaired.select("conv_id", "position", initial.alias("initial")).join(following, ["conv_id", "position"])
               .groupBy("conv_id").agg(F.count_if(~F.concat("initial", "next").isin("su", "ua", "au")).alias("illegal")))
    lines = F.transform(conversation_repair.repaired_turns(F.col("edits"), F.col("role"), F.col("text")),
                        lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    digests = joined_digests(repaired.select("conv_id", "position", lines.alias("lines")).where(F.size("lines") > 0)
                             .withColumn("lines", F.array_join("lines", "\n")), ["conv_id"], ["position"], "lines", "\n")
    joined = conversations.select("conv_id").distinct()
    for part in (found, costs, illegal, digests):
        joined = joined.join(part, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the trie of the turns that ``conversations(conv_id)`` begin with, for sharing their computation."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    return (nodes.join(prefix_trie.ending_digests(ends), ["depth", "key_a", "key_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by sets of five-word shingles that are at least 80% alike, without missing a link."""
    return shingle_join.similar_texts(read_table(spark, tables, "documents"), width=5, percent=80)
