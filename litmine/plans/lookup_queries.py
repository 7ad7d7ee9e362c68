"""Named queries over the lookup inputs: validation cache, DOI prefixes and registry.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litmine.functions.ids import clean_doi, doi_prefix, normalize_id
from litmine.plans.merge import cache_table, upsert_cache
from litmine.session import new_run_dir, read_table
from litmine.sources.lookups import (
    cache_latest, load_doi_prefixes, load_validation_cache, skipped_line_counts,
)

# Blacklist parameters: how many top prefixes to consider, and prefixes never blacklisted.
BLACKLIST_TOP_K = 1000
BLACKLIST_ALLOW = ("10.2210",)
MERGE_LOADS = 10


def q_load_validation_cache(spark: SparkSession, d: str) -> DataFrame:
    return load_validation_cache(read_table(spark, d, "cache_lines"))


def q_cache_latest(spark: SparkSession, d: str) -> DataFrame:
    return cache_latest(load_validation_cache(read_table(spark, d, "cache_lines"))).select(
        "domain", "accno", "is_valid", "line_no")


def q_cache_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Keys whose lines disagree, with the final (last-line) verdict."""
    cache = load_validation_cache(read_table(spark, d, "cache_lines"))
    return (cache.groupBy("domain", "accno").agg(
        F.count("*").alias("lines"), F.count_if("is_valid").alias("valid_lines"),
        F.count_if(~F.col("is_valid")).alias("invalid_lines"),
        F.max_by("is_valid", "line_no").alias("final_is_valid"), F.max("line_no").alias("last_line_no"))
        .where("valid_lines > 0 AND invalid_lines > 0"))


def q_load_doi_prefixes(spark: SparkSession, d: str) -> DataFrame:
    return load_doi_prefixes(read_table(spark, d, "prefix_lines")).select("line_no", "prefix", "non_data", "data")


def run_lookup_tables(spark: SparkSession, cache_lines: DataFrame, prefix_lines: DataFrame,
                      out_dir: str) -> dict[str, str]:
    """Job: clean cache and prefix tables, plus skipped-line counts per file.

    The cache table is written bucketed-by-key order (partitioned by domain)
    so that validation joins read only the domains they need.
    """
    paths = {k: os.path.join(out_dir, k) for k in ("cache", "prefixes", "skipped")}
    cache_latest(load_validation_cache(cache_lines)).write.partitionBy("domain").parquet(paths["cache"])
    load_doi_prefixes(prefix_lines).write.parquet(paths["prefixes"])
    (skipped_line_counts(cache_lines, "cache", 2).unionByName(skipped_line_counts(prefix_lines, "prefix", 1))
     .write.parquet(paths["skipped"]))
    return paths


def q_load_lookup_tables(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "load_lookup_tables")
    paths = run_lookup_tables(spark, read_table(spark, d, "cache_lines"), read_table(spark, d, "prefix_lines"), run)
    cache = spark.read.parquet(paths["cache"]).select(
        F.lit("cache").alias("kind"), F.col("domain").alias("key1"), F.col("accno").alias("key2"),
        F.col("is_valid").alias("flag"), F.col("line_no").alias("n1"), F.lit(None).cast("long").alias("n2"))
    prefixes = spark.read.parquet(paths["prefixes"]).select(
        F.lit("prefix").alias("kind"), F.col("prefix").alias("key1"), F.lit(None).cast("string").alias("key2"),
        F.lit(None).cast("boolean").alias("flag"), F.col("non_data").alias("n1"), F.col("data").alias("n2"))
    return cache.unionByName(prefixes)


def q_merge_validation_cache(spark: SparkSession, d: str) -> DataFrame:
    """Apply cache_lines in ten loads (deciles of line_no) as upserts into a cache table.

    The decile of a line comes from its line_no against approximate quantiles,
    so the split needs no global sort.  Loads are applied in a shuffled order
    with one load repeated, which must not change the result.
    """
    lines = read_table(spark, d, "cache_lines")
    cuts = lines.approxQuantile("line_no", [i / MERGE_LOADS for i in range(1, MERGE_LOADS)], 0.001)
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + (F.col("line_no") > F.lit(c)).cast("int")
    lines = lines.withColumn("load", bucket)
    order = [3, 0, 7, 1, 9, 2, 5, 4, 8, 6, 3]
    target = cache_table(spark, new_run_dir(spark, "merge_validation_cache"), buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    for k in order:
        upsert_cache(lines.where(F.col("load") == k).drop("load"), target)
    return target.rows()


def catalogue_prefixes(doi_catalog: DataFrame) -> DataFrame:
    cleaned = clean_doi("doi")
    return doi_catalog.select(doi_prefix(cleaned).alias("prefix"), "is_data")


def doi_prefix_stats(doi_catalog: DataFrame) -> DataFrame:
    """Non-data, data, unknown and total DOIs per prefix (repeats counted as they occur)."""
    return catalogue_prefixes(doi_catalog).groupBy("prefix").agg(
        F.count_if(F.col("is_data") == F.lit(False)).alias("non_data"),
        F.count_if(F.col("is_data") == F.lit(True)).alias("data"),
        F.count_if(F.col("is_data").isNull()).alias("unknown"),
        F.count("*").alias("total"))


def top_doi_prefixes(stats: DataFrame, k: int = BLACKLIST_TOP_K, allow=BLACKLIST_ALLOW) -> DataFrame:
    """Rank by non-data DOIs (ties: larger prefix first), keep the top k, drop data issuers and allowed ones.

    The ranking is a top-k: every task keeps its own k best before the final
    ordering, so only k rows per task are sorted together.
    """
    ranked = (stats.where(F.col("prefix") != "").orderBy(F.desc("non_data"), F.desc("prefix")).limit(k)
              .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("non_data"), F.desc("prefix")))))
    return (ranked.where((F.col("data") == 0) & ~F.col("prefix").isin(list(allow)))
            .select("prefix", "non_data", "data", F.col("rank").cast("int").alias("rank")))


def q_doi_prefix(spark: SparkSession, d: str) -> DataFrame:
    cat = read_table(spark, d, "doi_catalog")
    return cat.select("doi", doi_prefix("doi").alias("prefix"))


def q_doi_prefix_stats(spark: SparkSession, d: str) -> DataFrame:
    return doi_prefix_stats(read_table(spark, d, "doi_catalog"))


def q_top_doi_prefixes(spark: SparkSession, d: str) -> DataFrame:
    return top_doi_prefixes(doi_prefix_stats(read_table(spark, d, "doi_catalog")))


def build_blacklist_stats(doi_catalog: DataFrame) -> DataFrame:
    """Counts per prefix for the blacklist: rows without a prefix or with unknown kind left out."""
    p = catalogue_prefixes(doi_catalog).where((F.col("prefix") != "") & F.col("is_data").isNotNull())
    return p.groupBy("prefix").agg(F.count_if(~F.col("is_data")).alias("non_data"),
                                   F.count_if("is_data").alias("data"))


def blacklist_lines(blacklist: DataFrame) -> DataFrame:
    """The blacklist in its file layout: a ``#`` header, then ``prefix non_data data`` lines."""
    header = blacklist.sparkSession.createDataFrame(
        [(0, '# "doi prefix" "# non-data doi" "# data doi"')], "rank int, line string")
    body = blacklist.select("rank", F.concat_ws(" ", "prefix", F.col("non_data").cast("string"),
                                                 F.col("data").cast("string")).alias("line"))
    return header.unionByName(body)


def q_build_doi_blacklist(spark: SparkSession, d: str) -> DataFrame:
    """Job: prefix statistics table and a rebuilt blacklist file (top 1000 by non-data DOIs)."""
    run = new_run_dir(spark, "build_doi_blacklist")
    stats = build_blacklist_stats(read_table(spark, d, "doi_catalog"))
    stats.write.parquet(os.path.join(run, "stats"))
    stats = spark.read.parquet(os.path.join(run, "stats"))
    ranked = (stats.orderBy(F.desc("non_data"), F.desc("prefix")).limit(BLACKLIST_TOP_K)
              .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("non_data"), F.desc("prefix")))))
    bl = ranked.where(F.col("data") == 0).select("prefix", "non_data", "data", F.col("rank").cast("int"))
    bl.write.parquet(os.path.join(run, "blacklist"))
    bl = spark.read.parquet(os.path.join(run, "blacklist"))
    # The blacklist is bounded by k lines: sort, then one ordered file with the header first.
    blacklist_lines(bl).orderBy("rank").coalesce(1).select("line").write.text(os.path.join(run, "blacklist_file"))
    return bl


def q_blacklist_drift(spark: SparkSession, d: str) -> DataFrame:
    shipped = load_doi_prefixes(read_table(spark, d, "prefix_lines"))
    shipped = (shipped.groupBy("prefix").agg(F.min_by("non_data", "line_no").alias("shipped_non_data"))
               .withColumn("in_shipped", F.lit(True)))
    built = (top_doi_prefixes(doi_prefix_stats(read_table(spark, d, "doi_catalog")))
             .select("prefix", F.col("non_data").alias("built_non_data"), F.lit(True).alias("in_built")))
    both = shipped.join(built, "prefix", "full")
    ins, inb = F.coalesce("in_shipped", F.lit(False)), F.coalesce("in_built", F.lit(False))
    change = F.when(ins & inb, "kept").when(inb, "added").otherwise("removed")
    return both.select("prefix", ins.alias("in_shipped"), inb.alias("in_built"), change.alias("change"),
                       "shipped_non_data", "built_non_data")


def q_normalize_id(spark: SparkSession, d: str) -> DataFrame:
    reg = read_table(spark, d, "id_registry")
    db = F.when(F.col("domain") == "doi", F.lit("doi")).otherwise(F.lit("other"))
    return reg.select("domain", "id", normalize_id(db, F.col("id"), empty_as_null=False).alias("norm_id"))
