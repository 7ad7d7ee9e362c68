"""Incremental maintenance of the citation table and the validation cache.

Both are keyed tables: a load rewrites the buckets of its own articles or cache keys and leaves
all others as they are.  Re-applying a load yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators.zones import parse_articles
from litmine.plans.citations import (
    CitationInputs, candidates_by_record, citation_links, default_partitions, filter_blacklist, latest_candidates,
    validated_candidates,
)
from litmine.plans.keyed_table import KeyedTable
from litmine.session import checkpointed
from litmine.sources.lookups import cache_latest, load_validation_cache
from litmine.sources.xml_records import read_xml_records


def load_citations(spark: SparkSession, xml_files: DataFrame, inputs: CitationInputs) -> tuple[DataFrame, DataFrame]:
    """(citations, articles) of each dump file, which is a load of its own and named by its ``path`` in both."""
    rows = candidates_by_record(parse_articles(read_xml_records(xml_files, default_partitions(spark))), inputs.rules)
    verdicts = validated_candidates(latest_candidates(rows, "path"), inputs.registry, inputs.cache, inputs.prefixes)
    mentions = filter_blacklist(verdicts.where(F.col("status") == "accepted")
                                .select("path", "article_id", "zone_no", "begin", "db", "surface", "norm_id"),
                                inputs.stop_list)
    articles = rows.where(F.col("article_id").isNotNull()).select("path", "article_id").distinct()
    return citation_links(mentions, "path"), articles


CITATION_ROWS = "article_id string, db string, norm_id string, mentions long, first_zone_no int, first_begin int"
CACHE_ROWS = "domain string, accno string, is_valid boolean, line_no long"


def citation_table(spark: SparkSession, path: str, **settings: int) -> KeyedTable:
    return KeyedTable(spark, path, CITATION_ROWS, ["article_id"], **settings)


def cache_table(spark: SparkSession, path: str, **settings: int) -> KeyedTable:
    return KeyedTable(spark, path, CACHE_ROWS, ["domain", "accno"], **settings)


def upsert_by_article(xml_files: DataFrame, inputs: CitationInputs, target: KeyedTable) -> list[int]:
    """Merge dump files into the citation table, in path order; every earlier row of a re-sent article goes.

    Files that come together are merged in one rewrite.  Returns the buckets rewritten.
    """
    return replace_articles(*last_loads(*load_citations(xml_files.sparkSession, xml_files, inputs)), target)


def last_loads(links: DataFrame, articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What successive loads leave: of each article the links of the last ``path`` that contains it, which may be none."""
    last = checkpointed(articles.groupBy("article_id").agg(F.max("path").alias("path")))
    return links.join(last, ["article_id", "path"], "left_semi").drop("path"), last.select("article_id")


def replace_articles(links: DataFrame, articles: DataFrame, target: KeyedTable) -> list[int]:
    """Put ``links`` in place of all rows of ``articles(article_id)``."""
    articles = checkpointed(articles)
    return target.apply(articles, lambda old: old.join(articles, "article_id", "left_anti").unionByName(links))


def upsert_cache(lines: DataFrame, target: KeyedTable) -> list[int]:
    """Merge a load of cache lines into the cache table: a key's row is replaced
    only by a line with a larger line_no, so loads commute and repeat safely."""
    batch = checkpointed(cache_latest(load_validation_cache(lines)))
    return target.apply(batch, lambda old: cache_latest(old.unionByName(batch)))
