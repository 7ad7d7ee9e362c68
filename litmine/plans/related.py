"""Articles related by the database records that both cite.

Pairs of articles with a record in common can be nearly as many as all pairs, so they are never listed.  Blocks of articles
meet shards of all articles instead: a task counts the records that an article has in common with each one of its shard,
and sends on the shard's most similar articles only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litmine.plans.citations import citations_frame
from litmine.session import checkpointed, prepare_workers

_RECORD = ["db", "norm_id"]
_ARTICLES_AT_ONCE = 128
_MOST_BLOCKS = 64  # each block gets a copy of all articles' record numbers


def related_in_shard(articles: Sequence[np.ndarray], sizes: np.ndarray, others: Sequence[np.ndarray], other_sizes: np.ndarray,
                     k: int, common: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each article the positions of the ``k`` most similar ``others``, the records shared and the similarity.

    Articles are arrays of distinct record numbers; sizes also count records that no other article cites.  Ties go to more
    shared records, then the earlier position.
    """
    records, place, cited = np.unique(np.concatenate(others), return_inverse=True, return_counts=True)
    citing = np.repeat(np.arange(len(others)), [len(o) for o in others])[np.argsort(place, kind="stable")]
    citing = np.split(citing, np.cumsum(cited)[:-1])  # by record
    frequent = np.flatnonzero(cited > common)
    column = np.full(len(records), -1)
    column[frequent] = np.arange(len(frequent))
    cites = np.zeros((len(frequent), len(others)), np.float32)
    for n, record in enumerate(frequent):
        cites[n, citing[record]] = 1

    for first in range(0, len(articles), _ARTICLES_AT_ONCE):
        known = [_positions(records, a) for a in articles[first:first + _ARTICLES_AT_ONCE]]
        own = np.zeros((len(known), len(frequent)), np.float32)
        for n, mine in enumerate(known):
            own[n, column[mine][column[mine] >= 0]] = 1
        for n, (mine, counts) in enumerate(zip(known, own @ cites)):
            rare = [citing[r] for r in mine[column[mine] < 0]]
            if rare:
                counts = counts + np.bincount(np.concatenate(rare), minlength=len(others))
            size = sizes[first + n]
            for fewest in (4, 2, 1):
                found = np.flatnonzero(counts >= fewest)
                shared = counts[found].astype(np.int64)
                similarity = shared / (size + other_sizes[found] - shared)
                if len(found) > k:
                    good = similarity >= np.partition(similarity, len(found) - k)[len(found) - k]
                    found, shared, similarity = found[good], shared[good], similarity[good]
                # Articles with fewer records in common are no more similar than this.
                if len(found) >= k and similarity.min() > (fewest - 1) / size:
                    break
            best = np.lexsort((found, -shared, -similarity))[:k]
            yield found[best], shared[best], similarity[best]


def _positions(records: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(records, wanted), len(records) - 1)
    return at[records[at] == wanted]


def most_related(links: DataFrame, k: int = 10, common: int = 500, block: int = 2048, shard: int = 32768) -> DataFrame:
    """``article_id, rank, related_id, shared, similarity``: the ``k`` articles most similar to each one.

    ``links(article_id, db, norm_id)`` are citations, repeated ones count once.  Similarity is the number of records both
    cite over the number that either cites; ties go to more shared records, then the smaller ``related_id``.  Records
    cited by over ``common`` articles of a shard are counted by a matrix product, others one by one.  Blocks have at least
    about ``block`` articles and shards about ``shard``.  Results don't depend on these numbers.
    """
    prepare_workers(links.sparkSession)
    links = checkpointed(links.select("article_id", *_RECORD).dropna().distinct())
    # A record of one article counts for the article's size only.
    records = checkpointed(links.groupBy(*_RECORD).agg(F.count("*").alias("n")).where("n > 1")
                           .select(*_RECORD, F.monotonically_increasing_id().alias("record")))
    articles = checkpointed(links.join(records, _RECORD, "left").groupBy("article_id")
                            .agg(F.count("*").alias("size"), F.collect_list("record").alias("records")).where(F.size("records") > 0))
    total = articles.count()
    blocks, shards = min(total // block + 1, _MOST_BLOCKS), total // shard + 1
    part = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    sent = articles.withColumn("block", part("article_id", blocks)).withColumn("shard", every(shards))
    others = (articles.toDF("related_id", "other_size", "other_records")
              .withColumn("shard", part("related_id", shards)).withColumn("block", every(blocks)))

    def search(a: pd.DataFrame, o: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(o):
            return pd.DataFrame({"article_id": [], "related_id": [], "shared": [], "similarity": []})
        o = o.sort_values("related_id")
        # One more than k: an article itself may be among them.
        found = list(related_in_shard(a.records.tolist(), a["size"].to_numpy(), o.other_records.tolist(), o.other_size.to_numpy(), k + 1, common))
        at, shared, similarity = map(np.concatenate, zip(*found))
        return pd.DataFrame({"article_id": np.repeat(a.article_id.to_numpy(), [len(f[0]) for f in found]),
                             "related_id": o.related_id.to_numpy()[at], "shared": shared, "similarity": similarity})

    found = (sent.groupBy("block", "shard").cogroup(others.groupBy("block", "shard"))
             .applyInPandas(search, "article_id string, related_id string, shared long, similarity double"))
    order = Window.partitionBy("article_id").orderBy(F.desc("similarity"), F.desc("shared"), F.asc("related_id"))
    return (found.where("article_id <> related_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("article_id", F.col("rank").cast("int").alias("rank"), "related_id", "shared", "similarity"))


def related_articles(spark: SparkSession, tables: str) -> DataFrame:
    """For each citing article the ten articles most related to it."""
    return most_related(citations_frame(spark, tables))
