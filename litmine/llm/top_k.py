"""Exact search for the vectors with the largest inner products, pruned by score bounds.

A vector's components are its terms.  For each block of queries and shard of vectors, every term's contribution is
bounded by the shard's smallest and largest component.  The terms with the widest bounds are essential: their postings are
traversed for all vectors.  The others are probed only for vectors whose score so far plus the remaining bounds can
still enter the query's top.  The shards' tops are merged.

Bounds are floating-point numbers with room for their rounding errors; the scores of all vectors found are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.session import ship_package

_ESSENTIAL = 0.75  # share of the summed bounds that essential terms hold
_QUERIES_AT_ONCE = 128


def top_of_shard(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and exact scores of vectors, among them all that reach its ``k``-th best score in the shard.

    Both sides hold 64-bit integers.  ``own`` holds the position of the vector that a query may not find, or -1.
    """
    whole, vectors = vectors, vectors.astype(np.float64)
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    for first in range(0, len(queries), _QUERIES_AT_ONCE):
        q = queries[first:first + _QUERIES_AT_ONCE].astype(np.float64)
        largest = np.abs(q) @ np.maximum(np.abs(low), np.abs(high))
        # Sums of integers below 2**53 have no rounding error.
        error = np.where(largest < 2.0 ** 52, 0, largest * (q.shape[1] + 4) * 2.0 ** -50)
        most = np.maximum(q * low, q * high)
        spread = (most - np.minimum(q * low, q * high)).max(axis=0)
        terms = np.argsort(-spread, kind="stable")
        cut = 1 + int(np.searchsorted(np.cumsum(spread[terms]), _ESSENTIAL * spread.sum()))
        essential, rest = terms[:cut], terms[cut:]
        partial = q[:, essential] @ vectors[:, essential].T
        for n, scored in enumerate(partial):
            at = own[first + n]
            if at >= 0:
                scored[at] = -np.inf
            kept = min(k, len(scored) - (at >= 0))
            if kept <= 0:
                yield np.empty(0, np.int64), np.empty(0, np.int64)
                continue
            seeds = np.argpartition(-scored, kept - 1)[:kept]
            least = (scored[seeds] + vectors[np.ix_(seeds, rest)] @ q[n, rest]).min() - error[n]
            able = np.flatnonzero(scored + most[n, rest].sum() >= least)
            scores = scored[able] + vectors[np.ix_(able, rest)] @ q[n, rest]
            good = able[scores >= least]
            yield good, whole[good] @ queries[first + n]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, block: int = 2048, shard: int = 16384) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows of each query row by inner product.

    ``vectors(vec_id, vector, row)`` holds integers in ``vector`` (a shorter vector's missing components are 0)
    and a number of its own for each row in ``row``.  Ties go to the smaller ``vec_id``, then ``row``.  Queries meet all
    vectors in pairs of a query block and a shard, of about ``block`` and ``shard`` rows.
    """
    ship_package(vectors.sparkSession)
    queries = vectors.where(is_query)
    blocks, shards = queries.count() // block + 1, vectors.count() // shard + 1
    # Both sides need keys of the same type: equal numbers of different types are sent to different tasks.
    part = lambda row, parts: F.pmod(F.xxhash64(row), F.lit(parts)).cast("int")
    sent_queries = (queries.withColumn("block", part("row", blocks))
                    .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    # Names and columns of its own keep this side apart from the queries, which come from the same table.
    sent_vectors = (vectors.select(F.col("vec_id").alias("found_id"), F.col("vector").alias("found_vector"), F.col("row").alias("found_row"))
                    .withColumn("shard", part("found_row", shards))
                    .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(v):
            size = max(q.vector.map(len).max(), v.found_vector.map(len).max())
            wide = lambda rows: np.stack([np.pad(np.asarray(r, np.int64), (0, size - len(r))) for r in rows])
            ids, rows = v.found_id.to_numpy(), v.found_row.to_numpy()
            place = pd.Series(np.arange(len(v)), rows)
            own = place.reindex(q.row).fillna(-1).to_numpy(np.int64)
            for query, row, (at, scores) in zip(q.vec_id, q.row, top_of_shard(wide(q.vector), wide(v.found_vector), own, k)):
                best = np.lexsort((rows[at], ids[at], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "query_row": row, "vec_id": ids[at[best]],
                                           "row": rows[at[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("query_id", "query_row", "vec_id", "row", "score")})

    tops = (sent_queries.groupBy("block", "shard").cogroup(sent_vectors.groupBy("block", "shard"))
            .applyInPandas(search, "query_id long, query_row long, vec_id long, row long, score long"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return tops.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
