"""Mixing document sources to target weights by repeating or thinning whole documents.

Tokens are summed per source; a source's repetition rate is its target divided by that
sum.  Every document is taken floor(rate) times, plus once more with a probability equal
to the fraction.  The draw behind that last copy comes from a hash of the document, made
uniform over the words of its source: the draw is the share of the source's words whose
hash is smaller.  So a source's taken words land next to its target even where a few long
documents hold much of it, and reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.llm.common import written

_BINS = 4096


def target_sizes(sources: DataFrame, total: float, most: float) -> DataFrame:
    """``sources(source, size, weight)`` with ``target``: ``total`` shared by weight.

    No target exceeds ``most`` times its source's size; what is left over goes to the other
    sources by weight until none is above.  The level (target per unit of weight) rises
    until no further source reaches its limit; each pass is one aggregation.
    """
    limit = F.col("size") * F.lit(float(most))
    level = 0.0
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        left = sources.agg(F.sum(F.when(full, limit)).alias("held"),
                           F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        if not left.weights:
            break
        new = max(level, (total - (left.held or 0.0)) / left.weights)
        if new <= level * (1 + 1e-12):
            break
        level = new
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))


def _cutoffs(bins: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source, whole copies of every document and the hash below which one more copy is taken.

    The hash is the point at which the source's words with smaller hashes make up the fraction of the rate.
    """
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(F.lit(1.0))
    sources = sources.withColumns({"whole": F.floor(rate), "wanted": (rate - F.floor(rate)) * F.col("size")})
    in_order = Window.partitionBy("_source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    placed = (bins.withColumn("before", F.coalesce(F.sum("in_bin").over(in_order), F.lit(0)))
              .join(sources.select("_source", "wanted"), "_source").where("in_bin > 0 and before < wanted"))
    part = F.least(F.lit(1.0), (F.col("wanted") - F.col("before")) / F.col("in_bin"))
    below = placed.groupBy("_source").agg(F.max((F.col("bin") + part) / _BINS).alias("below"))
    return (sources.join(below, "_source", "left")
            .select("_source", F.col("size").alias("source_size"), "target", "whole",
                    F.coalesce("below", F.lit(0.0)).alias("below")))


def mixed_documents(docs: DataFrame, size: Column, weights: DataFrame, share: float = 1.0, most: float = 2.0,
                    seed: int = 0) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` with how often each document enters the mix.

    ``size`` is a document's number of tokens (null: 0), ``weights(source, weight)`` the wanted proportions,
    ``share`` the mix's size over that of all input, ``most`` the largest repetition rate.  New columns:
    ``size``, ``source_size``, ``target``, ``copies``.  They replace input columns of the same names.

    A null source is a source like others.  A source without a weight has the target 0.  Documents of a
    source without tokens are taken once.  Rows that repeat entirely get the same number of copies.
    """
    name = F.to_json(F.struct(F.col("source").alias("s")))
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).cast("double") / F.lit(2.0**64) + F.lit(0.5)
    docs = docs.withColumns({"size": F.coalesce(size, F.lit(0)).cast("long"), "_source": name, "_drawn": drawn})
    bins = written(docs.groupBy("_source", F.least(F.floor(F.col("_drawn") * _BINS), F.lit(_BINS - 1)).alias("bin"))
                   .agg(F.sum("size").alias("in_bin")), "mixing")
    sizes = bins.groupBy("_source").agg(F.sum("in_bin").alias("size"))
    weights = weights.groupBy(name.alias("_source")).agg(F.max(F.greatest("weight", F.lit(0))).alias("weight"))
    sources = written(sizes.join(weights, "_source", "left").fillna({"weight": 0}), "mixing")
    total = sources.agg(F.sum("size")).first()[0] or 0
    cutoffs = written(_cutoffs(bins, target_sizes(sources, total * share, most)), "mixing")
    copies = F.col("whole") + F.when(F.col("_drawn") < F.col("below"), 1).otherwise(0)
    return (docs.drop("source_size", "target", "copies").join(cutoffs, "_source").withColumn("copies", copies)
            .drop("_source", "_drawn", "whole", "below"))
