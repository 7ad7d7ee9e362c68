"""Removal of boilerplate: lines that many distinct sites share.

Every line's sites go into a HyperLogLog sketch, which tasks merge by aggregation.  The sketches settle lines far from
the threshold; lines near it get exact distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.llm.common import row_key, written

_NEAR = 0.2  # six standard errors of a sketch with 2**10 registers
_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` of ``lines(line, site)`` that at least ``min_sites`` distinct sites hold."""
    spread = written(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(10))).alias("sites"))
                     .where(F.col("sites") >= min_sites * (1 - _NEAR)), "lines")
    sure = F.col("sites") > min_sites * (1 + _NEAR)
    exact = (lines.distinct().join(spread.where(~sure).select("line"), "line", "left_semi")
             .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(sure).select("line").union(exact.select("line"))


def without_boilerplate(docs: DataFrame, min_sites: int) -> DataFrame:
    """``docs(doc_id, text, site, ...)`` without lines that at least ``min_sites`` distinct sites share.

    Lines are compared without outer white space and regardless of case; empty lines stay.  New columns:
    ``n_lines`` and ``n_removed``; they replace input columns of the same names.  A null site counts as none.  Null
    texts stay null and have no lines.
    """
    keys = dict(zip(("_key_a", "_key_b"), row_key(F.col("doc_id"), F.col("text"))))
    keyed = docs.withColumns(keys)
    lines = (keyed.select(*keys, "site", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .withColumn("line", F.lower(F.btrim("line", F.lit(_SPACE)))).where("line <> ''").withColumn("line", F.xxhash64("line")))
    common = written(widespread_lines(lines.where("site is not null").select("line", F.xxhash64("site").alias("site")), min_sites), "lines")
    removed = lines.join(common, "line", "left_semi").groupBy(*keys).agg(F.collect_set("at").alias("_removed"))
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda line, at: ~F.array_contains("_removed", at))
    return (keyed.join(removed, list(keys), "left")
            .withColumns({"n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)),
                          "n_removed": F.coalesce(F.size("_removed"), F.lit(0)),
                          "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))})
            .drop("_removed", *keys))
