"""Near-duplicate article records by MinHash and banded LSH, verified exactly.

Each text becomes the set of its 5-word shingles (lower-cased, split on white
space).  A MinHash signature of ``BANDS * ROWS`` values is computed as a
grouped minimum over exploded shingles (code-generated hashing, partial
aggregation).  Records that share a band hash become candidate pairs; each
candidate pair's Jaccard similarity is then computed exactly from the two
shingle sets, so the reported value has no estimation error and pairs below
the threshold are dropped.

With 12 bands of 4 rows, a pair with Jaccard 0.9 is missed with probability
(1 - 0.9**4)**12, about 3e-6.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.functions.arrays import let
from litmine.session import checkpointed

SHINGLE_WORDS = 5
BANDS = 12
ROWS = 4
REPORT_THRESHOLD = 0.8


def shingle_sets(texts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Distinct 64-bit hashes of the 5-word shingles of each text (texts under 5 words: none)."""
    def shingles(words: Column) -> Column:
        n = F.size(words) - SHINGLE_WORDS
        return F.when(n >= 0, F.transform(
            F.sequence(F.lit(0), F.greatest(n, F.lit(0))),
            lambda i: F.xxhash64(F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " "))))

    words = F.filter(F.split(F.lower(F.col("text")), r"\s+"), lambda w: w != "")
    return (texts.select(*key_cols, F.array_distinct(let(words, shingles)).alias("sh"))
            .where(F.size("sh") > 0))


def minhash_signatures(shingles: DataFrame, key_cols: list[str]) -> DataFrame:
    exploded = shingles.select(*key_cols, F.explode("sh").alias("s"))
    hashed = exploded.select(*key_cols, *[F.xxhash64(F.lit(k), "s").alias(f"h{k}") for k in range(BANDS * ROWS)])
    return hashed.groupBy(*key_cols).agg(*[F.min(f"h{k}").alias(f"h{k}") for k in range(BANDS * ROWS)])


def near_duplicate_pairs(texts: DataFrame, threshold: float = REPORT_THRESHOLD) -> DataFrame:
    """Pairs of (path, record_no) whose shingle sets have Jaccard >= threshold, smaller key first."""
    keys = ["path", "record_no"]
    # Shingle hashes feed three branches; write them once instead of re-reading the texts.
    sh = checkpointed(shingle_sets(texts, keys))
    sig = minhash_signatures(sh, keys)
    bands = sig.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"h{b * ROWS + r}") for r in range(ROWS)]).alias("bh"))
        for b in range(BANDS)])).alias("x")).select(*keys, "x.band", "x.bh")
    a = bands.select(F.col("path").alias("path_a"), F.col("record_no").alias("record_no_a"), "band", "bh")
    b = bands.select(F.col("path").alias("path_b"), F.col("record_no").alias("record_no_b"), "band", "bh")
    cand = (a.join(b, ["band", "bh"])
            .where(F.struct("path_a", "record_no_a") < F.struct("path_b", "record_no_b"))
            .select("path_a", "record_no_a", "path_b", "record_no_b").distinct())
    sa = sh.select(F.col("path").alias("path_a"), F.col("record_no").alias("record_no_a"), F.col("sh").alias("sa"))
    sb = sh.select(F.col("path").alias("path_b"), F.col("record_no").alias("record_no_b"), F.col("sh").alias("sb"))
    scored = cand.join(sa, ["path_a", "record_no_a"]).join(sb, ["path_b", "record_no_b"])
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    return (scored.select("path_a", "record_no_a", "path_b", "record_no_b", (inter / union).alias("est_j"))
            .where(F.col("est_j") >= threshold))
