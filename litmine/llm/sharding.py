"""Shards of near-equal size by a k-d tree over document metadata.

A node's documents are split at a weighted median along the metadata dimension in which they spread
widest, again and again, until leaves are down to the target size.  Medians come from distributed
histograms: the cell in which the wanted weight is reached is cut into finer cells until it is light enough.  Documents
with equal metadata are parted by group, and those of one group only if they would leave shards uneven.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_CELLS = 4096
_LIGHT = 0.0005
_BUCKETS = 1024


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _cuts(rows: DataFrame, nodes: list[dict], heavy: float) -> list[dict]:
    """Where to split each of ``nodes(_node, _dim, low, high, want)``: rows whose position, group and row number come before ``_at``.

    A cell that is too heavy to go to one side is cut finer: by value, then by group, and only within a ``heavy`` group by row.
    """
    spark, done, open_nodes = rows.sparkSession, [], [{**n, "level": 0, "_at": [0.0, 0.0, 0.0]} for n in nodes]
    while open_nodes:
        frame = F.broadcast(_table(spark, open_nodes, "_node long, _dim int, low double, high double, want double, level int, _at array<double>"))
        levels = F.array(F.col("_position")[F.col("_dim")], "_group", "_row")
        key = levels[F.col("level")]
        same = lambda level: (F.col("level") <= level) | (levels[level] == F.col("_at")[level])
        inside = rows.select("_node", "_position", "_group", "_row", "_weight").join(frame, "_node").where(
            same(0) & same(1) & (key >= F.col("low")) & (key <= F.col("high")))
        cell = F.least(F.floor((key - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1e-300)) * _CELLS), F.lit(_CELLS - 1))
        cells = (inside.groupBy("_node", "want", cell.alias("cell"))
                 .agg(F.sum("_weight").alias("w"), F.min(key).alias("first"), F.max(key).alias("last")))
        upto = F.sum("w").over(Window.partitionBy("_node").orderBy("cell"))
        reached = (cells.withColumn("upto", upto).where("upto >= want").groupBy("_node")
                   .agg(F.min(F.struct("cell", "w", "upto", "first", "last")).alias("c")).select("_node", "c.*"))
        found = {r["_node"]: r for r in reached.collect()}
        left = []
        for n in open_nodes:
            c, level = found[n["_node"]], n["level"]
            before, single = c.upto - c.w, c.first == c.last
            if c.w <= _LIGHT * n["weight"] or single and (level == 2 or level == 1 and c.w <= heavy):
                # The cell goes to the side that brings the cut closer to the wanted weight.
                edge = c.first if n["want"] - before < c.upto - n["want"] else math.nextafter(c.last, math.inf)
                done.append({"_node": n["_node"], "_dim": n["_dim"], "_at": [*n["_at"][:level], edge, 0.0, 0.0][:3]})
            elif single:
                at = [*n["_at"][:level], c.first, 0.0, 0.0][:3]
                left.append({**n, "level": level + 1, "_at": at, "low": 0.0, "high": 1.0, "want": n["want"] - before})
            else:
                left.append({**n, "low": c.first, "high": c.last, "want": n["want"] - before})
        open_nodes = left
    return done


def kd_tree_shards(rows: DataFrame, dimensions: list[Column], weight: Column, row: Column, target: float,
                   group: Column | None = None, whole: float = 0.1) -> DataFrame:
    """``rows`` with ``shard``, from 0: leaves of near-equal ``weight`` of at most about ``target`` each.

    ``dimensions`` are numeric metadata; a null counts as the smallest value.  Their widths are compared as shares of
    the whole table's.  Rows of one ``group`` with equal metadata share a shard unless they outweigh ``whole`` times
    ``target`` (a larger group would leave shards uneven); then ``row``, a number of its own for each row, may part them.  An empty table stays empty.  Columns keep their values but for ``shard``.
    """
    spark = rows.sparkSession
    share = lambda c, seed: F.pmod(F.xxhash64(F.lit(seed), c), F.lit(2**52)).cast("double") / F.lit(2.0**52)
    values = rows.agg(F.sum(weight).alias("w"), *[F.min(d.cast("double")).alias(f"low{i}") for i, d in enumerate(dimensions)],
                      *[F.max(d.cast("double")).alias(f"high{i}") for i, d in enumerate(dimensions)]).first()
    low = [values[f"low{i}"] or 0.0 for i in range(len(dimensions))]
    width = [((values[f"high{i}"] or 0.0) - low[i]) or 1.0 for i in range(len(dimensions))]
    position = F.array(*[F.coalesce((d.cast("double") - F.lit(a)) / F.lit(w), F.lit(0.0)) for d, a, w in zip(dimensions, low, width)])
    placed = rows.withColumns({"_position": position, "_weight": weight, "_group": share(row if group is None else group, 0),
                               "_row": share(row, 1), "_node": F.lit(1).cast("long")})
    sizes = {1: max(1, math.ceil((values.w or 0) / target))}
    while any(k > 1 for k in sizes.values()):
        spans = [F.struct(F.min(F.col("_position")[i]).alias("low"), F.max(F.col("_position")[i]).alias("high")) for i in range(len(dimensions))]
        nodes = []
        for r in placed.groupBy("_node").agg(F.sum("_weight").alias("w"), F.array(*spans).alias("spans")).collect():
            if (leaves := sizes[r["_node"]]) > 1:
                dim = max(range(len(dimensions)), key=lambda i: r.spans[i].high - r.spans[i].low)
                nodes.append({"_node": r["_node"], "_dim": dim, "low": r.spans[dim].low, "high": r.spans[dim].high,
                              "weight": float(r.w), "want": r.w * (leaves // 2) / leaves})
        cuts = F.broadcast(_table(spark, _cuts(placed, nodes, whole * target), "_node long, _dim int, _at array<double>"))
        lower = F.array(F.col("_position")[F.col("_dim")], "_group", "_row") < F.col("_at")
        placed = (placed.join(cuts, "_node", "left")
                  .withColumn("_node", F.when(F.col("_dim").isNull(), F.col("_node")).otherwise(2 * F.col("_node") + F.when(lower, 0).otherwise(1)))
                  .drop("_dim", "_at"))
        sizes = {child: k for node, leaves in sizes.items()
                 for child, k in ([(node, 1)] if leaves == 1 else [(2 * node, leaves // 2), (2 * node + 1, leaves - leaves // 2)])}
    leaves = F.broadcast(_table(spark, [{"_node": n, "shard": i} for i, n in enumerate(sorted(sizes, key=lambda n: f"{n:b}"))], "_node long, shard int"))
    return placed.drop("shard").join(leaves, "_node").drop("_node", "_position", "_weight", "_group", "_row")


def with_slots(rows: DataFrame, row: Column) -> DataFrame:
    """``rows`` with ``slot``, a gapless number from 0 within each ``shard``, in the order of a hash of ``row``.

    Shards are numbered in buckets of that hash, so no task sorts a whole shard.
    """
    rows = rows.withColumn("_hash", F.xxhash64(F.lit(1), row)).withColumn("_bucket", F.pmod(F.col("_hash"), F.lit(_BUCKETS)))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_bucket").agg(F.count("*").alias("n"))
              .select("shard", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy("_hash", row)) - 1
    return (rows.withColumn("_place", place).join(starts, ["shard", "_bucket"])
            .withColumn("slot", F.col("_start") + F.col("_place")).drop("_hash", "_bucket", "_start", "_place"))
