"""Turns of conversations in order, whatever a conversation's length, and digests of ordered lines."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.common import prepare_workers, written


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` plus ``position`` (from 1) and ``n_turns`` of each conversation.

    Turns are ordered by ``turn`` (null first), then role and text.  The rows are sorted over all tasks at
    once, so a conversation that holds a large share of them is spread over many.  Rows without a ``conv_id``
    belong to no conversation and are left out.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null")
    rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "turns")
    rows = rows.withColumn("part", F.shiftright("place", 33))
    pieces = rows.groupBy("conv_id", "part").agg(F.count("*").alias("held"), F.min("place").alias("first"))
    so_far, whole = Window.partitionBy("conv_id").orderBy("part"), Window.partitionBy("conv_id")
    pieces = pieces.select("conv_id", "part", (F.sum("held").over(so_far) - F.col("held") - F.col("first") + 1).alias("shift"),
                           F.sum("held").over(whole).alias("n_turns"))
    return (rows.join(pieces, ["conv_id", "part"])
            .select("conv_id", "turn", "role", "text", (F.col("place") + F.col("shift")).alias("position"), "n_turns"))


def joined_digests(rows: DataFrame, keys: list[str], order: list[str], value: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256``: the digest of each key's ``value`` strings in order, joined by ``separator``.

    A digest has to see its strings one after another; they stream through, and no more than a batch is held.
    Keys and values may not be null.
    """
    prepare_workers(rows.sparkSession)
    schema = T.StructType([*(rows.schema[k] for k in keys), T.StructField("sha256", T.StringType())])
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        held, digest, kinds = None, None, to_arrow_schema(schema)
        for batch in batches:
            done = []
            for *key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == held:
                    digest.update(between)
                else:
                    if digest:
                        done.append([*held, digest.hexdigest()])
                    held, digest = key, hashlib.sha256()
                digest.update(text.encode("utf-8", "surrogatepass"))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*done), kinds)], schema=kinds)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([c], k.type) for c, k in zip([*held, digest.hexdigest()], kinds)],
                                             schema=kinds)

    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, value)
    return sorted_rows.mapInArrow(run, schema)
