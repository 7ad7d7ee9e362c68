"""Token ids of a corpus as compressed blocks of byte planes with an index.

Documents are ordered by id, encoded, closed with an end id and joined to one stream of
unsigned 32-bit ids.  The stream is cut into blocks of a fixed number of ids.  A block's ids
are transposed into four planes (all lowest bytes, then all second bytes, ...), because bytes of the same
rank resemble each other, and every plane is compressed with zstandard.

A token folder is a Parquet table with a row per block, so any file system that Spark
writes to can hold it, and tasks that are repeated leave no halves:

* ``part``, ``block``: parts follow each other in id order, blocks count from 0 in each part;
* ``first``, ``n_ids``: the block's place in its part;
* ``planes``: the four compressed planes;
* ``pieces``: what the block holds of which document: ``doc_id``, ``doc`` (the document's number in the part), ``at``
  (position in the part) and ``n_ids``.

All but ``planes`` is the index: reading it leaves the planes untouched on disk.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.common import map_batches, prepare_workers, written
from litmine.llm.encoding import TextEncoder, encoder

_PIECE = pa.struct([("doc_id", pa.int64()), ("doc", pa.int64()), ("at", pa.int64()), ("n_ids", pa.int64())])
_SCHEMA = ("part int, block long, first long, n_ids long, planes array<binary>, "
           "pieces array<struct<doc_id long, doc long, at long, n_ids long>>")


def planes_of(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of 32-bit ids, lowest bytes first."""
    packer = zstandard.ZstdCompressor(level=3)
    return [packer.compress(p.tobytes()) for p in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def ids_of(planes: list[bytes]) -> np.ndarray:
    """The ids that ``planes_of`` packed."""
    opener = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(opener.decompress(p), np.uint8) for p in planes], axis=1).copy().view("<u4")[:, 0]


def encoded(batches: Iterator[pa.RecordBatch], texts: TextEncoder, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids with the end id)`` of every row."""
    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id"), texts.encode_all(batch.column("text"))):
            yield doc_id.as_py(), np.append(ids, np.uint32(end_id))


def in_blocks(docs: Iterator[tuple[int | None, np.ndarray]], block_ids: int) -> Iterator[tuple[int, np.ndarray, list]]:
    """``(first position, ids, pieces)`` of each block of a part."""
    held, pieces, size, first = [], [], 0, 0
    for number, (doc_id, ids) in enumerate(docs):
        while len(ids):
            taken = ids[:block_ids - size]
            pieces.append({"doc_id": doc_id, "doc": number, "at": first + size, "n_ids": len(taken)})
            held.append(taken)
            size += len(taken)
            ids = ids[len(taken):]
            if size == block_ids:
                yield first, np.concatenate(held), pieces
                held, pieces, size, first = [], [], 0, first + size
    if size:
        yield first, np.concatenate(held), pieces


def write_token_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, block_ids: int = 262_144) -> None:
    """Write the token ids of ``docs(doc_id, text)`` in ascending ``doc_id`` order to a new token folder.

    Null texts are empty and leave only the end id.  Rows without a ``doc_id`` come first; rows
    with equal ids are ordered by a hash of their texts.  Special tokens' strings in a text become those
    tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = docs.sparkSession.sparkContext.broadcast(file.read())
    prepare_workers(docs.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        for number, (first, ids, pieces) in enumerate(in_blocks(encoded(batches, encoder(settings.value), end_id), block_ids)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number]), pa.array([first]), pa.array([len(ids)]),
                 pa.array([planes_of(ids)], pa.list_(pa.binary())), pa.array([pieces], pa.list_(_PIECE))],
                names=["part", "block", "first", "n_ids", "planes", "pieces"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    ordered = keyed.repartitionByRange(parts, "doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
    ordered.mapInArrow(blocks, _SCHEMA).write.option("compression", "none").parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every block of a token folder with its ``ids`` and ``start``, its place in the whole stream."""
    table = spark.read.schema(_SCHEMA).parquet(path)
    starts = _part_starts(table)
    opened = map_batches(table, lambda b: [[ids_of(p.as_py()).astype(np.int64) for p in b.column("planes")]],
                         [T.StructField("ids", T.ArrayType(T.LongType()))], ["part", "block", "first", "n_ids"])
    return opened.join(starts, "part").select("part", "block", (F.col("start") + F.col("first")).alias("start"), "n_ids", "ids")


def _part_starts(table: DataFrame) -> DataFrame:
    """Ids before each part; there is a row per part, so one task orders them."""
    sizes = table.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("start"))


def joined_crc32(parts: list[tuple[int, int]]) -> int:
    """CRC-32 of byte strings in a row, from ``(CRC-32, length)`` of each one."""
    crc = 0
    for of_next, length in parts:
        zeros = bytes(min(length, 1 << 20))
        moved, unmoved, left = crc, 0, length
        while left:
            moved, unmoved = (zlib.crc32(memoryview(zeros)[:left], c) for c in (moved, unmoved))
            left -= min(left, len(zeros))
        crc = moved ^ unmoved ^ of_next
    return crc


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in a token folder, from the stored ids.

    ``start`` counts the ids of all documents before it; the checksum covers the document's ids as little-endian unsigned
    32-bit integers.
    """
    table = spark.read.schema(_SCHEMA).parquet(path)

    def columns(batch: pa.RecordBatch) -> list:
        sums = []
        for planes, first, pieces in zip(*(batch.column(c) for c in ("planes", "first", "pieces"))):
            ids, first = ids_of(planes.as_py()), first.as_py()
            sums.append([zlib.crc32(ids[p["at"] - first:p["at"] - first + p["n_ids"]].tobytes()) for p in pieces.as_py()])
        return [sums]

    summed = map_batches(table, columns, [T.StructField("sums", T.ArrayType(T.LongType()))], ["part", "pieces"])
    pieces = summed.select("part", F.explode(F.arrays_zip("pieces", "sums")).alias("x")).select("part", "x.pieces.*", "x.sums")
    whole = pieces.groupBy("part", "doc").agg(
        F.min("doc_id").alias("doc_id"), F.min("at").alias("at"), F.sum("n_ids").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("at", "sums", "n_ids"))).alias("sums"))
    whole = written(whole, "token-sums")
    crc = F.udf(lambda s: joined_crc32([(x.sums, 4 * x.n_ids) for x in s]), "long")
    in_one_block = whole.where(F.size("sums") == 1).withColumn("ids_crc32", F.col("sums")[0].sums)
    in_several = whole.where(F.size("sums") > 1).withColumn("ids_crc32", crc("sums"))
    return (in_one_block.union(in_several).join(_part_starts(table), "part")
            .select("doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))
