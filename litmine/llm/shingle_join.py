"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

Similar sets have several of their smallest shingle hashes in common, so each set is listed under a
fixed share of these, and sets that meet others there too seldom leave.  Sets that meet are compared
in tiles, pages of sets of one size band against pages of the same or the next band.  Each set carries a
bitmap, the parity of its shingles by hash class; bits that differ need a shingle that only one set has,
so their count bounds the overlap from above.  Pairs within that bound are settled by intersecting
the sorted sets.

Groups of copies stay cheap without losing a link: equal texts are one set, all sets that meet at a
shingle are first compared with the one of smallest number, and afterwards only sets that are not
connected yet are compared with each other.  Similar sets meet at many shingles; nearly all such pairs are
passed on at the first of these only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.common import WordHashes, gram_hashes, map_batches, row_key, written
from litmine.llm.near_duplicates import connected

_PAGE = 256
_HEAD = 3
_REMEMBERED = 1_000_000
_LONGS = T.ArrayType(T.LongType())


class _Seen(WordHashes):
    """Word hashes, and the sets that this task has listed already."""

    def __init__(self) -> None:
        super().__init__()
        self.sets: set[int] = set()

    def is_new(self, set_id: int) -> bool:
        if set_id in self.sets:
            return False
        if len(self.sets) >= _REMEMBERED:
            self.sets.clear()
        self.sets.add(set_id)
        return True


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; a text of fewer words is one shingle, no words are none."""
    words = hashes.of((text or "").encode("utf-8", "surrogatepass").lower().split())
    return np.unique(gram_hashes(words, min(width, len(words)))) if len(words) else words


def least_meetings(n: int) -> int:
    """How many of their listed shingles two linked sets share at least, the smaller having ``n`` shingles."""
    return 1 + n // 10


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``key_a, key_b, doc_id, n_shingles, set_id, points``: a copy's ``points`` may be left to another row of its set.

    Of n shingles, those are points that remain if the last ones are left out, as many as linked sets must share beyond
    ``least_meetings``.
    """
    def columns(batch: pa.RecordBatch, seen: _Seen) -> list:
        sizes, ids, points = [], [], []
        for text in batch.column("text"):
            found = shingle_set(text.as_py(), width, seen)
            n = len(found)
            sizes.append(n)
            ids.append(xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63)
            listed = n + percent * n // -100 + least_meetings(n) if n and seen.is_new(ids[-1]) else 0
            points.append(found[:listed].view(np.int64))
        return [sizes, ids, points]

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()), T.StructField("points", _LONGS)]
    return map_batches(docs, columns, fields, ["key_a", "key_b", "doc_id"], _Seen)


def _meetings(signed: DataFrame, percent: int) -> DataFrame:
    """``meeting, set_id, low``: sets listed under a shingle with others, and the smallest of their numbers."""
    def shared(rows: DataFrame) -> DataFrame:
        here = Window.partitionBy("meeting")
        return rows.withColumns({"low": F.min("set_id").over(here), "high": F.max("set_id").over(here)}).where("low <> high")

    rows = written(shared(signed.select("set_id", F.explode("points").alias("meeting")))
                   .select("meeting", "set_id").distinct(), "shingle-meetings")
    sizes = signed.where("n_shingles > 0").select("set_id", "n_shingles").distinct()
    smaller = F.ceil(F.col("n_shingles") * percent / 100)
    often = (rows.groupBy("set_id").agg(F.count("*").alias("met")).join(sizes, "set_id")
             .where(F.col("met") >= 1 + F.floor(smaller / 10)).select("set_id"))
    return written(shared(rows.join(often, "set_id")).select("meeting", "set_id", "low"), "shingle-meetings")


def _unlike_meetings(members: DataFrame) -> DataFrame:
    """The first ``meeting``, in the order of unsigned hashes, of all those where the same sets meet."""
    who = [F.bit_xor(F.xxhash64(F.lit(k), "set_id")).alias(f"who_{k}") for k in (0, 1)]
    first = F.min(F.struct(F.col("meeting") < 0, "meeting")).alias("first")
    return members.groupBy("meeting").agg(*who).groupBy("who_0", "who_1").agg(first).select("first.meeting")


def _sets(docs: DataFrame, signed: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``set_id, n_shingles, shingles`` (sorted, as bytes) of the ``wanted`` sets."""
    one_row = (signed.join(wanted, "set_id", "left_semi").groupBy("set_id", "n_shingles")
               .agg(F.min(F.struct("key_a", "key_b")).alias("k")).select("set_id", "n_shingles", "k.key_a", "k.key_b"))
    texts = docs.join(one_row, ["key_a", "key_b"]).select("set_id", "n_shingles", "text")
    made = map_batches(texts, lambda b, hashes: [[shingle_set(t.as_py(), width, hashes).tobytes() for t in b.column("text")]],
                       [T.StructField("shingles", T.BinaryType())], ["set_id", "n_shingles"], WordHashes)
    return made.dropDuplicates(["set_id"])


def size_band(n: int, percent: int) -> int:
    """Bands of set sizes so wide that sets of linked texts lie in the same band or in neighbours."""
    return int(math.log(n) / (1.01 * math.log(100 / min(percent, 99))))


def parity_bitmap(shingles: np.ndarray, band: int, percent: int) -> bytes:
    """For each hash class whether an odd number of shingles is in it; about as many classes as sets of the band have shingles."""
    least = (100 / min(percent, 99)) ** (1.01 * band)
    classes = 1 << max(6, math.ceil(math.log2(least)))
    odd = np.bincount((shingles & np.uint64(classes - 1)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def first_shingles(shingles: np.ndarray) -> bytes:
    """The smallest shingles of a sorted set, filled up with the largest number."""
    return np.pad(shingles[:_HEAD], (0, max(0, _HEAD - len(shingles))), constant_values=2**64 - 1).tobytes()


def _bitmaps(sets: DataFrame, percent: int) -> DataFrame:
    def columns(batch: pa.RecordBatch) -> list:
        values = [np.frombuffer(s.as_py(), np.uint64) for s in batch.column("shingles")]
        bands = [size_band(len(v), percent) for v in values]
        return [bands, [parity_bitmap(v, b, percent) for v, b in zip(values, bands, strict=True)], list(map(first_shingles, values))]

    fields = [T.StructField("band", T.IntegerType()), T.StructField("bits", T.BinaryType()), T.StructField("head", T.BinaryType())]
    return map_batches(sets, columns, fields, ["set_id", "n_shingles"])


def _words(bitmaps: list[bytes], classes: int) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, larger ones folded to ``classes``."""
    rows = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(bitmaps), -1)
    while rows.shape[1] * 64 > classes:
        half = rows.shape[1] // 2
        rows = rows[:, :half] ^ rows[:, half:]
    return rows


def _met_before(left: list[bytes], right: list[bytes], meeting: int) -> np.ndarray:
    """Whether sets have one of their first shingles in common that comes before ``meeting``; they meet there too."""
    a, b = (np.frombuffer(b"".join(heads), np.uint64).reshape(-1, _HEAD) for heads in (left, right))
    before = np.zeros(len(a), bool)
    for k in range(_HEAD):
        before |= (a[:, k] < np.uint64(meeting % 2**64)) & (a[:, k, None] == b).any(axis=1)
    return before


def tile_pairs(left: dict, right: dict, percent: int, meeting: int | None = None) -> np.ndarray:
    """Pairs of set numbers, one of each page, that are not connected yet and whose bitmaps allow a link.

    With the shingle ``meeting`` where the pages meet, pairs known to meet at a smaller one are left to that.
    """
    classes = 8 * min(len(left["bits"][0]), len(right["bits"][0]))
    a, b = _words(left["bits"], classes), _words(right["bits"], classes)
    apart = np.zeros((len(a), len(b)), np.int64)
    for k in range(a.shape[1]):
        apart += np.bitwise_count(a[:, k, None] ^ b[None, :, k])
    sizes = np.add.outer(np.array(left["n"]), np.array(right["n"]))
    may = (100 + percent) * ((sizes - apart) // 2) >= percent * sizes
    may &= np.not_equal.outer(np.array(left["component"]), np.array(right["component"]))
    i, j = np.nonzero(may)
    if meeting is not None and len(i):
        first = ~_met_before([left["head"][k] for k in i], [right["head"][k] for k in j], meeting)
        i, j = i[first], j[first]
    pairs = np.stack([np.array(left["set_id"])[i], np.array(right["set_id"])[j]], axis=1)
    return np.unique(np.sort(pairs, axis=1), axis=0)


def _pages(members: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``members(meeting, set_id, component)`` in pages of about equal size per meeting and size band."""
    rows = members.join(bitmaps.select("set_id", "band"), "set_id")
    held = rows.groupBy("meeting", "band").agg(F.ceil(F.count("*") / _PAGE).alias("pages"))
    rows = (rows.join(held, ["meeting", "band"]).withColumn("page", F.pmod(F.xxhash64("set_id"), "pages"))
            .join(bitmaps.drop("band"), "set_id"))
    values = [c for c in bitmaps.columns if c in ("bits", "head")]
    return (rows.groupBy("meeting", "band", "page")
            .agg(F.collect_list(F.struct("set_id", F.col("n_shingles").alias("n"), "component", *values)).alias("sets")))


def _candidates(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` from all tiles of pages that meet, where bitmaps allow a link.

    Pages that hold the first shingles of their sets meet at a shingle.
    """
    names = left.schema["sets"].dataType.elementType.names
    place = ["meeting", "band", "page"]
    other = right.select("meeting", *[F.col(c).alias(f"other_{c}") for c in place[1:]])
    near = F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("other_band")
    tiles = left.select(*place, near).join(other, ["meeting", "other_band"])
    if left is right:
        tiles = tiles.where(F.struct("band", "page") <= F.struct("other_band", "other_page"))
    # Tiles are spread before they get their pages, so that one large meeting keeps many tasks busy.
    tiles = (tiles.join(left.withColumnRenamed("sets", "left"), place)
             .join(right.select("meeting", F.col("band").alias("other_band"), F.col("page").alias("other_page"), F.col("sets").alias("right")),
                   ["meeting", "other_band", "other_page"]))
    flat = tiles.select("meeting", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("left", "right") for c in names])

    def columns(batch: pa.RecordBatch) -> list:
        found = []
        for meeting, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            pages = dict(zip(names, row[:len(names)])), dict(zip(names, row[len(names):]))
            found.append(tile_pairs(*pages, percent, meeting if "head" in names else None))
        return [[f[:, 0] for f in found], [f[:, 1] for f in found]]

    pairs = map_batches(flat, columns, [T.StructField("a", _LONGS), T.StructField("b", _LONGS)], [])
    return pairs.select(F.explode(F.arrays_zip("a", "b")).alias("p")).select("p.a", "p.b").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sorted sets have enough shingles in common."""
    def columns(batch: pa.RecordBatch) -> list:
        linked = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * both >= percent * (len(a) + len(b) - both))
        return [linked]

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    checked = map_batches(pairs, columns, [T.StructField("linked", T.BooleanType())], ["a", "b"])
    return checked.where("linked").select("a", "b")


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs(doc_id, text)``.

    Texts are linked when their sets of ``width``-word shingles have at least ``percent`` / 100 of their union in
    common; ``component_id`` is the smallest ``doc_id`` that links reach.  A text of fewer words is one shingle.  Null
    texts and texts without words are linked with nothing.  Rows without a ``doc_id`` link others but lend no id.
    Equal texts are linked whatever their rows' ids.  Shingles and sets are told apart by hashes of 64 bits.
    """
    docs = docs.select(*row_key(F.col("doc_id"), F.col("text")), "doc_id", "text")
    signed = written(_signatures(docs, width, percent), "shingle-points")
    members = _meetings(signed, percent)
    several = members.select("set_id").distinct()
    sets = written(_sets(docs, signed, several, width), "shingle-sets")
    bitmaps = written(_bitmaps(sets, percent), "shingle-bitmaps")

    # All that meet, against the set of the smallest number there.
    stars = members.where("set_id <> low").select(F.col("low").alias("meeting"), "set_id", F.col("set_id").alias("component")).distinct()
    leads = stars.select(F.col("meeting").alias("set_id")).distinct()
    plain = bitmaps.drop("head")
    leads = _pages(leads.select(F.col("set_id").alias("meeting"), "set_id", F.col("set_id").alias("component")), plain)
    links = written(_linked(_candidates(leads, _pages(stars, plain), percent), sets, percent), "shingle-links")

    # Sets that this leaves apart, against each other.
    nodes = several.select(F.col("set_id").alias("node"))
    groups = connected(nodes, links).withColumnRenamed("node", "set_id")
    placed = members.where("set_id <> low").join(groups, "set_id")
    mixed = placed.groupBy("meeting").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    apart = written(placed.join(mixed, "meeting", "left_semi"), "shingle-meetings")
    pages = written(_pages(apart.join(_unlike_meetings(apart), "meeting", "left_semi"), bitmaps), "shingle-pages")
    more = written(_linked(_candidates(pages, pages, percent), sets, percent), "shingle-links")
    if not more.isEmpty():
        groups = connected(nodes, links.union(more)).withColumnRenamed("node", "set_id")

    known = (signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id")).join(groups, "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    first = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(first, "component").select("set_id", "component_id")
    columns = ["doc_id", "n_shingles", "component_id"]
    empty = signed.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return signed.where("n_shingles > 0").join(known, "set_id").select(columns).union(empty.select(columns))
