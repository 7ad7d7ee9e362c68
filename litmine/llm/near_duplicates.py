"""Groups of near-duplicate documents by similarity sketches, banding and exact verification.

Every text becomes its set of word shingles.  A sketch of fixed size is filled by
rounds of hashed bin placement: in each round every shingle falls into one bin with a
value, bins keep their smallest value of the earliest round, and after as many rounds
as there are bins each further round fills one fixed bin, so no bin stays empty.
Equal bins estimate Jaccard similarity; sets that agree on a whole band of bins are
candidates, and each candidate link is confirmed on the full sets.

Copies and hot groups stay cheap without leaving out a link:

* equal sets are one node, whatever number of documents holds them;
* a shingle that no other candidate set has can't be shared, so a set with too many of
  them can't reach the threshold and leaves its buckets;
* in each bucket all sets are compared with the set that has the fewest such shingles;
  only sets that this leaves apart are then compared with the other groups of the bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.common import WordHashes, gram_hashes, map_batches, mixed, row_key, written

_EMPTY = np.uint64(2**64 - 1)
_SHINGLES_AT_ONCE = 1_000_000
_CLASSES = 32


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; a text of fewer words is one shingle, no words are none."""
    words = hashes.of((text or "").encode("utf-8", "surrogatepass").lower().split())
    return np.unique(gram_hashes(words, min(width, len(words)))) if len(words) else words


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` sketch values per set; empty sets get an unfilled row."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    bins = np.full((len(sets), size), _EMPTY)
    for r in range(2 * size):
        if not len(values):
            break
        h = mixed(values + np.uint64((r + 1) * 0x9E3779B97F4A7C15 % 2**64))
        at = ((h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if r < size else r - size
        np.minimum.at(bins.reshape(-1), owner * size + at, (h & np.uint64(0xFFFFFFFF)) | np.uint64(r << 32))
        going = (bins == _EMPTY).any(axis=1)[owner]
        owner, values = owner[going], values[going]
    return bins


def _band_keys(bins: np.ndarray, bands: int) -> np.ndarray:
    parts = bins.reshape(len(bins), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mixed(keys + parts[:, :, k])
    return keys.view(np.int64)


def _signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    def columns(batch: pa.RecordBatch, hashes: WordHashes) -> list:
        sizes, ids, keys, held, held_size = [], [], [], [], 0

        def settle() -> None:
            nonlocal held, held_size
            if held:
                keys.append(_band_keys(sketches(held, bands * rows), bands))
            held, held_size = [], 0

        for text in batch.column("text"):
            found = shingle_set(text.as_py(), width, hashes)
            sizes.append(len(found))
            ids.append(xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63)
            held.append(found)
            held_size += len(found)
            if held_size >= _SHINGLES_AT_ONCE:
                settle()
        settle()
        flat = np.concatenate(keys)
        return [sizes, ids, pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * bands,
                                                     flat.reshape(-1))]

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()),
              T.StructField("bands", T.ArrayType(T.LongType()))]
    return map_batches(docs, columns, fields, ["key_a", "key_b", "doc_id"], WordHashes)


def _with_shingles(docs: DataFrame, width: int) -> DataFrame:
    def columns(batch: pa.RecordBatch, hashes: WordHashes) -> list:
        return [[shingle_set(t.as_py(), width, hashes).view(np.int64) for t in batch.column("text")]]

    return map_batches(docs, columns, [T.StructField("shingles", T.ArrayType(T.LongType()))], ["set_id"], WordHashes)


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node that each of ``nodes`` reaches over ``links(a, b)``.

    Every round points each linked node to its smallest neighbour and merges them, so a
    component at least halves; only merged links go to the next round.
    """
    labels = nodes.select(F.col("node"), F.col("node").alias("component"))
    links = links.select("a", "b").where("a <> b")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        to = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        to = to.join(to.select(F.col("a").alias("to"), F.col("to").alias("next")), "to").select("a", "next")
        to = written(to, "components")
        labels = written(labels.join(to.withColumnRenamed("a", "component"), "component", "left")
                         .select("node", F.coalesce("next", "component").alias("component")), "components")
        links = (links.join(to, "a").select(F.col("next").alias("x"), F.col("b").alias("a"))
                 .join(to, "a").select(F.least("x", "next").alias("a"), F.greatest("x", "next").alias("b"))
                 .where("a <> b").distinct())
        links = written(links, "components")
    return labels


def _may_link(shared_a: Column, size_a: Column, shared_b: Column, size_b: Column, percent: int) -> Column:
    """False only where two sets of these sizes and possibly shared shingles can't reach the threshold."""
    most = F.least(shared_a, shared_b)
    return 100 * most >= percent * (size_a + size_b - most)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the threshold."""
    of = lambda side: sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"set_{side}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("all"))
            .where(100 * F.col("both") >= percent * (F.col("all") - F.col("both"))).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 32, rows: int = 4) -> DataFrame:
    """Near-duplicate group of every row of ``docs(doc_id, text)``.

    Links join texts whose sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100.  Returns ``doc_id, n_shingles, component_id`` (the group's smallest ``doc_id``),
    ``kept`` (``doc_id`` is that smallest one), ``component`` (the group's own number) and the row's keys
    ``key_a, key_b`` (see ``row_key``).

    A pair at similarity s misses all bands with probability (1 - s**rows)**bands.  Null texts and texts
    without words are linked with nothing, are their own group and have no ``component``.  Rows without
    a ``doc_id`` link others but lend no id; a group of only such rows has null ``component_id`` and ``kept``.
    Work in a bucket grows with the number of sets that its most typical set doesn't link.
    """
    docs = docs.select(*row_key(F.col("doc_id"), F.col("text")), "doc_id", "text")
    signed = written(_signatures(docs, width, bands, rows), "signatures")
    groups = _linked_sets(docs, signed, width, percent)
    ids = signed.groupBy("set_id").agg(F.min("doc_id").alias("first_id")).join(groups, "set_id")
    first = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = ids.join(first, "component").select("set_id", "component", "component_id")
    alone = signed.where("n_shingles = 0").withColumns({"component": F.lit(None).cast("long"),
                                                        "component_id": F.col("doc_id")})
    columns = ["doc_id", "n_shingles", "component_id", "component", "key_a", "key_b"]
    found = signed.where("n_shingles > 0").join(known, "set_id").select(columns).union(alone.select(columns))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest ``doc_id``.

    Rows without a ``doc_id`` stay only where their group has no other.  Texts without words all stay, but
    of rows with equal ``doc_id`` and text one stays.  ``settings`` are those of ``near_duplicates``.
    """
    found = near_duplicates(docs, **settings)
    first = (found.where("component is not null").groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key_a", "key_b")).alias("row")))
    stay = first.select("row.key_a", "row.key_b").union(found.where("component is null").select("key_a", "key_b"))
    keys = dict(zip(("_key_a", "_key_b"), row_key(F.col("doc_id"), F.col("text"))))
    return (docs.withColumns(keys).join(stay.toDF(*keys).distinct(), list(keys), "left_semi")
            .dropDuplicates(list(keys)).drop(*keys))


def _linked_sets(docs: DataFrame, signed: DataFrame, width: int, percent: int) -> DataFrame:
    """``(set_id, component)`` of every non-empty shingle set."""
    filled = signed.where("n_shingles > 0")
    in_buckets = filled.select("set_id", "n_shingles", F.explode("bands").alias("bucket"))
    several = (in_buckets.groupBy("bucket").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
               .where("low <> high").select("bucket"))
    members = written(in_buckets.join(several, "bucket", "left_semi").distinct(), "buckets")

    candidates = members.select("set_id").distinct()
    one_row = (filled.join(candidates, "set_id", "left_semi").groupBy("set_id")
               .agg(F.min(F.struct("key_a", "key_b")).alias("k")).select("set_id", "k.key_a", "k.key_b"))
    texts = docs.join(one_row, ["key_a", "key_b"]).select("set_id", "text")
    sets = written(_with_shingles(texts, width).dropDuplicates(["set_id"]), "shingles")

    own = (sets.select("set_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count("*").alias("n"), F.min("set_id").alias("set_id")).where("n = 1")
           .groupBy("set_id").agg(F.count("*").alias("own")))
    sized = members.join(own, "set_id", "left").withColumn("shared", F.col("n_shingles") - F.coalesce("own", F.lit(0)))
    sized = written(sized.where(100 * F.col("shared") >= percent * F.col("n_shingles"))
                    .select("bucket", "set_id", "n_shingles", "shared"), "buckets")

    leader = (sized.groupBy("bucket").agg(F.min(F.struct(F.col("n_shingles") - F.col("shared"), "set_id", "n_shingles",
                                                         "shared")).alias("l"), F.count("*").alias("members"))
              .where("members > 1").select("bucket", F.col("l.set_id").alias("lead"), F.col("l.n_shingles").alias("ln"),
                                           F.col("l.shared").alias("ls")))
    led = sized.join(leader, "bucket")
    pairs = (led.where("set_id <> lead")
             .where(_may_link(F.col("shared"), F.col("n_shingles"), F.col("ls"), F.col("ln"), percent))
             .select(F.least("set_id", "lead").alias("a"), F.greatest("set_id", "lead").alias("b")).distinct())
    links = written(_confirmed(pairs, sets, percent), "links")
    nodes = filled.select(F.col("set_id").alias("node")).distinct()
    groups = connected(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), links)

    # Sets that the bucket's leader doesn't reach, against the bucket's other groups.
    groups = groups.withColumnRenamed("node", "set_id")
    lead_group = groups.select(F.col("set_id").alias("lead"), F.col("component").alias("lead_component"))
    placed = (led.join(groups, "set_id", "left").join(lead_group, "lead", "left")
              .select("bucket", "set_id", "n_shingles", "lead", F.coalesce("component", "set_id").alias("component"),
                      F.coalesce("lead_component", "lead").alias("lead_component")))
    divided = placed.where("component <> lead_component").select("bucket").distinct()
    placed = written(placed.join(divided, "bucket", "left_semi"), "buckets")
    placed = placed.join(_class_counts(sets.join(placed.select("set_id").distinct(), "set_id", "left_semi")), "set_id")
    apart = placed.where("component <> lead_component").drop("lead_component")
    other = placed.select("bucket", F.col("set_id").alias("b"), F.col("component").alias("other"), "lead_component",
                          F.col("n_shingles").alias("n_b"), *[F.col(f"class_{c}").alias(f"b_{c}") for c in range(_CLASSES)])
    most = sum((F.least(f"class_{c}", f"b_{c}") for c in range(_CLASSES)), F.lit(0))
    more = (apart.join(other, "bucket").where("component <> other and b <> lead and (other = lead_component or set_id < b)")
            .where((100 * F.least("n_shingles", "n_b") >= percent * F.greatest("n_shingles", "n_b"))
                   & ((100 + percent) * most >= percent * (F.col("n_shingles") + F.col("n_b"))))
            .select(F.least("set_id", "b").alias("a"), F.greatest("set_id", "b").alias("b")).distinct())
    more = written(_confirmed(more, sets, percent), "links")
    ends = more.select(F.explode(F.array("a", "b")).alias("node"))
    first = nodes.select(F.col("node").alias("set_id")).join(groups, "set_id", "left")
    first = first.select("set_id", F.coalesce("component", "set_id").alias("component"))
    if more.isEmpty():
        return first
    merged = connected(ends.union(groups.select("component")).distinct(), _between(more, groups))
    return (first.join(merged.select(F.col("node").alias("component"), F.col("component").alias("last")), "component", "left")
            .select("set_id", F.coalesce("last", "component").alias("component")))


def _class_counts(sets: DataFrame) -> DataFrame:
    """Per ``set_id``, how many shingles of each hash class it shares with any other of these sets, in ``class_0`` and so on.

    Two sets can't have more shingles in common than the smaller count of each class, summed.
    """
    rows = sets.select("set_id", F.explode("shingles").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    at = F.pmod(F.col("shingle"), F.lit(_CLASSES))
    return (rows.join(common, "shingle").groupBy("set_id")
            .agg(*[F.count_if(at == c).cast("int").alias(f"class_{c}") for c in range(_CLASSES)]))


def _between(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between sets as links between the groups that these sets are in."""
    for side in ("a", "b"):
        of = groups.select(F.col("set_id").alias(side), F.col("component").alias("at"))
        links = links.join(of, side, "left").withColumn(side, F.coalesce("at", side)).drop("at")
    return links
