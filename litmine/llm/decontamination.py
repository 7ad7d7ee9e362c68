"""Words of documents that repeat benchmark items, found by winnowed fingerprints.

Items and documents are cut into runs of a few words.  Of every window of consecutive
runs only the one with the smallest hash becomes a fingerprint, so two texts that share
a span as long as a window always share a fingerprint inside it.  A document's
fingerprints are looked up among the items' and each hit is extended left and right to
the whole span that both texts share.

Items travel to the documents in blocks of bounded size, so documents are read where
they lie and never shuffled, whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.common import WordHashes, gram_hashes, map_batches, written

_LETTERS_AND_DIGITS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                            for c in range(256))


def word_hashes(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashes of a text's words: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return hashes.of((text or "").encode("utf-8", "surrogatepass").translate(_LETTERS_AND_DIGITS).split())


def fingerprints(words: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the smallest ``gram``-word run in every stretch of ``span`` words."""
    runs = gram_hashes(words, gram)
    per_window = span - gram + 1
    if len(runs) < per_window:
        return np.empty(0, np.int64), runs[:0]
    smallest = np.lib.stride_tricks.sliding_window_view(runs, per_window).argmin(axis=1)
    at = np.unique(smallest + np.arange(len(smallest)))
    return at, runs[at]


class ItemBlock:
    """Fingerprints of some benchmark items, ready for lookups."""

    def __init__(self, items: list[tuple[str, str]], span: int, gram: int, short_items: bool = True) -> None:
        hashes, least = WordHashes(), 1 if short_items else span
        found = [(name, words) for name, text in items if len(words := word_hashes(text, hashes)) >= least]
        self.span, self.gram = span, gram
        self.names = [name for name, _ in found]
        self.words = [words for _, words in found]
        self.long = self._table([fingerprints(w, span, gram) if len(w) >= span else None for w in self.words])
        self.short = {size: self._table([(np.zeros(1, np.int64), gram_hashes(w, size)) if len(w) == size else None
                                         for w in self.words])
                      for size in {len(w) for w in self.words if len(w) < span}}

    @staticmethod
    def _table(prints: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kept = [(i, at, h) for i, p in enumerate(prints) if p is not None for at, h in [p]]
        if not kept:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        h = np.concatenate([h for _, _, h in kept])
        order = np.argsort(h, kind="stable")
        return (h[order], np.concatenate([np.full(len(at), i) for i, at, _ in kept])[order],
                np.concatenate([at for _, at, _ in kept])[order])

    def mark(self, words: np.ndarray, hit: np.ndarray) -> set[str]:
        """Set ``hit`` at the words inside occurrences of the items' windows; return the items' names."""
        found = set()
        if len(self.long[0]):
            done: dict[tuple[int, int], int] = {}
            for start, item, at in _lookups(*fingerprints(words, self.span, self.gram), self.long):
                if done.get((item, start - at), -1) > start:
                    continue
                first, end = self._shared(words, self.words[item], start, at)
                done[item, start - at] = end
                if end - first >= self.span:
                    hit[first:end] = True
                    found.add(self.names[item])
        for size, table in self.short.items():
            runs = gram_hashes(words, size)
            for start, item, _ in _lookups(np.arange(len(runs)), runs, table):
                hit[start:start + size] = True
                found.add(self.names[item])
        return found

    @staticmethod
    def _shared(a: np.ndarray, b: np.ndarray, i: int, j: int) -> tuple[int, int]:
        """The longest span of ``a`` around ``i`` that equals ``b`` around ``j``."""
        before, after = min(i, j), min(len(a) - i, len(b) - j)
        left = a[i - before:i][::-1] != b[j - before:j][::-1]
        right = a[i:i + after] != b[j:j + after]
        return (i - (int(left.argmax()) if left.any() else before),
                i + (int(right.argmax()) if right.any() else after))


def _lookups(at: np.ndarray, prints: np.ndarray, table: tuple) -> Iterator[tuple[int, int, int]]:
    known, items, positions = table
    low = np.searchsorted(known, prints)
    hits = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == prints)
    high = np.searchsorted(known, prints[hits], side="right")
    for k, end in zip(hits, high):
        for x in range(low[k], end):
            yield int(at[k]), int(items[x]), int(positions[x])


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """Items as lists of at most ``block_bytes`` of text, or of one longer item."""
    block, held = [], 0
    for name, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        size = len(text or "")
        if block and held + size > block_bytes:
            yield block
            block, held = [], 0
        block.append((name, text))
        held += size
    yield block


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5,
                         block_bytes: int = 16_000_000, short_items: bool = True) -> DataFrame:
    """``docs`` with what each row's ``text`` repeats of ``benchmark(item_id, text)``.

    A window is ``span`` consecutive words of an item; an item of fewer words is one window, or none without
    ``short_items``.
    New columns: ``n_words``, ``n_hit`` (words inside an occurrence of any window), ``items`` (sorted ids
    of items with occurring windows, as text), ``contaminated``.  They replace input columns of
    the same names.  Null texts have no words; items without words match nothing; repeated items count
    once, and an item without an id has the empty name.
    """
    out = docs.withColumns({"_hit": F.lit(None).cast("binary"), "_items": F.lit(None).cast("array<string>")})
    for number, block in enumerate(_blocks(benchmark, block_bytes)):
        out = _marked(written(out, "decontamination") if number else out, ItemBlock(block, span, gram, short_items))
    return (out.withColumns({"n_hit": F.col("_n_hit"), "items": F.array_sort("_items"), "contaminated": F.col("_n_hit") > 0})
            .drop("_hit", "_items", "_n_hit"))


def _marked(docs: DataFrame, block: ItemBlock) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def columns(batch: pa.RecordBatch, hashes: WordHashes) -> list:
        made = ([], [], [], [])
        for text, marks, items in zip(*(batch.column(c) for c in ("text", "_hit", "_items"))):
            words = word_hashes(text.as_py(), hashes)
            hit = np.zeros(len(words), bool)
            if marks.is_valid:
                hit |= np.unpackbits(np.frombuffer(marks.as_py(), np.uint8), count=len(words)).astype(bool)
            found = shared.value.mark(words, hit) | set(items.as_py() or ())
            for values, v in zip(made, (len(words), int(hit.sum()), np.packbits(hit).tobytes() if found else None,
                                        list(found))):
                values.append(v)
        return list(made)

    return map_batches(docs, columns, [T.StructField("n_words", T.LongType()), T.StructField("_n_hit", T.LongType()),
                                       T.StructField("_hit", T.BinaryType()),
                                       T.StructField("_items", T.ArrayType(T.StringType()))], docs.columns, WordHashes)

