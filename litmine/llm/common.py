"""Helpers shared by the corpus jobs: row keys, written tables, word hashes and Arrow passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.session import new_run_dir, prepare_workers

_CACHED_WORDS = 400_000


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh Parquet table in the shared folder, and read from there.

    Later steps neither repeat the work behind ``df`` nor lose it with an executor.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: Column) -> list[Column]:
    """Two 64-bit hashes that identify a row by its values; equal rows share them."""
    return [F.xxhash64(F.lit(0), *columns).alias("key_a"), F.xxhash64(F.lit(1), *columns).alias("key_b")]


def map_batches(df: DataFrame, columns: Callable[..., list], fields: list[T.StructField], keep: list[str],
                memory: type | None = None) -> DataFrame:
    """``keep`` columns of ``df`` plus one new column per field, computed batch by batch.

    ``columns`` gets each Arrow batch and returns the new columns' values in the order of ``fields``.  With ``memory`` it
    also gets an object of that class, which lives as long as the task.
    A new column takes the place of an input column of the same name.
    """
    prepare_workers(df.sparkSession)
    new = {f.name for f in fields}
    keep = [c for c in keep if c not in new]
    schema = T.StructType([df.schema[c] for c in keep] + fields)
    kinds = [_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [memory()] if memory else []
        for batch in batches:
            if batch.num_rows:
                made = [v if isinstance(v, pa.Array) else pa.array(v, type=k)
                        for v, k in zip(columns(batch, *kept), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + made, names=schema.names)

    return df.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


class WordHashes(dict):
    """64-bit hash of each word, remembered for repeated words up to a fixed number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words (none if there are fewer words)."""
    n = len(words) - width + 1
    if n <= 0:
        return words[:0]
    found = words[:n].copy()
    for k in range(1, width):
        found = mixed(found) + words[k:k + n]
    return mixed(found)
