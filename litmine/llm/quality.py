"""A document-quality classifier: naive Bayes features in a linear support vector machine.

A document is the set of its n-grams: words, pairs of words, and runs of up to three word
shapes (``Thre***`` has the shape ``Aa*``), which carry over to words never seen.  Each n-gram's
indicator is scaled by the logarithm of how much commoner it is in good documents than in bad ones; a
linear model with hinge loss is fitted on those by dual coordinate descent.  Words of more than 40 characters, as in scripts
without spaces, count as several words, so that all of a text has a say.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.common import gram_hashes, map_batches
from litmine.session import ship_package

FEATURES = 2**18
THRESHOLD = 0.7
_STEEPNESS = 4.0
_CACHED_WORDS = 300_000
_WORD = re.compile(r"\S{1,40}")


def _kind(c: str) -> str:
    return "A" if c.isupper() else "a" if c.isalpha() else "9" if c.isdigit() else c


class WordForms(dict):
    """Hashes of each word and of its shape: runs of capitals, letters and digits, other signs as they are."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        shape = "".join(k for k, _ in groupby(map(_kind, word)))
        found = self[word] = (xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")),
                              xxhash.xxh3_64_intdigest(shape.encode("utf-8", "surrogatepass"), seed=1))
        return found


def features(text: str | None, forms: WordForms) -> np.ndarray:
    """Sorted distinct feature numbers of a text; feature 0 stands for every text."""
    found = [forms[w] for w in _WORD.findall(text or "")]
    if not found:
        return np.zeros(1, np.int32)
    words, shapes = np.array(found, np.uint64).T.copy()
    repeated = np.flatnonzero(words[1:] == words[:-1])[:1].astype(np.uint64)
    grams = np.concatenate([words, gram_hashes(words, 2), gram_hashes(shapes, 1), gram_hashes(shapes, 2),
                            gram_hashes(shapes, 3), repeated * np.uint64(0) + np.uint64(12345)])
    return np.unique(np.append(grams % np.uint64(FEATURES - 1) + np.uint64(1), np.uint64(0))).astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Logarithm of each feature's share among good documents' features over that among bad ones', smoothed by one."""
    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for row, g in zip(rows, good):
        counts[int(g)][row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratios[0] = 1.0
    return ratios


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 0) -> np.ndarray:
    """Weight of each feature's presence, by dual coordinate descent on the hinge loss.

    Both classes weigh alike, whatever their numbers of documents.
    """
    ratios = log_count_ratios(rows, good)
    inputs = [ratios[row] / max(np.linalg.norm(ratios[row]), 1e-9) for row in rows]
    signs = np.where(good, 1.0, -1.0)
    limits = np.where(good, cost * len(good) / (2 * max(good.sum(), 1)), cost * len(good) / (2 * max((~good).sum(), 1)))
    weights, dual, order = np.zeros(FEATURES), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            row, x = rows[i], inputs[i]
            slack = signs[i] * (weights[row] @ x) - 1
            new = min(max(dual[i] - slack, 0.0), limits[i])
            if new != dual[i]:
                weights[row] += (new - dual[i]) * signs[i] * x
                dual[i] = new
    return np.stack([ratios, weights]).astype(np.float32)


def scores(rows: list[np.ndarray], model: np.ndarray) -> list[float]:
    """0 to 1 for each row of features; the model's boundary lies at ``THRESHOLD``."""
    margins = np.array([model[1][r] @ model[0][r] / max(np.linalg.norm(model[0][r]), 1e-9) for r in rows], np.float64)
    # A margin of 0 gives exactly THRESHOLD.
    return (THRESHOLD / (THRESHOLD + (1 - THRESHOLD) * np.exp(-_STEEPNESS * margins))).tolist()


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> np.ndarray:
    """A model from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``.

    About ``max_rows`` labelled documents, chosen by a hash of their ids, are enough to fit it; this
    bounds the memory of the one task that does.  Labels other than 0 and 1 and ids with contradicting
    labels take no part.  Without documents of both classes every score is ``THRESHOLD``.
    """
    ship_package(docs.sparkSession)
    labels = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("high")).where("quality = high"))
    share = min(1.0, max_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id")

    def columns(batch: pa.RecordBatch, forms: WordForms) -> list:
        return [[features(t.as_py(), forms) for t in batch.column("text")]]

    def trained(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = pd.concat([pd.DataFrame({"doc_id": [], "quality": [], "features": []}), *frames]).sort_values("doc_id")
        good = seen.quality.to_numpy() == 1
        if good.any() and not good.all():
            yield pd.DataFrame({"model": [fit(list(seen.features), good).tobytes()]})

    rows = map_batches(sample, columns, [T.StructField("features", T.ArrayType(T.IntegerType()))], ["doc_id", "quality"],
                       WordForms)
    found = rows.repartition(1).mapInPandas(trained, "model binary").first()
    return np.frombuffer(found.model, np.float32).reshape(2, -1) if found else np.zeros((2, FEATURES), np.float32)


def quality_scores(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) of every whole ``text``, in place of any column of that name.

    Null and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def columns(batch: pa.RecordBatch, forms: WordForms) -> list:
        return [scores([features(t.as_py(), forms) for t in batch.column("text")], shared.value)]

    return map_batches(docs, columns, [T.StructField("score", T.DoubleType())], docs.columns, WordForms)
