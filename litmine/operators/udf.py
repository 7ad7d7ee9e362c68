"""User code over corpora: text annotators and identifier resolvers.

Both run in Arrow-batched ``mapInPandas`` tasks.  A user's object is built
once per task from a factory (never per row), a failing call is kept apart
with its message instead of failing the job, and resolvers see each distinct
key once, on a bounded number of tasks, so an external service gets bounded
concurrency and no repeated requests.
"""

from __future__ import annotations

import re
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.session import ship_package


def apply_annotator(df: DataFrame, column: str, factory: Callable[[], Callable[[str], str]]) -> DataFrame:
    """Add ``annotated`` (f(text), null on failure) and ``error`` (null on success).

    ``factory`` is called once per task to build ``f``.
    """
    ship_package(df.sparkSession)
    out_schema = T.StructType(df.schema.fields + [T.StructField("annotated", T.StringType()),
                                                  T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f = factory()
        for pdf in batches:
            ann, err = [], []
            for text in pdf[column]:
                try:
                    ann.append(f(text))
                    err.append(None)
                except Exception as e:  # the row is kept with its message
                    ann.append(None)
                    err.append(f"{type(e).__name__}: {e}" or type(e).__name__)
            pdf = pdf.copy()
            pdf["annotated"] = ann
            pdf["error"] = err
            yield pdf

    return df.mapInPandas(run, out_schema)


_DIGITS = re.compile(r"[0-9]+")


def wrap_digit_runs() -> Callable[[str], str]:
    """An example annotator: wraps each run of ASCII digits in ``<n>..</n>``;
    refuses texts containing ``&``."""
    def f(text: str) -> str:
        if "&" in text:
            raise ValueError("text contains '&'")
        return _DIGITS.sub(lambda m: f"<n>{m.group(0)}</n>", text)
    return f


def ask_resolver(keys: DataFrame, factory: Callable[[], Callable[..., bool]], attempts: int = 1,
                 max_concurrency: int = 4) -> DataFrame:
    """Distinct ``keys`` with ``online``, the resolver's answer (null if every call failed), and ``calls``.

    The resolver gets the columns of ``keys`` as arguments, once per distinct row and after a failure again, up to
    ``attempts`` calls, from at most ``max_concurrency`` tasks at a time.  ``factory`` builds it once per task.
    """
    ship_package(keys.sparkSession)
    names = keys.columns
    keys = keys.distinct().repartition(max_concurrency, *names)
    schema = T.StructType([*keys.schema.fields, T.StructField("online", T.BooleanType()), T.StructField("calls", T.IntegerType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resolve = factory()
        for pdf in batches:
            answers, calls = [], []
            for key in zip(*(pdf[c] for c in names), strict=True):
                answer, n = None, 0
                while answer is None and n < attempts:
                    n += 1
                    try:
                        answer = bool(resolve(*key))
                    except Exception:  # counts as a failed call; the key stays without an answer if it was the last one
                        pass
                answers.append(answer)
                calls.append(n)
            yield pdf.assign(online=pd.array(answers, dtype="boolean"), calls=calls)

    return keys.mapInPandas(run, schema)


def apply_resolver(cands: DataFrame, factory: Callable[[], Callable[..., bool]], max_concurrency: int = 4,
                   registry: DataFrame | None = None) -> DataFrame:
    """Add ``online`` to candidates (domain, norm_id): the resolver's answer, null when it raised.

    Each distinct key is asked once.  With ``registry(domain, reg_id)`` the resolver gets a third argument: whether the
    key is registered there.  Spark joins the keys to it, so that no task needs a copy of the registry.
    """
    keys = cands.select("domain", "norm_id").distinct()
    if registry is not None:
        known = registry.select("domain", F.col("reg_id").alias("norm_id"), F.lit(True).alias("registered")).distinct()
        keys = keys.join(known, ["domain", "norm_id"], "left").withColumn("registered", F.coalesce("registered", F.lit(False)))
    answers = ask_resolver(keys, factory, max_concurrency=max_concurrency)
    return cands.join(answers.select("domain", "norm_id", "online"), ["domain", "norm_id"], "left")


class SnapshotResolver:
    """A resolver that answers from a registry snapshot, for runs without a registry service.

    ``failing_domains`` raise, as an unreachable service would.
    """

    def __init__(self, failing_domains: frozenset[str] = frozenset()):
        self.failing = failing_domains

    def __call__(self) -> Callable[[str, str, bool], bool]:
        failing = self.failing

        def resolve(domain: str, norm_id: str, registered: bool) -> bool:
            if domain in failing:
                raise ConnectionError(f"registry for {domain} is unavailable")
            return registered
        return resolve
