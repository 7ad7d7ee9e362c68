"""Asking registries only for identifiers that the validation cache lacks, and keeping their answers in it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.operators.udf import ask_resolver
from litmine.sources.lookups import cache_latest, load_validation_cache

_KEY = ["domain", "norm_id"]
ATTEMPTS = 3


def cacheable_keys(candidates: DataFrame) -> DataFrame:
    """Distinct ``(domain, norm_id)`` that a cache line can hold: no DOIs, comments or keys with white space."""
    fits = ~F.col("norm_id").startswith("#") & ~F.concat("domain", "norm_id").rlike(r"[ \t\r\n]") & (F.col("norm_id") != "") & (F.col("domain") != "")
    return candidates.where(~F.col("db").eqNullSafe("doi")).select(*_KEY).where(fits).distinct()


def refreshed_keys(keys: DataFrame, cache_lines: DataFrame, factory: Callable[[], Callable[..., bool]]) -> DataFrame:
    """``domain, norm_id, source, is_valid, calls`` of every row of ``keys``.

    The cache answers its keys, valid or not.  The resolver is asked for all others, up to three times after failures; it
    gets all columns of ``keys``.  ``source`` is cache, resolver or failed (``is_valid`` null).
    """
    cached = cache_latest(load_validation_cache(cache_lines)).select("domain", F.col("accno").alias("norm_id"), "is_valid")
    known = keys.select(*_KEY).join(cached, _KEY).select(*_KEY, F.lit("cache").alias("source"), "is_valid", F.lit(0).alias("calls"))
    asked = ask_resolver(keys.join(cached, _KEY, "left_anti"), factory, attempts=ATTEMPTS)
    source = F.when(F.col("online").isNull(), "failed").otherwise("resolver")
    return known.union(asked.select(*_KEY, source, "online", "calls"))


def answers_as_lines(refreshed: DataFrame, after: int) -> DataFrame:
    """The resolver's answers as cache lines ``(line_no, line)``, numbered beyond ``after``; failures leave none."""
    verdict = F.when(F.col("is_valid"), "valid").otherwise("invalid")
    return refreshed.where("source = 'resolver'").select(
        (F.monotonically_increasing_id() + after + 1).alias("line_no"), F.concat_ws(" ", "norm_id", "domain", verdict, "domain").alias("line"))


def refresh_cache(keys: DataFrame, cache_lines: DataFrame, factory: Callable[[], Callable[..., bool]], out: str) -> DataFrame:
    """Run ``refreshed_keys`` once, append its answers to the lines in ``out/lines`` and report the keys in ``out/keys``.

    Both folders are new in a first run.  For the next run, pass the lines in ``out/lines`` with ``cache_lines``.
    """
    spark = keys.sparkSession
    last = cache_lines.agg(F.max("line_no")).first()[0]
    refreshed_keys(keys, cache_lines, factory).write.parquet(f"{out}/keys")
    report = spark.read.parquet(f"{out}/keys")
    answers_as_lines(report, -1 if last is None else last).write.mode("append").parquet(f"{out}/lines")
    report.where("source = 'failed'").select(*_KEY).write.parquet(f"{out}/failed")
    return report
