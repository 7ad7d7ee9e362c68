"""The validator run from its settings: lookup files by path, the candidates' element, registries that can't be reached."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.plans.tagged_queries import run_validator
from litmine.sources.lookups import cache_latest, load_doi_prefixes, load_validation_cache, read_numbered_lines
from litmine.sources.tagged import CANDIDATE_ELEMENT


@dataclass(frozen=True)
class ValidatorSettings:
    """``cached`` and ``doiblacklist`` are paths of text files; ``entity`` is the element that marks candidates.

    Registries of the domains in ``unavailable``, and of domains that the snapshot lacks, can't be asked.  Their identifiers
    count as registered when ``accept_unavailable``, so that an outage costs no mentions; otherwise they stay unresolved.
    """

    cached: str
    doiblacklist: str
    entity: str = CANDIDATE_ELEMENT
    unavailable: tuple[str, ...] = ()
    accept_unavailable: bool = True


class FileLookups:
    """Lookup tables of the validator from the files that ``settings`` name and a registry snapshot."""

    def __init__(self, spark: SparkSession, settings: ValidatorSettings, registry: DataFrame):
        self.registry = registry.where(~F.col("domain").isin(*settings.unavailable)) if settings.unavailable else registry
        self.cache = cache_latest(load_validation_cache(read_numbered_lines(spark, settings.cached)))
        self.prefixes = load_doi_prefixes(read_numbered_lines(spark, settings.doiblacklist))


def validate_with_settings(tagged_docs: DataFrame, registry: DataFrame, settings: ValidatorSettings, out_dir: str) -> DataFrame:
    """Validate the latest version of every document; ``out_dir`` gets the tables of ``run_validator``.

    Returns ``doc_key, accepted, rejected, unresolved, markup_out``, the numbers being those of its candidates.
    """
    spark = tagged_docs.sparkSession
    paths = run_validator(spark, tagged_docs, FileLookups(spark, settings, registry), out_dir, element=settings.entity,
                          on_unavailable="accept" if settings.accept_unavailable else "unresolved")
    kinds = ["accepted", "rejected", "unresolved"]
    counts = spark.read.parquet(paths["mentions"]).groupBy("doc_key").agg(*[F.count_if(F.col("status") == k).alias(k) for k in kinds])
    return spark.read.parquet(paths["markup"]).join(counts, "doc_key", "left").select(
        "doc_key", *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds], "markup_out")
