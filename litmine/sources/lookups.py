"""Lookup tables used by validation: the validation cache, the DOI prefix
blacklist and the identifier registry snapshot.

Raw files arrive as line tables ``(line_no, line)``; parsing is plain column
expressions, so the cache (the largest input) loads split-parallel and its
"last line wins" reduction is a partial (map-side combined) aggregation that a
hot key cannot overload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.functions.ids import registry_id
from litmine.session import broadcast_if_small

FIELD_SEPARATOR = r"[ \t]+"
MAX_SPLITS = 2_000_000


def _trimmed(line):
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def _fields(line):
    return F.split(_trimmed(line), FIELD_SEPARATOR)


def _usable(line, min_fields: int = 1):
    t = _trimmed(line)
    return (t != "") & ~t.startswith("#") & (F.size(_fields(line)) >= min_fields)


def load_validation_cache(cache_lines: DataFrame) -> DataFrame:
    """One row per usable cache line, in file order.

    Blank lines, ``#`` lines and lines with fewer than two fields are skipped.
    accno is field 1 as written, domain field 2; is_valid is true when the raw
    line contains ``" valid "`` followed by its own domain (so ``invalid`` and
    ``notfound`` are false).  Repeated keys all stay.
    """
    fields = _fields(F.col("line"))
    return cache_lines.where(_usable(F.col("line"), 2)).select(
        F.col("line_no").cast("long").alias("line_no"),
        fields[0].alias("accno"),
        fields[1].alias("domain"),
        (F.instr(F.col("line"), F.concat(F.lit(" valid "), fields[1])) > 0).alias("is_valid"),
    )


def cache_latest(cache: DataFrame) -> DataFrame:
    """One verdict per exact (domain, accno): the line with the largest line_no wins."""
    return cache.groupBy("domain", "accno").agg(
        F.max_by("is_valid", "line_no").alias("is_valid"),
        F.max("line_no").alias("line_no"),
    )


def load_doi_prefixes(prefix_lines: DataFrame) -> DataFrame:
    """Prefix blacklist rows: prefix (kept as text, ``10.3800`` stays as is) and two counts."""
    fields = _fields(F.col("line"))
    return prefix_lines.where(_usable(F.col("line"))).select(
        F.col("line_no").cast("long").alias("line_no"),
        fields[0].alias("prefix"),
        F.try_element_at(fields, F.lit(2)).try_cast("long").alias("non_data"),
        F.try_element_at(fields, F.lit(3)).try_cast("long").alias("data"),
    )


def skipped_line_counts(lines: DataFrame, file_kind: str, min_fields: int) -> DataFrame:
    """How many lines of a lookup file were skipped, by reason."""
    t = _trimmed(F.col("line"))
    reason = (F.when(t == "", "blank").when(t.startswith("#"), "comment")
              .when(F.size(_fields(F.col("line"))) < min_fields, "too_few_fields"))
    return (lines.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").count().select(F.lit(file_kind).alias("file"), "reason",
                                              F.col("count").alias("lines")))


def registry_keys(id_registry: DataFrame) -> DataFrame:
    """Distinct registered keys: (domain, id trimmed and upper-cased)."""
    return id_registry.select("domain", registry_id("id").alias("reg_id")).distinct()


def registry_domains(id_registry: DataFrame) -> DataFrame:
    """Domains that have at least one registry row."""
    return id_registry.select("domain").distinct()


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of one text file; numbers rise in file order, with gaps, however the file is split."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    splits = lines.groupBy("start").agg(F.min("id").alias("first"))
    # A split holds at most one line more than it has bytes, so twice its start leaves room for all of them.
    return lines.join(broadcast_if_small(splits, MAX_SPLITS), "start").select((2 * F.col("start") + F.col("id") - F.col("first")).alias("line_no"), "line")
