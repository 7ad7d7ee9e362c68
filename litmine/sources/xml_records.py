"""Cut article dump files into one row per ``<article ...>...</article>`` record.

A record runs from the exact text ``<article `` (with its trailing space, so a
bare ``<article>`` placeholder starts nothing) to the end of the next
``</article>``; text between records is ignored.  Exact repeats stay as
separate rows: deduplication is a separate, explicit step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litmine.session import broadcast_if_small

START_TAG = "<article "
END_TAG = "</article>"
# One record: the start tag through the first end tag after it (lazy, dot matches newlines).
RECORD_PATTERN = r"(?s)<article .*?</article>"
# The first PMC id element of a record.
PMCID_PATTERN = r'(?s)<article-id pub-id-type="pmcid">(.*?)</article-id>'
DOI_ID_PATTERN = r'(?s)<article-id pub-id-type="doi">(.*?)</article-id>'


def first_match(text_col, pattern: str):
    """Group 1 of the first match of ``pattern``, trimmed; null when there is none."""
    return F.trim(F.try_element_at(F.regexp_extract_all(text_col, F.lit(pattern), 1), F.lit(1)))


def read_xml_records(xml_files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Records of dump files held as rows ``(path, content)``.

    Each file row explodes into its records in file order, so no record is lost
    or doubled however the table is split.  Columns: path, record_no (0-based
    position in its file), xml, article_id (trimmed pmcid text, null if
    absent), n_chars (code points of xml).

    A table row is a whole file, so a few big files would leave most cores
    idle; ``partitions`` spreads the records by (path, record_no) hash.  Dumps
    on storage are better read with :func:`read_xml_records_from_files`, which
    is split-parallel without that shuffle.
    """
    recs = xml_files.select(
        "path",
        F.posexplode(F.regexp_extract_all("content", F.lit(RECORD_PATTERN), 0)).alias("record_no", "xml"),
    )
    out = recs.select(
        "path",
        F.col("record_no").cast("int").alias("record_no"),
        "xml",
        first_match(F.col("xml"), PMCID_PATTERN).alias("article_id"),
        F.length("xml").cast("int").alias("n_chars"),
    )
    return out.repartition(partitions, "path", "record_no") if partitions else out


def read_xml_records_from_files(spark: SparkSession, path_glob: str,
                                max_splits_broadcast: int = 2_000_000) -> DataFrame:
    """Records straight from dump files on storage, split-parallel.

    The files are read as text with ``</article>`` as the line separator, so a
    multi-gigabyte dump is split across tasks like any text file; each chunk
    keeps the text from its first ``<article `` on and gets the end tag back.
    A file that ends inside a record gives one chunk too many, its last, which
    is dropped (see :func:`files_ending_in_a_record`).

    ``record_no`` is numbered without moving any record text: records are
    counted per input split (a tiny table, one row per split), the counts are
    turned into per-file running offsets, and each record adds its position
    inside its split.
    """
    records = (
        spark.read.option("lineSep", END_TAG).text(path_glob)
        .where(F.contains("value", F.lit(START_TAG)))
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.concat(F.expr(f"substring(value, locate('{START_TAG}', value))"), F.lit(END_TAG)).alias("xml"))
        # Row order inside a split is file order; the id counts rows per task.
        .withColumn("rid", F.monotonically_increasing_id())
    )
    counts = records.groupBy("path", "block_start").agg(F.count("*").alias("n"), F.min("rid").alias("rid0"))
    before = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("total", F.sum("n").over(Window.partitionBy("path")))
              .join(files_ending_in_a_record(spark, path_glob), "path", "left")
              .select("path", "block_start", "offset", "rid0", (F.col("total") - F.coalesce(F.col("open").cast("int"), F.lit(0))).alias("closed")))
    records = records.join(broadcast_if_small(counts, max_splits_broadcast), ["path", "block_start"])
    records = records.withColumn("record_no", F.col("offset") + F.col("rid") - F.col("rid0")).where("record_no < closed")
    return records.select(
        "path",
        F.col("record_no").cast("int").alias("record_no"),
        "xml",
        first_match(F.col("xml"), PMCID_PATTERN).alias("article_id"),
        F.length("xml").cast("int").alias("n_chars"),
    )


def files_ending_in_a_record(spark: SparkSession, path_glob: str) -> DataFrame:
    """``path, open`` of every file; ``open`` when no end tag follows its last ``<article ``.

    This is read from the text itself, so compressed files and byte-order marks make no difference.
    """
    pieces = spark.read.option("lineSep", START_TAG).text(path_glob).select(
        F.col("_metadata.file_path").alias("path"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
        (~F.contains("value", F.lit(END_TAG))).alias("open"))
    return pieces.groupBy("path").agg(F.max_by("open", "place").alias("open"))
