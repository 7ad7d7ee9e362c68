"""Which articles cite which database records: the end-to-end citation job.

XML records -> well-formed check -> zones -> candidates by the rule dictionary
-> validation (scopes, cues, lookups, carry) -> stop list -> one link per
(article, db, normalised id).

Scale notes.  Records are parsed once (the only Python step) and the parse is
written as a table, which cuts the lineage for the several outputs built from
it.  Candidates, scope texts and cue windows are computed inside each record's
row with array functions, so nothing is shuffled until the lookup joins, and
by then rows are small (no text beyond the matched surface).  Only the last
record of each article counts; that is decided on (article_id, path,
record_no) keys alone, never by moving record text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.functions.ids import normalize_id
from litmine.operators.candidates import RuleSet, raw_matches, resolve_overlaps
from litmine.operators.validate import add_lookups, cue_window, decide
from litmine.session import broadcast_if_small, checkpointed, new_run_dir, read_table
from litmine.sources.lookups import cache_latest, load_doi_prefixes, load_validation_cache
from litmine.sources.rules import load_rules
from litmine.sources.xml_records import read_xml_records
from litmine.operators.zones import parse_articles

MAX_STOP_LIST = 1_000_000


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records of the dump table, parsed where they were read; only a table with few splits is spread first."""
    files = read_table(spark, sf_dir, "xml_files")
    few = files.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
    return read_xml_records(files, default_partitions(spark) if few else None)


def parsed_articles(spark: SparkSession, sf_dir: str, want_marked: bool = False) -> DataFrame:
    return parse_articles(records(spark, sf_dir), want_marked)


def latest_records(parsed: DataFrame) -> DataFrame:
    """Keys of the record that counts per article: the greatest (path, record_no)
    among well-formed records with a pmcid.  Partial aggregation keeps a hot
    article (many re-deliveries) to one row per task before the shuffle."""
    best = F.max(F.struct("path", "record_no")).alias("k")
    return (parsed.where(F.col("ok") & F.col("article_id").isNotNull()).groupBy("article_id").agg(best)
            .select("article_id", "k.path", "k.record_no"))


def only_latest(df: DataFrame, parsed: DataFrame) -> DataFrame:
    """Rows of ``df`` (keyed by article_id, path, record_no) from each article's last record."""
    return df.join(latest_records(parsed), ["article_id", "path", "record_no"], "left_semi")


def scope_section(z: Column) -> Column:
    """Validation section of a zone: TABLE cells, FIG captions, ACK, funding block, else SENT."""
    return (F.when(z["kind"] == "table_cell", "TABLE").when(z["in_fig"], "FIG").when(z["in_ack"], "ACK")
            .when(z["is_funding"], "ACK_FUND").otherwise("SENT"))


def scoped_candidates(parsed: DataFrame, rs: RuleSet, record_rows: bool = False, nested: bool = False) -> DataFrame:
    """Tag candidates of top-level zones (with ``nested`` of all) with their scope and cue flag, one row each.

    With ``record_rows`` a well-formed record without candidates still gives
    one row (candidate columns null), so the record list and the candidates
    come out of one pass.

    A zone is a scope, except that these cells of one table form a
    single scope (cell texts joined by one space in document order).  The cue
    window is cut from the scope text inside the record row.
    """
    rules = {int(r["rule_no"]): r for r in rs.rules}
    offset = "cell_offset" if nested else "table_offset"
    is_cell = lambda z: (z["kind"] == "table_cell") & z["table_no"].isNotNull() & z[offset].isNotNull()
    tops = F.col("zones") if nested else F.filter("zones", lambda z: z["parent_zone_no"].isNull())
    n_tables = F.coalesce(F.array_max(F.transform("_tops", lambda z: z["table_no"])), F.lit(-1)) + 1
    tables = F.transform(
        F.array_repeat(F.lit(0), n_tables.cast("int")),
        lambda _, t: F.array_join(F.transform(
            F.filter("_tops", lambda z: is_cell(z) & (z["table_no"] == t)), lambda z: z["text"]), " "))

    wsizes = F.create_map(*[x for k, r in rules.items() if r["wsize"] is not None
                            for x in (F.lit(k), F.lit(int(r["wsize"])))]) \
        if any(r["wsize"] is not None for r in rules.values()) \
        else F.create_map().cast("map<int,int>")

    def zone_cands(z):
        kept = F.filter(resolve_overlaps(raw_matches(z["text"], rs.rules, markers_possible=False)),
                        lambda m: rs.is_tag(m["rule_no"]))
        cell = is_cell(z)
        return F.transform(kept, lambda m: F.struct(
            z["zone_no"].alias("zone_no"), z["kind"].alias("kind"), scope_section(z).alias("section"),
            F.when(cell, -1 - z["table_no"]).otherwise(z["zone_no"]).alias("scope_key"),
            (F.when(cell, z[offset]).otherwise(0) + m["begin"]).alias("scope_begin"),
            m["begin"].alias("begin"), m["end"].alias("end"), m["surface"].alias("surface"),
            m["rule_no"].alias("rule_no"),
            cue_window(F.when(cell, F.element_at(F.col("_tables"), z["table_no"] + 1)).otherwise(z["text"]),
                       F.when(cell, z[offset]).otherwise(0) + m["begin"],
                       F.element_at(wsizes, m["rule_no"])).alias("window")))

    rows = (parsed.where("ok").withColumn("_tops", tops).withColumn("_tables", tables)
            .select("path", "record_no", "article_id",
                    (F.explode_outer if record_rows else F.explode)(
                        F.flatten(F.transform("_tops", zone_cands))).alias("c")))
    out = rows.select("path", "record_no", "article_id", "c.*")
    # Cue patterns are rule constants: one precompiled regex per rule, on flat rows.
    cue = F.lit(False)
    for k, r in rules.items():
        if r["action"] == "tag" and r["cue"] is not None:
            hit = F.lit(None).cast("boolean") if k in rs.malformed_cues else F.col("window").rlike(r["cue"])
            cue = F.when(F.col("rule_no") == k, hit).otherwise(cue)
    out = out.withColumn("cue_hit", F.when(F.col("window").isNull(), F.lit(None).cast("boolean"))
                         .otherwise(cue)).drop("window")
    return out.join(rs.table.drop("action"), "rule_no", "left" if record_rows else "inner")


def candidates_by_record(parsed: DataFrame, rs: RuleSet, nested: bool = False) -> DataFrame:
    """Candidates of every well-formed record, and one row without a rule for a record that has none.

    Written once as a reliable checkpoint (small rows: no record text), so the
    list of records and the candidates don't parse the records a second time.
    """
    return checkpointed(scoped_candidates(parsed, rs, record_rows=True, nested=nested))


def latest_candidates(rows: DataFrame, *per: str) -> DataFrame:
    """Candidates of each article's last record, out of ``candidates_by_record``; with ``per="path"`` its last in each file."""
    latest = (rows.where(F.col("article_id").isNotNull()).groupBy("article_id", *per)
              .agg(F.max(F.struct("path", "record_no")).alias("k"))
              .select("article_id", "k.path", "k.record_no"))
    return rows.where(F.col("rule_no").isNotNull()).join(latest, ["article_id", "path", "record_no"], "left_semi")


def validated_candidates(cands: DataFrame, registry: DataFrame, cache_latest_df: DataFrame | None,
                         prefixes: DataFrame | None) -> DataFrame:
    """Verdict per candidate, each record on its own (before the stop list)."""
    cands = (cands.withColumn("outside", F.lit(False))
             .withColumn("norm_id", normalize_id("db", "surface")))
    cands = add_lookups(cands, registry, cache_latest_df, prefixes)
    return decide(cands, ["path", "record_no"], "scope_key", "scope_begin")


def validated_article_candidates(parsed: DataFrame, rs: RuleSet, registry: DataFrame,
                                 cache_latest_df: DataFrame | None, prefixes: DataFrame | None) -> DataFrame:
    """Verdict per candidate of each article's last record (before the stop list)."""
    return validated_candidates(latest_candidates(candidates_by_record(parsed, rs)), registry, cache_latest_df, prefixes)


def stop_list_keys(stop_list: DataFrame) -> DataFrame:
    """Curated false positives as (db, id trimmed and upper-cased); repeats and notes do not matter."""
    keys = stop_list.select("db", F.upper(F.trim("surface")).alias("norm_id")).distinct()
    return broadcast_if_small(keys, MAX_STOP_LIST)


def filter_blacklist(mentions: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Drop mentions whose (db, norm_id) is on the stop list."""
    return mentions.join(stop_list_keys(stop_list), ["db", "norm_id"], "left_anti")


def citation_links(mentions: DataFrame, *per: str) -> DataFrame:
    """One row per (article_id, db, norm_id) and value of the columns ``per``: mention count and the first mention's place."""
    first = F.min(F.struct("zone_no", "begin")).alias("first")
    return (mentions.groupBy(*per, "article_id", "db", "norm_id")
            .agg(F.count("*").alias("mentions"), first)
            .select(*per, "article_id", "db", "norm_id", "mentions",
                    F.col("first.zone_no").alias("first_zone_no"), F.col("first.begin").alias("first_begin")))


CITATION_COLUMNS = ["article_id", "db", "norm_id", "mentions", "first_zone_no", "first_begin"]
MENTION_COLUMNS = ["article_id", "zone_no", "begin", "db", "surface", "norm_id"]


class CitationInputs:
    """The lookup inputs of the citation job, read from one folder of tables."""

    def __init__(self, spark: SparkSession, sf_dir: str):
        self.spark = spark
        self.rules = RuleSet(spark, load_rules(read_table(spark, sf_dir, "rule_files")))
        self.registry = read_table(spark, sf_dir, "id_registry")
        self.cache = cache_latest(load_validation_cache(read_table(spark, sf_dir, "cache_lines")))
        self.prefixes = load_doi_prefixes(read_table(spark, sf_dir, "prefix_lines"))
        self.stop_list = read_table(spark, sf_dir, "stop_list")


def citation_verdicts(spark: SparkSession, sf_dir: str, parsed: DataFrame | None = None,
                      inputs: CitationInputs | None = None) -> DataFrame:
    inputs = inputs or CitationInputs(spark, sf_dir)
    parsed = parsed if parsed is not None else parsed_articles(spark, sf_dir)
    return validated_article_candidates(parsed, inputs.rules, inputs.registry, inputs.cache, inputs.prefixes)


def accepted_mentions(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("status") == "accepted").select(*MENTION_COLUMNS)


def citations_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """article_database_citations as a lazy DataFrame (no files written)."""
    inputs = CitationInputs(spark, sf_dir)
    mentions = accepted_mentions(citation_verdicts(spark, sf_dir, inputs=inputs))
    return citation_links(filter_blacklist(mentions, inputs.stop_list))


def run_article_citations(spark: SparkSession, xml_files: DataFrame | None, inputs: CitationInputs,
                          out_dir: str, records: DataFrame | None = None) -> dict[str, str]:
    """The citation job: writes parsed records, rejects, zones, candidates, mentions and links.

    Input is either a table of dump files (``xml_files``) or records already
    cut from files on storage (``records``, see ``read_xml_records_from_files``).
    Links are written partitioned by db.  Returns the output paths.
    """
    paths = {k: os.path.join(out_dir, k) for k in
             ("parsed", "rejects", "zones", "candidates", "mentions", "citations")}
    recs = records if records is not None else read_xml_records(xml_files, default_partitions(spark))
    parse_articles(recs).write.mode("overwrite").parquet(paths["parsed"])
    parsed = spark.read.parquet(paths["parsed"])
    (parsed.where(~F.col("ok")).select("path", "record_no", "article_id", "error")
     .write.mode("overwrite").parquet(paths["rejects"]))
    from litmine.operators.zones import extract_zones
    extract_zones(parsed).write.mode("overwrite").parquet(paths["zones"])
    verdicts = validated_article_candidates(parsed, inputs.rules, inputs.registry, inputs.cache,
                                            inputs.prefixes)
    (verdicts.select("article_id", "path", "record_no", "zone_no", "begin", "end", "surface", "rule_no", "db",
                     "method", "domain", "section", "norm_id", "status", "reason")
     .write.mode("overwrite").parquet(paths["candidates"]))
    cands = spark.read.parquet(paths["candidates"])
    mentions = filter_blacklist(cands.where(F.col("status") == "accepted").select(*MENTION_COLUMNS),
                                inputs.stop_list)
    mentions.write.mode("overwrite").parquet(paths["mentions"])
    (citation_links(spark.read.parquet(paths["mentions"]))
     .write.mode("overwrite").partitionBy("db").parquet(paths["citations"]))
    return paths


def article_database_citations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the citation job into a fresh folder under the shared folder; return the links."""
    out = new_run_dir(spark, "article_citations")
    paths = run_article_citations(spark, read_table(spark, sf_dir, "xml_files"), CitationInputs(spark, sf_dir), out)
    return spark.read.parquet(paths["citations"]).select(*CITATION_COLUMNS)
