"""Named article-side queries: records, zones, candidates and citation reports.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame over the
whole input tables in that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litmine.functions.ids import doi_prefix, lookup_url
from litmine.operators import zones as Z
from litmine.operators.candidates import RuleSet
from litmine.operators.validate import apply_edits
from litmine.plans.citations import (
    CitationInputs, accepted_mentions, article_database_citations, candidates_by_record,
    citation_links, citation_verdicts, citations_frame, default_partitions, filter_blacklist, latest_candidates,
    latest_records, parsed_articles, records, only_latest, validated_candidates,
)
from litmine.plans.grants import grant_mentions
from litmine.session import checkpointed, new_run_dir, read_table
from litmine.sources.rules import load_rules
from litmine.sources.xml_records import DOI_ID_PATTERN, first_match


# Records and zones -----------------------------------------------------------

def q_read_xml_records(spark: SparkSession, d: str) -> DataFrame:
    """One row per article record of every dump file."""
    return records(spark, d).select("path", "record_no", "xml", "article_id", "n_chars")


def q_drop_malformed(spark: SparkSession, d: str) -> DataFrame:
    """Every record once: kept or rejected with the parser's message; rejects are also written."""
    parsed = parsed_articles(spark, d)
    out = new_run_dir(spark, "drop_malformed")
    Z.drop_malformed(parsed).write.parquet(os.path.join(out, "verdicts"))
    verdicts = spark.read.parquet(os.path.join(out, "verdicts"))
    (verdicts.where(~F.col("ok")).select("path", "record_no", "error")
     .write.parquet(os.path.join(out, "rejects")))
    return verdicts


def q_extract_zones(spark: SparkSession, d: str) -> DataFrame:
    return Z.extract_zones(parsed_articles(spark, d))


def q_funding_zones(spark: SparkSession, d: str) -> DataFrame:
    return Z.funding_zones(Z.extract_zones(parsed_articles(spark, d)))


def q_mark_zones(spark: SparkSession, d: str) -> DataFrame:
    return Z.mark_zones(parsed_articles(spark, d, want_marked=True))


def q_article_text(spark: SparkSession, d: str) -> DataFrame:
    """Zone texts joined in order (separator empty, nested zones counted)."""
    return Z.article_text_from_parsed(parsed_articles(spark, d), sep="", nested=True)


def q_zone_kind_stats(spark: SparkSession, d: str) -> DataFrame:
    z = Z.extract_zones(parsed_articles(spark, d))
    return z.groupBy("kind").agg(
        F.count("*").alias("zones"),
        F.count_distinct("path", "record_no").alias("records"),
        F.sum(F.length("text")).cast("long").alias("chars"),
        F.max(F.length("text")).cast("int").alias("max_chars"),
        F.count_if("is_funding").alias("funding_zones"))


def q_approx_zone_length_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Median, 90th and 99th percentile of zone length per kind (streaming quantile sketch)."""
    z = Z.extract_zones(parsed_articles(spark, d)).select("kind", F.length("text").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], 10000)
    return z.groupBy("kind").agg(F.count("*").alias("zones"), q.alias("q")).select(
        "kind", "zones", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"))


def q_zone_nesting_depth(spark: SparkSession, d: str) -> DataFrame:
    """Depth, outermost zone and ancestor chain of each zone.

    The chain is resolved inside each record's zone array (zones only nest
    within a record), so there is no iterative self-join.
    """
    parsed = parsed_articles(spark, d).where("ok")
    # Zones are in start-tag order, so a parent always precedes its children:
    # one left fold builds every zone's ancestor list from its parent's.
    init = F.array().cast("array<array<int>>")
    chains = F.aggregate("zones", init, lambda acc, z: F.array_append(acc, F.when(
        z["parent_zone_no"].isNull(), F.array().cast("array<int>")).otherwise(
        F.concat(F.array(z["parent_zone_no"]), F.element_at(acc, z["parent_zone_no"] + 1)))))
    rows = parsed.select("path", "record_no", F.posexplode(chains).alias("zone_no", "anc"))
    return rows.select(
        "path", "record_no", F.col("zone_no").cast("int").alias("zone_no"),
        F.size("anc").cast("int").alias("depth"),
        F.coalesce(F.try_element_at("anc", F.lit(-1)), F.col("zone_no")).cast("int").alias("root_zone_no"),
        F.col("anc").alias("ancestors"))


def q_split_sections(spark: SparkSession, d: str) -> DataFrame:
    """Label zones Title, Abstract, Introduction, Method, Result or Discussion."""
    z = Z.explode_zones(parsed_articles(spark, d))
    title = F.lower(F.col("sec_title"))
    by_heading = (F.when(title.contains("intro"), "Introduction")
                  .when(title.contains("method") | title.contains("material"), "Method")
                  .when(title.contains("result"), "Result")
                  .when(title.contains("discussion") | title.contains("conclusion"), "Discussion"))
    label = (F.when(F.col("kind") == "article_title", "Title")
             .when(F.col("kind").isin("abstract_heading", "abstract_paragraph"), "Abstract")
             .otherwise(by_heading))
    return z.select("path", "record_no", "zone_no", label.alias("label"))


def q_dedupe_articles(spark: SparkSession, d: str) -> DataFrame:
    """One current record per article: the greatest (path, record_no) among well-formed ones."""
    recs = records(spark, d)
    verdicts = Z.drop_malformed(Z.parse_articles(recs))
    good = verdicts.where(F.col("ok") & F.col("article_id").isNotNull())
    best = good.groupBy("article_id").agg(F.max(F.struct("path", "record_no")).alias("k"),
                                          F.count("*").alias("copies"))
    keys = best.select("article_id", "k.path", "k.record_no", "copies")
    # Joined on the partitioning key of the records, so the record text is not moved again.
    out = recs.drop("article_id").join(keys, ["path", "record_no"]).select(
        "article_id", "path", "record_no", "xml", "copies")
    run = new_run_dir(spark, "dedupe_articles")
    out.write.parquet(run)
    return spark.read.parquet(run)


def q_duplicate_article_records(spark: SparkSession, d: str) -> DataFrame:
    """Articles delivered more than once; exact repeats tell apart by a text hash."""
    recs = records(spark, d).where(F.col("article_id").isNotNull())
    return (recs.select("article_id", "path", "record_no", F.sha2("xml", 256).alias("h"))
            .groupBy("article_id")
            .agg(F.count("*").alias("records"), F.count_distinct("h").alias("distinct_texts"),
                 F.count_distinct("path").alias("files"),
                 F.max(F.struct("path", "record_no")).alias("last"))
            .where("records >= 2")
            .select("article_id", "records", "distinct_texts", "files",
                    F.col("last.path").alias("last_path"), F.col("last.record_no").alias("last_record_no")))


# Candidates ------------------------------------------------------------------

def _ruleset(spark: SparkSession, d: str) -> RuleSet:
    return RuleSet(spark, load_rules(read_table(spark, d, "rule_files")))


KEYS = ["path", "record_no", "article_id", "zone_no"]


def _annotated(spark: SparkSession, d: str, rs: RuleSet, keep_raw: bool = False) -> DataFrame:
    zones = Z.explode_zones(parsed_articles(spark, d)).select(*KEYS, "kind", "is_funding", "text")
    return rs.annotate(zones, keep_raw=keep_raw)


def q_load_rules(spark: SparkSession, d: str) -> DataFrame:
    return load_rules(read_table(spark, d, "rule_files")).select(
        "rule_no", "path", "action", "pattern", "db", "method", "domain", "cue", "wsize", "excluded_section")


def q_extract_candidates(spark: SparkSession, d: str) -> DataFrame:
    rs = _ruleset(spark, d)
    return rs.candidates(_annotated(spark, d, rs), KEYS)


def q_apply_masks(spark: SparkSession, d: str) -> DataFrame:
    rs = _ruleset(spark, d)
    return rs.mask_spans(_annotated(spark, d, rs), ["path", "record_no", "zone_no"])


def q_resolve_overlaps(spark: SparkSession, d: str) -> DataFrame:
    rs = _ruleset(spark, d)
    m = F.col("m")
    kept = _annotated(spark, d, rs).select("path", "record_no", "zone_no", F.explode("kept").alias("m"))
    return kept.select("path", "record_no", "zone_no", m.begin.alias("begin"), m.end.alias("end"),
                       m.rule_no.alias("rule_no"),
                       F.when(rs.is_tag(m.rule_no), "tag").otherwise("mask").alias("action"))


def q_render_candidates(spark: SparkSession, d: str) -> DataFrame:
    rs = _ruleset(spark, d)
    ann = _annotated(spark, d, rs)
    return ann.select("path", "record_no", "zone_no", rs.rendered(ann).alias("markup"))


def q_tag_article_candidates(spark: SparkSession, d: str) -> DataFrame:
    """Tagger job: rules table, candidates and zone markup of each article's last record."""
    rs = _ruleset(spark, d)
    run = new_run_dir(spark, "tag_article_candidates")
    recs = records(spark, d)
    Z.parse_articles(recs).write.parquet(os.path.join(run, "parsed"))
    parsed = spark.read.parquet(os.path.join(run, "parsed"))
    parsed.where(~F.col("ok")).select("path", "record_no", "article_id", "error").write.parquet(
        os.path.join(run, "rejects"))
    load_rules(read_table(spark, d, "rule_files")).write.parquet(os.path.join(run, "rules"))
    zones = Z.explode_zones(parsed).select(*KEYS, "text")
    zones = only_latest(zones, parsed)
    ann = rs.annotate(zones)
    ann.select("article_id", "zone_no", rs.rendered(ann).alias("markup")).write.parquet(
        os.path.join(run, "zone_markup"))
    rs.candidates(ann, KEYS).drop("path", "record_no").write.parquet(os.path.join(run, "candidates"))
    return spark.read.parquet(os.path.join(run, "candidates"))


def q_rule_hit_counts(spark: SparkSession, d: str) -> DataFrame:
    """Raw matches, kept matches and accepted mentions per rule, zero counts included."""
    rs = _ruleset(spark, d)
    ann = _annotated(spark, d, rs, keep_raw=True)
    raw = rs.raw_counts(ann)
    kept = ann.select(F.explode("kept").alias("m")).groupBy(F.col("m.rule_no").alias("rule_no")).agg(
        F.count("*").alias("kept"))
    inputs = CitationInputs(spark, d)
    inputs.rules = rs
    accepted = (citation_verdicts(spark, d, inputs=inputs).where(F.col("status") == "accepted")
                .groupBy("rule_no").agg(F.count("*").alias("accepted")))
    rules = rs.table.select("rule_no", "action", "db")
    return (rules.join(raw, "rule_no", "left").join(kept, "rule_no", "left").join(accepted, "rule_no", "left")
            .select("rule_no", "action", "db",
                    F.coalesce("raw", F.lit(0)).cast("long").alias("raw"),
                    F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
                    F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted")))


def q_funding_grant_mentions(spark: SparkSession, d: str) -> DataFrame:
    """Grant numbers in funding zones of every record, accepted when their cue precedes them within the window."""
    zones = Z.explode_zones(parsed_articles(spark, d)).where("is_funding")
    return grant_mentions(zones, _ruleset(spark, d)).select(
        "path", "record_no", "article_id", "zone_no", "begin", "surface", "rule_no", "status")


def q_reference_doi_prefixes(spark: SparkSession, d: str) -> DataFrame:
    """DOI prefixes found in reference lists, article titles and article-id elements."""
    rs = _ruleset(spark, d)
    recs = records(spark, d)
    parsed = checkpointed(Z.parse_articles(recs))
    latest = latest_records(parsed)
    zones = (Z.explode_zones(parsed).where(F.col("kind").isin("reference", "article_title"))
             .select(*KEYS, "text").join(latest, ["article_id", "path", "record_no"], "left_semi"))
    dois = rs.candidates(rs.annotate(zones), KEYS).where(F.col("db") == "doi").select(
        "article_id", F.lower("surface").alias("doi"))
    id_dois = (recs.join(latest, ["article_id", "path", "record_no"], "left_semi")
               .select("article_id", F.lower(first_match(F.col("xml"), DOI_ID_PATTERN)).alias("doi"))
               .where(F.col("doi").isNotNull()))
    allx = dois.unionByName(id_dois)
    return (allx.withColumn("prefix", doi_prefix("doi")).groupBy("prefix")
            .agg(F.count("*").alias("dois"), F.count_distinct("doi").alias("distinct_dois"),
                 F.count_distinct("article_id").alias("articles")))


# Citations -------------------------------------------------------------------

def q_article_database_citations(spark: SparkSession, d: str) -> DataFrame:
    return article_database_citations(spark, d)


def q_db_citation_counts(spark: SparkSession, d: str) -> DataFrame:
    c = citations_frame(spark, d)
    return c.groupBy("db").agg(F.sum("mentions").cast("long").alias("mentions"),
                               F.count_distinct("norm_id").alias("records"),
                               F.count_distinct("article_id").alias("articles"))


TOP_K = 10
TOP_K_SALT_BUCKETS = 64


def q_top_cited_records(spark: SparkSession, d: str) -> DataFrame:
    """Ten most cited records per db (a top-k report: the limit is the feature).

    Two-stage top-k: the best ten per (db, hash bucket of the record) first,
    then per db over at most buckets x 10 rows, so one dominant database is
    still ranked by many tasks.
    """
    per_rec = citations_frame(spark, d).groupBy("db", "norm_id").agg(
        F.count_distinct("article_id").alias("articles"), F.sum("mentions").cast("long").alias("mentions"))
    order = [F.desc("articles"), F.desc("mentions"), F.asc("norm_id")]
    salted = per_rec.withColumn("_b", F.abs(F.xxhash64("norm_id")) % TOP_K_SALT_BUCKETS)
    stage1 = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("db", "_b").orderBy(*order)))
              .where(F.col("_r") <= TOP_K))
    return (stage1.withColumn("rank", F.row_number().over(Window.partitionBy("db").orderBy(*order)))
            .where(F.col("rank") <= TOP_K)
            .select("db", F.col("rank").cast("int").alias("rank"), "norm_id", "articles", "mentions"))


def q_record_cooccurrence(spark: SparkSession, d: str) -> DataFrame:
    """Record pairs cited together by at least two articles.

    A record cited by a single article cannot be in such a pair, so those are
    dropped first; pairs are then formed within each article over the
    remaining records and counted with a partial aggregation.
    """
    c = citations_frame(spark, d).select("article_id", "db", "norm_id").distinct()
    shared = c.groupBy("db", "norm_id").agg(F.count("*").alias("n")).where("n >= 2").drop("n")
    c = c.join(shared, ["db", "norm_id"], "left_semi")
    a = c.select("article_id", F.col("db").alias("db_a"), F.col("norm_id").alias("id_a"))
    b = c.select("article_id", F.col("db").alias("db_b"), F.col("norm_id").alias("id_b"))
    pairs = a.join(b, "article_id").where(F.struct("db_a", "id_a") < F.struct("db_b", "id_b"))
    return (pairs.groupBy("db_a", "id_a", "db_b", "id_b").agg(F.count("*").alias("articles"))
            .where("articles >= 2"))


def q_article_citation_profile(spark: SparkSession, d: str) -> DataFrame:
    c = citations_frame(spark, d)
    return c.groupBy("article_id").agg(
        F.array_sort(F.collect_set("db")).alias("dbs"),
        F.count("*").alias("records"),
        F.sum("mentions").cast("long").alias("mentions"))


def q_mentions_by_section(spark: SparkSession, d: str) -> DataFrame:
    """Candidate and accepted counts by zone kind, validation section and db; nested text counts in each of its zones."""
    inputs = CitationInputs(spark, d)
    rows = candidates_by_record(parsed_articles(spark, d), inputs.rules, nested=True)
    v = validated_candidates(latest_candidates(rows), inputs.registry, inputs.cache, inputs.prefixes)
    return v.groupBy("kind", "section", "db").agg(
        F.count("*").alias("candidates"), F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_distinct("article_id").alias("articles"))


def q_filter_blacklist(spark: SparkSession, d: str) -> DataFrame:
    inputs = CitationInputs(spark, d)
    return filter_blacklist(accepted_mentions(citation_verdicts(spark, d, inputs=inputs)), inputs.stop_list)


def q_link_annotations(spark: SparkSession, d: str) -> DataFrame:
    """Citations with their AccNumber entity (``db:norm_id``, case-insensitive) and lookup URL."""
    inputs = CitationInputs(spark, d)
    verdicts = citation_verdicts(spark, d, inputs=inputs)
    mentions = filter_blacklist(verdicts.where(F.col("status") == "accepted"), inputs.stop_list)
    links = citation_links(mentions.select("article_id", "zone_no", "begin", "db", "surface", "norm_id"))
    domains = mentions.groupBy("db", "norm_id").agg(F.max("domain").alias("domain"))
    ents = (read_table(spark, d, "entity_names").where(F.col("entity_type") == "AccNumber")
            .groupBy(F.lower("entity_id").alias("key")).agg(F.min("entity_id").alias("entity_id")))
    out = (links.join(domains, ["db", "norm_id"], "left")
           .join(ents, F.lower(F.concat_ws(":", "db", "norm_id")) == F.col("key"), "left"))
    return out.select("article_id", "db", "norm_id", "entity_id",
                      F.col("entity_id").isNotNull().alias("exists"),
                      lookup_url(F.col("domain"), F.col("norm_id")).alias("uri"))


def q_upsert_article_mentions(spark: SparkSession, d: str) -> DataFrame:
    """Apply dump files in path order to a citation table, replacing re-sent articles whole.

    Each file is a load: its citations are those of its well-formed records (the last record per article within the load).
    The files come in two deliveries, each of which rewrites the buckets of its articles once.
    """
    from litmine.plans.merge import citation_table, upsert_by_article
    files = read_table(spark, d, "xml_files")
    paths = [r["path"] for r in files.select("path").orderBy("path").collect()]
    inputs = CitationInputs(spark, d)
    target = citation_table(spark, new_run_dir(spark, "upsert_article_mentions"), buckets=default_partitions(spark))
    half = len(paths) // 2
    # The last load is applied twice: re-running a load must not change the table.
    for delivery in (paths[:half], paths[half:], paths[-1:]):
        if delivery:
            upsert_by_article(files.where(F.col("path").between(delivery[0], delivery[-1])), inputs, target)
    return target.rows()


def q_near_duplicate_articles(spark: SparkSession, d: str) -> DataFrame:
    from litmine.operators.near_duplicates import near_duplicate_pairs
    texts = Z.article_text_from_parsed(parsed_articles(spark, d), sep="", nested=False)
    return near_duplicate_pairs(texts)


def q_apply_annotator(spark: SparkSession, d: str) -> DataFrame:
    from litmine.operators.udf import apply_annotator, wrap_digit_runs
    zones = Z.extract_zones(parsed_articles(spark, d)).select("path", "record_no", "zone_no", "text")
    return apply_annotator(zones, "text", wrap_digit_runs).select(
        "path", "record_no", "zone_no", "annotated", "error")


def q_validated_zone_markup(spark: SparkSession, d: str) -> DataFrame:
    """Each top-level zone of an article's last record with its accepted citations tagged.

    Accepted candidates become ``<z:acc db="DB" ids="SURFACE">SURFACE</z:acc>``
    (after the stop list); everything else stays plain zone text.  Edits are
    gathered per zone (small rows) and joined to the zone texts.
    """
    inputs = CitationInputs(spark, d)
    # Both the verdicts and the zone texts come from the parse: write it once.
    parsed = checkpointed(parsed_articles(spark, d))
    verdicts = citation_verdicts(spark, d, parsed=parsed, inputs=inputs)
    accepted = filter_blacklist(verdicts.where(F.col("status") == "accepted"), inputs.stop_list)
    edits = (accepted.select("path", "record_no", "zone_no", F.struct(
        F.col("begin").alias("m_start"), F.col("end").alias("m_end"),
        F.format_string('<z:acc db="%s" ids="%s">%s</z:acc>', "db", "surface", "surface").alias("repl")).alias("e"))
        .groupBy("path", "record_no", "zone_no").agg(F.array_sort(F.collect_list("e")).alias("edits")))
    zones = only_latest(Z.explode_zones(parsed).where(F.col("parent_zone_no").isNull())
                        .select("path", "record_no", "article_id", "zone_no", "text"), parsed)
    out = zones.join(edits, ["path", "record_no", "zone_no"], "left")
    return out.select("path", "record_no", "article_id", "zone_no",
                      apply_edits(F.col("text"), F.coalesce("edits", F.array())).alias("markup"))
