"""Named queries over tagged documents: reading, scopes, filters, lookups, verdicts.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litmine.functions.ids import doi_prefix, lookup_url, normalize_id
from litmine.operators.udf import SnapshotResolver, apply_resolver
from litmine.operators.validate import (
    add_lookups, decide, in_valid_section, online_check, render_markup, tagged_candidates_with_cues,
)
from litmine.session import broadcast_if_small, new_run_dir, read_table
from litmine.sources.lookups import (
    cache_latest, load_doi_prefixes, load_validation_cache, registry_domains, registry_keys,
)
from litmine.sources.tagged import (
    CANDIDATE_ELEMENT, READ_TAGGED_COLUMNS, candidate_rows, latest_versions, parse_tagged, scope_rows, with_doc_uid, with_key_uid,
)

SAMPLE_PER_DB = 20
SAMPLE_SALT_BUCKETS = 64


class Lookups:
    def __init__(self, spark: SparkSession, d: str):
        self.registry = read_table(spark, d, "id_registry")
        self.cache = cache_latest(load_validation_cache(read_table(spark, d, "cache_lines")))
        self.prefixes = load_doi_prefixes(read_table(spark, d, "prefix_lines"))


def all_rows(spark: SparkSession, d: str, keep_markup: bool = False) -> DataFrame:
    """Every tagged_docs row (versions and repeats) parsed on its own."""
    return parse_tagged(with_doc_uid(read_table(spark, d, "tagged_docs")), keep_markup)


def latest_rows(spark: SparkSession, d: str, keep_markup: bool = False) -> DataFrame:
    """The latest version of each doc_key, parsed (doc_key identifies a row)."""
    return parse_tagged(with_key_uid(latest_versions(read_table(spark, d, "tagged_docs"))), keep_markup, spread_input=False)


def verdicts_of(parsed: DataFrame, lk: Lookups, key: str = "doc_uid", on_unavailable: str = "unresolved") -> DataFrame:
    """Verdicts of parsed rows; ``key`` is doc_uid for every row, doc_key for latest versions."""
    cands = add_lookups(tagged_candidates_with_cues(parsed), lk.registry, lk.cache, lk.prefixes)
    return decide(cands, [key], "scope_no", "scope_begin", on_unavailable)


def _nonempty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


# Reading and scopes ------------------------------------------------------------

def q_read_tagged_markup(spark: SparkSession, d: str) -> DataFrame:
    return candidate_rows(all_rows(spark, d)).select(*READ_TAGGED_COLUMNS)


def q_assign_scopes(spark: SparkSession, d: str) -> DataFrame:
    return scope_rows(all_rows(spark, d)).select(
        "doc_key", "received_at", "scope_no", "section", "first_sent_no", "n_sents", "text")


def q_context_filter(spark: SparkSession, d: str) -> DataFrame:
    c = tagged_candidates_with_cues(all_rows(spark, d))
    return (c.where(F.col("sent_no").isNotNull() & F.col("wsize").isNotNull())
            .select("doc_key", "received_at", "cand_no", "scope_no", "wsize",
                    F.coalesce("cue_hit", F.lit(False)).alias("cue")))


def q_section_filter(spark: SparkSession, d: str) -> DataFrame:
    c = candidate_rows(all_rows(spark, d))
    return (c.where(F.col("section").isNotNull() & F.col("excluded_section").isNotNull())
            .select("doc_key", "received_at", "cand_no", "section", "excluded_section",
                    in_valid_section(F.col("section"), F.col("excluded_section")).alias("in_valid_section")))


# Verdicts ----------------------------------------------------------------------

def q_validate_mentions(spark: SparkSession, d: str) -> DataFrame:
    v = verdicts_of(all_rows(spark, d), Lookups(spark, d))
    return v.select("doc_key", "received_at", "cand_no", "db", "surface", "norm_id", "status", "reason")


def run_validator(spark: SparkSession, tagged_docs: DataFrame, lk: Lookups, out_dir: str, element: str = CANDIDATE_ELEMENT,
                  on_unavailable: str = "unresolved") -> dict[str, str]:
    """The validator job: latest version per document, verdicts, mention table and validated markup.

    ``element`` names the candidates' element.  Identifiers whose registry can't be asked stay unresolved, or count as
    registered when ``on_unavailable`` is ``accept``.
    """
    paths = {k: os.path.join(out_dir, k) for k in ("parsed", "mentions", "markup")}
    docs = with_key_uid(latest_versions(tagged_docs))
    parse_tagged(docs, keep_markup=True, element=element, spread_input=False).write.parquet(paths["parsed"])
    parsed = spark.read.parquet(paths["parsed"])
    v = verdicts_of(parsed.drop("markup"), lk, key="doc_key", on_unavailable=on_unavailable)
    (v.select("doc_uid", "doc_key", "cand_no", "db", "surface", "norm_id", "section", "status", "reason",
              "domain", "m_start", "m_end")
     .write.parquet(paths["mentions"]))
    mentions = spark.read.parquet(paths["mentions"])
    render_markup(parsed.select("doc_uid", "doc_key", "received_at", "markup"), mentions, tag=element,
                  key="doc_key").write.parquet(paths["markup"])
    return paths


def q_validate_tagged_documents(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "validate_tagged_documents")
    paths = run_validator(spark, read_table(spark, d, "tagged_docs"), Lookups(spark, d), run)
    return spark.read.parquet(paths["mentions"]).select(
        "doc_key", "cand_no", "db", "surface", "norm_id", "section", "status")


def latest_verdicts(spark: SparkSession, d: str) -> DataFrame:
    return verdicts_of(latest_rows(spark, d), Lookups(spark, d), key="doc_key")


def q_render_validated(spark: SparkSession, d: str) -> DataFrame:
    """Every tagged row rewritten with its verdicts.

    Ids are assigned right after the scan, so the markup side needs no parse:
    the documents are scanned again with the same ids and joined to their edits.
    """
    docs = with_doc_uid(read_table(spark, d, "tagged_docs"))
    v = verdicts_of(parse_tagged(docs), Lookups(spark, d))
    return render_markup(docs.select("doc_uid", "doc_key", "received_at", "markup"), v).select(
        "doc_key", "received_at", "markup_out")


def q_validation_outcomes(spark: SparkSession, d: str) -> DataFrame:
    return latest_verdicts(spark, d).groupBy("db", "status", "reason").agg(
        F.count("*").alias("mentions"), F.count_distinct("doc_key").alias("documents"))


def q_same_db_carry(spark: SparkSession, d: str) -> DataFrame:
    v = verdicts_of(all_rows(spark, d), Lookups(spark, d))
    return v.where(F.col("scope_no").isNotNull()).select(
        "doc_key", "received_at", "cand_no", "scope_no", "db", "carry")


# Lookups -----------------------------------------------------------------------

def _cands_with_ids(spark: SparkSession, d: str) -> DataFrame:
    c = candidate_rows(all_rows(spark, d)).where(_nonempty("surface"))
    return c.withColumn("norm_id", normalize_id("db", "surface"))


def q_cache_lookup(spark: SparkSession, d: str) -> DataFrame:
    c = _cands_with_ids(spark, d)
    cache = cache_latest(load_validation_cache(read_table(spark, d, "cache_lines"))).where("is_valid").select(
        "domain", F.col("accno").alias("norm_id"), F.lit(True).alias("cached"))
    return c.join(cache, ["domain", "norm_id"], "left").select(
        "doc_key", "received_at", "cand_no", "domain", "norm_id", F.coalesce("cached", F.lit(False)).alias("cached"))


def _registry_flags(spark: SparkSession, d: str, c: DataFrame) -> DataFrame:
    reg = read_table(spark, d, "id_registry")
    keys = registry_keys(reg).select("domain", F.col("reg_id").alias("norm_id"), F.lit(True).alias("reg_hit"))
    doms = broadcast_if_small(registry_domains(reg).withColumn("reg_known", F.lit(True)), 100_000)
    out = c.join(doms, "domain", "left").join(keys, ["domain", "norm_id"], "left")
    online = F.when(F.col("reg_known").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce("reg_hit", F.lit(False)))
    return out.withColumn("online", online)


def _online_cands(spark: SparkSession, d: str) -> DataFrame:
    return _cands_with_ids(spark, d).where(~F.col("db").eqNullSafe("doi") & _nonempty("domain"))


def q_registry_lookup(spark: SparkSession, d: str) -> DataFrame:
    return _registry_flags(spark, d, _online_cands(spark, d)).select(
        "doc_key", "received_at", "cand_no", "domain", "norm_id", "online")


def q_registry_gaps(spark: SparkSession, d: str) -> DataFrame:
    c = _registry_flags(spark, d, _cands_with_ids(spark, d).where(~F.col("db").eqNullSafe("doi")))
    return (c.where(F.col("online") == F.lit(False)).groupBy("domain", "norm_id")
            .agg(F.count("*").alias("candidates"), F.count_distinct("doc_key").alias("documents")))


def q_lookup_coverage(spark: SparkSession, d: str) -> DataFrame:
    c = _registry_flags(spark, d, _online_cands(spark, d))
    cache = cache_latest(load_validation_cache(read_table(spark, d, "cache_lines"))).select(
        "domain", F.col("accno").alias("norm_id"), F.lit(True).alias("in_cache"), F.col("is_valid").alias("cv"))
    c = c.join(cache, ["domain", "norm_id"], "left")
    in_cache = F.coalesce("in_cache", F.lit(False))
    in_reg = F.coalesce(F.col("online"), F.lit(False))
    return c.groupBy("domain").agg(
        F.count("*").alias("candidates"), F.count_if(in_cache).alias("in_cache"),
        F.count_if(in_cache & F.coalesce("cv", F.lit(False))).alias("cache_valid"),
        F.count_if(in_reg).alias("in_registry"), F.count_if(in_cache & in_reg).alias("both"),
        F.count_if(~in_cache & ~in_reg).alias("neither"))


def _doi_cands(spark: SparkSession, d: str) -> DataFrame:
    c = _cands_with_ids(spark, d).where(F.col("db") == "doi")
    return c.withColumn("prefix", doi_prefix("norm_id"))


def q_doi_blacklist_filter(spark: SparkSession, d: str) -> DataFrame:
    bl = broadcast_if_small(load_doi_prefixes(read_table(spark, d, "prefix_lines")).select("prefix").distinct(),
                            100_000)
    return _doi_cands(spark, d).join(bl, "prefix", "left_anti").select(
        "doc_key", "received_at", "cand_no", "surface", "prefix")


def q_doi_validate(spark: SparkSession, d: str) -> DataFrame:
    lk = Lookups(spark, d)
    c = add_lookups(_doi_cands(spark, d).drop("prefix"), lk.registry, None, lk.prefixes)
    status, reason = online_check()
    online = F.when(status == "pass", True).when(status == "fail", False)
    return c.select("doc_key", "received_at", "cand_no", "norm_id", online.alias("online"), reason.alias("reason"))


def q_resolver_work_keys(spark: SparkSession, d: str) -> DataFrame:
    """Registry keys online validation must really look up, after the cheap checks.

    A candidate needs its key when its method is ``online``, or its cue is
    found, or an earlier candidate of the same db in its scope has a cue or is
    ``online`` (it could seed carry).
    """
    c = tagged_candidates_with_cues(all_rows(spark, d))
    opener = F.coalesce(F.col("cue_hit"), F.lit(False)) | (F.col("method") == "online")
    c = c.withColumn("_open", opener)
    first = (c.where("_open AND scope_no IS NOT NULL").groupBy("doc_uid", "scope_no", "db")
             .agg(F.min("scope_begin").alias("_first_open")))
    c = c.join(first, ["doc_uid", "scope_no", "db"], "left")
    keep = (F.col("method").isin("online", "onlineWithContext") & ~F.col("db").eqNullSafe("doi") & _nonempty("domain")
            & _nonempty("surface") & F.col("wsize").isNotNull() & F.col("sent_no").isNotNull()
            & F.col("section").isNotNull() & F.col("excluded_section").isNotNull()
            & in_valid_section(F.col("section"), F.col("excluded_section")))
    needs = ((F.col("method") == "online") | F.coalesce(F.col("cue_hit"), F.lit(False))
             | F.coalesce(F.col("_first_open") < F.col("scope_begin"), F.lit(False)))
    return (c.where(keep & needs).groupBy("domain", "norm_id")
            .agg(F.count("*").alias("candidates"), F.count_distinct("doc_key").alias("documents")))


def q_apply_resolver(spark: SparkSession, d: str) -> DataFrame:
    """Resolve candidate keys with a resolver over the registry snapshot (``project`` unavailable)."""
    c = _online_cands(spark, d)
    registry = registry_keys(read_table(spark, d, "id_registry"))
    return apply_resolver(c, SnapshotResolver(frozenset({"project"})), registry=registry).select("doc_key", "received_at", "cand_no", "domain", "norm_id", "online")


def q_lookup_url(spark: SparkSession, d: str) -> DataFrame:
    v = latest_verdicts(spark, d).where((F.col("status") == "accepted") & _nonempty("domain"))
    return v.select("domain", "norm_id").distinct().select(
        "domain", "norm_id", lookup_url(F.col("domain"), F.col("norm_id")).alias("url"))


# Sketches and samples ------------------------------------------------------------

def q_approx_distinct_ids(spark: SparkSession, d: str) -> DataFrame:
    """Candidates per db and an estimate of distinct normalised ids.

    One HyperLogLog sketch with 2**15 registers per db (0.6% standard error; small sets are counted exactly).
    """
    ids = F.hll_sketch_estimate(F.hll_sketch_agg("norm_id", F.lit(15)))
    return _cands_with_ids(spark, d).groupBy("db").agg(F.count("*").alias("candidates"), ids.cast("double").alias("approx_ids"))


def q_heavy_hitter_records(spark: SparkSession, d: str) -> DataFrame:
    return heavy_hitters(latest_verdicts(spark, d).where(F.col("status") == "accepted"), ["db", "norm_id"])


def heavy_hitters(rows: DataFrame, keys: list[str], percent: float = 1.0) -> DataFrame:
    """``keys`` that hold at least ``percent`` of all rows, with ``approx_mentions``, in one pass.

    Every task keeps a frequent-items sketch of fixed size, and sketches are merged.  A count is off by at most a fiftieth of
    the wanted share; keys may be reported that fall short of it by as much.
    """
    most = math.ceil(100 / percent)
    items = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    sketch = rows.select(items.alias("item")).agg(F.expr(f"approx_top_k(item, {2 * most}, {100 * most})").alias("top"), F.count("*").alias("n"))
    found = sketch.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= F.lit(0.0098 * percent) * F.col("n"))
    kinds = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return found.select(F.from_json("t.item", kinds).alias("k"), F.col("t.count").alias("approx_mentions")).select("k.*", "approx_mentions")


def q_curation_sample(spark: SparkSession, d: str) -> DataFrame:
    """The 20 accepted candidates with the smallest SHA-256 of ``doc_key|cand_no`` per db.

    Two-stage top-k: first within (db, salt) buckets, then per db over at most
    buckets x 20 rows, so a db holding most mentions is still spread out.
    """
    v = latest_verdicts(spark, d).where(F.col("status") == "accepted")
    h = F.sha2(F.concat_ws("|", F.col("doc_key"), F.col("cand_no").cast("string")), 256)
    v = v.select("db", "doc_key", "cand_no", "surface", "norm_id", "section", h.alias("h"))
    salted = v.withColumn("_salt", F.abs(F.xxhash64("h")) % SAMPLE_SALT_BUCKETS)
    w1 = Window.partitionBy("db", "_salt").orderBy("h")
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= SAMPLE_PER_DB)
    w2 = Window.partitionBy("db").orderBy("h")
    return (stage1.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= SAMPLE_PER_DB)
            .select("db", "doc_key", "cand_no", "surface", "norm_id", "section", "h"))
