"""Validation of identifier candidates: cues, sections, lookups, carry and verdicts.

Each candidate has a validation method:

=====================  =============================================
method                 passes when
=====================  =============================================
``noval``              always
``contextOnly``        carry or cue
``cachedWithContext``  (carry or cue) and cached
``onlineWithContext``  (carry or cue) and online
``context``            cue (carry does not count)
``cached``             cached
``online``             online
anything else          never
=====================  =============================================

then the rule's excluded section applies.  *cue*: the rule's cue regex
matches wholly inside the ``wsize`` characters before the candidate in its
scope.  *carry*: an earlier candidate of the same database in the same scope
was accepted.  *cached*: the latest cache line for (domain, id) says valid.
*online*: for DOIs the blacklist / allow-list / registry chain, otherwise the
registry snapshot.

Carry looks recursive, but the first accepted candidate of a database in a
scope cannot have used carry, so carry equals "some earlier *seed* exists",
where a seed passes without carry.  That is the minimum seed position over a
window partitioned by (document, scope, db) instead of a sequential loop; a
partition never outgrows one scope of one document.

Outcomes are ``accepted``, ``rejected`` or ``unresolved`` (the check could not
be made: untyped section, bad window size, missing ``sec``, empty id, short
DOI, unknown registry domain, or a candidate outside every scope); the
reason names the first check that decided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.functions.ids import ALLOW_LISTED_DOI_PREFIX, doi_prefix, normalize_id
from litmine.session import broadcast_if_small
from litmine.sources.lookups import registry_domains, registry_keys

KNOWN_METHODS = ["noval", "contextOnly", "cachedWithContext", "onlineWithContext", "context", "cached", "online"]
CARRY_METHODS = ["contextOnly", "cachedWithContext", "onlineWithContext"]
CACHE_METHODS = ["cachedWithContext", "cached"]
ONLINE_METHODS = ["onlineWithContext", "online"]
# A DOI prefix blacklist is a top-k list; anything above this is not one.
MAX_BLACKLIST = 100_000
# Validation domains are a short list.
MAX_DOMAINS = 100_000
NULL_KEY = "\u0000"


def cue_window(scope_text: Column, begin: Column, wsize: Column) -> Column:
    """The scope text in [max(begin - wsize, 0), begin): where a cue may occur."""
    lo = F.greatest(begin - wsize, F.lit(0))
    return F.when(wsize.isNotNull() & begin.isNotNull(), F.substring(scope_text, lo + 1, begin - lo))


def cue_match(window_col: str, cue_col: str) -> Column:
    """``window RLIKE cue`` with a per-row pattern; null window or malformed cue gives null, null cue false."""
    return F.expr(f"CASE WHEN {window_col} IS NULL THEN NULL WHEN {cue_col} IS NULL THEN false "
                  f"WHEN try_reflect('java.util.regex.Pattern', 'compile', {cue_col}) IS NULL THEN NULL "
                  f"ELSE {window_col} RLIKE {cue_col} END")


def in_valid_section(section: Column, excluded: Column) -> Column:
    """False when the excluded section is non-empty and a substring of the section label."""
    return (excluded == "") | (F.instr(section, excluded) == 0)


def add_lookups(cands: DataFrame, registry: DataFrame, cache_latest_df: DataFrame | None,
                prefixes: DataFrame | None) -> DataFrame:
    """Join the lookup flags a verdict may need onto candidates.

    ``cands`` needs db, domain and norm_id.  Added: reg_known (the domain has
    registry rows), reg_hit, cache_valid, doi_prefix, doi_blacklisted,
    doi_registered.  Registry and cache joins are equi-joins that AQE plans
    from measured sizes; the domain list and the prefix blacklist are
    broadcast after a size check.
    """
    keys = registry_keys(registry)
    domains = broadcast_if_small(registry_domains(registry).withColumn("reg_known", F.lit(True)), MAX_DOMAINS)
    out = cands.join(domains, "domain", "left").withColumn("reg_known", F.coalesce("reg_known", F.lit(False)))
    # One registry join serves both checks: DOIs are looked up in the doi
    # domain whatever their rule says, other ids in their own domain.
    reg = keys.select(F.col("domain").alias("_rd"), F.col("reg_id").alias("_rid"), F.lit(True).alias("_hit"))
    lookup_domain = F.when(out.db == "doi", F.lit("doi")).otherwise(out.domain)
    out = out.join(reg, (lookup_domain == reg._rd) & (out.norm_id == reg._rid), "left").drop("_rd", "_rid")
    is_doi = F.coalesce(F.col("db") == "doi", F.lit(False))
    out = (out.withColumn("reg_hit", ~is_doi & F.coalesce("_hit", F.lit(False)))
           .withColumn("doi_registered", is_doi & F.coalesce("_hit", F.lit(False))).drop("_hit"))
    out = out.withColumn("doi_prefix", F.when(F.col("db") == "doi", doi_prefix("norm_id")))
    if prefixes is not None:
        bl = broadcast_if_small(prefixes.select(F.col("prefix").alias("_bp")).distinct()
                                .withColumn("doi_blacklisted", F.lit(True)), MAX_BLACKLIST)
        out = out.join(bl, out.doi_prefix == bl._bp, "left").drop("_bp")
        out = out.withColumn("doi_blacklisted", F.coalesce("doi_blacklisted", F.lit(False)))
    else:
        out = out.withColumn("doi_blacklisted", F.lit(False))
    if cache_latest_df is not None:
        cache = cache_latest_df.where("is_valid").select(
            F.col("domain").alias("_cd"), F.col("accno").alias("_ca"), F.lit(True).alias("cache_valid"))
        out = out.join(cache, (out.domain == cache._cd) & (out.norm_id == cache._ca), "left").drop("_cd", "_ca")
        out = out.withColumn("cache_valid", F.coalesce("cache_valid", F.lit(False)))
    else:
        out = out.withColumn("cache_valid", F.lit(False))
    return out


def online_check(on_unavailable: str = "unresolved") -> tuple[Column, Column]:
    """(status, reason) of the online lookup: DOI chain or registry snapshot."""
    nid, db = F.col("norm_id"), F.col("db")
    unknown_domain = F.lit("pass") if on_unavailable == "accept" else F.lit("unresolved")
    status = (F.when(nid.isNull(), "unresolved")
              .when(db == "doi", F.when(F.length(nid) < 8, "unresolved").when(F.col("doi_blacklisted"), "fail")
                    .when(nid.startswith(ALLOW_LISTED_DOI_PREFIX), "pass")
                    .when(F.col("doi_registered"), "pass").otherwise("fail"))
              .when(~F.col("reg_known"), unknown_domain)
              .when(F.col("reg_hit"), "pass").otherwise("fail"))
    reason = (F.when(nid.isNull(), "empty_id")
              .when(db == "doi", F.when(F.length(nid) < 8, "short_doi").when(F.col("doi_blacklisted"), "blacklisted")
                    .when(nid.startswith(ALLOW_LISTED_DOI_PREFIX), "allow_listed")
                    .when(F.col("doi_registered"), "registered").otherwise("not_registered"))
              .when(~F.col("reg_known"), "no_registry")
              .when(F.col("reg_hit"), "registered").otherwise("not_registered"))
    return status, reason


def decide(cands: DataFrame, group_cols: list[str], scope_col: str, order_col: str,
           on_unavailable: str = "unresolved") -> DataFrame:
    """Add carry, status and reason.

    Required columns: the group and scope keys, ``order_col`` (document order
    inside the scope), db, method, section (null = untyped), outside (bool),
    wsize (int, null when not an integer), cue_hit (bool), excluded_section
    (null = missing), norm_id and the flags of :func:`add_lookups`.
    """
    m = F.col("method")
    pre = (F.when(F.col("outside"), "outside_scope").when(F.col("section").isNull(), "untyped_section"))
    known = m.isin(KNOWN_METHODS) & m.isNotNull()
    carry_kind = m.isin(CARRY_METHODS)
    ctx_needed = carry_kind | (m == "context")
    cue_state = (F.when(F.col("wsize").isNull() | F.col("cue_hit").isNull(), "bad")
                 .when(F.coalesce(F.col("cue_hit"), F.lit(False)), "pass").otherwise("fail"))
    lk_online_status, lk_online_reason = online_check(on_unavailable)
    lk_status = (F.when(m.isin(CACHE_METHODS), F.when(F.col("norm_id").isNull(), "unresolved")
                        .when(F.col("cache_valid"), "pass").otherwise("fail"))
                 .when(m.isin(ONLINE_METHODS), lk_online_status).otherwise("pass"))
    lk_reason = (F.when(m.isin(CACHE_METHODS), F.when(F.col("norm_id").isNull(), "empty_id")
                        .when(F.col("cache_valid"), F.lit(None)).otherwise("cache_miss"))
                 .when(m.isin(ONLINE_METHODS), lk_online_reason))
    exc = F.col("excluded_section")
    sec_status = (F.when(exc.isNull(), "unresolved")
                  .when(in_valid_section(F.col("section"), exc), "pass").otherwise("fail"))
    staged = (cands.withColumn("_pre", pre).withColumn("_known", known)
              .withColumn("_cue", cue_state).withColumn("_lk", lk_status).withColumn("_lkr", lk_reason)
              .withColumn("_sec", sec_status))
    base = (F.col("_pre").isNull() & F.col("_known") & (F.col("_lk") == "pass") & (F.col("_sec") == "pass"))
    seed = base & (~ctx_needed | (F.col("_cue") == "pass"))
    staged = staged.withColumn("_seed", seed).withColumn("_dbk", F.coalesce("db", F.lit(NULL_KEY)))
    keys = group_cols + [scope_col, "_dbk"]
    # First seed per (document, scope, db): a whole-partition minimum, so one
    # shuffle on small rows and no second pass over the input.  A partition is
    # bounded by one document's scope.
    staged = staged.withColumn(
        "_first_seed", F.min(F.when(F.col("_seed"), F.col(order_col))).over(Window.partitionBy(*keys)))
    carry = F.coalesce(F.col("_first_seed") < F.col(order_col), F.lit(False))
    staged = staged.withColumn("carry", carry)
    ctx_status = (F.when(carry_kind & F.col("carry"), "pass").when(~ctx_needed, "pass")
                  .when(F.col("_cue") == "bad", "unresolved").when(F.col("_cue") == "pass", "pass")
                  .otherwise("fail"))
    ctx_reason = (F.when(carry_kind & F.col("carry"), "carry").when(~ctx_needed, F.lit(None))
                  .when(F.col("wsize").isNull(), "bad_wsize").when(F.col("_cue") == "bad", "bad_cue").when(F.col("_cue") == "pass", "cue")
                  .otherwise("no_cue"))
    status = (F.when(F.col("_pre").isNotNull(), "unresolved").when(~F.col("_known"), "rejected")
              .when(ctx_status == "unresolved", "unresolved").when(ctx_status == "fail", "rejected")
              .when(F.col("_lk") == "unresolved", "unresolved").when(F.col("_lk") == "fail", "rejected")
              .when(F.col("_sec") == "unresolved", "unresolved").when(F.col("_sec") == "fail", "rejected")
              .otherwise("accepted"))
    accepted_reason = F.coalesce(F.when(m.isin(ONLINE_METHODS), F.col("_lkr")), ctx_reason, F.lit("none"))
    reason = (F.when(F.col("_pre").isNotNull(), F.col("_pre")).when(~F.col("_known"), "method")
              .when(ctx_status != "pass", ctx_reason)
              .when(F.col("_lk") != "pass", F.col("_lkr"))
              .when(F.col("_sec") == "unresolved", "no_sec").when(F.col("_sec") == "fail", "section")
              .otherwise(accepted_reason))
    return (staged.withColumn("status", status).withColumn("reason", reason)
            .drop("_pre", "_known", "_cue", "_lk", "_lkr", "_sec", "_seed", "_dbk", "_first_seed"))


# Tagged documents ------------------------------------------------------------

def tagged_candidates_with_cues(parsed: DataFrame) -> DataFrame:
    """Candidates of parsed tagged documents with everything a verdict needs but lookups.

    The cue window is cut from the scope text while the document is still one
    row (no text travels with the exploded candidates beyond the window).
    """
    def enrich(c):
        scope = F.try_element_at(F.col("scopes"), c["scope_no"] + 1)
        wsize = c["wsize_raw"].try_cast("int")
        begin = c["scope_offset"] + c["begin"]
        return F.struct(c.alias("c"), wsize.alias("wsize"), begin.alias("scope_begin"),
                        cue_window(scope["text"], begin, wsize).alias("window"))
    rows = parsed.select("doc_uid", "doc_key", "received_at",
                         F.explode(F.transform("cands", enrich)).alias("x"))
    c = F.col("x.c")
    out = rows.select(
        "doc_uid", "doc_key", "received_at",
        c.cand_no.alias("cand_no"), c.sent_no.alias("sent_no"), c.section.alias("section"),
        c.begin.alias("begin"), c.end.alias("end"), c.surface.alias("surface"), c.db.alias("db"),
        c.method.alias("method"), c.domain.alias("domain"), c.cue.alias("cue"),
        c.wsize_raw.alias("wsize_raw"), c.excluded_section.alias("excluded_section"),
        c.scope_no.alias("scope_no"), F.col("x.scope_begin").alias("scope_begin"),
        F.col("x.wsize").alias("wsize"), F.col("x.window").alias("window"),
        c.m_start.alias("m_start"), c.m_end.alias("m_end"))
    return (out.withColumn("cue_hit", cue_match("window", "cue")).drop("window")
            .withColumn("outside", F.col("sent_no").isNull())
            .withColumn("norm_id", normalize_id("db", "surface")))


def validate_parsed(parsed: DataFrame, registry: DataFrame, cache_latest_df: DataFrame | None,
                    prefixes: DataFrame | None, on_unavailable: str = "unresolved",
                    key: str = "doc_uid") -> DataFrame:
    """Verdict per candidate of parsed tagged documents (each document row on its own).

    ``key`` identifies a document row: ``doc_uid`` when every row counts,
    ``doc_key`` when rows were already reduced to one version per key.
    """
    cands = tagged_candidates_with_cues(parsed)
    cands = add_lookups(cands, registry, cache_latest_df, prefixes)
    return decide(cands, [key], "scope_no", "scope_begin", on_unavailable)


def render_markup(docs_with_markup: DataFrame, verdicts: DataFrame, tag: str = "z:acc",
                  key: str = "doc_uid") -> DataFrame:
    """Rewrite documents with verdicts.

    Accepted candidates become ``<tag db="DB" ids="SURFACE">SURFACE</tag>``
    (the raw surface, not the normalised id), rejected ones their surface
    alone; unresolved ones and every other character stay as they were.  The
    replacements of a document are gathered (one small row per candidate) and
    joined back to the document by its id.
    """
    repl = F.when(F.col("status") == "accepted",
                  F.format_string(f'<{tag} db="%s" ids="%s">%s</{tag}>', F.coalesce("db", F.lit("")),
                                  "surface", "surface")) \
        .when(F.col("status") == "rejected", F.col("surface"))
    edits = (verdicts.where((F.col("status") != "unresolved") & (F.col("m_end") >= 0))
             .select(key, F.struct("m_start", "m_end", repl.alias("repl")).alias("e"))
             .groupBy(key).agg(F.array_sort(F.collect_list("e")).alias("edits")))
    joined = docs_with_markup.join(edits, key, "left")
    out = apply_edits(F.col("markup"), F.coalesce(F.col("edits"), F.array()))
    return joined.select("doc_uid", "doc_key", "received_at", out.alias("markup_out"))


def apply_edits(text: Column, edits: Column) -> Column:
    """Replace the spans [m_start, m_end) of ``text`` by ``repl``; ``edits`` is sorted and non-overlapping."""
    n = F.size(edits)

    def piece(i):
        prev_end = F.when(i == 0, F.lit(0)).otherwise(F.element_at(edits, i)["m_end"])
        nxt = F.when(i == n, F.length(text)).otherwise(F.element_at(edits, i + 1)["m_start"])
        cur = F.element_at(edits, F.least(i + 1, F.greatest(n, F.lit(1))))
        return F.concat(F.substring(text, prev_end + 1, nxt - prev_end),
                        F.when(i < n, cur["repl"]).otherwise(F.lit("")))

    return F.when(n == 0, text).otherwise(F.array_join(F.transform(F.sequence(F.lit(0), n), piece), ""))
