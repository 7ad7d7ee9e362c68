"""Grant numbers in funding paragraphs and the funders that they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators.candidates import RuleSet
from litmine.operators.validate import cue_match, cue_window
from litmine.operators.zones import explode_zones
from litmine.plans.citations import only_latest, parsed_articles
from litmine.session import checkpointed, new_run_dir, read_table
from litmine.sources.rules import load_rules

ZONE = ["path", "record_no", "article_id", "zone_no"]
# A sentence ends behind its mark, before white space.
SENTENCE_END = r"(?<=[.!?])(?=\s)"
# A text in words, runs of spaces and line breaks, and single other signs.
PIECES = r"(?s)[\p{L}\p{Nd}]+|[ \t\r\n]+|."


def grant_mentions(zones: DataFrame, rules: RuleSet) -> DataFrame:
    """Grant numbers of ``zones`` with their text and a status.

    ``accepted``: the rule's cue stands within its window before the number; else ``rejected``, or ``unresolved`` if
    window or cue are malformed.
    """
    annotated = rules.annotate(zones.select(*ZONE, "text"))
    found = rules.candidates(annotated, [*ZONE, "text"]).where("db = 'grant'")
    found = found.withColumn("window", cue_window(F.col("text"), F.col("begin"), F.col("wsize")))
    found = found.withColumn("has_cue", cue_match("window", "cue"))
    status = F.when(F.col("has_cue").isNull(), "unresolved").when(F.col("has_cue"), "accepted").otherwise("rejected")
    return found.select(*ZONE, "text", "begin", "surface", "rule_no", status.alias("status"))


def _normal(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"[ \t\r\n]+", " "))


def named_funders(sentences: DataFrame, keys: list[str], funder_names: DataFrame) -> DataFrame:
    """``keys, at, funder_id``: where funders are named in ``sentences(keys, sentence)``, in code points.

    Names are compared without regard to case and the width of spaces, and a letter or digit may not touch them.  Of names that
    overlap the longest counts, then the leftmost.  A name that several funders bear stands for the smallest id.
    """
    trimmed = F.regexp_replace("name", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    names = (funder_names.select("funder_id", _normal(trimmed).alias("name")).where("name <> ''")
             .groupBy("name").agg(F.min("funder_id").alias("funder_id")))
    lengths = names.select(F.size(F.regexp_extract_all("name", F.lit(PIECES), 0)).alias("n")).distinct()
    pieces = sentences.select(*keys, F.regexp_extract_all("sentence", F.lit(PIECES), 0).alias("pieces"))
    # Every run of pieces that is as long as some name and not part of a longer word, looked up by equality.
    runs = (pieces.join(F.broadcast(lengths.agg(F.collect_set("n").alias("lengths"))))  # a name's pieces: a few dozen lengths at most
            .select(*keys, "pieces", F.explode("lengths").alias("n")).where(F.size("pieces") >= F.col("n"))
            .select(*keys, "pieces", "n", F.explode(F.sequence(F.lit(1), F.size("pieces") - F.col("n") + 1)).alias("first")))
    in_word = lambda at: F.coalesce(F.get("pieces", at).rlike(r"^[\p{L}\p{Nd}]"), F.lit(False))
    text = lambda start, n: F.array_join(F.slice("pieces", start, n), "")
    found = (runs.where(~in_word(F.col("first") - 2) & ~in_word(F.col("first") + F.col("n") - 1))
             .select(*keys, F.length(text(F.lit(1), F.col("first") - 1)).alias("at"), text(F.col("first"), F.col("n")).alias("run"))
             .withColumn("name", _normal(F.col("run"))).join(names, "name"))
    listed = found.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        (-F.length("name")).alias("order"), "at", (F.col("at") + F.length("run")).alias("end"), "funder_id"))).alias("found"))
    overlaps = lambda a, b: (a["at"] < b["end"]) & (b["at"] < a["end"])
    kept = F.aggregate("found", F.slice("found", 1, 0), lambda kept, f: F.when(
        F.exists(kept, lambda k: overlaps(k, f)), kept).otherwise(F.array_append(kept, f)))
    return listed.select(*keys, F.explode(kept).alias("f")).select(*keys, "f.at", "f.funder_id")


def funders_of_grants(grants: DataFrame, funder_names: DataFrame) -> DataFrame:
    """``grants`` (see ``grant_mentions``) with the ``funder_id`` that each belongs to.

    It is the last funder named before the grant in its sentence, else the first one named after it, else null.
    """
    before = F.element_at(F.split(F.substring("text", F.lit(1), F.col("begin")), SENTENCE_END), -1)
    after = F.element_at(F.split(F.substring("text", F.col("begin") + 1, F.length("text")), SENTENCE_END), 1)
    grants = grants.select("*", F.length(before).alias("offset"), F.concat(before, after).alias("sentence"))
    grants = grants.withColumn("start", F.col("begin") - F.col("offset")).drop("text")
    keys = [*ZONE, "start"]
    named = named_funders(grants.select(*keys, "sentence").distinct(), keys, funder_names)
    listed = named.groupBy(*keys).agg(F.collect_list(F.struct("at", "funder_id")).alias("named"))
    earlier = F.array_max(F.filter("named", lambda f: f["at"] < F.col("offset")))
    later = F.array_min(F.filter("named", lambda f: f["at"] > F.col("offset")))
    return (grants.join(listed, keys, "left").withColumn("funder_id", F.coalesce(earlier, later)["funder_id"])
            .select(*ZONE, "begin", "surface", "status", "funder_id"))


def funder_counts(links: DataFrame) -> DataFrame:
    """Per funder: accepted grant mentions, distinct grants and articles."""
    return (links.where("status = 'accepted' and funder_id is not null").groupBy("funder_id")
            .agg(F.count("*").alias("mentions"), F.count_distinct("surface").alias("grants"),
                 F.count_distinct("article_id").alias("articles")))


def grant_funder_links(spark: SparkSession, tables: str) -> DataFrame:
    """The funder of each grant number in current articles' funding paragraphs; writes counts per funder beside the links."""
    parsed = checkpointed(parsed_articles(spark, tables))
    zones = only_latest(explode_zones(parsed).where("is_funding and parent_zone_no is null"), parsed)
    rules = RuleSet(spark, load_rules(read_table(spark, tables, "rule_files")))
    links = funders_of_grants(grant_mentions(zones, rules), read_table(spark, tables, "funder_names"))
    out = new_run_dir(spark, "grant-funders")
    links.select("article_id", "zone_no", "begin", "surface", "status", "funder_id").write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    funder_counts(links).write.parquet(f"{out}/funders")
    return links
