"""Load tagging dictionaries into a rule table.

A dictionary holds ``<template>`` lines and ``<r p1..p6>PATTERN</r>`` rules.
Each rule takes the nearest template above it in its file: a template holding
``%1`` makes a tag rule, a template of just ``%0`` makes a mask, whose matches
consume text without tagging it.  The attributes are db, validation method,
domain, cue regex, window size and excluded section.  Text inside XML
comments (a disabled rule, for instance) is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One template or one rule element, in file order.
ELEMENT_PATTERN = r"(?s)<template>.*?</template>|<r(?:\s[^>]*)?>.*?</r>"

# Whether a column holds a valid pattern (or nothing).
IS_PATTERN = "{0} IS NULL OR try_reflect('java.util.regex.Pattern', 'compile', {0}) IS NOT NULL"


def decode_entities(c):
    """Decode the five predefined XML entities (``&amp;`` last)."""
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


def _attr(attrs, name: str):
    found = F.try_element_at(F.regexp_extract_all(attrs, F.lit(rf'\b{name}="([^"]*)"'), 1), F.lit(1))
    return decode_entities(found)


def load_rules(rule_files: DataFrame) -> DataFrame:
    """Rule table from dictionary files held as rows ``(path, content)``.

    Columns: rule_no (0-based over files in path order, then position), path,
    action (``tag`` or ``mask``), pattern, db, method, domain, cue (p1-p4, null
    if absent), wsize (p5 as an integer, null if absent or not an integer),
    excluded_section (p6, empty if absent), plus template and wsize_text (p5 as
    written) for rendering, and cue_ok (false for a cue that is no valid pattern).
    """
    no_comments = F.regexp_replace("content", r"(?s)<!--.*?-->", "")
    elems = rule_files.select("path", F.posexplode(
        F.regexp_extract_all(no_comments, F.lit(ELEMENT_PATTERN), 0)).alias("pos", "elem"))
    is_template = F.col("elem").startswith("<template>")
    template_body = F.regexp_extract("elem", r"(?s)^<template>(.*)</template>$", 1)
    in_file = Window.partitionBy("path").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    elems = elems.withColumn(
        "template", F.last(F.when(is_template, template_body), ignorenulls=True).over(in_file))
    rules = elems.where(~is_template).select(
        "path", "pos", "template",
        F.regexp_extract("elem", r"(?s)^<r((?:\s[^>]*)?)>", 1).alias("attrs"),
        decode_entities(F.regexp_extract("elem", r"(?s)^<r(?:\s[^>]*)?>(.*)</r>$", 1)).alias("pattern"),
    )
    action = (F.when(F.trim("template") == "%0", F.lit("mask"))
              .when(F.col("template").contains("%1"), F.lit("tag")))
    # The rule table is tiny and bounded (a dictionary), so one global ordering is fine.
    order = Window.orderBy("path", "pos")
    wsize_text = _attr("attrs", "p5")
    rules = rules.withColumn("cue", _attr("attrs", "p4"))
    return rules.select(
        (F.row_number().over(order) - 1).cast("int").alias("rule_no"),
        "path",
        action.alias("action"),
        "pattern",
        _attr("attrs", "p1").alias("db"),
        _attr("attrs", "p2").alias("method"),
        _attr("attrs", "p3").alias("domain"),
        "cue",
        wsize_text.try_cast("int").alias("wsize"),
        F.coalesce(_attr("attrs", "p6"), F.lit("")).alias("excluded_section"),
        "template",
        wsize_text.alias("wsize_text"),
        F.col("attrs").alias("attrs_raw"),
        F.expr(IS_PATTERN.format("cue")).alias("cue_ok"),
    )


def collect_rules(rules: DataFrame) -> list[dict]:
    """The rule table (one dictionary) on the driver, to build match expressions."""
    return [r.asDict() for r in rules.orderBy("rule_no").collect()]
