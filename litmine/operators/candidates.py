"""Candidate extraction: dictionary rules matched over zone text, masks, overlap
resolution and candidate markup.

Matching stays in the JVM.  For each rule one Java regex finds every begin
position of a match that touches no ASCII letter or digit on either side
(masks whose pattern starts with ``<`` or ``=`` are exempt): the pattern is a
zero-width look-ahead, so overlapping matches of the same rule are all seen.
``regexp_extract_all`` returns the match at each begin and ``split`` on the
same pattern the text between begins, whose lengths give the offsets.  The engine returns its first choice at
a begin; where a pattern could also match further, the farthest valid end is looked for from there.  All rules' matches of a zone go into one
array that is sorted (begin, then longest, then later rule) and folded left to
right to keep a non-overlapping set.  Everything is per zone row, so the step
is narrow: no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.functions.arrays import let
from litmine.sources.rules import collect_rules

# Characters a guarded match may not touch on either side.
GUARD_CLASS = "[A-Za-z0-9]"

MATCH_TYPE = T.StructType([
    T.StructField("begin", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("rule_no", T.IntegerType()),
    T.StructField("surface", T.StringType()),
])


def is_exempt(rule: dict) -> bool:
    """Masks for markup (patterns starting with ``<`` or ``=``) skip the boundary guard."""
    return rule["action"] == "mask" and rule["pattern"][:1] in ("<", "=")


def scan_pattern(rule: dict) -> str:
    """Zero-width Java regex matching at every begin of the rule; group 1 is the match there.

    The match sits in a look-ahead, so every begin position is tried and
    overlapping matches of one rule are all found.
    """
    body = f"(?:{rule['pattern']})"
    if is_exempt(rule):
        return rf"(?=({body}))"
    return rf"(?<!{GUARD_CLASS})(?=({body})(?!{GUARD_CLASS}))"


_META = set(".^$*+?()[]{}|\\")


def literal_prefix(pattern: str) -> str:
    """The literal text every match of ``pattern`` starts with ('' when unknown).

    Used as a cheap pre-check: a zone that lacks the prefix cannot match.  Patterns
    with an alternation outside brackets start in several ways and have none.
    """
    unbracketed = re.sub(r"\\.|\[(?:\\.|[^\]])*\]", "", pattern)
    while unbracketed != (inner := re.sub(r"\([^()]*\)", "", unbracketed)):
        unbracketed = inner
    if "|" in unbracketed:
        return ""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern) and pattern[i + 1] in ".-:/_()[]{}":
            out.append(pattern[i + 1])
            i += 2
            continue
        if ch in _META:
            break
        out.append(ch)
        i += 1
    # A quantifier right after the prefix makes its last character optional.
    if i < len(pattern) and pattern[i] in "*?{" and out:
        out.pop()
    return "".join(out)


def may_match_further(pattern: str) -> bool:
    """Whether the engine's first choice at a begin can be shorter than another match there.

    Alternatives, lazy quantifiers and optional groups can settle for less; runs of single characters take all they can.
    """
    bare = re.sub(r"\\.|\[(?:\\.|[^\]])*\]", "x", pattern)
    return bool(re.search(r"\||[*+?}][?+]|\)[*+?{]", bare))


def _farthest(text: Column, matches: Column, rule: dict) -> Column:
    """``matches`` with the longest valid match at each begin.

    The text from the begin on is written twice.  The first copy gives the rest behind a match, the shortest rest
    first, and the second has to consist of a match and that rest.
    """
    guard = "" if is_exempt(rule) else f"(?!{GUARD_CLASS})"
    pattern = rf"\A[^{END_MARK}]+([^{END_MARK}]*+){END_MARK}((?:{rule['pattern']}){guard})\1\z"

    def longest(m: Column) -> Column:
        tail = F.translate(F.substring(text, m["begin"] + 1, F.length(text)), END_MARK, " ")
        found = F.regexp_extract(F.concat(tail, F.lit(END_MARK), tail), pattern, 2)
        return let(F.length(found), lambda n: F.struct(
            m["begin"].alias("begin"), (m["begin"] + n).alias("end"), m["rule_no"].alias("rule_no"),
            F.substring(text, m["begin"] + 1, n).alias("surface")))

    return F.filter(F.transform(matches, longest), lambda m: m["end"] > m["begin"])


def full_pattern(rule: dict) -> str:
    """The rule's pattern anchored to match a whole string."""
    return rf"^(?:{rule['pattern']})$"


# Marker characters that cannot occur in XML text (XML 1.0 forbids U+0000 and U+0001).
BEGIN_MARK = "\u0000"
END_MARK = "\u0001"


def _fold_begins(pairs: Column, rno: Column, keep_empty: bool) -> Column:
    """Left fold over (gap length, match) pairs into (begin, end, rule_no, surface) structs."""
    init = F.struct(F.lit(0).alias("pos"), F.array().cast(T.ArrayType(MATCH_TYPE)).alias("out"))

    def step(acc, x):
        begin = acc["pos"] + x["g"]
        hit = F.struct(begin.cast("int").alias("begin"), (begin + F.length(x["m"])).cast("int").alias("end"),
                       rno.alias("rule_no"), x["m"].alias("surface"))
        out = F.array_append(acc["out"], hit)
        if not keep_empty:
            out = F.when(F.length(x["m"]) > 0, out).otherwise(acc["out"])
        return F.struct(begin.alias("pos"), out.alias("out"))

    return F.aggregate(pairs, init, step)["out"]


def _rule_matches(text: Column, rule: dict, markers_possible: bool = True) -> Column:
    """Array of (begin, end, rule_no, surface) for one rule over one text.

    One regex pass: ``regexp_replace`` inserts ``BEGIN_MARK match END_MARK``
    at every begin (the pattern is zero-width, so the text itself stays), and
    a split on the one-character marker (no regex) cuts the text at the
    begins.  Piece k holds match k, then the text up to the next begin, so the
    piece lengths give the offsets.  Texts that contain a marker character
    take the slower path: ``regexp_extract_all`` for the matches and a regex
    ``split`` for the gaps.  Text that came out of an XML parser cannot hold
    the markers (``markers_possible=False``), which keeps the plan small.
    """
    pattern = scan_pattern(rule)
    rno = F.lit(int(rule["rule_no"]))
    empty = F.array().cast(T.ArrayType(MATCH_TYPE))
    further = may_match_further(rule["pattern"])

    def from_pieces(pieces: Column) -> Column:
        rest = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
        ms = F.transform(rest, lambda p: F.substring_index(p, END_MARK, 1))
        gaps = F.concat(F.array(F.length(F.element_at(pieces, 1))),
                        F.transform(rest, lambda p: F.length(p) - F.length(F.substring_index(p, END_MARK, 1)) - 1))
        folded = _fold_begins(F.arrays_zip(F.slice(gaps, 1, F.size(ms)).alias("g"), ms.alias("m")), rno, further)
        return F.when(F.size(pieces) <= 1, empty).otherwise(folded)

    marked = F.regexp_replace(text, pattern, BEGIN_MARK + "$1" + END_MARK)
    fast = let(F.split(marked, BEGIN_MARK, -1), from_pieces)

    if markers_possible:
        found = F.regexp_extract_all(text, F.lit(pattern), 1)
        lens = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
        lens = F.when(F.size(lens) == F.size(found), F.concat(F.array(F.lit(0)), lens)).otherwise(lens)
        slow = _fold_begins(F.arrays_zip(F.slice(lens, 1, F.size(found)).alias("g"), found.alias("m")), rno, further)
        has_marks = (F.instr(text, BEGIN_MARK) > 0) | (F.instr(text, END_MARK) > 0)
        found_all = F.when(has_marks, slow).otherwise(fast)
    else:
        found_all = fast
    if further:
        found_all = _farthest(text, found_all, rule)
    prefix = literal_prefix(rule["pattern"])
    if len(prefix) >= 2:
        return F.when(F.instr(text, prefix) > 0, found_all).otherwise(empty)
    return found_all


def raw_matches(text: Column, rules: list[dict], markers_possible: bool = True) -> Column:
    """All rules' matches of one text, unordered."""
    if not rules:
        return F.array().cast(T.ArrayType(MATCH_TYPE))
    return F.concat(*[_rule_matches(text, r, markers_possible) for r in rules])


def resolve_overlaps(matches: Column) -> Column:
    """Keep a non-overlapping set: leftmost first, then longest, then the later rule."""
    keyed = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["begin"].alias("begin"), (m["begin"] - m["end"]).alias("neg_len"),
        (-m["rule_no"]).alias("neg_rule"), m["end"].alias("end"), m["rule_no"].alias("rule_no"),
        m["surface"].alias("surface"))))
    init = F.struct(F.lit(0).alias("pos"), F.array().cast(T.ArrayType(MATCH_TYPE)).alias("kept"))
    folded = F.aggregate(keyed, init, lambda acc, m: F.when(
        m["begin"] >= acc["pos"],
        F.struct(m["end"].alias("pos"), F.array_append(acc["kept"], F.struct(
            m["begin"].alias("begin"), m["end"].alias("end"), m["rule_no"].alias("rule_no"),
            m["surface"].alias("surface"))).alias("kept"))).otherwise(acc))
    return folded["kept"]


def _rule_literal_map(rules: list[dict], key: str) -> Column:
    """A literal map rule_no -> rules[key] (dictionary-sized, so a constant)."""
    pairs = []
    for r in rules:
        pairs += [F.lit(int(r["rule_no"])), F.lit(r[key])]
    return F.create_map(*pairs) if pairs else F.create_map().cast(T.MapType(T.IntegerType(), T.StringType()))


def _filled_templates(rules: list[dict]) -> dict[int, str]:
    """Templates with %1..%6 filled from the rule's attributes as written; %0 stays."""
    out = {}
    for r in rules:
        raw = r.get("attrs_raw") or ""
        vals = {str(k): (re.search(rf'\bp{k}="([^"]*)"', raw) or [None, ""])[1] for k in range(1, 7)}
        tmpl = r.get("template") or "%0"
        out[int(r["rule_no"])] = re.sub(r"%([1-6])", lambda m: vals[m.group(1)], tmpl)
    return out


def render(text: Column, kept: Column, templates: dict[int, str]) -> Column:
    """Zone text with each kept candidate replaced by its filled template (``%0`` = surface)."""
    tmap = F.create_map(*[x for k, v in templates.items() for x in (F.lit(k), F.lit(v))]) if templates \
        else F.create_map().cast(T.MapType(T.IntegerType(), T.StringType()))
    n = F.size(kept)

    def piece(i):
        prev_end = F.when(i == 0, F.lit(0)).otherwise(F.element_at(kept, i)["end"])
        nxt = F.when(i == n, F.length(text)).otherwise(F.element_at(kept, i + 1)["begin"])
        gap = F.substring(text, prev_end + 1, nxt - prev_end)
        cur = F.element_at(kept, F.least(i + 1, F.greatest(n, F.lit(1))))
        tag = F.when(i < n, F.replace(F.element_at(tmap, cur["rule_no"]), F.lit("%0"), cur["surface"])) \
            .otherwise(F.lit(""))
        return F.concat(gap, tag)

    return F.when(n == 0, text).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), n), piece), ""))


def render_once(text: Column, kept: Column, templates: dict[int, str]) -> Column:
    """:func:`render` with ``kept`` evaluated once."""
    return let(kept, lambda k: render(text, k, templates))


def _rules_df(spark: SparkSession, rules: list[dict]) -> DataFrame:
    schema = T.StructType([
        T.StructField("rule_no", T.IntegerType()), T.StructField("action", T.StringType()),
        T.StructField("db", T.StringType()), T.StructField("method", T.StringType()),
        T.StructField("domain", T.StringType()), T.StructField("cue", T.StringType()),
        T.StructField("wsize", T.IntegerType()), T.StructField("excluded_section", T.StringType()),
    ])
    rows = [(int(r["rule_no"]), r["action"], r["db"], r["method"], r["domain"], r["cue"], r["wsize"],
             r["excluded_section"]) for r in rules]
    return spark.createDataFrame(rows, schema)


class RuleSet:
    """Rules brought to the driver once (a bounded dictionary) and turned into expressions."""

    def __init__(self, spark: SparkSession, rules: DataFrame | list[dict]):
        self.rules = collect_rules(rules) if isinstance(rules, DataFrame) else list(rules)
        for r in self.rules:
            if r["action"] not in ("tag", "mask"):
                raise ValueError(f"rule {r['rule_no']} has no tag or mask template")
        self.spark = spark
        # The wanted cue of these rules can't be looked for, which leaves their candidates undecided.
        self.malformed_cues = [int(r["rule_no"]) for r in self.rules if not r.get("cue_ok", True)]
        self.templates = _filled_templates(self.rules)
        self.table = F.broadcast(_rules_df(spark, self.rules))  # bounded by MAX_RULES

    @property
    def tag_rule_nos(self) -> list[int]:
        return [int(r["rule_no"]) for r in self.rules if r["action"] == "tag"]

    def annotate(self, zones: DataFrame, text_col: str = "text", keep_raw: bool = False,
                 xml_text: bool = True) -> DataFrame:
        """Add ``kept`` (resolved matches, tags and masks) and optionally ``raw`` arrays.

        ``xml_text``: the text came from the XML parser, so it holds no control characters.
        """
        raw = raw_matches(F.col(text_col), self.rules, markers_possible=not xml_text)
        out = zones.withColumn("raw", raw).withColumn("kept", resolve_overlaps(F.col("raw")))
        return out if keep_raw else out.drop("raw")

    def is_tag(self, rule_no: Column) -> Column:
        return rule_no.isin(self.tag_rule_nos) if self.tag_rule_nos else F.lit(False)

    def candidates(self, annotated: DataFrame, keys: list[str]) -> DataFrame:
        """One row per kept tag match, with the rule's attributes."""
        m = F.col("m")
        exploded = annotated.select(*keys, F.explode("kept").alias("m")).where(self.is_tag(m.rule_no))
        flat = exploded.select(*keys, m.begin.alias("begin"), m.end.alias("end"),
                               m.surface.alias("surface"), m.rule_no.alias("rule_no"))
        return flat.join(self.table.drop("action"), "rule_no").select(
            *keys, "begin", "end", "surface", "rule_no", "db", "method", "domain", "cue", "wsize",
            "excluded_section")

    def mask_spans(self, annotated: DataFrame, keys: list[str]) -> DataFrame:
        """One row per kept mask match: the text that masks consume."""
        m = F.col("m")
        return (annotated.select(*keys, F.explode("kept").alias("m")).where(~self.is_tag(m.rule_no))
                .select(*keys, m.begin.alias("begin"), m.end.alias("end"), m.surface.alias("surface"),
                        m.rule_no.alias("rule_no")))

    def rendered(self, annotated: DataFrame, text_col: str = "text") -> Column:
        tags = F.filter("kept", lambda m: self.is_tag(m["rule_no"]))
        return render_once(F.col(text_col), tags, {k: v for k, v in self.templates.items()
                                                   if k in set(self.tag_rule_nos)})

    def raw_counts(self, annotated_with_raw: DataFrame) -> DataFrame:
        """Raw matches per rule, counting every full-match span with a guarded end.

        Besides the span found at each begin, shorter spans at the same begin
        that end before a character other than an ASCII letter or digit and
        still match the whole pattern are counted too.
        """
        by_rule = {int(r["rule_no"]): r for r in self.rules}
        extra_expr = F.lit(0)
        m = F.col("m")
        for rno, r in by_rule.items():
            if is_exempt(r):
                continue
            full = full_pattern(r)
            cut_points = F.filter(F.sequence(F.lit(1), F.greatest(F.length(m.surface) - 1, F.lit(1))),
                                  lambda i: (i < F.length(m.surface))
                                  & ~F.substring(m.surface, i + 1, 1).rlike(GUARD_CLASS)
                                  & F.substring(m.surface, 1, i).rlike(full))
            extra_expr = F.when(m.rule_no == rno, F.size(cut_points)).otherwise(extra_expr)
        return (annotated_with_raw.select(F.explode("raw").alias("m"))
                .groupBy(m.rule_no.alias("rule_no"))
                .agg(F.sum(F.lit(1) + extra_expr).cast("long").alias("raw")))
