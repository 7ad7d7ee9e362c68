"""Candidates of nested zones and rules with malformed cues, in an article made up for the test."""

from litmine.operators.candidates import RuleSet
from litmine.operators.zones import parse_articles
from litmine.plans.citations import candidates_by_record, latest_candidates, validated_candidates
from litmine.sources.rules import load_rules

RULES = """<template><z:acc db="%1" valmethod="%2" domain="%3" context="%4" wsize="%5" sec="%6">%0</z:acc></template>
<r p1="one" p2="context" p3="" p4="cue" p5="12" p6="">AA[0-9]+</r>
<r p1="two" p2="context" p3="" p4="(open" p5="12" p6="">BB[0-9]+</r>"""

BODY = """<body><sec><title>Part</title><p>cue AA1 <table-wrap><table><tr><td>cue AA2</td><td>AA3 BB4</td></tr></table></table-wrap> end</p></sec></body>"""


def test_nested_zones_and_malformed_cues(spark):
    rules = RuleSet(spark, load_rules(spark.createDataFrame([("r", RULES)], "path string, content string")))
    assert rules.malformed_cues == [1]
    xml = f'<article article-type="x"><front><article-meta><article-id pub-id-type="pmcid">PMC1</article-id></article-meta></front>{BODY}</article>'
    records = spark.createDataFrame([("f", 0, xml, "PMC1")], "path string, record_no int, xml string, article_id string")
    registry = spark.createDataFrame([], "domain string, id string")
    verdicts = {}
    for nested in (False, True):
        rows = candidates_by_record(parse_articles(records), rules, nested=nested)
        found = validated_candidates(latest_candidates(rows), registry, None, None)
        verdicts[nested] = sorted(map(tuple, found.select("kind", "surface", "status", "reason").collect()))
    # The paragraph's text runs its cells together, so that the ids of the first two touch each other.
    paragraph = [("body_paragraph", "AA1", "accepted", "cue"), ("body_paragraph", "BB4", "unresolved", "bad_cue")]
    cells = [("table_cell", "AA2", "accepted", "cue"), ("table_cell", "AA3", "accepted", "cue"), ("table_cell", "BB4", "unresolved", "bad_cue")]
    assert verdicts == {False: paragraph, True: paragraph + cells}
