"""Grant numbers in funding paragraphs and their funders, on texts made up for the tests."""

import pytest

from litmine.operators.candidates import RuleSet
from litmine.plans.grants import funder_counts, funders_of_grants, grant_mentions

ZONES = "path string, record_no int, article_id string, zone_no int, text string"


def rule(number, pattern, cue, wsize, cue_ok=True):
    return {"rule_no": number, "action": "tag", "pattern": pattern, "db": "grant", "method": "context", "domain": None, "cue": cue,
            "wsize": wsize, "excluded_section": "", "template": "%0", "attrs_raw": "", "cue_ok": cue_ok}


@pytest.fixture(scope="module")
def rules(spark):
    return RuleSet(spark, [rule(0, "QX-[0-9]{4}", "(?i)programme", 30), rule(1, "ZK[0-9]{3}", "(unclosed", 30, False),
                           rule(2, "WW[0-9]{3}", "programme", None)])


def zones(spark, texts):
    return spark.createDataFrame([("f", 0, "PMC1", i, t) for i, t in enumerate(texts)], ZONES)


def test_status_follows_cue_and_window(spark, rules):
    texts = ["Polar Programme QX-1234 and, long after any such word as that, QX-9999", "programme ZK123", "programme WW123", "no number", ""]
    got = [(r.zone_no, r.surface, r.status) for r in grant_mentions(zones(spark, texts), rules).orderBy("zone_no", "begin").collect()]
    assert got == [(0, "QX-1234", "accepted"), (0, "QX-9999", "rejected"), (1, "ZK123", "unresolved"), (2, "WW123", "unresolved")]


def test_funder_of_each_grant(spark, rules):
    names = spark.createDataFrame([("F3", " Alba "), ("F1", "Alba  Fund"), ("F2", "alba fund"), ("F4", "Bor (North)"), ("F5", None), ("F6", "  "),
                                   ("F7", "Fund for Ice"), ("F8", "Éole")], "funder_id string, name string")
    texts = ["By Alba\n fund QX-0001 and ALBA QX-0002.",                 # the longer name first, then the one nearest before
             "QX-0003 by Bor (North) or Alba. QX-0004",                  # the first after it; none in the next sentence
             "Albans, xAlba and Alba9 gave QX-0005",                     # parts of words are no names
             "The Alba Fund for Ice paid QX-0006, v1.5 of éole QX-0007",  # overlapping names: the longest; no sentence ends in 1.5
             "Bor (North)west QX-0008"]
    links = funders_of_grants(grant_mentions(zones(spark, texts), rules), names)
    got = {r.surface: r.funder_id for r in links.collect()}
    assert got == {"QX-0001": "F1", "QX-0002": "F3", "QX-0003": "F4", "QX-0004": None, "QX-0005": None, "QX-0006": "F7",
                   "QX-0007": "F8", "QX-0008": None}
    assert not funders_of_grants(grant_mentions(zones(spark, texts), rules), names.limit(0)).where("funder_id is not null").count()


def test_counts_per_funder(spark):
    links = spark.createDataFrame([("PMC1", "G1", "accepted", "F1"), ("PMC2", "G1", "accepted", "F1"), ("PMC2", "G2", "rejected", "F1"),
                                   ("PMC2", "G2", "accepted", None)], "article_id string, surface string, status string, funder_id string")
    assert [tuple(r) for r in funder_counts(links).collect()] == [("F1", 2, 1, 2)]
