"""Golden cases of the validator, run offline against small lookup tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from litmine.operators.validate import render_markup, validate_parsed
from litmine.sources.lookups import cache_latest, load_doi_prefixes, load_validation_cache
from litmine.sources.tagged import parse_tagged, with_doc_uid

ACC = ('<z:acc db="omim" valmethod="onlineWithContext" domain="omim" context="(?i)(o*mim)" wsize="{w}" '
       'sec="{sec}">603878</z:acc>')
SENT = '<SENT sid="34" pm="."><plain>{body}</plain></SENT>'
ACCEPTED = '<z:acc db="omim" ids="603878">603878</z:acc>'


@pytest.fixture(scope="module")
def lookups(spark):
    registry = spark.createDataFrame(
        [("interpro", "IPR018060"), ("omim", "603878"), ("doi", "10.5061/dryad.pk045"), ("pfam", "PF00003")],
        "domain string, id string")
    cache = cache_latest(load_validation_cache(spark.createDataFrame(
        [(1, "PF00003 pfam valid pfam")], "line_no long, line string")))
    prefixes = load_doi_prefixes(spark.createDataFrame([(1, "10.1016 5 0")], "line_no long, line string"))
    return registry, cache, prefixes


def run(spark, lookups, markups):
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    docs = spark.createDataFrame([(f"D{i}", ts, m) for i, m in enumerate(markups)],
                                 "doc_key string, received_at timestamp, markup string")
    parsed = parse_tagged(with_doc_uid(docs), keep_markup=True).cache()
    v = validate_parsed(parsed.drop("markup"), *lookups).cache()
    out = render_markup(parsed.select("doc_uid", "doc_key", "received_at", "markup"), v)
    rendered = {r["doc_key"]: r["markup_out"] for r in out.collect()}
    verdicts = {(r["doc_key"], r["cand_no"]): (r["status"], r["reason"]) for r in v.collect()}
    return rendered, verdicts


def test_bare_sentence_and_wrappers_accept(spark, lookups):
    s = SENT.format(body="omim " + ACC.format(w=20, sec="XXXX"))
    rendered, _ = run(spark, lookups, [s, f"<text>{s}</text>", f"<article><text>{s}</text></article>"])
    assert rendered["D0"] == SENT.format(body="omim " + ACCEPTED)
    assert rendered["D1"] == "<text>" + SENT.format(body="omim " + ACCEPTED) + "</text>"
    assert rendered["D2"] == "<article><text>" + SENT.format(body="omim " + ACCEPTED) + "</text></article>"


def _two_sentences(section, sec="XXXX"):
    first = SENT.format(body="omim " + ACC.format(w=2000, sec=sec))
    second = SENT.format(body=ACC.format(w=2000, sec=sec))
    return f'<SecTag type="{section}"><text>{first}{second}</text></SecTag>'


def test_table_is_one_scope_figure_is_not(spark, lookups):
    rendered, v = run(spark, lookups, [_two_sentences("TABLE"), _two_sentences("FIG")])
    assert rendered["D0"].count(ACCEPTED) == 2
    assert rendered["D1"].count(ACCEPTED) == 1
    assert v[("D1", 1)] == ("rejected", "no_cue")


def test_excluded_section_rejects(spark, lookups):
    rendered, v = run(spark, lookups, [_two_sentences("ACK", sec="ACK")])
    assert ACCEPTED not in rendered["D0"]
    # Each ACK sentence is its own scope: the first fails on the section, the second has no cue.
    assert v[("D0", 0)] == ("rejected", "section") and v[("D0", 1)] == ("rejected", "no_cue")


def test_ack_excludes_ack_fund_by_substring(spark, lookups):
    _, v = run(spark, lookups, [_two_sentences("ACK_FUND", sec="ACK")])
    assert v[("D0", 0)][0] == "rejected"


def test_malformed_cue_is_unresolved(spark, lookups):
    # A made-up cue with a bracket that never closes.
    cut = '<z:acc db="omim" valmethod="context" domain="omim" context="(omim" wsize="20" sec="">603878</z:acc>'
    _, v = run(spark, lookups, [SENT.format(body="omim " + cut)])
    assert v[("D0", 0)] == ("unresolved", "bad_cue")


def test_lookup_methods(spark, lookups):
    def cand(db, method, domain, surface, cue="(?i)(x)"):
        return (f'<z:acc db="{db}" valmethod="{method}" domain="{domain}" context="{cue}" wsize="100" sec="">'
                f"{surface}</z:acc>")
    docs = [
        SENT.format(body="doi " + cand("doi", "online", "doi", "10.5061/dryad.pk045dd")),
        SENT.format(body=cand("interpro", "online", "interpro", "ipr018060")),
        SENT.format(body=cand("pfam", "cached", "pfam", "PF00003")),
        SENT.format(body=cand("pfam", "cached", "pfam", "pf00003333")),
        SENT.format(body=cand("doi", "online", "doi", "10.1016/x.y.z")),
        SENT.format(body=cand("doi", "online", "doi", "10.2210/pdb1abc")),
        SENT.format(body=cand("pfam", "fuzzy", "pfam", "PF00003")),
        SENT.format(body=cand("pfam", "online", "nowhere", "PF00003")),
    ]
    _, v = run(spark, lookups, docs)
    assert v[("D0", 0)] == ("rejected", "not_registered")
    assert v[("D1", 0)] == ("accepted", "registered")
    assert v[("D2", 0)][0] == "accepted"
    assert v[("D3", 0)] == ("rejected", "cache_miss")
    assert v[("D4", 0)] == ("rejected", "blacklisted")
    assert v[("D5", 0)] == ("accepted", "allow_listed")
    assert v[("D6", 0)] == ("rejected", "method")
    assert v[("D7", 0)] == ("unresolved", "no_registry")


def test_unresolved_cases_leave_tags_alone(spark, lookups):
    bad = '<z:acc db="omim" valmethod="context" domain="omim" context="(?i)(omim)" wsize="x" sec="">603878</z:acc>'
    outside = '<text><z:acc db="omim" valmethod="noval" domain="omim" context="a" wsize="20" sec="">603878</z:acc></text>'
    untyped = '<SecTag><text>' + SENT.format(body=ACC.format(w=20, sec="")) + '</text></SecTag>'
    docs = [SENT.format(body="omim " + bad), outside, untyped]
    rendered, v = run(spark, lookups, docs)
    assert v[("D0", 0)] == ("unresolved", "bad_wsize")
    assert v[("D1", 0)] == ("unresolved", "outside_scope")
    assert v[("D2", 0)] == ("unresolved", "untyped_section")
    assert rendered["D0"] == docs[0] and rendered["D1"] == docs[1] and rendered["D2"] == docs[2]


def test_carry_context_only_but_not_context(spark, lookups):
    def c(method, n):
        return (f'<z:acc db="refsnp" valmethod="{method}" domain="" context="(?i)(snp)" wsize="20" sec="">'
                f"rs{n}</z:acc>")
    filler = " filler" * 20
    docs = [SENT.format(body="SNP " + c("contextOnly", 11111) + filler + " " + c("contextOnly", 22222)),
            SENT.format(body="SNP " + c("context", 11111) + filler + " " + c("context", 22222))]
    _, v = run(spark, lookups, docs)
    assert v[("D0", 1)] == ("accepted", "carry")
    assert v[("D1", 1)] == ("rejected", "no_cue")


def test_document_without_candidates_is_unchanged(spark, lookups):
    doc = '<article><SecTag type="X"><text>' + SENT.format(body='see <z:acc db="a" ids="B">B</z:acc> &amp; more') \
          + "</text></SecTag></article>"
    rendered, v = run(spark, lookups, [doc])
    assert rendered["D0"] == doc and not v


def test_apply_edits_round_trip(spark):
    from litmine.operators.validate import apply_edits
    import re as _re
    text = "see AB123456 and PF00001, then 10.1234/x."
    edits = [(4, 12, '<z:acc db="gen" ids="AB123456">AB123456</z:acc>'),
             (17, 24, '<z:acc db="pfam" ids="PF00001">PF00001</z:acc>')]
    df = spark.createDataFrame([(text, edits)], "text string, edits array<struct<m_start:int,m_end:int,repl:string>>")
    out = df.select(apply_edits(F.col("text"), F.col("edits")).alias("m")).first()["m"]
    assert _re.sub(r"<[^>]+>", "", out) == text
    assert out.count("<z:acc") == 2
