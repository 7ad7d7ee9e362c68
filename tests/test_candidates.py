"""Candidate extraction: rule semantics, masks, overlap resolution, and a brute-force check."""

import os
import re

import pytest
from pyspark.sql import functions as F

from litmine.operators.candidates import RuleSet, is_exempt
from litmine.sources.rules import load_rules


@pytest.fixture(scope="module")
def rules(spark, tables_root):
    return RuleSet(spark, load_rules(spark.read.parquet(os.path.join(tables_root, "sf0.001", "rule_files.parquet"))))


def cands(spark, rules, texts):
    zones = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "zone_no int, text string")
    ann = rules.annotate(zones)
    rows = rules.candidates(ann, ["zone_no", "text"]).collect()
    by = {}
    for r in rows:
        by.setdefault(r["zone_no"], []).append((r["db"], r["surface"], r["begin"], r["end"]))
    return [sorted(by.get(i, []), key=lambda x: x[2]) for i in range(len(texts))]


CASES = [
    ("IPR018060", [("interpro", "IPR018060")]),
    ("ENSG00000139618", [("ensembl", "ENSG00000139618")]),
    ("2004-123456-12", [("eudract", "2004-123456-12")]),
    ("in 2016 after 7day", []),
    ("4min", [("pdb", "4min")]),
    ("1234567", []),
    ('<a id="AB123456">', []),
    ('<z:acc db="pdb">1ABC</z:acc> 2XYZ', [("pdb", "2XYZ")]),
    ("NM_000546.5", [("refseq", "NM_000546.5")]),
    ("see 10.5061/abc.", [("doi", "10.5061/abc.")]),
]


def test_fixture_cases(spark, rules):
    got = cands(spark, rules, [t for t, _ in CASES])
    for (text, expected), found in zip(CASES, got):
        assert [(db, s) for db, s, _, _ in found] == expected, text


def test_offsets_slice_back_and_never_overlap(spark, rules):
    texts = ["PDB 1ABC and 2XYZ; GO:0001234, rs12345 (PF00001) 10.1234/a.b) ENST00000000123",
             "é 4min 2004 AB123456.2 SAMN00012 E-MTAB-123 NCT01234567 émdb EMD-1234"]
    for text, found in zip(texts, cands(spark, rules, texts)):
        last_end = -1
        for _, surface, b, e in found:
            assert text[b:e] == surface
            assert b >= last_end
            last_end = e


def _brute_force(text, rules):
    """Leftmost, then longest, then later rule, over every guarded full-match span."""
    compiled = [(r, re.compile(r["pattern"])) for r in rules]
    pos, out = 0, []
    alnum = re.compile(r"[A-Za-z0-9]")
    while pos < len(text):
        best = None
        for b in range(pos, len(text)):
            for r, rx in compiled:
                guard = not is_exempt(r)
                if guard and b > 0 and alnum.match(text[b - 1]):
                    continue
                for e in range(len(text), b, -1):
                    if guard and e < len(text) and alnum.match(text[e]):
                        continue
                    if rx.fullmatch(text, b, e):
                        cand = (b, e - b, r["rule_no"])
                        if best is None or (cand[0], -cand[1], -cand[2]) < (best[0], -best[1], -best[2]):
                            best = cand
                        break
            if best is not None:
                break
        if best is None:
            break
        out.append((best[0], best[0] + best[1], best[2]))
        pos = best[0] + best[1]
    return out


def test_matches_brute_force_on_odd_text(spark, rules):
    # Odd strings made up for the test: adjacent ids, masks next to ids, punctuation runs.
    texts = ["GO:0001234GO:0001234 go:0001234 (GO:0001234)", "1999-123456-12 12345 123456 1234567 2020",
             "NM_000546.5.6 NP_123456 XM_1234567.", "10.1000/abc(def) 10.12/x 10.1234/x\"y",
             "ENSMUSG00000012345 ENSP00000012345x 12day 3day4", "PXD000001 RPXD000001 TF123456 EGAS00000000001"]
    tag_rules = rules.rules
    got = {}
    zones = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "zone_no int, text string")
    for r in rules.annotate(zones).collect():
        got[r["zone_no"]] = [(m["begin"], m["end"], m["rule_no"]) for m in r["kept"]]
    for i, t in enumerate(texts):
        assert got[i] == _brute_force(t, tag_rules), t


def test_longest_match_of_any_rule(spark):
    # Rules and texts made up for the test: the engine's first choice is not the longest match.
    patterns = [("tag", r"AB1|AB1\.2"), ("mask", "<z:[^>]*>.*?</z:[^>]*>"), ("tag", "[1-9][A-Z]{3}"), ("tag", "x?(xy)?z*"), ("tag", "(Q|QR)(S|ST)?"), ("tag", "k+?")]
    rules = RuleSet(spark, [{"rule_no": i, "action": a, "pattern": p, "db": "d", "method": "noval", "domain": None, "cue": None, "wsize": None,
                             "excluded_section": "", "template": "%0", "attrs_raw": ""} for i, (a, p) in enumerate(patterns)])
    texts = ["see AB1.2 now, AB1.25 AB1", "<z:a>x</z:a> 2XYZ <z:b>y</z:b> 3ABC", "xy xxyzz z", "QRST QR QST Q-S", "kkk é kk", "\u0001kk AB1.2\u0001"]
    zones = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "zone_no int, text string")
    for r in rules.annotate(zones, xml_text=False).collect():
        assert [(m["begin"], m["end"], m["rule_no"]) for m in r["kept"]] == _brute_force(texts[r["zone_no"]], rules.rules), texts[r["zone_no"]]
