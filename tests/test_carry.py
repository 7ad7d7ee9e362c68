"""The grouped carry equals the sequential left-to-right validation of a scope."""

import itertools
import random

from pyspark.sql import functions as F

from litmine.operators.validate import decide

METHODS = ["contextOnly", "onlineWithContext", "context", "noval", "online"]


def sequential(cands):
    """Sequential loop: carry is set by every accepted candidate of the db in the scope."""
    seen, out = set(), []
    for c in cands:
        m = c["method"]
        carry = c["db"] in seen
        cue_ok = c["cue_hit"]
        online_ok = c["reg_hit"]
        sec_ok = c["section_ok"]
        if m == "noval":
            valid = True
        elif m == "contextOnly":
            valid = carry or cue_ok
        elif m == "onlineWithContext":
            valid = (carry or cue_ok) and online_ok
        elif m == "context":
            valid = cue_ok
        elif m == "online":
            valid = online_ok
        else:
            valid = False
        accepted = valid and sec_ok
        if accepted:
            seen.add(c["db"])
        out.append("accepted" if accepted else "rejected")
    return out


def test_carry_matches_loop(spark):
    rnd = random.Random(7)
    rows, expected = [], {}
    for doc in range(400):
        n = rnd.randint(1, 6)
        cands = [{"db": rnd.choice(["a", "b"]), "method": rnd.choice(METHODS), "cue_hit": rnd.random() < 0.4,
                  "reg_hit": rnd.random() < 0.6, "section_ok": rnd.random() < 0.85} for _ in range(n)]
        for i, st in enumerate(sequential(cands)):
            expected[(doc, i)] = st
        for i, c in enumerate(cands):
            rows.append((doc, 0, i * 10, i, c["db"], c["method"], "SENT" if c["section_ok"] else "ACK",
                         False, 20, c["cue_hit"], "ACK", "ID1", "dom", True, c["reg_hit"]))
    df = spark.createDataFrame(rows, "doc_uid long, scope_no int, scope_begin int, cand_no int, db string, "
                                     "method string, section string, outside boolean, wsize int, cue_hit boolean, "
                                     "excluded_section string, norm_id string, domain string, reg_known boolean, "
                                     "reg_hit boolean")
    df = (df.withColumn("doi_registered", F.lit(False)).withColumn("doi_blacklisted", F.lit(False))
          .withColumn("cache_valid", F.lit(False)))
    got = {(r["doc_uid"], r["cand_no"]): r["status"]
           for r in decide(df, ["doc_uid"], "scope_no", "scope_begin").collect()}
    assert got == expected
