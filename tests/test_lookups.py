"""Lookup files: cache lines, last line wins, prefix blacklist kept as text."""

from litmine.sources.lookups import cache_latest, load_doi_prefixes, load_validation_cache


def test_cache_lines(spark):
    # Cache lines made up for the test, with the dirt real files have.
    lines = [(1, "# header"), (2, ""), (3, "PF00003 pfam valid pfam"), (4, "PF00003  pfam invalid pfam "),
             (5, "onefield"), (6, "p12345\tuniprot\tvalid\tuniprot"), (7, "  Q1 uniprot valid uniprot  "),
             (8, "X1 go notfound go"), (9, "X2 go valid pfam")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    rows = {r["line_no"]: (r["accno"], r["domain"], r["is_valid"]) for r in load_validation_cache(df).collect()}
    assert rows == {3: ("PF00003", "pfam", True), 4: ("PF00003", "pfam", False),
                    6: ("p12345", "uniprot", False), 7: ("Q1", "uniprot", True), 8: ("X1", "go", False),
                    9: ("X2", "go", False)}
    latest = {(r["domain"], r["accno"]): (r["is_valid"], r["line_no"])
              for r in cache_latest(load_validation_cache(df)).collect()}
    assert latest[("pfam", "PF00003")] == (False, 4)


def test_prefix_lines(spark):
    lines = [(1, '# "doi prefix" "# non-data doi" "# data doi"'), (2, "10.3800 12 0"), (3, "#10.1000 5 0"),
             (4, ""), (5, "10.1016  7 1"), (6, "10.20\t3\t0\t\t"), (7, "10.5 x")]
    got = {r["line_no"]: (r["prefix"], r["non_data"], r["data"])
           for r in load_doi_prefixes(spark.createDataFrame(lines, "line_no long, line string")).collect()}
    assert got == {2: ("10.3800", 12, 0), 5: ("10.1016", 7, 1), 6: ("10.20", 3, 0), 7: ("10.5", None, None)}
