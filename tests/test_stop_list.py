"""Curated false positives leave the accepted mentions before these become links."""

from litmine.plans.citations import MENTION_COLUMNS, citation_links, filter_blacklist


def test_stop_list_and_links(spark):
    # Mentions made up for the test.
    rows = [("PMC1", 3, 9, "pdb", "4min", "4MIN"), ("PMC1", 3, 20, "pdb", "1abc", "1ABC"), ("PMC1", 2, 70, "pdb", "1ABC", "1ABC"),
            ("PMC1", 2, 8, "omim", "4min", "4MIN"), ("PMC2", 0, 0, "pdb", "1ABC", "1ABC")]
    kinds = ["string", "int", "int", "string", "string", "string"]
    mentions = spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(MENTION_COLUMNS, kinds, strict=True)))
    stop = spark.createDataFrame([("pdb", " 4min", None), ("pdb", "4MIN", "a span of time"), ("pdb", "4MIN", "a span of time")], "db string, surface string, note string")
    links = citation_links(filter_blacklist(mentions, stop)).collect()
    assert sorted(map(tuple, links)) == [("PMC1", "omim", "4MIN", 1, 2, 8), ("PMC1", "pdb", "1ABC", 2, 2, 70), ("PMC2", "pdb", "1ABC", 1, 0, 0)]
    assert len(filter_blacklist(mentions, stop.limit(0)).collect()) == len(rows)
