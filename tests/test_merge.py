"""Incremental cache merges are order-independent and idempotent; the blacklist file layout."""

import os

from litmine.plans.lookup_queries import blacklist_lines
from litmine.plans.merge import CITATION_ROWS, cache_table, citation_table, last_loads, replace_articles, upsert_cache
from litmine.session import new_run_dir

# Cache lines made up for the test.
LINES = [(1, "A1 pfam valid pfam"), (2, "A1 pfam invalid pfam"), (3, "B2 go valid go"), (4, "A1 pfam valid pfam"),
         (5, "c3 uniprot notfound uniprot"), (6, "B2 go invalid go")]


def _apply(spark, order):
    df = spark.createDataFrame(LINES, "line_no long, line string")
    loads = {0: df.where("line_no <= 2"), 1: df.where("line_no BETWEEN 3 AND 4"), 2: df.where("line_no >= 5")}
    path = new_run_dir(spark, "merge-test")
    for k in order:
        upsert_cache(loads[k], cache_table(spark, path))
    return sorted(map(tuple, cache_table(spark, path).rows().collect()))


def test_cache_merge_order_and_repeats(spark):
    a = _apply(spark, [0, 1, 2])
    assert a == _apply(spark, [2, 0, 1, 1]) == _apply(spark, [1, 2, 0, 2, 0])
    assert ("pfam", "A1", True, 4) in a and ("go", "B2", False, 6) in a


def test_blacklist_file_layout(spark):
    bl = spark.createDataFrame([("10.3800", 12, 0, 2), ("10.1016", 40, 0, 1)],
                               "prefix string, non_data bigint, data bigint, rank int")
    lines = [r["line"] for r in blacklist_lines(bl).orderBy("rank").collect()]
    assert lines[0].startswith("#")
    assert lines[1:] == ["10.1016 40 0", "10.3800 12 0"]


def test_load_rewrites_only_its_bucket(spark):
    target = citation_table(spark, new_run_dir(spark, "merge-test"), buckets=8)
    rows = lambda *ids: spark.createDataFrame([(i, "pdb", "1ABC", 1, 0, 0) for i in ids], CITATION_ROWS)
    ids = [f"PMC{i}" for i in range(40)]
    assert sorted(replace_articles(rows(*ids), rows(*ids), target)) == list(range(8))
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(target.path) for f in names if f.endswith(".parquet")}
    before = files()
    # An article that is sent again without links loses its rows, and nothing else is written.
    touched = replace_articles(rows(), rows("PMC7"), target)
    assert len(touched) == 1 and {f.split("bucket=")[1].split("/")[0] for f in files() - before} == {str(touched[0])}
    assert sorted(r.article_id for r in target.rows().collect()) == sorted(set(ids) - {"PMC7"})
    again = citation_table(spark, target.path, buckets=8)
    assert replace_articles(rows(*ids), rows(*ids), again) and again.rows().count() == 40
    assert replace_articles(rows(), rows(), again) == []


def test_files_merged_together_equal_successive_loads(spark):
    # PMC1 comes three times, the last time without a citation; PMC2's second record cites another entry.
    links = [("a", "PMC1", "1ABC"), ("b", "PMC1", "2ABC"), ("a", "PMC2", "1ABC"), ("b", "PMC2", "3ABC"), ("a", "PMC3", "1ABC")]
    loads = spark.createDataFrame([(p, a, "pdb", i, 1, 0, 0) for p, a, i in links], "path string, " + CITATION_ROWS)
    articles = loads.select("path", "article_id").union(spark.createDataFrame([("c", "PMC1")], "path string, article_id string"))
    one_by_one, at_once = (citation_table(spark, new_run_dir(spark, "merge-test"), buckets=2) for _ in range(2))
    for path in "abc":
        replace_articles(*[df.where(df.path == path).drop("path") for df in (loads, articles)], one_by_one)
    replace_articles(*last_loads(loads, articles), at_once)
    found = sorted(map(tuple, at_once.rows().collect()))
    assert found == sorted(map(tuple, one_by_one.rows().collect()))
    assert [r[:3] for r in found] == [("PMC2", "pdb", "3ABC"), ("PMC3", "pdb", "1ABC")]
