"""Resolver calls and the lasting store of their answers, with a registry made up for the tests."""

from pyspark.sql import functions as F

from litmine.operators.udf import SnapshotResolver, apply_annotator, apply_resolver, wrap_digit_runs
from litmine.plans.cache_refresh import cacheable_keys, refresh_cache
from litmine.plans.tagged_queries import heavy_hitters
from litmine.session import new_run_dir


def test_annotator_keeps_failing_rows(spark):
    texts = spark.createDataFrame([(1, "a12 b3"), (2, "x & 4"), (3, "")], "id int, text string")
    got = {r.id: (r.annotated, r.error) for r in apply_annotator(texts, "text", wrap_digit_runs).collect()}
    assert got == {1: ("a<n>12</n> b<n>3</n>", None), 2: (None, "ValueError: text contains '&'"), 3: ("", None)}


def test_resolver_sees_registered_keys_once(spark):
    cands = spark.createDataFrame([(1, "pdb", "1ABC"), (2, "pdb", "1ABC"), (3, "pdb", "2XYZ"), (4, "down", "1")], "n int, domain string, norm_id string")
    registry = spark.createDataFrame([("pdb", "1ABC"), ("pdb", "1ABC"), ("down", "1")], "domain string, reg_id string")
    got = apply_resolver(cands, SnapshotResolver(frozenset({"down"})), registry=registry)
    assert {r.n: r.online for r in got.collect()} == {1: True, 2: True, 3: False, 4: None}


def failing_service():
    def build():
        calls = {}

        def resolve(domain, norm_id):
            calls[norm_id] = calls.get(norm_id, 0) + 1
            if norm_id == "DOWN" or norm_id == "SLOW" and calls[norm_id] < 3:
                raise TimeoutError
            return norm_id != "GONE"
        return resolve
    return build


def test_second_refresh_asks_only_for_failed_keys(spark):
    found = spark.createDataFrame([("pdb", "pdb", "OLD"), ("pdb", "pdb", "NEW"), (None, "pdb", "NEW"), ("pdb", "pdb", "GONE"), ("pdb", "pdb", "SLOW"),
                                   ("pdb", "pdb", "DOWN"), ("doi", "doi", "10.1/X"), ("pdb", "pdb", "#1"), ("pdb", "pdb", "A B"), ("pdb", "pdb", ""),
                                   ("pdb", "", "X"), ("pdb", None, "X"), ("pdb", "pdb", None)], "db string, domain string, norm_id string")
    lines = spark.createDataFrame([(7, "OLD pdb notfound pdb")], "line_no long, line string")
    keys, out = cacheable_keys(found), new_run_dir(spark, "refresh-test")
    first = {r.norm_id: (r.source, r.is_valid, r.calls) for r in refresh_cache(keys, lines, failing_service(), out).collect()}
    assert first == {"OLD": ("cache", False, 0), "NEW": ("resolver", True, 1), "GONE": ("resolver", False, 1),
                     "SLOW": ("resolver", True, 3), "DOWN": ("failed", None, 3)}
    stored = spark.read.parquet(f"{out}/lines")
    assert stored.agg(F.min("line_no")).first()[0] > 7
    second = refresh_cache(keys, lines.union(stored), failing_service(), new_run_dir(spark, "refresh-test")).collect()
    assert {r.norm_id: r.is_valid for r in second} == {k: v for k, (_, v, _) in first.items()}
    assert {r.norm_id for r in second if r.calls} == {"DOWN"}
    assert refresh_cache(keys, lines.limit(0), failing_service(), new_run_dir(spark, "refresh-test")).where("source = 'cache'").isEmpty()


def test_heavy_hitters_within_bounds(spark):
    ids = spark.range(200_000).select(F.when(F.col("id") % 10 < 3, F.lit(None)).when(F.col("id") % 50 == 4, "b\"1").otherwise(F.col("id").cast("string")).alias("norm_id"),
                                      F.lit("x").alias("db"))
    got = {(r.db, r.norm_id): r.approx_mentions for r in heavy_hitters(ids, ["db", "norm_id"]).collect()}
    assert got.keys() == {("x", None), ("x", "b\"1")}
    assert abs(got["x", None] - 60_000) <= 1_000 and abs(got["x", "b\"1"] - 4_000) <= 1_000
    assert not heavy_hitters(ids.limit(0), ["db", "norm_id"]).collect()
