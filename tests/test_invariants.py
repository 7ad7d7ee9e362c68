"""Invariants: results do not depend on partitioning; id normalisation laws on generated strings."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from litmine.functions.ids import doi_prefix, normalize_id
from litmine.plans.citations import citations_frame


def test_citations_do_not_depend_on_partitions(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, citations_frame(spark, d).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, citations_frame(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many and len(one) > 0


IDS = st.lists(st.tuples(st.sampled_from(["doi", "pfam", "gen"]),
                         st.text(alphabet=st.sampled_from(list("abAB09./)ß_-é")), max_size=12)),
               min_size=1, max_size=60)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(IDS)
def test_normalize_laws(spark, rows):
    df = spark.createDataFrame(rows, "db string, id string")
    once = df.withColumn("n1", normalize_id("db", "id")).withColumn("n2", normalize_id("db", "n1"))
    lower = df.withColumn("a", normalize_id("db", F.lower("id"))).withColumn("b", normalize_id("db", F.upper("id")))
    for r in once.collect():
        # Only one trailing ')' is dropped per pass, so '))' is the one exception.
        assert r["n1"] == r["n2"] or r["n1"].endswith(")")
        if r["n1"] is not None and r["db"] != "doi":
            assert "." not in r["n1"]
    for r in lower.collect():
        assert r["a"] == r["b"]
    for r in df.select("id", doi_prefix("id").alias("p")).collect():
        assert r["p"] == (r["id"].split("/", 1)[0] if "/" in r["id"] else "")
