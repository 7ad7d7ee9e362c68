"""Related articles against all pairs, with records that few and very many articles cite."""

import random
from fractions import Fraction

import pytest

from litmine.plans.related import most_related


def plain(links, k):
    cited = {}
    for article, db, record in links:
        if None not in (article, db, record):
            cited.setdefault(article, set()).add((db, record))
    found = []
    for a, mine in cited.items():
        near = [(-Fraction(len(mine & other), len(mine | other)), -len(mine & other), b) for b, other in cited.items() if b != a and mine & other]
        found += [(a, rank, b, -shared, float(-likeness)) for rank, (likeness, shared, b) in enumerate(sorted(near)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("common", [1, 6, 10**6])
def test_equals_all_pairs(spark, common):
    rng = random.Random(4)
    links = [(None, "pdb", "R1"), ("PMC1", None, "R1"), ("PMC0", "omim", "alone")]
    for i in range(70):
        article = f"PMC{i}"
        links += [(article, "pdb", f"R{min(int(rng.expovariate(0.3)), 30)}") for _ in range(rng.randint(1, 5))] + [(article, "pfam", "hot")] * (i % 3)
    df = spark.createDataFrame(links, "article_id string, db string, norm_id string")
    assert sorted(map(tuple, most_related(df, k=4, common=common).collect())) == plain(links, 4)


def test_without_links(spark):
    assert not most_related(spark.createDataFrame([], "article_id string, db string, norm_id string")).collect()


def test_blocks_and_shards(spark):
    # Every article cites the same record and few others, so nearly all pairs are related and no two articles are alike.
    rng = random.Random(5)
    links = [(f"PMC{i}", "pdb", r) for i in range(90) for r in ["hot", f"own {i}", *{f"R{rng.randint(0, 12)}" for _ in range(i % 7)}]]
    df = spark.createDataFrame(links, "article_id string, db string, norm_id string")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = most_related(df, k=3, common=5, block=20, shard=30).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sorted(map(tuple, found)) == plain(links, 3)
