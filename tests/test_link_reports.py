"""Reports on citation links, on small rows made up for the tests, and their laws on the article tables."""

import os
from datetime import date

from pyspark.sql import functions as F

from litmine.plans.citations import citations_frame
from litmine.plans.link_reports import (
    citation_changes_by_resend, citation_trends, first_citations, link_changes, monthly_citations,
    publication_dates, record_first_citation,
)
from litmine.session import read_table

LINKS = "article_id string, db string, norm_id string, mentions long, first_zone_no int, first_begin int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def made_up_links(spark):
    return spark.createDataFrame([("PMC999", "pdb", "1ABC", 1, 4, 7), ("PMC1000", "pdb", "1ABC", 2, 1, 2),
                                  ("PMC5", "pdb", "1ABC", 1, 0, 0), ("PMC5", "pdb", "2XYZ", 1, 3, 3),
                                  ("PMC7", "pdb", "2XYZ", 1, 9, 9)], LINKS)


def made_up_dates(spark):
    return spark.createDataFrame([("PMC999", "epub", date(2020, 3, 5)), ("PMC999", "ppub", date(2020, 5, 1)),
                                  ("PMC1000", "epub", date(2020, 3, 5)), ("PMC5", "epub", None),
                                  ("PMC7", "epub", date(2021, 2, 1)), ("PMC8", "epub", date(2020, 3, 31)),
                                  ("PMC7", "epub", date(2021, 2, 1))], "article_id string, date_type string, published date")


def test_first_citation_prefers_dates_then_shorter_ids(spark):
    got = rows(first_citations(made_up_links(spark), made_up_dates(spark)))
    assert got == [("pdb", "1ABC", "PMC999", date(2020, 3, 5), 4, 7, 3), ("pdb", "2XYZ", "PMC7", date(2021, 2, 1), 9, 9, 2)]


def test_first_citation_without_any_date(spark):
    got = rows(first_citations(made_up_links(spark), made_up_dates(spark).limit(0)))
    assert got == [("pdb", "1ABC", "PMC5", None, 0, 0, 3), ("pdb", "2XYZ", "PMC5", None, 3, 3, 2)]


def test_monthly_citations(spark):
    articles = spark.createDataFrame([("PMC999",), ("PMC1000",), ("PMC5",), ("PMC7",), ("PMC8",), ("PMC8",)], "article_id string")
    got = rows(monthly_citations(made_up_links(spark), articles, made_up_dates(spark)))
    # February 2021 still sees March 2020: eleven months earlier.
    assert got == [(date(2020, 3, 1), "pdb", 2, 2 / 3, 1, 2), (date(2021, 2, 1), "pdb", 1, 1.0, 1, 3)]


def test_link_changes_between_neighbouring_records(spark):
    # Article A is sent three times (the last one without links), B once.
    records = spark.createDataFrame([("A", "f1", 0), ("A", "f1", 3), ("A", "f2", 0), ("B", "f1", 1)],
                                    "article_id string, path string, record_no int")
    links = spark.createDataFrame([("A", "f1", 0, "pdb", "X"), ("A", "f1", 0, "pdb", "Y"), ("A", "f1", 3, "pdb", "Y"),
                                   ("A", "f1", 3, "pdb", "Y"), ("A", "f1", 3, "omim", "Z"), ("B", "f1", 1, "pdb", "X")],
                                  "article_id string, path string, record_no int, db string, norm_id string")
    assert rows(link_changes(links, records)) == sorted([
        ("A", "f1", 3, "pdb", "X", "removed"), ("A", "f1", 3, "omim", "Z", "added"),
        ("A", "f2", 0, "pdb", "Y", "removed"), ("A", "f2", 0, "omim", "Z", "removed")], key=repr)


def test_laws_on_article_tables(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    links = citations_frame(spark, tables).cache()
    dated = links.join(publication_dates(read_table(spark, tables, "article_dates")), "article_id")

    first = record_first_citation(spark, tables).agg(F.count("*"), F.sum("articles")).first()
    assert tuple(first) == (links.select("db", "norm_id").distinct().count(), links.count())

    trends = citation_trends(spark, tables).groupBy("db").agg(F.sum("articles"), F.sum("new_records"))
    assert rows(trends) == rows(dated.groupBy("db").agg(F.count_distinct("article_id"), F.count_distinct("norm_id")))

    changes = citation_changes_by_resend(spark, tables)
    # Per article and record, additions minus removals are -1, 0 or 1, and 1 only for links that the article has in the end.
    net = changes.groupBy("article_id", "db", "norm_id").agg(F.sum(F.when(F.col("change") == "added", 1).otherwise(-1)).alias("net"))
    assert net.where("abs(net) > 1").isEmpty()
    assert net.where("net = 1").join(links, ["article_id", "db", "norm_id"], "left_anti").isEmpty()
    assert net.where("net = -1").join(links, ["article_id", "db", "norm_id"], "left_semi").isEmpty()
