"""Reports on the citation links: provenance, growth over time, changes by re-sent articles, linked data.

The reports take links (one row per article, db and normalised id) or verdicts, both small next to the
texts they come from.  Every aggregation combines map-side, so a record that very many articles cite costs
each task one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litmine.plans.citations import (
    CitationInputs, accepted_mentions, candidates_by_record, citation_links, citations_frame, filter_blacklist,
    latest_candidates, parsed_articles, validated_candidates,
)
from litmine.session import new_run_dir, read_table
from litmine.sources.sinks import write_text

ARTICLE_IRI = "https://articles.example/"
RECORD_IRI = "https://records.example/"
REFERENCES = "<http://purl.org/dc/terms/references>"
IDENTIFIER = "<http://purl.org/dc/terms/identifier>"


def publication_dates(article_dates: DataFrame) -> DataFrame:
    """``(article_id, published)``: the earliest known date of each article that has one."""
    return article_dates.where("published is not null").groupBy("article_id").agg(F.min("published").alias("published"))


def first_citations(links: DataFrame, article_dates: DataFrame) -> DataFrame:
    """Per cited record, the article that cited it first and where, and how many articles cite it.

    Articles without a date come last; ties go to the shorter, then the smaller ``article_id``.
    """
    order = F.struct(F.col("published").isNull(), "published", F.length("article_id"), "article_id",
                     "first_zone_no", "first_begin")
    return (links.join(publication_dates(article_dates), "article_id", "left").groupBy("db", "norm_id")
            .agg(F.min(order).alias("first"), F.count("*").alias("articles"))
            .select("db", "norm_id", F.col("first.article_id").alias("first_article_id"), "first.published",
                    "first.first_zone_no", "first.first_begin", "articles"))


def monthly_citations(links: DataFrame, articles: DataFrame, article_dates: DataFrame) -> DataFrame:
    """Per month and db: citing articles, their share of the month's ``articles``, records cited for the first time,
    and citing articles of twelve months up to this one.

    An article counts in the month of its earliest date; those without a date are left out.
    """
    month = F.trunc("published", "month").alias("month")
    dates = publication_dates(article_dates).select("article_id", month)
    dated = links.join(dates, "article_id")
    citing = dated.groupBy("month", "db").agg(F.count_distinct("article_id").alias("articles"))
    new = (dated.groupBy("db", "norm_id").agg(F.min("month").alias("month"))
           .groupBy("month", "db").agg(F.count("*").alias("new_records")))
    of_month = (articles.select("article_id").distinct().join(dates, "article_id")
                .groupBy("month").agg(F.count("*").alias("all_articles")))
    number = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy("db").orderBy(number).rangeBetween(-11, 0)
    return (citing.join(new, ["month", "db"], "left").join(of_month, "month")
            .select("month", "db", "articles", (F.col("articles") / F.col("all_articles")).alias("share"),
                    F.coalesce("new_records", F.lit(0)).alias("new_records"),
                    F.sum("articles").over(year).alias("articles_12m")))


def link_changes(links: DataFrame, records: DataFrame) -> DataFrame:
    """Links that each re-sent record adds or removes against the record of the same article just before it.

    ``records(article_id, path, record_no)`` are all records that count, ``links`` the same columns with
    ``db, norm_id``.  Each link is set against its own record and the next one, so no two records are joined.
    """
    by_place = Window.partitionBy("article_id").orderBy("path", "record_no")
    placed = (records.select("article_id", "path", "record_no").distinct()
              .withColumns({"n": F.row_number().over(by_place),
                            "next": F.lead(F.struct("path", "record_no")).over(by_place)}))
    placed = links.select("article_id", "path", "record_no", "db", "norm_id").distinct().join(
        placed, ["article_id", "path", "record_no"])
    now = placed.where("n > 1").select("article_id", "path", "record_no", "db", "norm_id", F.lit(1).alias("side"))
    before = placed.where("next is not null").select("article_id", "next.path", "next.record_no", "db", "norm_id",
                                                     F.lit(-1).alias("side"))
    return (now.union(before).groupBy("article_id", "path", "record_no", "db", "norm_id")
            .agg(F.sum("side").alias("side")).where("side <> 0")
            .select("article_id", "path", "record_no", "db", "norm_id",
                    F.when(F.col("side") > 0, "added").otherwise("removed").alias("change")))


def iri_part(value: str) -> Column:
    """Percent-encoded UTF-8 of all but ASCII letters, digits and ``- . _ ~``."""
    form = F.url_encode(value)
    return F.replace(F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def _literal(value: str) -> Column:
    text = F.col(value)
    for raw, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return F.concat(F.lit('"'), text, F.lit('"'))


def citation_triples(links: DataFrame) -> DataFrame:
    """The links as N-Triples terms: which article references which record, and each record's identifier."""
    article = F.concat(F.lit("<" + ARTICLE_IRI), iri_part("article_id"), F.lit(">"))
    record = F.concat(F.lit("<" + RECORD_IRI), iri_part("db"), F.lit("/"), iri_part("norm_id"), F.lit(">"))
    # One pass over the links gives both triples; only the identifiers repeat.
    both = F.array(F.struct(article.alias("subject"), F.lit(REFERENCES).alias("predicate"), record.alias("object")),
                   F.struct(record.alias("subject"), F.lit(IDENTIFIER).alias("predicate"), _literal("norm_id").alias("object")))
    return links.select(F.inline(both)).distinct()


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    """Triples of an N-Triples folder that ``citation_triples`` filled, one row per line."""
    parts = F.split("value", " ", 3)
    return spark.read.text(path).select(parts[0].alias("subject"), parts[1].alias("predicate"),
                                        F.regexp_replace(parts[2], r" \.$", "").alias("object"))


def record_first_citation(spark: SparkSession, tables: str) -> DataFrame:
    """The earliest article citing each database record."""
    return first_citations(citations_frame(spark, tables), read_table(spark, tables, "article_dates"))


def _one_pass(spark: SparkSession, tables: str) -> tuple[CitationInputs, DataFrame]:
    inputs = CitationInputs(spark, tables)
    return inputs, candidates_by_record(parsed_articles(spark, tables), inputs.rules)


def citation_trends(spark: SparkSession, tables: str) -> DataFrame:
    """How often each database is cited, by publication month."""
    inputs, rows = _one_pass(spark, tables)
    verdicts = validated_candidates(latest_candidates(rows), inputs.registry, inputs.cache, inputs.prefixes)
    links = citation_links(filter_blacklist(accepted_mentions(verdicts), inputs.stop_list))
    return monthly_citations(links, rows.where("article_id is not null"), read_table(spark, tables, "article_dates"))


def citation_changes_by_resend(spark: SparkSession, tables: str) -> DataFrame:
    """Citation links that each re-sent article record adds or removes."""
    inputs, rows = _one_pass(spark, tables)
    verdicts = validated_candidates(rows.where("rule_no is not null"), inputs.registry, inputs.cache, inputs.prefixes)
    accepted = filter_blacklist(verdicts.where("status = 'accepted'"), inputs.stop_list)
    return link_changes(accepted, rows.where("article_id is not null"))


def export_citation_triples(spark: SparkSession, tables: str) -> DataFrame:
    """Write the citation links as N-Triples text and return the triples in the written files."""
    path = new_run_dir(spark, "citation-triples")
    line = F.concat_ws(" ", "subject", "predicate", "object", F.lit("."))
    write_text(citation_triples(citations_frame(spark, tables)).select(line.alias("line")), "line", path)
    return read_triples(spark, path)
