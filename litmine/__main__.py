"""Command line: run a litmine job over a folder of input tables.

    python -m litmine citations  --tables DIR --out DIR [--xml-glob 'dumps/*.xml']
    python -m litmine validator  --tables DIR --out DIR
    python -m litmine pos-tags   --tables DIR --out DIR [--xml-glob 'dumps/*.xml']
    python -m litmine lookups    --tables DIR --out DIR
    python -m litmine query NAME --tables DIR          (prints the first rows of a named query)

``--tables`` holds the Parquet inputs (xml_files, tagged_docs, rule_files,
cache_lines, prefix_lines, id_registry, stop_list, pos_corpus, ...).  With
``--xml-glob`` the citation and POS jobs read dump files from storage, split-parallel,
instead of the xml_files table.  Outputs go to ``--out``; run it on a fresh
folder.
"""

from __future__ import annotations

import argparse
import sys

from litmine.session import build_session, read_table


def _queries():
    from litmine.plans import article_queries, cue_words, link_reports, lookup_queries, recheck, tagged_queries, text_queries
    out = {f.__name__: f for f in (link_reports.record_first_citation, link_reports.citation_trends,
                                   link_reports.citation_changes_by_resend, link_reports.export_citation_triples,
                                   recheck.recheck_validated_ids, cue_words.suggest_cue_words)}
    for mod in (article_queries, tagged_queries, lookup_queries, text_queries):
        out.update({n[2:]: f for n, f in vars(mod).items() if n.startswith("q_") and callable(f)})
    return out


def _articles(spark, args):
    """The table of dump files and None or, with ``--xml-glob``, None and the records of files on storage."""
    if not args.xml_glob:
        return read_table(spark, args.tables, "xml_files"), None
    from litmine.sources.xml_records import read_xml_records_from_files
    return None, read_xml_records_from_files(spark, args.xml_glob)


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="litmine")
    ap.add_argument("job", choices=["citations", "validator", "pos-tags", "lookups", "query"])
    ap.add_argument("name", nargs="?", help="query name for the 'query' job")
    ap.add_argument("--tables", required=True)
    ap.add_argument("--out")
    ap.add_argument("--xml-glob")
    ap.add_argument("--master", default="local[*]")
    ap.add_argument("--partitions", type=int, default=200)
    args = ap.parse_args(argv)
    spark = build_session(master=args.master, shuffle_partitions=args.partitions)
    if args.job == "query":
        _queries()[args.name](spark, args.tables).show(20, truncate=80)
        return 0
    if not args.out:
        ap.error("--out is required for jobs")
    if args.job == "citations":
        from litmine.plans.citations import CitationInputs, run_article_citations
        xml_files, records = _articles(spark, args)
        paths = run_article_citations(spark, xml_files, CitationInputs(spark, args.tables), args.out, records=records)
    elif args.job == "validator":
        from litmine.plans.tagged_queries import Lookups, run_validator
        paths = run_validator(spark, read_table(spark, args.tables, "tagged_docs"), Lookups(spark, args.tables),
                              args.out)
    elif args.job == "pos-tags":
        from litmine.plans.text_queries import run_pos_job
        xml_files, records = _articles(spark, args)
        paths = run_pos_job(spark, xml_files, read_table(spark, args.tables, "pos_corpus"), args.out, records=records)
    else:
        from litmine.plans.lookup_queries import run_lookup_tables
        paths = run_lookup_tables(spark, read_table(spark, args.tables, "cache_lines"),
                                  read_table(spark, args.tables, "prefix_lines"), args.out)
    for k, v in paths.items():
        print(f"{k}\t{v}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
