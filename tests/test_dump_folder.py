"""Dump files in every form give the same records, one that ends inside a record included."""

import gzip
import os
from litmine.sources.xml_records import read_xml_records_from_files

# Dumps made up for the test: the first ends inside a record, the second right after one, the third has none.
DUMPS = {"open": '<article a="1"><body><p>One word.</p></body></article> x <article a="2">cut <article off',
         "closed": '<article a="3"><body><p>Two</body></article>junk<article a="4"><body><p>é</p></body></article>',
         "none": "no records </article>"}


def write_forms(folder):
    for name, text in DUMPS.items():
        data = text.encode("utf-8")
        (folder / f"{name}-plain.xml").write_bytes(data)
        (folder / f"{name}-mark.xml").write_bytes(b"\xef\xbb\xbf" + data)
        (folder / f"{name}-zip.xml.gz").write_bytes(gzip.compress(data))


def by_form(rows, *columns):
    found = {"plain": [], "mark": [], "zip": []}
    for r in rows:
        name, form = os.path.basename(r["path"]).split(".")[0].split("-")
        found[form].append((name, r["record_no"], *[r[c] for c in columns]))
    return {form: sorted(rows) for form, rows in found.items()}


def test_forms_give_the_same_records(spark, tmp_path):
    write_forms(tmp_path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("30", old):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = by_form(read_xml_records_from_files(spark, str(tmp_path)).collect(), "xml")
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        assert [row[:2] for row in found["plain"]] == [("closed", 0), ("closed", 1), ("open", 0)]
        assert found["plain"] == found["mark"] == found["zip"]
