"""Record cutting from dump files, from a table and from split files, and the text sink."""

import os
import tempfile
from litmine.sources.xml_records import read_xml_records, read_xml_records_from_files

# A dump file made up for the test: a bare placeholder, junk between records, an id per record.
DUMP = ("<?xml version=\"1.0\"?>\n<set>\n<!-- c -->\n<article>placeholder</article>\n"
        + "".join(f'<article n="{i}"><front><article-id pub-id-type="pmcid"> PMC{i} </article-id></front>'
                  f"<body><p>text {i}</p></body></article>\njunk\n" for i in range(40))
        + "</set>\n")


def test_table_records(spark):
    files = spark.createDataFrame([("a.xml", DUMP)], "path string, content string")
    rows = read_xml_records(files, 4).orderBy("record_no").collect()
    assert len(rows) == 40
    assert [r["record_no"] for r in rows] == list(range(40))
    assert rows[3]["article_id"] == "PMC3" and rows[3]["xml"].startswith('<article n="3">')
    assert rows[3]["n_chars"] == len(rows[3]["xml"])


def test_split_files_match_table(spark):
    folder = tempfile.mkdtemp(prefix="litmine-test-")
    for name in ("a.xml", "b.xml"):
        with open(os.path.join(folder, name), "w") as f:
            f.write(DUMP.replace("text", name))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = read_xml_records_from_files(spark, os.path.join(folder, "*.xml")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["path"]), []).append((r["record_no"], r["xml"]))
    for name in ("a.xml", "b.xml"):
        files = spark.createDataFrame([(name, DUMP.replace("text", name))], "path string, content string")
        expected = sorted((r["record_no"], r["xml"]) for r in read_xml_records(files).collect())
        assert sorted(by_file[name]) == expected


def test_files_ending_with_end_tag_or_unclosed(spark):
    # Small dump files made up for the test.
    folder = tempfile.mkdtemp(prefix="litmine-test-")
    contents = {"a.xml": '<article a="1">x</article>\n<article a="2">y</article>',
                "b.xml": 'head<article a="3">z</article>tail<article a="4">unclosed',
                "c.xml": '<article a="5">é</article>\n'}
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    got = sorted((os.path.basename(r["path"]), r["record_no"], r["xml"])
                 for r in read_xml_records_from_files(spark, os.path.join(folder, "*.xml")).collect())
    files = spark.createDataFrame(list(contents.items()), "path string, content string")
    expected = sorted((r["path"], r["record_no"], r["xml"]) for r in read_xml_records(files).collect())
    assert got == expected
    assert len(got) == 4
