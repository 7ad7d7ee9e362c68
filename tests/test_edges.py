"""Cases at the edges of matching, reading and validation."""

import gzip

from pyspark.sql import functions as F

from litmine.operators.candidates import literal_prefix
from litmine.operators.entities import generate_dictionary, tag_entities
from litmine.operators.validate import cue_match
from litmine.sources.xml_records import read_xml_records_from_files


def test_alternatives_have_no_common_prefix():
    assert literal_prefix("EGAS[0-9]+|EGAD[0-9]+") == ""
    assert literal_prefix("EGA(S|D)[0-9]+") == "EGA"
    assert literal_prefix(r"A\|B[|x]") == "A"


def test_malformed_cue_leaves_others_alone(spark):
    rows = [("see ena", "(?i)(a"), ("see ena", "(?i)ENA"), ("see ena", "omim"), (None, "x")]
    found = spark.createDataFrame(rows, "w string, c string").select(cue_match("w", "c").alias("hit")).collect()
    assert [r.hit for r in found] == [None, True, False, None]


def test_longest_term_wins_over_leftmost(spark):
    names = spark.createDataFrame([("Gene", "1", "alpha beta"), ("Gene", "2", "beta gamma delta"), ("Gene", "3", "alpha")],
                                  "entity_type string, entity_id string, name string")
    text = spark.createDataFrame([(1, "alpha beta gamma delta alpha".split())], "k int, tokens array<string>")
    found = tag_entities(text, ["k"], generate_dictionary(names)).collect()
    assert sorted((r.start, r.end, r.term) for r in found) == [(0, 1, "alpha"), (1, 4, "beta gamma delta"), (4, 5, "alpha")]


def test_every_record_of_plain_marked_and_compressed_files(spark, tmp_path):
    # Records made up for the test.
    records = "".join(f'<article id="{i}"><p>text</p></article>' for i in range(5))
    (tmp_path / "plain.xml").write_bytes(records.encode())
    (tmp_path / "marked.xml").write_bytes(b"\xef\xbb\xbf" + records.encode())
    (tmp_path / "tail.xml").write_bytes(f"{records}\n</set>\n".encode())
    (tmp_path / "cut.xml").write_bytes((records + '<article id="5"><p>te').encode())
    with gzip.open(tmp_path / "packed.xml.gz", "wb") as file:
        file.write(records.encode())
    found = read_xml_records_from_files(spark, str(tmp_path)).groupBy("path").agg(F.sort_array(F.collect_list("record_no")).alias("n"))
    assert {r.path.rsplit("/", 1)[1]: r.n for r in found.collect()} == dict.fromkeys(
        ("plain.xml", "marked.xml", "tail.xml", "cut.xml", "packed.xml.gz"), [0, 1, 2, 3, 4])
