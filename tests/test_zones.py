"""Zone extraction, well-formedness, zone markup and article text."""

import xml.dom.minidom as minidom

import pyarrow as pa

from litmine.operators.zones import _parse_batches, article_text_from_parsed, extract_zones, parse_articles, parse_record


def _rec(body):
    return f'<article article-type="x">{body}</article>'


def test_empty_p_yields_nothing_and_inline_text_joins():
    r = parse_record(_rec("<body><p/><p>a <i>b</i> c</p></body>"))
    assert r["ok"]
    assert [(z["kind"], z["text"]) for z in r["zones"]] == [("body_paragraph", "a b c")]


def test_nested_zones_and_own_text():
    r = parse_record(_rec("<body><p>a<list><p>b</p></list></p></body>"))
    zs = r["zones"]
    assert [(z["zone_no"], z["parent_zone_no"], z["text"], z["own_text"]) for z in zs] == \
        [(0, None, "ab", "a"), (1, 0, "b", "b")]


def test_malformed_records_are_rejected():
    assert not parse_record(_rec("<body><p>open</body>"))["ok"]
    bad = parse_record(_rec("<body><p>a&nbsp;b</p></body>"))
    assert not bad["ok"] and "undefined entity" in bad["error"]
    assert parse_record(_rec("<body><p>&amp;&#x3b1;&lt;</p></body>"))["zones"][0]["text"] == "&α<"


def test_all_selectors_and_later_selector_wins():
    xml = _rec(
        "<front><article-meta><title-group><article-title>T</article-title></title-group>"
        "<abstract><title>AbsT</title><p>abs</p></abstract><fn-group><fn><p>ffn</p></fn></fn-group></article-meta></front>"
        "<body><sec><title>Intro</title><p>body</p><mixed-citation><article-title>cited</article-title></mixed-citation>"
        "<table-wrap><table><tr><td>c1</td><th>h1</th></tr></table></table-wrap></sec>"
        "<SecTag type=\"ACK_FUND\"><sec><p>fund</p></sec></SecTag><ANNO><p>anno</p></ANNO></body>"
        "<back><ack><p>plain ack</p></ack><fig><caption><p>cap</p></caption></fig><fn-group><fn><p>bfn</p></fn></fn-group>"
        "<ref-list><ref>ref1</ref></ref-list></back>")
    r = parse_record(xml)
    kinds = {z["text"]: z["kind"] for z in r["zones"]}
    assert kinds == {"T": "article_title", "AbsT": "abstract_heading", "abs": "abstract_paragraph",
                     "ffn": "front_footnote", "Intro": "body_heading", "body": "body_paragraph",
                     "cited": "cited_title", "c1": "table_cell", "h1": "table_cell", "fund": "funding_paragraph",
                     "anno": "unnested_paragraph", "cap": "back_caption", "bfn": "back_footnote", "ref1": "reference"}
    fund = [z for z in r["zones"] if z["text"] == "fund"][0]
    assert fund["is_funding"] and fund["sectag_type"] == "ACK_FUND"
    cells = [z for z in r["zones"] if z["kind"] == "table_cell"]
    assert [c["table_offset"] for c in cells] == [0, 3]


def _canon(xml):
    return minidom.parseString(xml).documentElement.toxml()


def test_marked_strips_back_to_the_record():
    xml = _rec("<!-- note --><body><p>a<list><p>b</p></list></p><SecTag type=\"ACK_FUND\"><p x=\"1&amp;2\">f</p></SecTag></body>")
    r = parse_record(xml, want_marked=True)
    marked = r["marked"]
    assert "<text4fund><text>f</text></text4fund>" in marked
    stripped = (marked.replace("<text4fund>", "").replace("</text4fund>", "")
                .replace("<text>", "").replace("</text>", ""))
    assert _canon(stripped) == _canon(xml.replace("<!-- note -->", ""))


def test_spark_pass_and_article_text(spark):
    recs = spark.createDataFrame(
        [("f", 0, "A1", _rec("<body><p>a<list><p>b</p></list></p></body>")),
         ("f", 1, "A2", _rec("<body><p>broken</body>"))],
        "path string, record_no int, article_id string, xml string")
    parsed = parse_articles(recs).cache()
    assert extract_zones(parsed).count() == 2
    texts = {r["record_no"]: r["text"] for r in article_text_from_parsed(parsed).collect()}
    assert texts == {0: "abb"}
    assert {r["record_no"]: r["text"] for r in article_text_from_parsed(parsed, nested=False).collect()} == {0: "ab"}


def test_depth_root_and_ancestors_of_nested_zones(spark, tmp_path):
    from litmine.plans.article_queries import q_zone_nesting_depth
    # A record made up for the test.
    text = "<article n='1'><body><p>a<list><p>b<list><p>c</p></list></p></list></p><p>d</p></body></article>"
    spark.createDataFrame([("a.xml", text)], "path string, content string").write.parquet(str(tmp_path / "xml_files.parquet"))
    rows = q_zone_nesting_depth(spark, str(tmp_path)).orderBy("zone_no").collect()
    assert [(r.zone_no, r.depth, r.root_zone_no, sorted(r.ancestors)) for r in rows] == \
        [(0, 0, 0, []), (1, 1, 0, [0]), (2, 2, 0, [0, 1]), (3, 0, 3, [])]


def test_long_records_leave_in_small_batches():
    # Records made up for the test.
    xml = f"<article ><body><p>{'long text ' * 40_000}</p></body></article>"
    batch = pa.RecordBatch.from_pylist([{"path": "a", "record_no": n, "article_id": f"PMC{n}", "xml": xml} for n in range(7)])
    sent = list(_parse_batches(False)(iter([batch, batch.slice(0, 0)])))
    assert [b.num_rows for b in sent] == [3, 3, 1]
    assert [r["record_no"] for b in sent for r in b.to_pylist()] == list(range(7))
