"""Text zones of articles: the well-formedness check, zone extraction and zone markup.

Built-in ``xpath`` cannot do this job: it returns nulls for mixed content,
loses paragraph boundaries, takes only constant paths and fails the whole query
on one malformed record.  So each record is parsed once, inside an
Arrow-batched ``mapInArrow`` task, with the standard library's expat parser
(namespace processing off, since ``z:`` prefixes are never declared, and no
external entities).  The pass only reports structure: for every zone its kind,
nesting, ancestors of interest and text.  Everything downstream (sections,
funding, scopes, candidates, validation) is Spark expressions over those rows.

Zone selectors, in priority order (when several match, the later one wins):

====  ==============================  =====================
 #    selector                        kind
====  ==============================  =====================
Z1    front//article-title            article_title
Z2    front//fn//p                    front_footnote
Z3    body//article-title             cited_title
Z4    abstract//title                 abstract_heading
Z5    body//title                     body_heading
Z6    abstract//p                     abstract_paragraph
Z7    body//p                         body_paragraph
Z8    back//caption//p                back_caption
Z9    back//fn//p                     back_footnote
Z10   back//ref                       reference
Z11   //td | //th                     table_cell
Z12   SecTag[@type='ACK_FUND']//p     funding_paragraph
Z13   ANNO/p                          unnested_paragraph
====  ==============================  =====================
"""

from __future__ import annotations

import xml.parsers.expat as expat
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.session import prepare_workers

ZONE_KINDS = [
    "article_title", "front_footnote", "cited_title", "abstract_heading", "body_heading",
    "abstract_paragraph", "body_paragraph", "back_caption", "back_footnote", "reference",
    "table_cell", "funding_paragraph", "unnested_paragraph",
]

ZONE_TYPE = T.StructType([
    T.StructField("zone_no", T.IntegerType()),
    T.StructField("parent_zone_no", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("own_text", T.StringType()),
    T.StructField("sectag_type", T.StringType()),
    T.StructField("in_table", T.BooleanType()),
    T.StructField("in_fig", T.BooleanType()),
    T.StructField("in_ack", T.BooleanType()),
    T.StructField("is_funding", T.BooleanType()),
    T.StructField("table_no", T.IntegerType()),
    T.StructField("table_offset", T.IntegerType()),
    T.StructField("cell_offset", T.IntegerType()),
    T.StructField("top_sec_no", T.IntegerType()),
])

PARSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("zones", T.ArrayType(ZONE_TYPE)),
    T.StructField("sec_titles", T.ArrayType(T.StringType())),
    T.StructField("marked", T.StringType()),
])

# Characters of XML whose parsed records a worker holds before it sends them on; parsed, they take many times the room.
_HELD_CHARS = 1_000_000

_TRACKED = ("front", "body", "back", "abstract", "fn", "caption", "table-wrap", "table", "fig", "ack")


def _kind_of(name: str, parent: str | None, c: dict, ack_fund: int) -> str | None:
    """Apply Z1..Z13 in order; the last matching selector decides."""
    kind = None
    if name == "article-title" and c["front"]:
        kind = "article_title"
    if name == "p" and c["front"] and c["fn"]:
        kind = "front_footnote"
    if name == "article-title" and c["body"]:
        kind = "cited_title"
    if name == "title" and c["abstract"]:
        kind = "abstract_heading"
    if name == "title" and c["body"]:
        kind = "body_heading"
    if name == "p" and c["abstract"]:
        kind = "abstract_paragraph"
    if name == "p" and c["body"]:
        kind = "body_paragraph"
    if name == "p" and c["back"] and c["caption"]:
        kind = "back_caption"
    if name == "p" and c["back"] and c["fn"]:
        kind = "back_footnote"
    if name == "ref" and c["back"]:
        kind = "reference"
    if name in ("td", "th"):
        kind = "table_cell"
    if name == "p" and ack_fund:
        kind = "funding_paragraph"
    if name == "p" and parent == "ANNO":
        kind = "unnested_paragraph"
    return kind


def _esc_text(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _esc_attr(s: str) -> str:
    return (s.replace("&", "&amp;").replace("<", "&lt;").replace('"', "&quot;")
            .replace("\n", "&#10;").replace("\t", "&#9;").replace("\r", "&#13;"))


class _RecordParser:
    """One pass over one record: zones, section titles and optional zone markup."""

    def __init__(self, want_marked: bool):
        self.want_marked = want_marked
        self.counts = {k: 0 for k in _TRACKED}
        self.stack: list[dict] = []          # open elements
        self.sectags: list[str | None] = []  # types of open SecTag elements
        self.ack_fund = 0
        self.tables: list[int] = []          # numbers of open table elements
        self.n_tables = 0
        self.sec_depth = 0
        self.top_sec = None
        self.sec_titles: list[str | None] = []
        self.chunks: list[str] = []          # all character data, in order
        self.pos = 0                         # code points seen so far
        self.zones: list[dict] = []          # in start-tag order
        self.open_zone: list[int] = []       # indexes into self.zones
        self.out: list[str] = []             # marked output pieces

    # expat callbacks -------------------------------------------------------
    def start(self, name, attrs):
        parent = self.stack[-1] if self.stack else None
        if parent is not None:
            parent["children"] = True
        attr_map = dict(zip(attrs[0::2], attrs[1::2]))
        kind = _kind_of(name, parent["name"] if parent else None, self.counts, self.ack_fund)
        frame = {"name": name, "children": False, "zone": None, "start": self.pos,
                 "sectag": False, "table": False, "top_sec": False, "title_of_top": False}
        if self.want_marked:
            self.out.append("<" + name + "".join(f' {k}="{_esc_attr(v)}"' for k, v in attr_map.items()) + ">")
        if kind is not None:
            zi = len(self.zones)
            self.zones.append({
                "kind": kind, "start": self.pos, "end": None, "keep": False,
                "parent": self.open_zone[-1] if self.open_zone else None,
                "sectag_type": next((t for t in reversed(self.sectags) if t is not None), None),
                "in_table": bool(self.counts["table-wrap"] or self.counts["table"]),
                "in_fig": bool(self.counts["fig"]), "in_ack": bool(self.counts["ack"]),
                "is_funding": bool(self.ack_fund),
                "table_no": self.tables[-1] if self.tables else None,
                "top_sec_no": self.top_sec if self.sec_depth else None,
                "out_slot": len(self.out) if self.want_marked else None,
            })
            if self.want_marked:
                self.out.append("")  # becomes the opening wrapper if the zone is kept
            frame["zone"] = zi
            self.open_zone.append(zi)
        if name in self.counts:
            self.counts[name] += 1
        if name == "SecTag":
            t = attr_map.get("type")
            self.sectags.append(t)
            frame["sectag"] = True
            if t == "ACK_FUND":
                self.ack_fund += 1
        if name == "table":
            self.tables.append(self.n_tables)
            self.n_tables += 1
            frame["table"] = True
        if name == "sec":
            if self.sec_depth == 0 and self.counts["body"]:
                self.top_sec = len(self.sec_titles)
                self.sec_titles.append(None)
                frame["top_sec"] = True
            if self.sec_depth or frame["top_sec"]:
                self.sec_depth += 1
                frame["in_sec"] = True
        if (name == "title" and parent is not None and parent.get("top_sec")
                and self.sec_titles[self.top_sec] is None):
            frame["title_of_top"] = True
        self.stack.append(frame)

    def end(self, name):
        frame = self.stack.pop()
        if name in self.counts:
            self.counts[name] -= 1
        if frame["sectag"]:
            t = self.sectags.pop()
            if t == "ACK_FUND":
                self.ack_fund -= 1
        if frame["table"]:
            self.tables.pop()
        if frame.get("in_sec"):
            self.sec_depth -= 1
        if frame["title_of_top"]:
            self.sec_titles[self.top_sec] = "".join(self._text_since(frame["start"]))
        zi = frame["zone"]
        if zi is not None:
            self.open_zone.pop()
            z = self.zones[zi]
            z["end"] = self.pos
            z["keep"] = frame["children"] or self.pos > frame["start"]
            if self.want_marked and z["keep"]:
                fund = z["is_funding"]
                self.out[z["out_slot"]] = "<text4fund><text>" if fund else "<text>"
                self.out.append("</text></text4fund>" if fund else "</text>")
        if self.want_marked:
            self.out.append("</" + name + ">")

    def chars(self, data):
        if self.stack and data:
            self.chunks.append(data)
            self.pos += len(data)
            if self.want_marked:
                self.out.append(_esc_text(data))

    def pi(self, target, data):
        if self.want_marked:
            self.out.append(f"<?{target} {data}?>" if data else f"<?{target}?>")

    # helpers ---------------------------------------------------------------
    def _text_since(self, start: int) -> list[str]:
        # Rebuilt lazily from the flat text below; titles are short, so scan back.
        buf, n = [], self.pos
        for ch in reversed(self.chunks):
            if n <= start:
                break
            buf.append(ch[max(0, start - (n - len(ch))):])
            n -= len(ch)
        return list(reversed(buf))

    def result(self):
        text = "".join(self.chunks)
        kept = [i for i, z in enumerate(self.zones) if z["keep"]]
        new_no = {old: k for k, old in enumerate(kept)}
        # Own text: the zone's text minus the text of its kept child zones.
        children: dict[int, list[int]] = {}
        for i in kept:
            p = self.zones[i]["parent"]
            if p is not None:
                children.setdefault(p, []).append(i)
        table_len: dict[int, int] = {}
        cells_len: dict[int, int] = {}
        out = []
        for i in kept:
            z = self.zones[i]
            parts, cur = [], z["start"]
            for c in children.get(i, []):
                cz = self.zones[c]
                parts.append(text[cur:cz["start"]])
                cur = cz["end"]
            parts.append(text[cur:z["end"]])
            ztext = text[z["start"]:z["end"]]
            table_offset = cell_offset = None
            if z["kind"] == "table_cell" and z["table_no"] is not None:
                cell_offset = cells_len.get(z["table_no"], 0)
                cells_len[z["table_no"]] = cell_offset + len(ztext) + 1
                if z["parent"] is None:
                    table_offset = table_len.get(z["table_no"], 0)
                    table_len[z["table_no"]] = table_offset + len(ztext) + 1
            out.append({
                "zone_no": new_no[i],
                "parent_zone_no": new_no.get(z["parent"]) if z["parent"] is not None else None,
                "kind": z["kind"], "text": ztext, "own_text": "".join(parts),
                "sectag_type": z["sectag_type"], "in_table": z["in_table"], "in_fig": z["in_fig"],
                "in_ack": z["in_ack"], "is_funding": z["is_funding"], "table_no": z["table_no"],
                "table_offset": table_offset, "cell_offset": cell_offset, "top_sec_no": z["top_sec_no"],
            })
        marked = "".join(self.out) if self.want_marked else None
        return out, self.sec_titles, marked


def parse_record(xml: str, want_marked: bool = False) -> dict:
    """Parse one record; a parse error rejects the whole record with its message."""
    rp = _RecordParser(want_marked)
    p = expat.ParserCreate()
    p.ordered_attributes = True
    p.buffer_text = True
    p.StartElementHandler = rp.start
    p.EndElementHandler = rp.end
    p.CharacterDataHandler = rp.chars
    p.ProcessingInstructionHandler = rp.pi
    try:
        p.Parse(xml, True)
    except expat.ExpatError as e:
        return {"ok": False, "error": f"not well-formed: {expat.ErrorString(e.code)} "
                                      f"at line {e.lineno}, column {e.offset}",
                "zones": None, "sec_titles": None, "marked": None}
    zones, titles, marked = rp.result()
    return {"ok": True, "error": None, "zones": zones, "sec_titles": titles, "marked": marked}


def _parse_batches(want_marked: bool):
    arrow_schema = pa.schema([
        pa.field("path", pa.string()), pa.field("record_no", pa.int32()),
        pa.field("article_id", pa.string()), pa.field("ok", pa.bool_()), pa.field("error", pa.string()),
        pa.field("zones", pa.list_(pa.struct([
            pa.field("zone_no", pa.int32()), pa.field("parent_zone_no", pa.int32()),
            pa.field("kind", pa.string()), pa.field("text", pa.large_string()),
            pa.field("own_text", pa.large_string()), pa.field("sectag_type", pa.string()),
            pa.field("in_table", pa.bool_()), pa.field("in_fig", pa.bool_()), pa.field("in_ack", pa.bool_()),
            pa.field("is_funding", pa.bool_()), pa.field("table_no", pa.int32()),
            pa.field("table_offset", pa.int32()), pa.field("cell_offset", pa.int32()),
            pa.field("top_sec_no", pa.int32()),
        ]))),
        pa.field("sec_titles", pa.list_(pa.string())),
        pa.field("marked", pa.large_string()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for path, rno, aid, xml in zip(*map(batch.column, ("path", "record_no", "article_id", "xml"))):
                xml = xml.as_py()
                r = parse_record(xml, want_marked)
                r.update(path=path.as_py(), record_no=rno.as_py(), article_id=aid.as_py())
                rows.append(r)
                held += len(xml)
                if held >= _HELD_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return run


def parse_articles(records: DataFrame, want_marked: bool = False) -> DataFrame:
    """One row per record: ok, error, zones (array), sec_titles and, on request, marked XML.

    Only the four needed columns travel to the Python worker.
    """
    prepare_workers(records.sparkSession)
    slim = records.select("path", "record_no", "article_id", "xml")
    return slim.mapInArrow(_parse_batches(want_marked), PARSED_SCHEMA)


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Every record once with its verdict: path, record_no, article_id, ok, error."""
    return parsed.select("path", "record_no", "article_id", "ok", "error")


def zone_section():
    """Section of a zone: nearest SecTag type, else TABLE / FIG / ACK by enclosing element."""
    z = F.col("z")
    return F.coalesce(z.sectag_type, F.when(z.in_table, "TABLE"), F.when(z.in_fig, "FIG"),
                      F.when(z.in_ack, "ACK"))


def explode_zones(parsed: DataFrame) -> DataFrame:
    """One row per zone of each well-formed record (narrow: no shuffle)."""
    z = F.col("z")
    return (parsed.where("ok").select("path", "record_no", "article_id", "sec_titles",
                                      F.explode("zones").alias("z"))
            .select("path", "record_no", "article_id",
                    z.zone_no.alias("zone_no"), z.parent_zone_no.alias("parent_zone_no"),
                    z.kind.alias("kind"), zone_section().alias("section"),
                    z.is_funding.alias("is_funding"), z.text.alias("text"), z.own_text.alias("own_text"),
                    z.in_table.alias("in_table"), z.in_fig.alias("in_fig"), z.in_ack.alias("in_ack"),
                    z.table_no.alias("table_no"), z.table_offset.alias("table_offset"),
                    F.try_element_at("sec_titles", z.top_sec_no + 1).alias("sec_title"),
                    z.top_sec_no.alias("top_sec_no")))


ZONE_COLUMNS = ["path", "record_no", "article_id", "zone_no", "parent_zone_no", "kind", "section",
                "is_funding", "text"]


def extract_zones(parsed: DataFrame) -> DataFrame:
    """The public zone table: one row per zone with its section and funding flag."""
    return explode_zones(parsed).select(*ZONE_COLUMNS)


def funding_zones(zones: DataFrame) -> DataFrame:
    """Zones inside a SecTag of type exactly ACK_FUND, whatever their kind."""
    return zones.where("is_funding").select("path", "record_no", "article_id", "zone_no", "kind", "text")


def mark_zones(parsed: DataFrame) -> DataFrame:
    """Each well-formed record rewritten with every zone wrapped in ``<text>``."""
    return parsed.where("ok").select("path", "record_no", "article_id", "marked")


def article_text(zones: DataFrame, sep: str = "", nested: bool = True) -> DataFrame:
    """One string per record: zone texts joined by ``sep`` in zone order.

    With ``nested`` every zone counts, so nested text repeats once per enclosing
    zone; without it only zones that have no parent zone count.  The per-record
    collection is bounded by the record's size.
    """
    src = zones if nested else zones.where(F.col("parent_zone_no").isNull())
    return (src.groupBy("path", "record_no", "article_id")
            .agg(F.array_sort(F.collect_list(F.struct("zone_no", "text"))).alias("zs"))
            .select("path", "record_no", "article_id",
                    F.array_join(F.transform("zs", lambda x: x["text"]), sep).alias("text"),
                    F.size("zs").cast("int").alias("n_zones")))


def article_text_from_parsed(parsed: DataFrame, sep: str = "", nested: bool = True) -> DataFrame:
    """As :func:`article_text`, but straight from the parsed arrays: no shuffle at all."""
    zs = F.col("zones") if nested else F.filter("zones", lambda z: z["parent_zone_no"].isNull())
    return (parsed.where("ok").select("path", "record_no", "article_id", zs.alias("zs"))
            .where(F.size("zs") > 0)
            .select("path", "record_no", "article_id",
                    F.array_join(F.transform("zs", lambda x: x["text"]), sep).alias("text"),
                    F.size("zs").cast("int").alias("n_zones")))
