"""Read tagged documents: sentences, validation scopes and candidate elements.

Tagged text looks like::

    <SecTag type="METHODS"><SENT sid="7" pm="."><plain>Reads are at ENA as
    <z:acc db="ena" valmethod="cached" domain="embl" context="(?i)ena"
    wsize="500" sec="REF">AB123456</z:acc>.</plain></SENT></SecTag>

Wrappers are optional and the text is not always well-formed, so it is read
with a tolerant tag scanner rather than an XML parser, once per document in an
Arrow-batched ``mapInArrow`` task.  The scan reports structure only:

* sentences (``SENT`` elements) in document order with their tag-free text;
* validation scopes: every sentence of a ``SecTag`` typed exactly ``TABLE``
  joins one scope (texts joined by one space), any other sentence is a scope;
* candidates: ``<z:acc>`` elements that carry a ``valmethod`` attribute, with
  their attributes as written, their surface text, their code-point offsets in
  the sentence text and in the scope text, and their character span in the
  markup (for rewriting).  Elements without ``valmethod`` (already validated
  ones) are text like any other markup.

Verdicts are computed by Spark from these rows (``operators.validate``).
"""

from __future__ import annotations

import re
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.session import ship_package

CANDIDATE_ELEMENT = "z:acc"

_TOKEN = re.compile(
    r"<!--.*?-->|<!\[CDATA\[(?P<cdata>.*?)\]\]>|<\?.*?\?>|<![^>]*>"
    r"|<(?P<close>/?)(?P<name>[A-Za-z_][\w:.\-]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|(?P<text>[^<]+)|<",
    re.S,
)
_ATTR = re.compile(r"([A-Za-z_][\w:.\-]*)\s*=\s*(?:\"([^\"]*)\"|'([^']*)')")
_ENTITY = re.compile(r"&(#x[0-9a-fA-F]+|#[0-9]+|lt|gt|amp|quot|apos);")
_NAMED = {"lt": "<", "gt": ">", "amp": "&", "quot": '"', "apos": "'"}


def decode(text: str) -> str:
    """Decode the predefined entities and character references; leave others as written."""
    def rep(m):
        e = m.group(1)
        if e[0] == "#":
            try:
                return chr(int(e[2:], 16) if e[1] in "xX" else int(e[1:]))
            except (ValueError, OverflowError):
                return m.group(0)
        return _NAMED[e]
    return _ENTITY.sub(rep, text) if "&" in text else text


def scan_document(markup: str, element: str = CANDIDATE_ELEMENT) -> dict:
    """Sentences, scopes and candidates of one tagged document."""
    sectags: list[tuple[str | None, int]] = []   # open SecTags: (type, occurrence number)
    n_sectags = 0
    sents, scopes, cands = [], [], []
    sent = None            # open sentence: dict with pieces and length
    cand = None            # open candidate
    cand_depth = 0         # nesting of candidate elements inside an open candidate
    table_scope: dict[int, int] = {}   # SecTag occurrence -> scope index
    n_cands = 0

    def section():
        if not sectags:
            return "SENT"
        return sectags[-1][0]

    for m in _TOKEN.finditer(markup):
        name = m.group("name")
        text = m.group("text")
        if text is None and m.group("cdata") is not None:
            text = m.group("cdata")
            raw_text = True
        else:
            raw_text = False
        if text is not None:
            t = text if raw_text else decode(text)
            if sent is not None:
                sent["pieces"].append(t)
                sent["len"] += len(t)
            if cand is not None:
                cand["surface"].append(t)
            continue
        if name is None:
            continue
        attrs_src = m.group("attrs") or ""
        closing = m.group("close") == "/"
        self_closing = attrs_src.rstrip().endswith("/")
        if not closing:
            attrs = {a.group(1): (a.group(2) if a.group(2) is not None else a.group(3))
                     for a in _ATTR.finditer(attrs_src)}
            if name == "SecTag":
                if not self_closing:
                    sectags.append((attrs.get("type"), n_sectags))
                n_sectags += 1
            elif name == "SENT" and not self_closing:
                sec = section()
                sent = {"sent_no": len(sents), "section": sec, "pieces": [], "len": 0}
                if sectags and sectags[-1][0] == "TABLE":
                    occ = sectags[-1][1]
                    if occ in table_scope:
                        sc = scopes[table_scope[occ]]
                        sent["scope_no"], sent["scope_offset"] = sc["scope_no"], sc["len"] + 1
                        sc["len"] += 1
                        sc["n_sents"] += 1
                    else:
                        table_scope[occ] = len(scopes)
                        sent["scope_no"], sent["scope_offset"] = len(scopes), 0
                        scopes.append({"scope_no": len(scopes), "section": sec, "first_sent_no": sent["sent_no"],
                                       "n_sents": 1, "len": 0, "parts": []})
                else:
                    sent["scope_no"], sent["scope_offset"] = len(scopes), 0
                    scopes.append({"scope_no": len(scopes), "section": sec, "first_sent_no": sent["sent_no"],
                                   "n_sents": 1, "len": 0, "parts": []})
            elif name == element:
                if cand is not None:
                    cand_depth += 0 if self_closing else 1
                elif "valmethod" in attrs:
                    c = {
                        "cand_no": n_cands, "sent_no": sent["sent_no"] if sent else None,
                        "section": section(),
                        "scope_no": sent["scope_no"] if sent else None,
                        "scope_offset": sent["scope_offset"] if sent else None,
                        "begin": sent["len"] if sent else None,
                        "db": attrs.get("db"), "method": attrs.get("valmethod"), "domain": attrs.get("domain"),
                        "cue": attrs.get("context"), "wsize_raw": attrs.get("wsize"),
                        "excluded_section": attrs.get("sec"), "m_start": m.start(), "surface": [],
                    }
                    n_cands += 1
                    if self_closing:
                        c.update(end=c["begin"], m_end=m.end())
                        cands.append(c)
                    else:
                        cand, cand_depth = c, 0
            continue
        # closing tag
        if name == "SecTag" and sectags:
            sectags.pop()
        elif name == "SENT" and sent is not None:
            txt = "".join(sent["pieces"])
            sc = scopes[sent["scope_no"]]
            sc["parts"].append(txt)
            sc["len"] += len(txt)
            sents.append({"sent_no": sent["sent_no"], "section": sent["section"], "scope_no": sent["scope_no"],
                          "scope_offset": sent["scope_offset"], "text": txt})
            sent = None
        elif name == element and cand is not None:
            if cand_depth:
                cand_depth -= 1
            else:
                cand["end"] = sent["len"] if (sent is not None and cand["sent_no"] == sent["sent_no"]) \
                    else cand["begin"]
                cand["m_end"] = m.end()
                cands.append(cand)
                cand = None
    if cand is not None:   # never closed: reported, but its markup is left alone
        cand["end"], cand["m_end"] = cand["begin"], -1
        cands.append(cand)
    if sent is not None:   # unterminated sentence: close it at the end of the text
        txt = "".join(sent["pieces"])
        sc = scopes[sent["scope_no"]]
        sc["parts"].append(txt)
        sents.append({"sent_no": sent["sent_no"], "section": sent["section"], "scope_no": sent["scope_no"],
                      "scope_offset": sent["scope_offset"], "text": txt})
    for c in cands:
        c["surface"] = "".join(c["surface"])
        if c["begin"] is not None and c["end"] is not None and c["end"] - c["begin"] != len(c["surface"]):
            c["end"] = c["begin"] + len(c["surface"])
    out_scopes = [{"scope_no": s["scope_no"], "section": s["section"], "first_sent_no": s["first_sent_no"],
                   "n_sents": s["n_sents"], "text": " ".join(s["parts"])} for s in scopes]
    return {"sents": sents, "scopes": out_scopes, "cands": cands}


SENT_TYPE = T.StructType([
    T.StructField("sent_no", T.IntegerType()), T.StructField("section", T.StringType()),
    T.StructField("scope_no", T.IntegerType()), T.StructField("scope_offset", T.IntegerType()),
    T.StructField("text", T.StringType()),
])
SCOPE_TYPE = T.StructType([
    T.StructField("scope_no", T.IntegerType()), T.StructField("section", T.StringType()),
    T.StructField("first_sent_no", T.IntegerType()), T.StructField("n_sents", T.IntegerType()),
    T.StructField("text", T.StringType()),
])
CAND_TYPE = T.StructType([
    T.StructField("cand_no", T.IntegerType()), T.StructField("sent_no", T.IntegerType()),
    T.StructField("section", T.StringType()), T.StructField("scope_no", T.IntegerType()),
    T.StructField("scope_offset", T.IntegerType()), T.StructField("begin", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("surface", T.StringType()),
    T.StructField("db", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("domain", T.StringType()), T.StructField("cue", T.StringType()),
    T.StructField("wsize_raw", T.StringType()), T.StructField("excluded_section", T.StringType()),
    T.StructField("m_start", T.IntegerType()), T.StructField("m_end", T.IntegerType()),
])


def _arrow_type(dt):
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    return {T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.StringType: pa.large_string(),
            T.BooleanType: pa.bool_(), T.TimestampType: pa.timestamp("us", tz="UTC")}[type(dt)]


def parse_tagged(docs: DataFrame, keep_markup: bool = False, element: str = CANDIDATE_ELEMENT,
                 with_sentences: bool = False, spread_input: bool = True) -> DataFrame:
    """Add ``scopes`` and ``cands`` arrays (and ``sents`` on request) to each document row.

    ``docs`` needs doc_uid (long), doc_key, received_at and markup; markup is
    passed through only when ``keep_markup`` (for rewriting).  Sentence texts
    repeat the scope texts, so they travel only when asked for.  ``spread_input``
    spreads a few-partition input over the cluster first (see :func:`spread`);
    stream micro-batches, sized by the source, skip it.
    """
    ship_package(docs.sparkSession)
    if spread_input:
        docs = spread(docs, "doc_uid")
    fields = [T.StructField("doc_uid", T.LongType()), T.StructField("doc_key", T.StringType()),
              T.StructField("received_at", T.TimestampType())]
    if keep_markup:
        fields.append(T.StructField("markup", T.StringType()))
    if with_sentences:
        fields.append(T.StructField("sents", T.ArrayType(SENT_TYPE)))
    fields += [T.StructField("scopes", T.ArrayType(SCOPE_TYPE)), T.StructField("cands", T.ArrayType(CAND_TYPE))]
    schema = T.StructType(fields)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            rows = []
            for i, markup in enumerate(cols["markup"]):
                r = scan_document(markup or "", element)
                if not with_sentences:
                    del r["sents"]
                r.update(doc_uid=cols["doc_uid"][i], doc_key=cols["doc_key"][i],
                         received_at=cols["received_at"][i])
                if keep_markup:
                    r["markup"] = markup
                rows.append(r)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return docs.select("doc_uid", "doc_key", "received_at", "markup").mapInArrow(run, schema)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when it has fewer partitions than the session's shuffle setting.

    The Python pass is CPU-bound per document; a small input file read as one
    partition would otherwise run it on one core.  Large inputs already have
    enough splits and are left as they are.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key) if df.rdd.getNumPartitions() < n else df


def with_doc_uid(tagged_docs: DataFrame) -> DataFrame:
    """Give every document row (versions and exact repeats alike) its own id.

    Use it right after a scan, before any shuffle: a retried task then reads
    the same split in the same order and recomputes the same ids.  Rows that
    come out of a shuffle (such as :func:`latest_versions`) are keyed by
    ``doc_key`` instead; see :func:`with_key_uid`.
    """
    return tagged_docs.withColumn("doc_uid", F.monotonically_increasing_id())


def with_key_uid(tagged_docs: DataFrame) -> DataFrame:
    """An informational ``doc_uid`` for rows already unique per doc_key (never used as a key)."""
    return tagged_docs.withColumn("doc_uid", F.xxhash64("doc_key"))


def latest_versions(tagged_docs: DataFrame) -> DataFrame:
    """Per doc_key the row with the latest received_at (ties: greatest markup)."""
    best = F.max(F.struct("received_at", "markup")).alias("best")
    return (tagged_docs.groupBy("doc_key").agg(best)
            .select("doc_key", "best.received_at", "best.markup"))


def candidate_rows(parsed: DataFrame) -> DataFrame:
    """One row per candidate element (the public read_tagged_markup shape plus internals)."""
    c = F.col("c")
    return parsed.select("doc_uid", "doc_key", "received_at", F.explode("cands").alias("c")).select(
        "doc_uid", "doc_key", "received_at",
        c.cand_no.alias("cand_no"), c.sent_no.alias("sent_no"), c.section.alias("section"),
        c.begin.alias("begin"), c.end.alias("end"), c.surface.alias("surface"), c.db.alias("db"),
        c.method.alias("method"), c.domain.alias("domain"), c.cue.alias("cue"),
        c.wsize_raw.alias("wsize_raw"), c.excluded_section.alias("excluded_section"),
        c.scope_no.alias("scope_no"), (c.scope_offset + c.begin).alias("scope_begin"),
        c.m_start.alias("m_start"), c.m_end.alias("m_end"))


READ_TAGGED_COLUMNS = ["doc_key", "received_at", "cand_no", "sent_no", "section", "begin", "end", "surface",
                       "db", "method", "domain", "cue", "wsize_raw", "excluded_section"]


def scope_rows(parsed: DataFrame) -> DataFrame:
    """One row per validation scope (the public assign_scopes shape)."""
    s = F.col("s")
    return parsed.select("doc_uid", "doc_key", "received_at", F.explode("scopes").alias("s")).select(
        "doc_uid", "doc_key", "received_at", s.scope_no.alias("scope_no"), s.section.alias("section"),
        s.first_sent_no.alias("first_sent_no"), s.n_sents.alias("n_sents"), s.text.alias("text"))
