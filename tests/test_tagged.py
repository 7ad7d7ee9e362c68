"""Tagged markup reader: offsets, scopes, entities and odd elements."""

import random

from litmine.sources.tagged import scan_document

# Identifiers and words below are made up for the test.
WORDS = ["alpha", "beta", "gene", "&amp;", "µM", "café", "x<y", "omim", "ENA", "(see)"]


def _cand(surface, db="gen"):
    return (f'<z:acc db="{db}" valmethod="contextOnly" domain="embl" context="(?i)(ena)" wsize="50" sec="">'
            f"{surface}</z:acc>")


def _sentence(rnd, ids):
    parts, plain = [], []
    for _ in range(rnd.randint(1, 6)):
        w = rnd.choice(WORDS)
        if w == "x<y":
            parts.append("x&lt;y")
            plain.append("x<y")
        else:
            parts.append(w)
            plain.append(w.replace("&amp;", "&"))
        if rnd.random() < 0.4:
            s = f"AB{rnd.randint(100000, 999999)}"
            ids.append(s)
            parts.append(_cand(s))
            plain.append(s)
        if rnd.random() < 0.1:
            parts.append('<z:acc db="gen" ids="XY123456">XY123456</z:acc>')
            plain.append("XY123456")
    return " ".join(parts), " ".join(plain)


def test_offsets_slice_back_in_sentences_and_scopes():
    rnd = random.Random(3)
    for _ in range(200):
        ids, body, expected_plain = [], [], []
        for _ in range(rnd.randint(1, 3)):
            sec = rnd.choice(["TABLE", "FIG", None])
            sents = []
            for _ in range(rnd.randint(1, 4)):
                m, p = _sentence(rnd, ids)
                sents.append(f'<SENT sid="1" pm="."><plain>{m}</plain></SENT>')
                expected_plain.append(p)
            inner = "".join(sents)
            body.append(f'<SecTag type="{sec}"><text>{inner}</text></SecTag>' if sec else f"<text>{inner}</text>")
        doc = scan_document("<article>" + "".join(body) + "</article>")
        assert [s["text"] for s in doc["sents"]] == expected_plain
        assert [c["surface"] for c in doc["cands"]] == ids
        for c in doc["cands"]:
            sent = doc["sents"][c["sent_no"]]["text"]
            assert sent[c["begin"]:c["end"]] == c["surface"]
            scope = doc["scopes"][c["scope_no"]]["text"]
            start = c["scope_offset"] + c["begin"]
            assert scope[start:start + len(c["surface"])] == c["surface"]


def test_table_section_is_one_scope_and_sections():
    m = ('<SecTag type="TABLE"><SENT><plain>a ' + _cand("AB123456") + '</plain></SENT><SENT><plain>b</plain></SENT>'
         '</SecTag><SecTag><SENT><plain>' + _cand("AB654321") + '</plain></SENT></SecTag>'
         '<SENT><plain>c</plain></SENT>' + _cand("AB111111"))
    doc = scan_document(m)
    assert [(s["scope_no"], s["section"], s["n_sents"], s["text"]) for s in doc["scopes"]] == \
        [(0, "TABLE", 2, "a AB123456 b"), (1, None, 1, "AB654321"), (2, "SENT", 1, "c")]
    sections = [(c["section"], c["sent_no"]) for c in doc["cands"]]
    assert sections == [("TABLE", 0), (None, 2), ("SENT", None)]
    span = doc["cands"][0]
    assert m[span["m_start"]:span["m_end"]] == _cand("AB123456")
