"""Personal data in texts: fixed patterns, plus spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual forms follow fixed patterns.  Further
candidates are social security numbers, bank accounts, names, and loose forms of the fixed kinds, such as phone numbers
without a country code, ``name (at) site (dot) com`` or IPv6 addresses.  A loose pattern, a known part (a first name) or
the words before a span propose it, and three labelers vote: a strict pattern, a gazetteer and the words before the
span.  Expectation-maximisation estimates from all votes how reliable each labeler is, without any labelled text, and a
classifier trained on the resulting probabilities decides about each span.

Everything is built-in column expressions; only counts of vote patterns, of which there is a fixed number, reach the driver.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.functions.arrays import running
from litmine.llm.common import written

_MARK = "\ue000"
_SPAN = "struct<start:int,end:int,value:string,before:string>"
_SCORED = "struct<start:int,end:int,kind:string,score:double>"
_PLACED = "struct<start:int,voted:boolean,end:int,kind:string,votes:string>"
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
BASE_KINDS = ("email", "ip", "card", "phone")

_TITLES = "Mr|Mrs|Ms|Dr|Herr|Frau|Señor|Señora|Monsieur|Madame"
_FIRST_NAMES = ("Anna|Carlos|David|Emma|Hans|James|Jean|John|José|Julia|Karl|Laura|Luis|Maria|Marie|Mary|Michael|Paul|Peter|"
                "Pierre|Robert|Sarah|Thomas")


def _after(cues: str) -> str:
    """A look-behind for one of the words ``cues``, with at most one other word in between."""
    return rf"(?<=\b(?i:{cues})\W{{1,3}}(?:\w{{1,15}}\W{{1,3}})?)"


#: Loose patterns of voted kinds, their strict forms, words that announce them, and known parts.
VOTED = {
    "ssn": (rf"(?<![0-9-])(?:[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}|(?=[0-9]){_after('ssn|social security|tax id')}[0-9]{{3}}\x20?[0-9]{{2}}\x20?[0-9]{{4}})(?![0-9-])",
            r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
            r"(?i)\b(ssn|social security|tax id)\W{0,3}(\w+\W+)?$", r"^[0-7]"),
    "iban": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}[ 0-9A-Z]{11,38}",
             r"(?i)\b(iban|account|konto|cuenta|compte)\W{0,3}(\w+\W+)?$", r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"),
    "name": (rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}0-9])(?:(?=(?:{_FIRST_NAMES})(?!\p{{L}}))|(?<=\b(?:{_TITLES})\.? )|{_after('dear|name|contact|signed|patient')})"
             r"\p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+){0,2}", r"\p{Lu}\p{Ll}{2,}(?:[ -]\p{Lu}\p{Ll}{2,}){1,2}",
             rf"(?i)\b(dear|name|contact|signed|patient)\W+(\w+\W+)?$|\b({_TITLES})\.? $", rf"^({_FIRST_NAMES})(?!\p{{L}})"),
    "phone": (r"(?<![\w+.-])(?<![0-9][\x20()./-])(?!(?:[0-9]{1,2}[./-]){2}[0-9]{4}(?![0-9])|[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-]))"
              r"\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}+(?![\x20()./-]{0,2}[0-9])(?!\w)",
              r"(\+|00)[1-9].*|\(?[2-9][0-9]{2}\)?[ ./-]{1,2}[0-9]{3}[ .-][0-9]{4}|\(?0[1-9][0-9]{0,4}\)?([ ./-]{1,2}[0-9]{2,8}){1,5}|[0-9]{3}-[0-9]{4}",
              r"(?i)\b(phone|telephone|tel|call|mobile|cell|fax|telefon|tel[ée]fono|t[ée]l[ée]phone)\W{0,3}(\w+\W+)?$",
              r"^((\+|00)[1-9]|\(?0[1-9]|\(?[2-9][0-8][0-9]\)?[ ./-]{1,2}[0-9]{3}[ .-][0-9]{4}$)"),
    "card": (r"(?<![\w.-])(?<![0-9][\x20.-])[0-9](?:[\x20.-]?[0-9]){12,18}+(?![\x20.-]?[0-9])(?!\w)", r"[0-9 .-]+",
             r"(?i)\b(card|visa|mastercard|amex|credit|karte|tarjeta|carte)\W{0,3}(\w+\W+)?$", r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"),
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[\[(]\x20?(?i:at)\x20?[\])]\x20?)[A-Za-z0-9-]++"
              r"(?:(?:\.|\x20?[\[(]\x20?(?i:dot)\x20?[\])]\x20?)[A-Za-z0-9-]++)++", r".*[\]). ][A-Za-z]{2,}",
              r"(?i)\b(e-?mail|mail|contact|write|correo|courriel)\W{0,3}(\w+\W+)?$", r"(?i)[\]). ](com|org|net|edu|gov|info|eu|uk|de|fr|es|it)$"),
    "ip": (r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])", r"([0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=.*[0-9A-Fa-f])(?!.*::.*::).*::.*",
           r"(?i)\b(ip|ipv6|address|host|server|adresse|direcci[óo]n)\W{0,3}(\w+\W+)?$", r"(?i)^(2[0-9a-f]{3}:|fe80:|f[cd][0-9a-f]{2}:)"),
}


def spans(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, value, before>>`` of the pattern's matches, leftmost first and without overlaps.

    Matches are wrapped in a mark that ``text`` must not hold; the lengths of the pieces between marks give positions
    in code points.  ``before`` has up to 40 characters before the match.
    """
    pieces = F.split(F.regexp_replace(text, f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK)

    def place(state: Column, piece: Column) -> tuple[Column, Column]:
        end = state["at"] + F.length(piece)
        found = F.struct(state["at"].alias("start"), end.alias("end"), piece.alias("value"), state["before"].alias("before"))
        return (F.struct(end.alias("at"), (~state["inside"]).alias("inside"), F.right(F.concat(state["before"], piece), F.lit(40)).alias("before")),
                F.when(state["inside"], found))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"))
    found = running(pieces, start, place, _SPAN)
    return F.filter(found, lambda s: s.isNotNull())


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def of(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + of(i)) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _base_spans(text: Column) -> dict[str, Column]:
    none = F.array().cast(f"array<{_SPAN}>")
    guarded = lambda sign, pattern: F.when(F.contains(text, F.lit(sign)), spans(text, pattern)).otherwise(none)
    return {
        "email": guarded("@", _EMAIL),
        "ip": F.filter(spans(text, _IP), lambda s: s["value"].rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")),
        "card": F.filter(spans(text, _CARD), lambda s: passes_luhn(_digits(s["value"]))),
        "phone": F.filter(guarded("+", _PHONE), lambda s: F.length(_digits(s["value"])).between(8, 15)),
    }


def _votes(text: Column, kind: str) -> Column:
    """Candidates of a voted kind with the votes of pattern, gazetteer and context."""
    loose, strict, cue, known = VOTED[kind]
    sound = lambda s: s["value"].rlike(f"^(?:{strict})$") & (passes_luhn(_digits(s["value"])) if kind == "card" else F.lit(True))
    return F.transform(spans(text, loose), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.concat(*[x.cast("int").cast("string") for x in (sound(s), s["value"].rlike(known), s["before"].rlike(cue))]).alias("votes")))


def labeler_reliability(counts: dict[str, int], passes: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Share of true spans, and for each labeler how often it votes for true and for false ones.

    ``counts`` has the number of candidates for each string of votes.  Expectation-maximisation starts from labelers
    that are right four times in five.  As many made-up candidates with such votes, half of them true, keep a labeler
    from being ignored or trusted blindly where the texts rarely put it to the test.
    """
    share, rates = 0.5, [(0.8, 0.2)] * 3
    half = max(sum(counts.values()), 8) / 2
    for _ in range(passes):
        weights = {v: n * probability(v, share, rates) for v, n in counts.items()}
        true = half + sum(weights.values())
        false = 2 * half + sum(counts.values()) - true
        share = true / (true + false)
        rates = [((0.8 * half + sum(w for v, w in weights.items() if v[i] == "1")) / true,
                  (0.2 * half + sum(counts[v] - w for v, w in weights.items() if v[i] == "1")) / false) for i in range(3)]
    return share, rates


def probability(votes: str, share: float, rates: list[tuple[float, float]]) -> float:
    """Probability that a span with these votes is true."""
    true, false = share, 1 - share
    for vote, (for_true, for_false) in zip(votes, rates):
        true *= for_true if vote == "1" else 1 - for_true
        false *= for_false if vote == "1" else 1 - for_false
    return true / (true + false)


def span_weights(counts: dict[tuple[str, str], int], steps: int = 30) -> dict[str, float]:
    """Log-odds of a true span for each feature: the kind and each labeler's vote within the kind.

    ``counts`` has the candidates of each kind and string of votes; the estimated probabilities of their being true are
    the training labels of a logistic regression for each kind, fitted by Newton's method.  One made-up candidate for
    each string of votes stands for votes that no text holds.
    """
    by_votes: dict[str, int] = {}
    for (_, votes), n in counts.items():
        by_votes[votes] = by_votes.get(votes, 0) + n
    share, rates = labeler_reliability(by_votes)
    strings = ["".join(v) for v in product("01", repeat=3)]
    inputs = np.array([[1.0, *map(float, v)] for v in strings])
    labels = np.array([probability(v, share, rates) for v in strings])
    found = {}
    for kind in VOTED:
        n, weights = np.array([counts.get((kind, v), 0) + 1.0 for v in strings]), np.zeros(4)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-inputs @ weights))
            slope = inputs.T @ (n * (labels - p))
            curve = (inputs.T * (n * np.maximum(p * (1 - p), 0.05))) @ inputs
            weights += np.linalg.solve(curve, slope)
        found[kind] = float(weights[0])
        for i, w in enumerate(weights[1:]):
            found |= {f"{kind}{i}0": 0.0, f"{kind}{i}1": float(w)}
    return found


def _without_overlaps(found: Column) -> Column:
    """Of overlapping ``array<struct<start, end, kind, score>>`` elements the one with the higher score, by start."""
    def choose(last: Column, s: Column) -> tuple[Column, Column]:
        over = last.isNull() | (last["end"] <= s["start"])
        return F.when(over | (last["score"] < s["score"]), s).otherwise(last), F.when(over, last)
    beyond = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(2**31 - 1).alias("end"), F.lit("").alias("kind"), F.lit(0.0).alias("score"))
    chosen = running(F.concat(F.array_sort(found), F.array(beyond)), F.lit(None).cast(_SCORED), choose, _SCORED)
    return F.filter(chosen, lambda s: s.isNotNull())


def _apart(votes: Column, base: Column) -> Column:
    """``votes`` without those that overlap a span of ``base``.

    All spans are passed once from the left and once from the right, to see the nearest base spans on both sides.
    """
    def placed(s: Column, voted: bool) -> Column:
        return F.struct(s["start"].alias("start"), F.lit(voted).alias("voted"), s["end"].alias("end"), s["kind"].alias("kind"),
                        (s["votes"] if voted else F.lit("")).alias("votes"))

    def from_left(reach: Column, s: Column) -> tuple[Column, Column]:
        return F.when(s["voted"], reach).otherwise(F.greatest(reach, s["end"])), F.when(~s["voted"] | (reach <= s["start"]), s)

    def from_right(following: Column, s: Column) -> tuple[Column, Column]:
        return F.when(s["voted"], following).otherwise(s["start"]), F.when(s["voted"] & (following >= s["end"]), s)

    both = F.array_sort(F.concat(F.transform(votes, lambda s: placed(s, True)), F.transform(base, lambda s: placed(s, False))))
    left = F.filter(running(both, F.lit(0), from_left, _PLACED), lambda s: s.isNotNull())
    return F.filter(running(F.reverse(left), F.lit(2**31 - 1), from_right, _PLACED), lambda s: s.isNotNull())


def _placed(found: str, kind: Column) -> Column:
    return F.transform(found, lambda s: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` but with ``base`` and ``further``: arrays of ``kind, start, end`` of the personal data in the text.

    ``base`` has the fixed patterns by kind and start; ``further`` has other spans that the labelers' classifier accepts, by
    kind and start and without overlaps.  Positions count code points from 0, ends are exclusive.  Null texts are empty.  Both columns
    replace input columns of these names.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.drop("base", "further").withColumn("_text", F.when(F.contains(text, F.lit(_MARK)), F.translate(text, _MARK, "\ue001")).otherwise(text))
    found = _base_spans(F.col("_text"))
    docs = docs.withColumns({f"_{kind}": found[kind] for kind in BASE_KINDS} | {"_votes": F.concat(*[_votes(F.col("_text"), k) for k in VOTED])})
    named = [_placed(f"_{kind}", F.lit(kind)) for kind in BASE_KINDS]
    docs = written(docs.withColumn("base", F.concat(*named)).drop("text", "_text", *[f"_{k}" for k in BASE_KINDS]), "personal-data")
    counted = docs.select(F.explode("_votes").alias("v")).groupBy("v.kind", "v.votes").count().collect()
    weights = span_weights({(r.kind, r.votes): r["count"] for r in counted})
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    score = lambda s: sum((F.element_at(table, F.concat(s["kind"], F.lit(str(i)), F.substring(s["votes"], i + 1, 1))) for i in range(3)), F.element_at(table, s["kind"]))
    scored = F.transform(_apart(F.col("_votes"), F.col("base")), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), score(s).alias("score")))
    kept = _without_overlaps(F.filter(scored, lambda s: s["score"] > 0))
    further = F.array_sort(F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return docs.withColumn("further", further).drop("_votes")
