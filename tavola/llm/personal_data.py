"""Personal data and credentials in texts, by weak supervision.

Candidate spans come from strict patterns, and from looser ones for spelt-out
addresses, national numbers and long keys. Matches of a strict pattern that break
its kind's rule stay candidates. Three labelers vote for or against each span or
abstain: a pattern labeler (rule kept or broken, known key format), a gazetteer
(mail domain endings, country codes, card issuers, network blocks) and a context
labeler (what the text before it announces). Expectation-maximisation finds how
reliable each labeler is for each kind from the votes alone. A logistic span
classifier is then trained on what the votes amount to, and decides on every span
outside the strict patterns; valid spans of those are always kept.
Everything that reads texts is a DataFrame expression; the fits run on a table of
vote patterns, whose size does not depend on the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.sources.tables import store_for

KINDS = ("email", "ip", "card", "phone", "secret")

#: Strict pattern of each kind. ``\G`` lets a match begin where the last one ended; otherwise it
#: begins with its run of characters, so that long runs are read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser pattern of each kind that has one: spelt-out addresses, national numbers, and long runs of letters and digits.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-])[0-9]{2,4}(?:[ -][0-9]{2,4}){1,3}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+",
}
#: Something short that every match of the kind holds, to pass over texts without it.
NEEDS = {
    "email": "(?i)@|[\\[(]at[\\])]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"[+(0][0-9]", "secret": "[A-Za-z0-9_-]{16}",
}

#: Known formats of keys: what the pattern labeler votes for and against among long runs.
KEY_FORMATS = (
    r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9_-]{20,}|xox[abprs]-[0-9A-Za-z-]+)$",
    r"^([A-Za-z]+[0-9]{1,4}|[A-Za-z]+([_-][A-Za-z0-9]{1,12})+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$",
)
#: What the gazetteer labeler looks for within a span: signs for and against.
GAZETTEER = {
    "email": (r"(?i)[. )\]](com|org|net|edu|gov|io|info|biz|eu|uk|us|de|fr|es|it|nl|ch|at|be|ca|au)$", r"(?i)\.(png|jpe?g|gif|svg|js|css)$"),
    "ip": (r"^([1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.", r"^(0|127|22[4-9]|2[3-9][0-9])\.|^([0-9]\.){3}[0-9]$"),
    "card": (r"^(3[47][0-9]{13}|(4|5[1-5]|2[2-7]|35|6[05])[0-9]{14,})$", r"^([01789]|[2-6][0-9]{14}$)"),
    "phone": (r"^\+(1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", r"^0[0-9][ /-][0-9]{2}[ -][0-9]{2,4}$"),
    "secret": (r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9].*[0-9].*[0-9])[A-Za-z0-9]{32,}$", r"(?i)^(isbn|issn|doi|utf|iso|sha|md5|rfc)[0-9_-]"),
}
#: What announces each kind shortly before a span, and what announces something else.
CONTEXT = {
    "email": (r"(?i)\b(e-?mail|mail|contact|correo|courriel|kontakt|write to)\b", r"(?i)\b(image|file|src)\W*$"),
    "ip": (r"(?i)\b(ip|host|server|address|client|login)\b", r"(?i)\b(version|release|section|v)\W*$"),
    "card": (r"(?i)\b(card|visa|mastercard|amex|karte|carte|tarjeta|payment)\b", r"(?i)\b(order|invoice|tracking|serial|isbn|imei)\b"),
    "phone": (r"(?i)\b(phone|tel|telephone|call|mobile|fax|telefon|teléfono|téléphone)\b", r"(?i)\b(order|invoice|date|isbn|serial|score)\b"),
    "secret": (
        r"(?i)(password|passwd|pwd|passphrase|token|secret|credential|api[ _-]?key|access[ _-]?key)s?[\"']?\s{0,3}(=|:|is)\s{0,3}[\"']?$",
        r"(?i)\b(commit|checksum|digest|hash|revision|sha-?[0-9]*|md5|uuid|etag)\W*$",
    ),
}
CONTEXT_CHARS = 40
LABELERS = ("pattern", "gazetteer", "context")
#: What a span looks like: its length and its share of digits, in a few steps.
SHAPES = ("size", "digits")

_SPAN = "array<struct<kind:int,start:int,stop:int,strict:boolean,pattern:int,gazetteer:int,context:int,size:int,digits:int>>"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits."""
    ones = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), lambda d: d.cast("int"))

    def step(total: Column, digit: Column, at: Column) -> Column:
        return total + F.when(at % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    placed = F.transform(ones, lambda d, at: F.struct(d.alias("digit"), at.alias("at")))
    return F.aggregate(placed, F.lit(0), lambda total, x: step(total, x["digit"], x["at"])) % 10 == 0


def _passes(kind: str, span: Column) -> Column:
    """The rule that a span of each kind must meet beyond its pattern."""
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return span.rlike(rf"^({part}\.){{3}}{part}$")
    if kind == "card":
        return F.when(F.length(_digits(span)).between(16, 19), _luhn(_digits(span))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(span)).between(8, 15)
    return F.lit(True)


def _vote(text: Column, signs: tuple[str, str]) -> Column:
    """-1 where the sign against is there, 1 where only the one for is, otherwise 0: an abstention."""
    return F.when(text.rlike(signs[1]), -1).when(text.rlike(signs[0]), 1).otherwise(0)


def _pattern_vote(kind: str, span: Column, strict: bool, valid: Column) -> Column:
    """Whether the span keeps its kind's rule; the rule of looser patterns is open, so they get no vote."""
    if kind == "secret":
        return _vote(span, KEY_FORMATS)
    if kind == "card":  # some issuers use 15 digits
        return F.when(_luhn(_digits(span)), 1).otherwise(-1)
    return F.when(valid, 1).otherwise(-1) if strict else F.lit(0)


def _worth_a_vote(kind: str, span: Column) -> Column:
    """Whether a match that breaks its kind's rule comes near enough to it to be a candidate."""
    near = {"card": (15, 19), "phone": (7, 16)}
    return F.length(_digits(span)).between(*near[kind]) if kind in near else F.lit(True)


def _spans(text: Column, kind: str, strict: bool) -> Column:
    """All candidates of one pattern, with their places in code points and the labelers' votes."""
    pattern = (STRICT if strict else LOOSE)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("span"))

    def step(done: Column, part: Column) -> Column:
        gap, span = part["gap"], part["span"]
        start = done["at"] + F.length(gap)
        valid = _passes(kind, span) if strict else F.lit(False)
        votes = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            start.alias("start"),
            (start + F.length(span)).alias("stop"),
            valid.alias("strict"),
            _pattern_vote(kind, span, strict, valid).alias("pattern"),
            _vote(_digits(span) if kind == "card" else span, GAZETTEER[kind]).alias("gazetteer"),
            _vote(F.right(gap, F.lit(CONTEXT_CHARS)), CONTEXT[kind]).alias("context"),
            F.least(F.length(span) / 6, F.lit(4)).cast("int").alias("size"),
            (4 * F.length(_digits(span)) / F.length(span)).cast("int").alias("digits"),
        )
        kept = F.when(valid | _worth_a_vote(kind, span), F.concat(done["spans"], F.array(votes))).otherwise(done["spans"])
        return F.struct((start + F.length(span)).alias("at"), kept.cast(_SPAN).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.when(text.rlike(NEEDS[kind]), F.aggregate(parts, begin, step, lambda done: done["spans"])).otherwise(F.array().cast(_SPAN))


def candidate_spans(documents: DataFrame) -> DataFrame:
    """Valid strict spans and the other candidates that touch none of them: (doc_id, strict, loose). NULL texts have none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    matched = F.concat(*(_spans(text, kind, True) for kind in STRICT)).alias("matched")
    loose = F.concat(*(_spans(text, kind, False) for kind in LOOSE)).alias("loose")
    both = documents.select("doc_id", matched, loose)
    split = both.select("doc_id", F.filter("matched", lambda a: a["strict"]).alias("strict"), F.concat(F.filter("matched", lambda a: ~a["strict"]), "loose").alias("loose"))
    touches = lambda a, b: (a["start"] < b["stop"]) & (b["start"] < a["stop"])
    free = F.filter("loose", lambda a: ~F.exists("strict", lambda b: touches(a, b)))
    return split.select("doc_id", "strict", F.when(F.size("loose") > 0, free).otherwise(F.col("loose")).alias("loose"))


def _logistic(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def labeler_reliability(patterns: list[dict], rounds: int = 50, trust: float = 0.1) -> tuple[dict, list[float]]:
    """Expectation-maximisation over vote patterns with counts; votes are 1, -1, or 0 for an abstention.

    Returns, per kind and labeler, how often its votes on true and on false spans
    are in favour, and each pattern's chance of being true. Labelers are taken to
    err independently. All are trusted somewhat at first, and keep that trust with
    the weight of ``trust`` of a kind's spans, so it counts alike at every size.
    """
    kinds = {p["kind"] for p in patterns}
    spans = {k: sum(p["count"] for p in patterns if p["kind"] == k) for k in kinds}
    rates = {(k, x): (0.8, 0.2) for k, x in product(kinds, LABELERS)}
    share = dict.fromkeys(kinds, 0.5)
    truth = [0.5] * len(patterns)
    for _ in range(rounds):
        for number, p in enumerate(patterns):
            odds = math.log(share[p["kind"]] / (1 - share[p["kind"]]))
            for x in LABELERS:
                yes, no = rates[p["kind"], x]
                if p[x]:
                    odds += math.log(yes / no) if p[x] > 0 else math.log((1 - yes) / (1 - no))
            truth[number] = _logistic(odds)
        for kind in kinds:
            mine = [(p, p["count"] / spans[kind] * t, p["count"] / spans[kind] * (1 - t)) for p, t in zip(patterns, truth, strict=True) if p["kind"] == kind]
            share[kind] = (sum(true for _, true, _ in mine) + trust / 2) / (1 + trust)
            for x in LABELERS:
                voted = [m for m in mine if m[0][x]]
                yes, no = (sum(m[side] for m in voted if m[0][x] > 0) for side in (1, 2))
                true, false = (sum(m[side] for m in voted) for side in (1, 2))
                rates[kind, x] = ((yes + 0.8 * trust) / (true + trust), (no + 0.2 * trust) / (false + trust))
    return rates, truth


def _features(span: Callable[[str], float | Column], number: Callable) -> list:
    """What the classifier sees of a span: the votes for and against, and its shape."""
    votes = [number(span(x) == side) for x in LABELERS for side in (1, -1)]
    return [*votes, *(span(x) / 4 for x in SHAPES)]


def train_span_classifier(patterns: list[dict], truth: list[float], steps: int = 1000) -> dict[int, list[float]]:
    """Per kind, a logistic regression of the votes' outcome on the votes and the span's shape; the constant comes first.

    A pattern weighs as the logarithm of its count, so that rare ones are learnt too.
    """
    weights = {}
    for kind in {p["kind"] for p in patterns}:
        rows = [([1.0, *_features(p.get, float)], t, 1 + math.log(p["count"])) for p, t in zip(patterns, truth, strict=True) if p["kind"] == kind]
        total = sum(weight for _, _, weight in rows)
        fitted = [0.0] * len(rows[0][0])
        for _ in range(steps):
            slope = [0.001 * w for w in fitted]
            for x, t, weight in rows:
                miss = weight / total * (_logistic(sum(a * b for a, b in zip(fitted, x, strict=True))) - t)
                slope = [s + miss * value for s, value in zip(slope, x, strict=True)]
            fitted = [w - s for w, s in zip(fitted, slope, strict=True)]
        weights[kind] = fitted
    return weights


def personal_spans(documents: DataFrame) -> DataFrame:
    """Personal data of every text: (doc_id, base, spans), both arrays ordered by kind and start.

    ``base`` are the valid spans of the strict patterns, ``spans`` those and what
    the trained classifier adds; a candidate that no labeler votes for is not added.
    A span has its kind (a place in ``KINDS``), start and stop in code points.
    Documents without any, and NULL texts, get empty arrays; repeated rows are
    searched each.
    """
    store = store_for(documents.sparkSession, "personal-data")
    found = store.write("candidates", candidate_spans(documents))
    votes = found.select(F.explode(F.concat("strict", "loose")).alias("span")).select("span.*")
    spoken = " or ".join(f"{x} != 0" for x in LABELERS)
    counted = votes.where(spoken).groupBy("kind", *LABELERS, *SHAPES).agg(F.count("*").alias("count"))
    patterns = [r.asDict() for r in counted.orderBy("kind", *LABELERS, *SHAPES).collect()]
    _, truth = labeler_reliability(patterns)
    weights = train_span_classifier(patterns, truth)

    def is_personal(span: Column) -> Column:
        values = _features(lambda name: span[name], lambda test: test.cast("double"))
        score = F.lit(None).cast("double")
        for kind, (constant, *rest) in weights.items():
            score = F.when(span["kind"] == kind, sum((F.lit(w) * v for w, v in zip(rest, values, strict=True)), F.lit(constant))).otherwise(score)
        return F.greatest(*(span[x] for x in LABELERS)).eqNullSafe(1) & F.coalesce(score > 0, F.lit(False))

    def places(spans: Column) -> Column:
        short = F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
        return F.array_sort(short)

    added = F.filter("loose", is_personal)
    return found.select("doc_id", places(F.col("strict")).alias("base"), places(F.concat("strict", added)).alias("spans"))


def spell_spans(spans: Column) -> Column:
    """Spans as text: kind:start:stop, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))))


def masked_text(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of spans that overlap, the first stands for all."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        more = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.get(names, span["kind"]))
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), F.when(fresh, more).otherwise(done["text"]).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(by_place, begin, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
