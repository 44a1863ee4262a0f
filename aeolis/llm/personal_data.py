"""Personal data in text: e-mail and IP addresses, card and phone numbers.

Strict patterns give the base spans, which always count. Looser patterns propose
more. Three labelers vote on each of these: its format (digits, check digit, separators), a gazetteer (top-level
domains, issuer prefixes, area codes) and the words before it, which abstain where they announce nothing. Expectation-
maximisation on the counts of vote patterns estimates how reliable each labeler is and so
how likely each candidate is real. Those likelihoods train a naive Bayes classifier
on the candidates' form and votes, and candidates that it accepts are added.

All work on text and spans is done by DataFrame expressions. Only counts of vote
patterns and forms, a few hundred numbers whatever the input, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolis.sources.storage import stored

KINDS = ("email", "ip", "card", "phone")

#: Strict forms. They find the same matches as their plain versions, but start only where a
#: run starts and never give characters back, so long runs take linear time and no deep stack.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms of the same things.
LOOSE = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64} ?[\[(](?:at|AT|@)[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(](?:dot|DOT|\.)[\])]) ?[A-Za-z0-9-]{1,63}){1,4}",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9+.-])[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5}(?![0-9])",
    "phone": r"(?<![0-9+.(-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9.-])",
}
#: A text without a match of these has no match of the kind's forms either.
HINT = {"email": r"[@\]\)]", "ip": r"[0-9A-Fa-f][.:][0-9A-Fa-f]", "card": r"[0-9](?:[\x20-]?[0-9]){14}", "phone": r"[0-9]"}
#: Endings and beginnings that real values have.
GAZETTEER = {
    "email": r"(?i)(?:\.|dot[\])] ?)(?:com|org|net|edu|gov|int|info|io|de|fr|es|it|uk|eu|ch|at|nl|be|pl|pt|br|us|ca|au|jp|in)$",
    "ip": r"^(?!(?:0|127|169\.254|2[4-9][0-9]|22[4-9]|23[0-9])\.)[0-9.]+$|^(?:2[0-9a-fA-F]{3}|f[cdCD][0-9a-fA-F]{2}|fe80):",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|62)",
    "phone": r"^\(?(?:0|[2-9][0-9]{2}[^0-9])",
}
#: Words that announce a value.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|ipv[46]|host|server|address|adresse|client)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:tel|phone|call|fax|mobile|cell|telefon|t[eé]l[eé]phone|tel[eé]fono)\b",
}
LABELERS = ("format", "gazetteer", "context")
#: Matches that are put in place at a time, so that a text with very many takes about linear time.
PLACED = 128


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _placed(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right: ``start``, ``end`` (code points), ``value``."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def put(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.char_length(pair["value"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    def all_placed(pairs: Column) -> Column:
        def put_some(state: Column, first: Column) -> Column:
            some = F.aggregate(F.slice(pairs, first, F.lit(PLACED)), F.struct(state["at"].alias("at"), none.alias("found")), put)
            return _once(some, lambda s: F.struct(s["at"].alias("at"), F.concat(state["found"], s["found"]).alias("found")))

        firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(PLACED))
        return F.aggregate(firsts, F.struct(F.lit(0).alias("at"), none.alias("found")), put_some, lambda state: state["found"])

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(values)).alias("gap"), values.alias("value"))
    return _once(pairs, all_placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a short number is right."""
    def worth(i: Column) -> Column:
        d = F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int")
        twice = d * 2
        return F.when(i % 2 == 0, d).when(twice > 9, twice - 9).otherwise(twice)
    numbers = F.transform(F.sequence(F.lit(0), F.char_length(digits) - 1), worth)
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.char_length(_digits(value))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(n.between(16, 19), _luhn(_digits(value))).otherwise(F.lit(False))
    return n.between(8, 15) if kind == "phone" else F.lit(True)


def _plausible(kind: str, value: Column) -> Column:
    """Whether a loose match has the digits, check digit or separators of a real one."""
    if kind == "card":
        return _luhn(_digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 11) & value.rlike(r"^\(|^[0-9]+([\x20.-])[0-9]+\1[0-9]+$")
    return value.rlike(r"[A-Za-z]{2}$" if kind == "email" else r"[1-9A-Fa-f]")


def _spans(text: Column, kind: str, forms: dict[str, str]) -> Column:
    """Matches of a kind's form, null where the text has no hint of the kind."""
    return F.when(text.rlike(HINT[kind]), _placed(text, forms[kind]))


def _described(text: Column, kind: str, strict: bool, m: Column) -> Column:
    """A candidate; a loose one with the labelers' votes and the features of its form."""
    place = F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lit(strict).alias("base")
    if strict:
        return F.struct(*place, F.lit(None).cast("array<boolean>").alias("votes"), F.lit(None).cast("array<string>").alias("form"))
    before = F.substring(text, F.greatest(m["start"] - 29, F.lit(1)), F.least(m["start"], F.lit(30)))
    length = F.least(F.floor((m["end"] - m["start"]) / 4), F.lit(9)).cast("string")
    mark = F.when(m["value"].rlike(r"[\[(]"), "bracket").when(m["value"].contains(" "), "space").otherwise("plain")
    edge = F.when((m["start"] == 0) | before.rlike(r"[\s:=]$"), "apart").otherwise("joined")
    votes = F.array(_plausible(kind, m["value"]), m["value"].rlike(GAZETTEER[kind]), F.when(before.rlike(CONTEXT[kind]), F.lit(True)))
    return F.struct(*place, votes.alias("votes"), F.array(length, mark, edge).alias("form"))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _with_candidates(frame: DataFrame, kind: str) -> tuple[DataFrame, list[Column]]:
    """``frame`` with a kind's matches, and its candidates: base spans, and loose ones that touch none of them."""
    text, none = F.col("text"), F.array().cast("array<struct<start:int,end:int,value:string>>")
    strict, loose = f"strict_{kind}", f"loose_{kind}"
    frame = (frame.withColumn(strict, F.coalesce(_spans(text, kind, STRICT), none))
             .withColumn(strict, F.filter(strict, lambda m: _valid(kind, m["value"])))
             .withColumn(loose, F.when(text.rlike(LOOSE[kind]), F.coalesce(_spans(text, kind, LOOSE), none)).otherwise(none))
             .withColumn(loose, F.filter(loose, lambda m: ~F.exists(strict, lambda b: _overlap(m, b)))))
    return frame, [F.transform(strict, lambda m: _described(text, kind, True, m)),
                   F.transform(loose, lambda m: _described(text, kind, False, m))]


def estimate_reliabilities(patterns: dict[tuple[bool | None, ...], int], rounds: int = 50) -> dict[tuple[bool | None, ...], float]:
    """Likelihood that a candidate is real for each pattern of votes, by expectation-maximisation.

    A vote of None is an abstention and says nothing. Starts from the share of votes in favour. Each round estimates how
    often each labeler votes yes on real and on false candidates, then the likelihoods anew.
    """
    real = {p: (p.count(True) + 0.5) / (p.count(True) + p.count(False) + 1) for p in patterns}
    total = sum(patterns.values())
    for _ in range(rounds):
        def yes(chance: dict[tuple[bool | None, ...], float]) -> list[float]:
            cast = lambda i, vote: sum(n * chance[p] for p, n in patterns.items() if p[i] is vote)
            return [(cast(i, True) + 1) / (cast(i, True) + cast(i, False) + 2) for i in range(len(LABELERS))]

        on_real, on_false = yes(real), yes({p: 1 - r for p, r in real.items()})
        prior = (sum(n * real[p] for p, n in patterns.items()) + 1) / (total + 2)
        fits = lambda rates, p: math.prod(r if v else 1 - r for r, v in zip(rates, p) if v is not None)
        for p in patterns:
            a, b = prior * fits(on_real, p), (1 - prior) * fits(on_false, p)
            real[p] = a / (a + b)
    return real


def train_classifier(counts: list[tuple[int, tuple[bool | None, ...], tuple[str, ...], int]]) -> dict[str, float]:
    """Log odds of each kind (``kind``) and feature of its form (``kind/feature/value``)."""
    weights: dict[str, float] = {}
    for kind in sorted({c[0] for c in counts}):
        own = [c[1:] for c in counts if c[0] == kind]
        patterns: dict[tuple[bool | None, ...], int] = defaultdict(int)
        for votes, _, n in own:
            patterns[votes] += n
        real = estimate_reliabilities(patterns)
        good = sum(n * real[v] for v, _, n in own) + 1
        bad = sum(n * (1 - real[v]) for v, _, n in own) + 1
        weights[str(kind)] = math.log(good / bad)
        by_feature: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
        for votes, form, n in own:
            for i, value in [*enumerate(form), ("votes", "".join("-" if v is None else "01"[v] for v in votes))]:
                by_feature[f"{kind}/{i}/{value}"][0] += n * real[votes]
                by_feature[f"{kind}/{i}/{value}"][1] += n * (1 - real[votes])
        weights |= {k: math.log(a / good) - math.log(b / bad) for k, (a, b) in by_feature.items()}
    return weights


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", accept: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: the id and ``spans``, sorted by kind and start.

    A span has ``kind`` (its place in ``KINDS``), ``start`` and ``end`` (code points, end
    exclusive), ``base`` (found by the strict form) and ``score`` (likelihood to be real).
    Base spans are all kept, with a score of 1; loose ones from a score of ``accept``. An empty table gives no rows. A null or empty text has no spans. Repeated
    rows come out as often as they went in, and other columns are not read.
    """
    frame = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = []
    for kind in KINDS:
        frame, own = _with_candidates(frame, kind)
        found += own
    candidates = stored(frame.select("id", F.array_sort(F.concat(*found)).alias("spans")), "personal-data")

    counts = (candidates.select(F.explode("spans").alias("s")).where("not s.base").groupBy("s.kind", "s.votes", "s.form").count().collect())
    weights = train_classifier([(r[0], tuple(r[1]), tuple(r[2]), r[3]) for r in counts])
    table = F.create_map(*[F.lit(x) for pair in (weights or {"": 0.0}).items() for x in pair])

    def scored(s: Column) -> Column:
        kind = s["kind"].cast("string")
        votes = F.array_join(F.transform(s["votes"], lambda v: F.coalesce(v.cast("int").cast("string"), F.lit("-"))), "")
        keys = F.array(kind, *[F.concat_ws("/", kind, F.lit(str(i)), s["form"][i]) for i in range(3)],
                       F.concat_ws("/", kind, F.lit("votes"), votes))
        odds = F.aggregate(F.transform(keys, lambda k: F.coalesce(F.try_element_at(table, k), F.lit(0.0))),
                           F.lit(0.0), lambda a, b: a + b)
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"),
                        F.when(s["base"], 1.0).otherwise(1 / (1 + F.exp(-odds))).alias("score"))

    return candidates.select(F.col("id").alias(id_col), F.filter(
        F.transform("spans", scored), lambda s: s["base"] | (s["score"] >= accept)).alias("spans"))
