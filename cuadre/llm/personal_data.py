"""Find personal data: fixed patterns, and spans that weak labelers agree on.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern and
checked. Other words with digits or an ``@`` are candidates. Labelers vote on each from its
shape, from lists of known prefixes and endings, and from the word before it. Expectation
maximisation over the vote patterns estimates how reliable each labeler is, and the
resulting probabilities train a naive Bayes classifier on the candidate's features. Votes and
features take few values, so the driver only sees one count per combination of them.

Only DataFrame functions touch the texts. Spans are in code points, end exclusive.

Defined results: null and empty texts hold nothing; repeated rows each get their own
result; without any candidate the classifier accepts none; other columns are not read.
Long texts with very many matches take time nearly in proportion.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.text import whole

# Leftmost matches of these patterns, in this order of kinds. Possessive quantifiers and the checks of
# the character before keep long runs of letters or digits linear; they do not change what matches.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CANDIDATE = r"(?<![A-Za-z0-9_@.+-])[A-Za-z_.+-]*+[0-9@][A-Za-z0-9_@.+-]*+"

KINDS = ("email", "ip", "card", "phone", "other")
CONTEXT = "call phone tel mobile fax email mail contact ip host card account iban token key secret password id passport"
KNOWN_PREFIX = r"^(\+|00|4[0-9]{3}|5[1-5]|sk|ghp|AKIA|eyJ)"  # dialling codes, card issuers, access keys
KNOWN_ENDING = r"\.(com|org|net|edu|gov|io|de|fr|es)$"
THRESHOLD = 0.5
PIECE = 200  # code points


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    digits = F.split(F.reverse(_digits(match)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(_digits(match)).between(16, 19), _luhn(match)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used, also within other lambdas."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each element the join of all up to it. Spans that are joined double in each step, so n elements take n log n time."""
    steps = lambda v: F.filter(F.array(*[F.lit(2**k) for k in range(31)]), lambda d: d < F.size(v))
    step = lambda done, d: F.transform(done, lambda x, i: F.when(i >= d, join(x, F.get(done, i - d))).otherwise(x))
    return _let(values, lambda v: F.aggregate(steps(v), v, step))


def _matches(text: Column, pattern: str, may_match: Column) -> Column:
    """All matches in order, as structs (start, end, match)."""
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    gaps = F.split(text, pattern, -1)  # the text before, between and after the matches

    def spans(found: Column) -> Column:
        lengths = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, gap: F.length(m) + F.length(gap))
        ends = _running(lengths, lambda a, b: a + b)
        return F.zip_with(found, ends, lambda m, end: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("match")))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(may_match, _let(found, lambda f: F.when(F.size(f) > 0, spans(f)).otherwise(none))).otherwise(none)


def _apart(spans: Column, fixed: Column) -> Column:
    """The spans that overlap no fixed one."""
    far = 2**31 - 1
    # All spans in order of their start. A span meets a fixed one if one that starts no later ends after its start, or the next one starts before its end.
    both = F.array_sort(F.concat(
        F.transform(fixed, lambda s: F.struct(s["start"].alias("start"), F.lit(0).alias("free"), s["end"].alias("end"), F.lit("").alias("match"))),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(1).alias("free"), s["end"].alias("end"), s["match"].alias("match")))))

    def clear(every: Column) -> Column:
        reached = _running(F.transform(every, lambda s: F.when(s["free"] == 0, s["end"]).otherwise(0)), F.greatest)
        following = F.reverse(_running(F.reverse(F.transform(every, lambda s: F.when(s["free"] == 0, s["start"]).otherwise(far))), F.least))
        marked = F.arrays_zip(every.alias("s"), reached.alias("reached"), following.alias("following"))
        free = F.filter(marked, lambda m: (m["s"]["free"] == 1) & (m["reached"] <= m["s"]["start"]) & (m["following"] >= m["s"]["end"]))
        return F.transform(free, lambda m: F.struct(m["s"]["start"].alias("start"), m["s"]["end"].alias("end"), m["s"]["match"].alias("match")))

    return F.when((F.size(fixed) == 0) | (F.size(spans) == 0), spans).otherwise(_let(both, clear))


def with_base_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns id, text, and one array of checked spans for each fixed kind."""
    t = F.col("text")
    digit = t.rlike("[0-9]")
    where = {"email": (EMAIL, F.contains(t, F.lit("@"))), "ip": (IP, digit), "card": (CARD, digit), "phone": (PHONE, F.contains(t, F.lit("+")))}
    df = docs.select(F.col(id_col).alias("id"), whole(F.col(text_col)).alias("text"))

    def checked(kind: str) -> Column:
        pattern, may_match = where[kind]
        return F.filter(_matches(t, pattern, may_match), lambda s: _valid(kind, s["match"])).alias(kind)

    return df.select("id", "text", *map(checked, where))


def _described(pieces: Column, s: Column) -> dict[str, Column]:
    """Features and votes of a candidate span in a text cut into pieces. A vote is 1 (personal), 0 (not) or -1 (none)."""
    m = s["match"]
    piece = F.floor(s["start"] / PIECE).cast("int")
    around = F.concat(F.when(piece > 0, F.get(pieces, piece - 1)).otherwise(""), F.coalesce(F.get(pieces, piece), F.lit("")))
    at = s["start"] - F.greatest(piece - 1, F.lit(0)) * PIECE  # the span's start in the two pieces
    before = F.lower(F.regexp_extract(F.substr(around, F.greatest(at - 24, F.lit(0)) + 1, F.least(at, F.lit(24))), r"([A-Za-z]+)[^A-Za-z]*$", 1))
    named = F.array_contains(F.split(F.lit(CONTEXT), " "), before)
    digits, size = F.length(_digits(m)), F.length(m)
    vote = lambda yes, no: F.when(yes, 1).when(no, 0).otherwise(-1)
    return {
        "v_shape": vote((digits >= 7) | m.rlike(r"@.+\."), digits <= 4),
        "v_known": vote(m.rlike(KNOWN_PREFIX) & (digits >= 7) | m.rlike(KNOWN_ENDING), size <= 4),
        "v_context": vote(named, ~named),
        "v_mixed": vote((size >= 16) & (digits >= 4), size < 8),
        "f_size": F.least(F.floor(F.log2(size.cast("double"))), F.lit(6)).cast("int"),
        "f_digits": F.least(F.floor(4 * digits / size), F.lit(4)).cast("int"),
        "f_before": F.when(named, 1).otherwise(0),
    }


def _candidates(spans: DataFrame) -> DataFrame:
    """Adds ``candidate``: described spans that overlap no fixed one."""
    fixed = F.concat(*[F.col(k) for k in KINDS[:-1]])
    t = F.col("text")
    free = _let(_matches(t, CANDIDATE, t.rlike("[0-9@]")), lambda found: _let(fixed, lambda f: _apart(found, f)))
    pieces = F.regexp_extract_all(t, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))  # a place in a long text is found from its piece's start
    described = lambda p: F.transform(free, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), *[c.alias(n) for n, c in _described(p, s).items()]))
    return spans.withColumn("candidate", _let(pieces, described))


def reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span is personal for each pattern of votes, by expectation maximisation.

    Each labeler votes 1 with one rate on personal spans and with another on the rest.
    """
    total = sum(patterns.values())
    if not total:
        return {}
    n = len(next(iter(patterns)))
    share, rates = 0.5, [(0.8, 0.2)] * n
    for _ in range(rounds):
        belief = {}
        for votes in patterns:
            yes, no = share, 1 - share
            for v, (p, q) in zip(votes, rates, strict=True):
                if v >= 0:
                    yes, no = yes * (p if v else 1 - p), no * (q if v else 1 - q)
            belief[votes] = yes / (yes + no)
        share = (sum(belief[v] * c for v, c in patterns.items()) + 1) / (total + 2)
        rates = []
        for i in range(n):
            cast = [(v[i], belief[v], c) for v, c in patterns.items() if v[i] >= 0]
            rate = lambda weight: (sum(v * weight(b) * c for v, b, c in cast) + 1) / (sum(weight(b) * c for _, b, c in cast) + 2)
            rates.append((rate(lambda b: b), rate(lambda b: 1 - b)))
    return belief


def train(candidates: DataFrame) -> dict[str, dict[int, float]]:
    """Log-odds for each feature value, and under ``""`` the prior. Reads one count per combination of votes and features."""
    one = candidates.select(F.explode("candidate").alias("c")).select("c.*").drop("start", "end")
    votes, features = [c for c in one.columns if c[0] == "v"], [c for c in one.columns if c[0] == "f"]
    rows = one.groupBy(*one.columns).count().collect()
    patterns: dict[tuple[int, ...], int] = {}
    for r in rows:
        key = tuple(r[v] for v in votes)
        patterns[key] = patterns.get(key, 0) + r["count"]
    belief = reliabilities(patterns)
    yes = sum(belief[tuple(r[v] for v in votes)] * r["count"] for r in rows)
    no = sum(r["count"] for r in rows) - yes
    weights: dict[str, dict[int, float]] = {"": {0: math.log((yes + 1) / (no + 1))}}
    for f in features:
        mass: dict[int, list[float]] = {}
        for r in rows:
            b, m = belief[tuple(r[v] for v in votes)], mass.setdefault(r[f], [0.5, 0.5])
            m[0] += b * r["count"]
            m[1] += (1 - b) * r["count"]
        weights[f] = {x: math.log(a / (yes + 1)) - math.log(b / (no + 1)) for x, (a, b) in sorted(mass.items())}
    return weights


def _personal(c: Column, weights: dict[str, dict[int, float]]) -> Column:
    odds = F.lit(weights[""][0])
    for f, of in weights.items():
        if f:
            value = F.lit(0.0)
            for x, w in of.items():
                value = F.when(c[f] == x, w).otherwise(value)
            odds = odds + value
    return odds >= math.log(THRESHOLD / (1 - THRESHOLD))


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and an array of spans (start, end) for each kind, ``other`` being those the classifier adds."""
    spans = _candidates(with_base_spans(docs, id_col, text_col))
    weights = train(spans)
    plain = lambda c: F.transform(c, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    other = F.filter("candidate", lambda c: _personal(c, weights))
    return spans.select(F.col("id").alias(id_col), *[plain(F.col(k)).alias(k) for k in KINDS[:-1]], plain(other).alias("other"))
