"""Find personal data and credentials in texts with patterns, and with labelers that vote on the rest.

E-mail addresses, IP addresses, card numbers and international phone numbers follow exact
patterns. What these miss (disguised addresses, local phone numbers, numbers that run into others,
credentials) is first collected by generous candidate patterns. Labelers then vote on each candidate: one looks at its
form, one compares it with lists of known parts, one reads the words before it. No labels are needed:
expectation-maximisation estimates from the votes' agreement how reliable each labeler is and how
likely each candidate is private. These likelihoods train the final classifier, which also weighs the
candidate's length and characters.

Everything runs in SQL functions. Only counts of equal vote patterns, a few hundred at most,
reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.session import materialize

# Equal to the plain patterns in the comments, but linear on any text: a search may only begin where
# a run of its first characters does, or where the last match ended.
EXACT = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: What a text must hold for a pattern to match at all; quick to look for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}


@dataclass(frozen=True)
class Candidate:
    """A generous pattern, and what its labelers look for: in the match itself or right before it.

    ``hint`` is what a text must hold for the pattern to match at all.
    """

    hint: str
    pattern: str
    form: str
    known: str
    before: str


CANDIDATES = {
    "email": Candidate(
        r"at[)\]]",
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
        form=r"[(\[]dot[)\]]|\.",
        known=r"(?i)(com|org|net|edu|gov|info|de|fr|es|uk|eu)$",
        before=r"(?i)(mail|contact|write|kontakt|contacto|correo|courriel)\W{0,4}$"),
    "phone": Candidate(
        r"[0-9]{3}[ .-][0-9]{4}",
        r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
        form=r"^\([0-9]{3}\) ?[0-9]{3}-|^[0-9]{3}([.-])[0-9]{3}\1",
        known=r"^\(?(800|833|844|855|866|877|888|900)",
        before=r"(?i)(tel|telephone|phone|call|fax|mobile|cell|telefon|teléfono|móvil|téléphone|handy)\W{0,4}$|\+[0-9]{1,3} ?$"),
    "card": Candidate(
        r"[0-9]{12}|[0-9]{4}[ -][0-9]{4}",
        r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        form=r"^[2-6]",
        known=r"^(4|5[1-5]|2[2-7]|6011|65)",
        before=r"(?i)(card|visa|mastercard|karte|tarjeta|carte)\W{0,4}$"),
    "secret": Candidate(
        r"[0-9]",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{8,}+",
        form=r"^([0-9a-f]{12,}|[0-9A-F]{12,}|[A-Z0-9]{16,}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/]{20,})$",
        known=r"^(AKIA|ASIA|AIza|eyJ|gh[pousr]_|glpat-|sk[-_]|pk_|rk_|xox[abprs]-)",
        before=r"(?i)(pass|password|passwd|pwd|token|secret|key|auth|bearer|passwort|contraseña)[\"']?\s?[:=]?\s?[\"']?$"),
}

#: Letters read before a candidate.
CONTEXT = 24
#: A candidate this likely to be private is reported.
THRESHOLD = 0.5
#: Expected before any text is seen: the share of private candidates and how often a vote is right.
#: Each counts as much as ``WEIGHT`` candidates.
PRIOR, ACCURACY, WEIGHT = 0.1, 0.8, 20

_VOTES = ("form", "known", "before")
_TRAITS = ("length", "characters")


def _sums_before(df: DataFrame, steps: str, into: str) -> DataFrame:
    """For every element of an array of numbers, the sum of those before it.

    Sums run inside blocks of 256 elements and then over the blocks, since growing one long array copies
    it each time.
    """
    def running(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0).cast("long")),
                           lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / 256).cast("int")),
                         lambda b: running(F.slice(steps, b * 256 + 1, 256)))
    df = df.withColumn("_blocks", blocks)
    firsts = running(F.transform("_blocks", lambda b: F.element_at(b, -1)))
    return df.withColumn(into, F.flatten(F.zip_with("_blocks", F.slice(firsts, F.lit(1), F.size("_blocks")), lambda b, first: (
        F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda x: x + first))))).drop("_blocks")


def with_spans(df: DataFrame, text: str, pattern: str, hint: str, into: str) -> DataFrame:
    """Add all matches of a pattern as an array of (start, end, value, before); ends are exclusive.

    Offsets count code points. Matches are found from the left and do not overlap. ``before`` is what
    precedes a match, up to ``CONTEXT`` characters and the match before it. Texts without the
    ``hint`` are not searched.
    """
    df = df.withColumn("_hits", F.when(F.col(text).rlike(hint), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    found = F.size("_hits") > 0
    gaps = F.when(found, F.transform(F.split(text, pattern, -1), lambda gap: F.struct(
        F.length(gap).cast("long").alias("length"), F.right(gap, F.lit(CONTEXT)).alias("end"))))
    df = df.withColumn("_parts", F.slice(F.zip_with(gaps, "_hits", lambda gap, hit: F.struct(
        gap["length"].alias("gap"), F.length(hit).cast("long").alias("length"), hit.alias("value"),
        gap["end"].alias("before"))), F.lit(1), F.size("_hits")))
    df = df.withColumn("_steps", F.transform("_parts", lambda p: p["gap"] + p["length"]))
    df = _sums_before(df, "_steps", "_at")
    spans = F.zip_with("_parts", "_at", lambda p, at: F.struct(
        (at + p["gap"]).alias("start"), (at + p["gap"] + p["length"]).alias("end"), p["value"].alias("value"),
        p["before"].alias("before")))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string>>")
    return df.withColumn(into, F.coalesce(spans, empty)).drop("_hits", "_parts", "_steps", "_at")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a string of digits holds."""
    backwards = F.reverse(digits)
    doubled = F.translate(backwards, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + F.substring(
        F.when(i % 2 == 1, backwards).otherwise(doubled), i, F.lit(1)).cast("int"))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        byte = "0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5]|(?<=0))"
        return value.rlike(rf"^{byte}(?:\.{byte}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _without(text: Column, kind: str) -> Column:
    """The text with every valid match of an exact pattern turned into as many line breaks."""
    return F.array_join(F.zip_with(
        F.split(text, EXACT[kind], -1), F.regexp_extract_all(text, F.lit(EXACT[kind]), F.lit(0)),
        lambda gap, hit: F.when(hit.isNull(), gap).when(
            _valid(kind, hit), F.concat(gap, F.repeat(F.lit("\n"), F.length(hit)))).otherwise(F.concat(gap, hit))), "")


def _judged(kind: str, span: Column) -> Column:
    """A candidate with its labelers' votes and its traits."""
    seen, value = CANDIDATES[kind], span["value"]
    kinds = [F.when(value.rlike(p), F.lit(c)).otherwise("") for p, c in
             (("[a-z]", "a"), ("[A-Z]", "A"), ("[+/_-]", "-"), ("[a-z]{6}", "w"))]
    return F.struct(
        F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        (value.rlike(seen.form) & _valid(kind, value)).alias("form"), value.rlike(seen.known).alias("known"),
        span["before"].rlike(seen.before).alias("before"),
        F.least(F.floor(F.log2(F.length(value))), F.lit(7)).cast("string").alias("length"),
        F.concat(*kinds).alias("characters"))


def located(docs: DataFrame) -> DataFrame:
    """Each document's exact spans by kind and its candidates with their votes, in place of its text."""
    df = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    for kind, pattern in EXACT.items():
        df = with_spans(df, "_text", pattern, HINTS[kind], f"_{kind}")
    for kind in EXACT:
        df = df.withColumn(f"_{kind}", F.transform(
            F.filter(f"_{kind}", lambda s: _valid(kind, s["value"])), lambda s: F.struct(s["start"], s["end"])))
    for kind in EXACT:
        df = df.withColumn("_text", F.when(F.size(f"_{kind}") > 0, _without(F.col("_text"), kind))
                           .otherwise(F.col("_text")))
    for kind, seen in CANDIDATES.items():
        df = with_spans(df, "_text", seen.pattern, seen.hint, f"_maybe_{kind}")
    maybe = F.concat(*[F.transform(f"_maybe_{k}", lambda s: _judged(k, s)) for k in CANDIDATES])
    return df.select(*[c for c in docs.columns if c != "text"], *[F.col(f"_{k}") for k in EXACT],
                     maybe.alias("_maybe"))


def _cast(votes: tuple[bool, ...]) -> list[tuple[int, bool]]:
    """The votes cast: the form speaks for or against a candidate, the others only for it."""
    return [(i, vote) for i, vote in enumerate(votes) if vote or i == 0]


def reliabilities(patterns: list[tuple[tuple[bool, ...], int]], rounds: int = 50):
    """Expectation-maximisation over vote patterns and their counts.

    Returns how likely each pattern is private. A labeler that abstains says nothing. The expected
    accuracies count as if ``WEIGHT`` candidates had shown them, which decides where there is little text.
    """
    share, accuracy = PRIOR, [ACCURACY] * len(_VOTES)

    def likely(votes):
        yes, no = share, 1 - share
        for i, vote in _cast(votes):
            right, wrong = accuracy[i], 1 - accuracy[i]
            yes, no = yes * (right if vote else wrong), no * (wrong if vote else right)
        return yes / (yes + no)

    for _ in range(rounds):
        belief = [(dict(_cast(votes)), n, likely(votes)) for votes, n in patterns]
        share = (sum(n * p for _, n, p in belief) + PRIOR * WEIGHT) / (sum(n for _, n, _ in belief) + WEIGHT)
        for i in range(len(_VOTES)):
            cast = [(n, p if votes[i] else 1 - p) for votes, n, p in belief if i in votes]
            accuracy[i] = (sum(n * p for n, p in cast) + ACCURACY * WEIGHT) / (sum(n for n, _ in cast) + WEIGHT)
    every = [tuple(bool(i >> j & 1) for j in range(len(_VOTES))) for i in range(2 ** len(_VOTES))]
    return {votes: likely(votes) for votes in every}


def fit(found: DataFrame) -> dict[str, dict]:
    """The final classifier: per kind, log odds by vote pattern and by value of each trait.

    A trait's odds come from how often it occurs among private and other candidates, as judged by
    the votes.
    """
    keys = ("kind", *_VOTES, *_TRAITS)
    counts = found.select(F.explode("_maybe").alias("m")).groupBy(
        *[F.col(f"m.{k}").alias(k) for k in keys]).count().collect()
    model = {}
    for kind in CANDIDATES:
        rows = [r for r in counts if r.kind == kind]
        private = reliabilities([(tuple(r[v] for v in _VOTES), r["count"]) for r in rows])
        model[kind] = {"votes": {v: math.log(p / (1 - p)) for v, p in private.items()}}
        belief = [(r, private[tuple(r[v] for v in _VOTES)]) for r in rows]
        yes, no = (WEIGHT + sum(r["count"] * p for r, p in belief), WEIGHT + sum(r["count"] * (1 - p) for r, p in belief))
        for trait in _TRAITS:
            values = sorted({r[trait] for r in rows})
            model[kind][trait] = {v: math.log(
                (WEIGHT / len(values) + sum(r["count"] * p for r, p in belief if r[trait] == v)) / yes
                / ((WEIGHT / len(values) + sum(r["count"] * (1 - p) for r, p in belief if r[trait] == v)) / no))
                for v in values}
    return model


def is_private(candidate: Column, model: dict[str, dict]) -> Column:
    """Whether the classifier takes a candidate for private."""
    def pick(odds: dict, value) -> Column:
        cases = reduce(lambda c, item: c.when(value(item[0]), item[1]), list(odds.items())[1:],
                       F.when(value(next(iter(odds))), next(iter(odds.values())))) if odds else F.lit(0.0)
        return F.coalesce(cases, F.lit(0.0))

    def agrees(votes):
        return reduce(lambda a, b: a & b, [candidate[name] == v for name, v in zip(_VOTES, votes)])

    out = F.lit(False)
    for kind, odds in model.items():
        total = pick(odds["votes"], agrees)
        for trait in _TRAITS:
            total += pick(odds[trait], lambda v: candidate[trait] == v)
        out = F.when(candidate["kind"] == kind, total >= math.log(THRESHOLD / (1 - THRESHOLD))).otherwise(out)
    return out


def private_data(docs: DataFrame) -> DataFrame:
    """Every document with its exact spans and those that the classifier adds, without its text.

    ``exact`` and ``added`` are arrays of (kind, start, end), exact ones by kind as listed in ``EXACT``
    and then by start. Offsets count code points, ends are exclusive. A null or empty text has none.
    Added spans never overlap exact ones. Repeated rows and null ids are kept; columns named ``exact`` or
    ``added`` are replaced.
    """
    found = materialize(located(docs), "private-candidates")
    model = fit(found)

    def named(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                          s["end"].alias("end")))

    added = F.transform(F.filter("_maybe", lambda m: is_private(m, model)),
                        lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return found.withColumns({"exact": F.concat(*[named(k) for k in EXACT]), "added": added}).drop(
        "_maybe", *[f"_{k}" for k in EXACT])


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, by kind (exact ones first) and then by start."""
    kinds = F.array(*[F.lit(k) for k in [*EXACT, *(k for k in CANDIDATES if k not in EXACT)]])
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        F.array_position(kinds, s["kind"]).alias("at"), s["start"], s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
