"""Find personal data in text: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns give the certain spans. Looser patterns propose more candidates, and
labelers vote on each: its form, a gazetteer (top-level domains, calling codes, card
issuers, address ranges), the words before it, its length and its checksum. No span is
labelled by hand: expectation-maximisation over the counts of vote combinations estimates
how reliable each labeler is, and the resulting weights form the classifier that decides
which candidates become spans. Spark sees every candidate; the driver sees one row per
kind and combination of votes, a number fixed by the labelers.

Defined cases: null reads as the empty text, which has no spans; a kind whose candidates
are all alike in their votes gets no spans beyond the certain ones; repeated rows are
scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.spans import as_text, bind, count_kind, overlaps, regex_matches, regex_spans, without_match
from shelfline.llm.words import staged, text_or_empty
from shelfline.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# An address starts where its run of characters does, or where the last match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Candidates: addresses with spelled-out signs or without a dot; any longer group of digits.
LOOSE_EMAIL = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[](?i:at)[)\]]\x20?)"
    r"[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[](?i:dot)[)\]]\x20?)[A-Za-z0-9-]++)*+"
)
LOOSE_NUMBER = r"(?<![0-9A-Za-z.+(-])[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?![0-9A-Za-z])"

#: Common top-level domains.
DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu")
#: Calling codes of the countries whose languages the corpus has, and of their neighbours.
CALLING_CODES = ("1", "33", "34", "39", "41", "43", "44", "49", "52", "54")
#: First digits of the large card issuers.
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011")
#: Words that announce a kind, in English, German, French and Spanish.
CUES = {
    "email": "mail|contact|kontakt|correo|courriel|write to",
    "ip": "\\bip\\b|address|adresse|server|host|servidor|serveur",
    "card": "card|visa|karte|carte|tarjeta|credit",
    "phone": "phone|call|\\btel|mobil|telefon|anruf|appel|llama",
}


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def value(d: Column, i: Column) -> Column:
        n = d.cast("int")
        return F.when(i % 2 == 0, n).otherwise(2 * n - F.when(n > 4, 9).otherwise(0))

    places = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.reverse(digits), i, 1))
    return F.aggregate(F.transform(places, value), F.lit(0), lambda total, x: total + x) % 10 == 0


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _count_in(low: int, high: int):
    return lambda match: F.length(_digits(match)).between(low, high)


def _card(match: Column) -> Column:
    return bind(_digits(match), lambda d: F.when(F.length(d).between(14, 19), luhn(d)).otherwise(False))


def certain_spans(text: Column) -> Column:
    """Spans of the strict patterns."""
    return F.concat(
        F.when(F.contains(text, F.lit("@")), regex_spans(text, EMAIL, "email", 0)).otherwise(_no_spans()),
        regex_spans(text, IP, "ip", 1, lambda m: F.regexp_like(m, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))),
        regex_spans(text, CARD, "card", 2, _card),
        F.when(F.contains(text, F.lit("+")), regex_spans(text, PHONE, "phone", 3, _count_in(10, 15))).otherwise(_no_spans()),
    )


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")


def _starts(digits: Column, prefixes: Iterable[str]) -> Column:
    return F.regexp_like(digits, F.lit("^(?:" + "|".join(prefixes) + ")"))


def _vote(yes: Column, no: Column | None = None) -> Column:
    """``+`` for, ``-`` against, ``0`` undecided."""
    against = ~yes if no is None else no
    return F.when(yes, "+").when(against, "-").otherwise("0")


def _votes(match: Column, before: Column, kind: str) -> Column:
    """One character per labeler: form, gazetteer, context, length, checksum."""
    digits, never, cue = _digits(match), F.lit(False), F.regexp_like(before, F.lit(f"(?i){CUES[kind]}"))
    votes = {
        "email": lambda: (
            _vote(F.regexp_like(match, F.lit(r"^[^@\s]+@[^@\s]+\.[^@\s]+$"))),
            _vote(F.regexp_like(match, F.lit(r"(?i)(?:" + "|".join(DOMAINS) + r")$"))),
            _vote(cue, never),
            _vote(F.length(match).between(8, 60)),
            F.lit("0"),
        ),
        "ip": lambda: (
            _vote(F.regexp_like(match, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))),
            _vote(~_starts(match, (r"0+\.", r"2[4-9][0-9]\.", r"[3-9][0-9][0-9]"))),
            _vote(cue, never),
            _vote(F.length(digits).between(4, 12)),
            F.lit("0"),
        ),
        "card": lambda: (
            _vote(F.regexp_like(match, F.lit(r"^(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})$"))),
            _vote(_starts(digits, ISSUERS)),
            _vote(cue, never),
            _vote(F.length(digits).between(15, 16)),
            _vote(luhn(digits)),
        ),
        "phone": lambda: (
            _vote(F.startswith(match, F.lit("+")), F.regexp_like(match, F.lit(r"^[0-9]+$"))),
            _vote(F.startswith(match, F.lit("+")) & _starts(digits, CALLING_CODES), F.startswith(match, F.lit("+"))),
            _vote(cue, never),
            _vote(F.length(digits).between(10, 12)),
            F.lit("0"),
        ),
    }
    return F.concat(*votes[kind]())


def _number_kind(match: Column) -> Column:
    return (
        F.when(F.regexp_like(match, F.lit(r"^[0-9]+(?:\.[0-9]+){3}$")), "ip")
        .when(F.startswith(match, F.lit("+")) | F.startswith(match, F.lit("(")) | (F.length(_digits(match)) < 13), "phone")
        .otherwise("card")
    )


def candidates(text: Column) -> Column:
    """Loosely matched spans with the labelers' votes."""
    emails = regex_matches(text, LOOSE_EMAIL, "email", 0)
    numbers = regex_matches(text, LOOSE_NUMBER, "number", 4)

    def voted(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - 39, F.lit(1)), F.least(s["start"], F.lit(40)))
        kind = F.when(s["kind"] == "email", "email").otherwise(_number_kind(s["match"]))
        rank, votes = F.lit(None).cast("int"), F.lit(None).cast("string")
        for i, k in enumerate(KINDS):
            rank = F.when(kind == k, i).otherwise(rank)
            votes = F.when(kind == k, _votes(s["match"], before, k)).otherwise(votes)
        return F.struct(s["start"], rank.alias("rank"), kind.alias("kind"), s["end"], votes.alias("votes"))

    return F.transform(F.concat(emails, numbers), voted)


def estimate(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that a candidate is real, for each combination of votes.

    Each labeler has its own rate of ``+``, ``-`` and ``0`` on real and on false
    candidates. Starting from the majority of the votes, every round re-estimates these
    rates and the share of real candidates, with one imagined vote of each kind.
    """
    real = {v: min(0.9, max(0.1, 0.5 + 0.2 * (v.count("+") - v.count("-")))) for v in counts}
    for _ in range(rounds):
        total = sum(counts.values())
        share = (sum(n * real[v] for v, n in counts.items()) + 1) / (total + 2)
        odds = {v: math.log(share / (1 - share)) for v in counts}
        for i in range(len(next(iter(counts), ""))):
            yes, no = dict.fromkeys("+-0", 1.0), dict.fromkeys("+-0", 1.0)
            for v, n in counts.items():
                yes[v[i]] += n * real[v]
                no[v[i]] += n * (1 - real[v])
            for v in counts:
                odds[v] += math.log(yes[v[i]] / sum(yes.values())) - math.log(no[v[i]] / sum(no.values()))
        real = {v: 1 / (1 + math.exp(-max(-50.0, min(50.0, o)))) for v, o in odds.items()}
    return real


def personal_spans(documents: DataFrame, keep: list[str], text: str = "text", least: float = 0.9) -> DataFrame:
    """``row`` (the ``keep`` columns), ``base`` (certain spans) and ``spans`` (with accepted candidates).

    A candidate is accepted when the classifier holds it real with probability ``least``
    and more of its votes are for it than against; one that overlaps a certain span
    adds nothing.
    """
    t = text_or_empty(text)
    found = staged(
        documents.select(F.struct(*keep).alias("row"), certain_spans(t).alias("base"), candidates(t).alias("candidates")),
        "personal-candidates",
    )
    seen = found.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes").count().collect()
    accepted = []
    for kind in KINDS:
        counts = {r.votes: r["count"] for r in seen if r.kind == kind}
        if len(counts) > 1:
            accepted += [
                kind + v for v, p in estimate(counts).items() if p >= least and v.count("+") > v.count("-")
            ]
    real = F.filter(
        "candidates",
        lambda c: F.concat(c["kind"], c["votes"]).isin(accepted) & ~overlaps(c, F.col("base")),
    )
    return found.select("row", "base", F.concat("base", F.transform(real, without_match)).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of certain spans, and all spans."""
    found = personal_spans(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select(
        "row.doc_id",
        *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
