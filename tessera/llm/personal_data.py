"""Find personal data with rules that vote, and a classifier trained on their combined opinion.

Patterns propose spans. E-mail addresses, IP addresses, payment cards and international phone numbers
that pass their format checks are always reported. Other candidates (numbers that fail a check, phone
numbers without country code, long keys) are reported if a classifier says so. Nobody labels its
training data: a format rule, a gazetteer rule and a context rule each vote for, against or not at all;
expectation-maximisation estimates from the vote counts of the whole corpus how reliable each rule is,
and the resulting chances train a logistic regression over votes and kinds.

Everything that touches text is a built-in column function of one row, without a shuffle. Patterns use
possessive quantifiers and look-behind, which find the same spans as their plain forms, in linear time and
constant stack on texts of any length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: Order of kinds where spans begin together.
KINDS = ("email", "ip", "card", "phone", "secret")
RULES = ("format", "gazetteer", "context")
#: Matches of a text that are gathered at a time.
_BLOCK = 256

_EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_LOCAL_PHONE = r"(?<![0-9+(])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
_SECRET = r"(?<![A-Za-z0-9])[0-9a-f]{32,64}+(?![A-Za-z0-9])"

#: Ends of e-mail domains, country codes and card number beginnings that are in common use.
_DOMAINS = r"\.(com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|us|ca|ch|at|be)$"
_COUNTRIES = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
_ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
_NOT_PUBLIC = r"^(0|127|255)\."
#: Words near a span that speak for a kind, or against any personal data.
_CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|kontakt|courriel|correo)\b",
    "ip": r"(?i)\b(ip|host|server|address|adresse|login|client)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|debit|karte|carte|tarjeta|payment)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|telefon|téléphone|teléfono|handy)\b",
    "secret": r"(?i)\b(token|key|secret|password|passwd|credential|auth)\b",
}
_AGAINST = r"(?i)\b(version|release|isbn|issn|page|order|invoice|doi|sha1|sha256|md5|commit|checksum|digest)\b"


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """Whether a string of digits passes the card checksum."""
    digits = F.transform(F.split(F.reverse(number), ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _right_length(number: Column, least: int, most: int) -> Column:
    return F.length(number).between(least, most)


def _valid_ip(text: Column) -> Column:
    return F.forall(F.split(text, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^([0-9]|[0-9]{2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _valid_card(text: Column) -> Column:
    number = _digits(text)
    return F.when(_right_length(number, 12, 19), _luhn(number)).otherwise(F.lit(False))


def _found(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their positions: ``start, end`` (code points), ``text`` and the text ``around``."""
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    kind = "array<struct<start:bigint,end:bigint,text:string,around:string>>"

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gaps"])
        end = start + F.length(pair["hits"])
        around = F.concat(F.expr("''"), F.substring(pair["gaps"], -40, 40), F.lit(" "), F.substring(pair["next"], 1, 20))
        span = F.struct(start.alias("start"), end.alias("end"), pair["hits"].alias("text"), around.alias("around"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).cast(kind).alias("out"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gaps"), hits.alias("hits"), F.slice(gaps, 2, F.size(hits)).alias("next"))
    pairs = F.transform(pairs, lambda p: F.struct(p["gaps"].alias("gaps"), p["hits"].alias("hits"), p["next"].alias("next")))

    def none_from(at: Column) -> Column:
        return F.struct(at.cast("bigint").alias("at"), F.array().cast(kind).alias("out"))

    def in_blocks(pairs: Column) -> Column:
        # Appending copies the array, so matches are gathered in short blocks.
        blocks = F.aggregate(
            F.sequence(F.lit(1), F.size(pairs), F.lit(_BLOCK)), F.array(none_from(F.lit(0))),
            lambda done, first: F.concat(done, F.array(F.aggregate(
                F.slice(pairs, first, F.lit(_BLOCK)), none_from(F.element_at(done, -1)["at"]), step))))
        return F.flatten(F.transform(blocks, lambda b: b["out"]))

    # As an argument of a function the pairs are worked out once, not once for each block.
    return F.when(F.size(hits) > 0, F.transform(F.array(pairs), in_blocks)[0]).otherwise(F.array().cast(kind))


def _judged(spans: Column, kind: str, base: bool, valid, gazetteer) -> Column:
    """Candidates with the rules' votes; ``base`` ones are certain if they are valid."""

    def judge(s: Column) -> Column:
        ok = valid(s["text"])
        return F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), (F.lit(base) & ok).alias("base"),
            F.when(ok, 1).otherwise(-1).alias("format"), gazetteer(s["text"]).alias("gazetteer"),
            _vote(s["around"].rlike(_CONTEXT[kind]), s["around"].rlike(_AGAINST)).alias("context"))

    return F.transform(spans, judge)


def candidates(text: Column) -> Column:
    """All candidate spans of a text, as an array of structs with the rules' votes. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    always, number = (lambda t: F.lit(True)), F.when(text.rlike("[0-9]"), text).otherwise("")
    return F.concat(
        _judged(_found(F.when(text.contains("@"), text).otherwise(""), _EMAIL), "email", True, always,
                lambda t: _vote(F.lower(t).rlike(_DOMAINS), F.lower(t).rlike(r"\.[0-9-]+$"))),
        _judged(_found(number, _IP), "ip", True, _valid_ip, lambda t: _vote(F.lit(False), t.rlike(_NOT_PUBLIC))),
        _judged(_found(number, _CARD), "card", True, _valid_card, lambda t: _vote(_digits(t).rlike(_ISSUERS), t.rlike("^0"))),
        _judged(_found(F.when(text.contains("+"), text).otherwise(""), _PHONE), "phone", True, lambda t: _right_length(_digits(t), 9, 15),
                lambda t: _vote(t.rlike(_COUNTRIES), t.rlike(r"^\+0"))),
        _judged(_found(number, _LOCAL_PHONE), "phone", False, always, lambda t: _vote(t.startswith("("), t.rlike("^[01]"))),
        _judged(_found(number, _SECRET), "secret", False, lambda t: t.rlike("[a-f]") & t.rlike("[0-9]"),
                lambda t: _vote(F.length(t).isin(32, 40, 64), F.length(t) % 2 == 1)))


def rule_reliability(votes: Mapping[tuple[str, tuple[int, ...]], float], rounds: int = 50
                     ) -> tuple[dict[tuple[str, tuple[int, ...]], float], list[dict[int, tuple[float, float]]]]:
    """Expectation-maximisation over vote counts: a chance for each kind and vote pattern, and each rule's
    share of every vote among true and among false spans."""
    chance = {k: 1 / (1 + math.exp(-1.5 * sum(k[1]))) for k in votes}
    shares: list[dict[int, tuple[float, float]]] = []
    for _ in range(rounds):
        true = {k: n * chance[k] for k, n in votes.items()}
        totals = sum(true.values()), sum(votes.values()) - sum(true.values())
        shares = []
        for rule in range(len(RULES)):
            share = {}
            for v in (-1, 0, 1):
                hit = [k for k in votes if k[1][rule] == v]
                yes = sum(true[k] for k in hit)
                share[v] = ((yes + 1) / (totals[0] + 3), (sum(votes[k] for k in hit) - yes + 1) / (totals[1] + 3))
            shares.append(share)
        prior: dict[str, list[float]] = {}
        for k, n in votes.items():
            own = prior.setdefault(k[0], [1.0, 1.0])
            own[0] += true[k]
            own[1] += n - true[k]
        for k in votes:
            odds = math.log(prior[k[0]][0] / prior[k[0]][1]) + sum(math.log(s[v][0] / s[v][1]) for s, v in zip(shares, k[1]))
            chance[k] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance, shares


def _inputs(kind: str, votes: Sequence[int]) -> list[float]:
    return [*(float(kind == k) for k in KINDS), *(float(v == side) for v in votes for side in (1, -1))]


def train_classifier(spark: SparkSession, votes: Mapping[tuple[str, tuple[int, ...]], float]) -> list[float]:
    """Weights of the span classifier, the intercept last; trained on the rules' combined chances."""
    chance, _ = rule_reliability(votes)
    rows = [(Vectors.dense(_inputs(*k)), float(label), n * (chance[k] if label else 1 - chance[k]))
            for k, n in votes.items() for label in (0, 1)]
    model = LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False).fit(
        spark.createDataFrame(rows, ["features", "label", "weight"]))
    return [*model.coefficients.toArray().tolist(), model.intercept]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text: ``doc_id, spans``, sorted by start, then kind.

    A span has ``kind, start, end`` (code points, end exclusive), ``base`` (found by a checked pattern alone) and
    ``chance`` (of the classifier). Spans that are not base never overlap a base one. Every row of ``docs`` gives
    a row, also one with a null or repeated ``doc_id``; null and empty texts have no spans.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "personal-data")
    docs.select("doc_id", candidates(F.col("text")).alias("spans")).write.parquet(path)
    rows = spark.read.parquet(path)
    counted = rows.select(F.explode("spans").alias("s")).groupBy("s.kind", *(f"s.{r}" for r in RULES)).count()
    votes = {(r.kind, tuple(r[x] for x in RULES)): float(r["count"]) for r in counted.collect()}  # 135 patterns at most
    weights = train_classifier(spark, votes) if votes else [0.0] * (len(KINDS) + 2 * len(RULES) + 1)

    def rated(s: Column) -> Column:
        inputs = [*(s["kind"] == k for k in KINDS), *(s[r] == side for r in RULES for side in (1, -1))]
        total = sum((x.cast("double") * w for x, w in zip(inputs, weights)), F.lit(weights[-1]))
        place = F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
        return F.struct(s["start"].alias("start"), place.alias("place"), s["end"].alias("end"), s["kind"].alias("kind"),
                        s["base"].alias("base"), (1 / (1 + F.exp(-total))).alias("chance"))

    spans = F.transform("spans", rated)
    rows = rows.select("doc_id", F.filter(spans, lambda s: s["base"]).alias("base"), F.filter(spans, lambda s: ~s["base"] & (s["chance"] >= 0.5)).alias("more"))
    more = F.filter("more", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return rows.select("doc_id", F.transform(F.array_sort(F.concat("base", more)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"), s["chance"].alias("chance"))).alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each checked kind, a digest of these, and all spans found."""
    rows = find_personal_data(read_table(spark, data_dir, "documents")).withColumn("base", F.filter("spans", lambda s: s["base"]))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    return rows.select(
        "doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
