"""Secrets in text: known forms by pattern, and random strings by character Markov models.

One model learns the character pairs of strings that the patterns confirm as secrets,
the other those of the words around them.  A long string is a secret when the first
explains it better.  All of it runs on DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.spans import matches
from loglens.llm.stored import stored

KEYWORD = "(?i:password|passwd|secret|token|api_?key)"
ASSIGNED = rf"^{KEYWORD}[\"']? *[:=] *[\"']?"
#: Kind and pattern; each kind has a least length, for ``assign`` that of the value.
PATTERNS = {
    "assign": rf"{KEYWORD}[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=-]+",
    "access": "AKIA[A-Z0-9]++",
    "hex": "(?<![0-9a-f])[0-9a-f]{32,}+",
}
LEAST = {"assign": 8, "access": 16, "hex": 32}
#: Strings that the models judge: at least 16 characters of common encodings, one of them a letter.
#: Those with digits but no letter have at least 20, as shorter ones are mostly card and account numbers.
CANDIDATE = "(?<![A-Za-z0-9+/_=-])(?:(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+|(?=[+/_=-]*+[0-9])[0-9+/_=-]{20,}+)"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"


def _value(kind: str, span: Column) -> Column:
    return F.regexp_replace(span["value"], ASSIGNED, "") if kind == "assign" else span["value"]


def find_secret_forms(docs: DataFrame) -> DataFrame:
    """``doc_id``, an array of spans for each kind, and ``candidate`` spans, for every row of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return rows.select("doc_id", *(_found(kind).alias(kind) for kind in PATTERNS), matches(F.col("text"), CANDIDATE).alias("candidate"))


def _found(kind: str) -> Column:
    return F.filter(matches(F.col("text"), PATTERNS[kind]), lambda s: F.length(_value(kind, s)) >= LEAST[kind])


def train_string_models(found: DataFrame) -> list[float]:
    """The log-likelihood ratio, secret to ordinary, of each pair of ``ALPHABET`` characters.

    Labelled samples come from ``found`` (see :func:`find_secret_forms`): values that the patterns
    confirm, and words of the text around them.  Every such value counts once.  Without any, all
    ratios are 0.
    """
    secret = F.flatten(F.array(*(F.transform(kind, _valued(kind)) for kind in PATTERNS)))
    around = F.flatten(F.array(*(F.transform(kind, lambda s: F.concat_ws(" ", s["before"], s["after"])) for kind in PATTERNS)))
    words = F.flatten(F.transform(around, lambda s: F.regexp_extract_all(s, F.lit("(?<![^ ])[A-Za-z0-9_-]{4,}(?![^ .,])"), F.lit(0))))
    samples = [
        found.select(F.explode(F.array_distinct(values)).alias("value")).distinct().withColumn("secret", F.lit(is_secret))
        for values, is_secret in ((secret, 1), (words, 0))
    ]
    pairs = samples[0].union(samples[1]).select("secret", F.explode(pair_codes(F.col("value"))).alias("pair"))
    counts = pairs.where("pair >= 0").groupBy("pair", "secret").agg(F.count(F.lit(1)).alias("n"))
    size = len(ALPHABET)
    table = [[1.0] * size**2, [1.0] * size**2]
    for pair, secret_class, n in counts.collect():  # at most two rows for each pair of characters
        table[secret_class][pair] += n
    rows = [[sum(t[i * size : (i + 1) * size]) for i in range(size)] for t in table]
    shares = [[n / rows[c][k // size] for k, n in enumerate(t)] for c, t in enumerate(table)]
    return [math.log(s / o) for o, s in zip(*shares)]


def _valued(kind: str):
    return lambda span: _value(kind, span)


def pair_codes(value: Column) -> Column:
    """For each pair of neighbouring characters its place in a square table over ``ALPHABET``; -1 for others."""
    characters = F.split(value, "")
    places = F.transform(characters, lambda c: F.when(c == "", -1).otherwise(F.instr(F.lit(ALPHABET), c) - 1))
    code = lambda a, b: F.when((a < 0) | (b < 0), F.lit(-1)).otherwise(a * len(ALPHABET) + b)
    return F.zip_with(places, F.slice(places, 2, F.greatest(F.size(places) - 1, F.lit(0))), lambda a, b: F.coalesce(code(a, b), F.lit(-1)))


def randomness(value: Column, ratios: list[float]) -> Column:
    """The mean log-likelihood ratio of a string's character pairs."""
    table = F.split(F.lit(" ".join(f"{r:.4f}" for r in ratios)), " ").cast("array<double>")
    total = F.aggregate(pair_codes(value), F.lit(0.0), lambda t, code: t + F.when(code >= 0, F.get(table, code)).otherwise(0.0))
    return total / F.greatest(F.length(value) - 1, F.lit(1))


def secrets(docs: DataFrame, least_ratio: float = 0.0) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id, text``): counts, ``base_sha256``, ``spans``.

    ``n_assign``, ``n_access`` and ``n_hex`` count pattern matches; ``base_sha256`` is the digest of their
    ``kind:start:end`` by start, then kind, joined by commas.  ``spans`` lists them with the random
    strings (kind ``random``) outside them whose mean log-likelihood ratio is above ``least_ratio``; without any known form to learn from, there are none.
    Null and empty texts have none; repeated rows each get a row; other columns are ignored.
    """
    found = stored(find_secret_forms(docs), "secret_forms")
    ratios = train_string_models(found)
    base = F.concat(*(_places(kind, i) for i, kind in enumerate(PATTERNS)))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    random = F.filter("candidate", lambda s: apart(s) & (randomness(s["value"], ratios) > least_ratio))
    return (
        found.withColumn("base", F.array_sort(base))
        .withColumn("candidate", random)
        .select(
            "doc_id",
            *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
            F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
            _joined(F.array_sort(F.concat(F.col("base"), _places("candidate", len(PATTERNS), "random")))).alias("spans"),
        )
    )


def _places(spans: str, order: int, kind: str | None = None) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind or spans).alias("kind")),
    )


def _joined(places: Column) -> Column:
    return F.array_join(F.transform(places, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")
