"""Personal data in text, and the names that give it away.

Patterns find emails, IP addresses, card and phone numbers.  Then the corpus tells
which capitalised terms near them disclose whose they are: the pointwise mutual
information of a term and an entity, as a share of the entity's information content,
nears 1 when the term occurs only with that entity.  It is smoothed, so that one text
is weaker evidence than many.  Terms above a threshold count as personal data too.  All of it runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.key_filter import with_maybe
from loglens.llm.spans import CONTEXT, digits, labelled, matches
from loglens.llm.stored import stored

LOCAL_PART = "[A-Za-z0-9._%+-]"
#: Kind, pattern, and a string that each match holds.  A match starts where its first run of
#: characters does, or where the last match ended; possessive runs keep the search linear.
PATTERNS = {
    "email": (rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[ -]?[0-9])++", ""),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
}
TERM = r"\p{Lu}[\p{L}\p{M}'’-]{2,}+"
#: Words in lower case, and terms inside a word: where else a term occurs.
WORD = r"\p{L}[\p{L}\p{M}'’-]{2,}+"
INNER_TERM = rf"(?<=[\p{{L}}\p{{M}}'’-]){TERM}"
REPLACEMENTS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[NAME]"}


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    figures = F.transform(F.split(F.reverse(number), ""), lambda d, i: _figure(d.cast("int"), i))
    return F.aggregate(figures, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _figure(digit: Column, place: Column) -> Column:
    doubled = digit * 2
    return F.when(place % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        significant = lambda part: F.regexp_replace(part, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(significant(p)) <= 3) & (F.coalesce(F.right(p, F.lit(3)).cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(digits(value)).between(13, 19) & luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, digest`` of the text, and for each kind an array of spans, for every row of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    found = [_found(kind).alias(kind) for kind in PATTERNS]
    return rows.select("doc_id", F.sha2("text", 256).alias("digest"), *found)


def _found(kind: str) -> Column:
    return F.filter(matches(F.col("text"), *PATTERNS[kind]), lambda s: _valid(kind, s["value"]))


def _terms_near(kind: str) -> Column:
    """``entity, term, start, end`` for each capitalised term, in lower case, beside a span."""

    def near(span: Column) -> Column:
        entity = F.concat_ws(":", F.lit(kind), F.lower(span["value"]))

        def beside(side: Column, at: Column) -> Column:
            place = lambda t: F.struct(
                entity.alias("entity"), F.lower(t["value"]).alias("term"), (t["start"] + at).alias("start"), (t["end"] + at).alias("end")
            )
            return F.transform(matches(side, TERM), place)

        return F.concat(beside(span["before"], span["start"] - F.length(span["before"])), beside(span["after"], span["end"]))

    return F.flatten(F.transform(F.col(kind), near))


def disclosing_terms(docs: DataFrame, found: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``digest, start, end`` of terms that disclose an entity beside them.

    ``found`` comes from :func:`find_personal_data` over the same ``docs``.  A term discloses an entity
    if they stand within ``CONTEXT`` characters and their mutual information exceeds ``threshold`` of the
    entity's information content.  It is estimated as if the term had one more text, which holds the
    entity by chance.  A term's texts are those with the word in any case, so that an ordinary word
    that begins a sentence isn't taken for a rare name.  Copies of a text count once.
    """
    some = " or ".join(f"size({kind}) > 0" for kind in PATTERNS)
    near = found.where(some).dropDuplicates(["digest"]).select("digest", F.explode(F.concat(*map(_terms_near, PATTERNS))).alias("n"))
    near = stored(near.select("digest", "n.*").distinct(), "terms_near_entities")
    with_entity = near.groupBy("entity").agg(F.countDistinct("digest").alias("n_entity"))
    pairs = near.groupBy("entity", "term").agg(F.countDistinct("digest").alias("n_both"))
    pairs = stored(pairs.join(with_entity, "entity"), "term_entity_pairs")
    with_term = _texts_with_terms(docs, found, pairs.select("term").distinct())
    total = F.lit(float(max(found.select("digest").distinct().count(), 1)))
    by_chance = F.col("n_entity") / total
    given_term = (F.col("n_both") + by_chance) / (F.col("n_term") + 1)
    tells = F.log(given_term / by_chance) > -threshold * F.log(by_chance)
    disclosing = pairs.join(with_term, "term").where(tells).select("entity", "term")
    return near.join(disclosing, ["entity", "term"], "left_semi").select("digest", "start", "end").distinct()


def _texts_with_terms(docs: DataFrame, found: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, n_term``: how many different texts of ``docs`` have each of ``terms``, in any case."""
    # Each of c copies counts 1/c, so only the digests of copied texts are joined, not all texts.
    copied = found.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copied = stored(copied.select(F.xxhash64("digest").alias("id"), "copies"), "copied_texts")
    inner = F.transform(F.regexp_extract_all("text", F.lit(INNER_TERM), F.lit(0)), F.lower)
    words = F.explode(F.array_union(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)), inner)).alias("term")
    texts = docs.select("text", F.xxhash64(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("id"))
    texts = with_maybe(texts, "id", copied.select("id")).withColumnRenamed("maybe", "has_copies")
    # Nearly all words of a corpus are no candidates, and go before anything is shuffled.
    candidates = lambda rows: with_maybe(rows, "term", terms).where("maybe")
    alone = candidates(texts.where("not has_copies").select(words)).select("term", F.lit(1.0).alias("share"))
    others = candidates(texts.where("has_copies").select("id", words)).join(copied, "id", "left")
    each = alone.union(others.select("term", 1 / F.coalesce("copies", F.lit(1))))
    return each.groupBy("term").agg(F.round(F.sum("share")).alias("n_term")).join(terms, "term", "left_semi")


def personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Personal data of every row of ``docs`` (``doc_id, text``): counts, ``base_sha256``, ``spans``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count pattern matches; ``base_sha256`` is the digest
    of their ``kind:start:end`` by kind, then start, joined by commas, and ``spans`` lists them with
    those of disclosing terms (kind ``term``) after them.  Null and empty texts have none; repeated
    rows each get a row; other columns are ignored.
    """
    found = stored(find_personal_data(docs), "personal_data")
    added = disclosing_terms(docs, found, threshold).groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("term"))
    base = F.concat(*(labelled(F.col(kind), kind) for kind in PATTERNS))
    all_spans = F.concat(F.col("base"), F.coalesce(labelled(F.col("term"), "term"), F.array().cast("array<string>")))
    return (
        found.withColumn("base", base)
        .join(added, "digest", "left")
        .select(
            "doc_id",
            *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
            F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
            F.array_join(all_spans, ",").alias("spans"),
        )
    )


def without_personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, all columns kept.

    Overlapping spans are replaced once, by the kind of the first.  A null text stays null.
    """
    found = stored(find_personal_data(docs), "personal_data")
    added = disclosing_terms(docs, found, threshold)
    place = lambda kind: F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(REPLACEMENTS[kind]).alias("tag")))
    per_text = found.dropDuplicates(["digest"]).select("digest", F.explode(F.concat(*map(place, PATTERNS))).alias("s")).select("digest", "s.*")
    per_text = per_text.unionByName(added.withColumn("tag", F.lit(REPLACEMENTS["term"])))
    places = per_text.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("start", "end", "tag"))).alias("_places"))
    places = stored(places.withColumnRenamed("digest", "_digest"), "personal_data_places")
    # Only texts with something to replace take part in the join.
    packed = docs.select("text", F.struct("*").alias("_row"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("_digest"))
    packed = with_maybe(packed, "_digest", places.select("_digest"))
    clean = packed.where(~F.col("maybe")).select("_row.*")
    rows = packed.where("maybe").join(places, "_digest", "left")
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(_replaced("text", "_places"))
    return clean.union(rows.select(F.col("_row").withField("text", text).alias("_row")).select("_row.*"))


def _replaced(text: str, places: str) -> Column:
    def step(state: Column, span: Column) -> Column:
        before = F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"])
        more = F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(before, span["tag"])).alias("parts"))
        return F.when(span["start"] >= state["at"], more).otherwise(
            F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts"))
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(F.col(text), state["at"] + 1, F.length(F.col(text))))
    return F.aggregate(places, start, step, rest)
