"""The search index: ranking and phrases against a plain scan, and texts added later."""

import math
import os
import random
from collections import Counter

from loglens.operators import search
from loglens.plans.search import typed_query


def brute(texts, searches, k):
    """``texts`` maps names to lines, each a list of words."""
    size = {f: sum(map(len, lines)) for f, lines in texts.items()}
    mean = sum(size.values()) / len(texts)
    counts = {f: Counter(w for line in lines for w in line) for f, lines in texts.items()}
    spread = Counter(w for c in counts.values() for w in c)
    rows = set()
    for asked in searches:
        words, scores = asked.split(" "), []
        for f in texts:
            parts = [
                math.log(1 + (len(texts) - spread[w] + 0.5) / (spread[w] + 0.5)) * 2.2 * counts[f][w] / (counts[f][w] + 0.3 + 0.9 * size[f] / mean)
                for w in set(words)
                if counts[f][w]
            ]
            if parts:
                scores.append((-round(sum(sorted(parts)), 9), f))
        for rank, (score, f) in enumerate(sorted(scores)[:k], 1):
            places = sum(line[i : i + len(words)] == words for line in texts[f] for i in range(len(line)))
            rows.add((asked, rank, f, -score, places))
        if not scores:
            rows.add((asked, 0, None, None, None))
    return rows


def test_answers_equal_a_scan(spark, scratch):
    pick = random.Random(2)
    texts = {f"t{i:02d}": [[pick.choice("abcdefé") for _ in range(pick.randrange(12))] for _ in range(5)] for i in range(25)}
    texts["t98"] = texts["t97"] = [["a", "a", "a", "b"]]  # equal texts, in order of their names
    texts["t99"] = [[]]
    lines = [(f, i, " - ".join(line).upper() + "!") for f, each in texts.items() for i, line in enumerate(each)]
    df = spark.createDataFrame(lines, "file_name string, byte_offset bigint, line string")
    index = os.path.join(scratch, "index")
    search.add_texts(df.where("file_name < 't10'"), index)
    # Places of an attempt that stopped before it named them in ``texts``.
    left = spark.createDataFrame([("a", "t50", 0, 0)], "word string, file_name string, byte_offset bigint, position int")
    left.write.parquet(f"{index}/places/batch=stopped")
    search.add_texts(df, index)
    search.add_texts(df, index)
    searches = ["a", "a b", "b a b", "a a", "é f", "x", "x a", "a b c d"]
    found = search.search(spark, index, spark.createDataFrame([(s,) for s in searches], "search string"), k=4).collect()
    got = {(r.search, r["rank"], r.file_name, r.score and round(r.score, 9), r.phrase_hits) for r in found}
    assert got == brute(texts, searches, 4)
    assert spark.read.parquet(f"{index}/texts").count() == len(texts)


def test_only_the_best_texts_of_a_task_are_shuffled(spark, scratch, monkeypatch):
    """The scores of each search and text are neither shuffled by search and text, nor differ from those that are."""
    lines = spark.range(60).selectExpr("concat('t', id) AS file_name", "0L AS byte_offset", "concat_ws(' ', 'a', id % 7, id % 3) AS line")
    index = os.path.join(scratch, "many")
    search.add_texts(lines, index)
    asked = spark.createDataFrame([("a",), ("a 1",), ("2 1 a",)], "search string")
    sent = search.search(spark, index, asked, k=4)
    plans = []
    ranking = search.top_k_per_group

    def watched(scores, *args):
        plans.append(scores._jdf.queryExecution().executedPlan().toString())
        return ranking(scores, *args)

    monkeypatch.setattr(search, "top_k_per_group", watched)
    assert Counter(search.search(spark, index, asked, k=4).collect()) == Counter(sent.collect())
    assert "hashpartitioning(search" not in plans[0]
    monkeypatch.setattr(search, "SENT_WORDS", 0)
    assert Counter(search.search(spark, index, asked, k=4).collect()) == Counter(sent.collect())


def test_queries_as_typed(spark):
    cases = {
        "/search?q=red+shoes": "red shoes",
        "/search?page=2&q=caf%C3%A9&q=tea": "café",
        "/search?x=a?q=b": None,
        "/search?q=100%": "100%",
        "/search?q=": "",
        "/search?q": "",
        "/search?qq=a&q=a=b": "a=b",
        "/search": None,
    }
    df = spark.createDataFrame([(p,) for p in cases], "path string")
    assert {r.path: r.q for r in df.select("path", typed_query(df.path).alias("q")).collect()} == cases


def test_words_of_all_scripts(spark):
    df = spark.createDataFrame([("Ärger, naïve_x 12 Привет-мир éa 日本語! \U0001f600",)], "t string")
    assert df.select(search.words(df.t)).first()[0] == ["ärger", "naïve", "x", "12", "привет", "мир", "éa", "日本語"]
