"""Periodic runs against brute force on small texts."""

import random

import numpy as np
import pytest

from loglens.llm.periodic_runs import find_runs, without_periodic_runs


def brute_runs(words, min_length, min_periods):
    """Longest stretches for each period, without those that a shorter period explains."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_periods * period):
                if not any(all(words[i] == words[i - q] for i in range(start + q, end)) for q in range(1, period)):
                    found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def brute_collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_words(pick):
    """Words of a small alphabet with loops, some inside each other."""
    words = []
    while len(words) < pick.randrange(1, 150):
        part = [pick.choice("abc") for _ in range(pick.randrange(1, 9))]
        words += part * pick.choice([1, 1, 2, 3, 5, 9])
    return words[: pick.randrange(160)]


@pytest.mark.parametrize("min_length", [1, 6, 24])
def test_runs_equal_brute_force(min_length):
    pick = random.Random(min_length)
    texts = [looping_words(pick) for _ in range(300)]
    symbols = np.array([ord(w) for t in texts for w in t])
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    first = np.searchsorted(text, np.arange(len(texts)))
    expected = [(int(at) + s, n, p) for t, at in zip(texts, first) for s, n, p in brute_runs(t, min_length, 3)]
    assert [tuple(r) for r in find_runs(symbols, text, min_length, 3).tolist()] == expected


def test_texts_keep_one_period(spark):
    pick = random.Random(9)
    texts = [" \n".join(looping_words(pick)) + " " for _ in range(60)]
    texts += [None, "", " \t\n", "é x " * 40, "a " * 24, "a " * 23, "one"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "b c " * 20, "y"), (4, texts[4], "x")]
    got = without_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()

    def expected(doc_id, text):
        words = (text or "").encode().split()
        runs = brute_runs(words, 24, 3)
        return doc_id, len(words), tuple(runs), brute_collapsed([w.decode() for w in words], runs)

    result = [(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed_text) for r in got]
    assert sorted(result, key=repr) == sorted((expected(i, t) for i, t, _ in rows), key=repr)


def test_empty_table(spark):
    assert without_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts():
    same, cycle = np.zeros(1_000_000, np.int64), np.arange(1_000_000) % 300_000
    assert find_runs(same, same, 24, 3).tolist() == [[0, 1_000_000, 1]]
    assert find_runs(cycle, same, 24, 3).tolist() == [[0, 1_000_000, 300_000]]


def test_two_periods_are_too_few(spark):
    with pytest.raises(ValueError):
        without_periodic_runs(spark.createDataFrame([], "doc_id long, text string"), min_periods=2)
