"""Patterns of an integer sequence against brute force."""

import numpy as np

from loglens.llm.fm_index import FMIndex


def test_ranges_are_those_of_brute_force():
    pick = np.random.default_rng(5)
    text = np.r_[pick.integers(1, 4, 300), 0, pick.integers(1, 90, 300), 0]
    for length in (1, 2, 7, 13):
        index = FMIndex(text, length)
        starts = np.array([i for i in range(len(text) - length) if text[i : i + length].all()])
        for start, low, high in zip(starts, *index.find(starts, length)):
            same = [i for i in range(len(text) - length + 1) if (text[i : i + length] == text[start : start + length]).all()]
            assert sorted(index.suffixes[low:high]) == same


def test_patterns_found_once_are_not_searched_further(monkeypatch):
    text = np.r_[np.arange(1, 1001), np.arange(1, 21), 0]  # the first 20 symbols come twice
    index, looked_up = FMIndex(text, 13), []
    descend = index._descend
    monkeypatch.setattr(index, "_descend", lambda symbol, *places: looked_up.append(len(symbol)) or descend(symbol, *places))
    low, high = index.find(np.arange(988), 13)
    assert (high - low == np.where(np.arange(988) < 8, 2, 1)).all()
    assert sum(looked_up) <= 12 * 20
