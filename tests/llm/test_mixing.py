"""Mixing sources: targets against a plain loop, and what each document gives."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loglens.llm import mixing
from loglens.llm.mixing import mix_sources, permuted, with_targets


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 65, 1000])
def test_permutations_hit_each_place_once(size):
    orders = [permuted(np.arange(size), size, key).tolist() for key in range(5)]
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert size < 5 or len(set(map(tuple, orders))) > 1


def shared_out(sizes, weights, words, most):
    """Raises all targets by weight in small steps until the words are gone."""
    targets, open_ = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s]}
    while open_ and words > 1e-9:
        step = min(words / sum(weights[s] for s in open_), min((most * sizes[s] - targets[s]) / weights[s] for s in open_))
        for s in open_:
            targets[s] += step * weights[s]
            words -= step * weights[s]
        open_ = {s for s in open_ if targets[s] < most * sizes[s] - 1e-9}
    return targets


def test_targets_stop_at_the_limit(spark):
    pick = random.Random(2)
    for share in (0.5, 1.5, 2, 3):
        sizes = {f"s{i}": pick.choice([0, 10, 100, 5000]) for i in range(12)}
        weights = {s: pick.choice([0, 1, 2, 5]) for s in sizes}
        df = spark.createDataFrame([(s, sizes[s], float(weights[s])) for s in sizes], "key string, size long, weight double")
        words = share * sum(sizes.values())
        got = {r.key: r.target for r in with_targets(df, words, 2).collect()}
        assert got == pytest.approx(shared_out(sizes, weights, words, 2), abs=1e-6)


def test_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 100)
    monkeypatch.setattr(mixing, "DRAWN_SHARDS", 7)
    pick = random.Random(5)
    rows = [(i, pick.choice(["big", "big", "big", "é", "", None]), "w " * pick.choice([0, 1, 50, 900])) for i in range(800)]
    rows += [(7, "big", "w w"), (7, "big", "w w"), (None, "é", "w"), (None, None, None), (900, "unweighted", "w " * 99), (901, "big", "w " * 20000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as size", "2 as shard")
    weights = spark.createDataFrame([("big", 1), ("é", 5), ("", 1), (None, 2)], "source string, weight int")
    mix = mix_sources(docs, weights, share=1.2, max_repeats=2, block_words=32).collect()
    again = mix_sources(docs.repartition(5), weights, share=1.2, max_repeats=2, block_words=32).collect()
    assert sorted(mix, key=repr) == sorted(again, key=repr)

    documents = {(r.doc_id, r.source, r.row): r.size for r in mix}
    assert Counter((i, s, n) for (i, s, _), n in documents.items()) == Counter((i, s, len((t or "").split())) for i, s, t in rows)
    times, taken, slots = Counter(), Counter(), defaultdict(int)
    for r in mix:
        if r.shard is not None:
            times.update((r.source, r.row, w) for w in range(r.start, r.start + r.length))
            taken[r.source] += r.length
            slots[r.shard, r.slot] += r.length
    assert max(times.values()) <= 2 and max(slots.values()) <= 32
    for shard, size in Counter(shard for shard, _ in slots).items():
        assert {slot for s, slot in slots if s == shard} == set(range(size))
    for r in mix:
        assert abs(taken[r.source] - r.target) <= max(64, 0.02 * r.target)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mix_sources(docs, weights).count() == 0
    only_empty = spark.createDataFrame([(1, "a", None), (2, "b", " ")], docs.schema)
    assert sorted((r.doc_id, r.size, r.target, r.shard) for r in mix_sources(only_empty, weights).collect()) == [(1, 0, 0.0, None), (2, 0, 0.0, None)]
