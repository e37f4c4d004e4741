"""Exact and near duplicates and repeated passages against brute force on small tables."""

import hashlib
import random
import re
import tracemalloc
import uuid
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm import connected as connected_module
from loglens.llm import jaccard_join as jaccard_join_module
from loglens.llm import repeated_passages as repeated_passages_module
from loglens.llm.blocks import text_blocks
from loglens.llm.connected import connected
from loglens.llm.exact_dedup import BUCKETS, add_to_index, exact_duplicates, text_digest, without_exact_duplicates
from loglens.llm.jaccard_join import near_duplicate_groups
from loglens.llm.repeated_passages import without_repeated_passages
from loglens.llm.shingles import ShingleSets, Similarity

SCHEMA = "doc_id long, text string, key int"


def documents():
    """Invented texts: copies with edits, shared passages, repeated rows, nulls and short ones."""
    pick = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(1, None, 0), (2, "", 0), (3, "one", 0), (4, "ONE", 0), (4, "ONE", 0), (None, "two words", 0), (5, passage, 0)]
    for group in range(6):
        base = [f"w{pick.randrange(400)}" for _ in range(pick.choice([12, 60, 200]))]
        for _ in range(8):
            words = list(base)
            for _ in range(pick.randrange(1 + len(words) // 15)):
                words[pick.randrange(len(words))] = f"v{pick.random()}"
            if pick.random() < 0.3:
                words.insert(3, passage)
            rows.append((100 - len(rows), " ".join(words), group))
    return rows


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_are_the_components_of_all_links(spark, size, percent):
    rows, sets = documents(), []
    for _, text, _ in rows:
        words = words_of(lowered(text))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    expected = [(rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_texts_with_nothing_in_common_share_no_prefix():
    texts = [" ".join(f"t{i}w{j}" for j in range(250 + i)).encode() for i in range(40)]
    doc, keys = Similarity(80).prefix_keys(ShingleSets.of_texts(texts, 5))[:2]
    found = set(zip(doc.tolist(), keys.tolist()))
    assert len({key for _, key in found}) == len(found) > 0


def test_groups_do_not_depend_on_how_many_sets_are_paired(spark, monkeypatch):
    docs = spark.createDataFrame(documents(), SCHEMA)
    paired = near_duplicate_groups(docs).collect()
    monkeypatch.setattr(jaccard_join_module, "PAIRED_SETS", 3)
    assert Counter(near_duplicate_groups(docs).collect()) == Counter(paired)


def test_texts_become_sets_in_little_memory(spark, monkeypatch):
    frame, steps = type(spark.range(0)), []
    run = frame.mapInArrow

    def noted(df, step, schema, *more):
        if "text" in df.columns:
            steps.append(step)
        return run(df, step, schema, *more)

    monkeypatch.setattr(frame, "mapInArrow", noted)
    near_duplicate_groups(spark.createDataFrame(documents(), SCHEMA)).count()
    texts = [" ".join(f"t{i}w{j}" for j in range(500)).encode() for i in range(1200)]
    batch = pa.RecordBatch.from_arrays([pa.array([1] * len(texts)), pa.array(texts)], ["doc_id", "text"])
    assert len(steps) == 4 and batch.nbytes > 4_000_000
    for step in steps:
        tracemalloc.start()
        for _ in step([batch]):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert most < 30_000_000


@pytest.mark.parametrize("task_edges", [1_000_000, 40])
def test_components_across_tasks(spark, monkeypatch, task_edges):
    monkeypatch.setattr(connected_module, "TASK_EDGES", task_edges)
    edges = [(i, i + 1) for i in range(150)] + [(1000, 1000 + i) for i in range(80)] + [(7, 7)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(edges, "src long, dst long").repartition(8)).collect()}
    assert found == {i: 0 for i in range(151)} | {1000 + i: 1000 for i in range(80)}


def test_shingle_sets_of_many_short_texts_stay_apart():
    texts = [b"a b c d"] * 40_000
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    blocks = list(text_blocks([batch]))
    assert [i for ids, _ in blocks for i in ids.to_pylist()] == list(range(len(texts)))
    assert all((ShingleSets.of_texts(block, 3).sizes == 2).all() for _, block in blocks)


def test_one_row_of_each_equal_text_stays(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        same = [i for i, text, _ in rows if hashlib.sha256(lowered(text).encode()).hexdigest() == r.text_sha256]
        assert r.group_size == len(same) and r.keep_id == max((i for i in same if i is not None), default=None)
    assert sum(r.kept for r in found) == len({lowered(t) for _, t, _ in rows}) == without_exact_duplicates(docs).count()


def test_a_second_batch_is_compared_with_the_index(spark):
    table = f"digests_{random.getrandbits(60)}"
    first = exact_duplicates(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"), table).collect()
    second = {r.doc_id: r for r in exact_duplicates(spark.createDataFrame([(8, "A"), (9, "c")], "doc_id long, text string"), table).collect()}
    assert all(r.kept for r in first) and (second[8].kept, second[8].keep_id, second[9].kept) == (False, 1, True)


def test_a_batch_that_is_given_again_keeps_its_rows(spark):
    table = f"digests_{random.getrandbits(60)}"
    docs = spark.createDataFrame([(i, f"text {i % 7}") for i in range(40)] + [(None, "text 3"), (None, "alone")], "doc_id long, text string")
    first, second = (sorted(map(repr, exact_duplicates(docs, table).collect())) for _ in range(2))
    assert first == second and sum("kept=True" in r for r in first) == 8


def cut_by_brute_force(rows, length):
    earliest = {}
    order = lambda i: float("inf") if i is None else i
    for i, text, _ in rows:
        words = words_of(text)
        for k in range(len(words) - length + 1):
            run = tuple(words[k : k + length])
            earliest[run] = min(earliest.get(run, float("inf")), order(i))
    expected = []
    for i, text, _ in rows:
        words = words_of(text)
        gone = {k + d for k in range(len(words) - length + 1) if earliest[tuple(words[k : k + length])] < order(i) for d in range(length)}
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return expected


def test_index_has_one_file_a_bucket_however_many_tasks_write(spark, scratch, monkeypatch):
    frame = type(spark.range(0))
    deal = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, by, *columns: deal(df, 3 * BUCKETS + 1, *columns or [by]))
    table = f"digests_{uuid.uuid4().hex}"
    add_to_index(spark.range(2000).select(F.col("id").alias("doc_id"), text_digest(F.col("id").cast("string")).alias("text_sha256")), table, f"{scratch}/index")
    assert spark.table(table).count() == 2000
    assert len(spark.table(table).inputFiles()) <= BUCKETS


def test_words_of_passages_that_an_earlier_document_has_go(spark):
    rows, length = documents(), 13
    expected = cut_by_brute_force(rows, length)
    found = without_repeated_passages(spark.createDataFrame(rows, SCHEMA), length).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected)) and any(n for _, _, n, _ in expected)


def test_texts_without_an_id_or_with_the_same_one_are_cut_apart(spark):
    passage, other, clean = (" ".join(f"{c}{i}" for i in range(40)) for c in "pqr")
    rows = [(1, passage, 0), (None, passage + " end", 0), (None, clean, 0), (7, "start " + passage, 0), (7, other, 0)]
    found = without_repeated_passages(spark.createDataFrame(rows, SCHEMA), 13).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, cut_by_brute_force(rows, 13)))


def test_a_phrase_between_ever_other_words_is_dealt_to_many_shards(spark, monkeypatch):
    shards, most = repeated_passages_module._shards, 20

    def bounded(batches):
        batches = list(batches)
        places = Counter(key for batch in batches for key in batch.column(0).to_pylist())
        assert max(places.values(), default=0) <= most
        return shards(batches)

    monkeypatch.setattr(repeated_passages_module, "_shards", bounded)
    monkeypatch.setattr(repeated_passages_module, "ANCHOR_PLACES", most, raising=False)
    pick, rows = random.Random(8), []
    for i in range(400):
        around = [f"u{pick.random()}" for _ in range(30)]
        phrase = [f"phrase{i % 10}_{k}" for k in range(7)]
        # Some share more than the phrase: the words before or behind it.
        before, behind = ([f"{side}{i % 10}_{k}" for k in range(pick.choice([0, 0, 3, 8]))] for side in "ab")
        rows.append((i, " ".join(around[:15] + before + phrase + behind + around[15:]), 0))
    expected = cut_by_brute_force(rows, 13)
    found = without_repeated_passages(spark.createDataFrame(rows, SCHEMA), 13).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected)) and any(n for _, _, n, _ in expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert [f(none).count() for f in (near_duplicate_groups, exact_duplicates, without_repeated_passages)] == [0, 0, 0]
