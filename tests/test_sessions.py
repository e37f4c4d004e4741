"""Sessions against a brute-force pass over the same rows, with tiny time buckets so that
sessions and neighbours cross many bucket borders."""

import datetime as dt
import random

import pytest

from loglens.operators.sessions import session_summaries, sessionize, transitions


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2021, 3, 1, 12, 0, 0)
    rows = []
    for i in range(n):
        host = rnd.choice(["hot", "hot", "hot", "a", "b", ""])
        t = base + dt.timedelta(seconds=rnd.choice([0, 1, 5, 90, 1700, 1800, 1801, 4000]) * rnd.randint(0, 6))
        path = rnd.choice(["/x", "/y?q=1", "/y?q=2", None, "/z"])
        rows.append((f"f{i % 3}", i * 10, host, t, path, rnd.choice([None, 10, 20])))
    return rows


def _brute(rows, gap_s):
    by_host = {}
    for r in rows:
        by_host.setdefault(r[2], []).append(r)
    out = {}
    for host, rs in by_host.items():
        rs.sort(key=lambda r: (r[3], r[0], r[1]))
        start, seq, prev = None, 0, None
        for r in rs:
            if prev is None or (r[3] - prev).total_seconds() > gap_s:
                start, seq = r[3], 0
            seq += 1
            prev = r[3]
            out[(r[0], r[1])] = (host, start, seq)
    return out


@pytest.mark.parametrize("bucket_seconds", [1, 7, 3600])
def test_sessionize_matches_brute_force(spark, bucket_seconds):
    rows = _rows()
    df = spark.createDataFrame(
        rows, "file_name string, byte_offset bigint, host string, event_time timestamp, path string, bytes bigint"
    )
    got = {
        (r.file_name, r.byte_offset): (r.host, r.session_start, r.seq)
        for r in sessionize(df, 30, bucket_seconds).collect()
    }
    assert got == _brute(rows, 1800)


def test_summaries_and_transitions(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(
        rows, "file_name string, byte_offset bigint, host string, event_time timestamp, path string, bytes bigint"
    )
    assign = _brute(rows, 1800)
    sessions = {}
    for r in sorted(rows, key=lambda r: (r[2], r[3], r[0], r[1])):
        host, start, _ = assign[(r[0], r[1])]
        sessions.setdefault((host, start), []).append(r)
    want = {
        k: (max(r[3] for r in v), len(v), sum(r[5] or 0 for r in v), v[0][4], v[-1][4], len({r[4] for r in v} - {None}))
        for k, v in sessions.items()
    }
    summ = session_summaries(sessionize(df, 30, 5, keep=["path", "bytes"])).collect()
    got = {
        (r.host, r.session_start): (r.session_end, r.requests, r.total_bytes, r.entry_path, r.exit_path, r.distinct_paths)
        for r in summ
    }
    assert got == want
    pairs = {}
    for k, v in sessions.items():
        for a, b in zip(v, v[1:]):
            if a[4] is not None and b[4] is not None:
                key = (a[4].split("?")[0], b[4].split("?")[0])
                t, s = pairs.get(key, (0, set()))
                pairs[key] = (t + 1, s | {k})
    want_pairs = {k: (t, len(s)) for k, (t, s) in pairs.items()}
    got_pairs = {(r.from_path, r.to_path): (r.transitions, r.sessions) for r in transitions(df, 30, 3).collect()}
    assert got_pairs == want_pairs
