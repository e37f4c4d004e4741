"""Retention, revisions, response times, funnels and typical n-grams against DuckDB SQL; the shared log export."""

import hashlib
import hmac
import os

import pytest

from loglens.plans import analytics, corpus, sessions
from oracle import assert_same, duck

CASES = [
    (analytics.client_weekly_retention, analytics.CLIENT_RETENTION_SQL),
    (analytics.day_total_revisions, analytics.DAY_REVISIONS_SQL),
    (analytics.path_response_times, analytics.RESPONSE_TIMES_SQL),
    (analytics.traffic_anomalies, analytics.TRAFFIC_ANOMALIES_SQL),
    (sessions.section_funnel, sessions.SECTION_FUNNEL_SQL),
    (corpus.distinctive_ngrams, corpus.DISTINCTIVE_NGRAMS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    tables_dir = os.path.join(data_root, scale)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
