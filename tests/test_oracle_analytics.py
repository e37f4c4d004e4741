"""Quality checks and traffic analyses against DuckDB SQL over the sample warehouses."""

import os

import pytest

from loglens.plans import analytics, quality, sessions
from oracle import assert_same, duck

CASES = [
    (quality.malformed_lines_per_file, quality.MALFORMED_LINES_SQL),
    (quality.late_lines_report, quality.LATE_LINES_SQL),
    (quality.redelivered_files, quality.REDELIVERED_SQL),
    (quality.landing_lag_per_server, quality.LANDING_LAG_SQL),
    (quality.empty_or_unlisted_files, quality.EMPTY_OR_UNLISTED_SQL),
    (quality.unusable_size_values, quality.UNUSABLE_SIZES_SQL),
    (quality.utc_offsets_per_server, quality.UTC_OFFSETS_SQL),
    (quality.hidden_file_lines, quality.HIDDEN_FILE_LINES_SQL),
    (quality.label_quality, quality.LABEL_QUALITY_SQL),
    (quality.current_client_labels, quality.CURRENT_LABELS_SQL),
    (analytics.hits_per_day, analytics.HITS_PER_DAY_SQL),
    (analytics.hits_per_hour_utc, analytics.HITS_PER_HOUR_SQL),
    (analytics.hits_per_server_day, analytics.HITS_PER_SERVER_DAY_SQL),
    (analytics.status_class_per_day, analytics.STATUS_CLASS_SQL),
    (analytics.client_daily_traffic, analytics.CLIENT_DAILY_SQL),
    (analytics.bytes_per_day_status, analytics.BYTES_PER_DAY_STATUS_SQL),
    (analytics.weekday_hour_profile, analytics.WEEKDAY_HOUR_SQL),
    (analytics.rolling_7day_hits, analytics.ROLLING_7DAY_SQL),
    (analytics.traffic_anomalies, analytics.TRAFFIC_ANOMALIES_SQL),
    (analytics.client_first_last_seen, analytics.CLIENT_FIRST_LAST_SQL),
    (analytics.new_clients_per_day, analytics.NEW_CLIENTS_SQL),
    (analytics.burst_clients, analytics.BURST_CLIENTS_SQL),
    (analytics.status_method_rollup, analytics.STATUS_METHOD_ROLLUP_SQL),
    (analytics.error_rate_per_path, analytics.ERROR_RATE_SQL),
    (analytics.not_found_paths, analytics.NOT_FOUND_PATHS_SQL),
    (analytics.top_paths_per_day, analytics.TOP_PATHS_PER_DAY_SQL),
    (analytics.top_referrer_hosts, analytics.TOP_REFERRER_HOSTS_SQL),
    (analytics.user_agent_share, analytics.USER_AGENT_SHARE_SQL),
    (analytics.response_size_histogram, analytics.SIZE_HISTOGRAM_SQL),
    (analytics.query_parameter_counts, analytics.QUERY_PARAMETERS_SQL),
    (analytics.scanner_clients, analytics.SCANNER_CLIENTS_SQL),
    (analytics.hits_per_section, analytics.HITS_PER_SECTION_SQL),
    (analytics.unknown_paths, analytics.UNKNOWN_PATHS_SQL),
    (analytics.pages_never_requested, analytics.PAGES_NEVER_REQUESTED_SQL),
    (analytics.size_mismatch_pages, analytics.SIZE_MISMATCH_SQL),
    (sessions.sessionize_clients, sessions.SESSIONIZE_SQL),
    (sessions.session_summary, sessions.SESSION_SUMMARY_SQL),
    (sessions.path_transitions, sessions.PATH_TRANSITIONS_SQL),
    (sessions.landing_exit_pages, sessions.LANDING_EXIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    tables_dir = os.path.join(data_root, scale)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
