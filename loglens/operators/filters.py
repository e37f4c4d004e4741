"""Row filters over the typed log table.  Comparisons are exact and case-sensitive;
a null field never matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_path_prefix(log: DataFrame, prefix: str) -> DataFrame:
    """Requests whose path starts with ``prefix`` (compared literally)."""
    return log.where(F.col("path").startswith(prefix))


def filter_host(log: DataFrame, host: str) -> DataFrame:
    """Lines of one client, as written."""
    return log.where(F.col("host") == F.lit(host))


def filter_status(log: DataFrame, status: str | int) -> DataFrame:
    """Lines with one status, compared as text (``'404'`` is not ``'0404'``)."""
    return log.where(F.col("status") == F.lit(str(status)))


def filter_date(log: DataFrame, date: str) -> DataFrame:
    """Lines logged on one day, written ``dd/MMM/yyyy`` (the server's day as logged)."""
    return log.where(F.col("log_date") == F.lit(date))


def require_fields(log: DataFrame, *fields: str) -> DataFrame:
    """Lines that have every named field (non-null)."""
    return log.dropna(subset=list(fields)) if fields else log


def filter_log(
    log: DataFrame,
    host: str | None = None,
    status: str | int | None = None,
    date: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Apply the given filters; an omitted one does not filter."""
    if host is not None:
        log = filter_host(log, host)
    if status is not None:
        log = filter_status(log, status)
    if date is not None:
        log = filter_date(log, date)
    if prefix is not None:
        log = filter_path_prefix(log, prefix)
    return log
