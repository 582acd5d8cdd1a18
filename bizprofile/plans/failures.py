"""Failure-log and retry jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizprofile.operators import failures as FL
from bizprofile.sources import tables as T


def scan_failure_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure logs as typed rows."""
    return FL.scan_failure_logs(T.failure_logs(spark, tables_dir))


def failure_log_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest entry per name and log."""
    return FL.failure_log_dedupe(T.failure_logs(spark, tables_dir))


def failure_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged failures per log and error type."""
    return FL.failure_type_counts(T.failure_logs(spark, tables_dir))


def retry_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged failures looked up again against newer fetches."""
    return FL.retry_failures(T.failure_logs(spark, tables_dir), T.page_fetches(spark, tables_dir))


def retry_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day on which each logged failure was recovered, and its final status."""
    return FL.retry_rounds(T.failure_logs(spark, tables_dir), T.page_fetches(spark, tables_dir))


# Reference SQL (DuckDB) for the failure-log jobs.
_LOGGED_AT = "TRY_STRPTIME(logged_at, '%Y-%m-%d %H:%M:%S')"

SCAN_FAILURE_LOGS_SQL = f"""
SELECT log_file, line_no,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(log_file, '^.*_part_([0-9]+)', 1), '') AS INTEGER), 0)
         AS part_num,
       COALESCE(company_name, '') AS company_name, error_type, error_message,
       {_LOGGED_AT} AS logged_at
FROM failure_logs
"""

FAILURE_LOG_DEDUPE_SQL = f"""
WITH r AS (
  SELECT *, COALESCE(company_name, '') AS name,
         ROW_NUMBER() OVER (PARTITION BY log_file, COALESCE(company_name, '')
                            ORDER BY {_LOGGED_AT} DESC NULLS LAST, line_no DESC) AS rn,
         COUNT(*) OVER (PARTITION BY log_file, COALESCE(company_name, '')) AS n
  FROM failure_logs
)
SELECT log_file, name AS company_name, error_type, error_message, logged_at,
       n::BIGINT AS n_logged
FROM r WHERE rn = 1
"""

FAILURE_TYPE_COUNTS_SQL = """
SELECT log_file, error_type, COUNT(*)::BIGINT AS n_rows,
       COUNT(DISTINCT COALESCE(company_name, ''))::BIGINT AS n_names,
       MIN(logged_at) AS first_at, MAX(logged_at) AS last_at
FROM failure_logs GROUP BY log_file, error_type
"""
