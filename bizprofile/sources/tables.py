"""Readers for the stored input tables.

Each table is one Parquet dataset named ``<table>.parquet`` under a base
folder. Readers select only the columns a job needs so that the scan prunes the
rest (``html`` is by far the widest column and is read only where parsed).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def stream_path(base_dir: str, name: str) -> str:
    """A table's files as the path of a stream, which takes a single file only by a pattern."""
    return table_path(base_dir, name) + "*"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def company_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the names files: name_row_id, file_name, line_no, company_name."""
    return read_table(spark, base_dir, "company_names")


def page_fetches(spark: SparkSession, base_dir: str, with_html: bool = True) -> DataFrame:
    """Stored fetch attempts: fetch_id, url, attempt, html, error, fetched_at."""
    cols = ["fetch_id", "url", "attempt", "html", "error", "fetched_at"]
    if not with_html:
        return read_table(spark, base_dir, "page_fetches", [c for c in cols if c != "html"])
    return read_table(spark, base_dir, "page_fetches", cols)


def fetch_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the server answered to each fetch: fetch_id, http_status, body_bytes."""
    return read_table(spark, base_dir, "fetch_responses")


def failure_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "failure_logs")


def checkpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "checkpoints")


def published_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "published_results")


def export_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_records")


def lead_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lead_sheet")
