"""Readers of plain folders with names files, failure logs and progress files.

CSV files are read whole by one task each, since a quoted cell may hold line breaks.
Their records are numbered in file order once and stored, so that every later step
sees the same numbers. Blank lines are no records; a quoted empty cell is one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.schemas import FAILURE_FIELDS
from bizprofile.session import new_work_dir
from bizprofile.sources import csv_io


def _records(spark: SparkSession, folder: str, columns: list[str], name: str) -> DataFrame:
    """The records of all CSV files: file name, a number that grows within a file, the first cells."""
    read = (spark.read.options(**csv_io.READ_OPTIONS).option("pathGlobFilter", "*.csv").option("enforceSchema", "true")
            .schema(", ".join(f"{c} string" for c in columns)).csv(folder))
    numbered = read.select(F.col("_metadata.file_name").alias(name), F.monotonically_increasing_id().alias("line_no"), *columns)
    path = new_work_dir(spark, "records")
    numbered.write.parquet(path)
    return spark.read.schema(numbered.schema).parquet(path)


def file_names(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The names of a folder's files, also of those without content."""
    paths = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).inputFiles()
    return spark.createDataFrame([(os.path.basename(p),) for p in paths], "file_name string")


def company_names(spark: SparkSession, folder: str) -> DataFrame:
    """The names files' records, whatever their header says: file_name, line_no, company_name (the first cell)."""
    return _records(spark, folder, ["company_name"], "file_name")


def failure_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The failure logs' records: log_file, line_no and the log's columns, its time as ``logged_at``."""
    return _records(spark, folder, FAILURE_FIELDS, "log_file").withColumnRenamed("timestamp", "logged_at")


def progress_files(spark: SparkSession, folder: str) -> DataFrame:
    """The progress files as texts: file_name, body."""
    return (spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")))
