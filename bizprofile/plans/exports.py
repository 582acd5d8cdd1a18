"""Jobs over the CSV exports to merge."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.operators import merge as M
from bizprofile.session import new_work_dir
from bizprofile.sources import tables as T
from bizprofile.sources.csv_io import format_csv_line


def merge_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged exports in long form: one cell per data record and merged column."""
    records = T.export_records(spark, tables_dir)
    return M.merge_long(records, M.merged_column_list(M.headers(records)))


def tag_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provenance file of each merged row."""
    return M.tag_source_file(T.export_records(spark, tables_dir))


def merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and columns a merge combines."""
    return M.merge_summary(T.export_records(spark, tables_dir))


def export_file_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header shape and short or long records per export file."""
    return M.file_stats(T.export_records(spark, tables_dir))


def export_header_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header layouts of the export files."""
    return M.header_catalog(T.export_records(spark, tables_dir))


def consolidate_exports(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Merges all exports into one CSV (header first, files in name order) and
    reports the files, rows and merged header.

    The CSV is a directory of text parts written in global (file, record)
    order, so concatenating the parts in name order gives the merged file with
    a single header line. Field names may differ only in case (``Name`` and
    ``name``), so lines are formatted positionally.
    """
    out = out_dir or new_work_dir(spark, "consolidate_exports")
    records = T.export_records(spark, tables_dir)
    columns = M.merged_column_list(M.headers(records))
    wide = M.merge_wide(records, columns)
    body = wide.select(F.lit(1).alias("_k"), "file_name", "record_no",
                       format_csv_line([F.col(f"c{i}") for i in range(len(columns))])
                       .alias("value"))
    header = spark.range(1).select(
        F.lit(0).alias("_k"), F.lit("").alias("file_name"), F.lit(0).cast("bigint")
        .alias("record_no"), format_csv_line([F.lit(c) for c in columns]).alias("value"))
    (header.unionByName(body).orderBy("_k", "file_name", "record_no").select("value")
     .write.mode("overwrite").option("lineSep", "\n").text(os.path.join(out, "merged")))
    summary = M.merge_summary(records, len(columns))
    return summary.select("n_files", "n_rows", F.lit(",".join(columns)).alias("columns"))
