"""Union of CSV exports whose headers differ, by column name, with provenance.

Each stored export record is one CSV record of a file; record 0 is the file's
header. Headers are small (one row per file): the merged column list is derived
from them with Spark and read back as schema metadata (its length is the merged
width, not the data size). Data records are then joined to a one-row-per-file
column map; no shuffle ever gathers a file's records, and no cross product of
files and columns is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizprofile.functions.text import csv_cells

SOURCE_FILE = "source_file"
BOM = "﻿"
# Sorts after every file name: columns added after all file headers.
_AFTER_ALL = "\U0010ffff"


def headers(records: DataFrame) -> DataFrame:
    """One row per file: ``file_name``, ``has_bom``, ``header`` (parsed names)."""
    h = records.where(F.col("record_no") == 0)
    text = F.regexp_replace(F.col("record"), "^" + BOM, "")
    return h.select("file_name", F.col("record").startswith(BOM).alias("has_bom"),
                    csv_cells(text).alias("header"))


def data_records(records: DataFrame) -> DataFrame:
    """Data records (record_no > 0) with their parsed cells."""
    return records.where(F.col("record_no") > 0).select(
        "file_name", "record_no", "record", csv_cells(F.col("record")).alias("cells"))


def merged_columns(hdrs: DataFrame) -> DataFrame:
    """The merged header as rows ``(col_pos, column_name)``: files in name order,
    names in order of first appearance (case-sensitive), then ``source_file``
    when no file has it."""
    names = hdrs.select("file_name", F.posexplode("header").alias("pos", "column_name"))
    first = names.groupBy("column_name").agg(F.min(F.struct("file_name", "pos")).alias("_first"))
    tail = (hdrs.agg(F.count(F.lit(1)).alias("_n"))
            .select(F.lit(SOURCE_FILE).alias("column_name"),
                    F.struct(F.lit(_AFTER_ALL).alias("file_name"), F.lit(0).alias("pos"))
                    .alias("_first"))
            .join(first.select("column_name"), "column_name", "left_anti"))
    return first.unionByName(tail).select(
        (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("col_pos"),
        "column_name")


def merged_column_list(hdrs: DataFrame) -> list[str]:
    """The merged header names, in order (schema metadata, bounded by width)."""
    return [r.column_name for r in merged_columns(hdrs).orderBy("col_pos").collect()]


def file_column_map(hdrs: DataFrame) -> DataFrame:
    """One row per file: ``idx`` maps a header name to its 1-based cell index
    (the last position wins for a repeated name, as a dict reader keeps it)."""
    names = hdrs.select("file_name", F.posexplode("header").alias("pos", "column_name"))
    last = names.groupBy("file_name", "column_name").agg((F.max("pos") + 1).alias("i"))
    maps = last.groupBy("file_name").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "i"))).alias("idx"))
    return hdrs.select("file_name").join(maps, "file_name", "left")


def cell_value(column_name: Column) -> Column:
    """Value of a merged column in a record joined to its file's column map.

    The cell under that name in the file's own header; empty when the file lacks
    the column or the record is short. ``source_file`` falls back to the file name
    when the file has no such column.
    """
    i = F.try_element_at(F.col("idx"), column_name)
    own = F.coalesce(F.get(F.col("cells"), i - 1), F.lit(""))
    missing = F.when((column_name == SOURCE_FILE), F.col("file_name")).otherwise(F.lit(""))
    return F.when(i.isNotNull(), own).otherwise(missing)


def merge_long(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per data record and merged column: file_name, record_no, col_pos,
    column_name, value."""
    recs = data_records(records).join(file_column_map(headers(records)), "file_name", "left")
    spec = F.array(*[F.struct(F.lit(i).alias("col_pos"), F.lit(c).alias("column_name"))
                     for i, c in enumerate(columns)])
    exploded = recs.select("file_name", "record_no", "cells", "idx",
                           F.explode(spec).alias("c"))
    return exploded.select("file_name", "record_no", F.col("c.col_pos").alias("col_pos"),
                           F.col("c.column_name").alias("column_name"),
                           cell_value(F.col("c.column_name")).alias("value"))


def merge_wide(records: DataFrame, columns: list[str]) -> DataFrame:
    """The merged table: file_name, record_no and one positional field ``c<i>``
    per merged column (names may differ only in case, so fields are positional)."""
    recs = data_records(records).join(file_column_map(headers(records)), "file_name", "left")
    return recs.select("file_name", "record_no",
                       *[cell_value(F.lit(c)).alias(f"c{i}") for i, c in enumerate(columns)])


def tag_source_file(records: DataFrame) -> DataFrame:
    """Each data record's provenance: its own source_file cell, or the file name."""
    recs = data_records(records).join(file_column_map(headers(records)), "file_name", "left")
    own = F.try_element_at(F.col("idx"), F.lit(SOURCE_FILE)).isNotNull()
    return recs.select("file_name", "record_no",
                       cell_value(F.lit(SOURCE_FILE)).alias("source_file"),
                       F.coalesce(own, F.lit(False)).alias("own_column"))


def file_stats(records: DataFrame) -> DataFrame:
    """Per file: header cells, BOM, case clash, records, short/long/multi-line records."""
    hdrs = headers(records)
    lowered = F.transform(F.col("header"), lambda h: F.lower(h))
    clash = F.size(F.array_distinct(lowered)) < F.size(F.array_distinct(F.col("header")))
    h = hdrs.select("file_name", F.size("header").cast("int").alias("n_header_cells"),
                    "has_bom", clash.alias("case_clash"))
    d = data_records(records).select(
        "file_name", F.size("cells").alias("_n"),
        F.col("record").rlike("[\r\n]").alias("_ml"))
    joined = d.join(h.select("file_name", "n_header_cells"), "file_name", "left")
    counts = joined.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("_n") < F.col("n_header_cells")).alias("n_short"),
        F.count_if(F.col("_n") > F.col("n_header_cells")).alias("n_long"),
        F.count_if(F.col("_ml")).alias("n_multiline"))
    return (h.join(counts, "file_name", "left")
            .select("file_name", "n_header_cells", "has_bom", "case_clash",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_records", "n_short", "n_long", "n_multiline")]))


def header_catalog(records: DataFrame) -> DataFrame:
    """Distinct header layouts with their files and data rows."""
    hdrs = headers(records).select("file_name", F.array_join("header", ",").alias("header"))
    rows = (records.where(F.col("record_no") > 0).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("_rows")))
    per_file = hdrs.join(rows, "file_name", "left")
    return per_file.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.min("file_name").alias("first_file"))


def merge_summary(records: DataFrame, n_columns: int | None = None) -> DataFrame:
    """Files, data rows, merged columns and header-only files of a merge."""
    per_file = records.groupBy("file_name").agg(
        F.count_if(F.col("record_no") > 0).alias("_rows"))
    if n_columns is None:
        n_columns = len(merged_column_list(headers(records)))
    return per_file.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(n_columns).cast("bigint").alias("n_columns"),
        F.count_if(F.col("_rows") == 0).alias("n_header_only"))
