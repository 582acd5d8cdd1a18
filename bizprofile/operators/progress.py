"""Incremental processing: progress files, pending parts and resumed rows.

Progress is a table: one row per progress file. A missing or corrupt file means
nothing done. Pending work is chosen by joins against that table, and new
progress is computed from the rows actually processed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from bizprofile.functions.text import is_json_object
from bizprofile.operators.names import part_number

PROGRESS_BODY = StructType([
    StructField("current_file", StringType()),
    StructField("processed_rows", LongType()),
    StructField("completed", BooleanType()),
])


def scan_checkpoints(raw: DataFrame) -> DataFrame:
    """Progress files as rows: file_name, part_num, is_retry, current_file,
    processed_rows, completed. An empty or invalid body, or one whose
    processed_rows is not an integer, counts as zero rows done."""
    parsed = F.from_json(F.col("body"), PROGRESS_BODY)
    ok = is_json_object(F.col("body")) & parsed["processed_rows"].isNotNull()
    return raw.select(
        "file_name", part_number(F.col("file_name")).alias("part_num"),
        F.col("file_name").startswith("checkpoint_failed_").alias("is_retry"),
        F.when(ok, parsed["current_file"]).alias("current_file"),
        F.when(ok, parsed["processed_rows"]).otherwise(F.lit(0)).cast("bigint")
        .alias("processed_rows"),
        F.when(ok, F.coalesce(parsed["completed"], F.lit(False))).otherwise(F.lit(False))
        .alias("completed"))


def part_progress(checkpoints: DataFrame) -> DataFrame:
    """Normal-run progress per part number (retry progress files excluded)."""
    return (checkpoints.where(~F.col("is_retry")).groupBy("part_num")
            .agg(F.max("processed_rows").alias("processed_rows"),
                 F.bool_or("completed").alias("completed")))


def with_progress(manifest: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """The manifest with each file's processed_rows and completed (0/false if none)."""
    prog = part_progress(checkpoints)
    return (manifest.join(prog, "part_num", "left")
            .withColumn("processed_rows", F.coalesce("processed_rows", F.lit(0)).cast("bigint"))
            .withColumn("completed", F.coalesce("completed", F.lit(False))))


def pending_parts(manifest: DataFrame, checkpoints: DataFrame,
                  max_parts: int | None = None) -> DataFrame:
    """Files still to work on, in part order, optionally only the first ``max_parts``.

    The manifest has one row per names file, so the global ordering window and
    the limit run over a table of files, not of rows.
    """
    todo = with_progress(manifest, checkpoints).where(~F.col("completed"))
    ranked = todo.select(
        F.row_number().over(Window.orderBy("part_num", "file_name")).cast("int").alias("rank"),
        "part_num", "file_name", "n_rows", "processed_rows")
    if max_parts is not None:
        ranked = ranked.where(F.col("rank") <= max_parts)
    return ranked


def resume_rows(names: DataFrame, pending: DataFrame) -> DataFrame:
    """Name rows of pending files at or after the file's processed offset."""
    p = pending.select("file_name", F.col("processed_rows").alias("_done"))
    return (names.join(p, "file_name", "inner")
            .where(F.col("row_idx") >= F.col("_done"))
            .select("file_name", "part_num", "row_idx", "company_name"))


def advance_progress(manifest: DataFrame, checkpoints: DataFrame,
                     batch_rows: int = 1000) -> DataFrame:
    """Progress after one batch of ``batch_rows`` pending rows per part.

    Progress never moves backwards and a completed part stays completed.
    """
    m = with_progress(manifest, checkpoints)
    new = F.greatest(F.col("processed_rows"),
                     F.least(F.col("n_rows"), F.col("processed_rows") + F.lit(batch_rows)))
    processed = F.when(F.col("completed"), F.col("processed_rows")).otherwise(new)
    return m.select(
        "part_num", F.col("file_name").alias("current_file"),
        processed.cast("bigint").alias("processed_rows"),
        (F.col("completed") | (processed >= F.col("n_rows"))).alias("completed"))


def progress_from_outcomes(manifest: DataFrame, checkpoints: DataFrame,
                           outcomes: DataFrame) -> DataFrame:
    """Progress after processing ``outcomes`` (any status counts): per file,
    max(row_idx) + 1, never below the old offset; complete once all rows are done."""
    done = outcomes.groupBy("file_name").agg((F.max("row_idx") + 1).alias("_done"))
    m = with_progress(manifest, checkpoints).join(done, "file_name", "left")
    processed = F.greatest(F.col("processed_rows"), F.coalesce(F.col("_done"), F.lit(0)))
    return m.select(
        "part_num", F.col("file_name").alias("current_file"),
        processed.cast("bigint").alias("processed_rows"),
        (F.col("completed") | (processed >= F.col("n_rows"))).alias("completed"))


def progress_report(manifest: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """How far each names file has come and what remains."""
    m = with_progress(manifest, checkpoints)
    remaining = F.when(F.col("completed"), F.lit(0)).otherwise(
        F.col("n_rows") - F.least(F.col("processed_rows"), F.col("n_rows")))
    return m.select("part_num", "file_name", "n_rows", "processed_rows", "completed",
                    remaining.cast("bigint").alias("remaining"),
                    (F.col("processed_rows") > F.col("n_rows")).alias("overrun"))


def checkpoint_audit(raw: DataFrame, names_files: DataFrame, log_files: DataFrame) -> DataFrame:
    """Classifies each progress file as ok, empty, corrupt or orphan.

    ``names_files`` and ``log_files`` are single-column tables (``name``) of the
    names files and failure logs a progress file may point to.
    """
    scanned = scan_checkpoints(raw).select("file_name", "is_retry", "current_file")
    body = F.col("body")
    parsed = F.from_json(body, PROGRESS_BODY)
    keys = F.json_object_keys(body)
    base = raw.select(
        "file_name", "body",
        F.coalesce(F.trim(body).rlike(r"(?U)^\s*$"), F.lit(True)).alias("_empty"),
        (is_json_object(body) & parsed["processed_rows"].isNotNull()).alias("_ok"),
        F.coalesce(F.array_contains(keys, "completed"), F.lit(False)).alias("has_completed"))
    targets = (names_files.select(F.col("name").alias("_t"), F.lit(False).alias("_r"))
               .unionByName(log_files.select(F.col("name").alias("_t"), F.lit(True).alias("_r")))
               .distinct())
    joined = (base.join(scanned, "file_name", "left")
              .join(targets, (F.col("current_file") == F.col("_t")) &
                    (F.col("is_retry") == F.col("_r")), "left"))
    state = (F.when(F.col("_empty"), "empty").when(~F.col("_ok"), "corrupt")
             .when(F.col("_t").isNull(), "orphan").otherwise("ok"))
    return joined.select("file_name", state.alias("state"), "has_completed")


def names_input_audit(raw: DataFrame) -> DataFrame:
    """Per names file: rows, skipped blank lines, empty, repeated, untrimmed and
    multi-line names."""
    name = F.col("company_name")
    per_name = raw.groupBy("file_name", name.alias("_n")).agg(
        F.count(F.lit(1)).alias("_c"), F.max("line_no").alias("_maxl"))
    per_file = per_name.groupBy("file_name").agg(
        F.sum("_c").alias("n_rows"), F.max("_maxl").alias("_maxl"),
        F.sum(F.when(F.col("_n").isNull() | (F.col("_n") == ""), F.col("_c")).otherwise(0))
        .alias("n_empty"),
        F.count_if(F.col("_n").isNotNull() & (F.col("_n") != "")).alias("n_distinct"),
        F.sum(F.when(F.col("_n").isNotNull() & (F.col("_n") != ""), F.col("_c")).otherwise(0))
        .alias("_present"),
        F.sum(F.when(F.col("_n").rlike(r"(?U)^[\s\x{1c}-\x{1f}]|[\s\x{1c}-\x{1f}]$"),
                     F.col("_c")).otherwise(0)).alias("n_untrimmed"),
        F.sum(F.when(F.col("_n").rlike(r"[\n\r]"),
                     F.col("_c")).otherwise(0)).alias("n_multiline"))
    return per_file.select(
        "file_name", F.col("n_rows").cast("bigint"),
        (F.col("_maxl") - F.col("n_rows")).cast("bigint").alias("n_blank_lines"),
        F.col("n_empty").cast("bigint"), F.col("n_distinct").cast("bigint"),
        (F.col("_present") - F.col("n_distinct")).cast("bigint").alias("n_repeats"),
        F.col("n_untrimmed").cast("bigint"), F.col("n_multiline").cast("bigint"))
