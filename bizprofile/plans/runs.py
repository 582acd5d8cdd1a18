"""End-to-end runs that write their outputs: normal run and file sinks.

Every run writes under a fresh folder of the shared checkpoint directory (or a
folder given by the caller). The lookup result is written once as Parquet and
read back: that cuts lineage, survives lost executors, and lets every sink read
a stable table instead of recomputing the lookup.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.operators import enrich as E
from bizprofile.operators import names as N
from bizprofile.operators import page_store
from bizprofile.operators import progress as P
from bizprofile.operators.publish import success_records
from bizprofile.rules import DEFAULT_RULES, SiteRules
from bizprofile.schemas import BUSINESS_FIELDS, FAILURE_FIELDS, OUTCOME_COLUMNS
from bizprofile.session import new_work_dir
from bizprofile.sources import csv_io
from bizprofile.sources import tables as T

LOG_TIME = "yyyy-MM-dd HH:mm:ss"
# Extracted fields a result record needs from the business page.
CARRY = [f for f in BUSINESS_FIELDS if f not in ("business_url", "source_url")]


def stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet and returns the table read back (with the
    written schema, so an empty result reads back as an empty table)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def utc_text(ts, fmt: str = LOG_TIME):
    """A timestamp formatted as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def progress_files(progress: DataFrame, pattern: str) -> DataFrame:
    """Progress rows as progress files (file_name, JSON body), like the checkpoints table."""
    pre, post = pattern.split("{part}")
    body = F.to_json(F.struct("current_file", "processed_rows", "completed"))
    return progress.select(
        F.concat(F.lit(pre), F.col("part_num").cast("string"), F.lit(post)).alias("file_name"),
        body.alias("body"))


def failure_rows(outcomes: DataFrame, run_time: datetime, log_file,
                 keep: list[str] | None = None) -> DataFrame:
    """Failed outcomes as failure-log rows, stamped with the deciding fetch time
    (UTC) or the run time when no fetch decided."""
    stamp = F.coalesce(F.col("decided_at"), F.lit(run_time))
    return outcomes.where(F.col("status") == "failed").select(
        log_file.alias("log_file"),
        F.coalesce(F.col("company_name"), F.lit("")).alias("company_name"),
        "error_type", "error_message", utc_text(stamp).alias("timestamp"), *(keep or []))


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def enrich_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               progress_path: str | None = None, rules: SiteRules = DEFAULT_RULES, pages: str | None = None) -> DataFrame:
    """Normal run: enrich every pending name row; write results, failures, progress.

    Pending rows belong to unfinished parts, at or after the part's offset
    (progress read from ``progress_path`` when given, else from the tables).
    Results and failures are written per part under a partition keyed by the
    batch's starting offset with dynamic overwrite, so repeating a batch after a
    crash replaces its rows instead of appending them again. Progress is written
    last, as a new checkpoints table at ``<out>/checkpoints``. ``pages`` is the store
    of parsed pages, ``<out>/pages`` by default: runs that share one parse a stored
    fetch once at most, and only if a lookup chooses it.
    """
    out = out_dir or new_work_dir(spark, "enrich_run")
    raw_names = T.company_names(spark, tables_dir)
    names = N.scan_company_names(raw_names)
    manifest = N.part_manifest(raw_names)
    ck_raw = (spark.read.parquet(progress_path) if progress_path
              else T.checkpoints(spark, tables_dir))
    checkpoints = P.scan_checkpoints(ck_raw)
    pending = P.pending_parts(manifest, checkpoints)
    rows = P.resume_rows(names, pending).join(
        pending.select("file_name", F.col("processed_rows").alias("batch_start")), "file_name")
    facts = page_store.add_chosen_pages(T.page_fetches(spark, tables_dir), pages or os.path.join(out, "pages"), rules)
    outcomes = E.lookup(rows, *page_store.resolved(facts, CARRY, rules), ["file_name", "row_idx"], rules)
    staged = stage(outcomes, os.path.join(out, "outcomes"), ["part_num"])

    records = success_records(staged, rules, keep=["batch_start"])
    csv_io.write_partitioned_csv(records, os.path.join(out, "results"),
                                 ["file_name", "batch_start"], BUSINESS_FIELDS, "overwrite")
    pre, post = rules.failures_file.split("{part}")
    log_file = F.concat(F.lit(pre), F.col("part_num").cast("string"), F.lit(post))
    fails = failure_rows(staged, _now(), log_file, keep=["batch_start"])
    csv_io.write_partitioned_csv(fails, os.path.join(out, "failures"),
                                 ["log_file", "batch_start"], FAILURE_FIELDS, "overwrite")

    progress = P.progress_from_outcomes(manifest, checkpoints, staged)
    new_files = progress_files(progress, rules.progress_file)
    kept = ck_raw.select("file_name", "body").join(new_files.select("file_name"), "file_name",
                                                   "left_anti")
    stage(kept.unionByName(new_files), os.path.join(out, "checkpoints"))
    return staged.select(*OUTCOME_COLUMNS)


def new_records(spark: SparkSession, tables_dir: str,
                rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Success records of a lookup of every name row, with their row ordinal."""
    names = N.scan_company_names(T.company_names(spark, tables_dir))
    outcomes = E.enrich_companies(names, T.page_fetches(spark, tables_dir), CARRY, rules)
    return success_records(outcomes, rules)


def write_results_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Writes success records as per-part result CSVs and returns them read back."""
    out = out_dir or new_work_dir(spark, "write_results_csv")
    path = os.path.join(out, "results")
    csv_io.write_partitioned_csv(new_records(spark, tables_dir, rules), path, ["file_name"],
                                 BUSINESS_FIELDS, "append")
    back = csv_io.read_partitioned_csv(spark, path, BUSINESS_FIELDS)
    return back.select("file_name", *BUSINESS_FIELDS)


def write_failures_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Writes failed lookups as per-part failure CSV logs and returns them read back."""
    out = out_dir or new_work_dir(spark, "write_failures_csv")
    path = os.path.join(out, "failures")
    names = N.scan_company_names(T.company_names(spark, tables_dir))
    outcomes = E.enrich_companies(names, T.page_fetches(spark, tables_dir), None, rules)
    pre, post = rules.failures_file.split("{part}")
    log_file = F.concat(F.lit(pre), F.col("part_num").cast("string"), F.lit(post))
    csv_io.write_partitioned_csv(failure_rows(outcomes, _now(), log_file), path, ["log_file"],
                                 FAILURE_FIELDS, "append")
    back = csv_io.read_partitioned_csv(spark, path, FAILURE_FIELDS)
    return back.select("log_file", F.coalesce("company_name", F.lit("")).alias("company_name"),
                       "error_type", "error_message", "timestamp")
