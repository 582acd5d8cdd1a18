"""Incremental enrichment of name rows arriving as files.

The names table's own files are read as a stream in micro-batches bounded by bytes
(``maxBytesPerTrigger``) with ``trigger(availableNow=True)``; the checkpoint
records which files were consumed, so a restarted job resumes without repeats
or gaps, and files added later are processed by a later run.

Each micro-batch is enriched against per-URL resolved pages that are computed
and written once before the stream starts, then written with overwrite under a
``batch_id`` partition: a batch replayed after a failure replaces its own output
instead of duplicating it. Outcomes are keyed by ``(file_name, line_no)``; the
dense row ordinal is assigned when the accumulated outcomes are read, so it does
not depend on the order in which files arrive.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bizprofile.operators import enrich as E
from bizprofile.operators import page_store
from bizprofile.operators.names import part_number
from bizprofile.operators.ordinals import dense_ordinal
from bizprofile.operators.publish import success_records
from bizprofile.plans.runs import CARRY, failure_rows, stage
from bizprofile.rules import DEFAULT_RULES, SiteRules
from bizprofile.schemas import BUSINESS_FIELDS, FAILURE_FIELDS
from bizprofile.session import new_work_dir
from bizprofile.sources import csv_io
from bizprofile.sources import tables as T

RAW_NAMES = StructType([
    StructField("name_row_id", LongType()), StructField("file_name", StringType()),
    StructField("line_no", LongType()), StructField("company_name", StringType()),
])
# Names are short: this many bytes hold millions of them. A larger file is a batch of its own.
BATCH_BYTES = 64 << 20


def run_enrich_stream(spark: SparkSession, names_dir: str, fetches: DataFrame, out_dir: str,
                      checkpoint_dir: str, batch_bytes: int = BATCH_BYTES,
                      rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Consumes every unseen names file, writes outcomes, results and failures per
    micro-batch, and returns the accumulated outcomes (one row per name row).

    Chosen pages are parsed once: a later run with the same ``out_dir`` adds only new ones.
    """
    facts = page_store.add_chosen_pages(fetches, os.path.join(out_dir, "pages"), rules)
    search, pages = (stage(df, os.path.join(out_dir, name))
                     for df, name in zip(page_store.resolved(facts, CARRY, rules), ("resolved_search", "resolved_pages")))
    outcomes_path = os.path.join(out_dir, "outcomes")

    def process(batch: DataFrame, batch_id: int) -> None:
        names = batch.select("file_name", "line_no", "company_name",
                             part_number(F.col("file_name")).alias("part_num"))
        out = E.lookup(names, search, pages, ["file_name", "line_no"], rules)
        out = out.withColumn("batch_id", F.lit(batch_id)).withColumn("row_idx", F.col("line_no"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(outcomes_path)
        done = spark.read.parquet(outcomes_path).where(F.col("batch_id") == batch_id)
        records = success_records(done, rules, keep=["batch_id"])
        csv_io.write_partitioned_csv(records, os.path.join(out_dir, "results"),
                                     ["file_name", "batch_id"], BUSINESS_FIELDS, "overwrite")
        pre, post = rules.failures_file.split("{part}")
        log_file = F.concat(F.lit(pre), F.col("part_num").cast("string"), F.lit(post))
        fails = failure_rows(done, datetime.now(timezone.utc).replace(microsecond=0), log_file, keep=["batch_id"])
        csv_io.write_partitioned_csv(fails, os.path.join(out_dir, "failures"),
                                     ["log_file", "batch_id"], FAILURE_FIELDS, "overwrite")

    query = (spark.readStream.schema(RAW_NAMES)
             .option("maxBytesPerTrigger", batch_bytes)
             .parquet(names_dir)
             .writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return accumulated_outcomes(spark, outcomes_path)


def accumulated_outcomes(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """All outcomes written so far, with the dense per-file row ordinal."""
    acc = spark.read.parquet(outcomes_path).drop("row_idx")
    keyed = dense_ordinal(acc, "file_name", "line_no", "row_idx")
    return keyed.select("file_name", "part_num", "row_idx", "company_name", "status",
                        "error_type", "business_url")


def enrich_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental enrichment over the stored names, read as a stream."""
    work = new_work_dir(spark, "enrich_stream")
    return run_enrich_stream(spark, T.stream_path(tables_dir, "company_names"), T.page_fetches(spark, tables_dir),
                             os.path.join(work, "out"), os.path.join(work, "checkpoint"))
