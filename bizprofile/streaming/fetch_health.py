"""Streaming monitor of the crawl: hourly fetches, errors and challenge pages.

Redelivered rows are removed with streaming de-duplication on ``fetch_id``
(kept in the checkpointed state store, RocksDB by default in this library's
sessions), so a restart never double counts. No watermark is set: late rows
always count in the hour of their ``fetched_at``, however late they arrive. The
page text is reduced to a challenge flag before any state is kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.operators.extract import page_flags
from bizprofile.rules import DEFAULT_RULES, SiteRules
from bizprofile.schemas import FETCHES
from bizprofile.session import new_work_dir
from bizprofile.sources.tables import stream_path

BATCH_BYTES = 8 << 30


def run_fetch_health_stream(spark: SparkSession, fetches_dir: str, out_dir: str,
                            checkpoint_dir: str, batch_bytes: int = BATCH_BYTES,
                            rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Consumes every unseen fetch file and returns the hourly health table."""
    table = os.path.join(out_dir, "hourly")
    stream = (spark.readStream.schema(FETCHES)
              .option("maxBytesPerTrigger", batch_bytes).parquet(fetches_dir))
    small = page_flags(stream, rules).select("fetch_id", "fetched_at", "error", "title_blocked")
    hourly = (small.dropDuplicates(["fetch_id"])
              .groupBy(F.window("fetched_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_fetches"),
                   F.count_if(F.col("error").isNotNull()).alias("n_errors"),
                   F.count_if(F.col("title_blocked")).alias("n_challenges")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), "n_fetches", "n_errors",
                     "n_challenges").write.mode("overwrite").parquet(table)

    query = (hourly.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table)


def fetch_stream_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl monitor over the stored fetches, read as a stream."""
    work = new_work_dir(spark, "fetch_stream_health")
    return run_fetch_health_stream(spark, stream_path(tables_dir, "page_fetches"), os.path.join(work, "out"), os.path.join(work, "checkpoint"))
