"""Why fetches gave no content, and how that depends on the crawler's pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizprofile.operators.fetches import base_facts, utc_day
from bizprofile.rules import DEFAULT_RULES, SiteRules

REFUSALS = (403, 429, 503)
MINUTE_US = 60_000_000


def fetch_outcomes(fetches: DataFrame, responses: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One row per fetch with its ``outcome``: refused, soft_blocked, failed, empty or content.

    A soft block is a challenge page, or a page that drew nothing although the
    response had a body.
    """
    facts = base_facts(fetches, rules).dropDuplicates(["fetch_id"])
    joined = facts.join(responses.select("fetch_id", "http_status", "body_bytes"), "fetch_id", "left")
    status = F.col("http_status")
    outcome = (F.when(status.isin(*REFUSALS), "refused")
               .when(F.col("title_blocked") | (F.col("has_title") & F.col("body_blocked")) | (F.col("html_empty") & (F.col("body_bytes") > 0)), "soft_blocked")
               .when(F.col("error").isNotNull() | ~F.col("html_present") | (status >= 400), "failed")
               .when(F.col("html_empty"), "empty").otherwise("content"))
    return joined.select("fetch_id", "url", "kind", "fetched_at", outcome.alias("outcome"))


def crawl_block_health(outcomes: DataFrame) -> DataFrame:
    """Per UTC day and page kind: fetches by outcome, urls, and urls without any content."""
    kinds = ["refused", "soft_blocked", "failed", "empty", "content"]
    per_url = outcomes.groupBy(utc_day(F.col("fetched_at")).alias("day"), "kind", "url").agg(
        F.count("*").alias("n_fetches"), *[F.count_if(F.col("outcome") == k).alias(f"n_{k}") for k in kinds])
    return per_url.groupBy("day", "kind").agg(
        F.sum("n_fetches").alias("n_fetches"), *[F.sum(f"n_{k}").alias(f"n_{k}") for k in kinds],
        F.count("*").alias("n_urls"), F.count_if(F.col("n_content") == 0).alias("n_urls_lost"))


def block_rate_by_pace(outcomes: DataFrame) -> DataFrame:
    """Share of refused and soft-blocked fetches by how many fetches the minute before saw.

    Each minute is counted with the one before it by a task of its own.
    """
    at = F.unix_micros("fetched_at")
    minute = F.floor(at / MINUTE_US)
    spread = outcomes.select(at.alias("at"), F.col("outcome").isin("refused", "soft_blocked").alias("blocked"),
                             F.explode(F.array(F.struct(minute.alias("minute"), F.lit(True).alias("own")),
                                               F.struct((minute + 1).alias("minute"), F.lit(False).alias("own")))).alias("m"))
    before = Window.partitionBy("m.minute").orderBy("at").rangeBetween(-MINUTE_US, -1)
    paced = spread.withColumn("pace", F.count("*").over(before)).where("m.own")
    return paced.groupBy("pace").agg(F.count("*").alias("n_fetches"), F.count_if("blocked").alias("n_blocked")).withColumn(
        "share_blocked", F.col("n_blocked") / F.col("n_fetches"))
