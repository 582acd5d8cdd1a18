"""As-of resolution: the chosen fetch of a URL among fetches after a cutoff.

For a query row ``(url, cutoff)`` the choice is the earliest usable counted
fetch strictly after the cutoff; if there is none, the latest counted fetch,
provided it is after the cutoff. The latest fetch does not depend on the cutoff,
so it is one partial aggregate per URL. The "next usable fetch after t" is an
as-of lookup, done without pairing every query with every fetch:

* within a (url, hour) bucket, queries and usable fetches are merged and a
  running ``last(..., ignorenulls)`` over time-descending order hands each
  query the nearest later fetch;
* across buckets, a small per-(url, hour) table of each hour's first usable
  fetch is scanned per URL for the next non-empty later hour.

Buckets split a URL fetched very often (a hot business page) into hours, so no
task sorts all of that URL's fetches; the per-URL scan across buckets reads at
most one small row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizprofile.operators.fetches import ATTEMPT_COLUMNS
from bizprofile.rules import DEFAULT_RULES, SiteRules
from bizprofile.session import stable

HOUR_US = 3_600_000_000


def _bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("bigint")


def resolve_after(queries: DataFrame, facts: DataFrame, carry: list[str] | None = None,
                  rules: SiteRules = DEFAULT_RULES, bucket_us: int = HOUR_US) -> DataFrame:
    """For each query row (``qid, url, cutoff``) the chosen fetch after ``cutoff``.

    Returns ``qid`` and a struct column ``pick`` (NULL when the URL has no
    counted fetch after the cutoff) with ``url`` and the attempt columns plus
    ``carry``.
    """
    cols = list(dict.fromkeys(["url"] + ATTEMPT_COLUMNS + list(carry or [])))
    # The fact rows are read three times below; computing them once (they carry
    # no page text) keeps the page scan and extraction to a single pass.
    counted = stable(facts.where(F.col("attempt") <= rules.max_attempts)
                     .join(queries.select("url").distinct(), "url", "left_semi")
                     .select(*dict.fromkeys(cols + ["usable"])))
    payload = F.struct(*[F.col(c) for c in cols])
    order = F.struct("fetched_at", "attempt", "fetch_id")

    latest = counted.groupBy("url").agg(F.max_by(payload, order).alias("_latest"))

    usable = counted.where(F.col("usable")).select(
        "url", _bucket(F.col("fetched_at"), bucket_us).alias("_b"),
        F.col("fetched_at").alias("_t"), F.lit(1).alias("_typ"), "attempt", "fetch_id",
        payload.alias("_p"), F.lit(None).cast("string").alias("qid"))
    q = queries.select(
        "url", _bucket(F.col("cutoff"), bucket_us).alias("_b"), F.col("cutoff").alias("_t"),
        F.lit(0).alias("_typ"), F.lit(None).cast("int").alias("attempt"),
        F.lit(None).cast("bigint").alias("fetch_id"),
        F.lit(None).cast(usable.schema["_p"].dataType).alias("_p"), F.col("qid").cast("string"))

    w_in = (Window.partitionBy("url", "_b")
            .orderBy(F.col("_t").desc(), F.col("_typ"), F.col("attempt").desc(),
                     F.col("fetch_id").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = usable.unionByName(q).withColumn(
        "_within", F.last("_p", ignorenulls=True).over(w_in))
    asked = merged.where(F.col("_typ") == 0).select("qid", "url", "_b", "_t", "_within")

    firsts = usable.groupBy("url", "_b").agg(
        F.min_by("_p", F.struct("_t", "attempt", "fetch_id")).alias("_f"), F.lit(1).alias("_typ"))
    q_buckets = asked.select("url", "_b").distinct().select(
        "url", "_b", F.lit(None).cast(firsts.schema["_f"].dataType).alias("_f"),
        F.lit(0).alias("_typ"))
    w_next = (Window.partitionBy("url").orderBy(F.col("_b").desc())
              .rangeBetween(Window.unboundedPreceding, -1))
    nexts = (firsts.unionByName(q_buckets)
             .withColumn("_next", F.last("_f", ignorenulls=True).over(w_next))
             .where(F.col("_typ") == 0).select("url", "_b", "_next"))

    resolved = (asked.join(nexts, ["url", "_b"], "left").join(latest, "url", "left"))
    fallback = F.when(F.col("_latest.fetched_at") > F.col("_t"), F.col("_latest"))
    return resolved.select("qid", F.coalesce("_within", "_next", fallback).alias("pick"))
