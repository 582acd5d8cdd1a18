"""Jobs over current business records and published results."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.operators import extract as X
from bizprofile.operators import leads as L
from bizprofile.operators import page_store
from bizprofile.operators import profiles as PR
from bizprofile.operators import reviews as RV
from bizprofile.operators.fetches import utc_day
from bizprofile.rules import DEFAULT_RULES
from bizprofile.session import new_work_dir
from bizprofile.sources import tables as T

def current_records(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    """The newest successful extraction of each business page, with the given fields.

    Markup is read only on pages where one of those fields, or the name that
    makes a page a record, needs it.
    """
    pages = X.extract_fields(X.profile_pages(T.page_fetches(spark, tables_dir)), fields=["business_name", *fields])
    return X.records_by(pages, "business_url", ["fetch_id", "fetched_at", *fields], F.struct("fetched_at", "fetch_id"))


def latest_profile_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per business."""
    fields = ["business_name", "rating", "review_count", "category", "location_country", "is_claimed"]
    return current_records(spark, tables_dir, fields).select("business_url", "fetch_id", "fetched_at", *fields)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current businesses per rating value (steps of 0.1; NULL for unrated)."""
    cur = current_records(spark, tables_dir, ["rating"])
    return cur.groupBy(PR.rating_value(F.col("rating")).alias("rating")).agg(
        F.count(F.lit(1)).alias("n_businesses"))


def category_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: businesses, average rating and total reviews."""
    cur = current_records(spark, tables_dir, ["category", "rating", "review_count"])
    return cur.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.avg(PR.rating_value(F.col("rating")).cast("double")).alias("avg_rating"),
        F.coalesce(F.sum(PR.count_value(F.col("review_count"))), F.lit(0)).cast("bigint")
        .alias("total_reviews"))


def contact_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the share of current records with each kind of contact detail."""
    cur = current_records(spark, tables_dir, ["location_country", "phone_number", "email", "website_url", "address",
                                              "social_media_links"])
    n = F.count(F.lit(1))

    def share(c: str):
        return (F.count(F.col(c)) / n).cast("double")

    return cur.groupBy("location_country").agg(
        n.alias("n_businesses"), share("phone_number").alias("share_phone"),
        share("email").alias("share_email"), share("website_url").alias("share_website"),
        share("address").alias("share_address"), share("social_media_links").alias("share_social"))


SOCIAL_PLATFORMS = ["facebook", "instagram", "twitter", "linkedin", "youtube"]


def social_platform_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records linking to each social platform (zero counts kept)."""
    cur = current_records(spark, tables_dir, ["social_media_links"])
    low = F.lower(F.col("social_media_links"))
    one = cur.agg(*[F.count_if(F.coalesce(low.contains(p + ".com"), F.lit(False))).alias(p)
                    for p in SOCIAL_PLATFORMS])
    rows = [F.struct(F.lit(p).alias("platform"), F.col(p).alias("n_businesses"))
            for p in SOCIAL_PLATFORMS]
    return one.select(F.inline(F.array(*rows)))


def _review_age() -> Column:
    """Whole days from the latest review to the fetch that shows it."""
    at = PR.iso_utc(F.col("latest_review_date"))
    return F.floor((F.unix_micros("fetched_at") - F.unix_micros(at)) / F.lit(86_400_000_000))


def review_freshness_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the median age of the latest review among current records."""
    cur = current_records(spark, tables_dir, ["category", "latest_review_date"])
    return PR.review_freshness(cur.select("category", _review_age().alias("age_days")))


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business's record over all stored fetches, as versions with their time."""
    pages = X.extract_fields(X.profile_pages(T.page_fetches(spark, tables_dir)), fields=PR.HISTORY_FIELDS)
    return PR.profile_history(X.records_by(pages, "fetch_id", ["business_url", "fetched_at", *PR.HISTORY_FIELDS]))


def collect_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer review shown on any stored business page, once."""
    return RV.collect_reviews(T.page_fetches(spark, tables_dir))


def enrich_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead sheet with the current review record of each lead's business."""
    cur = current_records(spark, tables_dir, ["business_name", "rating", "review_count"])
    return L.enrich_leads(T.lead_sheet(spark, tables_dir), cur)


def business_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master record per business from page extractions, published results and leads."""
    cur = current_records(spark, tables_dir, ["business_name", "category", "phone_number", "email", "rating", "review_count"])
    return L.business_master(cur, T.published_results(spark, tables_dir), T.lead_sheet(spark, tables_dir))


def stale_reviews(spark: SparkSession, tables_dir: str, max_age_days: int = 90) -> DataFrame:
    """Businesses whose latest review is more than ``max_age_days`` older than the fetch."""
    cur = current_records(spark, tables_dir, ["latest_review_date"])
    at = PR.iso_utc(F.col("latest_review_date"))
    return (cur.select("business_url", at.alias("latest_review_at"), "fetched_at",
                       _review_age().alias("age_days"))
            .where(F.col("latest_review_at").isNotNull() & (F.col("age_days") > max_age_days)))


def approx_review_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of current review counts (exact n)."""
    cur = current_records(spark, tables_dir, ["review_count"])
    v = PR.count_value(F.col("review_count"))
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], 10000)
    return cur.agg(F.count(v).alias("n"), q.alias("q")).select(
        "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def field_source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extracted field: JSON, markup or empty counts over record pages."""
    pages = X.profile_pages(T.page_fetches(spark, tables_dir))
    fields = X.extract_fields(pages).where(X.is_record()).dropDuplicates(["fetch_id"])
    return PR.field_source_coverage(fields)


def typed_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published records cast to typed columns."""
    return PR.typed_profiles(T.published_results(spark, tables_dir))


def validate_published_results(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Published rows checked against the published formats.

    Rows that break a format are written, whole and with their reason, to a
    quarantine table (``<out>/quarantine``, partitioned by reason) so they can
    be repaired or dropped before the next publish; the check result of every
    row is returned.
    """
    out = out_dir or new_work_dir(spark, "validate_published_results")
    checked = PR.validate_published(T.published_results(spark, tables_dir))
    (checked.where(~F.col("valid")).drop("valid")
     .write.mode("overwrite").partitionBy("reason").parquet(os.path.join(out, "quarantine")))
    return checked.select("file_name", "line_no", "valid", "reason")


# Splits the stored crawl between its first fetches and the later rounds.
FIRST_RUN = datetime(2026, 4, 1, tzinfo=timezone.utc)


def page_facts_store(spark: SparkSession, tables_dir: str, first_run: datetime = FIRST_RUN, store: str | None = None) -> DataFrame:
    """The store of parsed pages after two runs: over the fetches up to ``first_run``, then over all.

    The second run parses only what the first had not seen.
    """
    store = store or os.path.join(new_work_dir(spark, "page_facts_store"), "pages")
    fetches = T.page_fetches(spark, tables_dir)
    page_store.add_pages(fetches.where(F.col("fetched_at") <= F.lit(first_run)), store)
    facts = page_store.add_pages(fetches, store)
    profile = F.col("url").contains(DEFAULT_RULES.profile_path) & F.col("html_present")
    return facts.select(
        "fetch_id", "url", "fetched_at", F.col("run").alias("added_in_run"), "title_blocked",
        (F.col("has_title") & F.col("body_blocked")).alias("body_blocked"),
        F.concat(F.lit(DEFAULT_RULES.base_url), F.col("hit_href")).alias("hit_url"),
        *[F.when(profile, F.col(f)).alias(f) for f in ("business_name", "rating", "review_count")])


def profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating and review-count changes between published and newest extracted records."""
    pub = T.published_results(spark, tables_dir)
    old = pub.groupBy("business_url").agg(
        F.max_by(F.struct("rating", "review_count"), F.struct("file_name", "line_no")).alias("o"))
    new = current_records(spark, tables_dir, ["rating", "review_count"]).select(
        "business_url", F.col("rating").alias("rating_new"),
        F.col("review_count").alias("review_count_new"))
    j = old.join(new, "business_url", "inner")
    changed = ~(F.col("o.rating").eqNullSafe(F.col("rating_new"))
                & F.col("o.review_count").eqNullSafe(F.col("review_count_new")))
    return j.select("business_url", F.col("o.rating").alias("rating_old"), "rating_new",
                    F.col("o.review_count").alias("review_count_old"), "review_count_new",
                    changed.alias("changed"))


# Reference SQL (DuckDB) for the published-result checks.
VALIDATE_PUBLISHED_RESULTS_SQL = r"""
SELECT file_name, line_no, reason IS NULL AS valid, reason FROM (
  SELECT file_name, line_no,
    CASE WHEN business_url IS NULL OR NOT starts_with(business_url, 'https://reviews.example/review/')
           THEN 'missing_url'
         WHEN business_name IS NULL OR business_name = '' THEN 'missing_name'
         WHEN rating IS NULL OR NOT regexp_full_match(rating, '[0-5](,[0-9])?') THEN 'bad_rating'
         WHEN review_count IS NULL OR NOT regexp_full_match(review_count, '[0-9]+') THEN 'bad_count'
         WHEN is_claimed IS NULL OR is_claimed NOT IN ('True', 'False') THEN 'bad_claimed'
         WHEN (five_star_percentage IS NOT NULL
               AND NOT regexp_full_match(five_star_percentage, '[0-9]+[\x{00A0} ]?%'))
           OR (one_star_percentage IS NOT NULL
               AND NOT regexp_full_match(one_star_percentage, '[0-9]+[\x{00A0} ]?%')) THEN 'bad_share'
         WHEN latest_review_date IS NOT NULL AND NOT regexp_full_match(
               latest_review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
           THEN 'bad_date'
    END AS reason
  FROM published_results)
"""
