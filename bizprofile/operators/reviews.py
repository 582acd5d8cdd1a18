"""Customer reviews shown on stored business pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizprofile.functions import html as H
from bizprofile.functions.articles import articles
from bizprofile.functions.text import empty_to_null, ustrip
from bizprofile.operators import extract as X
from bizprofile.rules import DEFAULT_RULES, SiteRules

STARS = "struct<props:struct<pageProps:struct<reviews:array<struct<rating:string>>>>>"


def collect_reviews(fetches: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Each review shown on any business page that gives a record, once.

    A page's reviews are those of its JSON or, if that has none, its articles.
    Reviews with the same page url, date and text are one; ``stars`` is the highest
    rating among their copies, ``n_fetches`` how many fetches show it.
    """
    pages = X.profile_pages(fetches, rules).withColumn("html_empty", F.col("html") == "")
    parts = X.with_page_parts(X.page_flags(pages, rules), ["business_name"])
    stars = F.from_json(H.embedded_json_text(F.col("html")), STARS)["props"]["pageProps"]["reviews"]
    listed = F.transform(F.arrays_zip(F.col("_reviews").alias("review"), stars.alias("stars")), lambda r: F.struct(
        r.review.dates.publishedDate.alias("date"), r.review.text.alias("text"), r.stars.rating.alias("stars")))
    in_json = F.coalesce(F.size("_reviews") > 0, F.lit(False))
    marked = F.transform(articles(H.strip_script_bodies(F.when(~in_json, F.col("html")))),
                         lambda a: F.struct(a.date.alias("date"), a.text.alias("text"), F.lit(None).cast("string").alias("stars")))
    fields = parts.select("fetch_id", "url", "fetched_at", "html_empty", "title_blocked", "body_blocked",
                          X.field_columns(rules)["business_name"].alias("business_name"), F.when(in_json, listed).otherwise(marked).alias("reviews"))
    # An outer explode keeps the test of the page above the extraction, so that it is parsed once.
    shown = fields.select("fetch_id", "url", "fetched_at", F.explode_outer(F.when(X.is_record(rules), F.col("reviews"))).alias("r"))
    found = shown.select(
        F.col("url").alias("business_url"), empty_to_null(F.col("r.date")).alias("review_date"), empty_to_null(ustrip(F.col("r.text"))).alias("review_text"),
        F.when(F.col("r.stars").rlike(r"^[1-5]\z"), F.col("r.stars").try_cast("int")).alias("stars"), "fetch_id", "fetched_at")
    key = ["business_url", "review_date", "review_text"]
    # First one row per fetch, so that no set of fetch ids is gathered for a review.
    once = found.where("review_date is not null or review_text is not null").groupBy(*key, "fetch_id").agg(
        F.max("stars").alias("stars"), F.min("fetched_at").alias("fetched_at"))
    return once.groupBy(*key).agg(F.max("stars").alias("stars"), F.count("*").alias("n_fetches"), F.min("fetched_at").alias("first_seen_at"))
