"""Jobs over the stored pages: extraction, attempt resolution and crawl health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.operators import crawl_health as CH
from bizprofile.operators import extract as X
from bizprofile.operators import fetches as FE
from bizprofile.functions import html as H
from bizprofile.rules import DEFAULT_RULES
from bizprofile.sources import tables as T


def _all_fields(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """All columns of the extraction of the given fields over every stored
    profile page with html, one row per fetch_id."""
    pages = X.profile_pages(T.page_fetches(spark, tables_dir))
    return X.extract_fields(pages, fields=fields).dropDuplicates(["fetch_id"])


def _fields(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """fetch_id and the given extracted fields of every stored profile page."""
    return _all_fields(spark, tables_dir, *fields).select("fetch_id", *fields)


def extract_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored profile page that yields a record, as a 19-field business record."""
    return X.extract_profiles(T.page_fetches(spark, tables_dir))


def extract_business_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business name of each profile page: JSON display name, else the first h1."""
    return _fields(spark, tables_dir, "business_name")


def extract_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating text of each profile page with a decimal comma."""
    return _fields(spark, tables_dir, "rating")


def extract_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count of each profile page as digits."""
    return _fields(spark, tables_dir, "review_count")


def extract_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone, email and website of each profile page, each with its own link fallback."""
    return _fields(spark, tables_dir, "phone_number", "email", "website_url")


def extract_social_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct social links of each page's contact block, sorted and joined."""
    return _fields(spark, tables_dir, "social_media_links")


def extract_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main category of each profile page."""
    return _fields(spark, tables_dir, "category")


def extract_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal address of each profile page as one line."""
    return _fields(spark, tables_dir, "address")


def extract_country_claimed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country code and claimed flag from each profile page's JSON."""
    return _fields(spark, tables_dir, "location_country", "is_claimed")


def extract_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review summary and company description, boilerplate removed."""
    return _fields(spark, tables_dir, "review_summary", "company_details")


def scrub_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions after blanking site boilerplate, with whether anything was blanked."""
    f = _all_fields(spark, tables_dir, "review_summary", "company_details")
    scrubbed = ((F.col("review_summary_raw").isNotNull() & F.col("review_summary").isNull())
                | (F.col("company_details_raw").isNotNull() & F.col("company_details").isNull()))
    return f.select("fetch_id", "review_summary", "company_details", scrubbed.alias("scrubbed"))


def extract_star_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-star and one-star percentages shown on each profile page."""
    return _fields(spark, tables_dir, "five_star_percentage", "one_star_percentage")


def extract_latest_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and text of each profile page's first listed review."""
    return _fields(spark, tables_dir, "latest_review_date", "latest_review_text")


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of every stored page, in document order."""
    pages = T.page_fetches(spark, tables_dir).where(F.col("html").isNotNull())
    links = pages.select("fetch_id", F.filter(H.anchors(F.col("html")),
                                              lambda a: a["href"].isNotNull()).alias("links"))
    return (links.select("fetch_id", F.posexplode("links").alias("pos", "a"))
            .select("fetch_id", F.col("pos").cast("int").alias("pos"),
                    F.col("a.href").alias("href"), F.col("a.text").alias("text"))
            .dropDuplicates(["fetch_id", "pos"]))


def extract_embedded_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page-embedded business JSON of every stored page."""
    pages = T.page_fetches(spark, tables_dir).where(F.col("html").isNotNull())
    text = pages.select("fetch_id", H.embedded_json_text(F.col("html")).alias("t"))
    j = text.select("fetch_id", H.parse_page_json(F.col("t")).alias("j"))
    bu = F.col("j.props.pageProps.businessUnit")
    has = F.col("j").isNotNull()
    return j.select(
        "fetch_id", has.alias("has_json"),
        bu["displayName"].alias("display_name"), bu["trustScore"].alias("trust_score"),
        bu["numberOfReviews"].alias("number_of_reviews"), bu["isClaimed"].alias("is_claimed"),
        bu["contactInfo"]["country"].alias("country"),
        F.when(has, F.coalesce(F.size(bu["categories"]), F.lit(0))
               ).cast("int").alias("n_categories"),
        F.when(has, F.coalesce(F.size(F.col("j.props.pageProps.reviews")), F.lit(0))
               ).cast("int").alias("n_reviews"),
    ).withColumn("n_categories", F.when(F.col("n_categories") < 0, 0).otherwise(
        F.col("n_categories"))).withColumn("n_reviews", F.when(F.col("n_reviews") < 0, 0)
                                           .otherwise(F.col("n_reviews"))
                                           ).dropDuplicates(["fetch_id"])


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CH.fetch_outcomes(T.page_fetches(spark, tables_dir), T.fetch_responses(spark, tables_dir))


def crawl_block_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily crawl health by cause."""
    return CH.crawl_block_health(_outcomes(spark, tables_dir))


def block_rate_by_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of blocked fetches by the request rate of the minute before."""
    return CH.block_rate_by_pace(_outcomes(spark, tables_dir))


def flag_challenge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Challenge-interstitial markers of every stored fetch."""
    return FE.flag_challenge_pages(T.page_fetches(spark, tables_dir))


def resolve_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chosen fetch per URL: first usable attempt, else the last failed one."""
    facts = FE.base_facts(T.page_fetches(spark, tables_dir))
    return FE.resolve_attempts(facts)


def first_search_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first result card link of every stored search page."""
    return FE.first_search_hit(T.page_fetches(spark, tables_dir))


def dedupe_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored fetch once, with its number of delivered copies."""
    return FE.dedupe_fetches(T.page_fetches(spark, tables_dir))


def fetch_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily crawl health per page kind."""
    return FE.fetch_daily_health(T.page_fetches(spark, tables_dir))


def url_attempt_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch history per URL."""
    return FE.url_attempt_stats(T.page_fetches(spark, tables_dir))


# Reference SQL (DuckDB) for the fetch-side jobs. Titles are read outside
# comments, scripts and styles; the challenge markers are case-sensitive.
_FLAGS = r"""
WITH f AS (
  SELECT fetch_id, any_value(url) AS url, any_value(attempt) AS attempt,
         any_value(html) AS html, any_value(error) AS error,
         any_value(fetched_at) AS fetched_at, COUNT(*) AS copies
  FROM page_fetches GROUP BY fetch_id
), v AS (
  SELECT *, regexp_replace(html, '(?is)<!--.*?-->|<script[\s>/].*?</script\s*>|<style[\s>/].*?</style\s*>', '', 'g') AS vis
  FROM f
), t AS (
  SELECT *, CASE WHEN regexp_matches(vis, '(?is)<title[\s>/].*?</title\s*>')
                 THEN regexp_extract(vis, '(?is)<title[^>]*>(.*?)</title\s*>', 1) END AS title
  FROM v
), fl AS (
  SELECT *,
         COALESCE(contains(title, 'Verifying') OR contains(title, 'Just a moment')
                  OR contains(title, 'Cloudflare'), false) AS title_blocked,
         COALESCE(contains(html, 'Verifying your connection') OR contains(html, 'Just a moment'),
                  false) AS body_blocked
  FROM t
), u AS (
  SELECT *, error IS NULL AND html IS NOT NULL AND NOT title_blocked AS usable FROM fl
)"""

DEDUPE_FETCHES_SQL = """
SELECT fetch_id, any_value(url) AS url, any_value(attempt) AS attempt, any_value(html) AS html,
       any_value(error) AS error, any_value(fetched_at) AS fetched_at, COUNT(*)::BIGINT AS n_copies
FROM page_fetches GROUP BY fetch_id
"""

FLAG_CHALLENGE_PAGES_SQL = _FLAGS + """
SELECT fetch_id, url, title_blocked, body_blocked AND title IS NOT NULL AS body_blocked FROM u
"""

RESOLVE_ATTEMPTS_SQL = _FLAGS + """
, r AS (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY url
      ORDER BY usable DESC,
               CASE WHEN usable THEN fetched_at END ASC, CASE WHEN usable THEN attempt END ASC,
               CASE WHEN usable THEN fetch_id END ASC,
               fetched_at DESC, attempt DESC, fetch_id DESC) AS rn
  FROM u WHERE attempt <= 3
)
SELECT url, fetch_id, attempt, fetched_at, usable, title_blocked, error FROM r WHERE rn = 1
"""

URL_ATTEMPT_STATS_SQL = _FLAGS + """
SELECT url, COUNT(*)::BIGINT AS n_fetches, COUNT(error)::BIGINT AS n_errors,
       COUNT(*) FILTER (WHERE usable)::BIGINT AS n_usable, MAX(attempt) AS max_attempt,
       MIN(fetched_at) AS first_at, MAX(fetched_at) AS last_at
FROM u GROUP BY url
"""

FETCH_DAILY_HEALTH_SQL = _FLAGS + """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       CASE WHEN contains(url, '/search?query=') THEN 'search'
            WHEN contains(url, '/review/') THEN 'profile' ELSE 'other' END AS kind,
       COUNT(*)::BIGINT AS n_fetches, COUNT(error)::BIGINT AS n_errors,
       COUNT(*) FILTER (WHERE title_blocked)::BIGINT AS n_challenges,
       SUM(copies - 1)::BIGINT AS n_redelivered,
       COUNT(*) FILTER (WHERE attempt > 1)::BIGINT AS n_retries
FROM u GROUP BY ALL
"""

FIRST_SEARCH_HIT_SQL = _FLAGS + r"""
, cards AS (
  SELECT fetch_id, url,
         list_filter(regexp_extract_all(vis, '(?i)<a\s[^>]*>'),
                     lambda x: regexp_matches(x, '\sname\s*=\s*"business-unit-card"'))[1] AS card
  FROM u WHERE html IS NOT NULL AND contains(url, '/search?query=')
)
SELECT fetch_id, url,
       CASE WHEN regexp_matches(card, '\shref\s*=\s*"')
            THEN 'https://reviews.example' || regexp_extract(card, '\shref\s*=\s*"([^"]*)"', 1)
       END AS business_url
FROM cards
"""
