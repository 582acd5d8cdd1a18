"""Operators over stored fetch attempts: flags, attempt resolution, crawl health.

Page facts are computed in one narrow pass over the scan (no shuffle carries
``html``); every aggregation after that moves only small fact rows. Rows that
share a ``fetch_id`` are identical redeliveries: they count once in tallies and
never change a min/max choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizprofile.functions import html as H
from bizprofile.operators.extract import EXTRACTED_FIELDS, extract_fields, page_flags
from bizprofile.rules import DEFAULT_RULES, SiteRules
from bizprofile.session import rows_with_ids, stable

# The name of the links on a search page that are results.
RESULT_CARD = "business-unit-card"


def usable(rules: SiteRules = DEFAULT_RULES) -> Column:
    """A fetch is usable when it has html, no error and no challenge title."""
    return F.col("error").isNull() & F.col("html_present") & ~F.col("title_blocked")


def kind_of(url: Column, rules: SiteRules = DEFAULT_RULES) -> Column:
    return (F.when(url.contains(rules.search_path), F.lit("search"))
            .when(url.contains(rules.profile_path), F.lit("profile"))
            .otherwise(F.lit("other")))


def flag_challenge_pages(fetches: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One row per fetch_id: title_blocked and body_blocked challenge markers.

    Both are false for a page without a title: challenge pages always have one.
    """
    return (page_flags(fetches.select("fetch_id", "url", "html"), rules)
            .select("fetch_id", "url", "title_blocked", (F.col("has_title") & F.col("body_blocked")).alias("body_blocked"))
            .dropDuplicates(["fetch_id"]))


def base_facts(fetches: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Small per-fetch facts (no html): flags, presence, usability, page kind."""
    return _with_extra(fetches, rules)


def search_facts(fetches: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Facts of search-page fetches, with ``hit_href``: the href of the first
    result card (NULL when there is no card or the first card has no href)."""
    searches = fetches.where(F.col("url").contains(rules.search_path))
    return _with_extra(searches, rules, hit_href=H.first_named_href(F.col("html"), RESULT_CARD))


def _with_extra(fetches: DataFrame, rules: SiteRules, **extra: Column) -> DataFrame:
    flagged = page_flags(fetches, rules)
    return flagged.select(
        "fetch_id", "url", "attempt", "error", "fetched_at", "has_title", "title_blocked", "body_blocked",
        F.col("html").isNotNull().alias("html_present"),
        F.coalesce(F.col("html") == "", F.lit(False)).alias("html_empty"),
        kind_of(F.col("url"), rules).alias("kind"),
        *[v.alias(k) for k, v in extra.items()],
    ).withColumn("usable", usable(rules))


def profile_facts(fetches: DataFrame, rules: SiteRules = DEFAULT_RULES,
                  fields=None) -> DataFrame:
    """Facts of every non-search fetch, with the extracted business fields.

    ``fields`` names the columns the caller reads; only the extracted fields
    among them are computed (all when omitted).
    """
    pages = fetches.where(~F.col("url").contains(rules.search_path))
    wanted = None if fields is None else [f for f in fields if f in EXTRACTED_FIELDS]
    fields = extract_fields(pages, rules, wanted)
    return fields.select(
        "*", F.col("html_empty").isNotNull().alias("html_present"),
        kind_of(F.col("url"), rules).alias("kind"),
    ).withColumn("html_empty", F.coalesce(F.col("html_empty"), F.lit(False))
    ).withColumn("usable", usable(rules))


def first_search_hit(fetches: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """First result card link of each stored search page (one row per fetch_id)."""
    pages = fetches.where(F.col("url").contains(rules.search_path) & F.col("html").isNotNull())
    href = H.first_named_href(F.col("html"), RESULT_CARD)
    return (pages.select("fetch_id", "url",
                         F.when(href.isNotNull(), F.concat(F.lit(rules.base_url), href))
                         .alias("business_url"))
            .dropDuplicates(["fetch_id"]))


ATTEMPT_COLUMNS = ["fetch_id", "attempt", "fetched_at", "usable", "title_blocked", "error"]


def resolve_attempts(facts: DataFrame, carry: list[str] | None = None,
                     rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One row per URL: the earliest usable counted attempt, else the latest one.

    Usable order: earliest fetched_at, then lower attempt, then lower fetch_id.
    Fallback order: latest fetched_at, then higher attempt, then higher fetch_id.
    Only attempts up to ``rules.max_attempts`` count. ``carry`` names extra fact
    columns to return for the chosen fetch.

    Both choices are min_by/max_by aggregates, which combine map-side, so a URL
    fetched very often (a hot business page) costs one partial row per task.
    """
    cols = list(dict.fromkeys(ATTEMPT_COLUMNS + (carry or [])))
    payload = F.struct(*[F.col(c) for c in cols])
    order = F.struct("fetched_at", "attempt", "fetch_id")
    counted = facts.where(F.col("attempt") <= rules.max_attempts)
    agg = counted.groupBy("url").agg(
        F.min_by(payload, F.when(F.col("usable"), order)).alias("_u"),
        F.max_by(payload, order).alias("_l"))
    chosen = F.coalesce(F.col("_u"), F.col("_l"))
    return agg.select("url", *[chosen[c].alias(c) for c in cols])


def equal_fetches(fetches: DataFrame, wanted: DataFrame) -> DataFrame:
    """The fetches that equal a row of ``wanted`` in all its columns, without moving their pages.

    Hashes are compared, so very rarely some others come along.
    """
    key = F.xxhash64(*wanted.columns)
    keys = stable(wanted.select(key.alias("_key")).distinct())
    return rows_with_ids(fetches.withColumn("_key", key), keys, "_key").drop("_key")


def chosen_fetches(fetches: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """The fetches that :func:`resolve_attempts` chooses, with their copies.

    The choice depends on the state of a fetch only, which is found out much faster
    than a page is taken apart.
    """
    return equal_fetches(fetches, resolve_attempts(base_facts(fetches, rules), rules=rules).select("url", "fetch_id"))


def dedupe_fetches(fetches: DataFrame) -> DataFrame:
    """One row per fetch_id with its columns and the number of delivered copies."""
    return fetches.groupBy("fetch_id").agg(
        F.any_value("url").alias("url"), F.any_value("attempt").alias("attempt"),
        F.any_value("html").alias("html"), F.any_value("error").alias("error"),
        F.any_value("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("n_copies"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3_600_000_000)


def fetch_daily_health(fetches: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Per UTC day and page kind: fetches, errors, challenges, redeliveries, retries."""
    facts = base_facts(fetches, rules)
    per_fetch = facts.groupBy("fetch_id").agg(
        F.any_value("url").alias("url"), F.any_value("fetched_at").alias("fetched_at"),
        F.any_value("error").alias("error"), F.any_value("attempt").alias("attempt"),
        F.any_value("title_blocked").alias("title_blocked"), F.count(F.lit(1)).alias("copies"))
    return (per_fetch
            .groupBy(utc_day(F.col("fetched_at")).alias("day"),
                     kind_of(F.col("url"), rules).alias("kind"))
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.count_if(F.col("error").isNotNull()).alias("n_errors"),
                 F.count_if(F.col("title_blocked")).alias("n_challenges"),
                 F.sum(F.col("copies") - 1).alias("n_redelivered"),
                 F.count_if(F.col("attempt") > 1).alias("n_retries")))


def url_attempt_stats(fetches: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Per URL: distinct fetches, errors, usable pages, highest attempt, time range."""
    facts = base_facts(fetches, rules).dropDuplicates(["fetch_id"])
    return facts.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("error").isNotNull()).alias("n_errors"),
        F.count_if(F.col("usable")).alias("n_usable"),
        F.max("attempt").alias("max_attempt"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))
