"""Leads and businesses brought together by the domain of their website."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizprofile.functions.text import empty_to_null, ustrip
from bizprofile.operators.enrich import _spread_key
from bizprofile.rules import DEFAULT_RULES, SiteRules


def domain(website: Column) -> Column:
    """The domain of a web address, without scheme, path, port and a leading ``www.``; NULL if nothing is left."""
    bare = F.regexp_replace(F.lower(ustrip(website)), r"^[a-z][a-z0-9+.-]*://", "")
    return empty_to_null(F.regexp_replace(F.regexp_replace(bare, r"(?s)[/?#:].*$", ""), r"^www\.", ""))


def business_domain(url: Column, rules: SiteRules = DEFAULT_RULES) -> Column:
    """The domain that a business page's url names after the site's path; NULL if it has no such path."""
    start = F.locate(rules.profile_path, url)
    return F.when(start > 0, domain(F.substr(url, start + len(rules.profile_path))))


def by_domain(current: DataFrame, fields: list[str], rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One current record per domain, the one fetched last."""
    best = (current.withColumn("domain", business_domain(F.col("business_url"), rules)).where("domain is not null")
            .groupBy("domain").agg(F.max_by(F.struct(*fields), F.struct("fetched_at", "fetch_id")).alias("r")))
    return best.select("domain", "r.*")


def enrich_leads(leads: DataFrame, current: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Every row of the lead sheet with the current record of the business behind its website.

    Leads without a domain get keys of their own that match nothing, so they do not
    meet in one task; a very common domain is split by adaptive execution.
    """
    records = by_domain(current, ["business_url", "business_name", "rating", "review_count", "fetched_at"], rules)
    keyed = leads.select("lead_id", "source_file", "website", _spread_key(domain(F.col("website")), F.col("lead_id")).alias("domain"))
    return keyed.join(records, "domain", "left").select(
        "lead_id", "source_file", "website", "business_url", "business_name", F.col("rating").alias("current_rating"),
        F.col("review_count").alias("current_review_count"), "fetched_at")


MASTER_FIELDS = {"business_name": "company_name", "category": "category", "phone_number": "phone", "email": "email"}


def business_master(current: DataFrame, published: DataFrame, leads: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One record per domain that any source knows.

    Each field comes from the first source that has it: the current record, the last
    published one, then the most frequent value among the leads. ``rating`` and
    ``review_count`` never come from leads.
    """
    fields = [*MASTER_FIELDS, "rating", "review_count"]
    now = by_domain(current, fields, rules).select("domain", F.struct(*fields).alias("now"))
    last = (published.withColumn("domain", business_domain(F.col("business_url"), rules)).where("domain is not null")
            .groupBy("domain").agg(F.max_by(F.struct(*fields), F.struct("file_name", "line_no")).alias("last")))
    keyed = leads.select(domain(F.col("website")).alias("domain"), *MASTER_FIELDS.values()).where("domain is not null")
    # One count per domain, field and value; the rows themselves count under no field.
    named = F.array(F.struct(F.lit("").alias("field"), F.lit("").alias("value")),
                    *[F.struct(F.lit(f).alias("field"), F.col(c).alias("value")) for f, c in MASTER_FIELDS.items()])
    counts = (keyed.select("domain", F.explode(named).alias("v")).where("v.field = '' or v.value != ''")
              .groupBy("domain", "v.field", "v.value").agg(F.count("*").alias("n")))
    # The most frequent value; of several, the smallest text.
    most = counts.groupBy("domain", "field").agg(F.max("n").alias("most"))
    top = counts.join(most, ["domain", "field"]).where("n = most").groupBy("domain").agg(
        F.max(F.when(F.col("field") == "", F.col("n"))).alias("n_leads"),
        *[F.min(F.when(F.col("field") == f, F.col("value"))).alias("lead_" + f) for f in MASTER_FIELDS])
    joined = now.join(last, "domain", "full").join(top, "domain", "full")

    def first(field: str) -> Column:
        values = [empty_to_null(F.col("now")[field]), empty_to_null(F.col("last")[field])]
        return F.coalesce(*values, *([F.col("lead_" + field)] if field in MASTER_FIELDS else []))

    return joined.select(
        "domain", *[first(f).alias(f) for f in MASTER_FIELDS], F.replace(first("rating"), F.lit("."), F.lit(",")).alias("rating"),
        first("review_count").alias("review_count"), F.col("now").isNotNull().alias("in_current"),
        F.col("last").isNotNull().alias("in_published"), F.coalesce("n_leads", F.lit(0)).alias("n_leads"))
