"""Extraction jobs: stored pages in, business fields out.

The embedded JSON wins and the markup is the fallback, field by field. All the
precedence rules are Spark expressions; only the nesting-dependent element
facts come from one Arrow-batched Python pass. The whole extraction is a single
narrow projection over the page scan: no shuffle carries ``html``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizprofile.functions import html as H
from bizprofile.functions.element_facts import element_facts
from bizprofile.functions.text import empty_to_null, ustrip
from bizprofile.rules import DEFAULT_RULES, SiteRules
from bizprofile.schemas import BUSINESS_FIELDS


def null_str() -> Column:
    return F.lit(None).cast("string")


# Star-share patterns: a 5 (or 1) followed by the star label, then a percentage.
FIVE_STAR = r"(?iU)5(?:\s*étoiles|-star)\s*(\d+\s*%)"
ONE_STAR = r"(?iU)1(?:\s*étoile|-star)\s*(\d+\s*%)"


def page_flags(df: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Adds ``has_title``, ``title_blocked`` and ``body_blocked`` (challenge interstitial markers).

    The title element is its own column, so the page is scanned for it once and
    each marker test reads the short title.
    """
    titled = df.withColumn("_title", H.title_element(F.col("html")))
    text = F.regexp_extract("_title", H.TITLE, 1)
    return titled.withColumn("has_title", F.col("_title").isNotNull()).withColumn(
        "title_blocked", H.contains_any(text, rules.challenge_title_markers)
    ).withColumn(
        "body_blocked", H.contains_any(F.col("html"), rules.challenge_body_markers)
    ).drop("_title")


def profile_pages(fetches: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Stored fetches of profile pages that have html."""
    return fetches.where(F.col("url").contains(rules.profile_path) & F.col("html").isNotNull())


def _first(arr: Column, pred) -> Column:
    return F.get(F.filter(arr, pred), 0)


# Fields whose markup fallback reads the element facts (the Python pass), the
# link table (a JVM regex scan) or the page text. Social links and the review
# summary are markup only; the other fields read markup only when their JSON
# value is absent.
ELEMENT_FACT_FIELDS = ("business_name", "rating", "review_count", "address", "company_details",
                       "latest_review_date", "latest_review_text", "social_media_links",
                       "review_summary")
LINK_FIELDS = ("phone_number", "email", "website_url", "category")
TEXT_FIELDS = ("five_star_percentage", "one_star_percentage")
EXTRACTED_FIELDS = ELEMENT_FACT_FIELDS + LINK_FIELDS + TEXT_FIELDS + (
    "location_country", "is_claimed")


def _json_decides(field: str) -> Column:
    """True where the embedded JSON alone decides ``field`` (no markup is read)."""
    c = F.col("_bu.contactInfo")
    json_value = {
        "business_name": lambda: _name_parts()[0],
        "rating": lambda: _rating_parts()[0],
        "review_count": lambda: _count_parts()[0],
        "phone_number": lambda: empty_to_null(c["phone"]),
        "email": lambda: empty_to_null(c["email"]),
        "website_url": lambda: empty_to_null(F.col("_bu.websiteUrl")),
        "category": lambda: _category_parts()[0],
        "address": lambda: _address_parts()[0],
        "company_details": lambda: _details_parts()[0],
    }
    if field in ("latest_review_date", "latest_review_text"):
        return _review_parts()[field][0]
    if field in json_value:
        return json_value[field]().isNotNull()
    return F.lit(False)


def _needed(fields, group) -> Column:
    """Whether any requested field of ``group`` has to read the markup of a page."""
    need = F.lit(False)
    for f in fields:
        if f in group:
            need = need | ~F.coalesce(_json_decides(f), F.lit(False))
    return need


def with_page_parts(pages: DataFrame, fields=None) -> DataFrame:
    """Adds the flat page facts: parsed JSON, links, element facts and page text.

    ``fields`` names the extracted fields that will be read (all by default).
    Links, element facts and page text are computed only on pages where one of
    those fields needs them; elsewhere they are NULL. The Python element-facts
    pass receives NULL instead of the page there and returns at once, so pages
    whose JSON answers every requested field never cross to Python.
    """
    fields = EXTRACTED_FIELDS if fields is None else tuple(fields)
    # The JSON text is its own column: validation and parsing both read it,
    # and the page is scanned for it once.
    parsed = (pages.withColumn("_json_text", H.embedded_json_text(F.col("html")))
              .withColumn("_json", H.parse_page_json(F.col("_json_text"))).drop("_json_text"))
    parsed = parsed.select(
        "*",
        F.col("_json.props.pageProps.businessUnit").alias("_bu"),
        F.col("_json.props.pageProps.reviews").alias("_reviews"))
    need_links = _needed(fields, LINK_FIELDS)
    need_facts = _needed(fields, ELEMENT_FACT_FIELDS)
    need_text = _needed(fields, TEXT_FIELDS)
    # Scripts make up much of a page: they are emptied once, before all else is read.
    markup = parsed.withColumn("_markup", H.strip_script_bodies(F.when(need_links | need_facts | need_text, F.col("html"))))
    shown = F.when(F.col("html").contains("<!--"), F.col("html")).otherwise(F.col("_markup"))
    return markup.select(
        "*",
        F.when(need_links, F.filter(H.links(shown), lambda a: a["href"].isNotNull()))
        .alias("_links"),
        element_facts(F.when(need_facts, F.col("_markup"))).alias("_ef"),
        F.when(need_text, H.page_text(shown)).alias("_text"),
    )


def _name_parts() -> tuple[Column, Column]:
    json_name = empty_to_null(F.col("_bu.displayName"))
    h1 = F.col("_ef.h1_text")
    markup = empty_to_null(ustrip(F.regexp_replace(h1, r"(?s)Avis.*$", "")))
    return json_name, markup


def _rating_parts() -> tuple[Column, Column]:
    return F.col("_bu.trustScore"), F.col("_ef.rating_text")


def _count_parts() -> tuple[Column, Column]:
    run = F.regexp_extract(F.col("_ef.count_text"), r"(?U)[\d\s.,]+", 0)
    digits = empty_to_null(F.regexp_replace(run, r"(?U)\D", ""))
    markup = F.when(F.col("_ef.count_text").isNotNull(), digits)
    return F.col("_bu.numberOfReviews"), markup


def _link_value(prefix: str) -> Column:
    n = len(prefix)
    cands = F.transform(
        F.filter(F.col("_links"), lambda a: a["href"].startswith(prefix)),
        lambda a: ustrip(F.substring(a["href"], n + 1, 1 << 30)))
    return F.get(F.filter(cands, lambda v: v != ""), 0)


def _website_link(rules: SiteRules) -> Column:
    def ok(a: Column) -> Column:
        href = a["href"]
        cond = href.startswith("http") & ~href.contains(rules.site_domain)
        for host in rules.non_website_hosts:
            cond = cond & ~href.contains(host)
        return cond

    hit = _first(F.col("_links"), ok)["href"]
    redirect = F.regexp_extract(hit, r"[?&]url=([^&]+)", 1)
    return F.when(redirect != "", redirect).otherwise(hit)


def _contact_parts(rules: SiteRules) -> dict[str, tuple[Column, Column]]:
    c = F.col("_bu.contactInfo")
    return {
        "phone_number": (empty_to_null(c["phone"]), _link_value("tel:")),
        "email": (empty_to_null(c["email"]), _link_value("mailto:")),
        "website_url": (empty_to_null(F.col("_bu.websiteUrl")), _website_link(rules)),
    }


def _social_links(rules: SiteRules) -> Column:
    def social(h: Column) -> Column:
        low = F.lower(h)
        cond = F.lit(False)
        for host in rules.social_hosts:
            cond = cond | low.contains(host)
        return cond & ~low.contains(rules.brand_lower)

    kept = F.array_sort(F.array_distinct(F.filter(F.col("_ef.contact_hrefs"), social)))
    return F.when(F.size(kept) > 0, F.array_join(kept, ", "))


def _category_parts() -> tuple[Column, Column]:
    cats = F.col("_bu.categories")
    primary = _first(cats, lambda c: F.coalesce(c["isPrimary"], F.lit(False)))
    chosen = F.coalesce(primary, F.get(cats, 0))
    json_cat = empty_to_null(chosen["name"])
    link = _first(F.col("_links"), lambda a: a["href"].contains("/categories/"))
    return json_cat, empty_to_null(H.link_text(link["content"]))


def _address_parts() -> tuple[Column, Column]:
    c = F.col("_bu.contactInfo")
    json_addr = empty_to_null(F.concat_ws(
        ", ", empty_to_null(c["address"]), empty_to_null(c["zipCode"]), empty_to_null(c["city"])))
    markup = empty_to_null(F.array_join(F.col("_ef.address_pieces"), ", "))
    return json_addr, markup


def _details_parts() -> tuple[Column, Column]:
    return empty_to_null(F.col("_bu.description")), empty_to_null(F.col("_ef.details_text"))


def _review_parts() -> dict[str, tuple[Column, Column]]:
    has_reviews = F.coalesce(F.size(F.col("_reviews")) > 0, F.lit(False))
    first = F.get(F.col("_reviews"), 0)
    json_text = F.when(has_reviews, first["text"])
    json_date = F.when(has_reviews, first["dates"]["publishedDate"])
    return {
        "latest_review_text": (has_reviews, json_text, empty_to_null(F.col("_ef.article_p"))),
        "latest_review_date": (has_reviews, json_date, empty_to_null(F.col("_ef.article_time"))),
    }


def _star(pattern: str) -> Column:
    hit = F.regexp_extract(F.col("_text"), pattern, 1)
    return empty_to_null(F.replace(hit, F.lit(" "), F.lit("")))


def scrub_summary(summary: Column, rules: SiteRules = DEFAULT_RULES) -> Column:
    return F.when(~F.coalesce(summary.contains(rules.privacy_boilerplate), F.lit(False)), summary)


def scrub_details(details: Column, rules: SiteRules = DEFAULT_RULES) -> Column:
    bad = details.contains(rules.privacy_boilerplate) | details.contains(rules.brand_boilerplate)
    return F.when(~F.coalesce(bad, F.lit(False)), details)


def field_columns(rules: SiteRules = DEFAULT_RULES) -> dict[str, Column]:
    """Every extracted field over a frame prepared by :func:`with_page_parts`.

    Also returns ``<field>__src`` columns (``json``, ``markup`` or NULL) for the
    fields that have both a JSON and a markup source.
    """
    out: dict[str, Column] = {}

    def pick(name: str, json_v: Column, markup_v: Column, post=None, json_wins=None):
        wins = json_v.isNotNull() if json_wins is None else json_wins
        value = F.when(wins, json_v).otherwise(markup_v)
        if post is not None:
            value = post(value)
        value = empty_to_null(value)
        out[name] = value
        out[name + "__src"] = F.when(value.isNull(), null_str()).when(
            wins, F.lit("json")).otherwise(F.lit("markup"))

    pick("business_name", *_name_parts())
    pick("rating", *_rating_parts(), post=lambda v: F.replace(v, F.lit("."), F.lit(",")))
    pick("review_count", *_count_parts())
    for name, (j, m) in _contact_parts(rules).items():
        pick(name, j, m)
    pick("category", *_category_parts())
    pick("address", *_address_parts())
    json_d, markup_d = _details_parts()
    pick("company_details_raw", json_d, markup_d)
    for name, (wins, j, m) in _review_parts().items():
        pick(name, j, m, json_wins=wins)
    out["review_summary_raw"] = empty_to_null(F.col("_ef.summary_text"))
    out["social_media_links"] = _social_links(rules)
    out["location_country"] = empty_to_null(F.col("_bu.contactInfo.country"))
    out["is_claimed"] = F.when(F.col("_bu.isClaimed") == F.lit(True), F.lit("True")).otherwise(
        F.lit("False"))
    out["five_star_percentage"] = _star(FIVE_STAR)
    out["one_star_percentage"] = _star(ONE_STAR)
    return out


def extract_fields(pages: DataFrame, rules: SiteRules = DEFAULT_RULES,
                   fields=None) -> DataFrame:
    """Extracted fields of each page, before the record filter.

    Input: fetch rows (``fetch_id, url, html`` at least). Output: the input
    columns except ``html``, ``has_title``, ``title_blocked``, ``body_blocked``,
    ``html_empty``, ``business_url`` (the page url), ``source_url`` (NULL) and
    the extracted fields with their ``__src`` markers and raw descriptions.
    ``fields`` limits the extraction to those fields (all by default): markup
    is then read only where one of them needs it, and only they are returned.
    """
    wanted = EXTRACTED_FIELDS if fields is None else tuple(dict.fromkeys(fields))
    flagged = page_flags(pages, rules).withColumn("html_empty", F.col("html") == "")
    parts = with_page_parts(flagged, wanted)
    columns = field_columns(rules)
    keep = [c for c in pages.columns if c != "html"]
    projected = parts.select(
        *keep, "has_title", "title_blocked", "body_blocked", "html_empty",
        *[v.alias(k) for k, v in columns.items()])
    out = projected.select(
        "*",
        scrub_summary(F.col("review_summary_raw"), rules).alias("review_summary"),
        scrub_details(F.col("company_details_raw"), rules).alias("company_details"),
        F.col("url").alias("business_url"),
        null_str().alias("source_url"),
    )
    if fields is None:
        return out

    def raw(f: str) -> str:
        return f + "_raw" if f in ("review_summary", "company_details") else f

    extra = []
    for f in wanted:
        extra += [f, raw(f)] + [c for c in (f + "__src", raw(f) + "__src") if c in out.columns]
    base = keep + ["has_title", "title_blocked", "body_blocked", "html_empty", "business_url", "source_url"]
    return out.select(*dict.fromkeys(base + extra))


def is_record(rules: SiteRules = DEFAULT_RULES) -> Column:
    """True for pages that yield a business record."""
    return (~F.col("html_empty") & ~F.col("title_blocked") & ~F.col("body_blocked")
            & F.col("business_name").isNotNull())


def records_by(pages: DataFrame, key: str, columns: list[str], order: Column | None = None,
               rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """The record of each ``key``: the last one in ``order``, or any if all its pages are alike.

    ``pages`` are extracted fields. Whether a page is a record is decided inside the
    aggregation. A filter would be pushed below the extraction, and each mention of
    a field in it would parse the page once more.
    """
    record = F.when(is_record(rules), F.struct(*columns))
    best = F.first(record, True) if order is None else F.max_by(record, F.when(is_record(rules), order))
    found = pages.groupBy(key).agg(best.alias("_record")).where("_record is not null")
    return found.select(key, *[F.col("_record")[c].alias(c) for c in columns])


def extract_profiles(fetches: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One 19-field business record per stored profile page that yields one.

    Drops empty pages, challenge pages and pages without a name; one row per
    ``fetch_id`` (redelivered copies collapse after extraction, so the
    de-duplicating shuffle moves the small record and never the page).
    """
    return records_by(extract_fields(profile_pages(fetches, rules), rules), "fetch_id", BUSINESS_FIELDS, rules=rules)
