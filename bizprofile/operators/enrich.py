"""The lookup: name rows joined to their search page, then to the business page.

Live fetching is replaced by stored fetches, so a lookup is two left equi-joins
against per-URL resolved attempts (one row per URL on the right side). Name
rows without a business URL get a per-row key that matches nothing, so the
many unmatched rows do not pile up in the NULL-key partition of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizprofile.operators.fetches import chosen_fetches, profile_facts, resolve_attempts, search_facts
from bizprofile.operators.names import search_url
from bizprofile.rules import DEFAULT_RULES, SiteRules

# Columns of an outcome row.
OUTCOME = ["status", "error_type", "business_url"]


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _spread_key(key: Column, row_key: Column) -> Column:
    """The join key, or a unique never-matching key when it is NULL."""
    return F.coalesce(key, F.concat(F.lit("\u0000"), row_key.cast("string")))


def resolved_search(fetches: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    return resolve_attempts(search_facts(fetches, rules), ["html_empty", "hit_href"], rules)


def resolved_profiles(fetches: DataFrame, carry: list[str] | None = None,
                      rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """The chosen fetch of each business page, with the ``carry`` fields.

    With fields to carry, only the chosen pages are taken apart. A name alone is
    read so quickly that finding out the choice first would not pay.
    """
    need = ["body_blocked", "html_empty", "business_name"] + list(carry or [])
    need = list(dict.fromkeys(need))
    if carry:
        fetches = chosen_fetches(fetches.where(~F.col("url").contains(rules.search_path)), rules)
    return resolve_attempts(profile_facts(fetches, rules, need), need, rules)


def classify(s: str = "s_", p: str = "p_") -> tuple[Column, ...]:
    """status, error_type, message, deciding fetch time and rule number, by the
    first matching rule.

    1 search page absent or unusable: failed (BOT_BLOCK on a challenge title,
      else EXCEPTION); 2 empty search page or no first card link: no_results;
    3 business page absent or unusable: as 1; 4 challenge text in the business
      page: failed BOT_BLOCK; 5 empty page or no name: failed PARSE_FAILED;
    6 success.
    """
    def sc(c: str) -> Column:
        return F.col(s + c)

    def pc(c: str) -> Column:
        return F.col(p + c)

    def blocked(pre: str) -> Column:
        return F.when(F.col(pre + "title_blocked"), "BOT_BLOCK").otherwise("EXCEPTION")

    s_bad = sc("url").isNull() | ~sc("usable")
    no_hit = sc("html_empty") | sc("hit_href").isNull()
    p_bad = pc("url").isNull() | ~pc("usable")
    status = (F.when(s_bad, "failed").when(no_hit, "no_results").when(p_bad, "failed")
              .when(pc("body_blocked"), "failed")
              .when(pc("html_empty") | pc("business_name").isNull(), "failed")
              .otherwise("success"))
    error = (F.when(s_bad, blocked(s)).when(no_hit, F.lit(None))
             .when(p_bad, blocked(p)).when(pc("body_blocked"), "BOT_BLOCK")
             .when(pc("html_empty") | pc("business_name").isNull(), "PARSE_FAILED"))
    message = (F.when(s_bad & sc("url").isNull(), "search page not fetched")
               .when(s_bad, F.coalesce(sc("error"), F.lit("challenge page on search")))
               .when(no_hit, F.lit(None))
               .when(p_bad & pc("url").isNull(), "business page not fetched")
               .when(p_bad, F.coalesce(pc("error"), F.lit("challenge page on business page")))
               .when(pc("body_blocked"), "challenge text in business page")
               .when(pc("html_empty"), "empty business page")
               .when(pc("business_name").isNull(), "missing business name"))
    decided_at = (F.when(s_bad | no_hit, sc("fetched_at")).otherwise(pc("fetched_at")))
    rule = (F.when(s_bad, 1).when(no_hit, 2).when(p_bad, 3).when(pc("body_blocked"), 4)
            .when(pc("html_empty") | pc("business_name").isNull(), 5).otherwise(6))
    return status.cast("string"), error.cast("string"), message, decided_at, rule


def lookup(names: DataFrame, search: DataFrame, profiles: DataFrame, row_key: list[str],
           rules: SiteRules = DEFAULT_RULES, name_col: str = "company_name") -> DataFrame:
    """Joins name rows to resolved search and business pages and classifies them.

    ``search`` and ``profiles`` are resolved attempts (one row per url). Output:
    the name columns, ``search_url``, ``status``, ``error_type``,
    ``error_message``, ``decided_at``, ``business_url`` and the ``p_`` columns
    of the business page.
    """
    keyed = names.withColumn("search_url", search_url(F.col(name_col), rules))
    s = _prefixed(search, "s_")
    j1 = keyed.join(s, keyed["search_url"] == s["s_url"], "left")
    hit = F.col("s_usable") & ~F.col("s_html_empty") & F.col("s_hit_href").isNotNull()
    j1 = j1.withColumn("business_url", F.when(
        hit, F.concat(F.lit(rules.base_url), F.col("s_hit_href"))))
    rk = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in row_key])
    j1 = j1.withColumn("_bkey", _spread_key(F.col("business_url"), rk))
    p = _prefixed(profiles, "p_")
    j2 = j1.join(p, j1["_bkey"] == p["p_url"], "left").drop("_bkey")
    status, error, message, decided_at, rule = classify()
    return j2.select(
        *names.columns, "search_url", status.alias("status"), error.alias("error_type"),
        message.alias("error_message"), decided_at.alias("decided_at"), rule.alias("rule"),
        "business_url", *[c for c in j2.columns if c.startswith("s_")],
        *[c for c in j2.columns if c.startswith("p_")])


def enrich_companies(names: DataFrame, fetches: DataFrame, carry: list[str] | None = None,
                     rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One outcome row per keyed name row (file_name, part_num, row_idx, company_name).

    ``carry`` lists extracted business fields to return as ``p_<field>``.
    """
    return lookup(names, resolved_search(fetches, rules),
                  resolved_profiles(fetches, carry, rules), ["file_name", "row_idx"], rules)


def resolve_companies(raw_names: DataFrame, fetches: DataFrame,
                      rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Each name row with its search URL and the business URL its search returns."""
    s = _prefixed(resolved_search(fetches, rules), "s_")
    keyed = raw_names.select("name_row_id", "company_name",
                             search_url(F.col("company_name"), rules).alias("search_url"))
    j = keyed.join(s, keyed["search_url"] == s["s_url"], "left")
    hit = F.col("s_usable") & ~F.col("s_html_empty") & F.col("s_hit_href").isNotNull()
    return j.select("name_row_id", "company_name", "search_url",
                    F.when(hit, F.concat(F.lit(rules.base_url), F.col("s_hit_href")))
                    .alias("business_url"))


def classify_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcome counts per part, status and error type (statuses sum to the input)."""
    return outcomes.groupBy("part_num", "status", "error_type").agg(
        F.count(F.lit(1)).alias("n_rows"))
