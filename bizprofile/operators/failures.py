"""Failure logs: typed scan, de-duplication, tallies and the retry lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizprofile.operators.asof import resolve_after
from bizprofile.operators.enrich import classify
from bizprofile.operators.fetches import profile_facts, search_facts, utc_day
from bizprofile.operators.names import part_number, search_url
from bizprofile.rules import DEFAULT_RULES, SiteRules

LOG_TIME = "yyyy-MM-dd HH:mm:ss"


def parse_log_time(text: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text read as UTC; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(LOG_TIME + "X"))


def scan_failure_logs(raw: DataFrame) -> DataFrame:
    """Failure-log rows as typed rows: the input of a retry."""
    return raw.select(
        "log_file", "line_no", part_number(F.col("log_file")).alias("part_num"),
        F.coalesce(F.col("company_name"), F.lit("")).alias("company_name"),
        "error_type", "error_message", parse_log_time(F.col("logged_at")).alias("logged_at"))


def failure_log_dedupe(raw: DataFrame) -> DataFrame:
    """The latest entry per (log_file, company_name), with the number of entries."""
    name = F.coalesce(F.col("company_name"), F.lit(""))
    order = F.struct(parse_log_time(F.col("logged_at")), F.col("line_no"))
    kept = F.struct("error_type", "error_message", "logged_at")
    agg = raw.groupBy("log_file", name.alias("company_name")).agg(
        F.max_by(kept, order).alias("k"), F.count(F.lit(1)).alias("n_logged"))
    return agg.select("log_file", "company_name", "k.error_type", "k.error_message",
                      "k.logged_at", "n_logged")


def failure_type_counts(raw: DataFrame) -> DataFrame:
    """Per log and error type: rows, distinct names and the logged time range."""
    return raw.groupBy("log_file", "error_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.coalesce(F.col("company_name"), F.lit(""))).alias("n_names"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))


def retry_pairs(raw: DataFrame) -> DataFrame:
    """One row per (log_file, company_name) with the latest logged time as cutoff."""
    name = F.coalesce(F.col("company_name"), F.lit(""))
    return raw.groupBy("log_file", name.alias("company_name")).agg(
        F.max(parse_log_time(F.col("logged_at"))).alias("cutoff")
    ).withColumn("part_num", part_number(F.col("log_file")))


def _spread(prefix: str, pick: str = "pick") -> list[Column]:
    return [F.col(f"{pick}.{f}").alias(prefix + f) for f in
            ("url", "fetch_id", "attempt", "fetched_at", "usable", "title_blocked", "error")]


def retry_lookup(pairs: DataFrame, fetches: DataFrame, carry: list[str] | None = None,
                 rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """The lookup of each failure pair using only fetches after its cutoff.

    Output: the pair columns, status, error_type, error_message, decided_at,
    rule, business_url, and ``s_``/``p_`` columns of the deciding fetches.
    """
    need = list(dict.fromkeys(["body_blocked", "html_empty", "business_name", *(carry or [])]))
    # Page text is reduced to facts before any join, so it is never shuffled.
    pages = fetches.where(~F.col("url").contains(rules.search_path))
    return retry_among(pairs, search_facts(fetches, rules), profile_facts(pages, rules, need), carry, rules)


def retry_among(pairs: DataFrame, searches: DataFrame, pages: DataFrame, carry: list[str] | None = None,
                rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """:func:`retry_lookup` among the parsed facts of search pages and of business pages."""
    qid = F.concat_ws("\u0001", F.col("log_file"), F.col("company_name"))
    base = pairs.withColumn("qid", qid).withColumn(
        "search_url", search_url(F.col("company_name"), rules))
    s_pick = resolve_after(
        base.select("qid", F.col("search_url").alias("url"), "cutoff"),
        searches, ["html_empty", "hit_href"], rules)
    s_cols = _spread("s_") + [F.col("pick.html_empty").alias("s_html_empty"),
                              F.col("pick.hit_href").alias("s_hit_href")]
    with_s = base.join(s_pick.select("qid", *s_cols), "qid", "left")
    hit = F.col("s_usable") & ~F.col("s_html_empty") & F.col("s_hit_href").isNotNull()
    with_s = with_s.withColumn("business_url", F.when(
        hit, F.concat(F.lit(rules.base_url), F.col("s_hit_href"))))

    wanted = with_s.where(F.col("business_url").isNotNull()).select(
        "qid", F.col("business_url").alias("url"), "cutoff")
    need = ["body_blocked", "html_empty", "business_name"] + list(carry or [])
    need = list(dict.fromkeys(need))
    p_pick = resolve_after(wanted, pages, need, rules)
    p_cols = _spread("p_") + [F.col(f"pick.{c}").alias("p_" + c) for c in need]
    joined = with_s.join(p_pick.select("qid", *p_cols), "qid", "left")
    status, error, message, decided_at, rule = classify()
    return joined.select(
        *pairs.columns, "search_url", status.alias("status"), error.alias("error_type"),
        message.alias("error_message"), decided_at.alias("decided_at"), rule.alias("rule"),
        "business_url", *[c for c in joined.columns if c[:2] in ("s_", "p_")])


def retry_failures(raw: DataFrame, fetches: DataFrame,
                   rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Logged failures looked up again against newer fetches."""
    out = retry_lookup(retry_pairs(raw), fetches, rules=rules)
    return out.select("log_file", "company_name", "status", "error_type", "business_url",
                      (F.col("status") == "success").alias("recovered"))


def retry_rounds(raw: DataFrame, fetches: DataFrame,
                 rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """When each logged failure was recovered, replaying the crawl day by day.

    The first usable search fetch after the cutoff fixes the search outcome for
    every later day, and likewise the first usable business page fetch; before
    either exists the day's status is failed. So a pair recovers on the later of
    the two fetch days (the search day alone for ``no_results``), and never if
    its final status is failed.
    """
    out = retry_lookup(retry_pairs(raw), fetches, rules=rules)
    day_s = utc_day(F.col("s_fetched_at"))
    day_p = utc_day(F.col("p_fetched_at"))
    recovered_on = (F.when(F.col("status") == "no_results", day_s)
                    .when(F.col("status") == "success", F.greatest(day_s, day_p)))
    return out.select("log_file", "company_name", recovered_on.alias("recovered_on"),
                      F.col("status").alias("final_status"))
