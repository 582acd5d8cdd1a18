"""Names input: keyed name rows, the part manifest and search lookup keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizprofile.operators.ordinals import dense_ordinal
from bizprofile.rules import DEFAULT_RULES, SiteRules


def part_number(file_name: Column) -> Column:
    """Integer after the last ``_part_`` of a file name, else 0."""
    digits = F.regexp_extract(file_name, r"^.*_part_(\d+)", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("int"), F.lit(0))


def scan_company_names(raw: DataFrame) -> DataFrame:
    """Keyed name rows: file_name, part_num, row_idx (dense 0-based ordinal of
    line_no per file, so blank-line gaps do not count) and company_name as read."""
    keyed = dense_ordinal(raw.select("file_name", "line_no", "company_name"),
                          "file_name", "line_no", "row_idx")
    return keyed.select("file_name", part_number(F.col("file_name")).alias("part_num"),
                        "row_idx", "company_name")


def part_manifest(raw: DataFrame) -> DataFrame:
    """One row per names file: part_num, file_name, n_rows, in numeric part order."""
    return (raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(part_number(F.col("file_name")).alias("part_num"), "file_name", "n_rows")
            .orderBy("part_num", "file_name"))


def form_encode(text: Column) -> Column:
    """Form encoding of text as Python's ``quote_plus`` writes it: UTF-8 bytes,
    letters, digits and ``_ . - ~`` kept, space as ``+``, other bytes ``%XX``."""
    java = F.url_encode(text)
    return F.replace(F.replace(java, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def search_url(name: Column, rules: SiteRules = DEFAULT_RULES) -> Column:
    """The search lookup URL of a company name (NULL searched as the empty name)."""
    return F.concat(F.lit(rules.search_prefix), form_encode(F.coalesce(name, F.lit(""))))


def search_urls(raw: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    return raw.select("name_row_id", "company_name",
                      search_url(F.col("company_name"), rules).alias("search_url"))
