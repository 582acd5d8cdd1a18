"""Publishing success records into per-part result files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizprofile.rules import DEFAULT_RULES, SiteRules
from bizprofile.schemas import BUSINESS_FIELDS


def results_file(part_num: Column, rules: SiteRules = DEFAULT_RULES) -> Column:
    pre, post = rules.results_file.split("{part}")
    return F.concat(F.lit(pre), part_num.cast("string"), F.lit(post))


def failures_file(part_num: Column, rules: SiteRules = DEFAULT_RULES) -> Column:
    pre, post = rules.failures_file.split("{part}")
    return F.concat(F.lit(pre), part_num.cast("string"), F.lit(post))


def success_records(outcomes: DataFrame, rules: SiteRules = DEFAULT_RULES,
                    keep: list[str] | None = None) -> DataFrame:
    """Success outcomes (carrying ``p_<field>`` columns) as result records:
    file_name, row_idx, part_num, the 19 fields (source_url = searched name) and
    the ``keep`` columns."""
    fields = []
    for f in BUSINESS_FIELDS:
        if f == "business_url":
            fields.append(F.col("business_url"))
        elif f == "source_url":
            fields.append(F.nullif(F.coalesce(F.col("company_name"), F.lit("")), F.lit(""))
                          .alias("source_url"))
        else:
            fields.append(F.col("p_" + f).alias(f))
    return outcomes.where(F.col("status") == "success").select(
        results_file(F.col("part_num"), rules).alias("file_name"), "row_idx", "part_num",
        *fields, *(keep or []))


def publish_parts(published: DataFrame, new: DataFrame) -> DataFrame:
    """The published rows after adding ``new`` records to the files they belong to.

    For a file receiving new records: one record per distinct source_url (the
    one with the highest row_idx), plus each distinct old row whose source_url
    (NULL as empty) matches none of them. Files without new records are kept as
    they are, repeats included. Applying the same records twice changes nothing.
    """
    key = F.coalesce(F.col("source_url"), F.lit(""))
    fresh = (new.withColumn("_key", key)
             .groupBy("file_name", "_key")
             .agg(F.max_by(F.struct(*BUSINESS_FIELDS), F.col("row_idx")).alias("r"))
             .select("file_name", "_key", *[F.col("r." + f).alias(f) for f in BUSINESS_FIELDS]))
    touched = fresh.select("file_name").distinct()
    old = published.select("file_name", *BUSINESS_FIELDS)
    untouched = old.join(touched, "file_name", "left_anti")
    kept = (old.join(touched, "file_name", "left_semi")
            .withColumn("_key", key)
            .join(fresh.select("file_name", "_key"), ["file_name", "_key"], "left_anti")
            .drop("_key").dropDuplicates())
    return untouched.unionByName(kept).unionByName(fresh.drop("_key"))
