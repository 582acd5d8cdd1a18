"""Quality report and cleaning jobs over the lead sheet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.operators import quality as Q
from bizprofile.session import new_work_dir, stable
from bizprofile.sources import tables as T

KEY = "lead_id"
# The lead sheet's numeric measures summarised by the report.
MEASURES = ["rating", "review_count", "five_star_pct", "one_star_pct", "age_days", "age_years",
            "response_rate", "reply_hours"]
SPARSE_THRESHOLD = 70.0


def _leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.lead_sheet(spark, tables_dir)


def _corr(df: DataFrame) -> DataFrame:
    return Q.pair_correlations(df, Q.numeric_columns(df, exclude=(KEY,)))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 columns with the largest missing share."""
    return Q.missing_values(Q.column_profile(_leads(spark, tables_dir)))


def missing_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns per missing-value severity bucket."""
    return Q.missing_severity(Q.column_profile(_leads(spark, tables_dir)))


def dtype_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns per inferred value class."""
    return Q.dtype_distribution(Q.column_profile(_leads(spark, tables_dir)))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre, maximum and skew of the lead sheet's measures."""
    return Q.numeric_summary(_leads(spark, tables_dir), MEASURES)


def clipped_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-star share clipped to 0..100 in 40 bins."""
    return Q.clipped_histogram(_leads(spark, tables_dir), "five_star_pct", 0.0, 100.0, 40)


def top_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most correlated numeric column pairs."""
    return Q.top_correlations(_corr(_leads(spark, tables_dir)), 10)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that exactly repeat an earlier row."""
    return Q.duplicate_rows(_leads(spark, tables_dir))


def low_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns with at most ten distinct present values."""
    df = _leads(spark, tables_dir)
    return Q.low_cardinality(df, Q.column_profile(df))


def mixed_type_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text columns holding both numbers and text."""
    return Q.mixed_type_columns(Q.column_profile(_leads(spark, tables_dir)))


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns are dropped for being empty or more than 70% missing."""
    return Q.sparse_decisions(Q.column_profile(_leads(spark, tables_dir)), SPARSE_THRESHOLD)


def drop_redundant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns perfectly correlated with an earlier column."""
    return Q.redundant_columns(_corr(_leads(spark, tables_dir)))


def clean_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers normalised to digits with an optional leading plus."""
    df = _leads(spark, tables_dir)
    return df.select(KEY, "phone", Q.clean_phone(F.col("phone")).alias("phone_clean"))


def zero_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns where zero may stand for absent."""
    return Q.zero_sentinels(Q.column_profile(_leads(spark, tables_dir)), exclude=(KEY,))


def standardize_dates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Date parseability of each text column.

    The lead sheet is written to ``<out>/cleaned``, with every fully parseable column
    as UTC ISO-8601.
    """
    df = _leads(spark, tables_dir)
    dates = stable(Q.date_columns(Q.column_profile(df)))
    columns = [r.column_name for r in dates.where("rewritten").collect()]
    out = out_dir or new_work_dir(spark, "standardize_dates")
    Q.standardize_dates(df, columns).write.mode("overwrite").parquet(os.path.join(out, "cleaned"))
    return dates


def missing_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing share per column within each source file."""
    return Q.missing_by_group(_leads(spark, tables_dir), "source_file")


def recommendations(profile: DataFrame, corr: DataFrame) -> DataFrame:
    """The prioritised action list with the columns each action concerns."""
    spark = profile.sparkSession
    p = F.col("pct")
    rules = [
        ("drop_empty", "HIGH", profile.where(p == 100).select("column_name")),
        ("drop_sparse", "HIGH", profile.where((p > SPARSE_THRESHOLD) & (p < 100))
         .select("column_name")),
        ("drop_redundant", "HIGH", Q.redundant_columns(corr).select("column_name")),
        ("fix_mixed_types", "MEDIUM", Q.mixed_type_columns(profile).select("column_name")),
        ("review_zero_values", "MEDIUM", Q.zero_sentinels(profile, exclude=(KEY,))
         .where(F.col("zero_ratio") >= 0.5).select("column_name")),
        ("standardize_dates", "LOW", Q.date_columns(profile).where(F.col("rewritten"))
         .select("column_name")),
    ]
    hits = None
    for rule, _, cols in rules:
        tagged = cols.select(F.lit(rule).alias("rule"), "column_name")
        hits = tagged if hits is None else hits.unionByName(tagged)
    grouped = hits.groupBy("rule").agg(F.sort_array(F.collect_list("column_name")).alias("c"))
    base = spark.createDataFrame([(r, pr, i) for i, (r, pr, _) in enumerate(rules)],
                                 "rule string, priority string, _ord int")
    cols = F.coalesce(F.col("c"), F.array().cast("array<string>"))
    return (base.join(grouped, "rule", "left")
            .select("rule", "priority", F.size(cols).cast("bigint").alias("n_columns"),
                    cols.alias("columns"), "_ord")
            .orderBy("_ord").drop("_ord"))


def quality_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's prioritised action list."""
    df = _leads(spark, tables_dir)
    return recommendations(stable(Q.column_profile(df)), stable(_corr(df)))


def summary_figures(df: DataFrame, profile: DataFrame) -> DataFrame:
    """The seven headline figures of a table, given its column profile."""
    dup = Q.duplicate_rows(df)
    sources = df.agg(F.count_distinct(F.when(F.col("source_file") != "", F.col("source_file")))
                     .alias("v"))
    parts = [
        profile.agg(F.max("n_rows").alias("v")).select(F.lit("rows").alias("metric"), "v"),
        profile.agg(F.count(F.lit(1)).alias("v")).select(F.lit("columns").alias("metric"), "v"),
        dup.select(F.lit("duplicate_rows").alias("metric"), F.col("n_duplicates").alias("v")),
        sources.select(F.lit("source_files").alias("metric"), "v"),
        profile.agg(F.count_if(F.col("pct") > 50).alias("v"))
        .select(F.lit("sparse_columns").alias("metric"), "v"),
        Q.low_cardinality(df, profile).agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("low_cardinality_columns").alias("metric"), "v"),
        Q.mixed_type_columns(profile).agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("mixed_columns").alias("metric"), "v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.col("v").cast("bigint").alias("value"))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven headline figures of the quality report."""
    df = _leads(spark, tables_dir)
    return summary_figures(df, stable(Q.column_profile(df)))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full report as one long table: section, item, metric, value (as text).

    Sections: summary, missing, severity, dtypes, numeric, histogram,
    correlations, recommendations.
    """
    df = _leads(spark, tables_dir)
    # One profiling pass and one correlation pass feed every section.
    profile = stable(Q.column_profile(df))
    corr = stable(_corr(df))

    def long(section: str, frame: DataFrame, item: str, metrics: list[str]) -> DataFrame:
        rows = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                for m in metrics]
        return frame.select(F.lit(section).alias("section"),
                            F.col(item).cast("string").alias("item"),
                            F.inline(F.array(*rows)))

    summary = summary_figures(df, profile)
    sections = [
        long("summary", summary, "metric", ["value"]),
        long("missing", Q.missing_values(profile), "column_name", ["rank", "n_missing", "pct",
                                                                   "band"]),
        long("severity", Q.missing_severity(profile), "bucket", ["n_columns"]),
        long("dtypes", Q.dtype_distribution(profile), "dtype", ["n_columns", "pct"]),
        long("numeric", Q.numeric_summary(df, MEASURES), "column_name",
             ["n", "mean", "median", "max", "skewness"]),
        long("histogram", Q.clipped_histogram(df, "five_star_pct", 0.0, 100.0, 40), "bin",
             ["lo", "hi", "n"]),
        long("correlations", Q.top_correlations(corr, 10).withColumn(
            "pair", F.concat_ws(" ~ ", "col_a", "col_b")), "pair", ["rank", "abs_r"]),
        long("recommendations", recommendations(profile, corr).withColumn(
            "cols", F.array_join("columns", ",")), "rule", ["priority", "n_columns", "cols"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def clean_leads(df: DataFrame, profile: DataFrame, corr: DataFrame) -> DataFrame:
    """Applies the report's cleaning actions and keeps every row.

    Drops empty and sparse columns (over 70% missing) and the later column of
    each perfectly correlated pair, normalises phone numbers, rewrites fully
    parseable date columns in UTC ISO-8601 and turns missing text into NULL.
    Decisions come from the column profile (one row per column).
    """
    decisions = Q.sparse_decisions(profile, SPARSE_THRESHOLD).where("dropped")
    redundant = Q.redundant_columns(corr)
    drop = {r.column_name for r in decisions.select("column_name").union(
        redundant.select("column_name")).collect()} - {KEY}
    dates = [r.column_name for r in Q.date_columns(profile).where("rewritten").collect()]
    kept = [c for c in df.columns if c not in drop]
    out = df.select(*[F.col(f"`{c}`") for c in kept])
    if "phone" in kept:
        out = out.withColumn("phone", Q.clean_phone(F.col("phone")))
    out = Q.standardize_dates(out, [c for c in dates if c in kept])
    for f in out.schema.fields:
        if Q.kind(f.dataType) == "string":
            out = out.withColumn(f.name, F.nullif(F.col(f"`{f.name}`"), F.lit("")))
    return out


def clean_leads_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleans the lead sheet and writes the cleaned table as Parquet; returns it."""
    out = out_dir or new_work_dir(spark, "clean_leads_run")
    df = _leads(spark, tables_dir)
    cleaned = clean_leads(df, stable(Q.column_profile(df)), stable(_corr(df)))
    path = os.path.join(out, "leads_clean")
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lead_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores each lead 0..100 by signals of an active, reachable business.

    No conversion labels exist in the data, so the score is a transparent
    weighted sum of normalised signals rather than a trained model: rating
    (25), review volume on a log scale relative to the table's 95th percentile
    (20), claimed profile (15), reachable contacts (phone, email, website: 15),
    response rate (15) and fast replies (10). Missing signals score 0. Tier A
    is a score of at least 60, B at least 35, else C.
    """
    df = _leads(spark, tables_dir)
    rc = F.when(F.col("review_count") >= 0, F.log1p(F.col("review_count").cast("double")))
    p95 = df.agg(F.percentile_approx(rc, 0.95, 10000)).first()[0] or 1.0
    rating = F.when(~F.isnan("rating"), F.col("rating"))
    rr = F.when(~F.isnan("response_rate"), F.col("response_rate"))
    rh = F.when(~F.isnan("reply_hours"), F.col("reply_hours"))

    def has(c: str):
        return F.when(F.coalesce(F.col(c), F.lit("")) != "", 1.0).otherwise(0.0)

    score = (25 * F.coalesce(F.least(F.greatest(rating / 5, F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
             + 20 * F.coalesce(F.least(rc / F.lit(max(p95, 1e-9)), F.lit(1.0)), F.lit(0.0))
             + 15 * F.when(F.col("is_claimed") == "True", 1.0).otherwise(0.0)
             + 5 * (has("phone") + has("email") + has("website"))
             + 15 * F.coalesce(F.least(F.greatest(rr, F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
             + 10 * F.coalesce(1 / (1 + F.greatest(rh, F.lit(0.0)) / 24), F.lit(0.0)))
    return df.select(
        KEY, "source_file", "company_name", F.round(score, 2).alias("score"),
        F.when(score >= 60, "A").when(score >= 35, "B").otherwise("C").alias("tier"))


# Reference SQL (DuckDB) for lead-sheet figures that SQL states directly.
DUPLICATE_ROWS_SQL = """
SELECT COUNT(*)::BIGINT AS n_rows,
       (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM lead_sheet)))::BIGINT
         AS n_duplicates
FROM lead_sheet
"""

CLIPPED_HISTOGRAM_SQL = """
WITH v AS (
  SELECT LEAST(GREATEST(five_star_pct, 0.0), 100.0) AS x FROM lead_sheet
  WHERE five_star_pct IS NOT NULL AND NOT isnan(five_star_pct)
), b AS (SELECT LEAST(FLOOR(x / 2.5), 39)::INTEGER AS bin FROM v)
SELECT g.bin::INTEGER AS bin, (g.bin * 2.5)::DOUBLE AS lo, ((g.bin + 1) * 2.5)::DOUBLE AS hi,
       COUNT(b.bin)::BIGINT AS n
FROM range(40) g(bin) LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin
"""

CLEAN_PHONE_SQL = r"""
SELECT lead_id, phone,
       CASE WHEN regexp_full_match(regexp_replace(phone, '[\s\p{Z}.\-()]', '', 'g'), '\+?[0-9]{6,15}')
            THEN regexp_replace(phone, '[\s\p{Z}.\-()]', '', 'g') END AS phone_clean
FROM lead_sheet
"""

NUMERIC_SUMMARY_SQL = """
WITH v AS (
  UNPIVOT (SELECT rating::DOUBLE AS rating, review_count::DOUBLE AS review_count,
                  five_star_pct::DOUBLE AS five_star_pct, one_star_pct::DOUBLE AS one_star_pct,
                  age_days::DOUBLE AS age_days, age_years::DOUBLE AS age_years,
                  response_rate::DOUBLE AS response_rate, reply_hours::DOUBLE AS reply_hours
           FROM lead_sheet)
  ON COLUMNS(*) INTO NAME column_name VALUE x
), c AS (SELECT * FROM v WHERE NOT isnan(x)),
m AS (SELECT column_name, AVG(x) AS mu FROM c GROUP BY column_name)
SELECT c.column_name, COUNT(*)::BIGINT AS n, AVG(x) AS mean, MEDIAN(x)::DOUBLE AS median,
       MAX(x) AS max,
       CASE WHEN AVG((x - mu) ^ 2) > 0 THEN AVG((x - mu) ^ 3) / AVG((x - mu) ^ 2) ^ 1.5 END
         AS skewness
FROM c JOIN m USING (column_name) GROUP BY c.column_name
"""
