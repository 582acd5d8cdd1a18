"""Data-quality profiling of any table: missing values, types, distributions,
correlations and the resulting recommendations.

"Missing" means NULL, NaN (floating columns) or the empty string. Column
statistics come from one aggregation pass that computes every per-column
figure at once (map-side partial aggregation, no per-column jobs); the
one-row result is turned into a per-column table with ``inline`` inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, ByteType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType,
)

from bizprofile.functions.text import is_missing

# Value classes of a text column, tried in this order (exact, as written).
BOOL_RE = r"^(True|False)\z"
INT_RE = r"^[+-]?[0-9]+\z"
FLOAT_RE = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Text forms accepted as dates.
DATE_RE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z|^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
           r"|^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z")
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

INTEGRAL = (LongType, IntegerType, ShortType, ByteType)
FLOATING = (DoubleType, FloatType)


def kind(dtype) -> str:
    if isinstance(dtype, StringType):
        return "string"
    if isinstance(dtype, FLOATING):
        return "double"
    if isinstance(dtype, INTEGRAL):
        return "integral"
    if isinstance(dtype, BooleanType):
        return "boolean"
    return "other"


def _present(c: Column, k: str) -> Column:
    return ~is_missing(c, "double" if k == "double" else ("string" if k == "string" else k))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Integral and floating columns, in table order."""
    return [f.name for f in df.schema.fields
            if kind(f.dataType) in ("integral", "double") and f.name not in exclude]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if kind(f.dataType) == "string"]


def parse_date_text(c: Column) -> Column:
    """A text in one of the accepted date forms as a UTC timestamp, else NULL."""
    as_iso = (F.when(F.length(c) == 10, F.concat(c, F.lit("T00:00:00Z")))
              .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} "), F.concat(c, F.lit("Z")))
              .otherwise(c))
    return F.when(c.rlike(DATE_RE), as_iso.try_cast("timestamp"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column with every per-column statistic, from a single pass.

    Columns: column_name, position, kind, n_rows, n_missing, pct, n_present,
    n_bool, n_int, n_float, n_dates, n_zero, approx_distinct.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    specs = []
    for pos, f in enumerate(df.schema.fields):
        c, k, i = F.col(f"`{f.name}`"), kind(f.dataType), pos
        present = _present(c, k)
        aggs.append(F.count_if(~present).alias(f"m{i}"))
        aggs.append(F.approx_count_distinct(F.when(present, c)).alias(f"d{i}"))
        if k == "string":
            pv = F.when(present, c)
            aggs += [F.count_if(pv.rlike(BOOL_RE)).alias(f"b{i}"),
                     F.count_if(pv.rlike(INT_RE)).alias(f"i{i}"),
                     F.count_if(pv.rlike(FLOAT_RE)).alias(f"f{i}"),
                     F.count_if(parse_date_text(pv).isNotNull()).alias(f"t{i}")]
        if k in ("integral", "double"):
            aggs.append(F.count_if(present & (c == 0)).alias(f"z{i}"))
        specs.append((f.name, i, k))
    one = df.agg(*aggs)

    def val(prefix: str, i: int, present: bool) -> Column:
        return F.col(f"{prefix}{i}").cast("bigint") if present else F.lit(None).cast("bigint")

    rows = []
    for name, i, k in specs:
        s, n = k == "string", k in ("integral", "double")
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(i).alias("position"), F.lit(k).alias("kind"),
            F.col("__rows").alias("n_rows"), val("m", i, True).alias("n_missing"),
            val("d", i, True).alias("approx_distinct"),
            val("b", i, s).alias("n_bool"), val("i", i, s).alias("n_int"),
            val("f", i, s).alias("n_float"), val("t", i, s).alias("n_dates"),
            val("z", i, n).alias("n_zero")))
    prof = one.select(F.inline(F.array(*rows)))
    pct = F.when(F.col("n_rows") > 0, F.col("n_missing") * 100.0 / F.col("n_rows"))
    return prof.select("*", pct.alias("pct"),
                       (F.col("n_rows") - F.col("n_missing")).alias("n_present"))


def missing_values(profile: DataFrame, top: int = 15) -> DataFrame:
    """The ``top`` columns with the largest missing share, worst first."""
    band = (F.when(F.col("pct") == 100, "100%").when(F.col("pct") > 70, "over 70%")
            .otherwise("other"))
    ranked = profile.orderBy(F.col("pct").desc(), F.col("column_name")).limit(top)
    w = Window.orderBy(F.col("pct").desc(), F.col("column_name"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "column_name",
                         "n_missing", F.col("pct").cast("double").alias("pct"), band.alias("band"))


def _labelled_counts(spark, labels: list[str], counted: DataFrame, label_col: str,
                     out: str) -> DataFrame:
    base = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)],
                                 f"{label_col} string, _ord int")
    c = counted.groupBy(label_col).agg(F.count(F.lit(1)).alias(out))
    return (base.join(c, label_col, "left")
            .select(label_col, F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out), "_ord")
            .orderBy("_ord").drop("_ord"))


SEVERITY = ["100", "80-100", "50-80", "0-50"]


def missing_severity(profile: DataFrame) -> DataFrame:
    """Columns per missing-value bucket: 100, [80, 100), (50, 80), [0, 50]."""
    p = F.col("pct")
    bucket = (F.when(p == 100, "100").when(p >= 80, "80-100").when(p > 50, "50-80")
              .otherwise("0-50"))
    return _labelled_counts(profile.sparkSession, SEVERITY,
                            profile.select(bucket.alias("bucket")), "bucket", "n_columns")


DTYPES = ["bool", "int64", "float64", "object"]


def dtype_expr() -> Column:
    """Class of a profiled column: typed columns by type, text by its present values."""
    k, n = F.col("kind"), F.col("n_present")
    text = (F.when(n == 0, "object").when(F.col("n_bool") == n, "bool")
            .when(F.col("n_int") == n, "int64").when(F.col("n_float") == n, "float64")
            .otherwise("object"))
    return (F.when(k == "integral", "int64").when(k == "double", "float64")
            .when(k == "boolean", "bool").when(k == "string", text).otherwise("object"))


def dtype_distribution(profile: DataFrame) -> DataFrame:
    """Columns per class (bool, int64, float64, object), zero counts kept."""
    counts = _labelled_counts(profile.sparkSession, DTYPES,
                              profile.select(dtype_expr().alias("dtype")), "dtype", "n_columns")
    total = F.sum("n_columns").over(Window.partitionBy(F.lit(1)))
    return counts.select("dtype", "n_columns",
                         (F.col("n_columns") * 100.0 / total).cast("double").alias("pct"))


def _clean_double(name: str) -> Column:
    c = F.col(f"`{name}`").cast("double")
    return F.when(~F.isnan(c), c)


def exact_order_statistics(df: DataFrame, wanted: dict[str, list[int]],
                           buckets: int = 4096) -> dict[tuple[str, int], float]:
    """Exact k-th smallest values (0-based ranks) of numeric columns, distributed.

    A global exact percentile would merge every distinct value of a column in
    one task. Here each search keeps a value range known to hold its rank and
    the number of values below it. Every pass counts the values of all open
    searches in ``buckets`` equal-width buckets (a map-side partial
    aggregation; only bucket counts with their min and max reach the driver),
    then narrows each search to the bucket that holds its rank, until that
    holds a single value. Infinite values have buckets of their own.
    """
    inf = float("inf")
    searches = {(col, k): {"lo": None, "hi": None, "below": 0} for col, ranks in wanted.items() for k in ranks}
    found: dict[tuple[str, int], float] = {}
    while len(found) < len(searches):
        keyed = [(key, st) for key, st in searches.items() if key not in found]
        cells = []
        for i, ((col, _), st) in enumerate(keyed):
            v = _clean_double(col)
            if st["lo"] is None:  # the first pass only learns the range of the finite values
                inside, b = v.isNotNull(), F.lit(0)
            else:
                # Halved, so that the width of the whole double range is finite.
                lo, width = st["lo"] / 2, st["hi"] / 2 - st["lo"] / 2
                inside = (v >= st["lo"]) & (v <= st["hi"])
                b = F.least(F.floor((v / 2 - F.lit(lo)) / F.lit(width) * buckets), F.lit(buckets - 1))
            b = F.when(v == -inf, -1).when(v == inf, buckets).otherwise(b.cast("int"))
            cells.append(F.when(inside, F.struct(F.lit(i).alias("s"), b.alias("b"), v.alias("v"))))
        hist = (df.select(F.explode(F.array(*cells)).alias("x")).where(F.col("x").isNotNull())
                .groupBy("x.s", "x.b")
                .agg(F.count(F.lit(1)).alias("n"), F.min("x.v").alias("lo"),
                     F.max("x.v").alias("hi")).collect())
        per: dict[int, list] = {}
        for r in hist:
            per.setdefault(r["s"], []).append(r)
        for i, (key, st) in enumerate(keyed):
            need = key[1] - st["below"]
            for r in sorted(per[i], key=lambda r: r["b"]):
                if need < r["n"]:
                    st.update(lo=r["lo"], hi=r["hi"])
                    break
                need -= r["n"]
                st["below"] += r["n"]
            if st["lo"] == st["hi"]:
                found[key] = st["lo"]
    return found


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """n, mean, exact median, max and population skewness of numeric columns
    (NULL and NaN skipped; NULL skewness when the variance is zero).

    Moments come from one aggregation; the median is an exact distributed
    selection (:func:`exact_order_statistics`), so no task ever holds all the
    distinct values of a column.
    """
    aggs = []
    for i, name in enumerate(columns):
        v = _clean_double(name)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"),
                 F.max(v).alias(f"mx{i}"), F.skewness(v).alias(f"s{i}"),
                 F.var_pop(v).alias(f"v{i}")]
    moments = df.agg(*aggs).first()
    counts = {c: moments[f"n{i}"] for i, c in enumerate(columns)}
    ranks = {c: sorted({(n - 1) // 2, n // 2}) for c, n in counts.items() if n}
    picked = exact_order_statistics(df, ranks)
    rows = []
    for i, c in enumerate(columns):
        n = counts[c]
        median = (sum(picked[(c, k)] for k in ranks[c]) / len(ranks[c])) if n else None
        var = moments[f"v{i}"]
        rows.append((c, n, moments[f"a{i}"] if n else None, median,
                     moments[f"mx{i}"] if n else None,
                     moments[f"s{i}"] if n and var and var > 0 else None))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, n bigint, mean double, median double, max double, "
              "skewness double")


def clipped_histogram(df: DataFrame, column: str, lo: float, hi: float,
                      bins: int = 40) -> DataFrame:
    """Equal-width histogram of a column clipped into [lo, hi]; the last bin is closed."""
    width = (hi - lo) / bins
    c = F.col(f"`{column}`").cast("double")
    v = F.least(F.greatest(c, F.lit(lo)), F.lit(hi))
    b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = (df.where(c.isNotNull() & ~F.isnan(c)).groupBy(b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * width).cast("double").alias("lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * width).cast("double").alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


def pair_correlations(df: DataFrame, columns: list[str], chunk: int = 256) -> DataFrame:
    """|Pearson r| of every column pair over rows where both are present.

    Uses centred co-moments (``regr_sxy``, ``regr_sxx``, ``regr_syy``), which are
    numerically stable. Pairs with fewer than 2 rows or zero variance are left
    out. Pairs are aggregated ``chunk`` at a time so that very wide tables do not
    build one oversized aggregate.
    """
    pos = {c: i for i, c in enumerate(columns)}
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    vals = {c: F.when(~F.isnan(F.col(f"`{c}`").cast("double")), F.col(f"`{c}`").cast("double"))
            for c in columns}
    parts = []
    for start in range(0, len(pairs), chunk):
        group = pairs[start:start + chunk]
        aggs = []
        for j, (a, b) in enumerate(group):
            y, x = vals[b], vals[a]
            aggs += [F.regr_count(y, x).alias(f"n{j}"), F.regr_sxy(y, x).alias(f"sxy{j}"),
                     F.regr_sxx(y, x).alias(f"sxx{j}"), F.regr_syy(y, x).alias(f"syy{j}")]
        one = df.agg(*aggs)
        rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                         F.lit(pos[a]).alias("pos_a"), F.lit(pos[b]).alias("pos_b"),
                         F.col(f"n{j}").alias("n"), F.col(f"sxy{j}").alias("sxy"),
                         F.col(f"sxx{j}").alias("sxx"), F.col(f"syy{j}").alias("syy"))
                for j, (a, b) in enumerate(group)]
        parts.append(one.select(F.inline(F.array(*rows))))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "col_a string, col_b string, pos_a int, pos_b int, abs_r double")
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    return allp.where(ok).select("col_a", "col_b", "pos_a", "pos_b",
                                 F.least(F.abs(r), F.lit(1.0)).alias("abs_r"))


def top_correlations(corr: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the largest |r|; ties by col_a then col_b table order."""
    order = [F.col("abs_r").desc(), F.col("pos_a"), F.col("pos_b")]
    top = corr.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "col_a", "col_b", "abs_r")


def redundant_columns(corr: DataFrame, min_r: float = 0.9995) -> DataFrame:
    """Later column of each pair with |r| >= min_r, with the earliest partner kept."""
    hits = corr.where(F.col("abs_r") >= min_r)
    return (hits.groupBy("col_b", "pos_b")
            .agg(F.min_by("col_a", "pos_a").alias("kept_with"))
            .select(F.col("col_b").alias("column_name"), "kept_with"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows and rows that exactly repeat an earlier row (NULL = NULL, NaN = NaN)."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_rows"),
                      F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint")
                      .alias("n_duplicates"))


def low_cardinality(df: DataFrame, profile: DataFrame, max_unique: int = 10,
                    margin: int = 3) -> DataFrame:
    """Columns with at most ``max_unique`` distinct present values (exact).

    The approximate distinct counts of the profile shortlist the candidates
    (with a wide margin); only those are counted exactly, in one more pass.
    """
    shortlist = [r.column_name for r in profile.where(
        F.col("approx_distinct") <= max_unique * margin).select("column_name").collect()]
    if not shortlist:
        return profile.sparkSession.createDataFrame([], "column_name string, n_distinct bigint")
    kinds = {f.name: kind(f.dataType) for f in df.schema.fields}
    aggs = [F.count_distinct(F.when(_present(F.col(f"`{c}`"), kinds[c]), F.col(f"`{c}`")))
            .alias(f"x{i}") for i, c in enumerate(shortlist)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"x{i}").cast("bigint")
                     .alias("n_distinct")) for i, c in enumerate(shortlist)]
    return one.select(F.inline(F.array(*rows))).where(F.col("n_distinct") <= max_unique)


def mixed_type_columns(profile: DataFrame) -> DataFrame:
    """Text columns holding both numbers and free text."""
    p = profile.where(F.col("kind") == "string")
    return p.select("column_name", F.col("n_float").alias("n_numeric"),
                    (F.col("n_present") - F.col("n_float")).alias("n_text")).where(
        (F.col("n_numeric") > 0) & (F.col("n_text") > 0))


def zero_sentinels(profile: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Numeric columns where 0 may stand for "absent"."""
    cond = F.col("kind").isin("integral", "double") & (F.col("n_zero") > 0)
    if exclude:
        cond = cond & ~F.col("column_name").isin(*exclude)
    p = profile.where(cond)
    return p.select("column_name", (F.col("n_zero") / F.col("n_present")).alias("zero_ratio"),
                    (F.col("n_zero") == F.col("n_present")).alias("all_zero"))


def date_columns(profile: DataFrame) -> DataFrame:
    """Text columns with at least one date value and how parseable they are."""
    p = profile.where((F.col("kind") == "string") & (F.col("n_dates") > 0))
    ratio = F.when(F.col("n_present") > 0, F.col("n_dates") / F.col("n_present"))
    return p.select("column_name", "n_present", F.col("n_dates").alias("n_parsed"),
                    ratio.alias("ratio"), F.coalesce(ratio == 1, F.lit(False)).alias("rewritten"))


def standardize_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rewrites the given text columns as UTC ISO-8601 (``yyyy-MM-ddTHH:mm:ss.SSSZ``)."""
    out = df
    for c in columns:
        ts = parse_date_text(F.col(f"`{c}`"))
        out = out.withColumn(c, F.date_format(F.to_utc_timestamp(ts, F.current_timezone()),
                                              ISO_UTC))
    return out


def sparse_decisions(profile: DataFrame, threshold: float | None = 70.0) -> DataFrame:
    """Per column: missing share and whether it is dropped (empty, or above threshold)."""
    drop = F.col("pct") == 100
    if threshold is not None:
        drop = drop | (F.col("pct") > threshold)
    return profile.select("column_name", F.col("pct").alias("pct_missing"),
                          drop.alias("dropped"))


def clean_phone(c: Column) -> Column:
    """Phone text as digits with an optional leading plus (leading zeros kept); other
    text becomes NULL."""
    stripped = F.regexp_replace(c, r"(?U)[\s\x{a0}.\-()]", "")
    return F.when(stripped.rlike(r"^\+?[0-9]{6,15}$"), stripped)


def missing_by_group(df: DataFrame, group: str) -> DataFrame:
    """Missing share of every column within each value of ``group``."""
    kinds = [(f.name, kind(f.dataType)) for f in df.schema.fields]
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(~_present(F.col(f"`{n}`"), k)).alias(f"m{i}") for i, (n, k) in enumerate(kinds)]
    per = df.groupBy(F.col(f"`{group}`").alias("__g")).agg(*aggs)
    rows = [F.struct(F.lit(n).alias("column_name"), F.col(f"m{i}").alias("n_missing"))
            for i, (n, _) in enumerate(kinds)]
    long = per.select("__g", "__rows", F.inline(F.array(*rows)))
    return long.select(F.col("__g").alias(group), "column_name",
                       F.col("__rows").alias("n_rows"), "n_missing",
                       (F.col("n_missing") * 100.0 / F.col("__rows")).alias("pct"))
