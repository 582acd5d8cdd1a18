"""Quality operators on small tables built here, against plain Python."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from bizprofile.operators import quality as Q
from bizprofile.plans import quality as jobs


def _values(seed: int, n: int) -> list:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        r = rnd.random()
        if r < 0.1:
            out.append(None)
        elif r < 0.15:
            out.append(float("nan"))
        elif r < 0.45:
            out.append(float(rnd.choice([0, 1, 1, 2, 7])))      # heavy repeats
        elif r < 0.5:
            out.append(rnd.choice([-1e12, 1e15, -0.0]))         # extremes
        else:
            out.append(rnd.lognormvariate(3, 2))                 # skewed tail
    return out


@pytest.mark.parametrize("seed,n", [(1, 1), (2, 2), (3, 97), (4, 500), (5, 2000)])
def test_exact_order_statistics_match_sorting(spark, seed, n):
    vals = _values(seed, n)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    clean = sorted(v for v in vals if v is not None and not math.isnan(v))
    if not clean:
        return
    ranks = sorted({0, (len(clean) - 1) // 2, len(clean) // 2, len(clean) - 1})
    got = Q.exact_order_statistics(df, {"x": ranks}, buckets=4)
    for k in ranks:
        assert got[("x", k)] == clean[k], k


def test_numeric_summary_matches_numpy(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, float("nan"), rnd.gauss(10, 3), 0.0]), rnd.randint(-5, 5))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "a double, b bigint")
    got = {r.column_name: r for r in Q.numeric_summary(df, ["a", "b"]).collect()}
    for i, name in enumerate(["a", "b"]):
        v = np.array([r[i] for r in rows if r[i] is not None and not math.isnan(r[i])], float)
        g = got[name]
        assert g.n == len(v)
        assert g.mean == pytest.approx(v.mean())
        assert g.median == pytest.approx(float(np.median(v)))
        assert g.max == pytest.approx(v.max())
        m = v - v.mean()
        assert g.skewness == pytest.approx((m ** 3).mean() / (m ** 2).mean() ** 1.5)


def test_numeric_summary_empty_and_constant(spark):
    df = spark.createDataFrame([(None, 3.0), (float("nan"), 3.0)], "a double, b double")
    got = {r.column_name: r for r in Q.numeric_summary(df, ["a", "b"]).collect()}
    assert got["a"].n == 0 and got["a"].mean is None and got["a"].median is None
    assert got["b"].median == 3.0 and got["b"].skewness is None


def test_clipped_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(v,) for v in [-5.0, 0.0, 2.5, 99.9, 100.0, 250.0, None]],
                               "x double")
    got = {r.bin: r.n for r in Q.clipped_histogram(df, "x", 0.0, 100.0, 40).collect()}
    assert len(got) == 40
    assert got[0] == 2 and got[1] == 1 and got[39] == 3
    assert sum(got.values()) == 6


def test_pair_correlations_pairwise_complete(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, None), (3.0, 6.5, 5.0), (None, 8.0, 5.0),
            (4.0, float("nan"), 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.abs_r
           for r in Q.pair_correlations(df, ["a", "b", "c"]).collect()}
    # c is constant where present, so its pairs are left out.
    assert set(got) == {("a", "b")}
    x, y = np.array([1, 2, 3.0]), np.array([2, 4, 6.5])
    assert got[("a", "b")] == pytest.approx(abs(np.corrcoef(x, y)[0, 1]))


def test_duplicate_rows_treats_null_and_nan_as_equal(spark):
    rows = [(1, None, float("nan")), (1, None, float("nan")), (1, "a", 1.0), (2, "a", 1.0)]
    df = spark.createDataFrame(rows, "k bigint, s string, d double")
    r = Q.duplicate_rows(df).first()
    assert (r.n_rows, r.n_duplicates) == (4, 1)


def test_clean_phone_keeps_leading_zeros_and_nulls_text(spark):
    rows = [("01 23 45 67 89",), ("+33 6.12.34.56.78",), ("(555) 123-4567",),
            ("call me",), ("",), (None,), ("12345",)]
    df = spark.createDataFrame(rows, "phone string")
    got = [r[0] for r in df.select(Q.clean_phone(df["phone"])).collect()]
    assert got == ["0123456789", "+33612345678", "5551234567", None, None, None, None]


def test_fully_parseable_dates_are_rewritten(spark, scratch):
    # A lead sheet made up for this test: one column of dates, one with a bad value, one of years.
    dates = ["2026-01-02", "2026-01-02 03:04:05", "2026-01-02T03:04:05.6+02:00", None, ""]
    rows = [(i, d, d or "soon", "2026") for i, d in enumerate(dates)]
    spark.createDataFrame(rows, "lead_id long, at string, mixed string, year string").write.parquet(os.path.join(scratch, "lead_sheet.parquet"))
    got = {r.column_name: tuple(r)[1:] for r in jobs.standardize_dates(spark, scratch, scratch).collect()}
    assert got == {"at": (3, 3, 1.0, True), "mixed": (5, 3, 0.6, False)}
    cleaned = {r.lead_id: (r.at, r.mixed, r.year) for r in spark.read.parquet(os.path.join(scratch, "cleaned")).collect()}
    assert [cleaned[i][0] or None for i in range(5)] == ["2026-01-02T00:00:00.000Z", "2026-01-02T03:04:05.000Z", "2026-01-02T01:04:05.600Z", None, None]
    assert all(cleaned[i][1:] == (dates[i] or "soon", "2026") for i in range(5))
