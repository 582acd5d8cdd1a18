"""The lead sheet's quality tables against plain Python over its rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from bizprofile.plans import quality as jobs

NUMBER = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
CLASSES = {"bool": "True|False", "int64": "[+-]?[0-9]+", "float64": NUMBER}
DATE = r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))?"


class Sheet:
    def __init__(self, tables: str):
        self.tables = tables
        table = pq.read_table(os.path.join(tables, "lead_sheet.parquet"))
        self.columns = {n: table.column(n).to_pylist() for n in table.column_names}
        self.types = {f.name: "string" if f.type in ("string", "large_string") else str(f.type) for f in table.schema}
        self.rows = table.num_rows
        self.present = {n: [v for v in values if v is not None and v != "" and not (isinstance(v, float) and math.isnan(v))]
                        for n, values in self.columns.items()}
        self.missing = {n: 100 * (self.rows - len(p)) / self.rows for n, p in self.present.items()}
        self.texts = [n for n, t in self.types.items() if t == "string"]
        self.numbers = [n for n, t in self.types.items() if t in ("int64", "double") and n != "lead_id"]

    def distinct(self) -> dict[str, int]:
        return {n: len(set(p)) for n, p in self.present.items() if len(set(p)) <= 10}

    def mixed(self) -> dict[str, tuple[int, int]]:
        numeric = {n: sum(bool(re.fullmatch(NUMBER, v)) for v in self.present[n]) for n in self.texts}
        return {n: (k, len(self.present[n]) - k) for n, k in numeric.items() if 0 < k < len(self.present[n])}

    def dtype(self, name: str) -> str:
        if self.types[name] != "string":
            return {"int64": "int64", "double": "float64", "bool": "bool"}[self.types[name]]
        return next((c for c, p in CLASSES.items() if self.present[name] and all(re.fullmatch(p, v) for v in self.present[name])), "object")

    def correlations(self) -> dict[tuple[str, str], float]:
        found = {}
        for a, b in combinations(self.numbers, 2):
            both = np.array([(x, y) for x, y in zip(self.columns[a], self.columns[b]) if None not in (x, y) and not math.isnan(x + y)], float)
            if len(both) > 1 and both.std(axis=0).all():
                found[a, b] = abs(np.corrcoef(both.T)[0, 1])
        return found

    def redundant(self) -> dict[str, str]:
        kept: dict[str, str] = {}
        for (a, b), r in self.correlations().items():
            if r >= 0.9995:
                kept.setdefault(b, a)
        return kept

    def zeros(self) -> dict[str, tuple[float, bool]]:
        counts = {n: sum(v == 0 for v in self.present[n]) for n in self.numbers}
        return {n: (k / len(self.present[n]), k == len(self.present[n])) for n, k in counts.items() if k}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sheet(request, data_root):
    return Sheet(os.path.join(data_root, request.param))


def test_missing_values(spark, sheet):
    worst = sorted(sheet.missing.items(), key=lambda x: (-x[1], x[0]))[:15]
    want = [(k + 1, n, sheet.rows - len(sheet.present[n]), pytest.approx(pct), "100%" if pct == 100 else "over 70%" if pct > 70 else "other")
            for k, (n, pct) in enumerate(worst)]
    assert sorted(map(tuple, jobs.missing_values(spark, sheet.tables).collect())) == want
    buckets = Counter("100" if p == 100 else "80-100" if p >= 80 else "50-80" if p > 50 else "0-50" for p in sheet.missing.values())
    assert {r.bucket: r.n_columns for r in jobs.missing_severity(spark, sheet.tables).collect()} == {b: buckets[b] for b in ("100", "80-100", "50-80", "0-50")}
    got = {r.column_name: (r.pct_missing, r.dropped) for r in jobs.drop_sparse_columns(spark, sheet.tables).collect()}
    assert got == {n: (pytest.approx(p), p > 70) for n, p in sheet.missing.items()}


def test_types(spark, sheet):
    counts = Counter(map(sheet.dtype, sheet.columns))
    got = {r.dtype: (r.n_columns, r.pct) for r in jobs.dtype_distribution(spark, sheet.tables).collect()}
    assert got == {t: (counts[t], pytest.approx(100 * counts[t] / len(sheet.columns))) for t in ("bool", "int64", "float64", "object")}
    assert {r.column_name: (r.n_numeric, r.n_text) for r in jobs.mixed_type_columns(spark, sheet.tables).collect()} == sheet.mixed()
    assert {r.column_name: r.n_distinct for r in jobs.low_cardinality(spark, sheet.tables).collect()} == sheet.distinct()


def test_redundant_and_zero_columns(spark, sheet):
    assert {r.column_name: r.kept_with for r in jobs.drop_redundant_columns(spark, sheet.tables).collect()} == sheet.redundant()
    pairs = sheet.correlations()
    top = jobs.top_correlations(spark, sheet.tables).collect()
    assert [r.abs_r for r in top] == pytest.approx(sorted(pairs.values(), reverse=True)[:10])
    assert all(r.abs_r == pytest.approx(pairs[r.col_a, r.col_b]) for r in top)
    got = {r.column_name: (r.zero_ratio, r.all_zero) for r in jobs.zero_sentinels(spark, sheet.tables).collect()}
    assert got == {n: (pytest.approx(z), every) for n, (z, every) in sheet.zeros().items()}


def test_summary_and_recommendations(spark, sheet):
    def same(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    rows = set(zip(*[[same(v) for v in values] for values in sheet.columns.values()]))
    want = {"rows": sheet.rows, "columns": len(sheet.columns), "duplicate_rows": sheet.rows - len(rows),
            "source_files": len(set(sheet.present["source_file"])), "sparse_columns": sum(p > 50 for p in sheet.missing.values()),
            "low_cardinality_columns": len(sheet.distinct()), "mixed_columns": len(sheet.mixed())}
    assert {r.metric: r.value for r in jobs.dataset_summary(spark, sheet.tables).collect()} == want

    dates = [n for n in sheet.texts if sheet.present[n] and all(re.fullmatch(DATE, v) and not pd.isna(pd.to_datetime(v, errors="coerce", utc=True))
                                                                for v in sheet.present[n])]
    lists = [("drop_empty", "HIGH", [n for n, p in sheet.missing.items() if p == 100]),
             ("drop_sparse", "HIGH", [n for n, p in sheet.missing.items() if 70 < p < 100]), ("drop_redundant", "HIGH", sheet.redundant()),
             ("fix_mixed_types", "MEDIUM", sheet.mixed()), ("review_zero_values", "MEDIUM", [n for n, (z, _) in sheet.zeros().items() if z >= 0.5]),
             ("standardize_dates", "LOW", dates)]
    got = [tuple(r) for r in jobs.quality_recommendations(spark, sheet.tables).collect()]
    assert got == [(rule, priority, len(names), sorted(names)) for rule, priority, names in lists]
