"""Reviews, histories, leads and crawl health against plain Python over the page model's records."""

from __future__ import annotations

import math
import os
import re
from statistics import median

import pandas as pd
import pytest

from bizprofile.functions.articles import page_articles
from bizprofile.operators import leads as L

HISTORY = ["business_name", "rating", "review_count", "category", "location_country", "is_claimed"]


def none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def table(tables, name):
    return [{k: none(v) for k, v in r.items()} for r in pd.read_parquet(os.path.join(tables, f"{name}.parquet")).to_dict("records")]


def latest(records):
    return {r["url"]: r for r in records}


def domain(text):
    text = re.sub(r"^[a-z][a-z0-9+.-]*://", "", (text or "").strip().lower())
    return re.split(r"[/?#:]", text)[0].removeprefix("www.") or None


def current_by_domain(records):
    newest = sorted(latest(records).values(), key=lambda r: (r["fetched_at"], r["fetch_id"]))
    return {d: r for r in newest if (d := domain(r["url"].split("/review/", 1)[1]))}


def test_articles_of_a_page():
    # A page made up for this test: a nested article, and one without a paragraph.
    html = "<article><p> a <b>b </b></p><time datetime=1><article><p>c</p></article><p>d</p></article><p>e<article/><article><time></article>"
    assert page_articles(html) == [{"date": "1", "text": "ab"}, {"date": None, "text": "c"}, {"date": None, "text": ""}, {"date": "", "text": ""}]


def test_leads_of_one_very_common_domain(spark):
    # Leads and records made up for this test.
    leads = spark.createDataFrame([(i, "f", w) for i in range(500) for w in ("HTTPS://www.A.example:80/x", None, "b.example")],
                                  "lead_id long, source_file string, website string")
    current = spark.createDataFrame([(f"https://reviews.example/review/{d}", i, i, "n", str(i), None) for i, d in enumerate(["a.example", "www.a.example"])],
                                    "business_url string, fetch_id long, at long, business_name string, rating string, review_count string")
    got = L.enrich_leads(leads, current.selectExpr("*", "timestamp_seconds(at) AS fetched_at")).groupBy("website", "current_rating").count().collect()
    assert {tuple(r) for r in got} == {("HTTPS://www.A.example:80/x", "1", 500), (None, None, 500), ("b.example", None, 500)}
