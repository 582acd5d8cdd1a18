"""The lookup and the retry against a brute-force pandas model of the rules.

The model resolves each URL by scanning its fetches in plain Python (first
usable attempt, else the last one; only attempts up to 3; only fetches after a
cutoff for a retry) and applies the six outcome rules in order, using the page
model of ``page_oracle`` for titles, body markers, result cards and names.
"""

from __future__ import annotations

import os
from urllib.parse import quote_plus

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bizprofile.operators.names import search_url

SEARCH = "https://reviews.example/search?query="


def _norm(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def test_search_url_encoding_matches_python(spark):
    names = ["A & B *~ é", "  padded  ", "quote \" and , comma", "line\nbreak", "",
             None, "Ünïcödé ß 東京", "100% (sure)/yes?=1"]
    df = spark.createDataFrame([(n,) for n in names], "company_name string")
    got = [r[0] for r in df.select(search_url(F.col("company_name"))).collect()]
    assert got == [SEARCH + quote_plus(n or "") for n in names]
