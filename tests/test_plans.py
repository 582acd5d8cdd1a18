"""Physical-plan checks: page text never crosses a hash or range shuffle, and
the extraction makes one Python pass per page side."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from bizprofile.functions import html as H
from bizprofile.plans import pages, profiles


def _formatted(df) -> list[tuple[str, str]]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    text = out.getvalue()
    nodes = re.split(r"\n(?=\(\d+\) )", text.split("\n\n", 1)[1])
    return [(n.split("\n", 1)[0], n) for n in nodes if n.startswith("(")]


def _keyed_exchanges(df):
    return [body for head, body in _formatted(df)
            if " Exchange" in head and re.search(r"hashpartitioning|rangepartitioning", body)]


@pytest.mark.parametrize("job", [pages.extract_profiles,
                                 pages.resolve_attempts,
                                 profiles.latest_profile_per_business])
def test_no_keyed_shuffle_carries_html(spark, sf001, job):
    df = job(spark, sf001)
    exchanges = _keyed_exchanges(df)
    assert exchanges, "expected at least one keyed shuffle"
    for body in exchanges:
        assert not re.search(r"\bhtml#\d+", body), body[:400]


def test_extraction_is_one_python_pass(spark, sf001):
    heads = [head for head, _ in _formatted(pages.extract_profiles(spark, sf001))]
    assert sum("ArrowEvalPython" in h for h in heads) == 1
    assert not any("BatchEvalPython" in h for h in heads)


def test_search_side_needs_no_python(spark, sf001):
    heads = [head for head, _ in _formatted(pages.first_search_hit(spark, sf001))]
    assert not any("EvalPython" in h for h in heads)


def test_each_link_is_taken_apart_once(spark):
    links = _formatted(spark.createDataFrame([("<a href=x>y</a>",)], "html string").select(H.anchors(F.col("html")).alias("links")))
    assert sum(body.count("(?is)^<a") for _, body in links) == 1
