"""The store of parsed pages, and plans that parse each page once."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from bizprofile.operators import fetches as FE
from bizprofile.plans import pages as page_jobs
from bizprofile.plans import profiles
from bizprofile.session import rows_with_ids, stable
from bizprofile.sources import tables as T


@pytest.mark.parametrize("job", [profiles.profile_changes, profiles.latest_profile_per_business, page_jobs.extract_profiles])
def test_a_page_is_parsed_once(spark, sf001, job):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        job(spark, sf001).explain(mode="formatted")
    # One search for the embedded JSON, named again in the node's other lines.
    assert 1 <= plan.getvalue().count("__NEXT_DATA__") <= 4


def test_a_page_without_a_title_is_no_challenge(spark):
    # Pages made up for this test.
    pages = ["<p>Just a moment</p>", "<title></title><p>Just a moment</p>", "<title>Just a moment</title>", None]
    fetches = spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "fetch_id long, url string, html string")
    got = {r.fetch_id: (r.title_blocked, r.body_blocked) for r in FE.flag_challenge_pages(fetches).collect()}
    assert got == {0: (False, False), 1: (False, True), 2: (True, True), 3: (False, False)}


def test_pages_stay_where_they_are_with_very_many_new_ids(spark):
    ids = stable(spark.range(0, 1_200_000, 2).withColumnRenamed("id", "fetch_id"))
    # Pages made up for this test.
    pages = spark.range(-9, 30).select(F.nullif("id", F.lit(4)).alias("fetch_id"), F.concat(F.lit("<p>"), "id").alias("html"))
    pages = pages.unionByName(pages.where("fetch_id = 6"))
    want = sorted([*range(0, 30, 2), 6])
    want.remove(4)
    new, shuffled = rows_with_ids(pages, ids, "fetch_id"), rows_with_ids(pages, ids, "fetch_id", most=10)
    for rows in (new, shuffled):
        assert sorted((r.fetch_id, r.html) for r in rows.collect()) == [(i, f"<p>{i}") for i in want]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        new.explain()
    assert "BroadcastHashJoin" in plan.getvalue() and "SortMergeJoin" not in plan.getvalue()
