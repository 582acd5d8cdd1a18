"""Lookups take only those pages apart that decide something."""

from __future__ import annotations

from datetime import datetime, timedelta

from bizprofile.operators import enrich as E
from bizprofile.operators import fetches as FE
from bizprofile.plans.runs import CARRY
from bizprofile.rules import DEFAULT_RULES as RULES

COLUMNS = "fetch_id long, url string, attempt int, html string, error string, fetched_at timestamp"
START = datetime(2026, 1, 1)


def crawl(spark):
    """Pages made up for this test: (fetch_id, business, attempt, page, error), one a minute."""
    def page(name):
        return f"<title>{name}</title><h1>{name}</h1><article><p>Text of {name}</p></article>"

    rows = [(1, "a", 1, None, "timeout"), (2, "a", 2, page("A2"), None), (3, "a", 3, page("A3"), None), (3, "a", 3, page("A3"), None),
            (4, "b", 1, page("Just a moment"), None), (5, "b", 2, page("Cloudflare"), None), (6, "b", 4, page("B4"), None),
            (7, "c", 1, "", None), (8, "c", 2, page("C2"), None), (9, "d", 5, page("D5"), None)]
    return spark.createDataFrame([(i, f"{RULES.base_url}{RULES.profile_path}{b}", n, html, error, START + timedelta(minutes=i))
                                  for i, b, n, html, error in rows], COLUMNS)


def test_only_chosen_pages_are_taken_apart(spark):
    fetches = crawl(spark)
    assert sorted(r.fetch_id for r in FE.chosen_fetches(fetches).collect()) == [2, 5, 7]
    need = ["body_blocked", "html_empty", "business_name", *CARRY]
    need = list(dict.fromkeys(need))
    want = FE.resolve_attempts(FE.profile_facts(fetches, fields=need), need)
    got = E.resolved_profiles(fetches, CARRY)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r.fetch_id: r.latest_review_text for r in got.collect()} == {2: "Text of A2", 5: "Text of Cloudflare", 7: None}
