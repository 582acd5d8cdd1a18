"""bizprofile: company enrichment and lead-data profiling as Spark DataFrame jobs.

The library turns lists of company names and stored fetches of a review site
into business tables: it matches names to pages, extracts ratings, contacts,
categories and reviews from embedded JSON and markup, classifies failed
lookups, resumes work incrementally, merges CSV exports with differing
headers, and profiles and cleans the resulting lead table.

Every operator is a plain ``DataFrame -> DataFrame`` function (chain them with
``df.transform``); the jobs in :mod:`bizprofile.plans` load the input tables
from a directory and compose the operators.
"""

from bizprofile.rules import SiteRules, DEFAULT_RULES

__all__ = ["SiteRules", "DEFAULT_RULES"]
